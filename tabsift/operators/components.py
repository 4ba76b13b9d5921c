"""Connected components for graphs of any size and diameter.

Edges are split into partitions of bounded size, and each task finds its local components. Nodes
shared between partitions link those components into a much smaller graph, which is processed
recursively. Every node merges at least with a neighbour of lower random priority, so the number of
iterations is logarithmic at worst (Łącki, Mirrokni and Włodarczyk 2018). When adjacent nodes have
similar ids, two or three iterations are typical.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsift.operators.joins import lookup_join
from tabsift.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, identified by a member node."""
    edges = materialize(edges)
    n_edges = edges.count()
    if not n_edges:
        return edges.selectExpr("a AS node", "b AS component")
    if n_edges <= EDGES_PER_TASK:
        return materialize(_merge_within_partitions(edges.coalesce(1), iteration))

    symmetric = edges.select("a", "b").union(edges.select("b", "a"))
    partitioned = symmetric.repartitionByRange(
        math.ceil(2 * n_edges / EDGES_PER_TASK), "a", "b"
    )
    local_components = materialize(_merge_within_partitions(partitioned, iteration))
    parent_sql = f"min_by(component, {_priority('component', iteration)}) AS parent"
    parents = materialize(local_components.groupBy("node").agg(expr(parent_sql)))
    contracted_edges = lookup_join(local_components, parents, ["node"]).selectExpr(
        "component AS a", "parent AS b"
    )
    parent_components = connected_components(
        contracted_edges.filter("a != b").distinct(), iteration + 1
    )
    labelled = lookup_join(
        parents,
        parent_components.withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return materialize(
        labelled.selectExpr("node", "coalesce(component, parent) AS component")
    )


def _priority(node_col: str, iteration: int) -> str:
    return f"xxhash64({iteration}, {node_col})"


def _merge_within_partitions(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-priority node in its partition-local component."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_local_components(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[endpoints.indices] = np.concatenate(
            [table["a_priority"], table["b_priority"]]
        )
        order = np.argsort(priority)
        a, b = np.split(np.argsort(order)[endpoints.indices], 2)
        root = np.arange(len(order))
        # Union-find: attach each edge's higher root to its lower root, then compress paths.
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(order)
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    node_type = edges.schema["a"].dataType.simpleString()
    with_priorities = edges.selectExpr(
        "a",
        "b",
        *[
            f"{_priority(endpoint, iteration)} AS {endpoint}_priority"
            for endpoint in "ab"
        ],
    )
    return with_priorities.mapInArrow(
        find_local_components, f"node {node_type}, component {node_type}"
    )

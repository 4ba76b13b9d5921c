"""Exact DBSCAN over a ``BoxIndex``, for data with too many dimensions for a grid.

Each step runs within blocks first, and only unresolved queries are shuffled to other blocks.
Neighbour counting stops once a site is known to be core. Each core site is labelled with its known
connected component and skips boxes with the same label. A few representatives from each block query
the other blocks first, which merges a dense region under one label. Its remaining sites then need
no shuffle, and its neighbour pairs are never enumerated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabsift.functions.sqltext import double
from tabsift.operators.box_index import BoxIndex, Work, per_block
from tabsift.operators.box_tree import BoxTree, QueryBatch
from tabsift.operators.columns import with_sql
from tabsift.operators.components import connected_components
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import number_rows
from tabsift.workspace import materialize

# Representatives are only an optimization: afterwards, every site still searches everything it is
# not yet connected to.
_SITES_PER_REPRESENTATIVE = 64


def label_sites(index: BoxIndex, eps: float, min_samples: int) -> DataFrame:
    """Return ``x``, ``is_core`` and ``cluster_id`` (null for noise) for each site.

    Indexed sites must have a ``weight`` (row count) and the ``first_key`` of their rows.
    """
    sites = with_sql(index.points, {"limit": double(eps * eps)})
    non_core = materialize(_find_non_core_sites(index, sites, min_samples))
    core_index = _cluster_core_sites(
        sites.join(non_core.selectExpr("query AS id"), "id", "left_anti"), index
    )

    first_keys = core_index.points.groupBy("label").agg(
        F.min("first_key").alias("first_key")
    )
    clusters = number_rows(
        first_keys, ["first_key", "label"], "cluster_id", start=0
    ).drop("first_key")
    neighbour_labels = core_index.visit(
        core_index.route(non_core), _find_neighbour_labels, "query long, label long"
    )
    candidate_clusters = lookup_join(materialize(neighbour_labels), clusters, ["label"])
    assignments = candidate_clusters.groupBy("query").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    return (
        lookup_join(core_index.points, clusters, ["label"])
        .selectExpr("x", "true AS is_core", "cluster_id")
        .union(
            non_core.join(assignments, "query", "left").selectExpr(
                "x", "false", "cluster_id"
            )
        )
    )


def _find_non_core_sites(
    index: BoxIndex, sites: DataFrame, min_samples: int
) -> DataFrame:
    """Return a query for each site with fewer than ``min_samples`` rows within its radius."""

    def sum_neighbour_weights(asked: pa.Table, stored: pa.Table) -> pa.Table:
        totals = BoxTree(stored).weigh(QueryBatch(asked), min_samples)
        return asked.set_column(asked.column_names.index("weight"), "weight", [totals])

    locally_sparse = _apply_per_block(sites, sum_neighbour_weights).filter(
        col("weight") < min_samples
    )
    candidates = locally_sparse.selectExpr(
        "id AS query", "x", "limit", "block AS home", "weight"
    )
    if not index.is_one_block:
        candidates = materialize(candidates)
        remote_weights = index.visit(
            index.route(candidates), sum_neighbour_weights, "query long, weight long"
        )
        remote_totals = remote_weights.groupBy("query").agg(
            F.sum("weight").alias("more")
        )
        candidates = candidates.join(remote_totals, "query", "left").filter(
            f"weight + nvl(more, 0) < {min_samples}"
        )
    return candidates.select("query", "x", "limit")


def _cluster_core_sites(core_sites: DataFrame, index: BoxIndex) -> BoxIndex:
    """Return an index of the core sites, each with a ``label`` identifying its cluster."""
    labelled = _apply_per_block(core_sites.withColumn("label", col("id")), _relabel)
    index = index.with_points(materialize(labelled))
    is_representative = (
        f"id = label OR pmod(xxhash64(id), {_SITES_PER_REPRESENTATIVE}) = 0"
    )
    for predicate in () if index.is_one_block else (is_representative, "true"):
        sites = index.points.filter(predicate)
        queries = sites.selectExpr(
            "id AS query", "x", "limit", "label", "block AS home"
        )
        links = index.visit(index.route(queries), _find_cluster_links, "a long, b long")
        label_mapping = connected_components(links.distinct()).toDF("label", "merged")
        relabelled = lookup_join(index.points, label_mapping, ["label"], "left")
        relabelled = with_sql(relabelled, {"label": "coalesce(merged, label)"}).drop(
            "merged"
        )
        index = index.with_points(materialize(relabelled))
    return index


def _apply_per_block(sites: DataFrame, func: Work) -> DataFrame:
    """Apply ``func`` to each block, passing its sites as both the queries and the stored points."""
    return per_block(sites, lambda block: func(block, block), sites.schema)


def _relabel(asked: pa.Table, stored: pa.Table) -> pa.Table:
    labels, roots = BoxTree(stored).link(QueryBatch(asked))
    merged_labels = roots[np.searchsorted(labels, asked["label"])]
    return asked.set_column(asked.column_names.index("label"), "label", [merged_labels])


def _find_cluster_links(asked: pa.Table, stored: pa.Table) -> pa.Table:
    labels, roots = BoxTree(stored).link(QueryBatch(asked))
    return pa.table({"a": labels, "b": roots}).filter(labels != roots)


def _find_neighbour_labels(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """Return (query, label) pairs. The result is small, as non-core sites have few neighbours."""
    query_indices, labels = BoxTree(stored).within(QueryBatch(asked), "label")
    return pa.table({"query": asked["query"].take(query_indices), "label": labels})

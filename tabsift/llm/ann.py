"""Approximate maximum inner product search with learned partitions.

A router assigns each row to one partition. Each query probes its top-ranked partitions and is
scored exactly against their rows. The probe count is tuned empirically: a sample of queries is
searched by brute force, and the count is increased until the target recall is reached.
Large partitions and large query sets are both split into blocks to bound the work per task.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tabsift.llm.partition_router import Router, RouterTree
from tabsift.llm.rows import sample_by_hash
from tabsift.llm.tasks import Batches, map_arrays, map_batches, iter_slices
from tabsift.llm.vectors import (
    to_matrix,
    select_valid_vectors,
    l2_normalize,
    filter_by_dimension,
    paired_dot_products,
)
from tabsift.operators.joins import union_all
from tabsift.workspace import materialize, get_shuffle_partitions

BLOCK_ROWS = 8_192
_SCORES_PER_BATCH = 2**20
_SAMPLES_PER_PARTITION = 32
_NEIGHBOUR_SCHEMA = "query_id long, id long, score double, part int"


class ProbeConfig(NamedTuple):
    """The number of partitions to probe per query, and the recall measured at that setting."""

    probes: int
    recall: float


@dataclass(frozen=True)
class PartitionIndex:
    """An ANN index with one sub-index per dimension, as only equal-length vectors are comparable."""

    by_length: dict[int, "_Partitions"]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector_col: str = "embedding",
        sample_size: int = 16_384,
        seed: int = 0,
    ) -> Self:
        """Fit a router on at most ``sample_size`` rows per vector dimension, and index all rows.

        The partition count is ``sqrt(n_rows) / 2``, provided that leaves 32 sampled rows per
        partition. Beyond that, partition size is held constant by splitting each partition with a
        router fitted on its own sample. Rows with a null key or a null, zero or non-finite vector
        are excluded. Empty input gives an index that returns no matches. Other columns are not read.
        """
        valid_df, dim_counts = select_valid_vectors(df, key, vector_col)
        valid_df = valid_df.filter("id IS NOT NULL").withColumn(
            "id", col("id").cast("long")
        )
        build = partial(_Partitions.build, sample_size=sample_size, seed=seed)
        return cls(
            {
                dim: build(filter_by_dimension(valid_df, dim), n)
                for dim, n in dim_counts.items()
            }
        )

    @property
    def rows(self) -> DataFrame:
        """All indexed rows, with columns ``id``, ``vector`` and ``part``."""
        return union_all(index.rows for index in self.by_length.values())

    @property
    def sizes(self) -> np.ndarray:
        """The number of rows in each partition."""
        return np.concatenate([index.sizes for index in self.by_length.values()])

    def tune(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 512
    ) -> ProbeConfig:
        """Find the fewest probes that reach ``recall`` on a query sample, relative to exact search.

        The reported recall is measured on a holdout sample if there are enough queries for one.
        """
        configs = [
            index.tune(filter_by_dimension(queries, dim), k, recall, sample_size)
            for dim, index in self.by_length.items()
        ]
        return ProbeConfig(
            max(cfg.probes for cfg in configs), min(cfg.recall for cfg in configs)
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``id`` and ``score``.

        Queries have ``id`` and ``vector`` columns, like ``rows``, and are deduplicated by id,
        keeping the minimum vector. Rows with the query's own id are excluded, ties are broken by
        ascending id, and duplicate rows are ranked separately. A query probes additional
        partitions if its first ``probes`` partitions contain too few rows.
        """
        deduped_df = queries.groupBy(col("id").cast("long")).agg(
            F.min("vector").alias("vector")
        )
        return union_all(
            index.search(filter_by_dimension(deduped_df, dim), k, probes)
            for dim, index in self.by_length.items()
        )


@dataclass(frozen=True)
class _Partitions:
    """Sub-index for one dimension: the router, ``rows`` with their ``part``, and partition sizes."""

    router: Router | RouterTree
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls, valid_df: DataFrame, n_rows: int, sample_size: int, seed: int
    ) -> Self:
        sample = _sample_vectors(valid_df, sample_size, seed)["vector"]
        normalized = l2_normalize(to_matrix(sample)) if len(sample) else np.ones((1, 1))
        target_parts = math.isqrt(n_rows) // 2
        max_parts = max(len(normalized) // _SAMPLES_PER_PARTITION, 1)
        index = cls._placed(
            valid_df, Router.fit(normalized, max(min(target_parts, max_parts), 1), seed)
        )
        if target_parts <= max_parts or len(normalized) < sample_size:
            return index
        inner_routers = index._inner_routers(4 * max_parts, sample_size, seed)
        return cls._placed(valid_df, RouterTree(index.router, inner_routers))

    def _inner_routers(
        self, target_rows: int, sample_size: int, seed: int
    ) -> list[Router]:
        """Fit a router per partition on executors, for sub-partitions of about ``target_rows``."""
        sizes = self.sizes
        n_sampled = np.minimum(
            sizes * min(_SAMPLES_PER_PARTITION / target_rows, 1), sample_size
        )

        def fit_router(sample: pa.Table) -> pa.Table:
            normalized = l2_normalize(to_matrix(sample.sort_by("draw")["vector"]))
            router = Router.fit(
                normalized, max(len(normalized) // _SAMPLES_PER_PARTITION, 1), seed
            )
            return sample.select(["part"])[:1].append_column(
                "router", [[pickle.dumps(router)]]
            )

        hashed_df = self.rows.withColumn("draw", xxhash64(lit(seed), "id", "vector"))
        sample_df = hashed_df.filter(
            pmod("draw", _lookup_by_partition(sizes)) < _lookup_by_partition(n_sampled)
        ).distinct()
        grouped = sample_df.repartition(len(sizes), "part").groupBy("part")
        pickled = dict(
            grouped.applyInArrow(fit_router, "part int, router binary").collect()
        )
        n_inputs = len(self.router.hidden)
        noop_router = Router(np.zeros((n_inputs, 0)), np.zeros((n_inputs, 1)))
        return [
            pickle.loads(pickled[i]) if i in pickled else noop_router
            for i in range(len(sizes))
        ]

    @classmethod
    def _placed(cls, valid_df: DataFrame, router: Router | RouterTree) -> Self:
        def assign_partitions(vectors: pa.Array) -> pa.Array:
            return pa.array(router.home(l2_normalize(to_matrix(vectors))))

        assigned_df = valid_df.withColumn(
            "part", map_arrays(col("vector"), lambda: assign_partitions, "int")
        )
        assigned_df = materialize(assigned_df)
        return cls(
            router, assigned_df, _count_by_partition(assigned_df, router.n_parts)
        )

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> ProbeConfig:
        sample = _sample_vectors(queries.select("id", "vector"), 2 * sample_size)
        if not sample.num_rows:
            return ProbeConfig(1, 1.0)

        def search_exact(batches: Batches) -> Iterator[dict]:
            top_k = None
            for block in (
                block for batch in batches for block in iter_slices(batch, 4 * 2**20)
            ):
                matches = _find_nearest_neighbours(sample, pa.table(block), k)
                top_k = (
                    matches
                    if top_k is None
                    else _best(pa.concat_tables([top_k, matches]), k)
                )
            if top_k is not None:
                yield top_k.to_pydict()

        ground_truth = _top_k_per_query(
            map_batches(self.rows, search_exact, _NEIGHBOUR_SCHEMA), k
        ).toArrow()
        if not ground_truth.num_rows:
            return ProbeConfig(1, 1.0)
        row_by_id = {
            query_id: row for row, query_id in enumerate(sample["id"].to_pylist())
        }
        query_idx = np.array(
            [row_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()]
        )
        part_ranks = ground_truth["part"].to_numpy().copy()
        is_holdout = query_idx >= sample_size
        for row, ranking in enumerate(_rank_partitions(self.router, sample["vector"])):
            part_ranks[query_idx == row] = np.argsort(ranking)[
                part_ranks[query_idx == row]
            ]
        tune_ranks = part_ranks if is_holdout.all() else part_ranks[~is_holdout]
        probes = (
            int(
                np.argmax(
                    np.cumsum(np.bincount(tune_ranks)) / len(tune_ranks) >= recall
                )
            )
            + 1
        )
        eval_ranks = part_ranks[is_holdout] if is_holdout.any() else part_ranks
        return ProbeConfig(probes, float(np.mean(eval_ranks < probes)))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        router, sizes = self.router, self.sizes

        def select_partitions(ranking: np.ndarray) -> np.ndarray:
            row_counts = sizes[ranking]
            probe_mask = (np.arange(len(sizes)) < probes) | (
                row_counts.cumsum() - row_counts <= k
            )
            return ranking[probe_mask & (row_counts > 0)].astype(np.int32)

        def route(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(select_partitions, _rank_partitions(router, vectors)),
                pa.list_(pa.int32()),
            )

        parts = map_arrays(col("vector"), lambda: route, "array<int>")
        routed_df = materialize(queries.withColumn("parts", parts))
        probes_df = routed_df.select("id", "vector", explode("parts").alias("part"))
        block_counts = {
            "row_block": _partition_block_count(sizes),
            "query_block": _partition_block_count(
                _count_by_partition(probes_df, len(sizes))
            ),
        }

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            return (
                df.withColumn(
                    salt_col, pmod(xxhash64("id", "vector"), block_counts[salt_col])
                )
                .withColumn(
                    replica_col,
                    explode(sequence(lit(0), block_counts[replica_col] - 1)),
                )
                .repartition(
                    get_shuffle_partitions(df.sparkSession), "part", *block_counts
                )
                .groupBy("part", *block_counts)
            )

        tiles = group_by_tile(probes_df, "query_block", "row_block").cogroup(
            group_by_tile(self.rows, "row_block", "query_block")
        )
        candidates = tiles.applyInArrow(
            lambda query_block, row_block: _find_nearest_neighbours(
                query_block, row_block, k
            ),
            _NEIGHBOUR_SCHEMA,
        )
        return _top_k_per_query(candidates, k).select("query_id", "rank", "id", "score")


def _sample_vectors(df: DataFrame, size: int, seed: int = 0) -> pa.Table:
    return sample_by_hash(df, xxhash64(lit(seed), "id", "vector"), size).toArrow()


def _count_by_partition(df: DataFrame, n_parts: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(n_parts)])


def _partition_block_count(counts: np.ndarray) -> Column:
    return _lookup_by_partition(np.maximum(np.ceil(counts / BLOCK_ROWS), 1))


def _lookup_by_partition(values: np.ndarray) -> Column:
    return from_json(lit(str(values.astype(int).tolist())), "array<long>")[col("part")]


def _rank_partitions(
    router: Router | RouterTree, vectors: pa.Array
) -> Iterator[np.ndarray]:
    """Yield all partition ids for each vector, ordered from most to least likely."""
    normalized = l2_normalize(to_matrix(vectors))
    batch_size = max(_SCORES_PER_BATCH // router.n_parts, 1)
    for start in range(0, len(normalized), batch_size):
        yield from router.ranking(normalized[start : start + batch_size])


def _top_k_per_query(df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies the limit per task before shuffling."""
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return df.withColumn("rank", row_number().over(score_window)).filter(
        col("rank") <= k
    )


def _find_nearest_neighbours(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Find the exact top ``k`` matches in a block of rows for each query in a query block."""
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    parts = rows["part"].to_numpy()

    def to_table(
        query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "id": ids[row_idx],
                "score": scores,
                "part": parts[row_idx],
            }
        )

    if not len(query_ids) or not len(ids):
        return to_table(np.empty(0, int), np.empty(0, int), np.empty(0))
    query_matrix = to_matrix(queries["vector"])
    row_matrix = to_matrix(rows["vector"])
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()
    results = []
    batch_size = max(_SCORES_PER_BATCH // len(ids), 1)
    kth = -min(k, len(ids))
    for start in range(0, len(query_matrix), batch_size):
        batch = slice(start, start + batch_size)
        non_self_mask = query_ids[batch, None] != ids
        approx_scores = np.where(
            non_self_mask, query_matrix[batch] @ row_matrix.T, -np.inf
        )
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[batch]
        i, j = np.nonzero((approx_scores >= threshold[:, None]) & non_self_mask)
        results.append(
            _best(
                to_table(
                    i + start,
                    j,
                    paired_dot_products(query_matrix, i + start, row_matrix, j),
                ),
                k,
            )
        )
    return pa.concat_tables(results)


def _best(candidates: pa.Table, k: int) -> pa.Table:
    order = np.lexsort(
        (candidates["id"], np.negative(candidates["score"]), candidates["query_id"])
    )
    query_ids = candidates["query_id"].to_numpy()[order]
    return candidates.take(
        order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
    )

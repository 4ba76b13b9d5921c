"""Near-duplicate vector detection: lattice LSH candidates, verified by exact cosine similarity.

Identical vectors are first deduplicated into one weighted node. Each node is then hashed to its
lattice cells, and oversized cells are split into tiles of bounded size, so that no task holds a
whole group of near duplicates. A tile emits a count and one link per node, never all pairs. A pair
that shares several cells is counted only in the one with the smallest id.

A vector hashes to many cells and usually has no near duplicate in any of them. So only a 256-bit
SimHash sketch is shuffled at first, regardless of dimension, and the full vector is joined in only
for tiles where its sketch has a match.

The largest groups skip pairwise comparison. Vectors within half the threshold angle of an oversized
cell's centroid form a clique by the triangle inequality, so their links are simply counted.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
)

from tabsift.functions.sqltext import as_column
from tabsift.llm.groups import assign_component_ids
from tabsift.llm.lattice import LatticeHash
from tabsift.llm.rows import join_by_row_key, row_key
from tabsift.llm.tasks import (
    Batches,
    to_list_array,
    map_arrays,
    map_batches,
    iter_sorted_groups,
)
from tabsift.llm.vectors import (
    to_matrix,
    select_valid_vectors,
    l2_normalize,
    filter_by_dimension,
    paired_dot_products,
)
from tabsift.operators.box_tree import find_component_roots
from tabsift.operators.joins import lookup_join, union_all
from tabsift.workspace import materialize, get_shuffle_partitions

SLICE_ROWS = 512

# Number of largest cells to search for cliques. All other pairs are compared in tiles.
_CLIQUE_CENTRES = 512
_NO_CLIQUE = -1
_ROUNDING_TOLERANCE = 1e-9
_SKETCH_BITS = 256
_TILE_KEYS = ("cell", "low", "high")
_CANDIDATE_COLUMNS = (*_TILE_KEYS, "slice", "node")
_LINK_COLUMNS = ("node", "root", "n_links")
_ROWS_PER_BATCH = 2**14


def find_near_duplicate_vectors(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.9,
    recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the key, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the row's connected component, and ``kept`` is true when
    that is the row's own key.

    Pairs below ``min_cosine`` are never linked. Pairs at the threshold are found with probability
    ``recall``, and more similar pairs almost always. Only vectors of the same dimension are linked;
    null, zero and non-finite vectors never are. Duplicate rows link to each other. A null key is
    never used as a component id, and its row is not ``kept``. Empty input returns no rows, and
    other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    valid_df, dimension_counts = select_valid_vectors(df, key, vector)
    nodes = materialize(
        valid_df.groupBy("vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("key", row_key("vector", size("vector")))
        .withColumn("node", monotonically_increasing_id())
    )

    def find_links_for_dimension(dimension: int) -> DataFrame:
        hasher = LatticeHash.tuned(
            dimension_counts[dimension], min_cosine, recall, seed
        )
        linker = _SimilarityLinker(hasher, hasher.projection(dimension), min_cosine)
        return materialize(linker.links(filter_by_dimension(nodes, dimension)))

    links = union_all(map(find_links_for_dimension, dimension_counts))
    edges = links.selectExpr("node AS a", "root AS b").filter("a != b")
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    vector_stats = (
        nodes.join(link_counts, "node", "left")
        .join(assign_component_ids(nodes, edges), "node", "left")
        .filter("copies > 1 OR n_links > 0")
        .selectExpr(
            "key",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
    )
    joined_df, stats = join_by_row_key(
        df, [vector, size(as_column(vector))], materialize(vector_stats)
    )
    row_id = as_column(key)
    component_id = coalesce(stats["component_id"], as_column(key))
    return joined_df.select(
        row_id,
        coalesce(stats["n_links"], lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(row_id == component_id, lit(False)).alias("kept"),
    )


@dataclass(frozen=True)
class _SimilarityLinker:
    hashing: LatticeHash
    projection: np.ndarray
    min_cosine: float

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return rows of a ``node``, a ``root`` it is connected to and a partial link count."""
        nodes = nodes.select(
            "node", "copies", "vector", self._clique(nodes).alias("clique")
        )
        nodes = materialize(nodes)
        sketches = self._in_cells(nodes.withColumn("sketch", self._sketch()))
        tiles = _replicate_to_tiles(sketches.select("node", "clique", "sketch", "cell"))
        candidates = _apply_per_tile(tiles, self._suspects, _CANDIDATE_COLUMNS)
        verified_links = _apply_per_tile(
            candidates.join(nodes.hint("merge"), "node"), self._compare, _LINK_COLUMNS
        )

        members = nodes.drop("vector").filter(col("clique") != _NO_CLIQUE)
        cliques = members.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
        clique_links = members.join(broadcast(cliques), "clique")
        all_links = verified_links.union(
            clique_links.selectExpr("node", "root", "size - copies")
        )
        return all_links.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))

    def _in_cells(self, nodes: DataFrame) -> DataFrame:
        def hash_to_cells(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                self.hashing.cells(l2_normalize(to_matrix(vectors)), self.projection)
            )

        cells = map_arrays(col("vector"), lambda: hash_to_cells, "array<long>")
        return nodes.withColumn("cell", explode(cells))

    def _clique(self, nodes: DataFrame) -> Column:
        """Return the index of the first centroid within half the threshold angle of each node."""
        centroids = self._centres(self._in_cells(nodes))
        min_centroid_cosine = (
            math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        if not len(centroids):
            return lit(_NO_CLIQUE)

        def assign_cliques(vectors: pa.Array) -> pa.Array:
            is_near = (
                l2_normalize(to_matrix(vectors)) @ centroids.T >= min_centroid_cosine
            )
            return pa.array(
                np.where(is_near.any(axis=1), is_near.argmax(axis=1), _NO_CLIQUE),
                pa.int32(),
            )

        return map_arrays(col("vector"), lambda: assign_cliques, "int")

    def _centres(self, node_cells: DataFrame) -> np.ndarray:
        """Return the unit-length centroids of the largest cells, in descending order of size."""
        cell_sizes = (
            node_cells.groupBy("cell").count().filter(col("count") > SLICE_ROWS)
        )
        largest_cells = materialize(
            cell_sizes.orderBy(desc("count"), "cell").limit(_CLIQUE_CENTRES)
        )
        if largest_cells.isEmpty():
            return np.empty(0)
        mean = Summarizer.mean(array_to_vector("vector")).alias("mean")
        cell_means = (
            node_cells.join(broadcast(largest_cells), "cell")
            .groupBy("count", "cell")
            .agg(mean)
        )
        sorted_rows = sorted(
            cell_means.collect(), key=lambda row: (-row["count"], row.cell)
        )
        return l2_normalize(np.stack([row.mean.toArray() for row in sorted_rows]))

    def _sketch(self) -> Column:
        """Compute a SimHash sketch with one sign bit per random hyperplane (Charikar 2002)."""
        rng = np.random.default_rng([self.hashing.seed, _SKETCH_BITS, 0])
        normals = rng.normal(size=(len(self.projection) - 1, _SKETCH_BITS))

        def compute_simhash(vectors: pa.Array) -> pa.Array:
            sign_bits = l2_normalize(to_matrix(vectors)) @ normals > 0
            return to_list_array(np.packbits(sign_bits, axis=1).view(np.int64))

        return map_arrays(col("vector"), lambda: compute_simhash, "array<long>")

    def _suspects(self, tile: dict[str, np.ndarray]) -> np.ndarray:
        """Select candidate rows by sketch Hamming distance. Misses one similar pair in a million."""
        mismatch_prob = math.acos(self.min_cosine) / math.pi
        max_distance = (
            _SKETCH_BITS * mismatch_prob
            + 5 * math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
            + 2
        )
        left, right = (
            np.flatnonzero(tile["slice"] == tile[side]) for side in ("low", "high")
        )
        distances = np.zeros((len(left), len(right)), np.uint16)
        for bits in tile["sketch"].view(np.uint64).T:
            distances += np.bitwise_count(bits[left, None] ^ bits[right])
        group_ids = np.where(
            tile["clique"] == _NO_CLIQUE, ~tile["node"], tile["clique"]
        )
        is_candidate = (distances <= max_distance) & (
            group_ids[left, None] != group_ids[right]
        )
        indices = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return np.array([tile[name][indices] for name in _CANDIDATE_COLUMNS])

    def _compare(self, tile: dict[str, np.ndarray]) -> np.ndarray:
        """Compare a cell slice with another or itself, returning nodes, roots and link counts."""
        a, b = self._linked_pairs(tile)
        if not len(a):
            return np.empty((3, 0), np.int64)
        nodes, copies = tile["node"], tile["copies"]
        counts = np.bincount(
            np.r_[a, b], np.r_[copies[b], copies[a]], len(nodes)
        ).astype(np.int64)
        return np.stack([nodes, nodes[find_component_roots(len(nodes), a, b)], counts])[
            :, counts > 0
        ]

    def _linked_pairs(
        self, tile: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile's similar row pairs, except those counted in a clique or another cell."""
        cell, low, high = (tile[name][0] for name in _TILE_KEYS)
        unit_vectors = l2_normalize(tile["vector"].astype(np.float64))
        cliques = tile["clique"]
        left = np.flatnonzero(tile["slice"] == low)
        right = np.flatnonzero(tile["slice"] == high)
        cosines = unit_vectors[left] @ unit_vectors[right].T
        a, b = np.nonzero(cosines >= self.min_cosine - _ROUNDING_TOLERANCE)
        cosines, a, b = cosines[a, b], left[a], right[b]
        is_new = ((a < b) | (low != high)) & (
            (cliques[a] != cliques[b]) | (cliques[a] == _NO_CLIQUE)
        )
        if not is_new.any():
            return a[is_new], b[is_new]

        borderline = np.flatnonzero(cosines < self.min_cosine + _ROUNDING_TOLERANCE)
        if len(borderline):
            cosines[borderline] = paired_dot_products(
                unit_vectors, a[borderline], unit_vectors, b[borderline]
            )
        a, b = (side[is_new & (cosines >= self.min_cosine)] for side in (a, b))
        is_paired = np.bincount(np.r_[a, b], minlength=len(unit_vectors)) > 0
        cells = self.hashing.cells(unit_vectors[is_paired], self.projection)
        row_indices = is_paired.cumsum() - 1
        is_first_cell = ~_share_earlier_cell(
            cells, row_indices[a], row_indices[b], cell
        )
        return a[is_first_cell], b[is_first_cell]


def _replicate_to_tiles(node_cells: DataFrame) -> DataFrame:
    """Replicate each row to every tile ``(low, high)`` that includes its ``slice`` of the cell.

    A cell's largest clique occupies the last slices, which are never paired with each other.
    """
    largest_clique = expr(
        f"max(struct(IF(clique = {_NO_CLIQUE}, 0, count) AS size, clique)) AS largest"
    )
    oversized_cells = (
        node_cells.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("size"), largest_clique)
        .filter(col("size") > SLICE_ROWS)
        .selectExpr(
            "cell",
            f"nullif(largest.clique, {_NO_CLIQUE}) AS largest",
            f"ceil((size - largest.size) / {SLICE_ROWS}) AS loose",
            f"ceil(largest.size / {SLICE_ROWS}) AS tight",
        )
    )
    slice_expr = (
        "IF(clique = largest, loose + pmod(hash(node), tight), pmod(hash(node), loose))"
    )
    return (
        lookup_join(node_cells, materialize(oversized_cells), ["cell"], "left")
        .fillna({"loose": 1, "tight": 0})
        .selectExpr(
            "*",
            f"{slice_expr} AS slice",
            "IF(clique = largest, loose, loose + tight) AS met",
        )
        .filter("met > 0")
        .withColumn("other", expr("explode(sequence(0, met - 1))"))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .select(*node_cells.columns, "slice", "low", "high")
    )


def _apply_per_tile(
    df: DataFrame,
    func: Callable[[dict[str, np.ndarray]], np.ndarray],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each tile with at least two rows, returning ``columns`` as longs."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        results = [np.empty((len(columns), 0), np.int64)]
        buffer_size = 0
        for tile in iter_sorted_groups(batches, _TILE_KEYS, min_rows=2):
            results.append(func(tile))
            if (
                buffer_size := buffer_size + 1 + results[-1].shape[1]
            ) >= _ROWS_PER_BATCH:
                yield dict(zip(columns, np.hstack(results)))
                results, buffer_size = results[:1], 0
        yield dict(zip(columns, np.hstack(results)))

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
    )
    schema = ", ".join(f"{name} long" for name in columns)
    return map_batches(
        partitioned_df.sortWithinPartitions(*_TILE_KEYS), process_partition, schema
    )


def _share_earlier_cell(
    cells: np.ndarray, a: np.ndarray, b: np.ndarray, cell: int
) -> np.ndarray:
    """Return whether each pair of rows in ``cells`` shares a cell id smaller than ``cell``."""
    cell_ids, counts = np.unique(cells[cells < cell], return_counts=True)
    has_shared_cell = np.zeros(len(a), bool)
    cell_ids = cell_ids[counts > 1]
    for batch in np.split(cell_ids, range(64, len(cell_ids), 64)):
        flags = np.isin(cells, batch) << np.searchsorted(batch, cells).astype(np.uint64)
        bitmasks = np.bitwise_or.reduce(flags, axis=1)
        has_shared_cell |= bitmasks[a] & bitmasks[b] != 0
    return has_shared_cell

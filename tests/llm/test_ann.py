import json
import math

import numpy as np
import pytest

from tabsift.llm import ann
from tabsift.llm.ann import PartitionIndex
from tabsift.llm.jobs import nearest_embeddings
from tabsift.llm.partition_router import partition_graph, build_neighbour_graph
from tabsift.llm.vectors import l2_normalize
from tests.support import assert_rows_equal, read_pandas, get_sample_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(4)
    points = rng.normal(rng.normal(size=(30, 16))[rng.integers(30, size=3_000)], 0.3)
    return l2_normalize(points) * rng.uniform(0.9, 1.1, (3_000, 1))


def compute_recall(result, vectors, k):
    hits = 0
    for query_id, rows in result.groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        rows = rows.sort_values("rank")
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, scores[rows.iloc[:, 2]], rtol=1e-12)
        hits += len(set(rows.iloc[:, 2]) & set(np.argsort(-scores)[:k]))
    return hits / len(result)


def test_partitions_are_balanced_with_low_edge_cut(clustered):
    unit_vectors = l2_normalize(clustered)
    neighbours = build_neighbour_graph(unit_vectors)
    partition_ids = partition_graph(
        unit_vectors, neighbours, 12, np.random.default_rng(0)
    )
    assert set(np.bincount(partition_ids)) == {250}
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.2


def test_clustered_vectors_reach_recall_with_few_probes_and_small_blocks(
    frame, clustered, monkeypatch
):
    df = frame(VECTORS_SCHEMA, list(enumerate(clustered.tolist())))
    index = PartitionIndex.build(df, sample_size=1_500)
    queries = index.rows.where("id % 10 = 0")
    tuning = index.tune(queries, 10, sample_size=100)
    assert index.sizes.sum() == len(clustered) and tuning.probes <= len(index.sizes) / 5
    monkeypatch.setattr(ann, "BLOCK_ROWS", 20)
    result = index.search(queries, 10, tuning.probes).toPandas()
    assert len(result) == 3_000 and compute_recall(result, clustered, 10) > 0.9


def test_two_level_index_limits_rows_scored_per_query(frame):
    rng = np.random.default_rng(5)
    points = l2_normalize(
        rng.normal(rng.normal(size=(200, 8))[rng.integers(200, size=8_000)], 0.1)
    )
    index = PartitionIndex.build(
        frame(VECTORS_SCHEMA, list(enumerate(points.tolist()))), sample_size=512
    )
    tuning = index.tune(index.rows.where("id % 20 = 0"), 10)
    assert index.sizes.sum() == len(points) and index.sizes.mean() == pytest.approx(
        64, rel=0.2
    )
    assert tuning.probes * index.sizes.mean() < 200
    result = index.search(index.rows.where("id % 20 = 1"), 10, tuning.probes).toPandas()
    assert compute_recall(result, points, 10) > 0.9


def test_recall_on_sample_data(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.1")
    embeddings = read_pandas(sample_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    result = nearest_embeddings(spark, sample_dir, str(tmp_path)).toPandas()
    assert set(result.query_id) == set(range(0, len(vectors), 20))
    report = json.loads((tmp_path / "probing.json").read_text())
    assert compute_recall(result, vectors, 20) == pytest.approx(report["recall"])
    assert report["recall"] >= 0.95 and report["probes"] < report["partitions"]


def test_handles_edge_case_rows_and_ties(frame):
    invalid = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [],
        [1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    df = frame(VECTORS_SCHEMA, [*rows, (None, [9.0, 9.0]), *enumerate(invalid, 10)])
    index = PartitionIndex.build(df.selectExpr("*", "0 AS part", "0 AS id"))
    result = index.search(index.rows.where("id = 1"), 20, probes=1)
    assert_rows_equal(result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_vectors_of_different_dimensions_are_searched_separately(frame):
    rows = [(20, [1.0, 2.0]), (21, [1.0, 2.0]), *[(i, [1.0, 0.0, i]) for i in range(3)]]
    index = PartitionIndex.build(frame(VECTORS_SCHEMA, rows))
    queries = index.rows.where("id % 20 = 0")
    result = index.search(queries, 20, index.tune(queries, 20).probes)
    assert_rows_equal(result, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (20, 1, 21, 5.0)])


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(frame, clustered):
    vectors = np.vstack([clustered[:400], np.tile(2 * clustered[0], (200, 1))])
    index = PartitionIndex.build(
        frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    )
    result = (
        index.search(index.rows.where("id = 402"), 450, probes=1)
        .orderBy("rank")
        .collect()
    )
    assert len(result) == 450 and [row.id for row in result[:4]] == [400, 401, 403, 404]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(frame, rows):
    index = PartitionIndex.build(frame(VECTORS_SCHEMA, rows))
    assert index.search(index.rows, 5, index.tune(index.rows, 5).probes).isEmpty()

import math
from unittest import mock

import numpy as np

from tabsift.llm import embedding_dedup
from tabsift.llm.embedding_dedup import find_near_duplicate_vectors
from tabsift.llm.jobs import embedding_groups
from tabsift.llm.lattice import LatticeHash, e8_neighbours, nearest_e8_points
from tabsift.llm.tasks import map_batches
from tabsift.llm.vectors import l2_normalize
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows_equal, read_pandas

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def deduplicate_brute_force(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = find_connected_components(range(len(vectors)), adjacency)
    return [
        (key, int(adjacency[key].sum()) - 1, label, key == label)
        for key, label in enumerate(components)
    ]


def make_pairs_with_cosine(cosine, n_pairs, rng):
    first, other = (l2_normalize(rng.normal(size=(n_pairs, 64))) for _ in range(2))
    orthogonal = l2_normalize(
        other - first * (first * other).sum(axis=1, keepdims=True)
    )
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def test_points_decode_to_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    offsets = e8_neighbours()
    nearest = nearest_e8_points(points)
    assert (
        len(np.unique(offsets, axis=0)) == 240 and ((offsets**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ offsets.T <= 1).all()


def test_tuned_hash_maintains_recall_across_dataset_sizes():
    first, second = make_pairs_with_cosine(0.9, 1_000, np.random.default_rng(1))
    for n_rows in (100, 10**6, 10**9):
        hasher = LatticeHash.tuned(n_rows, 0.9, recall=0.95)
        a, b = (
            hasher.cells(vectors, hasher.projection(64)) for vectors in (first, second)
        )
        assert np.mean([np.isin(x, y).any() for x, y in zip(a, b)]) > 0.92
    assert np.mean([np.isin(x, y).any() for x, y in zip(a, b[1:])]) < 0.002


def test_links_only_pairs_above_similarity_threshold(frame):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9001, 300, rng),
            *make_pairs_with_cosine(0.8999, 300, rng),
        ]
    )
    result = find_near_duplicate_vectors(
        frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    ).toPandas()
    assert result.n_links.max() == 1 and not result.n_links[result.vec_id >= 600].any()
    assert result.n_links[result.vec_id < 600].mean() > 0.92


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark):
    embedding_sql = (
        "transform(sequence(1, 16), i -> hash(id, i) / 2e9 + IF(id % 3 = 0, 20, 0))"
    )
    df = spark.range(30_000).selectExpr("id AS vec_id", f"{embedding_sql} AS embedding")
    with mock.patch.object(embedding_dedup, "map_batches", wraps=map_batches) as spy:
        result = find_near_duplicate_vectors(df).where("vec_id % 3 = 0")
    assert result.where("n_links < 9999 OR component_id != 0").isEmpty()
    hasher = LatticeHash.tuned(30_000, 0.9, 0.95)
    tiles = spy.call_args_list[0].args[0]
    assert tiles.count() < 1.5 * 30_000 * hasher.tables * (hasher.probes + 1)


def test_shuffles_full_vectors_only_for_candidate_duplicates(frame):
    vectors = np.random.default_rng(4).normal(size=(3_000, 64))
    vectors[:50] = vectors[50:100] + 0.1
    with mock.patch.object(embedding_dedup, "map_batches", wraps=map_batches) as spy:
        result = find_near_duplicate_vectors(
            frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
        )
    assert_rows_equal(result, deduplicate_brute_force(vectors))
    sketches, full_vectors = (call.args[0] for call in spy.call_args_list)
    assert "vector" not in sketches.columns and full_vectors.count() < len(vectors)


def test_handles_edge_case_rows(frame):
    invalid = [None, [0.0, 0.0]] * 2 + [
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [],
    ]
    rows = [
        (21, [1.0, 2.0]),
        (21, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (None, [-1.0, 0.0]),
    ]
    df = frame(VECTORS_SCHEMA, [*enumerate(invalid), *rows]).selectExpr(
        "*", "0 AS n_links", "0 AS key"
    )
    expected = [(21, 2, 21, True)] * 2 + [(None, 2, 21, False), (None, 0, None, False)]
    assert_rows_equal(
        find_near_duplicate_vectors(df), [(k, 0, k, True) for k in range(8)] + expected
    )
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()


def test_vectors_of_less_common_dimension_link_with_each_other(frame):
    vectors = [[1.0, 2.0], [1.0, 2.0], [1.0, 2.1], *np.eye(4).tolist()]
    expected = [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]
    expected += [(key, 0, key, True) for key in range(3, 7)]
    assert_rows_equal(
        find_near_duplicate_vectors(frame(VECTORS_SCHEMA, list(enumerate(vectors)))),
        expected,
    )


def test_matches_brute_force_on_sample_data(spark, data_dir):
    vectors = np.stack(
        read_pandas(data_dir, "embeddings").sort_values("vec_id").embedding
    )
    assert_rows_equal(
        embedding_groups(spark, data_dir),
        deduplicate_brute_force(vectors.astype(float)),
    )

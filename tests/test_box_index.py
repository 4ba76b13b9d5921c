import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tabsift.operators.box_tree import BoxTree, QueryBatch
from tabsift.operators.dbscan import dbscan
from tabsift.operators.neighbors import elbow_distance, nearest_neighbors
from tabsift.plans.parcels.places import HOME_FEATURES, parcels_density_study
from tabsift.sources.tables import PARCELS, get_table_path
from tests import plain
from tests.support import assert_rows_equal


def make_point_block(points, **columns):
    return pa.table({"id": np.arange(len(points)), "x": points.tolist(), **columns})


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.integers(1, 8),
    st.sampled_from([2, 30]),
)
def test_box_tree_matches_brute_force(seed, n_points, n_dims, spread):
    points = (
        np.random.default_rng(seed)
        .integers(spread, size=(n_points, n_dims))
        .astype(float)
    )
    distances = plain.squared_distances(points, points)
    limit = spread * n_dims // 4
    block = make_point_block(points, weight=np.ones(n_points, int))
    queries = block.append_column("limit", [np.full(n_points, float(limit))])
    in_range = distances <= limit

    _, _, entries, _ = BoxTree(block).nearest(QueryBatch(block), 3)
    assert entries.tolist() == distances.argsort(kind="stable")[:, :3].ravel().tolist()
    assert np.array_equal(
        BoxTree(block).within(QueryBatch(queries), "id"), np.nonzero(in_range)
    )
    assert (
        BoxTree(block).weigh(QueryBatch(queries), 5) == in_range.sum(axis=1).clip(max=5)
    ).all()
    labelled = queries.append_column("label", queries["id"])
    _, roots = BoxTree(labelled).link(QueryBatch(labelled))
    clusters = [
        row[1] for row in plain.dbscan(range(n_points), points, (limit + 0.5) ** 0.5, 1)
    ]
    assert np.unique(roots, return_inverse=True)[1].tolist() == clusters


def test_box_tree_prunes_pairs_when_first_three_features_have_low_variance():
    rng = np.random.default_rng(1)
    points = np.hstack(
        [rng.normal(size=(8_000, 3)) * 1e-3, rng.uniform(size=(8_000, 5))]
    )
    block = make_point_block(points, limit=np.full(len(points), 0.1**2))
    assert (
        sum(leaf.distances.size for leaf in BoxTree(block)._leaves(QueryBatch(block)))
        < 8_000 * 400
    )


def test_nearest_neighbors_breaks_ties_by_string_key_in_high_dimensions(frame):
    rows = [(name, x, 0, 0, 0) for name, x in zip("dcba", (0, 1, 1, 1))]
    result = nearest_neighbors(
        frame("k string, w int, x int, y int, z int", rows), "k", "wxyz", 2
    )
    expected = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "a")]
    assert_rows_equal(
        result.filter("neighbor_rank = 2").select("k", "neighbor_id"), expected
    )


@pytest.mark.parametrize(
    "distances, elbow", [([0, 1, 2, 3, 40], 3), ([0, 0, 2, 6], 0), ([], None)]
)
def test_elbow_is_first_point_furthest_below_chord(frame, distances, elbow):
    curve = frame("curve_position long, distance double", list(enumerate(distances)))
    assert elbow_distance(curve) == elbow


def test_density_study_is_empty_for_single_parcel(spark, data_dir, tmp_path):
    parcels = spark.read.parquet(get_table_path(data_dir, PARCELS))
    parcels.dropna(subset=HOME_FEATURES).limit(1).write.parquet(
        get_table_path(tmp_path, PARCELS)
    )
    assert parcels_density_study(spark, str(tmp_path), eps=0.5).isEmpty()

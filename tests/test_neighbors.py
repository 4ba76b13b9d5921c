import math

import numpy as np
import pytest

from tabsift.operators import neighbors
from tabsift.operators.neighbors import k_distance_curve, nearest_neighbors
from tests import plain
from tests.support import assert_rows_equal, make_keyed_points


def test_fewer_points_than_neighbors(frame):
    df = frame("name string, x double", [("a", 0.0), ("b", 3.0), ("gap", math.nan)])
    expected = [
        ("a", 1, "a", 0.0),
        ("a", 2, "b", 3.0),
        ("b", 1, "b", 0.0),
        ("b", 2, "a", 3.0),
    ]
    assert_rows_equal(nearest_neighbors(df, "name", ["x"], 4), expected)
    assert k_distance_curve(df.filter("name != 'b'"), "name", ["x"]).isEmpty()
    assert nearest_neighbors(df.limit(0), "name", ["x"], 2).isEmpty()


def test_k_distance_curve_keeps_duplicate_distances(frame):
    _, df = make_keyed_points(frame, [[0], [0], [3], [10]])
    assert_rows_equal(
        k_distance_curve(df, "id", ["x0"]), [(0, 0.0), (1, 0.0), (2, 3.0), (3, 7.0)]
    )


@pytest.fixture
def two_clouds(frame):
    """Return query points, candidate points and each query's three nearest neighbors.

    The two clusters are so far apart that a search radius that finds one candidate finds them all.
    """
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(300, 2))
    points = rng.normal(size=(2000, 2)) + 1000
    return (
        frame("q0 double, q1 double", list(map(tuple, queries.tolist()))),
        frame(
            "id int, p0 double, p1 double",
            [(i, *p) for i, p in enumerate(points.tolist())],
        ),
        [
            (*query, neighbor_ids[:3].tolist())
            for query, neighbor_ids in zip(
                queries.tolist(), plain.squared_distances(queries, points).argsort()
            )
        ],
    )

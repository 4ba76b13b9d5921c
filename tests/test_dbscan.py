import numpy as np
import pytest
from tabsift.operators.dbscan import dbscan
from tests.support import assert_rows_equal


def labels(df, eps, min_samples):
    return dbscan(df, "id", df.columns[1:], eps, min_samples).select(
        "id", "cluster_id", "point_kind"
    )


def test_clusters_one_dimensional_points(frame):
    df = frame("id int, x int", list(enumerate([0, 1, 2, 10, 11, 12, 50, None])))
    kinds = ["border", "core", "border"] * 2 + ["noise"]
    assert_rows_equal(
        labels(df, 1, 3), list(zip(range(7), [0, 0, 0, 1, 1, 1, -1], kinds))
    )
    assert_rows_equal(labels(df, 0.5, 3), [(i, -1, "noise") for i in range(7)])


def test_handles_grid_too_large_to_index(frame):
    df = frame(
        "id int, x double, y double", [(0, 0.0, 0.0), (1, 0.9, 0.0), (2, 1e12, -1e12)]
    )
    assert_rows_equal(
        labels(df, 1, 2), [(0, 0, "core"), (1, 0, "core"), (2, -1, "noise")]
    )

import math

import numpy as np
import pytest

from tabsift.operators import kmeans
from tabsift.operators.kmeans import KMeans, ScaledKMeans, fit_kmeans
from tests import plain
from tests.support import assert_rows_equal


def make_points_df(frame, points):
    names = [f"x{i}" for i in range(points.shape[1])]
    return frame(
        ", ".join(f"{name} double" for name in names), list(map(tuple, points.tolist()))
    )


def test_finds_two_well_separated_clusters(frame):
    df = frame(
        "x double, y double",
        [(10, 0), (10, 2), (0, 0), (0, 2), (None, 1), (math.nan, 1)],
    )
    model = KMeans.fit(df, ["x", "y"], 2)
    assert (model.centres, model.inertia, model.n_points) == ([[0, 1], [10, 1]], 4, 4)
    assignments = [
        (row.cluster_id, row.centre)
        for row in model.transform(df, centre="centre").collect()
    ]
    assert assignments == [(1, [10, 1])] * 2 + [(0, [0, 1])] * 2 + [(None, None)] * 2


@pytest.mark.parametrize(
    "shape", ["uniform", "far outlier", "hot point", "many features"]
)
def test_fit_converges_to_near_optimal_solution(frame, monkeypatch, shape):
    # Lower the cell limit so the summary is as coarse as it would be for a very large table.
    monkeypatch.setattr(kmeans, "SUMMARY_CELLS", 256)
    rng = np.random.default_rng(4)
    n_features = 14 if shape == "many features" else 2
    blobs = (
        rng.normal(size=(900, n_features))
        + rng.uniform(0, 20, size=(6, n_features))[rng.integers(6, size=900)]
    )
    points = {
        "uniform": rng.uniform(size=(900, 3)),
        "far outlier": np.vstack([blobs, np.full((1, n_features), 1e4)]),
        "hot point": np.vstack([blobs, np.full((450, n_features), 5.0)]),
        "many features": blobs,
    }[shape]
    df = make_points_df(frame, points)
    for model in fit_kmeans(df.repartition(3), df.columns, [2, 5, 9]).values():
        labels = [row.cluster_id for row in model.transform(df).collect()]
        plain.assert_good_kmeans(points, labels, model.centres)
        assert model.inertia == pytest.approx(
            plain.squared_distances(points, model.centres).min(axis=1).sum()
        )


def test_fit_is_independent_of_partitioning_and_other_k_values(frame):
    df = make_points_df(
        frame, np.random.default_rng(5).integers(30, size=(3000, 3)) / 7
    )
    baseline = KMeans.fit(df.coalesce(1), df.columns, 4)
    assert (
        baseline.centres
        == fit_kmeans(df.repartition(7), df.columns, [3, 4, 8])[4].centres
    )


def test_degenerate_inputs(frame):
    assert KMeans.fit(frame("x double", [0.1] * 5), ["x"], 3).centres == [[0.1]] * 3
    with pytest.raises(ValueError, match="no row"):
        KMeans.fit(frame("x double", [None]), ["x"], 1)


def test_saved_model_scales_and_labels_new_rows(spark, frame, tmp_path):
    train = frame("x int, y int", [(0, 0), (10, 1000), (None, 5000)])
    ScaledKMeans.fit(train, {"x": "sx", "y": "sy"}, 2).save(
        spark, f"{tmp_path}/model.json"
    )
    model = ScaledKMeans.load(spark, f"{tmp_path}/model.json")
    expected = [(9, 2000, 0.9, 2.0, 1, [1.0, 1.0]), (1, None, None, None, None, None)]
    assert_rows_equal(
        model.transform(frame("x int, y int", [(9, 2000), (1, None)]).repartition(2)),
        expected,
    )
    with pytest.raises(ValueError, match="holds a ScaledKMeans"):
        KMeans.load(spark, f"{tmp_path}/model.json")


def test_fit_reports_non_convergence_at_max_iterations(spark, monkeypatch):
    df = spark.range(500).selectExpr("sin(id) * id AS x", "cos(id) AS y")
    assert KMeans.fit(df, ["x", "y"], 6).converged
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    assert not KMeans.fit(df, ["x", "y"], 6).converged

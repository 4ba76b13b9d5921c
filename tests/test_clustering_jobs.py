"""Tests for the output invariants of the k-means jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from tabsift.plans.customers import clusters, segments
from tabsift.plans.customers.prepare import FEATURES
from tabsift.plans.flowers import study
from tabsift.plans.homes.errors import home_cluster_error_tests
from tabsift.plans.parcels.places import SCALED_NAMES, kmeans_parcels
from tabsift.sources.csv_files import write_csv
from tabsift.sources.tables import CUSTOMERS, FLOWERS, PARCELS, SALES, read_table
from tests import plain
from tests.support import assert_rows_equal, read_pandas

SCALED_COLUMNS = list(segments.SCALED_FEATURES)
SCORE_AND_INCOME_COLUMNS = list(clusters.SCORE_AND_INCOME)


def scaled(df):
    return (df - df.min()) / (df.max() - df.min())


def assert_clustered(df, features, cluster="cluster_id", centre="centre"):
    centres = np.stack(df.groupby(cluster)[centre].first())
    plain.assert_good_kmeans(df[list(features)], df[cluster].astype(int), centres)


@pytest.fixture(scope="module")
def members(spark, odd_dir):
    """Return the segment assignments joined with all customer columns."""
    return (
        segments.customers_segment(spark, odd_dir)
        .toPandas()
        .merge(read_pandas(odd_dir, CUSTOMERS))
    )


def test_segments_are_valid_clusters_named_by_centre(odd_dir, members):
    assert len(members) == len(read_pandas(odd_dir, CUSTOMERS).dropna(subset=FEATURES))
    assert np.allclose(members[SCALED_COLUMNS], scaled(members[list(FEATURES)]))
    assert_clustered(members, SCALED_COLUMNS)
    assert dict(zip(members.cluster_id, members.segment)) == segments.SEGMENTS
    centres = dict(zip(members.segment, np.stack(members.centre)))
    for name, weights in (
        ("target", [0, 1, 1]),
        ("frugal-high-income", [0, 1, -1]),
        ("spendthrift-young", [0, -1, 1]),
        ("general-older", [1, 0, 0]),
    ):
        assert centres.pop(name) @ weights >= max(
            centre @ weights for centre in centres.values()
        )


def test_csv_input_produces_same_segments(spark, odd_dir, members, tmp_path):
    write_csv(read_table(spark, odd_dir, CUSTOMERS).repartition(3), tmp_path / "csv")
    result = segments.customers_segment(
        spark, "unused", str(tmp_path / "out"), csv_path=str(tmp_path / "csv")
    )
    assert dict(result.select("customer_id", "segment").collect()) == dict(
        zip(members.customer_id, members.segment)
    )
    assert pd.read_parquet(tmp_path / "out/profile").n_customers.sum() == len(members)
    assert set(pd.read_parquet(tmp_path / "out/general_segment_tests").feature) == {
        "age_scaled",
        "score_scaled",
    }


def test_segment_reports_match_segment_assignments(spark, odd_dir, members):
    expected = [
        (name, feature, len(rows), *rows[feature].agg(["mean", "min", "max"]))
        for name, rows in members.groupby("segment")
        for feature in SCALED_COLUMNS
    ]
    assert_rows_equal(
        segments.segment_profile(spark, odd_dir).drop("cluster_id", "centre"), expected
    )

    t_tests = segments.segment_t_tests(spark, odd_dir).collect()
    assert len(t_tests) == 30
    for row in t_tests:
        a, b = (
            members[members.cluster_id == c][row.feature]
            for c in (row.cluster_a, row.cluster_b)
        )
        pooled_var = (a.var(ddof=0) * len(a) + b.var(ddof=0) * len(b)) / (
            len(a) + len(b) - 2
        )
        assert row.statistic == pytest.approx(
            (a.mean() - b.mean()) / (pooled_var / len(a) + pooled_var / len(b)) ** 0.5
        )

    grid = segments.segment_scatter_grid(spark, odd_dir)
    bins = [
        members[name].astype(int) // 5 * 5
        for name in ("annual_income", "spending_score")
    ]
    cells = members.groupby(["segment", *bins]).age
    assert_rows_equal(
        grid,
        [
            (name, int(x), int(y), len(ages), ages.mean())
            for (name, x, y), ages in cells
        ],
    )


def test_segments_as_features_keeps_all_customers(spark, odd_dir, members):
    result = (
        segments.segments_as_features(spark, odd_dir)
        .toPandas()
        .set_index("customer_id")
    )
    assert len(result) == len(read_pandas(odd_dir, CUSTOMERS))
    assert result.segment.dropna().to_dict() == dict(
        zip(members.customer_id, members.segment)
    )
    for name in segments.SEGMENTS.values():
        assert (
            result["is_" + name.replace("-", "_")] == (result.segment == name)
        ).all()


def test_regression_per_segment_matches_polyfit(spark, odd_dir, members):
    expected = []
    for name, rows in [*members.groupby("segment"), ("all", members)]:
        coefficients = np.polyfit(rows.annual_income, rows.spending_score, 1)
        mse = (
            (np.polyval(coefficients, rows.annual_income) - rows.spending_score) ** 2
        ).mean()
        expected.append(
            (
                name,
                len(rows),
                *coefficients,
                1 - mse / rows.spending_score.var(ddof=0),
                mse**0.5,
            )
        )
    assert_rows_equal(
        segments.regression_per_segment(spark, odd_dir).drop("centre"), expected
    )


def test_best_model_is_no_worse_than_linear_and_quadratic_fits(
    spark, odd_dir, tmp_path
):
    result = segments.best_model_per_segment(spark, odd_dir, str(tmp_path)).toPandas()
    reported = (
        pd.read_parquet(tmp_path / "errors")
        .set_index(["segment", "split_name"])
        .mean_squared_error
    )
    assert result.predicted_score.notna().all()
    for name, rows in result.groupby("segment"):
        train, validate = (
            rows[rows.split_name == split] for split in ("train", "validate")
        )
        mse = ((validate.predicted_score - validate.spending_score) ** 2).mean()
        assert rows.model_kind.nunique() == 1 and reported[
            name, "validate"
        ] == pytest.approx(mse)
        for degree in (1, 2):
            effective_degree = min(degree, train.annual_income.nunique() - 1)
            coefficients = np.polyfit(
                train.annual_income, train.spending_score, effective_degree
            )
            residuals = (
                np.polyval(coefficients, validate.annual_income)
                - validate.spending_score
            )
            assert mse <= (residuals**2).mean() + 1e-6


def test_decision_tree_generalises_to_test_split(spark, odd_dir, members, tmp_path):
    result = segments.segment_decision_tree(spark, odd_dir, str(tmp_path)).toPandas()
    result = result.merge(members, on=["customer_id", "segment"]).fillna(
        {"transportation": "unknown"}
    )
    assert len(result) == len(members)
    train, test = (result[result.split_name == split] for split in ("train", "test"))
    baseline = train.groupby("transportation").segment.agg(
        lambda names: names.mode()[0]
    )
    accuracy = (test.predicted_segment == test.segment).mean()
    assert accuracy >= (test.transportation.map(baseline) == test.segment).mean() - 0.1
    assert json.loads((tmp_path / "accuracy.json").read_text())[
        "test_accuracy"
    ] == pytest.approx(accuracy)


def test_kmeans_elbow_and_sweep_produce_valid_clusters(spark, odd_dir, members):
    curve = clusters.kmeans_elbow(spark, odd_dir).orderBy("k").collect()
    assert [(row.k, row.n_points) for row in curve] == [
        (k, len(members)) for k in range(2, 12)
    ]
    for row in curve:
        distances = plain.squared_distances(members[SCALED_COLUMNS], row.centres)
        plain.assert_good_kmeans(
            members[SCALED_COLUMNS], distances.argmin(axis=1), row.centres
        )
        assert row.inertia == pytest.approx(distances.min(axis=1).sum())
    labels = clusters.kmeans_sweep(spark, odd_dir).toPandas()
    assert labels.groupby("k").cluster_id.nunique().to_dict() == {
        3: 3,
        4: 4,
        5: 5,
        6: 6,
    }
    for _, rows in labels.groupby("k"):
        assert_clustered(rows, SCORE_AND_INCOME_COLUMNS)


def test_customer_study_clusters_train_split_with_kmeans_and_dbscan(
    spark, odd_dir, tmp_path
):
    result = clusters.customers_cluster_study(spark, odd_dir, str(tmp_path)).toPandas()
    train = result[result.split_name == "train"]
    assert result.drop(train.index).iloc[:, 4:].isna().all(axis=None)
    for points, labels in (
        (train[SCORE_AND_INCOME_COLUMNS], train.cluster_id),
        (scaled(train[SCORE_AND_INCOME_COLUMNS]), train.scaled_cluster),
    ):
        distances = plain.squared_distances(points, points.groupby(labels).mean())
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert distances.min(axis=1).sum() <= 1.1 * plain.compute_best_inertia(
            points, 5
        )
    for eps in (5, 6):
        expected = plain.dbscan(
            list(train.customer_id), train[SCORE_AND_INCOME_COLUMNS], eps, 4
        )
        assert list(train[f"dbscan_{eps}"]) == [cluster for _, cluster, _ in expected]
    counts = {
        path.name: len(pd.read_parquet(path))
        for path in tmp_path.iterdir()
        if path.is_dir()
    }
    assert counts["scaled_inertia"] == counts["unscaled_inertia"] == 10
    assert counts["scaled_labels"] == counts["unscaled_labels"] == 4 * len(train)
    assert (counts["neighbor_distances"], counts["scaled_sets"]) == (
        len(train),
        len(result),
    )
    assert pd.read_parquet(tmp_path / "unscaled_versus_scaled").n_rows.sum() == len(
        train
    )


def test_flower_clusters(spark, odd_dir, tmp_path):
    flowers = read_pandas(odd_dir, FLOWERS)
    flowers.rename(columns=lambda name: name.title().replace("_", ".")).to_parquet(
        tmp_path / f"{FLOWERS}.parquet"
    )
    result = (
        study.flowers_cluster_study(spark, str(tmp_path), str(tmp_path / "out"))
        .toPandas()
        .merge(flowers)
    )
    assert len(result) == len(flowers.dropna(subset=study.THREE_FEATURES))
    assert_clustered(result, study.PETALS)
    assert_clustered(
        result, study.THREE_FEATURES, "three_feature_cluster", "three_feature_centre"
    )
    assert pd.read_parquet(tmp_path / "out/species_by_cluster").n_rows.sum() == len(
        result
    )

    crosstab = (
        study.clusters_versus_species(spark, odd_dir).toPandas().fillna({"species": ""})
    )
    complete = flowers.dropna(subset=study.PETALS).fillna({"species": ""})
    centres = np.stack(crosstab.groupby("cluster_id").centre.first())
    labels = plain.squared_distances(complete[list(study.PETALS)], centres).argmin(
        axis=1
    )
    counts = crosstab.set_index(["species", "cluster_id"]).n_specimens
    assert counts.to_dict() == complete.groupby(["species", labels]).size().to_dict()
    assert np.allclose(crosstab.groupby("species").species_share.sum(), 1)


def test_parcel_clusters_and_logerror_t_tests(spark, odd_dir):
    parcels = (
        kmeans_parcels(spark, odd_dir)
        .toPandas()
        .merge(read_pandas(odd_dir, PARCELS), how="right")
    )
    complete = parcels.dropna(subset=list(SCALED_NAMES))
    assert parcels.drop(complete.index).iloc[:, 1:6].isna().all(axis=None)
    assert np.allclose(
        complete[list(SCALED_NAMES.values())], scaled(complete[list(SCALED_NAMES)])
    )
    assert_clustered(complete, SCALED_NAMES.values())

    sales = read_pandas(odd_dir, SALES).dropna(subset="logerror").merge(complete)
    expected = []
    for cluster, n_parcels in complete.cluster_id.value_counts().items():
        a = sales.logerror[sales.cluster_id == cluster]
        b = sales.logerror[sales.cluster_id != cluster]
        statistic = (a.mean() - b.mean()) / np.hypot(a.sem(), b.sem())
        expected.append(
            (int(cluster), n_parcels, len(a), a.mean(), b.mean(), statistic)
        )
    assert_rows_equal(
        home_cluster_error_tests(spark, odd_dir).drop("centre", "p_value", "reject"),
        expected,
    )

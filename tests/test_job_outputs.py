"""Check the tables, figures and models that jobs write against results computed in pandas."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tabsift.catalog import render_duckdb_sql, jobs
from tabsift.functions.sqltext import quote
from tabsift.operators.summary import summary_report
from tabsift.plans.customers.prepare import FEATURES
from tabsift.plans.customers.segments import Segmenter
from tabsift.sources.tables import CUSTOMERS, PARCELS, SCHEMAS, get_table_path
from tests.support import assert_rows_equal, read_pandas, run_sql


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Return a function that runs a job on the sample tables, writing outputs to ``tmp_path``."""
    return lambda job_name: jobs()[job_name](spark, data_dir, out_dir=str(tmp_path))


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes tables (omitted columns are null) and returns the directory."""

    def write_tables(rows_by_table):
        for name, rows in rows_by_table.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
                get_table_path(tmp_path, name)
            )
        return str(tmp_path)

    return write_tables


def run_reference_sql(data_dir, job_name):
    return run_sql(data_dir, render_duckdb_sql(job_name)).to_pandas()


def read_model_fields(path):
    return json.loads(path.read_text())["fields"]


def excess(values):
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    return (values - (q3 + 1.5 * (q3 - q1))).clip(lower=0)


def drop_sparse_columns_and_rows(df, column_share=0.5, row_share=0.75):
    dense = df.dropna(axis=1, thresh=round(column_share * len(df)))
    return dense.dropna(thresh=round(row_share * dense.shape[1]))


def assert_values_close(actual, expected):
    assert list(actual) == list(expected)
    numeric_cols = list(expected.select_dtypes("number"))
    left, right = (
        df[numeric_cols].astype(float).sort_values(numeric_cols)
        for df in (actual, expected)
    )
    np.testing.assert_allclose(left, right, atol=1e-6)


def test_one_hot_output_matches_pandas(run, data_dir, tmp_path):
    run("one_hot_table")
    categorical_cols = ["gender", "transportation", "hair_color"]
    expected = pd.get_dummies(
        read_pandas(data_dir, CUSTOMERS), columns=categorical_cols, dtype=int
    )
    encoded = pd.read_parquet(tmp_path / "encoded_customers")
    assert_values_close(
        encoded.rename(columns=lambda name: name.removesuffix("#2")), expected
    )


def test_one_hot_does_not_substitute_variables_in_categories(spark, tables, tmp_path):
    input_dir = tables({CUSTOMERS: [{"customer_id": 1, "hair_color": "${env:PATH}"}]})
    result = jobs()["one_hot_table"](spark, input_dir, f"{tmp_path}/out")
    assert_rows_equal(result, [(1, [1], [], ["hair_color_${env:PATH}"])])
    assert (
        pd.read_parquet(tmp_path / "out/encoded_customers")[
            "hair_color_${env:PATH}"
        ].item()
        == 1
    )
    with pytest.raises(ValueError, match="variable"):
        quote("${env:PATH}")


def test_pruned_extract_matches_pandas(run, data_dir, tmp_path):
    run("home_sales_profile")
    extract = run_reference_sql(data_dir, "home_sales_extract")
    dense = extract.loc[:, extract.isna().mean() < 0.2]
    expected = dense.dropna(thresh=math.floor(0.8 * dense.shape[1]))
    assert_values_close(pd.read_parquet(tmp_path / "pruned_extract"), expected)


def test_sales_outlier_scores_match_pandas(run, data_dir, tmp_path):
    run("home_transactions_wrangle")
    sales = drop_sparse_columns_and_rows(
        run_reference_sql(data_dir, "home_transactions_extract")
    )
    outlier_scores = (
        sales.select_dtypes("number").drop(columns="parcelid").apply(excess)
    )
    expected = sales.join(outlier_scores.add_suffix("_outliers_upper"))
    assert_values_close(pd.read_parquet(tmp_path / "scored_sales"), expected)


def test_clean_sales_shape_matches_reference_sql(run, data_dir, tmp_path):
    run("home_sales_clean")
    n_rows, n_columns = run_reference_sql(data_dir, "home_sales_clean").shape
    reported = json.loads((tmp_path / "shape.json").read_text())
    assert reported == {"n_rows": n_rows, "n_columns": n_columns}


def test_train_nulls_and_outliers_are_counted_before_preprocessing(
    run, data_dir, tmp_path
):
    train_ids = (
        run("home_sales_features").where("split_name = 'train'").toPandas().parcelid
    )
    homes = (
        run_reference_sql(data_dir, "home_sales_clean")
        .drop_duplicates("parcelid")
        .set_index("parcelid")
    )
    train = homes.loc[train_ids].select_dtypes(float).drop(columns="logerror")
    train["home_age"] = 2017 - train.year_built
    nulls, outliers = (
        pd.read_parquet(tmp_path / name).set_index("feature")
        for name in ("train_nulls", "train_outliers")
    )
    assert nulls.n_missing[list(train)].to_dict() == train.isna().sum().to_dict()
    outlier_counts = (train.apply(excess) > 0).sum()
    assert outliers.n_outliers.to_dict() == outlier_counts[outlier_counts > 0].to_dict()


def test_customer_statistics_match_pandas(run, data_dir, tmp_path):
    run("customers_explore")
    customers = read_pandas(data_dir, CUSTOMERS)
    features = customers[list(FEATURES)]
    statistics = pd.read_parquet(tmp_path / "feature_statistics").set_index("feature")
    stat_cols = [
        "n_values",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    ]
    np.testing.assert_allclose(
        statistics.loc[list(FEATURES), stat_cols], features.describe().T
    )
    means = (
        pd.read_parquet(tmp_path / "gender_means")
        .sort_values("is_male")
        .filter(like="_mean")
    )
    np.testing.assert_allclose(
        means, features.groupby(customers.gender == "Male").mean()
    )


def test_scaler_and_exploration_use_only_train_split(spark, run, tmp_path):
    train = run("customers_prepare").where("split_name = 'train'").toPandas()
    ranges = {
        name: [train[name].min(), train[name].max()] for name in (*FEATURES, "is_male")
    }
    assert read_model_fields(tmp_path / "scaler.json")["ranges"] == ranges

    means = jobs()["group_mean_interval"](spark, "unused", sets_path=f"{tmp_path}/sets")
    expected = train.groupby("is_male").spending_score.agg(["size", "mean"])
    assert_rows_equal(
        means.select("is_male", "n_customers", "mean_score"),
        list(expected.itertuples()),
    )
    for name in (
        "customers_explore",
        "spending_box_stats",
        "scatter_grid",
        "pair_grid",
    ):
        assert not jobs()[name](spark, "unused", sets_path=f"{tmp_path}/sets").isEmpty()


def test_saved_parcel_model_reproduces_cluster_labels(run, data_dir, tmp_path):
    labels = run("kmeans_parcels").toPandas().set_index("parcelid").cluster_id
    model = read_model_fields(tmp_path / "parcel_clusters.json")
    ranges = pd.DataFrame(model["scaler"]["ranges"], ["min", "max"])
    parcels = (
        read_pandas(data_dir, PARCELS).set_index("parcelid")[list(ranges)].dropna()
    )
    assert ranges.equals(parcels.agg(["min", "max"]))
    scaled = ((parcels - parcels.min()) / (parcels.max() - parcels.min())).to_numpy()
    expected = (
        ((scaled[:, None] - model["kmeans"]["centres"]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert list(labels[parcels.index]) == list(expected)


def test_parcels_with_missing_features_get_null_cluster(spark, tables):
    input_dir = tables({PARCELS: [{"parcelid": 1, "latitude": 1.0}]})
    assert_rows_equal(
        jobs()["kmeans_parcels"](spark, input_dir), [(1, None, None, None, None, None)]
    )


def test_summary_includes_value_counts_for_string_key(frame):
    report = summary_report(
        frame("name string, x int", [("a", 1), ("a", 2)]), key=["name"]
    )
    assert_rows_equal(
        report.where("section = 'values'"), [("values", "name", "a", 2.0)]
    )


def test_segment_jobs_reuse_saved_segmenter(
    spark, run, data_dir, tmp_path, monkeypatch
):
    segment_sizes = run("customers_segment").groupBy("segment").count().collect()
    monkeypatch.delattr(Segmenter, "fit")
    profile = jobs()["segment_profile"](
        spark, data_dir, model_path=f"{tmp_path}/segmenter.json"
    )
    assert_rows_equal(
        profile.select("segment", "n_customers").distinct(), segment_sizes
    )

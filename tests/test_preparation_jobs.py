"""Check the output invariants of random split, imputation and approximate statistics jobs."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tabsift.catalog import render_duckdb_sql
from tabsift.operators.iterative_imputer import IterativeImputer
from tabsift.operators.outliers import Fences
from tabsift.plans.customers import prepare as customers
from tabsift.plans.homes import extract, prepare as homes
from tabsift.plans.parcels import outliers, profile, splits
from tabsift.sources.tables import CUSTOMERS, PARCELS, SCHEMAS, SURVEY, read_table
from tests import plain
from tests.support import assert_rows_equal, read_pandas, run_sql


def upper_fence(values):
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    return q3 + 1.5 * (q3 - q1)


def assert_split_sizes(result, test_fraction, validation_fraction):
    sizes = result.split_name.value_counts()
    assert sizes["test"] == math.ceil(test_fraction * len(result))
    assert sizes["validate"] == math.ceil(
        validation_fraction * (len(result) - sizes["test"])
    )


def test_home_features_are_capped_and_imputed_in_train_split_only(
    spark, odd_dir, tmp_path
):
    result = homes.home_sales_features(spark, odd_dir, str(tmp_path)).toPandas()
    clean = run_sql(odd_dir, render_duckdb_sql("home_sales_clean")).to_pandas()
    assert sorted(result.parcelid) == sorted(clean.parcelid)
    assert np.array_equal(
        np.sort(result.logerror), np.sort(clean.logerror), equal_nan=True
    )
    assert_split_sizes(result, 0.2, 0.3)

    features = [name for name in result.select_dtypes(float) if name != "logerror"]
    source = (
        clean.assign(home_age=2017 - clean.year_built)
        .drop_duplicates("parcelid")
        .set_index("parcelid")
    )
    original = source.loc[result.parcelid].reset_index()
    is_train = result.split_name == "train"
    assert list(result.transaction_month) == [
        day.strftime("%B") for day in original.transaction_date
    ]
    assert result[~is_train][features].equals(original[~is_train][features])
    train = original[is_train][features]
    capped = train.clip(upper=upper_fence(train), axis=1)
    errors = result[is_train][features] - plain.iterative_impute(
        capped, plain.bayesian_ridge
    )
    assert (
        len(features) == 13
        and (errors.abs().max(skipna=False) < 1e-3 * capped.std()).all()
    )
    assert "?" not in set(result[is_train].county_zoning_code)

    predictors, target = (
        pd.read_parquet(tmp_path / table / "split_name=test")
        for table in ("predictors", "target")
    )
    assert not {"logerror", "parcelid"} & set(predictors)
    assert (
        len(predictors.merge(target, on="row_id"))
        == (result.split_name == "test").sum()
    )
    fences = Fences.load(spark, f"{tmp_path}/caps.json")
    imputer = IterativeImputer.load(spark, f"{tmp_path}/imputer.json")
    imputed_df = imputer.transform(
        fences.cap(spark.read.parquet(f"{tmp_path}/predictors/split_name=test"))
    )
    assert imputed_df.toPandas()[features].notna().all(axis=None)


def test_cleaning_error_names_missing_or_sparse_column(spark, odd_dir):
    sales = extract.home_sales_cached(spark, odd_dir)
    with pytest.raises(ValueError, match="not in the table: taxamount"):
        homes.clean_home_sales(sales.drop("taxamount"))
    with pytest.raises(ValueError, match="too sparse: yearbuilt"):
        homes.clean_home_sales(
            sales.withColumn("yearbuilt", expr("IF(id % 2 = 0, yearbuilt, NULL)"))
        )


@pytest.mark.parametrize("own_fences", [False, True])
def test_customers_prepare_removes_outliers_splits_and_scales(
    spark, odd_dir, tmp_path, own_fences
):
    result = customers.customers_prepare(
        spark, odd_dir, str(tmp_path), scale=True, own_fences=own_fences
    )
    inliers = read_pandas(odd_dir, CUSTOMERS)
    for name in ("age", "spending_score", "annual_income"):
        fence_col = inliers[name if own_fences else "annual_income"]
        inliers = inliers[
            inliers[name].between(
                -upper_fence(-fence_col), upper_fence(fence_col), "neither"
            )
        ]
    expected = inliers[["customer_id", *customers.FEATURES]].assign(
        is_male=inliers.gender == "Male"
    )
    assert_rows_equal(
        result.drop("split_name"), expected.astype(int).to_numpy().tolist()
    )
    train = pd.read_parquet(tmp_path / "scaled_sets/split_name=train").drop(
        columns="customer_id"
    )
    assert len(train) == math.floor(0.75 * math.floor(0.8 * len(inliers)))
    assert (train.min() == 0).all() and (train.max() == 1).all()


def test_all_splits_are_scaled_with_train_min_and_max(spark, odd_dir):
    result = customers.min_max_scale_splits(spark, odd_dir).toPandas()
    assert len(result) == len(read_pandas(odd_dir, CUSTOMERS))
    for name, scaled_name in customers.SCALED_NAMES.items():
        low, high = result[name][result.split_name == "train"].agg(["min", "max"])
        assert np.allclose(
            result[scaled_name], (result[name] - low) / (high - low), equal_nan=True
        )


def test_parcel_splits_cover_all_rows_in_expected_proportions(spark, odd_dir, tmp_path):
    parcels = read_pandas(odd_dir, PARCELS)
    exact = splits.train_validate_test_split(spark, odd_dir, str(tmp_path)).toPandas()
    assert_split_sizes(exact, 0.2, 0.3)
    sizes = json.loads((tmp_path / "sizes.json").read_text())
    assert sizes == exact.split_name.value_counts().to_dict()
    test = pd.read_parquet(tmp_path / "sets/split_name=test")
    assert list(test) == list(parcels) and set(test.parcelid) == set(
        exact.parcelid[exact.split_name == "test"]
    )
    stable = splits.approx_stable_split(spark, odd_dir).toPandas()
    assert sorted(stable.parcelid) == sorted(exact.parcelid) == sorted(parcels.parcelid)
    fractions = stable.split_name.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx(
        {"train": 0.56, "validate": 0.24, "test": 0.2}, abs=0.05
    )


def test_approximate_statistics_are_within_error_bounds(spark, odd_dir):
    parcels = read_pandas(odd_dir, PARCELS)

    def assert_quantile_close(values, p, estimate):
        rank_tolerance = 0.001 * len(values) + 1
        assert (
            (values < estimate).sum() - rank_tolerance
            <= p * len(values)
            <= (values <= estimate).sum() + rank_tolerance
        )

    for row in profile.approx_describe(spark, odd_dir).where("n_values > 0").collect():
        values = parcels[row.feature].dropna()
        assert (row.n_values, row.mean, row.max_value) == pytest.approx(
            (len(values), values.mean(), values.max())
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert_quantile_close(values, p, estimate)
    for row in (
        outliers.approx_outlier_counts(spark, odd_dir).where("n_values > 0").collect()
    ):
        assert_quantile_close(parcels[row.feature].dropna(), 0.75, row.q3)
        assert (
            row.n_outliers
            == (parcels[row.feature] > row.q3 + 1.5 * (row.q3 - row.q1)).sum()
        )
    estimates = profile.approx_distinct_counts(spark, odd_dir).select(
        "feature", "approx_distinct"
    )
    assert dict(estimates.collect()) == pytest.approx(
        parcels.nunique().to_dict(), rel=0.05
    )


def test_table_shapes_match_pandas(spark, odd_dir):
    assert_rows_equal(
        profile.table_shapes(spark, odd_dir),
        [(name, *read_pandas(odd_dir, name).shape) for name in SCHEMAS],
    )

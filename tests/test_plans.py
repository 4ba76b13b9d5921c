"""Check the physical plan properties that jobs need to scale to very large tables."""

import re

import pytest

from tabsift.catalog import jobs
from tests.support import plan_of

# Cartesian and nested loop joins, Python UDFs, and aggregates that buffer a whole group in memory.
FORBIDDEN_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|\b(percentile|median|mode)\("
)
UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)


@pytest.mark.parametrize(
    "name",
    [
        "home_sales_extract",
        "sort_parcels_by_value",
        "value_counts",
        "zip_value_box_stats",
        "zip_error_t_tests",
        "dbscan_parcels",
        "nearest_parcels",
        "k_distance_curve",
        "impute_knn_any_column",
    ],
)
def test_plans_avoid_forbidden_operators_and_unpartitioned_windows(
    spark, data_dir, written, name
):
    result = jobs()[name](spark, data_dir)
    for plan in map(plan_of, [*written.values(), result]):
        assert not re.search(FORBIDDEN_PLAN_PATTERN, plan) and not re.search(
            UNPARTITIONED_WINDOW_PATTERN, plan
        )


@pytest.mark.parametrize("name, column", [("home_sales_features", "county_by_fips")])
def test_preparation_materializes_one_full_intermediate_copy(
    spark, data_dir, written, name, column
):
    result = jobs()[name](spark, data_dir)
    paths = [
        path
        for path, df in written.items()
        if "/scratch-" in path and column in df.columns
    ]
    assert len(paths) == 1
    assert not any(
        re.search(FORBIDDEN_PLAN_PATTERN, plan_of(df))
        for df in [*written.values(), result]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = plan_of(jobs()["county_pair_t_tests"](spark, data_dir))
    assert (
        "In(fips" in plan and "ReadSchema: struct<parcelid:bigint,fips:double>" in plan
    )
    plan = plan_of(jobs()["home_transactions_extract"](spark, data_dir))
    assert "EqualTo(propertylandusetypeid,261)" in plan


@pytest.mark.parametrize(
    "name",
    ["cap_outliers", "min_max_scale_splits", "kmeans_parcels", "approx_stable_split"],
)
def test_fitted_parameters_are_applied_without_shuffle(spark, data_dir, name):
    assert "Exchange" not in plan_of(jobs()[name](spark, data_dir))

import math

import pytest

from tabsift.operators import missing
from tabsift.operators.columns import rename_columns
from tabsift.operators.fill import Imputer
from tabsift.operators.missing import Pruner
from tabsift.operators.outliers import Fences, remove_outliers, find_zscore_outliers
from tests.support import assert_rows_equal


def test_nan_is_missing_but_empty_string_is_not(frame):
    df = frame(
        "id int, `x.y` double, note string",
        [(1, math.nan, ""), (2, None, None), (3, 0.0, "?")],
    )
    assert_rows_equal(
        missing.null_mask(df, ["id"]),
        [(1, True, False), (2, True, True), (3, False, False)],
    )
    assert_rows_equal(
        missing.nulls_by_row(df, ["id"]),
        [(1, 1, 100 / 3), (2, 2, 200 / 3), (3, 0, 0.0)],
    )
    assert [row.feature for row in missing.nulls_by_column(df).collect()] == [
        "x.y",
        "note",
        "id",
    ]
    assert_rows_equal(
        missing.placeholder_to_null(missing.drop_null_rows(df, ["x.y"]), "?"),
        [(3, 0.0, None)],
    )
    with pytest.raises(ValueError, match=r"x\.y \(2\)"):
        missing.require_complete(df, ["id", "x.y"])


def test_column_at_missing_threshold_is_kept_only_if_inclusive(frame):
    df = frame("id int, x int", [(i, i if i > 1 else None) for i in range(10)])
    assert Pruner.fit_missing_limit(df, 0.2, 0.8).columns == ["id", "x"]
    assert Pruner.fit_missing_limit(df, 0.2, 0.8, inclusive=False).columns == ["id"]


@pytest.mark.parametrize("width, rounded, floored", [(5, 4, 3), (6, 4, 4), (10, 8, 7)])
def test_row_thresholds_use_half_even_or_floor_rounding(spark, width, rounded, floored):
    df = spark.range(1).selectExpr(*[f"id AS c{i}" for i in range(width)])
    assert Pruner.fit(df, row_share=0.75).min_values == rounded
    assert Pruner.fit_missing_limit(df, 0.5, 0.75).min_values == floored


def test_columns_are_pruned_before_rows(frame):
    rows = [
        (1, 0, 1.0, None),
        (2, 0, None, 5),
        (3, 0, 3.0, None),
        (4, 0, math.nan, None),
    ]
    df = frame("id int, unwanted int, half double, sparse int", rows)
    assert_rows_equal(missing.prune(df, remove=["unwanted"]), [(1, 1.0), (3, 3.0)])


def test_wide_pruned_table_can_be_renamed_and_joined(spark, tmp_path):
    columns = [f"c{i}" for i in range(40)]
    wide_df = spark.range(3).selectExpr(
        *[f"nullif(id, 1) AS {name}" for name in columns]
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    pruned_df = missing.prune(spark.read.parquet(str(tmp_path / "wide")))
    renamed_df = rename_columns(
        pruned_df, {name: name.upper() + "_new" for name in columns}
    )
    assert len(renamed_df.join(spark.range(3).toDF("C0_new"), "C0_new").collect()) == 2


def test_imputer_applies_per_column_strategy(spark, frame, tmp_path):
    rows = [
        (1.0, 1.0, 1, "b", None),
        (None, 2.0, 2, "a", None),
        (1.0, 9.0, None, None, None),
        (1.0, math.nan, 9, None, None),
    ]
    df = frame("c double, mean double, median int, mode string, none double", rows)
    Imputer.fit(df, {"c": 0.0}, ["mean", "none"], ["median"], ["mode"]).save(
        spark, f"{tmp_path}/filler.json"
    )
    imputer = Imputer.load(spark, f"{tmp_path}/filler.json")
    expected = [
        (1.0, 1.0, 1.0, "b", None, 0),
        (0.0, 2.0, 2.0, "a", None, 1),
        (1.0, 9.0, 2.0, "a", None, 2),
        (1.0, 4.0, 9.0, "a", None, 2),
    ]
    assert_rows_equal(
        imputer.transform(df.withColumn("n", imputer.n_filled(df))), expected
    )


@pytest.fixture
def long_tail(frame):
    return frame("`x.y` double", [1.0, 2.0, 3.0, 4.0, 100.0, None, math.nan])


def test_fences_score_and_cap_outliers_without_imputing(long_tail):
    fences = Fences.fit(long_tail, ["x.y"])
    assert (fences.lower("x.y"), fences.upper("x.y")) == (-1, 7)
    assert [r[0] for r in fences.cap(long_tail).collect()] == [
        1,
        2,
        3,
        4,
        7,
        None,
        None,
    ]
    assert [r[1] for r in fences.add_excess(long_tail).collect()] == [
        0,
        0,
        0,
        0,
        93,
        None,
        None,
    ]
    assert_rows_equal(fences.rank_upper_outliers(long_tail), [("x.y", 7.0, 1, 1)])
    assert_rows_equal(
        fences.describe_excess(long_tail), [("x.y", 7.0, 1, 93.0, None, *[93.0] * 5)]
    )
    assert_rows_equal(
        remove_outliers(long_tail, ["x.y"]), [(1.0,), (2.0,), (3.0,), (4.0,)]
    )


def test_boundary_value_is_listed_but_not_counted_as_outlier(frame, long_tail):
    fences = Fences.fit(long_tail, ["x.y"])
    boundary_df = frame("`x.y` double", [7.0, -1.0, math.nan])
    assert_rows_equal(fences.rows_reaching_upper(boundary_df, "x.y"), [(7.0, 7.0)])
    assert_rows_equal(
        fences.count_outliers(boundary_df).select("n_below", "n_above"), [(0, 0)]
    )
    assert fences.rank_upper_outliers(boundary_df).isEmpty()


def test_outlier_detection_handles_all_null_and_constant_columns(frame):
    df = frame("none double, flat double", [(None, 0.1)] * 3)
    counts = Fences.fit(df, ["none"]).count_outliers(df)
    assert_rows_equal(counts, [("none", 1.5, 0, None, None, None, None, 0, 0)])
    assert remove_outliers(df, ["flat", "none"]).isEmpty()
    assert find_zscore_outliers(df, "flat", limit=0).isEmpty()


def test_remove_outliers_can_use_fences_from_another_column(frame):
    df = frame("age int, income int", [(1, 0), (2, 50), (3, 100), (4, 150), (100, 200)])
    assert remove_outliers(df, ["age"]).count() == 4
    assert remove_outliers(df, ["age"], fence_column="income").count() == 5

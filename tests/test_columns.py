import math

import pytest

from tabsift.operators import columns
from tests.support import assert_rows_equal


def test_renames_columns_simultaneously(frame):
    df = frame("a int, b int", [(1, 2)])
    assert columns.rename_columns(df, {"a": "b", "b": "a", "unknown": "c"}).columns == [
        "b",
        "a",
    ]


def test_remove_columns_reports_unknown_columns(frame):
    with pytest.raises(ValueError, match="nowhere"):
        columns.remove_columns(frame("a int", [1]), ["a", "nowhere"])


def test_normalizes_column_names_and_rejects_collisions(frame):
    df = frame("`Petal.Length` double, Species string", [(1.0, "x")])
    assert columns.normalize_column_names(df).columns == ["petal_length", "species"]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_column_names(frame("`A.b` int, a_b int", [(1, 2)]))


def test_selects_columns_by_type_and_name(frame):
    df = frame(
        "id bigint, `size.m` float, kind string, ok boolean, x_capped double", []
    )
    assert columns.numeric_columns(df, exclude=["id"]) == ["size.m", "x_capped"]
    assert columns.categorical_columns(df) == ["kind", "ok"]
    assert columns.columns_ending_with(df, "_capped") == ["x_capped"]
    predictors, target = columns.split_features_target(df, "size.m", key=["id"])
    assert (predictors.columns, target.columns) == (
        ["id", "kind", "ok", "x_capped"],
        ["id", "size.m"],
    )


def test_melt_skips_missing_values_and_handles_special_column_names(frame):
    df = frame(
        "`a.b` int, `null %` float, value double",
        [(1, math.nan, None), (None, 2.0, 3.0)],
    )
    assert_rows_equal(
        columns.melt_numbers(df, df.columns),
        [("a.b", 1.0), ("null %", 2.0), ("value", 3.0)],
    )
    assert columns.nan_to_null(df).dtypes == df.dtypes


def test_rounds_half_to_even(frame):
    df = frame("x double, n int", [(0.125, 15), (0.375, None), (None, 25)])
    assert_rows_equal(
        columns.round_numbers(df, 2), [(0.12, 15), (0.38, None), (None, 25)]
    )

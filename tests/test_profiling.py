import math

import numpy as np
import pandas as pd
import pytest

from tabsift.operators import charts, frequencies, histograms
from tabsift.operators.describe import describe, group_stats, table_shape
from tabsift.operators.summary import summarize
from tests.support import assert_rows_equal


def counts(histogram_df):
    return [row.n_values for row in histogram_df.orderBy("bin_index").collect()]


def test_describe_handles_all_missing_single_value_and_constant_columns(frame):
    df = frame(
        "none double, one int, flat double",
        [(None, 3, 0.1), (math.nan, None, 0.1), (None, None, 0.1)],
    )
    expected = [
        ("none", 0, *[None] * 8),
        ("one", 1, 3.0, None, *[3.0] * 5, 0.0),
        ("flat", 3, 0.1, 0.0, *[0.1] * 5, 0.0),
    ]
    assert_rows_equal(describe(df, df.columns), expected)
    assert_rows_equal(describe(df, df.columns, exact=False), expected)
    assert_rows_equal(table_shape(df), [(3, 3)])


def test_group_stats_skip_null_keys_and_missing_values(frame):
    df = frame(
        "g string, x double",
        [("a", 1.0), ("a", math.nan), ("a", 3.0), ("b", None), (None, 9.0)],
    )
    assert_rows_equal(
        group_stats(df, ["g"], ["x"]),
        [("a", 3, 2.0, 1.0, 3.0), ("b", 1, None, None, None)],
    )


def test_mode_breaks_ties_by_smallest_value(frame):
    rows = [
        ("b", 10, None),
        ("a", 9, None),
        ("b", 10, math.nan),
        ("a", 9, None),
        *[(None, None, None)] * 3,
    ]
    df = frame("word string, n bigint, none double", rows)
    expected = [("word", None, "a", 2), ("n", 9.0, None, 2), ("none", None, None, 0)]
    assert_rows_equal(frequencies.column_modes(df, df.columns), expected)


@pytest.mark.parametrize("exact", [True, False])
def test_distinct_counts_distinguish_large_integers_but_not_signed_zeros(frame, exact):
    df = frame(
        "big bigint, zero double, none string",
        [(2**60, 0.0, None), (2**60 + 1, -0.0, None)],
    )
    assert_rows_equal(
        frequencies.distinct_counts(df, df.columns, exact),
        [("big", 2, 2), ("zero", 2, 1), ("none", 0, 0)],
    )


def test_distinct_values_report_missing_values_as_single_null(frame):
    df = frame(
        "x double, word string", [(0.0, ""), (-0.0, "a"), (math.nan, "a"), (None, None)]
    )
    assert_rows_equal(
        frequencies.distinct_numeric_values(df, ["x"]), [("x", 0.0), ("x", None)]
    )
    assert_rows_equal(
        frequencies.distinct_string_values(df, ["word"]),
        [("word", word) for word in ("", "a", None)],
    )


def test_binning_functions_use_left_or_right_closed_intervals(frame):
    df = frame("x int", [0, 1, 2, 10, None])
    assert counts(histograms.binned_counts(df, ["x"])) == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert counts(histograms.histogram(df, ["x"])) == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    custom_bins_df = histograms.cut_counts(
        frame("x int", range(13)), "x", [0, 7, 9, 11, 11.5]
    )
    assert counts(custom_bins_df) == [7, 2, 2, 0]


def test_binning_at_floating_point_edges_matches_numpy_and_pandas(frame):
    sample = [i / 100 for i in range(10, 81)]
    df = frame("x double", sample)
    assert counts(histograms.histogram(df, ["x"], 35)) == list(
        np.histogram(sample, 35)[0]
    )
    assert counts(histograms.auto_histogram(df, ["x"])) == list(
        np.histogram(sample, "sturges")[0]
    )
    assert counts(histograms.binned_counts(df, ["x"], 35)) == list(
        pd.Series(sample).value_counts(bins=35, sort=False)
    )


def test_binning_handles_constant_and_all_missing_columns(frame):
    df = frame("flat double, none double", [(7.0, None), (7.0, math.nan)])
    assert counts(histograms.binned_counts(df, df.columns)) == [
        0,
        0,
        0,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
    ]
    assert counts(histograms.histogram(df, df.columns)) == [
        0,
        0,
        0,
        0,
        0,
        2,
        0,
        0,
        0,
        0,
    ]
    assert_rows_equal(
        histograms.auto_histogram(df, df.columns), [("flat", 0, 6.5, 7.5, 2)]
    )
    assert histograms.histogram(df, ["none"]).isEmpty()


@pytest.mark.parametrize(
    "schema, row, sections",
    [
        ("`the key` string, `a.b` boolean", ("k", True), set()),
        (
            "`the key` string, feature int, value float",
            ("k", 1, 2.0),
            {"describe", "bins"},
        ),
    ],
)
def test_summarize_handles_arbitrary_schemas(frame, schema, row, sections):
    reports = summarize(frame(schema, [row]), ["the key"])
    actual_sections = {
        summary_row.section for summary_row in reports["summary"].collect()
    }
    assert actual_sections == {"info", "column_nulls", "row_nulls", "values"} | sections
    assert_rows_equal(reports["head"], [row])
    assert_rows_equal(reports["row_nulls"], [("k", 0, 0.0)])


def test_density_curve_and_mean_interval_handle_constant_and_single_row_groups(frame):
    df = frame(
        "g string, x int",
        [("wide", 1), ("wide", 3), ("flat", 2), ("flat", 2), ("one", 5)],
    )
    curves = charts.density_curve(df, ["g"], "x")
    assert dict(curves.groupBy("g").count().collect()) == {"wide": 100}
    expected = [
        ("wide", 2, 2.0, 0.0400360155, 3.9599639845),
        ("flat", 2, 2.0, 2.0, 2.0),
        ("one", 1, 5.0, None, None),
    ]
    assert_rows_equal(charts.mean_interval(df, ["g"], "x"), expected)

"""Data profiling: column types, summary statistics, value counts and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabsift.operators.columns import categorical_columns, numeric_columns
from tabsift.operators.describe import describe
from tabsift.operators.frequencies import value_counts
from tabsift.operators.histograms import binned_counts
from tabsift.operators.joins import union_all
from tabsift.operators.missing import column_info, nulls_by_row, rows_by_null_count
from tabsift.operators.ordering import head_rows
from tabsift.workspace import run_concurrently

# Maps each item in the 'describe' section to its describe() output column.
_DESCRIBE_ITEMS = {
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "max_value",
}


def summarize(
    df: DataFrame, key: Sequence[str], n_head_rows: int = 3
) -> dict[str, DataFrame]:
    """Return the first rows by key, the ``summary_report``, and missing values per row."""
    return {
        "head": head_rows(df, key, n_head_rows),
        "summary": summary_report(df, key),
        "row_nulls": nulls_by_row(df, key),
    }


def summary_report(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Build a long-format profile with one ``figure`` per ``section``, ``feature`` and ``item``.

    ``info`` has each column's type and non-null count, and ``column_nulls`` its missing values.
    Non-key numeric columns get ``describe`` and ten ``bins``; categorical columns get value counts
    in ``values``. ``row_nulls`` counts rows by their number of missing values.
    """
    numeric_cols = numeric_columns(df, key)
    categorical_cols = categorical_columns(df)
    stats_df, bin_counts_df = run_concurrently(
        df.sparkSession,
        lambda: describe(df, numeric_cols),
        lambda: binned_counts(df, numeric_cols),
    )
    stack_args = ", ".join(
        f"'{item}', {column}" for item, column in _DESCRIBE_ITEMS.items()
    )
    sections = [
        column_info(df).selectExpr(
            "stack(3, 'info', feature, data_type, double(n_values), "
            "'column_nulls', feature, 'count', double(n_missing), "
            "'column_nulls', feature, 'percent', 100 * missing_fraction)"
        ),
        stats_df.selectExpr(
            "'describe'", "feature", f"stack({len(_DESCRIBE_ITEMS)}, {stack_args})"
        ),
        bin_counts_df.selectExpr(
            "'bins'", "feature", "string(bin_index)", "double(n_values)"
        ),
        rows_by_null_count(df).selectExpr(
            "'row_nulls'", "'*'", "string(n_missing)", "double(n_rows)"
        ),
    ]
    if categorical_cols:
        value_counts_df = value_counts(df, categorical_cols)
        sections.append(
            value_counts_df.selectExpr(
                "'values'", "feature", "value_text", "double(n_values)"
            )
        )
    return union_all(sections).toDF("section", "feature", "item", "figure")

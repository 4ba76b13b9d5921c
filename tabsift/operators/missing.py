"""Missing-value reports and removal of sparse columns and rows."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nullif
from pyspark.sql.types import StringType

from tabsift.functions.missing import missing_count, nan_to_null_sql
from tabsift.functions.sqltext import array_sql, as_column, quote, quote_all, text
from tabsift.operators.columns import (
    columns_of_type,
    filter_rows,
    remove_columns,
    select_columns,
)
from tabsift.operators.ordering import number_small_frame
from tabsift.sources.models import Storable


def null_mask(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Return the key columns and a ``<column>_missing`` flag for every other column."""
    flags = [
        f"{nan_to_null_sql(field)} IS NULL AS {quote(field.name + '_missing')}"
        for field in df.schema
        if field.name not in key
    ]
    return df.selectExpr(*quote_all(key), *flags)


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's data type and its total, non-missing and missing counts.

    Uses a single aggregation and also supports streaming DataFrames.
    """
    stats_sql = array_sql(
        f"struct({text(f.name)} AS feature, {text(f.dataType.simpleString())} AS data_type, "
        f"count({nan_to_null_sql(f)}) AS n_values)"
        for f in df.schema
    )
    counts_df = df.selectExpr("count(1) AS n_rows", f"{stats_sql} AS lines")
    return counts_df.selectExpr("inline(lines)", "n_rows").selectExpr(
        "feature",
        "data_type",
        "n_rows",
        "n_values",
        "n_rows - n_values AS n_missing",
        "try_divide(n_rows - n_values, n_rows) AS missing_fraction",
    )


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Return each column's missing count, fraction and percentage, ranked by descending count."""
    report_df = column_info(df).selectExpr(
        "feature",
        "n_missing",
        "missing_fraction",
        "100 * missing_fraction AS missing_percent",
    )
    return number_small_frame(report_df, ["-n_missing", "feature"], "missing_rank")


def nulls_by_row(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row's key with its missing-value count and percentage across all columns."""
    counts_df = df.select(*quote_all(key), missing_count(df.schema).alias("n_missing"))
    return counts_df.selectExpr(
        "*", f"100D * n_missing / {len(df.columns)} AS missing_percent"
    )


def rows_by_null_count(df: DataFrame) -> DataFrame:
    """Count rows grouped by their number of missing values."""
    return (
        nulls_by_row(df, [])
        .groupBy("n_missing", "missing_percent")
        .agg(expr("count(1) AS n_rows"))
    )


def require_complete(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` with per-column counts if any of ``columns`` has missing values."""
    incomplete_columns = (
        column_info(select_columns(df, columns)).filter("n_missing > 0").collect()
        if columns
        else []
    )
    if incomplete_columns:
        raise ValueError(
            "missing values in "
            + ", ".join(f"{c.feature} ({c.n_missing})" for c in incomplete_columns)
        )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.dropna(subset=quote_all(columns))


def placeholder_to_null(
    df: DataFrame, placeholder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of ``placeholder`` with null, in all string columns by default."""
    names = columns_of_type(df, StringType) if columns is None else columns
    return df.withColumns(
        {name: nullif(as_column(name), lit(placeholder)) for name in names}
    )


@dataclass(frozen=True)
class Pruner(Storable):
    """Drops columns that were too sparse at fit time, then rows with too few remaining values.

    The fit methods differ in how they treat threshold boundaries and round the row threshold,
    so each documents its own rule.
    """

    columns: list[str]
    min_values: int

    @classmethod
    def fit(
        cls, df: DataFrame, column_share: float = 0.5, row_share: float = 0.75
    ) -> Self:
        """Require at least ``round(column_share * rows)`` non-missing values per column and
        ``round(row_share * retained columns)`` per row, rounding half to even."""
        stats = column_info(df).collect()
        retained_columns = [
            c.feature for c in stats if c.n_values >= round(column_share * c.n_rows)
        ]
        return cls(retained_columns, round(row_share * len(retained_columns)))

    @classmethod
    def fit_missing_limit(
        cls, df: DataFrame, max_missing: float, row_share: float, inclusive: bool = True
    ) -> Self:
        """Keep columns with a missing fraction below ``max_missing`` (or equal, if ``inclusive``),
        and require at least ``floor(row_share * retained columns)`` non-missing values per row.
        """
        compare = operator.le if inclusive else operator.lt
        stats = column_info(df).collect()
        retained_columns = [
            c.feature for c in stats if compare(c.missing_fraction or 0, max_missing)
        ]
        return cls(retained_columns, math.floor(row_share * len(retained_columns)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Select the retained columns and drop sparse rows, leaving values unchanged."""
        selected_df = select_columns(df, self.columns)
        return filter_rows(
            selected_df,
            missing_count(selected_df.schema) <= len(self.columns) - self.min_values,
        )


def prune(
    df: DataFrame,
    remove: Sequence[str] = (),
    column_share: float = 0.5,
    row_share: float = 0.75,
) -> DataFrame:
    """Drop the ``remove`` columns, then sparse columns, then sparse rows (see ``Pruner.fit``)."""
    remaining_df = remove_columns(df, remove)
    return Pruner.fit(remaining_df, column_share, row_share).transform(remaining_df)

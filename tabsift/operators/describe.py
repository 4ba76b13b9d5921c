"""Summary statistics per column and per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabsift.functions.missing import nan_to_null_sql
from tabsift.functions.sqltext import quote, quote_all
from tabsift.operators.columns import melt_numbers
from tabsift.operators.frequencies import add_missing_features
from tabsift.operators.missing import drop_null_rows
from tabsift.operators.quantiles import QUARTILES, column_quantiles, sketch_sql

# Maps each statistic supported by group_stats to its Spark aggregate function.
_AGGREGATES = {
    "count": "count",
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "sum": "sum",
}


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(1) AS n_rows", f"{len(df.columns)} AS n_columns")


def column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    """Return each numeric column's ``[min, max]``, or ``[None, None]`` if it has no values."""
    ranges_df = (
        melt_numbers(df, columns)
        .groupBy("feature")
        .agg(expr("array(min(value), max(value))"))
    )
    ranges = dict(ranges_df.collect())
    return {name: ranges.get(name, [None, None]) for name in columns}


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max, quartiles and range per numeric column.

    With ``exact=False``, quartiles are approximated with a sketch and only one scan is needed.
    """
    agg_exprs = [
        "count(1) AS n_values",
        "avg(value) AS mean",
        "IF(count(1) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std",
        "min(value) AS min_value",
        "max(value) AS max_value",
    ]
    if not exact:
        sketch = sketch_sql(QUARTILES.values())
        agg_exprs += [f"{sketch}[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    report = melt_numbers(df, columns).groupBy("feature").agg(*map(expr, agg_exprs))
    if exact:
        report = report.join(
            broadcast(column_quantiles(df, columns).drop("n_values")), "feature"
        )
    return add_missing_features(report, columns, ["n_values"]).selectExpr(
        "feature",
        "n_values",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
        "max_value - min_value AS value_range",
    )


def group_stats(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    statistics: Sequence[str] = ("mean", "min", "max"),
    size: str = "n_rows",
) -> DataFrame:
    """Compute each group's row count and ``<column>_<statistic>`` over non-missing values.

    Rows with a missing grouping key are excluded.
    """
    unknown = [name for name in statistics if name not in _AGGREGATES]
    if unknown:
        raise ValueError(
            f"unknown statistics {unknown}; choose from {list(_AGGREGATES)}"
        )
    agg_exprs = [
        f"{_AGGREGATES[stat]}({nan_to_null_sql(df.schema[name])}) AS {quote(f'{name}_{stat}')}"
        for name in columns
        for stat in statistics
    ]
    groups = drop_null_rows(df, by).groupBy(*quote_all(by))
    return groups.agg(expr(f"count(1) AS {quote(size)}"), *map(expr, agg_exprs))

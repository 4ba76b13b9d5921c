"""Distinct values, value counts and modes for multiple columns in one scan.

Counts are partially aggregated by column and value before the shuffle, so a heavily skewed value
shuffles only one row per task, and a high-cardinality column is distributed across all tasks.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit
from pyspark.sql.types import NumericType

from tabsift.functions.missing import number_sql, nan_to_null_sql
from tabsift.functions.sqltext import array_sql, quote, quote_all, text
from tabsift.operators.columns import melt, melt_numbers, select_columns, with_sql
from tabsift.operators.ordering import running_total
from tabsift.workspace import create_literal_df

# 2**15 HyperLogLog registers estimate a distinct count with a standard error of about 0.6%.
_SKETCH_BITS = 15


def add_missing_features(
    report: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each feature not in ``report``, with 0 in ``zero`` and null elsewhere."""
    features = create_literal_df(
        report.sparkSession, [[name] for name in columns], "feature string"
    )
    return features.join(broadcast(report), "feature", "left").fillna(0, list(zero))


def distinct_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's distinct values, including one null if any are missing."""
    melted_df = melt(df, {name: f"double({quote(name)})" for name in columns})
    return melted_df.selectExpr(
        "feature", f"{number_sql('value')} AS distinct_value"
    ).distinct()


def distinct_string_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``distinct_numeric_values``, but for any column type, with values cast to strings."""
    return _melt_as_string(df, columns).toDF("feature", "distinct_value").distinct()


def numeric_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-missing ``value`` per numeric column as ``n_values``."""
    return (
        melt_numbers(df, columns)
        .groupBy("feature", "value")
        .agg(expr("count(1) AS n_values"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-missing value (``value_text``) per column as ``n_values``."""
    melted_df = _melt_as_string(df, columns).filter("value IS NOT NULL")
    return (
        melted_df.groupBy("feature", "value")
        .count()
        .toDF("feature", "value_text", "n_values")
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with a ``count_rank`` by descending count, then ``value_text``."""
    order = [desc("n_values"), col("value_text")]
    return running_total(
        value_counts(df, columns), ["feature"], order, lit(1), "count_rank"
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute ``n_values`` and ``n_distinct`` for each column, ignoring missing values.

    With ``exact=False``, a fixed-size sketch per column avoids shuffling the distinct values.
    """
    if not exact:
        return _approx_distinct_counts(select_columns(df, columns))
    agg_exprs = expr("sum(frequency) AS n_values"), expr("count(1) AS n_distinct")
    report = _typed_counts(df, columns).groupBy("feature").agg(*agg_exprs)
    return add_missing_features(report, columns, ["n_values", "n_distinct"])


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-missing mode (the smallest value on ties) and its ``frequency``.

    The mode is in ``mode_number`` for numeric columns and in ``mode_text`` for all other types.
    """
    modes = _typed_modes(df, columns)
    fields = modes.drop("feature", "frequency").schema
    numeric_exprs = [
        f"double({f.name})" for f in fields if isinstance(f.dataType, NumericType)
    ]
    string_exprs = [
        f"string({f.name})" for f in fields if not isinstance(f.dataType, NumericType)
    ]
    report = modes.selectExpr(
        "feature",
        f"coalesce({', '.join([*numeric_exprs, 'double(NULL)'])}) AS mode_number",
        f"coalesce({', '.join([*string_exprs, 'string(NULL)'])}) AS mode_text",
        "frequency",
    )
    return add_missing_features(report, columns, ["frequency"])


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return each column's mode in its original type, omitting columns with no values."""
    modes = _typed_modes(df, columns).drop("frequency").collect()
    return {
        feature: next(v for v in values if v is not None) for feature, *values in modes
    }


def _melt_as_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = select_columns(df, columns).schema
    return melt(
        df, {field.name: f"string({nan_to_null_sql(field)})" for field in fields}
    )


def _approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct counts from hashes, as HLL supports few types and skips empty strings."""
    hashes = {
        f.name: f"nvl2({nan_to_null_sql(f)}, xxhash64({quote(f.name)}), NULL)"
        for f in df.schema
    }
    stats_expr = array_sql(
        f"struct({text(name)} AS feature, count({quote(name)}) AS n_values, "
        f"hll_sketch_estimate(hll_sketch_agg({quote(name)}, {_SKETCH_BITS})) AS n_distinct)"
        for name in hashes
    )
    return (
        with_sql(df, hashes)
        .selectExpr(f"{stats_expr} AS lines")
        .selectExpr("inline(lines)")
    )


def _typed_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = _typed_counts(df, columns)
    value_cols_sql = ", ".join(counts.drop("feature", "frequency").columns)
    modes = counts.groupBy("feature").agg(
        expr(f"min(struct(-frequency AS rank, {value_cols_sql}, frequency)) AS best")
    )
    return modes.select("feature", "best.*").drop("rank")


def _typed_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts as ``feature``, one value column per data type, and ``frequency``.

    Each value is stored in the column for its type, since casting could merge or reorder values.
    """
    columns_by_type = defaultdict(list)
    for field in select_columns(df, columns).schema:
        columns_by_type[field.dataType].append(field.name)
    names, array_exprs, value_exprs = [], [], {}
    for i, same_type_cols in enumerate(columns_by_type.values()):
        array_exprs.append(f"{array_sql(quote_all(same_type_cols))} AS cells{i}")
        value_exprs[f"slot{i}"] = f"get(cells{i}, _at - {len(names)})"
        names += same_type_cols
    explode_expr = f"posexplode({array_sql(map(text, names))}) AS (_at, feature)"
    exploded_df = df.selectExpr(*array_exprs).selectExpr("*", explode_expr)
    non_null_df = with_sql(exploded_df, value_exprs).dropna(
        how="all", subset=list(value_exprs)
    )
    return non_null_df.groupBy("feature", *value_exprs).agg(
        expr("count(1) AS frequency")
    )

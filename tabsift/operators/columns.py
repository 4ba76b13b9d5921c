"""Helpers for selecting, renaming and reshaping columns. None of them triggers a Spark job."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from tabsift.functions.missing import nan_to_null_sql
from tabsift.functions.sqltext import array_sql, quote, quote_all, text


def require_columns(
    df: DataFrame, names: Iterable[str], problem: str = "not in the table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"needed columns are {problem}: {', '.join(missing)}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order."""
    require_columns(df, names)
    return df.selectExpr(*quote_all(names))


def remove_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns. Unlike ``DataFrame.drop``, raise if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that names can be swapped. Unknown names are ignored."""
    return with_names(df, [new_names.get(name, name) for name in df.columns])


def normalize_name(name: str) -> str:
    """Lowercase a column name and replace dots with underscores."""
    return name.lower().replace(".", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising if the results collide."""
    return with_names(df, [normalize_name(name) for name in df.columns])


def with_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, raising on duplicate names."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
    return df.toDF(*names)


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it collides with no column in ``dfs``."""
    existing = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing:
        candidate += "_"
    return candidate


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where``, avoiding slow planning when the condition uses many columns.

    The optimizer derives a constraint for every subset of a filter's columns that is later aliased,
    which takes minutes with about a dozen columns or more. Exploding an array that is null for the
    rejected rows gives the same result and leaves no constraints to propagate.
    """
    return df.withColumn("_keep", explode(when(condition, expr("array(true)")))).drop(
        "_keep"
    )


def columns_of_type(
    df: DataFrame, *types: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of columns matching any of ``types``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names. Pass keys in ``exclude``, as they are not features."""
    return columns_of_type(df, NumericType, exclude=exclude)


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the non-numeric column names."""
    return columns_of_type(df, DataType, exclude=[*exclude, *numeric_columns(df)])


def columns_ending_with(df: DataFrame, suffix: str) -> list[str]:
    """Return the column names ending with ``suffix``, in schema order."""
    return [name for name in df.columns if name.endswith(suffix)]


def split_features_target(
    df: DataFrame, target: str, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into feature and target DataFrames, keeping the join key in both."""
    return remove_columns(df, [target]), select_columns(df, [*key, target])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark's aggregates skip only nulls."""
    return df.selectExpr(
        *[f"{nan_to_null_sql(field)} AS {quote(field.name)}" for field in df.schema]
    )


def round_numbers(df: DataFrame, decimals: int) -> DataFrame:
    """Round all floating-point columns using half-even rounding."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return with_sql(
        df, {name: f"bround({quote(name)}, {decimals})" for name in float_cols}
    )


def select_non_null_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Select ``by`` and ``column`` (as the double ``value``), dropping rows with missing values."""
    values = df.selectExpr(*quote_all(by), f"CAST({quote(column)} AS DOUBLE) AS value")
    return values.dropna()


def melt(
    df: DataFrame, expressions: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named SQL expressions into ``feature`` and ``value``, retaining the ``keep`` columns.

    In long format, one grouped aggregation covers all columns in a single scan. Unlike with
    ``unpivot``, the generated code also stays small enough for the JVM to compile.
    """
    exploded = df.selectExpr(
        *quote_all(keep),
        f"posexplode({array_sql(expressions.values())}) AS (_at, value)",
    )
    return exploded.selectExpr(
        *quote_all(keep),
        f"{array_sql(map(text, expressions))}[_at] AS feature",
        "value",
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles with ``melt``, dropping null and NaN values."""
    require_columns(df, columns)
    expressions = {name: f"double({quote(name)})" for name in columns} or {
        "": "double(NULL)"
    }
    return melt(df, expressions, keep).filter("value IS NOT NULL AND NOT isnan(value)")

"""Expressions for missing values: null in any column, or NaN in a floating-point column."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabsift.functions.sqltext import quote, text, total


def nan_to_null_sql(field: StructField) -> str:
    """Build SQL that selects the column, converting NaN to null."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quote(field.name)}, NULL)"
    return quote(field.name)


def number_sql(name: str) -> str:
    """Build SQL that casts a numeric column to double, converting NaN to null."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def is_complete_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate for rows with no missing values in the given numeric columns."""
    return " AND ".join(f"{number_sql(name)} IS NOT NULL" for name in columns)


def missing_count(fields: Iterable[StructField]) -> Column:
    """Count the missing values per row across the given columns."""
    return expr(total(f"int({nan_to_null_sql(field)} IS NULL)" for field in fields))


def missing_column_names(fields: Iterable[StructField]) -> Column:
    """Return each row's missing columns as comma-separated names, or an empty string if none."""
    exprs = [
        f"IF({nan_to_null_sql(field)} IS NULL, {text(field.name)}, NULL)"
        for field in fields
    ]
    return expr(f"concat_ws(',', {', '.join(exprs)})")

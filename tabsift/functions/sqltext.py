"""Quoting helpers for the SQL snippets that operators pass to ``selectExpr`` and ``F.expr``.

Wide projections are built as SQL strings because every ``Column`` operation is a call into the
JVM; for a table with dozens of columns, those calls take longer than query planning.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks.

    Spark substitutes ``${variable}`` even inside backticks, which could leak environment values
    into a plan. This cannot be escaped, so such names are rejected; ``as_column`` accepts any name.
    """
    if "${" in name:
        raise ValueError(
            f"rename the column {name!r}: Spark would read ${{ as a variable"
        )
    return _quote_with_backticks(name)


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def as_column(column: Column | str) -> Column:
    """Convert a literal column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(_quote_with_backticks(column)) if isinstance(column, str) else column


def double(value: float | None) -> str:
    """Build a SQL double literal that round-trips exactly."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def text(value: str) -> str:
    """Build a SQL string literal, escaping braces to prevent ``${variable}`` substitution."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def array_sql(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def total(terms: Iterable[str]) -> str:
    """Build a SQL sum (0 if empty) as a balanced tree, so that thousands of terms still parse."""
    terms = list(terms)
    if len(terms) <= 8:
        return f"({' + '.join(terms) or '0'})"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def _quote_with_backticks(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

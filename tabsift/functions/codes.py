"""Conversions between codes, labels and numbers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from tabsift.functions.sqltext import as_column


def map_values(column: Column | str, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``, returning null for unmapped values."""
    if not mapping:
        return lit(None)
    value = as_column(column)
    return coalesce(
        *[when(value == key, lit(mapped)) for key, mapped in mapping.items()]
    )


def recode(column: Column | str, labels: Mapping[float, str]) -> Column:
    """Map numeric codes to labels. Unmapped codes become strings, without decimals if integral."""
    code = as_column(column)
    int_code = code.try_cast("bigint")
    fallback = when(code == int_code, int_code.cast("string")).otherwise(
        code.cast("string")
    )
    return coalesce(map_values(code, labels), fallback)


def parse_integer(
    column: Column | str, phrases: Mapping[str, int], strict: bool = False
) -> Column:
    """Parse a bigint from one to nine ASCII digits or an exact match in ``phrases``.

    Any other string returns null, or fails the job if ``strict`` is set.
    """
    raw_value = as_column(column)
    candidates = [
        when(raw_value.rlike(r"\A[0-9]{1,9}\z"), raw_value.try_cast("bigint")),
        map_values(raw_value, phrases),
    ]
    if strict:
        error_message = concat(lit("not a whole number: "), raw_value)
        candidates.append(when(raw_value.isNotNull(), raise_error(error_message)))
    return coalesce(*candidates)


def indicator(column: Column | str, value: object) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise, using null-safe equality."""
    return as_column(column).eqNullSafe(value).cast("int")

"""Date parsing and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, replace, when

from tabsift.functions.sqltext import as_column

# Year, month and day with a consistent separator. Year 0000 is not a valid calendar year.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"


def parse_date(column: Column | str) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` or ``YYYY/MM/DD`` format; return null if invalid."""
    raw_value = as_column(column)
    normalized = replace(raw_value, lit("/"), lit("-"))
    return when(raw_value.rlike(_DATE_PATTERN), normalized.try_cast("date"))


def format_month_year(column: Column | str) -> Column:
    """Format a date as ``MM/YYYY``."""
    return date_format(as_column(column), "MM/yyyy")


def month_name(column: Column | str) -> Column:
    """Return the English month name of a date."""
    return date_format(as_column(column), "MMMM")


def age_at_year(year: int, start_year: Column | str) -> Column:
    """Return the number of years from ``start_year`` to ``year``, propagating nulls."""
    return lit(year) - as_column(start_year)

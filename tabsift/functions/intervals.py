"""Binning with explicit edges and left-open, right-closed intervals."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import double, quote, text


def bin_labels(edges: Sequence[float]) -> list[str]:
    """Return the bin labels in order, formatted like ``(0, 40]``."""
    if len(edges) < 2 or any(not lower < upper for lower, upper in pairwise(edges)):
        raise ValueError(
            f"bin edges must be two or more rising numbers, got {list(edges)}"
        )
    return [f"({lower}, {upper}]" for lower, upper in pairwise(edges)]


def in_bin(column: str, lower: float, upper: float) -> Column:
    """Check whether the value is in the interval ``(lower, upper]``."""
    return expr(_in_bin_sql(column, lower, upper))


def cut(column: str, edges: Sequence[float]) -> Column:
    """Return the value's bin label, or null if the value is missing or out of range."""
    cases = [
        f"WHEN {_in_bin_sql(column, lower, upper)} THEN {text(label)}"
        for label, (lower, upper) in zip(bin_labels(edges), pairwise(edges))
    ]
    return expr(f"CASE {' '.join(cases)} END")


def round_down_sql(column: str, step: float) -> str:
    """Build SQL to round down to a multiple of ``step``; integer inputs give an integer."""
    if not step > 0:
        raise ValueError(f"the step must be positive, got {step}")
    if isinstance(step, int):
        return f"({quote(column)} - pmod({quote(column)}, {step}))"
    return f"(floor({number_sql(column)} / {double(step)}) * {double(step)})"


def _in_bin_sql(column: str, lower: float, upper: float) -> str:
    return f"({quote(column)} > {double(lower)} AND {quote(column)} <= {double(upper)})"

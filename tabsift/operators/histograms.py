"""Histograms and bin counts, including empty bins."""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tabsift.functions.intervals import bin_labels, cut
from tabsift.operators.columns import melt_numbers, with_sql
from tabsift.operators.describe import column_ranges
from tabsift.operators.quantiles import fit_quantiles
from tabsift.workspace import create_literal_df, get_shuffle_partitions

# The first right-closed bin is extended by this fraction of the range to include the minimum.
_MARGIN = 0.001

# Empty bins are generated in blocks of this size, since a data-driven width can yield millions.
_BINS_PER_BLOCK = 100_000


class _Bins(NamedTuple):
    """Equal-width bins of one column from ``low`` to ``high``."""

    feature: str
    n_bins: int
    low: float
    high: float
    first_edge: float
    only_bin: int | None = None


_BINS_SCHEMA = "feature string, n_bins int, low double, high double, first_edge double, only_bin int"


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Count values in equal-width, left-closed bins; the last bin also includes the maximum.

    A constant column's range is padded by 0.5 on each side. Columns with no values yield no rows.
    """
    ranges = _non_null_ranges(df, columns, n_bins)
    return _count_per_bin(
        df,
        [_left_closed_bins(name, n_bins, *bounds) for name, bounds in ranges.items()],
        ">=",
    )


def auto_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a ``histogram`` with the smaller of the Sturges and Freedman-Diaconis bin widths."""
    bins, probabilities = [], (0, 0.25, 0.75, 1)
    for name, summary in fit_quantiles(df, columns, probabilities).items():
        low, q1, q3, high = map(summary.quantile, probabilities)
        sturges = (high - low) / (math.log2(summary.n_values) + 1)
        freedman_diaconis = 2 * (q3 - q1) / summary.n_values ** (1 / 3)
        width = min(sturges, freedman_diaconis or sturges)
        bins.append(
            _left_closed_bins(
                name, math.ceil((high - low) / width) if width else 1, low, high
            )
        )
    return _count_per_bin(df, bins, ">=")


def binned_counts(df: DataFrame, columns: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Count values in equal-width, right-closed bins.

    The first edge is 0.1% of the range below the minimum. A constant column's range is instead
    padded by 0.1% of its value on each side, and its values are counted in the middle bin.
    """
    ranges = _non_null_ranges(df, columns, n_bins)
    return _count_per_bin(
        df,
        [_right_closed_bins(name, n_bins, *bounds) for name, bounds in ranges.items()],
        ">",
    )


def cut_counts(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Count values in the right-closed bins defined by ``edges``, ignoring out-of-range values."""
    bins_df = create_literal_df(
        df.sparkSession,
        [
            (i, label, *bounds)
            for i, (label, bounds) in enumerate(zip(bin_labels(edges), pairwise(edges)))
        ],
        "bin_index int, bin_label string, lower_edge double, upper_edge double",
    )
    counts = df.groupBy(cut(column, edges).alias("bin_label")).agg(
        expr("count(1) AS n_values")
    )
    return bins_df.join(broadcast(counts), "bin_label", "left").fillna(0, ["n_values"])


def _non_null_ranges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list]:
    if n_bins < 1:
        raise ValueError(f"at least one bin is needed, got {n_bins}")
    return {
        name: bounds
        for name, bounds in column_ranges(df, columns).items()
        if None not in bounds
    }


def _left_closed_bins(feature: str, n_bins: int, low: float, high: float) -> _Bins:
    margin = 0.5 if low == high else 0.0
    return _Bins(feature, n_bins, low - margin, high + margin, first_edge=low - margin)


def _right_closed_bins(feature: str, n_bins: int, low: float, high: float) -> _Bins:
    if low < high:
        return _Bins(
            feature, n_bins, low, high, first_edge=low - _MARGIN * (high - low)
        )
    margin = _MARGIN * (abs(low) or 1)
    return _Bins(
        feature, n_bins, low - margin, high + margin, low - margin, (n_bins - 1) // 2
    )


def _edge_sql(index: str) -> str:
    return f"(low + ({index}) * ((high - low) / n_bins))"


def _count_per_bin(df: DataFrame, bins: Sequence[_Bins], operator: str) -> DataFrame:
    """Count values per bin; ``value <operator> edge`` selects the bin above an inner edge."""
    bins_df = create_literal_df(df.sparkSession, bins, _BINS_SCHEMA)
    values = melt_numbers(df, [b.feature for b in bins]).join(
        broadcast(bins_df), "feature"
    )
    # Find the nearest edge by division, then compare against it directly to avoid rounding errors.
    values = with_sql(
        values, {"nearest": "int(rint((value - low) / (high - low) * n_bins))"}
    )
    index_expr = f"IF(value {operator} {_edge_sql('nearest')}, nearest, nearest - 1)"
    binned_df = values.selectExpr(
        "feature",
        f"coalesce(only_bin, greatest(0, least({index_expr}, n_bins - 1))) AS bin_index",
        "1 AS n",
    )
    blocks = bins_df.selectExpr(
        "*", f"explode(sequence(0, n_bins - 1, {_BINS_PER_BLOCK})) AS first"
    )
    if max((b.n_bins for b in bins), default=0) > _BINS_PER_BLOCK:
        blocks = blocks.repartition(
            get_shuffle_partitions(df.sparkSession), "feature", "first"
        )
    explode_expr = (
        f"explode(sequence(first, least(first + {_BINS_PER_BLOCK}, n_bins) - 1))"
    )
    zero_counts = blocks.selectExpr("feature", f"{explode_expr} AS bin_index", "0 AS n")
    counts = (
        binned_df.union(zero_counts)
        .groupBy("feature", "bin_index")
        .agg(expr("sum(n) AS n_values"))
    )
    return counts.join(broadcast(bins_df), "feature").selectExpr(
        "feature",
        "bin_index",
        f"IF(bin_index = 0, first_edge, {_edge_sql('bin_index')}) AS lower_edge",
        f"IF(bin_index = n_bins - 1, high, {_edge_sql('bin_index + 1')}) AS upper_edge",
        "n_values",
    )

"""Exact quantiles for columns and groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module avoids
shuffling the raw values. The first scan builds a coarse histogram to locate the bucket containing
each requested position. Later scans refine only those buckets, until each has one distinct value.
Counts are partially aggregated before the shuffle and each group has a bounded number of buckets,
so neither large groups nor frequent values cause skew. Integers up to a few hundred take one
scan, most other columns two, and a trillion distinct values three or four.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tabsift.functions.sqltext import array_sql, double, quote, quote_all
from tabsift.operators.columns import select_non_null_values, require_columns
from tabsift.operators.joins import lookup_join
from tabsift.workspace import create_literal_df, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# Refinement splits a bucket into its distinct values if it has at most MAX_SORTED_VALUES rows,
# and into FINE_BUCKETS sub-buckets otherwise.
MAX_SORTED_VALUES = 250_000
FINE_BUCKETS = 16_384

# Log-scale buckets (256 per power of two), so the first scan needs no prior statistics.
_COARSE_BUCKET_SQL = (
    "IF(value = 0, 0, int(signum(value) * (256 * log2(abs(value)) + 1000000)))"
)


@dataclass(frozen=True)
class OrderStatistics:
    """Selected order statistics of a column's non-missing values, sorted ascending."""

    n_values: int
    buckets: list[Row]

    def at(self, position: int) -> float:
        """Return the value at a zero-based position, which must have been requested at fit time."""
        return next(
            b._low for b in self.buckets if b._before <= position < b._before + b._n
        )

    def quantile(self, probability: float) -> float:
        """Return the linearly interpolated value at position ``probability * (n_values - 1)``."""
        position = probability * (self.n_values - 1)
        lower = self.at(math.floor(position))
        upper = self.at(math.ceil(position))
        return lower if lower == upper else lower + (upper - lower) * (position % 1)


def fit_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Iterable[float]
) -> dict[str, OrderStatistics]:
    """Compute each column's order statistics for the given quantiles, omitting empty columns."""
    return fit_order_statistics(df, columns, _bracketing_positions(probabilities))


def fit_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[str],
    bucket_sql: str = _COARSE_BUCKET_SQL,
) -> dict[str, OrderStatistics]:
    """Compute each column's order statistics at ``positions``.

    Positions are SQL expressions that may reference ``n_values``. Each scan collects one bucket
    per column and position, and reads only the unresolved columns. If the distribution is known,
    a custom ``bucket_sql`` can save scans. It must be an integer expression that is monotonically
    non-decreasing in ``value``.
    """
    require_columns(df, columns)
    order_stats: dict[str, OrderStatistics] = {}
    buckets_df = _find_coarse_buckets(
        _cells(df, dict(enumerate(columns))), ["_column"], positions, bucket_sql
    )
    while True:
        unresolved = []
        for bucket in buckets_df.collect():
            stats = order_stats.setdefault(
                columns[bucket._column], OrderStatistics(bucket.n_values, [])
            )
            (unresolved if bucket._low < bucket._high else stats.buckets).append(bucket)
        if not unresolved:
            return order_stats
        values_df = _cells(
            df, {b._column: columns[b._column] for b in sorted(unresolved)}
        )
        unresolved_df = create_literal_df(
            df.sparkSession, unresolved, buckets_df.schema
        )
        buckets_df = _refine_buckets(
            values_df, unresolved_df, ["_column"], positions, bucket_sql
        )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per non-empty ``feature``, with ``n_values`` and each named quantile."""
    rows = [
        (name, stats.n_values, *map(stats.quantile, probabilities.values()))
        for name, stats in fit_quantiles(df, columns, probabilities.values()).items()
    ]
    quantile_fields = ", ".join(f"{quote(name)} double" for name in probabilities)
    return create_literal_df(
        df.sparkSession, rows, f"feature string, n_values bigint, {quantile_fields}"
    )


def group_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per group with ``n_values`` and each named quantile, for any number of groups.

    Rows with a missing group key or value are excluded. Groups are not collected to the driver.
    """
    values_df = select_non_null_values(df, group_by, column)
    positions = _bracketing_positions(probabilities.values())
    buckets_df = _find_coarse_buckets(values_df, group_by, positions)
    max_bucket_size = math.inf
    while max_bucket_size > MAX_SORTED_VALUES:
        buckets_df = materialize(buckets_df)
        unresolved_df = buckets_df.filter("_low < _high")
        max_bucket_size = unresolved_df.selectExpr("coalesce(max(_n), 0)").first()[0]
        if max_bucket_size:
            refined_df = _refine_buckets(values_df, unresolved_df, group_by, positions)
            buckets_df = buckets_df.filter("_low = _high").unionByName(refined_df)

    quantile_exprs = []
    for name, probability in probabilities.items():
        lower, upper = (
            f"max(IF({_contains_position_sql(p)}, _low, NULL))"
            for p in _bracketing_positions([probability])
        )
        interpolated = f"{lower} + ({upper} - {lower}) * ({_position(probability)} % 1)"
        quantile_exprs.append(
            expr(f"IF({lower} = {upper}, {lower}, {interpolated}) AS {quote(name)}")
        )
    return buckets_df.groupBy(*quote_all(group_by), "n_values").agg(*quantile_exprs)


def sketch_sql(probabilities: Iterable[float]) -> str:
    """Return SQL for an array of approximate quantiles of ``value``, using a fixed-size sketch."""
    return f"percentile_approx(value, {array_sql(map(double, probabilities))}, {SKETCH_ACCURACY})"


def _cells(df: DataFrame, columns: Mapping[int, str]) -> DataFrame:
    """Unpivot non-missing values, keyed by ``_column`` index (faster to group by than a name)."""
    values_sql = array_sql(
        [f"double({quote(name)})" for name in columns.values()] or ["double(NULL)"]
    )
    exploded_df = df.selectExpr(f"posexplode({values_sql}) AS (at, value)")
    non_missing_df = exploded_df.filter("value IS NOT NULL AND NOT isnan(value)")
    return non_missing_df.selectExpr(
        f"{array_sql(map(str, columns or [0]))}[at] AS _column", "value"
    )


def _position(probability: float) -> str:
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability must lie between 0 and 1, got {probability}")
    return f"({double(probability)} * (n_values - 1))"


def _bracketing_positions(probabilities: Iterable[float]) -> list[str]:
    return [
        f"{round_fn}({_position(p)})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]


def _contains_position_sql(position: str) -> str:
    return f"({position} >= _before AND {position} < _before + _n)"


def _find_coarse_buckets(
    values_df: DataFrame,
    group_by: Sequence[str],
    positions: Sequence[str],
    bucket_sql: str = _COARSE_BUCKET_SQL,
) -> DataFrame:
    """Return the range, count and ``_before`` offset of coarse buckets containing a position."""
    group_keys = quote_all(group_by)
    counts_df = _aggregate_buckets(
        values_df.selectExpr("*", f"{bucket_sql} AS _coarse"), [*group_keys, "_coarse"]
    )
    buckets_df = counts_df.selectExpr(
        "*",
        f"{_cumulative_count_sql('CURRENT ROW', group_keys)} - _n AS _before",
        f"{_cumulative_count_sql('UNBOUNDED FOLLOWING', group_keys)} AS n_values",
    )
    return buckets_df.filter(" OR ".join(map(_contains_position_sql, positions)))


def _refine_buckets(
    values_df: DataFrame,
    buckets_df: DataFrame,
    group_by: Sequence[str],
    positions: Sequence[str],
    bucket_sql: str = _COARSE_BUCKET_SQL,
) -> DataFrame:
    """Split the buckets and return the sub-buckets containing a position, with the same columns."""
    bucket_keys = [*quote_all(group_by), "_coarse", "n_values", "_start"]
    joined_df = lookup_join(
        values_df.selectExpr("*", f"{bucket_sql} AS _coarse"),
        buckets_df,
        [*group_by, "_coarse"],
    )
    sub_bucket_sql = f"rint((value - _low) / (_high - _low) * {FINE_BUCKETS})"
    bucketed_df = joined_df.filter("value >= _low AND value <= _high").selectExpr(
        "*",
        "_before AS _start",
        f"IF(_n <= {MAX_SORTED_VALUES}, value, {sub_bucket_sql}) AS _part",
    )
    refined_df = _aggregate_buckets(bucketed_df, [*bucket_keys, "_part"]).selectExpr(
        "* EXCEPT (_start, _part)",
        f"_start + {_cumulative_count_sql('CURRENT ROW', bucket_keys)} - _n AS _before",
    )
    return refined_df.filter(" OR ".join(map(_contains_position_sql, positions)))


def _aggregate_buckets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = ("min(value) AS _low", "max(value) AS _high", "count(1) AS _n")
    return values_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def _cumulative_count_sql(frame_end: str, partition_by: Sequence[str]) -> str:
    order_sql = f"ORDER BY _low ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"sum(_n) OVER (PARTITION BY {', '.join(partition_by)} {order_sql})"

"""Bootstrap confidence intervals for the means of groups of any size (Efron 1979).

Each resample draws, with replacement, as many values as the group contains. Distinct values are
hash-partitioned into bounded-size shards that cover consecutive row ranges. The number of draws per
shard is found by recursively bisecting the group, with a binomial draw at each split seeded by the
split position. Each shard can therefore compute its draw count independently, the counts sum to the
group size, and no resample is materialized.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftrightunsigned, xxhash64

from tabsift.functions.sqltext import double, quote
from tabsift.operators.columns import select_non_null_values, with_sql
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.workspace import materialize, ship_package, get_shuffle_partitions

SHARD_VALUES = 8_192

# Up to this many rows per distinct value, sampling rows is faster than sampling multinomial counts.
_FEW_COPIES = 8


def bootstrap_means(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n_values``, ``mean``, confidence interval and ``resample_means``.

    ``resample_means`` is sorted ascending, and ``ci_low`` and ``ci_high`` are its interpolated
    quantiles. Rows with a missing group or value are dropped, and duplicate rows are sampled
    independently. A given seed gives bit-identical results regardless of row order or partitioning.
    """
    if n_resamples < 2 or not 0 < confidence < 1:
        raise ValueError(
            "it takes two or more resamples, and a confidence between 0 and 1"
        )
    group_columns = [f"group{i}" for i in range(len(by))]
    values = select_non_null_values(df, by, column).toDF(*group_columns, "value")
    shards = _build_shards(
        values.selectExpr(
            f"struct({', '.join(['0', *group_columns])}) AS group", "value"
        )
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            partial_means = pa.array([_compute_partial_means(shard, n_resamples)])
            yield shard.select(["group", "shape"]).append_column(
                "shares", partial_means
            )

    ship_package(df.sparkSession)
    seeded = shards.withColumn(
        "seed", shiftrightunsigned(xxhash64(lit(seed), "group"), 1)
    )
    schema = shards.selectExpr("group", "shape", "array(double(NULL)) AS shares").schema
    partial_means_df = seeded.mapInArrow(resample, schema)
    # Sum as decimals so that the result does not depend on summation order.
    mean_sql = "double(sum(CAST(share AS DECIMAL(38, 36)))) * shape.scale"
    means = (
        partial_means_df.selectExpr(
            "group", "shape", "posexplode(shares) AS (resample, share)"
        )
        .groupBy("group", "shape", "resample")
        .agg(expr(f"greatest(shape.low, least(shape.high, {mean_sql})) AS mean"))
        .groupBy("group", "shape")
        .agg(
            expr("min_by(mean, resample) AS mean"),
            expr(
                "sort_array(collect_list(IF(resample > 0, mean, NULL))) AS resample_means"
            ),
        )
    )
    return means.selectExpr(
        *[f"group.{alias} AS {quote(name)}" for alias, name in zip(group_columns, by)],
        "shape.n_values",
        "mean",
        f"{_quantile_sql('resample_means', n_resamples, (1 - confidence) / 2)} AS ci_low",
        f"{_quantile_sql('resample_means', n_resamples, (1 + confidence) / 2)} AS ci_high",
        "resample_means",
    )


def _build_shards(values: DataFrame) -> DataFrame:
    """Return one row per shard with group stats (``shape``), ``values`` and ``end`` row offset."""
    counts = materialize(
        values.groupBy("group", "value").agg(count("*").alias("copies"))
    )
    stats_sql = """struct(sum(copies) AS n_values, count(1) AS n_distinct, min(value) AS low,
        max(value) AS high, nvl(nullif(max(abs(value)), 0), 1) AS scale) AS shape"""
    group_stats = materialize(counts.groupBy("group").agg(expr(stats_sql)))
    shard_sql = f"pmod(xxhash64(value), ceil(shape.n_distinct / {SHARD_VALUES}))"
    sharded = with_sql(
        lookup_join(counts, group_stats, ["group"]), {"shard": shard_sql}
    )
    shard_key = ["group", "shard"]
    shard_sizes = sharded.groupBy(*shard_key).agg(F.sum("copies").alias("size"))
    end_offsets = running_total(shard_sizes, ["group"], ["shard"], col("size"), "end")
    shard_values = (
        sharded.repartition(get_shuffle_partitions(values.sparkSession), *shard_key)
        .groupBy(*shard_key, "shape")
        .agg(expr("sort_array(collect_list(struct(value, copies))) AS values"))
    )
    return shard_values.join(end_offsets.hint("shuffle_hash"), shard_key)


def _compute_partial_means(shard: pa.RecordBatch, n_resamples: int) -> np.ndarray:
    """Return a shard's contribution to the group and resample means, in units of ``scale``."""
    stats, end, seed = (shard[name][0].as_py() for name in ("shape", "end", "seed"))
    values, counts = (
        column.to_numpy() for column in shard["values"].flatten().flatten()
    )
    values, size = values / stats["scale"], int(counts.sum())
    draws_before = partial(
        _count_draws_before, n_values=stats["n_values"], n_resamples=n_resamples
    )
    draw_counts = draws_before(end, seed=seed) - draws_before(end - size, seed=seed)
    rng = np.random.default_rng([seed, 0, end])
    if size <= _FEW_COPIES * len(values):
        rows = np.repeat(values, counts)
        sums = [rows[rng.integers(size, size=n_draws)].sum() for n_draws in draw_counts]
    else:
        sums = [
            (rng.multinomial(n_draws, counts / size) * values).sum()
            for n_draws in draw_counts
        ]
    return np.array([(counts * values).sum(), *sums]) / stats["n_values"]


def _count_draws_before(
    position: int, n_values: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Count the draws in each resample that fall within the group's first ``position`` rows."""
    low, high = 0, n_values
    n_before = np.zeros(n_resamples, np.int64)
    n_in_range = np.full(n_resamples, n_values)
    while low < position < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 1, middle])
        n_left = rng.binomial(n_in_range, (middle - low) / (high - low))
        if position < middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_before = n_before + n_left
            n_in_range = n_in_range - n_left
    return n_before + n_in_range * (position == high)


def _quantile_sql(sorted_array: str, size: int, probability: float) -> str:
    index, fraction = divmod((size - 1) * probability, 1)
    lower, upper = (
        f"{sorted_array}[{min(int(index) + offset, size - 1)}]" for offset in (0, 1)
    )
    return f"{lower} + ({upper} - {lower}) * {double(fraction)}"

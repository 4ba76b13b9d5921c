"""Deterministic range partitioning, balanced by row weight.

Spark's built-in range partitioning balances row counts and resamples for each action. That makes it
unsuitable when row sizes vary widely or the result depends on the partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tabsift.operators.ordering import running_total
from tabsift.workspace import materialize

# Range bounds are embedded in the query plan. Beyond this cap, partitions get larger instead.
MAX_RANGES = 2**15


def range_partition_by_weight(
    df: DataFrame, order: Sequence[str], weight: Column, target_weight: int
) -> DataFrame:
    """Sort rows by ``order``, nulls first, into partitions of about ``target_weight`` each.

    Weights must be positive integers. Bounds come from their exact running total, so they do not
    depend on the input partitioning. Rows with equal sort keys go to the same partition.
    """
    sort_key = struct(*order)
    weights = materialize(
        df.groupBy(sort_key.alias("place")).agg(F.sum(weight).alias("weight"))
    )
    bounds = _compute_range_bounds(weights, target_weight)
    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(weights.schema["place"].dataType)
    )
    partition_id = _bisect_left(bounds_array, len(bounds), sort_key)
    return df.repartitionById(len(bounds) + 1, partition_id).sortWithinPartitions(
        *order
    )


def _compute_range_bounds(weights: DataFrame, target_weight: int) -> list[str]:
    """Return the sort keys that split the total weight evenly, as JSON in ascending key order."""
    total = weights.agg(F.sum("weight")).first()[0] or 0
    if total <= target_weight:
        return []
    range_weight = total // min(-(-total // target_weight), MAX_RANGES) + 1
    totals = running_total(
        weights.withColumn("all", lit(0)), ["all"], ["place"], col("weight"), "total"
    )
    bounds = totals.filter(
        f"total div {range_weight} > (total - weight) div {range_weight}"
    )
    return [
        bound for _, bound in sorted(bounds.select("total", to_json("place")).collect())
    ]


def _bisect_left(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the array elements less than ``value`` using binary search."""
    steps = lit([2**bit for bit in reversed(range(size.bit_length()))]).cast(
        "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)

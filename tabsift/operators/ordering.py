"""Sorting, top-k and row numbering without moving a whole table or group to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, spark_partition_id, struct

from tabsift.functions.missing import nan_to_null_sql
from tabsift.functions.sqltext import array_sql, as_column, quote, quote_all
from tabsift.operators.columns import select_columns, with_sql
from tabsift.workspace import materialize

# monotonically_increasing_id() uses this many low bits for the row index, and the rest for the
# partition ID.
_ROW_BITS = 33


def sort_order(
    df: DataFrame, column: str, key: Sequence[str], descending: bool = False
) -> list[Column]:
    """Build sort expressions for ``column``, with missing values last and ties broken by key."""
    value = expr(nan_to_null_sql(df.schema[column]))
    return [
        value.desc_nulls_last() if descending else value.asc_nulls_last(),
        *map(as_column, key),
    ]


def sort_rows(
    df: DataFrame, column: str, key: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort all rows using ``sort_order``."""
    return df.orderBy(*sort_order(df, column, key, descending))


def head_rows(df: DataFrame, key: Sequence[str], n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys."""
    return df.orderBy(*quote_all(key)).limit(n)


def top_rows(df: DataFrame, column: str, key: Sequence[str], n: int = 10) -> DataFrame:
    """Return the ``n`` rows with the largest values. Each task emits only its local top ``n``."""
    return sort_rows(df, column, key, descending=True).limit(n)


def number_small_frame(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Sort a small DataFrame, such as a top-k or per-column report, and add one-based row numbers.

    The input must be bounded in size. ``order_by`` lists SQL expressions to sort by, ascending.
    """
    sort_keys = ", ".join(f"{sql} AS key{i}" for i, sql in enumerate(order_by))
    sorted_rows_sql = (
        f"sort_array(collect_list(struct({sort_keys}, struct(*) AS line))) AS lines"
    )
    ranked_df = df.selectExpr(sorted_rows_sql).selectExpr("posexplode(lines)")
    return ranked_df.selectExpr("col.line.*", f"pos + 1 AS {quote(output_column)}")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order.

    After one range-partitioned sort, rows are numbered within each partition and offset by the
    sizes of the preceding partitions. End ``order_by`` with a key to avoid skew from tied rows.
    """
    sorted_df = materialize(
        with_sql(df.orderBy(*order_by), {"_row": "monotonically_increasing_id()"})
    )
    partition_id_sql = f"int(shiftright(_row, {_ROW_BITS}))"
    row_counts = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=start
    )
    row_number_sql = f"{array_sql(f'{offset}L' for offset in offsets)}[{partition_id_sql}] + _row % {2**_ROW_BITS}"
    return with_sql(sorted_df, {output_column: row_number_sql}).drop("_row")


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` within each group, for groups of any size.

    Rows are range-partitioned into partitions of roughly equal size. The window runs within each
    partition, and the group's total from preceding partitions is added as an offset. ``order_by``
    must uniquely identify the rows within a group.
    """
    return running_totals(df, group_by, order_by, {output_column: weight})


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add a ``running_total`` column for each named weight, using a single sort."""
    repartitioned_df = df.repartitionByRange(*quote_all(group_by), *order_by)
    keyed_df = materialize(repartitioned_df.withColumn("_slice", spark_partition_id()))
    # Wrap the group columns in a struct to make the join key null-safe.
    keyed_df = keyed_df.withColumn("_group", struct(*quote_all(group_by)))
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # offset row per partition.
    offset_columns = [f"_carried{i}" for i in range(len(weights))]
    offsets_df = (
        keyed_df.groupBy("_slice", "_group")
        .agg(
            *[
                F.sum(weight).alias(offset)
                for weight, offset in zip(weights.values(), offset_columns)
            ]
        )
        .withColumns(
            {offset: F.sum(offset).over(offset_window) for offset in offset_columns}
        )
        .filter(coalesce(*offset_columns).isNotNull())
    )
    cumulative_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(weight).over(cumulative_window) + expr(f"coalesce({offset}, 0)")
        for (name, weight), offset in zip(weights.items(), offset_columns)
    }
    joined_df = keyed_df.join(broadcast(offsets_df), ["_slice", "_group"], "left")
    return select_columns(joined_df.withColumns(totals), [*df.columns, *weights])

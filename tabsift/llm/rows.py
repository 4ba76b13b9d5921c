"""Text and row key helpers for tables that may have null or duplicate ids."""

import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from tabsift.functions.sqltext import as_column
from tabsift.operators.joins import sparse_left_join


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(column)), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result does not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns for use as a join key."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    values = [
        part for column in map(as_column, columns) for part in (column.isNull(), column)
    ]
    return struct(
        xxhash64(lit(0), *values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_by_row_key(
    df: DataFrame, key_cols: Sequence[Column | str], lookup_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join ``lookup_df`` to ``df``, matching its unique ``key`` to ``row_key(*key_cols)``.

    Returns the joined DataFrame and a struct column of lookup values, null for unmatched rows.
    Unmatched rows skip the shuffle wherever ``sparse_left_join`` can identify them.
    """
    join_key = temp_column_name()
    payload_col = temp_column_name()
    packed = lookup_df.select(
        col("key").alias(join_key),
        struct(*lookup_df.drop("key").columns).alias(payload_col),
    )
    return sparse_left_join(
        df.withColumn(join_key, row_key(*key_cols)), packed, [join_key]
    ), col(payload_col)


def sample_by_hash(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows with the smallest 64-bit ``row_hash``.

    A plain top-k would send ``size`` rows from every partition to a single task. Prefiltering on a
    hash threshold reduces that to about four times ``size`` rows in total.
    """
    n_rows, n_candidates = df.count(), 4 * size + 64
    if n_rows > n_candidates:
        df = df.filter(row_hash < 2**64 * n_candidates // n_rows - 2**63)
    return df.orderBy(row_hash).limit(size)

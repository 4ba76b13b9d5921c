"""Joins that handle heavily skewed keys."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from tabsift.functions.sqltext import quote, quote_all
from tabsift.operators.columns import unique_column_name, select_columns, with_sql
from tabsift.workspace import (
    fits_broadcast,
    is_small,
    materialize,
    get_shuffle_partitions,
    estimate_size_in_bytes,
)

# A key is salted if its row count exceeds both this threshold and the average rows per task.
HOT_KEY_ROWS = 250_000
_MAX_HOT_KEYS = 256
_MAX_TRACKED_KEYS = 16_384
# Maximum Bloom filter size in 64-bit words. With too many keys per word, most rows pass the filter.
BLOOM_FILTER_WORDS = 2_000_000
_MAX_KEYS_PER_WORD = 32
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    One side is broadcast if it is small enough. Otherwise both sides are shuffled: for a small
    ``df`` the lookup is first filtered to the matching keys, and for a large one hot keys are salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if (
        how == "inner"
        and estimate_size_in_bytes(df) < estimate_size_in_bytes(lookup)
        and fits_broadcast(df, 4)
    ):
        return broadcast(df).join(lookup, list(keys))
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    keys_df = select_columns(df, keys)
    if is_small(df) and fits_broadcast(keys_df):
        lookup = lookup.join(broadcast(keys_df.distinct()), list(keys), "left_semi")
    df, lookup, salt_cols = salt_hot_keys(df, lookup, keys)
    # Hint a sort-merge join, or Spark would rely on the size estimate that just proved too low.
    hinted_lookup = lookup.hint("merge") if is_small(lookup) or is_small(df) else lookup
    return df.join(hinted_lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` optimised for wide rows that are mostly unmatched.

    If the lookup is too large to broadcast, a Bloom filter of its keys may still fit. Only rows
    that pass the filter are shuffled; the rest are rescanned without a shuffle. Both sides are
    scanned several times, so they should be materialized tables.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), "left")
    n_keys = lookup.count()
    if n_keys > BLOOM_FILTER_WORDS * _MAX_KEYS_PER_WORD or 2 * n_keys > df.count():
        return lookup_join(df, lookup, keys, "left")
    hash_col, word_col, bits_col = (
        unique_column_name(name, df, lookup) for name in ("_digest", "_word", "_bits")
    )
    # All three bits of a key are in the same word, so a single join can test them.
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    word_index = (
        f"pmod(shiftright({hash_col}, 18), {min(n_keys // 4 + 1, BLOOM_FILTER_WORDS)})"
    )
    hashed_df, hashed_lookup = (
        with_sql(
            with_sql(side, {hash_col: _key_hash(df, keys)}), {word_col: word_index}
        )
        for side in (df, lookup)
    )
    bloom_filter = materialize(
        hashed_lookup.groupBy(word_col).agg(expr(f"bit_or({mask}) AS {bits_col}"))
    )
    probed_df = hashed_df.join(broadcast(bloom_filter), word_col, "left")
    might_match = expr(f"(~nvl({bits_col}, 0) & ({mask})) = 0")
    candidates, unmatched = (
        probed_df.filter(cond).drop(hash_col, word_col, bits_col)
        for cond in (might_match, ~might_match)
    )
    return lookup_join(candidates, lookup, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare both sides of a shuffle join by salting the hot keys of ``skewed_df``.

    Each hot key gets salt buckets in proportion to its row count, and only the ``other_df`` rows
    with those keys are replicated. Returns both sides and the salt columns, if any, to add to the
    join keys. A row's salt depends on its content and its input partition ID. This spreads both
    the rows within a partition and identical rows from different partitions, and keeps task
    retries deterministic regardless of row order.
    """
    key_hash = _key_hash(skewed_df, keys)
    salt_counts = _estimate_salt_counts(skewed_df, key_hash)
    if not salt_counts:
        return skewed_df, other_df, []
    cases = " ".join(
        f"WHEN {hash_value}L THEN {count}" for hash_value, count in salt_counts.items()
    )
    hot_hashes = ", ".join(f"{hash_value}L" for hash_value in salt_counts)
    salt_col, hash_col = (
        unique_column_name(name, skewed_df, other_df) for name in ("_salt", "_key_hash")
    )
    n_buckets = f"IF({hash_col} IN ({hot_hashes}), CASE {hash_col} {cases} END, 1)"

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return with_sql(
            with_sql(side, {hash_col: key_hash}), {salt_col: salt_expr}
        ).drop(hash_col)

    hashable_cols = [
        quote(name) for name, dtype in skewed_df.dtypes if not _UNHASHABLE.search(dtype)
    ]
    row_hash = f"spark_partition_id() + bigint(hash({', '.join(hashable_cols)}))"
    return (
        add_salt(skewed_df, f"pmod({row_hash}, {n_buckets})"),
        add_salt(other_df, f"explode(sequence(0, {n_buckets} - 1))"),
        [salt_col],
    )


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes either side's join keys, cast to their types in ``reference_df``."""
    casts = (
        f"CAST({quote(k)} AS {reference_df.schema[k].dataType.simpleString()})"
        for k in keys
    )
    return f"xxhash64({', '.join(casts)})"


def _estimate_salt_counts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot key using a fixed-size top-k sketch.

    Takes one pass and shuffles no input rows. Milder skew is left to adaptive query execution.
    """
    sketch = f"approx_top_k({key_hash}, {_MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})"
    n_rows, top_keys = df.selectExpr("count(1)", sketch).first()
    rows_per_task = max(HOT_KEY_ROWS, n_rows / get_shuffle_partitions(df.sparkSession))
    return {
        hash_value: math.ceil(count / rows_per_task)
        for hash_value, count in top_keys
        if count > rows_per_task
    }


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by position."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def join_code_descriptions(
    df: DataFrame, code_tables: Iterable[DataFrame]
) -> DataFrame:
    """Append the descriptions from code tables, each keyed by its first column.

    Rows with a null or unmatched code are kept, with a null description.
    """
    output_cols = list(df.columns)
    for table in code_tables:
        code_col, *description_cols = table.columns
        output_cols += description_cols
        df = lookup_join(df, table, [code_col], "left")
    return select_columns(df, output_cols)


def left_join_by_key(
    df: DataFrame, derived: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join derived columns back onto their source rows; unmatched rows get nulls."""
    derived_cols = [name for name in derived.columns if name not in key]
    return select_columns(
        lookup_join(df, derived, key, "left"), [*df.columns, *derived_cols]
    )


def latest_per_key(df: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """Return all rows with the latest ``time`` for their key, including ties and duplicates.

    A rank window would sort every row of a hot key in one task. Instead, the maximum is
    partially aggregated before the shuffle and then joined back.
    """
    latest = df.groupBy(*quote_all(key)).agg(F.max(quote(time)).alias(time))
    return select_columns(
        lookup_join(df, latest, [*key, time], "left_semi"), df.columns
    )


def without_superseded(df: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """Drop superseded rows like ``latest_per_key``, optimised for wide tables with few of them.

    ``time`` must not be null. Only keys with multiple distinct times are joined back. With few such
    keys no input rows are shuffled; with up to tens of millions, mostly just their own rows are.
    """
    latest_col = unique_column_name("_latest", df)
    time_col = quote(time)
    latest_times = df.groupBy(*quote_all(key)).agg(
        expr(f"nullif(max({time_col}), min({time_col})) AS {latest_col}")
    )
    joined = sparse_left_join(
        df, materialize(latest_times.filter(f"{latest_col} IS NOT NULL")), key
    )
    return select_columns(
        joined.filter(f"{latest_col} IS NULL OR {time_col} = {latest_col}"), df.columns
    )


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to exactly one row per key, keeping the greatest by ``order``.

    The remaining columns break ties, and nulls sort lowest. The operation can be reapplied to
    partial results, in any order, with the same outcome.
    """
    sort_cols = [*order, *df.drop(*key, *order).columns]
    last_row = F.max(struct(*quote_all(sort_cols))).alias("_last")
    deduplicated = (
        df.groupBy(*quote_all(key)).agg(last_row).select(*quote_all(key), "_last.*")
    )
    return select_columns(deduplicated, df.columns)

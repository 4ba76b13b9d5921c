"""Deterministic random train/validation/test splits.

Rows are assigned by a seeded hash of their key, so splits are independent of row order and
partitioning, and stable across task retries. Exact sizes do not require a sort: only the hashes
at the split boundaries are looked up, and each row's hash is compared with those thresholds.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsift.functions.sqltext import double, quote, quote_all, text, total
from tabsift.operators.columns import with_sql
from tabsift.operators.quantiles import fit_order_statistics
from tabsift.workspace import materialize, get_shuffle_partitions

SPLIT_COLUMN = "split_name"
SPLIT_NAMES = ("train", "validate", "test")

SplitSizer = Callable[[int], dict[str, int]]

# Duplicates of a row are numbered in blocks of this size, so they can be spread across tasks.
COPIES_PER_BLOCK = 100_000

_DRAW_BITS = 53
_DRAW_ATTEMPTS = 3
_CUT_BUCKETS = 500_000


def sizes_from_holdout_fractions(test: float, validate: float = 0.0) -> SplitSizer:
    """Return a sizer holding out a ``test`` fraction, then ``validate`` of the rest, rounding up."""

    def compute_sizes(n_rows: int) -> dict[str, int]:
        n_test = math.ceil(test * n_rows)
        n_validate = math.ceil(validate * (n_rows - n_test))
        return dict(
            zip(SPLIT_NAMES, (n_rows - n_test - n_validate, n_validate, n_test))
        )

    return compute_sizes


def sizes_from_train_fractions(before_test: float, train: float) -> SplitSizer:
    """Return a sizer taking a non-test fraction, then a ``train`` fraction of that, rounding down."""

    def compute_sizes(n_rows: int) -> dict[str, int]:
        n_non_test = math.floor(before_test * n_rows)
        n_train = math.floor(train * n_non_test)
        return dict(
            zip(SPLIT_NAMES, (n_train, n_non_test - n_train, n_rows - n_non_test))
        )

    return compute_sizes


def split_exactly(
    df: DataFrame, sizer: SplitSizer, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Add ``split_name`` so that each split has exactly the row count returned by ``sizer``.

    ``key`` must be unique. If omitted, the whole row is the key and duplicate rows are assigned
    independently, which costs one shuffle.
    """
    if key is None:
        return split_exactly(
            with_row_ids(df, "_row_id"), sizer, seed, ["_row_id"]
        ).drop("_row_id")

    n_rows = df.count()
    split_sizes = {name: size for name, size in sizer(n_rows).items() if size} or {
        SPLIT_NAMES[0]: 0
    }
    boundaries = list(accumulate(split_sizes.values()))[:-1]
    for attempt in range(_DRAW_ATTEMPTS):
        hash_expr = _draw_sql(key, seed, attempt)
        boundary_hashes = (
            _find_boundary_draws(df, hash_expr, boundaries, n_rows)
            if boundaries
            else []
        )
        # A hash collision across a boundary would add an extra row to the later split, so retry.
        if all(before < after for before, after in boundary_hashes):
            return _assign_splits(
                df,
                hash_expr,
                list(split_sizes),
                [after for _, after in boundary_hashes],
            )
    raise ValueError(f"cannot split exactly: the key {list(key)} is not unique")


def split_by_hash(
    df: DataFrame, fractions: Mapping[str, float], seed: int, key: Sequence[str]
) -> DataFrame:
    """Add ``split_name`` in approximately the given fractions, using only the row key and seed.

    Assignments are stable as the table grows. Requires no upfront scan and supports streaming.
    """
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"shares must be non-negative and add up to 1, got {dict(fractions)}"
        )
    thresholds = [
        fraction * 2**_DRAW_BITS for fraction in accumulate(fractions.values())
    ]
    return _assign_splits(df, _draw_sql(key, seed), list(fractions), thresholds[:-1])


def select_split(df: DataFrame, name: str) -> DataFrame:
    """Filter to the named split and drop ``split_name``."""
    return df.filter(f"{SPLIT_COLUMN} = {text(name)}").drop(SPLIT_COLUMN)


def count_rows_per_split(df: DataFrame) -> dict[str, int]:
    """Return the row counts of the train, validation and test splits."""
    return dict.fromkeys(SPLIT_NAMES, 0) | dict(
        df.groupBy(SPLIT_COLUMN).count().collect()
    )


def with_row_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add a deterministic 128-bit row ID, distinct even for duplicates, and materialize the result."""
    numbered_df = number_duplicates(df, "_copy")
    hex_exprs = (
        f"lpad(hex({_hash_sql(numbered_df.columns, seed)}), 16, '0')"
        for seed in range(2)
    )
    return materialize(
        with_sql(numbered_df, {output_col: f"unhex({' || '.join(hex_exprs)})"}).drop(
            "_copy"
        )
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based index within each group of duplicate rows, making every row unique.

    Duplicates are counted before the shuffle and exploded after it. This avoids the skew of a
    window function, which would send all duplicates of a row to one task.
    """
    counts_df = df.groupBy(*quote_all(df.columns)).agg(expr("count(1) AS _copies"))
    single_block_df = counts_df.filter(f"_copies <= {COPIES_PER_BLOCK}").selectExpr(
        "*", "0L AS _first"
    )
    multi_block_df = (
        counts_df.filter(f"_copies > {COPIES_PER_BLOCK}")
        .selectExpr(
            "*", f"explode(sequence(0L, _copies - 1, {COPIES_PER_BLOCK}L)) AS _first"
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), *quote_all(df.columns), "_first"
        )
    )
    index_expr = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK}, _copies) - 1))"
    )
    return single_block_df.union(multi_block_df).selectExpr(
        *quote_all(df.columns), f"{index_expr} AS {quote(output_col)}"
    )


def _hash_sql(columns: Sequence[str], *seeds: int) -> str:
    # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_inputs = [f"{name} IS NULL, {name}" for name in quote_all(columns)]
    return (
        f"xxhash64({', '.join([*(f'{int(seed)}L' for seed in seeds), *hash_inputs])})"
    )


def _draw_sql(key: Sequence[str], seed: int, attempt: int = 0) -> str:
    """Build SQL for a seeded key hash, truncated to an integer that fits exactly in a double."""
    return f"double(shiftrightunsigned({_hash_sql(key, seed, attempt)}, {64 - _DRAW_BITS}))"


def _find_boundary_draws(
    df: DataFrame, hash_expr: str, boundaries: Sequence[int], n_rows: int
) -> list[tuple[float, float]]:
    """Return the hashes immediately before and after each split boundary in ascending order.

    Hashes are uniform, so each boundary is within a few standard errors of its expected quantile.
    Fine-grained buckets in that range usually locate it in one scan, with more scans as a fallback.
    """
    width = 6 / math.sqrt(n_rows)
    bucket_expr = total(
        f"greatest(0, least({_CUT_BUCKETS}, floor({_CUT_BUCKETS} * "
        f"((value / {2**_DRAW_BITS} - {double(boundary / n_rows)}) / {double(width)} + 0.5D))))"
        for boundary in boundaries
    )
    positions = [
        f"{position}L"
        for boundary in boundaries
        for position in (boundary - 1, boundary)
    ]
    order_stats = fit_order_statistics(
        df.selectExpr(f"{hash_expr} AS draw"), ["draw"], positions, bucket_expr
    )["draw"]
    return [
        (order_stats.at(boundary - 1), order_stats.at(boundary))
        for boundary in boundaries
    ]


def _assign_splits(
    df: DataFrame, hash_expr: str, names: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    split_expr = text(names[-1])
    for name, threshold in reversed(list(zip(names, thresholds))):
        split_expr = (
            f"IF({hash_expr} < {double(threshold)}, {text(name)}, {split_expr})"
        )
    return with_sql(df, {SPLIT_COLUMN: split_expr})

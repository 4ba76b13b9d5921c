"""Parallel reads from a SQL database over JDBC.

Spark's built-in partitioning splits the key range into equal strides, so one task reads most of the
rows when the keys are skewed. This module first queries the database for the key distribution, then
chooses partition bounds that give roughly equal row counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

DEFAULT_NUM_PARTITIONS = 8
_FETCH_SIZE = 10_000
_JDBC_CONF_PREFIX = "spark.tabsift.jdbc."

# A key range with more than _SKEW_FACTOR times the target rows per partition is split into
# _FAN_OUT subranges, for up to _MAX_REFINEMENTS rounds.
_SKEW_FACTOR = 1.25
_FAN_OUT = 64
_MAX_REFINEMENTS = 6


class _KeyRange(NamedTuple):
    """A key range and its row count. Both bounds are None for rows with a null key."""

    low: float | None
    high: float | None
    n_rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str) -> Self:
        """Load connection properties from the ``spark.tabsift.jdbc.<property>`` session config."""
        conf_keys = [
            key for key in spark.conf.getAll if key.startswith(_JDBC_CONF_PREFIX)
        ]
        return cls(
            url,
            {
                key.removeprefix(_JDBC_CONF_PREFIX): spark.conf.get(key)
                for key in conf_keys
            },
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        pieces: int = DEFAULT_NUM_PARTITIONS,
    ) -> DataFrame:
        """Read a table in parallel, in about ``pieces`` range partitions on the numeric ``key``."""
        return self._read(spark, table, [key], pieces)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        partition_cols: Sequence[str],
        pieces: int = DEFAULT_NUM_PARTITIONS,
    ) -> DataFrame:
        """Push a query down to the database and read the result in about ``pieces`` partitions.

        Rows are range-partitioned on the first of the numeric ``partition_cols``. A value with
        too many rows for one partition is split further on the next column.
        """
        subquery = query.strip().removesuffix(";")
        return self._read(spark, f"({subquery}) source_rows", partition_cols, pieces)

    def write_table(self, df: DataFrame, table: str) -> None:
        """Write a DataFrame to a new table."""
        df.write.jdbc(self.url, table, properties=dict(self.properties))

    def _read(
        self,
        spark: SparkSession,
        source: str,
        partition_cols: Sequence[str],
        pieces: int,
    ) -> DataFrame:
        if pieces < 1:
            raise ValueError(f"at least one piece is needed, got {pieces}")
        predicates = self._cut(spark, source, "1 = 1", partition_cols, pieces)
        properties = {"fetchsize": str(_FETCH_SIZE), **self.properties}
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _cut(
        self,
        spark: SparkSession,
        source: str,
        base_predicate: str,
        partition_cols: Sequence[str],
        pieces: int,
    ) -> list[str]:
        """Split ``base_predicate`` into partition predicates.

        Every matching row satisfies exactly one of them, even if the row counts are inaccurate.
        """
        if pieces < 2 or not partition_cols:
            return [base_predicate]
        key = self._quote(partition_cols[0])
        split_points = []
        for _ in range(_MAX_REFINEMENTS):
            key_ranges = self._spans(spark, source, base_predicate, key, split_points)
            target_rows = sum(key_range.n_rows for key_range in key_ranges) / pieces
            skewed_ranges = [
                key_range
                for key_range in key_ranges
                if key_range.n_rows > _SKEW_FACTOR * target_rows
                and key_range.low != key_range.high
            ]
            if not skewed_ranges:
                break
            split_points = sorted(
                {
                    *split_points,
                    *(
                        point
                        for key_range in skewed_ranges
                        for point in _get_split_points(key_range)
                    ),
                }
            )

        merged = _merge_adjacent_ranges(
            [key_range for key_range in key_ranges if key_range.low is not None],
            target_rows,
        )
        partitions = []
        for i, key_range in enumerate(merged):
            lower_clause = f"{key} >= {key_range.low}" if i else f"{key} IS NOT NULL"
            upper_clause = (
                f" AND {key} < {merged[i + 1].low}" if i + 1 < len(merged) else ""
            )
            partitions.append((lower_clause + upper_clause, key_range.n_rows))
        partitions.append(
            (
                f"{key} IS NULL",
                sum(
                    key_range.n_rows
                    for key_range in key_ranges
                    if key_range.low is None
                ),
            )
        )
        return [
            predicate
            for condition, n_rows in partitions
            for predicate in self._cut(
                spark,
                source,
                f"{base_predicate} AND {condition}",
                partition_cols[1:],
                round(n_rows / (target_rows or 1)),
            )
        ]

    def _spans(
        self,
        spark: SparkSession,
        source: str,
        predicate: str,
        key: str,
        split_points: Sequence[float],
    ) -> list[_KeyRange]:
        """Query the database for a histogram of ``key``, bucketed by ``split_points``."""
        histogram_query = (
            "(SELECT MIN(cut_key) AS lowest, MAX(cut_key) AS highest, SUM(one) AS n_rows FROM "
            f"(SELECT {key} AS cut_key, 1E0 AS one, "
            f"CASE WHEN {key} IS NULL THEN -1 ELSE {_build_bucket_sql(key, split_points)} END AS cut_span "
            f"FROM {source} WHERE {predicate}) keyed GROUP BY cut_span) spans"
        )
        histogram = spark.read.jdbc(
            self.url, histogram_query, properties=dict(self.properties)
        ).collect()
        return [_KeyRange(low, high, int(n_rows)) for low, high, n_rows in histogram]

    def _quote(self, identifier: str) -> str:
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return quote_char + identifier.replace(quote_char, 2 * quote_char) + quote_char


def _get_split_points(key_range: _KeyRange) -> list[float]:
    if isinstance(key_range.low, int):
        return list(
            range(
                key_range.high,
                key_range.low,
                -math.ceil((key_range.high - key_range.low) / _FAN_OUT),
            )
        )
    return [
        key_range.high - (key_range.high - key_range.low) * i / _FAN_OUT
        for i in range(_FAN_OUT)
    ]


def _build_bucket_sql(
    key: str, split_points: Sequence[float], first_bucket: int = 0
) -> str:
    """Build SQL for the bucket index: the number of sorted split points at or below the key."""
    if not split_points:
        return str(first_bucket)
    middle = len(split_points) // 2
    lower_sql = _build_bucket_sql(key, split_points[:middle], first_bucket)
    upper_sql = _build_bucket_sql(
        key, split_points[middle + 1 :], first_bucket + middle + 1
    )
    return f"CASE WHEN {key} < {split_points[middle]} THEN {lower_sql} ELSE {upper_sql} END"


def _merge_adjacent_ranges(
    key_ranges: Sequence[_KeyRange], target_rows: float
) -> list[_KeyRange]:
    """Greedily merge adjacent ranges to approach ``target_rows``. Return at least one range."""
    merged = []
    for key_range in sorted(key_ranges):
        if merged and merged[-1].n_rows + key_range.n_rows / 2 <= target_rows:
            merged[-1] = _KeyRange(
                merged[-1].low, key_range.high, merged[-1].n_rows + key_range.n_rows
            )
        else:
            merged.append(key_range)
    return merged or [_KeyRange(None, None, 0)]

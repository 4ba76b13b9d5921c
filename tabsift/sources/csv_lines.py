"""Reassemble CSV records from the lines returned by Spark's text reader.

Used for files that tasks cannot read by byte range: compressed files and those on file systems
accessible only through Hadoop. Spark splits them at line feeds, even inside quoted values. A line
continues a record if an odd number of quotes precedes it, as determined by a prefix sum over blocks
of lines. Lines are shuffled once, by block; only records that span blocks are shuffled again.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, rtrim, when

from tabsift.functions.sqltext import text
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.sources.csv_ranges import RESERVED_CHAR
from tabsift.workspace import materialize

BLOCK_LINES = 2**16

_BLOCK_KEYS = ["file", "split", "stretch"]
_FILE_WINDOW = (
    "OVER (PARTITION BY file ORDER BY split, stretch ROWS UNBOUNDED PRECEDING)"
)
_BLOCK_WINDOW = (
    "OVER (PARTITION BY file, split, stretch ORDER BY at ROWS UNBOUNDED PRECEDING)"
)
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r]*+)'


class CsvRecords(NamedTuple):
    """The ``header`` of each ``file``, and each unparsed ``record`` with its ``position``."""

    headers: DataFrame
    records: DataFrame


def read_multiline_records(spark: SparkSession, path: str) -> CsvRecords | None:
    """Return the same headers and records as ``CsvFiles``, or None if quoting is non-standard."""
    # Materialize the lines because a second scan with fewer executors could split them differently.
    lines = materialize(_lines(spark, path))
    quote_counts = lines.groupBy(*_BLOCK_KEYS).agg(F.sum("n_quotes").alias("n"))
    blocks = materialize(
        quote_counts.selectExpr("*", f"sum(n) {_FILE_WINDOW} - n AS quotes_before")
    )
    if (
        not blocks.groupBy("file")
        .agg(F.sum("n").alias("n"))
        .filter("n % 2 = 1")
        .isEmpty()
    ):
        return None
    fragments = materialize(_parts(lookup_join(lines, blocks.drop("n"), _BLOCK_KEYS)))
    if not fragments.filter("irregular").isEmpty():
        return None

    indexed = lookup_join(
        fragments, _compute_block_offsets(fragments), _BLOCK_KEYS
    ).selectExpr(
        "*",
        "opened_before + number = 1 AS is_header",
        "so_far - n_opened + number - 1 AS position",
    )
    record_key = ["file", "is_header", "position"]
    merged = (
        indexed.filter("is_cut")
        .groupBy(*record_key)
        .agg(expr(_concat_lines_sql("split, stretch")))
    )
    all_records = (
        indexed.filter("NOT is_cut").select(*record_key, "record").union(merged)
    )
    all_records = all_records.withColumn("record", rtrim("record", lit("\r")))
    records = all_records.filter("NOT is_header").select("position", "record")
    return CsvRecords(_parse_headers(all_records.filter("is_header")), records)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(str(path), lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS at",
        "value AS record",
        """octet_length(value) - octet_length(replace(value, '"')) AS n_quotes""",
    )
    return lines.selectExpr("*", f"at div {BLOCK_LINES} AS stretch")


def _parts(lines: DataFrame) -> DataFrame:
    """Group lines into record fragments, numbered from 1 per block; 0 continues an earlier block."""
    continuation_sql = f"(quotes_before + sum(n_quotes) {_BLOCK_WINDOW} - n_quotes) % 2 = 1 AS continues"
    fragments = (
        lines.selectExpr("*", continuation_sql)
        .filter(col("continues") | ~col("record").isin("", "\r"))
        .selectExpr("*", f"count_if(NOT continues) {_BLOCK_WINDOW} AS number")
        .groupBy(*_BLOCK_KEYS, "number")
        .agg(expr(_concat_lines_sql("at")), F.sum("n_quotes").alias("n_quotes"))
    )
    starts_in_quotes = expr("number = 0")
    ends_in_quotes = expr("(n_quotes + int(number = 0)) % 2 = 1")
    balanced = concat_ws(
        "", when(starts_in_quotes, '"'), "record", when(ends_in_quotes, '"')
    )
    is_valid = balanced.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
    ) & ~balanced.contains(RESERVED_CHAR)
    return fragments.withColumns(
        {"is_cut": starts_in_quotes | ends_in_quotes, "irregular": ~is_valid}
    ).drop("n_quotes")


def _compute_block_offsets(fragments: DataFrame) -> DataFrame:
    """Count records starting in each block and earlier in its file, plus a running row total."""
    counts = fragments.groupBy(*_BLOCK_KEYS).agg(F.max("number").alias("n_opened"))
    counts = counts.selectExpr(
        "*", f"sum(n_opened) {_FILE_WINDOW} - n_opened AS opened_before"
    )
    n_rows = expr("n_opened - int(n_opened > 0 AND opened_before = 0)")
    totals = running_total(
        counts.withColumn("all", lit(0)), ["all"], _BLOCK_KEYS, n_rows, "so_far"
    )
    return materialize(totals.drop("all"))


def _concat_lines_sql(order: str) -> str:
    return rf"array_join(sort_array(collect_list(struct({order}, record))).record, '\n') AS record"


def _parse_headers(records: DataFrame) -> DataFrame:
    fields_sql = f"regexp_extract_all(record || ',', {text(f'({_FIELD_PATTERN}),')})"
    unquote_sql = """IF(startswith(it, '"'), replace(substr(it, 2, length(it) - 2), '""', '"'), it)"""
    return records.selectExpr(
        "file", f"transform({fields_sql}, it -> {unquote_sql}) AS header"
    )

"""Split CSV files into byte ranges, with support for multiline quoted fields.

A line break ends a record unless it is inside a quoted field. A task reading a single range cannot
know whether the range starts inside quotes, so it speculatively scans for both cases (Ge et al.
2019). A prefix sum over the scan results then resolves the actual state, giving each range the
exact byte offsets and positions of the records that end in it. Only this per-range metadata is
shuffled.

Quote parity is not enough, since a quote in an unquoted field (5" disk) is a literal character. The
state depends on runs of consecutive quotes. An even-length run leaves it unchanged. An odd-length
run after a comma or line feed toggles it. Any other odd-length run resets it to unquoted.

Quotes and line breaks are single bytes that never occur within a multibyte UTF-8 character, so a
file can be split at any offset.
"""

import codecs
import csv
import io
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsift.operators.ordering import running_total
from tabsift.workspace import materialize, ship_package, get_max_partition_bytes

# A task holds one range in memory at a time.
RANGE_BYTES = 32 * 2**20

_LOOKAHEAD_BYTES = 4096
_QUOTE, _COMMA, _RETURN, _FEED = b'",\r\n'
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_URI_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
# Spark's single-record CSV parser treats this character as a line separator.
RESERVED_CHAR = "\uffff"


@dataclass(frozen=True)
class CsvFiles:
    """A file listing (``file``, ``size``), with the total size and the largest file size.

    Tasks can read the files by byte range if they are ``seekable``: uncompressed and on a file
    system that PyArrow can access.
    """

    files: DataFrame
    total_bytes: int
    largest_bytes: int
    seekable: bool

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """List the files at ``path``. Return None if it has no files or has partition columns."""
        listing_df = spark.read.load(str(path), "binaryFile").drop(
            "content", "modificationTime"
        )
        if listing_df.columns != ["path", "length"]:
            return None
        files_df = listing_df.toDF("file", "size")
        total_bytes, largest_bytes, first_file, any_compressed = files_df.agg(
            F.sum("size"),
            F.max("size"),
            F.min("file"),
            F.max(col("file").rlike(_COMPRESSED_FILE_PATTERN)),
        ).first()
        return (
            cls(
                files_df,
                total_bytes,
                largest_bytes,
                not any_compressed and _is_accessible(first_file),
            )
            if first_file
            else None
        )

    def headers(self) -> DataFrame:
        """Return each ``file`` and its ``header`` columns, without reading the rest of the file."""
        headers_df = _flat_map_rows(
            self.files.select("file"), _read_header, "file string, header array<string>"
        )
        return headers_df.where("header IS NOT NULL")

    def records(self, range_bytes: int | None = None) -> DataFrame | None:
        """Return each raw ``record`` with its zero-based ``position`` in file name order.

        Headers and blank lines are skipped. Quotes in unquoted fields are treated as literals.
        Return None if any file cannot be parsed unambiguously, e.g. because of an unclosed quote
        or text after a closing quote.
        """
        spark = self.files.sparkSession
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            self.total_bytes // get_max_partition_bytes(spark),
        )
        step = range_bytes or min(RANGE_BYTES, math.ceil(self.total_bytes / n_tasks))
        # Include one byte past EOF: a virtual line feed that terminates the last record.
        ranges_df = self.files.selectExpr(
            "*", f"explode(sequence(0L, size, {step}L)) AS start"
        ).selectExpr("file", "start", f"least(start + {step}, size + 1) AS end")
        ranges_df = materialize(
            _resolve_record_boundaries(
                _flat_map_rows(
                    ranges_df.repartition(n_tasks), _scan_range, _RANGE_SCAN_SCHEMA
                )
            )
        )
        if not ranges_df.where("irregular").isEmpty():
            return None

        n_rows = expr("n_records - int(has_header)")
        non_empty_df = ranges_df.where(n_rows > 0).withColumn("all", lit(0))
        offsets_df = running_total(
            non_empty_df, ["all"], ["file", "start"], n_rows, "so_far"
        ).select("file", "start", "end", "has_header", n_rows.alias("n_rows"), "so_far")
        records_df = _flat_map_rows(
            offsets_df.repartition(n_tasks),
            _read_records,
            "position long, record binary",
        )
        return records_df.selectExpr("position", "string(record) AS record")


class _QuoteRuns:
    """Runs of consecutive quotes from offset ``first``. The buffer must not end with a quote."""

    def __init__(self, content: np.ndarray, first: int):
        boundaries = (
            np.flatnonzero(np.diff(content[first:] == _QUOTE, prepend=False)) + first
        )
        self._starts = boundaries[::2]
        ends = boundaries[1::2]
        self._odd = (ends - self._starts) % 2 == 1
        self._may_open = np.isin(content[self._starts - 1], [_COMMA, _FEED])
        self._may_close = np.isin(content[ends], [_COMMA, _RETURN, _FEED])

    def states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether the parser is inside a quoted field initially and after each run."""
        toggle_counts = np.cumsum(np.r_[starts_in_quotes, self._odd & self._may_open])
        is_reset = np.r_[False, self._odd & ~self._may_open]
        return (
            toggle_counts - np.maximum.accumulate(toggle_counts * is_reset)
        ) % 2 == 1

    def outside(self, states: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that are outside quoted fields."""
        return offsets[~states[np.searchsorted(self._starts, offsets)]]

    def close_properly(self, states: np.ndarray) -> bool:
        """Return whether every closing quote is followed by a comma or line ending."""
        is_closing = (states[:-1] | self._may_open) & ~states[1:]
        return bool(self._may_close[is_closing].all())


# In each array, index 0 assumes the range starts outside quotes and index 1 assumes inside.
_RANGE_SCAN_SCHEMA = """file string, at long, ends_inside array<boolean>,
    n_records array<long>, last_end array<long>, irregular array<boolean>"""


def _scan_range(file: str, start: int, end: int) -> dict:
    scan_start = _skip_quotes(file, start) if start else 0
    content = _read(file, scan_start - 2, _skip_quotes(file, end) + 1)
    lf_offsets, cr_offsets = (
        np.flatnonzero(content[2:-1] == byte) + 2 for byte in (_FEED, _RETURN)
    )
    lf_offsets = lf_offsets[
        content[_find_line_ending_starts(content, lf_offsets) - 1] != _FEED
    ]
    bare_cr_offsets = cr_offsets[content[cr_offsets + 1] != _FEED]
    has_reserved_char = RESERVED_CHAR.encode() in content.tobytes()

    runs = _QuoteRuns(content, 2)
    candidate_states = [
        runs.states(starts_in_quotes) for starts_in_quotes in (False, True)
    ]
    record_ends = [
        runs.outside(states, lf_offsets) + scan_start - 1 for states in candidate_states
    ]
    valid_flags = [
        runs.close_properly(states) and not runs.outside(states, bare_cr_offsets).size
        for states in candidate_states
    ]
    return {
        "file": [file],
        "at": [start],
        "ends_inside": [[bool(states[-1]) for states in candidate_states]],
        "n_records": [[len(offsets) for offsets in record_ends]],
        "last_end": [[offsets.max(initial=0) for offsets in record_ends]],
        "irregular": [[has_reserved_char or not is_valid for is_valid in valid_flags]],
    }


def _skip_quotes(file: str, offset: int) -> int:
    """Return the first non-quote offset at or after ``offset``, to avoid splitting a quote run."""
    while (is_quote := _read(file, offset, offset + _LOOKAHEAD_BYTES) == _QUOTE).all():
        offset += _LOOKAHEAD_BYTES
    return offset + int(is_quote.argmin())


def _resolve_record_boundaries(scans_df: DataFrame) -> DataFrame:
    """Compute ``n_records`` and ``start``/``end`` offsets for the records ending in each range."""
    file_window = "PARTITION BY file ORDER BY at"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    prefix_sum_df = scans_df.selectExpr(
        "*", f"coalesce(sum(int(ends_inside[0])) {over_preceding}, 0) AS flips"
    )
    # A range that ends in the same state in both cases makes all earlier flips irrelevant.
    ignored_flips = f"coalesce(max(if(ends_inside[0] = ends_inside[1], flips, 0)) {over_preceding}, 0)"
    resolved_df = prefix_sum_df.selectExpr(
        "*",
        f"int((flips - {ignored_flips}) % 2) AS inside",
        f"lead(at) OVER ({file_window}) IS NULL AS is_last",
    )
    return resolved_df.selectExpr(
        "file",
        f"coalesce(max(last_end[inside]) {over_preceding}, 0) AS start",
        "last_end[inside] AS end",
        "n_records[inside] AS n_records",
        f"coalesce(sum(n_records[inside]) {over_preceding}, 0) = 0 AS has_header",
        "irregular[inside] OR is_last AND ends_inside[inside] AS irregular",
    )


def _read_records(
    file: str, start: int, end: int, has_header: bool, n_rows: int, so_far: int
) -> dict:
    content = _read(file, start - 1, end)
    runs = _QuoteRuns(content, 1)
    lf_offsets = runs.outside(runs.states(False), np.flatnonzero(content == _FEED))
    starts = lf_offsets[:-1] + 1
    ends = _find_line_ending_starts(content, lf_offsets[1:])
    record_indices = np.flatnonzero(starts < ends)[int(has_header) :]
    if len(record_indices) != n_rows:
        raise OSError(f"{file} has changed while it was being read")
    # Build a zero-copy Arrow array in which records alternate with line endings.
    offsets = np.column_stack([starts, ends]).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return {
        "position": np.arange(so_far - n_rows, so_far),
        "record": segments.take(2 * record_indices),
    }


def _read_header(file: str) -> dict:
    with io.TextIOWrapper(_open(file), "utf-8-sig", "replace", newline="") as lines:
        return {"file": [file], "header": [next(filter(None, csv.reader(lines)), None)]}


def _find_line_ending_starts(content: np.ndarray, lf_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of the line ending (LF or CRLF) for each line feed."""
    return lf_offsets - (content[lf_offsets - 1] == _RETURN)


def _read(file: str, start: int, end: int) -> np.ndarray:
    """Read a byte range, substituting line feeds for the BOM and any out-of-bounds bytes."""
    content = np.full(end - start, _FEED, np.uint8)
    bom = codecs.BOM_UTF8
    with _open(file) as stream:
        has_bom = start < len(bom) and stream.read(len(bom)) == bom
        read_start = max(start, len(bom) * has_bom)
        read_end = min(end, stream.size())
        if read_start < read_end:
            data = stream.read_at(read_end - read_start, read_start)
            content[read_start - start : read_end - start] = np.frombuffer(
                data, np.uint8
            )
    return content


def _open(file: str) -> pa.NativeFile:
    """Open a file from a Hadoop-style URI, which is not percent-encoded."""
    scheme, authority, path = _URI_PATTERN.fullmatch(file).groups("")
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    )
    return arrow_fs.open_input_file(root.rstrip("/") + path)


def _is_accessible(file: str) -> bool:
    try:
        _open(file).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _flat_map_rows(df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Flat-map rows with ``func``, which takes a row as kwargs and returns a dict of columns."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pydict(func(**row), arrow_schema)

    return df.mapInArrow(map_batches, schema)

"""WARC 1.1 web archives, written in parallel and read through an index.

Each record is a separate gzip member, so it can be fetched by byte range. Payloads are
deduplicated: a shared payload is stored once in a response record, and duplicates become revisits.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    when,
)

from tabsift.functions.sqltext import as_column
from tabsift.llm.capture_index import CaptureIndex
from tabsift.llm.storage import GzipMemberReader, GzipMemberWriter
from tabsift.llm.tasks import SLICE_BYTES, Batches, map_batches, iter_slices
from tabsift.operators.joins import lookup_join
from tabsift.sources import filesystem
from tabsift.workspace import materialize, get_shuffle_partitions

# Records in the same file segment of this size are fetched by the same task.
_SEGMENT_BYTES = 4 * 2**20
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcArchive:
    """A folder with WARC files in ``records`` and their capture index in ``index``."""

    folder: str
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
        min_dedup_bytes: int = 1_000,
        captured_at: datetime | None = None,
        file_bytes: int = 10**9,
        block_lines: int = 1_024,
    ) -> Self:
        """Write one record per row to a new folder and build the capture index.

        Identical payloads of at least ``min_dedup_bytes`` are deduplicated: rows with the largest
        key become responses, and the rest become revisits that refer to one of them. Null keys sort
        lowest. Null HTML is written as an empty payload, and spaces and control characters in URLs
        are percent-encoded. Pages are never truncated, and empty input produces an empty archive.
        Only the ``key``, ``url`` and ``html`` columns are read.
        """
        spark = pages.sparkSession
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        if filesystem.list_names(spark, folder):
            raise FileExistsError(folder)
        folder, date = (
            filesystem.get_qualified_uri(spark, folder),
            f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        )

        def write_records(batches: Batches) -> Iterator[list[dict]]:
            with GzipMemberWriter(
                f"{folder}/records", ".warc.gz", file_bytes
            ) as writer:
                for chunk in (
                    chunk for batch in batches for chunk in iter_slices(batch)
                ):
                    yield [
                        page | writer.append(_record(page, date))
                        for page in chunk.to_pylist()
                    ]

        payloads = pages.select(
            as_column(key).cast("long").alias("page_id"),
            make_valid_utf8(as_column(url)).alias("url"),
            coalesce(as_column(html).cast("binary"), lit(b"")).alias("payload"),
        )
        captures = map_batches(
            _mark_revisits(payloads, min_dedup_bytes),
            write_records,
            "url string, digest string, file string, offset long, length long",
        )
        timestamped = materialize(captures).withColumn(
            "timestamp", lit(f"{capture_time:%Y%m%d%H%M%S}")
        )
        index = CaptureIndex.build(timestamped, f"{folder}/index", block_lines)
        index.save(spark, f"{folder}/index.json")
        return cls(folder, index)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an archive completed by ``write``, even if it has since been moved."""
        folder = filesystem.get_qualified_uri(spark, folder)
        index = CaptureIndex.load(spark, f"{folder}/index.json")
        return cls(folder, replace(index, folder=f"{folder}/index"))

    def fetch(
        self, queries: DataFrame, url: str = "url", match: str = "exact"
    ) -> DataFrame:
        """Fetch the records located by ``CaptureIndex.find``, with one range read per record.

        ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null
        ``payload`` and references its response through ``refers_to`` and ``refers_to_url``.
        """
        folder = f"{self.folder}/records"

        def read_records(batches: Batches) -> Iterator[list[dict]]:
            records, buffered_bytes = [], 0
            with GzipMemberReader(folder) as reader:
                for location in (
                    location for batch in batches for location in batch.to_pylist()
                ):
                    content = reader.read(**location)
                    records.append(_parse_record(content))
                    if (buffered_bytes := buffered_bytes + len(content)) >= SLICE_BYTES:
                        yield records
                        records, buffered_bytes = [], 0
            yield records

        segment = expr(f"offset div {_SEGMENT_BYTES}")
        locations = (
            self.index.find(queries, url, match)
            .select("file", "offset", "length")
            .repartition(get_shuffle_partitions(queries.sparkSession), "file", segment)
            .sortWithinPartitions("file", "offset")
        )
        schema = """page_id long, url string, record_type string, payload binary,
            payload_bytes long, payload_digest string, refers_to long, refers_to_url string"""
        return map_batches(locations, read_records, schema)


def _mark_revisits(payloads: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Add each page's digest and size. For revisits, set ``original`` and null out the payload."""
    pages = payloads.withColumns(
        {"digest": sha1("payload"), "size": octet_length("payload")}
    )
    duplicate_digests = (
        pages.filter(col("size") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    return (
        lookup_join(pages, materialize(duplicate_digests), ["digest"], "left")
        .withColumn("payload", when(~is_revisit, col("payload")))
        .withColumn("original", when(is_revisit, col("original")))
    )


def _record(page: dict, date: str) -> bytes:
    def format_target_uri(capture: dict) -> str:
        if capture["url"] is None:
            return _PLACEHOLDER_URL
        return _INVALID_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), capture["url"]
        )

    def build_record_id(capture: dict) -> str:
        name = (
            f"{format_target_uri(capture)} {date} {capture['page_id']} {page['digest']}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    block = (
        _HTTP_HEADER_TEMPLATE % page["size"]
        + _HEADER_TERMINATOR
        + (page["payload"] or b"")
    )
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original := page["original"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return (
        b"WARC/1.1" + header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    )


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    if len(body) != int(fields["Content-Length"]) + len(_HEADER_TERMINATOR):
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, payload = _split_headers(body[: -len(_HEADER_TERMINATOR)])
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    url, refers_to_url = (
        None if fields.get(name) == _PLACEHOLDER_URL else fields.get(name)
        for name in ("WARC-Target-URI", "WARC-Refers-To-Target-URI")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": url,
        "record_type": fields["WARC-Type"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": refers_to_url,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields and body, skipping the start line."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body

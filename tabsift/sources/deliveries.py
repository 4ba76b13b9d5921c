"""Exactly-once ingestion of files from a landing directory."""

import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabsift.sources import filesystem
from tabsift.workspace import create_literal_df

log = logging.getLogger(__name__)

FILES_PER_DELIVERY = 10_000

_MANIFEST_SCHEMA = "path string, length bigint, modified bigint"
_MANIFEST_NAME_PATTERN = re.compile(r"(\d{12})-\w+")
_GLOB_CHARS_PATTERN = re.compile(r"[][{}*?\\]")


class Delivery(NamedTuple):
    """A batch of files with a zero-based sequence number."""

    number: int
    files: list[str]

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read exactly these Parquet files, escaping any glob characters in their paths."""
        escaped_paths = [
            _GLOB_CHARS_PATTERN.sub(r"\\\g<0>", file) for file in self.files
        ]
        return spark.read.schema(schema).parquet(*escaped_paths)


@dataclass(frozen=True)
class DeliveryLog:
    """A write-ahead log of files under ``landing``, with one manifest per delivery in ``folder``.

    Each manifest is written before its files are read, so an interrupted run is replayed with the
    same files and sequence number, even if new files have arrived. Files are tracked by path: once
    ingested, a file can be deleted, and modifying it only logs a warning. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    folder: str
    landing: str

    def after(
        self, last_processed: int | None, max_files: int = FILES_PER_DELIVERY
    ) -> Iterator[Delivery]:
        """Yield logged deliveries after ``last_processed``, then new ones until no files remain."""
        seq_num = 0 if last_processed is None else last_processed + 1
        while files := self._recorded(seq_num) or self._record(seq_num, max_files):
            yield Delivery(seq_num, files)
            seq_num += 1

    def _recorded(self, seq_num: int) -> list[str]:
        manifest_path = self._manifests().get(seq_num)
        return (
            [row.path for row in self._read(manifest_path).collect()]
            if manifest_path
            else []
        )

    def _record(self, seq_num: int, max_files: int) -> list[str]:
        """Write a manifest of new files and return their paths. Only file metadata is read."""
        listing_df = self.spark.read.load(
            self.landing, "binaryFile", recursiveFileLookup=True
        )
        current_df = listing_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
        logged_df = self._read(*self._manifests().values()).toDF(
            "path", "old_length", "old_modified"
        )
        new_or_modified = (
            current_df.join(logged_df, "path", "left")
            .filter("NOT (length <=> old_length AND modified <=> old_modified)")
            .orderBy("old_length", "path")
            .take(max_files)
        )
        if modified_paths := [
            row.path for row in new_or_modified if row.old_length is not None
        ]:
            log.warning(
                "ignoring changes to %d earlier files, as to %s",
                len(modified_paths),
                modified_paths[0],
            )
        new_files = [row[:3] for row in new_or_modified if row.old_length is None]
        if new_files:
            manifest_df = create_literal_df(
                self.spark, new_files, _MANIFEST_SCHEMA
            ).coalesce(1)
            manifest_df.write.parquet(
                f"{self.folder}/{seq_num:012d}-{uuid.uuid4().hex}"
            )
        return [path for path, *_ in new_files]

    def _manifests(self) -> dict[int, str]:
        """Return the paths of committed manifests, keyed by sequence number."""
        matches = map(
            _MANIFEST_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.folder),
        )
        paths = (
            (int(match[1]), f"{self.folder}/{match[0]}") for match in matches if match
        )
        return {
            seq_num: path
            for seq_num, path in paths
            if filesystem.is_write_complete(self.spark, path)
        }

    def _read(self, *manifest_paths: str) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*manifest_paths)

"""Streaming query runner and Parquet sinks, including a merge-on-read table for upserts."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabsift.sources import filesystem
from tabsift.sources.outputs import JobOutput

# Limit the files per micro-batch so that a failure during a backlog causes little reprocessing.
FILES_PER_BATCH = 10_000

MAX_PARTS = 16

_PART_NAME_PATTERN = re.compile(r"to-(?P<last>\d{12})-from-(?P<first>\d+)-\w+")


def run_streams(
    output: JobOutput, interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run streaming queries concurrently until caught up, or indefinitely at ``interval``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed = writer.option(
                "checkpointLocation", output.path(f"progress/{name}")
            )
            queries.append(checkpointed.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet append writer. Spark's file sink log guarantees exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Atomically append a batch to a Parquet table as ``batch=<id>``. Idempotent on replay."""
    spark = df.sparkSession
    path = f"{folder}/batch={batch_id}"
    if not filesystem.exists(spark, path):
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        filesystem.rename(spark, staging_path, path)


def read_appended_batches(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read all batches written by ``append_batch``. The result is empty if there are none yet."""
    paths = [folder] if filesystem.exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


class _TablePart(NamedTuple):
    """A directory containing the merged changes of batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


class MergeOnReadTable:
    """A merge-on-read table on plain Parquet that supports streaming inserts, updates and deletes.

    Each batch writes a part containing only its changes, and ``merge`` combines the parts into
    one row per key at read time. Once there are ``max_parts`` parts, the newest are compacted into
    one. A large older part is included only when the newer parts together reach its size, so the
    cost of a batch does not scale with the table size. Parts become visible only when fully
    written, and replaying a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = MAX_PARTS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge, self._max_parts = merge, max_parts
        self._written = filesystem.TempPathManager(spark)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._parts()
        return self._merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return max((part.last for part in self._parts()), default=None)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, which must already be merged to one row per key."""
        parts = self._parts()
        if parts and batch_id <= parts[0].last:
            return
        if len(parts) < self._max_parts:
            self._write(changes, batch_id, batch_id)
            return
        sizes = [filesystem.size(self._spark, part.path) for part in parts]
        n_to_compact = (len(parts) + 1) // 2
        while n_to_compact < len(parts) and sizes[n_to_compact] <= sum(
            sizes[:n_to_compact]
        ):
            n_to_compact += 1
        compacted_df = self._merge(
            self._scan(parts[:n_to_compact]).unionByName(changes)
        )
        self.replace(compacted_df, batch_id, since=parts[n_to_compact - 1].first)

    def replace(self, df: DataFrame, batch_id: int, since: int = 0) -> None:
        """Replace the output of all batches from ``since`` onwards with ``df``."""
        previous_paths = [part.path for part in self._parts()]
        # Retain newly superseded parts until the next replace, as readers may still be using them.
        self._written.remove_all_but(
            [*previous_paths, self._write(df, since, batch_id)]
        )

    def superseded(self) -> list[str]:
        """List the paths of parts that a later part has superseded and that are no longer read.

        A run deletes only the parts it wrote. Parts from earlier runs are left for their owner
        to clean up.
        """
        parts = self._parts()
        matches = map(
            _PART_NAME_PATTERN.fullmatch,
            filesystem.list_names(self._spark, self._folder),
        )
        older = (
            m[0] for m in matches if m and parts and int(m["last"]) < parts[0].last
        )
        return sorted(
            {f"{self._folder}/{name}" for name in older} - {part.path for part in parts}
        )

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> str:
        path = self._written.new(
            f"{self._folder}/to-{last_batch_id:012d}-from-{first_batch_id}"
        )
        df.write.parquet(path)
        return path

    def _parts(self) -> list[_TablePart]:
        """List the committed parts that together cover every batch exactly once, newest first."""
        parts = []
        for name in reversed(filesystem.list_names(self._spark, self._folder)):
            match = _PART_NAME_PATTERN.fullmatch(name)
            path = f"{self._folder}/{name}"
            is_candidate = match and (not parts or int(match["last"]) < parts[-1].first)
            if is_candidate and filesystem.is_write_complete(self._spark, path):
                parts.append(_TablePart(int(match["first"]), int(match["last"]), path))
        return parts

    def _scan(self, parts: Sequence[_TablePart]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[part.path for part in parts]
        )

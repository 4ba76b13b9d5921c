"""Helpers for storing intermediate results, estimating their size and running jobs concurrently."""

import io
import math
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsift.sources import filesystem

T = TypeVar("T")

BROADCAST_BYTES = 10 * 2**20
BROADCAST_CELLS = 4_000_000
_MAX_CONCURRENT_JOBS = 8
_MAX_FOOTERS_TO_READ = 16
_NON_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"[ :+-]*(Aggregate|Filter|Join Left(Anti|Semi)|Project|Relation .* parquet$|Union|Window)"
)

_scratch_dirs: dict[str, str] = {}
_shipped_app_ids: set[str] = set()
_scratch_lock = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without a checkpoint folder; it then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_local_temp_dir()
    return f"{checkpoint_dir.rstrip('/')}/tabsift-{sc.applicationId}"


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tabsift-')}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return a shared subdirectory for files that are needed only while the application runs."""
    with _scratch_lock:
        shared_dir = get_shared_dir(spark)
        if shared_dir not in _scratch_dirs:
            _scratch_dirs[shared_dir] = filesystem.create_scratch_dir(spark, shared_dir)
        return _scratch_dirs[shared_dir]


def ship_package(spark: SparkSession) -> None:
    """Ship tabsift to the executors, unless ``--py-files`` or an earlier call already did."""
    package_dir = Path(__file__).resolve().parent
    sc = spark.sparkContext
    with _scratch_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{get_scratch_dir(spark)}/tabsift-sources.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(filesystem.get_qualified_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it as Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the table
    is compressed, supports column pruning and gives the planner an accurate size for joins.
    It is kept for the lifetime of the application.
    """
    return write_table(df, f"{get_scratch_dir(df.sparkSession)}/{uuid.uuid4().hex}")


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be reused, unless it is small enough to recompute."""
    return df if is_small(df) else materialize(df)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    If ``partition_by`` is set, the table is partitioned by that column, which is returned last.
    """
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size: file size for a table, an overestimate for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, copies: int = 1) -> bool:
    """Check whether the estimated size times ``copies`` fits ``BROADCAST_BYTES``. Runs no job."""
    return estimate_size_in_bytes(df) * copies <= BROADCAST_BYTES


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether ``df``, replicated ``copies`` times, fits the broadcast byte and row limits.

    A highly compressed file can hold millions of rows in a few megabytes, so rows are counted
    unless their upper bound is already within the limit.
    """
    if not is_small(df, copies):
        return False
    max_rows = BROADCAST_CELLS // (copies * len(df.columns))
    return _estimate_max_rows(df) <= max_rows or df.count() <= max_rows


def _estimate_max_rows(df: DataFrame) -> float:
    """Return an upper bound on the row count without running a job.

    Uses the plan's own bound, or Parquet footers if there are few files and no operator adds rows.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.maxRows().isDefined():
        return plan.maxRows().get()
    operators = plan.toString().splitlines()
    files = df.inputFiles()
    if len(files) > _MAX_FOOTERS_TO_READ or not all(
        map(_NON_EXPANDING_OPERATOR_PATTERN.match, operators)
    ):
        return math.inf
    n_input_rows = sum(
        filesystem.read_parquet_row_count(df.sparkSession, file) for file in files
    )
    return plan.collectLeaves().size() * max(n_input_rows, 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame (e.g. fitted values per column) that needs no task to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

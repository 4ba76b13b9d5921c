"""File utilities that work on any file system Spark can access."""

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and authority, for use outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet footer, given a URI from ``DataFrame.inputFiles``."""
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_cls.open(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, unquote(uri))[1]
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def stamp(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint of the files at or under ``paths``.

    The fingerprint changes whenever a file is added, removed or rewritten.
    """
    fingerprint_parts, directories = [], []
    for path in map(str, paths):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        if status.isDirectory():
            directories.append(path)
        else:
            fingerprint_parts += [
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            ]
    if directories:
        files_df = spark.read.load(directories, "binaryFile", recursiveFileLookup=True)
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        fingerprint_parts += files_df.selectExpr("count(1)", digest_expr).first()
    return repr(fingerprint_parts)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small UTF-8 file with the same guarantees as ``write_bytes``."""
    write_bytes(spark, path, content.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"could not create {new_path}")


def create_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class TempPathManager:
    """Generates unique temporary paths and only ever deletes paths it generated."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Generate and track a unique path that starts with ``prefix``."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def remove_all_but(self, paths_to_keep: Iterable[str]) -> None:
        """Recursively delete all tracked paths except ``paths_to_keep``."""
        for path in self._made.difference(paths_to_keep):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Write gzip members from tasks and read them by byte range on any PyArrow file system."""

import re
import uuid
import zlib
from contextlib import AbstractContextManager

from pyarrow import fs
from pyspark import TaskContext

_GZIP_WBITS = 31


class GzipMemberWriter(AbstractContextManager):
    """Appends gzip members to new files in a folder, rolling over at ``max_bytes``.

    Each task attempt writes to unique file names, and the ``.open`` suffix is removed only once a
    file is complete. Files orphaned by failed attempts are never referenced.
    """

    def __init__(
        self, folder: str, suffix: str, max_bytes: float, level: int = 3
    ) -> None:
        self._system, self._folder = _resolve_uri(folder)
        self._ending = suffix
        self._max_bytes = max_bytes
        self._level = level
        self._stream, self._name, self._size = None, "", 0

    def append(self, content: bytes) -> dict:
        """Write one member and return its ``file``, ``offset`` and ``length``."""
        if self._size >= self._max_bytes:
            self._finish()
        if self._stream is None:
            self._name = (
                f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{self._ending}"
            )
            self._system.create_dir(self._folder)
            self._stream = self._system.open_output_stream(
                f"{self._folder}/{self._name}.open", compression=None, buffer_size=2**20
            )
        length = self._stream.write(zlib.compress(content, self._level, _GZIP_WBITS))
        self._size += length
        return {"file": self._name, "offset": self._size - length, "length": length}

    def __exit__(self, exc_type, *_) -> None:
        if self._stream is not None and exc_type is None:
            self._finish()

    def _finish(self) -> None:
        self._stream.close()
        self._system.move(
            f"{self._folder}/{self._name}.open", f"{self._folder}/{self._name}"
        )
        self._stream, self._size = None, 0


class GzipMemberReader(AbstractContextManager):
    """Reads individual gzip members from files in a folder, keeping the most recent file open."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_uri(folder)
        self._stream, self._name = None, ""

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at the given byte range."""
        if file != self._name:
            self.__exit__()
            self._stream, self._name = (
                self._system.open_input_file(f"{self._folder}/{file}"),
                file,
            )
        return zlib.decompress(self._stream.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        if self._stream is not None:
            self._stream.close()


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

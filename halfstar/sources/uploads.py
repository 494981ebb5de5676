"""Executor-side access to raw files that Spark's built-in readers skip or cannot load.

Spark ignores files whose names begin with ``_`` or ``.``, skips empty files, and limits binary
files to 2 GB. These functions use ``pyarrow.fs``, which supports local and mounted directories,
HDFS, S3, Google Cloud Storage and Azure.
"""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyarrow.fs import FileSystem

READ_BYTES = 1 << 20
# Estimated cost of opening a file, as the number of bytes processed in the same time.
OPENING_BYTES = 1 << 16
BLOCK_CHARACTERS = 16_384


class StorageError(Exception):
    """A read failure unrelated to the file's content."""


class _StorageReader(io.RawIOBase):
    """A seekable file that raises ``StorageError`` to distinguish read errors from decode errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (0, self._file.tell(), self._file.size())[whence]
        if not 0 <= target <= self._file.size():
            raise OSError(f"position {target} is outside the file")
        return self._file.seek(target)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> BinaryIO:
    """Open a file of any size as a buffered, seekable stream."""
    file_system, path = resolve_uri(uri)
    return io.BufferedReader(
        _StorageReader(file_system.open_input_file(path)), READ_BYTES
    )


def iter_line_blocks(stream: TextIO, line_end: str = "\n") -> Iterator[tuple[int, str]]:
    """Yield ``(first line number, block)`` pairs of whole lines, without the trailing separator."""
    line_no, remainder = 1, ""
    while chunk := stream.read(max(BLOCK_CHARACTERS, len(remainder))):
        block, separator, remainder = (remainder + chunk).rpartition(line_end)
        if separator:
            yield line_no, block
            line_no += block.count(line_end) + 1
    if remainder:
        yield line_no, remainder

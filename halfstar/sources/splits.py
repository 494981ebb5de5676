"""A Spark data source for the hidden text files that the built-in reader skips.

Like the built-in reader, it splits files into byte ranges and assigns each line to the split it
starts in. It uses the same line separators and leaves bytes unchanged. Compressed files are not
splittable.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from halfstar.sources.listing import FileEntry, walk
from halfstar.sources.uploads import OPENING_BYTES, READ_BYTES, resolve_uri

FORMAT = "halfstar_hidden_text"
SPLIT_BYTES = 32 << 20
COMPRESSED = (".gz", ".bz2", ".zst", ".lz4")
UTF8_MARK = b"\xef\xbb\xbf"


class HiddenTextSource(DataSource):
    """Data source that returns ``file_name`` and the raw bytes of each ``line``.

    Both readers take ``split_bytes`` and an optional ``line_end``. The batch reader reads the files
    in the Parquet table ``listing``. The stream reader monitors ``roots``, a JSON list of file
    entries, and logs the files for each offset in the ``journal`` directory.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_name STRING, line BINARY"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(dict(self.options))


@dataclass(frozen=True)
class Split:
    """The lines of a file that start in byte range ``[start, end)``. ``end=None`` means EOF."""

    file_name: str
    start: int
    end: int | None

    def lines(self, line_end: bytes | None = None) -> Iterator[list[bytes]]:
        """Yield batches of lines, delimited by ``line_end`` or, by default, LF, CRLF or CR."""
        at_file_start = self.start == 0
        for lines in _split_lines(self._chunks(line_end), line_end):
            if at_file_start:
                lines[0], at_file_start = lines[0].removeprefix(UTF8_MARK), False
            yield lines

    def _chunks(self, line_end: bytes | None) -> Iterator[bytes]:
        file_system, path = resolve_uri(self.file_name)
        if self.start == 0 and self.end is None:
            with file_system.open_input_stream(path) as stream:
                yield from iter(lambda: stream.read(READ_BYTES), b"")
            return
        with file_system.open_input_file(path) as file:
            end = file.size() if self.end is None else self.end
            start = _next_line_start(file, self.start, end, line_end)
            if start < end:
                end = _next_line_start(file, end, file.size(), line_end)
                for position in range(start, end, READ_BYTES):
                    yield file.read_at(min(READ_BYTES, end - position), position)


def plan_splits(
    files: Iterable[tuple[str, int]], split_bytes: int, line_end: bytes | None = None
) -> list[list[Split]]:
    """Split ``(name, length)`` files into byte ranges and pack them into one list per task."""
    # A separator that can overlap itself, as in "|||", can only be located by reading from the
    # start of the file, so the file is not splittable.
    self_overlapping = line_end and any(
        line_end.endswith(line_end[:n]) for n in range(1, len(line_end))
    )
    tasks, task_bytes = [[]], 0
    for name, length in files:
        unsplittable = self_overlapping or name.endswith(COMPRESSED)
        starts = [0] if unsplittable else range(0, length, split_bytes)
        for start, end in zip(starts, [*starts[1:], None]):
            if task_bytes >= split_bytes:
                tasks.append([])
                task_bytes = 0
            tasks[-1].append(Split(name, start, end))
            task_bytes += OPENING_BYTES + (end or length) - start
    return tasks


def _next_line_start(
    file: pa.NativeFile, offset: int, limit: int, line_end: bytes | None
) -> int:
    """Return the position of the first line start at or after ``offset``, capped at ``limit``."""
    if offset == 0:
        return 0
    pattern = re.compile(re.escape(line_end) if line_end else rb"\r\n?|\n")
    separator_len = len(line_end or b"\n")
    chunk_size = 1 << 16
    for position in range(max(offset - separator_len, 0), limit, chunk_size):
        match = pattern.search(file.read_at(chunk_size + separator_len, position))
        if match and match.start() < chunk_size:
            return min(position + match.end(), limit)
    return limit


def _split_lines(
    chunks: Iterator[bytes], line_end: bytes | None
) -> Iterator[list[bytes]]:
    remainder = b""
    for chunk in chunks:
        buffer = remainder + chunk
        if line_end:
            *lines, remainder = buffer.split(line_end)
        else:
            # A trailing CR may be the first half of a CRLF.
            boundary = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
            lines = buffer[:boundary].splitlines()
            remainder = buffer[boundary:]
        if lines:
            yield lines
    if remainder:
        yield [remainder] if line_end else remainder.splitlines()


class _SplitReader:
    def __init__(self, options: Mapping[str, str]):
        self.options = options
        self.line_end = (
            options["line_end"].encode() if options.get("line_end") else None
        )

    def plan(self, files: Iterable[tuple[str, int]]) -> list[InputPartition]:
        tasks = plan_splits(files, int(self.options["split_bytes"]), self.line_end)
        return [InputPartition(splits) for splits in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            for lines in split.lines(self.line_end):
                file_names = pa.repeat(split.file_name, len(lines))
                yield pa.record_batch(
                    {"file_name": file_names, "line": pa.array(lines, pa.binary())}
                )


class _BatchReader(_SplitReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        file_system, path = resolve_uri(self.options["listing"])
        files = pq.read_table(path, filesystem=file_system)
        return self.plan(
            zip(files["file_name"].to_pylist(), files["length"].to_pylist())
        )


class _StreamReader(_SplitReader, DataSourceStreamReader):
    """Stream reader whose offset is the number of journal pages.

    Each page is written once, before its offset is reported to Spark.
    """

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        seen = {name for page in self._pages for name in page}
        files = walk(FileEntry(*root) for root in json.loads(self.options["roots"]))
        new_files = {
            f.file_name: f.length for f in files if f.hidden and f.file_name not in seen
        }
        if new_files:
            file_system, path = resolve_uri(self._page_name(len(self._pages)))
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(f"{path}.pending") as stream:
                stream.write(json.dumps(new_files).encode())
            file_system.move(f"{path}.pending", path)
            self._pages.append(new_files)
        return {"pages": len(self._pages)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        pages = self._pages[start["pages"] : end["pages"]]
        return self.plan(file for page in pages for file in page.items())

    def commit(self, end: dict) -> None:
        """Do nothing. Journal pages are retained because they also track which files were read."""

    @cached_property
    def _pages(self) -> list[dict[str, int]]:
        pages = []
        while True:
            file_system, path = resolve_uri(self._page_name(len(pages)))
            if not file_system.get_file_info(path).is_file:
                return pages
            with file_system.open_input_stream(path) as stream:
                pages.append(json.loads(stream.read()))

    def _page_name(self, number: int) -> str:
        return f"{self.options['journal']}/{number}.json"

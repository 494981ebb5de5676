"""Distributed, level-by-level listing of a directory tree.

Batch and streaming jobs share one definition of a data file: any file, regardless of name, except
the marker, checksum and temporary files that Hadoop and Spark write.
"""

import math
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans.joins import union_all
from halfstar.plans.scratch import save_scratch
from halfstar.sources.files import resolve_path
from halfstar.sources.uploads import resolve_uri

BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_", re.DOTALL
)
# Each task lists about this many assigned directories, plus at most this many that it discovers.
FOLDERS_PER_TASK = 64
ENTRIES_PER_BATCH = 10_000

_ENTRY = pa.schema(
    {
        "file_name": pa.string(),
        "length": pa.int64(),
        "modified": pa.int64(),
        "hidden": pa.bool_(),
    }
)


class FileEntry(NamedTuple):
    """The URI and metadata of a file or directory. ``length`` is None for a directory.

    Spark's built-in readers skip a ``hidden`` entry because of its name or an ancestor's name.
    """

    file_name: str
    length: int | None
    modified: int | None
    hidden: bool


@dataclass(frozen=True)
class FileListing:
    """One ``FileEntry`` per file. ``state`` changes when a file is added, removed or rewritten."""

    files: DataFrame
    n_hidden: int
    state: str


def list_files(spark: SparkSession, path: str) -> FileListing:
    """Recursively list the data files at ``path``, which may be a file, directory or glob pattern.

    Directories left unlisted at one level are redistributed to the next level's tasks, so a small
    tree takes one job and a large one scales across the cluster. Entries are written incrementally.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (FileEntry(**row) for batch in batches for row in batch.to_pylist())
        return map(
            _to_record_batch,
            batched(walk(entries, FOLDERS_PER_TASK), ENTRIES_PER_BATCH),
        )

    is_file = F.isnotnull("length")
    parallelism = spark.sparkContext.defaultParallelism
    metrics = {
        "n_folders": F.count_if(~is_file),
        "n_files": F.count_if(is_file),
        "n_hidden": F.count_if(is_file & F.col("hidden")),
        "checksum": F.bit_xor(F.when(is_file, F.xxhash64(*_ENTRY.names))),
    }
    root_entries = roots(spark, path)
    pending = spark.createDataFrame(pa.table(_to_record_batch(root_entries)))
    n_folders = len(root_entries)
    levels = []
    while n_folders or not levels:
        n_tasks = max(min(n_folders, parallelism), n_folders // FOLDERS_PER_TASK)
        partitioned = (
            pending.repartition(n_tasks) if n_tasks > 1 else pending.coalesce(1)
        )
        levels.append(
            save_scratch(
                partitioned.mapInArrow(list_partition, partitioned.schema), **metrics
            )
        )
        pending = levels[-1].rows.filter(~is_file)
        n_folders = levels[-1].measures["n_folders"]

    totals = {
        name: sum(level.measures[name] or 0 for level in levels) for name in metrics
    }
    files = union_all(level.rows for level in levels).filter(is_file)
    return FileListing(
        files, totals["n_hidden"], "{n_files} files, sum {checksum}".format(**totals)
    )


def roots(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return the file or directory at ``path``, falling back to its glob matches."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        statuses = [file_system.getFileStatus(hadoop_path)]
    elif not (statuses := file_system.globStatus(hadoop_path)):
        raise FileNotFoundError(f"there is nothing at {path}")
    entries = []
    for status in statuses:
        # Drop the empty URI authority to match the file names that Spark's readers report.
        uri = status.getPath().toUri().toASCIIString().replace(":///", ":/", 1)
        name = status.getPath().getName()
        if status.isDirectory():
            entries.append(FileEntry(uri.rstrip("/"), None, None, False))
        elif not BOOKKEEPING.fullmatch(name):
            entries.append(
                FileEntry(
                    uri, status.getLen(), status.getModificationTime(), _is_hidden(name)
                )
            )
    return entries


def walk(
    entries: Iterable[FileEntry], max_subdirs: float = math.inf
) -> Iterator[FileEntry]:
    """Recursively yield files in ``entries``. After ``max_subdirs``, yield subdirectories as is."""
    for entry in entries:
        pending = deque([entry])
        while pending:
            current = pending.popleft()
            for child in (
                [current] if current.length is not None else _list_children(current)
            ):
                if child.length is None and max_subdirs > 0:
                    max_subdirs -= 1
                    pending.append(child)
                else:
                    yield child


def _list_children(parent: FileEntry) -> Iterator[FileEntry]:
    for name, length, modified in _scan_dir(parent.file_name):
        if not BOOKKEEPING.fullmatch(name):
            # Spark does recurse into directories named like Parquet summary files.
            is_summary_dir = length is None and name.startswith(
                ("_metadata", "_common_metadata")
            )
            hidden = parent.hidden or (_is_hidden(name) and not is_summary_dir)
            yield FileEntry(
                f"{parent.file_name}/{quote(name)}", length, modified, hidden
            )


def _scan_dir(uri: str) -> Iterator[tuple[str, int | None, int | None]]:
    """List a directory, incrementally on local or mounted storage and in one call elsewhere."""
    file_system, path = resolve_uri(uri)
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(path) as children:
            for paths in batched((child.path for child in children), ENTRIES_PER_BATCH):
                yield from _file_info_tuples(file_system.get_file_info(paths))
    else:
        yield from _file_info_tuples(file_system.get_file_info(FileSelector(path)))


def _file_info_tuples(
    infos: list[FileInfo],
) -> Iterator[tuple[str, int | None, int | None]]:
    for info in infos:
        # An uploaded file may have been renamed since it was listed.
        if info.type in (FileType.File, FileType.Directory):
            yield info.base_name, info.size if info.is_file else None, info.mtime_ns


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _to_record_batch(entries: Iterable[FileEntry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([entry._asdict() for entry in entries], _ENTRY)

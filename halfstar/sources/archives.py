"""Read zipped release archives.

Spark has no zip reader, so Python is used, but only for decompression. Large archives are split
into parts at member boundaries, and the parts are balanced across tasks by size. Each task emits
blocks of complete lines, which are rebalanced across the cluster before being split and parsed.
Members too large for a single task are decompressed in parallel by ``large_members``.
"""

import io
import struct
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.plans.dealing import repartition_by_size
from halfstar.plans.joins import lookup, union_all
from halfstar.plans.scratch import save_scratch
from halfstar.sources.large_members import InflatedMembers, inflate_members
from halfstar.sources.listing import FileListing, list_files
from halfstar.sources.tables import SCHEMAS
from halfstar.sources.uploads import (
    OPENING_BYTES,
    READ_BYTES,
    StorageError,
    iter_line_blocks,
    open_file,
)

RATINGS_MEMBER = "ratings.dat"
CATALOG_MEMBER = "movies.dat"
# Target compressed sizes for grouping members into parts, and parts into tasks.
PART_BYTES, TASK_BYTES = 4 << 20, 64 << 20
# Members above this size are split across tasks, provided they are deflated or stored.
LARGE_MEMBER_BYTES = TASK_BYTES
# Approximate read cost of one central directory entry. Every part reads the whole directory.
DIRECTORY_ENTRY_BYTES = 1024
BLOCKS_PER_BATCH = 256
BYTE_ORDER_MARK = "\ufeff"
# Fixed-size portion of a local file header, ending with the file name and extra field lengths.
LOCAL_HEADER = "<26xHH"

# A range of archive members from index ``first`` to ``end`` (exclusive), or all members if null.
# The columns from ``member_name`` onward are only set for a large member, which gets its own part.
_PART = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "length": pa.int64(),
        "first": pa.int64(),
        "end": pa.int64(),
        "member_name": pa.string(),
        "offset": pa.int64(),
        "is_deflated": pa.bool_(),
        "size": pa.int64(),
        "crc": pa.int64(),
    }
)
# Either a block of lines or, if ``damage`` is set, a corruption error for the archive.
_BLOCK = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "member_name": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
        "damage": pa.string(),
        "voids_blocks": pa.bool_(),
    }
)


def is_archive_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of archives rather than zip files."""
    return path.rstrip("/").endswith(".parquet")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``archive_id``, ``file_name`` and ``length`` for every file under ``path``.

    Files are not filtered by name. A path ending in ``.parquet`` is read as a table of archives
    with their ``zip_bytes``, which is the preferred way to store many small archives.
    """
    if is_archive_table(path):
        return spark.read.schema(SCHEMAS["release_archives"]).parquet(path)
    return listing_to_archives(list_files(spark, path))


def listing_to_archives(listing: FileListing) -> DataFrame:
    """Convert a file listing to archive rows, hashing each file name into an ``archive_id``."""
    return listing.files.select(
        F.xxhash64("file_name").alias("archive_id"), "file_name", "length"
    )


def partition_archive_parts(archives: DataFrame) -> DataFrame:
    """Split archive files into parts and balance them across partitions by size.

    A small archive becomes a single part without being opened. Each large member gets its own part.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            parts = [
                row | part for part in _split_archive(row["file_name"], row["length"])
            ]
            yield pa.RecordBatch.from_pylist(parts or [row], _PART)

    is_large = F.col("length") > PART_BYTES
    spark = archives.sparkSession
    large_df = archives.filter(is_large).repartition(
        spark.sparkContext.defaultParallelism
    )
    parts = union_all(
        [
            archives.filter(~is_large),
            large_df.mapInArrow(split_archives, from_arrow_schema(_PART)),
        ]
    )
    weighted_parts = parts.withColumn("cost", F.col("length") + OPENING_BYTES)
    return repartition_by_size(weighted_parts, "cost", TASK_BYTES)


@dataclass(frozen=True)
class ExtractedArchives:
    """Decompressed text blocks and corruption reports for a set of archives."""

    blocks: DataFrame
    reports: DataFrame

    def lines(self, base_name: str | None = None) -> DataFrame:
        """Return numbered lines from the extracted members, optionally filtered by ``base_name``."""
        blocks = self.blocks
        if base_name:
            blocks = blocks.filter(
                F.substring_index("member_name", "/", -1) == base_name
            )
        lines = blocks.select(
            "*", F.posexplode(F.split("text", "\n")).alias("index", "line_text")
        )
        line_no = (F.col("first_line_no") + F.col("index")).alias("line_no")
        return lines.select(
            "archive_id", "file_name", "member_name", line_no, "line_text"
        )

    def text_lines(self, base_name: str) -> DataFrame:
        """Return ``lines`` with any leading BOM stripped, as when reading an unzipped file."""
        line = F.col("line_text")
        has_bom = (F.col("line_no") == 1) & line.startswith(BYTE_ORDER_MARK)
        without_bom = F.when(has_bom, F.substr(line, F.lit(2))).otherwise(line)
        return self.lines(base_name).withColumn("line_text", without_bom)

    def damaged(self) -> DataFrame:
        """Return the archives that could not be fully extracted, with the error in ``damage``."""
        return self.reports.groupBy("archive_id", "file_name").agg(
            F.min("damage").alias("damage")
        )


def unpack(
    archives: DataFrame, base_names: Sequence[str] = (RATINGS_MEMBER, CATALOG_MEMBER)
) -> ExtractedArchives:
    """Extract the UTF-8 members matching ``base_names`` from any directory of each archive.

    If the table has a ``zip_bytes`` column, each archive is decompressed in its current partition.
    Otherwise each part is read from ``file_name`` as a seekable stream. Every member is read in
    full to verify its checksum. Corruption in any part discards the lines from all parts, so a
    corrupt archive never produces partial output.
    """

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            {"archive_id": row["archive_id"], "file_name": row["file_name"], **block}
            for batch in batches
            for row in batch.to_pylist()
            for block in _read_blocks_or_errors(row, base_names)
        )
        for chunk in batched(blocks, BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, _BLOCK)

    parts, inflated_members = archives, None
    if "zip_bytes" not in archives.columns:
        parts, inflated_members = _distribute_large_members(
            partition_archive_parts(archives), base_names
        )
    extracted_df = parts.mapInArrow(extract_blocks, from_arrow_schema(_BLOCK)).hint(
        "rebalance"
    )
    staged = save_scratch(extracted_df, n_voided=F.count_if("voids_blocks"))
    blocks, reports = staged.rows.filter("damage IS NULL"), staged.rows.filter(
        "damage IS NOT NULL"
    )
    if inflated_members:
        blocks = union_all([blocks, inflated_members.blocks]).select(*_BLOCK.names)
    if staged.measures["n_voided"]:
        blocks = lookup(blocks, reports.select("archive_id"), "archive_id", "left_anti")
    return ExtractedArchives(blocks, reports)


def _distribute_large_members(
    parts: DataFrame, base_names: Sequence[str]
) -> tuple[DataFrame, InflatedMembers | None]:
    """Inflate large members in parallel. Return the remaining single-task parts and the result."""
    large_df = parts.filter("offset IS NOT NULL")
    if large_df.isEmpty():
        return parts, None
    is_requested = F.substring_index("member_name", "/", -1).isin(*base_names)
    members = large_df.withColumn(
        "member_name", F.when(is_requested, F.col("member_name"))
    )
    inflated_members = inflate_members(members)
    retry_parts = repartition_by_size(
        inflated_members.unconfirmed, "length", TASK_BYTES
    )
    return parts.filter("offset IS NULL").unionByName(retry_parts), inflated_members


def _split_archive(file_name: str, length: int) -> list[dict]:
    """Group consecutive members into parts. Return no parts if the central directory is corrupt."""
    with open_file(file_name) as file, _capture_corruption_errors() as errors:
        archive = zipfile.ZipFile(file)
        sizes = [min(member.compress_size, length) for member in archive.infolist()]
        large_infos = [
            _large_member_info(archive, member, file, length)
            for member in archive.infolist()
        ]
    if errors:
        return []
    parts = []
    max_bytes = max(PART_BYTES, len(sizes) * DIRECTORY_ENTRY_BYTES)
    for index, (size, large_info) in enumerate(zip(sizes, large_infos)):
        if (
            large_info
            or not parts
            or large_infos[index - 1]
            or parts[-1]["length"] + size > max_bytes
        ):
            parts.append({"first": index, "length": 0, **large_info})
        parts[-1].update(end=index + 1, length=parts[-1]["length"] + size)
    return parts


def _large_member_info(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, file: BinaryIO, length: int
) -> dict:
    """Return the metadata ``inflate_members`` needs, or ``{}`` if the member is not eligible."""
    is_splittable = member.compress_type in (zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED)
    if not is_splittable or member.compress_size <= LARGE_MEMBER_BYTES:
        return {}
    # Opening the member raises if it is encrypted or its header is corrupt.
    archive.open(member).close()
    file.seek(member.header_offset)
    header = file.read(struct.calcsize(LOCAL_HEADER))
    offset = file.tell() + sum(struct.unpack(LOCAL_HEADER, header))
    if offset + member.compress_size > length or member.file_size >> 63:
        return {}
    return {
        "member_name": (
            member.filename if archive.getinfo(member.filename) is member else None
        ),
        "offset": offset,
        "is_deflated": member.compress_type == zipfile.ZIP_DEFLATED,
        "size": member.file_size,
        "crc": member.CRC,
    }


def _read_blocks_or_errors(row: dict, base_names: Sequence[str]) -> Iterator[dict]:
    member_range = slice(row.get("first"), row.get("end"))
    # Other parts of the archive may have emitted blocks, even if this one has not.
    has_blocks = member_range.stop is not None
    file = (
        io.BytesIO(row["zip_bytes"])
        if "zip_bytes" in row
        else open_file(row["file_name"])
    )
    with file, _capture_corruption_errors() as errors:
        for block in _blocks(file, member_range, base_names):
            has_blocks = True
            yield block
    if errors:
        yield {"damage": errors[0], "voids_blocks": has_blocks}


@contextmanager
def _capture_corruption_errors() -> Iterator[list[str]]:
    """Record an exception in the yielded list instead of raising it, unless it is retryable."""
    errors = []
    try:
        yield errors
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        # Catch broadly because each codec raises its own exception types.
        errors.append(f"{type(error).__name__}: {error}")


def _blocks(
    file: BinaryIO, member_range: slice, base_names: Sequence[str]
) -> Iterator[dict]:
    with zipfile.ZipFile(file) as archive:
        for member in archive.infolist()[member_range]:
            name = member.filename
            with archive.open(member) as stream:
                if (
                    name.rpartition("/")[2] in base_names
                    and archive.getinfo(name) is member
                ):
                    text = io.TextIOWrapper(stream, "utf-8", "replace")
                    for line_no, block in iter_line_blocks(text):
                        yield {
                            "member_name": name,
                            "first_line_no": line_no,
                            "text": block,
                        }
                else:
                    while stream.read(READ_BYTES):
                        pass

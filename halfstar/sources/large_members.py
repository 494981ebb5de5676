"""Parallel decompression of large zip members.

Each member is divided into splits (also called stretches) aligned to DEFLATE block boundaries.

1. Scan each split independently to find its decompressed size and how its final window depends
   on its initial window.
2. Run a prefix scan over those results to resolve each split's initial window.
3. Decompress each split with that window and emit the lines that start in it. Running sums assign
   line numbers, and the per-split checksums are combined into the member's checksum.

This takes three times the decompression work of a sequential read, but shuffles no text.
"""

import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize, save_scratch, scratch_scope
from halfstar.sources.deflate import (
    DeflatedStream,
    StoredStream,
    crc_contribution,
    follow,
    placeholder_window,
)
from halfstar.sources.uploads import iter_line_blocks, resolve_uri

# Compressed size of a split, and the target number of splits per task.
STRETCH_BYTES, STRETCHES_PER_TASK = 8 << 20, 8
# Maximum number of windows (64 KiB each) per group in the prefix scan.
FAN_OUT = 256
ROWS_PER_BATCH = 256

_STRETCH = ["member", "number"]
_WINDOW = "member BIGINT, number BIGINT, window BINARY"
_OUTLINE = f"{_WINDOW}, start BIGINT, n_bytes BIGINT"
# Either a block of lines or the summary row that follows a split's last block.
_TEXT = "member BIGINT, number BIGINT, line_no BIGINT, text STRING, n_lines BIGINT, share BIGINT"


@dataclass(frozen=True)
class InflatedMembers:
    """Result of parallel decompression. Both DataFrames retain the input columns.

    ``blocks`` adds ``first_line_no`` and the ``text`` of complete lines. ``unconfirmed`` members
    failed verification and produce no blocks. A sequential read is needed to tell whether they
    are corrupt or a block boundary was misdetected.
    """

    blocks: DataFrame
    unconfirmed: DataFrame


def inflate_members(members: DataFrame) -> InflatedMembers:
    """Read ``length`` bytes at ``offset`` of each ``file_name``, decompressing if ``is_deflated``.

    Each member's output is verified against its ``size`` and ``crc``. Members with a null
    ``member_name`` are verified but produce no text.
    """
    with scratch_scope():
        members_with_id = members.withColumn("member", F.monotonically_increasing_id())
        n_splits = F.expr(f"1 + (length - 1) DIV {STRETCH_BYTES}")
        staged = save_scratch(
            members_with_id, all=F.sum(n_splits), most=F.max(n_splits)
        ).keep()
        parallelism = members.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, (staged.measures["all"] or 0) // STRETCHES_PER_TASK)

        splits = (
            staged.rows.withColumn(
                "number", F.explode(F.sequence(F.lit(0), n_splits - 1))
            )
            .withColumn("low", 8 * STRETCH_BYTES * F.col("number"))
            .withColumn(
                "high", F.least(F.col("low") + 8 * STRETCH_BYTES, 8 * F.col("length"))
            )
        )
        scan_results = materialize(_map_splits(splits, n_tasks, _scan_split, _OUTLINE))
        windows = _resolve_initial_windows(
            scan_results.select(*_STRETCH, "window"), staged.measures["most"] or 0
        )
        bytes_after = _exclusive_prefix_sum("n_bytes", F.desc("number")).alias(
            "bytes_after"
        )
        offsets = scan_results.select(
            *_STRETCH, "start", "n_bytes", bytes_after
        ).filter("start IS NOT NULL")
        resolved_splits = splits.join(offsets, _STRETCH).join(windows, _STRETCH)
        text_df = (
            save_scratch(_map_splits(resolved_splits, n_tasks, _read_split_text, _TEXT))
            .keep()
            .rows
        )

        totals = text_df.filter("n_lines IS NOT NULL").select(
            *_STRETCH, "n_lines", "share"
        )
        actual_df = (
            totals.join(offsets, _STRETCH)
            .groupBy("member")
            .agg(
                F.struct(
                    F.sum("n_bytes").alias("size"), F.bit_xor("share").alias("crc")
                ).alias("found")
            )
        )
        is_verified = F.col("found").eqNullSafe(F.struct("size", "crc"))
        verification_df = (
            save_scratch(staged.rows.join(actual_df, "member", "left")).keep().rows
        )
        line_offsets = totals.select(
            *_STRETCH,
            _exclusive_prefix_sum("n_lines", F.asc("number")).alias("skipped"),
        )
        line_offsets = (
            save_scratch(
                line_offsets.join(verification_df.filter(is_verified), "member")
            )
            .keep()
            .rows
        )

    blocks = lookup(text_df.filter("text IS NOT NULL"), line_offsets, _STRETCH, "inner")
    first_line_no = (F.col("skipped") + F.col("line_no")).alias("first_line_no")
    return InflatedMembers(
        blocks.select(*members.columns, first_line_no, "text"),
        verification_df.filter(~is_verified).select(*members.columns),
    )


def _resolve_initial_windows(final_windows: DataFrame, max_splits: int) -> DataFrame:
    """Prefix-scan the final windows, ``FAN_OUT`` at a time, to get each split's initial window."""

    def sort_windows(group: pa.Table) -> tuple[list[int], list[bytes]]:
        sorted_group = group.sort_by("number")
        return sorted_group["number"].to_pylist(), sorted_group["window"].to_pylist()

    def reduce_group(key: tuple, group: pa.Table) -> pa.Table:
        member, number = (part.as_py() for part in key)
        window = reduce(follow, sort_windows(group)[1])
        return pa.table({"member": [member], "number": [number], "window": [window]})

    def scan_group(group: pa.Table) -> pa.Table:
        numbers, windows = sort_windows(group)
        initial_windows = list(
            accumulate(windows[:-1], follow, initial=placeholder_window())
        )
        return pa.table(
            {"member": group["member"], "number": numbers, "window": initial_windows}
        )

    df = final_windows.withColumn("run", F.expr(f"number DIV {FAN_OUT}"))
    if max_splits > FAN_OUT:
        group_windows = materialize(
            df.groupBy("member", "run").applyInArrow(reduce_group, _WINDOW)
        )
        seed_windows = _resolve_initial_windows(
            group_windows, -(-max_splits // FAN_OUT)
        )
        df = df.union(seed_windows.selectExpr("member", "-1L", "window", "number"))
    return (
        df.groupBy("member", "run")
        .applyInArrow(scan_group, _WINDOW)
        .filter("number >= 0")
    )


def _exclusive_prefix_sum(value_col: str, order: Column) -> Column:
    window_spec = Window.partitionBy("member").orderBy(order)
    return F.sum(value_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _map_splits(
    stretches: DataFrame,
    n_tasks: int,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Distribute the splits round-robin across tasks and flat-map ``func`` over them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for chunk in batched(rows, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partition_id = F.pmod(F.hash("member") + F.col("number"), n_tasks).cast("int")
    return stretches.repartitionById(n_tasks, partition_id).mapInArrow(
        map_partition, schema
    )


@contextmanager
def _open_split(stretch: dict) -> Iterator[DeflatedStream]:
    file_system, path = resolve_uri(stretch["file_name"])
    with file_system.open_input_file(path) as file:
        stream_cls = DeflatedStream if stretch["is_deflated"] else StoredStream
        yield stream_cls(file, stretch["offset"], stretch["length"])


def _scan_split(stretch: dict) -> list[dict]:
    """Find a split's start offset, decompressed size and final window.

    ``start`` is omitted if no block begins in the split or decompression fails.
    """
    with _open_split(stretch) as stream:
        start = (
            stream.next_block(stretch["low"], stretch["high"])
            if stretch["number"]
            else 0
        )
        if start < stretch["high"]:
            end = stream.next_block(stretch["high"], 8 * stream.length)
            try:
                n_bytes, window = stream.outline(start, end)
                return [{"start": start, "n_bytes": n_bytes, "window": window}]
            except zlib.error:
                pass
    return [{"n_bytes": 0, "window": placeholder_window()}]


def _read_split_text(stretch: dict) -> Iterator[dict]:
    """Yield a split's text blocks, followed by a summary row.

    If decompression fails, the summary row is omitted so the member fails verification.
    """
    with _open_split(stretch) as stream:
        chunks = stream.read_on(stretch["start"], stretch["window"])
        reader, n_lines = (
            _SplitLineReader(chunks, stretch["n_bytes"], stretch["number"] == 0),
            0,
        )
        try:
            for line_no, block in iter_line_blocks(
                io.TextIOWrapper(reader, "utf-8", "replace")
            ):
                if stretch["member_name"] is not None:
                    yield {"line_no": line_no, "text": block}
                n_lines = line_no + block.count("\n")
        except zlib.error:
            return
    yield {
        "n_lines": n_lines,
        "share": crc_contribution(reader.crc, stretch["bytes_after"]),
    }


class _SplitLineReader(io.RawIOBase):
    """Line-aligned reader, from after a split's first LF through the first LF past ``n_bytes``.

    The first split is read from its start. Once the reader is exhausted, ``crc`` is the checksum
    of exactly the split's ``n_bytes``.
    """

    def __init__(self, chunks: Iterator[bytes], n_bytes: int, is_first_split: bool):
        self.crc, self._rest = 0, memoryview(b"")
        self._pieces = filter(None, self._cut(chunks, n_bytes, is_first_split))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._rest = pending[:size], pending[size:]
        return size

    def _cut(
        self, chunks: Iterator[bytes], n_remaining: int, has_started: bool
    ) -> Iterator[bytes]:
        for chunk in chunks:
            in_split = chunk[:n_remaining]
            overflow = chunk[n_remaining:]
            n_remaining, self.crc = n_remaining - len(in_split), zlib.crc32(
                in_split, self.crc
            )
            if not has_started:
                has_started = b"\n" in in_split
                in_split = in_split.partition(b"\n")[2]
            line_tail, newline, _ = overflow.partition(b"\n")
            if has_started:
                yield in_split + line_tail + newline
            if newline or (overflow and not has_started):
                return

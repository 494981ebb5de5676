"""Distributed, LCP-aware (longest common prefix) merge sort of suffixes.

Tasks sort their suffixes into runs and range-partition the runs at shared splitters. The resulting
pieces are front coded and shuffled, and a loser tree merges the pieces of each range. This yields
that range of the suffix array together with its LCP array (Bingmann, Sanders and Schimek,
"Communication-efficient string sorting", 2020).

A run is never split into more than ``fan_out`` pieces, since tiny pieces compress and merge poorly.
With more ranges than that, runs reach their range over several shuffles. Only the splitters for the
first shuffle are collected to the driver; later ones are shuffled along with the pieces. A task
therefore holds at most one run and ``fan_out`` splitters, regardless of corpus size. The ranges are
sorted in as many passes as there are shuffles, which limits disk usage to that of one full shuffle.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.anchors import adjacent_lcp_lengths, compute_salts
from halfstar.llm.frames import repartition_groups_round_robin, run_kernel
from halfstar.llm.loser_tree import merge_runs
from halfstar.operators.ranking import with_row_number
from halfstar.plans.joins import union_all
from halfstar.plans.scratch import Scratch, materialize, save_scratch, scratch_scope

# Exclusive upper bound of the random salt (``ticket``) that breaks ties between equal suffixes.
TICKETS = 1 << 40

_PIECE = "target BIGINT, piece BINARY"

# Yields tables with ``suffix``, the ``key`` and ``position`` it starts at, and any extra columns.
SuffixSource = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]


def to_byte_matrix(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded byte matrix with one row per string, and the string lengths."""
    padded = np.array(strings, dtype=bytes)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return padded.view(np.uint8).reshape(len(strings), padded.itemsize), lengths


class Splitter(NamedTuple):
    """The lower bound of the range with index ``number``.

    ``ticket`` is a salt that handles skew: even a string that accounts for a third of all rows is
    spread evenly over its ranges.
    """

    number: int
    suffix: bytes
    ticket: int


@dataclass(frozen=True)
class SortedRun:
    """Sorted ``suffixes`` with their LCP array (``shared``) and remaining columns (``rows``)."""

    suffixes: list[bytes]
    shared: np.ndarray
    rows: pa.Table

    @classmethod
    def sort(cls, table: pa.Table) -> Self:
        """Build a run by sorting a table on its ``suffix`` column."""
        table = table.take(pc.sort_indices(table["suffix"]))
        suffixes = table["suffix"].to_numpy().tolist()
        rows = table.drop_columns("suffix")
        return cls(suffixes, adjacent_lcp_lengths(*to_byte_matrix(suffixes)), rows)

    @classmethod
    def merge(cls, pieces: Iterable[pa.BinaryScalar]) -> Self:
        """Merge serialized, front-coded ``pieces`` into a single run.

        Duplicate suffixes within a piece pass through the loser tree as one entry with a count.
        """
        options = pa.ipc.IpcReadOptions(use_threads=False)
        tables = [
            pa.ipc.open_stream(p.as_buffer(), options=options).read_all()
            for p in pieces
        ]
        table = pa.concat_tables(tables)
        offsets = arrays.counts_to_offsets([len(piece) for piece in tables])
        # In a sorted piece, a suffix with an empty tail is a duplicate of the previous one.
        is_distinct = pc.binary_length(table["tail"]).to_numpy() > 0
        is_distinct[offsets[:-1]] = True
        distinct_idx = np.flatnonzero(is_distinct)
        front_coded = (
            table[name].take(distinct_idx).to_numpy().tolist()
            for name in ("shared", "tail")
        )
        order, suffixes, merged_lcp = merge_runs(
            *front_coded, distinct_idx.searchsorted(offsets).tolist()
        )

        counts = np.diff(distinct_idx, append=len(table))[order]
        lcp = np.fromiter(map(len, suffixes), np.int64).repeat(counts)
        lcp[arrays.counts_to_offsets(counts)[:-1]] = merged_lcp
        rows = table.drop_columns(["shared", "tail"]).take(
            arrays.concat_ranges(distinct_idx[order], counts)
        )
        return cls(np.array(suffixes, object).repeat(counts).tolist(), lcp, rows)

    def pieces(self, splitters: list[Splitter]) -> Iterator[tuple[int, pa.Table]]:
        """Partition the run at ``splitters`` and yield each 0-based index and front-coded piece."""
        keys, positions = (self.rows[name].to_numpy() for name in ("key", "position"))
        salts = compute_salts(keys, positions, np.full(len(keys), TICKETS))
        increments = np.zeros(len(keys) + 1, np.int64)
        piece_ids = np.zeros(len(keys), np.int64)
        for _, suffix, salt in splitters:
            low = bisect_left(self.suffixes, suffix)
            high = bisect_right(self.suffixes, suffix)
            piece_ids[low:high] += salts[low:high] >= salt
            increments[high] += 1
        piece_ids += increments[:-1].cumsum()
        # Sorting by piece only permutes equal suffixes, so the strings need no reordering.
        order = piece_ids.argsort(kind="stable")
        starts, counts = arrays.find_runs(piece_ids[order])
        lcp = self.shared.astype(np.int32)
        lcp[starts] = 0
        tails = pa.array(
            [s[n:] for s, n in zip(self.suffixes, lcp.tolist())], pa.binary()
        )
        table = self.rows.take(order).append_column("shared", pa.array(lcp))
        table = table.append_column("tail", tails)
        for start, count in zip(starts, counts):
            yield int(piece_ids[order[start]]), table.slice(start, count)


@dataclass(frozen=True)
class SortedRange:
    """One range of the suffix array with its lower and upper splitters (``None`` if unbounded)."""

    run: SortedRun
    lower: bytes | None
    upper: bytes | None

    def shared_with_outside(self) -> np.ndarray:
        """Return an upper bound on each suffix's LCP with any suffix in another range."""
        suffixes, lcp = self.run.suffixes, self.run.shared
        boundaries = [self.lower or b"", suffixes[0], suffixes[-1], self.upper or b""]
        _, first_lcp, _, last_lcp = adjacent_lcp_lengths(*to_byte_matrix(boundaries))
        lcp_with_lower = np.minimum.accumulate(np.append(first_lcp, lcp[1:]))
        lcp_with_upper = np.minimum.accumulate(np.append(lcp[1:], last_lcp)[::-1])[::-1]
        return np.maximum(lcp_with_lower, lcp_with_upper)


@dataclass(frozen=True)
class MergeSort:
    """Merge sort with about ``run_size`` suffixes per run and range, which bounds task memory."""

    run_size: int = 65_536
    fan_out: int = 1024

    @property
    def sampling_step(self) -> int:
        """The sampling interval for choosing splitters: sample one in this many suffixes."""
        return max(self.run_size // 64, 1)

    def splitters(self, sample: DataFrame) -> Scratch:
        """Build a table of evenly spaced ``Splitter`` rows from a sample's ``suffix`` column."""
        step = self.run_size // self.sampling_step
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), TICKETS).alias(
            "ticket"
        )
        with scratch_scope():
            salted = materialize(sample.select("suffix", salt))
            selected = with_row_number(salted, salted.columns, "place").filter(
                F.col("place") % step == 0
            )
            numbered = selected.selectExpr(
                f"place DIV {step} AS number", *salted.columns
            )
            return save_scratch(numbered).keep()

    def scan(
        self,
        rows: DataFrame,
        source: SuffixSource,
        splitters: Scratch,
        visit: Callable[[SortedRange], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Sort the suffixes that ``source`` extracts from ``rows`` and ``visit`` each range.

        Returns the materialized output of ``visit``.
        """
        n_ranges, n_shuffles = splitters.count + 1, 1
        while self.fan_out**n_shuffles < n_ranges:
            n_shuffles += 1
        branching_factor = math.ceil(n_ranges ** (1 / n_shuffles))
        strides = [branching_factor**level for level in reversed(range(n_shuffles))]
        top_splitters = splitters.rows.filter(
            F.col("number") % strides[0] == 0
        ).collect()
        sort_runs = partial(
            _sort_runs,
            source,
            sorted(map(Splitter._make, top_splitters)),
            self.run_size,
        )

        def shuffle_with_splitters(
            pieces: DataFrame, stride: int, target_span: Column
        ) -> DataFrame:
            """Co-locate each target's pieces with its splitters, taking every ``stride``-th one."""
            level_splitters = splitters.rows.filter(F.col("number") % stride == 0)
            by_span = level_splitters.groupBy(target_span.alias("span"))
            splitter_lists = by_span.agg(
                F.collect_list(F.struct(*Splitter._fields)).alias("splitters")
            )
            splitter_lists = splitter_lists.selectExpr(
                "explode(sequence(span[0], span[1])) AS target", "splitters"
            )
            return repartition_groups_round_robin(
                union_all([pieces, splitter_lists]), "target"
            )

        def run_pass(pass_index: int) -> DataFrame:
            piece_ids = range(pass_index, len(top_splitters) + 1, n_shuffles)
            pieces = run_kernel(rows, partial(sort_runs, strides[0], piece_ids), _PIECE)
            for stride, next_stride in pairwise(strides):
                group_start = F.col("number") - F.col("number") % stride
                shuffled = shuffle_with_splitters(
                    pieces, next_stride, F.array(group_start, group_start + stride - 1)
                )
                pieces = run_kernel(
                    shuffled, partial(_merge_and_split, stride, next_stride), _PIECE
                )
            ranges = shuffle_with_splitters(
                pieces, 1, F.array(F.col("number") - 1, "number")
            )
            return materialize(
                run_kernel(ranges, partial(_merge_ranges, visit), schema)
            )

        return union_all([run_pass(pass_index) for pass_index in range(n_shuffles)])


def _serialize_pieces(pieces: dict[int, pa.Table]) -> tuple:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    serialized = []
    for piece in pieces.values():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, piece.schema, options=options) as writer:
            writer.write_table(piece)
        serialized.append(sink.getvalue().to_pybytes())
    return pa.array(list(pieces), pa.int64()), pa.array(serialized, pa.binary())


def _sort_runs(
    source: SuffixSource,
    splitters: list[Splitter],
    size: int,
    stride: int,
    chosen: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Sort suffixes into runs and yield the serialized pieces whose index is in ``chosen``.

    Each group of ``stride`` ranges is spread over ``stride`` shuffle targets.
    """
    # A retried task must route each suffix to the same target, regardless of input row order.
    target_offset = TaskContext.get().partitionId() % stride
    for tables in arrays.buffer_by_row_count(source(batches), size):
        pieces = SortedRun.sort(pa.concat_tables(tables)).pieces(splitters)
        yield _serialize_pieces(
            {n * stride + target_offset: piece for n, piece in pieces if n in chosen}
        )


def _merged(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, SortedRun, list[Splitter]]]:
    for batch in arrays.rebatch_by_key(batches, "target"):
        targets = batch["target"].to_numpy()
        for start, count in zip(*arrays.find_runs(targets)):
            group = batch.slice(start, count)
            if len(pieces := group["piece"].drop_null()):
                splitters = (
                    Splitter(**fields)
                    for fields in group["splitters"].flatten().tolist()
                )
                yield int(targets[start]), SortedRun.merge(pieces), sorted(splitters)


def _merge_and_split(
    stride: int, finer: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for target, run, splitters in _merged(batches):
        group_start = target - target % stride
        pieces = run.pieces(
            [splitter for splitter in splitters if splitter.number > group_start]
        )
        yield _serialize_pieces(
            {group_start + n * finer + target % finer: piece for n, piece in pieces}
        )


def _merge_ranges(
    visit: Callable[[SortedRange], Iterable[tuple]], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for range_id, run, splitters in _merged(batches):
        bounds = {splitter.number: splitter.suffix for splitter in splitters}
        yield from visit(
            SortedRange(run, bounds.get(range_id), bounds.get(range_id + 1))
        )

"""Numpy and Arrow building blocks for code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
STRETCH_BYTES = 2 * SLICE_BYTES

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes starts, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each of ``starts``, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each stretch of rows that are equal in all ``columns``."""
    size = len(columns[0])
    changed = np.arange(size) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=size)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the half-open spans that overlap or touch within each numbered group, in order."""
    stride = int(ends.max(initial=0)) + 1
    order = np.lexsort((starts, groups))
    base = groups[order].astype(np.int64) * stride
    low = starts[order] + base
    high = np.maximum.accumulate(ends[order] + base)
    opens = np.ones(len(low), bool)
    opens[1:] = low[1:] > high[:-1]
    return low[opens] // stride, low[opens] % stride, high[np.roll(opens, -1)] % stride


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ordered, disjoint spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Lists of these sizes over ``values``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The memory of ``values``, cut into byte strings of ``counts`` values each."""
    buffers = [
        counts_to_offsets(counts) * values.itemsize,
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
    )


def flatten_struct_lists(
    column: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For a column of lists of structs: the row of each item, and the items' fields by name."""
    items = column.flatten()
    fields = (field.to_numpy(zero_copy_only=False) for field in items.flatten())
    rows = counts_to_group_ids(column.value_lengths().fill_null(0).to_numpy())
    return rows, dict(zip(items.type.names, fields))


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch, each weighing less than ``limit`` without its last row."""
    starts, _ = find_runs(counts_to_offsets(weights)[:-1] // limit)
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from slice_by_weight(batch, sizes, limit)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that arrive sorted by the integer ``key``, in batches that never divide a key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = np.searchsorted(keys, keys[-1])
        if last_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def buffer_by_row_count(parts: Iterable[Sized], size: int) -> Iterator[list]:
    """Lists of consecutive ``parts``, each closed as soon as it has ``size`` rows or more."""
    pending, n_rows = [], 0
    for part in filter(len, parts):
        pending.append(part)
        n_rows += len(part)
        if n_rows >= size:
            yield pending
            pending, n_rows = [], 0
    if pending:
        yield pending

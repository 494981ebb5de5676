"""Byte-level substring deduplication using a suffix array built by ``suffix_sort``.

The suffix array is sparse: it only holds suffixes that start at winnowed anchors, about one per 85
bytes, each truncated at the end of its last window. Equal windows have their anchors at the same
offset, so every repeated window appears as a longest common prefix (LCP) interval whose members
also match on their preceding bytes.

An interval can cross a range partition boundary, which is unavoidable for very common passages. Its
distinct windows are then sorted in a second pass, each as its own suffix, so that equal windows
become adjacent.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.anchors import SortedContexts, extend, winnow
from halfstar.llm.frames import (
    DocumentKey,
    kernel_column,
    run_kernel,
    unused_column_name,
    flatten_struct,
    workspace,
)
from halfstar.llm.suffix_sort import MergeSort, SortedRange, to_byte_matrix
from halfstar.llm.texts import Texts
from halfstar.plans.scratch import save_scratch

# Minimum length of a sorted suffix, which keeps the intervals caused by chance matches small.
CORE_BYTES = 32
SUFFIXES_PER_BATCH = 16_384

_SPAN_SCHEMA = "key BIGINT, start INT, end INT, suffix BINARY"
_RESULT_SCHEMA = (
    "n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
    "kept_bytes BINARY"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, sort: MergeSort = MergeSort()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never span documents, and duplicates are detected on the original input. Adds
    ``n_bytes``, ``n_removed``, the maximal ``removed`` spans as half-open byte ranges, and
    ``kept_bytes``, which may contain partial multi-byte characters.

    Nothing is removed from null, empty or short texts. Duplicate rows match each other, so their
    substrings are removed from every copy. Rows with a null or non-unique ``doc_id`` are treated as
    ordinary documents.
    """
    if length < 1:
        raise ValueError("length must be positive")
    doc_key = DocumentKey.of(docs)
    temp_col = unused_column_name(docs, "found")
    with workspace(docs.sparkSession):
        matches = _find_repeated_spans(doc_key.texts(docs), length, sort)
        spans = matches.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        docs = doc_key.attach(docs, save_scratch(spans).keep().rows, temp_col)
    result = kernel_column(
        _remove_byte_spans, _RESULT_SCHEMA, text="text", spans=F.col(temp_col)["spans"]
    )
    return flatten_struct(docs.withColumn(temp_col, result), temp_col)


def _find_repeated_spans(texts: DataFrame, length: int, sort: MergeSort) -> DataFrame:
    """Return byte ranges whose union covers exactly the repeated substrings."""
    extract_suffixes = partial(_extract_anchored_suffixes, length=length)
    splitters = sort.splitters(_sample(texts, length, sort.sampling_step))
    spans = sort.scan(
        texts,
        extract_suffixes,
        splitters,
        partial(_scan_lcp_intervals, length=length),
        _SPAN_SCHEMA,
    )
    confirmed = spans.filter("suffix IS NULL")
    candidates = spans.filter("suffix IS NOT NULL")
    if candidates.isEmpty():
        return confirmed

    # Splitters are one byte longer than a window and so never equal one, which keeps equal windows
    # in the same range. Each first-pass range emitted a given window at most once.
    sample = candidates.filter(F.xxhash64("key", "start") % sort.sampling_step == 0)
    splitters = sort.splitters(sample.selectExpr("concat(suffix, X'00') AS suffix"))
    find_duplicates = partial(_find_equal_windows, length=length)
    return confirmed.union(
        sort.scan(
            candidates, _windows_as_suffixes, splitters, find_duplicates, _SPAN_SCHEMA
        )
    )


def _sample(texts: DataFrame, length: int, step: int) -> DataFrame:
    """Sample about one in ``step`` anchored suffixes, taking a few from each of many excerpts."""
    stride = 16 * length
    suffix_step = math.isqrt(step)
    binary_texts = texts.select("key", F.col("text").cast("binary").alias("text"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(stride))
    sampled_starts = F.filter(
        starts, lambda start: F.xxhash64("key", start) % (step // suffix_step) == 0
    )
    excerpts = F.transform(
        sampled_starts, lambda start: F.substring("text", start, stride + length - 1)
    )

    def subsample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for table in _extract_anchored_suffixes(batches, length):
            yield (table["suffix"].combine_chunks()[::suffix_step],)

    sampled_excerpts = binary_texts.select("key", F.explode(excerpts).alias("text"))
    return run_kernel(sampled_excerpts, subsample_suffixes, "suffix BINARY")


def _extract_anchored_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Yield each anchor's ``suffix`` and the bytes ``before`` it, from its first window's start."""
    core_bytes = min(CORE_BYTES, length)
    for batch in arrays.slice_by_text_bytes(batches):
        texts = Texts.of(batch["text"])
        keys = batch["key"].to_numpy()
        for chunk_start, chunk in texts.stretches(arrays.STRETCH_BYTES, length - 1):
            hashes = (chunk.octets() << 8 * max(8 - core_bytes, 0)) * arrays.GOLDEN
            anchors = winnow(hashes, chunk.offsets, length, core_bytes)
            for offset in range(0, len(anchors.rows), SUFFIXES_PER_BATCH):
                batch_slice = slice(offset, offset + SUFFIXES_PER_BATCH)
                row_ids = anchors.rows[batch_slice]
                positions = anchors.positions[batch_slice]
                yield pa.table(
                    {
                        "suffix": chunk.excerpts(
                            positions, positions + anchors.after[batch_slice]
                        ),
                        "before": chunk.excerpts(
                            positions - anchors.before[batch_slice], positions
                        ),
                        "key": keys[row_ids],
                        "position": (
                            chunk_start + positions - texts.offsets[row_ids]
                        ).astype(np.int32),
                    }
                )


def _scan_lcp_intervals(sorted_range: SortedRange, length: int) -> Iterator[tuple]:
    """Yield the repeated spans within a range, and cross-range candidate windows as ``suffix``."""
    run = sorted_range.run
    core_bytes = min(CORE_BYTES, length)
    boundary_lcp = sorted_range.shared_with_outside()
    max_lcp = np.maximum(np.maximum(run.shared, np.roll(run.shared, -1)), boundary_lcp)
    member_idx = np.flatnonzero(max_lcp >= core_bytes)
    rows = run.rows.take(member_idx)
    keys, positions, left_contexts = (
        rows[name].to_numpy() for name in ("key", "position", "before")
    )
    suffixes = [run.suffixes[i] for i in member_idx]

    left = SortedContexts.sort(
        *to_byte_matrix([context[::-1] for context in left_contexts])
    )
    lengths = np.fromiter(map(len, suffixes), np.int64)
    matches = extend(
        left,
        SortedContexts(lengths, np.arange(len(member_idx)), run.shared[member_idx]),
        length,
    )
    match_idx, left_lengths, right_lengths = matches.spans()
    starts = positions[match_idx] - left_lengths
    ends = positions[match_idx] + right_lengths
    yield keys[match_idx], starts, ends, pa.nulls(len(match_idx), pa.binary())

    for shift, is_distinct in enumerate(matches.distinct):
        match_idx = np.flatnonzero(
            is_distinct & (boundary_lcp[member_idx] >= length - shift)
        )
        if len(match_idx):
            windows = [
                left_contexts[i][len(left_contexts[i]) - shift :] + suffixes[i]
                for i in match_idx
            ]
            starts = positions[match_idx] - shift
            yield keys[match_idx], starts, starts + length, [
                window[:length] for window in windows
            ]


def _windows_as_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield pa.table(
            {"suffix": batch["suffix"], "key": batch["key"], "position": batch["start"]}
        )


def _find_equal_windows(sorted_range: SortedRange, length: int) -> Iterator[tuple]:
    equals_previous = sorted_range.run.shared >= length
    rows = sorted_range.run.rows.filter(equals_previous | np.roll(equals_previous, -1))
    starts = rows["position"].to_numpy()
    yield rows["key"].to_numpy(), starts, starts + length, pa.nulls(
        len(rows), pa.binary()
    )


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches):
        texts = Texts.of(batch["text"])
        row_ids, spans = arrays.flatten_struct_lists(batch["spans"])
        row_ids, starts, ends = arrays.merge_spans(
            row_ids, spans["start"], spans["end"]
        )
        row_offsets = texts.offsets[row_ids]
        removed_mask = arrays.span_mask(
            row_offsets + starts, row_offsets + ends, len(texts.data)
        )
        n_removed = np.bincount(row_ids, ends - starts, len(batch)).astype(np.int64)
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield (
            texts.sizes,
            n_removed,
            arrays.to_list_array(
                removed_spans, np.bincount(row_ids, minlength=len(batch))
            ),
            arrays.to_binary_array(texts.data[~removed_mask], texts.sizes - n_removed),
        )

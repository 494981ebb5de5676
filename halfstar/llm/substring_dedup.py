"""Word-level substring deduplication using seed-and-extend.

1. Winnowing selects anchors from each document, about one per twelve words. Anchors that occur more
   than once become seeds.
2. The surrounding words are fetched only for seeds. These contexts are shuffled by anchor, and
   matches are extended left and right by comparing the actual words.
3. Matches at least as long as the window are merged into maximal repeated spans and removed.

To handle skew, the occurrences of a hot anchor are salted into shards of bounded size and extended
per shard. Each shard then emits its distinct full windows as new seeds to find cross-shard matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.anchors import SortedContexts, extend, compute_salts, winnow
from halfstar.llm.frames import (
    DocumentKey,
    kernel_column,
    run_kernel,
    unused_column_name,
    flatten_struct,
    workspace,
)
from halfstar.llm.texts import Texts, gram_hashes
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize, save_scratch

_ANCHOR_SCHEMA = "anchor BIGINT, key BIGINT, position INT, before INT, after INT"
_CONTEXT_SCHEMA = (
    "shard BIGINT, crowded BOOLEAN, key BIGINT, position INT, before INT, words BINARY"
)
_MATCH_SCHEMA = "key BIGINT, start INT, end INT, passage BINARY"
_RESULT_SCHEMA = (
    "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
    "kept_text BINARY"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 12,
    shard_size: int = 1024,
    keep_spacing: bool = True,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including those within a single document, and duplicates are
    detected on the original input. Adds ``n_words``, ``n_removed``, the maximal ``removed`` spans
    as half-open word ranges, and ``kept_text``. In ``kept_text``, each word keeps its trailing
    whitespace, or words are separated by a single space if ``keep_spacing`` is false.
    ``anchor_words`` and ``shard_size`` only affect performance.

    Nothing is removed from null, empty or short texts. Duplicate rows match each other, so their
    windows are removed from every copy. Rows with a null or non-unique ``doc_id`` are treated as
    ordinary documents.
    """
    if min(window, anchor_words, shard_size) < 1:
        raise ValueError("window, anchor_words and shard_size must be positive")
    doc_key = DocumentKey.of(docs)
    temp_col = unused_column_name(docs, "found")
    with workspace(docs.sparkSession):
        texts = doc_key.texts(docs)
        seeds = _find_seeds(texts, window, min(anchor_words, window), shard_size)
        matches = _find_repeated_spans(lookup(texts, seeds, "key", "inner"), window)
        spans = matches.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        docs = doc_key.attach(docs, save_scratch(spans).keep().rows, temp_col)
    remove_spans = partial(_remove_word_spans, keep_spacing=keep_spacing)
    result = kernel_column(
        remove_spans, _RESULT_SCHEMA, text="text", spans=F.col(temp_col)["spans"]
    )
    cleaned = flatten_struct(docs.withColumn(temp_col, result), temp_col)
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_seeds(texts: DataFrame, window: int, gram: int, shard_size: int) -> DataFrame:
    """Return the ``seeds`` of each document that has any, each with its anchor's shard count."""
    anchors = save_scratch(
        run_kernel(
            texts, partial(_extract_anchors, window=window, gram=gram), _ANCHOR_SCHEMA
        )
    )
    repeated_anchors = anchors.rows.groupBy("anchor").count().filter("count > 1")
    n_shards = F.ceil(F.col("count") / shard_size).alias("shards")
    seed = F.struct("anchor", "position", "before", "after", n_shards)
    occurrences = lookup(anchors.rows, repeated_anchors, "anchor", "inner")
    seeds = materialize(
        occurrences.groupBy("key").agg(F.collect_set(seed).alias("seeds"))
    )
    anchors.discard()
    return seeds


def _find_repeated_spans(seeded_texts: DataFrame, window: int) -> DataFrame:
    """Return word ranges whose union covers exactly the repeated windows."""
    contexts = (
        run_kernel(seeded_texts, _extract_contexts, _CONTEXT_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    extended = run_kernel(
        contexts, partial(_extend_seeds, window=window), _MATCH_SCHEMA
    )
    spans = materialize(extended.withColumn("passage", F.unhex(F.sha2("passage", 256))))
    candidates = spans.filter("passage IS NOT NULL")
    repeated_passages = materialize(
        candidates.groupBy("passage").count().filter("count > 1")
    )
    cross_shard_matches = candidates.join(repeated_passages, "passage", "left_semi")
    return spans.filter("passage IS NULL").unionByName(cross_shard_matches)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches):
        words = Texts.of(batch["text"]).words()
        ngram_hashes = gram_hashes(words.hashes(), gram)
        anchors = winnow(ngram_hashes, words.offsets, window, gram)
        keys = batch["key"].to_numpy()[anchors.rows]
        positions = anchors.positions - words.offsets[anchors.rows]
        yield ngram_hashes[anchors.positions].view(
            np.int64
        ), keys, positions, anchors.before, anchors.after


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each seed's shard and the text of the windows that it anchors."""
    for batch in arrays.slice_by_text_bytes(batches):
        words = Texts.of(batch["text"]).words()
        row_ids, seeds = arrays.flatten_struct_lists(batch["seeds"])
        keys = batch["key"].to_numpy()[row_ids]
        positions = seeds["position"]
        anchor_idx = words.offsets[row_ids] + positions
        starts = words.starts[anchor_idx - seeds["before"]]
        ends = words.ends[anchor_idx + seeds["after"] - 1]
        shard_ids = seeds["anchor"] + compute_salts(keys, positions, seeds["shards"])
        contexts = pa.array(words.texts.excerpts(starts, ends), pa.binary())
        yield shard_ids, seeds["shards"] > 1, keys, positions, seeds["before"], contexts


def _extend_seeds(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Yield the matches within each shard, and hot anchors' distinct windows as ``passage``."""
    for batch in arrays.rebatch_by_key(batches, "shard"):
        keys, positions, n_before = (
            batch[name].to_numpy() for name in ("key", "position", "before")
        )
        words = pc.ascii_split_whitespace(
            batch["words"].cast(pa.binary()).view(pa.string())
        )
        encoded = words.flatten().dictionary_encode()
        counts = words.value_lengths().to_numpy()
        word_ids = encoded.indices.to_numpy() + 1
        anchor_idx = arrays.counts_to_offsets(counts)[:-1] + n_before
        left = _read_sorted_contexts(word_ids, anchor_idx - 1, n_before, direction=-1)
        right = _read_sorted_contexts(
            word_ids, anchor_idx, counts - n_before, direction=1
        )
        matches = extend(left, right, window)

        seed_idx, left_lengths, right_lengths = matches.spans()
        starts = positions[seed_idx] - left_lengths
        ends = positions[seed_idx] + right_lengths
        yield keys[seed_idx], starts, ends, pa.nulls(len(seed_idx), pa.binary())

        shifts, seed_idx = np.nonzero(
            matches.distinct & batch["crowded"].to_numpy(False)
        )
        sizes = np.full(len(seed_idx), window)
        starts = positions[seed_idx] - shifts
        window_words = words.flatten().take(
            arrays.concat_ranges(anchor_idx[seed_idx] - shifts, sizes)
        )
        passages = pc.binary_join(arrays.to_list_array(window_words, sizes), " ")
        yield keys[seed_idx], starts, starts + window, passages


def _read_sorted_contexts(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> SortedContexts:
    offsets = np.arange(max(lengths.max(), 1))
    matrix = word_ids.take(starts[:, None] + direction * offsets, mode="clip")
    return SortedContexts.sort(matrix * (offsets < lengths[:, None]), lengths)


def _remove_word_spans(
    batches: Iterator[pa.RecordBatch], keep_spacing: bool
) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches):
        words = Texts.of(batch["text"]).words()
        row_ids, spans = arrays.flatten_struct_lists(batch["spans"])
        row_ids, starts, ends = arrays.merge_spans(
            row_ids, spans["start"], spans["end"]
        )
        row_offsets = words.offsets[row_ids]
        removed_mask = arrays.span_mask(
            row_offsets + starts, row_offsets + ends, len(words.starts)
        )
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield (
            words.counts,
            np.bincount(row_ids, ends - starts, len(batch)),
            arrays.to_list_array(
                removed_spans, np.bincount(row_ids, minlength=len(batch))
            ),
            words.joined(~removed_mask, keep_spacing).column(),
        )

"""Word shingle sets and exact document frequencies of shared shingles.

Each shingle is represented by a 64-bit hash, called a token. Most tokens occur in only one
document. These are filtered out while still in packed blocks, at about nine bytes per token, before
the remaining tokens are expanded into rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.frames import repartition_groups_round_robin, run_kernel
from halfstar.llm.texts import Texts, gram_hashes
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize

TOKENS_PER_BUCKET = TOKENS_PER_SEND = 1 << 19
# In each buffered batch, a hot token sends this many postings to its primary bucket and the rest to
# a salted bucket.
MAX_LOCAL_POSTINGS = 8

_PROFILE_SCHEMA = "key BIGINT, doc_id BIGINT, size BIGINT, digest BINARY"
_BLOCK_SCHEMA = "bucket BIGINT, tokens BINARY, keys BINARY"
_POSTINGS_SCHEMA = "token BIGINT, keys ARRAY<BIGINT>, is_complete BOOLEAN"


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens, concatenated, and the token count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = texts.lower().words()
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    starts = words.offsets[:-1] + width * np.arange(len(words.counts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    tokens = gram_hashes(padded, width)[arrays.concat_ranges(starts, counts)]
    row_ids = arrays.counts_to_group_ids(counts)
    for start, end in pairwise(arrays.counts_to_offsets(counts).tolist()):
        tokens[start:end].sort()
    distinct_idx, _ = arrays.find_runs(tokens, row_ids)
    return tokens[distinct_idx], np.bincount(
        row_ids[distinct_idx], minlength=len(counts)
    )


def build_set_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, shingle set ``size`` and 128-bit ``digest``."""
    return run_kernel(texts, partial(_profile_kernel, width=width), _PROFILE_SCHEMA)


def find_shared_tokens(texts: DataFrame, width: int, n_tokens: int) -> DataFrame:
    """Return ``key``, ``token`` and ``frequency`` for each posting of a token in multiple sets.

    ``n_tokens`` is the total size of all shingle sets.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(n_tokens / TOKENS_PER_BUCKET), n_partitions)
    # Salting depends on which rows are buffered together, so a retried task must see its rows in
    # the same order.
    sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
    blocks = run_kernel(
        sorted_texts,
        partial(_partition_tokens, width=width, n_buckets=n_buckets),
        _BLOCK_SCHEMA,
    )
    filter_kernel = partial(_filter_shared_tokens, n_buckets=n_buckets)
    postings = materialize(
        run_kernel(
            repartition_groups_round_robin(blocks, "bucket"),
            filter_kernel,
            _POSTINGS_SCHEMA,
        )
    )

    complete = postings.filter("is_complete").withColumn(
        "frequency", F.size("keys").cast("long")
    )
    incomplete = postings.filter("NOT is_complete")
    frequencies = incomplete.groupBy("token").agg(
        F.sum(F.size("keys")).alias("frequency")
    )
    with_frequency = complete.unionByName(lookup(incomplete, frequencies, "token"))
    return with_frequency.select(F.explode("keys").alias("key"), "token", "frequency")


def _profile_kernel(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches):
        tokens, sizes = build_shingle_sets(Texts.of(batch["text"]), width)
        spans = pairwise(arrays.counts_to_offsets(sizes).tolist())
        digests = [xxhash.xxh3_128_digest(tokens[start:end]) for start, end in spans]
        yield batch["key"], batch["doc_id"], sizes, digests


def _partition_tokens(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[tuple]:
    def iter_postings() -> Iterator[np.ndarray]:
        for raw_batch in arrays.slice_by_text_bytes(batches):
            batch = raw_batch.take(arrays.find_runs(raw_batch["key"].to_numpy())[0])
            tokens, sizes = build_shingle_sets(Texts.of(batch["text"]), width)
            keys = np.repeat(batch["key"].to_numpy(), sizes)
            yield np.column_stack([tokens.view(np.int64), keys])

    for chunks in arrays.buffer_by_row_count(iter_postings(), TOKENS_PER_SEND):
        tokens, keys = np.ascontiguousarray(np.concatenate(chunks).T)
        buckets = tokens % n_buckets
        token_order = tokens.argsort()
        starts, counts = arrays.find_runs(tokens[token_order])
        # Salt at least two postings together, so that both the primary and the salted bucket can
        # detect that the token is shared.
        is_hot = counts >= MAX_LOCAL_POSTINGS + 2
        overflow = arrays.concat_ranges(
            starts[is_hot] + MAX_LOCAL_POSTINGS, counts[is_hot] - MAX_LOCAL_POSTINGS
        )
        salted_idx = token_order[overflow]
        buckets[salted_idx] = (
            arrays.mix64(tokens[salted_idx] + keys[:1]).view(np.int64) % n_buckets
        )

        order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
        starts, counts = arrays.find_runs(buckets[order])
        blocks = (
            arrays.to_binary_array(values[order], counts) for values in (tokens, keys)
        )
        yield buckets[order[starts]], *blocks


def _filter_shared_tokens(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[tuple]:
    """Yield tokens with multiple postings in a bucket, flagging lists known to be complete."""
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        for offset, n_blocks in zip(*arrays.find_runs(batch["bucket"].to_numpy())):
            blocks = batch.slice(offset, n_blocks)
            tokens, keys = (
                Texts.of(blocks[name]).data.view(np.int64)
                for name in ("tokens", "keys")
            )
            order = tokens.argsort()
            starts, counts = arrays.find_runs(tokens[order])
            starts = starts[counts > 1]
            counts = counts[counts > 1]
            shared_tokens = tokens[order[starts]]
            doc_keys = keys[order[arrays.concat_ranges(starts, counts)]]
            in_primary_bucket = shared_tokens % n_buckets == blocks["bucket"][0].as_py()
            yield shared_tokens, arrays.to_list_array(
                doc_keys, counts
            ), in_primary_bucket & (counts < MAX_LOCAL_POSTINGS)

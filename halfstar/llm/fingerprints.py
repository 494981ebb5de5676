"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo
2^32 (Bellare and Micciancio, 1997; Lewi et al., 2019). It is independent of paragraph order and
can be updated incrementally: inserting or deleting a paragraph requires only that paragraph.

A third of the lanes hold uniform hash values for collision resistance. The rest form a count sketch
of the paragraph: each distinct word shingle adds a random sign to one lane (Charikar, Chen and
Farach-Colton, 2002). The cosine similarity of two sketches estimates the fraction of text that the
documents share, even within edited paragraphs, with a standard error of about 1/16.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.frames import kernel_column
from halfstar.llm.shingles import build_shingle_sets
from halfstar.llm.texts import Texts

LANE_DTYPE = np.dtype("<u4")
UNIFORM_LANES, SIGNED_LANES = 128, 256
NUM_LANES = UNIFORM_LANES + SIGNED_LANES
SHINGLE_WORDS = 3
VECTORS_AT_ONCE, ROWS_AT_ONCE = 2048, 256


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text`` alone, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Return the 1,536-byte fingerprint of a text, treating each non-empty line as a paragraph.

    A null or empty text gives all zeros. Duplicate paragraphs each count. No text that fits in a
    Spark string has enough shingles to overflow a sketch lane.
    """
    return kernel_column(_fingerprint_kernel, "value BINARY", text=text)["value"]


def insert_paragraphs(
    fingerprint_col: Column | str, paragraphs: Column | str
) -> Column:
    """Return the fingerprint after adding the text in ``paragraphs`` to the document."""
    return _update_fingerprint(fingerprint_col, paragraphs, 1)


def delete(fingerprint_col: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after removing the text in ``paragraphs`` from the document."""
    return _update_fingerprint(fingerprint_col, paragraphs, -1)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate document similarity from two fingerprints, from 0 to 1. Equal fingerprints give 1.

    A null fingerprint is treated as that of an empty text, which is similar only to itself.
    """
    return kernel_column(_similarity_kernel, "value DOUBLE", first=left, second=right)[
        "value"
    ]


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Fingerprint a text and its variants and compute their similarities in one pass.

    Returns a struct with the ``fingerprints`` of all inputs and ``likenesses``, the similarity of
    each of ``others`` to ``text``.
    """
    inputs = {f"other_{i}": other for i, other in enumerate(others)}
    schema = "fingerprints ARRAY<BINARY>, likenesses ARRAY<DOUBLE>"
    return kernel_column(_compare_kernel, schema, text=text, **inputs)


def _update_fingerprint(
    fingerprint_col: Column | str, paragraphs: Column | str, sign: int
) -> Column:
    inputs = {"before": fingerprint_col, "text": paragraphs, "sign": F.lit(sign)}
    return kernel_column(_update_kernel, "value BINARY", **inputs)["value"]


def _paragraph_vectors(paragraphs: tuple[bytes, ...]) -> np.ndarray:
    n_bytes = UNIFORM_LANES * LANE_DTYPE.itemsize
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(n_bytes) for paragraph in paragraphs
    )
    vectors = np.zeros((len(paragraphs), NUM_LANES), LANE_DTYPE)
    vectors[:, :UNIFORM_LANES] = np.frombuffer(digests, LANE_DTYPE).reshape(
        len(paragraphs), -1
    )
    shingles, counts = build_shingle_sets(
        Texts.of(pa.array(paragraphs, pa.large_binary())), SHINGLE_WORDS
    )
    lanes = UNIFORM_LANES + (shingles % SIGNED_LANES).view(np.int64)
    signs = (shingles >> 63).astype(LANE_DTYPE) * 2 - 1
    np.add.at(
        vectors.reshape(-1),
        arrays.counts_to_group_ids(counts) * NUM_LANES + lanes,
        signs,
    )
    return vectors


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), NUM_LANES), LANE_DTYPE)
    indexed_paragraphs = (
        (row_id, paragraph)
        for row_id, text in enumerate(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        for paragraph in filter(None, text.split(b"\n"))
    )
    for chunk in batched(indexed_paragraphs, VECTORS_AT_ONCE):
        row_ids, paragraphs = zip(*chunk)
        vectors = _paragraph_vectors(paragraphs)
        for start, count in zip(*arrays.find_runs(np.array(row_ids))):
            sums[row_ids[start]] += vectors[start : start + count].sum(
                axis=0, dtype=LANE_DTYPE
            )
    return sums


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    n_bytes = NUM_LANES * LANE_DTYPE.itemsize
    values = fingerprints.cast(pa.binary(n_bytes)).fill_null(bytes(n_bytes)).to_pylist()
    return np.frombuffer(b"".join(values), LANE_DTYPE).reshape(-1, NUM_LANES)


def _encode_fingerprints(vectors: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(vectors.ravel(), np.full(len(vectors), NUM_LANES))


def _fingerprint_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches):
        yield (_encode_fingerprints(_sum_paragraph_vectors(batch["text"])),)


def _update_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches):
        signs = batch["sign"].to_numpy().astype(LANE_DTYPE)[:, None]
        yield (
            _encode_fingerprints(
                _decode_fingerprints(batch["before"])
                + signs * _sum_paragraph_vectors(batch["text"])
            ),
        )


def _compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b = (
        vectors[..., UNIFORM_LANES:].view("<i4").astype(float)
        for vectors in (left, right)
    )
    norms = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
    cosines = np.clip(np.vecdot(a, b) / np.maximum(norms, 1), 0, 1)
    return np.where((left == right).all(axis=-1), 1.0, cosines)


def _limit_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from arrays.slice_by_weight(batch, np.ones(len(batch), int), ROWS_AT_ONCE)


def _similarity_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in _limit_batch_rows(batches):
        yield (
            _compute_similarity(
                _decode_fingerprints(batch["first"]),
                _decode_fingerprints(batch["second"]),
            ),
        )


def _compare_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in _limit_batch_rows(batches):
        vectors = np.stack(
            [_sum_paragraph_vectors(texts) for texts in batch.columns], axis=1
        )
        counts = np.full(len(batch), batch.num_columns)
        fingerprints = arrays.to_list_array(
            _encode_fingerprints(vectors.reshape(-1, NUM_LANES)), counts
        )
        similarities = _compute_similarity(vectors[:, :1], vectors[:, 1:])
        yield fingerprints, arrays.to_list_array(similarities.ravel(), counts - 1)

"""Exact text deduplication using content-defined chunking.

A rolling hash splits each text into chunks, and each chunk gets a short fingerprint. A fingerprint
that occurs once identifies its content uniquely. Chunks with repeated fingerprints are shuffled,
after map-side aggregation, and compared byte by byte. If different contents collide on a
fingerprint, each gets a variant number.

A document is then represented by its recipe, the ordered list of these verified chunk identifiers,
and equal recipes guarantee equal texts. Only chunks are shuffled, however long a document is.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.frames import DocumentKey, doc_id_sort_key, run_kernel, workspace
from halfstar.llm.sieve import BloomFilter
from halfstar.llm.texts import Texts
from halfstar.plans.scratch import materialize, save_scratch

_RECIPE = "key BIGINT, doc_id BIGINT, text_sha256 STRING, fingerprints ARRAY<BIGINT>"
_CHUNK = "key BIGINT, place INT, fingerprint BIGINT, content BINARY"


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of ``min_bytes`` to ``max_bytes``; the last chunk may be shorter.

    On average, one position in ``2 ** cut_bits`` is a candidate boundary. Tasks identify repeated
    fingerprints with a Bloom filter of at most ``sieve_bytes``. It rejects nearly all unique chunks
    as long as it has two bytes per repeated fingerprint; beyond that, its false positive rate
    rises. No setting affects which texts are considered equal.
    """

    min_bytes: int = 256
    max_bytes: int = 8192
    cut_bits: int = 10
    fingerprint_bits: int = 63
    sieve_bytes: int = 32 << 20

    def cut(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk offsets in ``texts.data`` and the number of chunks per text."""
        rolling_hashes = texts.octets() * arrays.GOLDEN
        candidates = np.append(
            np.flatnonzero(rolling_hashes >> 64 - self.cut_bits == 1) + 8, 1 << 62
        )
        bounds, counts = [0], []
        for end in texts.offsets[1:].tolist():
            n_before = len(bounds)
            while (start := bounds[-1]) < end:
                # Skip at least eight bytes so that the hash window never overlaps another text.
                boundary = int(
                    candidates[candidates.searchsorted(start + max(self.min_bytes, 8))]
                )
                bounds.append(min(boundary, start + self.max_bytes, end))
            counts.append(len(bounds) - n_before)
        return np.array(bounds), np.array(counts, np.int64)

    def recipes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each document's key, id, text digest and chunk fingerprints."""
        for batch, texts, _, counts, fingerprints in self._chunked(batches):
            full_texts = texts.excerpts(texts.offsets[:-1], texts.offsets[1:])
            digests = [hashlib.sha256(text).hexdigest() for text in full_texts]
            yield batch["key"], batch["doc_id"], digests, arrays.to_list_array(
                fingerprints, counts
            )

    def chunks(
        self, bloom_filter: BloomFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Yield the document key, position, fingerprint and content of chunks the filter passes."""
        for batch, texts, bounds, counts, fingerprints in self._chunked(batches):
            keys = np.repeat(batch["key"].to_numpy(), counts)
            positions = arrays.concat_ranges(0, counts)
            mask = bloom_filter.passes(fingerprints)
            contents = Texts(texts.data, bounds).column().filter(mask)
            yield keys[mask], positions[mask], fingerprints[mask], contents

    def _chunked(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in arrays.slice_by_text_bytes(batches):
            texts = Texts.of(batch["text"]).squeeze_spaces()
            bounds, counts = self.cut(texts)
            hashes = map(
                xxhash.xxh3_64_intdigest, texts.excerpts(bounds[:-1], bounds[1:])
            )
            fingerprints = np.fromiter(hashes, np.uint64) >> 64 - self.fingerprint_bits
            yield batch, texts, bounds, counts, fingerprints.view(np.int64)


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group texts that are equal after collapsing each run of ASCII whitespace to one space.

    For every row, returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalised text. Null texts are treated as empty.
    Exactly one row per group is kept, even if that row is duplicated; a null ``doc_id`` sorts last.
    """
    return _group_duplicates(docs, DocumentKey.of(docs), chunker).drop("key")


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the input rows, unchanged, that ``find_exact_duplicates`` marks as kept."""
    key = DocumentKey.of(docs)
    with workspace(docs.sparkSession):
        kept_keys = save_scratch(
            _group_duplicates(docs, key, chunker).filter("kept").select("key")
        ).keep()
    return key.choose(docs, kept_keys.rows)


def _group_duplicates(docs: DataFrame, key: DocumentKey, chunker: Chunker) -> DataFrame:
    texts = key.texts(docs, "doc_id")
    with workspace(docs.sparkSession):
        recipes = _build_verified_recipes(texts, chunker)
        groups = recipes.groupBy("recipe").agg(
            F.min(doc_id_sort_key("row")).alias("first"),
            F.count("*").alias("group_size"),
        )
        members = recipes.join(save_scratch(groups).keep().rows, "recipe", "left")
    return members.selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row = first.row AS kept",
        "text_sha256",
        "key",
    )


def _build_verified_recipes(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each ``row`` with its ``recipe``: chunk fingerprints, plus variants for collisions."""
    raw_recipes = run_kernel(texts, chunker.recipes, _RECIPE)
    recipes = (
        save_scratch(raw_recipes.withColumn("row", F.monotonically_increasing_id()))
        .keep()
        .rows
    )
    by_fingerprint = recipes.select(
        F.explode("fingerprints").alias("fingerprint")
    ).groupBy("fingerprint")
    repeated = save_scratch(
        by_fingerprint.count().filter("count > 1").select("fingerprint")
    )

    bloom_filter = BloomFilter.of(repeated.rows, repeated.count, chunker.sieve_bytes)
    chunks = run_kernel(texts, partial(chunker.chunks, bloom_filter), _CHUNK)
    has_collision = (F.min("content") != F.max("content")).alias("differs")
    collisions = save_scratch(
        chunks.groupBy("fingerprint").agg(has_collision).filter("differs")
    )

    recipe_cols = ["fingerprints"]
    if collisions.count:
        colliding_chunks = materialize(
            chunks.join(collisions.rows, "fingerprint", "left_semi")
        )
        variant = F.row_number().over(
            Window.partitionBy("fingerprint").orderBy("content")
        )
        contents = colliding_chunks.select("fingerprint", "content").distinct()
        variants = (
            colliding_chunks.join(
                materialize(contents.withColumn("variant", variant)), contents.columns
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set(F.struct("place", "variant"))).alias(
                    "variants"
                )
            )
        )
        recipes = save_scratch(recipes.join(variants, "key", "left")).keep().rows
        recipe_cols.append("variants")
    return recipes.select(
        "row", "key", "doc_id", "text_sha256", F.struct(*recipe_cols).alias("recipe")
    )

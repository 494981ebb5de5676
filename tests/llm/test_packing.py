"""Tests for tokenization, sum-of-squares bin packing and packed sequence round trips."""

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.errors import DataCheckError
from halfstar.llm import packing, queries, tokens
from halfstar.llm.word_cache import WordCache
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


def get_tokenizer_path(name=queries.WORD_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or get_tokenizer_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_and_get_sequence_lengths(packed_df):
    """Assert that each sequence's chunks are contiguous and return the sequence lengths."""
    end_offsets = defaultdict(int)
    placements = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_tuples(placements)):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps, chosen_bin, length):
        gap_counts = Counter(
            gap - length * (bin_id == chosen_bin) for bin_id, gap in gaps.items()
        )
        return sum(n * n for gap, n in gap_counts.items() if gap)

    rng, gaps = random.Random(1), {}
    lengths = sorted((rng.randint(1, 30) for _ in range(300)), reverse=True)
    bin_ids, offsets = packing.pack_sum_of_squares(np.array(lengths), 30)
    for item_index, (length, chosen_bin, offset) in enumerate(
        zip(lengths, bin_ids, offsets)
    ):
        costs = [
            sum_of_squares(gaps, bin_id, length)
            for bin_id, gap in gaps.items()
            if gap >= length
        ]
        assert (
            sum_of_squares(gaps, chosen_bin, length) == min(costs)
            if costs
            else chosen_bin == item_index
        )
        assert offset == 30 - gaps.get(chosen_bin, 30) <= 30 - length
        gaps[chosen_bin] = 30 - offset - length


def test_sample_documents_are_packed_near_optimally(spark, medium):
    rows = collect_tuples(
        queries.read_documents(spark, medium).select("doc_id", "text")
    )
    packed_df = queries.sequence_packing(spark, medium)
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(rows, 2048)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = check_and_get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 2


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
def test_packing_round_trip_on_edge_cases(spark, monkeypatch, rows):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    edge_case_text = "ΟΔΟΣ İ e ́ it's<|endoftext|> ~ x~"
    rows = rows and [*rows, (11, edge_case_text), (12, "a " * 499), (13, "a " * 500)]
    docs = add_conflicting_columns(documents(spark, rows))
    chunks = packing.tokenize_into_pieces(
        docs, queries.load_word_encoder(spark), capacity=500
    )
    packed_df = packing.pack(chunks, capacity=500, shard_size=300)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_chunks(rows, 500)
    )
    assert max(check_and_get_sequence_lengths(packed_df), default=0) <= 500
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, length, doc_ids, offsets in collect_tuples(
            packing.build_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    assert_rows_equal(packed_df.select("doc_id", "ids"), unpacked)


@pytest.mark.parametrize("n_cached", [1, 7, 10_000])
def test_token_ids_are_independent_of_cache_size(spark, monkeypatch, n_cached):
    monkeypatch.setattr(tokens, "CACHED_WORDS", n_cached)
    encoder = queries.load_word_encoder(spark)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rng = random.Random(n_cached)
    symbols = [*"abAB~'s1.é語\0\u0301\xa0\t\n    ", "<|endoftext|>", "long" * 20]
    for n_texts in [*range(12), 300, 300]:
        texts = [
            "".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(n_texts)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array([*texts, None], pa.string()))
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [
            *map(len, expected),
            0,
        ]


def test_cached_words_are_not_reencoded():
    cache, cache_misses = WordCache(10_000), []

    def fake_encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([2 * word for word in words.to_pylist()], pa.string())

    for words in (["a", "bc"], ["bc", "", "d"], ["d", "a"]):
        actual = cache.ids_of(pa.array(words), fake_encode)
        assert actual.to_pylist() == [2 * word.encode() for word in words]
    assert cache_misses == ["a", "bc", "d"]


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, "Two  words\n"), (2, None)]
    with pytest.raises(ValueError):
        tokens.Encoder.from_file(spark, path, by_word=True)
    chunks = packing.tokenize_into_pieces(
        documents(spark, rows), tokens.Encoder.from_file(spark, path)
    )
    assert_rows_equal(chunks, reference_chunks(rows, 2048, path))


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks = add_conflicting_columns(
        create_dataframe(spark, [(6,), (4,), (5,), (5,)], "length INT")
    )
    assert check_and_get_sequence_lengths(
        check_and_drop_conflicting_columns(packing.pack(chunks, 10))
    ) == [10, 10]
    for length in (None, 0, 11):
        with pytest.raises(DataCheckError):
            packing.pack(create_dataframe(spark, [(length,)], "length INT"), 10)

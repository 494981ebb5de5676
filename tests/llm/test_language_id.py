"""Tests for PPM code lengths against a reference coder and predictions against held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import arrays, ppm, queries
from halfstar.llm.language_id import PASSAGE_BYTES, LanguageModel
from halfstar.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe, collect_tuples

LABELLED_SCHEMA = "text STRING, lang STRING"


def reference_code_length_bits(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    def extract_ngrams(data):
        padded = b" " * order + data
        return [(padded[i : i + order], byte) for i, byte in enumerate(data)]

    training_ngrams = [
        ngram for data in training_texts for ngram in extract_ngrams(data)
    ]
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            symbol_counts = Counter(
                b for ctx, b in training_ngrams if ctx[backoff:] == context[backoff:]
            )
            total = len(symbol_counts) + sum(
                n for b, n in symbol_counts.items() if b not in excluded
            )
            if symbol_counts:
                bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded |= symbol_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, ppm.MAX_ORDER])
def test_code_lengths_match_reference(order):
    training_texts = [b"abracadabra", b"", b"a cab, a bar\0", "déjà barré".encode()]
    tree = list(ppm.build_context_tree(Texts.of(pa.array(training_texts)), order))
    for text in (b"abracadabra", b"bad crab", "zèbre\0".encode()):
        ngrams = ppm.extract_ngrams(Texts.of(pa.array([text])), order)
        expected = reference_code_length_bits(training_texts, text, order)
        assert ppm.compute_code_lengths(tree, ngrams).sum() == pytest.approx(expected)
        for context in ngrams >> 8 << 8:
            bits = ppm.compute_code_lengths(
                tree, context + np.arange(256, dtype=np.uint64)
            )
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_code_length_is_independent_of_chunking(spark, monkeypatch):
    monkeypatch.setattr(arrays, "STRETCH_BYTES", 5)
    training_text = "a cab and a crab"
    texts = ["a", "bad cab, bad crab", "crabs and cabs"]
    model = LanguageModel.fit(
        create_dataframe(spark, [(training_text, "x")], LABELLED_SCHEMA), order=3
    )
    predictions = model.predict(
        documents(spark, list(enumerate(texts)), n_partitions=1)
    )
    expected = [
        (
            t,
            reference_code_length_bits([training_text.encode()], t.encode(), 3)
            / len(t),
        )
        for t in texts
    ]
    assert_rows_equal(predictions.select("text", "bits_per_byte"), expected)


def test_held_out_accuracy(spark, medium):
    predictions = queries.language_id(spark, medium).filter("held_out")
    evaluation_df = predictions.join(queries.read_documents(spark, medium), "doc_id")
    n_docs, n_correct, min_score, max_score = evaluation_df.agg(
        F.count("*"),
        F.expr("count_if(lang = lang_pred)"),
        F.min("score"),
        F.max("score"),
    ).first()
    assert (
        n_docs > 200 and n_correct >= 0.98 * n_docs and 0 <= min_score <= max_score <= 1
    )


def test_prediction_and_filtering_handle_edge_cases(spark):
    training_rows = [
        ("aaa aab aba " * 20, "a"),
        ("zzy zyz yzz " * 20, "z"),
        (None, "n"),
        ("qq", None),
    ]
    model = LanguageModel.fit(
        create_dataframe(spark, training_rows * 2, LABELLED_SCHEMA)
    )
    mostly_z = "aaa aab " * 100_000 + "zzy zyz " * 300_000
    expected = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 😀", "und"),
        (None, "AAB ABA", "a"),
        (4, "zzy", "z"),
        (4, "zzy", "z"),
        (5, mostly_z, "z"),
    ]
    docs = add_conflicting_columns(documents(spark, [row[:2] for row in expected]))
    predictions = check_and_drop_conflicting_columns(
        model.predict(docs.withColumn("score", F.lit("stale")))
    )
    assert list(model.trees) == ["a", "z"]
    assert_rows_equal(predictions.select("doc_id", "text", "lang_pred"), expected)
    assert set(
        collect_tuples(predictions.filter("lang_pred = 'und'").select("score"))
    ) == {(0.0,)}

    unknown_lang_df = add_conflicting_columns(documents(spark, [(6, "言語")]))
    accepted_df = check_and_drop_conflicting_columns(
        model.accepted(docs.union(unknown_lang_df))
    )
    assert_rows_equal(accepted_df, [row[:2] for row in expected if row[2] != "und"])


def test_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(
        create_dataframe(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    predictions = model.predict(documents(spark, [(1, "same")]))
    assert_rows_equal(predictions.select("lang_pred", "score"), [("x", 0.5)])


def test_empty_training_and_prediction_inputs(spark):
    model = LanguageModel.fit(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(model.predict(documents(spark, [(1, "word")]))) == [
        (1, "word", "und", 0.0, None)
    ]
    assert model.predict(documents(spark, [])).count() == 0


def test_training_sample_size_is_bounded(spark):
    training_df = create_dataframe(
        spark,
        [(generate_text(random.Random(1), 50_000), "big"), ("tiny", "small")],
        LABELLED_SCHEMA,
    )
    trees = LanguageModel.fit(training_df, sample_bytes=40_960).trees
    bytes_by_lang = {
        lang: round(np.exp2(tree[0].log_counts).sum()) for lang, tree in trees.items()
    }
    assert bytes_by_lang["small"] == 4 and 15_000 < bytes_by_lang["big"] <= 20_480


def test_duplicates_do_not_shrink_training_sample(spark):
    rng, quota = random.Random(2), 10
    passages = [rng.randbytes(PASSAGE_BYTES // 2).hex() for _ in range(120)]
    distinct = [*zip(passages, ["copied", "plain"] * 60), ("tiny", "only_copies")]
    duplicates = [distinct[0], distinct[-1]] * 3000

    def fit(rows):
        training_df = create_dataframe(spark, rows, LABELLED_SCHEMA)
        return LanguageModel.fit(
            training_df, sample_bytes=3 * quota * PASSAGE_BYTES
        ).trees

    trees = fit(distinct + duplicates)
    quota_bytes = quota * PASSAGE_BYTES
    bytes_by_lang = {
        lang: round(np.exp2(tree[0].log_counts).sum()) for lang, tree in trees.items()
    }
    assert bytes_by_lang == {
        "copied": quota_bytes,
        "plain": quota_bytes,
        "only_copies": 4,
    }
    np.testing.assert_equal(trees, fit(distinct))

"""Tests for paragraph fingerprints: incremental updates and similarity estimates."""

import random
import struct
from collections import Counter
from hashlib import shake_128

import pyarrow as pa
import pytest

from halfstar.llm.fingerprints import (
    compare_texts,
    delete,
    fingerprint,
    fingerprint_documents,
    insert_paragraphs,
    fingerprint_similarity,
)
from halfstar.llm.shingles import build_shingle_sets
from halfstar.llm.texts import Texts
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.llm.test_duplicates import get_shingles
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


def reference_fingerprint(text):
    """Compute the expected fingerprint, using the library only to hash individual shingles."""
    lanes = [0] * 384
    for paragraph, count in Counter(
        filter(None, (text or "").encode().split(b"\n"))
    ).items():
        for lane, value in enumerate(
            struct.unpack("<128I", shake_128(paragraph).digest(512))
        ):
            lanes[lane] += count * value
        shingles = pa.array(list(get_shingles(paragraph.decode(), 3)) or [""])
        for token in build_shingle_sets(Texts.of(shingles), 3)[0].tolist():
            lanes[128 + token % 256] += count if token >> 63 else -count
    return struct.pack("<384I", *(lane % 2**32 for lane in lanes))


@pytest.mark.parametrize(
    "rows",
    [[*build_edge_case_rows(), (10, "line\n" * 65_536)], []],
    ids=["odd", "empty"],
)
def test_fingerprints_match_reference_on_edge_cases(spark, rows):
    result_df = fingerprint_documents(add_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        check_and_drop_conflicting_columns(result_df),
        [(*r, reference_fingerprint(r[1])) for r in rows],
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nbc"]
    result_df = fingerprint_documents(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    original, reordered, *others = (row[-1] for row in collect_tuples(result_df))
    assert original == reordered and original not in others


def test_insert_and_delete_match_full_recomputation(spark):
    rows = [("a\nb", "c\na", "a\nc\na\nb"), (None, "x", "x"), ("y", None, "y")]
    edits = create_dataframe(spark, rows, "before STRING, change STRING, after STRING")
    insert_matches = insert_paragraphs(fingerprint("before"), "change") == fingerprint(
        "after"
    )
    delete_matches = delete(fingerprint("after"), "change") == fingerprint("before")
    assert set(
        collect_tuples(
            edits.select(insert_matches.alias("grown"), delete_matches.alias("shrunk"))
        )
    ) == {(True, True)}


def test_incremental_update_needs_only_changed_paragraphs(spark):
    rng = random.Random(3)
    texts = ["\n".join(generate_text(rng, 12) for _ in range(n)) for n in range(1, 9)]
    rows = []
    for text, other in zip(texts, texts[::-1]):
        midpoint = len(text) // 2
        edited = text[:midpoint] + other[:midpoint]
        paragraph_start = text.rfind("\n", 0, midpoint) + 1
        rows.append(
            (
                text,
                text[paragraph_start:],
                edited[paragraph_start:],
                reference_fingerprint(edited),
            )
        )
    edits = create_dataframe(
        spark, rows, "text STRING, old STRING, new STRING, expected BINARY"
    )
    updated = insert_paragraphs(delete(fingerprint("text"), "old"), "new")
    assert all(
        actual == expected
        for actual, expected in collect_tuples(edits.select(updated, "expected"))
    )


@pytest.mark.parametrize("gap", ["\n", " "], ids=["many paragraphs", "one paragraph"])
def test_similarity_estimates_text_overlap(spark, gap):
    rng = random.Random(4)
    original, other = ([generate_text(rng, 30) for _ in range(20)] for _ in range(2))
    rows = [
        (n / 20, gap.join(original), gap.join(original[:n] + other[n:]))
        for n in range(21)
    ]
    rows += [(1.0, None, ""), (0.0, "", "text"), (0.0, "", "line\n" * 65_536)]
    rows += [(1.0, "line\n" * 40_000, "line\n" * 30_000)]
    pairs = create_dataframe(spark, rows, "share DOUBLE, a STRING, b STRING")
    estimates = pairs.select(
        "share", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    for overlap, estimate in collect_tuples(estimates):
        assert 0 <= estimate <= 1 and abs(estimate - overlap) <= 0.2 * (overlap < 1)

    for a, b, estimate, comparison in collect_tuples(
        pairs.select(
            "a",
            "b",
            fingerprint_similarity(fingerprint("a"), fingerprint("b")),
            compare_texts("a", "b", "a"),
        )
    ):
        assert comparison["fingerprints"] == [
            reference_fingerprint(text) for text in (a, b, a)
        ]
        assert comparison["likenesses"] == [estimate, 1.0]

"""Tests for executor-side kernels against plain Python reference implementations."""

import os
import random
import re
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import arrays, suffix_sort
from halfstar.llm.anchors import winnow
from halfstar.llm.exact_dedup import Chunker
from halfstar.llm.loser_tree import merge_runs
from halfstar.llm.signatures import PrefixScheme
from halfstar.llm.texts import Texts
from tests.llm.corpora import generate_text, words_of

TEXT_LISTS = st.lists(
    st.none() | st.text("aZé\0 \t\n\r\x1c\x85", max_size=40), max_size=6
)
hypothesis_settings = settings(deadline=None, derandomize=True)


def to_texts(values) -> Texts:
    return Texts.of(pa.array(["before", *values], pa.string())[1:])


def to_strings(texts: Texts) -> list[str]:
    return [value.decode() for value in texts.column().to_pylist()]


@hypothesis_settings
@given(TEXT_LISTS)
def test_word_splitting_hashing_and_joining(values):
    words = to_texts(values).words()
    expected = [word for value in values for word in words_of(value)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(words_of(value)) for value in values]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )

    keep_all = np.ones(len(expected), bool)
    assert to_strings(words.joined(keep_all, False)) == [
        " ".join(words_of(v)) for v in values
    ]
    trimmed = [(value or "").strip(" \t\n\r") for value in values]
    assert to_strings(words.joined(keep_all, True)) == trimmed


@hypothesis_settings
@given(TEXT_LISTS)
def test_whitespace_and_case_normalization(values):
    collapsed = [re.sub(r"[\x20\x09-\x0D]+", " ", value or "") for value in values]
    assert to_strings(to_texts(values).squeeze_spaces()) == collapsed
    assert to_strings(to_texts(values).lower()) == [
        (v or "").replace("Z", "z") for v in values
    ]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=30), max_size=4),
    st.integers(1, 9),
    st.data(),
)
def test_winnow_selects_leftmost_minimum_ngram_per_window(rows, window, data):
    ngram_size = data.draw(st.integers(1, window))
    flat = sum(rows, [])
    offsets = arrays.counts_to_offsets([len(row) for row in rows])
    anchors = winnow(np.array(flat, np.uint64) << 32, offsets, window, ngram_size)
    anchor_by_window = {
        start: position
        for position, before, after in zip(
            anchors.positions, anchors.before, anchors.after
        )
        for start in range(position - before, position + after - window + 1)
    }
    assert anchor_by_window == {
        start: start + np.argmin(flat[start : start + window - ngram_size + 1])
        for row_start, row_end in zip(offsets, offsets[1:])
        for start in range(row_start, row_end - window + 1)
    }


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode)), min_size=1, max_size=9
    )
)
def test_loser_tree_merges_and_reports_common_prefixes(runs):
    def compute_lcps(run):
        return [len(os.path.commonprefix(pair)) for pair in zip([b"", *run], run)]

    runs = [sorted(run) for run in runs]
    flat = sum(runs, [])
    lcps = sum(map(compute_lcps, runs), [])
    tails = [string[n:] for string, n in zip(flat, lcps)]
    order, strings, merged_lcps = merge_runs(
        lcps, tails, arrays.counts_to_offsets([*map(len, runs)]).tolist()
    )
    assert strings == sorted(flat) == [flat[index] for index in order]
    assert sorted(order) == list(range(len(flat))) and merged_lcps == compute_lcps(
        strings
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text("\0a", max_size=3).map(str.encode), min_size=1), min_size=1
    )
)
def test_duplicate_suffixes_in_a_run_are_merged_as_one_entry(runs):
    pieces = {}
    for key, run in enumerate(runs):
        table = pa.table(
            {"suffix": run, "key": [key] * len(run), "position": range(len(run))}
        )
        [(_, pieces[key])] = suffix_sort.SortedRun.sort(table).pieces([])
    with mock.patch.object(suffix_sort, "merge_runs", wraps=merge_runs) as merge_spy:
        merged = suffix_sort.SortedRun.merge(suffix_sort._serialize_pieces(pieces)[1])

    expected = sorted(sum(runs, []))
    locations = list(zip(*merged.rows.to_pydict().values()))
    assert (
        merged.suffixes
        == expected
        == [runs[key][position] for key, position in locations]
    )
    assert len(set(locations)) == len(expected)
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert merged.shared.tolist() == expected_lcps
    assert len(merge_spy.call_args.args[1]) == sum(len(set(run)) for run in runs)


@hypothesis_settings
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    batch_keys = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(batch_keys, []) == keys
    assert all(
        first[-1] != second[0] for first, second in zip(batch_keys, batch_keys[1:])
    )


def test_chunk_boundaries_are_content_defined():
    text = generate_text(random.Random(1), 8000)
    texts = to_texts([text, "An insertion. " + text, "z" * 20_000, text])
    bounds, counts = Chunker().cut(texts)
    chunks = texts.excerpts(bounds[:-1], bounds[1:])
    starts = arrays.counts_to_offsets(counts)
    original, shifted, uniform, duplicate = (
        chunks[a:b] for a, b in zip(starts, starts[1:])
    )
    assert original == duplicate and b"".join(original) == text.encode()
    assert len(original) > 20 and len(set(original) - set(shifted)) <= 2
    assert max(map(len, uniform)) <= Chunker().max_bytes


@settings(hypothesis_settings, max_examples=300)
@given(
    st.integers(1, 120),
    st.sampled_from(["1/3", "4/5", "1"]),
    st.randoms(use_true_random=True),
)
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(
    size, threshold, rng
):
    scheme = PrefixScheme(Fraction(threshold), (3, 6))
    choices = rng.choice([[2], [5], [9], [5, 9], [2, 3, 5, 9]])
    frequency = {rng.getrandbits(64): rng.choice(choices) for _ in range(size)}
    min_size = max(int(size * scheme.threshold), 1)
    sets = [rng.sample(list(frequency), rng.randint(min_size, size)) for _ in range(6)]
    tokens, classes = zip(
        *(
            scheme.arrange(np.array(s, np.uint64), np.array([frequency[t] for t in s]))
            for s in sets
        )
    )
    sizes = np.array([*map(len, sets)])
    overlap_bounds = [{} for _ in sets]
    for batch in scheme.signatures(
        np.concatenate(tokens), np.concatenate(classes), sizes, sizes
    ):
        for signature, row, bound in zip(*batch):
            overlap_bounds[row][signature] = bound
    for (x, x_bounds), (y, y_bounds) in combinations(
        zip(map(set, sets), overlap_bounds), 2
    ):
        if Fraction(len(x & y), len(x | y)) >= scheme.threshold:
            common = x_bounds.keys() & y_bounds.keys()
            assert max(min(x_bounds[s], y_bounds[s]) for s in common) >= len(x & y)

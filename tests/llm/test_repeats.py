"""Tests for word, byte and line deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, groupby, takewhile

import pytest

from halfstar.llm import arrays, line_dedup, previous_factors
from halfstar.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.suffix_sort import MergeSort
from tests.llm.corpora import (
    documents,
    mutate_text,
    build_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


def reference_remove_repeats(sequences, window):
    """Yield each sequence's length, duplicate symbol count, duplicate spans and kept symbols."""

    def sliding_windows(sequence):
        return (sequence[i : i + window] for i in range(len(sequence) - window + 1))

    counts = Counter(
        ngram for sequence in sequences for ngram in sliding_windows(sequence)
    )
    for sequence in sequences:
        covered, spans, offset = [False] * len(sequence), [], 0
        for start, ngram in enumerate(sliding_windows(sequence)):
            if counts[ngram] > 1:
                covered[start : start + window] = [True] * window
        for is_covered, group in groupby(covered):
            start, offset = offset, offset + len(list(group))
            spans += [{"start": start, "end": offset}] * is_covered
        yield len(sequence), sum(covered), spans, [
            s for s, c in zip(sequence, covered) if not c
        ]


def without_repeated_words(rows, window):
    results = reference_remove_repeats(
        [tuple(words_of(text)) for _, text in rows], window
    )
    return [
        (*row, *stats, " ".join(kept_words))
        for row, (*stats, kept_words) in zip(rows, results)
    ]


def without_repeated_bytes(rows, length):
    results = reference_remove_repeats(
        [(text or "").encode() for _, text in rows], length
    )
    return [
        (*row, *stats, bytes(kept_bytes))
        for row, (*stats, kept_bytes) in zip(rows, results)
    ]


def generate_overlapping_rows():
    """Generate texts that mostly share a passage prefix, plus near-duplicate and periodic texts."""
    rng = random.Random(3)
    passage = generate_text(rng, 60).split()
    original = generate_text(rng, 300)
    texts = [
        " ".join(
            [
                generate_text(rng, 40, 3),
                *passage[: rng.randint(5, 60)],
                generate_text(rng, n % 40, 3),
            ]
        )
        for n in range(150)
    ]
    texts += [mutate_text(rng, original, 6) for _ in range(5)]
    texts += ["la " * n for n in (34, 35, 36)] + [
        "ab " * 68,
        "to and fro " * 40,
        "q" * 200,
    ]
    texts += [generate_text(rng, 100) for _ in range(20)]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "window, anchor_words, shard_size",
    [(35, 12, 1024), (35, 12, 4), (9, 2, 30), (1, 12, 8)],
)
def test_removes_repeated_passages(spark, configure, window, anchor_words, shard_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = generate_overlapping_rows()
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, anchor_words, shard_size, keep_spacing=False
    )
    assert_rows_equal(deduped_df, without_repeated_words(rows, window))


def test_passage_dedup_preserves_whitespace(spark):
    docs_df = documents(spark, [(1, " a\tb\n\nx y z c \n"), (2, "d  x y z")])
    deduped_df = remove_repeated_passages(docs_df, window=3).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(deduped_df, [(1, "a\tb\n\nc"), (2, "d")])


@pytest.mark.parametrize(
    "length, sort",
    [
        (200, MergeSort()),
        (200, MergeSort(run_size=20, fan_out=4)),
        (40, MergeSort(run_size=300)),
        (5, MergeSort(run_size=4000, fan_out=8)),
    ],
)
def test_removes_repeated_bytes(spark, monkeypatch, length, sort):
    monkeypatch.setattr(arrays, "STRETCH_BYTES", 777)
    rows = generate_overlapping_rows()
    deduped_df = remove_repeated_bytes(documents(spark, rows), length, sort)
    assert_rows_equal(deduped_df, without_repeated_bytes(rows, length))


def sort_distinct_rows(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            hashlib.sha256((row[1] or "").encode()).digest(),
        )

    return sorted(set(rows), key=sort_key)


def find_maximal_runs(rows, min_lines):
    """Map each distinct row to its maximal repeated line runs and their first occurrences."""
    first_seen, runs = {}, {}
    for row in sort_distinct_rows(rows):
        lines, covered_end = tuple(filter(words_of, (row[1] or "").split("\n"))), 0
        runs[row] = []
        for start in range(len(lines)):
            prefixes = [
                lines[start:end] for end in range(start + min_lines, len(lines) + 1)
            ]
            longest = max(
                (run for run in prefixes if run in first_seen), key=len, default=()
            )
            if longest and start + len(longest) > covered_end:
                runs[row].append((row[0], start, len(longest), *first_seen[longest]))
                covered_end = start + len(longest)
            first_seen.update(
                {run: (row[0], start) for run in prefixes if run not in first_seen}
            )
    return runs


def without_later_runs(rows, min_lines):
    seen = set()
    results = {}
    runs = find_maximal_runs(rows, min_lines)
    for row in sort_distinct_rows(rows):
        lines = (row[1] or "").split("\n")
        non_blank, removed = [
            n for n, line in enumerate(lines) if words_of(line)
        ], set()
        for start in range(len(non_blank) - min_lines + 1):
            line_indices = non_blank[start : start + min_lines]
            run = tuple(lines[n] for n in line_indices)
            removed.update(line_indices if run in seen else ())
            seen.add(run)
        kept_text = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        lengths = [run[2] for run in runs[row]]
        results[row] = (
            *row,
            len(non_blank),
            len(removed),
            kept_text,
            len(lengths),
            max(lengths, default=0),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removes_repeated_lines(spark, monkeypatch, min_lines):
    monkeypatch.setattr(previous_factors, "BLOCKS_PER_MERGE", 3)
    rng = random.Random(min_lines)
    lines = ["a", "a", "b", "c", "b\r", "", " "]
    texts = [
        "\n".join(
            rng.choice([*lines, generate_text(rng, 2)])
            for _ in range(rng.randrange(25))
        )
        for _ in range(40)
    ]
    rows = list(enumerate([*texts, *texts[:5], "z\n" * 20]))
    deduped_df = remove_repeated_lines(documents(spark, rows), min_lines)
    assert_rows_equal(deduped_df, without_later_runs(rows, min_lines))
    expected = [
        run for runs in find_maximal_runs(rows, min_lines).values() for run in runs
    ]
    assert_rows_equal(find_repeated_runs(documents(spark, rows), min_lines), expected)


def test_removes_duplicate_line_regardless_of_adjacent_lines(spark):
    rows = [(1, "a\nfooter\nb"), (2, "c\nfooter\n\nd\nc"), (3, "footer")]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    expected = [(1, 0, "a\nfooter\nb"), (2, 2, "c\n\nd"), (3, 1, "")]
    assert_rows_equal(deduped_df.select("doc_id", "n_removed", "kept_text"), expected)


def test_suffix_array_has_all_suffixes_sorted_with_lcp_lengths(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEVELS_PER_PROBE", 2)
    strings = ["mississippi", "missis", "sip", "aaaaaaaaaaa", "sip", "abababab"]
    lines = [
        (key, key, pos, ord(symbol), len(string) - pos, len(string))
        for key, string in enumerate(strings)
        for pos, symbol in enumerate(string)
    ]
    schema = "key BIGINT, doc_id BIGINT, position INT, line_id BIGINT, length INT, extent INT"
    suffix_array_df = line_dedup.build_suffix_array(
        *line_dedup.rank_suffixes(create_dataframe(spark, lines, schema))
    )

    counts = Counter(string[pos:] for string in strings for pos in range(len(string)))
    suffixes = sorted(counts)
    expected = [
        (
            rank,
            len(suffix),
            counts[suffix],
            len(list(takewhile(bool, map(str.__eq__, prev, suffix)))),
        )
        for rank, prev, suffix in zip(
            [0, *accumulate(map(counts.get, suffixes))], ["", *suffixes], suffixes
        )
    ]
    assert_rows_equal(
        suffix_array_df.select("rank", "length", "count", "shared"), expected
    )


def test_runs_are_maximal_and_reference_first_occurrence(spark):
    rows = [
        (5, "x\na\nb\nc\nd\ne\ny"),
        (9, "p\nq\na\nb\n\nc\nd\ne\nr"),
        (2, "c\nunrelated"),
    ]
    assert collect_tuples(find_repeated_runs(documents(spark, rows), min_lines=2)) == [
        (9, 2, 5, 5, 1)
    ]
    assert_rows_equal(
        find_repeated_runs(documents(spark, rows)), [(5, 3, 1, 2, 0), (9, 2, 5, 5, 1)]
    )


def test_line_shared_with_other_documents_does_not_split_run(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "a\nb\nc\nd"),
        (3, "a\nx1"),
        (4, "b\nx2"),
        (5, "c\nx3"),
    ]
    expected = [(2, 0, 4, 1, 0), (3, 0, 1, 1, 0), (4, 0, 1, 1, 1), (5, 0, 1, 1, 2)]
    assert_rows_equal(find_repeated_runs(documents(spark, rows)), expected)


def test_doc_id_ties_are_broken_by_lowest_digest(spark):
    rows = [
        (doc_id, f"about {doc_id}\nown {doc_id} {n}")
        for doc_id in (1, None)
        for n in range(9)
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows)), without_later_runs(rows, 1)
    )


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "operator, brute_force, size",
    [
        (
            lambda df: remove_repeated_passages(df, keep_spacing=False),
            without_repeated_words,
            35,
        ),
        (remove_repeated_bytes, without_repeated_bytes, 200),
        (remove_repeated_lines, without_later_runs, 1),
        (lambda df: remove_repeated_lines(df, min_lines=2), without_later_runs, 2),
    ],
    ids=["words", "bytes", "lines", "pairs_of_lines"],
)
def test_handles_edge_case_inputs(spark, rows, operator, brute_force, size):
    deduped_df = operator(add_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        check_and_drop_conflicting_columns(deduped_df), brute_force(rows, size)
    )

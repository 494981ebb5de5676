"""Test exact and near-duplicate detection against brute-force references."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from halfstar.llm import exact_dedup, jaccard_join
from halfstar.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.queries import read_documents
from tests.llm.corpora import (
    documents,
    mutate_text,
    build_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, collect_tuples


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def group_by_text(rows):
    groups = defaultdict(list)
    for row in sort_by_id(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


def reference_exact_duplicates(rows):
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_by_text(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]


def test_colliding_fingerprints_never_merge_different_texts(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(1, 7), 6) for _ in range(300)]
    rows = list(enumerate(texts + [text.replace(" ", "\n ") for text in texts[:40]]))
    weak_hash_chunker = Chunker(
        min_bytes=8, max_bytes=24, cut_bits=2, fingerprint_bits=1
    )
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), weak_hash_chunker),
        reference_exact_duplicates(rows),
    )


@pytest.mark.parametrize(
    "sieve_bytes, least, most", [(1 << 20, 200, 210), (0, 1900, 2100)]
)
def test_unique_chunks_skip_shuffle_when_prefilter_has_capacity(
    spark, monkeypatch, sieve_bytes, least, most
):
    outputs, run_kernel = [], exact_dedup.run_kernel

    def spy_run_kernel(*args):
        outputs.append(run_kernel(*args))
        return outputs[-1]

    monkeypatch.setattr(exact_dedup, "run_kernel", spy_run_kernel)
    rows = [(n, f"text {n % 2000}") for n in range(2100)]
    groups = find_exact_duplicates(
        documents(spark, rows), Chunker(sieve_bytes=sieve_bytes)
    )
    assert_rows_equal(groups, reference_exact_duplicates(rows))
    assert least <= outputs[-1].select("content").count() <= most


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
def test_exact_dedup_handles_edge_cases(spark, rows):
    docs = add_conflicting_columns(documents(spark, rows))
    assert_rows_equal(find_exact_duplicates(docs), reference_exact_duplicates(rows))
    deduped_df = check_and_drop_conflicting_columns(drop_exact_duplicates(docs))
    assert_rows_equal(deduped_df, [group[0] for group in group_by_text(rows).values()])


def get_shingles(text, width):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold):
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if overlap := len(x & y):
            similarity = Fraction(overlap, len(x) + len(y) - overlap)
            if similarity >= Fraction(str(threshold)):
                yield i, j, float(similarity)


def reference_components(rows, join):
    rows = sort_by_id(rows)
    shingle_sets, roots = [get_shingles(text, join.width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j, _ in find_similar_pairs(shingle_sets, join.threshold):
        min_root, max_root = sorted((roots[i], roots[j]))
        roots = [min_root if root == max_root else root for root in roots]
    sizes = Counter(roots)
    return [
        (row[0], len(s), rows[root][0], sizes[root])
        for row, s, root in zip(rows, shingle_sets, roots)
    ]


def generate_near_duplicates():
    """Generate large clusters near the threshold, an edit chain, and short low-vocabulary texts."""
    rng = random.Random(5)
    long_template = generate_text(rng, 120)
    short_template = generate_text(rng, 45)
    boilerplate = generate_text(rng, 60)
    texts = [mutate_text(rng, long_template, rng.randrange(6)) for _ in range(120)]
    texts += [mutate_text(rng, short_template, 1) for _ in range(40)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(20))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randrange(1, 14), 2) for _ in range(120)]
    texts.append(generate_text(rng, 90))
    for _ in range(30):
        texts.append(mutate_text(rng, texts[-1], 2))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(class_limits=(2, 8)),
        JaccardJoin(2, 0.55, class_limits=(4,)),
    ],
    ids=["default", "combinations", "loose"],
)
def test_components_match_reference(spark, monkeypatch, join):
    monkeypatch.setattr(jaccard_join, "PIVOT_GROWTH", 6)
    rows = generate_near_duplicates()
    assert_rows_equal(
        join.components(documents(spark, rows)), reference_components(rows, join)
    )


def generate_two_template_clusters(cluster_size):
    """Return near duplicates of two templates (similarity 0.73), plus their prefix and suffixes."""
    rng = random.Random(6)
    prefix, *suffixes = (
        generate_text(rng, 200, 10**6),
        generate_text(rng, 36, 10**6),
        generate_text(rng, 36, 10**6),
    )
    texts = [
        mutate_text(rng, f"{prefix} {suffix}", 2)
        for suffix in suffixes
        for _ in range(cluster_size)
    ]
    return list(enumerate(texts)), prefix, suffixes


def test_candidate_pair_count_is_linear_for_two_similar_clusters(spark, monkeypatch):
    pair_counts, overlaps = [], jaccard_join._overlaps

    def spy_overlaps(pairs, *sets):
        pair_counts.append(pairs.count())
        return overlaps(pairs, *sets)

    monkeypatch.setattr(jaccard_join, "_overlaps", spy_overlaps)
    rows, _, _ = generate_two_template_clusters(2000)
    components = (
        JaccardJoin()
        .components(documents(spark, rows))
        .select("doc_id", "component_id")
    )
    assert_rows_equal(
        components, [(doc_id, doc_id // 2000 * 2000) for doc_id, _ in rows]
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_single_link_merges_two_large_clusters(spark):
    rows, prefix, (suffix_a, suffix_b) = generate_two_template_clusters(100)
    assert len({row[2] for row in reference_components(rows, JaccardJoin())}) == 2
    # Add one document per cluster. The two match only because of text absent from both templates.
    bridge_text = generate_text(random.Random(8), 56, 10**6)
    short_suffixes = (" ".join(suffix.split()[:28]) for suffix in (suffix_a, suffix_b))
    rows += [
        (900 + n, f"{bridge_text[:380]} {prefix} {suffix}")
        for n, suffix in enumerate(short_suffixes)
    ]
    expected = reference_components(rows, JaccardJoin())
    assert len({row[2] for row in expected}) == 1
    assert_rows_equal(JaccardJoin().components(documents(spark, rows)), expected)


def test_components_match_reference_on_sample_dataset(spark, medium):
    docs = read_documents(spark, medium)
    expected = reference_components(
        collect_tuples(docs.select("doc_id", "text")), JaccardJoin()
    )
    assert_rows_equal(JaccardJoin().components(docs), expected)


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates()
    id_by_shingles = {}
    expected_members = [
        (doc_id, id_by_shingles.setdefault(get_shingles(text, 5), doc_id))
        for doc_id, text in rows
    ]
    ids = list(id_by_shingles.values())
    links, members = JaccardJoin(class_limits=(2, 8)).links(documents(spark, rows))
    assert_rows_equal(members, expected_members)
    assert_rows_equal(
        links,
        [(ids[i], ids[j], s) for i, j, s in find_similar_pairs(id_by_shingles, 0.8)],
    )


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
def test_near_dedup_handles_edge_cases(spark, rows):
    docs = add_conflicting_columns(documents(spark, rows))
    expected = reference_components(rows, JaccardJoin())
    assert_rows_equal(JaccardJoin().components(docs), expected)
    deduped_rows = collect_tuples(
        check_and_drop_conflicting_columns(JaccardJoin().drop_near_duplicates(docs))
    )
    assert len(deduped_rows) == round(sum(1 / size for *_, size in expected)) and set(
        deduped_rows
    ) <= set(rows)
    assert {doc_id for doc_id, _ in deduped_rows} == {
        component for _, _, component, _ in expected
    }

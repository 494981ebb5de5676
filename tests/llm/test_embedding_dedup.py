"""Test the multi-index search on synthetic vectors against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.cell_join import CellJoin
from halfstar.llm.embedding_dedup import EmbeddingDedup
from halfstar.llm.multi_index import MultiIndex
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    read_pandas_table,
    collect_tuples,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, centres, cosine):
    """Sample one vector per centre with the given cosine similarity to that centre."""
    orthogonal = rng.normal(size=centres.shape)
    orthogonal = normalize(
        orthogonal - centres * (orthogonal * centres).sum(axis=1, keepdims=True)
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def reference_embedding_dedup(vectors, labels):
    """Return ``(vec_id, n_links, component_id, kept)`` for each vector, with IDs starting at 0."""
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = np.arange(len(vectors))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots
    degrees_and_roots = zip((adjacency.sum(axis=1) - 1).tolist(), roots.tolist())
    return [
        (n, n_links, root, root == n)
        for n, (n_links, root) in enumerate(degrees_and_roots)
    ]


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return create_dataframe(spark, rows, SCHEMA).repartition(3)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize(rng.normal(size=(1500, 64)))
    positives = sample_vectors_at_cosine(rng, originals[:1000], 0.9801)
    negatives = sample_vectors_at_cosine(rng, originals[1000:], 0.9799)
    vectors = np.vstack([originals, positives, negatives]) * rng.uniform(
        0.1, 9, (3000, 1)
    )
    labels = np.arange(3000) % 2
    result = EmbeddingDedup().search(table(spark, vectors, labels))

    rows = sorted(collect_tuples(result.rows))
    expected = reference_embedding_dedup(vectors, labels)
    missed = [
        row
        for row, expected_row in zip(rows, expected, strict=True)
        if row != expected_row
    ]
    assert all(row == (row[0], 0, row[0], True) for row in missed)
    recall = 1 - len(missed) / 2000
    assert (
        recall >= 0.97 and result.recall >= 0.99 and abs(result.recall - recall) < 0.03
    )


def test_lower_target_recall_probes_fewer_cells(spark, monkeypatch):
    rng = np.random.default_rng(1)
    probe_counts = []
    links = CellJoin.links
    monkeypatch.setattr(
        CellJoin, "links", lambda *args: probe_counts.append(args[2]) or links(*args)
    )
    originals = normalize(rng.normal(size=(600, 32)))
    vectors = np.vstack([originals, sample_vectors_at_cosine(rng, originals, 0.981)])
    df = table(spark, vectors, np.zeros(1200, int))
    low_recall, full_recall = (
        EmbeddingDedup(target_recall=target).search(df) for target in (0.7, 1)
    )
    assert 0.7 <= low_recall.recall < 0.85 and full_recall.recall == 1
    assert probe_counts[0] < probe_counts[1] / 3
    assert (
        abs(low_recall.rows.filter("NOT kept").count() / 600 - low_recall.recall) < 0.1
    )


def test_skewed_tiles_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = normalize(rng.normal(size=(3, 16)))
    centres[1:2] = sample_vectors_at_cosine(rng, centres[:1], 0.9)
    sizes = [400, 150, 150]
    clusters = sample_vectors_at_cosine(
        rng, np.repeat(centres, sizes, axis=0), rng.uniform(0.96, 1, (700, 1)) ** 0.3
    )
    angles = np.arange(40)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[9]
    vectors = np.vstack(
        [clusters, centres[[0] * 200], chain, rng.normal(size=(100, 16))]
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    # A sample this small produces a single-cell grid, so the search is exhaustive.
    result = EmbeddingDedup(sample_size=16, shard_size=30).search(
        table(spark, vectors, labels)
    )
    assert_rows_equal(result.rows, reference_embedding_dedup(vectors, labels))


def test_large_duplicate_groups_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tile_sizes = []
    verify = CellJoin._verify

    def spy_verify(join, probes):
        tile_sizes.extend(
            row["count"] for row in probes.groupBy("tile").count().collect()
        )
        return verify(join, probes)

    monkeypatch.setattr(CellJoin, "_verify", spy_verify)
    exact_duplicates, centres = np.repeat(
        normalize(rng.normal(size=(2, 1, 64))), 5000, axis=1
    )
    vectors = np.vstack(
        [
            exact_duplicates,
            sample_vectors_at_cosine(rng, centres, 0.998),
            rng.normal(size=(1000, 64)),
        ]
    )
    result = EmbeddingDedup(shard_size=200).search(
        table(spark, vectors, np.zeros(11_000, int))
    )
    groups = (
        result.rows.filter("n_links > 0").groupBy("component_id", "n_links").count()
    )
    assert_rows_equal(groups, [(0, 4999, 5000), (5000, 4999, 5000)])
    assert max(tile_sizes) <= 600 and sum(tile_sizes) < 11_000


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1), (None, [1.0, -1.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(5, [1.0, 1.0], 1)] * 2 + [
        (None, [1e300, 1e300], 1),
        (2**63 - 1, [1e-300] * 2, 1),
    ]
    rows += [
        (7, [2.0], 1),
        (-(2**63), [3.0], 1),
        (8, [0.0, 0.0, 1.0], 1),
        (9, [0.0, 0.0, 2.0], 1),
    ]
    linked = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (2**63 - 1, 3, 5, False),
    ]
    linked += [(7, 1, -(2**63), False), (-(2**63), 1, -(2**63), True)]
    linked += [(8, 1, 8, True), (9, 1, 8, False)]
    assert_rows_equal(
        EmbeddingDedup().search(create_dataframe(spark, rows, SCHEMA)).rows,
        singletons + linked,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [2.0], 1)]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    result = EmbeddingDedup().search(create_dataframe(spark, rows, SCHEMA))
    assert_rows_equal(result.rows, [(1, 0, 1, True)] * len(rows))
    assert result.recall is None


def test_drop_near_duplicates_preserves_conflicting_columns(spark):
    rows = [(1, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), *[(2, [1.0, 0.1], 1)] * 5000]
    conflicting_df = add_conflicting_columns(
        create_dataframe(spark, rows, SCHEMA)
    ).withColumns(dict.fromkeys(["kind", "node", "kept", "kept_id"], F.lit(0)))
    deduped_df = check_and_drop_conflicting_columns(
        EmbeddingDedup().drop_near_duplicates(conflicting_df)
    )
    assert_rows_equal(deduped_df, [(*row, 0, 0, 0, 0) for row in rows[:2]])


def test_embedding_dedup_query_matches_brute_force(spark, medium):
    embeddings = read_pandas_table(medium, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    expected = reference_embedding_dedup(vectors, embeddings.label.to_numpy())
    ids = embeddings.vec_id.tolist()
    expected = [
        (ids[n], n_links, ids[root], is_kept) for n, n_links, root, is_kept in expected
    ]
    assert_rows_equal(
        queries.embedding_dedup(spark, medium).drop("measured_recall"), expected
    )


def test_traverse_returns_cells_within_margin_sorted_by_distance():
    rng = np.random.default_rng(4)
    vectors = normalize(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 7, 0.02, rng)
    cell_centroids = np.array(
        [np.concatenate(pair) for pair in product(index.rows, index.columns)]
    )
    vector_indices, cells = index.traverse(vectors, 0.6)
    for i, vector in enumerate(vectors):
        distances = ((cell_centroids - vector) ** 2).sum(axis=1)
        n_within_margin = np.count_nonzero(distances <= distances.min() + 0.6)
        assert (
            cells[vector_indices == i].tolist()
            == distances.argsort()[:n_within_margin].tolist()
        )
    assert len(index.traverse(vectors[:1], 99)[1]) == 49

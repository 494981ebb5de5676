"""Tests for the Merkle manifest against reference trees built in Python, on synthetic documents."""

import hashlib
import re
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from halfstar.llm import merkle, queries
from halfstar.llm.merkle import MerkleManifest, verify_proofs
from tests.llm.corpora import build_edge_case_rows, add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    collect_tuples,
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and an inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fanout))
        for proof, position in zip(proofs, positions):
            siblings, index = sibling_groups[position // fanout], position % fanout
            proof.append(
                {
                    "before": "".join(siblings[:index]),
                    "after": "".join(siblings[index + 1 :]),
                }
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=2):
    """Return the expected ``(row, leaf, subroot, root, proof)`` for each document."""

    def sort_key(row):
        lang_key = row[2] is not None, (row[2] or "").encode()
        return lang_key, row[0] is not None, row[0] or 0, compute_leaf_hash(*row)

    shards = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        reference_merkle_tree([compute_leaf_hash(*row) for row in shard], fanout)
        for shard in shards
    ]
    root, shard_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row, compute_leaf_hash(*row), subroot, root, leaf_proof + shard_proof)
        for shard, (subroot, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard, leaf_proofs)
    ]


def generate_corpus(counts_by_lang):
    """Generate the given number of document rows for each language."""
    return [
        (7 * n % 101, f"text {n}", lang, None if n % 5 == 0 else "wéb", n or None)
        for lang, n_docs in counts_by_lang.items()
        for n in range(n_docs)
    ]


def table(spark, rows):
    return create_dataframe(spark, rows, queries.DOCUMENT_SCHEMA).repartition(3)


def assert_matches_reference_manifest(spark, rows, fanout=2, **kwargs):
    manifest = MerkleManifest.of(table(spark, rows), fanout=fanout, **kwargs)
    expected = [(row[0], *rest) for row, *rest in reference_manifest(rows, fanout)]
    assert_rows_equal(manifest.proofs(), expected)


@pytest.mark.parametrize(("fanout", "tile_nodes"), [(2, 4), (3, 10), (16, 256)])
def test_manifest_matches_reference_across_tree_shapes(spark, fanout, tile_nodes):
    counts_by_lang = {
        None: 2,
        "": 1,
        "de": 3,
        "en": 37,
        "Z": 4,
        "é": 5,
        "～": 16,
        "😀": 17,
    }
    assert_matches_reference_manifest(
        spark, generate_corpus(counts_by_lang), fanout, tile_nodes=tile_nodes
    )


def test_single_document_root_equals_leaf_hash(spark):
    assert_matches_reference_manifest(spark, generate_corpus({"en": 1}))


def test_handles_nulls_long_texts_and_duplicate_ids_and_rows(spark):
    rows = [
        (*row, "en" if n % 3 else None, None, None)
        for n, row in enumerate(build_edge_case_rows())
    ]
    assert_matches_reference_manifest(
        spark, rows + [(8, "again", "en", "web", 5)] * 300
    )


def test_query_matches_reference_sql(spark, medium):
    proofs = queries.merkle_manifest(spark, medium)
    assert_matches_sql(proofs, medium, queries.LEAVES_WITH_ROOTS_AND_PROOFS_SQL)


def test_empty_table_has_no_root(spark):
    manifest = MerkleManifest.of(table(spark, []))
    assert manifest.root is None
    assert (
        verify_proofs(manifest.proofs(), manifest.root, F.col("leaf")).collect() == []
    )


def test_published_manifest_detects_tampered_rows(spark, out):
    docs = table(spark, generate_corpus({"en": 9}))
    draft = out.draft()
    conflicting_df = add_conflicting_columns(docs).selectExpr(
        "*", "0 AS tree", "0 AS digest", "0 AS shard"
    )
    MerkleManifest.of(conflicting_df, keep=["doc_id", "root", "place"]).save(draft)
    manifest = MerkleManifest.load(draft.commit())
    assert manifest.proofs().columns == [
        "doc_id",
        "place",
        "leaf",
        "subroot",
        "root",
        "proof",
    ]

    tampered_df = docs.replace("text 1", "text 1 ").replace(14, 15, "doc_id")
    with_proofs = tampered_df.join(
        manifest.proofs().select("doc_id", "proof"), "doc_id", "left"
    )
    verified_by_id = dict(
        collect_tuples(
            verify_proofs(with_proofs, manifest.root).select("doc_id", "verified")
        )
    )
    assert sorted(
        doc_id for doc_id, verified in verified_by_id.items() if not verified
    ) == [7, 15]
    assert len(verified_by_id) == 9


def test_all_levels_of_a_tier_share_one_shuffle(spark, monkeypatch, capsys):
    original_save = merkle.save_scratch
    monkeypatch.setattr(
        merkle,
        "save_scratch",
        lambda df, **kwargs: df.explain() or original_save(df, **kwargs),
    )
    nodes = spark.range(200).selectExpr(
        "id % 2 AS tree", "100 AS width", "id DIV 2 AS place"
    )
    merkle._build_tiers(nodes.withColumn("digest", F.hex("place")), 100, 2, 256)
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1

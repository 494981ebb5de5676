"""Tests for temperature mixing: the exponent, sample properties and a Python reference sampler."""

import math
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.mixing import TemperatureMix, word_count
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_dataframe, collect_tuples

SOURCE_SIZES = {"web": 1500, "books": 300, None: 40, "code": 6}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = [source for source, n_docs in SOURCE_SIZES.items() for _ in range(n_docs)]
    rows = [
        (doc_id, source, rng.randint(1, 99)) for doc_id, source in enumerate(sources)
    ]
    return create_dataframe(spark, rows, "doc_id BIGINT, source STRING, n BIGINT")


@pytest.mark.parametrize(
    "entropy, max_epochs", [(0.8, 100), (0.99, 3), (0.1, 4), (1, 1000), (None, 100)]
)
def test_exponent_search_stops_at_target_entropy_or_max_epochs(
    corpus, entropy, max_epochs
):
    mixture = TemperatureMix(entropy, max_epochs).apply(corpus, F.col("n"))
    token_counts, actual_weights = map(
        np.array, zip(*collect_tuples(mixture.sources.select("n_tokens", "weight")))
    )
    shares = token_counts / token_counts.sum()
    exponents = np.linspace(1, 0, 100_001)
    weights = shares ** exponents[:, None]
    weights /= weights.sum(axis=1, keepdims=True)
    normalized_entropy = -(weights * np.log(weights)).sum(axis=1) / math.log(4)
    meets_target = (
        normalized_entropy >= (entropy or (normalized_entropy[0] + 1) / 2) - 1e-12
    )
    stop_index = np.argmax(meets_target | ((weights / shares).max(axis=1) > max_epochs))
    assert mixture.exponent == pytest.approx(exponents[stop_index], abs=2e-5)
    assert (
        actual_weights == pytest.approx(weights[stop_index], abs=1e-4)
        and max(actual_weights / shares) <= max_epochs
    )


def test_source_budgets_are_filled_epoch_by_epoch(corpus):
    mixture = TemperatureMix(0.9, 40, budget=60_000, docs_per_block=8).apply(
        corpus, F.col("n")
    )
    sampled_rows = sorted(mixture.rows.collect(), key=lambda row: row.position)
    budgets = dict(collect_tuples(mixture.sources.select("source", "budget")))
    assert abs(sum(budgets.values()) - 60_000) <= 2
    for source, budget in budgets.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert [row.position for row in source_rows] == [
            0,
            *np.cumsum([row.n for row in source_rows[:-1]]),
        ]
        assert (
            source_rows[-1].position
            < budget
            <= source_rows[-1].position + source_rows[-1].n
        )
        assert [row.epoch for row in source_rows] == [
            i // SOURCE_SIZES[source] for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert all(row.progress == row.position / budget for row in source_rows)
    first_epoch, second_epoch = (
        [r.doc_id for r in sampled_rows if not r.source and r.epoch == e]
        for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def sample(docs, seed):
        return set(
            collect_tuples(TemperatureMix(seed=seed).apply(docs, F.col("n")).rows)
        )

    assert sample(corpus, 1) == sample(corpus.repartition(5), 1) != sample(corpus, 2)


def test_sampling_avoids_python_udfs_and_document_shuffle(corpus):
    mixture = TemperatureMix().apply(corpus, F.col("n"))
    rows_plan, documents_plan = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (mixture.rows, mixture.documents)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", rows_plan + documents_plan
    )
    assert "Exchange hashpartitioning" not in documents_plan
    assert_rows_equal(
        mixture.documents, collect_tuples(mixture.rows.select(*corpus.columns))
    )


def test_duplicate_rows_are_partially_sampled_without_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(9000).selectExpr(
        "if(id < 8000, NULL, id) AS doc_id", "'web' AS source"
    )
    mixture = TemperatureMix(budget=3 * 13_500).apply(docs, F.lit(3))
    sampled_rows = collect_tuples(
        mixture.rows.select("position", "doc_id", F.spark_partition_id())
    )
    positions, doc_ids, partition_ids = zip(*sampled_rows)
    assert sorted(positions) == list(range(0, 3 * 13_500, 3))
    assert max(Counter(partition_ids).values()) < 0.4 * len(sampled_rows)
    assert Counter(row.doc_id for row in mixture.documents.collect()) == Counter(
        doc_ids
    )


def test_rejects_budget_exceeding_max_epochs(corpus):
    with pytest.raises(ValueError):
        TemperatureMix(max_epochs=2, budget=10**6).apply(corpus, F.col("n"))


@pytest.mark.parametrize("rows", [build_edge_case_rows(), []], ids=["odd", "empty"])
def test_single_source_of_edge_case_rows_is_fully_sampled(spark, rows):
    docs = add_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "string(NULL) AS source"
    )
    budget = 2 * sum(len(words_of(text)) for _, text in rows)
    sampled_df = TemperatureMix(budget=budget).apply(docs, word_count()).documents
    assert sampled_df.columns == docs.columns
    expected = Counter(row for row in rows * 2 if words_of(row[1])).elements()
    assert_rows_equal(
        check_and_drop_conflicting_columns(sampled_df).drop("source"), expected
    )


def spark_xxhash64(*values):
    """Compute Spark's ``xxhash64`` from the byte representation of each value."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def draw_by_hand(source, docs, budget):
    """Yield a source's expected ``(doc_id, source, n_tokens, epoch, position, progress)`` rows."""
    seed = struct.pack("<i", 1)
    blocks = defaultdict(list)
    position = 0
    for doc_id, n_tokens in docs:
        doc_hash = spark_xxhash64(
            seed, struct.pack("<q", doc_id), struct.pack("<q", n_tokens)
        )
        blocks[struct.pack("<q", doc_hash % math.ceil(len(docs) / 64))].append(
            (doc_hash, doc_id, n_tokens)
        )
    for epoch in range(5):
        sort_keys = {
            b: spark_xxhash64(seed, source.encode(), struct.pack("<i", epoch), b)
            for b in blocks
        }
        for block in sorted(blocks, key=sort_keys.get):
            for _, doc_id, n_tokens in sorted(blocks[block]):
                if position < budget:
                    yield doc_id, source, n_tokens, epoch, position, position / budget
                position += n_tokens


def test_query_matches_reference_sampler(spark, medium, tmp_path):
    docs = queries.read_documents(spark, medium)
    docs = docs.withColumn("source", F.expr("if(doc_id % 9 > 1, 'web', source)"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs_by_source = defaultdict(list)
    for doc_id, source, text in collect_tuples(docs.select("doc_id", "source", "text")):
        docs_by_source[source] += (
            [(doc_id, len(words_of(text)))] if words_of(text) else []
        )
    token_counts = np.array(
        [sum(n_tokens for _, n_tokens in rows) for rows in docs_by_source.values()]
    )

    def compute_entropy(exponent):
        weights = token_counts**exponent / (token_counts**exponent).sum()
        return -(weights * np.log(weights)).sum()

    mixed_df = queries.temperature_mixing(spark, str(tmp_path))
    exponent = mixed_df.first().exponent
    assert compute_entropy(exponent) == pytest.approx(
        (compute_entropy(0) + compute_entropy(1)) / 2, abs=1e-6
    )
    budgets = (
        token_counts**exponent / (token_counts**exponent).sum() * token_counts.sum()
    ).round()
    expected_samples = map(
        draw_by_hand, docs_by_source, docs_by_source.values(), budgets
    )
    assert_rows_equal(
        mixed_df.drop("exponent"), [row for rows in expected_samples for row in rows]
    )

"""Tests for the built-in corpus queries against reference SQL, and for each pipeline stage."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from halfstar.llm import packing, queries
from halfstar.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import build_edge_case_rows, add_conflicting_columns, words_of
from tests.llm.test_duplicates import reference_components, group_by_text
from tests.llm.test_packing import reference_chunks, check_and_get_sequence_lengths
from tests.llm.test_repeats import without_repeated_bytes
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    collect_tuples,
)
from tests.test_jobs import SimulatedCrash, stop


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, queries.WORDS_WITHOUT_REPEATED_WINDOWS_SQL),
        (queries.exact_dedup, queries.GROUPS_OF_EQUAL_TEXTS_SQL),
        (queries.line_dedup, queries.LINES_WITHOUT_LATER_RUNS_SQL),
    ],
    ids=["words", "documents", "lines"],
)
def test_query_matches_reference_sql(spark, medium, query, sql):
    assert_matches_sql(query(spark, medium), medium, sql)


def test_queries_without_reference_sql_match_brute_force(spark, small):
    rows = collect_tuples(queries.read_documents(spark, small).select("doc_id", "text"))
    assert_rows_equal(
        queries.jaccard_join(spark, small), reference_components(rows, JaccardJoin())
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, _, n_bytes, n_removed, spans, deduped_bytes in without_repeated_bytes(
            rows, 200
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, small), expected)


def test_each_stage_processes_previous_stage_output(spark, small, tmp_path):
    data_dir = str(tmp_path)
    docs = queries.read_documents(spark, small)
    docs = docs.withColumn("source", F.expr("if(doc_id % 9 > 1, 'web', source)"))
    invalid_df = spark.sql(
        "VALUES (-1L, '12 34', 'en', 'web', 5L), (-2L, NULL, NULL, NULL, NULL)"
    )
    docs.union(invalid_df).write.parquet(f"{data_dir}/documents.parquet")

    current_df = queries.read_documents(spark, data_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, current_df, data_dir).write.parquet(f"{data_dir}/{name}")
        current_df = spark.read.parquet(f"{data_dir}/{name}")
        assert current_df.dtypes == docs.dtypes
        stage_outputs[name] = collect_tuples(current_df.select("doc_id", "text"))
    lang_filtered, exact_deduped, near_deduped, mixed = stage_outputs.values()

    assert len(lang_filtered) >= 0.98 * docs.count() and min(lang_filtered)[0] >= 0
    assert sorted(exact_deduped) == sorted(
        group[0] for group in group_by_text(lang_filtered).values()
    )
    component_ids = {
        component
        for _, _, component, _ in reference_components(exact_deduped, JaccardJoin())
    }
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(component_ids)

    def compute_web_share(rows):
        word_counts = [(doc_id % 9 > 1, len(words_of(text))) for doc_id, text in rows]
        return sum(count for is_web, count in word_counts if is_web) / sum(
            count for _, count in word_counts
        )

    assert (
        set(mixed) < set(near_deduped)
        and compute_web_share(mixed) < compute_web_share(near_deduped) - 0.1
    )

    packed_df = corpus_pipeline.run(spark, data_dir)
    expected = reference_chunks(mixed, 2048)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    assert max(check_and_get_sequence_lengths(packed_df)) <= 2048


def test_all_stages_handle_unlabelled_edge_cases_and_conflicting_columns(
    spark, tmp_path
):
    rows = [(*row, None, None, None) for row in build_edge_case_rows()]
    current_df = add_conflicting_columns(
        create_dataframe(spark, rows, queries.DOCUMENT_SCHEMA)
    )
    stage_outputs = []
    with pytest.warns(UserWarning, match="none is filtered"):
        for name, stage in corpus_pipeline.STAGES:
            previous_df = current_df
            stage(spark, current_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
            current_df = spark.read.parquet(f"{tmp_path}/{name}")
            if name != "sequence_packing":
                assert current_df.dtypes == previous_df.dtypes
                stage_outputs.append(
                    collect_tuples(current_df.select("doc_id", "text"))
                )
    lang_filtered, exact_deduped, near_deduped, mixed = stage_outputs
    assert len(lang_filtered) == len(rows) and len(exact_deduped) == len(
        group_by_text(lang_filtered)
    )
    components = reference_components(exact_deduped, JaccardJoin())
    assert len(near_deduped) == round(sum(1 / size for *_, size in components))
    assert set(mixed) == {row for row in near_deduped if words_of(row[1])}
    expected = reference_chunks(mixed, 2048)
    assert_rows_equal(
        current_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )


def test_publish_resumes_after_crash_and_preserves_mixing_order(
    spark, small, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(packing, "pack", stop)
        corpus_pipeline.publish(small, out)
    for name in (
        "LanguageModel",
        "drop_exact_duplicates",
        "JaccardJoin",
        "TemperatureMix",
    ):
        monkeypatch.setattr(corpus_pipeline, name, stop)
    published = corpus_pipeline.publish(small, out)
    assert corpus_pipeline.publish(small, out) == published

    mixed = (out / "temperature_mixing").current().read("rows").collect()
    sequences = published.read("rows").orderBy("step").collect()
    assert [row.step for row in sequences] == list(range(len(sequences)))
    chunks = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    expected = reference_chunks([(row.doc_id, row.text) for row in mixed], 2048)
    assert sorted(chunks) == sorted((chunk[0], chunk[-1]) for chunk in expected)
    current_progress = 0
    for sequence in sequences:
        progress_values = [
            row.progress for row in mixed if row.doc_id == sequence.doc_ids[0]
        ]
        assert max(progress_values) >= current_progress
        current_progress = min(
            progress for progress in progress_values if progress >= current_progress
        )

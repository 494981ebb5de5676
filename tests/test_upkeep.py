"""Stored counts, splits and versions must match a full recompute, however the feed is batched."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.jobs import comparisons, distinct_counts, growing_split
from halfstar.operators import differences, splitting
from halfstar.operators.differences import HashTree, count_rows_in_differing_ranges
from halfstar.queries import preparation, upkeep
from halfstar.sources import sorted_files
from halfstar.sources.store import Draft
from halfstar.sources.tables import RATING_COLUMNS, read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    collect_tuples,
    write_tables,
)
from tests.test_jobs import SimulatedCrash, stop
from tests.test_plans import measure_rows_scanned, measure_rows_shuffled

N_ROWS = 100_000
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture
def long_history(spark, monkeypatch):
    """Return ratings evenly distributed over 1 to 5 stars and reduce the stored file size."""
    monkeypatch.setattr(sorted_files, "FILE_SIZE_FACTOR", 16)
    return spark.range(N_ROWS).selectExpr(
        "id DIV 10 AS user_id",
        "id % 997 AS movie_id",
        "1D + id % 5 AS rating",
        "id AS rated_at",
    )


def crash_before_commit(monkeypatch, job):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "commit", stop)
        job()


def test_distinct_counts_handle_late_duplicate_and_failed_batches(
    spark, awkward, out, monkeypatch
):
    ratings_df, feed_df, movies_df = read_tables(
        spark, awkward, "ratings", "rating_feed", "movies"
    )

    def add_deliveries(batch_df):
        return distinct_counts.add_deliveries_to_distinct_counts(
            batch_df, movies_df, out
        )

    distinct_counts.store_distinct_counts(ratings_df, movies_df, out)
    later_days_df = feed_df.filter(
        (F.col("received_at") > NEW_YEAR) | (F.col("delivery_id") % 3 == 0)
    )
    crash_before_commit(monkeypatch, lambda: add_deliveries(later_days_df))
    profile_df = preparation.cardinality_profile(spark, awkward)
    stored_df = distinct_counts.read_distinct_counts(out.current())
    assert_rows_equal(stored_df.select(*profile_df.columns), collect_tuples(profile_df))

    add_deliveries(later_days_df.union(later_days_df))
    version = add_deliveries(feed_df)
    counts_df = distinct_counts.read_distinct_counts(version)
    assert_matches_sql(counts_df, awkward, upkeep.REFRESH_DISTINCT_COUNTS_SQL)
    assert add_deliveries(feed_df) == version


def test_single_delivery_avoids_full_scan_of_stored_sets(spark, out, long_history):
    movies_df = create_dataframe(spark, [(5, "", "")], "movies")
    distinct_counts.store_distinct_counts(long_history, movies_df, out)
    batch_df = create_dataframe(spark, [(1, 7, 5, None, None, NEW_YEAR)], "rating_feed")
    add_deliveries = distinct_counts.add_deliveries_to_distinct_counts
    assert (
        measure_rows_scanned(spark, lambda: add_deliveries(batch_df, movies_df, out))
        < N_ROWS / 5
    )
    assert_rows_equal(
        distinct_counts.read_distinct_counts(out.current()),
        [
            (0, None, N_ROWS, N_ROWS // 10, 997, N_ROWS, 2),
            (1, NEW_YEAR.date(), N_ROWS + 1, N_ROWS // 10, 997, N_ROWS + 1, 2),
        ],
    )


def assert_matches_recomputed_split(version, history_df, feed_df):
    combined_df = history_df.unionByName(
        feed_df.drop("received_at"), allowMissingColumns=True
    )
    expected_df = splitting.holdout_split(combined_df, row_id="delivery_id")
    source_col = F.when(F.isnull("delivery_id"), "history").otherwise("feed")
    expected_df = expected_df.withColumn("source", source_col).drop("delivery_id")
    actual_df = growing_split.read_split(version).select(*expected_df.columns)
    assert Counter(collect_tuples(actual_df)) == Counter(collect_tuples(expected_df))


def test_incremental_split_matches_full_recompute(spark, awkward, out, monkeypatch):
    history_df, feed_df = read_tables(spark, awkward, "ratings", "rating_feed")
    initial_version = growing_split.store_split(history_df, out / "draw")
    batch_df = feed_df.filter("delivery_id % 2 = 0")
    crash_before_commit(
        monkeypatch, lambda: growing_split.extend_split(batch_df, out / "draw")
    )
    assert (out / "draw").current() == initial_version
    growing_split.extend_split(batch_df.union(batch_df), out / "draw")

    published_df = upkeep.extend_stored_split(spark, awkward, out.folder)
    assert_matches_recomputed_split((out / "draw").current(), history_df, feed_df)
    assert_rows_equal(
        published_df, collect_tuples(growing_split.read_split((out / "draw").current()))
    )
    history_sample_df = splitting.sample_ratings(history_df).select(
        *RATING_COLUMNS, "drawn"
    )
    previous_sample_df = published_df.filter("drawn_before IS NOT NULL").select(
        *RATING_COLUMNS, "drawn_before"
    )
    assert_rows_equal(previous_sample_df, collect_tuples(history_sample_df))
    strata = splitting.describe_strata(published_df, "rating").collect()
    assert len(strata) > 2 and all(
        row.n_drawn == -(-row.n_rows // 10) for row in strata
    )


def test_history_is_rescanned_only_when_quartile_changes(spark, out, long_history):
    def create_deliveries(ids_df, rating_expr):
        exprs = (
            "id AS user_id",
            "3L AS movie_id",
            f"{rating_expr} AS rating",
            "id AS rated_at",
        )
        return ids_df.selectExpr("id AS delivery_id", *exprs)

    growing_split.store_split(long_history, out)
    uniform_df = create_deliveries(spark.range(500), "1D + id % 5")
    skewed_df = create_deliveries(spark.range(9000), "5D")
    assert (
        measure_rows_scanned(spark, lambda: growing_split.extend_split(uniform_df, out))
        < N_ROWS / 5
    )
    assert_matches_recomputed_split(out.current(), long_history, uniform_df)
    assert (
        out.current().details["draw"]["cuts"] == [2, 3, 4]
        and out.current().count("band") < 3000
    )

    version = growing_split.extend_split(skewed_df, out)
    assert version.details["draw"]["cuts"] == [2, 3]
    assert_matches_recomputed_split(
        version, long_history, uniform_df.union(skewed_df.filter("delivery_id >= 500"))
    )


def test_exhausted_sampling_band_is_widened(spark, out, long_history, monkeypatch):
    history_df = long_history.limit(0)
    feed_df = long_history.filter("rated_at < 5000")
    feed_df = feed_df.withColumns(
        {"rating": F.lit(3.0), "delivery_id": F.col("rated_at")}
    )
    with monkeypatch.context() as patch:
        patch.setattr(splitting, "BAND_DEVIATIONS", 0.01)
        growing_split.store_split(history_df, out)
        version = growing_split.extend_split(feed_df, out)
    assert version.details["draw"]["deviations"] > 0.01
    assert_matches_recomputed_split(version, history_df, feed_df)


def test_publish_rejects_split_with_cold_start_validation_rows(spark, out, monkeypatch):
    version = growing_split.store_split(
        create_dataframe(spark, [(1, 1, 3.0, 0)], "ratings"), out / "draw"
    )
    unrepaired_col = F.expr("if(drawn, 'validation', 'train')")
    monkeypatch.setattr(
        splitting, "name_splits", lambda df: df.withColumn("split_name", unrepaired_col)
    )
    with pytest.raises(DataCheckError, match="training lacks"):
        growing_split.publish_split(version, out / "sets")
    assert (out / "sets").latest() is None


def test_diff_matches_except_all_and_shuffles_only_differing_ranges(
    spark, out, long_history
):
    common_rows = [
        (1, 1, float("nan"), None),
        (1, 2, None, 5),
        (1, 3, 0.0, 0),
        *[(4, 4, 4.0, 4)] * 2,
    ]
    old_rows = [(4, 4, 4.0, 4), (2, 1, None, 0), (2, 2, 1.0, 1)]
    new_rows = [(2, 1, 0.0, None), (-1, -1, 2.0, 2)]
    old_df, new_df = (
        long_history.union(create_dataframe(spark, common_rows + rows, "ratings"))
        for rows in (old_rows, new_rows)
    )
    versions = [
        comparisons.store_rating_version(df, out / "table") for df in (old_df, new_df)
    ]

    def run_diff():
        return comparisons.diff_rating_versions(*versions, out / "diff")

    assert measure_rows_shuffled(spark, run_diff) < N_ROWS / 50
    diff_df = (out / "diff").current().read("differences")
    for left_df, right_df, sign in (old_df, new_df, "+"), (new_df, old_df, "-"):
        exploded_df = diff_df.selectExpr(
            "*", f"explode(array_repeat(0, {sign}int(n_before - n_after)))"
        )
        assert_rows_equal(
            exploded_df.select(*RATING_COLUMNS),
            collect_tuples(left_df.exceptAll(right_df)),
        )
    assert_rows_equal(
        (out / "diff").current().read("totals"),
        [
            ("deduplicated", 1, 3, 2),
            ("revised", 2, 1, 1),
            ("removed", 1, 1, 0),
            ("added", 1, 0, 1),
        ],
    )

    old_tree, new_tree = (HashTree.load(version, "ratings") for version in versions)
    opened_files = [
        f
        for f in count_rows_in_differing_ranges(old_tree, new_tree).inputFiles()
        if "/table/" in f
    ]
    assert len(opened_files) <= 8 < len(versions[0].read("ratings").inputFiles())
    assert count_rows_in_differing_ranges(new_tree, new_tree).isEmpty()


def test_diff_handles_hash_trees_of_different_depths(spark, out, long_history):
    tables = long_history.filter("rated_at < 12000"), long_history
    versions = [comparisons.store_rating_version(df, out / "table") for df in tables]
    assert [version.details["tree_levels"]["ratings"] for version in versions] == [
        [8, 9],
        [8, 12],
    ]
    totals_df = comparisons.diff_rating_versions(*versions, out / "diff").read("totals")
    assert_rows_equal(totals_df, [("added", 88_000, 0, 88_000)])


def test_diff_shuffles_each_row_once_to_store_and_once_to_compare(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_rows = [(n // 10, n % 997, 1.0 + n % 5, n) for n in range(20_000)]
    feed_rows = [
        (ts, user_id, movie_id, 0.5, ts + 1, NEW_YEAR)
        for user_id, movie_id, _, ts in history_rows[::10]
    ]
    data_dir = write_tables(
        tmp_path / "data", {"ratings": history_rows, "rating_feed": feed_rows}
    )
    n_shuffled = measure_rows_shuffled(
        spark, lambda: upkeep.diff_rating_versions(spark, data_dir)
    )
    assert n_shuffled < 4.5 * len(history_rows)


@pytest.mark.parametrize("bitmap_words", [0, differences.MAX_BITMAP_WORDS])
def test_diff_is_exact_when_skewed_key_spans_files(
    spark, tmp_path, out, monkeypatch, bitmap_words
):
    monkeypatch.setattr(sorted_files, "FILE_SIZE_FACTOR", 8)
    monkeypatch.setattr(differences, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(differences, "MAX_BITMAP_WORDS", bitmap_words)
    history_rows = [(n // 10, n % 97, n % 11 / 2, n) for n in range(1500)]
    history_rows += [(7, 7, 3.0, n % 400) for n in range(1500)]
    feed_rows = [(n, n * 3, n % 97, 4.0, 9999, NEW_YEAR) for n in range(60)]
    data_dir = write_tables(
        tmp_path / "data", {"ratings": history_rows, "rating_feed": feed_rows}
    )
    diff_df = upkeep.diff_rating_versions(spark, data_dir, out.folder)
    assert_matches_sql(diff_df, data_dir, upkeep.DIFF_RATING_VERSIONS_SQL)
    rows_per_file_df = (
        (out / "before")
        .current()
        .read("ratings")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(n_rows for _, n_rows in collect_tuples(rows_per_file_df)) < 1000

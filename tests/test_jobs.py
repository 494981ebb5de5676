"""Tests for batch job outputs, data quality checks and crash recovery.

The release files written here, including their malformed lines, are synthetic.
"""

import math
import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.jobs import ingest, maintenance, selection, study
from halfstar.jobs.promotion import ModelRegistry
from halfstar.jobs.releases import StoredRelease, TextRelease, ZippedRelease
from halfstar.jobs.selection import ModelSelection, read_leaderboard, read_submission
from halfstar.jobs.snapshots import RatingSets, load_snapshot, split_release
from halfstar.models.effects import EffectsModel, TrainingSet
from halfstar.queries import loading, preparation, tuning
from halfstar.sources.store import Draft
from halfstar.sources.tables import RATING_COLUMNS, read_tables, table_path
from halfstar.sources.text import read_lines
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    read_pandas_table,
    collect_tuples,
    write_tables,
    build_zip,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_, **__):
    raise SimulatedCrash


def write_splits_to_data_dir(splits, data_dir):
    tables = {
        "ratings": splits.train,
        "holdout_ratings": splits.holdout,
        "movies": splits.movies,
    }
    rows_by_table = {name: collect_tuples(df) for name, df in tables.items()}
    return write_tables(data_dir, rows_by_table | {"rating_feed": []})


@pytest.fixture
def release(spark, tmp_path):
    (tmp_path / "ratings.dat").write_bytes(
        b"1::1::4.5::9\r\n1::1::4.5::9\nbroken\n2::7::3::NA"
    )
    (tmp_path / "movies.dat").write_text(
        '1::"A (1999)::x\n1::B (1999)::\nid::title::genres\n'
    )
    return [
        read_lines(spark, str(tmp_path / name))
        for name in ("ratings.dat", "movies.dat")
    ]


def test_ingest_release_enriches_ratings_and_is_idempotent(release, out):
    for _ in range(2):
        version = ingest.ingest_release(*release, out)
        expected = [(1, 1, 4.5, 9, "B (1999)", "")] * 2 + [
            (2, 7, 3.0, None, None, None)
        ]
        assert_rows_equal(version.read("enriched"), expected)

    reject_columns = [F.substring_index("file_name", "/", -1), "line_text", "reason"]
    for table, rejected_row in {
        "rejected_rating_lines": ("ratings.dat", "broken", "field_count"),
        "rejected_catalog_lines": ("movies.dat", "id::title::genres", "bad_id"),
    }.items():
        assert_rows_equal(version.read(table).select(*reject_columns), [rejected_row])


def test_valid_and_rejected_counts_sum_to_input_count(release, out):
    version = ingest.ingest_ratings(release[0], out)
    counts = version.count("ratings"), version.count("rejected_rating_lines")
    assert (*counts, version.details["n_rating_lines"]) == (3, 1, 4)


def test_enrichment_that_drops_ratings_is_not_published(release, out, monkeypatch):
    monkeypatch.setattr(
        ingest, "enrich", lambda ratings, movies: ratings.join(movies, "movie_id")
    )
    with pytest.raises(DataCheckError):
        ingest.ingest_release(*release, out)
    assert out.latest() is None


def test_split_combines_archives_and_detects_new_uploads(out, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    rows = [(n % 7, n % 2, 3.0, n) for n in range(95)]
    lines = "\n".join("::".join(map(str, row)) for row in rows)
    (upload_dir / "a.zip").write_bytes(build_zip(("x/ratings.dat", f"{lines}\nbroken")))
    (upload_dir / "b.zip").write_bytes(build_zip(("movies.dat", "1::A (1999)::x")))
    (upload_dir / "c.zip").write_bytes(b"not a zip file")

    split = split_release(ZippedRelease(str(upload_dir)), out)
    snapshot_df = load_snapshot(split)
    expected = [
        (*row, *(("A (1999)", "x") if row[1] else (None, None))) for row in rows
    ]
    assert_rows_equal(snapshot_df.drop("split_name", "drawn"), expected)
    assert (
        snapshot_df.filter("drawn").count()
        == split.count("validation")
        == math.ceil(95 / 10)
    )
    assert (split.count("damaged_archives"), split.count("rejected_rating_lines")) == (
        1,
        1,
    )

    assert split_release(ZippedRelease(str(upload_dir)), out).number == split.number
    (upload_dir / "d.zip").write_bytes(build_zip(("ratings.dat", lines)))
    assert (
        load_snapshot(split_release(ZippedRelease(str(upload_dir)), out)).count() == 190
    )


def test_prediction_from_archives_resumes_after_crash(
    small, out, tmp_path, monkeypatch
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for row in read_pandas_table(small, "release_archives").itertuples():
        (upload_dir / f"{row.archive_id}.zip").write_bytes(row.zip_bytes)
    release = ZippedRelease(str(upload_dir))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(selection, "best_penalty", stop)
        study.predict(release, out)
    assert (out / "sweeps").latest() is None
    submission = study.predict(release, out)["per_genre"]

    stages = study.run_study(release, out)
    assert {name for name, version in stages.items() if version.number != 1} == {
        "sweeps"
    }
    assert set(stages) == {path.name for path in Path(out.folder).iterdir()}

    splits = RatingSets.from_split(stages["split"])
    predictions_df = read_submission(submission)
    assert_rows_equal(
        predictions_df.select(*RATING_COLUMNS), collect_tuples(splits.holdout)
    )
    splits_dir = write_splits_to_data_dir(splits, tmp_path / "sets")
    for actual_df, sql in [
        (predictions_df.drop("rated_at"), tuning.FINAL_MODEL_PREDICTIONS_SQL),
        (read_leaderboard(stages["leaderboard"]), tuning.MODEL_LEADERBOARD_SQL),
    ]:
        assert_matches_sql(actual_df, splits_dir, sql)

    monkeypatch.setattr(TrainingSet, "of", stop)
    monkeypatch.setattr(Draft, "write", stop)
    assert study.run_study(release, out) == stages


def test_leaderboard_uses_holdout_split_of_rating_history(
    spark, awkward, out, tmp_path
):
    leaderboard_df = tuning.leaderboard_on_own_split(spark, awkward, out.folder)
    split = (out / "split").current()
    expected_df = preparation.holdout_split(spark, awkward).drop("stratum")
    assert_rows_equal(
        load_snapshot(split).select(*expected_df.columns), collect_tuples(expected_df)
    )
    splits_dir = write_splits_to_data_dir(
        RatingSets.from_split(split), tmp_path / "sets"
    )
    assert_matches_sql(leaderboard_df, splits_dir, tuning.MODEL_LEADERBOARD_SQL)


def test_crash_during_publish_preserves_previous_model(spark, small, out, monkeypatch):
    splits = RatingSets.from_folder(spark, small)
    previous_params = collect_tuples(
        EffectsModel.load(ModelSelection(splits, out, [2.0]).final_model()).parameters()
    )

    retuned = ModelSelection(splits, out, [3.0])
    retuned.sweeps()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "commit", stop)
        retuned.final_model()
    assert_rows_equal(
        EffectsModel.load((out / "final_model").current()).parameters(), previous_params
    )
    assert EffectsModel.load(retuned.final_model()).lam == 3.0


def test_missing_predictions_block_publishing(spark, small, out, monkeypatch):
    original_save = EffectsModel.save
    monkeypatch.setattr(
        EffectsModel,
        "save",
        lambda model, draft: original_save(
            replace(model, users=model.users.limit(5)), draft
        ),
    )
    model_selection = ModelSelection(RatingSets.from_folder(spark, small), out, [2.0])
    for stage in ("submission", "leaderboard"):
        with pytest.raises(DataCheckError, match="missing"):
            getattr(model_selection, stage)()
        assert (out / stage).latest() is None


@pytest.mark.parametrize("upsert", [loading.upsert_ratings, loading.upsert_catalog])
def test_upsert_is_idempotent(spark, awkward, out, upsert):
    initial_rows = collect_tuples(upsert(spark, awkward, out.folder))
    assert_rows_equal(
        upsert(spark, awkward, out.folder),
        [(*row[:-1], "unchanged") for row in initial_rows],
    )


def test_catalog_with_duplicate_ids_is_not_published(spark, out):
    maintenance.store_catalog(
        create_dataframe(spark, [(1, "a", "x"), (1, "b", "x")], "movies"), out
    )
    with pytest.raises(DataCheckError):
        maintenance.upsert_catalog(create_dataframe(spark, [], "catalog_lines"), out)
    assert out.current().number == 1


def test_refresh_movie_sums_handles_new_touched_and_redelivered_files(
    spark, awkward, out, tmp_path
):
    data_dir = tmp_path / "data"
    feed = pq.read_table(table_path(awkward, "rating_feed"))
    feed_dir = Path(table_path(str(data_dir), "rating_feed"))
    feed_dir.mkdir(parents=True)
    for table in ("ratings", "holdout_ratings", "movies"):
        shutil.copy(table_path(awkward, table), data_dir)

    def assert_matches_full_recompute(reference_dir):
        effects_df = loading.refresh_movie_sums(spark, str(data_dir), out.folder)
        assert_matches_sql(
            effects_df, str(reference_dir), loading.REFRESH_MOVIE_SUMS_SQL
        )

    pq.write_table(feed[:300], feed_dir / "a.parquet")
    assert_matches_full_recompute(data_dir)
    pq.write_table(feed[300:], feed_dir / "b.parquet")
    assert_matches_full_recompute(awkward)
    os.utime(feed_dir / "a.parquet")
    pq.write_table(feed[100:400], feed_dir / "sent again.parquet")
    assert_matches_full_recompute(awkward)


def test_upserting_one_rating_writes_one_row(spark, awkward, out):
    [history_df] = read_tables(spark, awkward, "ratings")
    n_before = maintenance.read_ratings(
        maintenance.store_current_ratings(history_df, out)
    ).count()
    version = maintenance.upsert_ratings(
        create_dataframe(spark, [(9001, 9001, 2.0, 5)], "ratings"), out
    )
    assert sum(map(version.count, version.tables)) == 1
    ratings_df = maintenance.read_ratings(version)
    assert_rows_equal(
        ratings_df.filter("outcome != 'unchanged'"), [(9001, 9001, 2.0, 5, "updated")]
    )
    assert ratings_df.count() == n_before


def test_ingest_catalog_rejects_lines_without_valid_id(spark, out):
    lines = [(1, "f", "7::A::x"), (2, "f", "id::title"), (3, "g", ""), (4, "g", "08")]
    version = ingest.ingest_catalog(
        create_dataframe(spark, lines, "catalog_lines"), out
    )
    expected_entries = [(*lines[0], "7", 7, "A", "x"), (*lines[3], "08", 8, "", "")]
    expected_rejects = [
        (*lines[1], "id", None, "title", ""),
        (*lines[2], "", None, "", ""),
    ]
    assert_rows_equal(version.read("entries"), expected_entries)
    assert_rows_equal(version.read("rejected_lines"), expected_rejects)


def test_predictions_match_across_release_formats(spark, small, out, tmp_path):
    members = {
        name: "\n".join(read_pandas_table(small, table).line_text)
        for name, table in {
            "ratings.dat": "rating_lines",
            "movies.dat": "catalog_lines",
        }.items()
    }
    for name, content in members.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "all.zip").write_bytes(build_zip(*members.items()))
    paths = [str(tmp_path / name) for name in members]
    ingest.ingest_release(
        *(read_lines(spark, path) for path in paths), out / "ingested"
    )
    releases = {
        "text": TextRelease(*paths),
        "tables": StoredRelease((out / "ingested").folder),
        "zipped": ZippedRelease(str(tmp_path / "all.zip")),
    }
    options = study.StudyOptions(share=0.2, penalties=[7, 3], weightings=["per_rating"])
    reference_df, *other_dfs = (
        read_submission(study.predict(release, out / name, options)["per_rating"])
        for name, release in releases.items()
    )
    for other_df in other_dfs:
        assert_rows_equal(other_df, collect_tuples(reference_df))

    splits = RatingSets.from_split((out / "text" / "split").current())
    splits_dir = write_splits_to_data_dir(
        replace(splits, movies=splits.movies.limit(0)), tmp_path / "sets"
    )
    sql = tuning.FINAL_MODEL_PREDICTIONS_SQL.replace("range(41)", "(VALUES (12), (28))")
    assert_matches_sql(reference_df.drop("rated_at"), splits_dir, sql)


def test_registry_reverts_to_history_model_when_later_candidate_is_rejected(
    spark, out, tmp_path
):
    history = [
        (user, movie, 3.0, 1)
        for user in range(6)
        for movie in range(3)
        if user or movie
    ]
    tables = {"ratings": history, "holdout_ratings": [(0, 0, 5.0, 3)], "movies": []}
    feed, served_versions = [], []
    for rated_at, rating in enumerate([5.0, 1.0], 2):
        feed += [
            (10 * rated_at + user, user, 0, rating, rated_at, None)
            for user in range(1, 6)
        ]
        data_dir = write_tables(tmp_path / "data", tables | {"rating_feed": feed})
        tuning.retrain_and_promote(spark, data_dir, out.folder)
        served_versions.append(ModelRegistry(out).serving())
    assert served_versions == [
        (out / "candidate").version(1),
        (out / "current").version(2),
    ]

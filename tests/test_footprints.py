"""Tests for job shuffle volume, writes and task memory with many users and few ratings per user."""

import random
import re

import pytest

from halfstar.jobs.maintenance import store_current_ratings
from halfstar.models.classifier import fit_liked_model
from halfstar.models.effects import TrainingSet
from halfstar.models.joint import multiply
from halfstar.models.segments import segment_users
from halfstar.models.sweeps import GridFit
from halfstar.operators.describe import user_profile
from halfstar.plans.blocks import blocked
from halfstar.queries import exploration, loading, modelling, preparation, tuning
from halfstar.sources.tables import USER_MOVIE_KEY, read_table, read_tables
from tests.support import assert_matches_sql, write_tables
from tests.test_plans import (
    measure_bytes_shuffled,
    measure_peak_memory,
    get_query_plan,
    measure_rows_shuffled,
    measure_max_stage_tasks,
)

N_ROWS, N_USERS = 24_000, 6000


@pytest.fixture(scope="module")
def sparse(tmp_path_factory) -> str:
    randrange = random.Random(1).randrange
    ratings = [
        (n % N_USERS, randrange(30), 0.5 + randrange(10) / 2, randrange(10**7))
        for n in range(N_ROWS)
    ]
    holdout = [(user, movie + 1, *rest) for user, movie, *rest in ratings[:500]]
    movies = [
        (n, f"Movie {n} ({1990 + n})", "Caper|Saga" if n % 2 else "Saga")
        for n in range(25)
    ]
    tables = {
        "ratings": ratings,
        "holdout_ratings": holdout,
        "movies": movies,
        "rating_feed": [],
    }
    return write_tables(tmp_path_factory.mktemp("sparse"), tables)


@pytest.fixture
def small_tasks(monkeypatch, tmp_path) -> str:
    """Write a skewed dataset where one user, movie and timestamp each exceed the task row limit."""
    monkeypatch.setattr("halfstar.plans.grouping.MAX_TASK_ROWS", 100)
    randrange = random.Random(2).randrange
    ratings = [
        (
            max(randrange(60), 20),
            max(randrange(30), 10),
            0.5 + randrange(10) / 2,
            max(randrange(90), 30) * 50_000,
        )
        for _ in range(700)
    ]
    movies = [
        (n, f"Movie {n} ({1990 + n})", "Caper|Saga" if n % 2 else "Saga")
        for n in range(25)
    ]
    tables = {
        "ratings": ratings[100:],
        "holdout_ratings": ratings[:100],
        "movies": movies,
    }
    return write_tables(tmp_path / "skewed", tables | {"rating_feed": []})


def assert_tasks_scale_with_rows(spark, monkeypatch, action):
    monkeypatch.setattr("halfstar.plans.grouping.MAX_TASK_ROWS", N_ROWS // 20)
    assert measure_max_stage_tasks(spark, action) >= 20


def test_cross_validation_avoids_shuffling_sums_per_reg_param(spark, sparse):
    shuffle_bytes = measure_bytes_shuffled(
        spark, lambda: tuning.cross_validated_penalty(spark, sparse).collect()
    )
    assert shuffle_bytes < 80 * N_ROWS


def test_cross_validation_matches_sql_with_user_skew(spark, small_tasks):
    result_df = tuning.cross_validated_penalty(spark, small_tasks)
    assert_matches_sql(result_df, small_tasks, tuning.CROSS_VALIDATED_PENALTY_SQL)


def test_joint_fit_step_avoids_shuffling_per_user_rows(spark, sparse):
    ratings_df = read_table(spark, sparse, "ratings").selectExpr(
        *USER_MOVIE_KEY, "1 AS weight"
    )
    direction_df = spark.range(30).selectExpr("id AS movie_id", "sin(id) AS p")
    with blocked(ratings_df, USER_MOVIE_KEY) as table:
        assert (
            measure_rows_shuffled(spark, multiply(table, 5.0, direction_df).collect)
            < N_USERS / 4
        )


def test_replay_shuffles_each_rating_at_most_three_times(spark, sparse):
    assert (
        measure_rows_shuffled(
            spark, lambda: modelling.replay_rating_history(spark, sparse)
        )
        < 4 * N_ROWS
    )


def test_replay_matches_sql_with_user_movie_and_timestamp_skew(spark, small_tasks):
    result_df = modelling.replay_rating_history(spark, small_tasks)
    assert_matches_sql(result_df, small_tasks, modelling.REPLAY_RATING_HISTORY_SQL)


def test_materialized_grid_fit_avoids_shuffling_sums_per_reg_param(spark, sparse):
    training = TrainingSet.of(read_table(spark, sparse, "ratings"))
    assert (
        measure_bytes_shuffled(spark, lambda: GridFit.of(training).materialized())
        < 40 * N_ROWS
    )


def test_holdout_join_avoids_shuffling_materialized_sums(spark, sparse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings_df, holdout_df = read_tables(spark, sparse, "ratings", "holdout_ratings")
    fit = GridFit.of(TrainingSet.of(ratings_df)).materialized()
    assert (
        measure_rows_shuffled(spark, lambda: fit.validation(holdout_df).collect())
        < N_USERS / 2
    )


def test_leaderboard_matches_sql_with_user_skew_in_train_and_holdout(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr("halfstar.plans.grouping.MAX_TASK_ROWS", 25)
    result_df = tuning.model_leaderboard(spark, small_tasks)
    assert_matches_sql(result_df, small_tasks, tuning.MODEL_LEADERBOARD_SQL)


def test_sweep_avoids_shuffling_sums_per_reg_param(spark, sparse):
    shuffle_bytes = measure_bytes_shuffled(
        spark, lambda: tuning.best_penalties(spark, sparse).collect()
    )
    assert shuffle_bytes < 80 * N_ROWS


def test_sweep_matches_sql_with_user_skew(spark, small_tasks):
    result_df = tuning.sweep_movie_user_penalty(spark, small_tasks)
    assert_matches_sql(result_df, small_tasks, tuning.SWEEP_MOVIE_USER_PENALTY_SQL)


@pytest.mark.parametrize(
    "name", ["enrich_ratings", "tidy_ratings", "missing_value_audit"]
)
def test_catalog_join_does_not_sort_ratings(spark, sparse, configure, capsys, name):
    query = getattr(preparation, name)
    assert "BroadcastHashJoin" in get_query_plan(query(spark, sparse), capsys)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Sort" not in get_query_plan(query(spark, sparse), capsys)


def test_snapshot_write_does_not_buffer_ratings(spark, sparse, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hash_join_peak = measure_peak_memory(
        spark, lambda: loading.snapshot_round_trip(spark, sparse)
    )
    monkeypatch.setattr("halfstar.plans.joins.MAX_HASHED_BYTES", 1)
    assert (
        hash_join_peak
        < measure_peak_memory(spark, lambda: loading.snapshot_round_trip(spark, sparse))
        / 4
    )


def test_falls_back_to_sort_merge_join_above_hash_size_limit(
    spark, sparse, configure, capsys, monkeypatch
):
    monkeypatch.setattr("halfstar.plans.joins.MAX_HASHED_BYTES", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "SortMergeJoin" in get_query_plan(
        preparation.enrich_ratings(spark, sparse), capsys
    )


def test_user_segmentation_has_bounded_task_size(spark, sparse, monkeypatch):
    tables = read_tables(spark, sparse, "ratings", "movies")
    assert_tasks_scale_with_rows(
        spark, monkeypatch, lambda: segment_users(*tables, k=1)
    )


def test_user_profile_rebalances_before_partial_aggregation(spark, sparse, capsys):
    plan = get_query_plan(
        user_profile(*read_tables(spark, sparse, "ratings", "movies")), capsys
    )
    assert re.search(r"partial_count[^\n]*\n.*REBALANCE.*Join", plan, re.DOTALL)


def test_liked_pair_aggregation_has_bounded_task_size(spark, sparse, monkeypatch):
    liked_df = read_table(spark, sparse, "ratings").selectExpr(
        *USER_MOVIE_KEY, "5D AS rating"
    )
    assert_tasks_scale_with_rows(spark, monkeypatch, lambda: fit_liked_model(liked_df))


def test_retraining_avoids_shuffling_sums_per_reg_param(spark, sparse):
    assert (
        measure_bytes_shuffled(spark, lambda: tuning.retrain_and_promote(spark, sparse))
        < 130 * N_ROWS
    )


def test_active_user_query_has_bounded_task_size(spark, sparse, monkeypatch):
    query = exploration.active_user_means
    assert_tasks_scale_with_rows(
        spark, monkeypatch, lambda: query(spark, sparse).collect()
    )


def test_yearly_viewer_count_has_bounded_task_size(spark, sparse, monkeypatch):
    query = exploration.ratings_by_premiere_and_year
    assert_tasks_scale_with_rows(
        spark, monkeypatch, lambda: query(spark, sparse).collect()
    )


def test_current_rating_selection_has_bounded_task_size(
    spark, sparse, out, monkeypatch
):
    history_df = read_table(spark, sparse, "ratings")
    assert_tasks_scale_with_rows(
        spark, monkeypatch, lambda: store_current_ratings(history_df, out)
    )

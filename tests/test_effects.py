"""Tests for the additive models on twelve ratings, with effects hand-computed as fractions."""

import pytest

from halfstar.jobs.selection import ModelSelection
from halfstar.jobs.snapshots import RatingSets
from halfstar.models.effects import TrainingSet
from halfstar.models.sweeps import (
    MOVIE_USER,
    select_best_scores,
    sweep_reg_params,
    sweep_reg_param_pairs,
)
from halfstar.operators.describe import most_rated, movie_profile
from tests.support import assert_rows_equal, collect_tuples, write_tables

MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta (Redux) (2001)", "Drama"),
    (3, "Alpha (2005)", "Action|Drama|Sci-Fi"),
    (4, "Gamma (1999)", None),
]
TRAIN = [
    *((1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0)),
    *((3, 2, 3.5), (3, 3, 1.5), (3, 4, 5.0), (4, 1, 4.5)),
]
HOLDOUT = [(1, 3, 2.5), (2, 2, 3.0), (3, 1, 4.0), (4, 4, 3.5)]


@pytest.fixture(scope="module")
def sets(spark, tmp_path_factory):
    tables = {
        "ratings": [(*row, 0) for row in TRAIN],
        "holdout_ratings": [(*row, 0) for row in HOLDOUT],
        "movies": MOVIES,
    }
    return RatingSets.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("by-hand"), tables)
    )


def test_effects_weighted_by_genre_count(sets):
    training = TrainingSet.of(sets.train, sets.movies)
    model = training.fit()
    assert (model.mu, model.n) == (pytest.approx(49 / 15), 15)
    assert_rows_equal(
        model.movies.drop("n_i"), enumerate([37 / 30, -1 / 60, -91 / 60, 26 / 15], 1)
    )
    assert_rows_equal(
        model.users.drop("n_u"), enumerate([1 / 4, -1 / 20, -1 / 10, 0.0], 1)
    )
    expected_genre_effects = {
        "Action": -1 / 100,
        "Comedy": -1 / 15,
        "Drama": 0.0,
        "Sci-Fi": 3 / 40,
        "(no genres listed)": 1 / 10,
    }
    assert_rows_equal(
        training.genre_effects(model).drop("n_g"), expected_genre_effects.items()
    )


def test_unweighted_effects(sets):
    model = TrainingSet.of(sets.train).fit()
    assert (model.mu, model.n) == (57 / 16, 8)
    assert_rows_equal(
        model.movies.drop("n_i"), enumerate([15 / 16, -5 / 16, -29 / 16, 23 / 16], 1)
    )
    assert_rows_equal(model.users.drop("n_u"), enumerate([1 / 8, -1 / 8, 0.0, 0.0], 1))


@pytest.mark.parametrize(
    ("by_genre", "expected"),
    [
        (True, [("movie", 5.25, 0.111728), ("movie_user", 3.5, 0.140246)]),
        (False, [("movie", 2.5, 0.344548), ("movie_user", 2.5, 0.370502)]),
    ],
)
def test_selects_best_reg_params(sets, by_genre, expected):
    scores_df = sweep_reg_params(
        TrainingSet.of(sets.train, sets.movies if by_genre else None), sets.holdout
    )
    assert_rows_equal(
        select_best_scores(scores_df).selectExpr("model", "lam", "round(rmse, 6)"),
        expected,
    )


def test_equal_reg_param_pairs_match_single_param_sweep(sets):
    training = TrainingSet.of(sets.train, sets.movies)
    grid = [0, 1e-05, 2.5, 100]
    diagonal_df = sweep_reg_param_pairs(training, sets.holdout, grid).filter(
        "lam_movie = lam_user"
    )
    single_param_df = sweep_reg_params(
        training, sets.holdout, [MOVIE_USER], grid
    ).select("lam", "rmse")
    assert_rows_equal(diagonal_df.drop("lam_user"), collect_tuples(single_param_df))


def test_leaderboard(sets, out):
    leaderboard_df = ModelSelection(sets, out).leaderboard().read("leaderboard")
    assert_rows_equal(
        leaderboard_df.selectExpr("method", "lam", "round(rmse, 6)"),
        [
            ("Simple model RMSE", 0.0, 0.650763),
            ("Movie Effect Model", 0.0, 0.801784),
            ("Movie + User Effects Model", 0.0, 0.692820),
            ("Movie + User + Genre Effects Model", 0.0, 0.712534),
            ("Regularized Movie + User Effect Model", 3.5, 0.140246),
        ],
    )


def test_remakes_are_grouped_by_title_but_not_by_id(sets):
    profile_df = movie_profile(sets.train, sets.movies)
    assert_rows_equal(
        most_rated(profile_df),
        [(1, "Alpha", 5), (2, "Beta (Redux)", 2), (3, "Gamma", 1)],
    )
    assert_rows_equal(most_rated(profile_df, "movie_id", 2), [(1, 1, 3), (2, 2, 2)])

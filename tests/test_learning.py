"""Validate iteratively fitted models against NumPy references or held-out ratings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.models import segments, solver
from halfstar.models.bootstrap import bootstrap_rmse_intervals
from halfstar.models.classifier import LikedModel, fit_liked_model
from halfstar.models.effects import TrainingSet
from halfstar.models.segments import segment_users
from halfstar.queries import modelling
from halfstar.sources.tables import USER_MOVIE_KEY, read_table, read_tables
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    read_pandas_table,
    load_valid_ratings,
    compute_regularized_effects,
    collect_tuples,
    load_validation_rows,
)


def split_parameters_by_kind(parameters):
    table = parameters.toArrow().to_pandas()
    return [
        table[table.kind == kind].set_index("entity_id") for kind in ("movie", "user")
    ]


def root_mean_square(errors):
    return np.sqrt(np.mean(errors**2))


def test_joint_effects_are_coordinate_wise_optimal(spark, data_dir, out):
    movies, users = split_parameters_by_kind(
        modelling.joint_penalized_effects(spark, data_dir, out.folder)
    )
    train = load_valid_ratings(data_dir)
    deviation = train.rating - np.average(train.rating, weights=train.weight)
    for fitted, key, other_effects in [
        (movies, train.movie_id, train.user_id.map(users.effect)),
        (users, train.user_id, train.movie_id.map(movies.effect)),
    ]:
        n = train.weight.groupby(key).sum()
        optimal_effects = (train.weight * (deviation - other_effects)).groupby(
            key
        ).sum() / (n + 5)
        assert fitted.n.to_dict() == n.to_dict()
        assert (fitted.effect - optimal_effects).abs().max() < 1e-3
    assert out.current().details["converged"]


def test_stalled_joint_fit_is_not_published(spark, small, out, monkeypatch):
    monkeypatch.setattr(solver, "PATIENCE", 0)
    with pytest.raises(DataCheckError, match="stalled"):
        modelling.joint_penalized_effects(spark, small, out.folder)
    assert out.latest() is None


def test_genre_regression_matches_row_level_ridge(spark, data_dir, out):
    train = load_valid_ratings(data_dir)
    genres = sorted(set(train.labels.explode()))
    x = np.array(
        [[1, *(genre in labels for genre in genres)] for labels in train.labels], float
    )
    coefs = np.linalg.solve(
        x.T @ x + np.diag([0] + [5] * len(genres)), x.T @ train.rating
    )

    terms = [("intercept", ""), *(("genre", genre) for genre in genres)]
    actual = collect_tuples(modelling.genre_regression(spark, data_dir, out.folder))
    assert {row[:2]: row[2] for row in actual} == dict(zip(terms, x.sum(axis=0)))
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        dict(zip(terms, coefs)), abs=1e-6
    )

    movies = read_pandas_table(data_dir, "movies").fillna(
        {"genres": "(no genres listed)"}
    )
    unrated = movies[~movies.movie_id.isin(train.movie_id)]
    expected = {
        movie_id: coefs @ [1, *(genre in labels.split("|") for genre in genres)]
        for movie_id, labels in zip(unrated.movie_id, unrated.genres)
    }
    assert dict(
        collect_tuples(out.current().read("unrated_predictions"))
    ) == pytest.approx(expected)


def test_factors_reduce_training_and_validation_rmse(spark, medium, out):
    movies, users = split_parameters_by_kind(
        modelling.residual_factor_model(spark, medium, out.folder)
    )
    mu, b_i, b_u = compute_regularized_effects(load_valid_ratings(medium))
    assert movies.effect.to_dict() == pytest.approx(b_i.to_dict(), abs=1e-9)
    assert users.effect.to_dict() == pytest.approx(b_u.to_dict(), abs=1e-9)

    def compute_scores(rows):
        errors = rows.rating - mu - rows.movie_id.map(b_i) - rows.user_id.map(b_u)
        p = np.stack(rows.user_id.map(users.factors))
        q = np.stack(rows.movie_id.map(movies.factors))
        return (
            len(rows),
            root_mean_square(errors),
            root_mean_square(errors - (p * q).sum(axis=1)),
        )

    for rows in (load_valid_ratings(medium), load_validation_rows(medium)):
        _, baseline_rmse, factor_rmse = compute_scores(rows)
        assert factor_rmse < 0.98 * baseline_rmse
    assert_rows_equal(
        out.current().read("validation_score"),
        [compute_scores(load_validation_rows(medium))],
    )


def test_classifier_beats_movie_baseline_and_is_reproducible(spark, data_dir, out):
    predictions = modelling.liked_rating_classifier(spark, data_dir, out.folder)
    actual = predictions.toPandas()
    train = load_valid_ratings(data_dir)
    rows = load_validation_rows(data_dir).merge(
        actual, how="outer", on=list(USER_MOVIE_KEY), validate="m:1"
    )
    assert len(rows) == len(load_validation_rows(data_dir))
    assert rows.p_liked.between(0, 1, inclusive="neither").all()

    liked = (train.rating >= 4).groupby(train.movie_id)
    baseline = (liked.sum() + 5 * (train.rating >= 4).mean()) / (liked.count() + 5)
    model_loss, baseline_loss = (
        -np.log(np.where(rows.rating >= 4, p, 1 - p)).mean()
        for p in (rows.p_liked, rows.movie_id.map(baseline))
    )
    assert model_loss < baseline_loss
    holdout = read_table(spark, data_dir, "holdout_ratings")
    stored = out.current()
    for score in (
        stored.read("validation_score"),
        LikedModel.load(stored).score(holdout),
    ):
        assert_rows_equal(score, [(len(rows), model_loss, baseline_loss)])

    refitted = fit_liked_model(read_table(spark, data_dir, "ratings").repartition(3))
    refitted_predictions = refitted.predict(
        predictions.withColumnRenamed("p_liked", "before")
    )
    assert (
        refitted_predictions.agg(F.expr("max(abs(p_liked - before))")).first()[0] < 1e-7
    )


def test_duplicate_ratings_affect_only_their_user_movie_pair(spark, small):
    ratings = read_table(spark, small, "ratings")
    duplicates = create_dataframe(spark, [(-1, -1, 5.0, 0)] * 5000, "ratings")
    base_model = fit_liked_model(ratings.union(duplicates.limit(1)))
    dup_model = fit_liked_model(ratings.union(duplicates))
    assert dup_model.weights == base_model.weights
    assert dup_model.predict(duplicates).first().p_liked > 0.99


def test_classifier_returns_valid_probabilities_when_all_labels_are_positive(spark):
    ratings = create_dataframe(spark, [(1, 1, 5.0, 0), (2, 1, 4.0, 0)], "ratings")
    assert all(
        0.99 < row.p_liked < 1
        for row in fit_liked_model(ratings).predict(ratings).collect()
    )


def test_users_lie_nearest_to_their_own_segment(spark, data_dir, out):
    assignments = modelling.user_taste_clusters(spark, data_dir, out.folder).toPandas()
    assignments = assignments.set_index("user_id").sort_index()
    rows = load_valid_ratings(data_dir).explode("labels", ignore_index=True)
    centered_ratings = rows.rating - rows.groupby("user_id").rating.transform("mean")
    by_user_genre = centered_ratings.groupby([rows.user_id, rows.labels])
    profiles = (by_user_genre.sum() / (by_user_genre.count() + 5)).unstack(fill_value=0)
    centroids = profiles.groupby(assignments.segment).mean()

    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (
        assignments.n_movies.to_dict()
        == rows.groupby("user_id").movie_id.nunique().to_dict()
    )
    distances = pd.DataFrame(
        {n: ((profiles - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
    )
    misassignment_rate = (distances.idxmin(axis=1) != assignments.segment).mean()
    assert out.current().details["misplaced_share"] == pytest.approx(misassignment_rate)
    assert misassignment_rate <= 0.02

    assert_rows_equal(
        out.current().read("sizes"), assignments.segment.value_counts().items()
    )
    for segment, genre, mean in collect_tuples(out.current().read("profiles")):
        assert mean == pytest.approx(centroids.loc[segment, genre], abs=1e-9)


def test_clustering_recovers_from_poor_initialization(spark, awkward, out, monkeypatch):
    monkeypatch.setattr(segments, "STARTING_ITERATIONS", 0)
    test_users_lie_nearest_to_their_own_segment(spark, awkward, out)


def test_six_distinct_profiles_produce_six_segments(spark):
    movies = create_dataframe(spark, [(1, None, "a"), (2, None, "b")], "movies")
    rating_values = [3.0] * 200 + [3.001, 3.002, 3.003, 3.004, 5.0]
    rows = [
        row
        for u, r in enumerate(rating_values)
        for row in ((u, 1, 3.0, 0), (u, 2, r, 0))
    ]
    sizes = segment_users(create_dataframe(spark, rows, "ratings"), movies).sizes
    assert sorted(row.n_users for row in sizes.collect()) == [1, 1, 1, 1, 1, 200]


def test_bootstrap_intervals_agree_with_the_normal_approximation(spark, data_dir):
    actual = collect_tuples(modelling.bootstrap_rmse_interval(spark, data_dir))
    mu, b_i, b_u = compute_regularized_effects(load_valid_ratings(data_dir))
    rows = load_validation_rows(data_dir)
    errors = {"mean": rows.rating - mu}
    errors["movie"] = errors["mean"] - rows.movie_id.map(b_i)
    errors["movie_user"] = errors["movie"] - rows.user_id.map(b_u)

    assert [row[0] for row in actual] == list(errors)
    for model, n, rmse, lo, hi in actual:
        assert (n, rmse) == (len(rows), pytest.approx(root_mean_square(errors[model])))
        half_width = 1.96 * (errors[model] ** 2).std() / (2 * rmse * np.sqrt(n))
        assert (rmse - lo, hi - rmse) == pytest.approx(
            (half_width, half_width), rel=0.3
        )

    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    shuffled = holdout.orderBy(F.rand(3)).repartition(5)
    assert_rows_equal(
        bootstrap_rmse_intervals(TrainingSet.of(ratings).fit(5.0), shuffled), actual
    )

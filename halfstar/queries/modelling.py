"""Queries for fitting rating models and analyzing their errors."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import training as jobs
from halfstar.models import diagnostics
from halfstar.models.bootstrap import bootstrap_rmse_intervals
from halfstar.models.effects import (
    DEFAULT_REG_PARAM,
    EffectsModel,
    TrainingSet,
    predict_baselines,
)
from halfstar.models.factors import FactorModel
from halfstar.models.replay import replay
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.queries.common import (
    UNREGULARIZED_FIT_CTES,
    REGULARIZED_FIT_CTES,
    build_histogram_sql,
    build_effects_ctes,
    open_output_store,
    read_ratings_and_movies,
    build_sql,
    load_training_set,
)
from halfstar.sources.tables import read_table, read_tables

GENRE_FIT = """
genre_fit AS (
    SELECT genre, count(*) AS n_g, avg(rating - mu - b_i - b_u) AS b_g
    FROM train JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id, lam)
    WHERE lam = 0 GROUP BY genre
)"""
_BOTH_ENDS = """
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY sign * round(b_i, 9), movie_id)::INT AS place,
       movie_id, title, {columns}
FROM {effects} LEFT JOIN catalog USING (movie_id),
     (VALUES ('best', -1), ('worst', 1)) AS s(side, sign)
QUALIFY place <= 10
"""


def _load_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_training_set(spark, data_dir).validation(
        read_table(spark, data_dir, "holdout_ratings")
    )


def model_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model that always predicts the mean training rating."""
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return diagnostics.score_mean_model(load_training_set(spark, data_dir), holdout)


MODEL_GLOBAL_MEAN_SQL = build_sql(
    """
    SELECT n AS n_train, (SELECT count(*) FROM validation) AS n_validation, mu,
           (SELECT sqrt(avg((rating - mu) ^ 2)) FROM validation) AS rmse
    FROM mean
    """,
    UNREGULARIZED_FIT_CTES,
)


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's effect: its mean rating minus the global mean."""
    return load_training_set(spark, data_dir).movie_effects()


MOVIE_EFFECTS_SQL = build_sql(
    "SELECT movie_id, n_i, b_i FROM movie_fit", UNREGULARIZED_FIT_CTES
)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's effect: the mean residual after removing movie effects."""
    return load_training_set(spark, data_dir).user_effects()


USER_EFFECTS_SQL = build_sql(
    "SELECT user_id, n_u, b_u FROM user_fit", UNREGULARIZED_FIT_CTES
)


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's effect: the mean residual after removing movie and user effects."""
    training_set = load_training_set(spark, data_dir)
    return training_set.genre_effects(training_set.fit())


GENRE_EFFECTS_SQL = build_sql("FROM genre_fit", UNREGULARIZED_FIT_CTES, GENRE_FIT)


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the unregularized movie effects."""
    return diagnostics.movie_effect_histogram(load_training_set(spark, data_dir))


MOVIE_EFFECT_HISTOGRAM_SQL = build_histogram_sql(
    "SELECT b_i AS x FROM movie_fit", "n_movies", UNREGULARIZED_FIT_CTES
)


def plain_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three unregularized models' predictions for each validation rating and genre."""
    training_set = load_training_set(spark, data_dir)
    model = training_set.fit().materialized()
    validation = training_set.validation(read_table(spark, data_dir, "holdout_ratings"))
    return predict_baselines(
        validation, model, materialize(training_set.genre_effects(model))
    )


PLAIN_MODEL_PREDICTIONS_SQL = build_sql(
    """
    SELECT user_id, movie_id, genre, rating, mu + b_i AS pred_movie,
           mu + b_i + b_u AS pred_movie_user, mu + b_i + b_u + b_g AS pred_movie_user_genre
    FROM validation
    JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id) JOIN genre_fit USING (genre)
    """,
    UNREGULARIZED_FIT_CTES,
    GENRE_FIT,
)


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten validation rows with the movie-only model's largest absolute residuals."""
    movies = read_table(spark, data_dir, "movies")
    return diagnostics.largest_residuals(_load_validation_set(spark, data_dir), movies)


LARGEST_RESIDUALS_SQL = build_sql(
    """
    SELECT row_number() OVER (
               ORDER BY round(abs(rating - mu - b_i), 9) DESC, user_id, movie_id, genre, rating
           )::INT AS place,
           user_id, movie_id, genre, title, rating - mu - b_i AS residual
    FROM validation JOIN movie_fit USING (movie_id) QUALIFY place <= 10
    """,
    UNREGULARIZED_FIT_CTES,
)


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten movies by unregularized effect."""
    movies = read_table(spark, data_dir, "movies")
    return diagnostics.top_and_bottom_movies(
        movie_effects(spark, data_dir).drop("n_i"), movies
    )


BEST_AND_WORST_MOVIES_SQL = build_sql(
    _BOTH_ENDS.format(columns="b_i", effects="movie_fit"), UNREGULARIZED_FIT_CTES
)


def best_and_worst_with_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten validation movies by effect, with validation row counts."""
    support = diagnostics.validation_support(_load_validation_set(spark, data_dir))
    return diagnostics.top_and_bottom_movies(
        support, read_table(spark, data_dir, "movies")
    )


BEST_AND_WORST_WITH_SUPPORT_SQL = build_sql(
    _BOTH_ENDS.format(
        columns="b_i, n", effects="movie_fit JOIN support USING (movie_id)"
    ),
    UNREGULARIZED_FIT_CTES,
    "support AS (SELECT movie_id, count(*) AS n FROM validation GROUP BY movie_id)",
)


def holdout_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie-and-user model per genre on the holdout, including cold-start rows."""
    holdout, movies = read_tables(spark, data_dir, "holdout_ratings", "movies")
    return diagnostics.error_by_genre(
        load_training_set(spark, data_dir).fit(), holdout, movies
    )


HOLDOUT_ERROR_BY_GENRE_SQL = build_sql(
    """
    SELECT genre, count(*) AS n_rows, count(*) - count(b_i + b_u) AS n_missing,
           sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse_known,
           CASE WHEN n_missing = 0 THEN rmse_known END AS rmse
    FROM holdout LEFT JOIN movie_fit USING (movie_id) LEFT JOIN user_fit USING (user_id)
    GROUP BY genre
    """,
    UNREGULARIZED_FIT_CTES,
)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie model's RMSE with and without regularization, bucketed by rating count."""
    return diagnostics.error_by_support(_load_validation_set(spark, data_dir))


ERROR_BY_SUPPORT_SQL = build_sql(
    """
    SELECT (2 ^ floor(log2(n_i)))::BIGINT AS support_from, count(DISTINCT movie_id) AS n_movies,
           count(*) AS n_rows, sqrt(avg((rating - mu - b_i) ^ 2)) AS rmse_plain,
           sqrt(avg((rating - mu - b_i * n_i / (n_i + 5)) ^ 2)) AS rmse_shrunk
    FROM validation JOIN movie_fit USING (movie_id) GROUP BY 1
    """,
    UNREGULARIZED_FIT_CTES,
)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a regularized model, then score holdout user-movie pairs using only the saved model."""
    store = open_output_store(spark, out_dir, "scoring")
    jobs.train_effects(*read_ratings_and_movies(spark, data_dir), store / "model")
    pairs = read_table(spark, data_dir, "holdout_ratings")
    return jobs.score_pairs(pairs, store / "model", store / "scored").read(
        "predictions"
    )


SCORE_WITH_SAVED_MODEL_SQL = build_sql(
    """
    SELECT user_id, movie_id, b_u IS NOT NULL AS known_user, b_i IS NOT NULL AS known_movie,
           mean.mu + b_i + b_u AS pred,
           mean.mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS pred_fallback
    FROM (SELECT DISTINCT user_id, movie_id FROM holdout_ratings)
    LEFT JOIN movie_fit USING (movie_id) LEFT JOIN user_fit USING (user_id), mean
    """,
    REGULARIZED_FIT_CTES,
)


def score_with_genre_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save movie, user and genre effects, then score holdout pairs using only the saved effects."""
    store = open_output_store(spark, out_dir, "scoring")
    ratings, pairs, movies = read_tables(
        spark, data_dir, "ratings", "holdout_ratings", "movies"
    )
    jobs.train_genre_effects(ratings, movies, store / "model")
    return jobs.score_pairs(pairs, store / "model", store / "scored", movies).read(
        "predictions"
    )


SCORE_WITH_GENRE_MODEL_SQL = build_sql(
    """
    SELECT user_id, movie_id, genre, b_u IS NOT NULL AS known_user, b_i IS NOT NULL AS known_movie,
           b_g IS NOT NULL AS known_genre, mean.mu + b_i + b_u + b_g AS pred,
           mean.mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) AS pred_fallback
    FROM (SELECT DISTINCT user_id, movie_id, genre FROM exploded WHERE split_name = 'validation')
    LEFT JOIN movie_fit USING (movie_id) LEFT JOIN user_fit USING (user_id)
    LEFT JOIN genre_fit USING (genre), mean
    """,
    UNREGULARIZED_FIT_CTES,
    GENRE_FIT,
)


def neighbour_model_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return validation predictions adjusted by item-based collaborative filtering."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    store = open_output_store(spark, out_dir, "neighbour-model")
    return jobs.score_with_neighbours(ratings, holdout, store).read("predictions")


NEIGHBOUR_MODEL_PREDICTIONS_SQL = build_sql(
    """
    SELECT user_id, movie_id, count(similarity)::INT AS n_neighbours, base,
           base + coalesce(sum(similarity * residual) / (sum(similarity) + 0.5), 0) AS pred
    FROM wanted LEFT JOIN nearest USING (user_id, movie_id) GROUP BY user_id, movie_id, base
    """,
    build_effects_ctes("(SELECT 5::DOUBLE AS lam)", "(FROM tidy WHERE on_scale)"),
    """cells AS (
        SELECT split_name, user_id, movie_id, mu + b_i + b_u AS base, avg(rating) - base AS residual
        FROM both_sets JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id)
        WHERE rating BETWEEN 0.5 AND 5 GROUP BY 1, 2, 3, 4
    ),
    residuals AS (FROM cells WHERE split_name = 'train'),
    wanted AS (SELECT user_id, movie_id, base FROM cells WHERE split_name = 'validation'),
    similarities AS (
        SELECT x.movie_id, y.movie_id AS neighbour_id,
               sum(x.residual * y.residual)
                   / (sqrt(sum(x.residual ^ 2) * sum(y.residual ^ 2)) + 100) AS similarity
        FROM residuals AS x JOIN residuals AS y USING (user_id) WHERE x.movie_id <> y.movie_id
        GROUP BY 1, 2 HAVING round(similarity, 9) > 0
    ),
    nearest AS (
        SELECT w.user_id, w.movie_id, similarity, residual
        FROM wanted AS w JOIN residuals AS r USING (user_id)
        JOIN similarities AS s ON s.movie_id = w.movie_id AND s.neighbour_id = r.movie_id
        QUALIFY row_number() OVER (
            PARTITION BY w.user_id, w.movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
        ) <= 20
    )""",
)


@scratch_scope()
def replay_rating_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return a point-in-time prediction for each rating, using only earlier ratings."""
    tables = {"predictions": replay(read_table(spark, data_dir, "ratings"))}
    return (
        open_output_store(spark, out_dir, "replay").publish(tables).read("predictions")
    )


_PAST = "ORDER BY rated_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"
REPLAY_RATING_HISTORY_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, n_i, count(rating) OVER own AS n_u, mu, pred_movie,
       pred_movie + coalesce(sum(rating - pred_movie) OVER own, 0) / (n_u + 5) AS pred
FROM (
    SELECT *, count(rating) OVER movie AS n_i, coalesce(avg(rating) OVER ({_PAST}), 3.5) AS mu,
           mu + (coalesce(sum(rating) OVER movie, 0) - n_i * mu) / (n_i + 5) AS pred_movie
    FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL
    WINDOW movie AS (PARTITION BY movie_id {_PAST})
)
WINDOW own AS (PARTITION BY user_id {_PAST})
"""


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the validation RMSE of three regularized models.

    Each rating is counted once, rather than once per genre.
    """
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return bootstrap_rmse_intervals(
        TrainingSet.of(ratings).fit(DEFAULT_REG_PARAM), holdout
    )


def joint_penalized_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the movie and user effects that jointly minimize the regularized loss."""
    store = open_output_store(spark, out_dir, "joint-model")
    published = jobs.train_joint_effects(
        *read_ratings_and_movies(spark, data_dir), store
    )
    return EffectsModel.load(published).effects()


def genre_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress ratings on genres, score unrated movies, and save and return the coefficients."""
    store = open_output_store(spark, out_dir, "genre-model")
    return jobs.train_genre_model(
        *read_ratings_and_movies(spark, data_dir), store
    ).read("coefficients")


def residual_factor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the effects and latent factors, and evaluate them on the holdout set."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    published = jobs.train_factors(
        ratings, holdout, open_output_store(spark, out_dir, "factor-model")
    )
    return FactorModel.load(published).parameters()


def liked_rating_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a classifier and return each validation pair's probability of a rating of 4 or more."""
    ratings, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    published = jobs.train_liked_classifier(
        ratings, holdout, open_output_store(spark, out_dir, "liked-model")
    )
    return published.read("predictions").drop("p_baseline")


def user_taste_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign users to six clusters by genre preference, saving cluster sizes and centroids."""
    store = open_output_store(spark, out_dir, "segments")
    return jobs.train_segments(*read_ratings_and_movies(spark, data_dir), store).read(
        "members"
    )


def blended_model_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score validation pairs with the additive model, two preference models and their blend."""
    tables = read_tables(spark, data_dir, "ratings", "holdout_ratings", "movies")
    return jobs.train_blend(*tables, open_output_store(spark, out_dir, "blend")).read(
        "predictions"
    )

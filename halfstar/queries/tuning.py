"""Queries for tuning regularization, comparing models and publishing the best model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import promotion, study
from halfstar.jobs.releases import StoredRelease, ZippedRelease
from halfstar.jobs.selection import (
    FINAL_METHOD,
    GENRE_METHOD,
    MEAN_METHOD,
    MOVIE_METHOD,
    USER_METHOD,
    ModelSelection,
    read_leaderboard,
    read_submission,
)
from halfstar.jobs.snapshots import RatingSets, split_release
from halfstar.models import backtest, sweeps
from halfstar.models.cross_validation import cross_validate
from halfstar.models.effects import EffectsModel, TrainingSet
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import union_with_label
from halfstar.plans.scratch import scratch_scope
from halfstar.queries.common import (
    build_effects_ctes,
    open_output_store,
    read_ratings_and_movies,
    build_sql,
    load_training_set,
)
from halfstar.queries.modelling import GENRE_FIT
from halfstar.sources.tables import read_table, table_path


def _build_sweep_ctes(
    train_table: str = "train", validation_table: str = "validation"
) -> str:
    """Build the CTEs for a regularization parameter sweep.

    ``scores`` holds both models' RMSE at each value, and ``tuned`` holds the best result for the
    final (movie-and-user) model.
    """
    return f"""
    {build_effects_ctes("grid", train_table)},
    errors AS (
        SELECT lam, sqrt(avg((rating - mu - b_i) ^ 2)) AS movie,
               sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS movie_user
        FROM {validation_table} JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id, lam)
        GROUP BY lam
    ),
    scores AS (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY round(rmse, 9), lam) = 1 AS leads
        FROM (SELECT unnest(['movie', 'movie_user']) AS model, lam,
                     unnest([movie, movie_user]) AS rmse
              FROM grid LEFT JOIN errors USING (lam))
    ),
    tuned AS (SELECT lam, rmse FROM scores WHERE model = 'movie_user' AND leads)"""


_ONE_SWEEP = """
SELECT lam, rmse, leads AND rmse IS NOT NULL AS is_best FROM scores WHERE model = '{}'
"""


def _build_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ModelSelection:
    return ModelSelection(
        RatingSets.from_folder(spark, data_dir),
        open_output_store(spark, out_dir, "models"),
    )


def _run_sweep(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return sweeps.sweep_reg_params(
        load_training_set(spark, data_dir), holdout, [model]
    ).drop("model")


def sweep_movie_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-only model's validation RMSE for 41 regularization values."""
    return _run_sweep(spark, data_dir, sweeps.MOVIE)


SWEEP_MOVIE_PENALTY_SQL = build_sql(_ONE_SWEEP.format("movie"), _build_sweep_ctes())


def sweep_movie_user_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-and-user model's validation RMSE for 41 regularization values."""
    return _run_sweep(spark, data_dir, sweeps.MOVIE_USER)


SWEEP_MOVIE_USER_PENALTY_SQL = build_sql(
    _ONE_SWEEP.format("movie_user"), _build_sweep_ctes()
)


def best_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best regularization value under per-genre and per-rating weighting."""
    splits = RatingSets.from_folder(spark, data_dir)

    def tune(movies: DataFrame | None) -> DataFrame:
        return sweeps.select_best_scores(
            sweeps.sweep_reg_params(
                TrainingSet.of(splits.train, movies), splits.holdout
            )
        )

    per_genre, per_rating = run_concurrently(
        spark, partial(tune, splits.movies), partial(tune, None)
    )
    best_scores = union_with_label(
        "weighting", per_genre=per_genre, per_rating=per_rating
    )
    return best_scores.select("model", "weighting", "lam", "rmse")


BEST_PENALTIES_SQL = " UNION ALL ".join(
    "({})".format(
        build_sql(
            f"SELECT model, '{weighting}' AS weighting, lam, rmse FROM scores WHERE leads",
            ctes,
        )
    )
    for weighting, ctes in {
        "per_genre": _build_sweep_ctes(),
        "per_rating": _build_sweep_ctes(
            "(FROM tidy WHERE on_scale)",
            "(FROM holdout_ratings WHERE rating BETWEEN 0.5 AND 5)",
        ),
    }.items()
)


def sweep_two_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for all 1,681 pairs of movie and user regularization values."""
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return sweeps.sweep_reg_param_pairs(load_training_set(spark, data_dir), holdout)


SWEEP_TWO_PENALTIES_SQL = build_sql(
    """
    SELECT lam_movie, lam_user, rmse
    FROM grid AS a(lam_movie) CROSS JOIN grid AS b(lam_user) LEFT JOIN (
        SELECT lam AS lam_movie, lam_user,
               sqrt(avg((rating - mu - b_i - b_u * (n_u + lam) / (n_u + lam_user)) ^ 2)) AS rmse
        FROM validation JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id, lam),
             grid AS second(lam_user)
        GROUP BY 1, 2
    ) USING (lam_movie, lam_user)
    """,
    build_effects_ctes("grid"),
)


def _build_test_error_cte(
    folds: str, train_filter: str, test_filter: str, penalties: str
) -> str:
    """Build the ``tested`` CTE with each test row's ``error`` per fold (``part``) and ``lam``."""
    return f"""
    fitted AS (
        SELECT part, user_id, movie_id, rating, avg(rating) OVER (PARTITION BY part) AS mu
        FROM train, {folds} WHERE {train_filter}
    ),
    part_mean AS (SELECT part, mu, count(*) AS n_train FROM fitted GROUP BY 1, 2),
    part_movie AS (
        SELECT part, lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i
        FROM fitted, {penalties} GROUP BY 1, 2, 3
    ),
    part_user AS (
        SELECT part, lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM fitted JOIN part_movie USING (part, movie_id) GROUP BY 1, 2, 3
    ),
    tested AS (
        SELECT *, rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0) AS error
        FROM (SELECT part, lam, user_id, movie_id, rating FROM train, {folds}, {penalties}
              WHERE {test_filter})
        LEFT JOIN part_mean USING (part)
        LEFT JOIN part_movie USING (part, lam, movie_id)
        LEFT JOIN part_user USING (part, lam, user_id)
    )"""


def cross_validated_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-fold cross-validation RMSE for 41 regularization values; the holdout is not used."""
    return cross_validate(*read_ratings_and_movies(spark, data_dir))


_FOLD = "((user_id::HUGEINT + movie_id) % 5 + 5) % 5"
CROSS_VALIDATED_PENALTY_SQL = build_sql(
    """
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9), lam) = 1 AND rmse IS NOT NULL AS is_best
    FROM grid
    LEFT JOIN (SELECT lam, sqrt(avg(error ^ 2)) AS rmse FROM tested GROUP BY 1) USING (lam)
    """,
    _build_test_error_cte(
        "range(5) AS folds(part)", f"{_FOLD} <> part", f"{_FOLD} = part", "grid"
    ),
)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's RMSE for each year when trained on all earlier years."""
    return backtest.yearly_backtest(*read_ratings_and_movies(spark, data_dir))


YEARLY_BACKTEST_SQL = build_sql(
    """
    SELECT part AS rate_year, n_train, count(*) AS n_test, count(*) - count(b_i + b_u) AS n_cold,
           sqrt(avg(error ^ 2)) AS rmse
    FROM tested WHERE n_train > 0 GROUP BY 1, 2
    """,
    _build_test_error_cte(
        "(SELECT DISTINCT rate_year AS part FROM train)",
        "rate_year < part",
        "rate_year = part",
        "(SELECT 5 AS lam)",
    ),
)


@scratch_scope()
def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and evaluate the five models, and compare each with the RMSE target."""
    return read_leaderboard(
        _build_model_selection(spark, data_dir, out_dir).leaderboard()
    )


MODEL_LEADERBOARD_SQL = build_sql(
    f"""
    SELECT *, rmse < 0.8775 AS meets_target FROM (
        SELECT unnest(['{MEAN_METHOD}', '{MOVIE_METHOD}', '{USER_METHOD}', '{GENRE_METHOD}'])
                   AS method,
               0::DOUBLE AS lam,
               sqrt(unnest([avg((rating - mu) ^ 2), avg((rating - mu - b_i) ^ 2),
                            avg((rating - mu - b_i - b_u) ^ 2),
                            avg((rating - mu - b_i - b_u - b_g) ^ 2)])) AS rmse
        FROM validation JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id, lam)
        JOIN genre_fit USING (genre) WHERE movie_fit.lam = 0
        UNION ALL SELECT '{FINAL_METHOD}', lam, rmse FROM tuned
    )
    """,
    _build_sweep_ctes(),
    GENRE_FIT,
)


@scratch_scope()
def leaderboard_on_own_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the leaderboard by holding out 10% of the ratings, for datasets with no holdout set."""
    store = open_output_store(spark, out_dir, "models")
    splits = RatingSets.from_split(
        split_release(StoredRelease(data_dir), store / "split")
    )
    return read_leaderboard(ModelSelection(splits, store).leaderboard())


@scratch_scope()
def publish_final_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune and save the final model, then reload it and return its parameters."""
    return EffectsModel.load(
        _build_model_selection(spark, data_dir, out_dir).final_model()
    ).parameters()


PUBLISH_FINAL_MODEL_SQL = build_sql(
    """
    SELECT 'mean' AS kind, 0::BIGINT AS entity_id, mu AS effect, n, lam FROM mean, tuned
    UNION ALL SELECT 'movie', movie_id, b_i, n_i, lam FROM movie_fit JOIN tuned USING (lam)
    UNION ALL SELECT 'user', user_id, b_u, n_u, lam FROM user_fit JOIN tuned USING (lam)
    """,
    _build_sweep_ctes(),
)


@scratch_scope()
def final_model_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the final model's validation predictions and overall RMSE."""
    return read_submission(
        _build_model_selection(spark, data_dir, out_dir).submission()
    ).drop("rated_at")


FINAL_MODEL_PREDICTIONS_SQL = build_sql(
    """
    SELECT user_id, movie_id, rating, mu + b_i + b_u AS pred, lam, rmse
    FROM holdout_ratings JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id, lam)
    JOIN tuned USING (lam) WHERE rating BETWEEN 0.5 AND 5
    """,
    _build_sweep_ctes(),
)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retune on the merged history and feed, and promote the candidate only if RMSE improves."""
    registry = promotion.ModelRegistry(open_output_store(spark, out_dir, "registry"))
    return promotion.retrain_and_promote(data_dir, registry).read("comparison")


_CONTEST = """
merged AS (
    SELECT user_id, movie_id, rating, unnest(genre_list) AS genre FROM (
        FROM tidy_sets WHERE on_scale AND split_name <> 'validation'
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
        ) = 1
    )
),
unseen AS (FROM validation ANTI JOIN merged USING (user_id, movie_id))"""
_CONTESTANT = """
SELECT '{}' AS model, n AS n_train, (SELECT count(*) FROM unseen) AS n_validation, mu,
       if(rmse IS NULL, NULL, lam) AS lam, rmse
FROM mean, tuned
"""
RETRAIN_AND_PROMOTE_SQL = """
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), model DESC) = 1 AS serving
FROM (({}) UNION ALL ({}))
""".format(
    build_sql(
        _CONTESTANT.format("current"), _CONTEST, _build_sweep_ctes("train", "unseen")
    ),
    build_sql(
        _CONTESTANT.format("candidate"), _CONTEST, _build_sweep_ctes("merged", "unseen")
    ),
)


def full_study_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all pipeline stages and reports on the release archives and list the published tables."""
    archives = ZippedRelease(table_path(data_dir, "release_archives"))
    return study.list_published_tables(
        study.run_study(archives, open_output_store(spark, out_dir, "study"))
    )

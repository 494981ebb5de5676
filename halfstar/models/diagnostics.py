"""Error analysis for the additive models, including the impact of regularization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import each_genre
from halfstar.functions.metrics import rmse, sum_or_zero
from halfstar.functions.ratings import round_for_ranking, is_valid_rating
from halfstar.models.effects import (
    DEFAULT_REG_PARAM,
    EffectsModel,
    TrainingSet,
    movie_effect,
    number,
)
from halfstar.operators.histograms import histogram
from halfstar.operators.prepare import explode_genres, with_title
from halfstar.operators.ranking import top_k
from halfstar.plans.joins import union_with_label


def score_mean_model(training: TrainingSet, holdout: DataFrame) -> DataFrame:
    """Return one row with both set sizes, ``mu``, and the ``rmse`` of always predicting ``mu``."""
    return training.validation(holdout).agg(
        F.lit(training.n).cast("long").alias("n_train"),
        sum_or_zero("weight").alias("n_validation"),
        number(training.mu).alias("mu"),
        rmse(F.col("deviation"), F.col("weight")).alias("rmse"),
    )


def movie_effect_histogram(training: TrainingSet) -> DataFrame:
    """Return a histogram of the unregularized movie effects."""
    return histogram(training.movie_effects(), "b_i", "n_movies")


def largest_residuals(
    validation: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the movie-only model's ``k`` largest errors, ranking each rating once per genre."""
    residual = (F.col("deviation") - movie_effect(0)).alias("residual")
    candidates = validation.select("user_id", "movie_id", "rating", "genres", residual)
    candidates = candidates.withColumn("miss", round_for_ranking(F.abs("residual")))
    order = [F.desc("miss"), "user_id", "movie_id", "genre", "rating"]
    top_errors = top_k(candidates.select("*", each_genre()), order, k)
    with_titles = with_title(top_errors, movies)
    return with_titles.select(
        "place", "user_id", "movie_id", "genre", "title", "residual"
    )


def top_and_bottom_movies(
    effects: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` rows by ``b_i``, with movie titles."""
    score = round_for_ranking("b_i")
    extremes = union_with_label(
        "side",
        best=top_k(effects, [score.desc(), "movie_id"], k),
        worst=top_k(effects, [score, "movie_id"], k),
    )
    other_cols = effects.drop("movie_id").columns
    return with_title(extremes, movies).select(
        "side", "place", "movie_id", "title", *other_cols
    )


def validation_support(validation: DataFrame) -> DataFrame:
    """Return the unregularized ``b_i`` and weighted row count ``n`` of each validation movie."""
    per_movie = validation.groupBy("movie_id", movie_effect(0).alias("b_i"))
    return per_movie.agg(F.sum("weight").alias("n"))


def error_by_support(
    validation: DataFrame, lam: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Compute the movie model's RMSE with and without regularization, by training support.

    Movies are grouped into power-of-two buckets of their training rating count.
    """
    support_from = F.expr("shiftleft(1L, length(bin(n_i)) - 1)").alias("support_from")
    deviation = F.col("deviation")
    weight = F.col("weight")
    return validation.groupBy(support_from).agg(
        F.count_distinct("movie_id").alias("n_movies"),
        F.sum(weight).alias("n_rows"),
        rmse(deviation - movie_effect(0), weight).alias("rmse_plain"),
        rmse(deviation - movie_effect(lam), weight).alias("rmse_shrunk"),
    )


def error_by_genre(
    model: EffectsModel, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute RMSE per genre on a holdout that may contain unknown users and movies.

    ``rmse_known`` covers the rows with a prediction. ``rmse`` is null if any prediction is missing.
    """
    per_movie = (
        model.predict(holdout.filter(is_valid_rating()))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("pred").alias("n_known"),
            F.sum(F.pow(F.col("rating") - F.col("pred"), 2)).alias("squares"),
        )
    )
    return (
        explode_genres(per_movie, movies)
        .groupBy("genre")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_rows") - F.col("n_known")).alias("n_missing"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum("n_known"))).alias(
                "rmse_known"
            ),
        )
        .withColumn("rmse", F.when(F.col("n_missing") == 0, F.col("rmse_known")))
    )

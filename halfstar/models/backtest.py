"""Walk-forward backtest of the regularized movie and user effects model, all years in one plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.functions.times import rate_year
from halfstar.models.effects import (
    DEFAULT_REG_PARAM,
    aggregate_rating_sums,
    apply_genre_weights,
)
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize


def yearly_backtest(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Evaluate each year after the first by training on all earlier years. Unknown effects are 0.

    Returns one row per ``rate_year`` with ``n_train``, ``n_test``, ``n_cold`` (cold-start test
    ratings, which lack a movie or user effect) and ``rmse``.
    """
    dated_ratings = ratings.filter(is_valid_rating()).select(
        "user_id", "movie_id", "rating", rate_year()
    )
    dated_ratings = dated_ratings.filter("rate_year IS NOT NULL")
    rating_sums = materialize(
        apply_genre_weights(aggregate_rating_sums(dated_ratings, "rate_year"), movies)
    )
    # Safe to broadcast: there are at most 9,999 years.
    year_stats = F.broadcast(materialize(_cumulative_stats_by_year(rating_sums)))

    periods = year_stats.selectExpr("test_year AS rate_year", "period")
    return (
        _aggregate_user_moments(
            _compute_period_errors(
                dated_ratings.join(periods, "rate_year"),
                _fit_movie_models(rating_sums, year_stats, lam),
            )
        )
        .withColumn("b_u", F.zeroifnull(F.col("residual") / (F.col("n_u") + lam)))
        .groupBy(F.col("test_period").alias("period"))
        .agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(if(n_u IS NULL, n_test, n_new)) AS n_cold"),
            F.expr(
                "sqrt(abs(sum(ee - 2 * e * b_u + n_test * b_u * b_u)) / sum(n_test)) AS rmse"
            ),
        )
        .join(year_stats, "period")
        .filter("n_train IS NOT NULL")
        .selectExpr("test_year AS rate_year", "n_train", "n_test", "n_cold", "rmse")
    )


def _cumulative_stats_by_year(rating_sums: DataFrame) -> DataFrame:
    """Return each ``test_year`` with its ``period`` and the count and mean of earlier ratings."""
    year_window = Window.orderBy("test_year")
    prior_years = year_window.rowsBetween(Window.unboundedPreceding, -1)
    yearly_totals = rating_sums.groupBy(F.col("rate_year").alias("test_year")).agg(
        F.sum("n_i").alias("n"), F.sum("stars").alias("stars")
    )
    return yearly_totals.select(
        "test_year",
        F.row_number().over(year_window).alias("period"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("last_period"),
        F.sum("n").over(prior_years).alias("n_train"),
        (F.sum("stars").over(prior_years) / F.sum("n").over(prior_years)).alias("mu"),
    )


def _fit_movie_models(
    rating_sums: DataFrame, year_stats: DataFrame, lam: float
) -> DataFrame:
    """Return each movie's ``first_period`` and ``preds``, its ``mu + b_i`` per period from then on.

    A movie's running sums are forward-filled over the years in which it was not rated.
    """
    movie_window = Window.partitionBy("movie_id").orderBy("period")
    prior_periods = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = year_stats.selectExpr("test_year AS rate_year", "period", "last_period")
    running_sums = rating_sums.join(periods, "rate_year").select(
        "*",
        F.sum("n_i").over(prior_periods).alias("n_before"),
        F.sum("stars").over(prior_periods).alias("stars_before"),
        F.coalesce(F.lead("period").over(movie_window) - 1, "last_period").alias(
            "until"
        ),
    )
    train_sums = running_sums.withColumn(
        "tested", F.explode(F.sequence("period", "until"))
    ).selectExpr(
        "movie_id",
        "weight",
        "tested AS period",
        "zeroifnull(n_before) + if(tested > period, n_i, 0) AS n",
        "zeroifnull(stars_before) + if(tested > period, stars, 0) AS stars",
    )
    b_i = F.try_divide(F.col("stars") - F.col("n") * F.col("mu"), F.col("n") + lam)
    pred = (F.col("mu") + F.zeroifnull(b_i)).alias("pred")
    preds = F.sort_array(F.collect_list(F.struct("period", pred)))["pred"].alias(
        "preds"
    )
    per_movie = train_sums.join(year_stats, "period").groupBy("movie_id", "weight")
    return per_movie.agg(F.min("period").alias("first_period"), preds)


def _compute_period_errors(
    dated_ratings: DataFrame, movie_models: DataFrame
) -> DataFrame:
    """Compute each rating's error ``e`` for its own period and its user's later test periods.

    Predictions stay in an array and rows are exploded only after both joins, so each rating passes
    through each join once.
    """
    with_preds = lookup(dated_ratings, movie_models, "movie_id").selectExpr(
        "user_id",
        "rating",
        "period",
        "weight",
        "period = first_period AS is_new",
        "slice(preds, period - first_period + 1, size(preds)) AS preds",
    )
    user_periods = dated_ratings.select("user_id", "period").distinct()
    test_periods = user_periods.groupBy("user_id").agg(
        F.collect_list("period").alias("test_periods")
    )
    return (
        lookup(with_preds, test_periods, "user_id")
        .withColumn("test_period", F.explode_outer("test_periods"))
        .filter("period <= test_period")
        .withColumn("e", F.expr("rating - preds[test_period - period]"))
    )


def _aggregate_user_moments(errors: DataFrame) -> DataFrame:
    """Aggregate the movie model's error ``e`` into training and test sums per user and test period.

    The training sums give the user effect and the test sums its squared error, with no extra join.
    """
    return (
        errors.selectExpr("*", "period = test_period AS tested")
        .groupBy("user_id", "test_period")
        .agg(
            F.expr("sum(weight) FILTER (WHERE NOT tested) AS n_u"),
            F.expr("sum(weight * e) FILTER (WHERE NOT tested) AS residual"),
            F.expr("sum(weight) FILTER (WHERE tested) AS n_test"),
            F.expr("sum(if(tested AND is_new, weight, 0)) AS n_new"),
            F.expr("sum(weight * e) FILTER (WHERE tested) AS e"),
            F.expr("sum(weight * e * e) FILTER (WHERE tested) AS ee"),
        )
    )

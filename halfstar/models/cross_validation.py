"""Tune the penalty by k-fold cross-validation, evaluating all folds and penalties in one plan.

Using only the training set avoids the optimistic bias of tuning on the holdout used for scoring.
Each user has a sum per fold and penalty, so their ratings are fitted and scored in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.models.effects import number
from halfstar.models.sweeps import (
    MOVIE_USER,
    REG_PARAM_GRID,
    score_grid,
    user_residuals,
)
from halfstar.operators.prepare import with_genre_weight
from halfstar.plans.grouping import KeyPartitioner
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import save_scratch


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    num_folds: int = 5,
    penalties: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Return ``lam``, ``rmse`` and ``is_best`` for the movie-and-user model over all held-out folds.

    A row's fold is ``(user_id + movie_id) mod num_folds``, so duplicate pairs cannot leak across
    folds. An effect missing from the training folds defaults to 0.
    """
    fold = F.expr(
        f"int(pmod(user_id % {num_folds} + movie_id % {num_folds}, {num_folds}))"
    )
    valid_ratings = ratings.filter(is_valid_rating()).withColumn("fold", fold)
    movie_sums, fold_means = _compute_out_of_fold_sums(valid_ratings, movies, num_folds)
    ratings_with_sums = lookup(valid_ratings, movie_sums, "movie_id")

    def compute_user_residuals(
        user_ratings: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        train = user_ratings.withColumn(
            "held_out", F.explode(F.lit(list(range(num_folds))))
        )
        # A filter implying a non-null fold would be pushed down to the scan, preventing shuffle reuse.
        train = train.filter("coalesce(held_out != fold, false)")
        return user_residuals(
            _with_out_of_fold_stats(train, fold_means), keys, penalties
        )

    zero_residuals = F.array_repeat(F.lit(0.0), len(penalties))
    partitioner = KeyPartitioner.of(valid_ratings, "user_id")
    test = partitioner.lookup(
        ratings_with_sums, ratings_with_sums, compute_user_residuals, fold="held_out"
    )
    scoring_df = (
        _with_out_of_fold_stats(test.withColumn("held_out", F.col("fold")), fold_means)
        .fillna({"n_u": 1})
        .withColumn("residuals", F.coalesce("residuals", zero_residuals))
    )
    return score_grid(scoring_df, [MOVIE_USER], penalties).drop("model")


def _compute_out_of_fold_sums(
    ratings: DataFrame, movies: DataFrame, num_folds: int
) -> tuple[DataFrame, Column]:
    """Return per-movie ``weight``, ``counts`` and ``stars``, and the global means.

    ``counts``, ``stars`` and the means are arrays whose element ``f`` excludes fold ``f``.
    """

    def sum_out_of_fold(value_expr: str) -> Column:
        return F.array(
            *(F.expr(f"sum(if(fold = {f}, 0, {value_expr}))") for f in range(num_folds))
        )

    per_movie = ratings.groupBy("movie_id").agg(
        sum_out_of_fold("1").alias("counts"), sum_out_of_fold("rating").alias("stars")
    )
    mean_exprs = {
        f"mu_{f}": F.expr(
            f"try_divide(sum(weight * stars[{f}]), sum(weight * counts[{f}]))"
        )
        for f in range(num_folds)
    }
    movie_sums = save_scratch(with_genre_weight(per_movie, movies), **mean_exprs)
    return movie_sums.rows, F.array(
        *(number(movie_sums.measures[name]) for name in mean_exprs)
    )


def _with_out_of_fold_stats(df: DataFrame, fold_means: Column) -> DataFrame:
    """Add ``deviation``, ``n_i`` and ``s``, based on all folds except ``held_out``.

    An unknown movie, like an unknown user, has a sum of 0. Giving it a count of 1 keeps its effect
    at 0 even when the penalty is 0.
    """
    mu = fold_means[F.col("held_out")]
    count = F.expr("counts[held_out]")
    return df.withColumns(
        {
            "deviation": F.col("rating") - mu,
            "n_i": F.greatest(F.col("weight") * count, F.lit(1)),
            "s": F.col("weight") * (F.expr("stars[held_out]") - count * mu),
        }
    )

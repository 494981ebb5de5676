"""Fit movie and user effects jointly by minimizing the regularized squared error.

Fitting movies first and users second attributes the bias of a movie's raters to the movie. A joint
fit avoids this. Given the movie effects, each user's optimal effect has a closed form, so users are
eliminated and the remaining equations, one per movie, are solved by conjugate gradients. That takes
about half as many passes as alternating between movies and users. The ratings stay partitioned in
blocks; each iteration shuffles only the movie effects and their partial sums.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import DEFAULT_REG_PARAM, EffectsModel, TrainingSet
from halfstar.models.solver import conjugate_gradient
from halfstar.plans.blocks import BlockedTable, Aggregator, blocked
from halfstar.plans.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY


@dataclass(frozen=True)
class JointFit:
    """A jointly fitted model with its convergence statistics.

    ``largest_gap`` is the maximum distance of any effect from its optimum given all other effects.
    """

    model: EffectsModel
    steps: int
    largest_gap: float


def fit_joint_effects(
    training: TrainingSet, lam: float = DEFAULT_REG_PARAM, tolerance: float = 5e-4
) -> JointFit:
    """Minimize the weighted squared error plus ``lam`` times the sum of all squared effects.

    Returns only when every effect is within ``tolerance`` of its optimum given the others.
    """
    if lam <= 0:
        raise ValueError("without a positive penalty the joint minimum is not unique")
    train_df = training.rows().select("user_id", "movie_id", "weight", "deviation")
    with blocked(train_df, USER_MOVIE_KEY) as ratings:
        user_effect_sums = _sum_user_effects_by_movie(
            ratings, ratings, _user_effect_aggregator(F.col("deviation"), lam)
        )
        equations = training.movies.join(user_effect_sums, "movie_id").selectExpr(
            "movie_id", "n_i", f"n_i + {lam}D AS diagonal", "s - absorbed AS target"
        )
        matvec = partial(multiply, ratings, lam)
        solution = conjugate_gradient(equations, "movie_id", matvec, tolerance)
        movies = solution.rows.selectExpr("movie_id", "n_i", "x AS b_i")
        joined_ratings = ratings.lookup(movies.drop("n_i"), "movie_id")
        users = materialize(
            joined_ratings.summary(
                _user_effect_aggregator(F.col("deviation") - F.col("b_i"), lam)
            )
        )
    model = EffectsModel(training.mu, training.n, lam, movies, users)
    return JointFit(model, solution.steps, solution.largest_gap)


def multiply(ratings: BlockedTable, lam: float, movies: DataFrame) -> DataFrame:
    """Compute the matrix-vector product for one solver iteration.

    ``q`` is the negated, weighted per-movie sum of the user effects fitted to the movie vector ``p``.
    """
    joined_ratings = ratings.lookup(movies.select("movie_id", "p"), "movie_id")
    user_effect_sums = _sum_user_effects_by_movie(
        ratings, joined_ratings, _user_effect_aggregator(F.col("p"), lam)
    )
    return user_effect_sums.selectExpr("movie_id", "-absorbed AS q")


def _user_effect_aggregator(value: Column, lam: float) -> Aggregator:
    n_u = F.sum("weight")
    b_u = F.sum(F.col("weight") * value) / (n_u + lam)
    return lambda df, keys: df.groupBy(*keys).agg(n_u.alias("n_u"), b_u.alias("b_u"))


def _sum_user_effects_by_movie(
    ratings: BlockedTable, source: BlockedTable, aggregator: Aggregator
) -> DataFrame:
    per_movie = ratings.lookup_summary(source, aggregator).rows.groupBy("movie_id")
    return per_movie.agg(F.expr("sum(weight * b_u) AS absorbed"))

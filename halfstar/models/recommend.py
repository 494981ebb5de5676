"""Top-k lists from a global movie ranking: top movies per genre, and unseen movies per user.

An additive model ranks movies the same way for every user, so a user's recommendations are the
highest-ranked movies they have not rated. Rated ranks are stored as a bitmap of 64-bit words. The
first word is enough for nearly every user; only those who rated almost all of the top 64 need more.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.genres import genre_list
from halfstar.functions.metrics import sum_or_zero
from halfstar.functions.ratings import round_for_ranking, is_liked
from halfstar.models.effects import DEFAULT_REG_PARAM, TrainingSet, movie_effect, number
from halfstar.operators.ranking import (
    SortOrder,
    with_row_number,
    top_k,
    top_k_per_group,
)
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import semi_join, lookup, union_with_label
from halfstar.plans.scratch import materialize, save_scratch
from halfstar.sources.tables import USER_MOVIE_KEY

DEFAULT_TOP_K = 10
WORD_BITS = 64


def _order_by_effect() -> SortOrder:
    return [round_for_ranking("b_i").desc(), "movie_id"]


def top_movies_per_genre(
    training: TrainingSet, lam: float = DEFAULT_REG_PARAM, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each genre's top ``k`` movies by regularized effect, which damps rarely rated movies."""
    genre = F.explode(F.array_distinct(genre_list())).alias("genre")
    candidates = training.movies.select(
        genre, "movie_id", "n_i", movie_effect(lam).alias("b_i")
    )
    top_movies = top_k_per_group(candidates, "genre", _order_by_effect(), k)
    return top_movies.select("genre", "place", "movie_id", "n_i", "b_i")


def top_k_unrated(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    order: SortOrder,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` unrated ``movies`` for each of the ``users`` that appears in ``ratings``.

    Each row has its rank in ``place``, plus all user and movie columns.
    """
    top_movies = materialize(
        top_k(movies, order, WORD_BITS).selectExpr(
            "place - 1L AS rank", *movies.columns
        )
    )
    needs_more_words = F.bit_count("seen") > WORD_BITS - k
    first_words = save_scratch(
        ratings.join(
            F.broadcast(top_movies.select("movie_id", "rank")), "movie_id", "left"
        )
        .groupBy("user_id")
        .agg(F.expr("zeroifnull(bit_or(shiftleft(1L, int(rank)))) AS seen"))
        .join(users, "user_id")
        .selectExpr("*", "0L AS word"),
        n_crowded=F.count_if(needs_more_words),
    )
    recommendations = _select_unrated_movies(
        first_words.rows.filter(~needs_more_words).selectExpr("*", "0 AS taken"),
        top_movies,
        k,
    )
    if first_words.measures["n_crowded"]:
        overflow_users = first_words.rows.filter(needs_more_words)
        ranked_movies = materialize(with_row_number(movies, order, "rank", start=0))
        words = _find_non_full_words(overflow_users, ratings, ranked_movies, k)
        words = words.join(overflow_users.drop("word", "seen"), "user_id")
        recommendations = recommendations.unionByName(
            _select_unrated_movies(words, ranked_movies, k)
        )
    return recommendations


def _find_non_full_words(
    first_words: DataFrame, ratings: DataFrame, ranked_movies: DataFrame, k: int
) -> DataFrame:
    """Return each user's first ``k`` bitmap words that have an unset bit.

    ``taken`` is the number of unset bits in the preceding words. The bitmap is sparse, so a word in
    which the user rated nothing has no row. The first such words directly follow one that does, so
    each word also generates rows for the next few.
    """
    rated = lookup(ratings, first_words, "user_id", "left_semi")
    rated = lookup(rated, ranked_movies, "movie_id", "inner")
    bitmasks = rated.selectExpr(
        "user_id", f"rank DIV {WORD_BITS}", f"shiftleft(1L, int(rank % {WORD_BITS}))"
    )
    words = (
        first_words.select("user_id", "word", "seen")
        .union(bitmasks)
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(k / WORD_BITS))))
        )
        .groupBy("user_id", F.expr("word + ahead AS word"))
        .agg(F.expr("bit_or(if(ahead = 0, seen, 0)) AS seen"))
        .filter(F.bit_count("seen") < WORD_BITS)
    )
    n_unset = WORD_BITS - F.bit_count("seen")
    n_unset_before = (
        F.sum(n_unset).over(Window.partitionBy("user_id").orderBy("word")) - n_unset
    )
    return (
        top_k_per_group(words, "user_id", ["word"], k)
        .drop("place")
        .withColumn("taken", n_unset_before)
    )


def _select_unrated_movies(
    words: DataFrame, ranked_movies: DataFrame, k: int
) -> DataFrame:
    """Return the movies at the unset bits of ``words``, up to ``k`` per user."""
    bit_positions = F.sequence(
        F.lit(0), F.least(F.bit_count("seen") + k, F.lit(WORD_BITS)) - 1
    )
    n_unset_below = "bit - bit_count(seen & ~shiftleft(-1L, bit))"
    unrated_ranks = (
        words.withColumn("bit", F.explode(bit_positions))
        .selectExpr(
            "*",
            f"int(taken + {n_unset_below} + 1) AS place",
            f"word * {WORD_BITS} + bit AS rank",
        )
        .filter(f"getbit(seen, bit) = 0 AND place <= {k}")
        .drop("word", "seen", "taken", "bit")
    )
    return lookup(unrated_ranks, ranked_movies, "rank", "inner").drop("rank")


def recommend_unseen(
    training: TrainingSet, lam: float = DEFAULT_REG_PARAM, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unrated movies: ``user_id``, ``place``, ``movie_id``, ``pred``."""
    model = training.fit(lam)
    recommendations = top_k_unrated(
        model.users, training.ratings, model.movies, _order_by_effect(), k
    )
    pred = number(model.mu) + F.col("b_i") + F.col("b_u")
    return recommendations.select("user_id", "place", "movie_id", pred.alias("pred"))


def compute_hit_rates(
    training: TrainingSet,
    holdout: DataFrame,
    lam: float = DEFAULT_REG_PARAM,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute hit rate and recall at ``k`` for the ``effect`` and ``popularity`` rankers.

    A user's targets are the training movies they liked in the holdout and did not rate in training.
    Among users with a target, ``hit_rate`` is the fraction who were recommended at least one, and
    ``recall`` is the mean fraction of their targets that were recommended.
    """
    liked = lookup(holdout.filter(is_liked()), training.movies, "movie_id", "left_semi")
    liked = liked.select(*USER_MOVIE_KEY).distinct()
    seen = (
        semi_join(training.ratings, liked, *USER_MOVIE_KEY)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )
    targets = materialize(liked.join(seen, list(USER_MOVIE_KEY), "left_anti"))
    users = targets.groupBy("user_id").agg(F.count("*").alias("n_targets"))
    rater_counts = training.ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("fans")
    )

    def evaluate(movies: DataFrame, order: SortOrder) -> DataFrame:
        return (
            top_k_unrated(users, training.ratings, movies, order, k)
            .join(targets.withColumn("hit", F.lit(1)), list(USER_MOVIE_KEY), "left")
            .groupBy("user_id", "n_targets")
            .agg(F.count("hit").alias("hits"))
            .agg(
                F.count("*").alias("n_users"),
                sum_or_zero("hits").alias("n_hits"),
                F.avg((F.col("hits") > 0).cast("int")).alias("hit_rate"),
                F.avg(F.col("hits") / F.col("n_targets")).alias("recall"),
            )
        )

    effect_metrics, popularity_metrics = run_concurrently(
        holdout.sparkSession,
        lambda: evaluate(training.movie_effects(lam), _order_by_effect()),
        lambda: evaluate(rater_counts, [F.desc("fans"), "movie_id"]),
    )
    return union_with_label(
        "ranker", effect=effect_metrics, popularity=popularity_metrics
    )

"""Views of the user-by-movie matrix: random samples, pivots and a sparse transpose."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.ranking import with_row_number, top_k
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY

DEFAULT_SAMPLE_SIZE = 1000


def sample_keys(
    df: DataFrame, key: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Sample up to ``n`` distinct values of ``key``, with ``draw_no`` and ``n_ratings``.

    Values are ordered by a seeded hash, so each is equally likely regardless of its row count.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("n_ratings"))
    order = [F.xxhash64(F.lit(seed), F.lit(key), key), key]
    return top_k(counts, order, n).withColumnRenamed("place", "draw_no")


def sample_interactions(
    ratings: DataFrame,
    n_users: int = DEFAULT_SAMPLE_SIZE,
    n_movies: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 1,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the interactions between random users and a random sample of the movies they rated.

    There is one row per sampled user, with ``row_no`` in id order and the sampled ``movie_ids``
    they rated. Passing a precomputed table of the ``users`` in ``ratings`` saves a scan.
    """
    sampled_users = sample_keys(
        ratings if users is None else users, "user_id", n_users, seed
    )
    users = sampled_users.select("user_id")
    user_ratings = ratings.join(F.broadcast(users), "user_id", "left_semi")
    pairs = materialize(user_ratings.select(*USER_MOVIE_KEY).distinct())
    movies = sample_keys(pairs, "movie_id", n_movies, seed).select(
        "movie_id", "draw_no"
    )
    sampled_movie_id = F.when(F.col("draw_no").isNotNull(), F.col("movie_id"))
    movies_per_user = (
        pairs.join(F.broadcast(movies), "movie_id", "left")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(sampled_movie_id)).alias("movie_ids"))
    )
    return top_k(movies_per_user, ["user_id"], n_users).withColumnRenamed(
        "place", "row_no"
    )


def pivot_sample(sample: DataFrame, transposed: bool = False) -> DataFrame:
    """Pivot ``sample_interactions`` output for a heat map: 1 where a user rated a movie, else null.

    There is a row per user and a ``movie_<id>`` column per movie or, if ``transposed``, a row per
    movie and a ``user_<id>`` column per user. The sample size bounds the number of columns.
    """
    row_key, pivot_key = reversed(USER_MOVIE_KEY) if transposed else USER_MOVIE_KEY
    pairs = sample.select("user_id", F.explode_outer("movie_ids").alias("movie_id"))
    pivot_ids = pairs.agg(F.sort_array(F.collect_set(pivot_key))).first()[0]
    ids_per_row = (
        pairs.dropna(subset=row_key)
        .groupBy(row_key)
        .agg(F.collect_list(pivot_key).alias("ids"))
    )
    prefix = pivot_key.removesuffix("id")
    return ids_per_row.selectExpr(
        row_key,
        *(
            f"if(array_contains(ids, {key}L), 1, NULL) AS `{prefix}{key}`"
            for key in pivot_ids
        ),
    )


def index_most_rated_movies(ratings: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` movies with the most valid ratings, with a ``column_no`` in id order."""
    counts = ratings.filter(is_valid_rating()).groupBy("movie_id").count()
    top_movies = top_k(counts, [F.desc("count"), "movie_id"], k).select("movie_id")
    return top_k(top_movies, ["movie_id"], k).selectExpr(
        "place - 1 AS column_no", "movie_id"
    )


def pivot_ratings(ratings: DataFrame, movie_ids: Sequence[int]) -> DataFrame:
    """Pivot each user's highest valid rating of each movie into a ``cells`` array.

    Unrated movies are null. Users who rated none of the movies are omitted.
    """
    cell_exprs = ", ".join(
        f"max(if(movie_id = {movie_id}L, rating, NULL))" for movie_id in movie_ids
    )
    return (
        ratings.filter(is_valid_rating() & F.col("movie_id").isin(list(movie_ids)))
        .groupBy("user_id")
        .agg(F.expr(f"array({cell_exprs})").cast("array<double>").alias("cells"))
    )


def index_users(ratings: DataFrame) -> DataFrame:
    """Assign each user a zero-based ``column_no`` in id order."""
    return with_row_number(
        ratings.select("user_id").distinct(), ["user_id"], "column_no", start=0
    )


def build_transposed_blocks(
    ratings: DataFrame, user_index: DataFrame, width: int = 1000
) -> DataFrame:
    """Build the movie-by-user matrix as sparse blocks of ``width`` columns from ``index_users``.

    ``offsets`` lists the positions of a movie's raters within a block, which bounds the row size
    even for the most-rated movie.
    """
    block_no = F.expr(f"column_no DIV {width}").alias("block_no")
    offset = (F.col("column_no") % width).cast("int")
    return (
        lookup(ratings, user_index, "user_id")
        .groupBy("movie_id", block_no)
        .agg(F.sort_array(F.collect_set(offset)).alias("offsets"))
    )

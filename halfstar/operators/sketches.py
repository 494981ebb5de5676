"""Approximate statistics from mergeable sketches, for cheap profiling of very large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.functions.times import rate_year
from halfstar.operators.prepare import explode_genres, with_genres
from halfstar.plans.joins import union_all

# 2^14 registers give a standard error of 0.8%, and small counts are nearly exact.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _hll_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch. Hashing first makes null and the empty string count as values."""
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)


def _approx_distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(_hll_sketch(*columns))


def estimate_cardinalities(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct users, movies, pairs and genre strings."""
    rated_movies = with_genres(ratings.select("movie_id").distinct(), movies)
    return ratings.agg(
        F.count("*").alias("n_rows"),
        _approx_distinct("user_id").alias("approx_users"),
        _approx_distinct("movie_id").alias("approx_movies"),
        _approx_distinct("user_id", "movie_id").alias("approx_pairs"),
        rated_movies.agg(_approx_distinct("genres")).scalar().alias("approx_genres"),
    )


def estimate_users_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the distinct users of each genre, per year and cumulatively.

    User sketches are built per movie and year, then merged by genre and across years. The ratings
    are scanned once and never exploded.
    """
    movie_sketches = (
        ratings.select("user_id", "movie_id", rate_year())
        .filter("rate_year IS NOT NULL")
        .groupBy("movie_id", "rate_year")
        .agg(_hll_sketch("user_id").alias("users"))
    )
    cumulative_sketch = F.hll_union_agg("users").over(
        Window.partitionBy("genre").orderBy("rate_year")
    )
    return (
        explode_genres(movie_sketches, movies)
        .groupBy("genre", "rate_year")
        .agg(F.hll_union_agg("users").alias("users"))
        .select(
            "genre",
            "rate_year",
            F.hll_sketch_estimate("users").alias("approx_users"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_users_to_date"),
        )
    )


def quantile_estimates(
    values: DataFrame, shares: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return the count and approximate quantile per column (``measure``) and probability ``p``."""
    probabilities = F.lit([float(p) for p in shares])
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in values.columns
    ]
    return (
        values.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(probabilities).alias("index", "p"))
        .select("measure", "p", "n_values", F.get("found", "index").alias("estimate"))
    )


def activity_quantiles(ratings: DataFrame) -> DataFrame:
    """Estimate quantiles of the valid ratings and of per-user and per-movie counts and means."""
    valid_ratings = ratings.filter(is_valid_rating())
    entity_stats = [
        valid_ratings.groupBy(f"{entity}_id")
        .agg(
            F.count("*").alias(f"{entity}_count"),
            F.avg("rating").alias(f"{entity}_mean"),
        )
        .drop(f"{entity}_id")
        for entity in ("user", "movie")
    ]
    return union_all(
        map(quantile_estimates, [valid_ratings.select("rating"), *entity_stats])
    )

"""K-means segmentation of users by genre preference.

A user's profile has one value per genre: how far they rate it above their own mean, shrunk toward 0
when they have few ratings in it. Profiles are sparse, so rare genre labels add little overhead.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.errors import DataCheckError
from halfstar.functions.ratings import is_valid_rating
from halfstar.models.effects import DEFAULT_REG_PARAM
from halfstar.operators.prepare import categorical_levels, explode_genres
from halfstar.plans.grouping import KeyPartitioner
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import Scratch, materialize, save_scratch

# Profiles that match to this many decimal places are treated as identical.
PROFILE_DECIMALS = 12
# MLlib provides the initial centroids. Lloyd iterations then run until few users change segment.
STARTING_ITERATIONS = 20
MISPLACED_SHARE = 0.02
MAX_RESTARTS = 20


@dataclass(frozen=True)
class Segmentation:
    """Each user's ``segment``, plus each segment's size and mean profile (one row per genre).

    ``misplaced_share`` is the fraction of users closer to another centroid than to their own.
    """

    members: DataFrame
    sizes: DataFrame
    profiles: DataFrame
    misplaced_share: float


def segment_users(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 6,
    lam: float = DEFAULT_REG_PARAM,
    seed: int = 1,
) -> Segmentation:
    """Assign each user to one of ``k`` segments, all non-empty given ``k`` distinct profiles."""
    rated = ratings.filter(is_valid_rating())
    movie_genres = materialize(
        explode_genres(rated.select("movie_id").distinct(), movies)
    )
    levels = categorical_levels(movie_genres, "genre")
    genres = save_scratch(levels.selectExpr("genre", "code - 1 AS slot"))
    per_movie = movie_genres.join(genres.rows, "genre", "left").groupBy("movie_id")
    genre_indices = materialize(per_movie.agg(F.collect_list("slot").alias("slots")))
    partitioner = KeyPartitioner.of(rated, "user_id")
    indexed = lookup(rated, genre_indices, "movie_id")
    build_profiles = partial(_build_user_profiles, n_genres=genres.count, lam=lam)
    # Initial centroids depend on row order, so make it independent of the upstream partitioning.
    ordered = (
        partitioner.apply(indexed, build_profiles)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    profiles = save_scratch(ordered)
    users, misplaced_share = _assign_segments(profiles, genres.count, k, seed)

    sizes = users.groupBy("segment").agg(F.count("*").alias("n_users"))
    mean_profiles = (
        _segment_sums(users)
        .join(F.broadcast(sizes), "segment")
        .join(genres.rows, "slot")
        .selectExpr("segment", "genre", "value / n_users AS mean_preference")
    )
    n_movies = F.count_distinct("movie_id").alias("n_movies")
    movie_counts = partitioner.apply(
        rated, lambda df: df.groupBy("user_id").agg(n_movies)
    )
    members = movie_counts.join(users.select("user_id", "segment"), "user_id")
    return Segmentation(members, sizes, mean_profiles, misplaced_share)


def _build_user_profiles(rated: DataFrame, n_genres: int, lam: float) -> DataFrame:
    """Return each user's ``profile`` as a struct in MLlib's sparse vector storage format."""
    per_user = (
        rated.withColumn("slot", F.explode_outer("slots"))
        .groupBy("user_id", "slot")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(stars) / sum(n) AS mean"),
            F.expr("sort_array(collect_list(struct(slot, n, stars))) AS cells"),
        )
    )

    def to_preference(stats):
        shrunk = (stats.stars - stats.n * F.col("mean")) / (stats.n + lam)
        value = F.rint(shrunk * 10**PROFILE_DECIMALS) / 10**PROFILE_DECIMALS
        return F.struct(stats.slot.alias("slot"), value.alias("value"))

    entries = F.filter(
        F.transform("cells", to_preference), lambda entry: entry.value != 0
    )
    profile = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(n_genres).alias("size"),
        F.col("entries.slot").alias("indices"),
        F.col("entries.value").alias("values"),
    )
    return per_user.withColumn("entries", entries).select(
        "user_id", profile.alias("profile")
    )


def _with_vectors(table: Scratch) -> DataFrame:
    """Read a scratch table with ``profile`` as a ``VectorUDT``, avoiding a Python conversion."""
    schema = table.rows.drop("profile").schema.add("profile", VectorUDT())
    return table.rows.sparkSession.read.schema(schema).parquet(table.path)


def _segment_sums(users: DataFrame) -> DataFrame:
    entries = users.select(
        "segment", F.inline(F.arrays_zip("profile.indices", "profile.values"))
    )
    per_genre = entries.toDF("segment", "slot", "value").groupBy("segment", "slot")
    return per_genre.agg(F.sum("value").alias("value"))


def _assign_segments(
    profiles: Scratch, n_genres: int, k: int, seed: int
) -> tuple[DataFrame, float]:
    """Return users with their ``segment``, and the misplaced share. Restart on an empty segment."""
    distinct_profiles = save_scratch(profiles.rows.groupBy("profile").count())
    k = min(k, distinct_profiles.count)
    if k < 2:
        return profiles.rows.withColumn("segment", F.lit(1)), 0.0
    k_means = KMeans(
        k=k, featuresCol="profile", weightCol="count", maxIter=STARTING_ITERATIONS
    )
    size_metrics = {
        f"size_{n}": F.count_if(F.col("segment") == n) for n in range(1, k + 1)
    }
    for attempt in range(MAX_RESTARTS):
        init_mode = "random" if attempt else "k-means||"
        model = (
            k_means.setInitMode(init_mode)
            .setSeed(seed + attempt)
            .fit(_with_vectors(distinct_profiles))
        )
        initial = profiles.rows.withColumn(
            "segment", _nearest_centroid(np.array(model.clusterCenters()))
        )
        users = save_scratch(initial, **size_metrics)
        while all(counts := [users.measures[name] for name in size_metrics]):
            centroids = np.zeros((k, n_genres))
            for segment, genre_index, value in _segment_sums(users.rows).collect():
                centroids[segment - 1, genre_index] = value / counts[segment - 1]
            reassigned = users.rows.withColumn("before", F.col("segment"))
            reassigned = reassigned.withColumn("segment", _nearest_centroid(centroids))
            updated = save_scratch(
                reassigned,
                n_moved=F.expr("count_if(segment != before)"),
                **size_metrics,
            )
            if (
                misplaced_share := updated.measures["n_moved"] / updated.count
            ) <= MISPLACED_SHARE:
                return users.rows, misplaced_share
            users.discard()
            users = updated
    raise DataCheckError(
        f"k-means left a segment empty in all of {MAX_RESTARTS} attempts"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to ``profile``."""

    def partial_squared_distance(centroid: np.ndarray) -> Column:
        terms = F.zip_with(
            "profile.indices", "profile.values", lambda i, x: x * F.lit(centroid)[i]
        )
        return float(centroid @ centroid) - 2 * F.aggregate(
            terms, F.lit(0.0), lambda acc, x: acc + x
        )

    candidates = (
        F.struct(partial_squared_distance(c), F.lit(n))
        for n, c in enumerate(centroids, 1)
    )
    return F.least(*candidates)["col2"]

"""Descriptive statistics for ratings, titles, genres and users.

Titles and genres are movie attributes, so ratings are aggregated to one row per movie before the
catalog join. This avoids skew from heavily rated movies, and strings are parsed, shuffled and
grouped once per movie instead of once per rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import each_genre
from halfstar.functions.metrics import sum_or_zero, weighted_mean
from halfstar.functions.ratings import round_for_ranking, is_valid_rating
from halfstar.functions.times import rate_year
from halfstar.operators.prepare import explode_genres, clean_catalog, with_genre_weight
from halfstar.operators.ranking import with_row_number, top_k
from halfstar.plans.grouping import KeyPartitioner
from halfstar.plans.joins import repartition_skew_aware, lookup, union_all
from halfstar.plans.scratch import materialize

# Counts above which a title's mean rating is considered reliable and a user is considered active.
POPULAR_TITLE_THRESHOLD = 200
ACTIVE_USER_THRESHOLD = 100


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each non-null rating value, including invalid ones."""
    return (
        ratings.dropna(subset="rating")
        .groupBy("rating")
        .agg(F.count("*").alias("frequency"))
    )


def movie_counts(ratings: DataFrame) -> DataFrame:
    """Return each movie's total ``n_rows`` and the count, sum, min and max of its valid ratings."""
    valid_rating = F.when(is_valid_rating(), F.col("rating"))
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count(valid_rating).alias("n_rated"),
        F.sum(valid_rating).alias("stars"),
        F.min(valid_rating).alias("min_rating"),
        F.max(valid_rating).alias("max_rating"),
    )


def movie_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``movie_counts`` to the cleaned catalog, as the base for the title and genre tables."""
    return movie_counts(ratings).join(clean_catalog(movies), "movie_id", "left")


def mean_rating() -> Column:
    """Return an aggregate expression for the mean rating, from ``stars`` and ``n_rated``."""
    return F.try_divide(F.sum("stars"), F.sum("n_rated"))


def _count_ratings_by(profile: DataFrame, group_col: str) -> DataFrame:
    return profile.groupBy(group_col).agg(F.sum("n_rows").alias("n_ratings"))


def most_rated(profile: DataFrame, group_col: str = "title", k: int = 20) -> DataFrame:
    """Return the ``k`` values of ``group_col`` with the most ratings.

    Grouping by ``title`` merges remakes, ``movie_id`` keeps them separate, and ``genres`` ranks
    genre combinations.
    """
    return top_k(
        _count_ratings_by(profile, group_col),
        [F.desc("n_ratings"), F.asc_nulls_last(group_col)],
        k,
    )


def most_rated_alphabetically(profile: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` most-rated titles, ranked alphabetically."""
    return top_k(
        most_rated(profile, "title", k).drop("place"), [F.asc_nulls_last("title")], k
    )


def title_stats(profile: DataFrame, count_threshold: int = 0) -> DataFrame:
    """Return rating count, mean, min and max for titles with over ``count_threshold`` ratings."""
    stats = profile.groupBy("title").agg(
        F.sum("n_rated").alias("n_ratings"),
        mean_rating().alias("avg_rating"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )
    return stats.filter(F.col("n_ratings") > count_threshold)


def _order_by_avg_rating() -> list[Column]:
    return [round_for_ranking("avg_rating").desc(), F.asc_nulls_last("title")]


def top_rated_titles(
    profile: DataFrame, count_threshold: int = 0, k: int = 20
) -> DataFrame:
    """Return the top ``k`` titles by mean among those with over ``count_threshold`` ratings."""
    return top_k(title_stats(profile, count_threshold), _order_by_avg_rating(), k)


def titles_by_average(profile: DataFrame) -> DataFrame:
    """Rank all titles by mean rating."""
    return with_row_number(title_stats(profile), _order_by_avg_rating(), "place")


def genre_counts(profile: DataFrame) -> DataFrame:
    """Rank individual genres by number of ratings."""
    counts = _count_ratings_by(profile.select("n_rows", each_genre()), "genre")
    ranked = with_row_number(counts, [F.desc("n_ratings"), "genre"], "place")
    return ranked.select("genre", "n_ratings", F.col("place").cast("int"))


def genre_means(profile: DataFrame, k: int = 35) -> DataFrame:
    """Return the top ``k`` individual genres by mean rating."""
    rated = profile.filter("n_rated > 0").select("stars", "n_rated", each_genre())
    means = rated.groupBy("genre").agg(mean_rating().alias("mean_rating"))
    return top_k(means, [round_for_ranking("mean_rating").desc(), "genre"], k)


def genre_totals(ratings: DataFrame, movies: DataFrame, period_col: str) -> DataFrame:
    """Return ``n_ratings`` and total ``stars`` by ``period_col`` and individual genre."""
    per_movie = (
        ratings.filter(is_valid_rating())
        .groupBy(period_col, "movie_id")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )
    return (
        explode_genres(per_movie, movies)
        .groupBy(period_col, "genre")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars"))
    )


def genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's rating count, mean rating and ``share`` of volume per rating year."""
    totals = materialize(
        genre_totals(ratings.select("*", rate_year()), movies, "rate_year")
    )
    yearly_volume = (
        totals.groupBy("rate_year").agg(F.sum("n_ratings")).toDF("year", "volume")
    )
    # Safe to broadcast: there are at most 9,999 years plus null.
    return totals.join(
        F.broadcast(yearly_volume), F.col("rate_year").eqNullSafe(F.col("year"))
    ).select(
        "rate_year",
        "genre",
        "n_ratings",
        (F.col("stars") / F.col("n_ratings")).alias("mean_rating"),
        (F.col("n_ratings") / F.col("volume")).alias("share"),
    )


def ratings_by_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating count, distinct movies and users, and mean rating by release and rating year.

    Each distinct count is computed separately, as one aggregation would triple the shuffled rows.
    """
    year_cols = ["premier_year", "rate_year"]
    release_years = clean_catalog(movies).select("movie_id", "premier_year")
    rated = ratings.filter(is_valid_rating()).select("*", rate_year())
    per_movie = (
        rated.groupBy("movie_id", "rate_year")
        .agg(F.count("*").alias("n_rated"), F.sum("rating").alias("stars"))
        .join(release_years, "movie_id", "left")
    )
    user_years = lookup(rated, release_years, "movie_id").select(*year_cols, "user_id")
    per_user = KeyPartitioner.of(rated, "user_id").apply(
        user_years, lambda df: df.distinct()
    )
    return (
        union_all([per_movie, per_user])
        .groupBy(*year_cols)
        .agg(
            sum_or_zero("n_rated").alias("n_ratings"),
            F.count("movie_id").alias("n_movies"),
            F.count("user_id").alias("n_users"),
            mean_rating().alias("mean_rating"),
        )
    )


def _genre_weighted_mean() -> Column:
    return weighted_mean(F.col("rating"), F.col("weight")).alias("mean_rating")


def user_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's total ``n_rows``, and ``n_rated`` and ``mean_rating`` over valid ratings.
    The mean weights each rating by its movie's number of genres."""
    valid_rating = F.when(is_valid_rating(), F.col("rating"))
    weighted = with_genre_weight(ratings.withColumn("rating", valid_rating), movies)
    return (
        repartition_skew_aware(
            weighted.select("user_id", "rating", "weight"), "user_id"
        )
        .groupBy("user_id")
        .agg(
            F.expr("count(*) n_rows"),
            F.expr("count(rating) n_rated"),
            _genre_weighted_mean(),
        )
    )


def active_user_means(
    ratings: DataFrame, movies: DataFrame, count_threshold: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Return the mean rating of each user who rated over ``count_threshold`` distinct movies."""
    rated = ratings.filter(is_valid_rating())
    agg_exprs = F.count_distinct("movie_id").alias("n_movies"), _genre_weighted_mean()
    users = KeyPartitioner.of(rated, "user_id").apply(
        with_genre_weight(rated, movies),
        lambda df: df.groupBy("user_id").agg(*agg_exprs),
    )
    return users.filter(F.col("n_movies") > count_threshold)

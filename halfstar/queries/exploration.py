"""Exploratory queries over the rating history: rankings, trends, histograms and estimates."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import reports
from halfstar.jobs.snapshots import RatingSets
from halfstar.operators import describe, histograms, sketches
from halfstar.plans.scratch import scratch_scope
from halfstar.queries.common import (
    build_histogram_sql,
    open_output_store,
    read_ratings_and_movies,
    build_sql,
)
from halfstar.sources.tables import read_table

_TITLE_STATS = """
title_stats AS (
    SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating,
           min(rating) AS min_rating, max(rating) AS max_rating
    FROM tidy WHERE on_scale GROUP BY title
)"""


def _load_movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.movie_profile(*read_ratings_and_movies(spark, data_dir))


def data_overview_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish previews, shapes, invalid titles and a profile of both splits; return the profile."""
    tables = reports.overview_tables(RatingSets.from_folder(spark, data_dir))
    return open_output_store(spark, out_dir, "overview").publish(tables).read("profile")


DATA_OVERVIEW_REPORT_SQL = build_sql("""
SELECT split_name, count(user_id) AS n_rows, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT movie_id) AS distinct_movies,
       count(DISTINCT [genres]) FILTER (user_id IS NOT NULL) AS distinct_genres,
       count(user_id) - count(title) AS untitled_rows, avg(rating) FILTER (on_scale) AS mean_rating
FROM (VALUES ('train'), ('validation')) AS splits(split_name) LEFT JOIN tidy_sets USING (split_name)
GROUP BY split_name
""")


@scratch_scope()
def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all descriptive statistics tables in one run and return the five rankings."""
    tables = reports.exploration_tables(*read_ratings_and_movies(spark, data_dir))
    return reports.read_rankings(
        open_output_store(spark, out_dir, "exploration").publish(tables)
    )


EXPLORATION_REPORT_SQL = build_sql(
    """
    SELECT section,
           row_number() OVER (
               PARTITION BY section ORDER BY round(score, 9) DESC, label
           )::INT AS place,
           label, score
    FROM scores QUALIFY place <= 20 OR section = 'genres'
    """,
    _TITLE_STATS,
    """scores(section, label, score) AS (
        SELECT 'most_rated', title, count(*)::DOUBLE FROM tidy GROUP BY title
        UNION ALL SELECT 'combinations', genres, count(*) FROM tidy GROUP BY genres
        UNION ALL SELECT 'genres', genre, count(*) FROM exploded WHERE split_name = 'train'
            GROUP BY genre
        UNION ALL SELECT 'best_average', title, avg_rating FROM title_stats
        UNION ALL SELECT 'best_supported', title, avg_rating FROM title_stats WHERE n_ratings > 200
    )""",
)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value."""
    return describe.rating_distribution(read_table(spark, data_dir, "ratings"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS frequency FROM ratings WHERE NOT isnan(rating) GROUP BY rating
"""


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles with the most ratings."""
    return describe.most_rated(_load_movie_profile(spark, data_dir))


MOST_RATED_TITLES_SQL = build_sql("""
SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INT AS place, title, count(*) AS n_ratings
FROM tidy GROUP BY title QUALIFY place <= 20
""")


def top_titles_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most-rated titles in alphabetical order."""
    return describe.most_rated_alphabetically(_load_movie_profile(spark, data_dir))


TOP_TITLES_ALPHABETICAL_SQL = build_sql("""
SELECT row_number() OVER (ORDER BY title)::INT AS place, *
FROM (SELECT title, count(*) AS n_ratings FROM tidy GROUP BY title ORDER BY 2 DESC, 1 LIMIT 25)
""")


def titles_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by mean rating, with each title's rating count, minimum and maximum."""
    return describe.titles_by_average(_load_movie_profile(spark, data_dir))


TITLES_BY_AVERAGE_SQL = build_sql(
    """
    SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC, title) AS place, *
    FROM title_stats
    """,
    _TITLE_STATS,
)


def best_average_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles with the highest mean rating, regardless of rating count."""
    return describe.top_rated_titles(_load_movie_profile(spark, data_dir))


_BEST_TITLES = """
SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC, title)::INT AS place, *
FROM title_stats WHERE n_ratings > {} QUALIFY place <= 20
"""
BEST_AVERAGE_TITLES_SQL = build_sql(_BEST_TITLES.format(0), _TITLE_STATS)


def best_supported_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles with the highest mean rating among those with more than 200 ratings."""
    return describe.top_rated_titles(
        _load_movie_profile(spark, data_dir), describe.POPULAR_TITLE_THRESHOLD
    )


BEST_SUPPORTED_TITLES_SQL = build_sql(_BEST_TITLES.format(200), _TITLE_STATS)


def top_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-rated genre combinations."""
    return describe.most_rated(_load_movie_profile(spark, data_dir), "genres")


TOP_GENRE_COMBINATIONS_SQL = build_sql("""
SELECT row_number() OVER (ORDER BY count(*) DESC, genres)::INT AS place, genres,
       count(*) AS n_ratings
FROM tidy GROUP BY genres QUALIFY place <= 20
""")


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual genres by rating count."""
    return describe.genre_counts(_load_movie_profile(spark, data_dir))


GENRE_COUNTS_SQL = build_sql("""
SELECT genre, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS place
FROM exploded WHERE split_name = 'train' GROUP BY genre
""")


def genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35 individual genres with the highest mean rating."""
    return describe.genre_means(_load_movie_profile(spark, data_dir))


GENRE_MEANS_SQL = build_sql("""
SELECT row_number() OVER (ORDER BY round(avg(rating), 9) DESC, genre)::INT AS place, genre,
       avg(rating) AS mean_rating
FROM train GROUP BY genre QUALIFY place <= 35
""")


def genre_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count, mean rating and share of ratings per rating year."""
    return describe.genre_trends(*read_ratings_and_movies(spark, data_dir))


GENRE_TRENDS_BY_YEAR_SQL = build_sql("""
SELECT rate_year, genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY rate_year) AS share
FROM train GROUP BY rate_year, genre
""")


def ratings_by_premiere_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by movie release year and rating year."""
    return describe.ratings_by_age(*read_ratings_and_movies(spark, data_dir))


RATINGS_BY_PREMIERE_AND_YEAR_SQL = build_sql("""
SELECT premier_year, rate_year, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM tidy WHERE on_scale GROUP BY premier_year, rate_year
""")


def active_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each user who rated more than 100 movies."""
    return describe.active_user_means(*read_ratings_and_movies(spark, data_dir))


ACTIVE_USER_MEANS_SQL = build_sql("""
SELECT user_id, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM train GROUP BY user_id HAVING n_movies > 100
""")


def title_average_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of mean ratings for titles with over 200 ratings, with bin width 0.2."""
    return histograms.title_average_histogram(_load_movie_profile(spark, data_dir))


TITLE_AVERAGE_HISTOGRAM_SQL = build_histogram_sql(
    "SELECT avg_rating AS x FROM title_stats WHERE n_ratings > 200",
    "n_titles",
    _TITLE_STATS,
    width="0.2",
)


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per movie, in 30 log-scale bins."""
    counts = describe.movie_counts(read_table(spark, data_dir, "ratings"))
    return histograms.movie_popularity_histogram(counts)


MOVIE_POPULARITY_HISTOGRAM_SQL = build_histogram_sql(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY movie_id",
    "n_movies",
    edge="pow(10, {})",
)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per user, in 30 log-scale bins."""
    counts = read_table(spark, data_dir, "ratings").groupBy("user_id").count()
    return histograms.user_activity_histogram(counts.toDF("user_id", "n_rows"))


USER_ACTIVITY_HISTOGRAM_SQL = build_histogram_sql(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY user_id",
    "n_users",
    edge="pow(10, {})",
)


def movie_id_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings by movie id, with bin width 500."""
    return histograms.movie_id_histogram(read_table(spark, data_dir, "ratings"))


MOVIE_ID_HISTOGRAM_SQL = """
SELECT (centre // 500)::BIGINT AS bin, try_cast(centre - 250 AS BIGINT) AS lo,
       try_cast(centre + 250 AS BIGINT) AS hi, count(*) AS n_ratings
FROM (
    SELECT shifted - (shifted % 500 + 500) % 500 AS centre
    FROM (SELECT movie_id::HUGEINT + if(movie_id = min(movie_id) OVER (), 250, 249) AS shifted
          FROM ratings)
) GROUP BY centre
"""


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of mean ratings per user, in 30 bins."""
    users = describe.user_profile(*read_ratings_and_movies(spark, data_dir))
    return histograms.user_mean_histogram(users)


USER_MEAN_HISTOGRAM_SQL = build_histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY user_id QUALIFY count(*) OVER () >= 100",
    "n_users",
)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of users, movies, pairs and genre combinations."""
    return sketches.estimate_cardinalities(*read_ratings_and_movies(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate yearly and cumulative distinct user counts for each genre."""
    return sketches.estimate_users_per_genre(*read_ratings_and_movies(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings, activity and means, for choosing strata and thresholds."""
    return sketches.activity_quantiles(read_table(spark, data_dir, "ratings"))

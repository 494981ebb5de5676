"""Streaming queries that process all available feed data and return their output table.

When rerun with the same ``out_dir``, a query processes only data that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.maintenance import read_movie_effects
from halfstar.jobs.training import train_effects
from halfstar.models.effects import EffectsModel
from halfstar.queries.common import (
    REGULARIZED_FIT_CTES,
    build_effects_ctes,
    open_output_store,
    read_ratings_and_movies,
    build_sql,
)
from halfstar.sources.tables import read_table, table_path
from halfstar.streaming import ratings, statistics
from halfstar.streaming.sinks import Sink
from halfstar.streaming.sources import read_feed


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "rating_feed"))


def stream_tidy_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each feed record with its rating year and cleaned movie attributes."""
    sink = Sink(open_output_store(spark, out_dir, "tidy-feed"))
    ratings.enrich_feed(
        _load_feed(spark, data_dir), read_table(spark, data_dir, "movies"), sink
    )
    return sink.read("tidy_ratings")


STREAM_TIDY_RATINGS_SQL = build_sql("""
SELECT delivery_id, user_id, movie_id, rating, rate_year, title, premier_year, genres FROM tidy_feed
""")


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate ratings that the feed delivered more than once."""
    sink = Sink(open_output_store(spark, out_dir, "messages"))
    ratings.deduplicate_feed(_load_feed(spark, data_dir), sink)
    return sink.read("messages")


STREAM_DROP_REDELIVERIES_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM rating_feed
"""


def stream_current_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user and movie from the feed."""
    sink = Sink(open_output_store(spark, out_dir, "current-ratings"))
    ratings.upsert_current_ratings(_load_feed(spark, data_dir), sink)
    return ratings.read_current_ratings(sink.store)


STREAM_CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, delivery_id
FROM rating_feed WHERE rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, delivery_id
) = 1
"""


def stream_daily_genre_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain rating counts and means by genre and rating date. Late data updates past days."""
    sink = Sink(open_output_store(spark, out_dir, "daily-genres"))
    movies = read_table(spark, data_dir, "movies")
    statistics.maintain_daily_genre_stats(_load_feed(spark, data_dir), movies, sink)
    return statistics.read_daily_genre_stats(sink.store)


STREAM_DAILY_GENRE_STATS_SQL = build_sql("""
SELECT rate_date, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM feed WHERE rate_year >= 1970 GROUP BY rate_date, genre
""")


def stream_most_rated_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the 20 most-rated titles in the feed."""
    sink = Sink(open_output_store(spark, out_dir, "chart"))
    movies = read_table(spark, data_dir, "movies")
    statistics.maintain_most_rated_titles(_load_feed(spark, data_dir), movies, sink)
    return statistics.read_leaderboard(sink.store)


STREAM_MOST_RATED_TITLES_SQL = build_sql("""
SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INT AS place, title, count(*) AS n_ratings
FROM tidy_feed GROUP BY title QUALIFY place <= 20
""")


def stream_movie_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally fit the global mean and regularized movie effects from the feed."""
    sink = Sink(open_output_store(spark, out_dir, "live-effects"))
    movies = read_table(spark, data_dir, "movies")
    statistics.maintain_movie_effects(_load_feed(spark, data_dir), movies, sink)
    return read_movie_effects(sink.store).select("movie_id", "n_i", "mu", "b_i")


STREAM_MOVIE_EFFECTS_SQL = build_sql(
    "SELECT movie_id, n_i, mu, b_i FROM movie_fit",
    build_effects_ctes("(SELECT 5 AS lam)", "feed"),
)


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the daily RMSE on the feed of a model trained once on the rating history."""
    store = open_output_store(spark, out_dir, "error-monitor")
    history, movies = read_ratings_and_movies(spark, data_dir)
    saved_model = (store / "model").latest() or train_effects(
        history, movies, store / "model"
    )
    sink = Sink(store / "monitor")
    statistics.monitor_errors(
        _load_feed(spark, data_dir), EffectsModel.load(saved_model), movies, sink
    )
    return statistics.read_daily_scores(sink.store)


STREAM_ERROR_MONITOR_SQL = build_sql(
    """
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS n_rows,
           count(*) - count(b_i + b_u) AS n_cold,
           sqrt(avg((rating - mean.mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ^ 2)) AS rmse,
           rmse < 0.8775 AS meets_target
    FROM feed LEFT JOIN movie_fit USING (movie_id) LEFT JOIN user_fit USING (user_id), mean
    GROUP BY 1
    """,
    REGULARIZED_FIT_CTES,
)


def stream_fold_in_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update user effects from the history and the feed combined, keeping movie effects fixed."""
    store = open_output_store(spark, out_dir, "live-users")
    history, movies = read_ratings_and_movies(spark, data_dir)
    saved_model = (store / "model").latest() or train_effects(
        history, movies, store / "model"
    )
    model = EffectsModel.load(saved_model)
    sink = Sink(store / "users")
    statistics.fold_in_users(_load_feed(spark, data_dir), model, movies, sink)
    return statistics.read_folded_model(sink.store, model).users


STREAM_FOLD_IN_USERS_SQL = build_sql(
    """
    SELECT user_id, count(*) AS n_u, count(delivery_id) AS n_new,
           sum(rating - mean.mu - coalesce(b_i, 0)) / (count(*) + 5) AS b_u
    FROM (FROM train UNION ALL FROM messages) LEFT JOIN movie_fit USING (movie_id), mean
    GROUP BY user_id
    """,
    REGULARIZED_FIT_CTES,
    """messages AS (
        FROM feed
        WINDOW message AS (PARTITION BY user_id, movie_id, rating, rated_at)
        QUALIFY delivery_id = min(delivery_id) OVER message
    )""",
)

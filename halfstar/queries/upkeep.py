"""Queries for key lookups, incremental updates from the feed, and table comparisons."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import comparisons, distinct_counts, growing_split, history
from halfstar.jobs.snapshots import SPLITS
from halfstar.operators.merging import current_ratings
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import union_with_label
from halfstar.queries.common import open_output_store, build_sql
from halfstar.sources.tables import RATING_COLUMNS, read_table, read_tables


def lookup_stored_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the stored rating for each delivery's user and movie as of its ``rated_at``."""
    store = open_output_store(spark, out_dir, "history")
    version = store.latest() or history.store_history(
        read_table(spark, data_dir, "ratings"), store
    )
    requests = read_table(spark, data_dir, "rating_feed").drop("rating", "received_at")
    return history.look_up_ratings(requests, version)


LOOKUP_STORED_RATINGS_SQL = """
SELECT delivery_id, user_id, movie_id, rated_at, n_stored,
       if(in_time, stars, NULL) AS stored_rating, if(in_time, stored_at, NULL) AS stored_at
FROM (
    SELECT asked.*, stored.rating AS stars, stored.rated_at AS stored_at,
           count(stored.rating) OVER (PARTITION BY delivery_id) AS n_stored,
           coalesce(stored.rated_at <= asked.rated_at, true) AS in_time
    FROM rating_feed AS asked
    LEFT JOIN (FROM ratings WHERE rating BETWEEN 0.5 AND 5) AS stored USING (user_id, movie_id)
) AS met
QUALIFY row_number() OVER (
    PARTITION BY delivery_id ORDER BY in_time DESC, met.stored_at DESC NULLS LAST, stars DESC
) = 1
"""


def refresh_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact distinct counts from stored sets, after the initial load and each feed day."""
    ratings, feed, movies = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies"
    )
    store = open_output_store(spark, out_dir, "distinct-counts")
    if store.latest() is None:
        distinct_counts.store_distinct_counts(ratings, movies, store)
    counts = distinct_counts.add_deliveries_to_distinct_counts(feed, movies, store)
    return distinct_counts.read_distinct_counts(counts)


REFRESH_DISTINCT_COUNTS_SQL = build_sql(
    """
    SELECT count(loads.day) OVER (ORDER BY loads.day NULLS FIRST)::INT AS load_no,
           loads.day AS received_date, count(user_id) AS n_rows,
           count(DISTINCT user_id) AS distinct_users, count(DISTINCT movie_id) AS distinct_movies,
           count(DISTINCT pair) AS distinct_pairs, count(DISTINCT combination) AS distinct_genres
    FROM (SELECT day FROM dated UNION SELECT NULL) AS loads
    LEFT JOIN dated ON dated.day IS NULL OR dated.day <= loads.day
    GROUP BY loads.day
    """,
    """dated AS (
        SELECT user_id, movie_id, [user_id, movie_id] AS pair, [genres] AS combination,
               make_timestamp(epoch_us(received_at))::DATE AS day
        FROM tidy_sets WHERE split_name <> 'validation'
    )""",
)


def extend_stored_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the historical split, extend it with the feed, and publish the validated datasets."""
    store = open_output_store(spark, out_dir, "growing-split")
    if (store / "draw").latest() is None:
        growing_split.store_split(
            read_table(spark, data_dir, "ratings"), store / "draw"
        )
    extended = growing_split.extend_split(
        read_table(spark, data_dir, "rating_feed"), store / "draw"
    )
    published = growing_split.publish_split(extended, store / "sets")
    df = union_with_label(
        "split_name", **{name: published.read(name) for name in SPLITS}
    )
    return df.select(*df.columns[1:], "split_name")


def diff_rating_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the ratings before and after merging the feed, and return the rows that differ."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    combined = ratings.union(feed.select(*RATING_COLUMNS))
    store = open_output_store(spark, out_dir, "rating-versions")
    versions = run_concurrently(
        spark,
        lambda: comparisons.store_rating_version(ratings, store / "before"),
        lambda: comparisons.store_rating_version(
            combined, store / "after", merge=current_ratings
        ),
    )
    return comparisons.diff_rating_versions(*versions, store / "diff").read(
        "differences"
    )


DIFF_RATING_VERSIONS_SQL = """
WITH later AS (
    FROM (FROM ratings UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rating_feed)
    WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
    ) = 1
),
counted AS (
    SELECT user_id, movie_id, rating, rated_at,
           count(*) FILTER (NOT is_later) AS n_before, count(*) FILTER (is_later) AS n_after
    FROM (SELECT *, false AS is_later FROM ratings UNION ALL SELECT *, true FROM later) GROUP BY ALL
)
SELECT *, CASE WHEN sum(n_before) OVER pair = 0 THEN 'added'
               WHEN sum(n_after) OVER pair = 0 THEN 'removed'
               WHEN least(n_before, n_after) > 0 THEN 'deduplicated' ELSE 'revised' END AS change
FROM counted WINDOW pair AS (PARTITION BY user_id, movie_id) QUALIFY n_before <> n_after
"""


def compare_set_distributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure holdout and feed drift from training in rating, time, popularity and activity."""
    table_names = ("holdout_ratings", "rating_feed")
    comparison_dfs = {name: read_table(spark, data_dir, name) for name in table_names}
    training = read_table(spark, data_dir, "ratings")
    store = open_output_store(spark, out_dir, "distributions")
    return comparisons.compare_sets(training, comparison_dfs, store).read("comparison")


COMPARE_SET_DISTRIBUTIONS_SQL = build_sql(
    """
    SELECT table_b, feature, n_a, n_b, median_a, median_b, gap / (n_a * n_b) AS max_gap,
           value AS gap_at
    FROM sizes LEFT JOIN gaps USING (table_b, feature)
    QUALIFY row_number() OVER (PARTITION BY table_b, feature ORDER BY gap DESC, value) = 1
    """,
    """features AS (
        SELECT split_name, feature, exact, if(feature = 'rating', stars, exact::DOUBLE) AS value
        FROM (
            SELECT split_name, rating AS stars, (rating * 2 ** 53)::BIGINT AS rating, rated_at,
                   count(*) FILTER (split_name = 'train') OVER (PARTITION BY movie_id)
                       AS movie_support,
                   count(*) FILTER (split_name = 'train') OVER (PARTITION BY user_id)
                       AS user_support
            FROM tidy_sets WHERE on_scale
        ) UNPIVOT (exact FOR feature IN (rating, rated_at, movie_support, user_support))
    )""",
    """compared AS (
        SELECT table_b, asked.feature, exact, value, split_name = 'train' AS in_a
        FROM (VALUES ('holdout_ratings', 'validation'), ('rating_feed', 'feed')) AS b(table_b, name)
        CROSS JOIN unnest(['rating', 'rated_at', 'movie_support', 'user_support']) AS asked(feature)
        LEFT JOIN features ON features.feature = asked.feature AND split_name IN ('train', name)
    )""",
    """sizes AS (
        SELECT table_b, feature, count(*) FILTER (in_a) AS n_a, count(*) FILTER (NOT in_a) AS n_b,
               median(value) FILTER (in_a) AS median_a, median(value) FILTER (NOT in_a) AS median_b
        FROM compared GROUP BY ALL
    )""",
    """gaps AS (
        SELECT table_b, feature, value, abs(
            n_b * count(*) FILTER (in_a) OVER so_far - n_a * count(*) FILTER (NOT in_a) OVER so_far
        ) AS gap
        FROM compared JOIN sizes USING (table_b, feature) WHERE n_a > 0 AND n_b > 0
        WINDOW so_far AS (PARTITION BY table_b, feature ORDER BY exact)
    )""",
)

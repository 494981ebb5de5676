"""Queries for ingesting releases and for writing and updating tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import ingest, maintenance
from halfstar.jobs.snapshots import RatingSets, load_snapshot, store_snapshot
from halfstar.plans.joins import union_with_label
from halfstar.queries.common import open_output_store, build_sql
from halfstar.sources.tables import read_table, read_tables

JUDGED_RATING_LINES = r"""
judged_lines AS (
    SELECT *, CASE
        WHEN len(f) = 0 THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT (f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT (f[3] SIMILAR TO '[0-9]+(\.[0-9]+)?'
                  AND try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5) THEN 'bad_rating'
        WHEN NOT f[4] SIMILAR TO '[0-9]{1,18}|NA' THEN 'bad_time' END AS reason
    FROM (SELECT *, [x FOR x IN regexp_split_to_array(line_text, '::|[ \t]') IF x <> ''] AS f
          FROM rating_lines)
)"""
CATALOG_FIELDS = """
catalog_fields AS (
    SELECT line_id, line_text, f[1] AS id_text,
           CASE WHEN f[1] SIMILAR TO '[0-9]{1,18}' THEN f[1]::BIGINT END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line_text, '::') AS f FROM catalog_lines)
)"""


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid rating line with its source file and first failed validation rule."""
    lines = read_table(spark, data_dir, "rating_lines")
    store = open_output_store(spark, out_dir, "quarantine")
    return ingest.quarantine_ratings(lines, store).read("rejected_rating_lines")


REJECTED_RATING_LINES_SQL = build_sql(
    "SELECT line_id, file_name, line_text, reason FROM judged_lines WHERE reason IS NOT NULL",
    JUDGED_RATING_LINES,
)


def ingest_catalog_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse catalog lines into three fields; write rows with a valid ID and quarantine the rest."""
    lines = read_table(spark, data_dir, "catalog_lines")
    published = ingest.ingest_catalog(
        lines, open_output_store(spark, out_dir, "catalog")
    )
    all_rows = published.read("entries").union(published.read("rejected_lines"))
    return all_rows.drop("file_name", "line_text")


INGEST_CATALOG_LINES_SQL = build_sql(
    "SELECT * EXCLUDE (line_text) FROM catalog_fields", CATALOG_FIELDS
)


def archive_member_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract numbered lines from archived rating and catalog files, reporting corrupt archives."""
    archives = read_table(spark, data_dir, "release_archives")
    extracted = ingest.extract_archives(
        archives, open_output_store(spark, out_dir, "members")
    )
    return extracted.read("lines").drop("file_name")


def snapshot_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the enriched training and validation sets, then read it back."""
    store = open_output_store(spark, out_dir, "snapshot")
    store_snapshot(RatingSets.from_folder(spark, data_dir), store)
    return load_snapshot(store.current())


SNAPSHOT_ROUND_TRIP_SQL = build_sql("FROM both_sets LEFT JOIN movies USING (movie_id)")


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical, holdout and feed ratings by name, adding an ``origin`` column."""
    table_names = ("ratings", "holdout_ratings", "rating_feed")
    return union_with_label(
        "origin", **{name: read_table(spark, data_dir, name) for name in table_names}
    )


APPEND_BY_NAME_SQL = """
SELECT 'ratings' AS origin, * FROM ratings
UNION ALL BY NAME SELECT 'holdout_ratings' AS origin, * FROM holdout_ratings
UNION ALL BY NAME SELECT 'rating_feed' AS origin, * FROM rating_feed
"""


def upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table, initializing it from history if needed."""
    store = open_output_store(spark, out_dir, "current-ratings")
    if store.latest() is None:
        maintenance.store_current_ratings(read_table(spark, data_dir, "ratings"), store)
    feed = read_table(spark, data_dir, "rating_feed")
    return maintenance.read_ratings(maintenance.upsert_ratings(feed, store))


UPSERT_RATINGS_SQL = build_sql("""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN split_name = 'train' THEN 'unchanged'
            WHEN bool_or(split_name = 'train') OVER pair THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM tidy_sets WHERE on_scale AND split_name <> 'validation'
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC, split_name DESC) = 1
""")


def upsert_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert catalog lines into the stored catalog, initializing it from ``movies`` if needed."""
    store = open_output_store(spark, out_dir, "catalog")
    if store.latest() is None:
        maintenance.store_catalog(read_table(spark, data_dir, "movies"), store)
    lines = read_table(spark, data_dir, "catalog_lines")
    return maintenance.upsert_catalog(lines, store).read("movies")


UPSERT_CATALOG_SQL = build_sql(
    """
    SELECT movie_id, coalesce(r.title, m.title) AS title, coalesce(r.genres, m.genres) AS genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted'
                WHEN r.movie_id IS NULL OR (r.title = m.title AND r.genres = m.genres)
                    THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM movies AS m FULL JOIN (
        FROM catalog_fields WHERE movie_id IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
    ) AS r USING (movie_id)
    """,
    CATALOG_FIELDS,
)


def refresh_movie_sums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally add the feed to historical per-movie sums and return regularized effects."""
    ratings, feed, movies = read_tables(
        spark, data_dir, "ratings", "rating_feed", "movies"
    )
    store = open_output_store(spark, out_dir, "movie-sums")
    if store.latest() is None:
        maintenance.store_movie_sums(ratings, movies, store)
    maintenance.add_deliveries_to_movie_sums(feed, movies, store)
    return maintenance.read_movie_effects(store).drop("mu")


REFRESH_MOVIE_SUMS_SQL = build_sql("""
SELECT movie_id, count(*) AS n_i, count(delivery_id) AS n_new, sum(rating - mu) AS s,
       s / (n_i + 5) AS b_i
FROM (SELECT *, avg(rating) OVER () AS mu FROM (FROM train UNION ALL FROM feed))
GROUP BY movie_id
""")

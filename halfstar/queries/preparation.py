"""Queries for preparing, splitting and auditing the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.snapshots import RatingSets
from halfstar.operators import prepare, quality, splitting
from halfstar.plans.joins import union_with_label
from halfstar.queries.common import (
    open_output_store,
    read_ratings_and_movies,
    build_sql,
)
from halfstar.sources.tables import USER_MOVIE_KEY, read_table, read_tables, table_path


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with its movie's title and genres."""
    return prepare.enrich(*read_ratings_and_movies(spark, data_dir))


ENRICH_RATINGS_SQL = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"


def tidy_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its year and its movie's cleaned title, release year and genres."""
    return prepare.tidy(*read_ratings_and_movies(spark, data_dir))


TIDY_RATINGS_SQL = build_sql(
    "SELECT user_id, movie_id, rating, rate_year, title, premier_year, genres FROM tidy"
)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each rating into one row per genre of its movie."""
    return prepare.explode_genres(*read_ratings_and_movies(spark, data_dir)).drop(
        "rated_at"
    )


EXPLODE_GENRES_SQL = build_sql(
    "SELECT user_id, movie_id, rating, genres, unnest(genre_list) AS genre FROM tidy"
)


def genre_combination_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the rated genre combinations, save the mapping and return encoded ratings."""
    ratings, movies = read_ratings_and_movies(spark, data_dir)
    tables = {"levels": prepare.genre_levels(ratings, movies)}
    published = open_output_store(spark, out_dir, "genre-levels").publish(tables)
    return prepare.encode_genres(
        ratings.select(*USER_MOVIE_KEY), movies, published.read("levels")
    )


GENRE_COMBINATION_CODES_SQL = build_sql("""
SELECT user_id, movie_id, genres,
       CASE WHEN genres IS NOT NULL THEN dense_rank() OVER (ORDER BY genres) END::INT AS code
FROM tidy
""")


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rated genre combinations, with codes assigned in sorted order."""
    return prepare.genre_levels(*read_ratings_and_movies(spark, data_dir))


CATEGORICAL_LEVELS_SQL = build_sql("""
SELECT genres, row_number() OVER (ORDER BY genres)::INT AS code
FROM tidy WHERE genres IS NOT NULL GROUP BY genres
""")


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned title of each rated movie."""
    return prepare.title_lookup(*read_ratings_and_movies(spark, data_dir))


TITLE_LOOKUP_SQL = build_sql("SELECT DISTINCT movie_id, title FROM tidy")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum's rating range, row count and sample size for a 10% stratified sample."""
    sample = splitting.sample_ratings(read_table(spark, data_dir, "ratings"))
    return splitting.describe_strata(sample, "rating")


STRATIFIED_SPLIT_SQL = build_sql(
    """
    SELECT greatest(len([cut FOR cut IN cuts IF cut < rating]), 1)::INT AS stratum,
           min(rating) AS least, max(rating) AS most, count(*) AS n_rows,
           (count(*) + 9) // 10 AS n_drawn
    FROM tidy, quartiles WHERE on_scale GROUP BY 1
    """,
    """quartiles AS (
        SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cuts
        FROM tidy WHERE on_scale
    )""",
)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of each rating stratum for the holdout, then exclude cold-start rows."""
    return splitting.holdout_split(read_table(spark, data_dir, "ratings"))


def repair_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both input splits, with holdout rows for unseen users or movies moved to training."""
    return splitting.repair_cold_start(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )


REPAIR_COLD_START_SQL = build_sql("""
SELECT user_id, movie_id, rating, rated_at, if(cold, 'train', split_name) AS split_name,
       cold AS moved
FROM (SELECT *, user_id NOT IN (SELECT user_id FROM ratings)
                OR movie_id NOT IN (SELECT movie_id FROM ratings) AS cold
      FROM both_sets)
""")


def preview_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each split."""
    return RatingSets.from_folder(spark, data_dir).for_each(quality.preview)


PREVIEW_SPLITS_SQL = build_sql("""
SELECT split_name,
       row_number() OVER (
           PARTITION BY split_name ORDER BY user_id, movie_id, rated_at, rating
       )::INT AS place,
       user_id, movie_id, rating, rated_at, title, genres
FROM both_sets LEFT JOIN movies USING (movie_id) QUALIFY place <= 5
""")


def compare_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw ratings table's row count and columns with the raw holdout and feed."""

    def read_raw_table(name: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, name))

    ratings = read_raw_table("ratings")
    other_tables = ("holdout_ratings", "rating_feed")
    comparisons = {
        name: quality.compare_shapes(ratings, read_raw_table(name))
        for name in other_tables
    }
    return union_with_label("table_b", **comparisons)


COMPARE_TABLE_SHAPES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_b, rows_a, rows_b, len(a)::INT AS cols_a, len(b)::INT AS cols_b,
           len(list_intersect(a, b))::INT AS cols_common, cols_a - cols_common AS cols_a_only,
           cols_b - cols_common AS cols_b_only, least(rows_a, rows_b) AS rows_common,
           rows_a - rows_common AS rows_a_only, rows_b - rows_common AS rows_b_only
    FROM (SELECT count(*) AS rows_a FROM ratings), (SELECT count(*) AS rows_b FROM {name}),
         (SELECT list(column_name) AS a FROM (DESCRIBE ratings)),
         (SELECT list(column_name) AS b FROM (DESCRIBE {name}))
    """ for name in ("holdout_ratings", "rating_feed"))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users, movies and genre combinations in the ratings."""
    profile = quality.overview(*read_ratings_and_movies(spark, data_dir))
    return profile.select("distinct_users", "distinct_movies", "distinct_genres")


CARDINALITY_PROFILE_SQL = build_sql("""
SELECT count(DISTINCT user_id) AS distinct_users, count(DISTINCT movie_id) AS distinct_movies,
       count(DISTINCT [genres]) AS distinct_genres
FROM tidy
""")


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings in either split with a null title or release year after cleaning."""
    return RatingSets.from_folder(spark, data_dir).for_each(quality.missing_titles)


MISSING_VALUE_AUDIT_SQL = build_sql("""
SELECT split_name, user_id, movie_id, rating, rated_at, raw_title, listed
FROM tidy_sets WHERE split_name <> 'feed' AND (title IS NULL OR premier_year IS NULL)
""")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-movie pairs with more than one rating."""
    return quality.find_duplicate_pairs(read_table(spark, data_dir, "ratings"))


DUPLICATE_AUDIT_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT (rating, rated_at)) AS n_versions,
       count(DISTINCT [rating]) AS n_values,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1
"""


def holdout_without_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop holdout rows that duplicate training rows and flag remaining pairs seen in training."""
    return quality.remove_leaked_rows(
        *read_tables(spark, data_dir, "holdout_ratings", "ratings")
    )


HOLDOUT_WITHOUT_LEAKS_SQL = """
SELECT h.*, EXISTS (
    FROM ratings AS r WHERE r.user_id = h.user_id AND r.movie_id = h.movie_id
) AS pair_in_training
FROM holdout_ratings AS h ANTI JOIN ratings AS r
  ON r.user_id = h.user_id AND r.movie_id = h.movie_id
 AND r.rating IS NOT DISTINCT FROM h.rating AND r.rated_at IS NOT DISTINCT FROM h.rated_at
"""

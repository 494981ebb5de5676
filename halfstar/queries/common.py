"""Shared helpers for the built-in queries and their reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import TrainingSet
from halfstar.plans.scratch import create_temp_dir
from halfstar.sources.store import Store
from halfstar.sources.tables import read_tables


def open_output_store(spark: SparkSession, out_dir: str | None, prefix: str) -> Store:
    """Open the store at ``out_dir``, or in a new shared temp directory named with ``prefix``."""
    return Store(spark, out_dir or create_temp_dir(spark, prefix))


def read_ratings_and_movies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the rating history and the movie catalogue."""
    return read_tables(spark, data_dir, "ratings", "movies")


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the rating history as a training set in which each rating counts once per genre."""
    return TrainingSet.of(*read_ratings_and_movies(spark, data_dir))


# The characters with Unicode's White_Space property.
_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TITLE_PATTERN = rf"(?s)(.*){_WHITESPACE_PATTERN}\(([0-9]+)\)"

# The reference SQL is deliberately naive: it explodes every rating to one row per genre, so that it
# shares no optimizations with the Spark implementation.
_SHARED_CTES = f"""
catalog AS (
    SELECT movie_id, genres, title AS raw_title,
           CASE WHEN regexp_matches(trimmed, '{_TITLE_PATTERN}')
                THEN regexp_extract(trimmed, '{_TITLE_PATTERN}', 1) END AS title,
           try_cast(regexp_extract(trimmed, '{_TITLE_PATTERN}', 2) AS INT) AS premier_year
    FROM (SELECT *, regexp_replace(title, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS trimmed FROM movies)
),
both_sets AS (
    SELECT 'train' AS split_name, * FROM ratings
    UNION ALL SELECT 'validation', * FROM holdout_ratings
),
tidy_sets AS (
    SELECT *, catalog.movie_id IS NOT NULL AS listed, rating BETWEEN 0.5 AND 5 AS on_scale,
           string_split(coalesce(genres, '(no genres listed)'), '|') AS genre_list,
           CASE WHEN rated_at BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(rated_at * 1000000)::DATE END AS rate_date,
           year(rate_date)::INT AS rate_year
    FROM (FROM both_sets UNION ALL BY NAME SELECT 'feed' AS split_name, * FROM rating_feed)
    LEFT JOIN catalog USING (movie_id)
),
tidy AS (FROM tidy_sets WHERE split_name = 'train'),
tidy_feed AS (FROM tidy_sets WHERE split_name = 'feed'),
exploded AS (SELECT *, unnest(genre_list) AS genre FROM tidy_sets),
train AS (FROM exploded WHERE split_name = 'train' AND on_scale),
holdout AS (FROM exploded WHERE split_name = 'validation' AND on_scale),
feed AS (FROM exploded WHERE split_name = 'feed' AND on_scale),
validation AS (
    FROM holdout
    WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
),
grid AS (SELECT step / 4 AS lam FROM range(41) AS steps(step))
"""


def build_sql(select: str, *ctes: str) -> str:
    """Build a DuckDB statement from the shared CTEs, any additional ``ctes`` and ``select``."""
    return f"WITH {', '.join([_SHARED_CTES, *ctes])}\n{select}"


def build_effects_ctes(penalties: str, train_table: str = "train") -> str:
    """Build the ``mean``, ``movie_fit`` and ``user_fit`` CTEs for each ``lam`` in ``penalties``."""
    return f"""
    mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM {train_table}),
    movie_fit AS (
        SELECT lam, mu, movie_id, count(*) AS n_i, sum(rating - mu) / (count(*) + lam) AS b_i
        FROM {train_table}, mean, {penalties} GROUP BY lam, mu, movie_id
    ),
    user_fit AS (
        SELECT lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM {train_table} JOIN movie_fit USING (movie_id) GROUP BY lam, user_id
    )"""


UNREGULARIZED_FIT_CTES = build_effects_ctes("(SELECT 0::DOUBLE AS lam)")
REGULARIZED_FIT_CTES = build_effects_ctes("(SELECT 5::DOUBLE AS lam)")


def build_histogram_sql(
    values_sql: str, count_col: str, *ctes: str, width: str = "NULL", edge: str = "{}"
) -> str:
    """Build a histogram query over column ``x`` of ``values_sql``: 30 bins or a fixed ``width``."""
    lo, hi = (edge.format(f"coalesce((bin {sign} 0.5) * w, low)") for sign in "-+")
    return build_sql(
        f"""
        SELECT bin, {lo} AS lo, {hi} AS hi, count(x) AS {count_col}
        FROM (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM placed)
        LEFT JOIN placed USING (bin), scale GROUP BY bin, w, low
        """,
        *ctes,
        f"sample AS ({values_sql})",
        f"""scale AS (
            SELECT min(x) AS low, max(x) - min(x) AS span,
                   coalesce({width}::DOUBLE, CASE WHEN span > 1e-12 THEN span / 29 END) AS w
            FROM sample
        )""",
        """placed AS (
            SELECT x, coalesce(
                greatest(ceil(x / w - 0.5 - 1e-8), floor(low / w + 0.5 + 1e-8)), 0
            )::BIGINT AS bin
            FROM sample, scale
        )""",
    )

"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
USER_MOVIE_KEY = ("user_id", "movie_id")

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "holdout_ratings": RATING_SCHEMA,
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_feed": f"delivery_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP",
    "rating_lines": LINE_SCHEMA,
    "catalog_lines": LINE_SCHEMA,
    "release_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]

"""Read and parse rating and catalogue text files.

The parsers accept any batch or streaming DataFrame with a ``line_text`` column, so lines may come
from text files, archives or a table. The other columns identify each line's source and are
preserved on rejected lines.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.fields import (
    split_fixed_fields,
    rating_reject_reason,
    split_rating_fields,
    parse_unsigned_int,
)
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.scratch import save_scratch
from halfstar.sources import splits
from halfstar.sources.files import qualify_path
from halfstar.sources.listing import FileListing, list_files

_RATING_TYPES = {
    "user_id": "long",
    "movie_id": "long",
    "rating": "double",
    "rated_at": "long",
}


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read all files under ``path``, including hidden ones, as ``file_name`` and ``line_text``.

    Lines are delimited by ``line_end`` or, by default, LF, CRLF or CR. A leading byte-order mark
    is stripped from each file. Large files are read in splits.
    """
    visible, listing = run_concurrently(
        spark,
        partial(visible_lines, spark.read, path, line_end),
        partial(list_files, spark, path),
    )
    return with_hidden_lines(visible, listing, line_end)


def with_hidden_lines(
    visible: DataFrame, listing: FileListing, line_end: str | None
) -> DataFrame:
    """Union the output of ``visible_lines`` with the lines of the hidden files in ``listing``."""
    if not listing.n_hidden:
        return visible
    spark = visible.sparkSession
    hidden_files = save_scratch(listing.files.filter("hidden"))
    reader = spark.read.option("listing", qualify_path(spark, hidden_files.path))
    return visible.union(read_hidden_file_lines(spark, reader, line_end))


def visible_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines with Spark's built-in text reader, which skips files named ``_*`` or ``.*``."""
    lines = reader.schema("line_text STRING").text(
        path, lineSep=line_end, recursiveFileLookup=True
    )
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "line_text")


def read_hidden_file_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    line_end: str | None,
) -> DataFrame:
    """Read hidden files with ``HiddenTextSource``. The options on ``reader`` locate the files."""
    spark.dataSource.register(splits.HiddenTextSource)
    source = reader.format(splits.FORMAT)
    lines = source.load(split_bytes=splits.SPLIT_BYTES, line_end=line_end or "")
    return lines.select("file_name", F.col("line").cast("string").alias("line_text"))


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate rating lines, returning one row per line.

    Valid lines have the four typed values. Invalid lines have their input columns and a ``reason``.
    """
    # Catalyst would inline a plain column's expression into every rule of a downstream filter. It
    # does not inline through a generator, so each line is split only once.
    fields = F.explode_outer(F.array(split_rating_fields(F.col("line_text"))))
    validated = lines.withColumn("fields", fields).withColumn(
        "reason", rating_reject_reason(F.col("fields"))
    )
    is_valid = F.isnull("reason")
    typed_cols = [
        F.when(is_valid, F.get("fields", index).try_cast(data_type)).alias(name)
        for index, (name, data_type) in enumerate(_RATING_TYPES.items())
    ]
    source_cols = [F.when(~is_valid, F.col(name)).alias(name) for name in lines.columns]
    return validated.select(*typed_cols, *source_cols, "reason")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid, typed ratings from the output of ``validate_rating_lines``."""
    return validated.filter("reason IS NULL").select(*_RATING_TYPES)


def get_rejected_ratings(validated: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_rating_lines``, each with its ``reason``."""
    return validated.filter("reason IS NOT NULL").drop(*_RATING_TYPES)


def parse_catalog_fields(lines: DataFrame) -> DataFrame:
    """Add ``id_text``, ``movie_id`` (null if invalid), ``title`` and ``genres`` to each line."""
    id_text, title, genres = split_fixed_fields(F.col("line_text"), 3)
    return lines.withColumns(
        {
            "id_text": id_text,
            "movie_id": parse_unsigned_int(id_text),
            "title": title,
            "genres": genres,
        }
    )


def parse_catalog(lines: DataFrame, order_by: str = "line_text") -> DataFrame:
    """Parse lines and deduplicate by movie id, keeping the row with the highest ``order_by``."""
    entries = parse_catalog_fields(lines).filter("movie_id IS NOT NULL")
    top_entry = F.max_by(F.struct("title", "genres"), order_by).alias("winner")
    return entries.groupBy("movie_id").agg(top_entry).select("movie_id", "winner.*")


def get_rejected_catalog_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_catalog`` drops for lacking a valid id, with a ``reason``."""
    rejected = parse_catalog_fields(lines).filter("movie_id IS NULL")
    return rejected.select(*lines.columns, F.lit("bad_id").alias("reason"))

"""Streaming file sources for the rating feed and raw text files."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.sources.files import is_file, qualify_path
from halfstar.sources.listing import roots
from halfstar.sources.tables import SCHEMAS
from halfstar.sources.text import read_hidden_file_lines, visible_lines
from halfstar.streaming.sinks import Sink

# A backlog is processed in micro-batches of about this size, each committed separately.
BYTES_PER_BATCH = 64 << 30


def _build_stream_reader(spark: SparkSession, bytes_per_batch: int) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark ignores files a week older than the newest one and stops
    # tracking them as processed.
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the rating feed from a Parquet directory or a single Parquet file."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return (
        _build_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS["rating_feed"])
        .parquet(path)
    )


def read_line_stream(
    sink: Sink,
    input_dir: str,
    line_end: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read lines like ``text.read_lines``, but as a stream, tracking hidden files in ``sink``.

    Each file is read once, when it appears, regardless of its name. Upload it under ``_temporary/``
    or with Hadoop's ``._COPYING_`` suffix, and rename it once the upload is complete.
    """
    spark = sink.store.spark
    # Without this, an availableNow query would stop after one micro-batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    hidden_file_reader = spark.readStream.options(
        roots=json.dumps(roots(spark, input_dir)),
        journal=qualify_path(spark, f"{sink.store.folder}/_hidden_files"),
    )
    visible_df = visible_lines(
        _build_stream_reader(spark, bytes_per_batch), input_dir, line_end
    )
    return visible_df.union(read_hidden_file_lines(spark, hidden_file_reader, line_end))

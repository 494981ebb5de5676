"""Streaming queries that ingest, enrich, deduplicate and upsert individual ratings."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.merging import current_deliveries
from halfstar.operators.prepare import tidy
from halfstar.sources import text
from halfstar.sources.layers import LayeredTable
from halfstar.sources.store import Draft, Store, Version
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from halfstar.streaming.sinks import Sink

_CURRENT_RATINGS_TABLE = LayeredTable(
    "ratings", f"{RATING_SCHEMA}, delivery_id BIGINT", current_deliveries
)


def ingest_lines(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Validate each line once and append it to the ``lines`` table, partitioned by ``rejected``."""
    validated = text.validate_rating_lines(lines).withColumn(
        "rejected", F.isnotnull("reason")
    )
    return sink.append(validated, "lines", partition_by=["rejected"])


def read_ingested(sink: Sink) -> tuple[DataFrame, DataFrame]:
    """Read the typed ratings and the quarantined lines committed by ``ingest_lines``."""
    lines = sink.read("lines")
    ratings = lines.filter("NOT rejected").select(*RATING_COLUMNS)
    return ratings, lines.filter("rejected").drop("rejected", *RATING_COLUMNS)


def enrich_feed(feed: DataFrame, movies: DataFrame, sink: Sink) -> StreamingQuery:
    """Append every delivery, with its year and cleaned catalogue fields, to ``tidy_ratings``."""
    return sink.append(tidy(feed.drop("received_at"), movies), "tidy_ratings")


def deduplicate_feed(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each distinct rating to ``messages`` once, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side step, so each task drops local duplicates first. This
    keeps a burst of identical messages from overloading a single shuffle partition.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    # Normalize -0.0 and NaN, because the state store compares keys by their bit patterns.
    rating = F.nanvl(F.col("rating") + 0.0, F.lit(float("nan")))
    messages = feed.select(*RATING_COLUMNS).withColumn("rating", rating)
    locally_deduplicated = messages.mapInArrow(drop_local_duplicates, messages.schema)
    return sink.append(locally_deduplicated.dropDuplicates(), "messages")


def upsert_current_ratings(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert deliveries into a layered table. Read it with ``read_current_ratings``."""

    def upsert(draft: Draft, batch: DataFrame, previous: Version | None) -> None:
        _CURRENT_RATINGS_TABLE.add(draft, previous, current_deliveries(batch))

    return sink.fold(feed, upsert)


def read_current_ratings(store: Store) -> DataFrame:
    """Read the current rating for each user and movie, with its ``delivery_id``."""
    return _CURRENT_RATINGS_TABLE.read(store.spark, store.latest())

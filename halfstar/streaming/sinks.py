"""Exactly-once sinks and trigger settings for streaming jobs."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from halfstar.sources import files
from halfstar.sources.store import Draft, Store, Version

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """Output directory of one streaming job. It also holds the checkpoints, so a restart resumes.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the job runs in the background until
    it is stopped. Otherwise, the call blocks until all available input has been processed.
    """

    store: Store
    every: str | None = None

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to the Parquet table ``name``."""
        if not files.is_file(self.store.spark, self._schema_path(name)):
            files.write_text(
                self.store.spark, self._schema_path(name), df.schema.json()
            )
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.store.folder}/{name}"
        )
        return self._start(writer.partitionBy(*partition_by), name)

    def read(self, name: str, streaming: bool = False) -> DataFrame:
        """Read the committed rows, if any, of a table written by ``append``."""
        spark = self.store.spark
        schema = StructType.fromJson(
            json.loads(files.read_text(spark, self._schema_path(name)))
        )
        reader = spark.readStream if streaming else spark.read
        return reader.schema(schema).parquet(f"{self.store.folder}/{name}")

    def replace(
        self, aggregate_df: DataFrame, write_batch: Callable[[Draft, DataFrame], None]
    ) -> StreamingQuery:
        """Commit a snapshot of a small streaming aggregate per micro-batch, via ``write_batch``."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = self.store.draft()
            write_batch(draft, batch_df)
            draft.commit(batch_id=batch_id)

        writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
            commit_batch
        )
        return self._start(writer, "versions")

    def fold(
        self,
        df: DataFrame,
        merge_batch: Callable[[Draft, DataFrame, Version | None], None],
    ) -> StreamingQuery:
        """Merge each stateless micro-batch with the previous version and commit the result.

        Each version records its batch ID, so batches replayed after a restart are skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous = self.store.latest()
            if previous is None or previous.details["batch_id"] < batch_id:
                draft = self.store.draft()
                merge_batch(draft, batch_df, previous)
                draft.commit(batch_id=batch_id)

        return self._start(df.writeStream.foreachBatch(commit_batch), "versions")

    def _schema_path(self, name: str) -> str:
        return f"{self.store.folder}/_schemas/{name}.json"

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.store.folder}/_progress/{name}"
        with _use_rocksdb_state_store(self.store.spark):
            query = (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        if not self.every:
            query.awaitTermination()
        return query


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Late ratings are never dropped, so state never expires and would outgrow the heap.
    """
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

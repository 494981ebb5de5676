"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the planner accurate size statistics for choosing between a broadcast and a shuffle.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.plans.concurrency import holding
from halfstar.sources.files import resolve_path
from halfstar.sources.parquet import WriteResult, write_with_metrics

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_UNLIMITED_BUCKETS_CONF = {"spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1)}

# The tables owned by each open ``scratch_scope``, keyed by path. The innermost scope comes last.
_SCOPES: ContextVar[tuple[dict[str, "Scratch"], ...]] = ContextVar(
    "scratch_scopes", default=()
)


class Scratch(WriteResult):
    """A temporary table from ``save_scratch``, deleted when its scope or the application ends."""

    def discard(self) -> None:
        """Delete the table's files immediately. ``rows`` must not be read afterwards."""
        file_system, hadoop_path = resolve_path(self.rows.sparkSession, self.path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    def keep(self) -> Self:
        """Detach the table from the innermost scope and move it to the enclosing scope, if any."""
        *outer_scopes, inner_scope = _SCOPES.get() or ({},)
        if inner_scope.pop(self.path, None) and outer_scopes:
            outer_scopes[-1][self.path] = self
        return self


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in this scope, unless retained with ``keep``."""
    owned_tables: dict[str, Scratch] = {}
    token = _SCOPES.set((*_SCOPES.get(), owned_tables))
    try:
        yield
    finally:
        _SCOPES.reset(token)
        for table in owned_tables.values():
            table.discard()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="halfstar-")
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory, deleted when the application ends."""
    temp_dir = _unique_path(spark, prefix)
    _delete_on_exit(spark, temp_dir)
    return temp_dir


def save_scratch(rows: DataFrame, **measures: Column) -> Scratch:
    """Write ``rows`` to a scratch table, computing the aggregate ``measures`` in the same pass."""
    result = write_with_metrics(
        rows, _unique_path(rows.sparkSession, "scratch"), **measures
    )
    _delete_on_exit(rows.sparkSession, result.path)
    return _register_in_scopes(
        Scratch(result.path, result.rows, result.count, result.measures)
    )


def save_bucketed(rows: DataFrame, key: str, n_buckets: int) -> Scratch:
    """Write a bucketed scratch table that can be joined or grouped by ``key`` without a shuffle.

    Partition the input as ``repartition(n_buckets, key)`` would, so that each task writes one file.
    """
    # Bucketing metadata requires a catalog table. The DataFrame retains it after the DROP TABLE.
    spark = rows.sparkSession
    temp_dir = create_temp_dir(spark, "buckets")
    table_name = f"halfstar_buckets_{uuid.uuid4().hex}"
    with holding(spark, _UNLIMITED_BUCKETS_CONF):
        writer = rows.write.bucketBy(n_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=f"{temp_dir}/rows")
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
    return _register_in_scopes(Scratch(temp_dir, bucketed_df, bucketed_df.count(), {}))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once."""
    return save_scratch(rows).rows


def _register_in_scopes(table: Scratch) -> Scratch:
    if scopes := _SCOPES.get():
        scopes[-1][table.path] = table
    return table


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/halfstar/{prefix}-{uuid.uuid4().hex}"


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

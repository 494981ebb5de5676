"""Write Parquet tables and collect metrics in the same pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.sources.files import resolve_path

# Spark partitions scans by size and file count, and duplicate rows compress to almost nothing.
# Capping the rows per file bounds the number of rows that a scan task can receive.
ROWS_PER_FILE = 10_000_000


@dataclass(frozen=True)
class WriteResult:
    """A written table: a DataFrame that reads it back and the metrics observed during the write."""

    path: str
    rows: DataFrame
    count: int
    measures: dict[str, Any]


def write_with_metrics(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    /,
    **metrics: Column,
) -> WriteResult:
    """Write ``rows`` to a new Parquet directory and compute the aggregate ``metrics`` over them.

    The aggregates run in the write stage, where Spark counts each partition once even if its
    task is retried. Any ``options`` are passed to the Parquet writer.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_count"), *metric_cols)
    observed_df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **(options or {})
    ).parquet(path)
    metric_values = dict(observation.get)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return WriteResult(path, stored_df, metric_values.pop("_count"), metric_values)


def write_divided(
    rows: DataFrame,
    output_dir: str,
    table_name: Column,
    columns: Mapping[str, Sequence[str]],
) -> dict[str, WriteResult]:
    """Route each row to the table in ``output_dir`` given by ``table_name``, in a single pass.

    ``columns`` maps each table name to the columns to read back. Its other columns should be null.
    """
    spark = rows.sparkSession
    observation = Observation()
    staging_dir = f"{output_dir}/_{'_'.join(columns)}"
    counts = (F.count_if(F.col("_table") == name).alias(name) for name in columns)
    labelled_df = rows.withColumn("_table", table_name).observe(observation, *counts)
    labelled_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        "_table"
    ).parquet(staging_dir)
    tables = {}
    for name, count in observation.get.items():
        file_system, table_path = resolve_path(spark, f"{output_dir}/{name}")
        _, partition_path = resolve_path(spark, f"{staging_dir}/_table={name}")
        if not (
            file_system.rename(partition_path, table_path)
            if count
            else file_system.mkdirs(table_path)
        ):
            raise OSError(f"could not create {output_dir}/{name}")
        stored_df = spark.read.schema(rows.select(*columns[name]).schema).parquet(
            f"{output_dir}/{name}"
        )
        tables[name] = WriteResult(f"{output_dir}/{name}", stored_df, count, {})
    return tables


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL ``schema``."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )

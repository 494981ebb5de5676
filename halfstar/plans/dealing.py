"""Load balancing of unevenly sized work items across partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.plans.scratch import save_scratch

# Items are sorted in window partitions of about this size, so that no single task sorts them all.
MAX_ITEMS_PER_PARTITION = 1_000_000


def repartition_by_size(df: DataFrame, size_col: str, target_size: int) -> DataFrame:
    """Repartition ``df`` so that partitions have roughly equal totals of ``size_col``.

    Sizes must be positive. There is one partition per core, or more if they would exceed
    ``target_size``. Rows are sorted by descending size and split evenly by cumulative size, so an
    oversized item gets its own task and is scheduled first.
    """
    scratch = save_scratch(df, total=F.sum(size_col))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(
            scratch.count, max(n_cores, (scratch.measures["total"] or 0) // target_size)
        ),
    )
    n_shards = 1 + scratch.count // MAX_ITEMS_PER_PARTITION
    shard_window = Window.partitionBy(F.pmod(F.xxhash64(*df.columns), n_shards))
    running_window = shard_window.orderBy(F.desc(size_col), *df.columns).rowsBetween(
        Window.unboundedPreceding, 0
    )
    start_fraction = (F.sum(size_col).over(running_window) - F.col(size_col)) / F.sum(
        size_col
    ).over(shard_window)
    assigned = scratch.rows.withColumn(
        "_task", F.floor(start_fraction * n_tasks).cast("int")
    )
    return assigned.repartitionById(n_tasks, "_task").drop("_task")

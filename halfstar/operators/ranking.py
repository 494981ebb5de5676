"""Top-k, global row numbers and running aggregates, without moving a table to one partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``place`` column. Each task emits only its top k."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_by: str | Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit
    before the shuffle too, so even the largest group receives only ``k`` rows from each task.
    """
    keys = [group_by] if isinstance(group_by, str) else group_by
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as the BIGINT ``output_col``. ``order`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes, one
    row each, go to a single task to compute offsets. The partitions are materialized first because
    range boundaries are sampled and could differ between evaluations.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK))
    )
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", rows_before.alias("_offset"))
    )
    row_number = F.col("_offset") + F.col("_row") + start
    return partitioned.join(F.broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )


def with_prior_sums(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **values: Column
) -> DataFrame:
    """Add the per-key sums of ``values`` over ``history`` strictly before each row's ``time_col``.

    Keys and time must be non-null integers, and each row's combination must exist in ``history``.
    """
    prior_sums = _running_aggregate(
        history, keys, time_col, values, F.sum, _null_safe_add, until=-1
    )
    return lookup(df, prior_sums, [*keys, time_col])


def running_sums(
    history: DataFrame, keys: Sequence[str], time_col: str, **values: Column
) -> DataFrame:
    """Return inclusive running sums of ``values`` for each distinct ``keys`` and ``time_col``."""
    return _running_aggregate(
        history, keys, time_col, values, F.sum, _null_safe_add, until=Window.currentRow
    )


def running_maxima(
    history: DataFrame, keys: Sequence[str], time_col: str, **values: Column
) -> DataFrame:
    """Return inclusive running maxima of ``values`` for each distinct ``keys`` and ``time_col``."""
    return _running_aggregate(
        history, keys, time_col, values, F.max, F.greatest, until=Window.currentRow
    )


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.zeroifnull(a) + F.zeroifnull(b)


def _running_aggregate(
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    until: int,
) -> DataFrame:
    """Compute a running ``agg_fn`` per key over time, with the frame ending at offset ``until``.

    The history is pre-aggregated to one row per key and time, then range-partitioned so that a hot
    key spans many tasks. Each partition receives a carry-over from the last key of each earlier
    partition, one row per partition, and merges it with its local result using ``combine_fn``.
    Keys must not be null.
    """
    group_cols = [*keys, time_col]
    aggregated = history.groupBy(*group_cols).agg(
        *(agg_fn(v).alias(n) for n, v in values.items())
    )
    repartitioned = aggregated.repartitionByRange(*group_cols)
    partitioned = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )

    def cumulative_agg(
        name: str, partition_cols: Sequence[str], order: str, frame_end: int
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return agg_fn(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    totals = partitioned.groupBy("_range", *keys).agg(
        *(agg_fn(name).alias(name) for name in values)
    )
    row_struct = F.struct(*keys, *values)
    first_and_last = F.array_distinct(F.array(F.min(row_struct), F.max(row_struct)))
    boundary_totals = totals.groupBy("_range").agg(F.inline(first_and_last))
    carry_over = F.struct(
        *(cumulative_agg(name, keys, "_range", -1).alias(name) for name in values)
    )
    offsets = F.broadcast(
        boundary_totals.select("_range", *keys, carry_over.alias("_carried"))
    )
    result_cols = (
        combine_fn(
            cumulative_agg(name, ["_range", *keys], time_col, until),
            F.col("_carried")[name],
        ).alias(name)
        for name in values
    )
    return partitioned.join(offsets, ["_range", *keys], "left").select(
        *group_cols, *result_cols
    )

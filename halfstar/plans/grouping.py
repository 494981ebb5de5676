"""Per-key aggregates that are computed and joined within the partition holding the key's rows.

Spark runs a partial aggregation before it shuffles. When keys have few rows each, that saves
nothing: a task fills its memory with an aggregation buffer for nearly every row, then shuffles wide
buffers instead of narrow rows. This module repartitions the rows first, with a partition count
based on the row count. Only hot keys, which have too many rows for one task, use Spark's usual
partial aggregation, which distributes them across the cluster.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import sum_or_zero
from halfstar.plans.joins import lookup

MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyPartitioner:
    """Partitions rows by an integer ``key``, handling skewed (``hot``) key values separately.

    There are at most ``n_tasks`` hot keys.
    """

    key: str
    n_tasks: int
    hot: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, key: str, at_most: int | None = None) -> Self:
        """Build a partitioner from the row count of each key.

        Counting is skipped if ``at_most``, an upper bound on the total row count, fits in one task.
        """
        n_rows, hot_keys = at_most, []
        if at_most is None or at_most > MAX_TASK_ROWS:
            hot_keys_agg = F.collect_list(
                F.when(F.col("count") > MAX_TASK_ROWS, F.col(key))
            )
            n_rows, hot_keys = (
                rows.groupBy(key)
                .count()
                .agg(sum_or_zero("count"), hot_keys_agg)
                .first()
            )
        parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_TASK_ROWS
        )
        return cls(
            key, max(2, parallelism, math.ceil(n_rows / MAX_TASK_ROWS)), hot_keys
        )

    def apply(
        self,
        rows: DataFrame,
        transform: Transform,
        hot_transform: Transform | None = None,
    ) -> DataFrame:
        """Apply ``transform``, which must process each key independently, to ``rows``.

        If it moves all of a key's rows into one task, pass a skew-safe ``hot_transform`` to use for
        hot keys.
        """
        regular = transform(
            rows.filter(~self._is_hot()).repartition(self.n_tasks, self.key)
        )
        return (
            regular.union((hot_transform or transform)(rows.filter(self._is_hot())))
            if self.hot
            else regular
        )

    def lookup(
        self,
        rows: DataFrame,
        history: DataFrame,
        aggregator: Callable[[DataFrame, Sequence[str]], DataFrame],
        **extra_keys: str,
    ) -> DataFrame:
        """Left join ``rows`` to ``aggregator(history, keys)`` without shuffling the aggregate.

        ``extra_keys`` maps additional join columns in ``rows`` to grouping keys of the aggregate.
        """
        keys = {self.key: self.key, **extra_keys}
        is_hot = self._is_hot()
        aliases = {key: f"_summed_{key}" for key in ("_id", *keys.values())}

        def partition_regular(df: DataFrame) -> DataFrame:
            regular = df.filter(~is_hot).withColumn(
                "_id", F.zeroifnull(self.key).cast("long")
            )
            return regular.repartition(self.n_tasks, "_id")

        # The coalesce hides the other equi-join keys from Spark, which would reshuffle on them.
        keys_equal = " AND ".join(
            f"`{column}` = `{aliases[key]}`" for column, key in keys.items()
        )
        condition = F.expr(f"_id = {aliases['_id']} AND coalesce({keys_equal}, false)")
        aggregates = aggregator(
            partition_regular(history), list(aliases)
        ).withColumnsRenamed(aliases)
        joined = partition_regular(rows).join(
            aggregates.hint("shuffle_hash"), condition, "left"
        )
        joined = joined.drop("_id", *aliases.values())
        if not self.hot:
            return joined
        hot_aggregates = aggregator(history.filter(is_hot), list(keys.values()))
        hot_aggregates = hot_aggregates.withColumnsRenamed(
            {key: column for column, key in keys.items()}
        )
        return joined.unionByName(
            lookup(rows.filter(is_hot), hot_aggregates, list(keys))
        )

    def _is_hot(self) -> Column:
        return (
            F.col(self.key).isin(self.hot).eqNullSafe(True)
            if self.hot
            else F.lit(False)
        )


def apply_per_user(rows: DataFrame, transform: Transform) -> DataFrame:
    """Run ``KeyPartitioner.apply`` by ``user_id``. ``rows`` should be cheap to scan twice."""
    return KeyPartitioner.of(rows, "user_id").apply(rows, transform)

"""Skew-tolerant joins for data in which one movie or user has a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table cannot spill, so above this many stored bytes per partition use a sort-merge join.
MAX_HASHED_BYTES = 16 * 2**20


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on the integer ``keys``, to an unskewed ``lookup_df``.

    No broadcast is forced. Spark broadcasts ``lookup_df`` if it is under the session's threshold;
    otherwise it shuffles both sides and splits skewed partitions across tasks. Unless ``lookup_df``
    is very large, it is the build side of a shuffle hash join and ``df`` is streamed.

    Spark only splits a skewed partition if the join does not share its shuffle. An upstream or
    downstream aggregation on the same key would share it, leaving the hot key in one task. Joining
    on the bitwise complement ``~key`` matches the same rows and gives the join its own shuffle.
    """
    aliases = {
        key: f"_lookup_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = F.expr(
        " AND ".join(f"~`{key}` = ~`{alias}`" for key, alias in aliases.items())
    )
    lookup_df = _with_shuffle_hash_hint(lookup_df).withColumnsRenamed(aliases)
    if how == "inner":
        # An inner join may pick a well-compressed df as the build side, so that a single lookup row
        # fans out to all rows of a hot key. A left join always streams df.
        joined = df.join(lookup_df, condition, "left").filter(
            F.coalesce(condition, F.lit(False))
        )
    else:
        joined = df.join(lookup_df, condition, how)
    return joined.drop(*aliases.values())


def _with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint if ``df`` is too large to broadcast but small enough to hash.

    The hint would override an automatic broadcast, so it is omitted where Spark would plan one.
    """
    if df.isStreaming:
        return df
    conf = df.sparkSession._jconf
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    max_bytes = MAX_HASHED_BYTES * conf.numShufflePartitions()
    use_hash_join = conf.autoBroadcastJoinThreshold() < size_bytes <= max_bytes
    return df.hint("shuffle_hash") if use_hash_join else df


def repartition_skew_aware(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the integer ``key``, splitting hot keys across multiple tasks.

    Use this before an aggregation whose partial aggregates are much wider than its input rows. If a
    key's rows are scattered across partitions, nearly every row is shuffled as such an aggregate.
    As in ``lookup``, the bitwise complement stops the aggregation from reusing this shuffle.
    """
    keyed = df.withColumn("_cluster", F.bitwise_not(key))
    return keyed.hint("rebalance", "_cluster").drop("_cluster")


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` that match ``other`` on ``keys``. Either side may be skewed."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi")


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row matches ``other`` on ``keys``."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, other_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(label_col: str, **tables: DataFrame) -> DataFrame:
    """Union ``tables``, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )

"""Bucketed storage for a large table that is repeatedly joined to small, changing tables.

The large table is written once, in buckets called blocks. For each join key, a routing table maps
every id to the blocks that contain it. A lookup replicates each row of the small table to only
those blocks and joins there, so a chain of lookups on any of the keys never shuffles the large
table and needs no broadcast. A skewed id spans many blocks and costs one routed row per block.
Aggregates by the first key are computed and joined within each block, without a shuffle.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans.concurrency import holding, memoize
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import (
    Scratch,
    materialize,
    save_bucketed,
    save_scratch,
    scratch_scope,
)

# Bounds task memory: a task holds one routed row per distinct id in its block.
ROWS_PER_BLOCK = 4_000_000
# An id is salted across blocks once its row count exceeds this fraction of a block.
HEAVY_SHARE = 0.125

# By default Spark reshuffles a table that is partitioned by only a subset of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Aggregates a DataFrame to one row per combination of the given grouping keys.
Aggregator = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class BlockedTable:
    """A table bucketed by ``_block``, with an id-to-blocks routing table for each join key.

    ``home`` is the partition key. Rows with the same value of it share a block, unless that value
    is skewed and was salted, in which case they are flagged as ``_divided``.
    """

    rows: DataFrame
    routes: Mapping[str, Callable[[], DataFrame]]
    home: str
    n_blocks: int
    any_divided: bool

    def lookup(self, lookup_df: DataFrame, key: str) -> "BlockedTable":
        """Left join ``lookup_df``, which must be unique on ``key``, preserving the bucketing."""
        routed = (
            self.routes[key]()
            .join(lookup_df, key)
            .withColumn("_block", F.explode("_block"))
        )
        # Otherwise this side stays partitioned by the key, and Spark shuffles the large table.
        return self._join(routed.repartition(self.n_blocks, "_block"), key)

    def summary(self, aggregator: Aggregator) -> DataFrame:
        """Aggregate by the partition key. Only partial aggregates of salted ids are shuffled."""
        unsalted, salted = self._summaries(aggregator)
        return (
            unsalted.drop("_block").union(salted)
            if self.any_divided
            else unsalted.drop("_block")
        )

    def lookup_summary(
        self, source: "BlockedTable", aggregator: Aggregator
    ) -> "BlockedTable":
        """Left join the ``summary`` of an identically bucketed ``source`` within each block."""
        unsalted, salted = source._summaries(aggregator)
        joined = self._join(unsalted, self.home)
        if not self.any_divided:
            return joined
        aliases = {name: f"_divided_{name}" for name in salted.drop(self.home).columns}
        rows = joined.lookup(salted.withColumnsRenamed(aliases), self.home).rows
        rows = rows.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
        return replace(self, rows=rows.drop(*aliases.values()))

    @contextmanager
    def stored(self, *columns: Column | str) -> Iterator["BlockedTable"]:
        """Materialize the selected ``columns``, preserving the bucketing and routing tables."""
        rows = self.rows.select(*columns, "_block", "_divided")
        table = save_bucketed(rows, "_block", self.n_blocks)
        try:
            yield replace(self, rows=table.rows)
        finally:
            table.discard()

    def _summaries(self, aggregator: Aggregator) -> tuple[DataFrame, DataFrame]:
        unsalted = aggregator(self.rows.filter("NOT _divided"), ["_block", self.home])
        return unsalted, aggregator(self.rows.filter("_divided"), [self.home])

    def _join(self, copartitioned_df: DataFrame, key: str) -> "BlockedTable":
        joined = self.rows.join(
            copartitioned_df.hint("shuffle_hash"), ["_block", key], "left"
        )
        return replace(self, rows=joined)


@contextmanager
def blocked(
    rows: DataFrame, keys: Sequence[str], reread: bool = False
) -> Iterator[BlockedTable]:
    """Bucket ``rows`` for lookups on the integer ``keys``. Run dependent actions in this context.

    Rows are partitioned by the first key, with skewed ids salted, so list the highest-cardinality
    key first. Set ``reread`` if the input is cheap to scan, to avoid materializing it for a count.
    """
    bucketed, n_blocks, any_salted = _write_blocks(rows, keys[0], reread)
    routing_tables = []

    def build_routes(key: str) -> DataFrame:
        grouped = bucketed.rows.select(key, "_block").distinct().groupBy(key)
        routing_tables.append(
            table := save_scratch(grouped.agg(F.collect_set("_block").alias("_block")))
        )
        return table.rows

    try:
        lazy_routes = {key: memoize(partial(build_routes, key)) for key in keys}
        with holding(rows.sparkSession, _JOIN_IN_PLACE):
            yield BlockedTable(
                bucketed.rows, lazy_routes, keys[0], n_blocks, any_salted
            )
    finally:
        for table in (bucketed, *routing_tables):
            table.discard()


@scratch_scope()
def _write_blocks(rows: DataFrame, key: str, reread: bool) -> tuple[Scratch, int, bool]:
    """Write the bucketed table and return it, its block count and whether any id was salted."""
    spark = rows.sparkSession
    row_id = F.monotonically_increasing_id()
    get_indexed_rows = memoize(lambda: materialize(rows.withColumn("_serial", row_id)))
    source = rows if reread else get_indexed_rows()
    n_rows = source.count()
    n_blocks = max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_BLOCK)
    skew_threshold = max(1, int(HEAVY_SHARE * n_rows / n_blocks))
    salt_counts = source.groupBy(key).agg(
        F.ceil(F.count("*") / skew_threshold).alias("_pieces")
    )
    skewed_ids = save_scratch(salt_counts.filter("_pieces > 1"))
    salt = F.lit(0).cast("long")
    is_salted = F.lit(False)
    if skewed_ids.count:
        source = lookup(get_indexed_rows(), skewed_ids.rows, key)
        salt = F.zeroifnull(F.col("_serial") % F.col("_pieces"))
        is_salted = F.isnotnull("_pieces")
    block = _bucket_labels(spark, n_blocks)[
        F.pmod(F.xxhash64(key, salt), n_blocks).cast("int")
    ]
    assigned = source.withColumns({"_block": block, "_divided": is_salted}).drop(
        "_pieces", "_serial"
    )
    bucketed = save_bucketed(
        assigned.repartition(n_blocks, "_block"), "_block", n_blocks
    )
    return bucketed.keep(), n_blocks, skewed_ids.count > 0


def _bucket_labels(spark: SparkSession, n_buckets: int) -> Column:
    """Return an array with one integer that hashes to each Spark bucket.

    Consecutive integers would collide and leave about a third of the buckets empty.
    """
    candidates = spark.range(64 * n_buckets).groupBy(F.pmod(F.hash("id"), n_buckets))
    labels = (
        candidates.agg(F.min("id").alias("id"))
        .agg(F.to_json(F.collect_list("id")))
        .first()[0]
    )
    return F.sort_array(F.from_json(F.lit(labels), "ARRAY<BIGINT>"))

"""Row-level diffs between two stored versions of a table, using hash (Merkle) trees.

Each version is stored sorted by key hash. A range holds the rows that share a hash prefix, so
ranges are evenly sized and identical across versions. A range's digest is its row count and two
sums of 64-bit row hashes; a parent's digest is the sum of its children's. A comparison descends
into the ranges whose digests differ and reads only the files that contain them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import sum_or_zero
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.grouping import MAX_TASK_ROWS
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import save_scratch
from halfstar.sources.layers import merge_by_sum
from halfstar.sources.sorted_files import MergeFn, SortedFiles
from halfstar.sources.store import Draft, Version

ROWS_PER_LEAF = 32
# Each tree level extends the hash prefix by this many bits.
BITS_PER_LEVEL = 8
# Ranges are broadcast as a bitmap of up to this many 64-bit words; larger sets fall back to a join.
MAX_BITMAP_WORDS = 2**20
# Key in the manifest details that stores each table's tree levels.
TREE_LEVELS = "tree_levels"
_DIGEST = ("n_rows", "sum_0", "sum_1")


def write_with_hash_tree(
    draft: Draft,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    merge: MergeFn | None = None,
) -> None:
    """Write a table and its digests at each level. Rows with the same ``key`` share a range."""
    key_hash = f"xxhash64({', '.join(key)})"
    written = draft.write_hashed(name, rows, key_hash, merge)
    leaf_bits = max((written.count // ROWS_PER_LEAF).bit_length(), BITS_PER_LEVEL)
    levels = [*range(BITS_PER_LEVEL, leaf_bits, BITS_PER_LEVEL), leaf_bits]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*sorted(rows.columns), *map(F.isnull, sorted(rows.columns))]
    hashes = (
        F.xxhash64(F.lit(n), *hash_inputs).cast("decimal(19)").alias(f"sum_{n}")
        for n in (0, 1)
    )
    nodes = written.rows.select(
        F.expr(key_hash).alias("node"), F.lit(1).alias("n_rows"), *hashes
    )
    for child_bits, bits in zip([64, *levels[::-1]], levels[::-1]):
        parents = nodes.withColumn("node", F.shiftright("node", child_bits - bits))
        nodes = draft.write(
            f"{name}_digests_{bits}", merge_by_sum("node")(parents)
        ).rows
    draft.details.setdefault(TREE_LEVELS, {})[name] = levels


@dataclass(frozen=True)
class HashRanges:
    """Key hash ranges holding ``n_rows`` rows, each identified by a ``node`` prefix of ``bits`` bits.

    ``crowded`` lists the skewed nodes, which have too many rows for a single task.
    """

    nodes: DataFrame
    bits: int
    n_nodes: int
    n_rows: int
    crowded: Sequence[int]

    def is_crowded(self, position: Column) -> Column:
        """Return whether the 64-bit hash ``position`` falls in a skewed range."""
        node = F.shiftright(position, 64 - self.bits)
        return node.isin(self.crowded) if self.crowded else F.lit(False)

    def sift(self, rows: DataFrame, position: Column) -> DataFrame:
        """Filter to rows with ``position`` in the ranges, without a shuffle if the bitmap fits."""
        node = F.shiftright(position, 64 - self.bits)
        if min(self.n_nodes, 2**self.bits // 64) > MAX_BITMAP_WORDS:
            with_node = rows.withColumn("_node", node)
            return lookup(
                with_node, self.nodes.toDF("_node"), "_node", "left_semi"
            ).drop("_node")
        word, bit = _word_and_bit(F.col("node"))
        bitmap = self.nodes.groupBy(word.alias("_word")).agg(
            F.bit_or(bit).alias("_set")
        )
        word, bit = _word_and_bit(node)
        is_set = (word == F.col("_word")) & (bit.bitwiseAND(F.col("_set")) != 0)
        return rows.join(F.broadcast(bitmap), is_set, "left_semi")


@dataclass(frozen=True)
class HashTree:
    """A stored table and its digests, keyed by hash prefix length in bits."""

    files: SortedFiles
    levels: dict[int, DataFrame]

    @classmethod
    def load(cls, version: Version, name: str) -> Self:
        """Load a table written by ``write_with_hash_tree``."""
        levels = version.details[TREE_LEVELS][name]
        digests = {bits: version.read(f"{name}_digests_{bits}") for bits in levels}
        return cls(version.sorted_files(name), digests)

    @property
    def position(self) -> Column:
        """The hash of a row's key."""
        return F.expr(self.files.key[0])

    @property
    def key(self) -> list[str]:
        """The names of the hashed key columns."""
        return self.files.key[0].removeprefix("xxhash64(").removesuffix(")").split(", ")

    def digests(self, bits: int) -> DataFrame:
        """Return partial digests that sum to each ``node``'s digest at prefix length ``bits``."""
        stored_bits = min(level for level in self.levels if level >= bits)
        return self.levels[stored_bits].withColumn(
            "node", F.shiftright("node", stored_bits - bits)
        )

    def rows_in(self, ranges: HashRanges) -> DataFrame:
        """Read the rows in ``ranges``, skipping files that do not overlap them."""
        lower = f"shiftleft(node, {64 - ranges.bits})"
        upper = f"{lower} + {2 ** (64 - ranges.bits) - 1}L"
        return ranges.sift(
            self.files.overlapping(ranges.nodes, [lower], [upper]), self.position
        )


def find_differing_ranges(before: HashTree, after: HashTree) -> HashRanges:
    """Return the finest-grained hash ranges whose digests differ."""
    differing = None
    size = F.col("n_rows").alias("size")
    skewed_nodes = F.collect_list(F.when(F.col("size") > MAX_TASK_ROWS, F.col("node")))
    for bits in sorted(min(before.levels, after.levels, key=max)):
        before_df, after_df = (
            tree.digests(bits).select("*", size) for tree in (before, after)
        )
        digests = after_df.union(
            before_df.withColumns({name: -F.col(name) for name in _DIGEST})
        )
        if differing:
            digests = differing.sift(digests, F.shiftleft("node", 64 - bits))
        mismatched = merge_by_sum("node")(digests).filter(
            " OR ".join(f"{name} != 0" for name in _DIGEST)
        )
        nodes = save_scratch(
            mismatched.select("node", "size"),
            n_rows=sum_or_zero("size"),
            crowded=skewed_nodes,
        )
        differing = HashRanges(
            nodes.rows.select("node"), bits, nodes.count, **nodes.measures
        )
        if not nodes.count:
            break
    return differing


def count_rows_in_differing_ranges(before: HashTree, after: HashTree) -> DataFrame:
    """Return each distinct row in the differing ranges, with counts ``n_before`` and ``n_after``.

    The result includes every row whose counts differ, along with all other rows that share its
    key. ``had`` and ``has`` are the two counts summed per key, or null if any key column is null.
    Otherwise null equals null and NaN equals NaN. Both tables must have the same columns and the
    same integer key.

    Rows are shuffled once, by key. Only skewed ranges are spread across the cluster and joined.
    """
    if before.key != after.key:
        raise ValueError("the two tables are stored by different keys")
    spark = before.files.spark
    key = before.key
    ranges = find_differing_ranges(before, after)
    before_df, after_df = run_concurrently(
        spark, lambda: before.rows_in(ranges), lambda: after.rows_in(ranges)
    )
    combined = before_df.withColumn("_later", F.lit(False))
    combined = combined.unionByName(after_df.withColumn("_later", F.lit(True)))
    counts = F.count_if(~F.col("_later")).alias("n_before"), F.count_if("_later").alias(
        "n_after"
    )
    key_totals = {"had": F.sum("n_before"), "has": F.sum("n_after")}

    is_skewed = ranges.is_crowded(before.position)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(ranges.n_rows / MAX_TASK_ROWS)
    )
    regular = (
        combined.filter(~is_skewed)
        .repartition(n_partitions, *key)
        .groupBy(*before_df.columns)
    )
    key_not_null = F.expr(" AND ".join(f"isnotnull({n})" for n in key))
    key_window = Window.partitionBy(*key)
    regular = regular.agg(*counts).withColumns(
        {
            name: F.when(key_not_null, total.over(key_window))
            for name, total in key_totals.items()
        }
    )
    if not ranges.crowded:
        return regular
    skewed = combined.filter(is_skewed).groupBy(*before_df.columns).agg(*counts)
    per_key = skewed.groupBy(*key).agg(
        *(total.alias(name) for name, total in key_totals.items())
    )
    return regular.unionByName(lookup(skewed, per_key, key))


def _word_and_bit(node: Column) -> tuple[Column, Column]:
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(node, 64).cast("int")
    )
    return F.shiftright(node, 6), bit

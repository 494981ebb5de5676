"""Sorted Parquet tables with a data-skipping index for key lookups.

The ``_index`` directory next to the data files holds a manifest of each file's key range and a
Bloom filter per file. A lookup range-joins its keys to the manifest, probes the Bloom filters of
the candidate files, and reads only the files that may match. A final join removes false positives.
Any Parquet reader can still read the directory as a plain table.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions import bloom
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import lookup, union_all
from halfstar.plans.scratch import save_scratch, scratch_scope
from halfstar.sources.parquet import (
    ROWS_PER_FILE,
    WriteResult,
    empty_df,
    write_with_metrics,
)

# A table of n rows targets FILE_SIZE_FACTOR * sqrt(n) rows per file, so the file count and the
# per-file read cost grow at the same rate until files reach half of ``ROWS_PER_FILE``.
FILE_SIZE_FACTOR = 64
# Maximum number of boundary keys between zones (range-join bins). Keys are joined only to the
# files in their own zone.
MAX_FENCES = 4095

# Hash-ordered rows gain nothing from run-length encoding. Parquet v2 bit-packs integers.
_PACKED = {"parquet.writer.version": "v2", "compression": "zstd"}
_PLACES = ("file_id", "path", "filter_path")
_FILTER_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ("file_id", "block", *bloom.WORD_COLUMNS)
)

# Aggregates rows by key. It also groups by the given column, which is derived from the key.
MergeFn = Callable[[DataFrame, str], DataFrame]


def write_sorted(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    filters: bool = True,
    **metrics: Column,
) -> WriteResult:
    """Write a table as ``write_with_metrics`` does, but sorted and indexed by ``key``.

    ``key`` lists non-null columns or SQL expressions. Duplicate keys are allowed, and a hot key
    spans several files. Without Bloom ``filters``, the table supports only range lookups.
    """
    with scratch_scope():
        staged = save_scratch(
            rows.withColumn("_serial", F.monotonically_increasing_id())
        )
        n_files = _target_file_count(staged.count)
        sort_cols = [F.expr(expr) for expr in key]
        partitioned = staged.rows.repartitionByRange(
            n_files, *sort_cols, "_serial"
        ).drop("_serial")
        result = write_with_metrics(
            partitioned.sortWithinPartitions(*sort_cols), path, **metrics
        )
    _write_index(result, key, n_files, filters)
    return result


def write_hashed(
    rows: DataFrame, path: str, key_hash: str, merge: MergeFn | None = None
) -> WriteResult:
    """Write a table sorted and indexed by a 64-bit hash, without Bloom filters.

    Uniform hash ranges need no sampling, so unlike in ``write_sorted`` the rows are not staged and
    should be cheap to recompute. They are shuffled once, and ``merge`` reuses that partitioning.
    Only ranges skewed by a hot key use a regular aggregation and are then split over several files.
    """
    n_rows, hash_col = rows.count(), F.expr(key_hash)
    n_files = _target_file_count(n_rows)
    rows_per_file = n_rows // n_files + 1
    range_id = F.shiftright((F.shiftright(hash_col, 32) + 2**31) * n_files, 32).cast(
        "int"
    )
    bucketed = rows.withColumn("_range", range_id)
    skewed_counts = dict(
        bucketed.groupBy("_range")
        .count()
        .filter(f"count > {2 * rows_per_file}")
        .collect()
    )
    is_skewed = (
        F.col("_range").isin(list(skewed_counts)) if skewed_counts else F.lit(False)
    )

    def apply_merge(df: DataFrame) -> DataFrame:
        return (merge(df, "_range") if merge else df).drop("_range")

    partitioned = apply_merge(
        bucketed.filter(~is_skewed).repartitionById(n_files, "_range")
    )
    if skewed_counts:
        n_extra_files = sum(skewed_counts.values()) // rows_per_file
        partitioned = partitioned.union(
            apply_merge(bucketed.filter(is_skewed)).repartition(n_extra_files)
        )
    result = write_with_metrics(
        partitioned.sortWithinPartitions(hash_col), path, _PACKED
    )
    _write_index(result, [key_hash], n_files, filters=False)
    return result


def _target_file_count(n_rows: int) -> int:
    return 1 + n_rows // min(
        FILE_SIZE_FACTOR * math.isqrt(n_rows) + 1, ROWS_PER_FILE // 2
    )


def _write_index(
    table: WriteResult, key: Sequence[str], n_files: int, filters: bool
) -> None:
    spark, path = table.rows.sparkSession, table.path
    n_blocks = (
        F.lit(bloom.num_blocks_for_keys(table.count // n_files))
        .cast("long")
        .alias("n_blocks")
    )
    keys = table.rows.select(
        "_metadata.file_name", "_metadata.row_index", _key_struct(key)
    )

    def write_manifest() -> None:
        key_fields = keys.schema["key"].dataType.names
        first, last = (
            F.struct(
                *(
                    agg_fn(F.col("key")[name], "row_index").alias(name)
                    for name in key_fields
                )
            )
            for agg_fn in (F.min_by, F.max_by)
        )
        manifest = keys.groupBy("file_name").agg(
            first.alias("first"), last.alias("last"), n_blocks
        )
        manifest.write.parquet(f"{path}/_index/files")

    def write_bloom_filters() -> None:
        hashed = keys.select(_file_id(), F.xxhash64("key").alias("hash"))
        per_block = hashed.groupBy(
            "file_id", bloom.block_index(F.col("hash"), n_blocks)
        )
        blocks = per_block.agg(
            *bloom.block_word_aggregates(F.col("hash")), F.col("file_id").alias("of")
        )
        blocks.repartition("of").write.partitionBy("of").parquet(
            f"{path}/_index/filters"
        )

    run_concurrently(spark, write_manifest, *([write_bloom_filters] if filters else []))


@dataclass(frozen=True)
class SortedFiles:
    """Reader for the ``write_sorted`` tables in ``folders``, which share a DDL schema and key."""

    spark: SparkSession
    folders: Sequence[str]
    schema: str
    key: Sequence[str]

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``, using a semi join with file pruning."""
        if not self.folders:
            return self._read([], self.schema)
        keys = lookup_keys.select(self._cast(self.key).alias("key"))
        key_hash = F.xxhash64("key")
        zoned_keys = keys.distinct().withColumn("zone", self._zone("key"))
        block = bloom.block_index(key_hash, F.col("n_blocks"))
        in_range = self._meet_files(zoned_keys, "key", "key").select(
            "key", *_PLACES, block
        )
        probes = save_scratch(in_range, filters=F.collect_set("filter_path"))
        blocks = self._read(probes.measures["filters"], _FILTER_SCHEMA)
        joined = lookup(probes.rows, blocks, ["file_id", "block"], "inner")
        candidates = joined.filter(
            F.coalesce(bloom.might_contain(key_hash), F.lit(False))
        )
        hits = save_scratch(
            candidates.selectExpr("key AS _key", "path"), paths=F.collect_set("path")
        )
        probes.discard()
        rows = self._read(hits.measures["paths"], self.schema)
        return rows.join(
            hits.rows.select("_key"),
            _key_struct(self.key) == F.col("_key"),
            "left_semi",
        )

    def overlapping(
        self, spans: DataFrame, first: Sequence[str], last: Sequence[str]
    ) -> DataFrame:
        """Read every file whose key range overlaps a ``first`` to ``last`` range in ``spans``."""
        bounds = spans.select(
            self._cast(first).alias("low"), self._cast(last).alias("high")
        )
        overlaps = self._meet_files(
            self._each_zone(bounds, "low", "high"), "low", "high"
        )
        return self._read(overlaps.agg(F.collect_set("path")).first()[0], self.schema)

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        if not paths:
            return empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _meet_files(self, zoned_df: DataFrame, low: str, high: str) -> DataFrame:
        """Join each row to the files in its ``zone`` whose range overlaps ``low`` to ``high``."""
        joined = lookup(zoned_df, self._each_zone(self._files, "first", "last"), "zone")
        return joined.filter(f"coalesce(first <= {high} AND {low} <= last, false)")

    def _each_zone(self, spans: DataFrame, low: str, high: str) -> DataFrame:
        return spans.withColumn(
            "zone", F.explode(F.sequence(self._zone(low), self._zone(high)))
        )

    def _zone(self, key: str) -> Column:
        """Count the zone boundaries at or below ``key``, using binary search."""
        boundaries = F.from_json(
            F.lit(self._fences), f"ARRAY<{self._key_type.simpleString()}>"
        )
        strides = [
            1 << n for n in reversed(range(len(json.loads(self._fences)).bit_length()))
        ]

        def search_step(zone: Column, stride: Column) -> Column:
            at_or_above = F.col(key) >= F.get(boundaries, zone + stride - 1)
            return F.when(at_or_above, zone + stride).otherwise(zone)

        return F.aggregate(F.lit(strides).cast("ARRAY<INT>"), F.lit(0), search_step)

    def _cast(self, key_exprs: Sequence[str]) -> Column:
        return _key_struct(key_exprs).cast(self._key_type.simpleString())

    @cached_property
    def _key_type(self) -> StructType:
        return (
            empty_df(self.spark, self.schema)
            .select(_key_struct(self.key))
            .schema["key"]
            .dataType
        )

    @cached_property
    def _files(self) -> DataFrame:
        key_type = self._key_type.simpleString()
        reader = self.spark.read.schema(
            f"file_name STRING, first {key_type}, last {key_type}, n_blocks LONG"
        )
        files = union_all(
            reader.parquet(f"{folder}/_index/files").withColumn("folder", F.lit(folder))
            for folder in self.folders
        )
        return files.select("*", _file_id()).selectExpr(
            "*",
            "concat(folder, '/', file_name) AS path",
            "concat(folder, '/_index/filters/of=', file_id) AS filter_path",
        )

    @cached_property
    def _fences(self) -> str:
        """The zone boundaries: the first keys of a sample of files, as a sorted JSON array."""
        sampled_files = self._files.orderBy("file_id").limit(MAX_FENCES)
        return sampled_files.agg(
            F.to_json(F.sort_array(F.collect_set("first")))
        ).first()[0]


def _key_struct(key_exprs: Sequence[str]) -> Column:
    return F.struct(
        *(F.expr(expr).alias(f"part_{n}") for n, expr in enumerate(key_exprs))
    ).alias("key")


def _file_id() -> Column:
    return F.xxhash64("file_name").alias("file_id")

"""Similarity join of vectors with the members of the grid cells they probe, without emitting pairs.

Adjacent cells of a grid row form a tile, and a vector is shuffled once to each tile that it probes.
A task emits only each vector's link count in that tile and one partner from its local component.

A skewed tile is split into shards of members and of probes. Its dense clusters need no pairwise
comparison: vectors within half the threshold angle of a centre (its core) all link with each other,
and none links with a vector more than 1.5 times that angle from the centre. A group of duplicates
therefore needs only a count, whatever its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    find_runs,
    rebatch_by_key,
)
from halfstar.llm.frames import kernel_column, run_kernel
from halfstar.llm.vectors import l2_normalize
from halfstar.operators.ranking import top_k_per_group
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize, save_scratch

# A tile is skewed if its probe count exceeds this multiple of the shard size.
SKEW_FACTOR = 3
MIN_SHARD_SIZE = 128
# Number of probes sampled from each skewed tile to find cluster centres.
NUM_CENTRE_CANDIDATES = 64
PAIRS_PER_BATCH = 1 << 20
# Safety margin for cosine bounds, far larger than the floating-point rounding error.
TOLERANCE = 1e-9

_PROBE_COLUMNS = ("node", "vector", "home", "is_member", "cells")


@dataclass(frozen=True)
class CellJoin:
    """Cosine similarity self-join over a ``grid`` of (rows, columns) cells.

    ``largest_share`` is the fraction of vectors that have the most common ``kind``.
    """

    threshold: float
    shard_size: int
    grid: tuple[int, int]
    largest_share: float

    def links(self, indexed_df: DataFrame, n_probes: int) -> DataFrame:
        """Return rows of a ``node``, a ``partner`` in its component, and a partial ``n_links``.

        ``indexed_df`` has the columns ``node``, ``kind``, ``vector`` and ``cells``, which lists the
        home cell followed by higher-numbered cells. ``n_probes`` is the total length of these
        lists. Two vectors of the same kind are compared in the higher of their home cells.
        """
        n_cells = math.prod(self.grid)
        cells_per_shard = int(
            self.shard_size * n_cells / (n_probes * self.largest_share)
        )
        tile_width = min(max(cells_per_shard, 1), self.grid[1])
        tile_index = F.explode(
            F.expr(f"array_distinct(transform(cells, c -> c DIV {tile_width}))")
        )
        probes = indexed_df.withColumn("place", tile_index).selectExpr(
            "xxhash64(kind, place) AS tile",
            "node",
            "vector",
            "cells[0] AS home",
            f"cells[0] DIV {tile_width} = place AS is_member",
            f"filter(cells, c -> c DIV {tile_width} = place) AS cells",
        )
        tile_counts = probes.groupBy("tile").count()
        tile_stats = save_scratch(tile_counts, all=F.sum("count"), most=F.max("count"))
        expected_size = (
            tile_stats.measures["all"] * self.largest_share * tile_width / n_cells
        )
        shard_size = min(max(int(expected_size), MIN_SHARD_SIZE), self.shard_size)
        if tile_stats.measures["most"] <= SKEW_FACTOR * shard_size:
            return self._verify(probes)

        skewed_tiles = materialize(
            tile_stats.rows.filter(F.col("count") > SKEW_FACTOR * shard_size).select(
                "tile"
            )
        )
        skewed = self._with_zones(lookup(probes, skewed_tiles, "tile", "left_semi"))
        unskewed = lookup(probes, skewed_tiles, "tile", "left_anti")
        return self._verify(
            unskewed.union(_shard_skewed_tiles(skewed, shard_size))
        ).union(_link_within_cores(skewed))

    def _verify(self, probes: DataFrame) -> DataFrame:
        by_tile = probes.repartition("tile").sortWithinPartitions("tile")
        kernel = partial(_compare_tiles, self.threshold)
        return run_kernel(
            by_tile, kernel, "node BIGINT, partner BIGINT, n_links BIGINT"
        )

    def _with_zones(self, probes: DataFrame) -> DataFrame:
        """Tag each probe with the centre whose ``core`` it is in and the centres it is ``near``."""
        angle = math.acos(self.threshold)
        sampled = top_k_per_group(
            probes, "tile", [F.xxhash64("node")], NUM_CENTRE_CANDIDATES
        )
        candidates = sampled.groupBy("tile").agg(
            F.collect_list("vector").alias("vectors")
        )
        kernel = partial(_find_centres, angle)
        result = kernel_column(
            kernel, "centres ARRAY<ARRAY<DOUBLE>>", vectors="vectors"
        )
        centres = materialize(
            candidates.select("tile", result["centres"].alias("centres"))
        )

        def centres_within(angle_factor: float, margin: float) -> Column:
            min_cosine = math.cos(angle_factor * angle) + margin
            return F.array_compact(
                F.transform("cosines", lambda c, i: F.when(c >= min_cosine, i))
            )

        norm = F.sqrt(_dot(F.col("vector"), F.col("vector")))
        cosines = F.transform(
            "centres", lambda centre: _dot(centre, F.col("vector")) / norm
        )
        with_cosines = lookup(probes, centres, "tile").withColumn("cosines", cosines)
        zones = F.get(centres_within(0.5, TOLERANCE), 0).alias("core"), centres_within(
            1.5, -TOLERANCE
        ).alias("near")
        return materialize(with_cosines.select("tile", *_PROBE_COLUMNS, *zones))


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _link_within_cores(zoned_df: DataFrame) -> DataFrame:
    """Count links within each core: members link with all other rows, non-members with members."""
    core_rows = zoned_df.filter("core IS NOT NULL").select(
        "tile", "core", "node", "is_member"
    )
    core_stats = core_rows.groupBy("tile", "core").agg(
        F.count("*").alias("n_inside"),
        F.count_if("is_member").alias("n_members"),
        F.min(F.when(F.col("is_member"), F.col("node"))).alias("partner"),
    )
    with_stats = lookup(core_rows, core_stats, ["tile", "core"])
    n_links = "if(is_member, n_inside - 1, n_members) AS n_links"
    return with_stats.selectExpr("node", "partner", n_links).filter("n_links > 0")


def _shard_skewed_tiles(zoned_df: DataFrame, shard_size: int) -> DataFrame:
    """Split the remaining comparisons into tiles of about ``shard_size`` members and probes.

    Part 0 holds the vectors outside all cores. Each centre adds one part in which nearby vectors
    probe its core, and one in which its core probes them.
    """
    roles = F.explode(F.expr("if(is_member, array(false, true), array(false))"))
    parts_sql = """if(
        core IS NULL,
        array_prepend(transform(near, centre -> 2 * centre + if(hosts, 2, 1)), 0),
        array(2 * core + if(hosts, 1, 2))
    )"""
    exploded = zoned_df.withColumn("hosts", roles).withColumn(
        "part", F.explode(F.expr(parts_sql))
    )
    shard_counts = exploded.groupBy("tile", "part").agg(
        F.ceil(F.count_if("hosts") / shard_size).alias("member_shards"),
        F.ceil(F.count_if(~F.col("hosts")) / shard_size).alias("visitor_shards"),
    )
    shard_counts = shard_counts.filter("member_shards > 0 AND visitor_shards > 0")
    opposite_shard = F.explode(
        F.expr("sequence(0, if(hosts, visitor_shards, member_shards) - 1)")
    )
    own_shard = F.expr("pmod(xxhash64(node), if(hosts, member_shards, visitor_shards))")
    salted = lookup(exploded, shard_counts, ["tile", "part"], "inner").withColumn(
        "own", own_shard
    )
    return salted.withColumn("opposite", opposite_shard).selectExpr(
        "xxhash64(tile, part, if(hosts, own, opposite), if(hosts, opposite, own)) AS tile",
        "node",
        "vector",
        "home",
        "hosts AS is_member",
        "if(hosts, array(), cells) AS cells",
    )


def _find_centres(angle: float, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each sample's unit cluster centres, far enough apart that their cores cannot link."""
    for vectors in (
        vectors for batch in batches for vectors in batch["vectors"].to_pylist()
    ):
        points = l2_normalize(np.array(vectors))
        adjacency = points @ points.T >= math.cos(angle)
        centres = np.empty((0, points.shape[1]))
        for group in adjacency[np.argsort(-adjacency.sum(axis=1), kind="stable")]:
            centre = l2_normalize(points[group].mean(axis=0, keepdims=True))
            if (
                group.sum() > 1
                and (centres @ centre[0] < math.cos(2 * angle) - TOLERANCE).all()
            ):
                centres = np.concatenate([centres, centre])
        yield [pa.array([centres.tolist()], pa.list_(pa.list_(pa.float64())))]


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in filter(len, rebatch_by_key(batches, "tile")):
        nodes = batch["node"].to_numpy()
        home_cells = batch["home"].to_numpy()
        lengths = batch["vector"].value_lengths().to_numpy()
        values, starts = (
            batch["vector"].flatten().to_numpy(),
            counts_to_offsets(lengths)[:-1, None],
        )
        sq_norms = np.add.reduceat(np.square(values, dtype=np.float64), starts[:, 0])
        n_links = np.zeros(len(batch), np.int64)
        parents = np.arange(len(batch))
        for probes, members in _iter_cell_candidates(batch):
            dims = np.arange(lengths[members[0]])
            a, b = (
                values[starts[side] + dims].astype(float) for side in (probes, members)
            )
            linked = (
                a @ b.T / np.sqrt(np.outer(sq_norms[probes], sq_norms[members]))
                >= threshold
            )
            # Vectors with the same home cell probe each other, so count only from the lower node.
            same_home = home_cells[probes] == home_cells[members[0]]
            linked[same_home] &= nodes[probes[same_home], None] < nodes[members]
            if linked.any():
                n_links[probes] += linked.sum(axis=1)
                n_links[members] += linked.sum(axis=0)
                left, right = np.nonzero(linked)
                _union(parents, probes[left], members[right])
        matched = np.flatnonzero(n_links)
        yield [nodes[matched], nodes[_find_roots(parents, matched)], n_links[matched]]


def _iter_cell_candidates(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, member) row indices per cell, chunking the probes. Tiles must be complete."""
    tile_keys = counts_to_group_ids(find_runs(batch["tile"].to_numpy())[1]) << 32
    members = np.flatnonzero(batch["is_member"].to_numpy(zero_copy_only=False))
    probes = counts_to_group_ids(batch["cells"].value_lengths().to_numpy())
    member_keys = (tile_keys + batch["home"].to_numpy())[members]
    probe_keys = tile_keys[probes] + batch["cells"].flatten().to_numpy()
    members = members[member_keys.argsort()]
    probes = probes[probe_keys.argsort()]
    member_keys.sort()
    probe_keys.sort()

    starts, counts = find_runs(member_keys)
    lows, highs = (
        np.searchsorted(probe_keys, member_keys[starts], side)
        for side in ("left", "right")
    )
    for start, count, low, high in zip(starts, counts, lows, highs):
        chunk_size = max(1, PAIRS_PER_BATCH // count)
        for offset in range(low, high, chunk_size):
            yield probes[offset : min(offset + chunk_size, high)], members[
                start : start + count
            ]


def _find_roots(forest: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, applying path halving to ``forest`` in place."""
    while not np.array_equal(parents := forest[nodes], nodes):
        grandparents = forest[parents]
        forest[nodes] = grandparents
        nodes = grandparents
    return nodes


def _union(forest: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(forest, a)
        b = _find_roots(forest, b)
        a, b = a[a != b], b[a != b]
        np.minimum.at(forest, np.maximum(a, b), np.minimum(a, b))

"""Near-duplicate detection for embeddings by cosine similarity, using an inverted multi-index.

Every vector is assigned to the nearest cell of the index grid (its home cell) and probes other
cells in order of distance. The probe radius is calibrated beforehand as the smallest that achieves
the target recall. Every candidate pair is verified with the exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from halfstar.llm.arrays import to_list_array
from halfstar.llm.cell_join import CellJoin
from halfstar.llm.frames import kernel_column, run_kernel, unused_column_name, workspace
from halfstar.llm.multi_index import MultiIndex
from halfstar.llm.vectors import (
    as_matrix,
    l2_normalize,
    is_finite_nonzero,
    rescale_vectors,
)
from halfstar.operators.graph import connected_components
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize, save_scratch

VECTORS_PER_CELL = 4
SAMPLES_PER_CODEWORD = 16
NUM_BORDERLINE_TRIALS = 4096
# The probe radius is quantized to multiples of this step.
PROBE_RADIUS_STEP = 2**-10


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``EmbeddingDedup.search``.

    ``rows`` has one row per input row: ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). ``recall`` is
    the fraction of the calibration queries' links that the index finds, or None if they have none.
    """

    rows: DataFrame
    recall: float | None


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links rows with equal ``label`` and an ``embedding`` cosine of at least ``threshold``.

    There are no false positives. The probe radius is calibrated to achieve ``target_recall`` both
    on the brute-force links between ``n_queries`` sampled vectors and all rows, and on synthetic
    links exactly at the threshold in random directions. The codebooks are trained on at most
    ``sample_size`` other vectors, which also bounds their size. Every row is indexed, and links per
    row are never capped. ``shard_size`` bounds how many vectors a task compares at a time.

    A row has no links if its label is null, or if its vector is null, empty or zero or contains a
    null, NaN or infinite component. Vectors of different lengths never link. Duplicate rows link
    with each other, and are all kept if their id is the smallest. A null ``vec_id`` sorts last.
    Other columns are ignored, and an empty input gives an empty result.
    """

    threshold: float = 0.98
    target_recall: float = 0.99
    sample_size: int = 65_536
    n_queries: int = 512
    shard_size: int = 16_384
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "threshold must be between 0 and 1, and target_recall at most 1"
            )
        if min(self.sample_size, self.n_queries, self.shard_size) < 1:
            raise ValueError("sizes must be positive")

    def search(self, df: DataFrame) -> NearDuplicates:
        """Find near-duplicate links and their connected components."""
        is_valid = F.isnotnull("label") & is_finite_nonzero(F.col("embedding"))
        blocking_key = F.xxhash64("label", F.size("embedding")).alias("kind")
        vectors = df.filter(is_valid).select("vec_id", blocking_key, "embedding")
        result = df.filter(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS least"
        )
        with workspace(df.sparkSession):
            sizes = (
                vectors.groupBy("kind")
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            recall = None
            if sizes[0]:
                members, recall = self._members(vectors, *sizes)
                result = result.union(members)
            result = result.selectExpr(
                "vec_id", "n_links", "least AS component_id", "vec_id <=> least AS kept"
            )
            return NearDuplicates(save_scratch(result).keep().rows, recall)

    def drop_near_duplicates(self, df: DataFrame) -> DataFrame:
        """Return the input rows, unchanged, whose ``vec_id`` is the smallest in a component."""
        id_col = unused_column_name(df, "kept_id")
        kept_ids = (
            self.search(df).rows.filter("kept").select(F.col("vec_id").alias(id_col))
        )
        return df.join(
            materialize(kept_ids.distinct()),
            F.col(id_col).eqNullSafe(df.vec_id),
            "semi",
        )

    def _members(
        self, vectors: DataFrame, n_vectors: int, max_kind_size: int
    ) -> tuple[DataFrame, float | None]:
        """Return each vector's id, link count and component id, along with the measured recall."""
        index, reach, recall = self._tuned_index(vectors, n_vectors, max_kind_size)
        is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
        schema = (
            f"vector ARRAY<{'FLOAT' if is_float32 else 'DOUBLE'}>, cells ARRAY<INT>"
        )
        assignment = kernel_column(
            partial(_assign_probe_cells, index, reach), schema, embedding="embedding"
        )
        assigned = vectors.withColumn("route", assignment).select(
            "vec_id", "kind", "route.*"
        )
        with_node_ids = assigned.withColumn("node", F.monotonically_increasing_id())
        indexed = save_scratch(with_node_ids, n_visits=F.sum(F.size("cells")))
        grid = len(index.rows), len(index.columns)
        cell_join = CellJoin(
            self.threshold, self.shard_size, grid, max_kind_size / n_vectors
        )
        links = materialize(cell_join.links(indexed.rows, indexed.measures["n_visits"]))

        roots = connected_components(links.selectExpr("node AS a", "partner AS b"))
        degrees = (
            links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots, "node")
        )
        nodes = materialize(
            lookup(indexed.rows.select("node", "vec_id"), degrees, "node")
        )
        linked = nodes.filter("root IS NOT NULL")
        isolated = nodes.filter("root IS NULL")
        min_ids = linked.groupBy("root").agg(F.min("vec_id").alias("least"))
        members = lookup(linked, min_ids, "root").select("vec_id", "n_links", "least")
        return members.union(isolated.selectExpr("vec_id", "0L", "vec_id")), recall

    def _tuned_index(
        self, vectors: DataFrame, n_vectors: int, max_kind_size: int
    ) -> tuple[MultiIndex, float, float | None]:
        """Return a fitted index, its calibrated probe radius, and recall on held-out queries."""
        rng = np.random.default_rng(self.seed)
        n_desired = (
            math.isqrt(max_kind_size // VECTORS_PER_CELL) + 1
        ) * SAMPLES_PER_CODEWORD
        n_training = min(n_desired, self.sample_size)
        kinds, sample = self._sample(vectors, n_training + self.n_queries, n_vectors)
        n_training = min(n_training, (len(sample) + 1) // 2)
        n_codewords = -(-n_training // SAMPLES_PER_CODEWORD)
        index = MultiIndex.fit(
            sample[-n_training:], n_codewords, 1 - self.threshold, rng
        )

        queries = sample[: max(len(sample) - n_training, 1)]
        histogram = self._link_detours(vectors, index, kinds[: len(queries)], queries)
        steps = max(
            map(
                self._steps_for_target,
                (histogram, self._borderline(index, queries, rng)),
            )
        )
        recall = (
            float(histogram[: steps + 1].sum() / histogram.sum())
            if histogram.sum()
            else None
        )
        return index, steps * PROBE_RADIUS_STEP, recall

    def _sample(
        self, vectors: DataFrame, size: int, n_vectors: int
    ) -> tuple[np.ndarray, ...]:
        """Sample up to ``size`` rows; return kinds and unit vectors of the most common length."""
        sample_key = F.xxhash64(F.lit(self.seed), *vectors.columns) / 2.0**64 + 0.5
        hashed = vectors.withColumn("ticket", sample_key)
        fraction = 1.25 * size / n_vectors
        while True:
            candidates = hashed.filter(F.col("ticket") <= fraction).dropDuplicates(
                ["ticket"]
            )
            sample = candidates.orderBy("ticket").limit(size).toArrow()
            # Duplicate rows share a hash, so heavily duplicated data needs a larger fraction.
            if 2 * len(sample) >= size or fraction >= 1:
                break
            fraction *= 16
        embeddings = sample["embedding"].combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        width = np.bincount(lengths).argmax()
        mask = lengths == width
        return sample["kind"].to_numpy()[mask], l2_normalize(
            as_matrix(embeddings, width)[mask]
        )

    def _link_detours(
        self,
        vectors: DataFrame,
        index: MultiIndex,
        kinds: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Return a histogram of the probe steps needed to find each link of the queries."""
        kernel = partial(_measure_links, index, kinds, queries, self.threshold)
        partial_counts = run_kernel(
            vectors.drop("vec_id"), kernel, "steps INT, n BIGINT"
        )
        steps, counts = np.array(
            partial_counts.groupBy("steps").sum("n").collect(), np.int64
        ).T
        histogram = np.zeros(steps.max() + 1, np.int64)
        histogram[steps] = counts
        # Exclude each query's match with itself.
        histogram[0] -= len(kinds)
        return histogram

    def _borderline(
        self, index: MultiIndex, queries: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the probe step histogram for random synthetic pairs exactly at the threshold."""
        anchors = queries[rng.integers(len(queries), size=NUM_BORDERLINE_TRIALS)]
        noise = rng.normal(size=anchors.shape)
        noise = l2_normalize(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        perturbed = self.threshold * anchors + math.sqrt(1 - self.threshold**2) * noise
        steps = []
        for start in range(0, NUM_BORDERLINE_TRIALS, index.batch_size):
            a, b = (
                index.detours(side[start : start + index.batch_size])
                for side in (anchors, perturbed)
            )
            pair_idx = np.arange(len(a[0]))
            steps.append(_required_probe_steps(a, pair_idx, b, pair_idx))
        return np.bincount(np.concatenate(steps))

    def _steps_for_target(self, histogram: np.ndarray) -> int:
        return int(
            np.searchsorted(histogram.cumsum(), self.target_recall * histogram.sum())
        )


def _required_probe_steps(
    a: tuple[np.ndarray, ...],
    a_idx: np.ndarray,
    b: tuple[np.ndarray, ...],
    b_idx: np.ndarray,
) -> np.ndarray:
    """Return the probe radius, in steps, needed to find each pair of ``a_idx`` and ``b_idx``.

    ``a`` and ``b`` come from ``MultiIndex.detours``. The vector with the lower home cell probes the
    other's home cell.
    """
    a_row, a_column = (half.argmin(axis=1)[a_idx] for half in a)
    b_row, b_column = (half.argmin(axis=1)[b_idx] for half in b)
    a_probes_b = (a_row < b_row) | ((a_row == b_row) & (a_column < b_column))
    a_to_b = a[0][a_idx, b_row] + a[1][a_idx, b_column]
    b_to_a = b[0][b_idx, a_row] + b[1][b_idx, a_column]
    return np.ceil(np.where(a_probes_b, a_to_b, b_to_a) / PROBE_RADIUS_STEP).astype(
        np.int64
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _measure_links(
    index: MultiIndex,
    kinds: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    query_costs = index.detours(queries)
    for batch in _slice_batches(batches, min(index.batch_size, 1024)):
        block = l2_normalize(as_matrix(batch["embedding"], index.width))
        linked = (block @ queries.T >= threshold) & (
            batch["kind"].to_numpy()[:, None] == kinds
        )
        has_link = linked.any(axis=1)
        block_idx, query_idx = np.nonzero(linked[has_link])
        steps = _required_probe_steps(
            index.detours(block[has_link]), block_idx, query_costs, query_idx
        )
        yield np.unique(steps, return_counts=True)


def _assign_probe_cells(
    index: MultiIndex, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each rescaled vector with its home cell and the higher cells within ``reach``."""
    for batch in _slice_batches(batches, index.batch_size):
        vectors = batch["embedding"]
        row_ids, cells = index.traverse(
            l2_normalize(as_matrix(vectors, index.width)), reach
        )
        is_probed = cells >= cells[np.searchsorted(row_ids, row_ids)]
        yield [
            rescale_vectors(vectors),
            to_list_array(cells[is_probed], np.bincount(row_ids[is_probed])),
        ]

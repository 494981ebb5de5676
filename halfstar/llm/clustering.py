"""Exact k-means clustering of embeddings, using dictionary-encoded subvectors.

Vectors are quantized to integers, so results do not depend on summation order. They are encoded
once, page by page, and materialized. Each iteration computes the distances from every dictionary
entry to the centroids, sums those partial distances by code, and emits one set of sums per task.
Each page stores its own dictionaries, so vectors and codes are never shuffled, and only the
centroids are collected to the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import buffer_by_row_count
from halfstar.llm.frames import (
    kernel_column,
    run_kernel,
    unused_column_name,
    flatten_struct,
    workspace,
)
from halfstar.llm.subvectors import PAGE_ROWS, PAGE_SCHEMA, SubvectorEncoding
from halfstar.llm.vectors import is_finite
from halfstar.plans.scratch import materialize


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm on the ``embedding`` column of rows identified by ``vec_id``.

    A component x is quantized to ``floor(scale * x)``, within the BIGINT range. The initial
    centroids are the ``k`` vectors with the smallest SHA-256 of ``"<seed>:<vec_id>"``, in that
    order. Each of the ``rounds`` assigns every vector to its nearest centroid (the first on a tie)
    and updates each centroid to the floored mean of its vectors. An empty cluster keeps its
    centroid.

    Vectors are skipped if they are null, have a length other than ``dimensions``, or contain a
    null, NaN or infinite component. Duplicate rows each count. During initialization, null ids sort
    last and equal ids are ordered by vector. With fewer than ``k`` vectors there is one cluster per
    vector, so an empty input has none. ``block_width``, the number of dimensions per subvector,
    does not affect the result.
    """

    k: int = 8
    dimensions: int = 64
    rounds: int = 10
    scale: int = 1024
    seed: int = 3
    block_width: int = 2

    def __post_init__(self):
        if (
            min(self.k, self.dimensions, self.scale, self.block_width) < 1
            or self.rounds < 0
        ):
            raise ValueError(
                "sizes and the scale must be positive, and rounds at least 0"
            )

    def fit(self, df: DataFrame) -> "Clustering":
        """Cluster all valid vectors, stopping early only if no centroid changes."""
        valid_df = self.usable(df.select("vec_id", "embedding"))
        with workspace(df.sparkSession):
            centroids = self._first_centroids(valid_df)
            if not len(centroids):
                return Clustering(self, centroids, [], [])
            kernel = partial(_encode_pages, self.encoding)
            pages = materialize(
                run_kernel(valid_df.select("embedding"), kernel, PAGE_SCHEMA)
            )
            totals = self._totals(pages, centroids)
            for _ in range(self.rounds):
                sizes, sums = totals[:, :1], totals[:, 2:]
                new_centroids = np.where(
                    sizes > 0, sums // np.maximum(sizes, 1), centroids
                )
                if np.array_equal(new_centroids, centroids):
                    break
                centroids = new_centroids.astype(np.int64)
                totals = self._totals(pages, centroids)
        return Clustering(self, centroids, totals[:, 0].tolist(), totals[:, 1].tolist())

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows whose embedding is finite and has the expected length."""
        return df.filter(
            (F.size("embedding") == self.dimensions) & is_finite(F.col("embedding"))
        )

    @property
    def encoding(self) -> SubvectorEncoding:
        """The encoding that converts valid vectors to pages of codes."""
        return SubvectorEncoding(self.dimensions, self.scale, self.block_width)

    def _first_centroids(self, valid_df: DataFrame) -> np.ndarray:
        sort_key = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        hashed = valid_df.select(sort_key.alias("ticket"), "embedding")
        seed_rows = (
            hashed.orderBy(F.asc_nulls_last("ticket"), "embedding")
            .limit(self.k)
            .collect()
        )
        vectors = pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))
        return self.encoding.integers(vectors)

    def _totals(self, pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
        """Sum ``CodedPage.totals`` over all pages."""
        kernel = partial(_sum_by_cluster, self.encoding, centroids)
        partial_sums = run_kernel(pages, kernel, "cell INT, total DECIMAL(38)")
        cells = sorted(partial_sums.groupBy("cell").agg(F.sum("total")).collect())
        return np.array([int(total) for _, total in cells], object).reshape(
            len(centroids), -1
        )


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: integer centroids with the size and inertia of each cluster.

    Inertia is the sum of squared distances. In a DataFrame, it is null if it overflows BIGINT.
    """

    settings: KMeans
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the rows with valid vectors, adding their ``cluster`` and squared ``distance``.

        ``df`` need not be the training data. The result is empty if there are no centroids.
        """
        kernel = partial(_assign_clusters, self.settings.encoding, self.centroids)
        temp_col = unused_column_name(df, "nearest")
        valid_df = self.settings.usable(df)
        nearest = kernel_column(
            kernel, "cluster INT, distance BIGINT", embedding="embedding"
        )
        return flatten_struct(
            valid_df.filter(F.lit(bool(self.sizes))).withColumn(temp_col, nearest),
            temp_col,
        )

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its centroid, size, inertia and centroid SHA-256."""
        serialized = (
            ",".join(map(str, centroid)) for centroid in self.centroids.tolist()
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in serialized]
        columns = {
            "cluster": np.arange(len(digests), dtype=np.int32),
            "centroid": pa.array(self.centroids.tolist(), pa.list_(pa.int64())),
            "n_vectors": _to_int64_or_null(self.sizes),
            "cluster_inertia": _to_int64_or_null(self.inertias),
            "centroid_sha256": pa.array(digests, pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    def inertia(self) -> Column:
        """Return the total inertia of all clusters as a literal column."""
        return (
            F.lit(_to_int64_or_null([sum(self.inertias)])[0].as_py())
            .cast("long")
            .alias("inertia")
        )


def _encode_pages(
    encoding: SubvectorEncoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for chunks in buffer_by_row_count(
        (batch["embedding"] for batch in batches), PAGE_ROWS // 2
    ):
        for page in encoding.pages(pa.concat_arrays(chunks)):
            yield [[value] for value in page.to_row().values()]


def _sum_by_cluster(
    encoding: SubvectorEncoding,
    centroids: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    pages = (encoding.restore(row) for batch in batches for row in batch.to_pylist())
    totals = sum(page.totals(centroids) for page in pages)
    if isinstance(totals, np.ndarray):
        yield [
            np.arange(totals.size),
            pa.array(totals.ravel().tolist(), pa.decimal128(38)),
        ]


def _assign_clusters(
    encoding: SubvectorEncoding,
    centroids: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for page in (
        page for batch in batches for page in encoding.pages(batch["embedding"])
    ):
        cluster_ids, distances = page.nearest(centroids)
        yield [
            cluster_ids,
            _to_int64_or_null(distances) if distances.dtype == object else distances,
        ]


def _to_int64_or_null(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array([value if value < 2**63 else None for value in values], pa.int64())

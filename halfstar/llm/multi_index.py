"""Inverted multi-index with one codebook per vector half and one cell per pair of codewords.

Based on Babenko and Lempitsky, "The inverted multi-index", 2012.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LLOYD_ITERATIONS = 8
# Approximate number of vector-to-codeword distances to compute per batch.
DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """Index over unit vectors. Cell ``row * n_columns + column`` pairs one codeword per half."""

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, size: int, spacing: float, rng: np.random.Generator
    ) -> Self:
        """Train a separate k-means codebook of at most ``size`` codewords for each half.

        The squared distance between initial codewords exceeds ``spacing``, so a large cluster of
        near-duplicates gets a single codeword instead of being split across many cells.
        """
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_train_codebook(half, size, spacing, rng) for half in halves))

    @property
    def width(self) -> int:
        """The number of vector dimensions."""
        return self.rows.shape[1] + self.columns.shape[1]

    @property
    def batch_size(self) -> int:
        """The number of vectors to process per batch."""
        return max(
            1, DISTANCES_PER_BATCH // (len(self.rows) + len(self.columns) + self.width)
        )

    def detours(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per half, each codeword's squared distance in excess of the nearest codeword's.

        A cell's excess distance is the sum of its row's and column's, and 0 for the nearest cell.
        """
        halves = np.split(vectors, [self.rows.shape[1]], axis=1)
        distances = map(_distances, halves, (self.rows, self.columns))
        return tuple(half - half.min(axis=1, keepdims=True) for half in distances)

    def traverse(
        self, vectors: np.ndarray, max_excess: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, cell) pairs within ``max_excess`` distance, nearest cells first.

        This is the multi-sequence algorithm, vectorised over all inputs. With both codebooks sorted
        by distance, each open row's next column is a candidate, and each step takes the nearest.
        """
        row_dists, column_dists = self.detours(vectors)
        row_order, column_order = (
            half.argsort(kind="stable") for half in (row_dists, column_dists)
        )
        row_dists = np.take_along_axis(row_dists, row_order, axis=1)
        column_dists = np.take_along_axis(column_dists, column_order, axis=1)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        candidate_dists = row_dists.copy()
        next_column = np.zeros(row_dists.shape, np.int32)
        active = np.arange(len(vectors))
        n_open = 1
        probes = []
        while len(active):
            row = candidate_dists[active, :n_open].argmin(axis=1)
            in_range = candidate_dists[active, row] <= max_excess
            active, row = active[in_range], row[in_range]
            column = next_column[active, row]
            cells = (
                row_order[active, row] * len(self.columns)
                + column_order[active, column]
            )
            probes.append((active, cells))
            next_column[active, row] += 1
            candidate_dists[active, row] = (
                row_dists[active, row] + column_dists[active, column + 1]
            )
            n_open = max(n_open, row.max(initial=0) + 2)
        vector_indices, cells = map(np.concatenate, zip(*probes))
        order = vector_indices.argsort(kind="stable")
        return vector_indices[order], cells[order]


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distance to each codeword, minus the point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _train_codebook(
    points: np.ndarray, size: int, spacing: float, rng: np.random.Generator
) -> np.ndarray:
    seed_indices = [rng.integers(len(points))]
    min_dists = np.inf
    while len(seed_indices) < size:
        min_dists = np.minimum(
            min_dists, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
        weights = np.where(min_dists > spacing, min_dists, 0)
        if not weights.any():
            break
        seed_indices.append(rng.choice(len(points), p=weights / weights.sum()))

    codebook = points[seed_indices]
    batches = np.array_split(
        points, 1 + len(points) * len(codebook) // DISTANCES_PER_BATCH
    )
    for _ in range(LLOYD_ITERATIONS):
        nearest = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=len(codebook))
        np.add.at(sums, nearest, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook

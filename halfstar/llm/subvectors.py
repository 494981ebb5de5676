"""Lossless dictionary encoding of integer vectors by their distinct subvectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import counts_to_group_ids, find_runs
from halfstar.llm.vectors import as_matrix

# Codes are 16-bit. This limit also bounds the memory used by a page and its distance matrix.
PAGE_ROWS = 1 << 16
PAGE_SCHEMA = "entry_bytes INT, dictionaries ARRAY<BINARY>, codes BINARY"
# The largest double that fits in a BIGINT.
_MAX_COMPONENT = np.nextafter(2.0**63, 0)


@dataclass(frozen=True)
class SubvectorEncoding:
    """Quantizes each component x to ``floor(scale * x)`` and splits the dimensions into blocks."""

    dimensions: int
    scale: int
    block_width: int

    def integers(self, vectors: pa.ListArray) -> np.ndarray:
        """Quantize the vectors, clipping components to the BIGINT range."""
        with np.errstate(over="ignore"):
            scaled = np.floor(as_matrix(vectors, self.dimensions) * self.scale)
        return scaled.clip(-_MAX_COMPONENT, _MAX_COMPONENT).astype(np.int64)

    def pages(self, vectors: pa.ListArray) -> Iterator["CodedPage"]:
        """Encode the vectors into pages, each with a dictionary of subvectors per block."""
        for offset in range(0, len(vectors), PAGE_ROWS):
            page = self.integers(vectors.slice(offset, PAGE_ROWS))
            dictionaries = []
            codes = np.empty((len(self._blocks()), len(page)), np.uint16)
            for block, block_codes in zip(self._blocks(), codes):
                order = np.lexsort(page[:, block].T)
                sorted_subvectors = page[order, block]
                starts, counts = find_runs(*sorted_subvectors.T)
                dictionaries.append(sorted_subvectors[starts])
                block_codes[order] = counts_to_group_ids(counts)
            yield CodedPage(dictionaries, codes)

    def restore(self, row: dict) -> "CodedPage":
        """Deserialize a page from a row produced by ``CodedPage.to_row``."""
        dictionaries = [
            np.frombuffer(entries, f"i{row['entry_bytes']}").reshape(
                -1, block.stop - block.start
            )
            for entries, block in zip(row["dictionaries"], self._blocks())
        ]
        codes = np.frombuffer(row["codes"], np.uint16).reshape(len(dictionaries), -1)
        return CodedPage(dictionaries, codes)

    def _blocks(self) -> list[slice]:
        starts = range(0, self.dimensions, self.block_width)
        return [
            slice(start, min(start + self.block_width, self.dimensions))
            for start in starts
        ]


@dataclass(frozen=True)
class CodedPage:
    """A page of up to ``PAGE_ROWS`` dictionary-encoded vectors.

    Block b of vector v is ``dictionaries[b][codes[b, v]]``.
    """

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    def to_row(self) -> dict:
        """Serialize to a ``PAGE_SCHEMA`` row, using the narrowest dtype that fits the entries."""
        entry_dtype = np.min_scalar_type(~self._largest())
        return {
            "entry_bytes": entry_dtype.itemsize,
            "dictionaries": [
                entries.astype(entry_dtype).tobytes() for entries in self.dictionaries
            ],
            "codes": self.codes.tobytes(),
        }

    def nearest(
        self, centroids: np.ndarray, batch_size: int = 64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it.

        Ties go to the lowest index.
        """
        centroids = centroids.astype(self._exact_type(centroids))
        cluster_ids = np.zeros(self.codes.shape[1], np.int32)
        distances = None
        for offset in range(0, len(centroids), batch_size):
            batch_distances = self._distances(centroids[offset : offset + batch_size])
            batch_min = batch_distances.min(axis=1)
            is_closer = (
                np.full(len(batch_min), True)
                if distances is None
                else batch_min < distances
            )
            cluster_ids[is_closer] = offset + batch_distances[is_closer].argmin(axis=1)
            distances = (
                batch_min if distances is None else np.minimum(distances, batch_min)
            )
        return cluster_ids, distances

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the count, inertia and component sums of the vectors assigned to each centroid."""
        cluster_ids, distances = self.nearest(centroids)
        order = np.argsort(cluster_ids, kind="stable")
        starts, counts = find_runs(cluster_ids[order])
        sums = [
            np.add.reduceat(dictionary[codes[order]].astype(distances.dtype), starts)
            for dictionary, codes in zip(self.dictionaries, self.codes)
        ]
        inertias = np.add.reduceat(distances[order], starts)
        totals = np.zeros((len(centroids), 2 + centroids.shape[1]), object)
        totals[cluster_ids[order][starts]] = np.column_stack(
            [counts, inertias, *sums]
        ).astype(object)
        return totals

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        """Compute squared distances once per dictionary entry, then sum them per vector by code."""
        distances = np.zeros((self.codes.shape[1], len(centroids)), centroids.dtype)
        widths = [dictionary.shape[1] for dictionary in self.dictionaries]
        blocks = np.hsplit(centroids, np.cumsum(widths))
        for dictionary, codes, block in zip(self.dictionaries, self.codes, blocks):
            pairs = zip(dictionary.T.astype(centroids.dtype), block.T)
            distance_table = sum(
                np.subtract.outer(entries, targets) ** 2 for entries, targets in pairs
            )
            distances += distance_table[codes]
        return distances

    def _exact_type(self, centroids: np.ndarray) -> type:
        """Return int64 if the page's total distance cannot overflow, else object (Python ints)."""
        max_abs_diff = self._largest() + int(np.abs(centroids).max())
        return (
            np.int64
            if PAGE_ROWS * centroids.shape[1] * max_abs_diff**2 < 2**63
            else object
        )

    def _largest(self) -> int:
        return max(
            max(int(entries.max()), -int(entries.min()))
            for entries in self.dictionaries
        )

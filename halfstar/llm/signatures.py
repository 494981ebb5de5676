"""Prefix filtering with token combinations as signatures (Wang et al., "Local similarity search for
unstructured text", 2016).

Tokens are ordered from rare to frequent and divided into classes. Each token in the first class is
a signature on its own. Tokens in class k are only used in combinations of k, which are far more
selective. To limit the number of combinations, each class is hash-partitioned into cells, about one
per five tokens of a set, and only tokens in the same cell are combined.

Two sets with no common signature share at most k - 1 tokens per cell, so each additional token in a
cell implies one token missing from the other set. A set's prefix is extended until it implies more
missing tokens than the threshold allows. This guarantees that sets meeting the threshold share a
signature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from halfstar.llm import arrays

_NO_CELLS = -1


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard ``threshold``.

    ``class_limits[k - 1]`` is the maximum token frequency in class k.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def arrange(
        self, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one set's distinct tokens, sorted in the global order, and their classes."""
        tokens, first_idx = np.unique(tokens, return_index=True)
        classes = np.searchsorted(self.class_limits, frequencies[first_idx]) + 1
        order = np.lexsort((np.where(classes == 1, frequencies[first_idx], 0), classes))
        return tokens[order], classes[order].astype(np.uint8)

    def signatures(
        self,
        tokens: np.ndarray,
        classes: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield signatures, set indices and overlap bounds for concatenated ``arrange`` outputs.

        Set i has ``sizes[i]`` tokens, but only the ``counts[i]`` that also occur in other sets are
        passed in. The bound is the maximum overlap with a set that shares no earlier signature.

        A pair is matched at the cell count of its smaller set, so each set also emits signatures
        for every cell count that a smaller matching set could have.
        """
        max_bits = self._cell_bits(sizes)
        min_bits = self._cell_bits(self._least_overlap(sizes))
        set_ids = arrays.counts_to_group_ids(counts)
        for dropped_bits in range(int((max_bits - min_bits).max(initial=0)) + 1):
            bits = np.maximum(max_bits - dropped_bits, _NO_CELLS)[set_ids]
            arities = np.where(bits == _NO_CELLS, 1, classes)
            cells = np.where(
                arities > 1, tokens >> 1 >> (63 - np.maximum(bits, 0)).astype("u8"), 0
            )
            cell_positions = arrays.concat_ranges(
                0, arrays.find_runs(set_ids, classes, cells)[1]
            )
            cum_missing = arrays.counts_to_offsets(cell_positions >= arities - 1)
            max_overlap = (
                counts[set_ids]
                - cum_missing[:-1]
                + cum_missing[arrays.counts_to_offsets(counts)[set_ids]]
            )
            emit_mask = (max_bits - dropped_bits >= min_bits)[set_ids] & (
                (classes > 1) | (dropped_bits == 0)
            )
            emit_mask &= (cell_positions >= arities - 1) & (
                max_overlap >= self._least_overlap(sizes)[set_ids]
            )
            tags = np.where(classes > 1, bits + 2, 0).astype(np.uint64) * arrays.GOLDEN
            for last_idx, sums in _sum_token_combinations(
                tokens, np.flatnonzero(emit_mask), arities, cell_positions
            ):
                yield (sums + tags[last_idx]).view(np.int64), set_ids[
                    last_idx
                ], max_overlap[last_idx]

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _cell_bits(self, sizes: np.ndarray) -> np.ndarray:
        """Return the most cell hash bits at which the minimum overlap forces a shared signature."""
        max_undetected_per_cell = max(sum(range(len(self.class_limits) + 1)), 1)
        n_cells = (
            np.maximum(self._least_overlap(sizes) - 1, 0) // max_undetected_per_cell
        )
        return np.frexp(n_cells)[1].astype(np.int64) - 1


def _sum_token_combinations(
    tokens: np.ndarray,
    end_idx: np.ndarray,
    arities: np.ndarray,
    cell_positions: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last index and token sum of each same-cell combination ending in ``end_idx``."""
    for arity in np.unique(arities[end_idx]).tolist():
        arity_idx = end_idx[arities[end_idx] == arity]
        if arity == 1:
            yield arity_idx, tokens[arity_idx]
            continue
        for position in np.unique(cell_positions[arity_idx]).tolist():
            last_idx = arity_idx[cell_positions[arity_idx] == position]
            back_offsets = np.array(
                [(0, *c) for c in combinations(range(1, position + 1), arity - 1)]
            )
            sums = tokens[last_idx[:, None, None] - back_offsets].sum(axis=2)
            yield np.repeat(last_idx, len(back_offsets)), sums.ravel()

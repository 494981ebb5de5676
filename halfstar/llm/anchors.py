"""Find duplicate windows of words or bytes by extending matches from sparse anchor positions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects one content-defined anchor per window, and
adjacent windows usually share it. Identical windows therefore have identical anchors at the same
offsets, so extending matches from the anchors alone finds every duplicate.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import TaskContext

from halfstar.llm.arrays import find_runs, mix64, span_mask

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """Anchor positions. The windows of each anchor span ``position - before:position + after``."""

    rows: np.ndarray
    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray


def winnow(hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Anchors:
    """Select the leftmost minimum-hash n-gram in every window that lies within a single document.

    ``hashes`` has one hash per position, computed from at most ``gram`` symbols starting there.
    """
    rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width, grams_per_window = 1, window - gram + 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    long_enough = np.diff(offsets) >= window
    first = offsets[:-1][long_enough]
    last = offsets[1:][long_enough] - window
    window_anchors = np.where(
        span_mask(first, last + 1, len(rolling_min)), rolling_min.astype(np.int32), -1
    )
    starts, n_windows = find_runs(window_anchors)
    is_valid = window_anchors[starts] >= 0
    starts = starts[is_valid]
    n_windows = n_windows[is_valid]
    positions = window_anchors[starts].astype(np.int64)
    rows = offsets.searchsorted(positions, "right") - 1
    return Anchors(
        rows, positions, positions - starts, starts + n_windows - 1 + window - positions
    )


def compute_salts(
    keys: np.ndarray, positions: np.ndarray, n_buckets: np.ndarray
) -> np.ndarray:
    """Return a salt in ``[0, n_buckets)`` per document position, stable across task retries."""
    task_context = TaskContext.get()
    salt = mix64(keys) + (
        positions + (task_context.partitionId() if task_context else 0)
    ).astype(np.uint64)
    return (mix64(salt) >> 1).view(np.int64) % n_buckets


def adjacent_lcp_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each padded row and the previous row."""
    mismatches = np.ones((len(symbols), symbols.shape[1] + 1), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


@dataclass(frozen=True)
class SortedContexts:
    """The left or right contexts of a set of anchors, read outward from the anchor and sorted.

    Context ``i`` has ``lengths[i]`` symbols and sort rank ``places[i]``. ``shared[p]`` is the LCP
    length of the context at rank ``p`` and its predecessor.
    """

    lengths: np.ndarray
    places: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(cls, symbols: np.ndarray, lengths: np.ndarray) -> Self:
        """Sort contexts given as the rows of a zero-padded matrix."""
        strings = np.ascontiguousarray(symbols).view(
            f"S{symbols.shape[1] * symbols.itemsize}"
        )
        order = np.lexsort((lengths, strings.ravel()))
        return cls(
            lengths,
            order.argsort(),
            adjacent_lcp_lengths(symbols[order], lengths[order]),
        )

    def classes(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return group IDs for the contexts at ``indices``, equal where their prefixes match."""
        return np.cumsum(self.shared < prefix_length)[self.places[indices]]


@dataclass(frozen=True)
class WindowMatches:
    """Match masks, where ``[s, i]`` is the window starting ``s`` symbols before anchor ``i``.

    ``repeated`` flags windows that have a duplicate. ``distinct`` flags one representative of each
    distinct window.
    """

    repeated: np.ndarray
    distinct: np.ndarray
    window: int

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchors with duplicate windows, and those windows' left and right extents.

        All of an anchor's windows overlap at the anchor, so their union is one contiguous span.
        """
        anchors = np.flatnonzero(self.repeated.any(axis=0))
        matches = self.repeated[:, anchors]
        max_shift = len(matches) - 1 - matches[::-1].argmax(axis=0)
        return anchors, max_shift, self.window - matches.argmax(axis=0)


def extend(left: SortedContexts, right: SortedContexts, window: int) -> WindowMatches:
    """Extend all anchors in both directions to find matches of ``window`` symbols.

    Two anchors share the window at shift ``s`` if they match for ``s`` symbols to the left and
    ``window - s`` to the right. Using the sorted contexts avoids pairwise comparisons.
    """
    n_anchors = len(left.lengths)
    repeated = np.zeros((int(left.lengths.max(initial=0)) + 1, n_anchors), bool)
    distinct = np.zeros_like(repeated)
    for shift in range(len(repeated)):
        candidates = np.flatnonzero(
            (left.lengths >= shift) & (right.lengths >= window - shift)
        )
        window_keys = right.classes(window - shift, candidates) * (
            n_anchors + 1
        ) + left.classes(shift, candidates)
        order = window_keys.argsort(kind="stable")
        starts, counts = find_runs(window_keys[order])
        repeated[shift, candidates[order]] = np.repeat(counts > 1, counts)
        distinct[shift, candidates[order[starts]]] = True
    return WindowMatches(repeated, distinct, window)

"""Vectorized text and word operations on a batch of texts stored in one UTF-8 byte array.

A word is a maximal run of bytes other than ASCII whitespace (space, and tab to carriage return).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    GOLDEN,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        return to_binary_array(self.data, self.sizes)

    def stretches(self, size: int, overlap: int) -> Iterator[tuple[int, "Texts"]]:
        """Yield overlapping chunks as ``(start, chunk)``. Texts outside a chunk are empty in it.

        Chunking bounds the memory of operations that allocate several values per input byte.
        """
        for start in range(0, len(self.data), size):
            data = self.data[start : start + size + overlap]
            yield start, Texts(data, np.clip(self.offsets - start, 0, len(data)))

    def is_space(self) -> np.ndarray:
        """Return a mask of the whitespace bytes."""
        return (self.data == SPACE) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def is_edge(self) -> np.ndarray:
        """Return a mask over the ``len(data) + 1`` byte offsets that marks text boundaries."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def lower(self) -> "Texts":
        """Lowercase the ASCII letters A-Z."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def squeeze_spaces(self) -> "Texts":
        """Collapse each run of whitespace into a single space."""
        is_space = self.is_space()
        drop_idx = np.flatnonzero(
            is_space & np.roll(is_space, 1) & ~self.is_edge()[:-1]
        )
        data = np.maximum(self.data, is_space.view(np.uint8) * np.uint8(SPACE))
        return Texts(
            np.delete(data, drop_idx),
            self.offsets - drop_idx.searchsorted(self.offsets),
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return ``data[start:end]`` as bytes for each pair of offsets."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self) -> "Words":
        """Split all texts into words on whitespace."""
        non_space = ~self.is_space()
        mid_word = ~self.is_edge()
        mid_word[1:-1] &= non_space[1:] & non_space[:-1]
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
        return Words(self, starts, ends, starts.searchsorted(self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans in ``texts.data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, the sum of the hashes of all its 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = concat_ranges(0, n_blocks) << 3
        remaining = np.repeat(lengths, n_blocks) - block_offsets
        blocks = self.texts.octets()[np.repeat(self.starts, n_blocks) + block_offsets]
        blocks <<= (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        block_hashes = mix64(blocks + remaining.view(np.uint64) * GOLDEN)
        return np.add.reduceat(block_hashes, counts_to_offsets(n_blocks)[:-1])

    def joined(self, mask: np.ndarray, keep_spacing: bool) -> Texts:
        """Rebuild each text from the words selected by ``mask``.

        Words are separated by one space, or by their original trailing whitespace if
        ``keep_spacing`` is set.
        """
        word_idx = np.flatnonzero(mask)
        offsets = word_idx.searchsorted(self.offsets)
        starts = self.starts[word_idx]
        ends = self.ends[word_idx]
        has_next = np.ones(len(word_idx), bool)
        has_next[offsets[offsets > 0] - 1] = False
        data = self.texts.data.copy()
        if keep_spacing:
            ends[has_next] = self.starts[word_idx[has_next] + 1]
        else:
            data[ends[has_next]] = SPACE
            ends += has_next
        return Texts(
            data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts)[offsets],
        )


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngrams = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        ngrams ^= ngrams >> 29
        ngrams *= GOLDEN
        ngrams += padded[shift : shift + len(hashes)]
    return mix64(ngrams)

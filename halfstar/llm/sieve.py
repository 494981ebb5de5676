"""A size-bounded Bloom filter that lets tasks skip work before the shuffle."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this load factor, the false positive rate is about 1 in 2,000.
HASHES_PER_WORD = 2
# The low bits of a hash select four bits within a word, and the full hash selects the word.
_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter over hashes, with false positives but no false negatives."""

    words: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int, max_bytes: int) -> Self:
        """Build a filter from a single-column DataFrame of non-negative hashes.

        The size is capped at ``max_bytes``, with a minimum of one word. Exceeding the resulting
        capacity raises the false positive rate.
        """
        hash_col = hashes[0]
        n_words = max(min(n_hashes // HASHES_PER_WORD, max_bytes // 8 - 1), 0) | 1
        bit_positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _SHIFTS
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        by_word = hashes.groupBy((hash_col % n_words).cast("int").alias("number"))
        nonzero_words = by_word.agg(
            F.bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("word")
        ).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["number"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(words))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        words = self.words.value[hashes % len(self.words.value)]
        return np.all(
            [words >> (hashes >> shift & 63) & 1 for shift in _SHIFTS], axis=0
        )

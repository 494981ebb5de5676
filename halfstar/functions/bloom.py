"""Blocked Bloom filters stored as table rows, built by aggregation and probed with a join.

Each key maps to one 256-bit block and sets two bits in each of the block's four words. A filter has
one row per non-empty block, so no task needs to hold the entire filter in memory.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# Gives a false positive rate of about 1 in 5,000.
BITS_PER_KEY = 24


def num_blocks_for_keys(n_keys: int) -> int:
    """Return the number of blocks needed for a filter with ``n_keys`` keys."""
    return 1 + n_keys * BITS_PER_KEY // (64 * len(WORD_COLUMNS))


def block_index(key_hash: Column, n_blocks: Column) -> Column:
    """Return the ``block`` index for a key's 64-bit hash."""
    return F.pmod(key_hash, n_blocks).alias("block")


def block_word_aggregates(key_hash: Column) -> list[Column]:
    """Return the aggregate expressions that build a block's ``WORD_COLUMNS`` from its keys."""
    return [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key_hash).items()]


def might_contain(key_hash: Column) -> Column:
    """Test a key against its block's ``WORD_COLUMNS``. There are no false negatives."""
    missing_bits = [
        mask.bitwiseAND(F.bitwise_not(word))
        for word, mask in _bit_masks(key_hash).items()
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), missing_bits) == 0


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    def single_bit_mask(hash_index: int) -> Column:
        position = (
            F.shiftright(F.xxhash64(key_hash), 6 * hash_index)
            .bitwiseAND(63)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }

"""Exact, mergeable sets of 64-bit ids, stored as one row of 64 ``bits`` per non-empty ``word``.

Spark's built-in bitmap aggregates use 4 kB per non-empty bucket, which is wasteful for sparse ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_bitmaps(df: DataFrame, id_col: str) -> DataFrame:
    """Build a bitmap of the ids in ``id_col``, grouped by all other columns."""
    word = F.shiftright(id_col, 6).alias("word")
    bit = F.expr(f"shiftleft(1L, int({id_col} & 63)) AS bits")
    return unite(df.select(*df.drop(id_col).columns, word, bit))


def unite(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps with a bitwise OR, grouped by all other columns. Merge order is irrelevant."""
    return bitmaps.groupBy(*bitmaps.drop("bits").columns).agg(
        F.bit_or("bits").alias("bits")
    )


def first_seen_bits(bits_col: str, word_key: Sequence[str], order: str) -> Column:
    """Return the bits not set in any earlier row of the same word, by ``order`` (nulls first)."""
    window = Window.partitionBy(*word_key).orderBy(order)
    seen_bits = F.bit_or(bits_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col(bits_col).bitwiseAND(F.bitwise_not(F.zeroifnull(seen_bits)))

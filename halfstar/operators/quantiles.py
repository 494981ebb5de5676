"""Exact quantiles for arbitrarily large columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 4096


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    frequency: Column | None = None,
) -> list[float]:
    """Return linearly interpolated quantiles of a column's finite values, or ``[]`` if it has none.

    Each row is counted ``frequency`` times.
    """
    return [
        value
        for value, _ in exact_quantiles_with_counts(
            df, column, probabilities, frequency
        )
    ]


def exact_quantiles_with_counts(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    frequency: Column | None = None,
    within: tuple[float, float] | None = None,
) -> list[tuple[float, int]]:
    """Return ``exact_quantiles``, each with the cumulative count of values at or below it.

    Spark's ``percentile`` collects all distinct values in one task. This instead locates the target
    ranks by recursively counting values in a fixed number of buckets. Passing known bounds on all
    values as ``within`` saves a scan.
    """
    weight = F.lit(1) if frequency is None else frequency
    values = df.select(F.col(column).cast("double").alias("x"), weight.alias("n"))
    values = values.filter(F.abs("x") < math.inf)
    min_x, max_x = within or values.agg(F.min("x"), F.max("x")).first()
    buckets = [] if min_x is None else _bucket_stats(values, min_x, max_x)
    positions = [
        p * (sum(n for n, _, _ in buckets) - 1) for p in probabilities if buckets
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    by_rank = _values_at_ranks(values, buckets, ranks, below=0)
    quantiles = []
    for position in positions:
        (lower, cum_count), (upper, _) = (
            by_rank[math.floor(position)],
            by_rank[math.ceil(position)],
        )
        quantiles.append((lower + (position % 1) * (upper - lower), cum_count))
    return quantiles


def _bucket_stats(
    values: DataFrame, min_x: float, max_x: float
) -> list[tuple[int, float, float]]:
    """Return the count, minimum and maximum of each non-empty bucket in a range, in order."""
    bucket = F.floor((F.col("x") - min_x) / (max_x - min_x or 1) * NUM_BUCKETS)
    in_range = values.filter(F.col("x").between(min_x, max_x))
    buckets = in_range.groupBy(bucket).agg(F.sum("n"), F.min("x"), F.max("x")).collect()
    return [row[1:] for row in sorted(buckets)]


def _values_at_ranks(
    values: DataFrame,
    buckets: list[tuple[int, float, float]],
    ranks: set[int],
    below: int,
) -> dict[int, tuple[float, int]]:
    """Map each of ``ranks`` to its value and cumulative count.

    ``below`` is the number of values that precede the first bucket.
    """
    by_rank = {}
    for n, min_x, max_x in buckets:
        bucket_ranks = {rank for rank in ranks if below <= rank < below + n}
        if min_x == max_x:
            by_rank |= dict.fromkeys(bucket_ranks, (min_x, below + n))
        elif bucket_ranks:
            by_rank |= _values_at_ranks(
                values, _bucket_stats(values, min_x, max_x), bucket_ranks, below
            )
        below += n
    return by_rank

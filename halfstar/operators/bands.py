"""Incremental stratified sampling that adds new rows without rescanning earlier ones.

A row's sample key (``ticket``) never changes, so a sample is defined by one cutoff key per stratum.
The cutoff lies in a band of about sqrt(n) keys, whose range narrows as the stratum grows. The only
state needed is therefore the keys inside the band and a count of those below it.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.splitting import band_boundary, assign_stratum, is_within_cutoff


@dataclass(frozen=True)
class BandedSample:
    """Sampling state: stratum boundaries (``cuts``), ``sizes`` and cutoff keys (``last_tickets``).

    Bands extend ``deviations`` standard deviations to each side. All fields are JSON-serializable.
    """

    by: str
    share: float
    deviations: float
    cuts: list[float]
    sizes: list[int]
    last_tickets: list[dict] | None = None

    def stratum(self) -> Column:
        """Return each row's stratum."""
        return assign_stratum(self.by, self.cuts)

    def drawn(self) -> Column:
        """Return whether a row from ``splitting.with_sample_keys`` is in the sample."""
        return is_within_cutoff(self.stratum(), self.last_tickets)

    def band(
        self, keyed_df: DataFrame, previous_band: DataFrame | None = None
    ) -> DataFrame:
        """Compute the band for these rows, merged with any ``previous_band`` of the same strata.

        The result has a ``count`` per key in the band. Keys below the band are counted under null.
        """
        key_cols = F.col("_ticket").alias("ticket"), F.col("_tiebreak").alias(
            "tiebreak"
        )
        entries = keyed_df.select(
            self.stratum().alias("stratum"), *key_cols, F.expr("1L AS count")
        )
        if previous_band is not None:
            entries = entries.unionByName(previous_band)
        low, high = (
            band_boundary(self.sizes, self._share, sign * self.deviations)
            for sign in (-1, 1)
        )
        band_keys = (
            F.when(F.col("ticket") >= low, F.col(n)).alias(n)
            for n in ("ticket", "tiebreak")
        )
        in_or_below_band = entries.filter(
            F.isnull("ticket") | (F.col("ticket") <= high)
        )
        return in_or_below_band.groupBy("stratum", *band_keys).agg(
            F.sum("count").alias("count")
        )

    def settle(self, band: DataFrame) -> Self | None:
        """Return a copy with the cutoff for each quota, or None if any is outside the band."""
        quotas = [math.ceil(size * self._share) for size in self.sizes]
        rank = F.sum("count").over(
            Window.partitionBy("stratum").orderBy("ticket", "tiebreak")
        )
        fills_quota = F.col("place") == F.element_at(F.lit(quotas), F.col("stratum"))
        cutoff_df = band.withColumn("place", rank).filter(
            fills_quota & F.isnotnull("ticket")
        )
        cutoffs = [
            row.asDict()
            for row in cutoff_df.select("stratum", "ticket", "tiebreak").collect()
        ]
        return (
            replace(self, last_tickets=cutoffs)
            if len(cutoffs) == sum(map(bool, quotas))
            else None
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(str(self.share))

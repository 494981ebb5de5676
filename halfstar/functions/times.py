"""Date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# The first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside years 1-9999 (e.g. millisecond input)."""
    epoch_days = F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    return F.when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.date_from_unix_date(epoch_days),
    )


def rate_year() -> Column:
    """Return the UTC year of ``rated_at``."""
    return F.year(utc_date(F.col("rated_at"))).alias("rate_year")

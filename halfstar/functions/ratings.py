"""Rating scale constants and expressions for validating and comparing ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_THRESHOLD = 4.0
RANKING_DECIMALS = 9


def is_valid_rating(rating: Column | None = None) -> Column:
    """Return whether the rating is between 0.5 and 5 inclusive. Null and NaN are not valid."""
    return (F.col("rating") if rating is None else rating).between(
        MIN_RATING, MAX_RATING
    )


def is_liked() -> Column:
    """Return whether the rating is between 4 and 5 inclusive."""
    return F.col("rating").between(LIKED_THRESHOLD, MAX_RATING)


def round_for_ranking(score: Column | str) -> Column:
    """Round a score for ranking, so that floating-point summation order cannot break ties."""
    return F.round(score, RANKING_DECIMALS)

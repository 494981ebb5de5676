"""Binned counts for histograms.

Bin ``k`` of width ``w`` is centred on ``k * w`` and is right-closed. A minimum that falls on a bin
edge is assigned to the next bin up, so that it does not form a bin of its own.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.describe import POPULAR_TITLE_THRESHOLD, title_stats
from halfstar.plans.scratch import save_scratch

# Tolerances for treating a value as on a bin edge (in bin widths) and two values as equal.
EDGE_TOLERANCE = 1e-8
EQUAL_TOLERANCE = 1e-12


def histogram(
    df: DataFrame,
    value: Column | str,
    count_col: str,
    *,
    bins: int = 30,
    width: float | None = None,
    log: bool = False,
    min_values: int = 1,
) -> DataFrame:
    """Return ``bin``, ``lo``, ``hi`` and a count for each bin from the first non-empty to the last.

    If ``width`` is omitted, the centres of ``bins`` bins span the value range. With ``log``, bins
    are evenly spaced on a log10 scale and edges are returned on the original scale. The result is
    empty if there are fewer than ``min_values`` values. Nulls, NaN and, with ``log``, non-positive
    values are excluded.
    """
    spark = df.sparkSession
    scaled = df.select(F.log10(value) if log else value).toDF("x").dropna()
    values = save_scratch(scaled, least=F.min("x"), most=F.max("x"))
    min_x = values.measures["least"]
    max_x = values.measures["most"]

    if values.count < max(min_values, 1):
        counts = spark.range(0).selectExpr("id AS bin", "id AS n")
        lo = F.lit(0.0)
        hi = F.lit(0.0)
    elif width is None and max_x - min_x <= EQUAL_TOLERANCE:
        counts = spark.range(1).selectExpr("id AS bin", f"{values.count}L AS n")
        lo = hi = F.lit(float(min_x))
    else:
        width = width or (max_x - min_x) / (bins - 1)
        counts = _bin_counts(values.rows, min_x, max_x, width)
        lo = (F.col("bin") - 0.5) * width
        hi = (F.col("bin") + 0.5) * width

    if log:
        lo, hi = F.pow(10.0, lo), F.pow(10.0, hi)
    return counts.select(
        "bin", lo.alias("lo"), hi.alias("hi"), F.col("n").alias(count_col)
    )


def _bin_counts(
    values: DataFrame, min_x: float, max_x: float, width: float
) -> DataFrame:
    first_bin = math.floor(min_x / width + 0.5 + EDGE_TOLERANCE)
    last_bin = max(first_bin, math.ceil(max_x / width - 0.5 - EDGE_TOLERANCE))
    bin_index = F.greatest(
        F.ceil(F.col("x") / width - 0.5 - EDGE_TOLERANCE), F.lit(first_bin)
    )
    binned = values.select(bin_index.alias("bin"), F.lit(1).alias("n"))
    all_bins = values.sparkSession.range(
        first_bin, last_bin + 1, numPartitions=1
    ).select("id", F.lit(0))
    return binned.union(all_bins).groupBy("bin").agg(F.sum("n").alias("n"))


def id_histogram(
    df: DataFrame, column: str, count_col: str, width: int = 500
) -> DataFrame:
    """Count rows per bin of ``width`` ids, omitting empty bins. ``width`` must be even.

    Rows are weighted by ``n_rows`` if that column is present. Integer arithmetic is used because
    doubles cannot distinguish adjacent 64-bit ids.
    """
    if width <= 0 or width % 2:
        raise ValueError("width must be a positive even number")
    half_width = width // 2
    remainder = F.col(column) % width
    rounding_offset = (
        F.when(remainder > half_width, 1)
        .when(remainder <= -half_width, -1)
        .otherwise(0)
    )
    bin_index = F.expr(f"`{column}` DIV {width}") + rounding_offset
    on_edge = F.abs(remainder) == half_width
    count = F.sum("n_rows") if "n_rows" in df.columns else F.count("*")
    partial_counts = save_scratch(
        df.groupBy(bin_index.alias("bin"), on_edge.alias("on_edge")).agg(
            count.alias("n"), F.min(column).alias("least")
        ),
        least=F.min("least"),
    )
    is_min_on_edge = F.col("on_edge") & (
        F.col("least") == partial_counts.measures["least"]
    )
    centre = F.col("bin").cast("decimal(20)") * width
    return (
        partial_counts.rows.groupBy(
            (F.col("bin") + is_min_on_edge.cast("int")).alias("bin")
        )
        .agg(F.sum("n").alias(count_col))
        .select(
            "bin",
            (centre - half_width).try_cast("long").alias("lo"),
            (centre + half_width).try_cast("long").alias("hi"),
            count_col,
        )
    )


def title_average_histogram(
    profile: DataFrame, count_threshold: int = POPULAR_TITLE_THRESHOLD
) -> DataFrame:
    """Bin popular titles by mean rating, with a bin width of 0.2 stars."""
    return histogram(
        title_stats(profile, count_threshold), "avg_rating", "n_titles", width=0.2
    )


def movie_popularity_histogram(movie_counts: DataFrame) -> DataFrame:
    """Bin movies by rating count, on a log scale."""
    return histogram(movie_counts, "n_rows", "n_movies", log=True)


def user_activity_histogram(user_counts: DataFrame) -> DataFrame:
    """Bin users by rating count (``n_rows``), on a log scale."""
    return histogram(user_counts, "n_rows", "n_users", log=True)


def movie_id_histogram(df: DataFrame) -> DataFrame:
    """Bin ratings by movie id. Accepts either raw ratings or per-movie counts."""
    return id_histogram(df, "movie_id", "n_ratings")


def user_mean_histogram(
    users: DataFrame, min_users: int = 100, min_ratings: int = 1
) -> DataFrame:
    """Bin ``user_profile`` users with at least ``min_ratings`` valid ratings by mean rating.

    The result is empty if fewer than ``min_users`` qualify, too few for a meaningful distribution.
    """
    active_users = users.filter(F.col("n_rated") >= min_ratings)
    return histogram(active_users, "mean_rating", "n_users", min_values=min_users)

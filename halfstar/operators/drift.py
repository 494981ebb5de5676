"""Distribution drift from the training set, measured by exact Kolmogorov-Smirnov statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.ranking import running_sums
from halfstar.plans.joins import union_all, union_with_label
from halfstar.plans.scratch import materialize

FEATURES = ("rating", "rated_at", "movie_support", "user_support")


def compare_distributions(
    training: DataFrame, others: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each of ``others`` with ``training``, one row per ``table_b`` and ``feature``.

    Only valid ratings are used, and null timestamps are excluded from ``rated_at`` only. Support is
    the number of training rows with the same movie or user. The result has the count and exact
    median of each side. ``max_gap`` is the KS statistic, the largest difference between the two
    empirical CDFs, and ``gap_at`` is the smallest value at which it occurs. Both are null if either
    side has no values.
    """
    datasets = [training, *others.values()]
    counts = {f"n_{i}": F.col(f"n_{i}") for i in range(len(datasets))}
    cumulative = materialize(
        running_sums(_value_counts(datasets), ["feature"], "value", **counts)
    )
    sizes = cumulative.groupBy("feature").agg(
        F.array(*map(F.max, counts)).alias("sizes")
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("table_b"),
            F.expr(f"sizes[{i}] AS n_b"),
            F.expr(f"n_{i} AS b"),
        )
        for i, name in enumerate(others, 1)
    )
    cdf_points = cumulative.join(F.broadcast(sizes), "feature").select(
        "feature",
        "value",
        F.expr("sizes[0] AS n_a"),
        F.expr("n_0 AS a"),
        F.inline(F.array(*comparisons)),
    )
    # Compare gaps as decimal numerators over n_a * n_b, since doubles would lose precision.
    gap = F.expr("abs(CAST(a AS DECIMAL(18)) * n_b - CAST(b AS DECIMAL(18)) * n_a)")
    stats = cdf_points.groupBy("table_b", "feature", "n_a", "n_b").agg(
        _median("a"),
        _median("b"),
        F.min(F.struct((-gap).alias("gap"), "value")).alias("widest"),
    )
    all_pairs = training.sparkSession.range(1).select(
        F.explode(F.lit(list(others))).alias("table_b")
    )
    all_pairs = all_pairs.withColumn("feature", F.explode(F.lit(list(FEATURES))))
    return all_pairs.join(stats, ["table_b", "feature"], "left").selectExpr(
        "table_b",
        "feature",
        "zeroifnull(n_a) AS n_a",
        "zeroifnull(n_b) AS n_b",
        "median_a",
        "median_b",
        "try_divide(double(-widest.gap), double(n_a) * n_b) AS max_gap",
        "if(n_a > 0 AND n_b > 0, widest.value.rounded, NULL) AS gap_at",
    )


def _value_counts(datasets: list[DataFrame]) -> DataFrame:
    """Return partial counts by ``feature`` and ``value``, with one ``n_<i>`` column per dataset.

    Support comes directly from the per-movie and per-user counts, so the ratings need no join.
    """
    count_cols = [f"n_{i}" for i in range(len(datasets))]
    combined = union_all(
        ratings.filter(is_valid_rating()).withColumns(
            {name: F.lit(int(name == count_col)) for name in count_cols}
        )
        for ratings, count_col in zip(datasets, count_cols)
    )

    def select_values(df: DataFrame, column: str) -> DataFrame:
        # The second field breaks ties between integers that round to the same double.
        value = (
            f"struct(double({column}) AS rounded, bigint({column}) AS whole) AS value"
        )
        return df.filter(F.isnotnull(column)).selectExpr(value, *count_cols)

    def compute_support(key: str) -> DataFrame:
        return select_values(
            combined.groupBy(key).agg(*(F.sum(n).alias(n) for n in count_cols)),
            count_cols[0],
        )

    feature_dfs = [
        select_values(combined, "rating"),
        select_values(combined, "rated_at"),
    ]
    feature_dfs += [compute_support("movie_id"), compute_support("user_id")]
    return union_with_label("feature", **dict(zip(FEATURES, feature_dfs)))


def _median(side: str) -> Column:
    conditions = (f"2 * {side} >= n_{side}", f"2 * {side} > n_{side}")
    lower, upper = (
        F.expr(f"min(value.rounded) FILTER (WHERE {cond})") for cond in conditions
    )
    return ((lower + upper) / 2).alias(f"median_{side}")

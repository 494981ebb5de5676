"""Data quality checks: previews, shapes, cardinalities, missing titles, duplicates and leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import sum_or_zero
from halfstar.functions.titles import extract_release_year
from halfstar.operators.describe import mean_rating, movie_profile
from halfstar.operators.prepare import enrich
from halfstar.operators.ranking import top_k
from halfstar.plans.joins import flag_matches, semi_join, lookup
from halfstar.plans.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS


def preview(ratings: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` ratings by user, movie, time and rating, with catalogue columns."""
    order = [
        F.asc_nulls_last(column) for column in (*USER_MOVIE_KEY, "rated_at", "rating")
    ]
    return enrich(top_k(ratings, order, n), movies)


def compare_shapes(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Return a single row comparing two tables' row counts and column names.

    Rows are matched by position, not by value, so ``rows_common`` is the smaller row count.
    """
    columns_a = set(df_a.columns)
    columns_b = set(df_b.columns)
    column_sets = {
        "cols_a": columns_a,
        "cols_b": columns_b,
        "cols_common": columns_a & columns_b,
        "cols_a_only": columns_a - columns_b,
        "cols_b_only": columns_b - columns_a,
    }
    source_flags = df_a.select(F.lit(True).alias("in_a")).union(
        df_b.select(F.lit(False))
    )
    counts = source_flags.agg(
        F.count_if("in_a").alias("rows_a"), F.count_if(~F.col("in_a")).alias("rows_b")
    )
    n_common = F.least("rows_a", "rows_b")
    return counts.select(
        "*",
        *(F.lit(len(names)).alias(label) for label, names in column_sets.items()),
        n_common.alias("rows_common"),
        (F.col("rows_a") - n_common).alias("rows_a_only"),
        (F.col("rows_b") - n_common).alias("rows_b_only"),
    )


def overview(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize the row count, exact distinct counts, untitled rows and mean rating in one row.

    Null genres count as one combination. All metrics except the user count are computed from
    per-movie aggregates.
    """
    n_users = ratings.agg(F.count_distinct("user_id")).scalar()
    return movie_profile(ratings, movies).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        n_users.alias("distinct_users"),
        F.count("*").alias("distinct_movies"),
        F.count_distinct(F.struct("genres")).alias("distinct_genres"),
        sum_or_zero(F.when(F.col("title").isNull(), F.col("n_rows"))).alias(
            "untitled_rows"
        ),
        mean_rating().alias("mean_rating"),
    )


def missing_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ratings whose movie is not in the catalogue or has no title with a parseable year.

    To keep the join small, the title is included only for movies that fail to parse.
    """
    parse_failed = extract_release_year().isNull()
    title_checks = movies.select(
        "movie_id",
        F.when(parse_failed, F.col("title")).alias("raw_title"),
        parse_failed.alias("failed"),
    )
    return (
        lookup(ratings, title_checks, "movie_id")
        .filter(F.coalesce("failed", F.lit(True)))
        .select(
            *ratings.columns, "raw_title", F.col("failed").isNotNull().alias("listed")
        )
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Find user-movie pairs with multiple rows, distinguishing exact duplicates from updates.

    ``n_versions`` counts distinct (rating, timestamp) combinations and ``n_values`` distinct
    ratings. Null counts as a value. The distinct counts run only on the few duplicated pairs.
    """
    duplicate_keys = ratings.groupBy(*USER_MOVIE_KEY).count().filter("count > 1")
    return (
        lookup(ratings, duplicate_keys, USER_MOVIE_KEY, "left_semi")
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("rating", "rated_at")).alias("n_versions"),
            F.count_distinct(F.struct("rating")).alias("n_values"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def remove_leaked_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Drop holdout rows that duplicate a training row, and flag those whose pair is in training.

    The comparison is null-safe: a plain anti join would keep a leaked row with a null timestamp.
    """
    overlap = materialize(
        semi_join(train, holdout, *USER_MOVIE_KEY).select(*RATING_COLUMNS).distinct()
    )
    join_condition = [
        holdout[column].eqNullSafe(overlap[column]) for column in RATING_COLUMNS
    ]
    clean_holdout = holdout.join(overlap, join_condition, "left_anti")
    return flag_matches(clean_holdout, overlap, USER_MOVIE_KEY, "pair_in_training")

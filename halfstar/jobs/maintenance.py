"""Incremental updates to stored tables. Applying a load is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.functions.metrics import sum_or_zero
from halfstar.jobs.deliveries import register_new_deliveries
from halfstar.models.effects import (
    DEFAULT_REG_PARAM,
    movie_effect,
    number,
    residual_sum,
    aggregate_rating_sums,
    apply_genre_weights,
)
from halfstar.operators.merging import (
    current_ratings,
    merge_catalog,
    detect_rating_changes,
)
from halfstar.plans.grouping import apply_per_user
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources import text
from halfstar.sources.layers import LayeredTable, merge_by_sum
from halfstar.sources.store import Draft, Store, Version
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_SCHEMA


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    latest_change = F.max(F.struct("version", "rating", "rated_at", "was_new")).alias(
        "last"
    )
    latest = apply_per_user(
        rows, lambda df: df.groupBy(*USER_MOVIE_KEY).agg(latest_change)
    ).select(*USER_MOVIE_KEY, "last.*")
    return latest.select(*rows.columns)


# Each rating records the version that wrote it and whether that write was an insert.
_RATINGS_TABLE = LayeredTable(
    "ratings",
    f"{RATING_SCHEMA}, version INT, was_new BOOLEAN",
    _get_latest_changes,
    USER_MOVIE_KEY,
)
# Store rating sums because, unlike residual sums, they stay valid when the global mean changes.
_MOVIE_SUMS_TABLE = LayeredTable(
    "movie_sums",
    "movie_id BIGINT, n_i BIGINT, stars DOUBLE, n_new BIGINT",
    merge_by_sum("movie_id"),
)


def store_current_ratings(history: DataFrame, table: Store) -> Version:
    """Initialize a table with the current rating for each user-movie pair."""
    draft = table.draft()
    audit_columns = {"version": F.lit(draft.number), "was_new": F.lit(True)}
    _RATINGS_TABLE.add(
        draft, None, apply_per_user(history, current_ratings).withColumns(audit_columns)
    )
    return draft.commit()


@scratch_scope()
def upsert_ratings(feed: DataFrame, table: Store) -> Version:
    """Upsert ratings into the table, reading only matching keys and writing only changed rows."""
    previous, draft = table.current(), table.draft()
    latest_ratings = materialize(current_ratings(feed))
    changes = detect_rating_changes(
        _RATINGS_TABLE.matching(table.spark, previous, latest_ratings), latest_ratings
    )
    audit_columns = {
        "version": F.lit(draft.number),
        "was_new": F.col("outcome") == "inserted",
    }
    _RATINGS_TABLE.add(
        draft, previous, changes.withColumns(audit_columns).drop("outcome")
    )
    return draft.commit()


def read_ratings(version: Version) -> DataFrame:
    """Return the current ratings, with each row's ``outcome`` in this version's upsert.

    If the same load is upserted again, every row is therefore reported as ``unchanged``.
    """
    outcome = (
        F.when(F.col("version") != version.number, "unchanged")
        .when(F.col("was_new"), "inserted")
        .otherwise("updated")
    )
    ratings = _RATINGS_TABLE.read(version.spark, version)
    return ratings.withColumn("outcome", outcome).drop("version", "was_new")


def store_catalog(movies: DataFrame, table: Store) -> Version:
    """Initialize the ``movies`` table."""
    return table.publish({"movies": movies})


def upsert_catalog(
    lines: DataFrame, table: Store, precedence: str = "line_id"
) -> Version:
    """Upsert a text release into the stored catalogue and quarantine lines without a movie id."""
    release = text.parse_catalog(lines, precedence)
    draft = table.draft()
    movies, _ = draft.write_all(
        {
            "movies": merge_catalog(table.current().read("movies"), release),
            "rejected_catalog_lines": text.get_rejected_catalog_lines(lines),
        }
    )
    n_ids = movies.rows.select("movie_id").distinct().count()
    check(
        n_ids == movies.count,
        f"the merged catalogue has {movies.count} rows for {n_ids} ids",
    )
    return draft.commit()


def add_movie_sums(
    draft: Draft,
    previous: Version | None,
    ratings: DataFrame,
    movies: DataFrame,
    new: bool = True,
) -> None:
    """Add ``ratings`` to each movie's weighted count and sum. Only affected movies are written."""
    sums = apply_genre_weights(aggregate_rating_sums(ratings), movies)
    deltas = sums.select(
        "movie_id", "n_i", "stars", (F.col("n_i") * int(new)).alias("n_new")
    )
    written = _MOVIE_SUMS_TABLE.add(
        draft, previous, deltas, n=sum_or_zero("n_i"), stars=sum_or_zero("stars")
    )
    for name, increment in written.measures.items():
        draft.details[name] = increment + (previous.details[name] if previous else 0)


def store_movie_sums(history: DataFrame, movies: DataFrame, table: Store) -> Version:
    """Initialize a table with each movie's weighted rating count and sum."""
    draft = table.draft()
    add_movie_sums(draft, None, history, movies, new=False)
    return draft.commit()


@scratch_scope()
def add_deliveries_to_movie_sums(
    load: DataFrame, movies: DataFrame, table: Store
) -> Version:
    """Add a load to the stored sums. Each ``delivery_id`` is applied only once."""
    previous, draft = table.current(), table.draft()
    new_deliveries = register_new_deliveries(
        load.select("delivery_id", "movie_id", "rating"), draft, previous
    )
    if not new_deliveries.count:
        return previous
    add_movie_sums(draft, previous, new_deliveries.rows, movies)
    return draft.commit()


def read_movie_effects(table: Store, lam: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Return each movie's current effect ``b_i`` and the statistics it is computed from.

    These are the weighted count ``n_i`` (of which ``n_new`` comes from incremental loads), the
    global mean ``mu`` and the residual sum ``s``.
    """
    version = table.latest()
    totals = version.details if version else {}
    mu = totals["stars"] / totals["n"] if totals.get("n") else None
    sums = _MOVIE_SUMS_TABLE.read(table.spark, version)
    residuals = sums.select(
        "movie_id", "n_i", "n_new", number(mu).alias("mu"), residual_sum(mu)
    )
    return residuals.withColumn("b_i", movie_effect(lam))

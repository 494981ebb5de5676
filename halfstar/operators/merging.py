"""Deduplication and upserts for ratings, which may arrive out of order, and the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.ranking import running_maxima
from halfstar.plans.joins import lookup, union_all
from halfstar.sources.tables import USER_MOVIE_KEY


def _recency_key() -> Column:
    """Return a sort key that orders by timestamp, then rating. Null timestamps sort earliest."""
    return F.struct("rated_at", "rating")


def current_ratings(ratings: DataFrame, *placed_by: str) -> DataFrame:
    """Return the latest valid rating for each user-movie pair.

    If the input is already partitioned by columns derived from the pair, pass them as
    ``placed_by`` to avoid another shuffle.
    """
    grouped = ratings.filter(is_valid_rating()).groupBy(*USER_MOVIE_KEY, *placed_by)
    latest = grouped.agg(F.max(_recency_key()).alias("winner"))
    return latest.select(*USER_MOVIE_KEY, "winner.rating", "winner.rated_at")


def current_deliveries(feed: DataFrame) -> DataFrame:
    """Return ``current_ratings`` with the lowest ``delivery_id`` that contained each rating."""
    # Bitwise NOT reverses the order of the ids and, unlike negation, cannot overflow.
    sort_key = F.struct(
        "rated_at", "rating", F.bitwise_not("delivery_id").alias("flipped_id")
    )
    latest = (
        feed.filter(is_valid_rating())
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.max(sort_key).alias("winner"))
    )
    delivery_id = F.bitwise_not("winner.flipped_id").alias("delivery_id")
    return latest.select(
        *USER_MOVIE_KEY, "winner.rating", "winner.rated_at", delivery_id
    )


def detect_rating_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates in a load's ``current_ratings``, labelled by ``outcome``.

    Ratings older than the stored one are ignored. ``stored`` only needs to cover the incoming
    pairs, and may include superseded rows.
    """
    latest_stored = stored.groupBy(*USER_MOVIE_KEY).agg(
        F.max(_recency_key()).alias("old")
    )
    outcome = F.when(F.isnull("old"), "inserted").when(
        _recency_key() > F.col("old"), "updated"
    )
    classified = incoming.join(latest_stored, list(USER_MOVIE_KEY), "left").withColumn(
        "outcome", outcome
    )
    return classified.filter("outcome IS NOT NULL").drop("old")


def ratings_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each request to the ``history`` of its user-movie pair on ``rated_at``.

    ``n_stored`` counts all of the pair's history rows, regardless of time. ``stored_rating`` and
    ``stored_at`` come from the latest row at or before the request, and are null if there is none.
    A request with a null timestamp matches the latest row overall. The cost for a hot key is the
    sum of its history rows and requests, not their product.
    """
    history_events = history.select(
        *USER_MOVIE_KEY,
        F.coalesce("rated_at", F.lit(-(2**63))).alias("_time"),
        _recency_key().alias("_latest"),
    )
    request_events = requests.withColumn(
        "_time", F.coalesce("rated_at", F.lit(2**63 - 1))
    )
    timeline = union_all(
        [history_events, request_events.select(*USER_MOVIE_KEY, "_time")]
    )
    latest = running_maxima(timeline, USER_MOVIE_KEY, "_time", _latest=F.col("_latest"))
    counts = history.groupBy(*USER_MOVIE_KEY).agg(F.count("*").alias("_count"))
    return lookup(
        lookup(request_events, latest, [*USER_MOVIE_KEY, "_time"]),
        counts,
        USER_MOVIE_KEY,
    ).select(
        *requests.columns,
        F.zeroifnull("_count").alias("n_stored"),
        F.col("_latest.rating").alias("stored_rating"),
        F.col("_latest.rated_at").alias("stored_at"),
    )


def merge_catalog(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a release into the catalogue, with each movie's ``outcome``. No movie is deleted."""
    old = F.col("old")
    new = F.col("new")
    attributes = F.struct("title", "genres")
    joined = stored.select("movie_id", attributes.alias("old")).join(
        release.select("movie_id", attributes.alias("new")), "movie_id", "full"
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        "movie_id", F.coalesce(new, old).alias("kept"), outcome.alias("outcome")
    )
    return merged.select("movie_id", "kept.*", "outcome")

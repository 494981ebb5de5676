"""Stored rating history for point-in-time lookups of a user's rating of a movie."""

from pyspark.sql import DataFrame

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.merging import ratings_as_of
from halfstar.plans.scratch import materialize
from halfstar.sources.store import Store, Version
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS


def store_history(ratings: DataFrame, table: Store) -> Version:
    """Publish the valid ratings, including duplicates, sorted for lookup by user-movie key."""
    draft = table.draft()
    draft.write_sorted(
        "ratings",
        ratings.filter(is_valid_rating()).select(*RATING_COLUMNS),
        USER_MOVIE_KEY,
    )
    return draft.commit()


def look_up_ratings(requests: DataFrame, history: Version) -> DataFrame:
    """Run ``ratings_as_of`` on a stored history, reading only files that hold a requested key."""
    return ratings_as_of(
        requests, materialize(history.sorted_files("ratings").matching(requests))
    )

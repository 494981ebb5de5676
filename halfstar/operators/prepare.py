"""Prepare raw ratings for analysis: catalogue joins, years, exploded genres and genre encoding.

Titles and genres are parsed on the catalogue, once per movie, before the join to the ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import each_genre, genre_weight
from halfstar.functions.times import rate_year
from halfstar.functions.titles import strip_title_year, extract_release_year
from halfstar.operators.ranking import with_row_number
from halfstar.plans.joins import semi_join, lookup


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to each rating; both are null for a movie not in ``movies``."""
    return lookup(ratings, movies.select("movie_id", "title", "genres"), "movie_id")


def clean_catalog(movies: DataFrame) -> DataFrame:
    """Split the release year out of ``title`` into ``premier_year``."""
    return movies.select(
        "movie_id",
        strip_title_year().alias("title"),
        extract_release_year().alias("premier_year"),
        "genres",
    )


def tidy(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Replace ``rated_at`` with ``rate_year`` and join the cleaned catalogue columns."""
    ratings_with_year = ratings.select(
        *(rate_year() if c == "rated_at" else c for c in ratings.columns)
    )
    return lookup(ratings_with_year, clean_catalog(movies), "movie_id")


def with_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's ``title``, without the year."""
    return lookup(df, clean_catalog(movies).select("movie_id", "title"), "movie_id")


def with_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's full ``genres`` string."""
    return lookup(df, movies.select("movie_id", "genres"), "movie_id")


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie, keeping the ``genres`` string."""
    return with_genres(df, movies).select("*", each_genre())


def with_genre_weight(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``weight``, the number of rows that ``explode_genres`` would produce for each row."""
    weights = movies.select("movie_id", genre_weight().alias("weight"))
    return lookup(df, weights, "movie_id").fillna({"weight": 1})


def title_lookup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``movie_id`` and ``title`` of each rated movie."""
    return with_title(ratings.select("movie_id").distinct(), movies)


def categorical_levels(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values, with a one-based ``code`` in sorted order."""
    levels = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return with_row_number(levels, [column], "code").select(
        column, F.col("code").cast("int")
    )


def genre_levels(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``categorical_levels`` of the genre combinations of rated movies."""
    return categorical_levels(semi_join(movies, ratings, "movie_id"), "genres")


def encode_genres(
    ratings: DataFrame, movies: DataFrame, levels: DataFrame
) -> DataFrame:
    """Add ``genres`` and its ``code`` to each rating; the code is null if not in ``levels``."""
    encoded_movies = movies.join(levels, "genres", "left").select(
        "movie_id", "genres", "code"
    )
    return lookup(ratings, encoded_movies, "movie_id")

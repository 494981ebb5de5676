"""Build each report's tables, keyed by name. Pass them to ``Store.publish`` for a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import genre_list
from halfstar.jobs.snapshots import RatingSets
from halfstar.models import diagnostics
from halfstar.models.effects import EffectsModel, TrainingSet
from halfstar.operators import describe, histograms, quality
from halfstar.operators.matrix import sample_interactions
from halfstar.operators.prepare import tidy, title_lookup
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import union_with_label
from halfstar.plans.scratch import materialize
from halfstar.sources.store import TableSource, Version

# Maps each ranking table in the exploration report to its (label, score) columns.
RANKINGS = {
    "most_rated": ("title", "n_ratings"),
    "best_average": ("title", "avg_rating"),
    "best_supported": ("title", "avg_rating"),
    "combinations": ("genres", "n_ratings"),
    "genres": ("genre", "n_ratings"),
}


def tidy_tables(sets: RatingSets) -> dict[str, TableSource]:
    """Return both splits with rating year, cleaned title, release year and ``genre_list``."""
    return {
        name: tidy(df, sets.movies).withColumn("genre_list", genre_list())
        for name, df in sets.by_name().items()
    }


def overview_tables(sets: RatingSets) -> dict[str, TableSource]:
    """Build the preview, shape, missing-title and profile tables for both splits."""
    return {
        "preview": sets.for_each(quality.preview),
        "shapes": quality.compare_shapes(sets.train, sets.holdout),
        "missing_titles": sets.for_each(quality.missing_titles),
        "profile": sets.for_each(quality.overview),
    }


def exploration_tables(ratings: DataFrame, movies: DataFrame) -> dict[str, TableSource]:
    """Build rankings, distributions and a matrix sample, mostly from two materialized profiles."""
    movie_profile, user_profile = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(describe.movie_profile(ratings, movies)),
        lambda: materialize(describe.user_profile(ratings, movies)),
    )
    return {
        "matrix_sample": lambda: sample_interactions(ratings, users=user_profile),
        "user_mean_histogram": lambda: histograms.user_mean_histogram(user_profile),
        "user_activity_histogram": lambda: histograms.user_activity_histogram(
            user_profile
        ),
        "movie_id_histogram": lambda: histograms.movie_id_histogram(movie_profile),
        "movie_popularity_histogram": lambda: histograms.movie_popularity_histogram(
            movie_profile
        ),
        "title_average_histogram": lambda: histograms.title_average_histogram(
            movie_profile
        ),
        "genres": lambda: describe.genre_counts(movie_profile),
        "genre_means": describe.genre_means(movie_profile),
        "combinations": describe.most_rated(movie_profile, "genres"),
        "most_rated": describe.most_rated(movie_profile),
        "most_rated_alphabetical": describe.most_rated_alphabetically(movie_profile),
        "best_average": describe.top_rated_titles(movie_profile),
        "best_supported": describe.top_rated_titles(
            movie_profile, describe.POPULAR_TITLE_THRESHOLD
        ),
        "rating_distribution": describe.rating_distribution(ratings),
    }


def read_rankings(report: Version) -> DataFrame:
    """Union an exploration report's rankings as ``section``, ``place``, ``label`` and ``score``."""
    sections = {
        name: report.read(name).select(
            "place", label_col, F.col(score_col).cast("double")
        )
        for name, (label_col, score_col) in RANKINGS.items()
    }
    renamed = {
        name: df.toDF("place", "label", "score") for name, df in sections.items()
    }
    return union_with_label("section", **renamed)


def build_diagnostic_tables(
    sets: RatingSets,
    training: TrainingSet,
    validation: DataFrame,
    baseline: EffectsModel,
) -> dict[str, TableSource]:
    """Report the unregularized models' errors and the rating counts behind extreme effects."""
    support = diagnostics.validation_support(validation)
    return {
        "movie_effect_histogram": lambda: diagnostics.movie_effect_histogram(training),
        "largest_residuals": diagnostics.largest_residuals(validation, sets.movies),
        "best_and_worst": diagnostics.top_and_bottom_movies(
            training.movie_effects(), sets.movies
        ),
        "best_and_worst_with_support": diagnostics.top_and_bottom_movies(
            support, sets.movies
        ),
        "error_by_support": diagnostics.error_by_support(validation),
        "error_by_genre": diagnostics.error_by_genre(
            baseline, sets.holdout, sets.movies
        ),
        "title_lookup": title_lookup(training.movies, sets.movies),
    }

"""Streaming statistics and model updates. No watermarks are set, so late ratings still count."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.metrics import rmse, sum_or_zero
from halfstar.functions.ratings import is_valid_rating
from halfstar.functions.times import MAX_EPOCH_SECONDS, utc_date
from halfstar.jobs.maintenance import add_movie_sums
from halfstar.models.effects import RMSE_TARGET, EffectsModel, number
from halfstar.operators.describe import genre_totals, most_rated
from halfstar.operators.prepare import with_genre_weight, with_title
from halfstar.plans.joins import lookup
from halfstar.sources.layers import LayeredTable, merge_by_sum
from halfstar.sources.store import Draft, Store, Version
from halfstar.streaming.ratings import deduplicate_feed
from halfstar.streaming.sinks import Sink

_DAILY_GENRE_STATS_TABLE = LayeredTable(
    "daily_genre_stats",
    "rate_date DATE, genre STRING, n_ratings BIGINT, stars DOUBLE",
    merge_by_sum("rate_date", "genre"),
)
_TITLE_COUNTS_TABLE = LayeredTable(
    "title_counts", "title STRING, n_rows BIGINT", merge_by_sum("title")
)
_USER_SUMS_TABLE = LayeredTable(
    "user_sums",
    "user_id BIGINT, n_u BIGINT, n_new BIGINT, residual DOUBLE",
    merge_by_sum("user_id"),
)
_LEADERBOARD_SCHEMA = "place INT, title STRING, n_ratings BIGINT"
_DAILY_SCORES_SCHEMA = "received_date DATE, n_rows BIGINT, n_cold BIGINT, rmse DOUBLE, meets_target BOOLEAN"


def maintain_daily_genre_stats(
    feed: DataFrame, movies: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain rating counts and sums by genre and rating date, from 1970 onward."""

    def merge_batch(
        draft: Draft, batch_df: DataFrame, previous: Version | None
    ) -> None:
        _DAILY_GENRE_STATS_TABLE.add(
            draft, previous, genre_totals(batch_df, movies, "rate_date")
        )

    in_range_df = feed.filter(F.col("rated_at").between(0, MAX_EPOCH_SECONDS))
    return sink.fold(
        in_range_df.withColumn("rate_date", utc_date(F.col("rated_at"))), merge_batch
    )


def read_daily_genre_stats(store: Store) -> DataFrame:
    """Return ``n_ratings`` and ``mean_rating`` per ``rate_date`` and ``genre``."""
    stats = _DAILY_GENRE_STATS_TABLE.read(store.spark, store.latest())
    return stats.selectExpr(
        "rate_date", "genre", "n_ratings", "stars / n_ratings AS mean_rating"
    )


def maintain_most_rated_titles(
    feed: DataFrame, movies: DataFrame, sink: Sink, k: int = 20
) -> StreamingQuery:
    """Maintain the ``k`` most-rated titles in the ``chart`` table, using titles as of delivery.

    Counts only increase, so only the previous top ``k`` and the batch's titles need to be ranked.
    """

    def update_leaderboard(
        draft: Draft, batch_df: DataFrame, previous: Version | None
    ) -> None:
        per_movie = with_title(
            batch_df.groupBy("movie_id").agg(F.count("*").alias("n_rows")), movies
        )
        counts = _TITLE_COUNTS_TABLE.merge(per_movie.drop("movie_id"))
        counts = _TITLE_COUNTS_TABLE.add(draft, previous, counts).rows
        if previous:
            prior_counts = _TITLE_COUNTS_TABLE.parts(draft.spark, previous)
            if previous.details["k"] >= k:
                candidates = counts.select("title").union(
                    previous.read("chart").select("title")
                )
                join_condition = F.expr("title <=> contender")
                prior_counts = prior_counts.join(
                    candidates.toDF("contender"), join_condition, "left_semi"
                )
            counts = counts.unionByName(prior_counts)
        draft.write("chart", most_rated(counts, "title", k))
        draft.details.update(k=k)

    return sink.fold(feed, update_leaderboard)


def read_leaderboard(store: Store) -> DataFrame:
    """Read the latest leaderboard written by ``maintain_most_rated_titles``."""
    return store.read_latest("chart", _LEADERBOARD_SCHEMA)


def maintain_movie_effects(
    feed: DataFrame, movies: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain the sums ``maintenance.read_movie_effects`` uses to compute the mean and effects."""

    def merge_batch(
        draft: Draft, batch_df: DataFrame, previous: Version | None
    ) -> None:
        add_movie_sums(draft, previous, batch_df, movies)

    return sink.fold(feed, merge_batch)


def fold_in_users(
    feed: DataFrame, model: EffectsModel, movies: DataFrame, sink: Sink
) -> list[StreamingQuery]:
    """Maintain per-user residual sums after subtracting a fixed model's mean and movie effects.

    One query deduplicates redelivered messages, and a second aggregates its committed output.
    """

    def merge_batch(
        draft: Draft, batch_df: DataFrame, previous: Version | None
    ) -> None:
        weighted_df = with_genre_weight(
            lookup(batch_df, model.movies, "movie_id"), movies
        )
        residual = F.col("rating") - number(model.mu) - F.zeroifnull("b_i")
        sums = weighted_df.groupBy("user_id").agg(
            F.sum("weight").alias("n_u"),
            F.sum("weight").alias("n_new"),
            F.sum(F.col("weight") * residual).alias("residual"),
        )
        _USER_SUMS_TABLE.add(draft, previous, sums)

    dedup_query = deduplicate_feed(feed.filter(is_valid_rating()), sink)
    return [dedup_query, sink.fold(sink.read("messages", streaming=True), merge_batch)]


def read_folded_model(store: Store, model: EffectsModel) -> EffectsModel:
    """Return the model with updated user effects. ``n_new`` is the feed's share of ``n_u``."""
    regularized_count = F.col("n_u") + model.lam
    training_sums = model.users.select(
        "user_id", "n_u", F.lit(0), F.col("b_u") * regularized_count
    )
    sums = _USER_SUMS_TABLE.merge(
        _USER_SUMS_TABLE.parts(store.spark, store.latest()).union(training_sums)
    )
    users = sums.withColumn("b_u", F.col("residual") / regularized_count).drop(
        "residual"
    )
    return replace(model, users=users)


def monitor_errors(
    feed: DataFrame,
    model: EffectsModel,
    movies: DataFrame,
    sink: Sink,
    target: float = RMSE_TARGET,
) -> list[StreamingQuery]:
    """Score the feed with a fixed model, appending ``predictions`` and updating ``daily_scores``.

    A second query computes the scores from committed predictions, keeping the tables consistent.
    ``n_cold`` is the weighted daily count of cold-start rows (user or movie unknown to the model).
    """
    weighted_df = with_genre_weight(
        model.predict(feed.filter(is_valid_rating())), movies
    )
    predictions = weighted_df.select(
        *feed.columns,
        "weight",
        F.col("pred").isNull().alias("is_cold"),
        F.col("pred_fallback").alias("pred"),
    )
    prediction_query = sink.append(predictions, "predictions")

    daily_scores = (
        sink.read("predictions", streaming=True)
        .groupBy(utc_date(F.unix_seconds("received_at")).alias("received_date"))
        .agg(
            F.sum("weight").alias("n_rows"),
            sum_or_zero(F.when(F.col("is_cold"), F.col("weight"))).alias("n_cold"),
            rmse(F.col("rating") - F.col("pred"), F.col("weight")).alias("rmse"),
        )
        .withColumn("meets_target", F.col("rmse") < target)
    )
    return [
        prediction_query,
        sink.replace(daily_scores, lambda draft, df: draft.write("daily_scores", df)),
    ]


def read_daily_scores(store: Store) -> DataFrame:
    """Read the latest daily scores written by ``monitor_errors``."""
    return store.read_latest("daily_scores", _DAILY_SCORES_SCHEMA)

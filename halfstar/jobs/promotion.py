"""Retrain on new ratings and promote the candidate model only if it has a lower validation RMSE."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.functions.metrics import sum_or_zero
from halfstar.functions.ratings import RANKING_DECIMALS, is_valid_rating
from halfstar.models.effects import EffectsModel, TrainingSet, number
from halfstar.models.sweeps import (
    MOVIE_USER,
    REG_PARAM_GRID,
    GridFit,
    best_penalty,
    score_grid,
)
from halfstar.operators.merging import current_ratings
from halfstar.operators.prepare import with_genre_weight
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import semi_join, lookup, union_with_label
from halfstar.plans.scratch import scratch_scope
from halfstar.sources.files import fingerprint
from halfstar.sources.store import Draft, Store, Version
from halfstar.sources.tables import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    read_tables,
    table_path,
)

CURRENT, CANDIDATE = "current", "candidate"
_INPUT_TABLES = ("ratings", "rating_feed", "holdout_ratings", "movies")


@dataclass(frozen=True)
class ModelRegistry:
    """Stores the ``current`` and ``candidate`` models and a pointer to the serving version."""

    store: Store

    def load(self, name: str) -> EffectsModel:
        """Load the latest version of the named model, whether or not it is being served."""
        return EffectsModel.load((self.store / name).current())

    def serving(self) -> Version:
        """Return the model version to use for scoring."""
        pointer = (self.store / "serving").current().details
        return (self.store / pointer["model"]).version(pointer["number"])

    def serve(self, name: str, model: Version) -> None:
        """Atomically point serving at a model version. No-op if it is already being served."""
        pointer_store = self.store / "serving"
        target = {"model": name, "number": model.number}
        latest = pointer_store.latest()
        if latest is None or latest.details != target:
            pointer_store.draft().commit(**target)


@scratch_scope()
def retrain_and_promote(data_dir: str, registry: ModelRegistry) -> Version:
    """Tune one model on the history and one on the history plus the feed, and serve the better.

    Both are evaluated on holdout ratings whose user and movie appear in the history, excluding
    user-movie pairs found in either training set. The candidate must be strictly better. Returns
    the stored ``comparison``. Completed stages are reused while the input files are unchanged.

    The feed is cumulative, and each run re-evaluates it against the history-only baseline. A
    previously promoted model is not re-evaluated, since later batches may have superseded its
    training ratings: if the new candidate is not better, serving reverts to the baseline.
    """
    store = registry.store
    spark = registry.store.spark
    history, feed, holdout, movies = read_tables(spark, data_dir, *_INPUT_TABLES)
    history = history.filter(is_valid_rating())
    input_fingerprint = fingerprint(
        spark, *(table_path(data_dir, name) for name in _INPUT_TABLES)
    )

    def build_datasets(draft: Draft) -> None:
        combined = history.union(feed.select(*RATING_COLUMNS))
        train_keys = draft.write("ratings", current_ratings(combined)).rows.select(
            *USER_MOVIE_KEY
        )
        warm_df = semi_join(holdout.filter(is_valid_rating()), history, "user_id")
        warm_df = semi_join(warm_df, history, "movie_id")
        unseen_df = with_genre_weight(
            lookup(warm_df, train_keys, USER_MOVIE_KEY, "left_anti"), movies
        )
        written = draft.write(
            "validation", unseen_df, n_validation=sum_or_zero("weight")
        )
        draft.details.update(written.measures)

    datasets = (store / "merged").reuse_or_build(input_fingerprint, build_datasets)
    validation = datasets.read("validation").drop("weight")

    def get_or_train_model(name: str, ratings: DataFrame) -> Version:
        model = (store / name).reuse_or_build(
            input_fingerprint, partial(_tune_model, ratings, movies, validation)
        )
        if name == CURRENT and (store / "serving").latest() is None:
            registry.serve(name, model)
        return model

    train_dfs = {CURRENT: history, CANDIDATE: datasets.read("ratings")}
    versions = run_concurrently(
        spark, *(partial(get_or_train_model, *entry) for entry in train_dfs.items())
    )
    models = dict(zip(train_dfs, versions))
    current_rmse, candidate_rmse = (
        round(model.details["rmse"] or 0, RANKING_DECIMALS) for model in models.values()
    )
    winner = CANDIDATE if candidate_rmse < current_rmse else CURRENT

    def write_comparison(draft: Draft) -> None:
        summaries = {
            name: _build_summary(model, datasets, name == winner)
            for name, model in models.items()
        }
        draft.write("comparison", union_with_label("model", **summaries))
        draft.details.update(winner=winner)

    comparison = (store / "comparison").reuse_or_build(
        input_fingerprint, write_comparison
    )
    registry.serve(winner, models[winner])
    return comparison


def _tune_model(
    ratings: DataFrame, movies: DataFrame, validation: DataFrame, draft: Draft
) -> None:
    grid_fit = GridFit.of(TrainingSet.of(ratings, movies))
    best = best_penalty(
        score_grid(grid_fit.validation(validation), [MOVIE_USER], REG_PARAM_GRID)
    )
    # Refitting at the best penalty moves less data than keeping per-user sums for the whole grid.
    model = grid_fit.training.fit(best["lam"]).save(draft)
    n_missing = model.predict(validation).filter("pred IS NULL").count()
    check(n_missing == 0, f"{n_missing} predictions are missing for validation rows")
    draft.details.update(rmse=best["rmse"])


def _build_summary(model: Version, datasets: Version, is_serving: bool) -> DataFrame:
    details = model.details
    return model.spark.range(1, numPartitions=1).select(
        F.lit(details["n"]).cast("long").alias("n_train"),
        F.lit(datasets.details["n_validation"]).cast("long").alias("n_validation"),
        number(details["mu"]).alias("mu"),
        number(None if details["rmse"] is None else details["lam"]).alias("lam"),
        number(details["rmse"]).alias("rmse"),
        F.lit(is_serving).alias("serving"),
    )

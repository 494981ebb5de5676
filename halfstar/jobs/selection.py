"""Model selection: fit, tune and compare candidate models, then predict on the validation set."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.functions.genres import genre_weight
from halfstar.functions.metrics import rmse
from halfstar.jobs.snapshots import RatingSets
from halfstar.models.effects import (
    RMSE_TARGET,
    EffectsModel,
    TrainingSet,
    number,
    baseline_prediction_columns,
    predict_by_genre,
)
from halfstar.models.sweeps import (
    MOVIE,
    MOVIE_USER,
    REG_PARAM_GRID,
    GridFit,
    best_penalty,
    score_grid,
)
from halfstar.plans.concurrency import memoize, run_concurrently
from halfstar.sources.store import Draft, Store, Version

# Display names of the five leaderboard models, from the simplest to the final one.
MEAN_METHOD = "Simple model RMSE"
MOVIE_METHOD = "Movie Effect Model"
USER_METHOD = "Movie + User Effects Model"
GENRE_METHOD = "Movie + User + Genre Effects Model"
FINAL_METHOD = "Regularized Movie + User Effect Model"

# Sample weighting for training and evaluation: count a rating once per movie genre, or just once.
PER_GENRE, PER_RATING = WEIGHTINGS = ("per_genre", "per_rating")


class ModelSelection:
    """The model selection pipeline. Each stage is published to its own directory under ``out``.

    Requesting a stage runs its upstream dependencies. A stage already completed for the same input
    files and options is reused, so a restart resumes where the last run stopped. The full pipeline
    scans the training ratings three times: once each for movies, users and genres.
    """

    def __init__(
        self,
        sets: RatingSets,
        out: Store,
        penalties: Sequence[float] = REG_PARAM_GRID,
        weighting: str = PER_GENRE,
    ):
        if weighting not in WEIGHTINGS or not penalties or min(penalties) < 0:
            raise ValueError(
                f"need one of {WEIGHTINGS}, and penalties that are not negative"
            )
        self.sets = sets
        self.out = out
        self.penalties = sorted({float(lam) for lam in penalties})
        per_genre = weighting == PER_GENRE
        self.training = memoize(
            lambda: TrainingSet.of(sets.train, sets.movies, per_genre)
        )
        grid_with_zero = list(dict.fromkeys([*self.penalties, 0.0]))
        self._fit = memoize(
            lambda: GridFit.of(self.training(), grid_with_zero).materialized()
        )
        self._inputs = f"{sets.state()}; {weighting}, penalties {self.penalties}"
        self._stages: dict[str, Callable[[], Version]] = {}

    def validation(self) -> DataFrame:
        """Return the validation rows that every model is evaluated on."""
        return self._fit().validation(self.sets.holdout).drop("n_u", "residuals")

    def stage(self, name: str, build: Callable[[Draft], object]) -> Version:
        """Reuse or build the stage in directory ``name``. Concurrent callers share one run."""
        run = partial((self.out / name).reuse_or_build, self._inputs, build)
        return self._stages.setdefault(name, memoize(run))()

    def plain_models(self) -> Version:
        """Publish the global mean and the unregularized movie, user and genre effects."""

        def build(draft: Draft) -> None:
            model = self._fit().model(0.0)
            write_genre_effects = partial(
                draft.write, "genre_effects", self.training().genre_effects(model)
            )
            run_concurrently(
                draft.spark, write_genre_effects, partial(model.save, draft)
            )

        return self.stage("plain_models", build)

    def sweeps(self) -> Version:
        """Publish validation ``scores`` for the movie and movie + user models at each penalty."""

        def build(draft: Draft) -> None:
            validation_df = self._fit().validation(self.sets.holdout)
            scores = score_grid(validation_df, (MOVIE, MOVIE_USER), self.penalties)
            draft.details.update(best_penalty(draft.write("scores", scores).rows))

        return self.stage("sweeps", build)

    def final_model(self) -> Version:
        """Publish the movie + user model at its best penalty. Load with ``EffectsModel.load``."""

        def build(draft: Draft) -> None:
            self._fit().model(self.sweeps().details["lam"]).save(draft)

        return self.stage("final_model", build)

    def leaderboard(self) -> Version:
        """Publish the ``leaderboard`` with each model's ``lam``, ``rmse`` and ``meets_target``."""

        def build(draft: Draft) -> None:
            baseline_version, final_version = run_concurrently(
                self.out.spark, self.plain_models, self.final_model
            )
            baseline = EffectsModel.load(baseline_version)
            final = EffectsModel.load(final_version)
            pred_df = final.predict(self.validation()).withColumn(
                "pred_final", F.col("pred")
            )
            pred_df = predict_by_genre(
                pred_df.drop("b_i", "b_u"),
                baseline,
                baseline_version.read("genre_effects"),
            )
            names = (MEAN_METHOD, MOVIE_METHOD, USER_METHOD, GENRE_METHOD)
            pred_cols = (
                number(baseline.mu),
                *baseline_prediction_columns(baseline.mu).values(),
            )
            methods = [
                (name, baseline.lam, pred) for name, pred in zip(names, pred_cols)
            ]
            methods.append((FINAL_METHOD, final.lam, F.col("pred_final")))
            # Each rating is exploded to one row per genre, so split its weight across those rows.
            scores = _score_methods(pred_df, methods, F.col("weight") / genre_weight())
            written = draft.write("leaderboard", scores, n_missing=F.sum("n_missing"))
            _check_no_missing_predictions(written.measures["n_missing"])

        return self.stage("leaderboard", build)

    def submission(self) -> Version:
        """Publish the final model's validation ``predictions`` and its ``score``."""

        def build(draft: Draft) -> None:
            model = EffectsModel.load(self.final_model())
            columns = ["user_id", "movie_id", "rating", "rated_at", "weight", "pred"]
            metrics = draft.write(
                "predictions",
                model.predict(self.validation()).select(*columns),
                n_missing=F.count_if(F.col("pred").isNull()),
                rmse=rmse(F.col("rating") - F.col("pred"), F.col("weight")),
            ).measures
            _check_no_missing_predictions(metrics["n_missing"])
            draft.details.update(lam=model.lam, rmse=metrics["rmse"])
            single_row_df = self.out.spark.range(1, numPartitions=1)
            draft.write("score", single_row_df.select(*_score_columns(draft.details)))

        return self.stage("submission", build)


def read_leaderboard(leaderboard: Version) -> DataFrame:
    """Read ``method``, ``lam``, ``rmse`` and ``meets_target`` for the five models."""
    return leaderboard.read("leaderboard").drop("n_missing")


def read_submission(submission: Version) -> DataFrame:
    """Read a submission's predictions, adding the penalty ``lam`` and the overall ``rmse``."""
    predictions = submission.read("predictions").drop("weight")
    return predictions.select("*", *_score_columns(submission.details))


def _score_columns(details: Mapping[str, float | None]) -> list[Column]:
    return [number(details[name]).alias(name) for name in ("lam", "rmse")]


def _score_methods(
    rows: DataFrame, methods: list[tuple[str, float, Column]], weight: Column
) -> DataFrame:
    score_structs = [
        F.struct(
            F.lit(method).alias("method"),
            number(lam).alias("lam"),
            rmse(F.col("rating") - pred, weight).alias("rmse"),
            F.count_if(pred.isNull()).alias("n_missing"),
        )
        for method, lam, pred in methods
    ]
    scores = rows.agg(F.array(*score_structs).alias("entries")).select(
        F.inline("entries")
    )
    return scores.withColumn("meets_target", F.col("rmse") < RMSE_TARGET)


def _check_no_missing_predictions(n_missing: int) -> None:
    check(n_missing == 0, f"{n_missing} predictions are missing for validation rows")

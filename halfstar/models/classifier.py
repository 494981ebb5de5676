"""Predict the probability that a user gives a movie at least four stars.

The model is a logistic regression on four regularized effects: the movie and user effects on both
the star rating and the like rate. Training features are computed leave-one-out. Otherwise they
would leak the label, and the model would overfit to users with few ratings.

Each user-movie pair counts once, so that a heavily duplicated rating cannot dominate the fit.
Duplicates affect only the prediction for that same pair.

The regression needs many passes, so it trains on label counts per bin of a fine feature grid
instead of on the raw ratings. The number of bins stays bounded as the data grows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import log_loss
from halfstar.functions.ratings import is_liked, is_valid_rating
from halfstar.models.effects import DEFAULT_REG_PARAM
from halfstar.plans.grouping import apply_per_user
from halfstar.plans.joins import repartition_skew_aware, lookup
from halfstar.plans.scratch import materialize, save_scratch
from halfstar.sources.store import Draft, Version
from halfstar.sources.tables import USER_MOVIE_KEY

SIGNALS = ("stars", "liked")
# Maps each feature name to its bin width.
FEATURES = {
    "movie_stars": 0.05,
    "movie_liked": 0.02,
    "user_stars": 0.05,
    "user_liked": 0.02,
}
MIN_PROBABILITY = 1e-6
# Intercept magnitude for single-class training data, where there is no finite optimum.
MAX_LOG_ODDS = 20.0
# Round the weights to mask floating-point noise from the order in which tasks sum gradients.
WEIGHT_DECIMALS = 5
_TABLES = ("movie_features", "user_features", "repeated_pairs")


def _smoothed_like_rate(prior: Column | float, lam: float) -> Column:
    """Return ``n_liked / n``, smoothed toward ``prior`` with a pseudo-count of ``lam``."""
    return (F.zeroifnull("n_liked") + lam * prior) / (F.zeroifnull("n") + lam)


@dataclass(frozen=True)
class LikedModel:
    """A fitted classifier: regression weights, movie and user features, and duplicate pairs."""

    lam: float
    intercept: float
    weights: dict[str, float]
    movies: DataFrame
    users: DataFrame
    repeats: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_liked`` and a movie-only baseline, dropping rows with unknown users or movies."""
        features_df = lookup(df, self.movies, "movie_id", "inner")
        features_df = lookup(features_df, self.users, "user_id", "inner")
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        p = _smoothed_like_rate(
            1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), self.lam
        )
        p = F.least(F.greatest(p, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY))
        with_history = lookup(features_df, self.repeats, USER_MOVIE_KEY)
        return with_history.select(*df.columns, p.alias("p_liked"), "p_baseline")

    def score(self, holdout: DataFrame) -> DataFrame:
        """Return one row with the validation count and the model and baseline log loss."""
        return self.predict(holdout.filter(is_valid_rating())).agg(
            F.count("*").alias("n"),
            log_loss(F.col("p_liked"), is_liked()).alias("log_loss"),
            log_loss(F.col("p_baseline"), is_liked()).alias("baseline_log_loss"),
        )

    def save(self, draft: Draft) -> Self:
        """Write the model to a draft and return a copy backed by the written tables."""
        saved_tables = draft.write_all(
            dict(zip(_TABLES, (self.movies, self.users, self.repeats)))
        )
        draft.details.update(
            lam=self.lam, intercept=self.intercept, weights=self.weights
        )
        return type(self)(
            self.lam,
            self.intercept,
            self.weights,
            *(table.rows for table in saved_tables),
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load the model from a published version."""
        params = (version.details[name] for name in ("lam", "intercept", "weights"))
        return cls(*params, *map(version.read, _TABLES))


def fit_liked_model(
    ratings: DataFrame,
    lam: float = DEFAULT_REG_PARAM,
    bin_widths: Mapping[str, float] = FEATURES,
) -> LikedModel:
    """Fit the classifier. ``lam`` regularizes the effects used as features.

    Features are binned by ``bin_widths`` for training only. Predictions use unbinned features.
    """
    agg_exprs = (
        F.count("*").alias("n"),
        F.count_if(is_liked()).alias("n_liked"),
        F.avg("rating").alias("stars"),
        F.avg(is_liked().cast("int")).alias("liked"),
    )
    pairs = save_scratch(
        apply_per_user(
            ratings.filter(is_valid_rating()),
            lambda df: df.groupBy(*USER_MOVIE_KEY).agg(*agg_exprs),
        ),
        liked_rows=F.expr("zeroifnull(sum(n_liked) / sum(n))"),
        **{signal: F.zeroifnull(F.avg(signal)) for signal in SIGNALS},
    )
    centred = pairs.rows.withColumns(
        {name: F.col(name) - pairs.measures[name] for name in SIGNALS}
    )
    movies, residuals = _fit_effects("movie", centred, lam)
    users, examples = _fit_effects("user", residuals, lam)

    like_rate = pairs.measures["liked_rows"]
    if 0 < like_rate < 1:
        intercept, weights = _fit_logistic_regression(
            examples, FEATURES | dict(bin_widths)
        )
    else:
        intercept = MAX_LOG_ODDS if like_rate else -MAX_LOG_ODDS
        weights = {}
    return LikedModel(
        lam,
        intercept,
        weights,
        movies.withColumn("p_baseline", _smoothed_like_rate(like_rate, lam)).drop(
            "n", "n_liked"
        ),
        users.drop("n", "n_liked"),
        pairs.rows.filter("n > 1").select(*USER_MOVIE_KEY, "n", "n_liked"),
    )


def _fit_effects(
    entity: str, pairs: DataFrame, lam: float
) -> tuple[DataFrame, DataFrame]:
    """Return the movie or user effects, and the pairs with their signals replaced by residuals.

    The pairs also get the leave-one-out version of each effect as a feature column.
    """
    key = f"{entity}_id"
    # A popular movie's pairs all have different users, so partial aggregation by user saves nothing.
    partitioned = repartition_skew_aware(pairs, key) if entity == "user" else pairs
    totals = materialize(
        partitioned.groupBy(key).agg(
            F.count("*").alias("n_pairs"),
            *(F.sum(name).alias(name) for name in ("n", "n_liked")),
            *(F.sum(signal).alias(f"all_{signal}") for signal in SIGNALS),
        )
    )
    effect_exprs = [
        f"all_{signal} / (n_pairs + {lam}D) AS {entity}_{signal}" for signal in SIGNALS
    ]
    leave_one_out_exprs = [
        f"(all_{s} - {s}) / (n_pairs - 1 + {lam}D) AS {entity}_{s}" for s in SIGNALS
    ]
    residual_cols = {
        signal: F.expr(f"{signal} - {entity}_{signal}") for signal in SIGNALS
    }
    features_df = lookup(pairs, totals.drop("n", "n_liked"), key).selectExpr(
        *pairs.columns, *leave_one_out_exprs
    )
    return totals.selectExpr(
        key, "n", "n_liked", *effect_exprs
    ), features_df.withColumns(residual_cols)


def _fit_logistic_regression(
    examples: DataFrame, bin_widths: Mapping[str, float]
) -> tuple[float, dict[str, float]]:
    """Fit on binned features and return the intercept and the weight of each feature."""
    bin_centres = [
        (F.rint(F.col(name) / width) * width).alias(name)
        for name, width in bin_widths.items()
    ]
    bin_counts = examples.groupBy(*bin_centres).agg(
        F.expr("sum(n_liked / n) AS likes"), F.expr("sum(1 - n_liked / n) AS others")
    )
    train_df = materialize(bin_counts).select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("stack(2, 1D, likes, 0D, others) AS (label, weight)"),
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-4)
    model = estimator.fit(train_df.filter("weight > 0"))
    weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    return round(model.intercept, WEIGHT_DECIMALS), dict(zip(FEATURES, weights))

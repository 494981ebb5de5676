"""Additive rating models: ``rating = mu + b_i + b_u + b_g``.

``mu`` is the global mean rating. The movie (``b_i``), user (``b_u``) and genre (``b_g``) effects
are fitted once each, in that order, as ``sum(remaining residual) / (count + lam)``. The penalty
``lam`` shrinks an effect toward zero when it is based on few ratings. Predictions are not clipped
to the rating scale.

When a movies table is given, a rating counts once for each genre of its movie, as if exploded to
one row per genre. A ``weight`` column is used instead, so the row count does not grow.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import each_genre, genre_weight
from halfstar.functions.metrics import sum_or_zero
from halfstar.functions.ratings import is_valid_rating
from halfstar.plans.joins import semi_join, lookup, union_with_label
from halfstar.plans.scratch import materialize, save_scratch
from halfstar.sources.store import Draft, Version

DEFAULT_REG_PARAM = 5.0
RMSE_TARGET = 0.8775


def number(value: float | None) -> Column:
    """Return a DOUBLE literal, or a typed null if the value is None because there were no ratings."""
    return F.lit(value).cast("double")


def aggregate_rating_sums(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the count ``n_i`` and sum ``stars`` of valid ratings per movie and ``keys``."""
    grouped = ratings.filter(is_valid_rating()).groupBy("movie_id", *keys)
    return grouped.agg(F.count("*").alias("n_i"), F.sum("rating").alias("stars"))


def apply_genre_weights(
    rating_sums: DataFrame, movies: DataFrame | None, per_genre: bool = True
) -> DataFrame:
    """Scale the output of ``aggregate_rating_sums`` by each movie's ``weight`` and add ``genres``.

    The weight is 1 if ``movies`` is None or ``per_genre`` is false.
    """
    if movies is None:
        sums_with_genres = rating_sums.withColumn("genres", F.lit(None).cast("string"))
    else:
        sums_with_genres = rating_sums.join(
            movies.select("movie_id", "genres"), "movie_id", "left"
        )
    weighted_cols = {name: F.col(name) * F.col("weight") for name in ("n_i", "stars")}
    weight = genre_weight() if per_genre else F.lit(1)
    return sums_with_genres.withColumn("weight", weight).withColumns(weighted_cols)


def global_mean() -> Column:
    """Return ``mu`` as an aggregate expression over the output of ``aggregate_rating_sums``."""
    return F.sum("stars") / F.sum("n_i")


def residual_sum(mu: float | None) -> Column:
    """Derive ``s``, a movie's sum of ``rating - mu``, from ``aggregate_rating_sums`` for any ``mu``."""
    return (F.col("stars") - F.col("n_i") * number(mu)).alias("s")


def movie_effect(lam: float) -> Column:
    """Compute ``b_i`` from a movie's ``s`` and ``n_i``."""
    return F.col("s") / (F.col("n_i") + lam)


@dataclass(frozen=True)
class EffectsModel:
    """A fitted mean with tables of ``(movie_id, n_i, b_i)`` and ``(user_id, n_u, b_u)``."""

    mu: float | None
    n: int
    lam: float
    movies: DataFrame
    users: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``b_i``, ``b_u`` and ``pred``, each null if an ID it depends on is unknown.

        ``pred_fallback`` treats an unknown effect as 0.
        """
        df = lookup(df, self.movies.select("movie_id", "b_i"), "movie_id")
        df = lookup(df, self.users.select("user_id", "b_u"), "user_id")
        return df.withColumns(
            {
                "pred": number(self.mu) + F.col("b_i") + F.col("b_u"),
                "pred_fallback": number(self.mu)
                + F.zeroifnull("b_i")
                + F.zeroifnull("b_u"),
            }
        )

    def effects(self) -> DataFrame:
        """Union the movie and user effects as ``kind``, ``entity_id``, ``n`` and ``effect``."""
        return union_with_label(
            "kind",
            movie=self.movies.selectExpr(
                "movie_id AS entity_id", "n_i AS n", "b_i AS effect"
            ),
            user=self.users.selectExpr(
                "user_id AS entity_id", "n_u AS n", "b_u AS effect"
            ),
        )

    def parameters(self) -> DataFrame:
        """Return ``effects`` plus a row of kind ``mean`` for ``mu``, with ``lam`` on every row."""
        one_row = self.movies.sparkSession.range(1, numPartitions=1)
        mean_row = one_row.select(F.lit("mean"), "id", F.lit(self.n), number(self.mu))
        params_df = self.effects().union(mean_row)
        return params_df.select(
            "kind", "entity_id", "effect", "n", number(self.lam).alias("lam")
        )

    def materialized(self) -> Self:
        """Return a copy with the user effects materialized, for reuse across query plans."""
        return replace(self, users=materialize(self.users))

    def save(self, draft: Draft) -> Self:
        """Write the model to a draft and return a copy backed by the written tables."""
        movies, users = draft.write_all(
            {"movie_effects": self.movies, "user_effects": self.users}
        )
        draft.details.update(mu=self.mu, n=self.n, lam=self.lam)
        return replace(self, movies=movies.rows, users=users.rows)

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load the model from a published version."""
        mu, n, lam = (version.details[name] for name in ("mu", "n", "lam"))
        return cls(
            mu, n, lam, version.read("movie_effects"), version.read("user_effects")
        )


@dataclass(frozen=True)
class TrainingSet:
    """Valid ratings and the per-movie sums shared by all models and penalties.

    ``movies`` has ``movie_id``, ``genres``, ``weight``, ``n_i`` and ``s``; ``n`` is the sum of
    ``n_i``.
    """

    ratings: DataFrame
    movies: DataFrame
    mu: float | None
    n: int

    @classmethod
    def of(
        cls, ratings: DataFrame, movies: DataFrame | None = None, per_genre: bool = True
    ) -> Self:
        """Build a training set in one pass. Without ``movies`` or ``per_genre``, all weights are 1."""
        weighted_sums = apply_genre_weights(
            aggregate_rating_sums(ratings), movies, per_genre
        )
        movie_sums = save_scratch(weighted_sums, mu=global_mean(), n=sum_or_zero("n_i"))
        mu = movie_sums.measures["mu"]
        n = movie_sums.measures["n"]
        per_movie = movie_sums.rows.select(
            "movie_id", "genres", "weight", "n_i", residual_sum(mu)
        )
        return cls(ratings.filter(is_valid_rating()), per_movie, mu, n)

    def with_movie_sums(self, ratings: DataFrame) -> DataFrame:
        """Inner-join valid ratings to the per-movie sums and add their ``deviation`` from ``mu``."""
        deviation = (F.col("rating") - number(self.mu)).alias("deviation")
        valid_ratings = ratings.filter(is_valid_rating()).select("*", deviation)
        return lookup(valid_ratings, self.movies, "movie_id", "inner")

    def rows(self) -> DataFrame:
        """Return the training ratings with ``with_movie_sums`` applied."""
        return self.with_movie_sums(self.ratings)

    def validation(self, holdout: DataFrame) -> DataFrame:
        """Apply ``with_movie_sums`` to the holdout ratings whose user and movie occur in training."""
        return semi_join(self.with_movie_sums(holdout), self.ratings, "user_id")

    def movie_effects(self, lam: float = 0.0) -> DataFrame:
        """Compute each movie's bias relative to the global mean: ``movie_id``, ``n_i``, ``b_i``."""
        return self.movies.select("movie_id", "n_i", movie_effect(lam).alias("b_i"))

    def user_effects(self, lam: float = 0.0) -> DataFrame:
        """Compute each user's bias after removing movie effects: ``user_id``, ``n_u``, ``b_u``."""
        residual = F.sum(F.col("weight") * (F.col("deviation") - movie_effect(lam)))
        n_u = F.sum("weight")
        per_user = self.rows().groupBy("user_id")
        return per_user.agg(n_u.alias("n_u"), (residual / (n_u + lam)).alias("b_u"))

    def fit(self, lam: float = 0.0) -> EffectsModel:
        """Fit the movie-and-user model, using the same penalty for both effects."""
        return EffectsModel(
            self.mu, self.n, lam, self.movie_effects(lam), self.user_effects(lam)
        )

    def genre_effects(self, model: EffectsModel) -> DataFrame:
        """Fit genre effects to the residuals of ``model``: ``genre``, ``n_g``, ``b_g``.

        Residuals are summed per movie first, so movies rather than ratings are exploded by genre.
        """
        mean_user_effects = (
            lookup(self.ratings, model.users, "user_id")
            .groupBy("movie_id")
            .agg(F.avg("b_u").alias("b_u"))
        )
        residual = movie_effect(0) - movie_effect(model.lam) - F.col("b_u")
        n_rows = F.expr("n_i DIV weight")
        return (
            self.movies.join(mean_user_effects, "movie_id")
            .select(
                each_genre(), n_rows.alias("n"), (n_rows * residual).alias("residual")
            )
            .groupBy("genre")
            .agg(
                F.sum("n").alias("n_g"),
                (F.sum("residual") / (F.sum("n") + model.lam)).alias("b_g"),
            )
        )


def predict_by_genre(
    df: DataFrame, model: EffectsModel, genre_effects: DataFrame
) -> DataFrame:
    """Explode the predictions of ``model`` by ``genre`` and add the genre effect ``b_g`` to each.

    A row gets the effect of its own genre only; a movie's genre effects are never combined.
    """
    exploded = model.predict(df).select("*", each_genre())
    return exploded.join(
        genre_effects.select("genre", "b_g"), "genre", "left"
    ).withColumns(
        {
            "pred": F.expr("pred + b_g"),
            "pred_fallback": F.expr("pred_fallback + zeroifnull(b_g)"),
        }
    )


def baseline_prediction_columns(mu: float | None) -> dict[str, Column]:
    """Return prediction columns with one, two and three effects, for ``predict_by_genre`` output."""
    return {
        "pred_movie": number(mu) + F.col("b_i"),
        "pred_movie_user": number(mu) + F.col("b_i") + F.col("b_u"),
        "pred_movie_user_genre": F.col("pred"),
    }


def predict_baselines(
    validation: DataFrame, model: EffectsModel, genre_effects: DataFrame
) -> DataFrame:
    """Return one row per validation rating and genre, with the ``baseline_prediction_columns``."""
    prediction_cols = baseline_prediction_columns(model.mu)
    predictions = predict_by_genre(validation, model, genre_effects).withColumns(
        prediction_cols
    )
    return predictions.select(
        "user_id", "movie_id", "genre", "rating", *prediction_cols
    )

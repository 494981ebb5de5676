"""Single-pass grid search over regularization penalties.

A movie's effect at any penalty can be derived from its ``s`` and ``n_i``. One aggregation with a
sum per penalty then yields all user residuals, and another over the validation rows yields all
scores. The number of scans, joins and shuffles does not grow with the grid size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import round_for_ranking
from halfstar.models.effects import EffectsModel, TrainingSet
from halfstar.plans.grouping import KeyPartitioner
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import save_bucketed

REG_PARAM_GRID = tuple(step / 4 for step in range(41))
MOVIE, MOVIE_USER = "movie", "movie_user"
# Spark disables whole-stage codegen for aggregates with over 100 fields, so larger grids are
# processed in batches. This batch size keeps both models within the limit.
REG_PARAMS_PER_BATCH = 41

# SQL templates for each model's per-row error, given the penalty ``lam`` and its grid ``index``.
_ERROR_TEMPLATES = {
    MOVIE: "deviation - s / (n_i + {lam})",
    MOVIE_USER: "deviation - s / (n_i + {lam}) - residuals[{index}] / (n_u + {lam})",
}


def _array_per_reg_param(template: str, penalties: Sequence[float]) -> Column:
    """Build an array column by formatting the SQL ``template`` once per penalty."""
    terms = (
        template.format(index=i, lam=f"{float(lam)!r}D")
        for i, lam in enumerate(penalties)
    )
    return F.expr(f"array({', '.join(terms)})")


def _aggregate_grid_sums(
    rows: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    penalties: Sequence[float],
) -> DataFrame:
    """Aggregate by ``keys`` to the total weight ``n`` and each term's weighted sum per penalty."""
    if len(penalties) <= REG_PARAMS_PER_BATCH:
        sums = (
            _array_per_reg_param(f"sum(weight * ({t}))", penalties).alias(n)
            for n, t in terms.items()
        )
        return rows.groupBy(*keys).agg(F.sum("weight").alias("n"), *sums)

    def build_batch_sql(term: str) -> str:
        indices = (
            f"least(_batch + {n}, {len(penalties) - 1})"
            for n in range(REG_PARAMS_PER_BATCH)
        )
        exprs = (term.format(index=index, lam=f"_grid[{index}]") for index in indices)
        return f"array({', '.join(f'sum(weight * ({expr}))' for expr in exprs)})"

    def concat_batches(name: str) -> Column:
        sorted_batches = F.sort_array(F.collect_list(F.struct("_batch", name)))[name]
        return F.slice(F.flatten(sorted_batches), 1, len(penalties)).alias(name)

    batch_offset = F.explode(
        F.lit(list(range(0, len(penalties), REG_PARAMS_PER_BATCH)))
    )
    batches = rows.withColumn("_batch", batch_offset).withColumn(
        "_grid", _array_per_reg_param("{lam}", penalties)
    )
    sums = (F.expr(build_batch_sql(term)).alias(name) for name, term in terms.items())
    batch_sums = batches.groupBy(*keys, "_batch").agg(F.sum("weight").alias("n"), *sums)
    return batch_sums.groupBy(*keys).agg(
        F.max("n").alias("n"), *map(concat_batches, terms)
    )


def user_residuals(
    rows: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Aggregate by ``keys`` to ``n_u`` and the movie model's summed ``residuals`` per penalty."""
    sums = _aggregate_grid_sums(
        rows, keys, {"residuals": _ERROR_TEMPLATES[MOVIE]}, penalties
    )
    return sums.withColumnRenamed("n", "n_u")


def score_grid(
    rows: DataFrame, models: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Return ``rmse`` per ``model`` and ``lam``. Ties for ``is_best`` go to the lowest penalty."""
    sse = _aggregate_grid_sums(
        rows,
        [],
        {name: f"pow({_ERROR_TEMPLATES[name]}, 2)" for name in models},
        penalties,
    )
    curves = (
        F.struct(F.lit(name).alias("model"), F.col(name).alias("squares"))
        for name in models
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(round_for_ranking("rmse"), "lam")
    )
    return (
        sse.select("n", F.inline(F.array(*curves)))
        .select(
            "*",
            F.posexplode(_array_per_reg_param("{lam}", penalties)).alias(
                "index", "lam"
            ),
        )
        .select("model", "lam", F.expr("sqrt(get(squares, index) / n)").alias("rmse"))
        .withColumn("is_best", (rank == 1) & F.col("rmse").isNotNull())
    )


@dataclass(frozen=True)
class GridFit:
    """The movie-and-user model fitted at all ``penalties``. ``users`` holds ``user_residuals``."""

    training: TrainingSet
    penalties: Sequence[float]
    users: DataFrame
    grouping: KeyPartitioner
    is_stored: bool = False

    @classmethod
    def of(
        cls, training: TrainingSet, penalties: Sequence[float] = REG_PARAM_GRID
    ) -> Self:
        """Fit in one pass over the ratings. Large tables first need a scan of the user ids."""
        partitioner = KeyPartitioner.of(training.ratings, "user_id", at_most=training.n)
        sum_residuals = partial(user_residuals, keys=["user_id"], penalties=penalties)
        return cls(
            training,
            penalties,
            partitioner.apply(training.rows(), sum_residuals),
            partitioner,
        )

    def materialized(self) -> Self:
        """Return a materialized copy of the fit, so derived results do not rescan the ratings."""
        users = save_bucketed(self.users, "user_id", self.grouping.n_tasks)
        return replace(self, users=users.rows, is_stored=True)

    def validation(self, holdout: DataFrame) -> DataFrame:
        """Return holdout ratings of known users and movies, with the columns ``score_grid`` needs.

        The holdout rows are shuffled to match the partitioning of the much wider per-user sums.
        """
        rows = self.training.with_movie_sums(holdout)
        if self.is_stored:
            joined = self._with_stored_sums(
                rows, KeyPartitioner.of(holdout, "user_id").hot
            )
        else:
            sum_residuals = partial(user_residuals, penalties=self.penalties)
            joined = self.grouping.lookup(rows, self.training.rows(), sum_residuals)
        # A plain null check would let Spark rewrite this as an inner join, which may build the
        # hash table from a hot user's rows.
        return joined.filter("zeroifnull(n_u) > 0")

    def model(self, lam: float) -> EffectsModel:
        """Return the model for ``lam``, which must be one of the fitted penalties."""
        b_u = F.col("residuals")[self.penalties.index(lam)] / (F.col("n_u") + lam)
        users = self.users.select("user_id", "n_u", b_u.alias("b_u"))
        training = self.training
        return EffectsModel(
            training.mu, training.n, lam, training.movie_effects(lam), users
        )

    def _with_stored_sums(self, rows: DataFrame, hot_users: Sequence[int]) -> DataFrame:
        def join_bucketed(regular_df: DataFrame) -> DataFrame:
            joined = regular_df.join(self.users.hint("shuffle_hash"), "user_id", "left")
            return joined.select(*rows.columns, "n_u", "residuals")

        def join_hot_keys(hot_df: DataFrame) -> DataFrame:
            return lookup(
                hot_df, self.users.filter(F.col("user_id").isin(hot_users)), "user_id"
            )

        return replace(self.grouping, hot=hot_users).apply(
            rows, join_bucketed, join_hot_keys
        )


def sweep_reg_params(
    training: TrainingSet,
    holdout: DataFrame,
    models: Sequence[str] = (MOVIE, MOVIE_USER),
    penalties: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Run ``score_grid`` on the validation rows, using the same penalty for both effects."""
    if MOVIE_USER in models:
        return score_grid(
            GridFit.of(training, penalties).validation(holdout), models, penalties
        )
    return score_grid(training.validation(holdout), models, penalties)


def select_best_scores(scores: DataFrame) -> DataFrame:
    """Return each model's best ``lam`` and ``rmse``, or its lowest penalty if it has no scores."""
    best = F.min(F.struct(~F.col("is_best"), "lam", "rmse")).alias("best")
    return scores.groupBy("model").agg(best).select("model", "best.lam", "best.rmse")


def best_penalty(
    scores: DataFrame, model: str = MOVIE_USER
) -> Mapping[str, float | None]:
    """Return one model's ``lam`` and ``rmse`` from ``select_best_scores``."""
    return (
        select_best_scores(scores)
        .filter(F.col("model") == model)
        .drop("model")
        .first()
        .asDict()
    )


def sweep_reg_param_pairs(
    training: TrainingSet,
    holdout: DataFrame,
    penalties: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Return the validation ``rmse`` for every (``lam_movie``, ``lam_user``) pair in the grid.

    Let ``e`` be a row's error after the movie effect, ``r`` its user's residual sum and
    ``d = n_u + lam_user``. The squared error is ``e*e - 2*e*r/d + r*r/(d*d)``. Only ``d`` depends
    on the user penalty, so the three products are pre-aggregated by ``n_u``, and that small table
    is exploded over the second grid instead of the ratings.
    """
    grid = _array_per_reg_param("{lam}", penalties)
    products = (
        GridFit.of(training, penalties)
        .validation(holdout)
        .select("*", F.posexplode("residuals").alias("index", "r"))
        .withColumn("lam_movie", grid[F.col("index")])
        .withColumn("e", F.expr(_ERROR_TEMPLATES[MOVIE].format(lam="lam_movie")))
        .groupBy("lam_movie", "n_u")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(weight * e * e) AS ee"),
            F.expr("sum(weight * e * r) AS er"),
            F.expr("sum(weight * r * r) AS rr"),
        )
    )
    # Null rows do not affect the sums, but keep every grid point when the validation set is empty.
    placeholders = holdout.sparkSession.tvf.explode(grid).toDF("lam_movie")
    return (
        products.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("lam_user", F.explode(grid))
        .withColumn("d", F.col("n_u") + F.col("lam_user"))
        .groupBy("lam_movie", "lam_user")
        .agg(F.expr("sqrt(abs(sum(ee - 2 * er / d + rr / (d * d))) / sum(n)) AS rmse"))
    )

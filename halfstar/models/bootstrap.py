"""Bootstrap confidence intervals for validation RMSE.

Uses the Poisson bootstrap: each row appears Poisson(1) times in each resample, so tasks can sample
independently and each emits only a few sums per resample.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse, sum_or_zero
from halfstar.functions.ratings import is_valid_rating
from halfstar.models.effects import EffectsModel, number
from halfstar.plans.scratch import save_scratch

MODELS = ("mean", "movie", "movie_user")
ROWS_PER_BUCKET = 5000
_IDENTITY_COLUMNS = ["user_id", "movie_id", "rating"]


def bootstrap_rmse_intervals(
    model: EffectsModel,
    holdout: DataFrame,
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return ``n``, ``rmse`` and the confidence bounds ``lo`` and ``hi`` for each ``model``.

    The models are the global mean, the mean with movie effects, and the mean with movie and user
    effects. Distinct rows are hashed into small buckets, each with its own seeded random generator,
    so the intervals do not depend on row order or partitioning. A row that occurs c times is
    sampled Poisson(c) times.
    """
    distinct_ratings = (
        holdout.filter(is_valid_rating())
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    deviation = F.col("rating") - number(model.mu)
    errors = [deviation, deviation - F.col("b_i"), F.col("rating") - F.col("pred")]
    scored = save_scratch(
        model.predict(distinct_ratings)
        .filter("pred IS NOT NULL")
        .select(
            *_IDENTITY_COLUMNS,
            "copies",
            *(e.alias(name) for name, e in zip(MODELS, errors)),
        ),
        n=sum_or_zero("copies"),
        **{name: rmse(F.col(name), F.col("copies")) for name in MODELS},
    )

    def resample_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_IDENTITY_COLUMNS)
        rng = np.random.default_rng([seed, pdf["bucket"].iloc[0]])
        counts = rng.poisson(pdf["copies"], size=(resamples, len(pdf)))
        squared_error_sums = pd.DataFrame(
            counts @ pdf[list(MODELS)].to_numpy() ** 2, columns=MODELS
        )
        return squared_error_sums.assign(
            resample=np.arange(resamples), n=counts.sum(axis=1)
        )

    n_buckets = max(1, math.ceil(scored.count / ROWS_PER_BUCKET))
    # Resampling is CPU-bound, so partitions sized by bytes would leave most cores idle.
    n_partitions = max(
        holdout.sparkSession.sparkContext.defaultParallelism, n_buckets // 100
    )
    schema = ", ".join(
        ["resample BIGINT", "n BIGINT", *(f"{name} DOUBLE" for name in MODELS)]
    )
    resampled_rmse = (
        scored.rows.withColumn(
            "bucket", F.pmod(F.xxhash64(*_IDENTITY_COLUMNS), F.lit(n_buckets))
        )
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInPandas(resample_bucket, schema)
        .groupBy("resample")
        .agg(
            *(
                F.sqrt(F.try_divide(F.sum(name), F.sum("n"))).alias(name)
                for name in MODELS
            )
        )
    )
    intervals = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(scored.measures["n"]).cast("long").alias("n"),
            number(scored.measures[name]).alias("rmse"),
            F.percentile(name, (1 - confidence) / 2).alias("lo"),
            F.percentile(name, (1 + confidence) / 2).alias("hi"),
        )
        for name in MODELS
    ]
    return resampled_rmse.agg(F.array(*intervals).alias("intervals")).select(
        F.inline("intervals")
    )

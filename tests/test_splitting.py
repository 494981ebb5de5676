import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.jobs.snapshots import SPLITS
from halfstar.models.effects import TrainingSet
from halfstar.models.sweeps import sweep_reg_params
from halfstar.operators import quantiles, splitting
from halfstar.plans.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS, read_table
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


def test_split_is_exact_and_complete_without_cold_start_rows(spark, data_dir):
    ratings_df = read_table(spark, data_dir, "ratings")
    split_df = splitting.holdout_split(ratings_df)
    assert_rows_equal(
        split_df.select(*RATING_COLUMNS),
        collect_tuples(ratings_df.filter("rating BETWEEN 0.5 AND 5")),
    )

    split_pdf = split_df.toPandas()
    boundaries = np.unique(np.quantile(split_pdf.rating, [0, 0.25, 0.5, 0.75, 1]))
    assert (
        split_pdf.stratum == np.searchsorted(boundaries, split_pdf.rating).clip(1)
    ).all()
    for _, stratum_pdf in split_pdf.groupby("stratum"):
        assert stratum_pdf.drawn.sum() == math.ceil(len(stratum_pdf) / 10)

    train_pdf = split_pdf[~split_pdf.drawn]
    seen_in_train = split_pdf.user_id.isin(train_pdf.user_id) & split_pdf.movie_id.isin(
        train_pdf.movie_id
    )
    assert (
        (split_pdf.split_name == "validation") == (split_pdf.drawn & seen_in_train)
    ).all()


def test_split_depends_on_seed_but_not_row_order(spark, small):
    def collect_split(df, seed):
        return Counter(collect_tuples(splitting.holdout_split(df, seed=seed)))

    ratings_df = read_table(spark, small, "ratings")
    shuffled_df = ratings_df.orderBy(F.rand(7)).repartition(5)
    assert (
        collect_split(shuffled_df, 1)
        == collect_split(ratings_df, 1)
        != collect_split(ratings_df, 2)
    )


@pytest.mark.parametrize(
    ("share", "expected"), [(0.07, 70), (0, 0), (1, 1000), (0.0001, 1)]
)
def test_duplicate_rows_are_sampled_individually(spark, monkeypatch, share, expected):
    monkeypatch.setattr(splitting, "COPIES_PER_CHUNK", 64)
    duplicates_df = create_dataframe(spark, [(1, 1, 3.0, None)] * 1000, "ratings")
    sample_df = splitting.stratified_sample(duplicates_df, "rating", share)
    assert_rows_equal(
        splitting.describe_strata(sample_df, "rating"), [(1, 3.0, 3.0, 1000, expected)]
    )


def test_sampling_band_is_widened_when_it_misses_threshold(spark, small, monkeypatch):
    ratings_df = read_table(spark, small, "ratings")
    expected = collect_tuples(splitting.sample_ratings(ratings_df))
    monkeypatch.setattr(splitting, "BAND_DEVIATIONS", 0.01)
    assert_rows_equal(splitting.sample_ratings(ratings_df), expected)


def test_sample_is_uniform_across_table(spark):
    df = spark.range(50_000).selectExpr("id", "double(id % 10) AS y")
    sample_df = splitting.stratified_sample(df, "y").filter("drawn")
    decile_counts = sample_df.groupBy(F.expr("id DIV 5000")).count().toPandas()["count"]
    assert decile_counts.between(420, 580).all()


def test_lazy_and_materialized_splits_give_same_scores(spark, data_dir):
    def evaluate_split(df):
        train_df, validation_df = (
            df.filter(F.col("split_name") == name) for name in SPLITS
        )
        return sweep_reg_params(
            TrainingSet.of(train_df, read_table(spark, data_dir, "movies")),
            validation_df,
        )

    split_df = splitting.holdout_split(read_table(spark, data_dir, "ratings"))
    assert_rows_equal(
        evaluate_split(split_df), collect_tuples(evaluate_split(materialize(split_df)))
    )


def test_cold_start_check_ignores_rows_moved_to_train(spark):
    train_df = create_dataframe(spark, [(1, 1, 3.0, 0), (2, 2, None, 0)], "ratings")
    holdout_df = create_dataframe(
        spark, [(1, 2, 4.0, 0), (3, 1, 4.0, 0), (3, 2, 4.0, 0)], "ratings"
    )
    repaired_df = splitting.repair_cold_start(train_df, holdout_df).filter("rating = 4")
    assert_rows_equal(
        repaired_df.select("user_id", "movie_id", "split_name", "moved"),
        [(1, 2, "validation", False), (3, 1, "train", True), (3, 2, "train", True)],
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.floats(0.5, 5), st.integers(1, 4)), min_size=1, max_size=40)
)
def test_quantiles_match_numpy(spark, value_counts):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    df = create_dataframe(spark, value_counts, "x DOUBLE, copies BIGINT")
    actual = quantiles.exact_quantiles(df, "x", probabilities, F.col("copies"))
    assert actual == pytest.approx(
        np.quantile(np.repeat(*zip(*value_counts)), probabilities), rel=1e-12
    )


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    values = [0.5, 5.0, *(3 + step * 1e-9 for step in range(500))]
    df = create_dataframe(
        spark, [(value,) for value in [*values, None, math.nan, math.inf]], "x DOUBLE"
    )
    actual = quantiles.exact_quantiles(df, "x", [0.3])
    assert actual == pytest.approx([np.quantile(values, 0.3)], abs=1e-14, rel=0)

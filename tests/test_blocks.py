"""Tests that lookups on a block-partitioned table match plain joins without shuffling its rows."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from halfstar.models import joint
from halfstar.plans import blocks
from halfstar.plans.blocks import blocked
from halfstar.plans.concurrency import holding
from halfstar.sources import files
from halfstar.sources.tables import USER_MOVIE_KEY
from tests.support import assert_rows_equal, collect_tuples
from tests.test_plans import measure_rows_shuffled

N_ROWS = 120_000


@pytest.fixture
def ratings(spark, configure, monkeypatch):
    """Return skewed ratings that fill 12 blocks, with automatic broadcast joins disabled.

    One movie and one user each account for a third of the rows.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", N_ROWS // 12)
    return spark.range(N_ROWS).selectExpr(
        "if(id % 3 = 1, 7, id % 601) AS user_id",
        "if(id % 3 = 0, 7, id % 97) AS movie_id",
        "1 + id % 2 AS weight",
    )


def test_chained_lookups_match_left_joins(spark, ratings):
    users_df = spark.range(5, 700).selectExpr("id AS user_id", "id * 2 AS b_u")
    movies_df = spark.range(-3, 90).selectExpr("id AS movie_id", "id * 3 AS b_i")
    expected_df = ratings.join(users_df, "user_id", "left").join(
        movies_df, "movie_id", "left"
    )
    with blocked(ratings, USER_MOVIE_KEY) as table:
        joined_df = table.lookup(movies_df, "movie_id").lookup(users_df, "user_id").rows
        actual = joined_df.groupBy(*expected_df.columns).count().toArrow()
        paths = table.rows.inputFiles()
    assert_rows_equal(
        actual, collect_tuples(expected_df.groupBy(*expected_df.columns).count())
    )
    assert not spark.catalog.listTables() and not files.exists(spark, paths[0])
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_joint_fit_step_avoids_shuffling_ratings_and_splits_hot_keys(spark, ratings):
    direction_df = spark.range(97).selectExpr("id AS movie_id", "sin(id) AS p")
    with blocked(ratings, USER_MOVIE_KEY) as table:
        product_df = joint.multiply(table, 5.0, direction_df)
        assert measure_rows_shuffled(spark, product_df.collect) < N_ROWS / 20
        hot_key_counts = F.count_if(F.col("movie_id") == 7), F.count_if(
            F.col("user_id") == 7
        )
        block_stats = collect_tuples(
            table.rows.groupBy("_block").agg(F.count("*"), *hot_key_counts)
        )
        assert len(block_stats) == len(table.rows.inputFiles()) == 12
    _, max_rows, max_movie_rows, max_user_rows = map(max, zip(*block_stats))
    assert (
        max_rows < N_ROWS / 7
        and max_movie_rows < N_ROWS / 20
        and max_user_rows < N_ROWS / 12
    )


def test_summary_matches_group_by_when_user_spans_blocks(spark, ratings):
    def sum_weights(df, keys):
        return df.groupBy(*keys).agg(F.sum("weight").alias("total"))

    expected = collect_tuples(sum_weights(ratings, ["user_id"]))
    with blocked(ratings, USER_MOVIE_KEY) as table:
        assert table.any_divided
        assert_rows_equal(table.summary(sum_weights), expected)
        grouped = table.lookup_summary(table, sum_weights).rows.groupBy(
            "user_id", "total"
        )
        assert_rows_equal(grouped.sum("weight"), [(*row, row[1]) for row in expected])


def test_lookup_avoids_shuffling_ratings_when_shuffle_partitions_exceed_blocks(
    spark, ratings, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    movies_df = spark.range(97).selectExpr("id AS movie_id", "sin(id) AS b_i")
    with blocked(ratings, USER_MOVIE_KEY) as table:
        total_df = table.lookup(movies_df, "movie_id").rows.agg(F.sum("b_i"))
        assert measure_rows_shuffled(spark, total_df.collect) < N_ROWS / 20


def test_stored_columns_preserve_partitioning_when_user_spans_blocks(spark, ratings):
    with blocked(ratings, USER_MOVIE_KEY, reread=True) as table:
        with table.stored(
            *USER_MOVIE_KEY, (F.col("weight") * 2).alias("twice")
        ) as doubled:
            assert doubled.any_divided and len(paths := doubled.rows.inputFiles()) == 12
            actual = doubled.summary(
                lambda df, keys: df.groupBy(*keys).sum("twice")
            ).toArrow()
    assert_rows_equal(
        actual, collect_tuples(ratings.groupBy("user_id").agg(F.sum("weight") * 2))
    )
    assert not files.exists(spark, paths[0])


def test_config_is_restored_when_last_context_exits(spark):
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(holding(spark, {conf_key: "false"}))
        with holding(spark, {conf_key: "false"}):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "false"
    assert spark.conf.get(conf_key) == "true"

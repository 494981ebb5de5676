"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import TrainingSet
from halfstar.models.sweeps import sweep_reg_params
from halfstar.operators.ranking import top_k_per_group
from halfstar.plans.joins import repartition_skew_aware, lookup
from halfstar.queries import exploration, modelling, preparation, tuning
from halfstar.sources.tables import read_table, read_tables
from halfstar.streaming.ratings import enrich_feed
from halfstar.streaming.sinks import Sink
from halfstar.streaming.sources import read_feed
from tests.support import assert_rows_equal, collect_tuples, write_tables

N_ROWS = 60_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def measure_rows_scanned(spark, action) -> int:
    """Run ``action`` and return the total rows its jobs read from files."""
    return _aggregate_stage_metric(spark, action, "inputRecords")


def measure_rows_shuffled(spark, action) -> int:
    """Run ``action`` and return the total shuffle records its jobs write."""
    return _aggregate_stage_metric(spark, action, "shuffleWriteRecords")


def measure_bytes_shuffled(spark, action) -> int:
    """Run ``action`` and return the total shuffle bytes its jobs write."""
    return _aggregate_stage_metric(spark, action, "shuffleWriteBytes")


def measure_max_stage_tasks(spark, action) -> int:
    """Run ``action`` and return the maximum task count across its stages."""
    return _aggregate_stage_metric(spark, action, "numTasks", max)


def measure_peak_memory(spark, action) -> int:
    """Run ``action`` and return the highest peak execution memory of any stage, in bytes.

    Execution memory covers sorts, aggregations and broadcasts across the stage's tasks.
    """
    return _aggregate_stage_metric(spark, action, "peakExecutionMemory", max)


def _aggregate_stage_metric(spark, action, metric: str, agg_func=sum) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_metric_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        empty_list = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = store.stageList(
            empty_list, False, False, no_quantiles, empty_list
        ).take(300)
        return {
            s.stageId(): getattr(s, metric)()
            for s in map(stages.apply, range(stages.size()))
        }

    previous_stage_id = max(get_metric_by_stage(), default=-1)
    action()
    return agg_func(
        value
        for stage_id, value in get_metric_by_stage().items()
        if stage_id > previous_stage_id
    )


@pytest.fixture(scope="module")
def dense(tmp_path_factory) -> str:
    """Create a data directory with far more ratings than users or movies."""
    ratings = [(n % 100, n % 97, 0.5 + n % 10 / 2, n) for n in range(N_ROWS)]
    tables = {"ratings": ratings, "holdout_ratings": ratings[:50], "movies": []}
    return write_tables(tmp_path_factory.mktemp("dense"), tables)


@pytest.mark.parametrize(
    ("query", "n_passes"),
    [
        # Two scans of the ratings (one of the rating column only) and four of their grouped copy.
        (preparation.holdout_split, 6),
        (tuning.model_leaderboard, 3),
        (tuning.yearly_backtest, 3),
        (exploration.exploration_report, 4),
    ],
)
def test_ratings_scan_count_is_bounded(spark, dense, query, n_passes):
    n_scanned = measure_rows_scanned(spark, lambda: query(spark, dense).toArrow())
    assert N_ROWS <= n_scanned < (n_passes + 0.5) * N_ROWS


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one hot key.

    Session thresholds are scaled down to reproduce cluster behaviour on small data.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            # One task per file, so the data still has eight partitions when written and read back.
            "spark.sql.files.openCostInBytes": "128m",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 2000) AS key", "double(xxhash64(id)) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "cluster"])
def test_hot_key_is_split_even_between_aggregations_on_same_key(skewed, how):
    if how == "cluster":
        shuffled_df = repartition_skew_aware(skewed, "key")
    else:
        shuffled_df = lookup(skewed, skewed.groupBy("key").count(), "key", how)
    key_stats_df = (
        shuffled_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.collect_set("task").alias("tasks"),
            *map(F.max, shuffled_df),
        )
    )
    hot_key_stats = next(row for row in key_stats_df.collect() if row.key == 7)
    assert hot_key_stats.n > N_ROWS / 3 and len(hot_key_stats.tasks) >= 8


def test_group_limits_apply_before_the_shuffle(skewed, capsys):
    plan = get_query_plan(top_k_per_group(skewed, "key", ["value"], 10), capsys)
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_sweep_plan_does_not_grow_with_grid_size(spark, small, capsys):
    ratings_df, holdout_df = read_tables(spark, small, "ratings", "holdout_ratings")
    training = TrainingSet.of(ratings_df)
    plans = [
        get_query_plan(
            sweep_reg_params(training, holdout_df, penalties=range(n)), capsys
        )
        for n in (2, 41)
    ]
    small_grid_ops, large_grid_ops = (
        re.findall(r"Join|Exchange|FileScan", plan) for plan in plans
    )
    assert small_grid_ops == large_grid_ops


def test_large_grid_sweep_matches_subgrids_and_uses_codegen(spark, small, capsys):
    ratings_df, holdout_df = read_tables(spark, small, "ratings", "holdout_ratings")
    training = TrainingSet.of(ratings_df)
    grid = [step / 10 for step in range(120)]
    subgrid_dfs = (
        sweep_reg_params(training, holdout_df, penalties=grid[n::3]).drop("is_best")
        for n in range(3)
    )
    full_grid_df = sweep_reg_params(training, holdout_df, penalties=grid).drop(
        "is_best"
    )
    assert_rows_equal(
        full_grid_df, [row for df in subgrid_dfs for row in collect_tuples(df)]
    )
    final_plan = get_query_plan(full_grid_df, capsys).partition("== Initial Plan ==")[0]
    assert (
        not re.search(r"- HashAggregate", final_plan) and "HashAggregate" in final_plan
    )
    unscored_df = sweep_reg_params(training, holdout_df.limit(0), penalties=grid)
    assert unscored_df.filter("rmse IS NULL").count() == 240


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small, capsys):
    plan = get_query_plan(modelling.user_effects(spark, small), capsys)
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "rated_at" not in plan and "genres" not in plan


@pytest.mark.parametrize(
    "query",
    [
        preparation.tidy_ratings,
        preparation.holdout_split,
        exploration.genre_means,
        tuning.sweep_two_penalties,
        tuning.yearly_backtest,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small, capsys, query):
    plan = get_query_plan(query(spark, small), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_streaming_enrichment_splits_hot_key(spark, skewed, small, out, tmp_path):
    feed_dir, sink = str(tmp_path / "feed"), Sink(out)
    skewed.selectExpr("key AS movie_id", "value AS rating").write.parquet(feed_dir)
    enrich_feed(read_feed(spark, feed_dir), read_table(spark, small, "movies"), sink)
    hot_key_df = sink.read("tidy_ratings").filter("movie_id = 7")
    assert hot_key_df.select(F.input_file_name()).distinct().count() >= 8

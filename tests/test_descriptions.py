"""Tests for rankings, histograms and approximate aggregations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators.histograms import histogram, id_histogram
from halfstar.operators.ranking import with_row_number
from halfstar.queries import exploration
from halfstar.queries.common import build_sql
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    load_valid_ratings,
    run_sql,
    collect_tuples,
)


def values(spark, numbers, dtype="DOUBLE"):
    return create_dataframe(spark, [(number,) for number in numbers], f"x {dtype}")


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(5000).repartition(7), [F.desc("id")], "place"
    )
    assert_rows_equal(numbered_df, [(5000 - value, value) for value in range(5000)])


def test_bins_are_right_closed_and_first_bin_includes_lower_edge(spark):
    bins_df = histogram(
        values(spark, [0.1, 0.3, 0.1 + 0.2, 0.8, None]), "x", "n", width=0.2
    )
    assert_rows_equal(
        bins_df,
        [(1, 0.1, 0.3, 3), (2, 0.3, 0.5, 0), (3, 0.5, 0.7, 0), (4, 0.7, 0.9, 1)],
    )


@pytest.mark.parametrize("log", [False, True])
def test_identical_values_produce_single_bin(spark, log):
    assert_rows_equal(
        histogram(values(spark, [7.0] * 3), "x", "n", log=log), [(0, 7.0, 7.0, 3)]
    )


def test_histogram_is_empty_below_min_values(spark):
    assert_rows_equal(histogram(values(spark, [1.0, 2.0]), "x", "n", min_values=3), [])


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        (
            [1, 250, 251, 1300],
            [(0, -250, 250, 2), (1, 250, 750, 1), (3, 1250, 1750, 1)],
        ),
        ([250, 250, 750], [(1, 250, 750, 3)]),
        ([-251, -250, -249], [(-1, -750, -250, 2), (0, -250, 250, 1)]),
    ],
)
def test_id_histogram_bin_ranges(spark, ids, expected):
    assert_rows_equal(id_histogram(values(spark, ids, "BIGINT"), "x", "n"), expected)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    exact_sql = build_sql(
        """
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
               count(DISTINCT (user_id, movie_id)), count(DISTINCT [genres]) FROM tidy"""
    )
    [expected] = collect_tuples(run_sql(data_dir, exact_sql))
    [actual] = collect_tuples(exploration.approx_cardinality_profile(spark, data_dir))
    assert actual[0] == expected[0]
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_genre_audiences_are_within_tolerance(spark, data_dir):
    exact_sql = build_sql("""
        SELECT DISTINCT genre, rate_year,
               count(DISTINCT user_id) OVER (PARTITION BY genre, rate_year),
               count(DISTINCT user_id) OVER (PARTITION BY genre ORDER BY rate_year)
        FROM exploded WHERE split_name = 'train' AND rate_year IS NOT NULL""")
    expected = {
        row[:2]: row[2:] for row in collect_tuples(run_sql(data_dir, exact_sql))
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(exploration.approx_genre_audience(spark, data_dir))
    }
    assert actual == {
        key: pytest.approx(n, rel=0.05, abs=2) for key, n in expected.items()
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    ratings = load_valid_ratings(data_dir)
    values_by_measure = {"rating": ratings.rating}
    for entity in ("user", "movie"):
        groups = ratings.groupby(f"{entity}_id").rating
        values_by_measure |= {
            f"{entity}_count": groups.count(),
            f"{entity}_mean": groups.mean(),
        }

    actual = collect_tuples(exploration.approx_activity_quantiles(spark, data_dir))
    assert len(actual) == 35
    for measure, p, n_values, estimate in actual:
        diffs = values_by_measure[measure] - estimate
        assert n_values == len(diffs) and np.abs(diffs).min() < 1e-9
        assert (diffs < -1e-9).mean() <= p + 0.005 and (
            diffs <= 1e-9
        ).mean() >= p - 0.005

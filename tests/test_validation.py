"""Tests for out-of-sample metrics on datasets small enough to verify by hand."""

import math

from pyspark.sql import functions as F

from halfstar.models.backtest import yearly_backtest
from halfstar.models.cross_validation import cross_validate
from halfstar.operators.ranking import with_prior_sums
from tests.support import assert_rows_equal, create_dataframe

MID_1970 = 15_000_000
MID_1971 = 47_000_000
MID_1973 = 110_000_000


def test_backtest(spark):
    rows = [(1, 1, 5.0, MID_1970), (2, 2, 1.0, MID_1970)]
    rows += [(1, 2, 4.0, MID_1971), (3, 1, 2.0, MID_1971), (1, 3, 3.0, MID_1973)]
    result_df = yearly_backtest(
        create_dataframe(spark, rows, "ratings"),
        create_dataframe(spark, [], "movies"),
        lam=1,
    )
    # 1971: mu = 3, movie effects +1 and -1, user 1 effect +1/2. Predicts 2.5, and 4 for the new user.
    # 1973: mu = 3, movie effects +-1/3, user 1 effect (5/3 + 4/3) / 3 = 1. Predicts 4 for the new movie.
    assert_rows_equal(
        result_df,
        [(1971, 2, 2, 1, math.sqrt((1.5**2 + 2**2) / 2)), (1973, 4, 1, 1, 1.0)],
    )


def test_cross_validation(spark):
    rows = [(0, 0, 5.0, 0), (1, 1, 1.0, 0), (0, 1, 4.0, 0), (1, 0, 4.0, 0)]
    result_df = cross_validate(
        create_dataframe(spark, rows, "ratings"),
        create_dataframe(spark, [], "movies"),
        2,
        [0, 1],
    )
    # Training on the two 4s predicts 4 for the other fold: errors 1 and 3. Training on the other
    # fold gives mu = 3 and, without regularization, movie effects +2 and -2: errors 1 and 3.
    # With regularization, movie effects are +-1 and user effects +-1/2: errors 0.5 and 1.5.
    assert_rows_equal(
        result_df, [(0.0, math.sqrt(20 / 4), False), (1.0, math.sqrt(12.5 / 4), True)]
    )


def test_running_sums_accumulate_across_range_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [(n % 7 if n % 2 else 3, n // 3, n) for n in range(300)]
    history_df = create_dataframe(spark, rows, "key BIGINT, time BIGINT, x BIGINT")
    result_df = with_prior_sums(history_df, history_df, ["key"], "time", own=F.col("x"))
    result_df = with_prior_sums(result_df, history_df, [], "time", everyone=F.lit(1))
    prior_windows = [[row for row in rows if row[1] < time] for _, time, _ in rows]
    expected = [
        (*row, sum(x for key, _, x in prior_rows if key == row[0]), len(prior_rows))
        for row, prior_rows in zip(rows, prior_windows)
    ]
    assert_rows_equal(result_df, expected)

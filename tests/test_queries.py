"""Compare each built-in query with its reference SQL on typical, edge-case and empty tables."""

import sys
from functools import partial

import pytest

from halfstar.plans.concurrency import run_concurrently
from halfstar.queries import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small, awkward, empty, name):
    def assert_matches_reference(data_dir):
        try:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name]
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark,
        *(
            partial(assert_matches_reference, data_dir)
            for data_dir in (small, awkward, empty)
        ),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_query_without_reference_sql_handles_empty_tables(spark, empty, name):
    expected_row_counts = {
        "approx_cardinality_profile": 1,
        "approx_activity_quantiles": 35,
        "bootstrap_rmse_interval": 3,
        "leaderboard_on_own_split": 5,
        "full_study_report": 42,
    }
    assert len(QUERIES[name](spark, empty).collect()) == expected_row_counts.get(
        name, 0
    )

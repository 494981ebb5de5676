"""Compare each stored report table with the reference SQL of its standalone query."""

import math

import pytest

from halfstar.jobs import reports
from halfstar.jobs.selection import ModelSelection
from halfstar.jobs.snapshots import RatingSets
from halfstar.operators import describe, histograms
from halfstar.queries import exploration, preparation
from halfstar.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    load_valid_ratings,
    collect_tuples,
)


def test_overview_report_auxiliary_tables_match_reference_sql(spark, awkward, out):
    exploration.data_overview_report(spark, awkward, out.folder)
    for name, sql in {
        "preview": preparation.PREVIEW_SPLITS_SQL,
        "shapes": f"""
            SELECT * EXCLUDE (table_b) FROM ({preparation.COMPARE_TABLE_SHAPES_SQL})
            WHERE table_b = 'holdout_ratings'
        """,
        "missing_titles": preparation.MISSING_VALUE_AUDIT_SQL,
    }.items():
        assert_matches_sql(out.current().read(name), awkward, sql)


def test_tidy_stage_matches_reference_sql_and_splits_genres(spark, awkward, out):
    splits = RatingSets.from_folder(spark, awkward)
    version = out.publish(reports.tidy_tables(splits))
    train_df = version.read("train").drop("genre_list")
    assert_matches_sql(train_df, awkward, preparation.TIDY_RATINGS_SQL)
    genre_rows = collect_tuples(
        version.read("validation").select("genres", "genre_list")
    )
    assert len(genre_rows) == splits.holdout.count()
    for genres, labels in genre_rows:
        assert labels == (
            ["(no genres listed)"] if genres is None else genres.split("|")
        )


def test_submission_score_equals_weighted_rmse_of_predictions(spark, awkward, out):
    submission = ModelSelection(
        RatingSets.from_folder(spark, awkward), out, [4]
    ).submission()
    rows = submission.read("predictions").toPandas()
    expected_rmse = math.sqrt(
        (rows.weight * (rows.rating - rows.pred) ** 2).sum() / rows.weight.sum()
    )
    assert_rows_equal(submission.read("score"), [(4.0, expected_rmse)])


@pytest.mark.parametrize("min_ratings", [1, 25])
def test_user_mean_histogram_excludes_users_below_min_ratings(
    spark, awkward, min_ratings
):
    profiles_df = describe.user_profile(
        *read_tables(spark, awkward, "ratings", "movies")
    )
    bins = histograms.user_mean_histogram(
        profiles_df, min_users=1, min_ratings=min_ratings
    ).toPandas()
    assert (
        bins.n_users.sum()
        == (load_valid_ratings(awkward).user_id.value_counts() >= min_ratings).sum()
    )

import math

import pytest
from pyspark.sql import functions as F

from halfstar.functions.fields import (
    split_fixed_fields,
    rating_reject_reason,
    split_rating_fields,
)
from halfstar.functions.genres import NO_GENRES, genre_list, genre_weight
from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import is_valid_rating
from halfstar.functions.times import rate_year
from halfstar.functions.titles import strip_title_year, extract_release_year
from tests.support import assert_rows_equal, create_dataframe


def assert_expression_cases(spark, input_schema, cases, *expressions):
    """Check column expressions against cases of the form ``(input, *expected_outputs)``."""
    input_df = create_dataframe(spark, [case[:1] for case in cases], input_schema)
    assert_rows_equal(input_df.select("*", *expressions), cases)


def test_parses_title_and_release_year(spark):
    cases = [
        ("B (x) (2001)", "B (x)", 2001),
        ("D (1984) (1956)", "D (1984)", 1956),
        ("E (1990) cut", "E", 1990),
        ("\u3000G \xa0(1990)\t", "G ", 1990),
        ("Two\nlines (1990)", "Two\nlines", 1990),
        ("H (2147483648)", "H", None),
        ("F(1990)", None, None),
        ("  (1990)", None, None),
        ("", None, None),
        (None, None, None),
    ]
    assert_expression_cases(
        spark, "title STRING", cases, strip_title_year(), extract_release_year()
    )


def test_rating_year_uses_utc_and_is_null_out_of_range(spark):
    cases = [
        (946684799, 1999),
        (946684800, 2000),
        (-1, 1969),
        (-62135596800, 1),
        (-62135596801, None),
        (253402300799, 9999),
        (253402300800, None),
        (2**63 - 1, None),
        (None, None),
    ]
    assert_expression_cases(spark, "rated_at BIGINT", cases, rate_year())


def test_only_null_genres_get_default_label(spark):
    cases = [
        (None, [NO_GENRES], 1),
        ("", [""], 1),
        ("a|", ["a", ""], 2),
        ("a|a", ["a", "a"], 2),
    ]
    assert_expression_cases(spark, "genres STRING", cases, genre_list(), genre_weight())


def test_valid_rating_bounds_are_inclusive(spark):
    cases = [
        (0.5, True),
        (5.0, True),
        (3.7, True),
        (0.49, False),
        (math.nan, False),
        (None, None),
    ]
    assert_expression_cases(spark, "rating DOUBLE", cases, is_valid_rating())


def test_split_fixed_fields_pads_missing_fields_and_keeps_remainder(spark):
    cases = [
        ('1::"Big" Deal: II (1999)::A|B', "1", '"Big" Deal: II (1999)', "A|B"),
        ("3::a::b::c", "3", "a", "b::c"),
        ("4::only", "4", "only", ""),
        ("5:::x::y", "5", ":x", "y"),
        ("", "", "", ""),
    ]
    assert_expression_cases(
        spark, "line STRING", cases, *split_fixed_fields(F.col("line"), 3)
    )


def test_reject_reason_is_first_failed_validation_rule(spark):
    # Synthetic lines, most of them deliberately malformed.
    cases = [
        (" 7 :: 9\t4.00::NA", None),
        (" :: ", "blank"),
        ("x::y::z", "field_count"),
        ("+1::2::9::x", "bad_id"),
        ("1::2::9::x", "bad_rating"),
        ("1::2::3::na", "bad_time"),
        ("1::2::3::4\n", "bad_time"),
    ]
    assert_expression_cases(
        spark,
        "line STRING",
        cases,
        rating_reject_reason(split_rating_fields(F.col("line"))),
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(1.0, 3), (-3.0, 1)], math.sqrt(3)), ([(1.0, 3), (None, 1)], None), ([], None)],
)
def test_rmse_is_weighted_and_propagates_nulls(spark, rows, expected):
    errors_df = create_dataframe(spark, rows, "error DOUBLE, weight BIGINT")
    assert_rows_equal(
        errors_df.agg(rmse(F.col("error"), F.col("weight"))), [(expected,)]
    )

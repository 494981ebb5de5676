"""Tests for the point-in-time URL rule join against a replay of the rules. URLs are synthetic."""

import posixpath
import random
from datetime import UTC, datetime, timedelta

from halfstar.llm.url_filter import ACTIONS, apply_url_rules, build_validity_intervals
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe
from tests.test_plans import measure_rows_shuffled

ENTRY_SCHEMA = "pattern STRING, action STRING, category STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"
CAPTURE_SCHEMA = "url STRING, fetched_at TIMESTAMP"


def day_to_timestamp(day_offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day_offset)


def reference_filter_decision(entries, host, path, fetched_at):
    active_rules = []
    for pattern in {entry[0] for entry in entries}:
        domain, _, path_prefix = pattern.partition("/")
        history = [
            entry for entry in entries if entry[0] == pattern and entry[3] <= fetched_at
        ]
        matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            path_prefix and f"{path_prefix}/"
        )
        if history and matches_url:
            _, action, category, listed_at, expires_at = max(
                history,
                key=lambda e: (
                    e[3],
                    ACTIONS.index(e[1]),
                    e[4] or day_to_timestamp(9999),
                    e[2],
                ),
            )
            if action != "remove" and fetched_at < (
                expires_at or day_to_timestamp(9999)
            ):
                decision = action == "block", pattern, category, listed_at
                active_rules.append((len(domain), len(path_prefix), *decision))
    return max(active_rules)[2:] if active_rules else (False, None, None, None)


def test_applies_rules_as_of_fetch_time(spark):
    rng = random.Random(1)
    hosts = ["a.example", "www.a.example", "ba.example", "b.example"]
    paths = ["", "x", "x/y", "xy"]
    entries = [
        (
            f"{rng.choice(hosts[:3])}/{rng.choice(paths[:3])}".rstrip("/"),
            rng.choice(ACTIONS),
            rng.choice("pq"),
            day_to_timestamp(start := rng.randrange(80)),
            rng.choice([None, day_to_timestamp(start + rng.randrange(-1, 9))]),
        )
        for _ in range(120)
    ]
    fetches = [
        (host, path, day_to_timestamp(n))
        for host in hosts
        for path in paths
        for n in range(-1, 100)
    ]
    captures_df = create_dataframe(
        spark, [(f"https://{h}/{p}", ts) for h, p, ts in fetches], CAPTURE_SCHEMA
    )
    expected = [
        (f"https://{h}/{p}", ts, *reference_filter_decision(entries, h, p, ts))
        for h, p, ts in fetches
    ]
    assert_rows_equal(
        apply_url_rules(captures_df, create_dataframe(spark, entries, ENTRY_SCHEMA)),
        expected,
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", "spam", day_to_timestamp(0), None),
        ("a.example", "remove", None, day_to_timestamp(2), None),
        (
            "http://a.example/",
            "block",
            None,
            day_to_timestamp(50),
            day_to_timestamp(60),
        ),
        ("a.example", "allow", "tie", day_to_timestamp(50), None),
        ("a.example", "allow", "kind", day_to_timestamp(70), None),
        ("a.example", "ponder", "unknown action", day_to_timestamp(71), None),
        ("a.example", None, None, day_to_timestamp(72), None),
        ("a.example", "block", "undated", None, None),
        (None, "block", "no pattern", day_to_timestamp(0), None),
    ]
    intervals_df = build_validity_intervals(
        create_dataframe(spark, entries * 2, ENTRY_SCHEMA)
    )
    assert_rows_equal(
        intervals_df,
        [
            (
                "a.example",
                "",
                "block",
                "spam",
                day_to_timestamp(0),
                day_to_timestamp(2),
            ),
            (
                "a.example",
                "",
                "block",
                None,
                day_to_timestamp(50),
                day_to_timestamp(60),
            ),
            ("a.example", "", "allow", "kind", day_to_timestamp(70), None),
        ],
    )


def test_handles_edge_case_captures(spark):
    entry = ("a.example", "block", "spam", day_to_timestamp(0), None)
    entries_df = add_conflicting_columns(create_dataframe(spark, [entry], ENTRY_SCHEMA))
    expected = [
        (None, day_to_timestamp(1), False),
        ("", day_to_timestamp(1), False),
        ("not a url at all", day_to_timestamp(1), False),
        ("https://a.example/", None, False),
        ("https://a.example@b.example/?to=a.example", day_to_timestamp(1), False),
        ("http://[::1]:80/a.example", day_to_timestamp(1), False),
        (" HTTPS://someone:word@WWW.A.Example.:8443//x?y#z", day_to_timestamp(1), True),
        ("a.example:8080/x", day_to_timestamp(1), True),
        ("a.example:8080/x", day_to_timestamp(1), True),
        (
            f"http://{'w.' * 50_000}a.example{'/deep' * 50_000}",
            day_to_timestamp(1),
            True,
        ),
    ]
    captures_df = add_conflicting_columns(
        create_dataframe(spark, [row[:2] for row in expected], CAPTURE_SCHEMA)
    )
    result_df = check_and_drop_conflicting_columns(
        apply_url_rules(captures_df, entries_df)
    )
    assert_rows_equal(result_df.select("url", "fetched_at", "blocked"), expected)
    assert apply_url_rules(captures_df.limit(0), entries_df).count() == 0
    assert apply_url_rules(captures_df, entries_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(expected)


def test_url_normalization_prevents_blocklist_bypass(spark):
    patterns = ["a.example/bad", "a.example/x/../%7euser/caf%c3%a9"]
    entries_df = create_dataframe(
        spark,
        [(p, "block", "spam", day_to_timestamp(0), None) for p in patterns],
        ENTRY_SCHEMA,
    )
    blocked = [
        "%62ad",
        "./bad",
        "x/../bad",
        "../../bad/",
        "x/%2E%2e/b%61d/y",
        "~user/caf%C3%A9",
    ]
    allowed = [
        "bad/..",
        "bad%2Fx",
        "%2562ad",
        "bad%",
        "%6",
        "...",
        "x/bad",
        "bad/y/../../z",
    ]
    rng = random.Random(2)
    for path in {
        "/".join(rng.choices(["bad", "x", "..", "."], k=7)) for _ in range(200)
    }:
        (
            blocked if posixpath.normpath(f"/{path}").startswith("/bad") else allowed
        ).append(path)
    expected = [
        (f"http://%61.example/{p}", day_to_timestamp(1), p in blocked)
        for p in blocked + allowed
    ]
    captures_df = create_dataframe(spark, [row[:2] for row in expected], CAPTURE_SCHEMA)
    assert_rows_equal(
        apply_url_rules(captures_df, entries_df).select("url", "fetched_at", "blocked"),
        expected,
    )


def test_deeply_nested_pattern_does_not_cause_row_explosion(spark):
    deep_url = f"{'w.' * 50_000}a.example{'/deep' * 50_000}"
    entries = [
        (deep_url, "block", None, day_to_timestamp(0), None),
        ("a.example/deep", "allow", None, day_to_timestamp(0), None),
    ]
    expected = [
        (deep_url, True),
        (f"w.{deep_url}/er", True),
        (deep_url[2:], False),
        (deep_url[:-5], False),
    ]
    captures_df = create_dataframe(
        spark, [(url, day_to_timestamp(1)) for url, _ in expected], CAPTURE_SCHEMA
    )

    def apply_and_verify():
        result_df = apply_url_rules(
            captures_df, create_dataframe(spark, entries, ENTRY_SCHEMA)
        )
        assert_rows_equal(result_df.select("url", "blocked"), expected)

    assert measure_rows_shuffled(spark, apply_and_verify) < 200

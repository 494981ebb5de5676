"""Key lookups on stored tables return the same rows as a full-scan join but read far fewer files."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.jobs import history, maintenance
from halfstar.sources import sorted_files
from halfstar.sources.sorted_files import SortedFiles
from tests.awkward import LARGEST, SMALLEST
from tests.support import assert_rows_equal, create_dataframe, collect_tuples
from tests.test_plans import measure_rows_scanned

N_ROWS = 100_000


@pytest.fixture
def opened(monkeypatch):
    """Record the data files opened by lookups. Reduce the file size so tables span many files."""
    monkeypatch.setattr(sorted_files, "FILE_SIZE_FACTOR", 16)
    opened_files = []
    original_matching = SortedFiles.matching

    def matching_spy(table, keys_df):
        matched_df = original_matching(table, keys_df)
        opened_files.extend(
            path for path in matched_df.inputFiles() if "/scratch-" not in path
        )
        return matched_df

    monkeypatch.setattr(SortedFiles, "matching", matching_spy)
    return opened_files


def create_rating_feed(spark, delivery_ids):
    return create_dataframe(
        spark, [(n, 1, n % 3, 4.0, 0, None) for n in delivery_ids], "rating_feed"
    )


@pytest.mark.parametrize("max_fences", [2, 4095])
def test_lookup_matches_semi_join(spark, out, monkeypatch, max_fences):
    monkeypatch.setattr(sorted_files, "FILE_SIZE_FACTOR", 4)
    monkeypatch.setattr(sorted_files, "MAX_FENCES", max_fences)
    rng = random.Random(1)
    keys = [
        (a, b)
        for a in ("", 'a"\\', "é", "😀")
        for b in [SMALLEST, *range(300), LARGEST]
    ]
    stored_keys = [*rng.sample(keys, 800), *[("é", 7)] * 400, keys[0], keys[-1]]
    rows = [(*key, n) for n, key in enumerate(stored_keys)]
    draft = out.draft()
    draft.write_sorted(
        "t",
        create_dataframe(spark, rows, "key STRING, path BIGINT, n INT"),
        ["key", "path"],
    )
    version = draft.commit()

    lookup_keys = [*rng.choices(keys, k=60), ("é", 7), keys[0], keys[-1]]
    lookup_keys += [("z", 1), (None, 1), ("", None)]
    matched_df = version.sorted_files("t").matching(
        create_dataframe(spark, lookup_keys, "key STRING, path BIGINT")
    )
    assert_rows_equal(matched_df, [row for row in rows if row[:2] in lookup_keys])
    assert_rows_equal(version.read_checked("t"), rows)
    hot_key_df = version.read("t").filter("key = 'é' AND path = 7")
    assert hot_key_df.select(F.input_file_name()).distinct().count() >= 3


def test_lookup_handles_empty_table_and_empty_keys(spark, out):
    draft = out.draft()
    for name, size in {"none": 0, "some": 5}.items():
        draft.write_sorted(name, spark.range(size), ["id"])
    version = draft.commit()
    assert version.sorted_files("none").matching(spark.range(3)).collect() == []
    assert version.sorted_files("some").matching(spark.range(0)).collect() == []
    assert_rows_equal(
        version.sorted_files("some").matching(spark.sql("SELECT 4 AS id")), [(4,)]
    )


def test_single_row_upsert_reads_one_file_per_layer(spark, out, opened):
    def create_ratings(ids_df, rated_at):
        return ids_df.selectExpr(
            "id DIV 10 AS user_id",
            "id % 10 AS movie_id",
            "3D AS rating",
            f"{rated_at}L AS rated_at",
        )

    maintenance.store_current_ratings(create_ratings(spark.range(N_ROWS), 1), out)
    maintenance.upsert_ratings(create_ratings(spark.range(0, N_ROWS, 10), 2), out)
    assert len(opened) == 20
    opened.clear()

    update_df = create_dataframe(spark, [(5000, 0, 1.0, 3)], "ratings")
    assert (
        measure_rows_scanned(spark, lambda: maintenance.upsert_ratings(update_df, out))
        < N_ROWS / 8
    )
    assert list(Counter(path.rpartition("/")[0] for path in opened).values()) == [1, 1]
    changed_df = maintenance.read_ratings(out.current()).filter(
        "outcome != 'unchanged'"
    )
    assert_rows_equal(changed_df, [(5000, 0, 1.0, 3, "updated")])


def test_refresh_prunes_files_without_matching_ids(spark, out, opened):
    movies_df = create_dataframe(spark, [], "movies")
    maintenance.store_movie_sums(create_dataframe(spark, [], "ratings"), movies_df, out)

    def refresh(delivery_ids):
        opened.clear()
        maintenance.add_deliveries_to_movie_sums(
            create_rating_feed(spark, delivery_ids), movies_df, out
        )
        return out.current().details["n"]

    assert refresh(range(0, 2 * N_ROWS, 2)) == N_ROWS
    # These IDs overlap the key ranges of all 20 files, so only the membership filters can prune them.
    assert refresh(range(1, 2 * N_ROWS, 1000)) == N_ROWS + 200 and len(opened) <= 1
    assert refresh([4, 3]) == N_ROWS + 201 and len(opened) == 1


def test_deduplicates_deliveries_within_and_across_batches(spark, out):
    movies_df = create_dataframe(spark, [], "movies")
    maintenance.store_movie_sums(
        create_dataframe(spark, [(1, 0, 2.0, 0)], "ratings"), movies_df, out
    )
    for _ in range(2):
        version = maintenance.add_deliveries_to_movie_sums(
            create_rating_feed(spark, [3, 3]), movies_df, out
        )
        assert_rows_equal(
            maintenance.read_movie_effects(out).select("n_i", "n_new", "mu"),
            [(2, 1, 3.0)],
        )
        assert version.number == 2


def test_small_history_lookup_reads_few_files(spark, out, opened):
    ratings_df = spark.range(N_ROWS).selectExpr(
        "id DIV 10 AS user_id",
        "id % 2 AS movie_id",
        "id % 10 / 2 AS rating",
        "id AS rated_at",
    )
    stored_history = history.store_history(ratings_df, out)
    requests = [
        (7, 1, None, 76),
        (7, 0, None, 71),
        (9000, 0, None, None),
        (5000, 2, None, 0),
    ]
    result_df = history.look_up_ratings(
        create_dataframe(spark, requests, "ratings"), stored_history
    )
    expected = [(5, 2.5, 75), (4, None, None), (4, 4.0, 90_008), (0, None, None)]
    assert_rows_equal(
        result_df, [request + result for request, result in zip(requests, expected)]
    )
    assert 2 <= len(opened) <= 3


def test_history_lookup_handles_skewed_key(spark, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hot_key_df = spark.range(30_000).selectExpr("1L AS user_id", "1L AS movie_id", "id")
    ratings_df = hot_key_df.selectExpr(
        "*", "1D + id % 4 AS rating", "if(id = 0, NULL, 10 * id) AS rated_at"
    )
    requests_df = hot_key_df.selectExpr("*", "20 * id - 5 AS rated_at")
    result_df = history.look_up_ratings(
        requests_df, history.store_history(ratings_df, out)
    )
    latest_matches = [(n, max(min(2 * n - 1, 29_999), 0)) for n in range(30_000)]
    expected = [
        (n, 30_000, 1.0 + row_id % 4, 10 * row_id or None)
        for n, row_id in latest_matches
    ]
    assert (
        sorted(collect_tuples(result_df.drop("user_id", "movie_id", "rated_at")))
        == expected
    )

"""Streaming jobs must produce the same tables regardless of batching, arrival order or replays."""

import inspect
import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.queries import live
from halfstar.sources.tables import read_table, table_path
from halfstar.streaming import ratings, statistics
from halfstar.streaming.sinks import Sink
from halfstar.streaming.sources import read_line_stream, read_feed
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    write_tables,
)

STREAMING_JOBS = [
    name for name, _ in inspect.getmembers(live) if name.startswith("stream_")
]


def write_feed_parts(
    source_dir: str, target_dir: Path, parts: range, n_parts: int
) -> None:
    """Randomly split the source feed into ``n_parts`` and write ``parts`` to ``target_dir``."""
    target_dir.mkdir(exist_ok=True)
    feed = pq.read_table(table_path(source_dir, "rating_feed"))
    shuffled_indices = np.random.default_rng(0).permutation(feed.num_rows)
    for part in parts:
        pq.write_table(
            feed.take(shuffled_indices[part::n_parts]), target_dir / f"{part}.parquet"
        )


def delete_last_checkpoint_commit(output_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    commit_dirs = list(Path(output_dir).rglob("_progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            (path.name for path in commit_dir.iterdir() if path.name.isdigit()), key=int
        )
        (commit_dir / last_batch_id).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_with_replayed_batch_and_new_files(spark, awkward, out, tmp_path, name):
    data_dir, job = str(tmp_path), getattr(live, name)
    for table in ("ratings", "movies"):
        shutil.copy(table_path(awkward, table), data_dir)
    feed_dir = Path(table_path(data_dir, "rating_feed"))

    feed_dir.mkdir()
    initial_df = job(spark, data_dir, out.folder)
    assert initial_df.isEmpty() or name == "stream_fold_in_users"
    write_feed_parts(awkward, feed_dir, range(1), 3)
    assert job(spark, data_dir, out.folder).dtypes == initial_df.dtypes
    delete_last_checkpoint_commit(out.folder)
    write_feed_parts(awkward, feed_dir, range(1, 3), 3)
    sql = getattr(live, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, data_dir, out.folder), awkward, sql)


def test_compaction_bounds_rating_layers_across_batches(spark, awkward, out, tmp_path):
    write_feed_parts(awkward, tmp_path / "feed", range(12), 12)
    feed_df = read_feed(spark, str(tmp_path / "feed"), bytes_per_batch=1)
    ratings.upsert_current_ratings(feed_df, Sink(out))

    layer_counts = [
        len(out.version(number).details["layers"]["ratings"]) for number in range(1, 13)
    ]
    assert 1 < max(layer_counts) <= 4
    assert len(out.expired()) >= 8
    for path in out.expired():
        shutil.rmtree(path)
    assert_matches_sql(
        ratings.read_current_ratings(out), awkward, live.STREAM_CURRENT_RATINGS_SQL
    )


def test_running_query_picks_up_new_files(spark, awkward, out, tmp_path):
    feed_dir = tmp_path / "feed"
    movies_df = read_table(spark, awkward, "movies")
    write_feed_parts(awkward, feed_dir, range(1), 2)
    write_feed_parts(awkward, tmp_path / "upload", range(1, 2), 2)
    sink = Sink(out, every="100 milliseconds")
    query = statistics.maintain_most_rated_titles(
        read_feed(spark, str(feed_dir)), movies_df, sink
    )
    try:
        query.processAllAvailable()
        (tmp_path / "upload" / "1.parquet").rename(feed_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        out.current().read("chart"), awkward, live.STREAM_MOST_RATED_TITLES_SQL
    )


def test_text_files_are_ingested_exactly_once(spark, out, tmp_path):
    landing_dir, sink = tmp_path / "drops", Sink(out)
    landing_dir.mkdir()
    # Synthetic lines, one of which is deliberately malformed.
    (landing_dir / "a.dat").write_text("1::2::3::4\n1::2::3::4\nbroken\n")
    ratings.ingest_lines(read_line_stream(sink, str(landing_dir)), sink)
    delete_last_checkpoint_commit(out.folder)
    (landing_dir / "b.dat").write_text("5::6::0.5::NA")
    ratings.ingest_lines(read_line_stream(sink, str(landing_dir)), sink)

    accepted_df, rejected_df = ratings.read_ingested(sink)
    assert_rows_equal(accepted_df, [(1, 2, 3.0, 4), (1, 2, 3.0, 4), (5, 6, 0.5, None)])
    assert_rows_equal(
        rejected_df, [(f"file:{landing_dir}/a.dat", "broken", "field_count")]
    )


@pytest.mark.parametrize(
    "job", [live.stream_movie_effects, live.stream_most_rated_titles]
)
def test_single_delivery_writes_one_row_excluding_chart(
    spark, awkward, out, tmp_path, job
):
    shutil.copy(table_path(awkward, "movies"), tmp_path)
    feed_dir = Path(table_path(str(tmp_path), "rating_feed"))
    write_feed_parts(awkward, feed_dir, range(1), 1)
    job(spark, str(tmp_path), out.folder)
    pq.write_table(
        create_arrow_table([(-1, 1, 1, 3.0, 0, None)], "rating_feed"),
        feed_dir / "old.parquet",
    )
    os.utime(feed_dir / "old.parquet", (1e9, 1e9))
    job(spark, str(tmp_path), out.folder)
    version = out.version(2)
    assert sum(version.count(name) for name in version.tables if name != "chart") == 1


def test_deduplication_treats_signed_zeros_as_equal(spark, out, tmp_path):
    feed_rows = [
        (1, 1, 1, 0.0, 5, None),
        (2, 1, 1, -0.0, 5, None),
        (3, 1, 1, None, 5, None),
    ]
    data_dir = write_tables(tmp_path / "data", {"rating_feed": feed_rows})
    deduplicated_df = live.stream_drop_redeliveries(spark, data_dir, out.folder)
    assert_rows_equal(deduplicated_df, [(1, 1, 0.0, 5), (1, 1, None, 5)])

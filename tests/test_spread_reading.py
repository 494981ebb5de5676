"""Tests for distributed file listing and reads of archives and hidden text files, on synthetic data."""

import gzip
import random
import zipfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.plans.dealing import repartition_by_size
from halfstar.sources import archives, listing, splits
from halfstar.sources.listing import list_files
from halfstar.sources.text import read_lines
from halfstar.streaming.sinks import Sink
from halfstar.streaming.sources import read_line_stream
from tests.support import assert_rows_equal, create_dataframe, collect_tuples, build_zip
from tests.test_streaming import delete_last_checkpoint_commit


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def test_file_listing_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 3)
    names = [f"{a}/{b}/{c}.zip" for a in range(8) for b in range(4) for c in range(3)]
    names += ["top.zip", "/".join("abcdefghi") + "/deep.zip"]
    write_files(tmp_path, dict.fromkeys(names, b"12345"))
    (tmp_path / "empty").mkdir()

    files_df = list_files(spark, str(tmp_path)).files
    assert_rows_equal(
        files_df.select("file_name", "length"),
        [(f"file:{tmp_path}/{n}", 5) for n in names],
    )
    files_per_task = Counter(collect_tuples(files_df.select(F.input_file_name())))
    assert max(files_per_task.values()) <= len(names) / 5


def test_classifies_visible_hidden_and_ignored_files(spark, tmp_path):
    visible = ["a", "_day=1/b", "_c=2", "_metadata/d", "x_SUCCESS"]
    hidden = ["_e", ".f", "_g/h", "i/.j/k=1", "i/_metadata", ".l=3"]
    ignored = ["_SUCCESS", ".m.crc", "i/_temporary/n", "o._COPYING_"]
    write_files(tmp_path, {name: name.encode() for name in visible + hidden + ignored})
    file_listing = list_files(spark, f"{tmp_path}/")
    assert (file_listing.files.count(), file_listing.n_hidden) == (
        len(visible + hidden),
        len(hidden),
    )
    assert file_listing.state == list_files(spark, f"file://{tmp_path}").state
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).select("line_text"), zip(visible + hidden)
    )
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/_[eg]").select("line_text"), [("_e",), ("_g/h",)]
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/absent")


def test_repartition_by_size_balances_partitions_and_isolates_large_item(spark):
    sizes = [5000, *(random.Random(n).randint(1, 100) for n in range(300))]
    partitioned_df = repartition_by_size(
        create_dataframe(spark, enumerate(sizes), "piece INT, size BIGINT"),
        "size",
        1000,
    )
    assert_rows_equal(partitioned_df, enumerate(sizes))
    partition_sizes = sorted(
        row[1]
        for row in partitioned_df.groupBy(F.spark_partition_id()).sum("size").collect()
    )
    assert (
        partition_sizes[-1] == 5000
        and partition_sizes[-2] < 1200
        and len(partition_sizes) >= 15
    )


@pytest.fixture
def many_members(monkeypatch):
    """Lower the part size and return enough archive members to span multiple parts."""
    monkeypatch.setattr(archives, "PART_BYTES", 2000)
    monkeypatch.setattr(archives, "DIRECTORY_ENTRY_BYTES", 1)
    members = [
        (f"{n}/ratings.dat", f"line of {n}\n" * (20 + 40 * (n % 7))) for n in range(24)
    ]
    return [
        ("0/ratings.dat", "superseded"),
        *members[1:],
        ("notes.txt", "payload"),
        members[0],
    ]


def test_large_archive_is_split_across_tasks(spark, tmp_path, many_members):
    write_files(
        tmp_path, {"all.zip": build_zip(*many_members, method=zipfile.ZIP_STORED)}
    )
    archives_df = archives.read_archives(spark, str(tmp_path))
    parts = collect_tuples(
        archives.partition_archive_parts(archives_df).select(
            F.spark_partition_id(), "first", "end"
        )
    )
    assert (
        len({partition_id for partition_id, _, _ in parts})
        == spark.sparkContext.defaultParallelism
    )
    assert sorted(n for _, first, end in parts for n in range(first, end)) == list(
        range(26)
    )

    expected = [
        (name, line_number, line)
        for name, content in dict(many_members).items()
        for line_number, line in enumerate(content.splitlines(), 1)
        if name != "notes.txt"
    ]
    assert_rows_equal(
        archives.unpack(archives_df).lines().drop("archive_id", "file_name"), expected
    )


def test_archive_with_any_corrupt_part_is_rejected_and_reported_once(
    spark, tmp_path, many_members
):
    valid_zip = build_zip(*many_members, method=zipfile.ZIP_STORED)
    corrupt_zips = {
        "other member.zip": valid_zip.replace(b"payload", b"PAYLOAD"),
        "two parts.zip": valid_zip.replace(b"of 6\n", b"of ?\n").replace(
            b"of 20\n", b"of ??\n"
        ),
        "no directory.zip": valid_zip[:-100],
    }
    write_files(
        tmp_path, corrupt_zips | {"good.zip": build_zip(("ratings.dat", "kept"))}
    )
    unpacked = archives.unpack(archives.read_archives(spark, str(tmp_path)))
    assert_rows_equal(unpacked.lines().select("line_text"), [("kept",)])
    basename_col = F.url_decode(F.substring_index("file_name", "/", -1))
    assert_rows_equal(unpacked.damaged().select(basename_col), zip(corrupt_zips))


@settings(max_examples=300, deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from([b"a", b"\r", b"\n", b"|", b";", b"\xff", splits.UTF8_MARK])
    ),
    line_end=st.sampled_from([None, b"\n", b"|;", b"||", b"\r\n"]),
    split_bytes=st.integers(1, 9),
    read_bytes=st.integers(1, 5),
)
def test_each_line_is_read_once_for_any_split_size(
    tmp_path_factory, pieces, line_end, split_bytes, read_bytes
):
    content = b"".join(pieces)
    path = tmp_path_factory.getbasetemp() / "_split.dat"
    path.write_bytes(content)
    expected = content.split(line_end) if line_end else content.splitlines()
    if line_end and not expected[-1]:
        expected.pop()
    expected[:1] = [line.removeprefix(splits.UTF8_MARK) for line in expected[:1]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(splits, "READ_BYTES", read_bytes)
        tasks = splits.plan_splits(
            [(path.as_uri(), len(content))], split_bytes, line_end
        )
        chunks = [
            lines for task in tasks for split in task for lines in split.lines(line_end)
        ]
    assert [line for lines in chunks for line in lines] == expected


@pytest.mark.parametrize("line_end", [None, "\n"])
def test_large_hidden_file_is_split_across_tasks_and_matches_visible_file(
    spark, tmp_path, monkeypatch, line_end
):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 4096)
    line_endings = [b"\n", b"\r\n", b"\r", b"\xff\n\n"]
    content = splits.UTF8_MARK + b"".join(
        b"%d::1::3::4%s" % (n, line_endings[n % 4]) for n in range(2000)
    )
    write_files(tmp_path, {"_x.dat": content, "x.dat": content})
    hidden_df, visible_df = (
        read_lines(spark, str(tmp_path / name), line_end).select(F.hex("line_text"))
        for name in ("_x.dat", "x.dat")
    )
    assert_rows_equal(hidden_df, collect_tuples(visible_df))
    assert (
        hidden_df.select(F.spark_partition_id()).distinct().count()
        == 1 + len(content) // 4096
    )


def test_line_stream_matches_batch_read(spark, out, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 16)
    landing_dir, sink = tmp_path / "drops", Sink(out)

    def ingest_and_verify(contents):
        write_files(landing_dir, contents)
        sink.append(
            read_line_stream(sink, str(landing_dir), bytes_per_batch=1), "lines"
        )
        assert_rows_equal(
            sink.read("lines"), collect_tuples(read_lines(spark, str(landing_dir)))
        )

    ingest_and_verify(
        {"a": b"1", "_b": b"twice the same\n" * 2, ".c._COPYING_": b"half a li"}
    )
    delete_last_checkpoint_commit(out.folder)
    (landing_dir / ".c._COPYING_").rename(landing_dir / ".c")
    ingest_and_verify(
        {
            ".c": b"half a line",
            "d": b"2",
            "e": b"3",
            "_late/f.gz": gzip.compress(b"4\n" * 20),
        }
    )
    assert sink.read("lines").count() == 26

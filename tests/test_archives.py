"""Tests for archive and text readers. All archives built here, valid or corrupt, are synthetic."""

import gzip
import io
import re
import zipfile

import pytest

from halfstar.queries.loading import archive_member_lines
from halfstar.sources import archives, uploads
from halfstar.sources.listing import list_files
from halfstar.sources.text import read_lines
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    read_pandas_table,
    build_zip,
)

DATA_MEMBER_PATTERN = re.compile(r"(.*/)?(ratings|movies)\.dat")


def unpack_archives(spark, *contents):
    rows = [
        (archive_id, f"{archive_id}.zip", content)
        for archive_id, content in enumerate(contents)
    ]
    return archives.unpack(create_dataframe(spark, rows, "release_archives"))


def test_lines_match_zipfile_extraction(spark, data_dir, out):
    expected, corrupt_ids = [], []
    for _, archive_id, _, content in read_pandas_table(
        data_dir, "release_archives"
    ).itertuples():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            corrupt_ids.append((archive_id,))
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for name in filter(DATA_MEMBER_PATTERN.fullmatch, archive.namelist()):
            lines = enumerate(archive.read(name).splitlines(), 1)
            expected += [
                (archive_id, name, line_no, line.decode()) for line_no, line in lines
            ]

    assert_rows_equal(archive_member_lines(spark, data_dir, out.folder), expected)
    assert_rows_equal(
        out.current().read("damaged_archives").select("archive_id"), corrupt_ids
    )


def test_handles_mixed_line_endings_and_invalid_utf8(spark):
    content = b"a\r\nb\rc\n\n\xff\x0b\xe2\x80\xa8d\nlast"
    unpacked = unpack_archives(
        spark, build_zip(("ratings.dat", content), ("movies.dat", "\n"))
    )
    expected = ["a", "b", "c", "", "\ufffd\x0b\u2028d", "last"]
    assert_rows_equal(
        unpacked.lines("ratings.dat").select("line_no", "line_text"),
        enumerate(expected, 1),
    )
    assert_rows_equal(
        unpacked.lines("movies.dat").select("line_no", "line_text"), [(1, "")]
    )


def test_selects_members_by_exact_basename_and_keeps_last_duplicate(spark):
    names = [
        "x/ratings.dat",
        "old_ratings.dat",
        "Ratings.dat",
        "ratings.dat/",
        "x/ratings.dat",
    ]
    archive = build_zip(
        *((name, str(n)) for n, name in enumerate(names)), ("movies.dat", "")
    )
    lines_df = (
        unpack_archives(spark, archive).lines().select("member_name", "line_text")
    )
    assert_rows_equal(lines_df, [("x/ratings.dat", "4")])


def test_line_numbers_are_contiguous_across_blocks(spark):
    lines = ["x" * (i % 50) for i in range(20_000)]
    unpacked = unpack_archives(spark, build_zip(("ratings.dat", "\r\n".join(lines))))
    assert unpacked.blocks.count() > 10
    assert_rows_equal(
        unpacked.lines().select("line_no", "line_text"), enumerate(lines, 1)
    )


def test_any_corruption_rejects_entire_archive(spark):
    valid_zip = build_zip(
        ("ratings.dat", "1\n"), ("notes.txt", "payload"), method=zipfile.ZIP_STORED
    )
    unpacked = unpack_archives(
        spark,
        valid_zip,
        valid_zip.replace(b"payload", b"PAYLOAD"),
        valid_zip[:-5],
        b"",
        b"text",
    )
    assert_rows_equal(unpacked.lines().select("archive_id"), [(0,)])
    assert_rows_equal(unpacked.damaged().select("archive_id"), [(1,), (2,), (3,), (4,)])


def test_reads_each_file_in_directory_once_including_empty_files(spark, tmp_path):
    (tmp_path / "day 2").mkdir()
    (tmp_path / "a.zip").write_bytes(build_zip(("ratings.dat", "1")))
    (tmp_path / "day 2" / "\xe9 100%.zip").write_bytes(build_zip(("ratings.dat", "2")))
    (tmp_path / "day 2" / "empty.zip").write_bytes(b"")

    unpacked = archives.unpack(archives.read_archives(spark, str(tmp_path)))
    assert_rows_equal(unpacked.lines().select("line_text"), [("1",), ("2",)])
    assert [
        row.file_name.rpartition("/")[2] for row in unpacked.damaged().collect()
    ] == ["empty.zip"]


def test_reads_hidden_and_oversized_archives(spark, tmp_path, configure):
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    names = ["a.zip", "_b.zip", ".c.zip", "_more/d.zip"]
    (tmp_path / "_more").mkdir()
    (tmp_path / "_SUCCESS").touch()
    for name in names:
        (tmp_path / name).write_bytes(build_zip(("ratings.dat", name)))
    unpacked = archives.unpack(archives.read_archives(spark, str(tmp_path)))
    assert_rows_equal(unpacked.lines().select("line_text"), zip(names))
    assert unpacked.damaged().isEmpty()


def test_decompresses_each_member_once_and_propagates_storage_errors(monkeypatch):
    row = {"zip_bytes": build_zip(("ratings.dat", "1"), ("notes.txt", "2"))}
    opened = []
    original_open = zipfile.ZipFile.open
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: opened.append(args[1]) or original_open(*args),
    )
    assert len(list(archives._read_blocks_or_errors(row, ["ratings.dat"]))) == 1
    assert [member.filename for member in opened] == ["ratings.dat", "notes.txt"]

    def raise_storage_error(*_):
        raise uploads.StorageError("connection lost")

    monkeypatch.setattr(zipfile.ZipFile, "open", raise_storage_error)
    with pytest.raises(uploads.StorageError):
        list(archives._read_blocks_or_errors(row, ["ratings.dat"]))


def test_reads_and_fingerprints_text_files_including_hidden_files(spark, tmp_path):
    (tmp_path / "day" / "_late").mkdir(parents=True)
    (tmp_path / "_SUCCESS").write_text("not data")
    names = ["a.dat", "_b.dat", "day/.c \xe9.dat", "day/_late/d.dat", "_e.dat.gz"]
    fingerprints = set()
    for name in names:
        content = f"{name}\r\n\nend".encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
        fingerprints.add(list_files(spark, str(tmp_path)).state)
    lines_df = read_lines(spark, str(tmp_path)).select("line_text")
    assert_rows_equal(
        lines_df, [(line,) for name in names for line in (name, "", "end")]
    )
    assert (
        len(fingerprints) == len(names)
        and read_lines(spark, str(tmp_path / "_b.dat")).count() == 3
    )


def test_strips_only_leading_bom_from_plain_and_zipped_files(spark, tmp_path):
    content = "\ufefffirst\n\ufeffsecond".encode()
    expected = [("first",), ("\ufeffsecond",)]
    for name in ("plain.dat", "_hidden.dat"):
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).select("line_text"), expected * 2
    )
    unpacked = unpack_archives(spark, build_zip(("ratings.dat", content)))
    assert_rows_equal(unpacked.text_lines("ratings.dat").select("line_text"), expected)

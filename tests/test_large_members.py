"""Tests for parallel decompression of a zip member. All archives, valid or corrupt, are synthetic."""

import random
import zipfile
import zlib
from functools import reduce
from itertools import pairwise
from operator import xor

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.sources import archives, deflate, large_members
from tests.support import assert_rows_equal, collect_tuples, build_zip
from tests.test_spread_reading import write_files


def generate_rating_bytes(n_lines, seed=1, ends=(b"\n",)):
    rng = random.Random(seed)
    return b"".join(
        b"%d::%d::3::%d%s"
        % (n // 20, rng.randrange(9999), rng.randrange(10**9), rng.choice(ends))
        for n in range(n_lines)
    )


def split_numbered_lines(content):
    return [
        (n, line.decode(errors="replace"))
        for n, line in enumerate(content.splitlines(), 1)
    ]


@pytest.fixture
def spread(monkeypatch):
    """Record ``inflate_members`` results, with the large-member threshold lowered to 30 KB."""
    monkeypatch.setattr(archives, "PART_BYTES", 2000)
    monkeypatch.setattr(archives, "LARGE_MEMBER_BYTES", 30_000)
    monkeypatch.setattr(large_members, "STRETCH_BYTES", 20_000)
    results = []

    def inflate_and_record(members):
        results.append(large_members.inflate_members(members))
        return results[-1]

    monkeypatch.setattr(archives, "inflate_members", inflate_and_record)
    return results


@pytest.mark.parametrize("level, memory", [(1, 1), (6, 3), (9, 8)])
def test_stream_decompresses_from_unaligned_blocks_with_chained_windows(level, memory):
    random_bytes = random.Random(1).randbytes(70_000)
    content = (
        generate_rating_bytes(30_000)
        + random_bytes
        + b"x" * 3_000_000
        + generate_rating_bytes(30_000, seed=2)
    )
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS, memLevel=memory)
    compressed = compressor.compress(content) + compressor.flush()
    stream = deflate.DeflatedStream(
        pa.BufferReader(b"head" + compressed + b"tail"), 4, len(compressed)
    )
    n_bits = 8 * len(compressed)
    bit_offsets = sorted(
        {0, n_bits, *(stream.next_block(n, n_bits) for n in range(0, n_bits, 80_000))}
    )
    assert len({bit_offset % 8 for bit_offset in bit_offsets}) >= (
        8 if memory < 8 else 5
    )

    position, window = 0, deflate.placeholder_window()
    for start, end in pairwise(bit_offsets):
        assert content.startswith(next(stream.read_on(start, window)), position)
        size, last_window = stream.outline(start, end)
        position = position + size
        window = deflate.follow(window, last_window)
    assert position == len(content)


@settings(max_examples=300, deadline=None)
@given(
    stretches=st.lists(st.text("a\r\n", max_size=6).map(str.encode), min_size=1),
    chunk_bytes=st.integers(1, 7),
)
def test_split_readers_reconstruct_lines_and_checksum(stretches, chunk_bytes):
    content = b"".join(stretches)
    split_texts = []
    crc_contributions = []
    for index, split in enumerate(stretches):
        remaining = b"".join(stretches[index:])
        chunks = (
            remaining[offset : offset + chunk_bytes]
            for offset in range(0, len(remaining), chunk_bytes)
        )
        reader = large_members._SplitLineReader(chunks, len(split), index == 0)
        split_texts.append(reader.read())
        crc_contributions.append(
            deflate.crc_contribution(reader.crc, len(remaining) - len(split))
        )
    assert [
        line for text in split_texts for line in text.splitlines()
    ] == content.splitlines()
    assert reduce(xor, crc_contributions) == zlib.crc32(content)


@pytest.mark.parametrize(
    "method, fan_out", [(zipfile.ZIP_DEFLATED, 3), (zipfile.ZIP_STORED, 256)]
)
def test_large_member_is_split_across_all_tasks(
    spark, tmp_path, spread, monkeypatch, method, fan_out
):
    monkeypatch.setattr(large_members, "FAN_OUT", fan_out)
    line_endings = (b"\n", b"\r\n", b"\r", b"\xff\n\n", "é😀\n".encode())
    long_line = generate_rating_bytes(8000, ends=(b" ",))
    content = (
        generate_rating_bytes(20_000, ends=line_endings)
        + long_line
        + generate_rating_bytes(9000)
        + b"no line end"
    )
    members = [
        ("r/ratings.dat", generate_rating_bytes(5000, seed=2)),
        ("movies.dat", "1::Title (1999)::Saga\n"),
        ("r/ratings.dat", content),
        ("tags.dat", generate_rating_bytes(5000, seed=3)),
    ]
    write_files(tmp_path, {"release.zip": build_zip(*members, method=method)})

    unpacked = archives.unpack(archives.read_archives(spark, str(tmp_path)))
    lines = collect_tuples(unpacked.lines().select("line_no", "line_text"))
    assert sorted(lines) == sorted(
        [*split_numbered_lines(content), (1, "1::Title (1999)::Saga")]
    )
    assert unpacked.damaged().isEmpty() and spread[0].unconfirmed.isEmpty()
    output_files = [
        path for path in spread[0].blocks.inputFiles() if has_text(spark, path)
    ]
    assert len(output_files) >= spark.sparkContext.defaultParallelism


def has_text(spark, path):
    return not spark.read.schema("text STRING").parquet(path).dropna().isEmpty()


def test_archive_is_rejected_for_corruption_but_not_false_block_boundary(
    spark, tmp_path, spread, monkeypatch
):
    monkeypatch.setattr(deflate, "TRIAL_BYTES", 1000)
    content = generate_rating_bytes(12_000)
    valid_zip = build_zip(
        ("movies.dat", "withdrawn"), ("ratings.dat", content), ("notes.txt", "n")
    )
    checksum, bad_checksum = (
        zlib.crc32(text).to_bytes(4, "little") for text in (content, b"other")
    )
    corrupt_archives = {
        "flipped.zip": valid_zip[:50_000]
        + bytes([valid_zip[50_000] ^ 4])
        + valid_zip[50_001:],
        "zeroed.zip": valid_zip[:30_000] + bytes(40_000) + valid_zip[70_000:],
        "checksum.zip": valid_zip.replace(checksum, bad_checksum),
        "small_member.zip": valid_zip.replace(
            zlib.crc32(b"n").to_bytes(4, "little"), bad_checksum
        ),
    }
    write_files(tmp_path, corrupt_archives)
    # Level 0 stores input verbatim, so a short trial decode mistakes nested blocks for the member's.
    nested_stream = zlib.compress(content)
    with zipfile.ZipFile(tmp_path / "nested.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("ratings.dat", nested_stream, compresslevel=0)

    unpacked = archives.unpack(archives.read_archives(spark, str(tmp_path)))
    basename = F.substring_index("file_name", "/", -1)
    assert sorted(
        collect_tuples(unpacked.lines().select("line_no", "line_text"))
    ) == split_numbered_lines(nested_stream)
    assert_rows_equal(unpacked.damaged().select(basename), zip(corrupt_archives))
    expected_unconfirmed = ["flipped.zip", "zeroed.zip", "checksum.zip", "nested.zip"]
    assert_rows_equal(spread[0].unconfirmed.select(basename), zip(expected_unconfirmed))

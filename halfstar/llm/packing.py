"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g free tokens. Each piece goes into the sequence that
minimises the sum of all N(g)^2, which favours exact fits and keeps a range of gap sizes available
(Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). Pieces are placed longest
first, and a new sequence is opened only when no open sequence has room.

Pieces are hash-partitioned into shards of bounded size with the same length distribution, and only
their lengths are passed to the packing step.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.llm import arrays
from halfstar.llm.frames import (
    left_join_as_struct,
    run_kernel,
    unused_column_name,
    flatten_struct,
    workspace,
)
from halfstar.llm.tokens import TOKEN, Encoder
from halfstar.operators.ranking import with_row_number
from halfstar.plans.scratch import save_scratch

SEQUENCE_LENGTH = 2048

_PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields a single one-token piece.
    Every row yields its own pieces, including duplicates and rows with a null ``doc_id``. The
    ``keep`` columns are copied to each piece.
    """
    kernel = partial(
        _split_into_pieces, encoder=encoder, capacity=capacity, end_id=end_id
    )
    texts = docs.select("doc_id", *keep, F.make_valid_utf8("text").alias("text"))
    keep_fields = (f"`{name}` {dtype}" for name, dtype in texts.dtypes[1:-1])
    return run_kernel(texts, kernel, ", ".join([_PIECE, *keep_fields]))


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_size: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` based on its ``length``.

    The pieces of a sequence are contiguous, starting at offset 0. Sequence ids are unique but not
    consecutive. A length that is null, below 1 or above ``capacity`` fails the data check.
    """
    row_id_col = unused_column_name(pieces, "row")
    placement_col = unused_column_name(pieces, "place")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        row_ids = shard["row"].to_numpy()
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        return pa.table(
            {"row": row_ids, "sequence_id": row_ids[bin_ids], "offset": offsets}
        )

    with workspace(pieces.sparkSession):
        numbered = pieces.withColumn(row_id_col, F.monotonically_increasing_id())
        stored = save_scratch(
            numbered, n_fit=F.count_if(F.col("length").between(1, capacity))
        )
        check(
            stored.measures["n_fit"] == stored.count,
            f"lengths must be from 1 to {capacity}",
        )
        shard = F.pmod(
            F.xxhash64(row_id_col), max(math.ceil(stored.count / shard_size), 1)
        )
        lengths = stored.rows.select(
            shard.alias("shard"),
            F.col(row_id_col).alias("row"),
            F.col("length").cast("long"),
        )
        schema = "row BIGINT, sequence_id BIGINT, offset BIGINT"
        placements = save_scratch(
            lengths.groupBy("shard").applyInArrow(pack_shard, schema)
        )
        joined = left_join_as_struct(
            stored.keep().rows,
            placements.keep().rows,
            placement_col,
            row=F.col(row_id_col),
        )
    return flatten_struct(joined, placement_col, ["sequence_id", "offset"]).drop(
        row_id_col
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return ``ids``, ``length``, ``doc_ids`` and piece ``offsets`` for each ``sequence_id``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts)
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    lineage_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return grouped.select("sequence_id", ids.alias("ids"), "length", *lineage_cols)


def build_ordered_sequences(packed: DataFrame, order: str) -> DataFrame:
    """Build sequences sorted by a zero-based ``step``, ranked by their first piece's ``order``.

    The first piece is the longest, so it is the most representative of its sequence.
    """
    first_pieces = packed.filter("offset = 0").select(order, "sequence_id")
    steps = with_row_number(first_pieces, first_pieces.columns, "step", start=0).drop(
        order
    )
    renumbered = packed.join(steps, "sequence_id").withColumn(
        "sequence_id", F.col("step")
    )
    sequences = build_sequences(renumbered.repartitionByRange("sequence_id"))
    return sequences.withColumnRenamed("sequence_id", "step").sortWithinPartitions(
        "step"
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin id and offset within the bin.

    A bin's id is the index of its first item. Ties are broken in favour of the fullest bin.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths.tolist()):
        new_gaps = np.flatnonzero(gap_counts[length:])
        if len(new_gaps):
            cost_delta = (
                2 * (gap_counts[new_gaps] - gap_counts[new_gaps + length])
                + 1
                + (new_gaps > 0)
            )
            gap = int(new_gaps[cost_delta.argmin()]) + length
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bin_id = capacity, item
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bin_ids[item], offsets[item] = bin_id, capacity - gap
    return bin_ids, offsets


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[tuple]:
    for batch in arrays.slice_by_text_bytes(batches, 2 * arrays.SLICE_BYTES):
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(TOKEN), np.cumsum(counts), end_id)
        counts = counts + 1
        n_pieces = -(-counts // capacity)
        row_indices = arrays.counts_to_group_ids(n_pieces)
        piece_indices = arrays.concat_ranges(0, n_pieces)
        lengths = np.minimum(counts[row_indices] - piece_indices * capacity, capacity)
        pieces = arrays.to_binary_array(ids, lengths)
        doc_ids, *keep_cols = batch.drop_columns("text").take(row_indices).columns
        yield doc_ids, piece_indices, piece_indices * capacity, lengths, pieces, *keep_cols

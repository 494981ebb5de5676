"""Longest previous factor (LPF): the longest prefix each suffix shares with an earlier suffix.

The longest common prefix (LCP) intervals of a suffix array are nested. Among an interval's
children, the one with the earliest suffix wins, and the earliest suffix of every other child gets
the interval's depth as its longest match. Blocks of the array are processed independently. Only the
few suffixes that could have a longer match outside their block are carried into the next round,
which uses wider blocks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays
from halfstar.llm.frames import repartition_groups_round_robin, run_kernel
from halfstar.plans.joins import union_all
from halfstar.plans.scratch import materialize

BLOCKS_PER_MERGE = 256

_MATCH = (
    "rank BIGINT, n_matched INT, partner BIGINT, is_open BOOLEAN, shared INT, source {}"
)


def longest_previous_factors(suffixes: DataFrame, n_ranks: int) -> DataFrame:
    """Return each suffix's ``rank``, ``source``, LPF length ``n_matched`` and ``partner`` rank.

    ``suffixes`` has one row per distinct suffix: its ``rank`` (below ``n_ranks``), its LCP length
    with the previous suffix (``shared``), and a ``source`` struct that orders suffixes by first
    occurrence. The ``partner`` is the earlier suffix that gives the longest match.
    """
    schema = _MATCH.format(suffixes.schema["source"].dataType.simpleString())
    resolved, block_size = [], math.isqrt(n_ranks) + 1
    while True:
        is_last = block_size >= n_ranks
        blocks = suffixes.select(
            "rank", "shared", "source", F.expr(f"rank DIV {block_size} AS block")
        )
        kernel = partial(_match_blocks, is_last=is_last)
        matches = materialize(
            run_kernel(repartition_groups_round_robin(blocks, "block"), kernel, schema)
        )
        resolved.append(matches.filter("NOT is_open").drop("is_open", "shared"))
        if is_last:
            return union_all(resolved)
        suffixes = matches.filter("is_open")
        block_size = block_size * BLOCKS_PER_MERGE


def _match_blocks(batches: Iterator[pa.RecordBatch], is_last: bool) -> Iterator[list]:
    for batch in filter(len, arrays.rebatch_by_key(batches, "block")):
        batch = batch.sort_by("rank")
        ranks = batch["rank"].to_numpy()
        lcps = batch["shared"].to_numpy()
        fields = (
            field.cast(pa.int64()).fill_null(0) for field in batch["source"].flatten()
        )
        source_ranks = np.lexsort(
            [field.to_numpy() for field in fields][::-1]
        ).argsort()
        starts, counts = arrays.find_runs(batch["block"].to_numpy())
        block_lcps = lcps.copy()
        block_lcps[starts] = 0
        n_matched, partners = _run_interval_tournament(
            source_ranks.tolist(), block_lcps.tolist()
        )

        is_open = np.zeros(len(batch), bool)
        next_lcps = np.zeros(len(batch), np.int64)
        if not is_last:
            for start, end in zip(starts, starts + counts):
                is_open[start:end] = (
                    _max_lcp_outside_block(lcps[start:end]) > n_matched[start:end]
                )
            # A block's last suffix is always open (unresolved), so the ranges that end at open
            # suffixes cover every LCP value.
            next_lcps[is_open] = np.minimum.reduceat(
                lcps, np.flatnonzero(np.roll(is_open, 1))
            )
        yield ranks, n_matched, ranks[partners], is_open, next_lcps, batch["source"]


def _run_interval_tournament(
    source_ranks: list[int], lcps: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse LCP intervals bottom-up and return each suffix's match length and partner index."""
    depths = [0] * len(source_ranks)
    partners = list(range(len(source_ranks)))
    stack = []
    for winner, next_lcp in enumerate([*lcps[1:], 0]):
        while stack and stack[-1][0] >= next_lcp:
            depth, loser = stack.pop()
            if source_ranks[loser] < source_ranks[winner]:
                winner, loser = loser, winner
            depths[loser], partners[loser] = depth, winner
        if next_lcp:
            stack.append((next_lcp, winner))
    return np.array(depths), np.array(partners)


def _max_lcp_outside_block(lcps: np.ndarray) -> np.ndarray:
    """Return an upper bound on each suffix's LCP with any suffix outside its block."""
    successor_lcps = np.append(lcps[1:], np.iinfo(np.int32).max)
    return np.maximum(
        np.minimum.accumulate(lcps), np.minimum.accumulate(successor_lcps[::-1])[::-1]
    )

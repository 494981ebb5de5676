"""Deduplicate runs of lines with a suffix array over line ids, keeping the first occurrence.

1. Identical lines get the same id. A unique line ends every match, so only the spans of duplicated
   lines between unique lines are indexed.
2. Prefix doubling ranks the suffixes of all spans by their first 1, 2, 4, ... lines, until an
   iteration changes no ranks (Manber and Myers, 1993). A rank is the number of smaller suffixes,
   so a span that has been compared in full keeps its ranks and drops out of later iterations.
3. The ranks from each iteration give the longest common prefix (LCP) of adjacent suffixes in the
   array, computed from coarse to fine.
4. The LCP values form nested intervals, which give each suffix its longest match with an earlier
   one. Matches not contained in any other are the maximal runs, which are removed.

No step collects all occurrences of a line or run into a single task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import (
    DocumentKey,
    doc_id_sort_key,
    unused_column_name,
    flatten_struct,
    workspace,
)
from halfstar.llm.previous_factors import longest_previous_factors
from halfstar.llm.texts import WORD_PATTERN
from halfstar.plans.joins import lookup, union_all
from halfstar.plans.scratch import Scratch, materialize, save_scratch, scratch_scope

# The LCP is computed in blocks whose size shrinks by this many doubling levels on each pass.
LEVELS_PER_PROBE = 5


def find_repeated_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Find the maximal runs that ``remove_repeated_lines`` deletes, and their first occurrences.

    A run is maximal if it also starts at an earlier position, but would not if extended by one line
    at either end. Returns ``doc_id``, ``position``, ``n_lines``, ``source_id`` and
    ``source_position``. Positions are zero-based and count only non-blank lines. Runs may overlap.
    """
    with workspace(docs.sparkSession):
        runs, suffix_array = _find_maximal_runs(docs, DocumentKey.of(docs), min_lines)
        origins = suffix_array.withColumnRenamed("rank", "origin")
        resolved = []
        is_first = F.col("n_matched") < F.col("n_lines")
        while True:
            joined = save_scratch(
                lookup(runs, origins, "origin"), n_first=F.count_if(is_first)
            )
            resolved.append(joined.rows.filter(is_first))
            if joined.measures["n_first"] == joined.count:
                break
            unresolved = joined.rows.filter(~is_first).withColumn(
                "origin", F.col("partner")
            )
            runs = unresolved.select(*runs.columns)
        source_cols = "source.doc_id AS source_id", "source.position AS source_position"
        result = union_all(resolved).selectExpr(
            "doc_id", "position", "n_lines", *source_cols
        )
        return save_scratch(result).keep().rows


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove every run of ``min_lines`` or more lines that also starts at an earlier position.

    By default this removes every later occurrence of a line, regardless of its length or context.
    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the document. Different
    texts with the same id are ordered by SHA-256. Lines are split on line feeds and compared
    exactly. Blank lines are kept, and neither match nor interrupt a run.

    Adds ``n_lines`` (non-blank), ``n_removed``, ``kept_text`` (empty for a null text), and
    ``n_runs`` and ``longest_run``, which summarize the document's runs from ``find_repeated_runs``.
    Duplicate rows are treated as one document and all get the same result.
    """
    key = DocumentKey.of(docs)
    struct_name = unused_column_name(docs, "found")
    with workspace(docs.sparkSession):
        runs, _ = _find_maximal_runs(docs, key, min_lines)
        positions = F.expr(
            "sequence(greatest(position, covered), position + n_lines - 1)"
        )
        removals = runs.groupBy("key").agg(
            F.flatten(F.collect_list(positions)).alias("positions"),
            F.count("*").alias("n_runs"),
            F.max("n_lines").cast("long").alias("longest_run"),
        )
        docs = key.attach(docs, save_scratch(removals).keep().rows, struct_name)

    struct = F.col(struct_name)
    summary = {name: F.zeroifnull(struct[name]) for name in ("n_runs", "longest_run")}
    positions = F.coalesce(struct["positions"], F.array().cast("ARRAY<INT>"))
    docs = _with_struct_evaluated_once(
        docs, struct_name, lines=_split_lines(), positions=positions, **summary
    )
    indices = F.sequence(F.lit(0), F.size(struct["lines"]) - 1)
    non_blank_indices = F.filter(indices, lambda i: _is_non_blank(struct["lines"][i]))
    docs = _with_struct_evaluated_once(
        docs,
        struct_name,
        lines=struct["lines"],
        positions=positions,
        filled=non_blank_indices,
        **summary,
    )
    removed_indices = F.transform(
        struct["positions"], lambda position: struct["filled"][position]
    )
    kept_lines = F.transform(
        F.array_except(indices, removed_indices), lambda i: struct["lines"][i]
    )
    result = F.struct(
        F.size(struct["filled"]).cast("long").alias("n_lines"),
        F.size(struct["positions"]).cast("long").alias("n_removed"),
        F.array_join(kept_lines, "\n").alias("kept_text"),
        *(value.alias(name) for name, value in summary.items()),
    )
    return flatten_struct(docs.withColumn(struct_name, result), struct_name)


def _with_struct_evaluated_once(
    rows: DataFrame, name: str, **fields: Column
) -> DataFrame:
    """Add a struct evaluated once per row. Catalyst could inline a plain column into a lambda."""
    struct = F.struct(*(value.alias(field) for field, value in fields.items()))
    return rows.withColumn(name, F.explode_outer(F.array(struct)))


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _find_maximal_runs(
    docs: DataFrame, key: DocumentKey, min_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Return the maximal runs, and the suffix array with its ``longest_previous_factors``.

    For each run, ``origin`` is the rank of an earlier suffix that starts with it, and ``covered``
    is the furthest end position of the preceding runs in its document.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    suffixes, n_levels = rank_suffixes(_find_candidate_spans(docs, key, min_lines))
    suffix_array = save_scratch(
        build_suffix_array(suffixes, n_levels), n_ranks=F.sum("count")
    )
    factors = longest_previous_factors(
        suffix_array.rows, suffix_array.measures["n_ranks"] or 0
    )
    # Every later occurrence of a suffix matches the first occurrence in full.
    is_first = "key = source.key AND position = source.position"
    matches = lookup(suffixes, factors.hint("merge"), "rank").selectExpr(
        "key",
        "doc_id",
        "position",
        f"if({is_first}, n_matched, length) AS n_lines",
        f"if({is_first}, partner, rank) AS origin",
    )
    end = F.col("position") + F.col("n_lines")
    preceding = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    long_matches = matches.filter(F.col("n_lines") >= min_lines)
    runs = long_matches.withColumn("covered", F.zeroifnull(F.max(end).over(preceding)))
    return runs.filter(end > F.col("covered")), factors


def _find_candidate_spans(
    docs: DataFrame, key: DocumentKey, min_lines: int
) -> DataFrame:
    """Return the lines in spans of ``min_lines`` or more duplicated lines, with their ``line_id``.

    ``length`` is the number of lines from each line to the end of its span, and ``extent`` is the
    length of the whole span. Lines are compared by the first 128 bits of their SHA-256.
    """
    line_hashes = F.transform(
        F.filter(_split_lines(), _is_non_blank),
        lambda line: F.unhex(F.left(F.sha2(line, 256), F.lit(32))),
    )
    documents = key.texts(docs, "doc_id").select(
        "key", "doc_id", line_hashes.alias("ids")
    )
    if not key.is_unique:
        documents = documents.distinct()
    exploded = F.posexplode_outer("ids").alias("position", "digest")
    lines = materialize(
        documents.select("key", "doc_id", exploded).filter("position IS NOT NULL")
    )
    duplicates = lines.groupBy("digest").count().filter("count > 1")
    duplicates = materialize(
        duplicates.selectExpr("digest", "monotonically_increasing_id() line_id")
    )
    span_id = F.col("position") - F.row_number().over(
        Window.partitionBy("key").orderBy("position")
    )
    span_window = Window.partitionBy("key", "stretch")
    return materialize(
        lines.join(duplicates, "digest")
        .drop("digest")
        .withColumn("stretch", span_id)
        .withColumn(
            "length", F.max("position").over(span_window) - F.col("position") + 1
        )
        .withColumn("extent", F.count("*").over(span_window))
        .filter(F.col("extent") >= min_lines)
        .drop("stretch")
    )


def rank_suffixes(lines: DataFrame) -> tuple[DataFrame, int]:
    """Rank the suffix of ``length`` lines that starts at each ``key`` and ``position``.

    Adds ``rank``, the number of smaller suffixes, and ``ranks``, where element j is the rank of the
    suffix's first 2^j lines. Also returns the maximum length of ``ranks``.
    """
    unranked = lines.withColumns(
        {"rank": F.lit(0), "ranks": F.array().cast("ARRAY<BIGINT>")}
    )
    # Cumulative sums over ranks are computed per block, using about sqrt(n) blocks of sqrt(n) ranks.
    block_width = math.isqrt(lines.count()) + 1
    finished = []
    depth = 1
    with scratch_scope():
        ranked = _refine_ranks(
            unranked.withColumnRenamed("line_id", "ahead"), depth, block_width
        )
        while depth < ranked.measures["longest"] and (
            depth == 1 or ranked.measures["n_moved"]
        ):
            finished.append(ranked.rows.filter(F.col("extent") < depth))
            active, depth = ranked.rows.filter(F.col("extent") >= depth), 2 * depth
            ranked = _refine_ranks(active.drop("moved"), depth, block_width)
        suffixes = union_all([*finished, ranked.rows]).drop("extent", "moved", "ahead")
        return save_scratch(suffixes).keep().rows, depth.bit_length()


def _refine_ranks(suffixes: DataFrame, depth: int, block_width: int) -> Scratch:
    """Break ties in ``rank`` by ``ahead``, which ranks suffixes by their first ``depth`` lines.
    Then set ``ahead`` to the new rank of the suffix that starts ``depth`` lines later.
    """

    def count_preceding(*partition_cols: str, order_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_by)
        ) - F.col("count")

    block = F.expr(f"ahead DIV {block_width} AS block")
    blocks = suffixes.groupBy("rank", block).count()
    blocks = blocks.select(
        "rank", "block", count_preceding("rank", order_by="block").alias("below")
    )
    rank_offset = F.col("below") + count_preceding("rank", "block", order_by="ahead")
    rank_updates = (
        suffixes.groupBy("rank", block, "ahead")
        .count()
        .join(blocks.hint("merge"), ["rank", "block"])
        .select("rank", "ahead", rank_offset.alias("moved"))
    )
    lead_rank = F.lead("rank", depth).over(
        Window.partitionBy("key").orderBy("position")
    )
    ranked = (
        lookup(suffixes, rank_updates.hint("merge"), ["rank", "ahead"])
        .withColumn("rank", F.col("rank") + F.col("moved"))
        .withColumn("ranks", F.array_append("ranks", F.col("rank")))
        .withColumn("ahead", F.when(F.col("length") > depth, lead_rank).otherwise(-1))
    )
    n_changed = F.count_if(F.col("moved") > 0)
    max_length = F.zeroifnull(F.max("length"))
    return save_scratch(ranked, n_moved=n_changed, longest=max_length)


def build_suffix_array(suffixes: DataFrame, n_levels: int) -> DataFrame:
    """Return one row per ``rank`` with its ``length``, first occurrence (``source``), ``count``,
    and LCP with the preceding suffix (``shared``), measured in lines."""
    entries = materialize(
        suffixes.groupBy("rank", "length").agg(
            F.min(doc_id_sort_key("key", "position")).alias("source"),
            F.count("*").alias("count"),
            F.min("ranks").alias("ranks"),
        )
    )
    previous = entries.selectExpr(
        "rank + count AS rank", "source AS other", "ranks AS other_ranks"
    )
    n_equal = (
        "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same))"
    )
    highest_bit = F.expr(f"if(other IS NULL, 0, shiftleft(1, {n_equal}) DIV 2)").cast(
        "int"
    )
    pairs = entries.join(previous, "rank", "left").withColumn("shared", highest_bit)
    pairs = materialize(pairs.drop("ranks", "other_ranks"))

    # Comparing adjacent suffixes' ranks gives the highest bit of the LCP, which is exact for 0 and 1.
    pairs_to_extend = pairs.filter("shared > 1")
    for level in reversed(range(0, n_levels - 1, LEVELS_PER_PROBE)):
        pairs_to_extend = _extend_lcp(pairs_to_extend, suffixes, level)
    return pairs.filter("shared <= 1").unionByName(pairs_to_extend).drop("other")


def _extend_lcp(pairs: DataFrame, suffixes: DataFrame, level: int) -> DataFrame:
    """Extend the LCP in ``shared`` by the next blocks of 2^level lines equal in both suffixes."""
    block_size = 1 << level
    ranks = suffixes.filter(F.col("length") >= block_size)
    ranks = ranks.select("key", "position", F.col("ranks")[level]).hint("merge")
    probe_range = F.least("shared", F.lit(block_size << LEVELS_PER_PROBE))
    offsets = F.sequence("shared", F.col("shared") + probe_range - 1, F.lit(block_size))
    probes = pairs.withColumn("offset", F.explode(offsets))
    for side in ("source", "other"):
        join_keys = {
            "key": F.col(side)["key"],
            "position": F.col(side)["position"] + F.col("offset"),
        }
        probes = probes.withColumns(join_keys).join(
            ranks.toDF(*join_keys, f"{side}_rank"), list(join_keys), "left"
        )
    mismatches = probes.filter("(source_rank = other_rank) IS NOT true")
    return mismatches.groupBy(*pairs.drop("shared").columns).agg(
        F.min("offset").alias("shared")
    )

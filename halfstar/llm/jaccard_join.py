"""Exact Jaccard similarity self-join on word shingles, for clustering near duplicates.

Documents with identical shingle sets are deduplicated to one representative. Representatives that
share one of their ``signatures`` form a bucket, and candidate pairs from the buckets are verified
against their full sets.

Buckets are never expanded to all pairs. Each bucket first compares its most typical member, the
pivot, with the others, which connects a cluster of near duplicates of any size. Buckets that still
span several connected components continue with a growing number of pivots from outside their
largest component, skipping pairs that are already connected. Every pair is therefore verified,
pruned by a bound, or already connected.

Two large components may be similar without any pair reaching the threshold. A pivot is therefore
compared with a large component through its consensus set, the tokens that most members have. Its
overlap with a member is at most its overlap with the consensus set plus the member's tokens outside
that set, so a single comparison can prune a whole component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm import arrays, shingles
from halfstar.llm.frames import DocumentKey, doc_id_sort_key, run_kernel, workspace
from halfstar.llm.signatures import PrefixScheme
from halfstar.llm.texts import Texts
from halfstar.operators.graph import connected_components
from halfstar.operators.ranking import top_k_per_group
from halfstar.plans.joins import lookup, union_all
from halfstar.plans.scratch import Scratch, materialize, save_scratch, scratch_scope

PIVOT_GROWTH = 32
# Prune by consensus set when a bucket has this many members both inside and outside a component.
LARGE_GROUP = 8
TOKENS_AT_ONCE = 1 << 17

_SET = "key BIGINT, size BIGINT, typicality FLOAT, tokens ARRAY<BIGINT>, classes BINARY"
_POSTING = "signature BIGINT, key BIGINT, size BIGINT, reach BIGINT, typicality FLOAT"
_MEMBER = ("signature", "key", "size", "reach")
_GROUP = ["signature", "root"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets reach a Jaccard similarity ``threshold``.

    A-Z are lowercased, and a text shorter than ``width`` words is a single shingle. A text that is
    null or has no words has an empty set and matches nothing. Duplicate rows match each other, and
    a null ``doc_id`` sorts last. ``class_limits`` are the frequency thresholds at which tokens are
    indexed in pairs and in triples; they affect only performance.
    """

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (64, 4096)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and connected component, given as
        ``component_id`` (the component's smallest ``doc_id``) and ``component_size``.
        """
        with workspace(docs.sparkSession):
            members = self._members(docs, DocumentKey.of(docs)).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "component_size",
            )
            return save_scratch(members).keep().rows

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one unchanged row per connected component: the one with the smallest ``doc_id``."""
        key = DocumentKey.of(docs)
        with workspace(docs.sparkSession):
            canonical_keys = (
                self._members(docs, key).filter("key = first.key").select("key")
            )
            return key.choose(docs, save_scratch(canonical_keys).keep().rows)

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

        The first DataFrame has ``left_id``, ``right_id`` and ``similarity``, where each set is
        identified by its smallest ``doc_id``. The second maps every ``doc_id`` to that ``set_id``.
        The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
        ``components`` where possible.
        """
        with workspace(docs.sparkSession):
            documents, sets = self._sets(docs, DocumentKey.of(docs))
            edges, _ = self._search(sets, skip_connected=False)
            set_ids = (
                documents.filter("key = first.key").select("key", "doc_id").distinct()
            )
            edges_with_ids = lookup(edges, set_ids.toDF("a", "a_id"), "a")
            edges_with_ids = lookup(edges_with_ids, set_ids.toDF("b", "b_id"), "b")
            pairs = edges_with_ids.selectExpr(
                "least(a_id, b_id) AS left_id",
                "if(a_id <=> least(a_id, b_id), b_id, a_id) AS right_id",
                "similarity",
            )
            membership = documents.selectExpr("doc_id", "first.doc_id AS set_id")
            return (
                save_scratch(pairs.distinct()).keep().rows,
                save_scratch(membership).keep().rows,
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check if two sets sharing ``overlap`` tokens meet the threshold, using integer math."""
        union = size + other_size - overlap
        return overlap * self._ratio.denominator >= union * self._ratio.numerator

    def _members(self, docs: DataFrame, key: DocumentKey) -> DataFrame:
        """Return every row with its component's size and canonical document (``first``)."""
        documents, sets = self._sets(docs, key)
        _, roots = self._search(sets, skip_connected=True)
        documents = documents.withColumn("set", F.col("first.key"))
        with_roots = materialize(_with_root(documents, roots, "set"))
        component_stats = with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("component_size")
        )
        return lookup(with_roots.drop("first"), component_stats, "root")

    def _sets(self, docs: DataFrame, key: DocumentKey) -> tuple[DataFrame, DataFrame]:
        """Return every row with its set's representative (``first``), and the deduplicated sets.

        Sets list only tokens that also occur elsewhere, since no others can add to an overlap.
        """
        texts = key.texts(docs, "doc_id")
        dedup_key = F.when(F.col("size") > 0, F.col("digest")).otherwise(
            F.unhex(F.hex("key"))
        )
        profiles = shingles.build_set_profiles(texts, self.width).withColumn(
            "digest", dedup_key
        )
        profiles = save_scratch(profiles, n_tokens=F.sum("size"))
        first_docs = profiles.rows.groupBy("digest").agg(
            F.min(doc_id_sort_key("key")).alias("first")
        )
        with_first = profiles.rows.join(materialize(first_docs), "digest", "left")
        documents = materialize(with_first.drop("digest"))

        representatives = (
            documents.filter("key = first.key").select("key", "size").distinct()
        )
        tokens = shingles.find_shared_tokens(
            texts, self.width, profiles.measures["n_tokens"] or 0
        )
        by_set = (
            tokens.repartition("key")
            .join(representatives, "key")
            .sortWithinPartitions("key")
        )
        kernel = partial(
            _prepare_sets, scheme=PrefixScheme(self._ratio, self.class_limits)
        )
        return documents, materialize(run_kernel(by_set, kernel, _SET))

    def _search(
        self, sets: DataFrame, skip_connected: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return verified edges ``(a, b, similarity)`` and the ``root`` of each connected ``node``.

        If ``skip_connected`` is false, all edges are returned and the roots are empty.
        """
        kernel = partial(
            _generate_signatures, scheme=PrefixScheme(self._ratio, self.class_limits)
        )
        postings = save_scratch(run_kernel(sets, kernel, _POSTING))
        members = save_scratch(self._with_typical_pivots(postings.rows))
        postings.discard()
        candidates = remaining = members.rows.filter("key != pivot.key")
        roots = sets.selectExpr("key AS node", "key AS root").limit(0)
        edge_dfs, n_pivots = [], 1
        while members.count or not edge_dfs:
            edges = self._verify(candidates, sets)
            edge_dfs.append(edges.rows)
            if skip_connected and edges.count:
                roots = _merge_components(roots, edges.rows)
            if members.measures.get("n_waiting") == 0:
                break
            n_pivots *= PIVOT_GROWTH
            previous_members = members
            members = _with_outside_pivots(remaining, roots, n_pivots)
            previous_members.discard()
            remaining = members.rows.filter("NOT is_pivot")
            candidates = self._candidates(members, sets)
        return union_all(edge_dfs), roots

    def _candidates(self, members: Scratch, sets: DataFrame) -> DataFrame:
        """Pair each member with every viable ``pivot`` from another component in its bucket."""

        def join_pivots(rows: DataFrame) -> DataFrame:
            pivots = members.rows.filter("is_pivot").selectExpr(
                "signature", "struct(*) AS pivot"
            )
            return rows.join(pivots, "signature").filter("root != pivot.root")

        if not members.measures["n_contested"]:
            return join_pivots(members.rows)
        group_sizes = members.rows.filter("is_contested").groupBy(*_GROUP).count()
        large_groups = materialize(
            group_sizes.filter(F.col("count") >= LARGE_GROUP).drop("count")
        )
        group_members = lookup(members.rows, large_groups, _GROUP, "left_semi")
        consensus = materialize(
            _build_consensus_sets(group_members.select("key", "root").distinct(), sets)
        )
        group_pivots = join_pivots(large_groups).withColumn("key", F.col("pivot.key"))
        pairs = (
            group_members.select("key", "root")
            .union(group_pivots.select("key", "root"))
            .distinct()
        )
        # A match requires an overlap of at least ratio / (1 + ratio) of the combined set sizes.
        numer = self._ratio.numerator
        denom = self._ratio.numerator + self._ratio.denominator
        bounds = materialize(
            _overlaps(pairs.toDF("a", "b"), sets, consensus).selectExpr(
                "a AS key",
                "b AS root",
                f"overlap * {denom} - x.size * {numer} AS offer",
                f"x.size * {numer} - (size(x.tokens) - overlap) * {denom} AS need",
            )
        )
        member_bounds = materialize(
            lookup(group_members, bounds.drop("offer"), ["key", "root"])
        )
        pivot_bounds = lookup(group_pivots, bounds.drop("need"), ["key", "root"]).drop(
            "key"
        )
        viable = pivot_bounds.join(
            member_bounds.select(*_GROUP, "need").distinct(), _GROUP
        ).filter("offer >= need")
        other_candidates = join_pivots(
            lookup(members.rows, large_groups, _GROUP, "left_anti")
        )
        return union_all(
            [other_candidates, member_bounds.join(viable, [*_GROUP, "need"])]
        )

    def _with_typical_pivots(self, postings: DataFrame) -> DataFrame:
        """Return the members of multi-member buckets that could match their bucket's smallest set,
        each with the most typical such member as its ``pivot``."""
        buckets = postings.groupBy("signature").agg(
            F.count("*").alias("n_members"), F.min("size").alias("least_size")
        )
        shared = lookup(postings, buckets.filter("n_members > 1"), "signature", "inner")
        eligible = materialize(
            shared.filter(
                self._suffices(F.col("reach"), F.col("size"), F.col("least_size"))
            )
        )
        most_typical = F.max(F.struct("typicality", "key", "size", "reach")).alias(
            "pivot"
        )
        pivots = eligible.groupBy("signature").agg(most_typical)
        return lookup(eligible, pivots, "signature").select(*_MEMBER, "pivot")

    def _verify(self, candidates: DataFrame, sets: DataFrame) -> Scratch:
        """Return the member-``pivot`` pairs whose exact similarity meets the threshold."""
        max_overlap = F.least("reach", "pivot.reach")
        pairs = (
            candidates.filter(
                self._suffices(max_overlap, F.col("size"), F.col("pivot.size"))
            )
            .selectExpr("key AS a", "pivot.key AS b")
            .distinct()
        )
        matches = _overlaps(pairs, sets, sets).filter(
            self._suffices(F.col("overlap"), F.col("x.size"), F.col("y.size"))
        )
        similarity = "overlap / (x.size + y.size - overlap) AS similarity"
        return save_scratch(matches.selectExpr("a", "b", similarity))


def _overlaps(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join key pairs ``(a, b)`` to their sets ``x`` and ``y``, and compute their ``overlap``."""
    x, y = (sets.select("key", F.struct("size", "tokens")) for sets in (left, right))
    joined = lookup(lookup(pairs, x.toDF("a", "x"), "a"), y.toDF("b", "y"), "b")
    # The generator stops Catalyst from recomputing the intersection for every reference to it.
    overlap = F.explode(
        F.array(F.size(F.array_intersect("x.tokens", "y.tokens")).cast("long"))
    )
    return joined.withColumn("overlap", overlap)


def _build_consensus_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``root``, collect the tokens found in the majority of a sample of its members.

    Any set would give a valid bound; the majority tokens make it tight.
    """
    sampled = top_k_per_group(members, "root", [F.xxhash64("key")], LARGE_GROUP)
    exploded = lookup(sets, materialize(sampled), "key", "inner").select(
        "root", F.explode("tokens")
    )
    majority_token = F.when(2 * F.col("count") > LARGE_GROUP, F.col("col"))
    by_root = (
        exploded.groupBy("root", "col").count().groupBy(F.col("root").alias("key"))
    )
    tokens = F.collect_list(majority_token)
    return by_root.agg(F.size(tokens).alias("size"), tokens.alias("tokens"))


def _with_root(
    rows: DataFrame, roots: DataFrame, node_col: str, name: str = "root"
) -> DataFrame:
    """Add the component root of ``node_col`` as ``name``. An isolated node is its own root."""
    return lookup(rows, roots.toDF(node_col, name), node_col).withColumn(
        name, F.coalesce(name, node_col)
    )


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated roots."""
    with scratch_scope():
        root_edges = _with_root(_with_root(edges, roots, "a", "x"), roots, "b", "y")
        merged = connected_components(root_edges.selectExpr("x AS a", "y AS b"))
        remapped = _with_root(roots.toDF("node", "before"), merged, "before").select(
            "node", "root"
        )
        return save_scratch(remapped.union(merged).distinct()).keep().rows


def _with_outside_pivots(
    members: DataFrame, roots: DataFrame, n_pivots: int
) -> Scratch:
    """Return the members of buckets that still span several components, with their ``root``.

    About ``n_pivots`` members outside each bucket's largest component are flagged ``is_pivot``. The
    ``n_waiting`` metric counts the remaining outside members. A bucket ``is_contested`` if it has
    at least ``LARGE_GROUP`` members both inside and outside its largest component.
    """
    with_roots = save_scratch(_with_root(members.select(*_MEMBER), roots, "key"))
    buckets = (
        with_roots.rows.groupBy("signature", "root")
        .count()
        .groupBy("signature")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
            F.max("count").alias("n_inside"),
        )
    )
    unresolved = lookup(
        with_roots.rows, buckets.filter("n_outside > 0"), "signature", "inner"
    )
    is_sampled = (
        F.xxhash64("key", F.lit(n_pivots)) % F.ceil(F.col("n_outside") / n_pivots) == 0
    )
    is_outside = F.col("root") != F.col("largest")
    is_contested = F.least("n_inside", "n_outside") >= LARGE_GROUP
    flagged = unresolved.withColumns(
        {"is_pivot": is_outside & is_sampled, "is_contested": is_contested}
    )
    result = save_scratch(
        flagged.drop("n_inside", "n_outside"),
        n_waiting=F.count_if(is_outside & ~F.col("is_pivot")),
        n_contested=F.count_if("is_contested"),
    )
    with_roots.discard()
    return result


def _prepare_sets(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[tuple]:
    """Aggregate tokens into one row per set. Typicality is the mean log frequency of its tokens."""
    for batch in arrays.rebatch_by_key(batches, "key"):
        keys, tokens, frequencies, sizes = (
            batch[name].to_numpy() for name in ("key", "token", "frequency", "size")
        )
        starts, _ = arrays.find_runs(keys)
        per_set = (
            np.split(values, starts[1:])
            for values in (tokens.view(np.uint64), frequencies)
        )
        ordered_tokens, classes = zip(*map(scheme.arrange, *per_set))
        counts = np.fromiter(map(len, ordered_tokens), np.int64)
        yield (
            keys[starts],
            sizes[starts],
            (np.add.reduceat(np.log(frequencies), starts) / sizes[starts]).astype(
                np.float32
            ),
            arrays.to_list_array(np.concatenate(ordered_tokens).view(np.int64), counts),
            arrays.to_binary_array(np.concatenate(classes), counts),
        )


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[tuple]:
    for input_batch in batches:
        token_counts = input_batch["tokens"].value_lengths().to_numpy()
        for batch in arrays.slice_by_weight(input_batch, token_counts, TOKENS_AT_ONCE):
            keys, sizes, typicality = (
                batch[n].to_numpy() for n in ("key", "size", "typicality")
            )
            tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
            classes = Texts.of(batch["classes"])
            for signatures, rows, max_overlap in scheme.signatures(
                tokens, classes.data, classes.sizes, sizes
            ):
                yield signatures, keys[rows], sizes[rows], max_overlap, typicality[rows]

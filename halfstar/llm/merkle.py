"""Merkle manifest of a corpus: a root hash over all rows and a short inclusion proof for each.

Each shard (e.g. a language) has a tree over its rows, and a top tree combines the shard roots. Each
level is built with a pivot: conditional aggregates put each parent's children into ``fanout``
columns. Hashing their concatenation gives the parent, and omitting a child's own column gives its
siblings.

Levels are built in groups called tiers. A tile is a subtree with at most ``tile_nodes`` bottom
nodes (the ``feet`` column). One shuffle co-locates its nodes, and all of its levels are pivoted in
that partition. Each tile is stored as one row, so the manifest holds only a few digests per
document, and proofs are reconstructed on read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import left_join_as_struct, workspace
from halfstar.operators.ranking import with_row_number
from halfstar.plans.scratch import materialize, save_scratch
from halfstar.sources.store import Draft, Version

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The left and right sibling digests at each level, from leaf to root.
PROOF_TYPE = "ARRAY<STRUCT<before: STRING, after: STRING>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return a row's SHA-256. Fields are encoded as ``<bytes>:<value>``, or ``-`` if null."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        length_prefix = F.concat(F.octet_length(text).cast("string"), F.lit(":"))
        parts += [F.coalesce(length_prefix, F.lit("-")), text]
    return _sha256_concat(*parts)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, level by level and left to right."""
    return _sha256_concat(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


def verify_proofs(
    rows: DataFrame, root: str | None, leaf: Column | None = None
) -> DataFrame:
    """Verify each row's ``proof``, adding the ``folded_root`` and ``verified`` columns.

    The root is recomputed from ``leaf`` (by default the row's ``leaf_digest``) and must equal the
    trusted ``root``. No manifest is needed. Rows with a null proof fail verification.
    """
    leaf_hash = leaf_digest() if leaf is None else leaf
    folded = F.aggregate(
        "proof",
        leaf_hash,
        lambda acc, step: _sha256_concat(step["before"], acc, step["after"]),
    )
    verified = F.coalesce(
        F.col("folded_root") == F.lit(root).cast("string"), F.lit(False)
    )
    return rows.withColumn("folded_root", folded).withColumn("verified", verified)


@dataclass(frozen=True)
class MerkleManifest:
    """The ``root`` hash and the tiles of the shard trees and the top tree, lowest tier first."""

    root: str | None
    fanout: int
    shard_tiers: list[DataFrame]
    top_tiers: list[DataFrame]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        shard: str = "lang",
        keep: Sequence[str] = ("doc_id",),
        fanout: int = 2,
        tile_nodes: int = 256,
    ) -> Self:
        """Build a manifest over ``fields``, storing the narrow ``keep`` columns with each leaf.

        Leaves are sorted by ``doc_id`` within each shard. While a level has multiple nodes, each
        group of ``fanout`` nodes, including a partial last group, is hashed into a parent. The
        remaining node, which may be a single leaf, is the shard's subroot. The subroots, in byte
        order of ``shard``, are combined the same way to give the root. Digests are hashed as hex
        strings. ``tile_nodes`` does not affect the result.

        A null shard is its own shard and sorts first, and null text hashes differently from empty
        text. Null ids sort first, and ties on id are broken by leaf digest. Duplicate rows each get
        a leaf. An empty table has no root. Other columns are ignored.
        """
        if not 2 <= fanout <= tile_nodes:
            raise ValueError("fanout must be from 2 to tile_nodes")
        leaves = docs.select(
            F.col(shard).alias("shard"),
            "doc_id",
            leaf_digest(fields).alias("digest"),
            F.struct(*keep).alias("entry"),
        )
        with workspace(docs.sparkSession):
            # The unique id lets duplicate rows be split across range partitions.
            leaves = materialize(
                leaves.withColumn("serial", F.monotonically_increasing_id())
            )
            numbered = with_row_number(
                leaves, ["shard", "doc_id", "digest", "serial"], "number", 0
            )
            span_aggs = F.min("number").alias("tree"), F.count("*").alias("width")
            shards = save_scratch(
                numbered.groupBy("shard").agg(*span_aggs), widest=F.max("width")
            )
            nodes = left_join_as_struct(
                numbered, shards.rows, "span", shard=F.col("shard")
            ).selectExpr(
                "span.tree",
                "span.width",
                "number - span.tree AS place",
                "digest",
                "entry",
            )
            tiers, _ = _build_tiers(
                nodes, shards.measures["widest"] or 0, fanout, tile_nodes
            )

            subroots = with_row_number(
                tiers[-1].select("tree", "digest"), ["tree"], "place", 0
            )
            nodes = subroots.withColumn("entry", F.col("tree")).withColumns(
                {"tree": F.lit(0), "width": F.lit(shards.count)}
            )
            top_tiers, root = _build_tiers(nodes, shards.count, fanout, tile_nodes)
        return cls(root, fanout, tiers, top_tiers)

    def proofs(self) -> DataFrame:
        """Return each row's ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        root = self.top_tiers[-1].select(
            "tree", "tile", F.array().cast(PROOF_TYPE).alias("proof")
        )
        subroots = self._descend(self.top_tiers, root).selectExpr(
            "entry AS tree", "0L AS tile", "digest AS subroot", "proof"
        )
        leaves = self._descend(self.shard_tiers, subroots)
        proof_cols = {
            "leaf": F.col("digest"),
            "subroot": F.col("subroot"),
            "root": F.lit(self.root).cast("string"),
            "proof": F.col("proof"),
        }
        entry_cols = [
            name
            for name in leaves.select("entry.*").columns
            if name.lower() not in proof_cols
        ]
        columns = {name: F.col("entry")[name] for name in entry_cols} | proof_cols
        return leaves.select(*(column.alias(name) for name, column in columns.items()))

    def save(self, draft: Draft) -> None:
        """Write the manifest to a draft."""
        trees = {"shard": self.shard_tiers, "top": self.top_tiers}
        draft.write_all(
            {
                f"{tree}_tier_{n}": tier
                for tree in trees
                for n, tier in enumerate(trees[tree])
            }
        )
        n_tiers = {tree: len(tiers) for tree, tiers in trees.items()}
        draft.details.update(root=self.root, fanout=self.fanout, n_tiers=n_tiers)

    @classmethod
    def load(cls, version: Version) -> Self:
        """Load the manifest from a published version."""
        root, fanout, n_tiers = (
            version.details[name] for name in ("root", "fanout", "n_tiers")
        )
        trees = (
            [version.read(f"{tree}_tier_{n}") for n in range(n_tiers[tree])]
            for tree in ("shard", "top")
        )
        return cls(root, fanout, *trees)

    def _descend(self, tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
        """Propagate each tree's row in ``roots`` to its leaves, extending ``proof`` at each tier.

        Each tile is joined to its root's proof once, before being exploded into rows.
        """
        nodes = roots
        for tiles in reversed(tiers):
            level_cols = [name for name in tiles.columns if name.startswith("runs_")]
            steps = [
                self._siblings(F.col(name), level)
                for level, name in enumerate(level_cols)
            ]
            tile_roots = nodes.select(*roots.columns).hint("merge")
            tile_leaves = tiles.join(tile_roots, ["tree", "tile"]).select(
                "*", F.posexplode("feet").alias("place", "foot")
            )
            nodes = tile_leaves.withColumns(
                {
                    "tile": F.col("tile") * self.fanout ** len(level_cols)
                    + F.col("place"),
                    "proof": F.concat(*steps, "proof"),
                }
            ).select(*roots.columns, "foot.*")
        return nodes

    def _siblings(self, sibling_groups: Column, level: int) -> Column:
        """Return a tile leaf's proof step at ``level`` as an array, empty at the tree's root."""
        group = sibling_groups[F.expr(f"int(place DIV {self.fanout ** (level + 1)})")]
        own_slot = F.expr(f"place DIV {self.fanout**level} % {self.fanout}")
        slots = [(slot, group[f"slot_{slot}"]) for slot in range(self.fanout)]
        step = F.struct(
            F.concat_ws(
                "", *(F.when(own_slot > slot, child) for slot, child in slots)
            ).alias("before"),
            F.concat_ws(
                "", *(F.when(own_slot < slot, child) for slot, child in slots)
            ).alias("after"),
        )
        has_step = F.col("width") > self.fanout**level
        return F.when(has_step, F.array(step)).otherwise(F.array().cast(PROOF_TYPE))


def _build_tiers(
    nodes: DataFrame, widest: int, fanout: int, tile_nodes: int
) -> tuple[list[DataFrame], str | None]:
    """Build and persist tiers until each tree has one node. Return them and one tree's root digest.

    ``nodes`` has the columns ``tree``, ``width`` (of that tree), ``place`` (index within it),
    ``digest`` and a pass-through ``entry``. ``widest`` is an upper bound on ``width``.
    """
    tiers = []
    while widest > 1 or not tiers:
        height = 1
        while fanout**height < widest and fanout ** (height + 1) <= tile_nodes:
            height += 1
        tile_width = fanout**height
        tile_leaf = F.struct(*nodes.drop("tree", "width", "place").columns)
        tiles = nodes.withColumns(
            {"tile": F.expr(f"place DIV {tile_width}"), "feet": F.array(tile_leaf)}
        )
        tiles = tiles.drop("entry").repartition("tree", "tile")
        for level in range(height):
            tiles = _pivot_to_parents(tiles, level, fanout)
        stored = save_scratch(tiles.drop("place"), top=F.max("digest")).keep()
        tiers.append(stored.rows)
        next_width = f"(width + {tile_width - 1}) DIV {tile_width} AS width"
        nodes = stored.rows.selectExpr("tree", next_width, "tile AS place", "digest")
        widest = -(-widest // tile_width)
    return tiers, stored.measures["top"]


def _pivot_to_parents(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Aggregate a tile's nodes into parents, each with its subtree's leaves and sibling groups."""
    subtree_cols = ["feet", *(f"runs_{n}" for n in range(level))]
    slots = range(fanout)
    child = F.struct("digest", *subtree_cols)
    own_slot = F.col("place") % fanout
    slot_aggs = (
        F.first(F.when(own_slot == n, child), ignorenulls=True).alias(f"slot_{n}")
        for n in slots
    )
    parent = F.expr(f"place DIV {fanout} AS place")
    pivoted = nodes.groupBy("tree", "tile", "width", parent).agg(*slot_aggs)

    def concat_slots(name: str) -> Column:
        return F.concat(
            *(F.coalesce(f"slot_{n}.{name}", F.array()) for n in slots)
        ).alias(name)

    child_digests = [F.col(f"slot_{n}.digest").alias(f"slot_{n}") for n in slots]
    # A tree already reduced to one node passes its digest through unchanged.
    digest = F.when(
        F.col("width") > fanout**level, _sha256_concat(*child_digests)
    ).otherwise(child_digests[0])
    sibling_group = F.array(F.struct(*child_digests)).alias(f"runs_{level}")
    return pivoted.select(
        "tree",
        "tile",
        "width",
        "place",
        digest.alias("digest"),
        *map(concat_slots, subtree_cols),
        sibling_group,
    )


def _sha256_concat(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated strings or string arrays, skipping nulls."""
    return F.sha2(F.concat_ws("", *parts), 256)

"""Temperature-based source mixing, using only DataFrame functions.

A source with token share p gets a weight proportional to p^exponent. An exponent of 1 preserves the
corpus distribution, and 0 weights all sources equally. The exponent is lowered by bisection until
the weights reach a target entropy or the smallest source would exceed the epoch limit.

Each source's token budget is then filled epoch by epoch. Its documents are hashed into small
blocks, and each epoch visits the blocks in its own permutation. Only per-block token counts are
sorted, one hash bucket (``shelf``) at a time, so no source is sorted or summed in a single task.
Sampling runs on ids and sizes only. Each source's cutoff then determines how many times a document
is sampled, without shuffling the documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import left_join_as_struct, unused_column_name, workspace
from halfstar.llm.texts import WORD_PATTERN
from halfstar.operators.ranking import with_prior_sums
from halfstar.plans.scratch import Scratch, materialize, save_scratch

# Each pass over the sources evaluates the midpoints of several bisection steps at once.
BISECTIONS_PER_PASS, PASSES = 6, 4
BUCKET_BITS = 10


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text as a proxy for its token count. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """The result of ``TemperatureMix.apply``.

    ``sources`` has each ``source`` with its ``n_tokens``, ``weight`` and token ``budget``. ``rows``
    has each input row once per epoch in which it is sampled, with the zero-based ``epoch``, the
    ``position`` of its first token in its source's stream, and ``progress``, which is that position
    as a fraction of the budget. Reading in ``progress`` order keeps the sources evenly interleaved.
    ``documents`` has the same rows without those three columns and needs only a join on source.
    """

    exponent: float
    sources: DataFrame
    rows: DataFrame
    documents: DataFrame


@dataclass(frozen=True)
class _RowIdentity:
    """The columns that, together with ``doc_id``, uniquely identify a row within its source."""

    size: Column
    copy: Column

    def lot(self, seed: int) -> Column:
        """Return the seeded hash that determines a row's block and its position in that block."""
        return F.xxhash64(F.lit(seed), "doc_id", self.size, self.copy)

    def order(self, seed: int) -> list[Column]:
        """Return the sort keys for rows within a block."""
        return [self.lot(seed), F.col("doc_id"), self.size, self.copy]


@dataclass(frozen=True)
class TemperatureMix:
    """Samples ``budget`` tokens, which defaults to the corpus's total token count.

    ``target_entropy`` is a fraction of the entropy of uniform weights. By default the target is
    halfway between the uniform entropy and the corpus entropy. No source is read for more than
    ``max_epochs``, and that limit takes precedence if both cannot be met.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 1
    docs_per_block: int = 64

    def __post_init__(self) -> None:
        has_positive_limits = self.max_epochs > 0 and self.docs_per_block > 0
        if not (has_positive_limits and 0 <= (self.target_entropy or 0) <= 1):
            raise ValueError("need a target_entropy from 0 to 1, and positive limits")

    def apply(self, docs: DataFrame, n_tokens: Column) -> Mixture:
        """Resample ``docs`` by ``source``, using ``n_tokens`` as each row's token count.

        A row is included in full if it starts within the budget, so a source overshoots by less
        than one document. A null source is treated as its own source. Rows without tokens are never
        sampled, and duplicate rows are counted and sampled separately. The result depends only on
        ``seed`` and on each row's source, ``doc_id`` and size. Raises ``ValueError`` if the budget
        exceeds ``max_epochs`` passes over the whole corpus.
        """
        temp_cols = [unused_column_name(docs, stem) for stem in ("size", "copy")]
        docs_key = _RowIdentity(*map(F.col, temp_cols))
        sizes_key = _RowIdentity(F.col("n_tokens"), F.col("copy"))
        with workspace(docs.sparkSession):
            docs, sizes = _number_duplicates(docs, n_tokens.cast("long"), *temp_cols)
            totals = sizes.groupBy("source").agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.ceil(F.count("*") / self.docs_per_block).alias("n_blocks"),
            )
            mean_log = F.expr("sum(n_tokens * log(n_tokens)) / sum(n_tokens)")
            totals = save_scratch(totals, n_tokens=F.sum("n_tokens"), mean_log=mean_log)
            exponent, sources = self._weigh(totals)
            sources = save_scratch(sources).keep().rows
            visits = save_scratch(self._visits(sizes, sizes_key, sources)).keep().rows
            cutoffs = (
                save_scratch(self._ends(sizes, sizes_key, sources, visits)).keep().rows
            )
        sampled, struct_name = self._draw(docs, docs_key, sources, visits)
        output_cols = {
            field: F.col(struct_name)[field]
            for field in ("epoch", "position", "progress")
        }
        rows = sampled.withColumns(output_cols).drop(struct_name, *temp_cols)
        documents = self._repeat(docs, docs_key, cutoffs).drop(*temp_cols)
        return Mixture(exponent, sources.drop("n_blocks"), rows, documents)

    def _goal(self, totals: Scratch) -> float:
        """Return the target entropy in nats."""
        if not totals.count:
            return 0.0
        max_entropy = math.log(totals.count)
        corpus_entropy = (
            math.log(totals.measures["n_tokens"]) - totals.measures["mean_log"]
        )
        return (
            (corpus_entropy + max_entropy) / 2
            if self.target_entropy is None
            else self.target_entropy * max_entropy
        )

    def _weigh(self, totals: Scratch) -> tuple[float, DataFrame]:
        """Solve for the exponent and return it with each source's ``weight`` and ``budget``."""
        total_tokens = totals.measures["n_tokens"] or 1
        budget = total_tokens if self.budget is None else self.budget
        if totals.count and budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens are over {self.max_epochs} epochs of {total_tokens}"
            )
        share = F.col("n_tokens") / total_tokens
        min_entropy = self._goal(totals) - 1e-12

        def exceeds_max_epochs(point: Row) -> bool:
            return point["most_per_token"] * budget > self.max_epochs * (1 + 1e-12)

        def should_stop(point: Row) -> bool:
            return point["entropy"] >= min_entropy or exceeds_max_epochs(point)

        low = 0.0
        high = 1.0
        best = Row(exponent=1.0, total=1.0)
        for _ in range(PASSES if totals.count else 0):
            points = _evaluate_exponents(totals.rows, share, low, high)
            if should_stop(points[-1]):
                best = points[-1]
                break
            lower, upper = 0, len(points) - 1
            while upper - lower > 1:
                middle = (lower + upper) // 2
                lower, upper = (
                    (middle, upper) if should_stop(points[middle]) else (lower, middle)
                )
            low = points[lower]["exponent"]
            high = points[upper]["exponent"]
            best = points[upper if exceeds_max_epochs(points[lower]) else lower]

        weight = F.pow(share, best["exponent"]) / best["total"]
        budget_cols = {
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
        return best["exponent"], totals.rows.withColumns(budget_cols)

    def _visits(
        self, sizes: DataFrame, row_key: _RowIdentity, sources: DataFrame
    ) -> DataFrame:
        """Return the ``visits`` (``epoch``, ``start`` offset) for each ``source`` and ``block``."""
        block = F.pmod(row_key.lot(self.seed), F.col("plan.n_blocks")).alias("block")
        n_epochs = F.expr("(plan.budget + plan.n_tokens - 1) DIV plan.n_tokens").cast(
            "int"
        )
        blocks = materialize(
            left_join_as_struct(
                sizes, sources.filter("budget > 0"), "plan", source=F.col("source")
            )
            .filter("plan IS NOT NULL")
            .groupBy("source", "plan.budget", n_epochs.alias("n_epochs"), block)
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("n_epochs") - 1)))
            .withColumn("turn", self._turn(F.col("epoch"), F.col("block")))
            .withColumn("shelf", F.shiftright("turn", 64 - BUCKET_BITS))
            .withColumn("stream", F.struct("source"))
        )
        bucket_keys = ["stream", "epoch", "shelf"]
        buckets = blocks.groupBy(*bucket_keys).agg(F.sum("n_tokens").alias("n_tokens"))
        bucket_start = _exclusive_cumsum(
            F.col("n_tokens"), ["stream"], ["epoch", "shelf"]
        )
        offset_in_bucket = _exclusive_cumsum(
            F.col("n_tokens"), bucket_keys, ["turn", "block"]
        )
        return (
            blocks.join(
                buckets.select(*bucket_keys, bucket_start.alias("shelf_start")),
                bucket_keys,
            )
            .withColumn("start", F.col("shelf_start") + offset_in_bucket)
            .filter("start < budget")
            .groupBy("source", "block")
            .agg(F.collect_list(F.struct("epoch", "start")).alias("visits"))
        )

    def _turn(self, epoch: Column, block: Column) -> Column:
        """Return the seeded hash that orders a source's blocks within an epoch."""
        return F.xxhash64(F.lit(self.seed), "source", epoch, block)

    def _rank(self, row_key: _RowIdentity, epoch: Column, n_blocks: Column) -> Column:
        """Return a struct sort key that gives the order of a source's rows within an epoch."""
        block = F.pmod(row_key.lot(self.seed), n_blocks)
        sort_keys = [self._turn(epoch, block), block, *row_key.order(self.seed)]
        return F.struct(*(key.alias(f"part_{n}") for n, key in enumerate(sort_keys)))

    def _ends(
        self,
        sizes: DataFrame,
        row_key: _RowIdentity,
        sources: DataFrame,
        visits: DataFrame,
    ) -> DataFrame:
        """Return each sampled source's cutoff: the ``epoch`` and ``rank`` of its last row."""
        sampled, struct_name = self._draw(sizes, row_key, sources, visits)
        epoch, n_blocks = (
            F.col(struct_name)[field].alias(field) for field in ("epoch", "n_blocks")
        )
        cutoff = F.struct(
            epoch, self._rank(row_key, epoch, n_blocks).alias("rank"), n_blocks
        )
        return (
            sampled.groupBy("source")
            .agg(F.max(cutoff).alias("end"))
            .select("source", "end.*")
        )

    def _repeat(
        self, docs: DataFrame, row_key: _RowIdentity, cutoffs: DataFrame
    ) -> DataFrame:
        """Emit each row once per full epoch, plus once if it is within the last epoch's cutoff."""
        name = unused_column_name(docs, "end")
        cutoff = F.col(name)
        rows = left_join_as_struct(docs, cutoffs, name, source=F.col("source"))
        is_within_cutoff = (
            self._rank(row_key, cutoff["epoch"], cutoff["n_blocks"]) <= cutoff["rank"]
        )
        n_repeats = F.when(
            row_key.size > 0, cutoff["epoch"] + is_within_cutoff.cast("int")
        )
        return rows.withColumn(
            name, F.explode(F.array_repeat(F.lit(0), n_repeats))
        ).drop(name)

    def _draw(
        self,
        docs: DataFrame,
        row_key: _RowIdentity,
        sources: DataFrame,
        visits: DataFrame,
    ) -> tuple[DataFrame, str]:
        """Return the sampled rows and the name of the struct column with their mixture position."""
        temp_cols = [
            unused_column_name(docs, stem)
            for stem in ("plan", "block", "skip", "visit")
        ]
        plan, block, offset, visit = map(F.col, temp_cols)
        plan_name, block_name, offset_name, visit_name = temp_cols

        rows = left_join_as_struct(docs, sources, plan_name, source=F.col("source"))
        block_id = F.pmod(row_key.lot(self.seed), plan["n_blocks"]).alias("block")
        # Filter via explode, as a plain filter would count each text's tokens a second time.
        block_key = F.explode(
            F.when(row_key.size > 0, F.array(F.struct("source", block_id)))
        )
        rows = rows.withColumn(block_name, block_key)
        rows = rows.withColumn(
            offset_name,
            _exclusive_cumsum(row_key.size, [block], row_key.order(self.seed)),
        )

        schedule = visits.select(F.struct("source", "block"), "visits").toDF(
            block_name, visit_name
        )
        rows = rows.join(schedule, block_name).withColumn(visit_name, F.explode(visit))
        position = visit["start"] + offset
        progress = position / plan["budget"]
        placement = F.struct(
            visit["epoch"].alias("epoch"),
            position.alias("position"),
            progress.alias("progress"),
            plan["n_blocks"].alias("n_blocks"),
        )
        sampled = rows.filter(position < plan["budget"]).withColumn(
            visit_name, placement
        )
        return sampled.drop(*temp_cols[:-1]), visit_name


def _number_duplicates(
    docs: DataFrame, size: Column, size_name: str, copy_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``docs`` with size and copy number added, and a narrow table of the rows with tokens.

    Rows with the same source, id and size are numbered using range partitions, so that any number
    of duplicates is spread across blocks. All other rows get a null copy number.
    """
    key_cols = {
        "source": F.col("source"),
        "doc_id": F.col("doc_id"),
        "n_tokens": F.col(size_name),
    }

    def select_sizes(rows: DataFrame) -> DataFrame:
        sizes = rows.select(*key_cols.values(), copy_name).toDF(*key_cols, "copy")
        return materialize(sizes).filter("n_tokens > 0")

    rows = docs.withColumns({size_name: size, copy_name: F.lit(None).cast("long")})
    sizes = select_sizes(rows)
    unique_id = F.monotonically_increasing_id()
    duplicate_keys = (
        sizes.groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .withColumn("kind", unique_id)
    )
    duplicate_groups = save_scratch(duplicate_keys)
    if not duplicate_groups.count:
        return rows, sizes
    joined = left_join_as_struct(
        rows.drop(copy_name), duplicate_groups.rows, copy_name, **key_cols
    )
    nested = joined.select(F.struct("*"), F.col(copy_name)["kind"], unique_id)
    nested = materialize(nested.toDF("row", "kind", "serial"))
    duplicates = nested.filter("kind IS NOT NULL")
    counted = with_prior_sums(nested, duplicates, ["kind"], "serial", copy=F.lit(1))
    numbered = counted.select(
        F.col("row").withField(copy_name, F.col("copy")).alias("row")
    )
    rows = save_scratch(numbered.select("row.*")).keep().rows
    return rows, select_sizes(rows)


def _evaluate_exponents(
    totals: DataFrame, share: Column, low: float, high: float
) -> list[Row]:
    """Evaluate evenly spaced exponents. For each, return the normalising constant ``total``, the
    ``entropy`` of the weights, and ``most_per_token``, the maximum per-token weight."""
    n_steps = 1 << BISECTIONS_PER_PASS
    step = F.explode(F.sequence(F.lit(0), F.lit(n_steps))).alias("step")
    exponent = low + F.col("step") * ((high - low) / n_steps)
    raw_weight = F.pow(share, exponent)
    total = F.sum(raw_weight)
    points = (
        totals.select("n_tokens", step)
        .groupBy("step")
        .agg(
            F.min(exponent).alias("exponent"),
            total.alias("total"),
            (F.log(total) - F.sum(raw_weight * F.log(raw_weight)) / total).alias(
                "entropy"
            ),
            (F.max(raw_weight / F.col("n_tokens")) / total).alias("most_per_token"),
        )
    )
    return sorted(points.collect())


def _exclusive_cumsum(value: Column, partition_cols: list, order: list) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value

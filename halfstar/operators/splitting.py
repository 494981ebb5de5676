"""Exact, deterministic, stratified holdout splits with no cold-start users or movies."""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import MAX_RATING, MIN_RATING, is_valid_rating
from halfstar.operators.quantiles import exact_quantiles_with_counts
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import flag_matches, lookup
from halfstar.plans.scratch import Scratch, materialize, save_scratch

TRAIN, VALIDATION = "train", "validation"
HOLDOUT_SHARE = 0.1
STRATUM_CUTS = (0, 0.25, 0.5, 0.75, 1)
COPIES_PER_CHUNK = 4096
COPIES_PER_TASK = 4_000_000
# Search for the cutoff key within this many standard deviations of its expected value.
BAND_DEVIATIONS = 6.0


def stratified_sample(
    rows: DataFrame,
    by: str,
    share: float = HOLDOUT_SHARE,
    seed: int = 1,
    within: tuple[float, float] | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Return all rows with their ``stratum`` and a ``drawn`` flag marking the sampled ones.

    Strata are the right-closed intervals between the distinct quartiles of column ``by``. In a
    stratum of n rows, the ``ceil(n * share)`` rows with the lowest sample keys are selected, so the
    sample is independent of row order and partitioning. See ``with_sample_keys`` for the keys and
    ``row_id``. Passing known bounds on ``by`` as ``within`` saves a scan.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    row_counts, quartiles = run_concurrently(
        rows.sparkSession,
        lambda: count_duplicates(rows),
        lambda: exact_quantiles_with_counts(rows, by, STRATUM_CUTS, within=within),
    )
    boundaries, sizes = compute_strata(quartiles)
    keyed_rows = with_sample_keys(
        row_counts, seed, row_id, stratum=assign_stratum(by, boundaries)
    )
    is_sampled = _is_sampled(keyed_rows, sizes, Fraction(str(share)))
    return keyed_rows.select(*rows.columns, "stratum", is_sampled.alias("drawn"))


def sample_ratings(
    ratings: DataFrame,
    share: float = HOLDOUT_SHARE,
    seed: int = 1,
    row_id: str | None = None,
) -> DataFrame:
    """Apply ``stratified_sample`` to the valid ratings, stratifying by rating value."""
    rating_range = (MIN_RATING, MAX_RATING)
    return stratified_sample(
        ratings.filter(is_valid_rating()), "rating", share, seed, rating_range, row_id
    )


def compute_strata(quartiles: list[tuple[float, int]]) -> tuple[list[float], list[int]]:
    """Return the stratum boundaries and sizes from ``exact_quantiles_with_counts`` output."""
    interior = sorted(dict(quartiles).items())[1:-1]
    cum_counts = [
        0,
        *(cum_count for _, cum_count in interior),
        quartiles[-1][1] if quartiles else 0,
    ]
    return [boundary for boundary, _ in interior], [
        b - a for a, b in pairwise(cum_counts)
    ]


def assign_stratum(by: str, boundaries: Sequence[float]) -> Column:
    """Return the one-based index of the right-closed interval that contains ``by``."""
    return sum(
        ((F.col(by) > boundary).cast("int") for boundary in boundaries), F.lit(1)
    )


def count_duplicates(rows: DataFrame) -> Scratch:
    """Count the occurrences of each distinct row, as input for ``with_sample_keys``."""
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    return save_scratch(
        row_counts, n_rows=F.sum("_copies"), most_copies=F.max("_copies")
    )


def with_sample_keys(
    row_counts: Scratch, seed: int, row_id: str | None, **extra_cols: Column
) -> DataFrame:
    """Expand counted rows and add two seeded hashes as sample keys, ``_ticket`` and ``_tiebreak``.

    Duplicate rows are numbered so that each copy gets its own keys. A row with a null in the
    ``row_id`` column gets the same keys as it would without that column.
    """
    columns = row_counts.rows.drop("_copies").columns
    # xxhash64 skips nulls, so hash explicit null indicators as well.
    hash_inputs = [
        *columns,
        *(F.isnull(column) for column in columns if column != row_id),
    ]
    exploded = _explode_duplicates(
        row_counts, {**extra_cols, "_hash": F.xxhash64(F.lit(seed), *hash_inputs)}
    )
    return exploded.withColumns(
        {
            "_ticket": F.xxhash64("_hash", "_copy"),
            "_tiebreak": F.xxhash64(F.lit(~seed), *hash_inputs, "_copy"),
        }
    )


def band_boundary(sizes: Sequence[int], share: Fraction, deviations: float) -> Column:
    """Return the key ``deviations`` standard deviations above the stratum's expected cutoff."""
    std_errors = ((math.sqrt(n * share * (1 - share)) + 2) / max(n, 1) for n in sizes)
    offsets = (
        round((share + deviations * std_error) * 2**64) for std_error in std_errors
    )
    bounds = (f"{min(max(offset, 0), 2**64 - 1) - 2**63}L" for offset in offsets)
    return F.expr(f"element_at(array({', '.join(bounds)}), stratum)")


def is_within_cutoff(stratum: Column, last_tickets: Iterable[Row | dict]) -> Column:
    """Test whether a row's keys are at most its stratum's cutoff ``(ticket, tiebreak)``."""
    cutoff_key = F.lit(None)
    cutoff_tiebreak = F.lit(None)
    for cutoff in last_tickets:
        in_stratum = stratum == cutoff["stratum"]
        cutoff_key = F.when(in_stratum, cutoff["ticket"]).otherwise(cutoff_key)
        cutoff_tiebreak = F.when(in_stratum, cutoff["tiebreak"]).otherwise(
            cutoff_tiebreak
        )
    sample_key = F.col("_ticket")
    in_sample = (sample_key < cutoff_key) | (
        (sample_key == cutoff_key) & (F.col("_tiebreak") <= cutoff_tiebreak)
    )
    return F.coalesce(in_sample, F.lit(False))


def _explode_duplicates(
    row_counts: Scratch, extra_cols: dict[str, Column]
) -> DataFrame:
    """Explode counted rows into numbered copies, spreading heavily duplicated rows across tasks.

    Copies are generated in chunks. The chunk size grows with the square root of the largest count,
    which keeps both the chunks and the array of chunk offsets small.
    """
    max_copies = row_counts.measures["most_copies"] or 0
    chunk_size = max(COPIES_PER_CHUNK, math.isqrt(max_copies))
    n_copies = F.col("_copies")
    chunk_start = F.col("_first")
    step = F.lit(chunk_size).cast("long")
    chunks = row_counts.rows.withColumn("_first", F.lit(0).cast("long"))
    if max_copies > chunk_size:
        parallelism = chunks.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism,
            (row_counts.measures["n_rows"] - row_counts.count) // COPIES_PER_TASK,
        )
        overflow = row_counts.rows.filter(n_copies > step)
        overflow = overflow.withColumn(
            "_first", F.explode(F.sequence(step, n_copies - 1, step))
        )
        chunks = chunks.union(overflow.repartition(n_partitions, *overflow.columns))
    # Build the array before exploding it: Spark 4.1 prunes the wrong column below a generator whose
    # own inputs include a constant column.
    copy_indices = F.sequence(chunk_start, F.least(chunk_start + step, n_copies) - 1)
    indexed = chunks.withColumns({**extra_cols, "_numbers": copy_indices}).drop(
        "_first", "_copies"
    )
    return indexed.withColumn("_copy", F.explode("_numbers"))


def _is_sampled(keyed_rows: DataFrame, sizes: list[int], share: Fraction) -> Column:
    """Find each stratum's cutoff key and return a predicate that tests rows against it."""
    deviations, cutoffs = BAND_DEVIATIONS, []
    while share and not all(
        cutoffs := _find_cutoff_keys(keyed_rows, sizes, share, deviations)
    ):
        deviations *= 8
    return is_within_cutoff(F.col("stratum"), cutoffs)


def _find_cutoff_keys(
    keyed_rows: DataFrame, sizes: list[int], share: Fraction, deviations: float
) -> list[Row | None]:
    """Return each stratum's highest sampled key, or None if the search band was too narrow.

    Ranking a whole stratum would sort it in one task. Keys are uniformly distributed, so the cutoff
    falls within a band of about sqrt(n) keys. A single pass counts the keys below the band and
    ranks only those inside it.
    """
    low, high = (band_boundary(sizes, share, sign * deviations) for sign in (-1, 1))
    zone = (
        F.when(F.col("_ticket") < low, -1).when(F.col("_ticket") > high, 1).otherwise(0)
    )
    in_band_keys = (
        F.when(F.col("zone") == 0, F.col(f"_{n}")).alias(n)
        for n in ("ticket", "tiebreak")
    )
    window = Window.partitionBy("stratum")
    ceil_numerator = (
        f"(CAST(size AS DECIMAL(19)) * {share.numerator} + {share.denominator - 1})"
    )
    is_cutoff = F.expr(f"zone = 0 AND place = {ceil_numerator} DIV {share.denominator}")
    cutoffs = (
        keyed_rows.withColumn("zone", zone)
        .groupBy("stratum", "zone", *in_band_keys)
        .count()
        .withColumn("size", F.sum("count").over(window))
        .withColumn(
            "place", F.sum("count").over(window.orderBy("zone", "ticket", "tiebreak"))
        )
        .groupBy("stratum")
        .agg(
            F.max(F.when(is_cutoff, F.struct("stratum", "ticket", "tiebreak"))).alias(
                "cut"
            )
        )
    )
    return [row["cut"] for row in cutoffs.collect()]


def describe_strata(draw: DataFrame, by: str) -> DataFrame:
    """Summarize a ``stratified_sample`` by stratum: range of ``by``, ``n_rows`` and ``n_drawn``."""
    return draw.groupBy("stratum").agg(
        F.min(by).alias("least"),
        F.max(by).alias("most"),
        F.count("*").alias("n_rows"),
        F.count_if("drawn").alias("n_drawn"),
    )


def repair_cold_start(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union both tables, with each row's final ``split_name`` and a ``moved`` flag.

    A holdout row moves to training if its user or movie is missing from training, because no model
    could predict it. Only the original training rows are checked, so one pass is enough.
    """
    split_name = F.when(F.col("is_cold"), TRAIN).otherwise(VALIDATION)
    labelled_holdout = flag_cold_start(holdout, train).select(
        *train.columns, split_name, "is_cold"
    )
    return train.withColumns({"split_name": F.lit(TRAIN), "moved": F.lit(False)}).union(
        labelled_holdout
    )


def flag_cold_start(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """The holdout rows with ``is_cold``: whether training lacks their user or their movie."""
    flagged = flag_matches(holdout, train, ["movie_id"], "_known_movie")
    flagged = flag_matches(flagged, train, ["user_id"], "_known_user")
    return flagged.select(
        *holdout.columns, F.expr("NOT (_known_movie AND _known_user) AS is_cold")
    )


def holdout_split(
    ratings: DataFrame,
    share: float = HOLDOUT_SHARE,
    seed: int = 1,
    row_id: str | None = None,
) -> DataFrame:
    """Return valid ratings with ``stratum``, ``drawn`` and a cold-start-safe ``split_name``."""
    return name_splits(sample_ratings(ratings, share, seed, row_id))


def name_splits(draw: DataFrame) -> DataFrame:
    """Add ``split_name``: validation for ``drawn`` rows that are not cold-start, otherwise train.

    A single aggregation finds the few users and movies whose rows were all sampled, and only the
    sampled rows are joined to them.
    """
    ids = draw.select(
        F.posexplode(F.array("user_id", "movie_id")).alias("kind", "id"), "drawn"
    )
    cold_ids = materialize(
        ids.groupBy("kind", "id").agg(F.every("drawn").alias("cold")).filter("cold")
    )
    holdout = draw.filter("drawn")
    for key_index, key in enumerate(("user_id", "movie_id")):
        cold_flags = (
            cold_ids.filter(F.col("kind") == key_index)
            .drop("kind")
            .toDF(key, f"_cold_{key}")
        )
        holdout = lookup(holdout, cold_flags, key)
    split_name = F.when(F.expr("_cold_user_id OR _cold_movie_id"), TRAIN).otherwise(
        VALIDATION
    )
    train = draw.filter("NOT drawn").withColumn("split_name", F.lit(TRAIN))
    return train.union(holdout.select(*draw.columns, split_name))

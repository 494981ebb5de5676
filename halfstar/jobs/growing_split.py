"""A stored train/validation split that is updated incrementally from the feed.

After any sequence of loads, the split matches what ``splitting.holdout_split`` would produce from
the full dataset. Rows are stored with their sample keys rather than their split assignments, so a
load only appends its rows and updates each stratum's cutoff key. Existing rows are read only when
a quartile changes, a cutoff falls outside its candidate band, or similar-sized layers are compacted.
"""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.functions.ratings import MAX_RATING, MIN_RATING, is_valid_rating
from halfstar.jobs.deliveries import register_new_deliveries
from halfstar.operators import splitting
from halfstar.operators.bands import BandedSample
from halfstar.operators.quantiles import exact_quantiles_with_counts
from halfstar.operators.splitting import HOLDOUT_SHARE, STRATUM_CUTS, TRAIN, VALIDATION
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources.layers import LayeredTable, merge_by_sum
from halfstar.sources.store import Draft, Store, Version
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA

_ROWS_TABLE = LayeredTable(
    "rows",
    f"{RATING_SCHEMA}, delivery_id BIGINT, _ticket BIGINT, _tiebreak BIGINT",
    lambda df: df,
)
_RATING_COUNTS_TABLE = LayeredTable(
    "stars", "rating DOUBLE, count BIGINT", merge_by_sum("rating")
)


@scratch_scope()
def store_split(
    history: DataFrame, table: Store, share: float = HOLDOUT_SHARE, seed: int = 1
) -> Version:
    """Initialize a split from the valid ratings in ``history``."""
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    draft = table.draft()
    ratings = history.select(
        *RATING_COLUMNS, F.lit(None).cast("long").alias("delivery_id")
    )
    sample_state = asdict(_append_and_resample(ratings, draft, None, share, seed))
    return draft.commit(seed=seed, draw=sample_state, first_draw=sample_state)


@scratch_scope()
def extend_split(load: DataFrame, table: Store) -> Version:
    """Add a load's valid ratings to the split. Each ``delivery_id`` is applied only once."""
    previous, draft = table.current(), table.draft()
    new_deliveries = register_new_deliveries(
        load.select(*RATING_COLUMNS, "delivery_id"), draft, previous
    )
    if not new_deliveries.count:
        return previous
    seed = previous.details["seed"]
    initial_state = previous.details["first_draw"]
    sample = _append_and_resample(
        new_deliveries.rows, draft, previous, initial_state["share"], seed
    )
    return draft.commit(seed=seed, draw=asdict(sample), first_draw=initial_state)


def read_split(version: Version) -> DataFrame:
    """Return every row with its ``source``, ``stratum``, ``drawn`` flag and ``split_name``.

    ``drawn_before`` is whether the row was in the initial sample of the history; null for feed rows.
    """
    initial_sample, current_sample = (
        BandedSample(**version.details[name]) for name in ("first_draw", "draw")
    )
    from_history = F.isnull("delivery_id")
    flagged = _ROWS_TABLE.parts(version.spark, version).select(
        F.when(from_history, "history").otherwise("feed").alias("source"),
        *RATING_COLUMNS,
        F.when(from_history, initial_sample.drawn()).alias("drawn_before"),
        current_sample.stratum().alias("stratum"),
        current_sample.drawn().alias("drawn"),
    )
    return splitting.name_splits(flagged)


@scratch_scope()
def publish_split(version: Version, out: Store) -> Version:
    """Publish a version as ``train`` and ``validation``, failing on cold-start validation rows."""

    def build(draft: Draft) -> None:
        split = read_split(version)
        columns_by_table = dict.fromkeys(
            (TRAIN, VALIDATION), split.drop("split_name").columns
        )
        train, validation = draft.write_divided(
            split, F.col("split_name"), columns_by_table
        )
        n_rows = train.count + validation.count
        n_expected = sum(version.details["draw"]["sizes"])
        check(
            n_rows == n_expected,
            f"{n_expected} usable ratings gave {n_rows} rows in the split",
        )
        n_cold_start = (
            splitting.flag_cold_start(validation.rows, train.rows)
            .filter("is_cold")
            .count()
        )
        check(
            n_cold_start == 0,
            f"{n_cold_start} validation rows have a user or movie that training lacks",
        )

    return out.reuse_or_build(version.path, build)


def _append_and_resample(
    ratings: DataFrame, draft: Draft, previous: Version | None, share: float, seed: int
) -> BandedSample:
    """Append valid ratings with their sample keys, write the new ``band`` and return the sample."""
    duplicate_counts = splitting.count_duplicates(ratings.filter(is_valid_rating()))
    keyed = splitting.with_sample_keys(duplicate_counts, seed, "delivery_id")
    appended = _ROWS_TABLE.add(
        draft, previous, keyed.select(*ratings.columns, "_ticket", "_tiebreak")
    ).rows
    _RATING_COUNTS_TABLE.add(draft, previous, appended.groupBy("rating").count())
    rating_counts = _RATING_COUNTS_TABLE.parts(draft.spark, draft)
    rating_range = (MIN_RATING, MAX_RATING)
    quartiles = exact_quantiles_with_counts(
        rating_counts, "rating", STRATUM_CUTS, F.col("count"), rating_range
    )

    previous_sample = BandedSample(**previous.details["draw"]) if previous else None
    deviations = (
        previous_sample.deviations if previous_sample else splitting.BAND_DEVIATIONS
    )
    sample = BandedSample(
        "rating", share, deviations, *splitting.compute_strata(quartiles)
    )
    resolved_sample = None
    if previous_sample and previous_sample.cuts == sample.cuts:
        band = materialize(sample.band(appended, previous.read("band")))
        resolved_sample = sample.settle(band)
    while not resolved_sample:
        band = materialize(sample.band(_ROWS_TABLE.parts(draft.spark, draft)))
        resolved_sample = sample.settle(band)
        sample = replace(sample, deviations=8 * sample.deviations)
    draft.write("band", band)
    return resolved_sample

"""Persist the training and validation splits so downstream jobs need not reload the raw data."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.jobs.releases import Release
from halfstar.operators.prepare import enrich
from halfstar.operators.splitting import (
    HOLDOUT_SHARE,
    TRAIN,
    VALIDATION,
    flag_cold_start,
    holdout_split,
)
from halfstar.plans.joins import union_with_label
from halfstar.plans.scratch import scratch_scope
from halfstar.sources.files import fingerprint
from halfstar.sources.store import Draft, Store, Version
from halfstar.sources.tables import RATING_COLUMNS, read_tables, table_path

SPLITS = (TRAIN, VALIDATION)


@dataclass(frozen=True)
class RatingSets:
    """Training ratings, holdout ratings and the movie catalog.

    ``state()`` returns a fingerprint that changes whenever their contents may have changed.
    """

    train: DataFrame
    holdout: DataFrame
    movies: DataFrame
    state: Callable[[], str]

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the datasets from the tables in a data directory."""
        names = ("ratings", "holdout_ratings", "movies")
        paths = tuple(table_path(data_dir, name) for name in names)
        return cls(
            *read_tables(spark, data_dir, *names), partial(fingerprint, spark, *paths)
        )

    @classmethod
    def from_split(cls, split: Version) -> Self:
        """Read the datasets published by ``split_release``."""
        train, holdout = (split.read(name).select(*RATING_COLUMNS) for name in SPLITS)
        return cls(
            train, holdout, split.read("movies"), lambda: split.details["inputs"]
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the training and holdout ratings, keyed by split name."""
        return {TRAIN: self.train, VALIDATION: self.holdout}

    def for_each(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(ratings, movies)`` to each split and union with a ``split_name``."""
        results = {
            name: transform(df, self.movies) for name, df in self.by_name().items()
        }
        return union_with_label("split_name", **results)


def store_snapshot(sets: RatingSets, out: Store) -> Version:
    """Publish each split as a separate table, enriched with titles and genres."""
    return out.publish(
        {name: enrich(df, sets.movies) for name, df in sets.by_name().items()}
    )


def load_snapshot(snapshot: Version) -> DataFrame:
    """Validate both splits' schemas and row counts, then union them with a ``split_name``."""
    return union_with_label(
        "split_name", **{name: snapshot.read_checked(name) for name in SPLITS}
    )


@scratch_scope()
def split_release(
    release: Release, out: Store, share: float = HOLDOUT_SHARE, seed: int = 1
) -> Version:
    """Publish a release as enriched ``train`` and ``validation`` splits, plus ``movies``.

    Invalid input is quarantined alongside them. The same ratings produce the same splits in any
    release format. Reruns return the existing version while the input files and settings are
    unchanged.
    """
    input_fingerprint, load = release.find(out.spark)

    def build(draft: Draft) -> None:
        loaded = load(draft)
        split_df = holdout_split(loaded.ratings, share, seed)
        _write_split(draft, split_df, loaded.movies, loaded.n_ratings)

    return out.reuse_or_build(f"{input_fingerprint}; share {share}, seed {seed}", build)


def _write_split(
    draft: Draft, split_df: DataFrame, movies: DataFrame, n_expected: int
) -> None:
    """Write both splits, reconcile row counts and check that validation has no cold-start rows."""
    enriched = enrich(split_df, movies)
    columns = (*RATING_COLUMNS, "title", "genres", "drawn")
    train, validation = draft.write_all(
        {
            name: enriched.filter(F.col("split_name") == name).select(*columns)
            for name in SPLITS
        }
    )
    n_written = train.count + validation.count
    check(
        n_written == n_expected,
        f"{n_expected} usable ratings gave {n_written} rows in the split",
    )
    n_cold_start = (
        flag_cold_start(validation.rows, train.rows).filter("is_cold").count()
    )
    check(
        n_cold_start == 0,
        f"{n_cold_start} validation rows have a user or movie that training lacks",
    )

"""Loaders for the three supported release formats: zip archives, text files and Parquet tables."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import is_valid_rating
from halfstar.jobs.ingest import write_catalog
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.scratch import save_scratch
from halfstar.sources import archives, text
from halfstar.sources.files import fingerprint
from halfstar.sources.listing import list_files
from halfstar.sources.store import Draft, Store
from halfstar.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class LoadedRelease:
    """A release's valid ``ratings``, their row count, and its stored ``movies`` table."""

    ratings: DataFrame
    n_ratings: int
    movies: DataFrame


class ReleaseLoader(Protocol):
    """Reads a release and writes its ``movies`` and any quarantined records to a draft."""

    def __call__(self, draft: Draft) -> LoadedRelease: ...


class Release(Protocol):
    """The source location of a dataset release."""

    def find(self, spark: SparkSession) -> tuple[str, ReleaseLoader]:
        """Return a fingerprint of the release's files and a loader for them."""


@dataclass(frozen=True)
class ZippedRelease:
    """Zip archives of rating and catalog files, stored under a path or in a Parquet table."""

    path: str

    def find(self, spark: SparkSession) -> tuple[str, ReleaseLoader]:
        """Return a fingerprint and a loader that quarantines corrupt archives and invalid lines."""
        if archives.is_archive_table(self.path):
            input_fingerprint, archives_df = fingerprint(
                spark, self.path
            ), archives.read_archives(spark, self.path)
        else:
            listing = list_files(spark, self.path)
            input_fingerprint, archives_df = (
                listing.state,
                archives.listing_to_archives(listing),
            )

        def load(draft: Draft) -> LoadedRelease:
            unpacked = archives.unpack(archives_df)
            members = (archives.RATINGS_MEMBER, archives.CATALOG_MEMBER)
            return run_concurrently(
                spark,
                lambda: _load_lines(draft, *map(unpacked.text_lines, members)),
                lambda: draft.write("damaged_archives", unpacked.damaged()),
            )[0]

        return input_fingerprint, load


@dataclass(frozen=True)
class TextRelease:
    """``::``-delimited rating and catalog text files, or directories of such files."""

    rating_files: str
    catalog_files: str
    line_end: str | None = None

    def find(self, spark: SparkSession) -> tuple[str, ReleaseLoader]:
        """Return a fingerprint and a loader that quarantines invalid lines with their file name."""
        paths = (self.rating_files, self.catalog_files)
        listings = run_concurrently(
            spark, *(partial(list_files, spark, path) for path in paths)
        )

        def load(draft: Draft) -> LoadedRelease:
            visible_dfs = (
                text.visible_lines(spark.read, path, self.line_end) for path in paths
            )
            line_dfs = map(
                partial(text.with_hidden_lines, line_end=self.line_end),
                visible_dfs,
                listings,
            )
            return _load_lines(draft, *line_dfs)

        return "; ".join(listing.state for listing in listings), load


@dataclass(frozen=True)
class StoredRelease:
    """A directory with ``ratings`` and ``movies`` tables, or the output of ``ingest_release``."""

    folder: str

    def find(self, spark: SparkSession) -> tuple[str, ReleaseLoader]:
        """Return a fingerprint and a loader that filters out ratings outside the rating scale."""
        ingested = Store(spark, self.folder).latest()
        if ingested:
            paths = {
                "ratings": f"{ingested.path}/enriched",
                "movies": f"{ingested.path}/movies",
            }
        else:
            paths = {
                name: table_path(self.folder, name) for name in ("ratings", "movies")
            }

        def load(draft: Draft) -> LoadedRelease:
            ratings, catalog = (
                spark.read.schema(SCHEMAS[n]).parquet(p) for n, p in paths.items()
            )
            valid_df = ratings.filter(is_valid_rating())
            n_ratings, movies = run_concurrently(
                spark, valid_df.count, lambda: draft.write("movies", catalog).rows
            )
            return LoadedRelease(valid_df, n_ratings, movies)

        return fingerprint(spark, *paths.values()), load


def _load_lines(
    draft: Draft, rating_lines: DataFrame, catalog_lines: DataFrame
) -> LoadedRelease:
    def load_ratings() -> tuple[DataFrame, int]:
        validated = save_scratch(text.validate_rating_lines(rating_lines))
        rejected = draft.write(
            "rejected_rating_lines", text.get_rejected_ratings(validated.rows)
        )
        draft.details.update(n_rating_lines=validated.count)
        return text.accepted(validated.rows), validated.count - rejected.count

    (ratings, n_ratings), movies = run_concurrently(
        draft.spark, load_ratings, lambda: write_catalog(draft, catalog_lines)
    )
    return LoadedRelease(ratings, n_ratings, movies)

"""Ingestion of text releases. Invalid lines are quarantined with their origin and never fail a job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.operators.prepare import enrich
from halfstar.plans.scratch import scratch_scope
from halfstar.sources import text
from halfstar.sources.archives import unpack
from halfstar.sources.store import Draft, Store, Version

REJECTED = "rejected_rating_lines"


def _validate_and_write_ratings(
    draft: Draft,
    lines: DataFrame,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Validate and transform lines in one pass, write valid rows to ``name``, quarantine the rest."""
    observation = Observation()
    quarantine_columns = [*lines.columns, "reason"]
    validated = transform(
        text.validate_rating_lines(
            lines.observe(observation, F.count("*").alias("n_lines"))
        )
    )
    columns_by_table = {
        name: validated.drop(*quarantine_columns).columns,
        REJECTED: quarantine_columns,
    }
    table_name = F.when(F.isnull("reason"), name).otherwise(REJECTED)
    n_rows = sum(
        table.count
        for table in draft.write_divided(validated, table_name, columns_by_table)
    )
    # Spark reports no observed metrics for a subplan that it prunes as empty.
    n_lines = observation.get["n_lines"] if n_rows else lines.count()
    check(
        n_rows == n_lines, f"{n_lines} lines gave {n_rows} ratings and rejected lines"
    )
    draft.details.update(n_rating_lines=n_lines)


def quarantine_ratings(lines: DataFrame, out: Store) -> Version:
    """Publish only the ``rejected_rating_lines``."""
    return out.publish(
        {REJECTED: text.get_rejected_ratings(text.validate_rating_lines(lines))}
    )


def write_catalog(draft: Draft, lines: DataFrame) -> DataFrame:
    """Write ``movies`` and ``rejected_catalog_lines``, and return the movies."""
    catalog = text.parse_catalog(lines)
    rejected = text.get_rejected_catalog_lines(lines)
    movies, _ = draft.write_all({"movies": catalog, "rejected_catalog_lines": rejected})
    return movies.rows


def ingest_ratings(lines: DataFrame, out: Store) -> Version:
    """Publish typed ``ratings`` and ``rejected_rating_lines``, which together cover every line."""
    draft = out.draft()
    _validate_and_write_ratings(draft, lines, "ratings", lambda df: df)
    return draft.commit()


def ingest_catalog(lines: DataFrame, out: Store) -> Version:
    """Publish each parsed line to ``entries``, or to ``rejected_lines`` if it has no movie id."""
    draft = out.draft()
    parsed = text.parse_catalog_fields(lines)
    table_name = F.when(F.isnull("movie_id"), "rejected_lines").otherwise("entries")
    columns_by_table = dict.fromkeys(("entries", "rejected_lines"), parsed.columns)
    draft.write_divided(parsed, table_name, columns_by_table)
    return draft.commit()


def ingest_release(
    rating_lines: DataFrame, catalog_lines: DataFrame, out: Store
) -> Version:
    """Publish the ``enriched`` ratings of a release, its ``movies`` and its rejected lines."""
    draft = out.draft()
    movies = write_catalog(draft, catalog_lines)
    _validate_and_write_ratings(
        draft, rating_lines, "enriched", lambda df: enrich(df, movies)
    )
    return draft.commit()


@scratch_scope()
def extract_archives(archives: DataFrame, out: Store) -> Version:
    """Publish the ``lines`` of all archived rating and catalogue files, and ``damaged_archives``."""
    unpacked = unpack(archives)
    return out.publish(
        {"lines": unpacked.lines(), "damaged_archives": unpacked.damaged()}
    )

"""Rating table comparisons: row-level diffs between versions and distribution drift between sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.errors import check
from halfstar.functions.metrics import sum_or_zero
from halfstar.operators.differences import (
    HashTree,
    count_rows_in_differing_ranges,
    write_with_hash_tree,
)
from halfstar.operators.drift import compare_distributions
from halfstar.plans.scratch import scratch_scope
from halfstar.sources.sorted_files import MergeFn
from halfstar.sources.store import Store, Version
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS


def store_rating_version(
    ratings: DataFrame, table: Store, merge: MergeFn | None = None
) -> Version:
    """Publish ``ratings`` with a hash tree so they can be diffed against any other version.

    Rows are stored as is unless a ``merge`` function such as ``current_ratings`` is given.
    """
    draft = table.draft()
    write_with_hash_tree(
        draft, "ratings", ratings.select(*RATING_COLUMNS), USER_MOVIE_KEY, merge
    )
    return draft.commit()


@scratch_scope()
def diff_rating_versions(before: Version, after: Version, out: Store) -> Version:
    """Publish the ``differences`` between two stored versions, and their ``totals`` by ``change``.

    A row differs if its occurrence counts, ``n_before`` and ``n_after``, are not equal. It is
    ``added`` or ``removed`` if its user-movie pair is missing from one version, ``deduplicated``
    if the row exists in both, and ``revised`` otherwise.
    """
    hash_trees = (HashTree.load(version, "ratings") for version in (before, after))
    change_type = F.expr("""CASE
        WHEN had = 0 THEN 'added' WHEN has = 0 THEN 'removed'
        WHEN n_before > 0 AND n_after > 0 THEN 'deduplicated' ELSE 'revised'
    END AS change""")
    differences = count_rows_in_differing_ranges(*hash_trees).filter(
        "n_before != n_after"
    )
    differences = differences.select("*", change_type).drop("had", "has")

    draft = out.draft()
    net_change = sum_or_zero(F.col("n_after") - F.col("n_before"))
    written = draft.write("differences", differences, net=net_change)
    expected_delta = after.count("ratings") - before.count("ratings")
    actual_delta = written.measures["net"]
    check(
        actual_delta == expected_delta,
        f"the differences add up to {actual_delta} rows, but the growth is {expected_delta}",
    )
    sums = (F.sum(name).alias(name) for name in ("n_before", "n_after"))
    draft.write(
        "totals",
        written.rows.groupBy("change").agg(F.count("*").alias("n_rows"), *sums),
    )
    return draft.commit(before=before.path, after=after.path)


@scratch_scope()
def compare_sets(
    training: DataFrame, others: dict[str, DataFrame], out: Store
) -> Version:
    """Publish a ``comparison`` of each named dataset's distributions against ``training``."""
    return out.publish({"comparison": compare_distributions(training, others)})

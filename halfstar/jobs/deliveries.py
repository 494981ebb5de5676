"""Tracking of applied deliveries, so a stored table processes each ``delivery_id`` exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.plans.scratch import Scratch, save_scratch
from halfstar.sources.layers import LayeredTable
from halfstar.sources.store import Draft, Version

_APPLIED_DELIVERIES_TABLE = LayeredTable(
    "deliveries", "delivery_id BIGINT", lambda ids: ids, ("delivery_id",)
)


def register_new_deliveries(
    load: DataFrame, draft: Draft, previous: Version
) -> Scratch:
    """Return the deduplicated, unapplied deliveries in ``load`` and record their ids in ``draft``.

    If several rows in a load share an id, the one that sorts first is kept. Applied ids are looked
    up by key, so a load containing only new ids skips almost all existing files.
    """
    min_row = F.min(F.struct(*load.drop("delivery_id").columns)).alias("row")
    deduplicated = (
        load.groupBy("delivery_id").agg(min_row).select("delivery_id", "row.*")
    )
    applied_ids = _APPLIED_DELIVERIES_TABLE.matching(draft.spark, previous, load)
    new_deliveries = save_scratch(
        deduplicated.join(applied_ids, "delivery_id", "left_anti").select(*load.columns)
    )
    if new_deliveries.count:
        _APPLIED_DELIVERIES_TABLE.add(
            draft, previous, new_deliveries.rows.select("delivery_id")
        )
    return new_deliveries

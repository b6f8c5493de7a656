"""Incrementally update stored tables as revisions arrive. Only changed rows are written."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hourtide.columns import TIME
from hourtide.functions.clock import date_of
from hourtide.operators.joins import prefilter_by_hash
from hourtide.operators.revisions import (
    STATION_DAY_KEYS,
    POINT_KEYS,
    get_point_updates,
    build_base_station_days,
    build_base_points,
    recompute_station_days,
    winners,
    with_revision_status,
)
from hourtide.session import checkpoint
from hourtide.sources.store import DELETED, JobOutput


def merge_revisions(
    facts: DataFrame, batches: Iterable[DataFrame], output: JobOutput
) -> DataFrame:
    """Upsert revision batches into the ``ridership`` table, initialized from ``facts`` if missing, and return it.

    A withdrawn data point is kept as a tombstone so that an older revision cannot restore it.
    Each batch is committed atomically.
    """
    table = output.table("ridership", POINT_KEYS, time=TIME, keep_deleted=True)
    if not table.exists():
        table.replace(build_base_points(facts))
    for batch in batches:
        latest_revisions = checkpoint(winners(batch))
        stored = table.lookup(
            latest_revisions.select(*POINT_KEYS), include_deleted=True
        )
        table.upsert(
            get_point_updates(stored, latest_revisions).withColumn(
                DELETED, col("withdrawn")
            )
        )
    return with_revision_status(table.read())


def refresh_station_days(
    facts: DataFrame,
    revisions: DataFrame,
    output: JobOutput,
    arrived: DataFrame | None = None,
) -> DataFrame:
    """Apply ``revisions`` to the ``station_days`` table, initialized from ``facts`` if missing, and return it.

    ``revisions`` is the full log. Pass the revisions received since the last refresh as ``arrived`` to
    recompute only the affected station-days.
    """
    table = output.table("station_days", STATION_DAY_KEYS, time="date")
    if not table.exists():
        table.replace(build_base_station_days(facts))
    date = date_of(TIME)
    if arrived is None:
        latest_revisions = checkpoint(winners(revisions).withColumn("date", date))
    else:
        affected_days = checkpoint(
            arrived.withColumn("date", date).select(*STATION_DAY_KEYS).distinct()
        )
        candidates = winners(
            prefilter_by_hash(revisions.withColumn("date", date), affected_days)
        )
        latest_revisions = checkpoint(
            candidates.withColumn("date", date).join(
                affected_days, STATION_DAY_KEYS, "left_semi"
            )
        )
    stored = table.lookup(latest_revisions.select(*STATION_DAY_KEYS))
    table.upsert(recompute_station_days(stored, facts, latest_revisions))
    return table.read().drop("n_rows")

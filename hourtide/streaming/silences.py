"""Detection of per-station reporting gaps in a stream of ridership rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc_nulls_first,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from hourtide.columns import STATION, TIME
from hourtide.functions.clock import add_hours, hours_between
from hourtide.operators.rollups import station_hours
from hourtide.session import checkpoint
from hourtide.sources.store import DELETED, JobOutput, StoredTable
from hourtide.streaming.job import StreamJob

BOUNDARY_COLUMNS = ("first_hour", "last_hour")


def _duration_hours() -> Column:
    return hours_between(*BOUNDARY_COLUMNS) + 1


class GapDetector(StreamJob):
    """Maintains ``silences``: each station's gaps of at least ``min_hours`` consecutive hours without data.

    The periods before a station's first and after its last observed hour are stored as open-ended gaps
    with a null boundary. A new row can only split an existing gap, so observed hours need not be stored,
    and a batch rewrites only the gaps that contain its rows. Gaps are partitioned by end month, so those
    that ended before a batch's earliest month are pruned from the scan.
    """

    def __init__(self, output: JobOutput, min_hours: int = 3) -> None:
        if min_hours < 1:
            raise ValueError(f"A spell lasts at least one hour, got {min_hours}")
        super().__init__(output)
        self.min_hours = min_hours

    @property
    def table(self) -> StoredTable:
        return self.output.table("silences", [STATION, "last_hour"], time="last_hour")

    def _breaks(self, observed: DataFrame) -> DataFrame:
        """Return the observed hours inside a gap, with that gap's boundaries. A new station has one unbounded gap."""
        if not self.table.exists():
            return observed.withColumns(
                dict.fromkeys(BOUNDARY_COLUMNS, lit(None).cast("timestamp_ntz"))
            )
        observed = checkpoint(observed)
        stored_gaps = self.table.lookup(
            observed.select(STATION).distinct(),
            since=observed.agg(F.min(TIME)).first()[0],
        )
        gap_ends = stored_gaps.select(
            STATION,
            col("last_hour").alias(TIME),
            struct(*BOUNDARY_COLUMNS).alias("own"),
        )
        timeline = gap_ends.unionByName(observed, allowMissingColumns=True)
        descending_window = Window.partitionBy(STATION).orderBy(desc_nulls_first(TIME))
        with_next_gap = timeline.withColumn(
            "next_to_end", F.min("own").over(descending_window)
        )
        is_in_gap = coalesce(col(TIME) >= col("next_to_end.first_hour"), lit(True))
        return with_next_gap.filter(col("own").isNull() & is_in_gap).select(
            STATION, TIME, "next_to_end.*"
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        if self.table.has(tag):
            return
        split_points = self._breaks(station_hours(batch).select(STATION, TIME))
        gap_window = Window.partitionBy(STATION, "first_hour").orderBy(TIME)
        split_points = split_points.withColumns(
            {
                "previous": lag(TIME).over(gap_window),
                "next": lead(TIME).over(gap_window),
            }
        )

        def build_segment(start: Column, end: Column, replaces: bool) -> Column:
            return struct(
                start.alias("first_hour"),
                end.alias("last_hour"),
                lit(replaces).alias("replaces"),
            )

        # The segment after a gap's last split point has the same key as that gap, so it updates or deletes the stored row.
        gap_before = build_segment(
            coalesce(add_hours("previous", 1), "first_hour"),
            add_hours(TIME, -1),
            replaces=False,
        )
        gap_after = when(
            col("next").isNull(),
            build_segment(add_hours(TIME, 1), col("last_hour"), replaces=True),
        )
        segments = split_points.select(
            STATION, inline(array_compact(array(gap_before, gap_after)))
        )
        changes = segments.withColumn(
            DELETED, coalesce(_duration_hours() < self.min_hours, lit(False))
        )
        self.table.upsert(
            changes.filter(col("replaces") | ~col(DELETED)).drop("replaces"), tag
        )

    def result(self) -> DataFrame:
        """Return the gaps bounded by two observed hours, with their duration."""
        return self.table.read().dropna().withColumn("n_hours", _duration_hours())

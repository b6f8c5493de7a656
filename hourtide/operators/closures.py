"""Coverage of each station-hour by closures (construction works and outages).

A range join between hours and closures would be quadratic for a station with many of both.
Instead, closures are aggregated into count deltas, with at most one row per station and hour,
and a running sum over each station's hours gives the number of active closures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from hourtide.columns import FACT_ROLES, ColumnRoles
from hourtide.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    hour_ceiling,
    hour_start,
    midnight,
)
from hourtide.functions.numbers import total


def _intervals(closures: DataFrame, station: str) -> DataFrame:
    """Return the distinct non-empty closure intervals, with their bounds rounded outward and inward to the hour."""
    has_duration = col("ends_at").isNull() | (col("ends_at") > col("starts_at"))
    intervals = (
        closures.filter(has_duration)
        .select("closure_id", station, "starts_at", "ends_at")
        .distinct()
    )
    return intervals.withColumns(
        {
            "outer_start": hour_start("starts_at"),
            "outer_end": hour_ceiling("ends_at"),
            "inner_start": hour_ceiling("starts_at"),
            "inner_end": hour_start("ends_at"),
        }
    )


def _closure_count_deltas(intervals: DataFrame, station: str, time: str) -> DataFrame:
    """Compute per-hour deltas in the counts of closures that overlap the hour and that fully cover it."""
    has_full_hour = coalesce(col("inner_start") < col("inner_end"), lit(True)).cast(
        "int"
    )

    def make_delta(bound: str, overlap: int, full: Column | int) -> Column:
        return struct(
            col(bound).alias(time),
            lit(overlap).alias("_touching"),
            lit(full).alias("_filling"),
        )

    deltas = array(
        make_delta("outer_start", 1, 0),
        make_delta("outer_end", -1, 0),
        make_delta("inner_start", 0, has_full_hour),
        make_delta("inner_end", 0, -has_full_hour),
    )
    events = intervals.select(station, inline(deltas)).dropna(subset=time)
    return events.groupBy(station, time).agg(
        *[F.sum(name).alias(name) for name in ("_touching", "_filling")]
    )


def _partial_coverage(intervals: DataFrame, station: str, time: str) -> DataFrame:
    """Compute the fraction of each hour covered by closures that start or end in it, counting overlaps once."""
    boundary_hours = intervals.withColumn(
        time, explode(array_compact(array("outer_start", "inner_end")))
    )
    clipped = boundary_hours.groupBy(
        station, time, greatest("starts_at", time).alias("start")
    ).agg(F.max(least("ends_at", add_hours(time, 1))).alias("end"))
    preceding_window = (
        Window.partitionBy(station, time)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_duration = col("end") - least(
        "end", greatest("start", F.max("end").over(preceding_window))
    )
    covered_seconds = F.sum("new_time").cast("decimal(18, 6)").cast("double")
    by_hour = clipped.withColumn("new_time", added_duration).groupBy(station, time)
    return by_hour.agg((covered_seconds / SECONDS_PER_HOUR).alias("_partial"))


def with_closures(
    hours: DataFrame, closures: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Add ``n_closures``, the number of closures overlapping the hour, and ``sample_weight``, the uncovered fraction.

    ``hours`` holds station-hours keyed by their start time. A closure covers the half-open interval
    ``[starts_at, ends_at)`` and is open-ended if ``ends_at`` is null.
    """
    station, time = roles.station, roles.time
    intervals = _intervals(closures, station)
    deltas = _closure_count_deltas(intervals, station, time)
    partial_coverage = _partial_coverage(intervals, station, time)
    events = deltas.join(partial_coverage, [station, time], "left")
    timeline = hours.withColumn("_is_hour", lit(True)).unionByName(
        events, allowMissingColumns=True
    )

    running_window = Window.partitionBy(station).orderBy(time)
    hour_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    active_counts = {
        name: coalesce(F.sum(name).over(running_window), lit(0))
        for name in ("_touching", "_filling")
    }
    uncovered_fraction = 1 - coalesce(F.max("_partial").over(hour_window), lit(0.0))
    weight = when(active_counts["_filling"] > 0, 0.0).otherwise(uncovered_fraction)
    annotated = timeline.withColumns(
        {"n_closures": active_counts["_touching"], "sample_weight": weight}
    )
    return annotated.filter("_is_hour").select(
        *hours.columns, "n_closures", "sample_weight"
    )


def explain_gaps(
    gaps: DataFrame, closures: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Count each station's ``missing_hours``, split by whether they overlap a closure or are unexplained."""
    hours = gaps.select(
        roles.station, add_hours(midnight("date"), col("hour")).alias(roles.time)
    )
    n_closed = total((col("n_closures") > 0).cast("int"))
    return (
        with_closures(hours, closures, roles)
        .groupBy(roles.station)
        .agg(
            count("*").alias("n_missing"),
            n_closed.alias("n_closed"),
            (count("*") - n_closed).alias("n_unexplained"),
        )
    )

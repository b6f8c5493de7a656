"""Apply late-arriving revisions. Each updates or withdraws one data point, keyed by station, hour, payment method and fare class.

The latest revision of a data point is chosen by publication time, with ties broken by the highest id. This
maximum does not depend on ordering, batching or duplicates, so neither does any merge built on it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from hourtide.columns import FARE, MEASURE, PAYMENT, STATION, TIME
from hourtide.functions.clock import date_of
from hourtide.functions.numbers import total
from hourtide.operators.joins import join_null_safe, prefilter_by_hash, with_merge_hint
from hourtide.operators.rollups import station_days
from hourtide.operators.selection import deduplicate_by_precedence

POINT_KEYS = (STATION, TIME, PAYMENT, FARE)
STATION_DAY_KEYS = [STATION, "date"]
COUNT_COLUMNS = (MEASURE, "transfers")
PRECEDENCE_COLUMNS = ("published_at", "revision_id")
ROWS_PER_TASK = 1_000_000


def build_base_points(facts: DataFrame) -> DataFrame:
    """Aggregate facts into baseline data points, with no revisions applied.

    ``exported`` preserves a point's original ridership across updates; it is null for points
    inserted by a revision.
    """
    # Keys are nearly unique, so map-side aggregation would only waste memory. Partitioning by station-hour makes
    # the shuffle compress well, and partitions are kept small enough to aggregate and sort without spilling.
    n_partitions = max(
        math.ceil(facts.count() / ROWS_PER_TASK),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    points = (
        facts.repartition(n_partitions, STATION, TIME)
        .groupBy(*POINT_KEYS)
        .agg(*[total(name).alias(name) for name in COUNT_COLUMNS])
    )
    return points.withColumns(
        {
            "published_at": lit(None).cast("timestamp_ntz"),
            "revision_id": lit(None).cast("long"),
            "withdrawn": lit(False),
            "exported": col(MEASURE),
        }
    )


def winners(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each data point."""
    return deduplicate_by_precedence(
        revisions.select(*POINT_KEYS, *COUNT_COLUMNS, *PRECEDENCE_COLUMNS, "withdrawn"),
        POINT_KEYS,
        *PRECEDENCE_COLUMNS,
    )


def get_point_updates(stored: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert for data points whose latest revision is newer than their ``stored`` state."""
    applied = stored.select(
        *POINT_KEYS, "exported", struct(*PRECEDENCE_COLUMNS).alias("applied")
    )
    is_newer = col("applied.revision_id").isNull() | (
        struct(*PRECEDENCE_COLUMNS) > col("applied")
    )
    return (
        join_null_safe(latest_revisions, with_merge_hint(applied), POINT_KEYS, "left")
        .filter(is_newer)
        .drop("applied")
    )


def with_revision_status(points: DataFrame) -> DataFrame:
    """Label each data point ``kept``, ``updated`` or ``inserted``, alongside the id of its last applied revision."""
    origin = when(col("revision_id").isNull(), "kept").when(
        col("exported").isNull(), "inserted"
    )
    return points.select(
        *POINT_KEYS,
        *COUNT_COLUMNS,
        origin.otherwise("updated").alias("origin"),
        "revision_id",
    )


def build_base_station_days(facts: DataFrame) -> DataFrame:
    """Compute station-day totals with no revisions applied, including the source row count ``n_rows``."""
    days = station_days(facts, {"n_rows": count("*")}).withColumnRenamed(
        MEASURE, "old_ridership"
    )
    return days.withColumns(
        {"new_ridership": col("old_ridership"), "n_revised_keys": lit(0).cast("long")}
    )


def recompute_station_days(
    stored: DataFrame, facts: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Recompute the station-days in ``latest_revisions``, which must cover every revised data point of those days.

    The new total is the exported total, minus the superseded rows, plus their revised values.
    Only the superseded rows are re-aggregated, and applying the result is idempotent.
    """
    revised_keys = latest_revisions.select(*POINT_KEYS)
    points = (
        prefilter_by_hash(facts, revised_keys)
        .groupBy(*POINT_KEYS)
        .agg(F.sum(MEASURE).alias(MEASURE), count("*").alias("n"))
    )
    superseded = join_null_safe(
        points, with_merge_hint(revised_keys), POINT_KEYS, "left_semi"
    )
    removed = station_days(superseded, {"n_removed": F.sum("n")}).withColumnRenamed(
        MEASURE, "removed"
    )
    is_active = ~col("withdrawn")
    added = latest_revisions.groupBy(STATION, date_of(TIME).alias("date")).agg(
        total(when(is_active, col(MEASURE))).alias("added"),
        bool_or(is_active).alias("any_stands"),
        count("*").alias("n_revised_keys"),
    )
    exported = stored.select(*STATION_DAY_KEYS, "old_ridership", "n_rows")
    days = added.join(with_merge_hint(exported), STATION_DAY_KEYS, "left").join(
        with_merge_hint(removed), STATION_DAY_KEYS, "left"
    )
    has_active_rows = col("any_stands") | (col("n_rows") > col("n_removed"))
    new_total = when(
        has_active_rows, zeroifnull("old_ridership") - col("removed") + col("added")
    )
    return days.fillna(0, ["n_rows", "n_removed", "removed"]).select(
        *STATION_DAY_KEYS,
        "old_ridership",
        "n_rows",
        new_total.alias("new_ridership"),
        "n_revised_keys",
    )


def split_by_publication_date(revisions: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``revisions`` by publication date into at most ``n_batches`` of similar size, oldest first."""
    publication_day = unix_date(date_of("published_at"))
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = sorted(
        set(
            revisions.agg(percentile_approx(publication_day, quantiles)).collect()[0][0]
            or []
        )
    )
    batch_index = sum(
        [(publication_day > bound).cast("int") for bound in upper_bounds[:-1]], lit(0)
    )
    return [revisions.filter(batch_index == i) for i in range(len(upper_bounds))]

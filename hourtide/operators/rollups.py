"""Aggregate facts to station-hours and station-days, and enrich them with calendar fields and daily totals.

After a rollup, a station has at most one row per hour regardless of its input row count. The size of
downstream per-station windows and arrays is therefore bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    dayofmonth,
    expr,
    lit,
    map_from_entries,
    max_by,
    median,
    min_by,
    month,
    stddev,
    struct,
    weekday,
    when,
    window,
    year,
    zeroifnull,
)

from hourtide.columns import FACT_ROLES, ColumnRoles, require_columns
from hourtide.functions.clock import HOURS_PER_DAY, date_of, weekday_name
from hourtide.functions.numbers import total
from hourtide.operators.joins import join_lookup

ExtraAggregates = Mapping[str, Column | tuple[str, str]]


def _build_named_aggregate(column: str, agg_name: str, order_col: str) -> Column:
    order_if_present = when(col(column).isNotNull(), col(order_col))
    aggregates = {
        "first": lambda: min_by(column, order_if_present),
        "last": lambda: max_by(column, order_if_present),
        "sum": lambda: total(column),
        "mean": lambda: avg(column),
        "median": lambda: median(column),
        "min": lambda: F.min(column),
        "max": lambda: F.max(column),
        "std": lambda: stddev(column),
        "count": lambda: count(column),
        "nunique": lambda: count_distinct(column),
    }
    if agg_name not in aggregates:
        raise ValueError(
            f"Unknown aggregate {agg_name!r} for {column}; use one of {', '.join(aggregates)}"
        )
    return aggregates[agg_name]()


def _build_extra_aggregates(
    facts: DataFrame, extras: ExtraAggregates, roles: ColumnRoles
) -> list[Column]:
    aggregates = []
    for name, extra in extras.items():
        if not isinstance(extra, Column):
            if not isinstance(extra, tuple) or len(extra) != 2 or not all(extra):
                raise ValueError(
                    f"The extra {name!r} needs both a column and an aggregate, got {extra!r}"
                )
            require_columns(facts, extra[:1], "facts")
            extra = _build_named_aggregate(*extra, roles.order)
        aggregates.append(extra.alias(name))
    return aggregates


def station_hours(
    facts: DataFrame,
    extras: ExtraAggregates | None = None,
    by: Sequence[str] = (),
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Sum the measure per station, ``by`` columns and clock hour, omitting hours without rows.

    ``extras`` maps additional output column names to a ``(column, aggregate name)`` pair, such as
    ``("borough", "first")``, or to any aggregate expression.
    """
    require_columns(facts, [roles.station, roles.time, roles.measure], "facts")
    return (
        facts.withColumn(roles.time, window(roles.time, "1 hour").start)
        .groupBy(roles.station, *by, roles.time)
        .agg(
            total(roles.measure).alias(roles.measure),
            *_build_extra_aggregates(facts, extras or {}, roles),
        )
    )


def station_days(
    facts: DataFrame,
    extras: ExtraAggregates | None = None,
    by: Sequence[str] = (),
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Sum the measure per station, ``by`` columns and observed ``date``. See ``station_hours`` for ``extras``."""
    require_columns(facts, [roles.station, roles.time, roles.measure], "facts")
    return facts.groupBy(roles.station, *by, date_of(roles.time).alias("date")).agg(
        total(roles.measure).alias(roles.measure),
        *_build_extra_aggregates(facts, extras or {}, roles),
    )


def build_day_arrays(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Return one row per station and observed ``date``, with 24 hourly sums in ``hours`` (null for missing hours).

    This holds the same sums as ``station_hours`` in 1/24 of the rows, making it much cheaper to shuffle.
    """
    require_columns(facts, [roles.station, roles.time, roles.measure], "facts")
    derived_cols = {
        "date": date_of(roles.time),
        "_hour": F.hour(roles.time),
        "_value": zeroifnull(roles.measure),
    }
    sums = ", ".join(
        f"sum(_value) FILTER (WHERE _hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    return (
        facts.withColumns(derived_cols)
        .groupBy(roles.station, "date")
        .agg(expr(f"array({sums})").alias("hours"))
    )


def sum_hourly_arrays() -> Column:
    """Sum the ``hours`` arrays from ``build_day_arrays`` element-wise; an hour is null if all its inputs are null."""
    sums = ", ".join(f"sum(hours[{hour}])" for hour in range(HOURS_PER_DAY))
    return expr(f"array({sums})").alias("hours")


def station_day_total(roles: ColumnRoles = FACT_ROLES) -> Column:
    """Return a window expression for a station's daily total across all ``by`` groups of ``station_days``."""
    return F.sum(roles.measure).over(Window.partitionBy(roles.station, "date"))


def hour_presence_mask(time_col: str) -> Column:
    """Aggregate one day's rows into a bitmask in which bit ``h`` is set if hour ``h`` has a row."""
    return bit_or(call_function("shiftleft", lit(1), F.hour(time_col)))


def with_calendar(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Add ``year``, ``month``, ``day``, ``date``, ``hour``, ``weekday_name`` and ``weekday`` (Monday is 0)."""
    date = date_of(roles.time)
    return facts.withColumns(
        {
            "year": year(date),
            "month": month(date),
            "day": dayofmonth(date),
            "date": date,
            "hour": F.hour(roles.time),
            "weekday_name": weekday_name(weekday(date)),
            "weekday": weekday(date),
        }
    )


def compute_daily_totals(
    facts: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Return ``n_rows`` and the station-level and fare-class ridership totals per station, fare class and date."""
    return station_days(facts, {"n_rows": count("*")}, [roles.fare], roles).select(
        roles.station,
        roles.fare,
        "date",
        "n_rows",
        station_day_total(roles).alias("daily_ridership"),
        when(col(roles.fare).isNotNull(), col(roles.measure)).alias(
            "daily_ridership_fare_class"
        ),
    )


def enrich_facts(
    facts: DataFrame, roles: ColumnRoles = FACT_ROLES, totals: DataFrame | None = None
) -> DataFrame:
    """Add the calendar fields and both daily totals to every row.

    The totals are aggregated first and joined back, because a window would sort a busy station's whole day in
    one task. The join key is the station-day, with fare classes stored in a map, which keeps the lookup small
    and co-locates similar rows in a shuffle. Pass ``totals`` to reuse a ``compute_daily_totals`` result,
    including any columns added to it.
    """
    require_columns(facts, roles.required, "facts")
    totals = compute_daily_totals(facts, roles) if totals is None else totals
    # Map keys cannot be null, so wrap the nullable fare class in a struct.
    day_keys = [roles.station, "date"]
    fare_key = struct(roles.fare)
    totals_struct = struct(*totals.drop(*day_keys, roles.fare, "n_rows").columns)
    totals_by_fare = map_from_entries(
        collect_list(struct(fare_key, totals_struct))
    ).alias("_totals")
    daily_lookup = totals.groupBy(*day_keys).agg(
        F.sum("n_rows").alias("_n_rows"), totals_by_fare
    )
    dated_facts = facts.withColumn("_date", date_of(roles.time))
    enriched = join_lookup(
        dated_facts,
        daily_lookup.withColumnRenamed("date", "_date"),
        [roles.station, "_date"],
        row_count="_n_rows",
    )
    enriched = with_calendar(enriched.drop("_date", "_n_rows"), roles)
    return (
        enriched.withColumn("_totals", col("_totals")[fare_key])
        .select("*", "_totals.*")
        .drop("_totals")
    )

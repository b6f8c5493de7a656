"""Wall-clock arithmetic and calendar labels.

Timestamps are timezone-naive, and every day has 24 hours. ``date_trunc``, ``date_format`` and
``timestamp_diff`` are deliberately avoided: they convert through the session time zone, which shifts
timestamps that fall in a daylight saving time (DST) gap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofweek,
    dayofyear,
    floor,
    get,
    hour,
    lit,
    lpad,
    timestamp_add,
    when,
    year,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


class Period(NamedTuple):
    """A labelled, inclusive date range."""

    label: str
    first: dt.date
    last: dt.date


# Periods compared in demand reports, each labelled with its forecast month.
REPORT_PERIODS = (
    Period("Mar 22", dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
    Period("Feb 23", dt.date(2023, 1, 1), dt.date(2023, 2, 28)),
    Period("Jan 24", dt.date(2023, 12, 1), dt.date(2024, 12, 31)),
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    """Extract the wall-clock date from a timestamp."""
    return as_column(time).cast("date")


def midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date``."""
    return date_of(date).cast("timestamp_ntz")


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add a whole number of wall-clock hours to ``time``."""
    return timestamp_add("HOUR", lit(hours), time)


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    return add_hours(midnight(time), hour(time))


def hour_ceiling(time: Column | str) -> Column:
    """Round ``time`` up to the hour, leaving exact hours unchanged."""
    start = hour_start(time)
    return add_hours(start, (start < as_column(time)).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock hours from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    return floor((as_column(end) - as_column(start)).cast("long") / SECONDS_PER_HOUR)


def hour_of_week(time: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(time) * HOURS_PER_DAY + hour(time)


def weekday_name(weekday: Column | str) -> Column:
    """Return the full English name for a weekday number (Monday = 0)."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday))


def weekend_flag(date: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date) > 4).cast("int")


def week_key(date: Column | str) -> Column:
    """Format ``date`` as ``YYYY-WW``. Weeks start on Sunday; days before the year's first Sunday are in week 00."""
    week_number = floor((dayofyear(date) + 7 - dayofweek(date)) / 7)
    return concat_ws(
        "-",
        lpad(year(date).cast("string"), 4, "0"),
        lpad(week_number.cast("string"), 2, "0"),
    )


def period_label(
    date: Column | str, periods: Sequence[Period] = REPORT_PERIODS
) -> Column:
    """Return the label of the first period containing ``date``, or null if there is none."""
    day = date_of(date)
    return coalesce(
        *[when(day.between(start, end), label) for label, start, end in periods]
    )

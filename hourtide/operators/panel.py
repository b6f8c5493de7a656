"""Gap-free hourly series with a train/test flag: the panel that diagnostics and models start from."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    when,
)

from hourtide.columns import (
    FACT_ROLES,
    PANEL_LAYOUT,
    PERIOD,
    TEST_FLAG,
    PanelLayout,
    ColumnRoles,
)
from hourtide.functions.clock import (
    HOURS_PER_DAY,
    add_hours,
    date_of,
    hours_between,
    midnight,
)
from hourtide.operators.checks import fail_if_any, warn_if_any
from hourtide.operators.joins import join_lookup
from hourtide.operators.rollups import ExtraAggregates, station_hours
from hourtide.operators.selection import in_date_range

DEFAULT_TEST_DAYS = 14
MAX_PUSHED_RANGES = 64


def series_window(layout: PanelLayout) -> WindowSpec:
    """A window over each series from its first hour to its last."""
    return Window.partitionBy(*layout.keys).orderBy(layout.time)


def is_reversed() -> Column:
    """On rows with ``start_date`` and ``end_date``: whether the end precedes the start."""
    return col("end_date") < col("start_date")


def has_no_training_data() -> Column:
    """On rows with dates and ``test_len``: whether the test covers a sound range entirely."""
    return ~is_reversed() & (col("test_len") >= datediff("end_date", "start_date"))


def check_windows(windows: DataFrame, strict: bool = True) -> None:
    """Fail on reversed windows, or only warn unless ``strict``; warn of those with nothing to train on."""
    report = fail_if_any if strict else warn_if_any
    dated = windows.filter(is_reversed()).select(
        PERIOD, concat_ws(" to ", "start_date", "end_date").alias("dates")
    )
    report(dated, "Windows rejected because they end before they start")
    warn_if_any(
        windows.filter(has_no_training_data()).select(PERIOD),
        "Windows whose test leaves nothing to train on",
    )


def prefilter_by_windows(facts: DataFrame, windows: DataFrame, time: str) -> DataFrame:
    """``facts`` behind a literal date filter that covers all ``windows``, so that the scan skips other dates.

    Up to ``MAX_PUSHED_RANGES`` windows are listed one by one; more are covered by their overall span.
    """
    ranges = (
        windows.select("start_date", "end_date").limit(MAX_PUSHED_RANGES + 1).collect()
    )
    if len(ranges) > MAX_PUSHED_RANGES:
        ranges = windows.agg(F.min("start_date"), F.max("end_date")).collect()
    return facts.filter(
        reduce(
            operator.or_,
            [in_date_range(time, first, last) for first, last in ranges],
            lit(False),
        )
    )


def assign_windows(rows: DataFrame, windows: DataFrame, time: str) -> DataFrame:
    """A copy of each row for every window that holds its date, with that window's columns.

    Listing the windows' dates turns the range condition into an equi-join.
    """
    dates = windows.filter(~is_reversed()).withColumn(
        "_date", explode(sequence("start_date", "end_date"))
    )
    return join_lookup(
        rows.withColumn("_date", date_of(time)), dates, ["_date"], "inner"
    ).drop("_date")


def fill_gaps(
    series: DataFrame,
    layout: PanelLayout = PANEL_LAYOUT,
    constant: Sequence[str] = (),
    pad_to: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add the missing hours between each series' first and last, marked ``added``, with a value of 0.

    The columns in ``constant`` describe the whole series and are copied; all others are null in
    added hours. ``pad_to`` gives a first and a last hour to which every series is extended. A series
    that has an hour twice fails the job.
    """
    time = col(layout.time)
    order = series_window(layout)
    before, after = (
        (hours_between(time, pad_to[0]), hours_between(time, pad_to[1]))
        if pad_to
        else (lit(0), lit(0))
    )
    spans = series.withColumns(
        {
            "_from": when(
                row_number().over(order) == 1, least(before, lit(0))
            ).otherwise(0),
            "_to": coalesce(
                hours_between(time, lead(time).over(order)) - 1, greatest(after, lit(0))
            ),
        }
    )
    twice = raise_error(
        concat_ws(" ", lit("A series has an hour twice:"), *layout.keys, time)
    )
    last = when(col("_to") < 0, twice).otherwise(col("_to"))
    hours = spans.withColumn("_offset", explode(sequence("_from", last)))

    added = col("_offset") != 0
    observed = [
        name for name in series.columns if name not in (*layout.keys, *constant)
    ]
    filled = {name: when(~added, col(name)) for name in observed}
    filled[layout.time] = add_hours(time, col("_offset"))
    filled[layout.value] = when(added, 0).otherwise(col(layout.value))
    return hours.withColumns({**filled, "added": added}).drop("_from", "_to", "_offset")


def forward_fill(
    series: DataFrame, columns: Sequence[str], layout: PanelLayout = PANEL_LAYOUT
) -> DataFrame:
    """Replace nulls in each of ``columns`` by its latest earlier value in the series; leading nulls stay."""
    so_far = series_window(layout).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.withColumns(
        {name: F.last(name, ignorenulls=True).over(so_far) for name in columns}
    )


def flag_test_hours(series: DataFrame, time: str) -> DataFrame:
    """Replace the columns ``start_date``, ``end_date`` and ``test_len`` by the flag they imply: 1 for test hours.

    The test starts ``test_len`` days before ``end_date`` and both ends count, so 14 gives 15 test days.
    """
    is_test = datediff("end_date", date_of(time)) <= col("test_len")
    return series.withColumn(TEST_FLAG, is_test.cast("int")).drop(
        "start_date", "end_date", "test_len"
    )


def build_panel(
    facts: DataFrame,
    windows: DataFrame,
    *,
    extras: ExtraAggregates | None = None,
    add_zeros: bool = True,
    pad: bool = False,
    carry: bool = False,
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """One hourly series per window and station with rows in it, test hours flagged.

    ``windows`` has ``period_id``, ``start_date``, ``end_date`` and ``test_len``; they may overlap,
    and a reversed one gives no rows. Hours without rows get 0 and are marked ``added``, unless
    ``add_zeros`` is off: those within the series' own span, or with ``pad`` those of the whole
    window. ``extras`` are aggregated per hour as in ``station_hours``, and with ``carry`` their last
    known value fills the hours that have none.
    """
    layout = roles.layout(PERIOD)
    settings = ("start_date", "end_date", "test_len")
    windows = windows.select(PERIOD, *settings)
    hours = station_hours(
        prefilter_by_windows(facts, windows, roles.time), extras, roles=roles
    )
    series = assign_windows(hours, windows, roles.time)
    if add_zeros:
        whole_window = (
            midnight("start_date"),
            add_hours(midnight("end_date"), HOURS_PER_DAY - 1),
        )
        series = fill_gaps(series, layout, settings, whole_window if pad else None)
    else:
        series = series.withColumn("added", lit(False))
    if carry and extras:
        series = forward_fill(series, list(extras), layout)
    panel = flag_test_hours(series, roles.time)
    return panel.select(
        *layout.keys, layout.time, layout.value, TEST_FLAG, "added", *(extras or {})
    )


def single_window(
    like: DataFrame,
    start: dt.date,
    end: dt.date,
    test_len: int = DEFAULT_TEST_DAYS,
    period: str = "all",
) -> DataFrame:
    """A windows table of one row, in the session of ``like``."""
    settings = {
        PERIOD: period,
        "start_date": start,
        "end_date": end,
        "test_len": test_len,
    }
    return like.sparkSession.range(1).select(
        *[lit(value).alias(name) for name, value in settings.items()]
    )

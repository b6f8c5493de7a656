"""Packed series: one row per time series, with its hourly values stored in arrays.

Models, metrics and diagnostics operate on a whole series. Packing shuffles it once, without repeating
its keys for every hour, and lets downstream steps run without further shuffles. An array has one
element per hour of a study window, so its size does not depend on the number of fact rows.

In addition to its keys, a packed series has:

- ``first_hour``: the start timestamp of its first hour;
- ``n_train`` and ``n_test``: the lengths of the train and test splits;
- ``history`` and ``held_out``: the train and test values, oldest first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    element_at,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from hourtide.columns import (
    FACT_ROLES,
    PANEL_LAYOUT,
    PERIOD,
    TEST_FLAG,
    PanelLayout,
    ColumnRoles,
    require_columns,
)
from hourtide.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    add_hours,
    hours_between,
    midnight,
)
from hourtide.operators.panel import assign_windows, prefilter_by_windows
from hourtide.operators.rollups import build_day_arrays

MIN_TRAIN_HOURS = HOURS_PER_WEEK
SERIES_PER_TASK = 2_000


def pack_panel(
    panel: DataFrame, layout: PanelLayout = PANEL_LAYOUT, known: Sequence[str] = ()
) -> DataFrame:
    """Pack a gap-free panel into one row per series; missing or duplicate hours fail the job.

    Each column in ``known`` becomes an array spanning both train and test hours. These are covariates
    known in advance, such as calendar features.
    """
    require_columns(
        panel, [*layout.keys, layout.time, layout.value, TEST_FLAG, *known], "panel"
    )
    first_hour = F.min(layout.time)
    last_hour = F.max(layout.time)
    continuity_error = raise_error(
        concat_ws(" ", lit("A series has missing or repeated hours:"), *layout.keys)
    )
    series = panel.groupBy(*layout.keys).agg(
        when(hours_between(first_hour, last_hour) + 1 != count("*"), continuity_error)
        .otherwise(first_hour)
        .alias("first_hour"),
        count_if(col(TEST_FLAG) == 0).alias("n_train"),
        count_if(col(TEST_FLAG) == 1).alias("n_test"),
        sort_array(collect_list(struct(layout.time, layout.value, *known))).alias(
            "_hours"
        ),
    )
    values = col("_hours")[layout.value]
    n_train = col("n_train")
    n_test = col("n_test")
    splits = {
        "history": F.slice(values, 1, n_train),
        "held_out": F.slice(values, n_train + 1, n_test),
    }
    return series.withColumns(
        {**splits, **{name: col("_hours")[name] for name in known}}
    ).drop("_hours")


def pack_day_arrays(
    days: DataFrame, layout: PanelLayout, constant: Sequence[str] = ()
) -> DataFrame:
    """Pack ``build_day_arrays`` rows into series. The rows must include each series' ``end_date`` and ``test_len``.

    A series spans its first to its last observed hour. Missing hours stay null until
    ``fill_gaps_with_zeros`` fills them. The ``constant`` columns are series-level attributes and are preserved.
    """
    series = days.groupBy(*layout.keys).agg(
        sort_array(collect_list(struct("date", "hours"))).alias("_days"),
        *[first(name).alias(name) for name in ("end_date", "test_len", *constant)],
    )

    def pad_missing_days(day: Column, index: Column) -> Column:
        n_missing_days = zeroifnull(
            datediff(day.date, get("_days", index - 1).date) - 1
        )
        return concat(
            array_repeat(lit(None), n_missing_days * HOURS_PER_DAY), day.hours
        )

    def count_leading_nulls(hours: Column) -> Column:
        return (
            array_position(transform(hours, lambda value: value.isNotNull()), True) - 1
        )

    first_day = element_at("_days", 1)
    last_day = element_at("_days", -1)
    flattened = series.withColumns(
        {
            "_hours": flatten(transform("_days", pad_missing_days)),
            "_start": count_leading_nulls(first_day.hours),
            "_spare": count_leading_nulls(reverse(last_day.hours)),
            "_first_date": first_day.date,
        }
    )
    start = col("_start")
    end = size("_hours") - col("_spare")
    train_days = datediff("end_date", "_first_date").cast("long") - col("test_len")
    split = greatest(least(train_days * HOURS_PER_DAY, end), start)
    return flattened.select(
        *layout.keys,
        add_hours(midnight("_first_date"), start).alias("first_hour"),
        (split - start).alias("n_train"),
        (end - split).alias("n_test"),
        F.slice("_hours", start + 1, split - start).alias("history"),
        F.slice("_hours", split + 1, end - split).alias("held_out"),
        *constant,
    )


def fill_gaps_with_zeros(series: DataFrame) -> DataFrame:
    """Fill the missing hours of packed series with 0."""
    return series.withColumns(
        {name: transform(name, zeroifnull) for name in ("history", "held_out")}
    )


def build_window_series(
    facts: DataFrame, windows: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Build the packed equivalent of ``build_panel``, shuffling only station-day arrays rather than hourly rows."""
    days = assign_windows(
        build_day_arrays(prefilter_by_windows(facts, windows, roles.time), roles),
        windows,
        "date",
    )
    return fill_gaps_with_zeros(pack_day_arrays(days, roles.layout(PERIOD)))


def timestamp_at(position: Column) -> Column:
    """Return the start of the hour at 0-based ``position`` in a packed series; the position may be past its end."""
    return add_hours("first_hour", position)


def unpack_series(
    series: DataFrame, layout: PanelLayout = PANEL_LAYOUT, constant: Sequence[str] = ()
) -> DataFrame:
    """Explode packed ``series`` into an hourly panel, repeating the ``constant`` columns on every row."""
    hours = series.select(
        "*", posexplode(concat("history", "held_out")).alias("_position", layout.value)
    )
    position = col("_position")
    is_test = (position >= col("n_train")).cast("int").alias(TEST_FLAG)
    return hours.select(
        *layout.keys,
        timestamp_at(position).alias(layout.time),
        layout.value,
        is_test,
        *constant,
    )


def exclusion_reason(min_train_hours: int = MIN_TRAIN_HOURS) -> Column:
    """Return the reason a packed series cannot be backtested, or null if it is eligible."""
    return when(col("n_train") < min_train_hours, "short_training").when(
        col("n_test") < 1, "no_test_hours"
    )


def filter_backtestable(
    series: DataFrame, min_train_hours: int = MIN_TRAIN_HOURS
) -> DataFrame:
    """Keep the packed series with at least ``min_train_hours`` of training data and one test hour."""
    return series.filter(exclusion_reason(min_train_hours).isNull())


def repartition_series(
    series: DataFrame,
    n_series: int | None = None,
    min_per_partition: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Repartition packed series into full waves of balanced tasks, round-robin or hashed on the ``by`` columns.

    Spark sizes partitions by bytes, but a series is only a few kilobytes and can take up to a second to process.
    ``series`` is counted unless ``n_series`` is given, so it should be checkpointed.
    """
    n_series = series.count() if n_series is None else n_series
    n_cores = series.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_series / (n_cores * SERIES_PER_TASK))
    return series.repartition(
        max(1, min(n_series // min_per_partition, n_cores * n_waves)), *by
    )

"""Aggregates, rounding and array arithmetic that follow the library's null-handling rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    explode,
    greatest,
    lit,
    percentile,
    rint,
    sequence,
    size,
    try_divide,
    when,
    zip_with,
)

from hourtide.functions.clock import as_column

INT64_BOUND = 2.0**63


def total(values: Column | str) -> Column:
    """Sum the values in a group, treating nulls as 0. An all-null group sums to 0."""
    return coalesce(F.sum(values), lit(0))


def quartiles(values: Column | str) -> Column:
    """Return a group's exact, linearly interpolated 25th and 75th percentiles as an array.

    Spark holds each group's distinct values in memory, so use this only where the calendar
    limits the group size. Use ``operators.quantiles`` for columns of arbitrary size.
    """
    return percentile(values, [0.25, 0.75])


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(value)) < float("inf")


def whole_forecast(predicted: Column | str) -> Column:
    """Round a forecast to an integer, half to even. Negatives are kept; values outside the int64 range become null."""
    rounded = rint(predicted)
    return when(
        (rounded >= -INT64_BOUND) & (rounded < INT64_BOUND), rounded.cast("long")
    )


def ascending_sequence(start: Column | int, stop: Column, step: int = 1) -> Column:
    """Return the array ``start, start + step, ...`` up to ``stop`` inclusive, or an empty array if ``stop < start``."""
    start_col = lit(start)
    return when(start_col <= stop, sequence(start_col, stop, lit(step))).otherwise(
        array()
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's elements, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def differences(values: Column | str, lag: int = 1) -> Column:
    """Compute the lagged differences ``y(t) - y(t - lag)`` of an array, omitting the first ``lag`` positions."""
    length = greatest(size(values) - lag, lit(0))
    return zip_with(
        F.slice(values, lag + 1, length),
        F.slice(values, 1, length),
        lambda current, lagged: current - lagged,
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however often it is referenced downstream. Use in a separate ``select``.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that reference it,
    but never inlines a generator's output.
    """
    return explode(array(value))

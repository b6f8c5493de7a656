"""Forecast error metrics.

A metric is any function ``(truth, forecast, history) -> Column`` over three array columns of one
series: the actual test values, the forecasts for the same hours, and the training values.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, size, sqrt, try_divide, zip_with

from hourtide.functions.clock import HOURS_PER_DAY
from hourtide.functions.numbers import array_sum

Metric = Callable[[Column, Column, Column], Column]


def _mean_loss(
    truth: Column, forecast: Column, loss_fn: Callable[[Column], Column]
) -> Column:
    losses = zip_with(
        forecast,
        truth,
        lambda predicted, actual: loss_fn(predicted.cast("double") - actual),
    )
    return try_divide(array_sum(losses), size(truth))


def mean_absolute_error(truth: Column, forecast: Column, history: Column) -> Column:
    """Compute MAE, the mean of ``|forecast - truth|``."""
    return _mean_loss(truth, forecast, F.abs)


def root_mean_squared_error(truth: Column, forecast: Column, history: Column) -> Column:
    """Compute RMSE, the square root of the mean of ``(forecast - truth)^2``."""
    return sqrt(_mean_loss(truth, forecast, lambda error: error * error))


def mean_error(truth: Column, forecast: Column, history: Column) -> Column:
    """Compute the forecast bias, which is positive when forecasts are too high on average."""
    return _mean_loss(truth, forecast, lambda error: error)


def naive_scale(history: Column | str, season_length: int = HOURS_PER_DAY) -> Column:
    """Compute the in-sample MAE of the seasonal naive forecast; null unless the history exceeds one season."""
    length = greatest(size(history) - season_length, lit(0))
    return _mean_loss(
        F.slice(history, season_length + 1, length), F.slice(history, 1, length), F.abs
    )


def scaled_error(season_length: int = HOURS_PER_DAY) -> Metric:
    """Build a mean absolute scaled error (MASE) metric (Hyndman and Koehler 2006); null if the scale is null or 0.

    MASE is comparable across stations of any size and, unlike percentage errors, handles zero-demand hours.
    """

    def metric(truth: Column, forecast: Column, history: Column) -> Column:
        return try_divide(
            mean_absolute_error(truth, forecast, history),
            naive_scale(history, season_length),
        )

    return metric


def blended_scaled_error(weights: Mapping[int, float]) -> Metric:
    """Build a weighted sum of MASE metrics, one per season length in ``weights``; null if any term is null."""
    if not weights:
        raise ValueError("A blended error needs at least one season")

    def metric(truth: Column, forecast: Column, history: Column) -> Column:
        terms = [
            scaled_error(season_length)(truth, forecast, history) * weight
            for season_length, weight in weights.items()
        ]
        return reduce(operator.add, terms)

    return metric


DAILY_SCALED_ERROR = scaled_error()

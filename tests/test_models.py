"""Test per-series models against reference recursions and exhaustive searches."""

from dataclasses import replace

import numpy as np
import pytest
from hourtide.forecasting.recursive import LeastSquares, RecursiveForecaster


def fit_and_forecast(forecaster, history, horizon=60, **exogenous):
    series = {
        "history": np.array(history, float),
        "steps": np.arange(1, horizon + 1),
        **exogenous,
    }
    series["model"] = forecaster.fit_models([series])[0]
    return (
        series["model"],
        forecaster.one_step(series),
        forecaster.extend([series], horizon)[0],
    )


def lag_polynomial(nonseasonal, seasonal):
    seasonal_polynomial = np.zeros(24 * len(seasonal) + 1)
    seasonal_polynomial[::24] = [1, *seasonal]
    return np.convolve([1, *nonseasonal], seasonal_polynomial)[1:]


def fit_brute_force_tree(lags, residuals, depth, min_rows):
    splits = [
        lags[:, feature] <= value
        for feature in range(lags.shape[1])
        for value in np.unique(lags[:, feature])
    ]
    valid_splits = [
        left for left in splits if min_rows <= left.sum() <= len(left) - min_rows
    ]
    predictions = np.full(len(residuals), residuals.mean())
    if depth and valid_splits:
        left = min(
            valid_splits,
            key=lambda left: sum(
                residuals[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            predictions[mask] = fit_brute_force_tree(
                lags[mask], residuals[mask], depth - 1, min_rows
            )
    return predictions


def test_least_squares_recovers_recurrence_and_rejects_collinear_lags():
    sine_wave = 10 + np.sin(np.arange(130) / 3)
    np.testing.assert_allclose(
        fit_and_forecast(RecursiveForecaster(LeastSquares(), 2), sine_wave[:70])[2],
        sine_wave[70:],
    )
    linear_series = {"history": np.arange(50.0)}
    short_series = {"history": sine_wave[:3]}
    assert RecursiveForecaster(LeastSquares(), 3).fit_models(
        [linear_series, short_series]
    ) == [None, None]

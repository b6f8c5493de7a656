"""Recursive forecasting with any regressor: fit on lag features, then feed predictions back as inputs."""

from __future__ import annotations

import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from hourtide.forecasting.base import SeriesForecaster
from hourtide.operators.arrow import Record, with_computed_columns
from hourtide.operators.regression import (
    has_full_column_rank,
    build_lag_matrix,
    add_intercept,
)

TrainingData = tuple[np.ndarray, np.ndarray]
Predictor = Callable[[np.ndarray], np.ndarray]

ROWS_PER_UPDATE = 48


class Regressor(Protocol):
    """Interface for fitting one model per (lags, targets) dataset and predicting with a batch of models."""

    model_fields: str

    def fit(self, datasets: Sequence[TrainingData]) -> list[Record | None]:
        """Return a fitted model for each dataset, or None where one cannot be fitted."""

    def predictor(self, models: Sequence[Record]) -> Predictor:
        """Return a function mapping lags of shape (models, rows, lags) to predictions of shape (models, rows)."""


def predict_recursive(
    predict: Predictor, last_windows: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast ``horizon`` steps from each row of ``last_windows`` (a series' latest values, oldest first)."""
    n_series, window = last_windows.shape
    values = np.concatenate([last_windows, np.empty((n_series, horizon))], axis=1)
    with np.errstate(over="ignore", invalid="ignore"):
        for step in range(horizon):
            values[:, window + step] = predict(
                values[:, None, step : step + window][:, :, ::-1]
            )[:, 0]
    return values[:, window:]


@dataclass(frozen=True)
class RecursiveForecaster(SeriesForecaster):
    """Fits one ``regressor`` per series on ``window_length`` lags. Predictions are fed back unrounded."""

    regressor: Regressor
    window_length: int

    def __post_init__(self) -> None:
        if self.window_length < 1:
            raise ValueError(
                f"The window length must be positive, got {self.window_length}"
            )

    @property
    def model_fields(self) -> str:
        return self.regressor.model_fields

    def fit_models(self, batch: Sequence[Record]) -> list[Record | None]:
        window = self.window_length
        histories = [series["history"] for series in batch]
        datasets = [
            (build_lag_matrix(history, window), history[window:])
            for history in histories
            if len(history) > window
        ]
        models = iter(self.regressor.fit(datasets) if datasets else [])
        return [
            next(models) if len(history) > window else None for history in histories
        ]

    def extend(self, batch: Sequence[Record], horizon: int) -> np.ndarray:
        last_windows = np.stack(
            [series["history"][-self.window_length :] for series in batch]
        )
        return predict_recursive(
            self.regressor.predictor([series["model"] for series in batch]),
            last_windows,
            horizon,
        )

    def one_step(self, series: Record) -> np.ndarray:
        lags = build_lag_matrix(series["history"], self.window_length)
        fitted = self.regressor.predictor([series["model"]])(lags[None])[0]
        return np.concatenate([np.full(self.window_length, np.nan), fitted])


def _linear_predictor(weights: np.ndarray) -> Predictor:
    return lambda lags: weights[:, :1] + (lags * weights[:, None, 1:]).sum(axis=2)


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept. Coefficients start at lag 1; collinear lags yield no model."""

    model_fields = "intercept double, coefficients array<double>"

    def fit(self, datasets: Sequence[TrainingData]) -> list[Record | None]:
        models = []
        for lags, targets in datasets:
            design = add_intercept(lags)
            weights = (
                np.linalg.lstsq(design, targets, rcond=0)[0]
                if has_full_column_rank(design)
                else None
            )
            models.append(
                None
                if weights is None
                else {"intercept": weights[0], "coefficients": weights[1:]}
            )
        return models

    def predictor(self, models: Sequence[Record]) -> Predictor:
        return _linear_predictor(
            np.array([[model["intercept"], *model["coefficients"]] for model in models])
        )


def _expanding_least_squares(
    design: np.ndarray, targets: np.ndarray, n_initial: int
) -> np.ndarray:
    """Return the weights fitted on all preceding rows, for each row from ``n_initial`` onward.

    Uses blockwise recursive least squares: each row updates the weights by its one-step error times a gain,
    and one triangular factor yields both for the whole block. The initial fit must have a unique solution.
    """
    augmented = np.column_stack([design, targets])
    n_features = design.shape[1]
    r_factor = np.linalg.qr(augmented[:n_initial], mode="r")
    weights = []
    for start in range(n_initial, len(augmented), ROWS_PER_UPDATE):
        block = augmented[start : start + ROWS_PER_UPDATE]
        # In this basis the preceding rows' design matrix is orthonormal, and its weights are the last column of R.
        r_inverse = np.linalg.inv(r_factor[:n_features, :n_features])
        prior_weights = r_factor[:n_features, n_features]
        rows = block[:, :n_features] @ r_inverse
        block_factor = np.linalg.qr(np.vstack([rows.T, np.eye(len(rows))]), mode="r").T
        solution = np.linalg.solve(
            block_factor,
            np.column_stack([rows, block[:, n_features] - rows @ prior_weights]),
        )
        updates = solution[:, :n_features] * solution[:, n_features:]
        weights.append(
            (prior_weights + np.cumsum(updates, axis=0) - updates) @ r_inverse.T
        )
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return np.concatenate(weights)


@dataclass(frozen=True)
class LinearRecursiveForecaster(RecursiveForecaster):
    """A least-squares ``RecursiveForecaster`` that updates its fit incrementally across folds instead of refitting."""

    regressor: Regressor = LeastSquares()
    window_length: int = 24

    def _fold_forecasts(
        self, history: np.ndarray, fit_lengths: np.ndarray, horizon: int
    ) -> Record:
        window = self.window_length
        fit_lengths = fit_lengths[fit_lengths > window]
        if not len(fit_lengths):
            return {}
        design = add_intercept(build_lag_matrix(history, window))
        # Adding rows never reduces rank, so binary search can find the first full-rank fold.
        if not has_full_column_rank(design[: fit_lengths[0] - window]):
            first_valid = bisect.bisect(
                fit_lengths,
                False,
                key=lambda length: has_full_column_rank(design[: length - window]),
            )
            fit_lengths = fit_lengths[first_valid:]
        if not len(fit_lengths):
            return {}
        weights = _expanding_least_squares(
            design, history[window:], fit_lengths[0] - window
        )
        weights = weights[fit_lengths - fit_lengths[0]]
        last_windows = history[fit_lengths[:, None] + np.arange(-window, 0)]
        return {
            "fitted_lengths": fit_lengths,
            "forecasts": predict_recursive(
                _linear_predictor(weights), last_windows, horizon
            ).ravel(),
        }

    def predict_folds(
        self, series: DataFrame, keys: Sequence[str], horizon: int
    ) -> DataFrame:
        def forecast_batch(batch: list[Record]) -> list[Record]:
            return [
                self._fold_forecasts(
                    row["history"].astype(float), row["fit_lengths"], horizon
                )
                for row in batch
            ]

        input_cols = ["history", "fit_lengths"]
        output_schema = "fitted_lengths array<long>, forecasts array<double>"
        forecasts_df = with_computed_columns(
            series.select(*keys, *input_cols),
            input_cols,
            output_schema,
            forecast_batch,
            drop=input_cols,
        )
        folds_df = forecasts_df.select(
            *keys, "forecasts", posexplode("fitted_lengths").alias("fold", "n_fit")
        )
        predicted = F.slice("forecasts", col("fold") * horizon + 1, horizon)
        return folds_df.select(*keys, "n_fit", predicted.alias("predicted"))

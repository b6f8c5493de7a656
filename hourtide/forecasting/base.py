"""Base classes for forecasters.

Forecasters take packed series (see ``operators.series``) and add columns to them. They read
``history`` and ``steps``, the 1-based hour offsets to forecast after the training period. They never
read ``held_out``, so test values cannot leak into a forecast.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from hourtide.operators.arrow import Record, with_computed_columns

FITTED_SCHEMA = "fitted array<double>"
PREDICTED_SCHEMA = "predicted array<double>"


class Forecaster(ABC):
    """Fits and applies models for all series in a DataFrame."""

    # Array columns of covariates that are known in advance, covering the training hours and all forecast steps.
    known: tuple[str, ...] = ()

    @abstractmethod
    def fit(self, series: DataFrame) -> DataFrame:
        """Add the ``model`` struct column, which is null for series that could not be fitted."""

    @abstractmethod
    def predict(self, models: DataFrame) -> DataFrame:
        """Add unrounded arrays ``fitted`` (one step ahead, per training hour) and ``predicted`` (per forecast step)."""

    def fit_predict(self, series: DataFrame) -> DataFrame:
        """Run ``fit`` followed by ``predict``."""
        return self.predict(self.fit(series))

    def forecast(self, series: DataFrame) -> DataFrame:
        """Add only ``predicted``, for callers that do not need models or fitted values."""
        return self.fit_predict(series).drop("model", "fitted")

    def trial_forecast(self, series: DataFrame) -> DataFrame:
        """Forecast for repeated scoring-only refits. Overrides may use a faster path with different rounding."""
        return self.forecast(series)

    def predict_folds(
        self, series: DataFrame, keys: Sequence[str], horizon: int
    ) -> DataFrame:
        """Refit each series per ``n_fit`` in ``fit_lengths`` and return the next ``horizon`` hours as ``predicted``."""
        folds = series.withColumn("n_fit", explode("fit_lengths")).select(
            *keys,
            *self.known,
            "n_fit",
            F.slice("history", 1, col("n_fit")).alias("history"),
            sequence(lit(1), lit(horizon)).alias("steps"),
        )
        return (
            self.trial_forecast(folds)
            .select(*keys, "n_fit", "predicted")
            .dropna(subset="predicted")
        )


class SeriesPredictor(ABC):
    """Applies models with NumPy inside the Spark task that holds the series.

    Subclasses receive series in small batches. Each series is a dict with ``history``, ``model``,
    ``steps`` and the ``known`` covariates.
    """

    known: tuple[str, ...] = ()

    @abstractmethod
    def extend(self, batch: Sequence[Record], horizon: int) -> Sequence[np.ndarray]:
        """Forecast each series through its last step. ``horizon`` is the maximum step in the batch."""

    @abstractmethod
    def one_step(self, series: Record) -> np.ndarray:
        """Return the series' in-sample fitted values, with NaN where unavailable."""

    def predict(self, models: DataFrame) -> DataFrame:
        return self._map(
            models,
            ["model", "steps"],
            f"{FITTED_SCHEMA}, {PREDICTED_SCHEMA}",
            self._add_fits,
            self._add_forecasts,
        )

    def _add_fits(self, batch: Sequence[Record]) -> None:
        for series in batch:
            series["fitted"] = (
                None if series["model"] is None else self.one_step(series)
            )

    def _add_forecasts(self, batch: Sequence[Record]) -> None:
        if fitted_series := [series for series in batch if series["model"] is not None]:
            horizon = max(
                int(series["steps"].max(initial=0)) for series in fitted_series
            )
            for series, forecast in zip(
                fitted_series, self.extend(fitted_series, horizon), strict=True
            ):
                series["predicted"] = forecast[series["steps"] - 1]

    def _map(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        output_schema: str,
        *stages: Callable[[Sequence[Record]], None],
    ) -> DataFrame:
        def process_batch(batch: list[Record]) -> list[Record]:
            batch = [
                {**series, "history": series["history"].astype(float)}
                for series in batch
            ]
            for stage in stages:
                stage(batch)
            return batch

        return with_computed_columns(
            df, ["history", *self.known, *input_cols], output_schema, process_batch
        )


class SeriesForecaster(SeriesPredictor, Forecaster):
    """Fits one independent model per series with NumPy. An exception during fitting fails the job."""

    @property
    @abstractmethod
    def model_fields(self) -> str:
        """The fields of the model struct, as a Spark DDL string."""

    @abstractmethod
    def fit_models(self, batch: Sequence[Record]) -> list[Record | None]:
        """Return a model for each series, or None for a series that could not be fitted."""

    def _add_models(self, batch: Sequence[Record]) -> None:
        for series, model in zip(batch, self.fit_models(batch), strict=True):
            series["model"] = model

    def fit(self, series: DataFrame) -> DataFrame:
        return self._map(
            series, [], f"model struct<{self.model_fields}>", self._add_models
        )

    def fit_predict(self, series: DataFrame) -> DataFrame:
        output_schema = (
            f"model struct<{self.model_fields}>, {FITTED_SCHEMA}, {PREDICTED_SCHEMA}"
        )
        return self._map(
            series,
            ["steps"],
            output_schema,
            self._add_models,
            self._add_fits,
            self._add_forecasts,
        )

    def forecast(self, series: DataFrame) -> DataFrame:
        return self._map(
            series, ["steps"], PREDICTED_SCHEMA, self._add_models, self._add_forecasts
        )

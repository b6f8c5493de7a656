"""Backtesting: forecast each series' test hours from the end of its training period and score the results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nanvl,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from hourtide.columns import PANEL_LAYOUT, PanelLayout
from hourtide.forecasting.base import Forecaster
from hourtide.functions.metrics import (
    DAILY_SCALED_ERROR,
    Metric,
    mean_absolute_error,
    mean_error,
    naive_scale,
)
from hourtide.functions.numbers import (
    ascending_sequence,
    evaluate_once,
    is_finite,
    whole_forecast,
)
from hourtide.operators.series import (
    exclusion_reason,
    timestamp_at,
    repartition_series,
    filter_backtestable,
)
from hourtide.session import checkpoint


def with_test_steps(series: DataFrame) -> DataFrame:
    """Add a ``steps`` column to packed series, with one forecast step per test hour."""
    return series.withColumn("steps", ascending_sequence(1, col("n_test")))


def explode_forecasts(
    results: DataFrame, layout: PanelLayout = PANEL_LAYOUT
) -> DataFrame:
    """Explode results to one row per ``step``, with its timestamp, unrounded ``predicted`` and rounded ``forecast``."""
    exploded = results.select("*", posexplode("predicted").alias("_index", "_value"))
    step = col("steps")[col("_index")]
    return exploded.withColumns(
        {
            "step": step,
            layout.time: timestamp_at(col("n_train") - 1 + step),
            "predicted": col("_value"),
            "forecast": whole_forecast("_value"),
        }
    ).drop("_index", "_value")


@dataclass(frozen=True)
class Backtest:
    """A completed backtest. All output tables are derived from ``results``, so no model is fitted twice.

    ``series`` holds all packed series; ``results`` holds the backtestable ones with forecaster output and scores.
    """

    series: DataFrame
    results: DataFrame
    layout: PanelLayout = PANEL_LAYOUT

    @classmethod
    def run(
        cls,
        series: DataFrame,
        forecaster: Forecaster | Callable[[DataFrame], DataFrame],
        layout: PanelLayout = PANEL_LAYOUT,
        metric: Metric = DAILY_SCALED_ERROR,
        keep_models: bool = True,
    ) -> Backtest:
        """Backtest checkpointed packed ``series`` with a forecaster or an equivalent ``fit_predict`` callable."""
        fit_predict = (
            forecaster.fit_predict if isinstance(forecaster, Forecaster) else forecaster
        )
        predictions = fit_predict(
            with_test_steps(repartition_series(filter_backtestable(series)))
        )
        return cls.score(series, predictions, layout, metric, keep_models)

    @classmethod
    def score(
        cls,
        series: DataFrame,
        predictions: DataFrame,
        layout: PanelLayout = PANEL_LAYOUT,
        metric: Metric = DAILY_SCALED_ERROR,
        keep_models: bool = True,
    ) -> Backtest:
        """Round and score a forecaster's ``predictions`` for all test hours.

        A model can be many times the size of its series. If ``keep_models`` is false, only a fitted flag is stored.
        """
        if not keep_models:
            fitted_flag = when(
                col("model").isNotNull(), struct(lit(True).alias("is_fitted"))
            )
            predictions = predictions.withColumn("model", fitted_flag)
        metric_inputs = col("held_out"), col("_rounded"), col("history")
        scores = {
            "mae": mean_absolute_error(*metric_inputs),
            "bias": mean_error(*metric_inputs),
            "scale": naive_scale("history"),
            "error_value": metric(*metric_inputs),
        }
        rounded = predictions.withColumn(
            "_rounded", transform("predicted", whole_forecast)
        )
        return cls(
            series, checkpoint(rounded.withColumns(scores).drop("_rounded")), layout
        )

    def modelled(self) -> DataFrame:
        """Return the results for series that have a fitted model."""
        return self.results.filter(col("model").isNotNull())

    def left_out(self) -> DataFrame:
        """Return excluded series with their reason: ``short_training``, ``no_test_hours`` or ``no_unique_fit``."""
        columns = [*self.layout.keys, "n_train", "n_test"]
        untestable = self.series.select(
            *columns, exclusion_reason().alias("reason")
        ).dropna(subset="reason")
        unfitted = self.results.filter(col("model").isNull()).select(
            *columns, lit("no_unique_fit").alias("reason")
        )
        return untestable.unionByName(unfitted)

    def models(self) -> DataFrame:
        """Return one row per series with its model's fields as columns."""
        return self.modelled().select(*self.layout.keys, "n_train", "model.*")

    def fits(self) -> DataFrame:
        """Return each training hour's actual value and unrounded one-step fit (``predicted``, null if unavailable)."""
        keys = self.layout.keys
        time_col = self.layout.time
        value_col = self.layout.value
        hourly = self.modelled().select(
            *keys, "first_hour", "history", posexplode("fitted").alias("_index", "_fit")
        )
        fitted = nanvl("_fit", lit(None).cast("double")).alias("predicted")
        index = col("_index")
        return hourly.select(
            *keys,
            timestamp_at(index).alias(time_col),
            col("history")[index].alias(value_col),
            fitted,
        )

    def forecasts(self, *extra_cols: str) -> DataFrame:
        """Return each test hour's actual, ``predicted`` and ``forecast``, with the series' ``extra_cols`` and error."""
        keys = self.layout.keys
        time_col = self.layout.time
        value_col = self.layout.value
        hourly = explode_forecasts(self.modelled(), self.layout)
        actual = col("held_out")[col("step") - 1].alias(value_col)
        return hourly.select(
            *keys, time_col, actual, "predicted", "forecast", *extra_cols, "error_value"
        )

    def residuals(self, *extra_cols: Column | str, start_up: int = 0) -> DataFrame:
        """Return each series' one-step training residuals as ``values``, skipping the first ``start_up`` hours."""
        errors = zip_with("history", "fitted", lambda actual, fitted: actual - fitted)
        valid_errors = F.filter(
            errors, lambda error, hour: is_finite(error) & (hour >= start_up)
        )
        return self.modelled().select(
            *self.layout.keys, *extra_cols, evaluate_once(valid_errors).alias("values")
        )

    def errors(self) -> DataFrame:
        """Return per-series train/test lengths, rounded-forecast ``mae`` and ``bias``, naive ``scale`` and metric."""
        return self.modelled().select(
            *self.layout.keys,
            "n_train",
            "n_test",
            "mae",
            "bias",
            "scale",
            "error_value",
        )


def compare_models(
    naive: DataFrame,
    sarima: DataFrame,
    boosted: DataFrame,
    layout: PanelLayout = PANEL_LAYOUT,
) -> DataFrame:
    """Join three ``Backtest.errors`` tables and label the better of SARIMA and boosted. Ties go to SARIMA."""
    keys = list(layout.keys)
    comparison = naive.select(*keys, "n_test", col("error_value").alias("naive_error"))
    for name, errors in {"sarima": sarima, "boosted": boosted}.items():
        scores = errors.select(
            *keys,
            col("error_value").alias(f"{name}_error"),
            col("bias").alias(f"{name}_bias"),
        )
        comparison = comparison.join(scores, keys)
    is_boosted_better = col("boosted_error") < col("sarima_error")
    better_model = (
        when(is_boosted_better, "boosted")
        .when(~is_boosted_better, "sarima")
        .alias("better_model")
    )
    metric_cols = [
        "n_test",
        "naive_error",
        "sarima_error",
        "boosted_error",
        "sarima_bias",
        "boosted_bias",
    ]
    return comparison.select(*keys, *metric_cols, better_model)

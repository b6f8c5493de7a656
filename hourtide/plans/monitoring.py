"""Production model monitoring: the daily error log, alarms and per-station model promotion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hourtide.columns import PANEL_LAYOUT, STATION
from hourtide.functions.clock import date_of, timestamp_ntz_literal
from hourtide.operators.scoring import MODEL, PRODUCTION, TARGET, ScoredForecasts
from hourtide.operators.selection import in_date_range
from hourtide.operators.series import build_window_series
from hourtide.sources.store import JobOutput


def score_forecast_log(
    facts: DataFrame, windows: DataFrame, forecast_log: DataFrame
) -> ScoredForecasts:
    """Match logged forecasts to the actuals for the test hours of the study windows."""
    return ScoredForecasts.match(
        forecast_log, build_window_series(facts, windows), windows
    )


def monitor_forecasts(
    facts: DataFrame,
    windows: DataFrame,
    forecast_log: DataFrame,
    output: JobOutput,
    date_range: tuple[dt.date, dt.date] | None = None,
    threshold: float = 1.0,
    model: str = PRODUCTION,
) -> DataFrame:
    """Upsert ``model``'s daily errors into ``error_log`` and return all logged rows for that model.

    ``date_range`` is inclusive and defaults to all dates; only windows that overlap it are read. Reruns write only
    days whose metrics changed. ``alarms`` holds all logged days with a scaled error above ``threshold``.
    """
    is_monitored_model = col(MODEL) == model
    if date_range:
        forecast_log = forecast_log.filter(in_date_range(TARGET, *date_range))
        start, end = (date_of(timestamp_ntz_literal(date)) for date in date_range)
        windows = windows.filter(
            (col("end_date") >= start) & (col("start_date") <= end)
        )
    scored = score_forecast_log(facts, windows, forecast_log.filter(is_monitored_model))
    error_log = output.table(
        "error_log", [MODEL, *PANEL_LAYOUT.keys, "date"], time="date"
    )
    error_log.upsert_changes(
        scored.by_day(model, threshold).withColumn(MODEL, lit(model))
    )
    logged_errors = error_log.read()
    output.table("alarms").replace(logged_errors.filter("alarm"))
    return logged_errors.filter(is_monitored_model).drop(MODEL)


def promote_models(scored: ScoredForecasts, output: JobOutput) -> DataFrame:
    """Upsert the model selected for each station into ``serving_models`` and return that table."""
    table = output.table("serving_models", [STATION])
    table.upsert_changes(scored.promotions())
    return table.read()

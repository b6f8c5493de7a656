"""Streaming inference on ridership rows with stored per-station models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from hourtide.columns import MEASURE, PANEL_LAYOUT, STATION, TIME
from hourtide.forecasting.recursive import RecursiveForecaster
from hourtide.forecasting.tuning import BOOSTED
from hourtide.functions.clock import HOURS_PER_DAY, add_hours, date_of, midnight
from hourtide.functions.numbers import whole_forecast
from hourtide.operators.joins import prefilter_by_hash, with_merge_hint
from hourtide.operators.panel import assign_windows, prefilter_by_windows
from hourtide.operators.rollups import build_day_arrays, sum_hourly_arrays
from hourtide.operators.series import timestamp_at
from hourtide.plans.backtests import load_stored_models
from hourtide.session import checkpoint
from hourtide.sources.store import JobOutput, StoredTable
from hourtide.streaming.job import StreamJob, upsert_increments

KEYS = list(PANEL_LAYOUT.keys)
STATION_DAY_KEYS = [STATION, "date"]


class ModelInference(StreamJob):
    """Maintains ``next_hour``: actual ridership and the one-step-ahead forecast for each test hour of ``windows``.

    Uses the models that ``plans.backtests.train_models`` saved to ``output``, without refitting. Each series ends
    at its latest observed hour. A batch recomputes only the series whose test period it can affect, so the work is
    bounded by the window length, and writes only the hours that changed. Actuals are stored as one row per station-day.
    """

    def __init__(
        self,
        output: JobOutput,
        windows: DataFrame,
        forecaster: RecursiveForecaster = BOOSTED,
    ) -> None:
        super().__init__(output)
        self.forecaster = forecaster
        lookback_hours = col("test_len") * HOURS_PER_DAY + forecaster.window_length
        serving_windows = windows.withColumn(
            "first_hour", add_hours(midnight("end_date"), -lookback_hours)
        )
        self.windows = serving_windows.withColumn("start_date", date_of("first_hour"))

    @property
    def table(self) -> StoredTable:
        return self.output.table("next_hour", [*KEYS, TIME], time=TIME)

    def apply(self, batch: DataFrame, tag: str) -> None:
        totals_table = self.output.table("station_hours", STATION_DAY_KEYS, time="date")
        station_days = build_day_arrays(prefilter_by_windows(batch, self.windows, TIME))
        windowed_days = checkpoint(assign_windows(station_days, self.windows, "date"))
        upsert_increments(
            totals_table,
            windowed_days.select(*station_days.columns).distinct(),
            tag,
            sum_hourly_arrays(),
        )

        affected_series = checkpoint(
            windowed_days.select(
                *KEYS, "first_hour", "start_date", "end_date"
            ).distinct()
        )
        date_spine = affected_series.withColumn(
            "date", explode(sequence("start_date", "end_date"))
        )
        actuals = date_spine.join(
            with_merge_hint(totals_table.lookup(date_spine.select(*STATION_DAY_KEYS))),
            STATION_DAY_KEYS,
            "left",
        )
        day_struct = struct(
            "date",
            coalesce("hours", array_repeat(lit(None), HOURS_PER_DAY)).alias("hours"),
        )
        hourly_values = flatten(sort_array(collect_list(day_struct)).hours).alias(
            "hours"
        )
        end_offset = array_max(
            transform("hours", lambda value, hour: when(value.isNotNull(), hour + 1))
        )
        start_offset = F.hour("first_hour")
        series = (
            actuals.groupBy(*KEYS, "first_hour")
            .agg(hourly_values)
            .withColumn("n_hours", end_offset - start_offset)
        )
        history = transform(
            F.slice("hours", start_offset + 1, "n_hours"), zeroifnull
        ).alias("history")
        series = series.filter(col("n_hours") > self.forecaster.window_length).select(
            *KEYS, "first_hour", history
        )

        models = prefilter_by_hash(
            load_stored_models(self.output), affected_series.select(*KEYS)
        )
        series_with_models = series.join(with_merge_hint(models), KEYS)
        predictions = self.forecaster.predict(
            series_with_models.withColumn("steps", array().cast("array<long>"))
        )
        fitted_values = predictions.select(
            "*", posexplode("fitted").alias("position", "fit")
        )
        position = col("position")
        forecasts = fitted_values.filter(
            position >= self.forecaster.window_length
        ).select(
            *KEYS,
            timestamp_at(position).alias(TIME),
            col("history")[position].alias(MEASURE),
            whole_forecast("fit").alias("forecast"),
        )
        self.table.upsert_changes(forecasts)

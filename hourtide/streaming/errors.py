"""Streaming forecast error metrics, computed from issued forecasts and actual ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, hour, inline, rint, struct, when

from hourtide.columns import MEASURE, STATION, TIME
from hourtide.functions.clock import date_of, hour_start
from hourtide.operators.joins import with_merge_hint
from hourtide.operators.rollups import build_day_arrays, sum_hourly_arrays
from hourtide.operators.scoring import MODEL, TARGET, error_summary, latest_forecasts
from hourtide.session import checkpoint, run_concurrently
from hourtide.sources.store import StoredTable
from hourtide.streaming.job import StreamJob, upsert_increments

STATION_DAY_KEYS = [STATION, "date"]


def union_actuals_and_forecasts(
    ridership: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Union the two streams so that a single checkpoint tracks the offsets of both."""
    return ridership.select(STATION, TIME, MEASURE).unionByName(
        forecasts, allowMissingColumns=True
    )


class ForecastErrors(StreamJob):
    """Maintains daily ``errors`` per model and station from a ``union_actuals_and_forecasts`` stream.

    The inputs are stored in ``actuals`` and ``forecasts``, so either may arrive first. Each micro-batch
    recomputes the affected station-days, so late data and reissued forecasts correct earlier results. Both
    tables store a day's hours in one row, so lookups and joins run at daily rather than hourly grain.
    """

    @property
    def table(self) -> StoredTable:
        return self.output.table("errors", [MODEL, *STATION_DAY_KEYS], time="date")

    def apply(self, batch: DataFrame, tag: str) -> None:
        if self.table.has(tag):
            return
        actuals = self.output.table("actuals", STATION_DAY_KEYS, time="date")
        forecasts = self.output.table(
            "forecasts", [MODEL, *STATION_DAY_KEYS], time="date"
        )
        is_forecast = col(MODEL).isNotNull()
        target_date = date_of(TARGET).alias("date")

        def upsert_actuals() -> DataFrame:
            daily_actuals = checkpoint(
                build_day_arrays(batch.filter(~is_forecast & col(TIME).isNotNull()))
            )
            upsert_increments(actuals, daily_actuals, tag, sum_hourly_arrays())
            return daily_actuals.select(*STATION_DAY_KEYS)

        def upsert_forecasts() -> DataFrame:
            candidates = batch.filter(is_forecast)
            batch_keys = checkpoint(
                candidates.select(MODEL, STATION, target_date).distinct()
            )
            if forecasts.exists():
                existing = forecasts.lookup(batch_keys).select(
                    MODEL, STATION, inline("in_force")
                )
                candidates = existing.unionByName(candidates.select(*existing.columns))
            latest = latest_forecasts(candidates, STATION)
            forecast_array = collect_list(
                struct(*latest.drop(MODEL, STATION).columns)
            ).alias("in_force")
            forecasts.upsert(
                latest.groupBy(MODEL, STATION, target_date).agg(forecast_array), tag
            )
            return batch_keys.select(*STATION_DAY_KEYS)

        actual_keys, forecast_keys = run_concurrently(
            self.output.spark, [upsert_actuals, upsert_forecasts]
        )
        affected_keys = checkpoint(actual_keys.union(forecast_keys).distinct())
        joined_days = forecasts.lookup(affected_keys).join(
            with_merge_hint(actuals.lookup(affected_keys)), STATION_DAY_KEYS
        )
        actual_value = when(
            hour_start(TARGET) == col(TARGET), col("hours")[hour(TARGET)]
        )
        matched_hours = joined_days.select(
            MODEL, *STATION_DAY_KEYS, "hours", inline("in_force")
        ).filter(actual_value.isNotNull())
        errors = matched_hours.withColumn("error", rint("predicted") - actual_value)
        self.table.upsert(
            errors.groupBy(MODEL, *STATION_DAY_KEYS).agg(*error_summary("n_hours")), tag
        )

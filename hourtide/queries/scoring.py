"""Queries that score logged forecasts from external models against actuals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hourtide.columns import STATION
from hourtide.functions.metrics import (
    DAILY_SCALED_ERROR,
    Metric,
    mean_absolute_error,
    root_mean_squared_error,
)
from hourtide.operators.scoring import (
    DAY_AND_WEEK,
    MODEL,
    ScoredForecasts,
    side_by_side,
)
from hourtide.plans import monitoring
from hourtide.queries.inputs import PANEL_CTES
from hourtide.sources.store import JobOutput
from hourtide.sources.tables import read_table

# Report column name for each study window, in chronological order.
PERIOD_COLUMNS = {
    "Mar 22": "error_value_march_22",
    "Feb 23": "error_value_feb_23",
    "Jan 24": "error_value_jan_24",
}

LATEST_FORECASTS_CTE = """
latest AS (
    SELECT model_name, station_complex_id, target_timestamp AS transit_timestamp, round_even(predicted, 0) AS forecast
    FROM issued_forecasts WHERE isfinite(predicted)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, station_complex_id, target_timestamp ORDER BY issued_at DESC, forecast_id DESC) = 1)
"""

SCORED_CTES = f"""{PANEL_CTES}, {LATEST_FORECASTS_CTE},
scored AS (
    SELECT *, forecast - ridership AS miss
    FROM latest JOIN panel USING (station_complex_id, transit_timestamp)
        JOIN spans USING (period_id, station_complex_id)
    WHERE test_ind = 1)
"""


def _load_scoring_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("hourly_ridership", "study_windows", "issued_forecasts")
    ]


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> ScoredForecasts:
    return monitoring.score_forecast_log(*_load_scoring_inputs(spark, data_dir))


def score_forecasts(
    spark: SparkSession, data_dir: str, metric: Metric = DAILY_SCALED_ERROR
) -> DataFrame:
    """Score logged forecasts per model, window and station, using mean absolute scaled error (MASE) by default."""
    return _load_scored_forecasts(spark, data_dir).by_series(metric)


SCORE_FORECASTS_SQL = f"""
WITH {SCORED_CTES}
SELECT model_name, period_id, station_complex_id, count(*) AS n_scored, avg(abs(miss)) AS mae, avg(miss) AS bias,
    scale, avg(abs(miss)) / nullif(scale, 0) AS error_value
FROM scored GROUP BY model_name, period_id, station_complex_id, scale
"""


def scores_by_period(
    spark: SparkSession, data_dir: str, first_only: bool = False
) -> DataFrame:
    """Pivot MASE to one column per study window, optionally keeping only stations scored in the first window."""
    return side_by_side(
        score_forecasts(spark, data_dir),
        [MODEL, STATION],
        PERIOD_COLUMNS,
        first_only=first_only,
    )


SCORES_BY_PERIOD_SQL = f"""
SELECT model_name, station_complex_id, max(error_value) FILTER (period_id = 'Mar 22') AS error_value_march_22,
    max(error_value) FILTER (period_id = 'Feb 23') AS error_value_feb_23,
    max(error_value) FILTER (period_id = 'Jan 24') AS error_value_jan_24,
    bool_or(period_id = 'Mar 22') AS in_first_period
FROM ({SCORE_FORECASTS_SQL}) WHERE period_id IN ('Mar 22', 'Feb 23', 'Jan 24') GROUP BY ALL
"""


def grouped_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MASE of the logged forecasts per model, window and station."""
    metrics = {
        "mae": mean_absolute_error,
        "rmse": root_mean_squared_error,
        "mase": DAILY_SCALED_ERROR,
    }
    return _load_scored_forecasts(spark, data_dir).measure(metrics)


GROUPED_ERRORS_SQL = f"""
WITH {SCORED_CTES}
SELECT model_name, period_id, station_complex_id, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    mae / nullif(scale, 0) AS mase
FROM scored GROUP BY model_name, period_id, station_complex_id, scale
"""


def errors_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error and bias by day type (weekday or weekend) and hour of day."""
    return _load_scored_forecasts(spark, data_dir).by_day_type()


ERRORS_BY_DAY_TYPE_SQL = f"""
WITH {SCORED_CTES}
SELECT model_name, period_id, (isodow(transit_timestamp) > 5)::INT AS weekend, hour(transit_timestamp)::INT AS hour,
    count(*) AS n_scored, avg(abs(miss)) AS mae, avg(miss) AS bias, count(*) FILTER (miss > 0) AS n_over,
    avg(abs(miss) / nullif(scale, 0)) AS scaled_error
FROM scored GROUP BY ALL
"""


def two_season_error(
    spark: SparkSession, data_dir: str, weights: Mapping[int, float] = DAY_AND_WEEK
) -> DataFrame:
    """Compute errors scaled by the daily and weekly seasonal naive baselines, and their weighted sum."""
    return _load_scored_forecasts(spark, data_dir).by_season(weights)


TWO_SEASON_ERROR_SQL = f"""
WITH {SCORED_CTES}
SELECT model_name, period_id, station_complex_id, avg(abs(miss)) / nullif(scale, 0) AS daily_error,
    avg(abs(miss)) / nullif(weekly_scale, 0) AS weekly_error, (daily_error + weekly_error) / 2 AS error_value
FROM scored GROUP BY model_name, period_id, station_complex_id, scale, weekly_scale
"""


def forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
    threshold: float = 1.0,
) -> DataFrame:
    """Compute the production model's MASE per station-day, flagging values above ``threshold`` (1 = naive baseline)."""
    job_output = JobOutput.for_job(spark, "forecast_monitor", output)
    return monitoring.monitor_forecasts(
        *_load_scoring_inputs(spark, data_dir),
        job_output,
        (start_date, end_date),
        threshold,
    )


FORECAST_MONITOR_SQL = f"""
WITH {SCORED_CTES}
SELECT period_id, station_complex_id, transit_timestamp::DATE AS date, count(*) AS n_scored, avg(abs(miss)) AS mae,
    mae / nullif(scale, 0) AS error_value, (error_value > 1) IS TRUE AS alarm
FROM scored WHERE model_name = 'production' GROUP BY period_id, station_complex_id, date, scale
"""


def model_promotion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the candidate or production model for each station and store the selection in ``serving_models``."""
    return monitoring.promote_models(
        _load_scored_forecasts(spark, data_dir),
        JobOutput.for_job(spark, "model_promotion", output),
    )


MODEL_PROMOTION_SQL = f"""
WITH {SCORED_CTES}
SELECT station_complex_id, count(*) AS n_hours, avg(abs(p.miss)) AS production_mae, avg(abs(c.miss)) AS candidate_mae,
    if(candidate_mae < production_mae, 'candidate', 'production') AS serving_model
FROM scored p JOIN scored c USING (period_id, station_complex_id, transit_timestamp)
WHERE p.model_name = 'production' AND c.model_name = 'candidate' GROUP BY station_complex_id
"""

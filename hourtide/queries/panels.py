"""Queries that build hourly series for study windows and analyst requests, and derive model features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourtide.columns import TEST_FLAG
from hourtide.forecasting.base import Forecaster
from hourtide.forecasting.naive import SeasonalNaive
from hourtide.functions.clock import HOURS_PER_DAY
from hourtide.operators import features, shape
from hourtide.operators.panel import build_panel
from hourtide.operators.requests import RequestBatch
from hourtide.operators.rollups import ExtraAggregates
from hourtide.operators.series import filter_backtestable
from hourtide.plans import panels
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES, PANEL_CTES
from hourtide.queries.overview import HOURLY_ATTRIBUTES, HOURLY_ROLLUP_SQL
from hourtide.sources.store import JobOutput
from hourtide.sources.tables import read_table

SERIES_WINDOW = "WINDOW hours AS (PARTITION BY period_id, station_complex_id ORDER BY transit_timestamp)"

REQUESTS_CTES = f"""{FACTS_CTES},
entries AS (SELECT DISTINCT request_id, unnest(station_ids) AS station_complex_id FROM series_requests),
problems AS (
    SELECT request_id, 'unknown_station' AS problem, station_complex_id, 'error' AS severity
    FROM entries ANTI JOIN facts USING (station_complex_id)
    UNION ALL
    SELECT request_id, 'reversed_dates', NULL, 'error' FROM series_requests WHERE end_date < start_date
    UNION ALL
    SELECT request_id, 'test_too_long', NULL, 'warning' FROM series_requests
    WHERE end_date - start_date BETWEEN 0 AND coalesce(test_len, 14)),
requested_hours AS (
    SELECT request_id, station_complex_id, hour_start, sum(riders)::BIGINT AS riders
    FROM entries JOIN series_requests USING (request_id) JOIN facts USING (station_complex_id)
    WHERE date BETWEEN start_date AND end_date
        AND request_id NOT IN (SELECT request_id FROM problems WHERE severity = 'error')
    GROUP BY ALL),
requested AS (
    SELECT request_id, station_complex_id, hour_start AS transit_timestamp, coalesce(riders, 0) AS ridership,
        (hour_start::DATE >= end_date - coalesce(test_len, 14))::INT AS test_ind,
        riders NOT NULL OR add_zeros IS NOT FALSE AS wanted
    FROM (
        SELECT request_id, station_complex_id,
            unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM requested_hours GROUP BY request_id, station_complex_id)
    LEFT JOIN requested_hours USING (request_id, station_complex_id, hour_start)
    JOIN series_requests USING (request_id))
"""


def _load_window_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape.window_spans(
        inputs.facts(spark, data_dir), inputs.windows(spark, data_dir)
    )


def _load_facts_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.facts(spark, data_dir), read_table(spark, data_dir, "series_requests")


def prepare_panel(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build gap-filled hourly series with a train/test flag per station and study window, and write to ``panel``."""
    job_output = JobOutput.for_job(spark, "prepare_panel", output)
    panel = panels.prepare_panel(
        inputs.facts(spark, data_dir),
        inputs.windows(spark, data_dir),
        job_output,
        strict,
    )
    return panel.drop("added")


PREPARE_PANEL_SQL = f"WITH {PANEL_CTES} FROM panel"


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with each series padded to its full study window, so test lengths match within a window."""
    return build_panel(
        inputs.facts(spark, data_dir), inputs.windows(spark, data_dir), pad=True
    )


FILL_GAPS_SQL = f"""
WITH {PANEL_CTES},
padded AS (
    SELECT period_id, station_complex_id, end_date - test_len AS test_start,
        unnest(range(start_date::TIMESTAMP, (end_date + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS transit_timestamp
    FROM spans JOIN study_windows USING (period_id))
SELECT period_id, station_complex_id, transit_timestamp, coalesce(riders, 0) AS ridership,
    (transit_timestamp >= test_start)::INT AS test_ind, riders IS NULL AS added
FROM padded LEFT JOIN window_hours USING (period_id, station_complex_id, transit_timestamp)
"""


def forward_fill_attributes(
    spark: SparkSession,
    data_dir: str,
    extra_aggs: ExtraAggregates = HOURLY_ATTRIBUTES,
    forward_fill: bool = True,
) -> DataFrame:
    """Build the panel with each hour's borough and mean transfers, forward-filling missing values."""
    facts = inputs.facts(spark, data_dir)
    windows = inputs.windows(spark, data_dir)
    return build_panel(facts, windows, extras=extra_aggs, carry=forward_fill).drop(
        TEST_FLAG
    )


FORWARD_FILL_ATTRIBUTES_SQL = f"""
WITH {PANEL_CTES}
SELECT period_id, station_complex_id, transit_timestamp, panel.ridership, n_rows IS NULL AS added,
    last_value(borough IGNORE NULLS) OVER hours AS borough,
    last_value(mean_transfers IGNORE NULLS) OVER hours AS mean_transfers
FROM panel LEFT JOIN ({HOURLY_ROLLUP_SQL}) USING (station_complex_id, transit_timestamp) {SERIES_WINDOW}
"""


def panel_stats(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return train/test lengths per series, with each window's minimum train length and whether test lengths match."""
    return shape.panel_stats(_load_window_spans(spark, data_dir), strict=strict)


PANEL_STATS_SQL = f"""
WITH {PANEL_CTES}
SELECT * EXCLUDE (scale, weekly_scale), min(nullif(n_train, 0)) OVER (PARTITION BY period_id) AS min_train,
    count(DISTINCT nullif(n_test, 0)) OVER (PARTITION BY period_id) <= 1 AS equal_test_lengths
FROM spans
"""


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours to forecast for each series, with their step offsets from the end of its training data."""
    return shape.forecast_horizon(_load_window_spans(spark, data_dir))


FORECAST_HORIZON_SQL = f"""
WITH {PANEL_CTES},
trained AS (
    SELECT period_id, station_complex_id, max(transit_timestamp) AS train_end
    FROM panel WHERE test_ind = 0 GROUP BY ALL)
SELECT period_id, station_complex_id, transit_timestamp, date_diff('hour', train_end, transit_timestamp) AS step,
    ridership IS NOT NULL AS has_truth
FROM trained JOIN (SELECT DISTINCT period_id, transit_timestamp FROM panel WHERE test_ind = 1) USING (period_id)
    LEFT JOIN panel USING (period_id, station_complex_id, transit_timestamp)
"""


def expanding_folds(
    spark: SparkSession,
    data_dir: str,
    initial_fraction: float = 0.7,
    step: int = 1,
    horizon: int = 1,
) -> DataFrame:
    """Build expanding-window cross-validation folds whose initial train size is a fraction of the shortest series."""
    splitter = shape.ExpandingFolds(initial_fraction, step, horizon)
    return splitter.folds(
        splitter.lay_out(filter_backtestable(inputs.series(spark, data_dir)))
    )


EXPANDING_FOLDS_SQL = f"""
WITH {PANEL_CTES}
SELECT period_id, station_complex_id, (t - initial)::INT AS fold, t - 1 AS n_fit,
    transit_timestamp - INTERVAL 1 HOUR AS fit_end, transit_timestamp AS validation_timestamp, ridership
FROM numbered JOIN (SELECT *, min(n_train) OVER (PARTITION BY period_id) * 7 // 10 AS initial FROM testable)
    USING (period_id, station_complex_id)
WHERE t > initial AND test_ind = 0
"""


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first difference (hour-over-hour change) of each series."""
    return features.first_difference(inputs.panel(spark, data_dir))


FIRST_DIFFERENCE_SQL = f"""
WITH {PANEL_CTES} SELECT period_id, station_complex_id, transit_timestamp, difference FROM numbered WHERE t > 1
"""


def lag_features(
    spark: SparkSession, data_dir: str, window_length: int = HOURS_PER_DAY
) -> DataFrame:
    """Build a regression table from the training rows, with ``window_length`` lag features per target value."""
    return features.lag_table(
        inputs.panel(spark, data_dir).filter(col(TEST_FLAG) == 0), window_length
    )


LAG_FEATURES_SQL = f"""
WITH {PANEL_CTES}
SELECT period_id, station_complex_id, transit_timestamp, ridership,
    {", ".join(f"lag(ridership, {lag}) OVER hours AS lag_{lag}" for lag in range(1, 25))}
FROM numbered WHERE test_ind = 0 {SERIES_WINDOW} QUALIFY t > 24
"""


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday, hour, days to the next holiday and rolling means of past ridership to each panel row."""
    panel = inputs.panel(spark, data_dir)
    return features.with_running_means(
        features.with_calendar_features(panel, read_table(spark, data_dir, "holidays"))
    )


FORECAST_FEATURES_SQL = f"""
WITH {PANEL_CTES}
SELECT period_id, station_complex_id, transit_timestamp, ridership, test_ind,
    (isodow(transit_timestamp) - 1)::INT AS weekday, hour(transit_timestamp)::INT AS hour,
    (SELECT min(holiday_date - transit_timestamp::DATE) FROM holidays
        WHERE holiday_date - transit_timestamp::DATE BETWEEN 0 AND 21)::INT AS days_to_holiday,
    if(t > 24, avg(ridership) OVER (hours ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), NULL) AS mean_24,
    if(t > 168, avg(ridership) OVER (hours ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING), NULL) AS mean_168
FROM numbered {SERIES_WINDOW}
"""


def request_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check analyst requests for unknown stations, reversed dates and test periods that leave no training data."""
    return RequestBatch.match(*_load_facts_and_requests(spark, data_dir)).problems(
        strict
    )


REQUEST_VALIDATION_SQL = f"WITH {REQUESTS_CTES} FROM problems"


def prepare_requested_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the requested hourly series, writing them to ``series`` and any rejected requests to ``refused``."""
    job_output = JobOutput.for_job(spark, "prepare_requested_series", output)
    return panels.prepare_requested_series(
        *_load_facts_and_requests(spark, data_dir), job_output
    )


PREPARE_REQUESTED_SERIES_SQL = (
    f"WITH {REQUESTS_CTES} SELECT * EXCLUDE (wanted) FROM requested WHERE wanted"
)


def requested_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    forecaster: Forecaster = SeasonalNaive(),
) -> DataFrame:
    """Forecast each request's stations, dates and steps (seasonal naive by default) and write to ``responses``."""
    job_output = JobOutput.for_job(spark, "requested_forecasts", output)
    return panels.answer_requests(
        *_load_facts_and_requests(spark, data_dir), job_output, forecaster
    )


REQUESTED_FORECASTS_SQL = f"""
WITH {REQUESTS_CTES},
series AS (
    SELECT request_id, station_complex_id, count(*) FILTER (test_ind = 1) AS n_test,
        max(transit_timestamp) FILTER (test_ind = 0) AS train_end,
        list(ridership ORDER BY transit_timestamp) FILTER (test_ind = 0) AS history
    FROM requested GROUP BY ALL),
steps AS (
    SELECT DISTINCT request_id, station_complex_id, train_end, history[-24:] AS last_day,
        unnest(coalesce(horizon_steps, range(1, n_test + 1)))::BIGINT AS step
    FROM series JOIN series_requests USING (request_id) WHERE len(history) >= 24)
SELECT request_id, station_complex_id, step, train_end + to_hours(step) AS transit_timestamp,
    last_day[(step - 1) % 24 + 1] AS forecast
FROM steps WHERE step > 0
"""

"""Shared query inputs and their equivalent SQL common table expressions (CTEs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourtide.operators.rollups import station_days
from hourtide.operators.series import unpack_series, build_window_series
from hourtide.operators.tiers import QUARTILES, TierScheme, station_tiers
from hourtide.plans.backtests import build_packed_panel
from hourtide.sources.tables import read_table


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly ridership fact table."""
    return read_table(spark, data_dir, "hourly_ridership")


FACTS_CTES = """
facts AS (
    SELECT *, coalesce(ridership, 0) AS riders, date_trunc('hour', transit_timestamp) AS hour_start,
        transit_timestamp::DATE AS date, hour(transit_timestamp)::INT AS hour,
        (isodow(transit_timestamp) - 1)::INT AS weekday, dayname(transit_timestamp) AS weekday_name,
        strftime(transit_timestamp, '%Y-%U') AS week_year,
        CASE WHEN year(transit_timestamp) = 2022 THEN 'Mar 22'
            WHEN strftime(transit_timestamp, '%Y-%m') IN ('2023-01', '2023-02') THEN 'Feb 23'
            WHEN strftime(transit_timestamp, '%Y-%m') = '2023-12' OR year(transit_timestamp) = 2024 THEN 'Jan 24'
        END AS time_period
    FROM hourly_ridership),
days AS (
    SELECT station_complex_id, date, weekday, week_year, time_period, sum(riders)::BIGINT AS daily_ridership,
        count(DISTINCT hour)::INT AS n_hours
    FROM facts GROUP BY ALL)
"""


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the study windows table."""
    return read_table(spark, data_dir, "study_windows")


def tiers(
    spark: SparkSession, data_dir: str, scheme: TierScheme = QUARTILES
) -> DataFrame:
    """Assign each station to a ridership volume tier."""
    return station_tiers(station_days(facts(spark, data_dir)), scheme)


TIERS_OF_DAYS_CTES = """
means AS (
    SELECT station_complex_id, count(*) AS n_days, sum(daily_ridership)::DOUBLE / count(*) AS mean_daily_ridership
    FROM days GROUP BY ALL),
binned AS (
    SELECT *,
        (SELECT quantile_cont(mean_daily_ridership, [0, 0.25, 0.5, 0.75, 1])
            FROM days JOIN means USING (station_complex_id)) AS edges
    FROM means),
tiers AS (
    SELECT station_complex_id, n_days, mean_daily_ridership,
        ['(0, 25]', '(25, 50]', '(50, 75]', '(75, 100]'][tier] AS quant_group,
        edges[tier] AS quant_lo, edges[tier + 1] AS quant_hi
    FROM (
        SELECT *, 1 + (mean_daily_ridership > edges[2] + 1e-9)::INT + (mean_daily_ridership > edges[3] + 1e-9)::INT
            + (mean_daily_ridership > edges[4] + 1e-9)::INT AS tier
        FROM binned))
"""

TIERS_CTES = f"{FACTS_CTES}, {TIERS_OF_DAYS_CTES}"


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled hourly series for every station and study window."""
    return unpack_series(
        build_window_series(facts(spark, data_dir), windows(spark, data_dir))
    )


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and checkpoint the hourly panel in packed format (one row per series)."""
    return build_packed_panel(facts(spark, data_dir), windows(spark, data_dir))


PANEL_CTES = f"""{FACTS_CTES},
window_hours AS (
    SELECT period_id, station_complex_id, hour_start AS transit_timestamp, sum(riders)::BIGINT AS riders
    FROM facts JOIN study_windows ON date BETWEEN start_date AND end_date GROUP BY ALL),
grid AS (
    SELECT period_id, station_complex_id,
        unnest(generate_series(min(transit_timestamp), max(transit_timestamp), INTERVAL 1 HOUR)) AS transit_timestamp
    FROM window_hours GROUP BY period_id, station_complex_id),
panel AS (
    SELECT period_id, station_complex_id, transit_timestamp, coalesce(riders, 0) AS ridership,
        (transit_timestamp::DATE >= end_date - test_len)::INT AS test_ind
    FROM grid LEFT JOIN window_hours USING (period_id, station_complex_id, transit_timestamp)
        JOIN study_windows USING (period_id)),
numbered AS (
    SELECT *, row_number() OVER series AS t, lag(ridership, 24) OVER series AS day_before,
        lag(ridership, 168) OVER series AS week_before, ridership - lag(ridership) OVER series AS difference
    FROM panel WINDOW series AS (PARTITION BY period_id, station_complex_id ORDER BY transit_timestamp)),
spans AS (
    SELECT period_id, station_complex_id, min(transit_timestamp) AS first_hour, max(transit_timestamp) AS last_hour,
        count(*) FILTER (test_ind = 0) AS n_train, count(*) FILTER (test_ind = 1) AS n_test,
        avg(abs(ridership - day_before)) FILTER (test_ind = 0) AS scale,
        avg(abs(ridership - week_before)) FILTER (test_ind = 0) AS weekly_scale
    FROM numbered GROUP BY ALL),
testable AS (FROM spans WHERE n_train >= 168 AND n_test >= 1)
"""

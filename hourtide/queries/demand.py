"""Demand profiles: ridership per period and borough or volume tier, aggregated by weekday, hour or date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourtide.operators.profiles import (
    STUDY_PROFILES,
    build_demand_profile,
    label_days,
    label_facts,
    tier_sums,
)
from hourtide.operators.rollups import station_days
from hourtide.operators.tiers import station_tiers
from hourtide.plans import reports
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES, TIERS_CTES
from hourtide.session import checkpoint
from hourtide.sources.store import JobOutput


def _build_borough_profile(
    spark: SparkSession, data_dir: str, profile_name: str
) -> DataFrame:
    return build_demand_profile(
        label_facts(inputs.facts(spark, data_dir)), STUDY_PROFILES[profile_name]
    )


def _build_borough_profile_sql(*dimensions: str) -> str:
    columns_sql = ", ".join(dimensions)
    not_null_sql = " AND ".join(f"{name} NOT NULL" for name in dimensions)
    return f"""
WITH {FACTS_CTES}, kept AS (FROM facts WHERE time_period NOT NULL AND borough NOT NULL AND {not_null_sql})
SELECT time_period, borough, false AS is_total, {columns_sql}, sum(riders)::BIGINT AS ridership FROM kept GROUP BY ALL
UNION ALL
SELECT time_period, 'total', true, {columns_sql}, sum(riders)::BIGINT FROM kept GROUP BY ALL
"""


def _build_tier_day_profile(
    spark: SparkSession, data_dir: str, profile_name: str
) -> DataFrame:
    daily_df = checkpoint(station_days(inputs.facts(spark, data_dir)))
    return build_demand_profile(
        label_days(tier_sums(daily_df, station_tiers(daily_df), ["date"])),
        STUDY_PROFILES[profile_name],
    )


def _build_tier_profile_sql(*dimensions: str) -> str:
    return f"""
WITH {TIERS_CTES}
SELECT time_period, quant_group, {", ".join(dimensions)}, sum(riders)::BIGINT AS ridership
FROM facts JOIN tiers USING (station_complex_id) WHERE time_period NOT NULL GROUP BY ALL
"""


def weekday_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, borough, fare class and weekday, with totals across boroughs."""
    return _build_borough_profile(spark, data_dir, "weekday_fare_profile")


WEEKDAY_FARE_PROFILE_SQL = _build_borough_profile_sql(
    "fare_class_category", "weekday", "weekday_name"
)


def weekday_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, borough, transit mode and weekday, with totals across boroughs."""
    return _build_borough_profile(spark, data_dir, "weekday_mode_profile")


WEEKDAY_MODE_PROFILE_SQL = _build_borough_profile_sql(
    "transit_mode", "weekday", "weekday_name"
)


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, borough and date, with totals across boroughs; shows trends and outlier weeks."""
    return _build_borough_profile(spark, data_dir, "daily_profile")


DAILY_PROFILE_SQL = _build_borough_profile_sql("date")


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, borough, weekday and hour, with totals across boroughs; shows peak hours."""
    return _build_borough_profile(spark, data_dir, "hour_of_week_profile")


HOUR_OF_WEEK_PROFILE_SQL = _build_borough_profile_sql("weekday", "hour", "weekday_name")


def tier_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, volume tier and weekday."""
    return _build_tier_day_profile(spark, data_dir, "tier_weekday_profile")


TIER_WEEKDAY_PROFILE_SQL = _build_tier_profile_sql("weekday", "weekday_name")


def tier_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, volume tier and date."""
    return _build_tier_day_profile(spark, data_dir, "tier_daily_profile")


TIER_DAILY_PROFILE_SQL = _build_tier_profile_sql("date")


def tier_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by period, volume tier, weekday and hour."""
    hourly_df = tier_sums(
        label_facts(inputs.facts(spark, data_dir)),
        inputs.tiers(spark, data_dir),
        ["date", "hour"],
    )
    return build_demand_profile(
        label_days(hourly_df), STUDY_PROFILES["tier_hour_profile"]
    )


TIER_HOUR_PROFILE_SQL = _build_tier_profile_sql("weekday", "hour", "weekday_name")


def demand_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all seven profiles for charting and return their row counts and total and peak ridership per period."""
    return reports.demand_report(
        inputs.facts(spark, data_dir), JobOutput.for_job(spark, "demand_report", output)
    )


DEMAND_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{profile_name}' AS profile, time_period, count(*) AS n_rows, sum(ridership) FILTER ({detail_filter})::BIGINT AS ridership,
    max(ridership) FILTER ({detail_filter}) AS peak_ridership
FROM ({sql}) GROUP BY time_period
"""
    for profile_name, sql, detail_filter in [
        ("weekday_fare_profile", WEEKDAY_FARE_PROFILE_SQL, "NOT is_total"),
        ("weekday_mode_profile", WEEKDAY_MODE_PROFILE_SQL, "NOT is_total"),
        ("daily_profile", DAILY_PROFILE_SQL, "NOT is_total"),
        ("hour_of_week_profile", HOUR_OF_WEEK_PROFILE_SQL, "NOT is_total"),
        ("tier_weekday_profile", TIER_WEEKDAY_PROFILE_SQL, "true"),
        ("tier_daily_profile", TIER_DAILY_PROFILE_SQL, "true"),
        ("tier_hour_profile", TIER_HOUR_PROFILE_SQL, "true"),
    ]
)

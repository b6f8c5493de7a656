"""Weekly ridership metrics and the cohorts of hard-to-forecast stations derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourtide.operators import weekly
from hourtide.plans import reports
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES
from hourtide.sources.store import JobOutput


def _build_weekly_ctes(daily_table: str, key_col: str) -> str:
    return f"""
shares AS (
    SELECT {key_col}, date, week_year, daily_ridership,
        sum(daily_ridership) OVER (PARTITION BY {key_col}, week_year)::BIGINT AS weekly_ridership,
        daily_ridership / nullif(weekly_ridership, 0) AS rel_daily_ridership
    FROM {daily_table} WHERE weekday <= 4),
contrasts AS (
    SELECT *, weekday_ridership + weekend_ridership AS total_ridership,
        (weekday_ridership - weekend_ridership) / nullif(total_ridership, 0) AS rel_diff_week
    FROM (
        SELECT {key_col}, week_year, sum(daily_ridership) FILTER (weekday <= 4)::BIGINT AS weekday_ridership,
            sum(daily_ridership) FILTER (weekday > 4)::BIGINT AS weekend_ridership
        FROM {daily_table} GROUP BY ALL)),
share_spreads AS (
    SELECT {key_col}, quantile_cont(rel_daily_ridership, 0.25) AS lower, quantile_cont(rel_daily_ridership, 0.75) AS upper,
        upper - lower AS iqr
    FROM shares WHERE rel_daily_ridership NOT NULL GROUP BY {key_col}),
contrast_spreads AS (
    SELECT {key_col}, quantile_cont(rel_diff_week, 0.25) AS lower, quantile_cont(rel_diff_week, 0.75) AS upper,
        upper - lower AS iqr, avg(rel_diff_week) AS mean
    FROM contrasts WHERE rel_diff_week NOT NULL GROUP BY {key_col})
"""


NAMED_WEEKS_CTES = f"""{FACTS_CTES},
firsts AS (
    FROM facts WHERE station_complex NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY station_complex, date)),
name_days AS (SELECT station_complex, days.* FROM firsts JOIN days USING (station_complex_id, date)),
boroughs AS (SELECT DISTINCT station_complex, borough FROM facts),
{_build_weekly_ctes("name_days", "station_complex")}
"""


def _load_named_stations(spark: SparkSession, data_dir: str) -> weekly.NamedStations:
    return weekly.NamedStations.from_facts(inputs.facts(spark, data_dir))


def weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's share of the station's Monday-to-Friday ridership for that week."""
    return _load_named_stations(spark, data_dir).shares()


WEEKLY_SHARE_SQL = f"WITH {NAMED_WEEKS_CTES} FROM shares"


def weekend_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday and weekend ridership and their relative difference per station and week."""
    return _load_named_stations(spark, data_dir).contrasts()


WEEKEND_CONTRAST_SQL = f"WITH {NAMED_WEEKS_CTES} FROM contrasts"


def top_volatile_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations by interquartile range (IQR) of weekday ridership share."""
    return _load_named_stations(spark, data_dir).volatile_weekdays()


TOP_VOLATILE_WEEKDAYS_SQL = f"""
WITH {NAMED_WEEKS_CTES}
SELECT station_complex, borough, place, lower, upper, iqr
FROM (SELECT *, row_number() OVER (ORDER BY iqr DESC, station_complex)::INT AS place FROM share_spreads)
    JOIN boroughs USING (station_complex)
WHERE place <= 5
"""


def top_leisure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations by weekend ridership relative to weekday ridership."""
    return _load_named_stations(spark, data_dir).leisure()


TOP_LEISURE_SQL = f"""
WITH {NAMED_WEEKS_CTES}
SELECT station_complex, borough, place, mean AS rel_diff_week
FROM (SELECT *, row_number() OVER (ORDER BY mean, station_complex)::INT AS place FROM contrast_spreads)
    JOIN boroughs USING (station_complex)
WHERE place <= 5
"""


def top_weekend_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations by IQR of the relative weekday/weekend difference across weeks."""
    return _load_named_stations(spark, data_dir).weekend_fluctuation()


TOP_WEEKEND_FLUCTUATION_SQL = f"""
WITH {NAMED_WEEKS_CTES}
SELECT row_number() OVER (ORDER BY iqr DESC, station_complex, borough NULLS LAST)::INT AS place,
    station_complex, borough, lower, upper, iqr
FROM contrast_spreads JOIN boroughs USING (station_complex) QUALIFY place <= 5
"""


def hard_station_cohorts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three cohorts of hard-to-forecast stations and their rankings, and return the cohort members."""
    job_output = JobOutput.for_job(spark, "hard_station_cohorts", output)
    return reports.hard_station_cohorts(
        _load_named_stations(spark, data_dir), job_output
    )


HARD_STATION_COHORTS_SQL = f"""
SELECT cohort, station_complex, station_complex_id, borough, min(place) AS place
FROM hourly_ridership JOIN (
    SELECT 'High Variance' AS cohort, station_complex, place FROM ({TOP_VOLATILE_WEEKDAYS_SQL})
    UNION SELECT 'Leisure', station_complex, place FROM ({TOP_LEISURE_SQL})
    UNION SELECT 'Weekend Fluctuation', station_complex, place FROM ({TOP_WEEKEND_FLUCTUATION_SQL})
) USING (station_complex)
GROUP BY ALL
"""


def station_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispersion statistics for weekday shares and weekday/weekend differences per station ID."""
    return weekly.station_variability(inputs.facts(spark, data_dir))


STATION_VARIABILITY_SQL = f"""
WITH {FACTS_CTES}, {_build_weekly_ctes("days", "station_complex_id")}
SELECT station_complex_id, s.lower AS share_lower, s.upper AS share_upper, s.iqr AS share_iqr,
    c.lower AS contrast_lower, c.upper AS contrast_upper, c.iqr AS contrast_iqr, c.mean AS contrast_mean
FROM (SELECT DISTINCT station_complex_id FROM days)
    LEFT JOIN share_spreads s USING (station_complex_id) LEFT JOIN contrast_spreads c USING (station_complex_id)
"""

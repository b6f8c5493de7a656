"""Data quality checks on the fact table: missing hours and duplicate timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourtide.columns import FARE, PAYMENT, STATION, TIME
from hourtide.operators import completeness
from hourtide.operators.closures import explain_gaps
from hourtide.plans import reports
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES
from hourtide.sources.tables import read_table

GAPS_CTES = f"""{FACTS_CTES},
subway AS (SELECT station_complex_id, date, hour FROM facts WHERE transit_mode = 'subway'),
gaps AS (
    SELECT station_complex_id, date, range::INT AS hour
    FROM (SELECT DISTINCT station_complex_id FROM subway), (SELECT DISTINCT date FROM subway), range(24)
    EXCEPT FROM subway)
"""


def _load_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audited_presence(inputs.facts(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with no record for each subway station, across all observed dates."""
    return completeness.missing_hours(_load_presence(spark, data_dir))


MISSING_HOURS_SQL = f"WITH {GAPS_CTES} FROM gaps"


def missing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing subway station-hours by hour of day to distinguish overnight closures from data loss."""
    return completeness.missing_by_hour(_load_presence(spark, data_dir))


MISSING_BY_HOUR_SQL = (
    f"WITH {GAPS_CTES} SELECT hour, count(*) AS n_missing FROM gaps GROUP BY hour"
)


def midday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subway stations with missing hours between 11:00 and 15:59, including their name and borough."""
    return reports.midday_gaps(
        inputs.facts(spark, data_dir), _load_presence(spark, data_dir)
    )


MIDDAY_GAPS_SQL = f"""
WITH {GAPS_CTES}
SELECT station_complex_id, borough, first(station_complex ORDER BY row_id) AS station_complex, n_missing
FROM hourly_ridership
    JOIN (SELECT station_complex_id, count(*) AS n_missing FROM gaps WHERE hour BETWEEN 11 AND 15 GROUP BY ALL)
    USING (station_complex_id)
GROUP BY station_complex_id, borough, n_missing
"""


def unexplained_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subway station's missing hours, split by whether they overlap a known closure."""
    return explain_gaps(
        missing_hours(spark, data_dir), read_table(spark, data_dir, "station_closures")
    )


UNEXPLAINED_GAPS_SQL = f"""
WITH {GAPS_CTES},
judged AS (
    SELECT station_complex_id, EXISTS (
        FROM station_closures c
        WHERE c.station_complex_id = gaps.station_complex_id
            AND greatest(starts_at, date + to_hours(hour)) < least(ends_at, date + to_hours(hour + 1))) AS closed
    FROM gaps)
SELECT station_complex_id, count(*) AS n_missing, count(*) FILTER (closed) AS n_closed,
    count(*) FILTER (NOT closed) AS n_unexplained
FROM judged GROUP BY ALL
"""


def duplicate_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the raw series (keyed by station, payment method and fare class) that contain duplicate timestamps."""
    return completeness.duplicate_timestamps(
        inputs.facts(spark, data_dir), [STATION, PAYMENT, FARE], TIME, strict
    )


DUPLICATE_TIMESTAMPS_SQL = """
SELECT station_complex_id, payment_method, fare_class_category, count(*) AS n_rows,
    count(DISTINCT transit_timestamp) AS n_timestamps, min(transit_timestamp) FILTER (repeats > 1) AS first_repeated,
    max(repeats) AS max_repeats
FROM (
    SELECT *, count(*) OVER (PARTITION BY station_complex_id, payment_method, fare_class_category, transit_timestamp)
        AS repeats
    FROM hourly_ridership WHERE payment_method NOT NULL AND fare_class_category NOT NULL)
GROUP BY ALL HAVING max(repeats) > 1
"""

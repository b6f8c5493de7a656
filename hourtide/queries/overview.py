"""Exploratory queries that profile the fact table by column, station, borough, day and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, weekday

from hourtide.columns import (
    BOROUGH,
    FARE,
    MEASURE,
    ROW_ORDER,
    STATION,
    STATION_NAME,
    TIER,
    TIME,
)
from hourtide.functions.clock import period_label, week_key, weekend_flag
from hourtide.operators import estimates, profiles, rollups
from hourtide.operators.quantiles import with_rank
from hourtide.operators.selection import get_first_row_per_key, filter_time_range
from hourtide.operators.stations import tier_sample
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES, TIERS_CTES
from hourtide.session import checkpoint

OVERVIEW_WEEK_START = dt.datetime(2023, 1, 23, 1)
HOURLY_ATTRIBUTES = {
    BOROUGH: (BOROUGH, "first"),
    "mean_transfers": ("transfers", "mean"),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in the fact table."""
    return profiles.profile_columns(inputs.facts(spark, data_dir))


COLUMN_PROFILE_SQL = """
WITH described AS (SELECT column_name, column_type, row_number() OVER () AS position FROM (DESCRIBE hourly_ridership)),
counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM (
        SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
            if(isnan(longitude), NULL, longitude) AS longitude, if(isnan(counties), NULL, counties) AS counties)
        FROM hourly_ridership))
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT column_name, position::INT AS position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM hourly_ridership) AS n_rows, non_null
FROM described JOIN counts USING (column_name)
"""


def week_overview(
    spark: SparkSession, data_dir: str, start: dt.datetime = OVERVIEW_WEEK_START
) -> DataFrame:
    """Count stations and rows by borough, by fare class and overall for the week from ``start`` (bounds inclusive)."""
    week_facts = filter_time_range(
        inputs.facts(spark, data_dir), TIME, start, start + dt.timedelta(days=7)
    )
    return profiles.summarize_service(week_facts)


WEEK_OVERVIEW_SQL = """
WITH week AS (FROM hourly_ridership WHERE transit_timestamp BETWEEN '2023-01-23 01:00:00' AND '2023-01-30 01:00:00')
SELECT 'total' AS kind, 'total' AS label, count(DISTINCT station_complex_id) AS n_stations, count(*) AS n_rows FROM week
UNION ALL
SELECT 'borough', borough, count(DISTINCT station_complex_id), count(*) FROM week WHERE borough NOT NULL GROUP BY 2
UNION ALL
SELECT 'fare_class', fare_class_category, count(DISTINCT station_complex_id), count(*)
FROM week WHERE fare_class_category NOT NULL GROUP BY 2
"""


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the facts by station name, ID and borough, keeping the first row in file order."""
    return get_first_row_per_key(
        inputs.facts(spark, data_dir), [STATION_NAME, STATION, BOROUGH], ROW_ORDER
    )


STATION_DIRECTORY_SQL = """
FROM hourly_ridership QUALIFY row_id = min(row_id) OVER (PARTITION BY station_complex, station_complex_id, borough)
"""


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total ridership and observed hours per station and date, with weekday, week and period labels."""
    daily = rollups.station_days(
        inputs.facts(spark, data_dir),
        {"n_hours": bit_count(rollups.hour_presence_mask(TIME))},
    )
    return daily.withColumnRenamed(MEASURE, "daily_ridership").withColumns(
        {
            "weekday": weekday("date"),
            "weekend": weekend_flag("date"),
            "week_year": week_key("date"),
            "time_period": period_label("date"),
        }
    )


STATION_DAYS_SQL = f"""
WITH {FACTS_CTES}
SELECT station_complex_id, date, daily_ridership, n_hours, weekday, (weekday > 4)::INT AS weekend, week_year,
    time_period
FROM days
"""


def hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    extra_aggs: rollups.ExtraAggregates = HOURLY_ATTRIBUTES,
) -> DataFrame:
    """Return ridership, row count, first borough and mean transfers per station and observed hour."""
    return rollups.station_hours(
        inputs.facts(spark, data_dir), {"n_rows": count("*"), **extra_aggs}
    )


HOURLY_ROLLUP_SQL = f"""
WITH {FACTS_CTES}
SELECT station_complex_id, hour_start AS transit_timestamp, sum(riders)::BIGINT AS ridership, count(*) AS n_rows,
    arg_min(borough, row_id) FILTER (borough NOT NULL) AS borough, avg(transfers) AS mean_transfers
FROM facts GROUP BY station_complex_id, hour_start
"""


def tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact boundaries, station count and station-day count of each non-empty volume tier."""
    grouped_tiers = inputs.tiers(spark, data_dir).groupBy(TIER, "quant_lo", "quant_hi")
    return grouped_tiers.agg(
        count("*").alias("n_stations"), F.sum("n_days").alias("n_days")
    )


TIER_EDGES_SQL = f"""
WITH {TIERS_CTES}
SELECT quant_group, quant_lo, quant_hi, count(*) AS n_stations, sum(n_days)::BIGINT AS n_days FROM tiers GROUP BY ALL
"""


def stations_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by volume tier and borough."""
    return profiles.count_stations_per_tier(inputs.facts(spark, data_dir))


STATIONS_PER_TIER_SQL = f"""
WITH {TIERS_CTES}
SELECT quant_group, borough, count(DISTINCT station_complex_id) AS n_stations,
    row_number() OVER (ORDER BY quant_lo DESC, count(DISTINCT station_complex_id) DESC, borough)::INT AS place
FROM facts JOIN tiers USING (station_complex_id) WHERE borough NOT NULL GROUP BY quant_group, quant_lo, borough
"""


def stratified_sample(
    spark: SparkSession, data_dir: str, size: int = 2, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of ``size`` stations from each volume tier."""
    return tier_sample(
        inputs.facts(spark, data_dir), inputs.tiers(spark, data_dir), size, seed
    )


STRATIFIED_SAMPLE_SQL = f"""
WITH {TIERS_CTES},
firsts AS (FROM hourly_ridership QUALIFY row_id = min(row_id) OVER (PARTITION BY station_complex_id))
SELECT quant_group, row_number() OVER (PARTITION BY quant_group ORDER BY md5('42:' || station_complex_id))::INT AS draw,
    count(*) OVER (PARTITION BY quant_group) AS n_in_tier, station_complex_id, station_complex, borough
FROM tiers JOIN firsts USING (station_complex_id) QUALIFY draw <= 2
"""


def borough_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by total ridership and by station count."""
    return profiles.rank_boroughs(inputs.facts(spark, data_dir))


BOROUGH_RANKING_SQL = """
SELECT *, rank() OVER (ORDER BY ridership DESC)::INT AS ridership_rank,
    rank() OVER (ORDER BY n_stations DESC)::INT AS stations_rank
FROM (
    SELECT borough, coalesce(sum(ridership), 0)::BIGINT AS ridership, count(DISTINCT station_complex_id) AS n_stations
    FROM hourly_ridership WHERE borough NOT NULL GROUP BY borough)
"""


def ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by total ridership. Ties share the same rank."""
    totals = checkpoint(profiles.partial_sums(inputs.facts(spark, data_dir), [STATION]))
    return with_rank(totals, MEASURE, "ridership_rank")


RANKED_TOTALS_SQL = f"""
WITH {FACTS_CTES}
SELECT station_complex_id, sum(riders)::BIGINT AS ridership, rank() OVER (ORDER BY sum(riders) DESC) AS ridership_rank
FROM facts GROUP BY station_complex_id
"""


def fare_class_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by borough and fare class, flagging the most frequent class in each borough."""
    return profiles.rank_categories(inputs.facts(spark, data_dir), BOROUGH, FARE)


FARE_CLASS_POPULARITY_SQL = """
SELECT borough, fare_class_category, count(*) AS n_rows,
    rank() OVER (PARTITION BY borough ORDER BY count(*) DESC) = 1 AS is_top
FROM hourly_ridership WHERE borough NOT NULL AND fare_class_category NOT NULL GROUP BY borough, fare_class_category
"""


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days with the lowest and highest ridership in each period and borough."""
    return profiles.extreme_days(inputs.facts(spark, data_dir))


EXTREME_DAYS_SQL = f"""
WITH {FACTS_CTES}
SELECT *, dayname(date_min) AS weekday_min, dayname(date_max) AS weekday_max
FROM (
    SELECT time_period, borough, min(daily_ridership) AS min_ridership, max(daily_ridership) AS max_ridership,
        first(date ORDER BY daily_ridership, date) AS date_min, first(date ORDER BY -daily_ridership, date) AS date_max
    FROM days JOIN (SELECT DISTINCT station_complex_id, date, borough FROM facts) USING (station_complex_id, date)
    WHERE time_period NOT NULL AND borough NOT NULL GROUP BY ALL)
"""


def outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days that are IQR outliers for their station, period and weekday, such as storms and holidays."""
    return profiles.outlier_days(inputs.facts(spark, data_dir))


OUTLIER_DAYS_SQL = f"""
WITH {FACTS_CTES},
peers AS (
    SELECT station_complex_id, time_period, weekday, quantile_cont(daily_ridership, 0.25) AS lower,
        quantile_cont(daily_ridership, 0.75) AS upper
    FROM days GROUP BY ALL)
SELECT station_complex_id, date, time_period, daily_ridership, lower, upper,
    if(daily_ridership < lower, 'low', 'high') AS direction
FROM days JOIN peers USING (station_complex_id, time_period, weekday)
WHERE greatest(lower - daily_ridership, daily_ridership - upper) > 1.5 * (upper - lower)
"""


def approx_tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartile boundaries of the volume tiers in a single pass."""
    return estimates.tier_edges(inputs.facts(spark, data_dir))


def approx_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station-hour ridership quartiles by borough, weekday and hour to guide staffing."""
    return estimates.hourly_load(inputs.facts(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting stations and station-hours per borough and month."""
    return estimates.monthly_coverage(inputs.facts(spark, data_dir))

"""Queries that enrich ridership with external data: closures, weather, events and fare prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourtide.columns import BOROUGH, TEST_FLAG
from hourtide.operators import context
from hourtide.operators.closures import with_closures
from hourtide.operators.rollups import station_hours
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES, PANEL_CTES
from hourtide.sources.tables import read_table


def closure_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights for retraining as the fraction of each series-hour not covered by a closure."""
    panel_df = inputs.panel(spark, data_dir).drop(TEST_FLAG)
    return with_closures(panel_df, read_table(spark, data_dir, "station_closures"))


CLOSURE_SAMPLE_WEIGHTS_SQL = f"""
WITH {PANEL_CTES},
pieces AS (
    SELECT DISTINCT station_complex_id, transit_timestamp, closure_id, greatest(starts_at, transit_timestamp) AS opens,
        least(ends_at, transit_timestamp + INTERVAL 1 HOUR) AS shuts
    FROM panel JOIN station_closures USING (station_complex_id) WHERE opens < shuts),
slices AS (
    SELECT *, lead(cut) OVER (PARTITION BY station_complex_id, transit_timestamp ORDER BY cut) AS next_cut
    FROM (SELECT DISTINCT station_complex_id, transit_timestamp, unnest([opens, shuts]) AS cut FROM pieces)),
covered AS (
    SELECT station_complex_id, transit_timestamp, sum(epoch_us(next_cut) - epoch_us(cut)) / 3.6e9 AS share
    FROM slices s SEMI JOIN pieces p ON s.station_complex_id = p.station_complex_id
        AND s.transit_timestamp = p.transit_timestamp AND opens <= cut AND cut < shuts
    GROUP BY ALL)
SELECT period_id, station_complex_id, transit_timestamp, ridership, coalesce(n, 0) AS n_closures,
    1 - coalesce(share, 0) AS sample_weight
FROM panel LEFT JOIN covered USING (station_complex_id, transit_timestamp)
    LEFT JOIN (SELECT station_complex_id, transit_timestamp, count(*) AS n FROM pieces GROUP BY ALL)
    USING (station_complex_id, transit_timestamp)
"""


def weather_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each station-hour to its borough's latest weather reading, with a three-hour tolerance."""
    hourly_df = station_hours(
        inputs.facts(spark, data_dir).filter(col(BOROUGH).isNotNull()), by=[BOROUGH]
    )
    return context.with_weather(
        hourly_df, read_table(spark, data_dir, "weather_readings")
    )


WEATHER_RIDERSHIP_SQL = f"""
WITH {FACTS_CTES},
hours AS (
    SELECT station_complex_id, borough, hour_start AS transit_timestamp, sum(riders)::BIGINT AS ridership
    FROM facts WHERE borough NOT NULL GROUP BY ALL),
latest AS (
    FROM (SELECT DISTINCT borough, transit_timestamp FROM hours) JOIN weather_readings USING (borough)
    WHERE observed_at BETWEEN transit_timestamp - INTERVAL 3 HOUR AND transit_timestamp
    QUALIFY row_number() OVER (PARTITION BY borough, transit_timestamp ORDER BY observed_at DESC, reading_id DESC) = 1)
SELECT hours.*, reading_id, temperature_c, precipitation_mm
FROM hours LEFT JOIN latest USING (borough, transit_timestamp)
"""


def event_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest station to each venue event and its ridership during the event."""
    return context.event_station_demand(
        inputs.facts(spark, data_dir), read_table(spark, data_dir, "venue_events")
    )


EVENT_STATION_DEMAND_SQL = f"""
WITH {FACTS_CTES},
stations AS (
    SELECT station_complex_id, latitude::DOUBLE AS north, longitude::DOUBLE AS east FROM facts
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_id = min(row_id) OVER (PARTITION BY station_complex_id)),
shows AS (SELECT DISTINCT venue_event_id, venue_point.*, starts_at, ends_at FROM venue_events),
nearest AS (
    SELECT venue_event_id, station_complex_id, 2 * 6371 * asin(sqrt(least(1, sin(radians(north - latitude) / 2) ^ 2
        + cos(radians(north)) * cos(radians(latitude)) * sin(radians(east - longitude) / 2) ^ 2))) AS distance_km
    FROM shows, stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY venue_event_id ORDER BY distance_km, station_complex_id) = 1)
SELECT venue_event_id, n.station_complex_id, distance_km,
    if(distance_km IS NULL, NULL, coalesce(sum(riders), 0))::BIGINT AS ridership
FROM shows LEFT JOIN nearest n USING (venue_event_id)
    LEFT JOIN facts ON facts.station_complex_id = n.station_complex_id
        AND hour_start BETWEEN date_trunc('hour', starts_at) AND greatest(starts_at, ends_at)
GROUP BY venue_event_id, n.station_complex_id, distance_km
"""


def fare_price_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ridership per fare class with the price effective on that date."""
    return context.fare_price_demand(
        inputs.facts(spark, data_dir), read_table(spark, data_dir, "fare_prices")
    )


FARE_PRICE_DEMAND_SQL = f"""
WITH {FACTS_CTES}
SELECT d.*, price_cents, (date - valid_from)::INT AS days_in_force
FROM (
    SELECT fare_class_category, date, sum(riders)::BIGINT AS ridership
    FROM facts WHERE fare_class_category NOT NULL GROUP BY ALL) d
LEFT JOIN fare_prices p ON p.fare_class_category = d.fare_class_category AND valid_from <= date
QUALIFY row_number() OVER (PARTITION BY d.fare_class_category, date ORDER BY valid_from DESC, price_id DESC) = 1
"""

"""External demand drivers: weather, fare prices and venue events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    datediff,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
)

from hourtide.columns import FACT_ROLES, ColumnRoles
from hourtide.functions.clock import add_hours, date_of, hour_ceiling, hour_start
from hourtide.functions.geo import is_valid_position
from hourtide.functions.numbers import total
from hourtide.operators.joins import join_lookup, prefilter_by_hash
from hourtide.operators.nearest import POSITION, nearest_sites
from hourtide.operators.rollups import station_hours
from hourtide.operators.selection import deduplicate_by_precedence
from hourtide.operators.stations import first_values
from hourtide.session import checkpoint

MAX_READING_AGE_HOURS = 3
WEATHER_MEASURES = ("temperature_c", "precipitation_mm")


def with_weather(
    hours: DataFrame,
    readings: DataFrame,
    max_age: int = MAX_READING_AGE_HOURS,
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Add the borough's latest reading at or before each hour's start, if at most ``max_age`` hours old.

    Each reading is exploded into the few hours it is valid for, which turns the as-of join into an
    equi-join. Timestamp ties are broken by the highest ``reading_id``.
    """
    keys = [roles.borough, roles.time]
    candidates = (
        readings.withColumn("offset", explode(sequence(lit(0), lit(max_age))))
        .withColumn(roles.time, add_hours(hour_ceiling("observed_at"), col("offset")))
        .filter(col(roles.time) <= add_hours("observed_at", max_age))
    )
    latest = deduplicate_by_precedence(
        candidates, keys, "observed_at", "reading_id"
    ).select(*keys, "reading_id", *WEATHER_MEASURES)
    return join_lookup(hours, latest, keys)


def fare_price_demand(
    facts: DataFrame, prices: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Return daily ridership per fare class, with the effective price and its age in days (null if no price applies).

    Both sides are aggregated to one row per fare class and date, then unioned to forward-fill the price.
    Ties on ``valid_from`` are broken by the highest ``price_id``.
    """
    fare, measure = roles.fare, roles.measure
    daily_groups = facts.filter(col(fare).isNotNull()).groupBy(
        fare, date_of(roles.time).alias("date")
    )
    price_changes = prices.groupBy(fare, col("valid_from").alias("date")).agg(
        max_by(struct("valid_from", "price_cents"), "price_id").alias("price")
    )
    timeline = daily_groups.agg(total(measure).alias(measure)).unionByName(
        price_changes, allowMissingColumns=True
    )
    with_price = timeline.withColumn(
        "price", F.max("price").over(Window.partitionBy(fare).orderBy("date"))
    )
    price_age = datediff("date", "price.valid_from").alias("days_in_force")
    return with_price.dropna(subset=measure).select(
        fare, "date", measure, "price.price_cents", price_age
    )


def station_positions(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Return each station's first valid ``latitude`` and ``longitude`` in file order, as doubles."""
    positions = first_values(
        facts.filter(is_valid_position(*map(col, POSITION))),
        [roles.station],
        POSITION,
        roles,
    )
    return positions.withColumns({name: col(name).cast("double") for name in POSITION})


def with_span_totals(
    spans: DataFrame, facts: DataFrame, key: str, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Add the station's total ridership from ``first_hour`` through ``last_hour`` to each span.

    ``spans`` must be checkpointed and unique by ``key``. Each total is the difference between the
    station's cumulative sums at the span's endpoints, so the cost does not depend on span length.
    """
    station = roles.station
    time = roles.time
    measure = roles.measure
    signed_endpoints = create_map(
        lit(-1), add_hours("first_hour", -1), lit(1), col("last_hour")
    )
    endpoints = spans.dropna(subset=station).select(
        key, station, explode(signed_endpoints).alias("sign", time)
    )
    filtered_facts = prefilter_by_hash(facts, spans.select(station).distinct())
    endpoint_keys = endpoints.select(station, time).distinct()
    timeline = station_hours(filtered_facts, roles=roles).unionByName(
        endpoint_keys, allowMissingColumns=True
    )
    cumulative = timeline.withColumn(
        "running", F.sum(measure).over(Window.partitionBy(station).orderBy(time))
    )
    endpoint_sums = join_lookup(
        endpoints,
        cumulative.filter(col(measure).isNull()).drop(measure),
        [station, time],
    )
    totals = endpoint_sums.groupBy(key).agg(
        total(col("sign") * col("running")).alias(measure)
    )
    return spans.join(totals, key, "left")


def event_station_demand(
    facts: DataFrame, events: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Return each event's nearest station, its distance, and its ridership over the clock hours the event overlaps.

    All three are null for an event without a position. An end time that is null or precedes the start
    is replaced with the start time.
    """
    key = "venue_event_id"
    events = events.select(
        key,
        "venue_point.*",
        hour_start("starts_at").alias("first_hour"),
        hour_start(greatest("starts_at", "ends_at")).alias("last_hour"),
    ).distinct()
    venues = events.filter(is_valid_position(*map(col, POSITION)))
    nearest = nearest_sites(venues, station_positions(facts, roles), roles.station)
    event_stations = checkpoint(join_lookup(events, nearest, POSITION))
    return with_span_totals(event_stations, facts, key, roles).select(
        key, roles.station, "distance_km", roles.measure
    )

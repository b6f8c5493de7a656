"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    dayofmonth,
    explode,
    hour,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    weekday,
    xxhash64,
    year,
)

from hourtide.columns import FACT_ROLES, ColumnRoles
from hourtide.operators.rollups import station_days, station_hours

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# Distinct counts are exact up to 2 ** SKETCH_BITS, and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def tier_edges(
    facts: DataFrame,
    percents: Sequence[int] = (25, 50, 75),
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Return approximate tier edges at ``percents``, plus the exact minimum at 0 and maximum at 100."""
    mean = avg(roles.measure).over(Window.partitionBy(roles.station))
    means = station_days(facts, roles=roles).select(mean.alias("mean"))
    inner_edges = percentile_approx(
        "mean", [percent / 100 for percent in percents], RANK_ACCURACY
    )
    values = concat(array(F.min("mean")), inner_edges, array(F.max("mean")))
    edges = map_from_arrays(lit([0, *percents, 100]), values)
    summary = means.agg(count("*").alias("n_values"), edges.alias("edges"))
    return summary.select("n_values", explode("edges").alias("percent", "edge")).select(
        "percent", "n_values", "edge"
    )


def hourly_load(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Return approximate quartiles of station-hour ridership by borough, weekday and hour of day."""
    hours = station_hours(
        facts.filter(col(roles.borough).isNotNull()), by=[roles.borough], roles=roles
    )
    approx_quartiles = percentile_approx(
        roles.measure, [0.25, 0.5, 0.75], RANK_ACCURACY
    )
    return hours.groupBy(
        roles.borough,
        weekday(roles.time).alias("weekday"),
        hour(roles.time).alias("hour"),
    ).agg(
        count("*").alias("n_values"),
        *[
            approx_quartiles[index].alias(name)
            for index, name in enumerate(("lower", "median", "upper"))
        ],
    )


def monthly_coverage(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Return row counts and approximate distinct counts of stations and station-hours per borough and month.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the result.
    """
    station_hour_hash = xxhash64(
        roles.station, dayofmonth(roles.time), hour(roles.time)
    )
    hash_columns = {
        "n_stations": xxhash64(roles.station),
        "n_station_hours": station_hour_hash,
    }
    return (
        facts.filter(col(roles.borough).isNotNull())
        .withColumns(hash_columns)
        .groupBy(
            roles.borough,
            year(roles.time).alias("year"),
            month(roles.time).alias("month"),
        )
        .agg(
            count("*").alias("n_rows"),
            *[
                theta_sketch_estimate(theta_sketch_agg(name, SKETCH_BITS)).alias(name)
                for name in hash_columns
            ],
        )
    )

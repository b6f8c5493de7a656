"""Demand profiles and other descriptive summaries of the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    grouping,
    hour,
    inline,
    isnan,
    lit,
    min_by,
    rank,
    row_number,
    struct,
    weekday,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from hourtide.columns import BOROUGH, FACT_ROLES, FARE, MODE, TIER, ColumnRoles
from hourtide.functions.clock import (
    REPORT_PERIODS,
    Period,
    date_of,
    period_label,
    weekday_name,
)
from hourtide.functions.numbers import quartiles, total
from hourtide.operators.joins import fits_broadcast, with_merge_hint
from hourtide.operators.rollups import station_days, station_day_total
from hourtide.operators.selection import union_with_source_tag
from hourtide.operators.tiers import QUARTILES, TierScheme, station_tiers
from hourtide.session import checkpoint

TOTAL_LABEL = "total"


@dataclass(frozen=True)
class Profile:
    """A ridership aggregation by period and ``dimensions``, with optional subtotals over the ``total_over`` dimension."""

    dimensions: tuple[str, ...]
    total_over: str | None = None


STUDY_PROFILES = {
    "weekday_fare_profile": Profile((BOROUGH, FARE, "weekday"), total_over=BOROUGH),
    "weekday_mode_profile": Profile((BOROUGH, MODE, "weekday"), total_over=BOROUGH),
    "daily_profile": Profile((BOROUGH, "date"), total_over=BOROUGH),
    "hour_of_week_profile": Profile((BOROUGH, "weekday", "hour"), total_over=BOROUGH),
    "tier_weekday_profile": Profile((TIER, "weekday")),
    "tier_daily_profile": Profile((TIER, "date")),
    "tier_hour_profile": Profile((TIER, "weekday", "hour")),
}


def label_days(
    days: DataFrame, periods: Sequence[Period] = REPORT_PERIODS
) -> DataFrame:
    """Add ``time_period`` and ``weekday`` columns derived from ``date``."""
    return days.withColumns(
        {"time_period": period_label("date", periods), "weekday": weekday("date")}
    )


def label_facts(
    facts: DataFrame,
    periods: Sequence[Period] = REPORT_PERIODS,
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Add the calendar dimensions used by profiles: ``date``, ``hour``, ``time_period`` and ``weekday``."""
    return label_days(
        facts.withColumns({"date": date_of(roles.time), "hour": hour(roles.time)}),
        periods,
    )


def partial_sums(
    rows: DataFrame, grain: Sequence[str], roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Sum the measure by ``grain``, keeping null keys, as a pre-aggregation shared by several profiles."""
    return rows.groupBy(*grain).agg(total(roles.measure).alias(roles.measure))


def tier_sums(
    rows: DataFrame,
    tiers: DataFrame,
    grain: Sequence[str],
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Compute ``partial_sums`` by tier and ``grain``.

    The tier lookup is broadcast if it fits. Otherwise the rows are pre-aggregated per station, so
    that busy stations do not skew the join.
    """
    tier_lookup = tiers.select(roles.station, TIER)
    if fits_broadcast(tier_lookup):
        with_tier = rows.join(broadcast(tier_lookup), roles.station)
    else:
        with_tier = partial_sums(rows, [roles.station, *grain], roles).join(
            with_merge_hint(tier_lookup), roles.station
        )
    return partial_sums(with_tier, [TIER, *grain], roles)


def build_demand_profile(
    labelled: DataFrame, profile: Profile, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Aggregate labelled facts, or their partial sums, into ``profile``. Rows with a null dimension are dropped.

    Subtotal rows have ``is_total`` set, which distinguishes them from a literal dimension value of 'total'.
    """
    measure = roles.measure
    rollup_dim = profile.total_over
    columns = ["time_period", *profile.dimensions]
    sums = partial_sums(labelled, columns, roles).dropna(subset=columns)
    if rollup_dim:
        grouping_sets = [columns, [name for name in columns if name != rollup_dim]]
        sums = sums.groupingSets(grouping_sets, *columns).agg(
            F.sum(measure).alias(measure), (grouping(rollup_dim) == 1).alias("is_total")
        )
        sums = sums.withColumn(rollup_dim, coalesce(rollup_dim, lit(TOTAL_LABEL)))
        columns.insert(columns.index(rollup_dim) + 1, "is_total")
    label_columns = (
        [weekday_name("weekday").alias("weekday_name")] if "weekday" in columns else []
    )
    return sums.select(*columns, *label_columns, measure)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count in one scan. NaN counts as null."""
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        column = df[position - 1]
        if isinstance(field.dataType, (FloatType, DoubleType)):
            column = when(~isnan(column), column)
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("n_rows"),
                count(column).alias("non_null"),
            )
        )
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def summarize_service(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Count rows and distinct stations per borough and per fare class. A grand total row is always included."""
    partial_counts = facts.groupBy(roles.station, roles.borough, roles.fare).count()
    count_exprs = [
        count_distinct(roles.station).alias("n_stations"),
        total("count").alias("n_rows"),
    ]
    labels = create_map(lit("borough"), roles.borough, lit("fare_class"), roles.fare)
    unpivoted = partial_counts.select(
        roles.station, "count", explode(labels).alias("kind", "label")
    ).dropna(subset="label")
    overall = union_with_source_tag(
        {
            TOTAL_LABEL: partial_counts.agg(
                lit(TOTAL_LABEL).alias("label"), *count_exprs
            )
        },
        "kind",
    )
    return unpivoted.groupBy("kind", "label").agg(*count_exprs).unionByName(overall)


def rank_boroughs(facts: DataFrame, roles: ColumnRoles = FACT_ROLES) -> DataFrame:
    """Rank boroughs by ridership and by distinct station count. Ties share a rank."""
    measure = roles.measure
    boroughs = (
        facts.filter(col(roles.borough).isNotNull())
        .groupBy(roles.borough)
        .agg(
            total(measure).alias(measure),
            count_distinct(roles.station).alias("n_stations"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per borough.
    return boroughs.withColumns(
        {
            f"{measure}_rank": rank().over(Window.orderBy(desc(measure))),
            "stations_rank": rank().over(Window.orderBy(desc("n_stations"))),
        }
    )


def rank_categories(facts: DataFrame, group: str, category: str) -> DataFrame:
    """Count rows (not riders) per ``group`` and ``category``; ``is_top`` flags each group's most frequent, including ties."""
    non_null = facts.filter(col(group).isNotNull() & col(category).isNotNull())
    counts = non_null.groupBy(group, category).agg(count("*").alias("n_rows"))
    return counts.withColumn(
        "is_top", col("n_rows") == F.max("n_rows").over(Window.partitionBy(group))
    )


def count_stations_per_tier(
    facts: DataFrame, scheme: TierScheme = QUARTILES, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Count stations per tier and borough; ``place`` is the row number by descending tier, then descending count."""
    days = checkpoint(station_days(facts, by=[roles.borough], roles=roles))
    station_boroughs = days.select(roles.station, roles.borough).dropna().distinct()
    with_tier = station_boroughs.join(station_tiers(days, scheme, roles), roles.station)
    counts = with_tier.groupBy(TIER, roles.borough).agg(count("*").alias("n_stations"))
    # An unpartitioned window is safe here because there is only one row per tier and borough.
    window = Window.orderBy(
        scheme.position(col(TIER)).desc(), desc("n_stations"), roles.borough
    )
    return counts.withColumn("place", row_number().over(window))


def extreme_days(
    facts: DataFrame,
    periods: Sequence[Period] = REPORT_PERIODS,
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Return the station-days with the lowest and highest ridership per period and borough.

    Ties are broken by the earliest date. A station in two boroughs counts in both with its full daily total.
    """
    days = station_days(facts, by=[roles.borough], roles=roles).withColumn(
        "whole_day", station_day_total(roles)
    )
    extremes = (
        label_days(days, periods)
        .dropna(subset=["time_period", roles.borough])
        .groupBy("time_period", roles.borough)
        .agg(
            F.min("whole_day").alias("min_ridership"),
            F.max("whole_day").alias("max_ridership"),
            min_by("date", struct("whole_day", "date")).alias("date_min"),
            min_by("date", struct(-col("whole_day"), "date")).alias("date_max"),
        )
    )
    return extremes.withColumns(
        {
            f"weekday_{stat}": weekday_name(weekday(f"date_{stat}"))
            for stat in ("min", "max")
        }
    )


def outlier_days(
    facts: DataFrame,
    iqr_multiplier: float = 1.5,
    periods: Sequence[Period] = REPORT_PERIODS,
    roles: ColumnRoles = FACT_ROLES,
) -> DataFrame:
    """Return station-days with ridership more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per station, period and weekday, and include the day being evaluated.
    """
    window = Window.partitionBy(roles.station, "time_period", "weekday")
    days = label_days(station_days(facts, roles=roles), periods).dropna(
        subset="time_period"
    )
    days = days.withColumn("usual", quartiles(roles.measure).over(window))
    ridership = col(roles.measure)
    q1 = col("usual")[0]
    q3 = col("usual")[1]
    margin = (q3 - q1) * iqr_multiplier
    return days.select(
        roles.station,
        "date",
        "time_period",
        ridership.alias("daily_ridership"),
        q1.alias("lower"),
        q3.alias("upper"),
        when(ridership < q1 - margin, "low")
        .when(ridership > q3 + margin, "high")
        .alias("direction"),
    ).dropna(subset="direction")

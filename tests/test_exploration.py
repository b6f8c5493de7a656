"""Tests for exploration logic with no SQL equivalent: sampling, audits, approximate aggregates and clustering."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from hourtide.columns import FACT_ROLES
from hourtide.operators import estimates
from hourtide.operators.clustering import cluster_profiles, week_profiles
from hourtide.operators.profiles import STUDY_PROFILES, rank_categories
from hourtide.operators.selection import get_first_row_per_key, stratified_sample
from hourtide.queries import demand, forecasts, gaps, inputs, overview
from hourtide.queries.inputs import FACTS_CTES, TIERS_CTES
from tests.support import collect_by_key, facts, rows, fetch_sql_rows


def test_rank_categories_flags_all_ties_for_top_rank(spark):
    facts_df = facts(
        spark,
        *[("1", 0, 0, {"fare_class_category": fare}) for fare in "aabbc"],
        borough="B",
    )
    ranked_df = rank_categories(facts_df, "borough", "fare_class_category")
    assert rows(ranked_df) == [
        ("B", "a", 2, True),
        ("B", "b", 2, True),
        ("B", "c", 1, False),
    ]


def test_get_first_row_per_key_is_idempotent(spark, awkward_dir):
    directory_df = overview.station_directory(spark, awkward_dir).drop(
        "latitude", "counties"
    )
    keys = ["station_complex", "station_complex_id", "borough"]
    assert rows(get_first_row_per_key(directory_df, keys, "row_id")) == rows(
        directory_df
    )


def test_demand_report_writes_each_profile(spark, awkward_dir, output):
    demand.demand_report(spark, awkward_dir, output.path)
    assert all(output.table(name).exists() for name in STUDY_PROFILES)
    assert rows(output.read("tier_hour_profile")) == rows(
        demand.tier_hour_profile(spark, awkward_dir)
    )


def test_strict_mode_rejects_duplicate_timestamps(spark, awkward_dir):
    with pytest.raises(ValueError, match="repeated timestamp"):
        gaps.duplicate_timestamps(spark, awkward_dir, strict=True)


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark):
    population_df = spark.range(5000).select((col("id") % 1000).alias("stratum"), "id")
    sample = rows(stratified_sample(population_df, "stratum", "id", 2, seed=1))
    assert sample == rows(
        stratified_sample(population_df.repartition(7), "stratum", "id", 2, seed=1)
    )
    assert sample != rows(stratified_sample(population_df, "stratum", "id", 2, seed=2))
    assert all(
        350 < count < 450
        for count in Counter(member // 1000 for _, member, _, _ in sample).values()
    )
    with pytest.raises(ValueError, match="Too few members"):
        stratified_sample(population_df, "stratum", "id", 6, seed=1)


def assert_rank_within_one_percent(estimate, values, percentile):
    values = np.array(values)
    assert estimate in values
    assert (values <= estimate).mean() * 100 >= percentile - 1 and (
        values < estimate
    ).mean() * 100 <= percentile + 1


def test_approx_tier_edges(spark, data_dir):
    sql = f"WITH {TIERS_CTES} SELECT list(mean_daily_ridership) FROM days JOIN means USING (station_complex_id)"
    means = fetch_sql_rows(data_dir, sql)[0][0]
    edges = rows(overview.approx_tier_edges(spark, data_dir))
    assert [(percentile, n) for percentile, n, _ in edges] == [
        (percentile, len(means)) for percentile in range(0, 101, 25)
    ]
    assert (edges[0][2], edges[-1][2]) == (min(means), max(means))
    for percentile, _, edge in edges:
        assert_rank_within_one_percent(edge, means, percentile)
    assert estimates.tier_edges(facts(spark)).isEmpty()


def test_approx_hourly_load(spark, data_dir):
    sql = f"""
        WITH {FACTS_CTES} SELECT borough, weekday, hour, list(riders::BIGINT) FROM (
            SELECT station_complex_id, borough, date, weekday, hour, sum(riders) AS riders FROM facts GROUP BY ALL)
        WHERE borough NOT NULL GROUP BY ALL"""
    groups = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, sql)}
    actual = collect_by_key(
        overview.approx_hourly_load(spark, data_dir), "borough", "weekday", "hour"
    )
    assert {key: row.n_values for key, row in actual.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for key, row in actual.items():
        for percentile, estimate in {
            25: row.lower,
            50: row["median"],
            75: row.upper,
        }.items():
            assert_rank_within_one_percent(estimate, groups[key], percentile)


def test_approx_coverage_is_exact_on_small_groups(spark, awkward_dir):
    sql = f"""
        WITH {FACTS_CTES} SELECT borough, year(date), month(date), count(*), count(DISTINCT station_complex_id),
            count(DISTINCT (station_complex_id, hour_start))
        FROM facts WHERE borough NOT NULL GROUP BY ALL"""
    assert rows(overview.approx_station_counts(spark, awkward_dir)) == sorted(
        fetch_sql_rows(awkward_dir, sql)
    )


def test_approx_coverage_of_large_group_ignores_partitioning_and_duplicates(spark):
    large_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS station_complex_id",
        "timestampadd(HOUR, id div 100000, timestamp_ntz'2023-01-01') AS transit_timestamp",
        "'B' AS borough",
    )
    variants = (
        large_df,
        large_df.coalesce(1),
        large_df.union(large_df).repartition(13),
    )
    (actual,) = {estimates.monthly_coverage(df).first()[-2:] for df in variants}
    assert actual == pytest.approx((100_000, 300_000), rel=0.05)


def test_clusters_are_a_k_means_solution(spark, data_dir, output):
    sql = f"WITH {FACTS_CTES} SELECT station_complex_id, weekday * 24 + hour, sum(riders) FROM facts GROUP BY ALL"
    weekly_ridership = defaultdict(lambda: np.zeros(168))
    for station, hour_of_week, riders in fetch_sql_rows(data_dir, sql):
        weekly_ridership[station][hour_of_week] = riders
    actual = collect_by_key(
        forecasts.station_clusters(spark, data_dir, output.path), "station_complex_id"
    )
    totals = {
        station: counts.sum()
        for station, counts in weekly_ridership.items()
        if counts.sum() > 0
    }
    assert {station: row.total_ridership for station, row in actual.items()} == totals

    profiles = np.array(
        [
            weekly_ridership[station] / weekly_ridership[station].sum()
            for station in actual
        ]
    )
    cluster_ids = np.array([row.cluster_id for row in actual.values()])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).all()
    np.testing.assert_allclose(
        [row.distance for row in actual.values()], distances.min(axis=1), atol=1e-12
    )
    np.testing.assert_allclose(
        [centroid for _, _, centroid in rows(output.read("centres"))],
        centroids,
        atol=1e-12,
    )
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    profiles_df = week_profiles(inputs.facts(spark, sample_dir), FACT_ROLES.layout())
    runs = [
        cluster_profiles(
            profiles_df.repartition(n), ["station_complex_id"], 3
        ).assignments
        for n in (1, 5)
    ]
    assert rows(runs[0].drop("distance")) == rows(runs[1].drop("distance"))


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    profiles_df = week_profiles(
        facts(spark, ("a", 1, 5), ("b", 1, 9), ("c", 2, 5)), FACT_ROLES.layout()
    )
    actual = collect_by_key(
        cluster_profiles(profiles_df, ["station_complex_id"]).assignments,
        "station_complex_id",
    )
    assert (
        actual["a"].cluster_id == actual["b"].cluster_id == 1 - actual["c"].cluster_id
    )

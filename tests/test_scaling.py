"""Scalability tests for distributed operators (lookups, quantiles, ranks, nearest sites) and their physical plans."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, sequence, spark_partition_id, when

from hourtide.operators import joins
from hourtide.operators.joins import (
    join_lookup,
    fits_broadcast,
    prefilter_by_hash,
    salted_join,
)
from hourtide.operators.nearest import nearest_sites
from hourtide.queries import demand, inputs, panels
from hourtide.session import checkpoint, make_run_path, get_shared_dir
from tests.support import collect_by_key, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 skewed rows (a third with key 0, a third with a null key) and a lookup table covering most keys."""
    key = when(col("id") < 1000, 0).when(col("id") >= 2000, col("id") % 50)
    lookup = spark.createDataFrame(
        [(None, "none"), *[(i, str(i)) for i in range(40)]], "key long, label string"
    )
    return spark.range(3000).withColumn("key", key), lookup


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(skewed, how):
    assert rows(salted_join(*skewed, ["key"], how, rows_per_salt=100)) == rows(
        join_lookup(*skewed, ["key"], how)
    )


def test_salting_distributes_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    joined = salted_join(*skewed, ["key"], rows_per_salt=50).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined.collect() if row.key == 0}) == 4


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    facts, lookup = skewed
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(facts, lookup, ["key"]))
    assert "Broadcast" not in get_physical_plan(
        join_lookup(facts, lookup.withColumn("label", repeat("label", 200)), ["key"])
    )
    assert not fits_broadcast(spark.range(1).select(sequence(lit(1), lit(1000))))


def test_hash_prefilter_has_no_false_negatives(skewed, configure):
    facts, lookup = skewed
    matches = rows(join_lookup(facts, lookup, ["key"], "left_semi"))
    assert (
        rows(prefilter_by_hash(facts, lookup.select(col("key").cast("int")))) == matches
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert prefilter_by_hash(facts, lookup.select("key")).count() == facts.count()


@pytest.mark.parametrize(
    ("filter_bytes", "most_extra"), [(joins.MAX_FILTER_BYTES, 1000), (1024, 4000)]
)
def test_prefilter_avoids_shuffle_above_broadcast_threshold(
    spark, configure, monkeypatch, filter_bytes, most_extra
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", filter_bytes)
    facts = spark.range(50_000).selectExpr("id", "nullif(id, 0) AS key")
    lookup_keys = checkpoint(facts.filter("id % 50 = 0").select(col("key").cast("int")))
    filtered = prefilter_by_hash(facts, lookup_keys)
    assert set(rows(facts.filter("id % 50 = 0"))) <= set(rows(filtered))
    assert (
        filtered.count() <= 1000 + most_extra
        and "Exchange hashpartitioning" not in get_physical_plan(filtered)
    )


def test_nearest_sites_matches_brute_force_search(spark):
    rng = np.random.default_rng(3)
    globe = rng.uniform((-90, -180), (90, 180), (120, 2))
    city = rng.normal((40.7, -74.0), 0.02, (460, 2))
    sites = np.vstack([globe[:60], city[:400]])
    points = np.vstack([globe[60:], city[395:], [(90, 0), (0, 180)]])
    site_rows = [
        (*coords, f"{site_id:03}")
        for site_id, coords in enumerate([*sites.tolist(), *sites.tolist()[:9]])
    ]
    nearest = nearest_sites(
        spark.createDataFrame(points.tolist(), "latitude double, longitude double"),
        spark.createDataFrame(
            site_rows, "latitude double, longitude double, site string"
        ),
        "site",
        leaf_size=8,
    )
    nearest = collect_by_key(nearest, "latitude", "longitude")
    for point in points:
        haversine_lat, haversine_lon = np.sin(np.radians(sites - point) / 2).T ** 2
        cos_lat_product = np.cos(np.radians(point[0])) * np.cos(np.radians(sites[:, 0]))
        dist_km = (
            2
            * 6371
            * np.arcsin(np.sqrt(haversine_lat + cos_lat_product * haversine_lon))
        )
        assert nearest[tuple(point)][2:] == (
            f"{dist_km.argmin():03}",
            pytest.approx(dist_km.min(), abs=1e-9),
        )


def test_panel_prunes_columns_pushes_down_date_filter_and_shuffles_twice(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(panels.lag_features(spark, sample_dir))
    assert (
        "ReadSchema: struct<transit_timestamp:timestamp_ntz,station_complex_id:string,ridership:bigint>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transit_timestamp,2022-02-01", plan
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert (
        "SinglePartition" not in plan and "Python" not in plan and "Arrow" not in plan
    )


@pytest.mark.parametrize("query", [demand.hour_of_week_profile, inputs.panel])
def test_facts_are_partially_aggregated_before_first_shuffle(spark, sample_dir, query):
    plan_above_scan = get_physical_plan(query(spark, sample_dir)).partition("FileScan")[
        0
    ]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_run_paths_are_unique_and_under_shared_dir(spark):
    first = make_run_path(spark, "job")
    second = make_run_path(spark, "job")
    assert first != second and first.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_dir(spark))
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

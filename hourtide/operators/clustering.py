"""Station clustering by weekly ridership profile, using MLlib's distributed k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
    zip_with,
)

from hourtide.columns import PANEL_LAYOUT, TEST_FLAG, PanelLayout
from hourtide.functions.clock import HOURS_PER_WEEK, hour_of_week
from hourtide.functions.numbers import array_sum, evaluate_once, total
from hourtide.operators.selection import build_group_filters
from hourtide.operators.series import unpack_series
from hourtide.session import checkpoint, run_concurrently

CLUSTER = "cluster_id"
PROFILES_PER_TASK = 50_000
MAX_ITERATIONS = 100
MAX_ATTEMPTS = 8


@dataclass(frozen=True)
class Clusters:
    """``assignments``: each member's cluster and distance to its centroid. ``centres``: each cluster's mean profile."""

    assignments: DataFrame
    centres: DataFrame


def week_profiles(df: DataFrame, layout: PanelLayout) -> DataFrame:
    """Compute each series' ``total_ridership`` and ``profile``, its share of that total in each of the week's 168 hours.

    A series whose total is 0 has a profile of zeros.
    """
    hourly = df.groupBy(*layout.keys, hour_of_week(layout.time).alias("slot")).agg(
        total(layout.value).alias("riders")
    )
    per_series = hourly.groupBy(*layout.keys).agg(
        F.sum("riders").alias("total_ridership"),
        collect_list(struct("slot", "riders")).alias("slots"),
    )
    per_series = per_series.withColumn(
        "slots", evaluate_once(map_from_entries("slots"))
    )
    shares = transform(
        sequence(lit(0), lit(HOURS_PER_WEEK - 1)),
        lambda slot: coalesce(
            try_divide(try_element_at("slots", slot), "total_ridership"), lit(0.0)
        ),
    )
    return per_series.select(*layout.keys, "total_ridership", shares.alias("profile"))


def assign_clusters(
    profiles: DataFrame, keys: Sequence[str], n_clusters: int, seed: int
) -> DataFrame:
    """Add a zero-based ``cluster_id`` to checkpointed profiles. No cluster is empty given enough distinct profiles.

    MLlib's seeded initialisation depends on partitioning and row order, so rows are first repartitioned
    and sorted by their keys alone.
    """
    if n_clusters < 1:
        raise ValueError(f"The number of clusters must be positive, got {n_clusters}")
    n_profiles, n_distinct = profiles.agg(
        count("*"), count_distinct(xxhash64("profile"))
    ).collect()[0]
    n_clusters = min(n_clusters, n_distinct)
    if n_clusters < 2:
        return profiles.withColumn(CLUSTER, lit(0))

    n_partitions = math.ceil(n_profiles / PROFILES_PER_TASK)
    sorted_profiles = checkpoint(
        profiles.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )
    kmeans = KMeans(
        k=n_clusters,
        featuresCol="profile",
        predictionCol=CLUSTER,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    for attempt in range(MAX_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitSteps(2 + attempt)
            .fit(sorted_profiles)
        )
        if all(model.summary.clusterSizes):
            return model.transform(sorted_profiles)
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty in each of {MAX_ATTEMPTS} attempts"
    )


def cluster_profiles(
    profiles: DataFrame, keys: Sequence[str], n_clusters: int = 5, seed: int = 42
) -> Clusters:
    """Cluster the output of ``week_profiles``. Each centroid is the unweighted mean of the cluster's final members."""
    members = assign_clusters(checkpoint(profiles), keys, n_clusters, seed)
    slots = members.select(CLUSTER, posexplode("profile").alias("slot", "share"))
    means = slots.groupBy(CLUSTER, "slot").agg(
        avg("share").alias("share"), count("*").alias("n_members")
    )
    centroid = sort_array(collect_list(struct("slot", "share"))).share
    centroids = checkpoint(
        means.groupBy(CLUSTER).agg(
            F.max("n_members").alias("n_members"), centroid.alias("centre")
        )
    )

    distance = sqrt(
        array_sum(
            zip_with("profile", "centre", lambda x, mean: (x - mean) * (x - mean))
        )
    )
    # One row per cluster, so the broadcast is bounded.
    joined = members.join(broadcast(centroids), CLUSTER)
    return Clusters(
        joined.select(*keys, "total_ridership", CLUSTER, distance.alias("distance")),
        centroids,
    )


def cluster_series(
    series: DataFrame,
    n_clusters: int = 5,
    seed: int = 42,
    layout: PanelLayout = PANEL_LAYOUT,
) -> DataFrame:
    """Assign each packed series a ``cluster_id`` within its group, using only its training hours."""
    profiles = checkpoint(
        week_profiles(unpack_series(series, layout).filter(col(TEST_FLAG) == 0), layout)
    )
    groups = [
        profiles.filter(is_member)
        for is_member in build_group_filters(profiles, layout.group)
    ] or [profiles]
    fit_jobs = [
        partial(assign_clusters, group, layout.keys, n_clusters, seed)
        for group in groups
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(series.sparkSession, fit_jobs)
    ).select(*layout.keys, CLUSTER)

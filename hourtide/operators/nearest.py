"""Exact nearest-neighbour search on the globe, with no distance limit and no cross join.

Sites are indexed in a hierarchical grid of cubic cells. The search for each point starts at the root
cell and, at each level, prunes cells whose bounding box is farther away than a known site. Once the
remaining cells contain few enough sites, the distances to those sites are compared directly.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    shiftright,
    sqrt,
    struct,
)

from hourtide.functions.geo import great_circle_km, unit_vector
from hourtide.operators.joins import join_lookup
from hourtide.session import checkpoint

POSITION = ("latitude", "longitude")
AXES = ("x", "y", "z")
SITES_PER_LEAF = 32
# Each level splits a cell into four along every axis; the last level's cells are under a centimetre wide.
BITS_PER_LEVEL = 2
LEVELS = 16
# Measured on the unit sphere: well above floating-point error, but only a few micrometres on the ground.
DISTANCE_TOLERANCE = 1e-12


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(
        reduce(operator.add, [component * component for component in components])
    )


def _grid_cell(level: int) -> Column:
    shift_bits = BITS_PER_LEVEL * (LEVELS - level)
    return struct(
        *[shiftright(f"grid_{axis}", shift_bits).alias(axis) for axis in AXES]
    )


def _with_grid_coordinates(sites: DataFrame) -> DataFrame:
    """Add integer grid coordinates relative to the bounding cube of ``sites``."""
    extent = (
        greatest(*[F.max(axis) - F.min(axis) for axis in AXES]) + DISTANCE_TOLERANCE
    )
    cube = sites.agg(
        extent.alias("side"), *[F.min(axis).alias(axis) for axis in AXES]
    ).collect()[0]
    n_steps = 2 ** (BITS_PER_LEVEL * LEVELS)
    return sites.withColumns(
        {
            f"grid_{axis}": floor(
                (col(axis) - lit(cube[axis])) / lit(cube.side) * n_steps
            )
            for axis in AXES
        }
    )


def _refine_candidates(
    candidates: DataFrame, sites: DataFrame, level: int
) -> DataFrame:
    """Replace each point's candidate cells with the child cells that could contain its nearest site."""
    children = sites.groupBy(
        _grid_cell(level - 1).alias("cell"), _grid_cell(level).alias("child")
    ).agg(
        count("*").alias("n_sites"),
        struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
        F.min(struct(*AXES)).alias("member"),
    )
    low = col("low")
    high = col("high")
    member = col("member")
    bbox_distance = _euclidean_norm(
        [
            greatest(low[axis] - col(axis), col(axis) - high[axis], lit(0.0))
            for axis in AXES
        ]
    )
    member_distance = _euclidean_norm([member[axis] - col(axis) for axis in AXES])
    return (
        join_lookup(candidates.drop("n_sites"), children, ["cell"], "inner")
        .withColumn(
            "best_seen", F.min(member_distance).over(Window.partitionBy(*POSITION))
        )
        .filter(bbox_distance <= col("best_seen") + DISTANCE_TOLERANCE)
        .select(*POSITION, *AXES, col("child").alias("cell"), "n_sites")
    )


def nearest_sites(
    points: DataFrame, sites: DataFrame, site_key: str, leaf_size: int = SITES_PER_LEAF
) -> DataFrame:
    """Return the nearest site's ``site_key`` and ``distance_km`` for each distinct position in ``points``.

    Both inputs must have valid ``latitude`` and ``longitude`` doubles. Ties are broken by the lowest
    key. The result is empty if there are no sites.
    """
    vector = unit_vector(*map(col, POSITION))
    sites = _with_grid_coordinates(
        checkpoint(
            sites.groupBy(*POSITION)
            .agg(F.min(site_key).alias(site_key))
            .withColumns(vector)
        )
    )
    root = struct(*[lit(0).cast("long").alias(axis) for axis in AXES])
    candidates = checkpoint(
        points.select(*POSITION).distinct().withColumns({**vector, "cell": root})
    )
    for level in range(1, LEVELS + 1):
        candidates = checkpoint(_refine_candidates(candidates, sites, level))
        if candidates.filter(col("n_sites") > leaf_size).isEmpty():
            break

    leaves = sites.select(
        _grid_cell(level).alias("cell"), site_key, struct(*POSITION).alias("_site")
    )
    distance = great_circle_km(
        *map(col, POSITION), col("_site.latitude"), col("_site.longitude")
    )
    nearest = F.min(struct(distance.alias("distance_km"), site_key)).alias("nearest")
    matches = (
        join_lookup(candidates, leaves, ["cell"], "inner")
        .groupBy(*POSITION)
        .agg(nearest)
    )
    return matches.select(*POSITION, f"nearest.{site_key}", "nearest.distance_km")

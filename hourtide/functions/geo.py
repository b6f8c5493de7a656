"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null, not NaN and within range."""
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the haversine distance in kilometres. The formula is numerically stable for nearby points."""
    lat_term = sin(radians(other_latitude - latitude) / 2)
    lon_term = sin(radians(other_longitude - longitude) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(latitude)) * cos(radians(other_latitude)) * lon_term * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Cartesian coordinates ``x``, ``y`` and ``z`` on the unit sphere.

    Euclidean distances between these vectors have the same ordering as great-circle distances, with no
    discontinuity at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }

"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def haversine_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the great-circle distance in km between points in degrees; null if any input is null."""
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(
        long_b - long_a
    )
    # Floating-point error can push `hav_angle` just outside [0, 1]. Avoid clamping with `least`:
    # it skips nulls, so null coordinates would produce a non-null distance.
    return F.nanvl(
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.abs(hav_angle))), F.lit(MAX_DISTANCE_KM)
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)

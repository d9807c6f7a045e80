"""Distances on the sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by the distance features.
EARTH_RADIUS_KM = 6371.01


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines; the cosine is clamped so identical points give 0.

    Null when a coordinate is null: ``least`` and ``greatest`` alone would skip it.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cos_angle = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon2) - F.radians(lon1))
    clamped = F.least(F.greatest(cos_angle, F.lit(-1.0)), F.lit(1.0))
    same_point = (lat1 == lat2) & (lon1 == lon2)
    distance = F.when(cos_angle.isNotNull(), F.lit(EARTH_RADIUS_KM) * F.acos(clamped))
    return F.when(same_point, F.lit(0.0)).otherwise(distance)

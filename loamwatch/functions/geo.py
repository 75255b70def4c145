"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def cartesian_km() -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centered ``x``, ``y`` and ``z`` in kilometers.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM,
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance."""
    angle = min(great_circle_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)

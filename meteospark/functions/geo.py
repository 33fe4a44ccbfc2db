"""Geospatial helpers using a spherical Earth model.

Spatial searches use 3D Cartesian coordinates to avoid special cases at the date line and the poles. Chord length
increases monotonically with great-circle distance, so either can be used for radius comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return true if ``latitude`` and ``longitude`` are both in range, otherwise false (never null)."""
    return F.expr(
        "coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)"
    )


def to_cartesian() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``x``, ``y`` and ``z`` coordinates in km."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians(latitude))"
    return {
        "x": F.expr(f"{axis_distance} * cos(radians(longitude))"),
        "y": F.expr(f"{axis_distance} * sin(radians(longitude))"),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians(latitude))"),
    }


def arc_to_chord_km(great_circle_km: float) -> float:
    """Convert great-circle distance to chord length, adding a micrometre so rounding never excludes the boundary."""
    half_angle = min(great_circle_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    return 2 * EARTH_RADIUS_KM * math.sin(half_angle) + 1e-9


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert chord length to great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )

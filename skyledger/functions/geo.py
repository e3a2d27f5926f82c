"""Geospatial functions using a spherical Earth model.

Spatial searches use Cartesian points: structs of ``x``, ``y`` and ``z`` in metres from the Earth's centre.
This avoids special cases at the antimeridian and the poles, and the chord distance between two points
increases monotonically with their great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Check that both coordinates are non-null and in range."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def to_cartesian(lat: Column | str, lon: Column | str) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point on the Earth's surface."""
    lat, lon = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon)).alias("x"),
        (xy_radius * F.sin(lon)).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_M).alias("z"),
    )


def vector_norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two points."""
    a, b = as_column(a), as_column(b)
    return vector_norm(*(a[axis] - b[axis] for axis in AXES))


def great_circle_metres(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle distance in metres between two points. Both must be non-null."""
    return F.asin(F.least(chord_distance(a, b) / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def grid_cell_index(point: Column | str, cell_size: Column | float) -> Column:
    """Return the indices of the 3D grid cell containing a point."""
    point = as_column(point)
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def z_order(lat: Column | str, lon: Column | str) -> Column:
    """Return the Z-order (Morton) code of a position. Positions with similar codes tend to be close together."""

    def spread_bits(degrees: Column | str) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between them.
        return F.conv(F.bin(F.floor((as_column(degrees) + 180) * 2**22)), 4, 10).cast(
            "bigint"
        )

    return spread_bits(lat) * 2 + spread_bits(lon)


def south_edge(lat: Column | str) -> Column:
    """Return the south edge of the one-degree grid cell."""
    return F.floor(lat).cast("int")


def west_edge(lon: Column | str) -> Column:
    """Return the west edge of the one-degree grid cell. Longitude 180 wraps to -180."""
    return (F.pmod(F.floor(lon) + 180, 360) - 180).cast("int")

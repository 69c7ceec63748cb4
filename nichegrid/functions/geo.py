"""Helpers for coordinates, grid cell indices and spherical geometry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Number of rows and of columns in the coarse grid of the background density layer.
COARSE_CELLS_PER_AXIS = 32


def wrap_longitude(lon: str) -> Column:
    """Convert a longitude from [0, 360] to [-180, 180], leaving 180 unchanged."""
    return F.expr(f"if({lon} > 180, double({lon}) - 360, double({lon}))")


def is_valid_coordinate(lng: str = "lng", lat: str = "lat") -> Column:
    return F.expr(f"abs({lng}) <= 180 AND abs({lat}) <= 90")


def to_tenth_degrees(coordinate: str) -> Column:
    """Convert a cell coordinate to integer tenths of a degree, clamping extreme values to avoid bigint overflow."""
    return F.expr(f"bigint(rint(least(greatest({coordinate} * 10, -1e18), 1e18)))")


def to_whole_degrees(coordinate: str) -> Column:
    """Floor a cell coordinate to the one-degree grid cell that contains it."""
    return F.expr(f"try_cast(floor({coordinate}) AS int)")


def coarse_cell_centre(coordinate: str, limit: int) -> Column:
    """Return the centre of the coarse cell containing a coordinate, on an axis from ``-limit`` to ``limit`` inclusive."""
    cell_size = 2 * limit / COARSE_CELLS_PER_AXIS
    return F.expr(
        f"(least(floor(({coordinate} + {limit}) / {cell_size}D), {COARSE_CELLS_PER_AXIS - 1}) + 0.5D) * {cell_size}D - {limit}"
    )


def bbox_centre(ring: str, axis: int) -> Column:
    """Return the centre of a ring's bounding box along longitude (axis 0) or latitude (axis 1)."""
    values = f"transform({ring}, point -> get(point, {axis}))"
    return F.expr(f"(array_min({values}) + array_max({values})) / 2")


def cell_area_km2(lat: str) -> Column:
    """Return the area of a 0.1-degree cell centred on a latitude, clipped at the poles."""
    band = f"sin(radians(least({lat} + 0.05D, 90))) - sin(radians(greatest({lat} - 0.05D, -90)))"
    return F.expr(f"{EARTH_RADIUS_KM**2}D * radians(0.1D) * ({band})")


def great_circle_km(a: str, b: str) -> Column:
    """Return the great-circle distance between two ``x``, ``y``, ``z`` vector structs, which need not be normalized."""
    cross_norm_sq = " + ".join(
        f"pow({a}.{i} * {b}.{j} - {a}.{j} * {b}.{i}, 2)" for i, j in ("yz", "zx", "xy")
    )
    dot = " + ".join(f"{a}.{i} * {b}.{i}" for i in "xyz")
    return F.expr(f"{EARTH_RADIUS_KM}D * atan2(sqrt({cross_norm_sq}), {dot})")

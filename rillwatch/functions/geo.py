"""Coordinate parsing and distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    radians,
    regexp_extract,
    sin,
    sqrt,
    struct,
    when,
)

from rillwatch.functions.numbers import DECIMAL_NUMBER

EARTH_RADIUS_METRES = 6_371_000.0

_LOCATION_PATTERN = rf"\A *({DECIMAL_NUMBER}) *, *({DECIMAL_NUMBER}) *(?:,|\z)"


def parse_location(text: Column, longitude_first: bool = False) -> Column:
    """Parse ``"lat,lon"`` into a ``struct<lat, lon>``, or null if malformed or out of range.

    Anything after a second comma, such as an altitude, is ignored.
    """
    groups = (2, 1) if longitude_first else (1, 2)
    lat, lon = (
        regexp_extract(text, _LOCATION_PATTERN, group).try_cast("double")
        for group in groups
    )
    is_valid = text.rlike(_LOCATION_PATTERN) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def distance_metres(start: Column, end: Column) -> Column:
    """Return the great-circle (haversine) distance between two ``struct<lat, lon>`` positions."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(clamped))


def unit_vector(position: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian (x, y, z) coordinates on the unit sphere.

    This avoids special cases at the poles and the antimeridian.
    """
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(metres / EARTH_RADIUS_METRES / 2)

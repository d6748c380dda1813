"""Positions and distances on a spherical Earth."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    degrees,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    try_divide,
)

from stopwise.functions import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that a position is in range and not the (0, 0) missing-value sentinel. Never null."""
    lat, lon = as_column(lat), as_column(lon)
    is_valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return coalesce(is_valid, lit(False))


def metres_between(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_half_dlon = sin(radians(as_column(other_lon) - as_column(lon)) / 2)
    cos_lat_product = cos(radians(lat)) * cos(radians(other_lat))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_METRES
    )


class NearestPoint(NamedTuple):
    """Distance to a segment's nearest point, its fractional position, and the segment's bearing."""

    metres: Column
    share: Column
    bearing: Column


def nearest_on_segment(point: Column, start: Column, end: Column) -> NearestPoint:
    """Project ``point`` onto a segment, using a planar approximation around the point.

    All arguments are structs with ``lat`` and ``lon`` fields.
    """

    def planar_offset(origin: Column, target: Column) -> tuple[Column, Column]:
        dlon = pmod(target["lon"] - origin["lon"] + 180, 360) - 180
        return dlon * cos(radians(point["lat"])), target["lat"] - origin["lat"]

    (x, y), (east, north) = planar_offset(start, point), planar_offset(start, end)
    projection = try_divide(x * east + y * north, F.pow(east, 2) + F.pow(north, 2))
    fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    metres = (
        radians(hypot(x - fraction * east, y - fraction * north)) * EARTH_RADIUS_METRES
    )
    return NearestPoint(metres, fraction, degrees(atan2(east, north)))


def to_ecef(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> dict[str, Column]:
    """Convert a position to Earth-centred, Earth-fixed (ECEF) ``x``, ``y`` and ``z`` in metres.

    Unlike lat/lon, ECEF has no discontinuity at the antimeridian or singularity at the poles.
    """
    lat, lon = radians(lat), radians(lon)
    axis_distance = cos(lat) * EARTH_RADIUS_METRES
    return {
        "x": axis_distance * cos(lon),
        "y": axis_distance * sin(lon),
        "z": sin(lat) * EARTH_RADIUS_METRES,
    }

"""Geometry on a spherical Earth. Coordinates are in degrees, and nulls propagate."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.01


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: Column
    lng: Column


def point_from_prefix(prefix: str = "") -> Point:
    """Build a point from the columns ``<prefix>lat`` and ``<prefix>lng``."""
    return Point(F.col(f"{prefix}lat"), F.col(f"{prefix}lng"))


def great_circle_km(start: Point, end: Point) -> Column:
    """Return the haversine distance in km, which is symmetric and exactly 0 for equal points."""
    lat_term = F.pow(F.sin(F.radians(end.lat - start.lat) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(end.lng - start.lng) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat)) * lng_term
    )
    # Rounding can push the haversine just outside [0, 1]. Clamping it with least() would return the
    # antipodal distance for null coordinates, because least() skips nulls.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def destination_vector(start: Point, east: Column, north: Column) -> dict[str, Column]:
    """Return the unit vector at a great-circle offset from ``start``, in radians east and north."""
    lat = F.radians(start.lat)
    lng = F.radians(start.lng)
    angle = F.hypot(east, north)
    sinc = F.when(angle > 0, F.sin(angle) / angle).otherwise(1.0)
    radial = F.cos(angle) * F.cos(lat) - sinc * north * F.sin(lat)
    return {
        "x": radial * F.cos(lng) - sinc * east * F.sin(lng),
        "y": radial * F.sin(lng) + sinc * east * F.cos(lng),
        "z": F.cos(angle) * F.sin(lat) + sinc * north * F.cos(lat),
    }


def unit_vector(point: Point) -> dict[str, Column]:
    """Convert a point to a unit vector, avoiding discontinuities at the poles and antimeridian."""
    lat = F.radians(point.lat)
    lng = F.radians(point.lng)
    return {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}


def from_vector(x: Column, y: Column, z: Column) -> Point:
    """Convert a Cartesian vector of any magnitude to latitude and longitude."""
    return Point(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))

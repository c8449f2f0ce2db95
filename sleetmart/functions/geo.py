"""Great-circle distances between points given in decimal degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, lit, nanvl, radians, sin, sqrt

from sleetmart.settings import City

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088

_HALF_DEGREE = math.radians(0.5)


class Point(NamedTuple):
    """The latitude and longitude columns of a point."""

    latitude: Column
    longitude: Column


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    return Point(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def city_centre(city: City) -> Point:
    """Return a city's centre as a point with literal coordinates."""
    return Point(lit(city.latitude), lit(city.longitude))


def has_coordinates(point: Point) -> Column:
    """Check that both coordinates are non-null."""
    return point.latitude.isNotNull() & point.longitude.isNotNull()


def has_valid_coordinates(point: Point) -> Column:
    """Check that both coordinates are non-null and are not (0, 0), the sentinel for a failed position fix."""
    return has_coordinates(point) & ((point.latitude != 0) | (point.longitude != 0))


def distance_km(start: Point, end: Point) -> Column:
    """Compute the haversine distance in kilometres: exactly 0 for equal points, null if a coordinate is null."""
    lat_term = F.pow(sin((end.latitude - start.latitude) * _HALF_DEGREE), 2)
    lon_term = F.pow(sin((end.longitude - start.longitude) * _HALF_DEGREE), 2)
    haversine = (
        lat_term + cos(radians(start.latitude)) * cos(radians(end.latitude)) * lon_term
    )
    # Rounding error can push the haversine of antipodal points above 1, where asin returns NaN.
    return nanvl(asin(sqrt(F.abs(haversine))), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)

"""Geospatial functions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6_371


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude and longitude are both in range. NaN is invalid."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle distance between two (`latitude`, `longitude`) structs, or null if either is null."""
    start, end = as_column(start), as_column(end)
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(end[axis] - start[axis]) / 2)
        for axis in ("latitude", "longitude")
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(start["latitude"]))
        * F.cos(F.radians(end["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    # Clamp the haversine, since floating-point error can push it just above 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )

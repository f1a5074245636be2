"""Geospatial expressions for a spherical Earth model.

Distances are computed from 3D Cartesian coordinates, so neither the poles nor the antimeridian
need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are present and within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def wrapped_longitude() -> Column:
    """Return the longitude with 180 normalized to -180."""
    longitude = F.col("longitude").cast("double")
    return F.when(longitude == 180, -180.0).otherwise(longitude)


def grid_cell(cell_degrees: float = 1.0) -> tuple[Column, Column]:
    """Return the grid cell's row and column, indexed from the equator and the prime meridian.

    The north pole belongs to the top row, and longitude 180 to the westernmost column.
    """
    top_row = math.ceil(90 / cell_degrees) - 1
    row = F.least(
        F.floor(F.col("latitude").cast("double") / cell_degrees), F.lit(top_row)
    )
    return row.cast("int"), F.floor(wrapped_longitude() / cell_degrees).cast("int")


def position() -> list[Column]:
    """Return the epicentre's Earth-centred Cartesian coordinates in km, as columns x, y and z."""
    latitude = F.radians("latitude")
    longitude = F.radians(wrapped_longitude())
    axis_distance = F.when(F.abs("latitude") == 90, 0.0).otherwise(
        F.cos(latitude) * EARTH_RADIUS_KM
    )
    return [
        (axis_distance * F.cos(longitude)).alias("x"),
        (axis_distance * F.sin(longitude)).alias("y"),
        (F.sin(latitude) * EARTH_RADIUS_KM).alias("z"),
    ]


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))


def great_circle_km(chord_squared: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(F.sqrt(chord_squared) / diameter, F.lit(1.0))) * diameter

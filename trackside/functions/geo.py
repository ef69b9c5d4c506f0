"""Great-circle distances and a spatial grid index that turns a radius search into an equi-join."""

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are in range. Never true for null or NaN."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def great_circle_metres(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in metres, which is exactly 0 for identical coordinates."""
    lat_term = F.sin(F.radians(as_column(lat_b) - as_column(lat_a)) / 2)
    lon_term = F.sin(F.radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term * lon_term
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def grid_cell(lat: ColumnOrName, lon: ColumnOrName, radius_metres: float) -> Column:
    """Return the ID of the grid cell containing a point.

    Cells are cubes in Earth-centred 3D space, so the poles and the antimeridian need no special
    handling. IDs are hashes: a collision can add a false positive but never drops a match.
    """
    return F.xxhash64(
        *(F.floor(axis) for axis in _grid_coordinates(lat, lon, radius_metres))
    )


def grid_cells_within(
    lat: ColumnOrName, lon: ColumnOrName, radius_metres: float
) -> Column:
    """Return the IDs of the eight cells that together cover every point within the radius."""
    x, y, z = (
        F.floor(axis - 0.5) for axis in _grid_coordinates(lat, lon, radius_metres)
    )
    corners = itertools.product((x, x + 1), (y, y + 1), (z, z + 1))
    return F.array(*(F.xxhash64(*corner) for corner in corners))


def _grid_coordinates(
    lat: ColumnOrName, lon: ColumnOrName, radius_metres: float
) -> list[Column]:
    """Return Cartesian coordinates in cell units. Cell width is just over the search diameter."""
    scale = EARTH_RADIUS_METRES / (2 * radius_metres + 1)
    lat, lon = F.radians(lat), F.radians(lon)
    return [
        scale * F.cos(lat) * F.cos(lon),
        scale * F.cos(lat) * F.sin(lon),
        scale * F.sin(lat),
    ]

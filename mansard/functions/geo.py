"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check whether ``longitude`` and ``latitude`` are within their valid ranges."""
    return (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)


def to_cartesian() -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres.

    Unlike degrees, these need no special handling at the poles or the antimeridian.
    """
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_M,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_M,
        "z": F.sin(latitude) * EARTH_RADIUS_M,
    }


def to_grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the grid indices ``cell_x`` and ``cell_y`` for a row's coordinates."""
    return [
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
    ]

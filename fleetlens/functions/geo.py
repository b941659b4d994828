"""Positions, distances and grids on a spherical Earth."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
BLOCKS_PER_DEGREE = 1000
AXES = ("x", "y", "z")
GPS_FIX_COLUMNS = ("time", "drone_latitude", "drone_longitude")


def has_valid_position() -> Column:
    """Check that the coordinates are in range and not the (0, 0) sent when there is no GPS fix."""
    latitude = F.col("drone_latitude")
    longitude = F.col("drone_longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def gps_fix() -> Column:
    """Return the message's time and coordinates as a struct that sorts by time."""
    return F.struct(*GPS_FIX_COLUMNS)


def aggregate_fix(
    agg_func: Callable[[Column, Column], Column], fixes: Column
) -> Column:
    """Aggregate to the earliest (`min_by`) or latest (`max_by`) GPS fix; null if all are null.

    Fields are aggregated separately because a struct would force a sort aggregate instead of a
    hash aggregate.
    """
    time = fixes["time"]
    fields = [agg_func(fixes[name], time).alias(name) for name in GPS_FIX_COLUMNS]
    return F.when(F.count(time) > 0, F.struct(*fields))


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two GPS fixes, or null if either is null.

    Computing one minus the haversine directly would lose half the significant digits for nearly
    antipodal points, so it is computed as the haversine to the antipode.
    """
    from_latitude = start["drone_latitude"]
    to_latitude = end["drone_latitude"]
    half_longitude_delta = (
        F.radians(end["drone_longitude"] - start["drone_longitude"]) / 2
    )
    cos_product = F.cos(F.radians(from_latitude)) * F.cos(F.radians(to_latitude))

    def half_chord(latitude_delta: Column, longitude_term: Column) -> Column:
        latitude_term = F.sin(F.radians(latitude_delta) / 2)
        return F.sqrt(F.pow(latitude_term, 2) + cos_product * F.pow(longitude_term, 2))

    to_end = half_chord(to_latitude - from_latitude, F.sin(half_longitude_delta))
    to_antipode = half_chord(to_latitude + from_latitude, F.cos(half_longitude_delta))
    central_angle = 2 * F.atan2(to_end, to_antipode)
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_M * central_angle)


def block(cells_per_degree: Column | int = BLOCKS_PER_DEGREE) -> dict[str, Column]:
    """Return the position's `cell_y` and `cell_x`. The default cell is about one street block."""
    return {
        "cell_y": F.floor(F.col("drone_latitude") * cells_per_degree),
        "cell_x": F.floor(F.col("drone_longitude") * cells_per_degree),
    }


def cartesian() -> dict[str, Column]:
    """Convert the position to Earth-centred Cartesian coordinates `x`, `y` and `z` in metres.

    A cubic grid on these axes has no discontinuity at the antimeridian or singularity at the poles,
    and two positions differ on each axis by no more than their great-circle distance.
    """
    latitude = F.radians("drone_latitude")
    longitude = F.radians("drone_longitude")
    polar_axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return {
        "x": polar_axis_distance * F.cos(longitude),
        "y": polar_axis_distance * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }

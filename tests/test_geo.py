"""Tests for great-circle distances along the equator and meridians, where the central angle is known."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M, distance_m

POSITION_TYPE = "STRUCT<drone_latitude: DOUBLE, drone_longitude: DOUBLE>"
DISTANCE_CASES = [
    ((48.0, 2.0), (48.0, 2.0), 0.0),
    ((48.0, 2.0), (48.0001, 2.0), 0.0001),
    ((0.0, 179.9999), (0.0, -179.9999), 0.0002),
    ((0.0, 10.0), (90.0, 77.0), 90.0),
    ((0.0, -0.0003), (0.0, 179.9993), 179.9996),
    ((30.0, 0.0), (-29.999999, 180.0), 179.999999),
    ((30.0, 0.0), (-30.0, 180.0), 180.0),
]


def test_distance_is_accurate_from_nearby_to_antipodal_points(spark):
    arcs_df = spark.createDataFrame(
        DISTANCE_CASES, f"start {POSITION_TYPE}, end {POSITION_TYPE}, degrees DOUBLE"
    )
    distances_df = arcs_df.select("degrees", distance_m(F.col("start"), F.col("end")))
    for degrees, metres in distances_df.collect():
        assert metres == pytest.approx(EARTH_RADIUS_M * math.radians(degrees), abs=1e-7)

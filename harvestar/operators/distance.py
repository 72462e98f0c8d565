"""Pairs of places within a distance of each other, without comparing all with all.

Places are points on a sphere. They are sorted into cubes whose edge is the longest straight line
between two places within the distance, so partners lie in the same or a touching cube. Cubes,
unlike cells of latitude and longitude, need no care at the poles or at 180 degrees. Candidates
from the 27 cubes are then checked by their exact great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_SMALLEST_EDGE_KM = 0.001


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance on the sphere between two points given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def within_distance(places: DataFrame, partners: DataFrame, radius_km: float) -> DataFrame:
    """All pairs of a row of ``places`` and one of ``partners`` at most ``radius_km`` apart, as structs
    ``place`` and ``partner`` with their ``distance_km``. Both have latitude and longitude in degrees; rows
    without either have no pairs. A place is its own partner if both tables hold it."""
    edge = max(2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2), _SMALLEST_EDGE_KM) * (1 + 1e-9)

    def in_cubes(rows: DataFrame, name: str) -> DataFrame:
        latitude, longitude = F.radians("latitude"), F.radians("longitude")
        point = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
        return (rows.where("latitude is not null and longitude is not null")
                .select(F.struct(*rows.columns).alias(name), *[F.floor(x * EARTH_RADIUS_KM / edge).alias(axis) for x, axis in zip(point, "xyz")]))

    around = in_cubes(places, "place")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    distance = great_circle_km(F.col("place.latitude"), F.col("place.longitude"), F.col("partner.latitude"), F.col("partner.longitude"))
    return (around.join(in_cubes(partners, "partner"), ["x", "y", "z"]).select("place", "partner", distance.alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))

"""Colleges on the map."""

from __future__ import annotations

from functools import reduce
from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.operators.comparisons import json_value
from gleaner.session import cut_lineage

EARTH_KM = 6371.0
# Edges of the cubes that space around a globe of radius 1 is cut into: from about 12 km to the whole globe.
EDGES = [2.0**e for e in range(-9, 2, 2)]


def located_institutions(institutions: DataFrame) -> DataFrame:
    """``unitid``, ``lat`` and ``lon`` of the institutions whose place is known."""
    places = institutions.select("unitid", json_value("location.lat", "double").alias("lat"), json_value("location.lon", "double").alias("lon"))
    return places.where("lat between -90 and 90 and lon between -180 and 180")


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance of two places."""

    def half(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), F.lit(2.0))

    across = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half(lat1, lat2) + across)))


def nearby(places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other places of each one: ``unitid``, ``rank``, ``neighbour_id``, ``distance_km``.

    Places are points in space, looked up by the cube that they lie in. Whatever is nearer than a cube's edge lies in
    the cube or next to it, so that a place with ``k`` neighbours within that distance is done. The others go on with
    larger cubes, up to one that holds the globe. Of the places at one spot only the ``k + 1`` smallest ids can be
    anybody's neighbours, which bounds what a crowded spot adds.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = cut_lineage(places.select("unitid", "lat", "lon", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")), "places")
    spot = Window.partitionBy("lat", "lon").orderBy("unitid")
    others = points.withColumn("turn", F.row_number().over(spot)).where(F.col("turn") <= k + 1)
    others = cut_lineage(others.select(F.col("unitid").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z"), "neighbours")
    nearest = Window.partitionBy("unitid").orderBy("distance_km", "neighbour_id")
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    left, found = points, []
    for edge in EDGES:
        cube = {axis: F.floor(F.col(axis) / edge) for axis in "xyz"}
        around = left.withColumns(cube)
        for axis in "xyz":
            around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        pairs = around.join(others.withColumns(cube), ["x", "y", "z"]).where("unitid <> neighbour_id")
        ranked = pairs.select("unitid", "neighbour_id", distance_km("lat", "lon", "lat2", "lon2").alias("distance_km"))
        if edge < EDGES[-1]:
            # A little less than the edge, so that rounding can't hide a neighbour.
            ranked = ranked.where(F.col("distance_km") < 2 * EARTH_KM * asin(edge / 2) * 0.999)
        best = ranked.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        if edge < EDGES[-1]:
            best = best.withColumn("n", F.count("*").over(Window.partitionBy("unitid"))).where(F.col("n") == k)
        found.append(cut_lineage(best.select("unitid", "rank", "neighbour_id", "distance_km"), "nearest"))
        left = left.join(found[-1].where("rank = 1").select("unitid"), "unitid", "left_anti")
    return reduce(DataFrame.union, found)

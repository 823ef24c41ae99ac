"""Which places lie near each point, and which one is nearest, however far.

Points on the globe are put into cubes by their position in space, so that neither poles nor the
date line need care. Two points at most a cube's edge apart are in the same cube or in two that
touch. Where nothing is that near, the search goes down from the largest cubes to the smallest:
a cube that holds places bounds how far the nearest can be, and cubes that begin beyond the
least such bound are left out.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.numeric import EARTH_KM, haversine_km

CUBE = ["cx", "cy", "cz"]
#: How many edges of a cube make one of the next larger.
WIDEN = 8


def _position(latitude: Column, longitude: Column) -> list[Column]:
    """The point in space, in kilometres from the earth's centre."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon) * EARTH_KM, F.cos(lat) * F.sin(lon) * EARTH_KM, F.sin(lat) * EARTH_KM]


def _cube(latitude: Column, longitude: Column, edge: float) -> list[Column]:
    return [F.floor(p / F.lit(edge)).alias(c) for p, c in zip(_position(latitude, longitude), CUBE, strict=True)]


def _larger() -> list[Column]:
    """The cube of the next larger size around a cube."""
    return [F.floor(F.col(c) / WIDEN).alias(c) for c in CUBE]


def within(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Every pair of a point and a place at most ``km`` apart, with their ``distance_km``.

    ``points`` have ``latitude`` and ``longitude``, ``places`` have ``place_lat`` and ``place_lon``.
    """
    around = F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(step, CUBE, strict=True)])
                       for step in itertools.product((-1, 0, 1), repeat=3)])
    own = points.select("*", *[c.alias(f"_{n}") for c, n in zip(_cube(F.col("latitude"), F.col("longitude"), km), CUBE, strict=True)],
                        F.explode(around).alias("_step"))
    own = own.select(*points.columns, *[(F.col(f"_{c}") + F.col(f"_step.{c}")).alias(c) for c in CUBE])
    pairs = own.join(places.select("*", *_cube(F.col("place_lat"), F.col("place_lon"), km)), CUBE).drop(*CUBE)
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon"))
    return pairs.withColumn("distance_km", distance).where(F.col("distance_km") <= km)


def nearest_km(points: DataFrame, places: DataFrame, key: str, edge: float) -> DataFrame:
    """``key`` and ``nearest_km``, the distance to the nearest place, for every point unless there are no places.

    ``points`` and ``places`` have coordinates as in :func:`within`; ``edge`` is that of the smallest cubes.
    """
    edges = [edge]
    while edges[-1] < EARTH_KM:
        edges.append(edges[-1] * WIDEN)
    spots = places.select("place_lat", "place_lon", *_cube(F.col("place_lat"), F.col("place_lon"), edge)).distinct()
    levels = [spots.select(*CUBE).distinct()]
    for _ in edges[1:]:
        levels.append(levels[-1].select(*_larger()).distinct())
    # The earth's centre is a corner of the largest cubes, so eight of them hold all places.
    corners = F.array(*[F.struct(*[F.lit(d).cast("long").alias(c) for d, c in zip(step, CUBE, strict=True)])
                        for step in itertools.product((-1, 0), repeat=3)])
    at = [p.alias(f"p{c}") for p, c in zip(_position(F.col("latitude"), F.col("longitude")), CUBE, strict=True)]
    own = [key, "latitude", "longitude", *[f"p{c}" for c in CUBE]]
    found = points.select(key, "latitude", "longitude", *at, F.explode(corners).alias("_in")).select(*own, "_in.*").join(levels[-1], CUBE)
    for size, level in zip(reversed(edges), [*reversed(levels[:-1]), None], strict=True):
        centre = F.sqrt(sum((F.pow(F.col(f"p{c}") - (F.col(c) + 0.5) * size, 2) for c in CUBE), F.lit(0.0)))
        # A place is at most half the diagonal, under 0.87 edges, from the centre of its cube.
        bound = F.min(centre).over(Window.partitionBy(key)) + 2 * 0.87 * size
        found = found.withColumn("_bound", bound).where(centre <= F.col("_bound")).drop("_bound")
        if level is not None:
            inside = level.select(*[F.col(c).alias(f"_{c}") for c in CUBE], *_larger())
            found = found.join(inside, CUBE).select(*own, *[F.col(f"_{c}").alias(c) for c in CUBE])
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon"))
    return found.join(spots, CUBE).groupBy(key).agg(F.min(distance).alias("nearest_km"))

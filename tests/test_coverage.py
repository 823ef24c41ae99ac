"""Hexagon cells and nearest places against comparisons with all cells and all places."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from kpiwatch.functions.hexgrid import hex_cell, hex_ring, is_located
from kpiwatch.functions.numeric import haversine_km
from kpiwatch.operators.nearby import nearest_km, within
from kpiwatch.plans import coverage, geo
from oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", [(coverage.assign_cells_hex, coverage.SITE_HEXAGONS_SQL),
                                     (coverage.low_signal_causes, coverage.LOW_SIGNAL_CAUSES_SQL)], ids=["cells", "causes"])
def test_equal_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert assert_same(job(spark, base), duck(base), sql) > 0


def test_cell_examples_and_ties(spark):
    # On the zero meridian, odd rows have two centres equally near; the point between two rows of one column is nearer to neither.
    row = 1.5 * math.sqrt(2 * 0.74 / (3 * math.sqrt(3)))
    points = [(0.0, 0.0, "8:0:0", "7:0:0"), (-6.2, 106.82, "8:13279:-859", "7:5009:-324"),
              (math.degrees(math.asin(row / 6371)), 0.0, "8:-1:1", None), (math.degrees(math.asin(-row / 6371)), 0.0, "8:0:-1", None)]
    df = spark.createDataFrame(points, "latitude double, longitude double, small string, large string")
    for r in df.select("*", hex_cell(df.latitude, df.longitude, 8).alias("s"), hex_cell(df.latitude, df.longitude, 7).alias("l")).collect():
        assert r.s == r.small and r.large in (None, r.l)
    odd = spark.createDataFrame([(None, 0.0), (float("nan"), 0.0), (91.0, 0.0), (0.0, -181.0), (90.0, 180.0)], "a double, b double")
    assert [r[0] for r in odd.select(is_located(odd.a, odd.b)).collect()] == [False] * 4 + [True]


def test_ring_lies_around_its_cell(spark):
    rng = random.Random(1)
    df = spark.createDataFrame([(rng.uniform(-80, 80), rng.uniform(-179, 179)) for _ in range(200)], "latitude double, longitude double")
    for level in (7, 8):
        cell = hex_cell(df.latitude, df.longitude, level)
        for r in df.select("*", cell.alias("cell"), hex_ring(cell).alias("ring")).collect():
            flat = [(x, math.sin(math.radians(y))) for x, y in r.ring]
            x, y = r.longitude, math.sin(math.radians(r.latitude))
            turns = [(b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) for a, b in zip(flat, flat[1:])]
            assert len(flat) == 7 and flat[0] == flat[-1] and min(turns) > -1e-12


def test_every_zone_has_a_closed_outline(spark):
    base = data_dir("sf0.1")
    zones = {r.hex_r8: r for r in geo.hex_zones(spark, base).collect()}
    features = {r.hex_r8: json.loads(r.feature) for r in geo.zone_geojson(spark, base).collect()}
    assert set(features) == set(zones) and len(zones) > 10
    sites = {r.site_id: (r.longitude, r.latitude) for r in coverage.located_sites(spark, base).collect()}
    cells = {r.hex_r8: r.site_id for r in coverage.assign_cells_hex(spark, base).collect()}
    for cell, feature in features.items():
        (ring,) = feature["geometry"]["coordinates"]
        longitude, latitude = sites[cells[cell]]
        assert ring[0] == ring[-1] and len(ring) == 7 and feature["properties"] == zones[cell].asDict()
        assert min(x for x, _ in ring) <= longitude <= max(x for x, _ in ring)
        assert min(y for _, y in ring) <= latitude <= max(y for _, y in ring)


def test_nearest_equals_all_pairs(spark):
    rng = random.Random(2)

    def spot(spread):
        return max(-90.0, min(90.0, rng.gauss(0, spread) - 6)), (rng.gauss(0, spread * 2) + 286) % 360 - 180

    points = [(i, *spot(40)) for i in range(60)] + [(60, 90.0, 0.0), (61, -90.0, 50.0), (62, 0.0, 180.0), (63, 0.0, -180.0), (64, -6.0, 106.0)]
    places = [(i, *spot(0.2)) for i in range(300)] + [(300, 0.01, 179.99), (301, 89.99, 120.0), (302, -6.0, 106.0), (303, -6.0, 106.0)]
    own = spark.createDataFrame(points, "id int, latitude double, longitude double")
    other = spark.createDataFrame(places, "place int, place_lat double, place_lon double")
    pairs = own.crossJoin(other).withColumn("d", haversine_km(own.latitude, own.longitude, other.place_lat, other.place_lon)).cache()
    want = {r.id: r.d for r in pairs.groupBy("id").agg(F.min("d").alias("d")).collect()}
    got = {r.id: r.nearest_km for r in nearest_km(own, other, "id", 5.0).collect()}
    assert got == pytest.approx(want, abs=1e-6) and len(got) == len(points)
    for km in (3.0, 900.0):
        near = {(r.id, r.place) for r in within(own, other, km).collect()}
        assert near == {(r.id, r.place) for r in pairs.where(F.col("d") <= km).collect()} != set()
    assert nearest_km(own, other.limit(0), "id", 5.0).collect() == []

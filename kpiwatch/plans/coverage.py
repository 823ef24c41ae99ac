"""Jobs on where sites and towers stand: grid cells of sites, and towers around sites with weak signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.functions.hexgrid import hex_cell, is_located
from kpiwatch.operators.nearby import nearest_km, within
from kpiwatch.plans.common import raw, readings
from kpiwatch.plans.quality import CLEAN_READINGS_CTE
from kpiwatch.plans.towers import CLEAN_TOWERS_SQL, ingest_tower_export

LOW_RSRP_DBM = -105.0
NEAR_KM = 5.0
#: Columns that together name a tower; its other columns change between revisions.
TOWER_KEY = ["radio", "mcc", "mnc", "lac", "cell_id"]


def located_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, "cell_sites").where(is_located(F.col("latitude"), F.col("longitude")))


def assign_cells_hex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the small and the large hexagon around every located site, each from the site's own point."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return located_sites(spark, base_dir).select("site_id", hex_cell(lat, lon, 8).alias("hex_r8"), hex_cell(lat, lon, 7).alias("hex_r7"))


def low_signal_causes(spark: SparkSession, base_dir: str, low_dbm: float = LOW_RSRP_DBM, near_km: float = NEAR_KM) -> DataFrame:
    """For every located site, its weak readings and the towers around it: a lack of coverage, or a fault.

    A site with weak readings lacks coverage if no tower is within ``near_km``; else they point to a fault.
    """
    sites = located_sites(spark, base_dir).select("site_id", "latitude", "longitude")
    towers = ingest_tower_export(spark, base_dir).select(
        *TOWER_KEY, F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lon")).distinct()
    around = within(sites, towers, near_km).groupBy("site_id").agg(
        F.min("distance_km").alias("near_km"), F.count_distinct(F.struct(*TOWER_KEY)).alias("n_towers_near"))
    alone = sites.join(around, "site_id", "left_anti")
    low = readings(spark, base_dir).where(F.col("rsrp_avg") <= low_dbm).groupBy("site_id").agg(F.count("*").alias("n_low"))
    n_near, n_low = F.coalesce("n_towers_near", F.lit(0)), F.coalesce("n_low", F.lit(0))
    return (sites.join(around, "site_id", "left").join(nearest_km(alone, towers, "site_id", near_km), "site_id", "left")
            .join(low, "site_id", "left").select(
                "site_id", F.coalesce("near_km", "nearest_km").alias("nearest_tower_km"), n_near.alias("n_towers_near"), n_low.alias("n_low"),
                F.when(n_low == 0, None).when(n_near == 0, "coverage").otherwise("fault").alias("cause")))


#: Every cell whose centre may be nearest, compared in kilometres.
SITE_HEXAGONS_SQL = """
WITH grid AS (SELECT level, sqrt(2 * area / (3 * sqrt(3))) AS a FROM (VALUES (8, 0.74), (7, 5.2)) g(level, area)),
p AS (
  SELECT site_id, level, a, 6371 * radians(longitude) AS x, 6371 * sin(radians(latitude)) AS y
  FROM cell_sites CROSS JOIN grid WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
c AS (
  SELECT p.*, r, CAST(floor(x / (a * sqrt(3)) - r / 2) AS BIGINT) + dq AS q
  FROM (SELECT p.*, CAST(floor(y / (1.5 * a)) AS BIGINT) + dr AS r FROM p CROSS JOIN range(-2, 4) t(dr)) p CROSS JOIN range(-2, 4) u(dq)
),
best AS (
  SELECT site_id, level, row_number() OVER (PARTITION BY site_id, level ORDER BY
           power(x - a * sqrt(3) * (q + r / 2), 2) + power(y - 1.5 * a * r, 2), r, q) AS k, concat(level, ':', q, ':', r) AS cell
  FROM c
)
SELECT site_id, max(cell) FILTER (level = 8) AS hex_r8, max(cell) FILTER (level = 7) AS hex_r7 FROM best WHERE k = 1 GROUP BY site_id"""

#: Every site compared with every tower.
LOW_SIGNAL_CAUSES_SQL = "WITH " + CLEAN_READINGS_CTE + ", t AS (" + CLEAN_TOWERS_SQL + """),
s AS (SELECT * FROM cell_sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (
  SELECT s.site_id, t.radio, t.mcc, t.mnc, t.lac, t.cell_id, min(2 * 6371 * asin(sqrt(least(1.0,
           power(sin(radians(t.latitude - s.latitude) / 2), 2) + cos(radians(s.latitude)) * cos(radians(t.latitude))
           * power(sin(radians(t.longitude - s.longitude) / 2), 2))))) AS km
  FROM s CROSS JOIN t GROUP BY ALL
),
n AS (SELECT site_id, min(km) AS km, count(*) FILTER (km <= 5) AS near FROM d GROUP BY site_id),
w AS (SELECT site_id, count(*) AS low FROM r WHERE rsrp_avg <= -105 GROUP BY site_id)
SELECT s.site_id, n.km AS nearest_tower_km, coalesce(near, 0)::BIGINT AS n_towers_near, coalesce(low, 0)::BIGINT AS n_low,
       CASE WHEN coalesce(low, 0) = 0 THEN NULL WHEN coalesce(near, 0) = 0 THEN 'coverage' ELSE 'fault' END AS cause
FROM s LEFT JOIN n USING (site_id) LEFT JOIN w USING (site_id)"""

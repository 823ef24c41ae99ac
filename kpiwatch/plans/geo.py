"""Spatial and subscriber jobs: zones, site status, heat weights, multi-site zones, offers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.operators import alerts as A
from kpiwatch.operators import spatial as SP
from kpiwatch.operators import subscribers as SU
from kpiwatch.plans.alerting import (
    ALERTS_CTE,
    SCORED_READINGS_CTE,
    SITE_ALERT_RECORDS_SQL,
    ZONE_ALERTS_CTE,
    site_alert_records,
    zone_alert_records,
)
from kpiwatch.plans.common import raw, scored_readings, tier_rules
from kpiwatch.plans.coverage import assign_cells_hex as site_cells
from kpiwatch.sources.tables import write_table


def zone_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest site scores rolled up to resolution-8 cells with tier, colour and alert flag."""
    return SP.zone_impact(scored_readings(spark, base_dir), raw(spark, base_dir, "cell_sites"),
                          tier_rules(spark, base_dir))


def hex_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest site scores rolled up to the self-contained hexagon grid, which covers every located site."""
    return SP.zone_impact(scored_readings(spark, base_dir), site_cells(spark, base_dir), tier_rules(spark, base_dir), cell="hex_r8")


def zone_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """One polygon map feature (GeoJSON text) per zone of the hexagon grid."""
    return SP.zone_features(hex_zones(spark, base_dir), "hex_r8")


def write_zones(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the zone table, and the alerting zones as map features, one per line."""
    zones_path = os.path.join(out_dir, "anomaly_zones")
    features_path = os.path.join(out_dir, "anomaly_zones_geojson")
    write_table(zone_impact(spark, base_dir), zones_path)
    alerting = SP.active_zones(hex_zones(spark, base_dir))
    SP.zone_features(alerting, "hex_r8").select("feature").write.mode("overwrite").text(features_path)
    return {"zones": zones_path, "features": features_path}


def zone_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone count, alerting zones, mean zone score and largest zone."""
    return SP.zone_summary(zone_impact(spark, base_dir))


def site_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known site with its latest ensemble score and status colour."""
    return SP.site_status(raw(spark, base_dir, "cell_sites"), scored_readings(spark, base_dir))


def heat_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat-map weight of each located site relative to the fleet's 95th percentile."""
    return SP.heat_weights(raw(spark, base_dir, "cell_sites"), scored_readings(spark, base_dir))


def multi_site_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolution-7 zones with two or more flagged sites near their centroid at one time."""
    return SP.multi_site_zones(scored_readings(spark, base_dir), raw(spark, base_dir, "cell_sites"))


def subscriber_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers in cells with zone alerts, once each, with a priority score."""
    return SU.subscriber_impact(zone_alert_records(spark, base_dir), raw(spark, base_dir, "subscribers"),
                                raw(spark, base_dir, "cell_sites"), tier_rules(spark, base_dir))


def subscriber_offer_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers granted under the daily and weekly per-subscriber caps."""
    return SU.subscriber_offer_caps(site_alert_records(spark, base_dir), raw(spark, base_dir, "subscribers"))


def render_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer messages filled with the subscriber's name and the outage duration."""
    rules = tier_rules(spark, base_dir)
    eligible = A.offer_eligibility(A.anomaly_streak(scored_readings(spark, base_dir), rules), rules)
    return SU.render_messages(eligible, raw(spark, base_dir, "subscribers"), rules)


# --- oracles ----------------------------------------------------------------------------

_LATEST_CTE = SCORED_READINGS_CTE + """,
lt AS (SELECT site_id, arg_max(ensemble_score, "timestamp") AS latest_score FROM e GROUP BY site_id)"""

ZONE_IMPACT_CTE = _LATEST_CTE + """,
zi AS (
  SELECT c.h3_r8, count(*)::BIGINT AS n_sites, round_even(avg(latest_score) * 10000.0, 0) / 10000.0 AS avg_anomaly_score,
         round_even(max(latest_score) * 10000.0, 0) / 10000.0 AS max_anomaly_score,
         count(*) FILTER (WHERE latest_score >= 0.55)::BIGINT AS n_anomalous_sites
  FROM lt JOIN cell_sites c USING (site_id) WHERE c.h3_r8 IS NOT NULL GROUP BY c.h3_r8
),
zz AS (
  SELECT zi.*, round_even(n_anomalous_sites::DOUBLE / n_sites * 1000.0, 0) / 1000.0 AS zone_anomaly_rate,
         o.tier AS severity, o.color, CASE WHEN avg_anomaly_score >= 0.55 THEN 1 ELSE 0 END::INTEGER AS is_alert
  FROM zi ASOF LEFT JOIN offer_rules o ON zi.avg_anomaly_score >= o.score_lower
)"""

ZONE_IMPACT_SQL = "WITH " + ZONE_IMPACT_CTE + "\nSELECT * FROM zz"

ZONE_SUMMARY_SQL = "WITH " + ZONE_IMPACT_CTE + """
SELECT count(*)::BIGINT AS n_zones, count(*) FILTER (WHERE is_alert = 1)::BIGINT AS n_alerting,
       avg(avg_anomaly_score) AS mean_zone_score, max(n_sites)::BIGINT AS max_sites FROM zz"""

SITE_STATUS_SQL = "WITH " + _LATEST_CTE + """
SELECT c.site_id, c.latitude, c.longitude, coalesce(lt.latest_score, 0.0) AS latest_score,
       CASE WHEN coalesce(lt.latest_score, 0.0) >= 0.65 THEN '#e74c3c'
            WHEN coalesce(lt.latest_score, 0.0) >= 0.40 THEN '#f39c12' ELSE '#2ecc71' END AS color
FROM cell_sites c LEFT JOIN lt USING (site_id)"""

HEAT_WEIGHTS_SQL = "WITH " + _LATEST_CTE + """,
hs AS (SELECT c.site_id, c.latitude, c.longitude, lt.latest_score FROM cell_sites c JOIN lt USING (site_id)
       WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
p AS (SELECT quantile_cont(latest_score, 0.95) AS p FROM hs)
SELECT site_id, latitude, longitude, latest_score / greatest(p, 1e-6) AS weight FROM hs, p"""

MULTI_SITE_ZONES_SQL = "WITH " + SCORED_READINGS_CTE + """,
f AS (SELECT e.site_id, e."timestamp", e.ensemble_score, c.h3_r7, c.latitude, c.longitude
      FROM e JOIN cell_sites c USING (site_id)
      WHERE e.ensemble_score >= 0.65 AND c.h3_r7 IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
ce AS (SELECT f.*, avg(latitude) OVER (PARTITION BY h3_r7, "timestamp") AS clat,
              avg(longitude) OVER (PARTITION BY h3_r7, "timestamp") AS clon FROM f),
nr AS (SELECT * FROM ce WHERE 2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin(radians(clat - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(clat)) * pow(sin(radians(clon - longitude) / 2), 2)))) <= 5.0)
SELECT h3_r7, "timestamp", count(DISTINCT site_id)::BIGINT AS n_sites, list_sort(list(DISTINCT site_id)) AS affected_sites,
       round_even(avg(ensemble_score) * 10000.0, 0) / 10000.0 AS avg_anomaly_score
FROM nr GROUP BY h3_r7, "timestamp" HAVING count(DISTINCT site_id) >= 2"""

SUBSCRIBER_IMPACT_SQL = "WITH " + ZONE_ALERTS_CTE + """,
rk AS (SELECT tier, row_number() OVER (ORDER BY score_lower) AS k FROM offer_rules),
pc AS (SELECT z.h3_zone AS h3_r8, count(*)::BIGINT AS n_zone_alerts, max(rk.k) AS worst
       FROM z LEFT JOIN rk ON rk.tier = z.severity GROUP BY z.h3_zone),
hit AS (SELECT s.*, c.h3_r8, pc.n_zone_alerts, pc.worst FROM subscribers s JOIN cell_sites c ON c.site_id = s.home_site_id
        JOIN pc ON pc.h3_r8 = c.h3_r8),
b AS (SELECT min(monthly_revenue) AS lr, max(monthly_revenue) AS hr, min(tenure_months::DOUBLE) AS lt,
             max(tenure_months::DOUBLE) AS ht, min(monthly_usage_gb) AS lu, max(monthly_usage_gb) AS hu FROM hit)
SELECT subscriber_id, h3_r8, n_zone_alerts, (SELECT tier FROM rk WHERE rk.k = hit.worst) AS worst_severity,
       0.40 * coalesce(CASE WHEN hr - lr > 0 THEN (monthly_revenue - lr) / (hr - lr) ELSE 0.0 END, 0.0)
       + 0.25 * coalesce(CASE WHEN ht - lt > 0 THEN (tenure_months - lt) / (ht - lt) ELSE 0.0 END, 0.0)
       + 0.35 * coalesce(CASE WHEN hu - lu > 0 THEN (monthly_usage_gb - lu) / (hu - lu) ELSE 0.0 END, 0.0) AS priority
FROM hit, b"""

SUBSCRIBER_OFFER_CAPS_SQL = SITE_ALERT_RECORDS_SQL.replace("WITH RECURSIVE ", "WITH RECURSIVE sar AS (WITH RECURSIVE ", 1) \
    + """),
o AS (SELECT s.subscriber_id, a.alert_id, a."timestamp", a.offer_id FROM sar a JOIN subscribers s
      ON s.home_site_id = a.site_id),
d AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id, CAST("timestamp" AS DATE) ORDER BY "timestamp", alert_id)
             AS k FROM o),
w AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id, date_trunc('week', "timestamp")
             ORDER BY "timestamp", alert_id) AS j FROM d WHERE k = 1)
SELECT subscriber_id, alert_id, "timestamp", offer_id FROM w WHERE j <= 3"""

RENDER_MESSAGES_SQL = "WITH " + SCORED_READINGS_CTE + """,
fl AS (SELECT site_id, "timestamp", ensemble_score, CASE WHEN ensemble_score >= 0.65 THEN 1 ELSE 0 END AS f,
              row_number() OVER (PARTITION BY site_id ORDER BY "timestamp") AS rn FROM e),
st AS (SELECT *, CASE WHEN f = 1 THEN rn - coalesce(max(CASE WHEN f = 0 THEN rn END) OVER (PARTITION BY site_id
              ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) ELSE 0 END AS streak FROM fl),
cand AS (SELECT site_id, "timestamp", ensemble_score, 5 * streak AS duration_min,
                row_number() OVER (PARTITION BY site_id, CAST("timestamp" AS DATE) ORDER BY "timestamp") AS k
         FROM st WHERE 5 * streak >= 15 AND ensemble_score >= 0.20),
el AS (SELECT c.*, o.offer_id FROM cand c ASOF LEFT JOIN offer_rules o ON c.ensemble_score >= o.score_lower
       WHERE k = 1)
SELECT s.subscriber_id, el.site_id, el."timestamp", el.offer_id,
       replace(replace(t.message_template, '{name}', 'customer ' || s.subscriber_id::VARCHAR), '{duration}',
               duration_min::INTEGER::VARCHAR) AS message
FROM el JOIN subscribers s ON s.home_site_id = el.site_id LEFT JOIN offer_rules t ON t.offer_id = el.offer_id"""

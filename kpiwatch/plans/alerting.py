"""Scoring, alerting and offer jobs over the clean readings.

The scored table (``ensemble_score``) combines three per-reading scores into the ensemble
score; every job in this module starts from it. Per-site sequences - streaks, run
lengths and the 24-hour cooldown - are computed without gathering a site into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators import alerts as A
from kpiwatch.plans.common import raw, scored_readings, tier_rules
from kpiwatch.plans.quality import CLEAN_READINGS_CTE
from kpiwatch.sources.tables import write_table


def ensemble_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean reading: the three formula scores, the ensemble score and its confidence."""
    return scored_readings(spark, base_dir).select(
        "site_id", "timestamp", "prophet_score", "if_score", "lstm_score", "ensemble_score", "anomaly_confidence"
    )


def write_scores(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the score table partitioned by reading date."""
    path = os.path.join(out_dir, "ensemble_scores")
    write_table(ensemble_score(spark, base_dir).withColumn("score_date", F.to_date("timestamp")), path,
                partition_by=["score_date"])
    return path


def generate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per reading scoring at or above the threshold, with tier, offer and channel."""
    return A.generate_alerts(scored_readings(spark, base_dir), tier_rules(spark, base_dir))


def write_alerts(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "alerts")
    write_table(generate_alerts(spark, base_dir).withColumn("alert_date", F.to_date("timestamp")), path,
                partition_by=["alert_date"])
    return path


def anomaly_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive flagged readings per site and the offer from the third one on."""
    return A.anomaly_streak(scored_readings(spark, base_dir), tier_rules(spark, base_dir))


def offer_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that earn an offer after a long enough degradation, one per site and day."""
    rules = tier_rules(spark, base_dir)
    return A.offer_eligibility(A.anomaly_streak(scored_readings(spark, base_dir), rules), rules)


def alert_cooldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts kept by the 24-hour per-site cooldown."""
    return A.alert_cooldown(generate_alerts(spark, base_dir))


def site_alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published site alert records of the alerts that survive the cooldown."""
    rules = tier_rules(spark, base_dir)
    kept = A.alert_cooldown(A.generate_alerts(scored_readings(spark, base_dir), rules))
    return A.site_alert_records(kept, rules)


def zone_alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone alerts per resolution-8 cell and time with the affected sites and mean score."""
    return A.zone_alert_records(scored_readings(spark, base_dir), raw(spark, base_dir, "cell_sites"),
                                tier_rules(spark, base_dir))


def zone_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer and reach for each zone campaign request."""
    return A.zone_campaigns(raw(spark, base_dir, "campaign_requests"))


def campaign_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue saved, offer cost and mean return per alert tier and overall."""
    return A.campaign_roi(generate_alerts(spark, base_dir))


def tier_duration_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose tier's minimum duration is met by the current degraded run."""
    return A.tier_duration_gate(scored_readings(spark, base_dir), tier_rules(spark, base_dir))


# --- oracles ----------------------------------------------------------------------------

# Clean readings (``r``), their formula scores and ensemble (``e``), as DuckDB CTEs.
SCORED_READINGS_CTE = CLEAN_READINGS_CTE + """,
s AS (
  SELECT r.*,
         least(greatest((-7.0 - rsrq_avg) / 10.0, 0.0), 1.0) AS prophet_score,
         least(greatest((latency_ms - 20.0) / 300.0, 0.0), 1.0) AS if_score,
         least(greatest(packet_loss_pct / 10.0, 0.0), 1.0) AS lstm_score
  FROM r
),
m AS (SELECT s.*, ((prophet_score + if_score) + lstm_score) / 3.0 AS mu FROM s),
e AS (
  SELECT site_id, "timestamp", rsrq_avg, rsrp_avg, throughput_mbps, latency_ms, packet_loss_pct,
         connected_users, prb_utilization, sinr_avg, prophet_score, if_score, lstm_score,
         round_even(least(greatest((0.30 * prophet_score + 0.35 * if_score) + 0.35 * lstm_score, 0.0), 1.0)
                    * 10000.0, 0) / 10000.0 AS ensemble_score,
         round_even((1.0 - sqrt((((prophet_score - mu) * (prophet_score - mu) + (if_score - mu) * (if_score - mu))
                     + (lstm_score - mu) * (lstm_score - mu)) / 3.0)) * 10000.0, 0) / 10000.0 AS anomaly_confidence
  FROM m
)"""

ENSEMBLE_SCORE_SQL = "WITH " + SCORED_READINGS_CTE + """
SELECT site_id, "timestamp", prophet_score, if_score, lstm_score, ensemble_score, anomaly_confidence FROM e"""

# Alerts (``a``): readings at or above 0.65 with the tier whose lower bound is the greatest not above the score.
ALERTS_CTE = SCORED_READINGS_CTE + """,
a AS (
  SELECT e.site_id, e."timestamp", e.ensemble_score, e.anomaly_confidence, o.tier AS severity,
         coalesce(o.offer_id, 'data_1gb') AS offer_id, coalesce(o.channel, 'push') AS channel
  FROM e ASOF LEFT JOIN offer_rules o ON e.ensemble_score >= o.score_lower
  WHERE e.ensemble_score >= 0.65
)"""

ALERTS_SQL = "WITH " + ALERTS_CTE + "\nSELECT * FROM a"

_STREAK_CTE = """
flags AS (
  SELECT site_id, "timestamp", ensemble_score, CASE WHEN ensemble_score >= 0.65 THEN 1 ELSE 0 END AS is_flagged,
         row_number() OVER (PARTITION BY site_id ORDER BY "timestamp") AS rn
  FROM e
),
runs AS (
  SELECT *, rn - coalesce(max(CASE WHEN is_flagged = 0 THEN rn END) OVER (PARTITION BY site_id ORDER BY "timestamp"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run
  FROM flags
),
streaks AS (
  SELECT runs.site_id, runs."timestamp", runs.ensemble_score, is_flagged::INTEGER AS is_flagged,
         (CASE WHEN is_flagged = 1 THEN run ELSE 0 END)::INTEGER AS streak,
         (5 * CASE WHEN is_flagged = 1 THEN run ELSE 0 END)::INTEGER AS duration_min,
         CASE WHEN is_flagged = 1 AND run >= 3 THEN o.offer_id END AS offer_id
  FROM runs ASOF LEFT JOIN offer_rules o ON runs.ensemble_score >= o.score_lower
)"""

ANOMALY_STREAK_SQL = "WITH " + SCORED_READINGS_CTE + "," + _STREAK_CTE + "\nSELECT * FROM streaks"

OFFER_ELIGIBILITY_SQL = "WITH " + SCORED_READINGS_CTE + "," + _STREAK_CTE + """,
cand AS (
  SELECT site_id, "timestamp", ensemble_score, duration_min, CAST("timestamp" AS DATE) AS offer_date,
         row_number() OVER (PARTITION BY site_id, CAST("timestamp" AS DATE) ORDER BY "timestamp") AS k
  FROM streaks WHERE duration_min >= 15 AND ensemble_score >= 0.20
)
SELECT c.site_id, c."timestamp", c.ensemble_score, c.duration_min, c.offer_date, o.offer_id
FROM cand c ASOF LEFT JOIN offer_rules o ON c.ensemble_score >= o.score_lower
WHERE k = 1"""

# Cooldown chain: from each site's first alert, follow "first alert at least 24 hours later".
_COOLDOWN_CTE = """
nx AS (
  SELECT a.site_id, a."timestamp",
         (SELECT min(b."timestamp") FROM a b WHERE b.site_id = a.site_id
            AND b."timestamp" >= a."timestamp" + INTERVAL 24 HOUR) AS nxt
  FROM a
),
chain AS (
  SELECT site_id, min("timestamp") AS "timestamp" FROM a GROUP BY site_id
  UNION ALL
  SELECT nx.site_id, nx.nxt FROM chain JOIN nx ON nx.site_id = chain.site_id AND nx."timestamp" = chain."timestamp"
  WHERE nx.nxt IS NOT NULL
),
kept AS (SELECT a.* FROM a JOIN (SELECT DISTINCT site_id, "timestamp" FROM chain) c USING (site_id, "timestamp"))"""

ALERT_COOLDOWN_SQL = "WITH RECURSIVE " + ALERTS_CTE + "," + _COOLDOWN_CTE + "\nSELECT * FROM kept"

SITE_ALERT_RECORDS_SQL = "WITH RECURSIVE " + ALERTS_CTE + "," + _COOLDOWN_CTE + """
SELECT 'ALERT_' || k.site_id || '_' || CAST(floor(epoch_us(k."timestamp") / 1000000) AS BIGINT) AS alert_id,
       k.site_id, k."timestamp", round_even(k.ensemble_score * 10000.0, 0) / 10000.0 AS anomaly_score,
       k.severity, o.offer_id, o.offer_name, o.channel, current_timestamp AS published_at
FROM kept k LEFT JOIN offer_rules o ON o.tier = k.severity"""

ZONE_ALERTS_CTE = SCORED_READINGS_CTE + """,
zf AS (
  SELECT c.h3_r8, e."timestamp", e.site_id, e.ensemble_score
  FROM e JOIN cell_sites c ON c.site_id = e.site_id
  WHERE e.ensemble_score >= 0.65 AND c.h3_r8 IS NOT NULL
),
zg AS (
  SELECT h3_r8, "timestamp", list_sort(list(DISTINCT site_id)) AS affected_sites,
         round_even(avg(ensemble_score) * 10000.0, 0) / 10000.0 AS avg_anomaly_score
  FROM zf GROUP BY h3_r8, "timestamp"
),
z AS (
  SELECT 'ZONE_' || zg.h3_r8 || '_' || CAST(floor(epoch_us(zg."timestamp") / 1000000) AS BIGINT) AS alert_id,
         'zone' AS alert_type, zg.h3_r8 AS h3_zone, zg."timestamp", affected_sites,
         len(affected_sites)::INTEGER AS n_affected_sites, avg_anomaly_score, o.tier AS severity, o.offer_id
  FROM zg ASOF LEFT JOIN offer_rules o ON zg.avg_anomaly_score >= o.score_lower
)"""

ZONE_ALERT_RECORDS_SQL = "WITH " + ZONE_ALERTS_CTE + "\nSELECT * FROM z"

ZONE_CAMPAIGNS_SQL = """
SELECT request_id, zone_id, coalesce(severity, 'moderate') AS severity,
       CASE coalesce(severity, 'moderate') WHEN 'mild' THEN 'data_1gb' WHEN 'moderate' THEN 'data_5gb'
            WHEN 'severe' THEN 'day_pass' WHEN 'critical' THEN 'week_free' ELSE 'data_1gb' END AS offer_id,
       CASE coalesce(severity, 'moderate') WHEN 'mild' THEN '1GB Data Bonus' WHEN 'moderate' THEN '5GB Data Bonus'
            WHEN 'severe' THEN 'Free Day Pass' WHEN 'critical' THEN '1 Week Free' ELSE '1GB Data Bonus' END
         AS offer_name,
       coalesce(estimated_affected, 100)::INTEGER AS estimated_affected_subscribers,
       current_timestamp AS triggered_at
FROM campaign_requests"""

CAMPAIGN_ROI_SQL = "WITH " + ALERTS_CTE + """,
per AS (
  SELECT severity, 80 * 0.23 * 62.0 AS saved,
         CASE severity WHEN 'mild' THEN 1.5 WHEN 'moderate' THEN 5.0 WHEN 'severe' THEN 20.0
              WHEN 'critical' THEN 62.0 ELSE 1.5 END * 80.0 AS cost
  FROM a
),
per2 AS (SELECT *, round_even(saved / cost * 10.0, 0) / 10.0 AS roi FROM per)
SELECT CASE WHEN GROUPING(severity) = 1 THEN 'ALL' ELSE severity END AS severity,
       count(*)::BIGINT AS n_alerts, sum(saved) AS revenue_saved, sum(cost) AS offer_cost, avg(roi) AS mean_roi
FROM per2 GROUP BY ROLLUP (severity)"""

TIER_DURATION_GATE_SQL = "WITH " + SCORED_READINGS_CTE + """,
f AS (
  SELECT site_id, "timestamp", ensemble_score, CASE WHEN ensemble_score >= 0.20 THEN 1 ELSE 0 END AS hit,
         row_number() OVER (PARTITION BY site_id ORDER BY "timestamp") AS rn
  FROM e
),
g AS (
  SELECT *, CASE WHEN hit = 1 THEN rn - coalesce(max(CASE WHEN hit = 0 THEN rn END) OVER (PARTITION BY site_id
            ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) ELSE 0 END AS run
  FROM f
)
SELECT g.site_id, g."timestamp", g.ensemble_score, o.tier, (5 * run)::INTEGER AS run_min, o.offer_id, o.channel
FROM g ASOF LEFT JOIN offer_rules o ON g.ensemble_score >= o.score_lower
WHERE o.tier <> 'normal' AND 5 * run >= coalesce(o.min_duration_min, 0)"""

"""Ingest and data-quality jobs over the raw KPI readings.

``ingest_kpi_readings`` is the entry of every downstream job: it turns the raw feed into
one clean row per site and time. The SQL constants state the same results in DuckDB
SQL over the raw tables and serve as test oracles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.operators.quality import (
    classify_readings,
    clean_readings,
    quarantined_readings,
    time_order_report,
    validation_report,
    validation_verdict,
)
from kpiwatch.plans.common import raw
from kpiwatch.sources.tables import Scratch, table_path, write_table


def ingest_kpi_readings(spark: SparkSession, base_dir: str, classified: DataFrame | None = None) -> DataFrame:
    """Clean readings: one accepted row per (site_id, timestamp) with ``reading_date``."""
    return clean_readings(raw(spark, base_dir, "kpi_readings"), classified)


def quarantine_kpi_readings(spark: SparkSession, base_dir: str, classified: DataFrame | None = None) -> DataFrame:
    """Raw readings the ingest rejects, each with its sorted reasons."""
    return quarantined_readings(raw(spark, base_dir, "kpi_readings"), classified)


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write accepted readings (partitioned by date) and quarantined readings, replacing earlier output."""
    accepted = os.path.join(out_dir, "kpi_readings_clean")
    rejected = os.path.join(out_dir, "kpi_readings_quarantine")
    with Scratch(spark, "ingest") as scratch:
        # The deliveries are compared once, for both tables.
        classified = scratch.written(classify_readings(raw(spark, base_dir, "kpi_readings")), "classified")
        write_table(ingest_kpi_readings(spark, base_dir, classified), accepted, partition_by=["reading_date"])
        write_table(quarantine_kpi_readings(spark, base_dir, classified), rejected)
    return {"accepted": accepted, "quarantine": rejected}


def validate_kpi_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule of the fixed rule set: passed, violations and severity.

    The declared schema fills columns that the file lacks with nulls, so the file's own
    columns are looked up first and only those are validated.
    """
    delivered = set(spark.read.parquet(table_path(base_dir, "kpi_readings")).columns)
    readings = raw(spark, base_dir, "kpi_readings")
    return validation_report(readings.select([c for c in readings.columns if c in delivered]))


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall verdict of the rule set: counts of passed, warning and error rules."""
    return validation_verdict(validate_kpi_readings(spark, base_dir))


def check_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: rows, out-of-order arrivals and the worst lag in seconds."""
    return time_order_report(raw(spark, base_dir, "kpi_readings"))


# --- oracles ----------------------------------------------------------------------------

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
_DOUBLE_KPIS = ["rsrq_avg", "rsrp_avg", "throughput_mbps", "latency_ms", "packet_loss_pct", "prb_utilization",
                "sinr_avg"]
_KPI_SELECT = ", ".join(
    _NAN.format(c=c) if c != "connected_users" else c
    for c in ["rsrq_avg", "rsrp_avg", "throughput_mbps", "latency_ms", "packet_loss_pct", "connected_users",
              "prb_utilization", "sinr_avg"]
)

# Raw readings with NaN as null, exact repeats removed, and the earliest delivery per key.
EARLIEST_DELIVERY_CTE = f"""
norm AS (
  SELECT site_id, "timestamp", {_KPI_SELECT}, ingested_at FROM kpi_readings
),
dedup AS (SELECT DISTINCT * FROM norm),
firsts AS (
  SELECT *, min(ingested_at) OVER (PARTITION BY site_id, "timestamp") AS first_ing FROM dedup
),
tied AS (
  SELECT *, count(*) OVER (PARTITION BY site_id, "timestamp") AS n_tied FROM firsts WHERE ingested_at = first_ing
),
defaulted AS (
  SELECT site_id, "timestamp",
         coalesce(rsrq_avg, -11.0) AS rsrq_avg, coalesce(rsrp_avg, -95.0) AS rsrp_avg,
         coalesce(throughput_mbps, 25.0) AS throughput_mbps, coalesce(latency_ms, 20.0) AS latency_ms,
         coalesce(packet_loss_pct, 0.5) AS packet_loss_pct, coalesce(connected_users, 50) AS connected_users,
         coalesce(prb_utilization, 0.4) AS prb_utilization, coalesce(sinr_avg, 12.0) AS sinr_avg,
         ingested_at, n_tied,
         rsrq_avg AS raw_rsrq_avg, rsrp_avg AS raw_rsrp_avg, throughput_mbps AS raw_throughput_mbps,
         latency_ms AS raw_latency_ms, packet_loss_pct AS raw_packet_loss_pct,
         connected_users AS raw_connected_users, prb_utilization AS raw_prb_utilization, sinr_avg AS raw_sinr_avg
  FROM tied
),
checked AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN throughput_mbps < 0 THEN 'negative_throughput' END,
      CASE WHEN latency_ms < 0 THEN 'negative_latency' END,
      CASE WHEN connected_users < 0 THEN 'negative_users' END,
      CASE WHEN packet_loss_pct < 0 OR packet_loss_pct > 100 THEN 'loss_out_of_range' END,
      CASE WHEN prb_utilization < 0 OR prb_utilization > 1 THEN 'prb_out_of_range' END,
      CASE WHEN n_tied > 1 THEN 'duplicate_conflict' END], lambda x: x IS NOT NULL)) AS reasons
  FROM defaulted
)"""

# Clean readings as a reusable CTE named ``r``.
CLEAN_READINGS_CTE = EARLIEST_DELIVERY_CTE + """,
r AS (
  SELECT site_id, "timestamp", rsrq_avg, rsrp_avg, throughput_mbps, latency_ms, packet_loss_pct,
         connected_users, prb_utilization, sinr_avg, ingested_at, CAST("timestamp" AS DATE) AS reading_date
  FROM checked WHERE len(reasons) = 0
)"""

CLEAN_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + "\nSELECT * FROM r"

QUARANTINED_READINGS_SQL = "WITH " + EARLIEST_DELIVERY_CTE + """
SELECT site_id, "timestamp", raw_rsrq_avg AS rsrq_avg, raw_rsrp_avg AS rsrp_avg,
       raw_throughput_mbps AS throughput_mbps, raw_latency_ms AS latency_ms,
       raw_packet_loss_pct AS packet_loss_pct, raw_connected_users AS connected_users,
       raw_prb_utilization AS prb_utilization, raw_sinr_avg AS sinr_avg, ingested_at, reasons
FROM checked WHERE len(reasons) > 0"""

_RANGE_RULES = [("rsrq_avg", -25, -3), ("rsrp_avg", -130, -60), ("throughput_mbps", 0, 500),
                ("latency_ms", 0, 5000), ("packet_loss_pct", 0, 100), ("prb_utilization", 0, 1)]

READING_RULE_REPORT_SQL = f"""
WITH n AS (SELECT site_id, "timestamp", {_KPI_SELECT} FROM kpi_readings),
counts AS (
  SELECT 'row_count' AS rule, greatest(10000 - count(*), 0)::BIGINT AS n FROM n
  UNION ALL SELECT 'required_columns', 0::BIGINT
  UNION ALL SELECT 'no_nulls:site_id', count(*) FILTER (WHERE site_id IS NULL) FROM n
  UNION ALL SELECT 'no_nulls:timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM n
  UNION ALL SELECT 'no_nulls:rsrq_avg', count(*) FILTER (WHERE rsrq_avg IS NULL) FROM n
  UNION ALL SELECT 'no_nulls:throughput_mbps', count(*) FILTER (WHERE throughput_mbps IS NULL) FROM n
  {"".join(f"UNION ALL SELECT 'range:{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi})) FROM n " for c, lo, hi in _RANGE_RULES)}
  UNION ALL SELECT 'positive:connected_users', count(*) FILTER (WHERE connected_users < 0) FROM n
  UNION ALL SELECT 'no_dup_ts', (SELECT coalesce(sum(c - 1), 0)::BIGINT FROM
      (SELECT count(*) AS c FROM n GROUP BY site_id, "timestamp"))
)
SELECT rule, n = 0 AS passed, n::BIGINT AS n_violations, 'ERROR' AS severity FROM counts"""

ARRIVAL_ORDER_SQL = """
WITH o AS (
  SELECT site_id, "timestamp",
         max("timestamp") OVER (PARTITION BY site_id ORDER BY ingested_at, "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM kpi_readings
)
SELECT site_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE "timestamp" < prev_max)::BIGINT AS n_out_of_order,
       coalesce(max(CASE WHEN "timestamp" < prev_max
                         THEN (epoch_us(prev_max) - epoch_us("timestamp")) / 1e6 END), 0.0)::DOUBLE AS max_lag_seconds
FROM o GROUP BY site_id"""

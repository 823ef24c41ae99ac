"""Trouble tickets merged into incidents, and the first alert of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.operators.alerts import next_from


def merge_tickets(tickets: DataFrame) -> DataFrame:
    """One row per incident: a site's tickets that overlap or touch, directly or through others.

    A ticket without an end lasts on, and one that ends before it begins lasts no time. Returns
    ``site_id``, ``opened_at``, ``resolved_at`` (null if a ticket has no end) and ``n_tickets``.
    """
    ends = F.when(F.col("resolved_at").isNull(), F.lit("9999-12-31").cast("timestamp")).otherwise(F.greatest("opened_at", "resolved_at"))
    spans = tickets.select("site_id", "opened_at", ends.alias("_end"), F.col("resolved_at").isNull().alias("_open"))
    order = Window.partitionBy("site_id").orderBy("opened_at", "_end")
    apart = F.col("opened_at") > F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_incident", F.sum("_apart").over(order))
    merged = numbered.groupBy("site_id", "_incident").agg(
        F.min("opened_at").alias("opened_at"), F.max("_end").alias("_end"), F.max("_open").alias("_open"), F.count("*").alias("n_tickets"))
    return merged.select("site_id", "opened_at", F.when(~F.col("_open"), F.col("_end")).alias("resolved_at"), "n_tickets")


def head_start(incidents: DataFrame, alerts: DataFrame, lead_min: float) -> DataFrame:
    """Add each incident's ``first_alert_at``, from ``lead_min`` minutes before it until its end, and ``head_start_min``.

    The head start is negative when the alert came after the first ticket; both are null without an alert.
    """
    lead = int(lead_min * 60_000_000)
    probes = incidents.select("site_id", F.timestamp_micros(F.unix_micros("opened_at") - F.lit(lead)).alias("_t"), F.col("opened_at").alias("_src"))
    found = next_from(alerts.select("site_id", "timestamp"), probes).withColumnRenamed("_src", "opened_at")
    in_time = F.col("resolved_at").isNull() | (F.col("_nxt") <= F.col("resolved_at"))
    rows = incidents.join(found, ["site_id", "opened_at"], "left").withColumn("first_alert_at", F.when(in_time, F.col("_nxt")))
    minutes = (F.unix_micros("opened_at") - F.unix_micros("first_alert_at")) / F.lit(60e6)
    return rows.select("site_id", "opened_at", "resolved_at", "n_tickets", "first_alert_at", minutes.alias("head_start_min"))

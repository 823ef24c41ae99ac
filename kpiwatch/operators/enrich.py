"""Joins of readings with the site dimension, reviewed labels and trouble tickets.

The site table is a dimension; Spark broadcasts it when its scanned size is under the
broadcast threshold and falls back to a shuffle join otherwise. Labels are a fact table
keyed like the readings and are joined with a shuffle on the key. Tickets are joined
as a range join: each ticket is expanded to the days it covers so the join runs on
``(site_id, day)`` and a long-lived site never becomes one join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import DENSITY_FALLBACK, DENSITY_SCORES, RADIO_FALLBACK, RADIO_SCORES
from kpiwatch.operators.sequence import DAY_SECONDS, time_bucket
from kpiwatch.operators.totals import with_totals


def _encode(col: str, table: dict, fallback: int):
    out = None
    for k, v in table.items():
        cond = F.col(col) == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out.otherwise(F.lit(fallback)).cast("int")


def site_metadata(sites: DataFrame) -> DataFrame:
    """Site capacity, install year and density and radio scores (exact-text encodings)."""
    return sites.select(
        "site_id",
        "max_capacity_mbps",
        "install_year",
        _encode("urban_density", DENSITY_SCORES, DENSITY_FALLBACK).alias("density_score"),
        _encode("radio_type", RADIO_SCORES, RADIO_FALLBACK).alias("radio_score"),
    )


def join_site_metadata(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Left-join the encoded site attributes; a site missing from the table gets nulls."""
    return df.join(site_metadata(sites), on="site_id", how="left")


def join_site_location(df: DataFrame, sites: DataFrame, coordinates: bool = False) -> DataFrame:
    """Left-join the site's cell columns (and coordinates on request) not already present."""
    wanted = [c for c in sites.columns if c.startswith("h3_")]
    if coordinates:
        wanted += ["latitude", "longitude"]
    wanted = [c for c in wanted if c not in df.columns]
    if not wanted:
        return df
    return df.join(sites.select("site_id", *wanted), on="site_id", how="left")


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """One label per key: the largest ``is_anomaly`` and, among its rows, the smallest non-null type."""
    best = F.min(F.struct(
        (-F.col("is_anomaly")).alias("neg"),
        F.col("anomaly_type").isNull().alias("missing"),
        F.col("anomaly_type").alias("t"),
    ))
    return labels.groupBy("site_id", "timestamp").agg(best.alias("_b")).select(
        "site_id", "timestamp", (-F.col("_b.neg")).cast("int").alias("is_anomaly"), F.col("_b.t").alias("anomaly_type")
    )


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the reviewed label; unlabelled readings get ``is_anomaly = 0`` and a null type."""
    lab = dedupe_labels(labels)
    base = df.drop(*[c for c in ("is_anomaly", "anomaly_type") if c in df.columns])
    return base.join(lab, on=["site_id", "timestamp"], how="left").withColumn(
        "is_anomaly", F.coalesce(F.col("is_anomaly"), F.lit(0)).cast("int")
    )


def label_from_incidents(df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Label readings from ticket periods: inside ``[opened_at, resolved_at)`` a reading is anomalous.

    A null ``resolved_at`` is an open ticket covering every later time; it is expanded up
    to the last reading time. When tickets overlap, the one opened last (then the
    greatest ticket id) wins.
    """
    last = df.agg(F.max("timestamp").alias("_last"))

    def day(c):
        return time_bucket(c, DAY_SECONDS)

    t = with_totals(tickets.select("ticket_id", "site_id", "anomaly_type", "opened_at", "resolved_at"), last)
    end = F.coalesce(F.col("resolved_at"), F.col("_last"))
    spans = t.filter(end >= F.col("opened_at")).withColumn(
        "_day", F.explode(F.sequence(day(F.col("opened_at")), day(end)))
    ).drop("_last")
    rd = df.withColumn("_day", day(F.col("timestamp")))
    cond = (
        (F.col("r.site_id") == F.col("t.site_id"))
        & (F.col("r._day") == F.col("t._day"))
        & (F.col("t.opened_at") <= F.col("r.timestamp"))
        & (F.col("t.resolved_at").isNull() | (F.col("r.timestamp") < F.col("t.resolved_at")))
    )
    hits = rd.select("site_id", "timestamp", "_day").alias("r").join(spans.alias("t"), cond, "inner").select(
        F.col("r.site_id").alias("site_id"),
        F.col("r.timestamp").alias("timestamp"),
        F.struct(F.col("t.opened_at").alias("o"), F.col("t.ticket_id").alias("id"),
                 F.col("t.anomaly_type").alias("ty")).alias("_w"),
    )
    winner = hits.groupBy("site_id", "timestamp").agg(F.max("_w").alias("_w"))
    out = df.join(winner, on=["site_id", "timestamp"], how="left")
    covered = F.col("_w").isNotNull()
    return out.withColumns(
        {
            "is_anomaly": F.when(covered, 1).otherwise(0).cast("int"),
            "anomaly_type": F.when(covered, F.col("_w.ty")).otherwise(F.lit("normal")),
            "ticket_id": F.col("_w.id"),
        }
    ).drop("_w")

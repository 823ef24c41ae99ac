"""Spatial roll-ups: latest site scores, zones, site status, heat weights, multi-site zones.

A site's latest score is a per-site aggregate (``max_by``) with partial aggregation, so a
very large site costs one partial row per input partition, not a whole-site task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.config import ANOMALY_THRESHOLD, STATUS_COLORS
from kpiwatch.functions.hexgrid import hex_ring
from kpiwatch.functions.numeric import haversine_km, rint
from kpiwatch.functions.tiers import TierRules
from kpiwatch.operators.totals import with_totals

ZONE_ALERT_SCORE = 0.55


def latest_scores(scored: DataFrame, score: str = "ensemble_score") -> DataFrame:
    """Each site's score at its greatest timestamp."""
    return scored.groupBy("site_id").agg(F.max_by(F.col(score), F.col("timestamp")).alias("latest_score"))


def zone_impact(scored: DataFrame, sites: DataFrame, rules: TierRules, cell: str = "h3_r8",
                threshold: float = ZONE_ALERT_SCORE) -> DataFrame:
    """Per cell: site count, mean and max latest score, anomalous sites and share, tier, colour, alert flag."""
    latest = latest_scores(scored)
    located = latest.join(sites.select("site_id", cell).filter(F.col(cell).isNotNull()), on="site_id", how="inner")
    z = located.groupBy(cell).agg(
        F.count(F.lit(1)).alias("n_sites"),
        rint(F.avg("latest_score"), 4).alias("avg_anomaly_score"),
        rint(F.max("latest_score"), 4).alias("max_anomaly_score"),
        F.count_if(F.col("latest_score") >= F.lit(threshold)).alias("n_anomalous_sites"),
    )
    avg = F.col("avg_anomaly_score")
    return z.select(
        cell, F.col("n_sites").cast("long"), "avg_anomaly_score", "max_anomaly_score",
        F.col("n_anomalous_sites").cast("long"),
        rint(F.col("n_anomalous_sites") / F.col("n_sites"), 3).alias("zone_anomaly_rate"),
        rules.tier(avg).alias("severity"), rules.color(avg).alias("color"),
        F.when(avg >= F.lit(threshold), 1).otherwise(0).cast("int").alias("is_alert"),
    )


def active_zones(zones: DataFrame, all_zones: bool = False) -> DataFrame:
    """Zones with the alert flag set (or all zones on request)."""
    return zones if all_zones else zones.filter(F.col("is_alert") == 1)


def zone_summary(zones: DataFrame) -> DataFrame:
    """Zones, alerting zones, unweighted mean zone score and the largest zone's site count."""
    return zones.agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.count_if(F.col("is_alert") == 1).alias("n_alerting"),
        F.avg("avg_anomaly_score").alias("mean_zone_score"),
        F.max("n_sites").cast("long").alias("max_sites"),
    )


def site_status(sites: DataFrame, scored: DataFrame, alert: float = ANOMALY_THRESHOLD, warn: float = 0.40) -> DataFrame:
    """Every site with its latest score (0 when unscored) and a three-colour band."""
    j = sites.select("site_id", "latitude", "longitude").join(latest_scores(scored), on="site_id", how="left")
    s = F.coalesce(F.col("latest_score"), F.lit(0.0))
    color = F.when(s >= alert, F.lit(STATUS_COLORS["alert"])).when(s >= warn, F.lit(STATUS_COLORS["warn"])).otherwise(
        F.lit(STATUS_COLORS["ok"]))
    return j.select("site_id", "latitude", "longitude", s.alias("latest_score"), color.alias("color"))


def heat_weights(sites: DataFrame, scored: DataFrame, q: float = 0.95) -> DataFrame:
    """Latest score over the fleet's ``q`` percentile of latest scores, for located sites (unclipped)."""
    j = sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_id", "latitude", "longitude").join(latest_scores(scored), on="site_id", how="inner")
    p = j.agg(F.percentile("latest_score", q).alias("_p"))
    return with_totals(j, p).select(
        "site_id", "latitude", "longitude",
        (F.col("latest_score") / F.greatest(F.col("_p"), F.lit(1e-6))).alias("weight"))


def multi_site_zones(scored: DataFrame, sites: DataFrame, cell: str = "h3_r7", min_sites: int = 2,
                     radius_km: float = 5.0, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Zone alerts where at least ``min_sites`` flagged sites of a zone lie near their centroid at one time."""
    flagged = scored.filter(F.col("ensemble_score") >= F.lit(threshold)).select("site_id", "timestamp", "ensemble_score")
    loc = sites.select("site_id", cell, "latitude", "longitude").filter(
        F.col(cell).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    j = flagged.join(loc, on="site_id", how="inner")
    w = Window.partitionBy(cell, "timestamp")
    j = j.withColumn("_clat", F.avg("latitude").over(w)).withColumn("_clon", F.avg("longitude").over(w))
    near = j.filter(haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"))
                    <= F.lit(radius_km))
    z = near.groupBy(cell, "timestamp").agg(
        F.array_sort(F.collect_set("site_id")).alias("affected_sites"),
        rint(F.avg("ensemble_score"), 4).alias("avg_anomaly_score"),
    )
    return z.select(cell, "timestamp", F.size("affected_sites").cast("long").alias("n_sites"), "affected_sites",
                    "avg_anomaly_score").filter(F.col("n_sites") >= min_sites)


def zone_features(zones: DataFrame, cell: str) -> DataFrame:
    """One GeoJSON feature (text) per zone: the outline of its grid cell and the zone's nine properties.

    ``cell`` holds ids of :mod:`kpiwatch.functions.hexgrid`, which tell the outline, so every zone has one.
    """
    props = F.struct(cell, "n_sites", "avg_anomaly_score", "max_anomaly_score", "n_anomalous_sites",
                     "zone_anomaly_rate", "severity", "color", "is_alert")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(hex_ring(F.col(cell))).alias("coordinates")).alias("geometry"),
        props.alias("properties"),
    )
    return zones.select(cell, F.to_json(feature).alias("feature"))

"""Alerts, offers and campaigns built from scored readings.

Everything here works on a scored table keyed by ``(site_id, timestamp)``. Tier lookups
use the ``CASE`` chains of :class:`kpiwatch.functions.tiers.TierRules`; per-site
sequences (streaks, cooldown) use the bucketed helpers of
:mod:`kpiwatch.operators.sequence` so that a very large site never lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.config import (
    ANOMALY_THRESHOLD,
    CAMPAIGN_OFFERS,
    INTERVAL_MIN,
    ROI_ARPU,
    ROI_CHURN_CUT,
    ROI_COST_FALLBACK,
    ROI_COST_PER_SUBSCRIBER,
    ROI_SUBSCRIBERS,
)
from kpiwatch.functions.numeric import rint
from kpiwatch.functions.tiers import TierRules
from kpiwatch.operators.sequence import BUCKET, DAY_SECONDS, time_bucket, with_streak


def generate_alerts(scored: DataFrame, rules: TierRules, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """One alert per reading with ``ensemble_score >= threshold``, with tier, offer and channel."""
    s = F.col("ensemble_score")
    return scored.filter(s >= F.lit(threshold)).select(
        "site_id",
        "timestamp",
        "ensemble_score",
        "anomaly_confidence",
        rules.tier(s).alias("severity"),
        F.coalesce(rules.offer_id(s), F.lit("data_1gb")).alias("offer_id"),
        F.coalesce(rules.channel(s), F.lit("push")).alias("channel"),
    )


def anomaly_streak(scored: DataFrame, rules: TierRules, threshold: float = ANOMALY_THRESHOLD,
                   min_consecutive: int = 3, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Consecutive flagged readings per site, their duration and the offer from ``min_consecutive`` on."""
    s = F.col("ensemble_score")
    flagged = scored.select("site_id", "timestamp", "ensemble_score").withColumn(
        "is_flagged", F.when(s >= F.lit(threshold), 1).otherwise(0)
    )
    out = with_streak(flagged, ["site_id"], ["timestamp"], F.col("is_flagged") == 1, "streak", bucket_seconds)
    return out.select(
        "site_id",
        "timestamp",
        "ensemble_score",
        F.col("is_flagged").cast("int").alias("is_flagged"),
        "streak",
        (F.col("streak") * F.lit(INTERVAL_MIN)).cast("int").alias("duration_min"),
        F.when(F.col("streak") >= F.lit(min_consecutive), rules.offer_id(s)).alias("offer_id"),
    )


def offer_eligibility(streaks: DataFrame, rules: TierRules, min_minutes: int = 15, min_score: float = 0.20,
                      max_per_day: int = 1) -> DataFrame:
    """Readings whose degradation lasted long enough for an offer, capped per site and day."""
    cand = streaks.filter((F.col("duration_min") >= min_minutes) & (F.col("ensemble_score") >= min_score)).withColumn(
        "offer_date", F.to_date("timestamp")
    )
    w = Window.partitionBy("site_id", "offer_date").orderBy("timestamp")
    return cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_per_day).select(
        "site_id", "timestamp", "ensemble_score", "duration_min", "offer_date",
        rules.offer_id(F.col("ensemble_score")).alias("offer_id"),
    )


def tier_duration_gate(scored: DataFrame, rules: TierRules, min_score: float = 0.20,
                       bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Readings whose tier's minimum duration is met by the current run of scores >= ``min_score``."""
    s = F.col("ensemble_score")
    base = scored.select("site_id", "timestamp", "ensemble_score")
    run = with_streak(base, ["site_id"], ["timestamp"], s >= F.lit(min_score), "_run", bucket_seconds)
    tier = rules.tier(s)
    min_dur = F.coalesce(rules.lookup(tier, "min_duration_min", "int"), F.lit(0))
    run_min = (F.col("_run") * F.lit(INTERVAL_MIN)).cast("int")
    return run.select(
        "site_id", "timestamp", "ensemble_score", tier.alias("tier"), run_min.alias("run_min"),
        rules.offer_id(s).alias("offer_id"), rules.channel(s).alias("channel"),
        min_dur.alias("_min"),
    ).filter((F.col("tier") != F.lit("normal")) & (F.col("run_min") >= F.col("_min"))).drop("_min")


# --- cooldown -------------------------------------------------------------------------

def next_from(targets: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe, ``_nxt``: the first target of its site at or after its time ``_t``, or null.

    ``targets`` have ``site_id`` and ``timestamp``; ``probes`` have ``site_id``, ``_t`` and ``_src``, a
    time that names the probe within its site. The lookup runs per (site, day): probes and targets of
    the same day meet in one window; a probe with no later target that day takes the first target of
    the site's next day with targets, from a small per-day table. Returns ``site_id``, ``_src`` and ``_nxt``.
    """
    ends = targets.select("site_id", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("timestamp").alias("_src"))
    both = ends.unionByName(probes.select("site_id", "_t", F.lit(1).alias("_kind"), "_src"))
    both = both.withColumn(BUCKET, time_bucket(F.col("_t"), DAY_SECONDS))
    w = (Window.partitionBy("site_id", BUCKET).orderBy(F.col("_t"), F.col("_kind").desc())
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    same_day = both.withColumn("_next", F.min(F.when(F.col("_kind") == 0, F.col("_t"))).over(w)).filter(
        F.col("_kind") == 1
    )
    # Every bucket that holds a probe or a target, with its first target (if any).
    firsts = both.groupBy("site_id", BUCKET).agg(F.min(F.when(F.col("_kind") == 0, F.col("_t"))).alias("_first"))
    wf = Window.partitionBy("site_id").orderBy(BUCKET).rowsBetween(1, Window.unboundedFollowing)
    later = firsts.withColumn("_later", F.min("_first").over(wf)).select("site_id", BUCKET, "_later")
    return same_day.join(later, on=["site_id", BUCKET], how="left").select("site_id", "_src", F.coalesce("_next", "_later").alias("_nxt"))


def _next_after(alerts: DataFrame, gap_us: int) -> DataFrame:
    """For each alert, the timestamp of the site's first alert at least ``gap_us`` later."""
    probes = alerts.select("site_id", F.timestamp_micros(F.unix_micros("timestamp") + F.lit(gap_us)).alias("_t"), F.col("timestamp").alias("_src"))
    return next_from(alerts, probes).withColumnRenamed("_src", "timestamp")


def cooldown_keep(alerts: DataFrame, hours: float = 24.0, checkpoint: bool = True) -> DataFrame:
    """Keys ``(site_id, timestamp)`` of the alerts that survive a per-site cooldown.

    An alert is kept when it is the site's first or comes at least ``hours`` after the
    site's last kept alert. The kept alerts form a chain: each kept alert's successor is
    the first alert ``hours`` or more later. The chain is found by pointer doubling:
    successor tables for 1, 2, 4, ... steps are built by self-joins on the alert key, and
    the chain is walked from each site's first alert in ``log2`` rounds. Every round is a
    join on ``(site_id, timestamp)``, so no site is ever gathered into one task. Tables
    are checkpointed between rounds to keep plans small.
    """
    from kpiwatch.sources.tables import shared_dir

    gap_us = int(round(hours * 3600 * 1_000_000))
    keys = alerts.select("site_id", "timestamp").dropDuplicates()
    if checkpoint:
        shared_dir(alerts.sparkSession)
        keys = keys.checkpoint(eager=True)
    step = _next_after(keys, gap_us)
    if checkpoint:
        step = step.checkpoint(eager=True)
    # The chain of a site has at most span / gap + 1 alerts; that bounds the rounds.
    span = keys.groupBy("site_id").agg(
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(gap_us)).alias("_s")
    ).agg(F.max("_s")).collect()[0][0]
    if span is None:
        return keys.limit(0)
    max_len = int(math.floor(span)) + 1
    levels = max(1, math.ceil(math.log2(max_len + 1)))
    tables = [step]
    for _ in range(1, levels):
        prev = tables[-1]
        nxt = prev.alias("a").join(
            prev.alias("b"),
            (F.col("a.site_id") == F.col("b.site_id")) & (F.col("a._nxt") == F.col("b.timestamp")),
            "left",
        ).select(F.col("a.site_id"), F.col("a.timestamp"), F.col("b._nxt").alias("_nxt"))
        if checkpoint:
            nxt = nxt.checkpoint(eager=True)
        tables.append(nxt)
    kept = keys.groupBy("site_id").agg(F.min("timestamp").alias("timestamp"))
    for table in reversed(tables):
        hop = kept.join(table, on=["site_id", "timestamp"], how="inner").filter(F.col("_nxt").isNotNull()).select(
            "site_id", F.col("_nxt").alias("timestamp")
        )
        kept = kept.unionByName(hop).dropDuplicates(["site_id", "timestamp"])
        if checkpoint:
            kept = kept.checkpoint(eager=True)
    return kept


def alert_cooldown(alerts: DataFrame, hours: float = 24.0, checkpoint: bool = True) -> DataFrame:
    """The alerts that survive the per-site cooldown, with all their columns."""
    if checkpoint:
        from kpiwatch.sources.tables import shared_dir

        shared_dir(alerts.sparkSession)
        alerts = alerts.checkpoint(eager=True)
    kept = cooldown_keep(alerts, hours, checkpoint)
    return alerts.join(kept, on=["site_id", "timestamp"], how="left_semi")


# --- published records --------------------------------------------------------------

def epoch_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def site_alert_records(kept: DataFrame, rules: TierRules, now: Column | None = None) -> DataFrame:
    """Published site alert records: id, rounded score and offer details."""
    now = now if now is not None else F.current_timestamp()
    sev = F.col("severity")
    return kept.select(
        F.concat(F.lit("ALERT_"), F.col("site_id"), F.lit("_"), epoch_seconds(F.col("timestamp")).cast("string")).alias(
            "alert_id"
        ),
        "site_id",
        "timestamp",
        rint(F.col("ensemble_score"), 4).alias("anomaly_score"),
        "severity",
        rules.lookup(sev, "offer_id").alias("offer_id"),
        rules.lookup(sev, "offer_name").alias("offer_name"),
        rules.lookup(sev, "channel").alias("channel"),
        now.alias("published_at"),
    )


def zone_alert_records(scored: DataFrame, sites: DataFrame, rules: TierRules, cell: str = "h3_r8",
                       threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Zone alerts: flagged readings grouped by cell and time, with the affected sites."""
    flagged = scored.filter(F.col("ensemble_score") >= F.lit(threshold)).select("site_id", "timestamp", "ensemble_score")
    located = flagged.join(sites.select("site_id", cell).filter(F.col(cell).isNotNull()), on="site_id", how="inner")
    z = located.groupBy(cell, "timestamp").agg(
        F.array_sort(F.collect_set("site_id")).alias("affected_sites"),
        rint(F.avg("ensemble_score"), 4).alias("avg_anomaly_score"),
    )
    avg = F.col("avg_anomaly_score")
    return z.select(
        F.concat(F.lit("ZONE_"), F.col(cell), F.lit("_"), epoch_seconds(F.col("timestamp")).cast("string")).alias(
            "alert_id"
        ),
        F.lit("zone").alias("alert_type"),
        F.col(cell).alias("h3_zone"),
        "timestamp",
        "affected_sites",
        F.size("affected_sites").cast("int").alias("n_affected_sites"),
        "avg_anomaly_score",
        rules.tier(avg).alias("severity"),
        rules.offer_id(avg).alias("offer_id"),
    )


def zone_campaigns(requests: DataFrame, now: Column | None = None) -> DataFrame:
    """Answer zone campaign requests with the offer their (exact-text) severity earns."""
    now = now if now is not None else F.current_timestamp()
    sev = F.coalesce(F.col("severity"), F.lit("moderate"))
    mild_id, mild_name = CAMPAIGN_OFFERS["mild"]
    oid = None
    oname = None
    for name, (o, n) in CAMPAIGN_OFFERS.items():
        oid = F.when(sev == name, F.lit(o)) if oid is None else oid.when(sev == name, F.lit(o))
        oname = F.when(sev == name, F.lit(n)) if oname is None else oname.when(sev == name, F.lit(n))
    return requests.select(
        "request_id",
        "zone_id",
        sev.alias("severity"),
        oid.otherwise(F.lit(mild_id)).alias("offer_id"),
        oname.otherwise(F.lit(mild_name)).alias("offer_name"),
        F.coalesce(F.col("estimated_affected"), F.lit(100)).cast("int").alias("estimated_affected_subscribers"),
        now.alias("triggered_at"),
    )


def campaign_roi(alerts: DataFrame, subscribers: int = ROI_SUBSCRIBERS, churn_cut: float = ROI_CHURN_CUT,
                 arpu: float = ROI_ARPU) -> DataFrame:
    """Revenue saved, offer cost and mean per-alert return by tier, plus an ``ALL`` row."""
    cps = None
    for tier, cost in ROI_COST_PER_SUBSCRIBER.items():
        cond = F.col("severity") == tier
        cps = F.when(cond, F.lit(cost)) if cps is None else cps.when(cond, F.lit(cost))
    cps = cps.otherwise(F.lit(ROI_COST_FALLBACK))
    saved = F.lit(subscribers * churn_cut * arpu)
    per = alerts.select(
        "severity",
        saved.alias("saved"),
        (cps * F.lit(float(subscribers))).alias("cost"),
    ).withColumn("roi", rint(F.col("saved") / F.col("cost"), 1))
    out = per.rollup("severity").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.sum("saved").alias("revenue_saved"),
        F.sum("cost").alias("offer_cost"),
        F.avg("roi").alias("mean_roi"),
        F.grouping("severity").alias("_g"),
    )
    return out.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("severity")).alias("severity"),
        "n_alerts", "revenue_saved", "offer_cost", "mean_roi",
    )

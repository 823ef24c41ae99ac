"""Subscriber-facing work: who a zone alert affects, offer caps, message rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.tiers import TierRules
from kpiwatch.operators.totals import with_totals


def subscriber_impact(zone_alerts: DataFrame, subscribers: DataFrame, sites: DataFrame, rules: TierRules) -> DataFrame:
    """Subscribers whose home site lies in a cell with a zone alert, once each, with a priority score.

    Revenue, tenure and usage are min-max scaled over the affected subscribers (a null
    scales to 0); priority = 0.40 revenue + 0.25 tenure + 0.35 usage.
    """
    per_cell = zone_alerts.groupBy(F.col("h3_zone").alias("h3_r8")).agg(
        F.count(F.lit(1)).alias("n_zone_alerts"),
        F.max(rules.rank(F.col("severity"))).alias("_worst"),
    )
    home = subscribers.join(sites.select(F.col("site_id").alias("home_site_id"), "h3_r8"), on="home_site_id",
                            how="inner").filter(F.col("h3_r8").isNotNull())
    hit = home.join(per_cell, on="h3_r8", how="inner")
    cols = ["monthly_revenue", "tenure_months", "monthly_usage_gb"]
    bounds = hit.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                     *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols])
    j = with_totals(hit, bounds)

    def scaled(c):
        span = F.col(f"hi_{c}") - F.col(f"lo_{c}")
        v = F.when(span > 0, (F.col(c).cast("double") - F.col(f"lo_{c}")) / span).otherwise(F.lit(0.0))
        return F.coalesce(v, F.lit(0.0))

    priority = F.lit(0.40) * scaled(cols[0]) + F.lit(0.25) * scaled(cols[1]) + F.lit(0.35) * scaled(cols[2])
    return j.select("subscriber_id", "h3_r8", F.col("n_zone_alerts").cast("long"),
                    rules.tier_by_rank(F.col("_worst")).alias("worst_severity"), priority.alias("priority"))


def subscriber_offer_caps(site_alerts: DataFrame, subscribers: DataFrame, per_day: int = 1, per_week: int = 3) -> DataFrame:
    """Grant offers (one per subscriber and site alert) under a daily and an ISO-week cap, earliest first.

    Refused offers do not count toward a cap, so the granted offers are the earliest offer
    of each day, for the first ``per_week`` such days of each week (with ``per_day = 1``).
    """
    offers = site_alerts.select(F.col("site_id").alias("home_site_id"), "alert_id", "timestamp", "offer_id").join(
        subscribers.select("subscriber_id", "home_site_id"), on="home_site_id", how="inner")
    offers = offers.withColumn("_day", F.to_date("timestamp")).withColumn("_week", F.date_trunc("week", "timestamp"))
    wd = Window.partitionBy("subscriber_id", "_day").orderBy("timestamp", "alert_id")
    daily = offers.withColumn("_k", F.row_number().over(wd)).filter(F.col("_k") <= per_day)
    ww = Window.partitionBy("subscriber_id", "_week").orderBy("timestamp", "alert_id")
    weekly = daily.withColumn("_j", F.row_number().over(ww)).filter(F.col("_j") <= per_week)
    return weekly.select("subscriber_id", "alert_id", "timestamp", "offer_id")


def render_messages(eligible: DataFrame, subscribers: DataFrame, rules: TierRules) -> DataFrame:
    """Fill each offer's template with the subscriber's name and the outage duration."""
    j = eligible.join(subscribers.select("subscriber_id", F.col("home_site_id").alias("site_id")), on="site_id",
                      how="inner")
    template = None
    for t in rules.tiers:
        if t.offer_id is None:
            continue
        cond = F.col("offer_id") == F.lit(t.offer_id)
        lit = F.lit(t.message_template)
        template = F.when(cond, lit) if template is None else template.when(cond, lit)
    template = template if template is not None else F.lit(None).cast("string")
    name = F.concat(F.lit("customer "), F.col("subscriber_id").cast("string"))
    msg = F.replace(F.replace(template, F.lit("{name}"), name), F.lit("{duration}"),
                    F.col("duration_min").cast("int").cast("string"))
    return j.select("subscriber_id", "site_id", "timestamp", "offer_id", msg.alias("message"))

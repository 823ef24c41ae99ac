"""Report tables: episodes, fleet headlines, timelines, histograms, profiles, rankings.

Every report is a grouped aggregation (with partial aggregation) or a top-k; percentiles
are exact only where the input is bounded (per-site latest values, rounded scores) or
where the caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.config import ANOMALY_THRESHOLD, INTERVAL_MIN, KPI_LEVELS, KPIS
from kpiwatch.functions.numeric import clip, nan_to_null, rint
from kpiwatch.operators.enrich import dedupe_labels
from kpiwatch.operators.quantiles import exact_quantiles
from kpiwatch.operators.sequence import POS, with_streak
from kpiwatch.operators.totals import with_totals


def anomaly_episodes(labels: DataFrame) -> DataFrame:
    """Runs of consecutive anomalous labels per site with start, end, length and main type."""
    lab = dedupe_labels(labels)
    s = with_streak(lab, ["site_id"], ["timestamp"], F.col("is_anomaly") == 1, "_streak", keep_position=True)
    runs = s.filter(F.col("_streak") > 0).withColumn("_run", F.col(POS) - F.col("_streak"))
    ep = runs.groupBy("site_id", "_run").agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.mode("anomaly_type", True).alias("anomaly_type"),
    )
    return ep.select(
        "site_id", "start", "end", F.col("n_rows").cast("long"),
        (F.col("n_rows") * F.lit(INTERVAL_MIN)).cast("long").alias("duration_min"), "anomaly_type",
    )


def episode_summary(episodes: DataFrame) -> DataFrame:
    """Episode count, mean and longest duration by type (null type its own row) and overall."""
    out = episodes.rollup("anomaly_type").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.avg("duration_min").cast("double").alias("mean_duration_min"),
        F.max("duration_min").cast("long").alias("max_duration_min"),
        F.grouping("anomaly_type").alias("_g"),
    )
    return out.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
        "n_episodes", "mean_duration_min", "max_duration_min",
    )


def fleet_overview(scored: DataFrame, labels: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Headline numbers of the fleet: sites, readings, flagged share, label share, alerts, sites alerting now."""
    from kpiwatch.operators.enrich import join_labels

    e = join_labels(scored.select("site_id", "timestamp", "ensemble_score"), labels)
    flag = F.col("ensemble_score") >= F.lit(threshold)
    per_site = e.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(flag).alias("_f"),
        F.count_if(F.col("is_anomaly") == 1).alias("_l"),
        F.max_by(flag.cast("int"), F.col("timestamp")).alias("_now"),
    )
    agg = per_site.agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("_n").cast("long").alias("n_readings"),
        F.sum("_f").cast("long").alias("n_flagged"),
        F.sum("_l").cast("long").alias("_labelled"),
        F.sum("_now").cast("long").alias("_now"),
    )
    return agg.select(
        F.col("n_sites").cast("long"), "n_readings", "n_flagged",
        F.try_divide(F.col("n_flagged").cast("double"), F.col("n_readings").cast("double")).alias("flagged_rate"),
        F.try_divide(F.col("_labelled").cast("double"), F.col("n_readings").cast("double")).alias("label_rate"),
        F.col("n_flagged").alias("n_alerts"),
        F.try_divide(F.col("_now").cast("double"), F.col("n_sites").cast("double")).alias("share_sites_alerting"),
    )


def anomaly_timeline(scored: DataFrame, threshold: float = ANOMALY_THRESHOLD, line: float = 0.15) -> DataFrame:
    """Per reading time: readings, mean score, share flagged and whether it exceeds the line."""
    out = scored.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("ensemble_score").alias("mean_score"),
        F.avg(F.when(F.col("ensemble_score") >= F.lit(threshold), 1.0).otherwise(0.0)).alias("flagged_share"),
    )
    return out.withColumn("above_line", F.col("flagged_share") > F.lit(line))


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each non-null value of each column (exact text)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in cols])).alias("_c")).select("_c.*")
    return long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, value: str, bins: int = 50, group: list[str] | None = None) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum of ``value``, per group, all bins listed.

    The maximum falls in the last bin; when every value is equal all fall in bin 0 and
    densities are null.
    """
    group = group or []
    x = F.col(value).cast("double")
    stats = df.groupBy(*group).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.count(x).alias("_total"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    j = df.select(*group, x.alias("_x")).filter(F.col("_x").isNotNull()).join(F.broadcast(stats), on=group) if group \
        else with_totals(df.select(x.alias("_x")).filter(F.col("_x").isNotNull()), stats)
    b = F.when(width > 0, F.least(F.floor((F.col("_x") - F.col("_lo")) / width), F.lit(bins - 1))).otherwise(0)
    counts = j.groupBy(*group, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = all_bins.join(counts, on=[*group, "bin"], how="left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    lower = F.col("_lo") + F.col("bin") * width
    return out.select(
        *group, "bin", lower.alias("lower"), (lower + width).alias("upper"), "n",
        F.when(width > 0, F.col("n") / (F.col("_total") * width)).alias("density"),
    )


def kpi_distribution(df: DataFrame, cols=KPIS, label: str = "is_anomaly", bins: int = 50,
                     exact: bool = True, accuracy: int = 100_000) -> DataFrame:
    """Per KPI and label: values clipped to the group's 1st and 99th percentiles, then a histogram.

    Percentiles are exact and interpolated (see :mod:`kpiwatch.operators.quantiles`);
    ``exact=False`` takes ``percentile_approx`` with the given accuracy instead.
    """
    long = df.select(F.col(label).cast("int").alias(label), F.explode(F.array(*[
        F.struct(F.lit(c).alias("kpi"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_k")).select(
        label, "_k.kpi", "_k.x")
    if exact:
        bounds = exact_quantiles(long, ["kpi", label], "x", {"_p1": 0.01, "_p99": 0.99})
    else:
        pct = F.percentile_approx(F.col("x"), F.array(F.lit(0.01), F.lit(0.99)), accuracy)
        bounds = long.groupBy("kpi", label).agg(pct[0].alias("_p1"), pct[1].alias("_p99"))
    clipped = long.join(F.broadcast(bounds), on=["kpi", label]).withColumn(
        "x", F.least(F.greatest(F.col("x"), F.col("_p1")), F.col("_p99"))
    ).drop("_p1", "_p99")
    out = histogram(clipped, "x", bins, group=["kpi", label])
    return out.select("kpi", F.col(label).cast("int").alias(label), "bin", "lower", "upper", "n", "density")


def latest_per_site(raw: DataFrame, cols=KPIS) -> DataFrame:
    """Each site's most recent non-null value of each KPI (values may come from different rows).

    Ties on time go to the latest delivery, then the greatest value. NaN counts as null.
    """
    exprs = []
    for c in cols:
        v = nan_to_null(F.col(c)) if c != "connected_users" else F.col(c)
        exprs.append(F.max(F.when(v.isNotNull(), F.struct(F.col("timestamp"), F.col("ingested_at"), v.alias("v"))))
                     .getField("v").alias(c))
    return raw.groupBy("site_id").agg(F.max("timestamp").alias("last_timestamp"), *exprs)


def interpolated_quantiles(long: DataFrame, group: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per group, with the same arithmetic as NumPy's ``percentile``.

    The two order statistics around each position are picked by rank within the group and
    combined as ``a + t (b - a)`` below the midpoint and ``b - (1 - t)(b - a)`` from it on.
    Groups here are bounded (one value per site), so ranking them is a bounded sort.
    """
    w = Window.partitionBy(*group).orderBy(value)
    ranked = long.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    picks = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        picks += [F.max(F.when(F.col("_i") == F.floor(pos), F.col(value))).alias(f"_a_{name}"),
                  F.max(F.when(F.col("_i") == F.ceil(pos), F.col(value))).alias(f"_b_{name}"),
                  F.max(pos - F.floor(pos)).alias(f"_t_{name}")]
    agg = ranked.groupBy(*group).agg(*picks)
    out = {}
    for name in qs:
        a, b, t = F.col(f"_a_{name}"), F.col(f"_b_{name}"), F.col(f"_t_{name}")
        out[name] = F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)
    return agg.select(*group, *[v.alias(k) for k, v in out.items()])


def latest_kpi_summary(latest: DataFrame, cols=KPIS) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each KPI's latest per-site values; r3."""
    long = latest.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("kpi"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_k")).select(
        "_k.*").filter(F.col("x").isNotNull())
    agg = long.groupBy("kpi").agg(
        F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    quart = interpolated_quantiles(long, ["kpi"], "x", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    all_kpis = latest.sparkSession.createDataFrame([(c,) for c in cols], "kpi string")
    out = all_kpis.join(agg, on="kpi", how="left").join(quart, on="kpi", how="left")
    return out.select(
        "kpi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        rint("mean", 3).alias("mean"), rint("std", 3).alias("std"), rint("min", 3).alias("min"),
        rint("q25", 3).alias("q25"), rint("q50", 3).alias("q50"), rint("q75", 3).alias("q75"),
        rint("max", 3).alias("max"),
    )


def busiest_site(r: DataFrame) -> DataFrame:
    """The site with the most readings (ties to the smallest id), as a one-row table."""
    return r.groupBy("site_id").count().orderBy(F.col("count").desc(), F.col("site_id")).limit(1).select("site_id")


def top_sites(r: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most readings, ranked; ties to the smallest id."""
    top = r.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_readings")).orderBy(
        F.col("n_readings").desc(), F.col("site_id")).limit(k)
    w = Window.orderBy(F.col("n_readings").desc(), F.col("site_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "site_id", "n_readings")


def recent_alerts(alerts: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` alerts by reading time, ties to the smallest site id, ranked."""
    top = alerts.orderBy(F.col("timestamp").desc(), F.col("site_id")).limit(limit)
    w = Window.orderBy(F.col("timestamp").desc(), F.col("site_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "site_id", "timestamp", "ensemble_score",
                      "severity", "offer_id", "channel")


def alert_summary(site_records: DataFrame, zone_records: DataFrame) -> DataFrame:
    """Totals of published alerts: all, per severity, critical, distinct offers, distinct sites."""
    u = site_records.select("alert_id", "severity", "offer_id", "site_id").unionByName(
        zone_records.select("alert_id", "severity", "offer_id", F.lit(None).cast("string").alias("site_id"))
    )
    sev = F.coalesce(F.col("severity"), F.lit("unknown"))
    per_sev = u.groupBy(sev.alias("label")).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("severity").alias("metric"), "label", "value")
    tot = u.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_distinct("offer_id").alias("distinct_offers"),
        F.count_distinct("site_id").alias("distinct_sites"),
    )
    totals = tot.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit("").alias("label"), F.col(m).cast("long").alias("value"))
        for m in ("total", "critical", "distinct_offers", "distinct_sites")])).alias("_t")).select("_t.*")
    return totals.unionByName(per_sev.select("metric", "label", F.col("value").cast("long")))


def kpi_threshold_breaches(r: DataFrame, levels=KPI_LEVELS) -> DataFrame:
    """One row per reading and KPI at or beyond its warning level, marked warning or critical."""
    parts = []
    for kpi, warn, crit, bad in levels:
        x = F.col(kpi).cast("double")
        if bad == "low":
            w_hit, c_hit = x <= F.lit(warn), x <= F.lit(crit)
        else:
            w_hit, c_hit = x >= F.lit(warn), x >= F.lit(crit)
        parts.append(F.when(w_hit, F.struct(F.lit(kpi).alias("kpi"), x.alias("value"),
                                            F.when(c_hit, F.lit("critical")).otherwise(F.lit("warning")).alias("level"))))
    return r.select("site_id", "timestamp", F.explode(F.array_compact(F.array(*parts))).alias("_b")).select(
        "site_id", "timestamp", "_b.kpi", "_b.value", "_b.level")


def downsample(r: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` rows, chosen by a seeded hash of the key, in time order.

    The choice depends only on the rows' keys and the seed, never on partitioning; the
    top-``n`` by hash is taken per partition before a final merge.
    """
    h = F.xxhash64(F.col("site_id"), F.col("timestamp"), F.lit(seed))
    picked = r.withColumn("_h", h).orderBy("_h", "site_id", "timestamp").limit(n).drop("_h")
    return picked.orderBy("timestamp", "site_id")


def site_hour_matrix(r: DataFrame, kpi: str = "throughput_mbps", sites: int = 20, hours: int = 168) -> DataFrame:
    """Hourly means of ``kpi`` for the busiest sites over their first ``hours`` observed hours.

    Gaps take the interpolated median of the chosen sites' readings in the chosen hours.
    The site x hour grid is bounded by the two parameters.
    """
    chosen = top_sites(r, sites).select("site_id")
    rows = r.join(F.broadcast(chosen), on="site_id", how="left_semi").withColumn(
        "hour_start", F.date_trunc("hour", "timestamp"))
    hrs = rows.select("hour_start").distinct().orderBy("hour_start").limit(hours)
    in_hours = rows.join(F.broadcast(hrs), on="hour_start", how="left_semi")
    med = in_hours.agg(F.percentile(F.col(kpi).cast("double"), 0.5).alias("_med"))
    means = in_hours.groupBy("site_id", "hour_start").agg(F.avg(F.col(kpi).cast("double")).alias("_v"))
    hour_list = hrs.agg(F.collect_list("hour_start").alias("_hours"))
    grid = with_totals(chosen, hour_list).select("site_id", F.explode("_hours").alias("hour_start"))
    return with_totals(grid.join(means, on=["site_id", "hour_start"], how="left"), med).select(
        "site_id", "hour_start", F.coalesce("_v", "_med").alias("value"))


def kpi_correlation(df: DataFrame, cols: list[str], label: str = "is_anomaly") -> DataFrame:
    """Pearson correlation of every ordered pair of variables; KPIs ranked by |r| with the label."""
    vars_ = [*cols, label]
    exprs = []
    for x in vars_:
        for y in vars_:
            cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
            r = F.try_divide(F.covar_pop(cx, cy), F.stddev_pop(cx) * F.stddev_pop(cy))
            exprs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    wide = df.agg(F.array(*exprs).alias("_a"))
    long = wide.select(F.explode("_a").alias("_p")).select("_p.*")
    w = Window.partitionBy((F.col("y") == label) & (F.col("x") != label)).orderBy(F.abs("r").desc_nulls_last(), "x")
    return long.withColumn(
        "rank_with_label",
        F.when((F.col("y") == label) & (F.col("x") != label), F.row_number().over(w)).cast("int"),
    )

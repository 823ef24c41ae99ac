"""Evaluation and report jobs over scored, labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.config import KPIS
from kpiwatch.operators import alerts as A
from kpiwatch.operators import evaluation as EV
from kpiwatch.operators import reports as RP
from kpiwatch.operators.enrich import join_labels
from kpiwatch.plans.alerting import ALERTS_CTE, SCORED_READINGS_CTE, SITE_ALERT_RECORDS_SQL, ZONE_ALERTS_CTE
from kpiwatch.plans.common import raw, readings, scored_readings, tier_rules
from kpiwatch.plans.features import LABEL_DEDUP_CTE
from kpiwatch.plans.quality import CLEAN_READINGS_CTE
from kpiwatch.sources.tables import shared_dir


def labelled_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored readings with the reviewed label (unlabelled counts as 0)."""
    return join_labels(scored_readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))


def confusion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and FPR of the ensemble at 0.65."""
    return EV.confusion_metrics(labelled_scores(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ensemble's ROC curve at every distinct score."""
    return EV.roc_curve(labelled_scores(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ensemble's precision-recall curve at every distinct score, with the base rate."""
    return EV.pr_curve(labelled_scores(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ensemble's ROC curve."""
    return EV.roc_auc(labelled_scores(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ensemble's average precision."""
    return EV.average_precision(labelled_scores(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion metrics, ROC area and average precision for each detector score and the ensemble."""
    return EV.compare_models(labelled_scores(spark, base_dir))


def model_gate(spark: SparkSession, base_dir: str, current_f1: float = 0.0) -> DataFrame:
    """FPR alarm and promotion decision per model against the serving model's F1."""
    return EV.model_gate(compare_models(spark, base_dir), current_f1)


def score_drift_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability of the latest day's ensemble scores against the day before."""
    return EV.score_drift_psi(scored_readings(spark, base_dir))


def anomaly_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive anomalous labels per site."""
    return RP.anomaly_episodes(raw(spark, base_dir, "kpi_labels"))


def episode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episode counts and durations by fault type and overall."""
    return RP.episode_summary(anomaly_episodes(spark, base_dir))


def time_to_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from episode start to first alert; detected and missed episodes."""
    alerts = A.generate_alerts(scored_readings(spark, base_dir), tier_rules(spark, base_dir))
    return EV.time_to_detect(anomaly_episodes(spark, base_dir), alerts)


def fleet_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet headline numbers."""
    return RP.fleet_overview(scored_readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))


def anomaly_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading time: mean ensemble score and flagged share against the 15% line."""
    return RP.anomaly_timeline(scored_readings(spark, base_dir))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value counts of the site table's radio type and density."""
    return RP.category_counts(raw(spark, base_dir, "cell_sites"), ["radio_type", "urban_density"])


def score_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ensemble scores."""
    return RP.histogram(scored_readings(spark, base_dir), "ensemble_score", bins)


def kpi_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per KPI and label, a 50-bin histogram after clipping to the 1st and 99th percentiles.

    The labelled readings feed several passes (bounds, brackets, counts), so they are
    checkpointed once to the shared folder instead of being recomputed for each pass.
    """
    shared_dir(spark)
    lab = join_labels(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels")).select(*KPIS, "is_anomaly")
    return RP.kpi_distribution(lab.checkpoint(eager=True))


def latest_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's most recent non-null value of every KPI."""
    return RP.latest_per_site(raw(spark, base_dir, "kpi_readings"))


def latest_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet summary statistics of each KPI's latest per-site values."""
    return RP.latest_kpi_summary(latest_per_site(spark, base_dir))


def site_overlay(spark: SparkSession, base_dir: str, site: str | None = None) -> DataFrame:
    """One site's KPI series with its scores and flag (default: the site with the most readings)."""
    e = scored_readings(spark, base_dir)
    chosen = (spark.createDataFrame([(site,)], "site_id string") if site is not None
              else RP.busiest_site(e))
    one = e.join(F.broadcast(chosen), on="site_id", how="left_semi")
    return one.select("site_id", "timestamp", *KPIS, "prophet_score", "if_score", "lstm_score", "ensemble_score",
                      (F.col("ensemble_score") >= 0.65).alias("flagged"))


def site_kpi_stats(spark: SparkSession, base_dir: str, kpi: str = "throughput_mbps") -> DataFrame:
    """Per site: mean, min and max of a KPI and the share of readings flagged."""
    e = scored_readings(spark, base_dir)
    return e.groupBy("site_id").agg(
        F.avg(F.col(kpi).cast("double")).alias("mean"), F.min(F.col(kpi).cast("double")).alias("min"),
        F.max(F.col(kpi).cast("double")).alias("max"),
        F.avg(F.when(F.col("ensemble_score") >= 0.65, 1.0).otherwise(0.0)).alias("flagged_share"),
    )


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean throughput and latency by site and UTC hour of day."""
    r = readings(spark, base_dir)
    return r.groupBy("site_id", F.hour("timestamp").alias("hour")).agg(
        F.avg("throughput_mbps").alias("mean_throughput_mbps"), F.avg("latency_ms").alias("mean_latency_ms"))


def weekly_profile(spark: SparkSession, base_dir: str, kpi: str = "throughput_mbps") -> DataFrame:
    """Fleet mean of a KPI by weekday (Monday 0) and UTC hour."""
    r = readings(spark, base_dir)
    return r.groupBy(F.weekday("timestamp").alias("weekday"), F.hour("timestamp").alias("hour")).agg(
        F.avg(F.col(kpi).cast("double")).alias("mean_value"))


def site_hour_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly KPI means of the 20 busiest sites over their first 168 observed hours."""
    return RP.site_hour_matrix(readings(spark, base_dir))


CORRELATION_KPIS = ["rsrq_avg", "rsrp_avg", "throughput_mbps", "latency_ms", "packet_loss_pct", "prb_utilization"]


def kpi_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among six KPIs and the label, with KPIs ranked against the label."""
    lab = join_labels(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))
    return RP.kpi_correlation(lab, CORRELATION_KPIS)


def top_sites(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The sites with the most clean readings."""
    return RP.top_sites(readings(spark, base_dir), k)


def recent_alerts(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """The newest alerts by reading time."""
    alerts = A.generate_alerts(scored_readings(spark, base_dir), tier_rules(spark, base_dir))
    return RP.recent_alerts(alerts, limit)


def alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of published site and zone alerts."""
    from kpiwatch.plans.alerting import site_alert_records, zone_alert_records

    return RP.alert_summary(site_alert_records(spark, base_dir), zone_alert_records(spark, base_dir))


def daily_alert_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per UTC day and severity."""
    alerts = A.generate_alerts(scored_readings(spark, base_dir), tier_rules(spark, base_dir))
    return alerts.groupBy(F.to_date("timestamp").alias("alert_date"), "severity").agg(
        F.count(F.lit(1)).alias("n_alerts"))


def list_sites(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """The first sites of the site table in id order."""
    return raw(spark, base_dir, "cell_sites").orderBy("site_id").limit(limit)


def downsample(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most n clean readings in time order."""
    return RP.downsample(readings(spark, base_dir).select("site_id", "timestamp", *KPIS), n, seed)


def kpi_threshold_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings at or beyond the warning or critical level of a KPI, one row per KPI."""
    return RP.kpi_threshold_breaches(readings(spark, base_dir))


# --- oracles ----------------------------------------------------------------------------


def _r(x: str, n: int) -> str:
    return f"round_even(({x}) * {10.0 ** n}, 0) / {10.0 ** n}"


_EL_CTE = SCORED_READINGS_CTE + "," + LABEL_DEDUP_CTE + """,
el AS (SELECT e.*, coalesce(lab_t.is_anomaly, 0) AS y FROM e LEFT JOIN lab_t
       ON lab_t.site_id = e.site_id AND lab_t."timestamp" = e."timestamp")"""

_CONF = """
SELECT {g} count(*) FILTER (WHERE {s} >= 0.65 AND y = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE {s} >= 0.65 AND y <> 1)::BIGINT AS fp,
       count(*) FILTER (WHERE {s} < 0.65 AND y = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE {s} < 0.65 AND y <> 1)::BIGINT AS tn FROM {src}"""

_CONF_RATIOS = """
SELECT {g} tp, fp, fn, tn, {p} AS precision, {rc} AS recall, {f1} AS f1, {fpr} AS fpr FROM ({inner})""".format(
    g="{g}",
    p=_r("coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0)", 4),
    rc=_r("coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0)", 4),
    f1=_r("coalesce(2.0 * (coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0)) * (coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0))"
          " / nullif(coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) + coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0), 0), 0.0)", 4),
    fpr=_r("fp::DOUBLE / (fp + tn + 1e-10)", 4),
    inner="{inner}",
)

CONFUSION_METRICS_SQL = "WITH " + _EL_CTE + _CONF_RATIOS.format(g="", inner=_CONF.format(g="", s="ensemble_score",
                                                                                          src="el"))

_CURVE_CTE = _EL_CTE + """,
pc AS (SELECT ensemble_score AS s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
       FROM el GROUP BY ensemble_score),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
               sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM pc)"""

ROC_CURVE_SQL = "WITH " + _CURVE_CTE + """
SELECT s AS threshold, fp::DOUBLE / nullif(N, 0) AS fpr, tp::DOUBLE / nullif(P, 0) AS tpr FROM cum"""

PR_CURVE_SQL = "WITH " + _CURVE_CTE + """
SELECT s AS threshold, tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(P, 0) AS recall,
       P::DOUBLE / (P + N) AS base_rate FROM cum"""

ROC_AUC_SQL = "WITH " + _CURVE_CTE + f"""
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN {_r("sum(neg * ((tp - pos) + 0.5 * pos)) / (max(P)::DOUBLE * max(N))", 4)} ELSE 0.5 END AS roc_auc
FROM cum"""

AVERAGE_PRECISION_SQL = "WITH " + _CURVE_CTE + f"""
SELECT CASE WHEN max(P) > 0 THEN {_r("sum(pos * tp::DOUBLE / (tp + fp)) / max(P)", 4)} ELSE 0.0 END
       AS average_precision FROM cum"""

_MODELS = [("seasonal", "prophet_score"), ("isolation_forest", "if_score"), ("lstm_autoencoder", "lstm_score"),
           ("ensemble", "ensemble_score")]

COMPARE_MODELS_SQL = "WITH " + _EL_CTE + """,
lm AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS model, {c} AS score, y FROM el" for m, c in _MODELS) + """),
pcm AS (SELECT model, score AS s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
        FROM lm GROUP BY model, score),
cm AS (SELECT model, s, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N FROM pcm),
ar AS (SELECT model,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN """ + _r("sum(neg * ((tp - pos) + 0.5 * pos)) / (max(P)::DOUBLE * max(N))", 4) + """ ELSE 0.5 END
           AS roc_auc,
         CASE WHEN max(P) > 0 THEN """ + _r("sum(pos * tp::DOUBLE / (tp + fp)) / max(P)", 4) + """ ELSE 0.0 END
           AS average_precision
       FROM cm GROUP BY model),
cf AS (""" + _CONF_RATIOS.format(g="model,", inner=_CONF.format(g="model,", s="score", src="lm GROUP BY model")) + """)
SELECT cf.*, ar.roc_auc, ar.average_precision FROM cf JOIN ar USING (model)"""

MODEL_GATE_SQL = "WITH " + COMPARE_MODELS_SQL[len("WITH "):].replace(
    "SELECT cf.*, ar.roc_auc, ar.average_precision FROM cf JOIN ar USING (model)",
    ", cmp AS (SELECT cf.*, ar.roc_auc, ar.average_precision FROM cf JOIN ar USING (model))") + """
SELECT model, fpr, f1, fpr > 0.10 AS fpr_alarm, NOT (fpr > 0.10) AND f1 > 0.0 AS promote FROM cmp"""

SCORE_DRIFT_SQL = "WITH " + SCORED_READINGS_CTE + """,
d AS (SELECT ensemble_score AS x, CAST("timestamp" AS DATE) AS day FROM e),
ad AS (SELECT max(day) AS a_day FROM d),
dd AS (SELECT d.x, d.day = ad.a_day AS is_a FROM d, ad WHERE d.day = ad.a_day OR d.day = ad.a_day - 1),
ed AS (SELECT list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
              AS edges, count(*) AS n_expected FROM dd WHERE NOT is_a),
na AS (SELECT count(*) FILTER (WHERE is_a) AS n_actual FROM dd),
b AS (SELECT dd.is_a, CASE WHEN dd.x >= ed.edges[1] AND dd.x <= ed.edges[-1]
        THEN least(len(list_filter(ed.edges, lambda q: q <= dd.x)) - 1, len(ed.edges) - 2) END AS bin
      FROM dd, ed),
pb AS (SELECT bin, count(*) FILTER (WHERE is_a) AS ca, count(*) FILTER (WHERE NOT is_a) AS ce
       FROM b WHERE bin IS NOT NULL GROUP BY bin),
ps AS (SELECT sum((ca::DOUBLE / n_actual - ce::DOUBLE / n_expected)
                  * ln((ca::DOUBLE / n_actual + 1e-10) / (ce::DOUBLE / n_expected + 1e-10))) AS s
       FROM pb, na, ed)
SELECT n_expected::BIGINT AS n_expected, n_actual::BIGINT AS n_actual,
       CASE WHEN n_expected >= 100 AND len(edges) >= 2 THEN coalesce(s, 0.0) ELSE 0.0 END AS psi,
       CASE WHEN n_expected >= 100 AND len(edges) >= 2 THEN coalesce(s, 0.0) ELSE 0.0 END > 0.20 AS retrain
FROM ed, na, ps"""

EPISODES_CTE = LABEL_DEDUP_CTE + """,
lr AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY "timestamp") AS rn FROM lab_t),
lg AS (SELECT *, rn - coalesce(max(CASE WHEN is_anomaly <> 1 THEN rn END) OVER (PARTITION BY site_id ORDER BY "timestamp"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak FROM lr),
runs AS (SELECT *, rn - streak AS run FROM lg WHERE is_anomaly = 1),
tc AS (SELECT site_id, run, anomaly_type, count(*) AS c FROM runs WHERE anomaly_type IS NOT NULL
       GROUP BY site_id, run, anomaly_type),
tm AS (SELECT site_id, run, anomaly_type FROM
       (SELECT *, row_number() OVER (PARTITION BY site_id, run ORDER BY c DESC, anomaly_type) AS k FROM tc) WHERE k = 1),
ep AS (SELECT g.site_id, g.start, g."end", g.n_rows, 5 * g.n_rows AS duration_min, tm.anomaly_type
       FROM (SELECT site_id, run, min("timestamp") AS start, max("timestamp") AS "end", count(*)::BIGINT AS n_rows
             FROM runs GROUP BY site_id, run) g LEFT JOIN tm USING (site_id, run))"""

ANOMALY_EPISODES_SQL = "WITH " + EPISODES_CTE + "\nSELECT * FROM ep"

EPISODE_SUMMARY_SQL = "WITH " + EPISODES_CTE + """
SELECT CASE WHEN GROUPING(anomaly_type) = 1 THEN 'ALL' ELSE anomaly_type END AS anomaly_type,
       count(*)::BIGINT AS n_episodes, avg(duration_min)::DOUBLE AS mean_duration_min,
       max(duration_min)::BIGINT AS max_duration_min
FROM ep GROUP BY ROLLUP (anomaly_type)"""

TIME_TO_DETECT_SQL = "WITH " + ALERTS_CTE + "," + EPISODES_CTE + """,
h AS (SELECT ep.site_id, ep.start, min(a."timestamp") AS first_alert FROM ep JOIN a
      ON a.site_id = ep.site_id AND a."timestamp" >= ep.start AND a."timestamp" <= ep."end" GROUP BY ep.site_id, ep.start),
j AS (SELECT ep.start, h.first_alert FROM ep LEFT JOIN h USING (site_id, start))
SELECT count(*)::BIGINT AS n_episodes, count(first_alert)::BIGINT AS n_detected,
       (count(*) - count(first_alert))::BIGINT AS n_missed,
       avg((epoch_us(first_alert) - epoch_us(start)) / 60000000.0) AS mean_minutes FROM j"""

FLEET_OVERVIEW_SQL = "WITH " + _EL_CTE + """,
latest AS (SELECT site_id, arg_max(CASE WHEN ensemble_score >= 0.65 THEN 1 ELSE 0 END, "timestamp") AS now FROM el
           GROUP BY site_id)
SELECT (SELECT count(DISTINCT site_id) FROM el)::BIGINT AS n_sites, count(*)::BIGINT AS n_readings,
       count(*) FILTER (WHERE ensemble_score >= 0.65)::BIGINT AS n_flagged,
       count(*) FILTER (WHERE ensemble_score >= 0.65)::DOUBLE / count(*) AS flagged_rate,
       count(*) FILTER (WHERE y = 1)::DOUBLE / count(*) AS label_rate,
       count(*) FILTER (WHERE ensemble_score >= 0.65)::BIGINT AS n_alerts,
       (SELECT sum(now)::DOUBLE / count(*) FROM latest) AS share_sites_alerting
FROM el"""

ANOMALY_TIMELINE_SQL = "WITH " + SCORED_READINGS_CTE + """
SELECT "timestamp", count(*)::BIGINT AS n_readings, avg(ensemble_score) AS mean_score,
       avg(CASE WHEN ensemble_score >= 0.65 THEN 1.0 ELSE 0.0 END) AS flagged_share,
       avg(CASE WHEN ensemble_score >= 0.65 THEN 1.0 ELSE 0.0 END) > 0.15 AS above_line
FROM e GROUP BY "timestamp\""""

CATEGORY_COUNTS_SQL = """
SELECT 'radio_type' AS "column", radio_type AS value, count(*)::BIGINT AS n FROM cell_sites
WHERE radio_type IS NOT NULL GROUP BY radio_type
UNION ALL
SELECT 'urban_density', urban_density, count(*)::BIGINT FROM cell_sites WHERE urban_density IS NOT NULL
GROUP BY urban_density"""

SCORE_HISTOGRAM_SQL = "WITH " + SCORED_READINGS_CTE + """,
st AS (SELECT min(ensemble_score) AS lo, max(ensemble_score) AS hi, count(*) AS total,
              (max(ensemble_score) - min(ensemble_score)) / 50.0 AS w FROM e),
bn AS (SELECT CASE WHEN w > 0 THEN least(floor((ensemble_score - lo) / w), 49) ELSE 0 END::INTEGER AS bin,
              count(*) AS n FROM e, st GROUP BY 1),
allb AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT allb.bin, lo + allb.bin * w AS lower, lo + allb.bin * w + w AS upper, coalesce(bn.n, 0)::BIGINT AS n,
       CASE WHEN w > 0 THEN coalesce(bn.n, 0) / (total * w) END AS density
FROM allb CROSS JOIN st LEFT JOIN bn USING (bin)"""

_LONG_KPIS = " UNION ALL ".join(f"SELECT '{c}' AS kpi, y, {c}::DOUBLE AS x FROM lr" for c in KPIS)

KPI_DISTRIBUTION_SQL = "WITH " + CLEAN_READINGS_CTE + "," + LABEL_DEDUP_CTE + f""",
lr AS (SELECT r.*, coalesce(lab_t.is_anomaly, 0) AS y FROM r LEFT JOIN lab_t
       ON lab_t.site_id = r.site_id AND lab_t."timestamp" = r."timestamp"),
lg AS ({_LONG_KPIS}),
pq AS (SELECT kpi, y, quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.99) AS p99 FROM lg GROUP BY kpi, y),
cl AS (SELECT lg.kpi, lg.y, least(greatest(lg.x, pq.p1), pq.p99) AS x FROM lg JOIN pq USING (kpi, y)),
st AS (SELECT kpi, y, min(x) AS lo, (max(x) - min(x)) / 50.0 AS w, count(*) AS total FROM cl GROUP BY kpi, y),
bn AS (SELECT cl.kpi, cl.y, CASE WHEN w > 0 THEN least(floor((x - lo) / w), 49) ELSE 0 END::INTEGER AS bin,
              count(*) AS n FROM cl JOIN st USING (kpi, y) GROUP BY 1, 2, 3),
allb AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT st.kpi, st.y::INTEGER AS is_anomaly, allb.bin, lo + allb.bin * w AS lower, lo + allb.bin * w + w AS upper,
       coalesce(bn.n, 0)::BIGINT AS n, CASE WHEN w > 0 THEN coalesce(bn.n, 0) / (total * w) END AS density
FROM st CROSS JOIN allb LEFT JOIN bn ON bn.kpi = st.kpi AND bn.y = st.y AND bn.bin = allb.bin"""

_NAN_KPI = {c: (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c != "connected_users" else c) for c in KPIS}

LATEST_PER_SITE_SQL = "SELECT site_id, max(\"timestamp\") AS last_timestamp, " + ", ".join(
    f"arg_max({_NAN_KPI[c]}, struct_pack(t := \"timestamp\", i := ingested_at, v := {_NAN_KPI[c]})) "
    f"FILTER (WHERE {_NAN_KPI[c]} IS NOT NULL) AS {c}" for c in KPIS
) + " FROM kpi_readings GROUP BY site_id"

def _np_quantile(q: float) -> str:
    """Quantile with NumPy's linear interpolation arithmetic, over ranked values ``x`` (0-based ``i``)."""
    pos = f"({q} * (n - 1))"
    a = f"max(CASE WHEN i = floor({pos}) THEN x END)"
    b = f"max(CASE WHEN i = ceil({pos}) THEN x END)"
    t = f"max({pos} - floor({pos}))"
    return f"CASE WHEN {t} >= 0.5 THEN {b} - ({b} - {a}) * (1.0 - {t}) ELSE {a} + ({b} - {a}) * {t} END"


LATEST_KPI_SUMMARY_SQL = "WITH lp AS (" + LATEST_PER_SITE_SQL + "),\nlg AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS kpi, {c}::DOUBLE AS x FROM lp WHERE {c} IS NOT NULL" for c in KPIS) + f"""),
rk AS (SELECT kpi, x, row_number() OVER (PARTITION BY kpi ORDER BY x) - 1 AS i, count(*) OVER (PARTITION BY kpi) AS n
       FROM lg)
SELECT kpi, count(x)::BIGINT AS count, {_r("avg(x)", 3)} AS mean, {_r("stddev_samp(x)", 3)} AS std,
       {_r("min(x)", 3)} AS min, {_r(_np_quantile(0.25), 3)} AS q25, {_r(_np_quantile(0.5), 3)} AS q50,
       {_r(_np_quantile(0.75), 3)} AS q75, {_r("max(x)", 3)} AS max
FROM rk GROUP BY kpi"""

SITE_OVERLAY_SQL = "WITH " + SCORED_READINGS_CTE + """,
busy AS (SELECT site_id FROM r GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 1)
SELECT site_id, "timestamp", rsrq_avg, rsrp_avg, throughput_mbps, latency_ms, packet_loss_pct, connected_users,
       prb_utilization, sinr_avg, prophet_score, if_score, lstm_score, ensemble_score,
       ensemble_score >= 0.65 AS flagged
FROM e WHERE site_id IN (SELECT site_id FROM busy)"""

SITE_KPI_STATS_SQL = "WITH " + SCORED_READINGS_CTE + """
SELECT site_id, avg(throughput_mbps) AS mean, min(throughput_mbps) AS min, max(throughput_mbps) AS max,
       avg(CASE WHEN ensemble_score >= 0.65 THEN 1.0 ELSE 0.0 END) AS flagged_share
FROM e GROUP BY site_id"""

HOURLY_PROFILE_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT site_id, hour("timestamp")::INTEGER AS hour, avg(throughput_mbps) AS mean_throughput_mbps,
       avg(latency_ms) AS mean_latency_ms FROM r GROUP BY 1, 2"""

WEEKLY_PROFILE_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT (isodow("timestamp") - 1)::INTEGER AS weekday, hour("timestamp")::INTEGER AS hour,
       avg(throughput_mbps) AS mean_value FROM r GROUP BY 1, 2"""

SITE_HOUR_MATRIX_SQL = "WITH " + CLEAN_READINGS_CTE + """,
ch AS (SELECT site_id FROM r GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 20),
cr AS (SELECT r.*, date_trunc('hour', "timestamp") AS hour_start FROM r WHERE site_id IN (SELECT site_id FROM ch)),
hr AS (SELECT DISTINCT hour_start FROM cr ORDER BY hour_start LIMIT 168),
ih AS (SELECT * FROM cr WHERE hour_start IN (SELECT hour_start FROM hr)),
md AS (SELECT quantile_cont(throughput_mbps, 0.5) AS med FROM ih),
mn AS (SELECT site_id, hour_start, avg(throughput_mbps) AS v FROM ih GROUP BY 1, 2)
SELECT ch.site_id, hr.hour_start, coalesce(mn.v, md.med) AS value
FROM ch CROSS JOIN hr CROSS JOIN md LEFT JOIN mn ON mn.site_id = ch.site_id AND mn.hour_start = hr.hour_start"""

_CORR_VARS = CORRELATION_KPIS + ["is_anomaly"]

KPI_CORRELATION_SQL = "WITH " + CLEAN_READINGS_CTE + "," + LABEL_DEDUP_CTE + """,
lr AS (SELECT r.*, coalesce(lab_t.is_anomaly, 0) AS is_anomaly FROM r LEFT JOIN lab_t
       ON lab_t.site_id = r.site_id AND lab_t."timestamp" = r."timestamp"),
pr AS (""" + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, covar_pop({x}::DOUBLE, {y}::DOUBLE) / "
    f"nullif(stddev_pop({x}::DOUBLE) * stddev_pop({y}::DOUBLE), 0) AS r FROM lr"
    for x in _CORR_VARS for y in _CORR_VARS) + """)
SELECT x, y, r, CASE WHEN y = 'is_anomaly' AND x <> 'is_anomaly' THEN
         row_number() OVER (PARTITION BY y = 'is_anomaly' AND x <> 'is_anomaly' ORDER BY abs(r) DESC NULLS LAST, x)
       END::INTEGER AS rank_with_label FROM pr"""

TOP_SITES_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, site_id)::INTEGER AS rank, site_id, count(*)::BIGINT AS n_readings
FROM r GROUP BY site_id ORDER BY rank LIMIT 20"""

RECENT_ALERTS_SQL = "WITH " + ALERTS_CTE + """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, site_id)::INTEGER AS rank, site_id, "timestamp", ensemble_score,
       severity, offer_id, channel FROM a ORDER BY rank LIMIT 100"""

ALERT_SUMMARY_SQL = SITE_ALERT_RECORDS_SQL.replace("WITH RECURSIVE ", "WITH RECURSIVE sar AS (WITH RECURSIVE ", 1) \
    + "), " + ZONE_ALERTS_CTE + """,
u AS (SELECT alert_id, severity, offer_id, site_id FROM sar
      UNION ALL SELECT alert_id, severity, offer_id, NULL AS site_id FROM z)
SELECT 'total' AS metric, '' AS label, count(*)::BIGINT AS value FROM u
UNION ALL SELECT 'critical', '', count(*) FILTER (WHERE severity = 'critical')::BIGINT FROM u
UNION ALL SELECT 'distinct_offers', '', count(DISTINCT offer_id)::BIGINT FROM u
UNION ALL SELECT 'distinct_sites', '', count(DISTINCT site_id)::BIGINT FROM u
UNION ALL SELECT 'severity', coalesce(severity, 'unknown'), count(*)::BIGINT FROM u GROUP BY 2"""

DAILY_ALERT_VOLUME_SQL = "WITH " + ALERTS_CTE + """
SELECT CAST("timestamp" AS DATE) AS alert_date, severity, count(*)::BIGINT AS n_alerts FROM a GROUP BY 1, 2"""

LIST_SITES_SQL = "SELECT * FROM cell_sites ORDER BY site_id LIMIT 50"

THRESHOLD_BREACHES_SQL = "WITH " + CLEAN_READINGS_CTE + """,
lg AS (
  SELECT site_id, "timestamp", 'rsrq_avg' AS kpi, rsrq_avg AS value,
         CASE WHEN rsrq_avg <= -17 THEN 'critical' WHEN rsrq_avg <= -14 THEN 'warning' END AS level FROM r
  UNION ALL SELECT site_id, "timestamp", 'rsrp_avg', rsrp_avg,
         CASE WHEN rsrp_avg <= -115 THEN 'critical' WHEN rsrp_avg <= -105 THEN 'warning' END FROM r
  UNION ALL SELECT site_id, "timestamp", 'throughput_mbps', throughput_mbps,
         CASE WHEN throughput_mbps <= 2 THEN 'critical' WHEN throughput_mbps <= 5 THEN 'warning' END FROM r
  UNION ALL SELECT site_id, "timestamp", 'latency_ms', latency_ms,
         CASE WHEN latency_ms >= 150 THEN 'critical' WHEN latency_ms >= 80 THEN 'warning' END FROM r
  UNION ALL SELECT site_id, "timestamp", 'packet_loss_pct', packet_loss_pct,
         CASE WHEN packet_loss_pct >= 5 THEN 'critical' WHEN packet_loss_pct >= 2 THEN 'warning' END FROM r
)
SELECT * FROM lg WHERE level IS NOT NULL"""

"""Detector jobs: fit, score, tune, persist and serve the three anomaly detectors.

* isolation forest on standardised KPIs (:mod:`kpiwatch.detectors.iforest`);
* seasonal forecast bands per site and KPI (:mod:`kpiwatch.detectors.seasonal`);
* linear sequence autoencoder over 12-step windows (:mod:`kpiwatch.detectors.autoencoder`).

Fitted models are parameter tables; every fit and score is a Spark job over the whole
clean table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.config import ANOMALY_THRESHOLD, KPIS
from kpiwatch.detectors import autoencoder as AE
from kpiwatch.detectors import fitted_forest as FF
from kpiwatch.detectors import iforest as IF
from kpiwatch.detectors import seasonal as SE
from kpiwatch.functions.numeric import clip, rint
from kpiwatch.operators import alerts as A
from kpiwatch.operators import evaluation as EV
from kpiwatch.operators import features as FE
from kpiwatch.operators.enrich import join_labels
from kpiwatch.operators.scoring import ensemble, forest_batch_score, forest_online_score
from kpiwatch.operators.sequence import in_order, sequence, with_streak
from kpiwatch.plans.common import raw, readings, tier_rules
from kpiwatch.plans.quality import CLEAN_READINGS_CTE
from kpiwatch.sources.tables import new_run_dir, write_table, written

KEY = ["site_id", "timestamp"]


def _written_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings, written once for a job that reads them several times."""
    return written(readings(spark, base_dir).select(*KEY, *KPIS), "clean-readings")


# --- closed-form stand-ins ------------------------------------------------------------------

def _standin_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir)
    e = (F.lit(0.30) * clip((F.lit(-7.0) - F.col("rsrq_avg")) / F.lit(10.0), 0.0, 1.0)
         + F.lit(0.35) * clip((F.col("latency_ms") - F.lit(20.0)) / F.lit(300.0), 0.0, 1.0)
         + F.lit(0.35) * clip(F.col("packet_loss_pct") / F.lit(10.0), 0.0, 1.0))
    return r.select(*KEY, (F.lit(0.2) - e).alias("raw"))


def iforest_batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch forest scores relative to the batch's most outlying raw decision (closed-form decisions)."""
    return forest_batch_score(_standin_raw(spark, base_dir)).select(*KEY, "raw", "if_score")


def iforest_online_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-event forest scores, confidences and flags (closed-form decisions)."""
    return _standin_raw(spark, base_dir).select(*KEY, *[v.alias(k) for k, v in forest_online_score(F.col("raw")).items()])


def seasonal_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst KPI band score per reading against hourly bands (mean +- 2 deviations per site and hour)."""
    return SE.band_score(SE.hourly_bands(_seasonal_input(spark, base_dir)))


# --- isolation forest ---------------------------------------------------------------------

def _scaled_training(r: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    # The readings feed the scaler, the tree pool, the offset quantile and the scoring pass.
    lab = written(join_labels(r, labels).select(*KEY, *IF.FOREST_FEATURES, "is_anomaly"), "labelled-readings")
    params = FE.standardize_params(lab, IF.FOREST_FEATURES)
    params = r.sparkSession.createDataFrame(params.collect(), params.schema)
    return FE.apply_standardize(lab, params, IF.FOREST_FEATURES), params


def fit_forest_model(r: DataFrame, labels: DataFrame, trees: int = 200, contamination: float = 0.05) -> tuple[IF.ForestModel, DataFrame]:
    """A forest fitted on the readings that are labelled normal, and the parameters that scale its features."""
    scaled, params = _scaled_training(r, labels)
    return IF.fit_forest(scaled.filter(F.col("is_anomaly") == 0), IF.FOREST_FEATURES, trees=trees, contamination=contamination), params


def iforest_fit_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw forest decision for every reading (negative means outlier), forest fitted on normal rows."""
    scaled, _ = _scaled_training(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))
    model = IF.fit_forest(scaled.filter(F.col("is_anomaly") == 0), IF.FOREST_FEATURES, contamination=None)
    return IF.with_decision(model, scaled, [F.col(c) for c in IF.FOREST_FEATURES], KEY)


def iforest_rolling_score(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every reading's eleven forest features, rolling ones included, and its decision value.

    The forest is fitted on the readings that aren't labelled anomalous, and saved to ``folder``
    (without it, to the shared working folder) with its scaler and feature list.
    """
    features = FE.forest_features(readings(spark, base_dir))
    forest, scored = FF.fit_and_score(join_labels(features, raw(spark, base_dir, "kpi_labels")), FE.FOREST_ROLLING_FEATURES)
    FF.save(spark, forest, folder or new_run_dir(spark, "rolling-forest"))
    return scored


def iforest_tune(spark: SparkSession, base_dir: str, contaminations=(0.01, 0.03, 0.05, 0.08, 0.10, 0.15),
                 tree_counts=(100, 200, 300, 400)) -> DataFrame:
    """In-sample F1 at 0.65 for each (contamination, trees) candidate from one 400-tree fit, best first.

    Contamination only moves the offset, and a smaller forest is a prefix of the larger one,
    so all candidates are scored from a single fit and a single walk through the trees, and
    counted in one pass over these scores.
    """
    scaled, _ = _scaled_training(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))
    model = IF.fit_forest(scaled.filter(F.col("is_anomaly") == 0), IF.FOREST_FEATURES, trees=max(tree_counts), contamination=None)
    columns = [f"s{trees}" for trees in tree_counts]
    scores = IF.prefix_path_column(model, [F.col(c) for c in IF.FOREST_FEATURES], list(tree_counts))
    s = written(scaled.select("is_anomaly", scores.alias("_s")).select(
        "is_anomaly", *[F.col("_s")[i].alias(c) for i, c in enumerate(columns)]), "candidate-scores")
    offsets = s.filter(F.col("is_anomaly") == 0).agg(
        *[F.percentile_approx(c, list(contaminations), 100_000).alias(c) for c in columns]).first()
    lowest = s.agg(*[F.min(c).alias(c) for c in columns]).first()
    positive, counts = F.col("is_anomaly") == 1, []
    for trees, column in zip(tree_counts, columns):
        for contamination, offset in zip(contaminations, offsets[column]):
            m = lowest[column] - offset
            score = rint(clip((-(F.col(column) - F.lit(offset)) - F.lit(m)) / F.lit(-m + 1e-6), 0.0, 1.0), 4)
            flagged = score >= F.lit(ANOMALY_THRESHOLD)
            counts.append(F.struct(F.lit(trees).alias("trees"), F.lit(float(contamination)).alias("contamination"), *[
                F.count_if(test).alias(name) for name, test in (("tp", flagged & positive), ("fp", flagged & ~positive),
                                                                ("fn", ~flagged & positive), ("tn", ~flagged & ~positive))]))
    out = EV.rates(s.agg(F.array(*counts).alias("_c")).select(F.inline("_c")), ["trees", "contamination"])
    w = Window.orderBy(F.col("f1").desc(), F.col("trees"), F.col("contamination"))
    return out.withColumn("rank", F.row_number().over(w)).select(
        "rank", "trees", "contamination", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr")


# --- seasonal forecast --------------------------------------------------------------------

def seasonal_fit_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and KPI: trend with daily and weekly seasonality, forecast with a 95% band at each reading."""
    r = _seasonal_input(spark, base_dir)
    coef = SE.fit_seasonal(r)
    return SE.forecast(r, coef)


def seasonal_model_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst KPI band score per reading against the fitted seasonal forecast."""
    r = _seasonal_input(spark, base_dir)
    return SE.forecast_score(r, SE.fit_seasonal(r))


def _seasonal_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings of the modelled KPIs, materialized once: the origins, the fit and the
    forecast all read them."""
    return written(readings(spark, base_dir).select("site_id", "timestamp", *SE.SEASONAL_KPIS), "seasonal-readings")


# --- sequence autoencoder -----------------------------------------------------------------

def _ordered_readings(r: DataFrame, labels: DataFrame) -> tuple[DataFrame, AE.Scaler]:
    """Labelled readings in time order with the eleven before each day, and what standardises their KPIs."""
    seq = sequence(join_labels(r, labels).select(*KEY, *KPIS, "is_anomaly"), ["site_id"], ["timestamp"])
    params = {r.feature: (r.mu, r.sd) for r in FE.standardize_params(seq.rows, KPIS).collect()}
    return in_order(seq, 11), params


def sequence_autoencoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconstruction error of every window under a linear autoencoder fitted on normal windows."""
    return _window_errors(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))


def _window_errors(r: DataFrame, labels: DataFrame) -> DataFrame:
    ordered, scaler = _ordered_readings(r, labels)
    return AE.reconstruction_error(ordered, scaler, *AE.fit_linear_autoencoder(ordered, scaler))


def reconstruction_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows scored by error against three times the 95th percentile of training (normal) errors."""
    err = written(sequence_autoencoder(spark, base_dir), "window-errors")
    return AE.reconstruction_score(err, err.filter("normal")).select(*KEY, "error", "threshold", "lstm_score")


# --- feature importance ---------------------------------------------------------------------

def feature_importance(spark: SparkSession, base_dir: str, top: int = 25) -> DataFrame:
    """Random-forest importances of the numeric features against the label; the top 25."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    from kpiwatch.plans.features import build_feature_matrix

    fm = build_feature_matrix(spark, base_dir)
    skip = {"is_anomaly", "latitude", "longitude"}
    numeric = [f.name for f in fm.schema.fields
               if f.dataType.typeName() in ("double", "integer", "long") and f.name not in skip]
    data = fm.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
                     F.col("is_anomaly").cast("double").alias("label"))
    data = written(data, "numeric-features")  # the fit reads its rows several times
    vec = VectorAssembler(inputCols=numeric, outputCol="features").transform(data)
    rf = RandomForestClassifier(numTrees=50, maxDepth=6, seed=42, labelCol="label").fit(vec)
    imp = rf.featureImportances.toArray().tolist()
    rows = sorted(zip(numeric, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


# --- training, persistence and batch scoring -------------------------------------------------

def train_models(spark: SparkSession, base_dir: str, out_dir: str, trees: int = 200) -> dict[str, str]:
    """Fit the three detectors and save them, with scalers, features and thresholds, as tables."""
    r, labels = _written_readings(spark, base_dir), raw(spark, base_dir, "kpi_labels")
    paths = {k: os.path.join(out_dir, k) for k in ("seasonal_coefficients", "autoencoder")}
    paths |= FF.save(spark, FF.fit(join_labels(r, labels), IF.FOREST_FEATURES, trees=trees), out_dir)
    write_table(SE.fit_seasonal(r), paths["seasonal_coefficients"])
    ordered, scaler = _ordered_readings(r, labels)
    mean, pc = AE.fit_linear_autoencoder(ordered, scaler)
    err = AE.reconstruction_error(ordered, scaler, mean, pc).filter("normal")
    theta = err.agg(F.percentile_approx("error", 0.95, 100_000)).collect()[0][0]
    ae_rows = [(i, float(mean[i]), [float(v) for v in pc[i]], float(theta)) for i in range(len(mean))]
    write_table(spark.createDataFrame(ae_rows, "dim int, mean double, pc array<double>, threshold double"),
                paths["autoencoder"])
    return paths


def train_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the detectors; one row per saved parameter table with its row count."""
    paths = train_models(spark, base_dir, new_run_dir(spark, "models"))
    rows = [(k, p, spark.read.parquet(p).count()) for k, p in paths.items()]
    return spark.createDataFrame(rows, "table string, path string, n_rows long")


def model_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save a fitted forest with its scaler, features and threshold, load it, and count readings whose scores differ."""
    labelled = join_labels(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))
    forest, folder = FF.fit(labelled, IF.FOREST_FEATURES, trees=50), new_run_dir(spark, "model-tables")
    FF.save(spark, forest, folder)
    loaded = FF.load(spark, folder)
    both = labelled.select(forest.decision().alias("fitted"), loaded.decision().alias("loaded"))
    return both.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("fitted") != F.col("loaded")).alias("n_mismatch"),
                    F.lit(loaded.model.n_trees).alias("n_trees"), F.lit(loaded.model.offset).alias("offset"),
                    F.lit(loaded.threshold).alias("threshold"))


def score_all(spark: SparkSession, base_dir: str, trees: int = 200) -> DataFrame:
    """Every clean reading scored by the three fitted detectors and the ensemble."""
    r, labels = _written_readings(spark, base_dir), raw(spark, base_dir, "kpi_labels")
    _, decided = FF.fit_and_score(join_labels(FE.forest_features(r), labels), FE.FOREST_ROLLING_FEATURES, trees=trees)
    forest = forest_batch_score(decided.select(*KEY, "raw")).select(*KEY, "if_score")
    seasonal = SE.forecast_score(r, SE.fit_seasonal(r))
    err = written(_window_errors(r, labels), "window-errors")
    lstm = AE.reconstruction_score(err, err.filter("normal")).select(*KEY, "lstm_score")
    base = r.select(*KEY)
    merged = base.join(seasonal, on=KEY, how="left").join(forest, on=KEY, how="left").join(lstm, on=KEY, how="left")
    merged = merged.fillna(0.0, subset=["prophet_score", "if_score", "lstm_score"])
    return ensemble(merged)


def score_readings_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every reading from the fitted detectors and their ensemble; scores and alerts are written."""
    scores = score_all(spark, base_dir)
    out = new_run_dir(spark, "batch-scores")
    scores = written(scores, "scores")
    write_table(scores.withColumn("score_date", F.to_date("timestamp")), os.path.join(out, "scores"),
                partition_by=["score_date"])
    write_table(A.generate_alerts(scores, tier_rules(spark, base_dir)), os.path.join(out, "alerts"))
    return scores


FITTED_SCORES = [("seasonal", "prophet_score"), ("isolation_forest", "if_score"), ("sequence", "lstm_score"), ("ensemble", "ensemble_score")]


def detector_quality(spark: SparkSession, base_dir: str, folder: str | None = None, run: str | None = None) -> DataFrame:
    """How well the fitted detectors and their ensemble find the readings that reviewers called anomalous.

    The metrics are added to the table ``model_metrics`` in ``folder`` (without it, in the shared
    working folder) under the name ``run``; a run of the same name is replaced.
    """
    labelled = written(join_labels(score_all(spark, base_dir), raw(spark, base_dir, "kpi_labels")), "labelled-scores")
    positives = F.col("tp") + F.col("fn")
    quality = EV.compare_models(labelled, models=FITTED_SCORES).select(
        "model", (positives + F.col("fp") + F.col("tn")).alias("n_rows"), positives.alias("n_anomalous"),
        "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr", "roc_auc", "average_precision")
    path = os.path.join(folder or new_run_dir(spark, "quality"), "model_metrics", f"run={run or uuid.uuid4().hex}")
    write_table(quality, path)
    return spark.read.schema(quality.schema).parquet(path)


# --- serving --------------------------------------------------------------------------------

def detect_readings(spark: SparkSession, base_dir: str, warmup: int = 1) -> DataFrame:
    """The detection service's result per reading: buffer features, forest score, streak, tier, offer, cell."""
    rules = tier_rules(spark, base_dir)
    r = _written_readings(spark, base_dir)
    model, params = fit_forest_model(r, raw(spark, base_dir, "kpi_labels"))
    feats = FE.apply_standardize(FE.buffer_features(r), params, IF.FOREST_FEATURES)
    raw_dec = IF.score_column(model, [F.col(c) for c in IF.FOREST_FEATURES])
    scored = feats.select(*KEY, raw_dec.alias("raw")).select(*KEY, *[v.alias(k) for k, v in forest_online_score(F.col("raw")).items()])
    streak = with_streak(scored, ["site_id"], ["timestamp"], F.col("is_anomaly") == 1)
    s = F.col("anomaly_score")
    sites = raw(spark, base_dir, "cell_sites").select("site_id", F.col("h3_r8").alias("h3_cell"))
    return streak.join(sites, on="site_id", how="left").select(
        *KEY, "anomaly_score", "is_anomaly", rules.tier(s).alias("severity"),
        F.when(F.col("streak") >= 3, rules.offer_id(s)).alias("offer_id"), "confidence", "streak", "h3_cell",
        F.current_timestamp().alias("scored_at"))


def stream_online_scoring(spark: SparkSession, base_dir: str, warmup: int = 3) -> DataFrame:
    """Streamed events scored by the fitted forest over their buffer, zero until the warm-up is reached."""
    from kpiwatch.plans.events import _run_append, _source
    from kpiwatch.sources.events import decode_events
    from kpiwatch.streaming import online as S

    model, params = fit_forest_model(readings(spark, base_dir), raw(spark, base_dir, "kpi_labels"))
    decoded = decode_events(S.event_stream(spark, _source(spark, base_dir)))
    feats = S.buffer_features_stream(decoded)
    scaled = FE.apply_standardize(feats, params, IF.FOREST_FEATURES)
    raw_dec = IF.score_column(model, [F.col(c) for c in IF.FOREST_FEATURES])
    ready = F.col("buffer_length") >= warmup
    scored = scaled.withColumn("raw", raw_dec).select(
        "site_id", "timestamp", "kafka_partition", "kafka_offset", "buffer_length",
        F.when(ready, rint(clip(-F.col("raw") / F.lit(0.5), 0.0, 1.0), 4)).otherwise(F.lit(0.0)).alias("anomaly_score"),
        F.when(ready & (clip(-F.col("raw") / F.lit(0.5), 0.0, 1.0) >= ANOMALY_THRESHOLD), 1).otherwise(0)
        .alias("is_anomaly"),
        F.current_timestamp().alias("scored_at"))
    return _run_append(spark, scored, "online-scoring")


# --- oracles ----------------------------------------------------------------------------

_E_SQL = """(0.30 * least(greatest((-7.0 - rsrq_avg) / 10.0, 0.0), 1.0)
             + 0.35 * least(greatest((latency_ms - 20.0) / 300.0, 0.0), 1.0)
             + 0.35 * least(greatest(packet_loss_pct / 10.0, 0.0), 1.0))"""

FOREST_BATCH_SCORE_SQL = "WITH " + CLEAN_READINGS_CTE + f""",
rw AS (SELECT site_id, "timestamp", 0.2 - {_E_SQL} AS raw FROM r),
mn AS (SELECT min(raw) AS m FROM rw)
SELECT site_id, "timestamp", raw,
       round_even(least(greatest((-raw - m) / (-m + 1e-6), 0.0), 1.0) * 10000.0, 0) / 10000.0 AS if_score
FROM rw, mn"""

FOREST_ONLINE_SCORE_SQL = "WITH " + CLEAN_READINGS_CTE + f""",
rw AS (SELECT site_id, "timestamp", 0.2 - {_E_SQL} AS raw FROM r)
SELECT site_id, "timestamp",
       round_even(least(greatest(-raw / 0.5, 0.0), 1.0) * 10000.0, 0) / 10000.0 AS anomaly_score,
       round_even(least(greatest(abs(raw) / 0.3, 0.0), 1.0) * 1000.0, 0) / 1000.0 AS confidence,
       CASE WHEN least(greatest(-raw / 0.5, 0.0), 1.0) >= 0.65 THEN 1 ELSE 0 END::INTEGER AS is_anomaly
FROM rw"""

_BAND_KPIS = SE.SEASONAL_KPIS

HOURLY_BAND_SCORE_SQL = "WITH " + CLEAN_READINGS_CTE + """,
lg AS (""" + " UNION ALL ".join(
    f"SELECT site_id, \"timestamp\", '{k}' AS kpi, {k}::DOUBLE AS y, hour(\"timestamp\") AS h FROM r" for k in _BAND_KPIS
) + """),
st AS (SELECT site_id, kpi, h, avg(y) AS m, stddev_pop(y) AS s FROM lg GROUP BY 1, 2, 3),
b AS (SELECT lg.site_id, lg."timestamp", lg.y, st.m - 2.0 * st.s AS lo, st.m + 2.0 * st.s AS hi
      FROM lg JOIN st USING (site_id, kpi, h)),
sc AS (SELECT site_id, "timestamp",
         1.0 / (1.0 + exp(-3.0 * ((CASE WHEN y < lo THEN lo - y WHEN y > hi THEN y - hi ELSE 0.0 END)
                                  / greatest(hi - lo, 1e-6) - 0.5))) AS s FROM b)
SELECT site_id, "timestamp", max(s) AS prophet_score FROM sc GROUP BY 1, 2"""

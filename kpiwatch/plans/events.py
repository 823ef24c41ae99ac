"""KPI topic jobs: decoding, replay publishing, and the streaming online path.

The streaming jobs read the topic table as a file stream, run with an ``availableNow``
trigger to the end of the available input, and return the table their sink wrote, so a
caller sees the final result of the stream. Each run gets a fresh folder (sink and
checkpoint) under the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.config import ALERT_TOPIC, KPIS, MARKETING_TOPIC
from kpiwatch.plans.alerting import SITE_ALERT_RECORDS_SQL, ZONE_ALERTS_CTE, site_alert_records, zone_alert_records
from kpiwatch.plans.common import prepare, raw, readings
from kpiwatch.operators.sequence import POS, sequence, with_positions
from kpiwatch.sources.events import decode_events, encode_readings
from kpiwatch.sources.tables import new_run_dir, table_path
from kpiwatch.streaming import online as S
from kpiwatch.streaming import site_tables as ST


def decode_kpi_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of every decodable topic message, repeats included."""
    return decode_events(raw(spark, base_dir, "kpi_events"))


def publish_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings as topic messages keyed by site, numbered in time order per site."""
    r = readings(spark, base_dir)
    seq = sequence(r.select("site_id", "timestamp", *KPIS), ["site_id"], ["timestamp"])
    pos = with_positions(seq)
    return pos.select(F.col("site_id").alias("msg_key"), "timestamp", F.col(POS).alias("seq"),
                      encode_readings(pos).alias("payload"))


def send_readings(spark: SparkSession, base_dir: str, sink_dir: str) -> str:
    """Write the replay messages to the topic sink, partitioned by key and ordered by time per key."""
    msgs = publish_readings(spark, base_dir)
    out = os.path.join(sink_dir, "network-kpis")
    msgs.repartition("msg_key").sortWithinPartitions("msg_key", "timestamp").select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value"), "seq").write.mode("overwrite").parquet(out)
    return out


def _source(spark: SparkSession, base_dir: str) -> str:
    prepare(spark)
    return table_path(base_dir, "kpi_events")


def _run_append(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    """Run a stream to the end of its input into a Parquet sink and read the sink back."""
    run = new_run_dir(spark, purpose)
    out = os.path.join(run, "out")
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(run, "_checkpoint"))
         .outputMode("append").trigger(availableNow=True).start())
    S.run_until_done(q)
    return spark.read.schema(stream.schema).parquet(out)


def _run_complete(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    """Run an aggregating stream in complete mode; each trigger replaces the result table."""
    run = new_run_dir(spark, purpose)
    out = os.path.join(run, "out")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (stream.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", os.path.join(run, "_checkpoint")).trigger(availableNow=True).start())
    S.run_until_done(q)
    return spark.read.schema(stream.schema).parquet(out)


def stream_kpi_events_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings table the stream builds: first delivery of each (site, time), restart-safe."""
    run = new_run_dir(spark, "first-deliveries")
    paths = S.stream_first_deliveries(spark, _source(spark, base_dir), run)
    return S.first_deliveries(spark, paths["readings"]).select(
        "site_id", "timestamp", *KPIS, "published_at", "kafka_partition", "kafka_offset", "received_at")


def stream_buffer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving features of every streamed event over its site's last twelve events."""
    decoded = decode_events(S.event_stream(spark, _source(spark, base_dir)))
    return _run_append(spark, S.buffer_features_stream(decoded), "buffer-features")


def stream_anomaly_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive flagged events per site across micro-batches, with offers from the third one."""
    decoded = decode_events(S.event_stream(spark, _source(spark, base_dir)))
    return _run_append(spark, S.streak_stream(decoded), "streaks")


def stream_offer_triggers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing trigger records of every flagged streamed event; also delivered to both topics."""
    decoded = decode_events(S.event_stream(spark, _source(spark, base_dir)))
    triggers = S.offer_triggers(decoded)
    run = new_run_dir(spark, "offer-triggers")
    out = os.path.join(run, "triggers")
    topics = os.path.join(run, "topics")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
        routed = batch.select(F.explode(F.array(F.lit(ALERT_TOPIC), F.lit(MARKETING_TOPIC))).alias("topic"),
                              F.col("site_id").alias("key"), F.to_json(F.struct(*batch.columns)).alias("value"))
        routed.write.mode("overwrite").partitionBy("topic").parquet(os.path.join(topics, f"batch={batch_id}"))

    q = (triggers.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(run, "_checkpoint"))
         .trigger(availableNow=True).start())
    S.run_until_done(q)
    return spark.read.schema(triggers.schema).parquet(out).drop("batch")


def stream_alert_cooldown(spark: SparkSession, base_dir: str, hours: float = 24.0,
                          lateness_hours: float | None = None) -> DataFrame:
    """Site alerts of the stream that survive the 24-hour per-site cooldown.

    The stream writes a change log (keeps and retractions per micro-batch); the table of
    kept alerts is the last change of each alert. Late alerts are placed however late they are,
    unless ``lateness_hours`` says from when on they are final.
    """
    decoded = decode_events(S.event_stream(spark, _source(spark, base_dir)))
    run = new_run_dir(spark, "cooldown")
    out = os.path.join(run, "changes")
    changes = S.cooldown_changes(decoded, hours, lateness_hours)
    S.run_until_done(S.write_changes(changes, out, os.path.join(run, "_checkpoint")))
    return S.settled_alerts(spark.read.parquet(out))


def stream_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of processed messages, errors, anomalies by tier and triggers by tier."""
    rows = S.counter_rows(S.event_stream(spark, _source(spark, base_dir)))
    agg = rows.groupBy("metric", "label").agg(F.count(F.lit(1)).alias("value"))
    return _run_complete(spark, agg, "counters")


def stream_anomaly_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged events per five-minute event-time window and severity, per second; of repeats, the first to arrive counts."""
    run = new_run_dir(spark, "anomaly-rate")
    ST.run_batches(S.event_stream(spark, _source(spark, base_dir)), run, ST.count_anomalies(run))
    return ST.current(spark, run, "rates", ST.RATES)


def alert_routes(site_alerts: DataFrame, zone_alerts: DataFrame) -> DataFrame:
    """One row per (alert, topic): site alerts to the alert and marketing topics, zone alerts to alerts only."""
    site = site_alerts.select(
        F.concat(F.lit("ALERT_"), F.col("site_id"), F.lit("_"),
                 F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)).cast("long").cast("string")).alias("alert_id"),
        F.lit("site").alias("kind"), F.col("site_id").alias("msg_key"),
        F.array(F.lit(ALERT_TOPIC), F.lit(MARKETING_TOPIC)).alias("_topics"))
    zone = zone_alerts.select("alert_id", F.lit("zone").alias("kind"), F.col("h3_zone").alias("msg_key"),
                              F.array(F.lit(ALERT_TOPIC)).alias("_topics"))
    return site.unionByName(zone).select(F.explode("_topics").alias("topic"), "alert_id", "kind", "msg_key")


def fan_out_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert records routed to their topics: streamed site alerts and zone alerts."""
    return alert_routes(stream_alert_cooldown(spark, base_dir), zone_alert_records(spark, base_dir))


def deliver_routes(routes: DataFrame, sink_dir: str) -> None:
    """Write routed alerts to per-topic sinks keyed by ``msg_key``."""
    routes.select("topic", F.col("msg_key").alias("key"), F.col("alert_id").alias("value"), "kind").write.mode(
        "overwrite").partitionBy("topic").parquet(sink_dir)


LOG_COLUMNS = ["alert_id", "alert_type", "site_id", "h3_zone", "timestamp", "anomaly_score", "avg_anomaly_score",
               "affected_sites", "n_affected_sites", "severity", "offer_id", "offer_name", "channel", "published_at"]


def alert_log_records(site_records: DataFrame, zone_records: DataFrame) -> DataFrame:
    """Site and zone alert records under the union of their columns."""
    return site_records.unionByName(zone_records.withColumn("published_at", F.current_timestamp()),
                                    allowMissingColumns=True).select(*LOG_COLUMNS)


def append_alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert log rows: site and zone alert records with the union of their columns."""
    return alert_log_records(site_alert_records(spark, base_dir), zone_alert_records(spark, base_dir))


def append_to_alert_log(records: DataFrame, log_path: str) -> None:
    """Append records whose ``alert_id`` is not yet in the log, so a rerun adds nothing twice."""
    spark = records.sparkSession
    try:
        existing = spark.read.parquet(log_path).select("alert_id")
        records = records.join(existing, on="alert_id", how="left_anti")
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    records.write.mode("append").parquet(log_path)


# --- oracles ----------------------------------------------------------------------------

_TS_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _ts(field: str) -> str:
    x = f"json_extract_string(payload, '$.{field}')"
    return f"CASE WHEN regexp_full_match({x}, '{_TS_RE}') THEN TRY_CAST(replace({x}, ' ', 'T') AS TIMESTAMPTZ) END"


_KPI_SQL = ", ".join(
    (f"CAST(trunc(coalesce(TRY_CAST(json_extract_string(payload, '$.{k}') AS DOUBLE), 0.0)) AS BIGINT) AS {k}"
     if k == "connected_users" else
     f"coalesce(TRY_CAST(json_extract_string(payload, '$.{k}') AS DOUBLE), 0.0) AS {k}")
    for k in KPIS
)

DECODED_CTE = f"""
msgs AS (
  SELECT *, json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS is_obj
  FROM kpi_events
),
parsed AS (
  SELECT kafka_partition, kafka_offset,
         coalesce(json_extract_string(payload, '$.site_id'), 'unknown') AS site_id,
         {_ts('timestamp')} AS "timestamp", {_KPI_SQL}, {_ts('published_at')} AS published_at, received_at
  FROM msgs WHERE is_obj
),
d AS (SELECT * FROM parsed WHERE "timestamp" IS NOT NULL)"""

DECODED_EVENTS_SQL = "WITH " + DECODED_CTE + "\nSELECT * FROM d"

FIRST_DELIVERIES_SQL = "WITH " + DECODED_CTE + """,
f AS (SELECT *, row_number() OVER (PARTITION BY site_id, "timestamp"
                                   ORDER BY received_at, kafka_partition, kafka_offset) AS k FROM d)
SELECT site_id, "timestamp", """ + ", ".join(KPIS) + """, published_at, kafka_partition, kafka_offset, received_at
FROM f WHERE k = 1"""

_W_ARR = "PARTITION BY site_id ORDER BY received_at, kafka_partition, kafka_offset"

BUFFER_FEATURES_SQL = "WITH " + DECODED_CTE + f"""
SELECT site_id, "timestamp", kafka_partition, kafka_offset,
       least(row_number() OVER ({_W_ARR}), 12)::INTEGER AS buffer_length, """ + ", ".join(
    f"{k}::DOUBLE AS {k}, avg({k}::DOUBLE) OVER ({_W_ARR} ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS {k}_rmean_30, "
    f"coalesce(stddev_pop({k}::DOUBLE) OVER ({_W_ARR} ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), 0.0) AS {k}_rstd_30, "
    f"coalesce({k}::DOUBLE - lag({k}::DOUBLE) OVER ({_W_ARR}), 0.0) AS {k}_diff_1"
    for k in KPIS
) + " FROM d"

_SCORE_SQL = """least(greatest(0.30 * least(greatest((-7.0 - rsrq_avg) / 10.0, 0.0), 1.0)
               + 0.35 * least(greatest((latency_ms - 20.0) / 300.0, 0.0), 1.0)
               + 0.35 * least(greatest(packet_loss_pct / 10.0, 0.0), 1.0), 0.0), 1.0)"""

SCORED_EVENTS_CTE = DECODED_CTE + f""",
sc AS (SELECT d.*, {_SCORE_SQL} AS score FROM d),
sf AS (SELECT sc.*, CASE WHEN score >= 0.65 THEN 1 ELSE 0 END AS is_anomaly,
              CASE WHEN score >= 0.85 THEN 'critical' WHEN score >= 0.65 THEN 'severe' WHEN score >= 0.40 THEN 'moderate'
                   WHEN score >= 0.20 THEN 'mild' ELSE 'normal' END AS tier FROM sc)"""

EVENT_STREAKS_SQL = "WITH " + SCORED_EVENTS_CTE + f""",
rn AS (SELECT sf.*, row_number() OVER ({_W_ARR}) AS n FROM sf),
st AS (SELECT rn.*, CASE WHEN is_anomaly = 1 THEN n - coalesce(max(CASE WHEN is_anomaly = 0 THEN n END)
              OVER ({_W_ARR} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) ELSE 0 END AS streak FROM rn)
SELECT kafka_partition, kafka_offset, site_id, "timestamp", score, is_anomaly::INTEGER AS is_anomaly,
       streak::INTEGER AS streak, (5 * streak)::INTEGER AS duration_min,
       CASE WHEN streak >= 3 THEN CASE WHEN score >= 0.85 THEN 'week_free' WHEN score >= 0.65 THEN 'day_pass'
            WHEN score >= 0.40 THEN 'data_5gb' WHEN score >= 0.20 THEN 'data_1gb' END END AS offer_id
FROM st"""

OFFER_TRIGGERS_SQL = "WITH " + SCORED_EVENTS_CTE + """
SELECT kafka_partition, kafka_offset, site_id, "timestamp", score,
       CASE WHEN score >= 0.85 THEN 'week_free' WHEN score >= 0.65 THEN 'day_pass' WHEN score >= 0.40 THEN 'data_5gb'
            ELSE 'data_1gb' END AS offer_id,
       CASE WHEN score >= 0.85 THEN 'critical' WHEN score >= 0.65 THEN 'severe' WHEN score >= 0.40 THEN 'moderate'
            ELSE 'mild' END AS tier,
       CASE WHEN score >= 0.85 THEN '1 week free service' WHEN score >= 0.65 THEN 'Free day pass'
            WHEN score >= 0.40 THEN '5GB bonus data + apology' ELSE '1GB bonus data' END AS message,
       current_timestamp AS triggered_at
FROM sf WHERE is_anomaly = 1"""

EVENT_COOLDOWN_SQL = "WITH RECURSIVE " + SCORED_EVENTS_CTE + """,
fa AS (SELECT * FROM (SELECT sf.*, row_number() OVER (PARTITION BY site_id, "timestamp"
                      ORDER BY received_at, kafka_partition, kafka_offset) AS k FROM sf WHERE is_anomaly = 1) WHERE k = 1),
nx AS (SELECT a.site_id, a."timestamp", (SELECT min(b."timestamp") FROM fa b WHERE b.site_id = a.site_id
         AND b."timestamp" >= a."timestamp" + INTERVAL 24 HOUR) AS nxt FROM fa a),
chain AS (
  SELECT site_id, min("timestamp") AS "timestamp" FROM fa GROUP BY site_id
  UNION ALL
  SELECT nx.site_id, nx.nxt FROM chain JOIN nx ON nx.site_id = chain.site_id AND nx."timestamp" = chain."timestamp"
  WHERE nx.nxt IS NOT NULL
)
SELECT fa.site_id, fa."timestamp", fa.score, fa.tier AS severity
FROM fa JOIN (SELECT DISTINCT site_id, "timestamp" FROM chain) c USING (site_id, "timestamp")"""

STREAM_COUNTERS_SQL = "WITH " + SCORED_EVENTS_CTE + """
SELECT 'processed' AS metric, '' AS label, count(*)::BIGINT AS value FROM kpi_events
UNION ALL SELECT 'errors', '', ((SELECT count(*) FROM kpi_events) - (SELECT count(*) FROM d))::BIGINT
UNION ALL SELECT 'anomalies', tier, count(*)::BIGINT FROM sf WHERE is_anomaly = 1 GROUP BY tier
UNION ALL SELECT 'triggers', CASE WHEN tier = 'normal' THEN 'mild' ELSE tier END, count(*)::BIGINT FROM sf
  WHERE is_anomaly = 1 GROUP BY 2"""

ANOMALY_RATE_SQL = "WITH " + SCORED_EVENTS_CTE + """,
fa AS (SELECT * FROM (SELECT sf.*, row_number() OVER (PARTITION BY site_id, "timestamp"
                      ORDER BY received_at, kafka_partition, kafka_offset) AS k FROM sf) WHERE k = 1 AND is_anomaly = 1)
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end, tier AS severity,
       count(*)::BIGINT AS n_anomalies, count(*) / 300.0 AS rate_per_s
FROM fa GROUP BY 1, 2, 3"""

ALERT_ROUTES_SQL = "WITH RECURSIVE zq AS (WITH " + ZONE_ALERTS_CTE + "\nSELECT * FROM z), sq AS (" + \
    EVENT_COOLDOWN_SQL + """)
SELECT t.topic, 'ALERT_' || sq.site_id || '_' || CAST(floor(epoch_us(sq."timestamp") / 1000000) AS BIGINT) AS alert_id,
       'site' AS kind, sq.site_id AS msg_key
FROM sq CROSS JOIN (VALUES ('anomaly-alerts'), ('marketing-triggers')) t(topic)
UNION ALL
SELECT 'anomaly-alerts', alert_id, 'zone', h3_zone FROM zq"""

ALERT_LOG_SQL = "WITH RECURSIVE sr AS (" + SITE_ALERT_RECORDS_SQL + "), zr AS (WITH " + ZONE_ALERTS_CTE + """
SELECT * FROM z)
SELECT alert_id, NULL::VARCHAR AS alert_type, site_id, NULL::VARCHAR AS h3_zone, "timestamp", anomaly_score,
       NULL::DOUBLE AS avg_anomaly_score, NULL::VARCHAR[] AS affected_sites, NULL::INTEGER AS n_affected_sites,
       severity, offer_id, offer_name, channel, published_at FROM sr
UNION ALL
SELECT alert_id, alert_type, NULL, h3_zone, "timestamp", NULL, avg_anomaly_score, affected_sites, n_affected_sites,
       severity, offer_id, NULL, NULL, current_timestamp FROM zr"""

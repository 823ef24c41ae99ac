"""Structured Streaming jobs of the online path: decode, deduplicate, buffer, score, alert.

Keyed state lives in ``applyInPandasWithState``: one call per site and micro-batch gets
that site's new events as pandas frames, sorts them into arrival (or event-time) order,
and continues from the state the previous batch left. A site's work per call is bounded
by the micro-batch size (``maxFilesPerTrigger``), never by the site's history.
Every query checkpoints to a folder under the cluster's shared folder; sinks written by
``foreachBatch`` replace the output of their batch id, so a replayed batch after a
restart overwrites rather than repeats.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kpiwatch.config import ANOMALY_THRESHOLD, DEFAULT_TIERS, KPIS
from kpiwatch.operators.scoring import formula_event_score
from kpiwatch.sources.events import decode_events, decoded_columns, decoding_errors, with_fields
from kpiwatch.sources.schemas import KPI_EVENTS

ARRIVAL = ["received_at", "kafka_partition", "kafka_offset"]
BUFFER_SIZE = 12


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The KPI topic as a stream of raw messages from Parquet files under ``path``.

    On a cluster the same decoding applies to ``readStream.format("kafka")``; only the
    source options differ.
    """
    reader = spark.readStream.schema(KPI_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream can't start from a single file, but from a pattern that matches one; a folder's files match it too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_until_done(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def with_formula_score(df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add the unrounded event ``score`` and the 0/1 flag ``is_anomaly``."""
    return df.withColumn("score", formula_event_score(df)).withColumn(
        "is_anomaly", F.when(F.col("score") >= F.lit(threshold), 1).otherwise(0)
    )


def tier_of(score, with_normal: bool = True):
    """Tier name for a score from the default tiers (``normal`` below the lowest offer tier)."""
    out = None
    for lo, tier, _, _ in DEFAULT_TIERS:
        if tier == "normal" and not with_normal:
            continue
        cond = score >= F.lit(lo)
        out = F.when(cond, F.lit(tier)) if out is None else out.when(cond, F.lit(tier))
    return out


# --- first deliveries to a table -----------------------------------------------------------

def _first_per_key(decoded: DataFrame) -> DataFrame:
    """The first delivery of each (site_id, timestamp) in arrival order."""
    cols = [c for c in decoded.columns if c not in ("site_id", "timestamp")]
    first = decoded.groupBy("site_id", "timestamp").agg(
        F.min(F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in cols if c not in ARRIVAL])).alias("_f"))
    return first.select("site_id", "timestamp", *[F.col(f"_f.{c}").alias(c) for c in cols])


def stream_first_deliveries(spark: SparkSession, source: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Decode the topic and append each reading's first delivery to a table; read it with ``first_deliveries``.

    A reading is appended again only if a later batch holds an earlier delivery of it. Undecodable
    messages go to a quarantine table. Each micro-batch overwrites its own ``batch=<id>`` folder,
    so replays neither lose nor repeat rows.
    """
    table = os.path.join(out_dir, "readings")
    quarantine = os.path.join(out_dir, "quarantine")
    checkpoint = os.path.join(out_dir, "_checkpoint")
    # An empty batch, so that the first one finds a table to compare with.
    decode_events(spark.createDataFrame([], KPI_EVENTS)).write.mode("overwrite").parquet(os.path.join(table, "batch=-1"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _first_per_key(decode_events(batch)).alias("fresh")
        seen = spark.read.parquet(table).where(F.col("batch") != batch_id).alias("seen")
        earlier = F.struct(*[f"seen.{c}" for c in ARRIVAL]) < F.struct(*[f"fresh.{c}" for c in ARRIVAL])
        same = [F.col(f"seen.{c}") == F.col(f"fresh.{c}") for c in ("site_id", "timestamp")]
        first = fresh.join(seen, same[0] & same[1] & earlier, "left_anti")
        first.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))
        decoding_errors(batch).write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    q = (event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(q)
    return {"readings": table, "quarantine": quarantine}


def first_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """One row for each reading in a table of ``stream_first_deliveries``: its first delivery in arrival order."""
    return _first_per_key(spark.read.parquet(table).drop("batch"))


# --- per-site buffers ----------------------------------------------------------------------

BUFFER_OUTPUT = T.StructType(
    [T.StructField("site_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
     T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
     T.StructField("buffer_length", T.IntegerType())]
    + [T.StructField(f"{k}{s}", T.DoubleType()) for k in KPIS for s in ("", "_rmean_30", "_rstd_30", "_diff_1")]
)
BUFFER_STATE = T.StructType([T.StructField(k, T.ArrayType(T.DoubleType())) for k in KPIS])


def _buffer_features(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(ARRIVAL, kind="mergesort")
    prev = {k: list(state.get[i] or []) for i, k in enumerate(KPIS)} if state.exists else {k: [] for k in KPIS}
    n_prev = len(prev[KPIS[0]])
    n = len(pdf)
    out = pd.DataFrame({
        "site_id": pdf["site_id"].values, "timestamp": pdf["timestamp"].values,
        "kafka_partition": pdf["kafka_partition"].values, "kafka_offset": pdf["kafka_offset"].values,
        "buffer_length": np.minimum(np.arange(n_prev + 1, n_prev + n + 1), BUFFER_SIZE).astype("int32"),
    })
    new_state = []
    for k in KPIS:
        series = pd.Series(np.concatenate([np.asarray(prev[k], dtype="float64"), pdf[k].astype("float64").values]))
        roll = series.rolling(BUFFER_SIZE, min_periods=1)
        mean = roll.mean().values[n_prev:]
        std = roll.std(ddof=0).values[n_prev:]
        diff = series.diff().fillna(0.0).values[n_prev:]
        out[k] = series.values[n_prev:]
        out[f"{k}_rmean_30"] = mean
        out[f"{k}_rstd_30"] = np.nan_to_num(std, nan=0.0)
        out[f"{k}_diff_1"] = diff
        new_state.append(series.values[-(BUFFER_SIZE - 1):].tolist())
    state.update(tuple(new_state))
    yield out[[f.name for f in BUFFER_OUTPUT.fields]]


def buffer_features_stream(decoded: DataFrame) -> DataFrame:
    """Serving features per event over the site's last 12 events (arrival order), as a stream."""
    cols = ["site_id", "timestamp", *ARRIVAL, *KPIS]
    prepared = decoded.select(*cols).withColumns({k: F.col(k).cast("double") for k in KPIS})
    return prepared.groupBy("site_id").applyInPandasWithState(
        _buffer_features, BUFFER_OUTPUT, BUFFER_STATE, "append", GroupStateTimeout.NoTimeout)


# --- streaks -------------------------------------------------------------------------------

STREAK_OUTPUT = T.StructType(
    [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
     T.StructField("site_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
     T.StructField("score", T.DoubleType()), T.StructField("is_anomaly", T.IntegerType()),
     T.StructField("streak", T.IntegerType())]
)
STREAK_STATE = T.StructType([T.StructField("streak", T.IntegerType())])


def _streaks(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(ARRIVAL, kind="mergesort")
    run = int(state.get[0]) if state.exists else 0
    streaks = np.empty(len(pdf), dtype="int32")
    for i, flag in enumerate(pdf["is_anomaly"].values):
        run = run + 1 if flag == 1 else 0
        streaks[i] = run
    state.update((run,))
    out = pdf[["kafka_partition", "kafka_offset", "site_id", "timestamp", "score", "is_anomaly"]].copy()
    out["is_anomaly"] = out["is_anomaly"].astype("int32")
    out["streak"] = streaks
    yield out


def streak_stream(decoded: DataFrame, min_consecutive: int = 3) -> DataFrame:
    """Consecutive flagged events per site across micro-batches, with the offer from the third on."""
    scored = with_formula_score(decoded).select("kafka_partition", "kafka_offset", "site_id", "timestamp",
                                                "received_at", "score", "is_anomaly")
    out = scored.groupBy("site_id").applyInPandasWithState(
        _streaks, STREAK_OUTPUT, STREAK_STATE, "append", GroupStateTimeout.NoTimeout)
    offer = None
    for lo, tier, offer_id, _ in DEFAULT_TIERS:
        if offer_id is None:
            continue
        cond = F.col("score") >= F.lit(lo)
        offer = F.when(cond, F.lit(offer_id)) if offer is None else offer.when(cond, F.lit(offer_id))
    return out.withColumns({
        "duration_min": (F.col("streak") * 5).cast("int"),
        "offer_id": F.when(F.col("streak") >= min_consecutive, offer),
    })


# --- cooldown ------------------------------------------------------------------------------

COOLDOWN_CHANGES = T.StructType(
    [T.StructField("site_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
     T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType())]
)
# Per site: the last kept alert that can no longer change (settled), the latest event time
# seen, and the recent alerts (first delivery per timestamp) with their current decision.
COOLDOWN_STATE = T.StructType(
    [T.StructField("settled_us", T.LongType()), T.StructField("max_us", T.LongType()),
     T.StructField("ts_us", T.ArrayType(T.LongType())), T.StructField("rcv_us", T.ArrayType(T.LongType())),
     T.StructField("part", T.ArrayType(T.IntegerType())), T.StructField("off", T.ArrayType(T.LongType())),
     T.StructField("score", T.ArrayType(T.DoubleType())), T.StructField("kept", T.ArrayType(T.BooleanType()))]
)
_BUF = ["ts_us", "rcv_us", "part", "off", "score", "kept"]


def _micros(col: pd.Series) -> np.ndarray:
    return pd.to_datetime(col).to_numpy(dtype="datetime64[us]").astype("int64")


def _cooldown(hours: float, lateness_hours: float | None):
    gap = int(hours * 3_600_000_000)
    horizon = None if lateness_hours is None else int(lateness_hours * 3_600_000_000)

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs), ignore_index=True)
        settled, max_us = None, None
        old = pd.DataFrame({c: pd.Series(dtype=t) for c, t in zip(
            _BUF, ["int64", "int64", "int32", "int64", "float64", "bool"])})
        if state.exists:
            settled, max_us, *arrays = state.get
            old = pd.DataFrame(dict(zip(_BUF, arrays))).astype(old.dtypes.to_dict())
        new = pd.DataFrame({
            "ts_us": _micros(pdf["timestamp"]), "rcv_us": _micros(pdf["received_at"]),
            "part": pdf["kafka_partition"].astype("int32"), "off": pdf["kafka_offset"].astype("int64"),
            "score": pdf["score"].astype("float64"), "kept": False,
        })
        if settled is not None:
            # An alert at or before a settled kept alert arrived later than the lateness
            # bound; the settled history is final, so it cannot be placed any more.
            new = new[new["ts_us"] > settled]
        if len(new):
            top = int(new["ts_us"].max())
            max_us = top if max_us is None else max(max_us, top)
        # First delivery (arrival order) of each alert time, then re-decide the chain from
        # the settled alert: a late alert can keep itself and suppress later ones.
        both = (pd.concat([old, new], ignore_index=True) if len(old) else new).sort_values(
            ["ts_us", "rcv_us", "part", "off"], kind="mergesort")
        rep = both.drop_duplicates("ts_us", keep="first").reset_index(drop=True)
        prev = rep[["ts_us"]].merge(old[["ts_us", "kept", "score"]], on="ts_us", how="left")
        was_kept = prev["kept"].eq(True).to_numpy(dtype=bool)
        was_score = prev["score"].to_numpy(dtype="float64")
        ts = rep["ts_us"].to_numpy()
        kept = np.zeros(len(rep), dtype=bool)
        last = settled
        for i in range(len(rep)):
            if last is None or ts[i] >= last + gap:
                kept[i] = True
                last = int(ts[i])
        rep["kept"] = kept
        score = rep["score"].to_numpy()
        changed = (kept & (~was_kept | (score != was_score))) | (was_kept & ~kept)
        out = rep.loc[changed, ["ts_us", "score", "kept"]]
        # Alerts older than the lateness bound are final: fold them into the settled time.
        old_enough = ts < (max_us - horizon) if None not in (max_us, horizon) else np.zeros(len(rep), dtype=bool)
        if (old_enough & kept).any():
            settled = int(ts[old_enough & kept].max())
        keep_rows = rep.loc[~old_enough]
        state.update((settled, max_us, *[keep_rows[c].tolist() for c in _BUF]))
        yield pd.DataFrame({
            "site_id": key[0], "timestamp": pd.to_datetime(out["ts_us"].to_numpy(), unit="us"),
            "score": out["score"].to_numpy(), "kept": out["kept"].to_numpy(),
        })

    return fn


def cooldown_changes(decoded: DataFrame, hours: float = 24.0, lateness_hours: float | None = None) -> DataFrame:
    """Change log of the per-site alert cooldown on event time.

    A flagged event (alert) is kept if it is the site's first or comes at least ``hours``
    after the site's last kept alert. Each micro-batch emits one row per alert whose
    decision changed: ``kept`` true for a newly kept alert (or a kept alert whose first
    delivery turned out to be another copy), false for a retraction after a late alert
    took its place. The last change of each alert, applied by :func:`settled_alerts`,
    is the answer for any split into micro-batches and any arrival order, however late an
    alert is. For that, a site's state holds the time and decision of each of its alerts.
    ``lateness_hours`` makes older alerts final and drops them from the state, for streams
    in which nothing arrives later than that behind the site's latest event.
    """
    flagged = with_formula_score(decoded).filter(F.col("is_anomaly") == 1).select(
        "site_id", "timestamp", *ARRIVAL, "score")
    return flagged.groupBy("site_id").applyInPandasWithState(
        _cooldown(hours, lateness_hours), COOLDOWN_CHANGES, COOLDOWN_STATE, "append", GroupStateTimeout.NoTimeout)


def write_changes(changes: DataFrame, out_dir: str, checkpoint: str):
    """Start a change-log stream whose batches land in ``batch=<id>`` folders (replays overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return (changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def settled_alerts(changes: DataFrame) -> DataFrame:
    """Kept alerts of a cooldown change log (with its ``batch`` column): the last change wins."""
    last = changes.groupBy("site_id", "timestamp").agg(
        F.max_by(F.struct("score", "kept"), "batch").alias("_c"))
    return last.filter(F.col("_c.kept")).select(
        "site_id", "timestamp", F.col("_c.score").alias("score"), tier_of(F.col("_c.score")).alias("severity"))


# --- triggers, counters and rates ----------------------------------------------------------

def trigger_terms(score) -> list:
    """Tier, offer id and message of a trigger: those of the highest offer that the score reaches, the mildest at least."""
    mild = next(x for x in DEFAULT_TIERS if x[1] == "mild")
    terms = []
    for place in (1, 2, 3):
        term = F
        for rule in DEFAULT_TIERS:
            if rule[2] is not None:
                term = term.when(score >= F.lit(rule[0]), F.lit(rule[place]))
        terms.append(term.otherwise(F.lit(mild[place])))
    return terms


def offer_triggers(decoded: DataFrame, now=None) -> DataFrame:
    """A marketing trigger for every flagged event with the highest offer the score reaches."""
    now = now if now is not None else F.current_timestamp()
    tier, offer, message = trigger_terms(F.col("score"))
    return with_formula_score(decoded).filter(F.col("is_anomaly") == 1).select(
        "kafka_partition", "kafka_offset", "site_id", "timestamp", "score",
        offer.alias("offer_id"), tier.alias("tier"), message.alias("message"), now.alias("triggered_at"),
    )


def counter_rows(raw_events: DataFrame) -> DataFrame:
    """One (metric, label) row per counted fact of each message, for a running count."""
    d = decoded_columns(F.col("fields"))
    ok = d["timestamp"].isNotNull()
    decoded = with_fields(raw_events).select(ok.alias("_ok"), *[d[k].alias(k) for k in KPIS])
    scored = with_formula_score(decoded)
    tier = tier_of(F.col("score"))
    trig = tier_of(F.col("score"), with_normal=False)
    flagged = F.col("_ok") & (F.col("is_anomaly") == 1)
    facts = F.array_compact(F.array(
        F.struct(F.lit("processed").alias("metric"), F.lit("").alias("label")),
        F.when(~F.col("_ok"), F.struct(F.lit("errors").alias("metric"), F.lit("").alias("label"))),
        F.when(flagged, F.struct(F.lit("anomalies").alias("metric"), tier.alias("label"))),
        F.when(flagged, F.struct(F.lit("triggers").alias("metric"),
                                 F.coalesce(trig, F.lit("mild")).alias("label"))),
    ))
    return scored.select(F.explode(facts).alias("_f")).select("_f.metric", "_f.label")


def anomaly_rate(decoded: DataFrame, window: str = "5 minutes", seconds: float = 300.0) -> DataFrame:
    """Flagged events per tumbling event-time window and severity, as a rate per second."""
    flagged = with_formula_score(decoded).filter(F.col("is_anomaly") == 1)
    agg = flagged.groupBy(F.window("timestamp", window).alias("w"), tier_of(F.col("score")).alias("severity")).agg(
        F.count(F.lit(1)).alias("n_anomalies"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "severity",
                      "n_anomalies", (F.col("n_anomalies") / F.lit(seconds)).alias("rate_per_s"))

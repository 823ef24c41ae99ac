"""Streams that keep what they know of each site in tables instead of keyed state.

Each micro-batch is an ordinary DataFrame job: it reads what earlier batches left, joins it
with the new events and writes its own part. A site that sends a large share of all events is
spread over tasks like any other data. Every part carries its batch number and is written with
overwrite, and no batch reads its own part, so a batch that is run again after a restart gives
the same tables. Messages are expected in batches that follow their arrival order, as a topic
delivers them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.config import INTERVAL_MIN, KPIS
from kpiwatch.operators.sequence import POS, with_streak
from kpiwatch.sources.events import decode_events
from kpiwatch.sources.tables import shared_dir
from kpiwatch.streaming.online import ARRIVAL, anomaly_rate, run_until_done, trigger_terms, with_formula_score

BUFFER_EVENTS = 60
GATE_MIN = 15


# --- tables of a stream -----------------------------------------------------------------

def _create(spark: SparkSession, folder: str, name: str, schema: str, by: list[str]) -> None:
    """Make an empty table unless it is there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*by).parquet(os.path.join(folder, name))


def _earlier(spark: SparkSession, folder: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` added to a table that each batch adds to."""
    return spark.read.schema(schema).parquet(os.path.join(folder, name)).where(F.col("batch") < batch_id)


def added(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """All rows of a table that each batch adds to."""
    return spark.read.schema(schema).parquet(os.path.join(folder, name)).drop("batch")


def _add(rows: DataFrame, folder: str, name: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    rows.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(folder, name, f"batch={batch_id}"))


def current(spark: SparkSession, folder: str, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The newest version of a table that each batch replaces, or the one that batch ``batch_id`` left."""
    rows = spark.read.schema(f"{schema}, batch bigint, slot int").parquet(os.path.join(folder, name))
    if batch_id is None:
        batch_id = rows.agg(F.max("batch")).first()[0]
    return rows.where((F.col("slot") == F.lit(batch_id) % 2) & (F.col("batch") == batch_id)).drop("batch", "slot")


def _replace(rows: DataFrame, folder: str, name: str, batch_id: int) -> None:
    """Write the next version of a table into the slot that the last version doesn't use."""
    rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(os.path.join(folder, name, f"slot={batch_id % 2}"))


def run_batches(events: DataFrame, folder: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Handle all available messages in micro-batches; a later call with the same ``folder`` goes on from there."""
    shared_dir(events.sparkSession)
    run_until_done(events.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(folder, "_checkpoint"))
                   .trigger(availableNow=True).start())


# --- first deliveries -------------------------------------------------------------------

SEEN = "site_id string, timestamp timestamp, batch bigint, day date"


def first_deliveries(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The decoded readings of a batch, each once, that no earlier batch held.

    Keys are remembered by day, so a batch reads only the days that its readings fall on.
    """
    spark = batch.sparkSession
    _create(spark, folder, "seen", SEEN, ["batch", "day"])
    rows = decode_events(batch)
    others = [c for c in rows.columns if c not in ("site_id", "timestamp", *ARRIVAL)]
    first = rows.groupBy("site_id", "timestamp").agg(F.min(F.struct(*ARRIVAL, *others)).alias("f")).select("site_id", "timestamp", "f.*")
    first = first.withColumn("day", F.to_date("timestamp")).checkpoint()
    days = [r.day for r in first.select("day").distinct().collect()]
    seen = _earlier(spark, folder, "seen", SEEN, batch_id).where(F.col("day").isin(days)).select("site_id", "timestamp")
    fresh = first.join(seen, ["site_id", "timestamp"], "left_anti").checkpoint()
    _add(fresh.select("site_id", "timestamp", "day"), folder, "seen", batch_id, ("day",))
    return fresh


# --- flagged readings over time ------------------------------------------------------------

RATES = "window_start timestamp, window_end timestamp, severity string, n_anomalies bigint, rate_per_s double"


def count_anomalies(folder: str) -> Callable[[DataFrame, int], None]:
    """Batch handler that keeps the table ``rates``: flagged readings per five minutes and severity, each reading once."""

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _create(spark, folder, "rates", f"{RATES}, batch bigint, slot int", ["slot"])
        rates = anomaly_rate(first_deliveries(batch, batch_id, folder)).unionByName(current(spark, folder, "rates", RATES, batch_id - 1))
        totals = [F.sum(c).alias(c) for c in ("n_anomalies", "rate_per_s")]
        _replace(rates.groupBy("window_start", "window_end", "severity").agg(*totals), folder, "rates", batch_id)

    return count


# --- the current state of each site -----------------------------------------------------

EVENT = ", ".join(["received_at: timestamp", "kafka_partition: int", "kafka_offset: bigint", "timestamp: timestamp", *[f"{k}: double" for k in KPIS]])
STATE = ("site_id string, timestamp timestamp, n_events bigint, buffer_length int, "
         + ", ".join(f"{k}{part} double" for k in KPIS for part in ("", "_mean", "_std", "_min", "_max", "_diff")) + f", buffer array<struct<{EVENT}>>")


def update_site_state(folder: str, size: int = BUFFER_EVENTS) -> Callable[[DataFrame, int], None]:
    """Batch handler that keeps one row per site: its last event and a summary of its last ``size`` events."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _create(spark, folder, "state", f"{STATE}, batch bigint, slot int", ["slot"])
        event = [*ARRIVAL, "timestamp", *KPIS]
        new = decode_events(batch).select("site_id", *ARRIVAL, "timestamp", *[F.col(k).cast("double").alias(k) for k in KPIS]).checkpoint()
        before = current(spark, folder, "state", STATE, batch_id - 1)
        counts = (new.groupBy("site_id").agg(F.count("*").alias("n_events")).unionByName(before.select("site_id", "n_events"))
                  .groupBy("site_id").agg(F.sum("n_events").alias("n_events")))
        # Spark cuts each task's rows to the last few of every site before they are shuffled.
        order = Window.partitionBy("site_id").orderBy(*[F.desc(c) for c in ARRIVAL])
        held = new.unionByName(before.select("site_id", F.inline("buffer"))).withColumn("_back", F.row_number().over(order)).where(F.col("_back") <= size)

        def back(column: str, n: int):
            return F.max(F.when(F.col("_back") == n, F.col(column)))

        summary = [back("timestamp", 1).alias("timestamp"), F.count("*").cast("int").alias("buffer_length")]
        for k in KPIS:
            summary += [back(k, 1).alias(k), F.avg(k).alias(f"{k}_mean"), F.stddev_pop(k).alias(f"{k}_std"), F.min(k).alias(f"{k}_min"),
                        F.max(k).alias(f"{k}_max"), (back(k, 1) - back(k, 2)).alias(f"{k}_diff")]
        states = held.groupBy("site_id").agg(*summary, F.collect_list(F.struct(*event)).alias("buffer"))
        _replace(states.join(counts, "site_id"), folder, "state", batch_id)

    return update


# --- offers that a lasting degradation earns ----------------------------------------------

RUNS = "site_id string, run int"
OFFERS = "site_id string, offer_date date, timestamp timestamp, score double, duration_min int, tier string, offer_id string"


def send_gated_offers(folder: str, gate_min: int = GATE_MIN) -> Callable[[DataFrame, int], None]:
    """Batch handler that adds a site's first offer of each day to the ``marketing-triggers`` table.

    An offer needs flagged readings in a row for at least ``gate_min`` minutes, one every five.
    """

    def send(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _create(spark, folder, "runs", f"{RUNS}, batch bigint, slot int", ["slot"])
        _create(spark, folder, "marketing-triggers", f"{OFFERS}, batch bigint", ["batch"])
        scored = with_formula_score(first_deliveries(batch, batch_id, folder)).select("site_id", "timestamp", *ARRIVAL, "score", "is_anomaly")
        before = current(spark, folder, "runs", RUNS, batch_id - 1)
        rows = with_streak(scored, ["site_id"], ARRIVAL, F.col("is_anomaly") == 1, "own_run", keep_position=True)
        # A run that began with the batch goes on from where the last batch left it.
        goes_on = F.when(F.col("own_run") == F.col(POS), F.coalesce("run", F.lit(0))).otherwise(0)
        rows = rows.join(before, "site_id", "left").withColumn("run", (F.col("own_run") + goes_on).cast("int")).checkpoint()
        tier, offer, _ = trigger_terms(F.col("score"))
        earned = rows.where(F.col("run") * INTERVAL_MIN >= gate_min).withColumn("offer_date", F.to_date("timestamp"))
        first = earned.groupBy("site_id", "offer_date").agg(F.min(F.struct(*ARRIVAL, "timestamp", "score", "run")).alias("f"))
        sent = _earlier(spark, folder, "marketing-triggers", f"{OFFERS}, batch bigint", batch_id).select("site_id", "offer_date")
        new = first.join(sent, ["site_id", "offer_date"], "left_anti").select("site_id", "offer_date", "f.timestamp", "f.score", "f.run").select(
            "site_id", "offer_date", "timestamp", "score", (F.col("run") * INTERVAL_MIN).cast("int").alias("duration_min"),
            tier.alias("tier"), offer.alias("offer_id"))
        _add(new, folder, "marketing-triggers", batch_id)
        last = rows.groupBy("site_id").agg(F.max_by("run", F.struct(*ARRIVAL)).alias("run"))
        _replace(last.unionByName(before.join(last, "site_id", "left_anti")), folder, "runs", batch_id)

    return send


# --- corrections by late alerts -----------------------------------------------------------

ALERTS = "site_id string, times array<bigint>, batch bigint, day date"
VALID = "site_id string, timestamp timestamp"
CHANGES = "site_id string, at bigint, received_at timestamp, step int, latest bigint, is_kept boolean, added array<bigint>, withdrawn array<bigint>"
CORRECTIONS = ("site_id string, timestamp timestamp, received_at timestamp, late_min double, is_kept boolean, "
               "added array<timestamp>, withdrawn array<timestamp>")


def insert_alert(alerts: list[int], kept: list[int], at: int, gap: int) -> tuple[list[int], list[int]]:
    """Put the alert ``at`` among the sorted ``alerts`` and mend ``kept``, those at least ``gap`` after the last kept one.

    Returns the times that ``kept`` gains and loses. It is decided anew only until both versions agree.
    """
    first = last = bisect_left(kept, at)
    added, withdrawn = [], []
    following = at if not first or at >= kept[first - 1] + gap else None
    while following is not None:
        while last < len(kept) and kept[last] < following:
            withdrawn.append(kept[last])
            last += 1
        if last < len(kept) and kept[last] == following:
            break
        added.append(following)
        place = bisect_left(alerts, following + gap)
        following = alerts[place] if place < len(alerts) else None
    else:
        if added:
            withdrawn += kept[last:]
            last = len(kept)
    kept[first:last] = added
    insort(alerts, at)
    return added, withdrawn


def _changes(gap: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def decide(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        alerts = sorted(t for times in old["times"] for t in times)
        kept = sorted(t for times in old["kept"] for t in times)
        rows = []
        for step, event in enumerate(new.sort_values(ARRIVAL).itertuples()):
            latest = alerts[-1] if alerts else None
            added, withdrawn = insert_alert(alerts, kept, event.at, gap)
            rows.append((event.site_id, event.at, event.received_at, step, latest, event.at in added, added, withdrawn))
        out = pd.DataFrame(rows, columns=["site_id", "at", "received_at", "step", "latest", "is_kept", "added", "withdrawn"])
        return out.astype({"latest": "Int64"})

    return decide


def correct_alerts(folder: str, hours: float = 24.0) -> Callable[[DataFrame, int], None]:
    """Batch handler that keeps the table ``valid`` of alerts right when alerts arrive after later ones.

    It also adds a row to ``corrections`` for each late alert. A site's alerts are stored as one
    array of times a day. A batch needs only those since the last valid alert before its own first.
    """
    gap = int(hours * 3_600_000_000)

    def correct(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _create(spark, folder, "alerts", ALERTS, ["batch", "day"])
        _create(spark, folder, "valid", f"{VALID}, batch bigint, slot int", ["slot"])
        _create(spark, folder, "corrections", f"{CORRECTIONS}, batch bigint", ["batch"])
        flagged = with_formula_score(first_deliveries(batch, batch_id, folder)).where("is_anomaly = 1")
        new = flagged.select("site_id", F.unix_micros("timestamp").alias("at"), *ARRIVAL, "day").checkpoint()
        valid = current(spark, folder, "valid", VALID, batch_id - 1).select("site_id", F.unix_micros("timestamp").alias("at"))
        starts = new.groupBy("site_id").agg(F.min("at").alias("first"))
        since = valid.join(starts, "site_id").where("at < first").groupBy("site_id").agg(F.max("at").alias("since"))
        starts = starts.join(since, "site_id", "left").select("site_id", F.coalesce("since", "first").alias("since")).checkpoint()
        first_day = starts.agg(F.to_date(F.timestamp_micros(F.min("since")))).first()[0]
        stored = _earlier(spark, folder, "alerts", ALERTS, batch_id).where(F.col("day") >= F.lit(first_day)).join(starts, "site_id")
        none = F.array().cast("array<bigint>")
        old = stored.select("site_id", F.filter("times", lambda t: t >= F.col("since")).alias("times"), none.alias("kept")).unionByName(
            valid.join(starts, "site_id").where("at >= since").groupBy("site_id").agg(F.collect_list("at").alias("kept"))
            .select("site_id", none.alias("times"), "kept"))
        changes = new.groupBy("site_id").cogroup(old.groupBy("site_id")).applyInPandas(_changes(gap), CHANGES).checkpoint()

        def times(column: str):
            return F.transform(column, F.timestamp_micros).alias(column)

        late = changes.where("latest > at").select(
            "site_id", F.timestamp_micros("at").alias("timestamp"), "received_at", ((F.col("latest") - F.col("at")) / 60e6).alias("late_min"),
            "is_kept", times("added"), times("withdrawn"))
        _add(late, folder, "corrections", batch_id)
        _add(new.groupBy("site_id", "day").agg(F.collect_list("at").alias("times")), folder, "alerts", batch_id, ("day",))
        steps = [changes.select("site_id", F.explode(c).alias("at"), "step", F.lit(c == "added").alias("is_valid")) for c in ("added", "withdrawn")]
        steps.append(valid.select("site_id", "at", F.lit(-1).alias("step"), F.lit(True).alias("is_valid")))
        last = steps[0].unionAll(steps[1]).unionAll(steps[2]).groupBy("site_id", "at").agg(F.max_by("is_valid", "step").alias("is_valid"))
        _replace(last.where("is_valid").select("site_id", F.timestamp_micros("at").alias("timestamp")), folder, "valid", batch_id)

    return correct

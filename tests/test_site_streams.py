"""Site streams against plain loops over the messages in arrival order, for one batch, many, and a restart."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kpiwatch.plans import site_streams
from kpiwatch.plans.common import raw
from kpiwatch.sources.events import decode_events
from kpiwatch.streaming import site_tables as S
from kpiwatch.streaming.online import event_stream, trigger_terms, with_formula_score
from oracle import assert_same, data_dir, duck

ARRIVED = [("received_at", "ascending"), ("kafka_partition", "ascending"), ("kafka_offset", "ascending")]
DAY = dt.timedelta(days=1)


def readings(spark, base):
    """First deliveries of each reading in arrival order, scored."""
    events = raw(spark, base, "kpi_events").unionByName(spark.read.parquet(os.path.join(base, "kpi_backlog.parquet")))
    tier, offer, _ = trigger_terms(F.col("score"))
    rows = with_formula_score(decode_events(events)).select("*", tier.alias("tier"), offer.alias("offer_id")).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.kafka_partition, r.kafka_offset)):
        first.setdefault((r.site_id, r.timestamp), r)
    return list(first.values())


def kept(alerts):
    """The alerts that a 24-hour cooldown keeps."""
    out = []
    for at in sorted(alerts):
        if not out or at - out[-1] >= DAY:
            out.append(at)
    return out


def gated_offers(rows):
    runs, sent = {}, {}
    for r in rows:
        runs[r.site_id] = runs.get(r.site_id, 0) + 1 if r.is_anomaly else 0
        if runs[r.site_id] * 5 >= 15:
            sent.setdefault((r.site_id, r.timestamp.date()), (r.timestamp, r.score, runs[r.site_id] * 5, r.tier, r.offer_id))
    return {(*key, *value) for key, value in sent.items()}


def late_alerts(rows):
    alerts, out = {}, set()
    for r in rows:
        if r.is_anomaly:
            old = alerts.setdefault(r.site_id, [])
            if old and r.timestamp < max(old):
                before, after = kept(old), kept([*old, r.timestamp])
                late = (max(old) - r.timestamp).total_seconds() / 60
                out.add((r.site_id, r.timestamp, r.received_at, late, r.timestamp in after,
                         tuple(sorted({*after} - {*before})), tuple(sorted({*before} - {*after}))))
            old.append(r.timestamp)
    return out, {(site, at) for site, times in alerts.items() for at in kept(times)}


def as_set(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def split(base, folder, parts, tables=("kpi_events", "kpi_backlog")):
    """Write the topic as files that follow arrival order; yields after each, so that a test can stop between them."""
    whole = pa.concat_tables([pq.read_table(os.path.join(base, f"{t}.parquet")) for t in tables], promote_options="permissive").sort_by(ARRIVED)
    for i in range(parts):
        start, end = i * len(whole) // parts, (i + 1) * len(whole) // parts
        pq.write_table(whole.slice(start, end - start), os.path.join(folder, f"part-{i}.parquet"))
        yield i


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_state_equals_sql(spark, scale):
    base = data_dir(scale)
    assert_same(site_streams.stream_site_state(spark, base), duck(base), site_streams.SITE_STATE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_offers_and_corrections_equal_plain_loops(spark, scale, tmp_path):
    base = data_dir(scale)
    rows = readings(spark, base)
    offers = gated_offers(rows)
    assert offers and as_set(site_streams.stream_gated_offers(spark, base)) == offers
    folder = str(tmp_path)
    corrections, valid = late_alerts(rows)
    assert any(c[6] for c in corrections) and as_set(site_streams.stream_late_alerts(spark, base, folder)) == corrections
    assert as_set(S.current(spark, folder, "valid", S.VALID)) == valid


def test_batches_and_restarts_change_nothing(spark, tmp_path):
    base, source = data_dir("sf0.01"), tmp_path / "topic"
    source.mkdir()
    folders = [str(tmp_path / name) for name in ("state", "offers", "alerts")]
    for part in split(base, str(source), 4):
        if part == 0:
            continue
        # Each call is a new run of the stream over the files that have come since the last.
        for folder, handler in zip(folders, (S.update_site_state, S.send_gated_offers, S.correct_alerts), strict=True):
            S.run_batches(event_stream(spark, str(source), 1), folder, handler(folder))
    rows = readings(spark, base)
    corrections, valid = late_alerts(rows)
    assert as_set(S.added(spark, folders[1], "marketing-triggers", S.OFFERS)) == gated_offers(rows)
    assert as_set(S.added(spark, folders[2], "corrections", S.CORRECTIONS)) == corrections
    assert as_set(S.current(spark, folders[2], "valid", S.VALID)) == valid
    states = {r.site_id: r for r in S.current(spark, folders[0], "state", S.STATE).collect()}
    assert sum(r.n_events for r in states.values()) == decode_events(spark.read.parquet(str(source))).count()


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.001")
    events = raw(spark, base, "kpi_events").orderBy("received_at", "kafka_partition", "kafka_offset")
    halves = [events.limit(190), events.offset(190)]
    for name, handler, schema in [("state", S.update_site_state, S.STATE), ("runs", S.send_gated_offers, S.RUNS), ("valid", S.correct_alerts, S.VALID)]:
        folder, again = str(tmp_path / name), str(tmp_path / f"{name}-again")
        for batch_id, half in enumerate(halves):
            S.shared_dir(spark)
            handler(folder)(half, batch_id)
            handler(again)(half, batch_id)
            handler(again)(half, batch_id)
        drop = ["buffer"] if name == "state" else []
        assert as_set(S.current(spark, again, name, schema).drop(*drop)) == as_set(S.current(spark, folder, name, schema).drop(*drop))


def test_rates_count_the_first_delivery_only(spark, tmp_path):
    # Made-up readings: of each pair with the same time, the one that arrives first decides.
    start, good, bad = dt.datetime(2025, 6, 2), '"rsrq_avg": -8', '"rsrq_avg": -25, "latency_ms": 5000, "packet_loss_pct": 100'
    rows = [(0, i, "S", f'{{"site_id": "S", "timestamp": "2025-06-02T00:0{minute}:00", {kpis}}}', start + dt.timedelta(seconds=i))
            for i, (minute, kpis) in enumerate([(1, good), (1, bad), (2, bad), (2, good), (3, bad), (3, bad), (1, bad), (7, bad)])]
    events = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, msg_key string, payload string, received_at timestamp")
    handle = S.count_anomalies(str(tmp_path))
    for batch_id, part in enumerate([events.where("kafka_offset < 5"), events.where("kafka_offset >= 5"), events.where("kafka_offset >= 5")]):
        handle(part, min(batch_id, 1))
    rates = {(r.window_start.minute, r.severity): (r.n_anomalies, r.rate_per_s) for r in S.current(spark, str(tmp_path), "rates", S.RATES).collect()}
    assert rates == {(0, "critical"): (2, pytest.approx(2 / 300)), (5, "critical"): (1, pytest.approx(1 / 300))}


def test_inserted_alerts_equal_a_new_decision():
    rng = random.Random(1)
    for _ in range(300):
        alerts, chain = [], []
        for at in rng.sample(range(200), 30):
            before = list(chain)
            added, withdrawn = S.insert_alert(alerts, chain, at, 24)
            want = []
            for t in sorted(alerts):
                if not want or t - want[-1] >= 24:
                    want.append(t)
            assert chain == want and added == sorted({*want} - {*before}) and withdrawn == sorted({*before} - {*want})

"""Streams give the batch answer for any split into micro-batches and across a restart."""

import datetime as dt
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kpiwatch.plans import events
from kpiwatch.sources.events import decode_events
from kpiwatch.streaming import online as S
from oracle import assert_same, data_dir, duck


def split_topic(base: str, folder: str, parts: int) -> list[str]:
    """Write the topic table as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(os.path.join(base, "kpi_events.parquet")).sort_by(
        [("received_at", "ascending"), ("kafka_partition", "ascending"), ("kafka_offset", "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def run(spark, stream, out, checkpoint):
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    S.run_until_done(q)
    return spark.read.schema(stream.schema).parquet(out)


@pytest.mark.parametrize("build,sql", [
    (S.buffer_features_stream, events.BUFFER_FEATURES_SQL),
    (S.streak_stream, events.EVENT_STREAKS_SQL),
], ids=["buffer", "streaks"])
def test_many_micro_batches_equal_batch(spark, tmp_path, build, sql):
    base = data_dir("sf0.01")
    src = tmp_path / "topic"
    src.mkdir()
    split_topic(base, str(src), 6)
    stream = build(decode_events(S.event_stream(spark, str(src), max_files_per_trigger=1)))
    got = run(spark, stream, str(tmp_path / "out"), str(tmp_path / "cp"))
    assert_same(got, duck(base), sql)


def run_cooldown(spark, src, out, checkpoint, files_per_trigger, lateness_hours=None):
    changes = S.cooldown_changes(decode_events(S.event_stream(spark, src, files_per_trigger)),
                                 lateness_hours=lateness_hours)
    S.run_until_done(S.write_changes(changes, out, checkpoint))
    return S.settled_alerts(spark.read.parquet(out))


@pytest.mark.parametrize("parts", [1, 6])
def test_cooldown_equal_batch_for_any_split(spark, tmp_path, parts):
    base = data_dir("sf0.01")
    src = tmp_path / "topic"
    src.mkdir()
    split_topic(base, str(src), parts)
    got = run_cooldown(spark, str(src), str(tmp_path / "out"), str(tmp_path / "cp"), 1)
    assert_same(got, duck(base), events.EVENT_COOLDOWN_SQL)


def test_cooldown_late_alert_retracts_kept_one(spark, tmp_path):
    """An alert arriving after a later one of its site takes over, across a restart."""
    base = data_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "kpi_events.parquet")).sort_by(
        [("received_at", "ascending"), ("kafka_partition", "ascending"), ("kafka_offset", "ascending")])
    # Deliver the newer half of every site's timeline first, then the older half.
    found = pc.extract_regex(table["payload"], r'"timestamp": "(?P<t>[^"]+)"')
    ts = pc.strptime(pc.utf8_slice_codeunits(pc.struct_field(found, "t"), 0, 19), "%Y-%m-%dT%H:%M:%S", "us", error_is_null=True)
    cut = pc.min_max(ts)["min"].value + (pc.min_max(ts)["max"].value - pc.min_max(ts)["min"].value) // 2
    late_first = pc.greater_equal(pc.cast(ts, "int64"), cut)
    src = tmp_path / "topic"
    src.mkdir()
    pq.write_table(table.filter(pc.fill_null(late_first, True)), str(src / "part-000.parquet"))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_cooldown(spark, str(src), out, cp, 1)
    pq.write_table(table.filter(pc.invert(pc.fill_null(late_first, True))), str(src / "part-001.parquet"))
    got = run_cooldown(spark, str(src), out, cp, 1)
    assert spark.read.parquet(out).filter("NOT kept").count() > 0
    assert_same(got, duck(base), events.EVENT_COOLDOWN_SQL)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    base = data_dir("sf0.01")
    staging = tmp_path / "staging"
    staging.mkdir()
    paths = split_topic(base, str(staging), 4)
    src = tmp_path / "topic"
    src.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for p in paths[:2]:
        os.link(p, src / os.path.basename(p))
    run(spark, S.buffer_features_stream(decode_events(S.event_stream(spark, str(src), 1))), out, cp)
    for p in paths[2:]:
        os.link(p, src / os.path.basename(p))
    got = run(spark, S.buffer_features_stream(decode_events(S.event_stream(spark, str(src), 1))), out, cp)
    assert_same(got, duck(base), events.BUFFER_FEATURES_SQL)


def test_first_deliveries_after_restart(spark, tmp_path):
    base = data_dir("sf0.01")
    staging = tmp_path / "staging"
    staging.mkdir()
    paths = split_topic(base, str(staging), 3)
    src = tmp_path / "topic"
    src.mkdir()
    out = str(tmp_path / "run")
    os.link(paths[0], src / os.path.basename(paths[0]))
    S.stream_first_deliveries(spark, str(src), out, max_files_per_trigger=1)
    for p in paths[1:]:
        os.link(p, src / os.path.basename(p))
    tables = S.stream_first_deliveries(spark, str(src), out, max_files_per_trigger=1)
    got = spark.read.parquet(tables["readings"]).drop("batch")
    assert_same(got, duck(base), events.FIRST_DELIVERIES_SQL)


def test_first_deliveries_of_batches_out_of_order(spark, tmp_path):
    """The newest messages come first, so that later batches hold the first delivery of readings seen before."""
    base = data_dir("sf0.01")
    staging, src = tmp_path / "staging", tmp_path / "topic"
    staging.mkdir()
    src.mkdir()
    for path in reversed(split_topic(base, str(staging), 3)):
        os.link(path, src / os.path.basename(path))
        tables = S.stream_first_deliveries(spark, str(src), str(tmp_path / "run"))
    assert_same(S.first_deliveries(spark, tables["readings"]), duck(base), events.FIRST_DELIVERIES_SQL)


def test_cooldown_places_alerts_of_any_lateness(spark, tmp_path):
    # Made-up alerts of one site: those at hours 0 and 30 arrive after those at hours 50 and 160.
    start = dt.datetime(2025, 6, 2)
    src, out, cp = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "cp")
    for batch, hours in enumerate([(50, 160), (0, 30)]):
        rows = [(0, batch * 10 + i, "S", json.dumps({
            "site_id": "S", "timestamp": (start + dt.timedelta(hours=h)).isoformat(), "rsrq_avg": -25, "throughput_mbps": 0,
            "latency_ms": 5000, "packet_loss_pct": 100, "prb_utilization": 1}), start + dt.timedelta(days=9 + batch))
            for i, h in enumerate(hours)]
        spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, msg_key string, payload string, received_at timestamp") \
            .coalesce(1).write.mode("append").parquet(str(src))
        kept = run_cooldown(spark, str(src), out, cp, 1)
    assert sorted((t - start).total_seconds() / 3600 for (t,) in kept.select("timestamp").collect()) == [0, 30, 160]

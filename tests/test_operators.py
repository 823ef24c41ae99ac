"""Hand-computed cases for the operators, including dirty rows and skewed sites."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiwatch.config import KPIS
from kpiwatch.functions.tiers import TierRules
from kpiwatch.operators import alerts as A
from kpiwatch.operators import features as FE
from kpiwatch.operators import incremental
from kpiwatch.operators import quality as quality_operators
from kpiwatch.operators import reports as RP
from kpiwatch.operators.quality import classify_readings, clean_readings, quarantined_readings
from kpiwatch.operators.scoring import ensemble, forest_batch_score, forest_online_score
from kpiwatch.operators.sequence import with_streak
from kpiwatch.plans import quality
from kpiwatch.sources.events import decode_events
from kpiwatch.sources.schemas import KPI_READINGS
from kpiwatch.sources.tables import written

T0 = dt.datetime(2024, 1, 1)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def series(spark, values, site="S1", step=5):
    return spark.createDataFrame([(site, ts(i * step), v) for i, v in enumerate(values)],
                                 "site_id string, timestamp timestamp, x double")


def rules():
    rows = [
        {"tier": "normal", "score_lower": 0.0, "offer_id": None, "channel": None, "min_duration_min": None,
         "color": "#2ecc71"},
        {"tier": "mild", "score_lower": 0.2, "offer_id": "data_1gb", "channel": "push", "min_duration_min": 15},
        {"tier": "moderate", "score_lower": 0.4, "offer_id": "data_5gb", "channel": "sms", "min_duration_min": 30},
        {"tier": "severe", "score_lower": 0.65, "offer_id": "day_pass", "channel": "sms", "min_duration_min": 60},
        {"tier": "critical", "score_lower": 0.85, "offer_id": "week_free", "channel": "call", "min_duration_min": 0},
    ]
    return TierRules.from_rows(rows)


def test_rolling_stats_partial_frames(spark):
    df = FE.add_rolling_stats(FE.with_lags(series(spark, [1.0, 2.0, 4.0, 8.0]), ["x"], 11), ["x"], [15])
    got = [(r.x_rmean_15, r.x_rstd_15) for r in df.orderBy("timestamp").collect()]
    assert got == [(1.0, 0.0), (1.5, 0.7071), (2.3333, 1.5275), (4.6667, 3.0551)]


def test_diff_with_null(spark):
    df = FE.add_diffs(FE.with_lags(series(spark, [1.0, None, 4.0, 8.0]), ["x"], 1), ["x"], [1])
    assert [r.x_diff_1 for r in df.orderBy("timestamp").collect()] == [0.0, 0.0, 0.0, 4.0]


def test_zscore_examples(spark):
    df = FE.add_zscores(FE.with_lags(series(spark, [1.0, 2.0, 4.0]), ["x"], 11), ["x"])
    assert [r.x_zscore for r in df.orderBy("timestamp").collect()] == [0.0, 0.707, 1.091]
    flat = FE.add_zscores(FE.with_lags(series(spark, [0.1] * 20), ["x"], 11), ["x"])
    assert {r.x_zscore for r in flat.collect()} == {0.0}


def test_zscore_code_is_short_enough_to_be_compiled(spark, capsys):
    # The JVM interprets methods of more than 8,000 bytes, row by row.
    kpis = spark.createDataFrame([], KPI_READINGS).select("site_id", "timestamp", *KPIS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after it ran
    try:
        FE.drop_stats(FE.add_zscores(FE.with_lags(kpis, KPIS, 11), KPIS)).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_sequence_windows_cross_buckets_like_whole_site_windows(spark):
    # Made-up series of 300 irregular readings over several days, with a large gap.
    rnd = random.Random(7)
    rows, t = [], 0.0
    for i in range(300):
        t += rnd.choice([5, 5, 5, 60, 600, 2000])
        rows.append(("S1" if i % 3 else "S2", ts(t), rnd.uniform(-5, 5)))
    df = spark.createDataFrame(rows, "site_id string, timestamp timestamp, x double")
    got = FE.add_diffs(FE.with_lags(df, ["x"], 12, bucket_seconds=3600, only=[1, 12]), ["x"], [1, 12])
    w = Window.partitionBy("site_id").orderBy("timestamp")
    want = df.select("site_id", "timestamp", *[
        F.round(F.coalesce(F.col("x") - F.lag("x", k).over(w), F.lit(0.0)), 4).alias(f"w{k}") for k in (1, 12)])
    j = got.join(want, ["site_id", "timestamp"])
    assert j.count() == 300
    assert j.filter((F.abs(F.col("x_diff_1") - F.col("w1")) > 1e-9) | (F.abs(F.col("x_diff_12") - F.col("w12")) > 1e-9)).count() == 0


def test_streak_across_buckets(spark):
    flags = [1, 1, 0, 1, 1, 1, 1]
    df = spark.createDataFrame([("S", ts(i * 700), f) for i, f in enumerate(flags)],
                               "site_id string, timestamp timestamp, f int")
    out = with_streak(df, ["site_id"], ["timestamp"], F.col("f") == 1, bucket_seconds=3600)
    assert [r.streak for r in out.orderBy("timestamp").collect()] == [1, 2, 0, 1, 2, 3, 4]


def test_anomaly_streak_offers(spark):
    scores = [0.7, 0.7, 0.1, 0.7, 0.7, 0.9, 0.7]
    df = spark.createDataFrame([("S", ts(i * 5), s) for i, s in enumerate(scores)],
                               "site_id string, timestamp timestamp, ensemble_score double")
    out = A.anomaly_streak(df, rules()).orderBy("timestamp").collect()
    assert [r.streak for r in out] == [1, 2, 0, 1, 2, 3, 4]
    assert [r.offer_id for r in out] == [None, None, None, None, None, "week_free", "day_pass"]


def brute_cooldown(times, hours=24):
    kept, last = [], None
    for t in sorted(times):
        if last is None or t >= last + dt.timedelta(hours=hours):
            kept.append(t)
            last = t
    return kept


def test_cooldown_example(spark):
    hours = [0, 20, 24, 40, 48]
    df = spark.createDataFrame([("S", T0 + dt.timedelta(hours=h)) for h in hours], "site_id string, timestamp timestamp")
    kept = sorted(r.timestamp for r in A.cooldown_keep(df).collect())
    assert kept == [T0 + dt.timedelta(hours=h) for h in (0, 24, 48)]


def test_cooldown_matches_brute_force(spark):
    # Made-up alert times: dense bursts and long quiet gaps over several weeks and sites.
    rnd = random.Random(3)
    rows = []
    for site in ("A", "B", "C"):
        t = 0.0
        for _ in range(120):
            t += rnd.choice([5, 10, 60, 300, 1500, 3000])
            rows.append((site, T0 + dt.timedelta(minutes=t)))
    df = spark.createDataFrame(rows, "site_id string, timestamp timestamp")
    got = {(r.site_id, r.timestamp) for r in A.cooldown_keep(df).collect()}
    want = set()
    for site in ("A", "B", "C"):
        want |= {(site, t) for t in brute_cooldown([t for s, t in rows if s == site])}
    assert got == want


def test_tiers_at_bounds(spark):
    df = spark.createDataFrame([(s,) for s in (0.10, 0.20, 0.40, 0.65, 0.85, 1.0)], "s double")
    out = [r.t for r in df.select(rules().tier(F.col("s")).alias("t")).collect()]
    assert out == ["normal", "mild", "moderate", "severe", "critical", "critical"]


def test_ensemble_example(spark):
    df = spark.createDataFrame([(0.9, 0.1, 0.5), (0.9, 0.9, 0.9)], "prophet_score double, if_score double, lstm_score double")
    out = ensemble(df).collect()
    assert (out[0].ensemble_score, out[0].anomaly_confidence) == (0.48, 0.6734)
    assert out[1].anomaly_confidence == 1.0


def test_forest_scales(spark):
    df = spark.createDataFrame([(x,) for x in (-0.2, 0.0, 0.05, 0.2)], "raw double")
    assert sorted(r.if_score for r in forest_batch_score(df).collect()) == [0.0, 0.75, 1.0, 1.0]
    df2 = spark.createDataFrame([(0.1,), (0.2,)], "raw double")
    assert [r.if_score for r in forest_batch_score(df2).collect()] == [1.0, 1.0]
    df3 = spark.createDataFrame([(x,) for x in (-0.3, -0.8, 0.15)], "raw double")
    out = df3.select(*[v.alias(k) for k, v in forest_online_score(F.col("raw")).items()]).collect()
    assert [(r.anomaly_score, r.confidence) for r in out] == [(0.6, 1.0), (1.0, 1.0), (0.0, 0.5)]


def test_latest_value_skips_nulls(spark):
    df = spark.createDataFrame(
        [("S", ts(0), 0.9, ts(1)), ("S", ts(5), None, ts(6)), ("S", ts(10), float("nan"), ts(11))],
        "site_id string, timestamp timestamp, x double, ingested_at timestamp")
    row = RP.latest_per_site(df, ["x"]).collect()[0]
    assert row.x == 0.9 and row.last_timestamp == ts(10)


def test_peak_hours(spark):
    times = [(6, 55), (7, 0), (9, 0), (9, 5), (22, 0), (22, 5)]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, m),) for h, m in times], "timestamp timestamp")
    out = df.select(FE.calendar_exprs()["is_peak_hour"].alias("p")).collect()
    assert [r.p for r in out] == [0, 1, 1, 0, 1, 0]


def test_composite_sample(spark):
    df = spark.createDataFrame([("S", ts(0), -18.5, 4.2, 85.0, 3.2, 145, 0.85)],
                               "site_id string, timestamp timestamp, rsrq_avg double, throughput_mbps double, "
                               "latency_ms double, packet_loss_pct double, connected_users bigint, "
                               "prb_utilization double")
    r = FE.composite_features(df).collect()[0]
    assert (r.throughput_per_user, r.user_experience_score) == (0.029, 0.8392)


def raw_reading(site, minute, ingest_minute, **kpis):
    vals = {k: kpis.get(k) for k in KPIS}
    return (site, ts(minute), *[vals[k] for k in KPIS], ts(ingest_minute))


RAW_SCHEMA = ("site_id string, timestamp timestamp, rsrq_avg double, rsrp_avg double, throughput_mbps double, "
              "latency_ms double, packet_loss_pct double, connected_users bigint, prb_utilization double, "
              "sinr_avg double, ingested_at timestamp")


def test_ingest_rules_on_dirty_rows(spark):
    rows = [
        raw_reading("A", 0, 1, rsrq_avg=-10.0),                       # kept, defaults fill the rest
        raw_reading("A", 0, 1, rsrq_avg=-10.0),                       # exact repeat: counted once
        raw_reading("A", 0, 9, rsrq_avg=-30.0),                       # later re-delivery: dropped
        raw_reading("B", 5, 2, throughput_mbps=-1.0),                 # negative throughput
        raw_reading("C", 5, 3, rsrq_avg=-9.0),                        # two different rows, same delivery time
        raw_reading("C", 5, 3, rsrq_avg=-8.0),
        raw_reading("D", 5, 3, packet_loss_pct=float("nan"), prb_utilization=40.0),   # NaN is null; PRB in percent
        raw_reading("E", 5, 3, rsrq_avg=-999.0),                      # impossible but passes
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clean = {r.site_id: r for r in clean_readings(raw).collect()}
    assert set(clean) == {"A", "E"}
    assert clean["A"].rsrq_avg == -10.0 and clean["A"].throughput_mbps == 25.0 and clean["A"].connected_users == 50
    q = {(r.site_id, r.rsrq_avg): r.reasons for r in quarantined_readings(raw).collect()}
    assert q == {("B", None): ["negative_throughput"], ("C", -9.0): ["duplicate_conflict"],
                 ("C", -8.0): ["duplicate_conflict"], ("D", None): ["prb_out_of_range"]}
    assert classify_readings(raw).filter("conflict").count() == 1


def test_rows_finished_in_their_bucket_equal_whole_site_windows(spark):
    # Made-up series with gaps, equal values, missing values, and readings without a site or a time.
    rnd = random.Random(11)
    rows, t = [(None, ts(i * 5), float(i)) for i in range(30)] + [("S1", None, 3.0)], 0.0
    for i in range(300):
        t += rnd.choice([5, 5, 5, 5, 60, 2000])
        rows.append(("S1" if i % 3 else "S2", ts(t), rnd.choice([None, 1.0, rnd.uniform(-5, 5)])))
    df = spark.createDataFrame(rows, "site_id string, timestamp timestamp, x double")
    at_once = FE.with_lags(df, ["x"], 11, 3600, finish=lambda r: FE.drop_stats(FE.add_zscores(r, ["x"])))
    later = FE.drop_stats(FE.add_zscores(FE.with_lags(df, ["x"], 11, 3600), ["x"]))
    assert at_once.columns == later.columns
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, later.collect()))


def odd_deliveries(spark):
    """Made-up readings with conflicts, repeats, broken rules, and missing sites and times."""
    rows = [
        raw_reading("A", 0, 1, rsrq_avg=-10.0), raw_reading("A", 0, 1, rsrq_avg=-10.0), raw_reading("A", 0, 9, rsrq_avg=-30.0),
        raw_reading("B", 5, 2, throughput_mbps=-1.0), raw_reading("B", 5, 3, throughput_mbps=1.0),
        *[raw_reading("C", 5, 3, rsrq_avg=x, latency_ms=x) for x in (-9.0, -8.0, -7.0, -7.0)],
        *[raw_reading(None, 5, 3, rsrq_avg=x) for x in (-9.0, -8.0)], raw_reading(None, 9, 3, sinr_avg=float("nan")),
        ("D", None, *raw_reading("D", 0, 3, rsrq_avg=-5.0)[2:]), ("E", *raw_reading("E", 0, 0)[1:-1], None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize("job", ["ingest", "loads"])
def test_both_tables_come_from_one_comparison_of_deliveries(spark, tmp_path, monkeypatch, job):
    raw, compared = odd_deliveries(spark), []

    def counted(rows):
        compared.append(rows)
        return classify_readings(rows)

    if job == "loads":
        raw = raw.where("ingested_at IS NOT NULL")
    want = [sorted(map(repr, rows.collect())) for rows in (clean_readings(raw), quarantined_readings(raw))]
    for module in (quality, quality_operators, incremental):
        monkeypatch.setattr(module, "classify_readings", counted, raising=False)
    if job == "ingest":
        raw.write.parquet(str(tmp_path / "kpi_readings.parquet"))
        tables = [spark.read.parquet(path) for path in quality.run_ingest(spark, str(tmp_path), str(tmp_path / "out")).values()]
    else:
        incremental.load_new_days(raw, str(tmp_path))
        tables = [incremental.stored(spark, str(tmp_path), name).drop("load_date") for name in ("clean", "quarantine")]
        tables[1] = tables[1].drop("reading_date")
    assert [sorted(map(repr, rows.collect())) for rows in tables] == want
    assert len(compared) == 1


def test_decode_odd_payloads(spark, capsys):
    # Made-up topic messages: good, text number, missing site, bad time, truncated JSON, values that
    # are no finite number, and text that isn't one JSON object.
    msgs = [
        (0, 1, '{"site_id": "S1", "timestamp": "2025-06-13T00:00:00", "rsrq_avg": -11.5, "connected_users": 54.9}'),
        (0, 2, '{"site_id": "S1", "timestamp": "2025-06-13 00:05:00.5Z", "latency_ms": "31.5"}'),
        (0, 3, '{"timestamp": "2025-06-13T00:10:00+02:00", "latency_ms": "abc"}'),
        (0, 4, '{"site_id": "S1", "timestamp": "not-a-time"}'),
        (0, 5, '{"site_id": "S1", "timestamp": "2025-06-13T00:15:00", "rsrq'),
        (0, 6, '{"site_id": "S1", "timestamp": "2025-06-13T00:20:00", "latency_ms": "NaN", "connected_users": "NaN"}'),
        (0, 7, '{"site_id": "S1", "timestamp": "2025-06-13T00:25:00", "connected_users": 1e30}'),
        (0, 8, "{'site_id': 'S1', 'timestamp': '2025-06-13T00:30:00'}"),
        (0, 9, '{"site_id": "S1", "timestamp": "2025-06-13T00:35:00"} more'),
        (0, 10, '{"site_id": "S1", "timestamp": "2025-06-13T00:35:00"}] {}'),
        (0, 11, '[{"site_id": "S1", "timestamp": "2025-06-13T00:35:00"}]'),
    ]
    df = spark.createDataFrame([(p, o, None, m, ts(0)) for p, o, m in msgs],
                               "kafka_partition int, kafka_offset bigint, msg_key string, payload string, "
                               "received_at timestamp")
    decode_events(df).explain()
    assert capsys.readouterr().out.count("from_json") == 1
    out = {r.kafka_offset: r for r in decode_events(df).collect()}
    assert sorted(out) == [1, 2, 3, 6, 7]
    assert out[6].latency_ms == 0.0 and out[6].connected_users == 0 and out[7].connected_users == 0
    assert out[1].connected_users == 54 and out[1].latency_ms == 0.0
    assert out[2].latency_ms == 31.5 and out[2].timestamp == dt.datetime(2025, 6, 13, 0, 5, 0, 500000)
    assert out[3].site_id == "unknown" and out[3].timestamp == dt.datetime(2025, 6, 12, 22, 10)


def test_episodes_mode_ties_alphabetical(spark):
    labels = [("S", ts(i * 5), 1, t) for i, t in enumerate(["b", "a", "b", "a"])] + [("S", ts(20), 0, "normal")]
    df = spark.createDataFrame(labels, "site_id string, timestamp timestamp, is_anomaly int, anomaly_type string")
    ep = RP.anomaly_episodes(df).collect()
    assert len(ep) == 1 and ep[0].anomaly_type == "a" and ep[0].n_rows == 4 and ep[0].duration_min == 20


def test_campaign_roi_examples(spark):
    df = spark.createDataFrame([(t,) for t in ("mild", "moderate", "severe", "critical")], "severity string")
    out = {r.severity: r.mean_roi for r in A.campaign_roi(df).collect()}
    assert out["mild"] == 9.5 and out["moderate"] == 2.9 and out["severe"] == 0.7 and out["critical"] == 0.2


@pytest.mark.parametrize("bins", [5])
def test_histogram_edges(spark, bins):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 3, 4, 5)], "v double")
    out = RP.histogram(df, "v", bins).orderBy("bin").collect()
    assert [r.n for r in out] == [1, 1, 1, 1, 2]
    same = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    out2 = RP.histogram(same, "v", bins).orderBy("bin").collect()
    assert out2[0].n == 2 and out2[0].density is None


def test_totals_attach_without_a_join(spark):
    from kpiwatch.operators.totals import with_totals
    df = spark.createDataFrame([(i, float(i) if i % 3 else None) for i in range(1, 11)], "k int, x double")
    totals = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"))
    out = with_totals(df, totals)
    rows = out.orderBy("k").collect()
    assert [(r.lo, r.hi, r.n) for r in rows] == [(1.0, 10.0, 7)] * 10
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_exact_quantiles_whole_table_match_numpy(spark):
    import numpy as np
    from kpiwatch.operators.quantiles import exact_quantiles
    rng = random.Random(7)
    # Repeated values and nulls.
    vals = [float(rng.randint(0, 500)) for _ in range(3000)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    qs = {"p1": 0.01, "q1": 0.25, "med": 0.5, "p99": 0.99}
    got = exact_quantiles(df, [], "x", qs).collect()[0].asDict()
    arr = np.array([v for v in vals if v is not None])
    assert set(got) == set(qs)
    for name, q in qs.items():
        assert got[name] == pytest.approx(float(np.quantile(arr, q)), abs=1e-9)


def test_validation_sees_a_missing_column(spark, data_root, tmp_path):
    readings = spark.read.parquet(f"{data_root}/sf0.001/kpi_readings.parquet")
    readings.drop("latency_ms").write.parquet(str(tmp_path / "kpi_readings.parquet"))
    report = {r.rule: r.n_violations for r in quality.validate_kpi_readings(spark, str(tmp_path)).collect()}
    assert report["required_columns"] == 1
    assert "range:latency_ms" not in report and "range:rsrp_avg" in report


def test_exact_quantiles_with_half_the_values_tied(spark):
    """Groups of one, a few and many rows; in each, every second value is the same."""
    import numpy as np

    from kpiwatch.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    groups = {(k, n): [-999.0 if i % 2 else float(v) for i, v in enumerate(rng.normal(0, 40, n))]
              for k, n in (("a", 1), ("a", 2), ("b", 7), ("b", 5000), ("c", 60000))}
    rows = [(k, n, v) for (k, n), values in groups.items() for v in values] + [("d", 0, None), (None, 1, 2.0)]
    qs = {"low": 0.01, "middle": 0.5, "high": 0.99, "top": 1.0}
    got = {(r.k, r.n): r for r in exact_quantiles(spark.createDataFrame(rows, "k string, n int, x double"), ["k", "n"], "x", qs).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert [got[key][name] for name in qs] == [np.quantile(values, q) for q in qs.values()]


def test_written_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(0, 100, 1, 4).mapInPandas(count, "id long")
    assert written(rows, "counted").count() == 100 and computed.value == 100


def test_deliveries_are_sent_once(spark):
    raw = spark.createDataFrame([], KPI_READINGS)
    plan = clean_readings(raw)._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression [site_id" in plan

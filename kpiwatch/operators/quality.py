"""Data quality: conforming raw readings, quarantining bad ones, rule reports.

Raw readings arrive out of order, repeated, re-delivered and with impossible values.
``classify_readings`` turns them into one decision per ``(site_id, timestamp)`` with a
single aggregation: the earliest delivery wins, and
if several different rows share that earliest delivery time the key is a conflict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.config import KEY, KPI_DEFAULTS, KPIS
from kpiwatch.functions.numeric import nan_to_null
from kpiwatch.operators.sequence import BUCKET, sequence
from kpiwatch.sources.tables import written

# Reading rules applied after defaults: (reason, violation test).
def _rules() -> list[tuple[str, Column]]:
    return [
        ("negative_throughput", F.col("throughput_mbps") < 0),
        ("negative_latency", F.col("latency_ms") < 0),
        ("negative_users", F.col("connected_users") < 0),
        ("loss_out_of_range", (F.col("packet_loss_pct") < 0) | (F.col("packet_loss_pct") > 100)),
        ("prb_out_of_range", (F.col("prb_utilization") < 0) | (F.col("prb_utilization") > 1)),
    ]


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Raw readings with NaN KPIs turned into nulls."""
    return raw.select(
        "site_id",
        "timestamp",
        *[(nan_to_null(F.col(k)) if k != "connected_users" else F.col(k)).alias(k) for k in KPIS],
        "ingested_at",
    )


def with_defaults(df: DataFrame) -> DataFrame:
    """Replace a null KPI by its default."""
    def conform(c: str) -> Column:
        if c not in KPIS:
            return F.col(c)
        kind = "bigint" if c == "connected_users" else "double"
        return F.coalesce(F.col(c), F.lit(KPI_DEFAULTS[c]).cast(kind)).alias(c)

    return df.select(*[conform(c) for c in df.columns])


def rejection_reasons(df: DataFrame) -> Column:
    """Sorted array of the rules a (defaulted) reading breaks; empty when it passes."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in _rules()]))
    )


def classify_readings(raw: DataFrame) -> DataFrame:
    """One row per ``(site_id, timestamp)``: the earliest delivery and whether it conflicts.

    Output: key, ``ingested_at`` (earliest delivery), the KPIs of the earliest delivery
    (NaN as null, before defaults) and ``conflict`` (different rows share the earliest
    delivery time). Exact repeats are not conflicts.
    """
    # Few rows share a key, so aggregating before the shuffle would only send most rows twice, as
    # smallest and as largest.
    norm = normalize_raw(raw).repartition(*KEY)
    vals = F.struct(*[F.col(k) for k in KPIS])
    ing_us = F.unix_micros("ingested_at")
    agg = norm.groupBy(*KEY).agg(
        F.min(F.struct(ing_us.alias("t"), vals.alias("v"))).alias("_lo"),
        F.max(F.struct((-ing_us).alias("t"), vals.alias("v"))).alias("_hi"),
    )
    return agg.select(
        *KEY,
        F.timestamp_micros(F.col("_lo.t")).alias("ingested_at"),
        *[F.col(f"_lo.v.{k}").alias(k) for k in KPIS],
        (~F.col("_lo.v").eqNullSafe(F.col("_hi.v"))).alias("conflict"),
    )


def clean_readings(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Accepted readings: one row per key, defaults applied, rules passed, with ``reading_date``.

    ``classified`` is the stored result of :func:`classify_readings`, if the caller has it.
    """
    classified = classify_readings(raw) if classified is None else classified
    kept = with_defaults(classified.filter(~F.col("conflict")).drop("conflict"))
    return kept.filter(F.size(rejection_reasons(kept)) == 0).select(
        *KEY, *KPIS, "ingested_at", F.to_date("timestamp").alias("reading_date")
    )


def quarantined_readings(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Readings the ingest rejects, with the raw KPI values and every reason that applies.

    Rule failures of kept deliveries come straight from the aggregation. Conflicting keys
    are rare, so their raw rows are fetched back by a join on the key and the earliest
    delivery time; adaptive execution broadcasts that side when it turns out small.

    ``classified`` is the stored result of :func:`classify_readings`, if the caller has it. What is
    rejected of it is stored in turn, so Spark knows the size of the conflicts before it joins them.
    """
    if classified is None:
        classified = classify_readings(raw)
    else:
        broken = F.size(rejection_reasons(with_defaults(classified))) > 0
        classified = written(classified.filter(F.col("conflict") | broken), "rejected")
    kept = classified.filter(~F.col("conflict")).drop("conflict")
    kept_reasons = rejection_reasons(with_defaults(kept))
    kept_bad = kept.select(*KEY, *KPIS, "ingested_at", kept_reasons.alias("reasons")).filter(F.size("reasons") > 0)

    conflict_keys = classified.filter(F.col("conflict")).select(*KEY, F.col("ingested_at").alias("_first"))
    norm = normalize_raw(raw)
    tied = (
        norm.join(conflict_keys, on=KEY, how="inner")
        .filter(F.col("ingested_at") == F.col("_first"))
        .drop("_first")
        .dropDuplicates()
    )
    tied_reasons = F.array_sort(
        F.array_union(rejection_reasons(with_defaults(tied)), F.array(F.lit("duplicate_conflict")))
    )
    tied_bad = tied.select(*KEY, *KPIS, "ingested_at", tied_reasons.alias("reasons"))
    return kept_bad.unionByName(tied_bad)


# Range rules of the validation report: (column, low, high), bounds inclusive.
VALIDATION_RANGES = [
    ("rsrq_avg", -25.0, -3.0),
    ("rsrp_avg", -130.0, -60.0),
    ("throughput_mbps", 0.0, 500.0),
    ("latency_ms", 0.0, 5000.0),
    ("packet_loss_pct", 0.0, 100.0),
    ("prb_utilization", 0.0, 1.0),
]
VALIDATION_NOT_NULL = ["site_id", "timestamp", "rsrq_avg", "throughput_mbps"]
VALIDATION_MIN_ROWS = 10_000


def validation_report(raw: DataFrame, min_rows: int = VALIDATION_MIN_ROWS) -> DataFrame:
    """Run the fixed rule set over raw readings: ``rule, passed, n_violations, severity``.

    All count rules share one aggregation; the unique-key rule adds one grouped count.
    A rule whose column is absent yields no row.
    """
    cols = set(raw.columns)
    norm = raw.select(*[(nan_to_null(F.col(c)) if c in KPIS and c != "connected_users" else F.col(c)).alias(c)
                        for c in raw.columns])
    exprs: list[tuple[str, Column]] = [("row_count", F.count(F.lit(1)))]
    for c in VALIDATION_NOT_NULL:
        if c in cols:
            exprs.append((f"no_nulls:{c}", F.count_if(F.col(c).isNull())))
    for c, lo, hi in VALIDATION_RANGES:
        if c in cols:
            exprs.append((f"range:{c}", F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi))))
    if "connected_users" in cols:
        exprs.append(("positive:connected_users", F.count_if(F.col("connected_users") < 0)))
    agg = norm.agg(*[e.cast("long").alias(f"c{i}") for i, (_, e) in enumerate(exprs)])
    pairs = []
    for i, (name, _) in enumerate(exprs):
        n = F.col(f"c{i}")
        if name == "row_count":
            n = F.greatest(F.lit(min_rows) - n, F.lit(0)).cast("long")
        pairs.append(F.struct(F.lit(name).alias("rule"), n.alias("n_violations")))
    required = ["site_id", "timestamp", *KPIS]
    missing = len([c for c in required if c not in cols])
    pairs.insert(1, F.struct(F.lit("required_columns").alias("rule"), F.lit(missing).cast("long").alias("n_violations")))
    rows = agg.select(F.inline(F.array(*pairs)))
    if {"site_id", "timestamp"} <= cols:
        dup = (
            norm.groupBy("site_id", "timestamp").count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("n_violations"))
            .select(F.lit("no_dup_ts").alias("rule"), "n_violations")
        )
        rows = rows.unionByName(dup)
    return rows.select(
        "rule",
        (F.col("n_violations") == 0).alias("passed"),
        "n_violations",
        F.lit("ERROR").alias("severity"),
    )


def validation_verdict(report: DataFrame) -> DataFrame:
    """One row: rules passed, failed warnings, failed errors and the overall verdict."""
    return report.agg(
        F.count_if(F.col("passed")).alias("n_passed"),
        F.count_if(~F.col("passed") & (F.col("severity") == "WARNING")).alias("n_warnings"),
        F.count_if(~F.col("passed") & (F.col("severity") == "ERROR")).alias("n_errors"),
    ).withColumn("passed", F.col("n_errors") == 0)


def time_order_report(raw: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per site: rows, rows that arrived after a reading with a later timestamp, worst lag.

    Rows are ordered by ``ingested_at`` then ``timestamp``. The running maximum of earlier
    timestamps is computed per (site, arrival day) and carried across days through a
    small per-day table, so a very large site is spread over many tasks.
    """
    seq = sequence(raw.select("site_id", "timestamp", "ingested_at"), ["site_id"], ["ingested_at", "timestamp"],
                   bucket_seconds)
    w_prev = Window.partitionBy("site_id", BUCKET).orderBy(*seq.order).rowsBetween(Window.unboundedPreceding, -1)
    rows = seq.rows.withColumn("_prev_max", F.max("timestamp").over(w_prev))
    w_days = Window.partitionBy("site_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy("site_id", BUCKET)
        .agg(F.max("timestamp").alias("_bmax"))
        .withColumn("_carry", F.max("_bmax").over(w_days))
        .select("site_id", BUCKET, "_carry")
    )
    joined = rows.join(carry, on=["site_id", BUCKET], how="inner")
    earlier = F.greatest(F.col("_prev_max"), F.col("_carry"))
    lag = (F.unix_micros(earlier) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    late = F.col("timestamp") < earlier
    return joined.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_out_of_order"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0.0)).cast("double").alias("max_lag_seconds"),
    )

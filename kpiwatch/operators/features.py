"""Reading features: rolling statistics, lags, z-scores, calendar, composites, peers.

All per-site sequence features of one job are computed in a single pass: the readings
are split into (site, day) buckets, each bucket gets the 12 rows that precede it as a
halo (see :mod:`kpiwatch.operators.sequence`), and every rolling and lag expression is
evaluated in one ``select`` over one window specification. That is one sort per bucket,
however many features are asked for, and no site is ever processed by one task alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.config import INTERVAL_MIN, KPIS
from kpiwatch.functions.numeric import clip, rint
from kpiwatch.operators.sequence import (
    BUCKET, COUNT, DAY_SECONDS, HALO, LOCAL, drop_helpers, history_window, in_order, ordered_windows, sequence, with_history,
)
from kpiwatch.operators.totals import with_totals

ROLLING_WINDOWS_MIN = [5, 15, 30, 60]
DIFF_LAGS = [1, 3, 6, 12]
ZSCORE_BASELINE_MIN = 60
PEER_KPIS = ["rsrq_avg", "throughput_mbps", "latency_ms"]


def lag_name(c: str, k: int) -> str:
    return f"{c}__lag{k}"


def with_lags(df: DataFrame, cols: list[str], depth: int, bucket_seconds: int = DAY_SECONDS,
              only: list[int] | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``{c}__lag{k}`` for k = 1..depth (or the lags in ``only``): the value k readings earlier.

    Lags are offset window functions computed per (site, day) bucket with a ``depth``-row
    halo, so they equal whole-site lags. Rolling statistics are then plain arithmetic
    over these columns, inside generated code, instead of sliding-frame aggregates that
    re-aggregate the frame for every row. ``finish`` is for :func:`sequence_features`.
    """
    ks = sorted(only) if only else list(range(1, depth + 1))

    def build(w: Window) -> dict:
        return {lag_name(c, k): F.lag(F.col(c).cast("double"), k).over(w) for c in cols for k in ks}

    return sequence_features(df, build, depth=depth, bucket_seconds=bucket_seconds, finish=finish)


def drop_lags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if "__lag" in c])


def history(c: str, depth: int) -> list[Column]:
    """``[x, lag 1, ..., lag depth]`` of a column with lag columns present, newest first."""
    return [F.col(c).cast("double")] + [F.col(lag_name(c, k)) for k in range(1, depth + 1)]


def with_frame_stats(df: DataFrame, cols: list[str], sizes: list[int]) -> DataFrame:
    """Add ``{c}__n{s}``, ``__mean{s}``, ``__std{s}``, ``__min{s}``, ``__max{s}`` over the last s rows.

    Only non-null values count. Sums run oldest first, the order a trailing frame is
    aggregated in; the sample deviation uses the two-pass formula and is null below 2 values.
    """
    first = {}
    for c in cols:
        for size in sizes:
            xs = history(c, size - 1)
            present = [F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for x in xs]
            n = sum(present[1:], present[0])
            ordered = list(reversed(xs))
            total = F.coalesce(ordered[0], F.lit(0.0))
            for x in ordered[1:]:
                total = total + F.coalesce(x, F.lit(0.0))
            first[f"{c}__n{size}"] = n
            first[f"{c}__mean{size}"] = F.when(n > 0, total / n)
            first[f"{c}__min{size}"] = F.least(*xs) if size > 1 else xs[0]
            first[f"{c}__max{size}"] = F.greatest(*xs) if size > 1 else xs[0]
    df = df.withColumns(first)
    second = {}
    for c in cols:
        for size in sizes:
            mean = F.col(f"{c}__mean{size}")
            sq = [F.coalesce((x - mean) * (x - mean), F.lit(0.0)) for x in reversed(history(c, size - 1))]
            n = F.col(f"{c}__n{size}")
            second[f"{c}__std{size}"] = F.when(n > 1, F.sqrt(sum(sq[1:], sq[0]) / (n - 1)))
    return df.withColumns(second)


def drop_stats(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if "__" in c])


def add_rolling_stats(df: DataFrame, cols: list[str], windows_min=ROLLING_WINDOWS_MIN,
                      interval_min=INTERVAL_MIN) -> DataFrame:
    """``{c}_rmean_{m}``, ``_rstd_``, ``_rmin_``, ``_rmax_`` over the last ``m // interval`` rows, r4.

    Needs lag columns (:func:`with_lags`). Partial frames at a site's start count; the
    deviation is 0 with fewer than 2 values.
    """
    sizes = {m: m // interval_min for m in windows_min if m // interval_min >= 1}
    df = with_frame_stats(df, cols, sorted(set(sizes.values())))
    out = {}
    for c in cols:
        for m, size in sizes.items():
            out[f"{c}_rmean_{m}"] = rint(F.col(f"{c}__mean{size}"), 4)
            out[f"{c}_rstd_{m}"] = rint(F.coalesce(F.col(f"{c}__std{size}"), F.lit(0.0)), 4)
            out[f"{c}_rmin_{m}"] = rint(F.col(f"{c}__min{size}"), 4)
            out[f"{c}_rmax_{m}"] = rint(F.col(f"{c}__max{size}"), 4)
    return df.withColumns(out)


def add_diffs(df: DataFrame, cols: list[str], lags=DIFF_LAGS) -> DataFrame:
    """``{c}_diff_{k}``: value minus the value ``k`` rows earlier; 0 when either is missing; r4."""
    return df.withColumns({
        f"{c}_diff_{k}": rint(F.coalesce(F.col(c).cast("double") - F.col(lag_name(c, k)), F.lit(0.0)), 4)
        for c in cols for k in lags
    })


def add_zscores(df: DataFrame, cols: list[str], baseline_min=ZSCORE_BASELINE_MIN,
                interval_min=INTERVAL_MIN) -> DataFrame:
    """``{c}_zscore`` against the trailing baseline rows (current included), clipped to ±6, r3.

    A null or zero deviation counts as 1; a window whose values are all equal has zero
    deviation by definition, whatever rounding the sums carry.
    """
    size = max(1, baseline_min // interval_min)
    if f"{cols[0]}__std{size}" not in df.columns:
        df = with_frame_stats(df, cols, [size])
    raw = {}
    for c in cols:
        sd = F.col(f"{c}__std{size}")
        flat = F.col(f"{c}__min{size}") == F.col(f"{c}__max{size}")
        sd = F.when(sd.isNull() | (sd == 0) | flat, F.lit(1.0)).otherwise(sd)
        raw[f"{c}__z"] = (F.col(c).cast("double") - F.col(f"{c}__mean{size}")) / sd
    # Clipping names its input several times, so the quotient is a column of its own: written out each
    # time, it makes generated code too long for the JVM to compile.
    df = df.withColumns(raw)
    return df.withColumns({f"{c}_zscore": rint(clip(f"{c}__z", -6.0, 6.0), 3) for c in cols}).drop(*raw)


def sequence_features(df: DataFrame, build, depth: int = 12, bucket_seconds: int = DAY_SECONDS,
                      finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Evaluate per-site window expressions built by ``build(window)`` over a bucketed halo.

    ``build`` receives the window specification (ordered by timestamp within a site's
    bucket) and returns a dict of new columns; those whose frames look at most ``depth``
    rows back are exact.

    ``finish`` computes the wanted columns of each row from these and drops what else it doesn't need,
    but neither site nor time. It spares a shuffle of all rows: they are finished where they are put into
    buckets, and only the first ``depth`` rows of each, whose frames begin in earlier buckets, once more.
    """
    if finish is None:
        seq = sequence(df, ["site_id"], ["timestamp"], bucket_seconds)
        rows = with_history(seq, depth)
        return drop_helpers(rows.withColumns(build(history_window(seq))).filter(~F.col(HALO)))

    window = Window.partitionBy("site_id", BUCKET).orderBy("timestamp")
    begins = F.col(LOCAL) <= F.lit(depth)
    ends = F.col(COUNT) - F.col(LOCAL) < F.lit(depth)

    def in_bucket(rows: DataFrame) -> DataFrame:
        # Only rows near the edges of a bucket are read again, so only they keep their input.
        return finish(rows.withColumns(build(window)).withColumn("_given", F.when(begins | ends, F.struct(*df.columns))))

    seq = sequence(df, ["site_id"], ["timestamp"], bucket_seconds, prepare=in_bucket)
    edges = replace(seq, rows=seq.rows.filter(F.col("_given").isNotNull()).select("_given.*", BUCKET, LOCAL, COUNT))
    again = finish(with_history(edges, depth).withColumns(build(window))).filter(~F.col(HALO) & begins)
    return drop_helpers(seq.rows.filter(~begins).drop("_given")).unionByName(drop_helpers(again))


def buffer_features(r: DataFrame, cols: list[str] = KPIS, length: int = 12) -> DataFrame:
    """Mean, population deviation and last change of each column over the site's last ``length`` readings or fewer at the start.

    Tasks compute them for a batch of rows at once, as Spark would go through the frame of every row again for each value.
    """
    given, added = r.columns, [f"{c}{suffix}" for c in cols for suffix in ("_rmean_30", "_rstd_30", "_diff_1")]

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _, values in ordered_windows(batches, cols, length):
            present = ~np.isnan(values)
            n = np.where(present.any(axis=1), present.sum(axis=1), np.nan)
            mean = np.nansum(values, axis=1) / n
            deviation = np.sqrt(np.nansum((values - mean[:, None]) ** 2, axis=1) / n)
            stats = np.stack([mean, np.nan_to_num(deviation), np.nan_to_num(values[:, -1] - values[:, -2])], axis=2)
            yield pd.concat([rows[given], pd.DataFrame(stats.reshape(len(rows), -1), rows.index, added)], axis=1)

    schema = T.StructType([*r.schema.fields, *[T.StructField(c, T.DoubleType()) for c in added]])
    return in_order(sequence(r, ["site_id"], ["timestamp"]), length - 1).mapInPandas(compute, schema)


#: What the isolation forest looks at: KPIs, their means and deviation over half an hour, and their last change.
FOREST_ROLLING_FEATURES = [
    "rsrq_avg", "rsrp_avg", "throughput_mbps", "latency_ms", "packet_loss_pct",
    "rsrq_rolling_mean_30", "rsrq_rolling_std_30", "throughput_rolling_mean_30", "latency_rolling_mean_30",
    "rsrq_rate_of_change", "throughput_rate_of_change",
]


def forest_features(r: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``FOREST_ROLLING_FEATURES`` of every reading, over its site's last six readings or fewer at the start."""
    cols = ["rsrq_avg", "throughput_mbps", "latency_ms"]
    df = with_frame_stats(with_lags(r.select("site_id", "timestamp", *FOREST_ROLLING_FEATURES[:5]), cols, 5, bucket_seconds), cols, [6])
    named = {}
    for c in cols:
        name = c.split("_")[0]
        named[f"{name}_rolling_mean_30"] = rint(F.col(f"{c}__mean6"), 4)
        named[f"{name}_rolling_std_30"] = rint(F.coalesce(F.col(f"{c}__std6"), F.lit(0.0)), 4)
        named[f"{name}_rate_of_change"] = rint(F.coalesce(F.col(c) - F.col(lag_name(c, 1)), F.lit(0.0)), 4)
    return df.withColumns(named).select("site_id", "timestamp", *FOREST_ROLLING_FEATURES)


def calendar_exprs(ts: Column | None = None) -> dict:
    ts = ts if ts is not None else F.col("timestamp")
    h = F.hour(ts) + F.minute(ts) / F.lit(60.0)
    d = F.weekday(ts)
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": rint(F.sin(F.lit(two_pi) * h / F.lit(24.0)), 4),
        "hour_cos": rint(F.cos(F.lit(two_pi) * h / F.lit(24.0)), 4),
        "dow_sin": rint(F.sin(F.lit(two_pi) * d / F.lit(7.0)), 4),
        "dow_cos": rint(F.cos(F.lit(two_pi) * d / F.lit(7.0)), 4),
        "is_weekend": F.when(d >= 5, 1).otherwise(0),
        "is_peak_hour": F.when(h.between(7.0, 9.0) | h.between(18.0, 22.0), 1).otherwise(0),
    }


def composite_exprs(cols: set[str], rmean30: Column | None = None) -> dict:
    """Load stress, throughput per user, experience score and RSRQ deviation, each only if its inputs exist."""
    out = {}
    if {"rsrq_avg", "prb_utilization"} <= cols:
        out["quality_load_stress"] = rint(clip(-F.col("rsrq_avg") / F.lit(20.0) * F.col("prb_utilization"), 0.0, 1.0), 4)
    if {"throughput_mbps", "connected_users"} <= cols:
        users = F.greatest(F.col("connected_users").cast("double"), F.lit(1.0))
        out["throughput_per_user"] = rint(F.col("throughput_mbps") / users, 4)
    if {"latency_ms", "packet_loss_pct"} <= cols:
        lat = clip(F.col("latency_ms"), 5.0, 500.0)
        loss = clip(F.col("packet_loss_pct"), 0.0, 20.0)
        ux = F.lit(1.0) - F.lit(0.5) * (lat - F.lit(5.0)) / F.lit(495.0) - F.lit(0.5) * loss / F.lit(20.0)
        out["user_experience_score"] = rint(clip(ux, 0.0, 1.0), 4)
    if rmean30 is not None and "rsrq_avg" in cols:
        out["rsrq_deviation_30"] = rint(F.col("rsrq_avg") - rmean30, 4)
    return out


def composite_features(r: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the four composite features; the RSRQ half-hour mean needs the 5 previous readings."""
    df = with_frame_stats(with_lags(r, ["rsrq_avg"], 5, bucket_seconds), ["rsrq_avg"], [6])
    df = df.withColumns(composite_exprs(set(r.columns), rint(F.col("rsrq_avg__mean6"), 4)))
    return drop_stats(df)


def cell_peer_features(df: DataFrame, cell: str = "h3_r8", cols=PEER_KPIS) -> DataFrame:
    """Compare each reading with the mean of its cell at the same timestamp (itself included).

    Rows with a null cell get nulls and are nobody's peers.
    """
    w = Window.partitionBy(cell, "timestamp")
    exprs = {}
    for c in cols:
        avg = F.when(F.col(cell).isNotNull(), F.avg(F.col(c).cast("double")).over(w))
        exprs[f"{c}_h3_avg"] = avg
        exprs[f"{c}_vs_h3"] = rint(F.col(c) - avg, 4)
    return df.withColumns(exprs)


def standardize_params(df: DataFrame, cols: list[str], normal_only: bool = True) -> DataFrame:
    """Mean and population standard deviation per column (zero deviation counts as 1).

    Fitted on ``is_anomaly = 0`` rows when ``normal_only`` and the label is present.
    One row per column: ``feature, mu, sd``.
    """
    fit = df.filter(F.col("is_anomaly") == 0) if normal_only and "is_anomaly" in df.columns else df
    agg = fit.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                  *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols])
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mu"),
                      F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("sd"))
             for c in cols]
    return agg.select(F.inline(F.array(*pairs)))


def apply_standardize(df: DataFrame, params: DataFrame, cols: list[str]) -> DataFrame:
    """Scale ``cols`` with a parameter table from :func:`standardize_params` (a one-row scalar subquery)."""
    wide = params.groupBy().pivot("feature", cols).agg(F.first(F.struct("mu", "sd")))
    joined = with_totals(df, wide.select(*[F.col(c).alias(f"_p_{c}") for c in cols]))
    return joined.withColumns(
        {c: (F.col(c).cast("double") - F.col(f"_p_{c}.mu")) / F.col(f"_p_{c}.sd") for c in cols}
    ).drop(*[f"_p_{c}" for c in cols])


def sliding_sequences(r: DataFrame, cols=KPIS, length: int = 12, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Stride-1 windows of ``length`` rows per site, flattened row by row into ``seq``."""
    def build(w: Window) -> dict:
        frame = w.rowsBetween(-(length - 1), 0)
        row = F.array(*[F.col(c).cast("double") for c in cols])
        return {"seq": F.flatten(F.collect_list(row).over(frame))}

    out = sequence_features(r.select("site_id", "timestamp", *cols), build, depth=length - 1,
                            bucket_seconds=bucket_seconds)
    return out.filter(F.size("seq") == F.lit(length * len(cols))).select("site_id", "timestamp", "seq")


# Columns that are never model features: keys, labels, coordinates and cell ids.
NON_FEATURES = {"site_id", "timestamp", "is_anomaly", "anomaly_type", "latitude", "longitude", "h3_r8", "h3_r7",
                "cluster_id", "reading_date", "ingested_at"}


def select_features(df: DataFrame, wanted: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Model inputs: the wanted columns that exist (or every numeric non-key column), nulls as 0.

    Returns the projected frame (keys kept) and the feature names used; wanted names that do
    not exist are reported back by their absence from that list.
    """
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("double", "float", "integer", "long", "short")
               and f.name not in NON_FEATURES]
    names = [c for c in wanted if c in df.columns] if wanted is not None else numeric
    keys = [c for c in ("site_id", "timestamp", "is_anomaly") if c in df.columns]
    return df.select(*keys, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]), names

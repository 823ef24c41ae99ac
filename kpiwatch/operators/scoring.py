"""Score arithmetic shared by batch and stream: formula scores, ensemble, forest scales.

``formula_scores`` derives three transparent scores from the KPIs themselves (RSRQ
depth, latency excess and packet loss). They stand in for detector output where a job
needs scores with a closed form - reports, alert rules and their tests - and they are
what the online stream scores events with when no fitted model is supplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import ANOMALY_THRESHOLD, ENSEMBLE_WEIGHTS
from kpiwatch.functions.numeric import clip, pop_std, rint
from kpiwatch.operators.totals import with_totals


def rsrq_score(rsrq: Column) -> Column:
    return clip((F.lit(-7.0) - rsrq) / F.lit(10.0), 0.0, 1.0)


def latency_score(latency: Column) -> Column:
    return clip((latency - F.lit(20.0)) / F.lit(300.0), 0.0, 1.0)


def loss_score(loss: Column) -> Column:
    return clip(loss / F.lit(10.0), 0.0, 1.0)


def formula_scores(df: DataFrame) -> DataFrame:
    """Add ``prophet_score``, ``if_score`` and ``lstm_score`` computed from the KPIs."""
    return df.withColumns(
        {
            "prophet_score": rsrq_score(F.col("rsrq_avg")),
            "if_score": latency_score(F.col("latency_ms")),
            "lstm_score": loss_score(F.col("packet_loss_pct")),
        }
    )


def formula_event_score(df: DataFrame) -> Column:
    """Unrounded combined formula score of a reading, clipped to [0, 1]."""
    s = (
        F.lit(0.30) * rsrq_score(F.col("rsrq_avg"))
        + F.lit(0.35) * latency_score(F.col("latency_ms"))
        + F.lit(0.35) * loss_score(F.col("packet_loss_pct"))
    )
    return clip(s, 0.0, 1.0)


def ensemble(df: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``ensemble_score`` and ``anomaly_confidence`` from the score columns present.

    The ensemble is the weighted mean of the present scores (a null counts as 0),
    clipped to [0, 1] and rounded to 4 places; confidence is 1 minus the population
    standard deviation of those scores, rounded to 4 places.
    """
    weights = weights or ENSEMBLE_WEIGHTS
    present = [c for c in weights if c in df.columns]
    if not present:
        return df.withColumns({"ensemble_score": F.lit(0.0), "anomaly_confidence": F.lit(1.0)})
    scores = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in present]
    total_w = sum(weights[c] for c in present)
    weighted = sum((F.lit(weights[c]) * s for c, s in zip(present[1:], scores[1:])), F.lit(weights[present[0]]) * scores[0])
    if abs(total_w - 1.0) > 1e-9:
        weighted = weighted / F.lit(total_w)
    score = clip(weighted, 0.0, 1.0)
    conf = F.lit(1.0) - pop_std(scores)
    return df.withColumns({"ensemble_score": rint(score, 4), "anomaly_confidence": rint(conf, 4)})


def forest_batch_score(df: DataFrame, raw: str = "raw", scale: str = "outlier") -> DataFrame:
    """Add ``if_score`` from raw forest decisions, relative to the batch's minimum raw.

    ``scale="outlier"``: clip((-raw - m) / (-m + 1e-6), 0, 1) with m the batch minimum,
    rounded to 4 places. ``scale="minmax"``: (max - raw) / (max - min), which keeps
    outliers apart instead of saturating them. The batch extremes come from a one-row
    aggregate attached as a scalar subquery.
    """
    stats = df.agg(F.min(raw).alias("_rmin"), F.max(raw).alias("_rmax"))
    joined = with_totals(df, stats)
    if scale == "minmax":
        s = F.coalesce(F.try_divide(F.col("_rmax") - F.col(raw), F.col("_rmax") - F.col("_rmin")), F.lit(0.0))
    else:
        s = (-F.col(raw) - F.col("_rmin")) / (-F.col("_rmin") + F.lit(1e-6))
    return joined.withColumn("if_score", rint(clip(s, 0.0, 1.0), 4)).drop("_rmin", "_rmax")


def forest_online_score(raw: Column, threshold: float = ANOMALY_THRESHOLD) -> dict[str, Column]:
    """Per-event forest score, confidence and flag from a raw decision value."""
    score = clip(-raw / F.lit(0.5), 0.0, 1.0)
    return {
        "anomaly_score": rint(score, 4),
        "confidence": rint(clip(F.abs(raw) / F.lit(0.3), 0.0, 1.0), 3),
        "is_anomaly": F.when(score >= F.lit(threshold), 1).otherwise(0),
    }

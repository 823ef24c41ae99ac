"""Stream jobs that keep tables about each site: its state, the offers it earned, its valid alerts.

Each job reads the topic to its end and returns the table that it keeps. ``folder`` holds that
table and the stream's progress; a later run with the same folder goes on from there. Without
it, a run gets a fresh one in the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.config import KPIS
from kpiwatch.plans.common import prepare
from kpiwatch.plans.events import DECODED_CTE
from kpiwatch.sources.tables import new_run_dir, table_path
from kpiwatch.streaming import site_tables as S
from kpiwatch.streaming.online import event_stream


def topic(spark: SparkSession, base_dir: str, *tables: str) -> DataFrame:
    """The messages of one or more tables of the topic as one stream."""
    prepare(spark)
    first, *others = [event_stream(spark, table_path(base_dir, name)) for name in tables]
    for other in others:
        first = first.unionByName(other)
    return first


def stream_site_state(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each site's current state: its newest event and a summary of its last sixty."""
    folder = folder or new_run_dir(spark, "site-state")
    S.run_batches(topic(spark, base_dir, "kpi_events"), folder, S.update_site_state(folder))
    summary = [f"{k}{part}" for k in KPIS for part in ("", "_mean", "_std", "_min", "_max", "_diff")]
    return S.current(spark, folder, "state", S.STATE).select("site_id", "timestamp", "n_events", "buffer_length", *summary)


def stream_gated_offers(spark: SparkSession, base_dir: str, folder: str | None = None, gate_min: int = S.GATE_MIN) -> DataFrame:
    """Offers for sites whose degradation has lasted ``gate_min`` minutes, one for each site and day at most."""
    folder = folder or new_run_dir(spark, "gated-offers")
    S.run_batches(topic(spark, base_dir, "kpi_events", "kpi_backlog"), folder, S.send_gated_offers(folder, gate_min))
    return S.added(spark, folder, "marketing-triggers", S.OFFERS)


def stream_late_alerts(spark: SparkSession, base_dir: str, folder: str | None = None, hours: float = 24.0) -> DataFrame:
    """For each alert that arrived after later ones of its site: the valid alerts that it adds and withdraws."""
    folder = folder or new_run_dir(spark, "late-alerts")
    S.run_batches(topic(spark, base_dir, "kpi_events", "kpi_backlog"), folder, S.correct_alerts(folder, hours))
    return S.added(spark, folder, "corrections", S.CORRECTIONS)


#: Every site's last event, with window functions over its last sixty.
SITE_STATE_SQL = "WITH " + DECODED_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY received_at DESC, kafka_partition DESC, kafka_offset DESC) AS k,
             count(*) OVER (PARTITION BY site_id) AS n_events FROM d)
SELECT site_id, max("timestamp") FILTER (k = 1) AS "timestamp", max(n_events) AS n_events, count(*)::INTEGER AS buffer_length, """ + ", ".join(
    f"max({k}) FILTER (k = 1)::DOUBLE AS {k}, avg({k}) AS {k}_mean, stddev_pop({k}) AS {k}_std, min({k})::DOUBLE AS {k}_min, "
    f"max({k})::DOUBLE AS {k}_max, (max({k}) FILTER (k = 1) - max({k}) FILTER (k = 2))::DOUBLE AS {k}_diff" for k in KPIS
) + " FROM n WHERE k <= 60 GROUP BY site_id"

"""Jobs that leave a table behind: each writes its result, then returns it as read from the table.

``out_dir`` is the folder of the tables; without one, a run gets a new folder under the shared
working folder. A job run again with the same ``out_dir`` replaces its table. The alert log is appended
to, and holds each alert once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.plans import alerting, analysis, events, geo, quality, towers
from kpiwatch.plans.common import prepare
from kpiwatch.sources.tables import new_run_dir, write_table


def _folder(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    prepare(spark)
    return out_dir or new_run_dir(spark, purpose)


def clean_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted readings by date; rejected ones go to a quarantine table with their reasons."""
    columns = quality.ingest_kpi_readings(spark, base_dir).columns
    paths = quality.run_ingest(spark, base_dir, _folder(spark, out_dir, "readings"))
    return spark.read.parquet(paths["accepted"]).select(columns)


def ensemble_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of every clean reading, by date."""
    return spark.read.parquet(alerting.write_scores(spark, base_dir, _folder(spark, out_dir, "scores"))).drop("score_date")


def alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert for each reading at or above the threshold, by date."""
    return spark.read.parquet(alerting.write_alerts(spark, base_dir, _folder(spark, out_dir, "alerts"))).drop("alert_date")


def zones(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The zone table; alerting zones are also written as map features, one per line."""
    return spark.read.parquet(geo.write_zones(spark, base_dir, _folder(spark, out_dir, "zones"))["zones"])


def home_towers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned home-country towers."""
    return spark.read.parquet(towers.write_towers(spark, base_dir, _folder(spark, out_dir, "towers")))


def model_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The metrics by which the models are compared."""
    path = os.path.join(_folder(spark, out_dir, "metrics"), "model_metrics")
    write_table(analysis.compare_models(spark, base_dir), path)
    return spark.read.parquet(path)


def alert_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log after this run's site and zone alerts were appended to it."""
    path = os.path.join(_folder(spark, out_dir, "alert-log"), "alert_log")
    events.append_to_alert_log(events.append_alert_log(spark, base_dir), path)
    return spark.read.parquet(path)


def delivered_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every alert in the folder of each topic that it goes to."""
    path = os.path.join(_folder(spark, out_dir, "topics"), "topics")
    events.deliver_routes(events.fan_out_alerts(spark, base_dir), path)
    return spark.read.parquet(path).select("topic", F.col("value").alias("alert_id"), "kind", F.col("key").alias("msg_key"))

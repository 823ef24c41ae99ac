"""Shared inputs of the jobs: raw tables, clean readings, scored readings, tier rules.

Every job takes the Spark session and the folder that holds the raw tables, and builds
one lazy plan from them. Jobs run in UTC: calendar fields (dates, hours, weekdays) are
defined on UTC time, so the session time zone is pinned to UTC.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.functions.tiers import TierRules, load_tier_rules
from kpiwatch.operators.quality import clean_readings
from kpiwatch.operators.scoring import ensemble, formula_scores
from kpiwatch.sources.tables import read_table


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's application.

    Functions that run inside tasks use package code on the executors. The package is packed
    into an archive that the application serves to them, as ``--py-files`` would; an
    application that already ships or installs the package is unaffected.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent.parent
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="kpiwatch-"), package.name), "zip",
                                  package.parent, package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> None:
    """Pin the session to UTC (dates and hours mean UTC) and ship the package to the workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, name)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings: one accepted row per (site_id, timestamp)."""
    return clean_readings(raw(spark, base_dir, "kpi_readings"))


def scored_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings with the three formula scores, the ensemble score and confidence."""
    return ensemble(formula_scores(readings(spark, base_dir)))


def tier_rules(spark: SparkSession, base_dir: str) -> TierRules:
    return load_tier_rules(raw(spark, base_dir, "offer_rules"))

"""Tower export jobs: read the raw export, keep the home country, clean it, count per cell."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.plans.common import raw
from kpiwatch.sources.schemas import CELL_TOWERS
from kpiwatch.sources.tables import write_table


@dataclass(frozen=True)
class Country:
    """Mobile country codes and the inclusive bounds of latitude and longitude."""

    mcc: tuple[int, ...]
    latitude: tuple[float, float]
    longitude: tuple[float, float]


INDONESIA = Country((510,), (-11.0, 6.0), (95.0, 141.0))

# Radio technology to generation; anything else (case matters) is '?'.
GENERATIONS = {"GSM": "2G", "UMTS": "3G", "LTE": "4G", "NR": "5G"}

# Epoch seconds representable as nanosecond timestamps: from 1677-09-22 up to the end of 2262-04-11.
EPOCH_MIN = -9_223_286_400
EPOCH_END = 9_223_372_800


def read_tower_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A raw tower export, plain or compressed CSV with quoted fields, read with its declared schema.

    Quoted text may hold commas, doubled quotes and line breaks. An empty field is null, except the
    radio, which is empty text. One task has to read a gzip file; the rows are then spread evenly.
    """
    rows = spark.read.schema(CELL_TOWERS).csv(path, header=header, multiLine=True, quote='"', escape='"', mode="FAILFAST")
    return rows.fillna("", ["radio"]).hint("rebalance")


def epoch_to_timestamp(c) -> F.Column:
    ok = (c >= F.lit(EPOCH_MIN)) & (c < F.lit(EPOCH_END))
    return F.when(ok, F.timestamp_seconds(c))


def clean_towers(towers: DataFrame, country: Country = INDONESIA) -> DataFrame:
    """Home-country towers with usable coordinates, renamed columns, timestamps and generation.

    Rows with null or impossible coordinates are dropped (0/0 is kept); exact repeats stay.
    """
    ok = (F.col("mcc").isin(*country.mcc) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
          & F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))
    gen = None
    for radio, g in GENERATIONS.items():
        cond = F.col("radio") == F.lit(radio)
        gen = F.when(cond, F.lit(g)) if gen is None else gen.when(cond, F.lit(g))
    return towers.filter(ok).select(
        "radio", "mcc", F.col("net").alias("mnc"), F.col("area").alias("lac"), F.col("cell").alias("cell_id"), "unit",
        F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), F.col("range").alias("range_m"), "samples",
        "changeable", epoch_to_timestamp(F.col("created")).alias("created"),
        epoch_to_timestamp(F.col("updated")).alias("updated"), F.col("averageSignal").alias("avg_signal"),
        gen.otherwise(F.lit("?")).alias("generation"),
    )


def inside(towers: DataFrame, country: Country) -> DataFrame:
    """The cleaned towers within the country's bounds."""
    return towers.filter(F.col("latitude").between(*country.latitude) & F.col("longitude").between(*country.longitude))


def import_tower_csv(spark: SparkSession, path: str, out: str, country: Country = INDONESIA) -> DataFrame:
    """Clean one country's towers of a CSV export, write them as a table to ``out`` and return it."""
    towers = inside(clean_towers(read_tower_csv(spark, path), country), country)
    write_table(towers, out)
    return spark.read.schema(towers.schema).parquet(out)


def ingest_tower_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned home-country towers of the raw export."""
    return clean_towers(raw(spark, base_dir, "cell_towers"))


def write_towers(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "towers")
    write_table(ingest_tower_export(spark, base_dir), path)
    return path


# --- oracles ----------------------------------------------------------------------------

CLEAN_TOWERS_SQL = f"""
SELECT radio, mcc, net AS mnc, area AS lac, cell AS cell_id, unit, lon AS longitude, lat AS latitude,
       "range" AS range_m, samples, changeable,
       CASE WHEN created >= {EPOCH_MIN} AND created < {EPOCH_END} THEN to_timestamp(created) END AS created,
       CASE WHEN updated >= {EPOCH_MIN} AND updated < {EPOCH_END} THEN to_timestamp(updated) END AS updated,
       averageSignal AS avg_signal,
       CASE radio WHEN 'GSM' THEN '2G' WHEN 'UMTS' THEN '3G' WHEN 'LTE' THEN '4G' WHEN 'NR' THEN '5G' ELSE '?' END
         AS generation
FROM cell_towers
WHERE mcc = 510 AND lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"""

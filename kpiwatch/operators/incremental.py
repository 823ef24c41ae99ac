"""A clean readings table kept up to date load by load.

A load is everything that arrived on one UTC day. Because loads come in date order, the first
load that holds a reading also holds its earliest delivery, so it alone decides whether the
reading is accepted; later loads can't change it. Each load therefore only adds rows: to the
clean table, to the quarantine table and, last of all, one row to the log, which marks the load
as complete. The tables are partitioned by load and reading date. A load compares its keys only
with the dates that it touches, and a load that is repeated or was cut short replaces exactly
its own rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.config import KEY
from kpiwatch.operators.quality import classify_readings, clean_readings, quarantined_readings
from kpiwatch.sources.schemas import KPI_READINGS
from kpiwatch.sources.tables import written

PARTITIONS = [T.StructField("load_date", T.DateType()), T.StructField("reading_date", T.DateType())]
SCHEMAS = {
    "clean": T.StructType([*KPI_READINGS.fields, *PARTITIONS]),
    "quarantine": T.StructType([*KPI_READINGS.fields, T.StructField("reasons", T.ArrayType(T.StringType())), *PARTITIONS]),
    "log": T.StructType([*[T.StructField(c, T.LongType()) for c in ("n_rows", "n_accepted", "n_rejected", "n_known", "n_dates")],
                         PARTITIONS[0]]),
}


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``clean``, ``quarantine`` or ``log`` table of ``folder``: the rows of complete loads."""
    rows = _table(spark, folder, name)
    if name == "log":
        return rows
    return rows.where(F.col("load_date").isin([r.load_date for r in _table(spark, folder, "log").select("load_date").collect()]))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, name))


def _write(rows: DataFrame, folder: str, name: str) -> None:
    """Replace the partitions of the loads in ``rows``, and no others."""
    by = ["load_date", "reading_date"] if name != "log" else ["load_date"]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(os.path.join(folder, name))


def create_tables(spark: SparkSession, folder: str) -> None:
    """Make the empty tables in ``folder``; tables that are there stay as they are."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("load_date").parquet(os.path.join(folder, name))


def load_days(readings: DataFrame, days: list[dt.date], folder: str) -> None:
    """Add the raw ``readings`` that arrived on ``days`` to the tables of ``folder``, made by :func:`create_tables`.

    Earlier days must be loaded first or be among ``days``. Several days in one call give the same
    tables as one call for each, in one pass. Loading a day again changes nothing.
    """
    spark = readings.sparkSession
    first = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    arrived = readings.where(F.col("ingested_at") >= F.lit(first)).withColumn("load_date", F.to_date("ingested_at"))
    arrived = arrived.where(F.col("load_date").isin(days)).withColumn("reading_date", F.to_date("timestamp"))
    arrived = written(arrived, "arrived")
    dates = [r.reading_date for r in arrived.select("reading_date").distinct().collect()]
    known = [_table(spark, folder, name).where((F.col("load_date") < F.lit(min(days))) & F.col("reading_date").isin(dates)).select(*KEY)
             for name in ("clean", "quarantine")]
    fresh = arrived.drop("load_date", "reading_date").join(known[0].unionAll(known[1]), KEY, "left_anti")
    # Both tables come from one comparison of the deliveries. It names only fresh keys, so their rows are found in ``arrived``.
    classified = written(classify_readings(fresh), "classified")
    # The earliest delivery decides a reading, and its day is the load that the reading belongs to.
    decided = {"clean": clean_readings(arrived, classified),
               "quarantine": quarantined_readings(arrived, classified).withColumn("reading_date", F.to_date("timestamp"))}
    for name, rows in decided.items():
        _write(rows.withColumn("load_date", F.to_date("ingested_at")), folder, name)

    def keys(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.lit(name).alias("of"), *KEY, "load_date", "reading_date")

    own = [_table(spark, folder, name).where(F.col("load_date").isin(days)) for name in ("clean", "quarantine")]
    counted = keys(arrived, "all").unionAll(keys(own[0], "accepted")).unionAll(keys(own[1], "rejected"))
    per_key = counted.groupBy(*KEY, "load_date", "reading_date").agg(
        *[F.count_if(F.col("of") == name).alias(name) for name in ("all", "accepted", "rejected")])
    accepted, rejected = F.col("accepted") > 0, F.col("rejected") > 0
    _write(per_key.groupBy("load_date").agg(
        F.sum("all").alias("n_rows"), F.count_if(accepted).alias("n_accepted"), F.count_if(rejected).alias("n_rejected"),
        F.count_if(~accepted & ~rejected).alias("n_known"), F.count_distinct(F.when(accepted, F.col("reading_date"))).alias("n_dates")), folder, "log")


def load_new_days(readings: DataFrame, folder: str) -> DataFrame:
    """Load every arrival day of ``readings`` that isn't complete yet, and return the log."""
    spark = readings.sparkSession
    create_tables(spark, folder)
    days = readings.select(F.to_date("ingested_at").alias("load_date")).where("load_date IS NOT NULL").distinct()
    new = [r.load_date for r in days.join(_table(spark, folder, "log"), "load_date", "left_anti").collect()]
    if new:
        load_days(readings, new, folder)
    return _table(spark, folder, "log")

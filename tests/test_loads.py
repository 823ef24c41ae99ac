"""Daily loads give the table that a full ingest would give, after every load and after a restart."""

import datetime as dt

from pyspark.sql import functions as F

from kpiwatch.operators.incremental import create_tables, load_days, load_new_days, stored
from kpiwatch.operators.quality import clean_readings, quarantined_readings
from kpiwatch.plans import loads
from kpiwatch.plans.common import raw
from oracle import assert_same, data_dir, duck


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def test_counts_equal_sql(spark):
    base = data_dir("odd")
    assert_same(loads.incremental_ingest(spark, base), duck(base), loads.LOAD_COUNTS_SQL)


def test_tables_are_right_after_every_load(spark, tmp_path):
    readings = raw(spark, data_dir("sf0.001"), "kpi_readings").where("timestamp < '2025-06-05'").cache()
    folder = str(tmp_path)
    create_tables(spark, folder)
    for day in sorted(r[0] for r in readings.select(F.to_date("ingested_at")).distinct().collect()):
        load_days(readings, [day], folder)
        so_far = readings.where(F.to_date("ingested_at") <= F.lit(day))
        assert rows(stored(spark, folder, "clean").drop("load_date")) == rows(clean_readings(so_far))
        assert rows(stored(spark, folder, "quarantine").drop("load_date", "reading_date")) == rows(quarantined_readings(so_far))


def test_repeated_and_broken_loads(spark, tmp_path):
    readings = raw(spark, data_dir("sf0.001"), "kpi_readings").where("ingested_at < '2025-06-07'").cache()
    folder = str(tmp_path / "tables")
    log = rows(load_new_days(readings, folder))
    tables = [rows(stored(spark, folder, name)) for name in ("clean", "quarantine")]
    load_days(readings, [dt.date(2025, 6, 5)], folder)
    assert [rows(stored(spark, folder, name)) for name in ("clean", "quarantine")] == tables
    # A load that stopped before its log row counts as absent, and is done again.
    late = str(tmp_path / "late")
    create_tables(spark, late)
    for day in (2, 3):
        load_days(readings, [dt.date(2025, 6, day)], late)
    before = rows(stored(spark, late, "clean"))
    spark.read.parquet(f"{folder}/clean/load_date=2025-06-04").limit(3).write.partitionBy("reading_date").parquet(
        f"{late}/clean/load_date=2025-06-04")
    assert rows(stored(spark, late, "clean")) == before
    assert rows(load_new_days(readings, late)) == log
    assert [rows(stored(spark, late, name)) for name in ("clean", "quarantine")] == tables

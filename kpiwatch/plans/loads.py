"""Daily loads of the readings into a clean table that grows with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.operators.incremental import load_new_days
from kpiwatch.plans.common import raw
from kpiwatch.plans.quality import CLEAN_READINGS_CTE
from kpiwatch.sources.tables import new_run_dir


def incremental_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Load the readings of each day on which some arrived; one row of counts for each load.

    ``folder`` holds the clean, quarantine and log tables; only days that its log lacks are
    loaded, a backlog in one pass. Without it, the tables are made in the shared working folder.
    """
    log = load_new_days(raw(spark, base_dir, "kpi_readings"), folder or new_run_dir(spark, "loads"))
    return log.select("load_date", "n_rows", "n_accepted", "n_rejected", "n_known", "n_dates")


#: Rows and keys of each load, from all readings at once.
LOAD_COUNTS_SQL = "WITH " + CLEAN_READINGS_CTE + """,
seen AS (
  SELECT k.site_id, k."timestamp", CAST(k.ingested_at AS DATE) AS load_date, count(*) AS n,
         load_date = min(load_date) OVER (PARTITION BY k.site_id, k."timestamp") AS is_new
  FROM kpi_readings k GROUP BY 1, 2, 3
)
SELECT load_date, sum(n)::BIGINT AS n_rows, count(*) FILTER (is_new AND r.site_id IS NOT NULL) AS n_accepted,
       count(*) FILTER (is_new AND r.site_id IS NULL) AS n_rejected, count(*) FILTER (NOT is_new) AS n_known,
       count(DISTINCT r.reading_date) FILTER (is_new) AS n_dates
FROM seen LEFT JOIN r USING (site_id, "timestamp") GROUP BY load_date"""

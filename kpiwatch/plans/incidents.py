"""Incident jobs: how alerts compare with the trouble tickets that people opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.operators.incidents import head_start, merge_tickets
from kpiwatch.plans.alerting import ALERTS_SQL, generate_alerts
from kpiwatch.plans.common import raw

LEAD_MIN = 60.0


def incident_head_start(spark: SparkSession, base_dir: str, lead_min: float = LEAD_MIN) -> DataFrame:
    """How many minutes the first alert of each incident came before its first ticket."""
    return head_start(merge_tickets(raw(spark, base_dir, "fault_tickets")), generate_alerts(spark, base_dir), lead_min)


#: Tickets joined with all they reach, then every alert compared with every incident of its site.
INCIDENT_HEAD_START_SQL = "WITH RECURSIVE a AS (" + ALERTS_SQL + """),
t AS (SELECT site_id, ticket_id, opened_at, CASE WHEN resolved_at IS NULL THEN TIMESTAMPTZ '9999-12-31'
             ELSE greatest(resolved_at, opened_at) END AS ends FROM fault_tickets),
reach AS (
  SELECT site_id, ticket_id AS home, ticket_id FROM t
  UNION
  SELECT r.site_id, r.home, v.ticket_id FROM reach r JOIN t u ON u.ticket_id = r.ticket_id
  JOIN t v ON v.site_id = u.site_id AND v.opened_at <= u.ends AND u.opened_at <= v.ends
),
named AS (SELECT ticket_id, min(home) AS home FROM reach GROUP BY ticket_id),
i AS (SELECT t.site_id, min(opened_at) AS opened_at, max(ends) AS ends, count(*) AS n_tickets
      FROM t JOIN named USING (ticket_id) GROUP BY t.site_id, home),
f AS (SELECT i.site_id, i.opened_at, min(a."timestamp") AS first_alert_at FROM i JOIN a ON a.site_id = i.site_id
        AND a."timestamp" BETWEEN i.opened_at - INTERVAL 60 MINUTE AND i.ends GROUP BY ALL)
SELECT i.site_id, i.opened_at, CASE WHEN ends < TIMESTAMPTZ '9999-12-31' THEN ends END AS resolved_at, n_tickets, first_alert_at,
       (epoch_us(i.opened_at) - epoch_us(first_alert_at)) / 60e6 AS head_start_min
FROM i LEFT JOIN f USING (site_id, opened_at)"""

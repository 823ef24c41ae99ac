"""Tickets merged into incidents and matched with alerts, against SQL and on made-up tickets."""

import datetime as dt

import pytest

from kpiwatch.operators.incidents import head_start, merge_tickets
from kpiwatch.plans import incidents
from oracle import assert_same, data_dir, duck

START = dt.datetime(2025, 6, 2)


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_equal_sql(spark, scale):
    base = data_dir(scale)
    assert assert_same(incidents.incident_head_start(spark, base), duck(base), incidents.INCIDENT_HEAD_START_SQL) > 0


def test_tickets_that_touch_are_one_incident(spark):
    tickets = [("S", 0, 2), ("S", 2, 3), ("S", 4, 9), ("S", 5, 6), ("S", 8, 10), ("S", 12, 11), ("S", 20, None), ("S", 90, 91), ("s", 0, 1)]
    df = spark.createDataFrame([(s, at(a), at(b)) for s, a, b in tickets], "site_id string, opened_at timestamp, resolved_at timestamp")
    merged = merge_tickets(df)
    assert {tuple(r) for r in merged.collect()} == {
        ("S", at(0), at(3), 2), ("S", at(4), at(10), 3), ("S", at(12), at(12), 1), ("S", at(20), None, 2), ("s", at(0), at(1), 1)}
    alerts = spark.createDataFrame([("S", at(h)) for h in (-1, 3.5, 10.5, 12, 95)], "site_id string, timestamp timestamp")
    found = {(r.site_id, r.opened_at): r.head_start_min for r in head_start(merged, alerts, 60).collect()}
    assert found == {("S", at(0)): 60, ("S", at(4)): 30, ("S", at(12)): 0, ("S", at(20)): -75 * 60, ("s", at(0)): None}

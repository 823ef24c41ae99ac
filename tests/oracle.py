"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["kpi_readings", "cell_sites", "kpi_labels", "fault_tickets", "cell_towers", "kpi_events",
          "subscribers", "offer_rules", "campaign_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, con, sql: str, ignore: tuple[str, ...] = (), tol: float = 1e-9) -> int:
    """Assert equal multisets of rows (columns by name); returns the row count."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    cols = [c for c in got.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in want.columns if c not in ignore), (list(got.columns), list(want.columns))
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    if bad:
        # Sorting by text can misalign rows whose floats differ in the last digits; retry by key order.
        gi = {tuple(str(v) for v in r[:2]): r for r in g}
        still = [(gi.get(tuple(str(v) for v in y[:2])), y) for _, y in bad]
        still = [(x, y) for x, y in still if x is None or not all(_close(a, b, tol) for a, b in zip(x, y))]
        assert not still, f"{len(still)} rows differ, e.g. spark={still[0][0]} duckdb={still[0][1]} cols={cols}"
    return len(g)

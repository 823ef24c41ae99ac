"""Rounding, clipping and null handling with the semantics the jobs need.

Spark's ``round`` rounds half away from zero and ``least(greatest(...))`` turns a null
into the lower bound; both differ from the half-to-even, null-preserving rules used
throughout this package, so every job goes through these helpers instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Mean radius of the earth.
EARTH_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rint(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half to even (``rint(x * 10^n) / 10^n``)."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Clip to ``[lo, hi]``; a null stays null."""
    x = _col(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that comparisons and aggregates skip it."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that yields null instead of failing on a zero denominator (ANSI mode)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pop_std(cols: list[Column]) -> Column:
    """Population standard deviation across a fixed list of columns of one row."""
    n = float(len(cols))
    mean = sum(cols[1:], cols[0]) / F.lit(n)
    var = sum(((c - mean) * (c - mean) for c in cols[1:]), (cols[0] - mean) * (cols[0] - mean)) / F.lit(n)
    return F.sqrt(var)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * F.lit(rad)
    dlon = (lon2 - lon1) * F.lit(rad)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * F.lit(rad)) * F.cos(lat2 * F.lit(rad)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))

"""Global (one-row) aggregates attached to every row of a table without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals``, a global aggregate (exactly one row), to every row of ``df``.

    The aggregate is planned as a single scalar subquery: Spark computes it once, before
    the stage that reads ``df``, and inlines its values into the projection, so the big
    side is neither joined nor shuffled.
    """
    names = totals.columns
    packed = totals.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_t")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in names])

"""Exact, linearly interpolated quantiles that never gather a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which does
not hold for a KPI over a whole fleet. Here rows are first counted per distinct value, so ties
cost nothing. The counts are split into ranges of values; each range adds up its own counts on
top of the total of the ranges before it, and the ranks of all values follow. The result uses
NumPy's interpolation arithmetic: ``a + t (b - a)`` below the midpoint and ``b - (1 - t)(b - a)``
from it on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.sources.tables import shared_dir


def exact_quantiles(df: DataFrame, group: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """One row per group with a column per named quantile of ``value``.

    Null values are ignored; groups with a null key or without values have no row.
    """
    shared_dir(df.sparkSession)
    keys = group or ["_all"]
    rows = df if group else df.withColumn("_all", F.lit(0))
    counts = (rows.select(*keys, F.col(value).cast("double").alias("_x")).dropna(subset=keys)
              .where(F.col("_x").isNotNull()).groupBy(*keys, "_x").agg(F.count("*").alias("_n"))
              .repartitionByRange(*keys, "_x").withColumn("_range", F.spark_partition_id()).checkpoint())

    ranges = Window.partitionBy(*keys).orderBy("_range")
    starts = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size")).select(
        *keys, "_range", (F.sum("_size").over(ranges) - F.col("_size")).alias("_start"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"))
    running = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_x"))
    ranked = counts.withColumn("_end", running).join(starts, [*keys, "_range"]).withColumn("_end", F.col("_start") + F.col("_end"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("_n") <= rank), F.col("_x")))

    picked = []
    for i, q in enumerate(qs.values()):
        pos = F.lit(q) * (F.col("_total") - 1)
        picked += [at(F.floor(pos)).alias(f"_a{i}"), at(F.ceil(pos)).alias(f"_b{i}"), F.max(pos - F.floor(pos)).alias(f"_t{i}")]

    def between(i: int) -> Column:
        a, b, t = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_t{i}")
        return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)

    return ranked.groupBy(*keys).agg(*picked).select(*group, *[between(i).alias(name) for i, name in enumerate(qs)])

"""Per-site sequence operators that stay balanced when one site is very large.

A plain ``Window.partitionBy("site_id").orderBy("timestamp")`` sends all readings of a
site to one task. One site may hold a large share of all rows, so these helpers split
each site's timeline into time buckets (one day by default) and work per
``(site, bucket)``:

* positions: a row's 1-based position within its site is its position inside the bucket
  plus the row count of the site's earlier buckets (a prefix sum over a small table with
  one row per site and bucket);
* history ("halo"): a window that looks ``depth`` rows back gets, for each bucket, copies
  of the ``depth`` rows that precede the bucket, so lags and rolling frames computed per
  ``(site, bucket)`` equal those of the whole site;
* streaks: the length of the run of flagged rows ending at a row is its position minus
  the position of the last unflagged row before it, a prefix maximum that is also carried
  across buckets through the small bucket table.

Only the bucket tables are ever ordered per site, and they grow with the number of
buckets, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.sources.tables import written

DAY_SECONDS = 86_400

BUCKET = "_bucket"
LOCAL = "_local"
COUNT = "_n"
POS = "_pos"
HALO = "_halo"


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-length time bucket holding ``ts`` (monotone in ``ts``)."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


@dataclass
class Sequenced:
    """Rows tagged with their bucket and local position, plus the per-bucket table."""

    rows: DataFrame  # input columns + _bucket, _local, _n
    buckets: DataFrame  # keys, _bucket, _n, _offset (rows of the site before the bucket)
    keys: list[str]
    order: list[Column]


def sequence(df: DataFrame, keys: list[str], order: list[str], bucket_seconds: int = DAY_SECONDS,
             materialize: bool = True, prepare: Callable[[DataFrame], DataFrame] | None = None) -> Sequenced:
    """Tag rows with a time bucket of the first order column and their place in it.

    ``order`` must start with a timestamp column; the remaining columns break ties and
    must make the order total within a key for results to be deterministic. With
    ``materialize`` the tagged rows are written to the shared folder first, so the branches
    built on them read one table. ``prepare`` adds columns to the tagged rows before that, while
    each bucket is in one task.
    """
    order_cols = [F.col(c) for c in order]
    tagged = df.withColumn(BUCKET, time_bucket(F.col(order[0]), bucket_seconds))
    wb = Window.partitionBy(*keys, BUCKET)
    rows = tagged.withColumn(LOCAL, F.row_number().over(wb.orderBy(*order_cols))).withColumn(
        COUNT, F.count(F.lit(1)).over(wb)
    )
    if prepare is not None:
        rows = prepare(rows)
    if materialize:
        # The rows feed several branches (bucket table, halo tails, main rows); without a
        # cut each branch would scan and shuffle the input again.
        rows = written(rows, "sequence")
    per_bucket = rows.groupBy(*keys, BUCKET).agg(F.max(COUNT).alias(COUNT))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_bucket.withColumn("_offset", F.coalesce(F.sum(COUNT).over(ws), F.lit(0)).cast("long"))
    return Sequenced(rows, buckets, keys, order_cols)


def with_positions(seq: Sequenced) -> DataFrame:
    """Rows with ``_pos``, their 1-based position within their key over all buckets."""
    offsets = seq.buckets.select(*seq.keys, BUCKET, "_offset")
    return seq.rows.join(offsets, on=[*seq.keys, BUCKET], how="inner").withColumn(
        POS, (F.col("_offset") + F.col(LOCAL)).cast("long")
    ).drop("_offset")


def with_history(seq: Sequenced, depth: int) -> DataFrame:
    """Rows of each bucket plus copies of the ``depth`` rows of the key just before it.

    Copies carry ``_halo = true`` and the bucket they serve. A window partitioned by
    ``keys + [_bucket]`` and ordered like the sequence, looking back at most ``depth``
    rows, then sees exactly the rows a whole-key window would see. Filter out the halo
    rows afterwards.
    """
    main = seq.rows.withColumn(HALO, F.lit(False))
    if depth <= 0:
        return main
    offsets = seq.buckets.select(*seq.keys, F.col(BUCKET).alias("_src"), "_offset")
    tails = (
        seq.rows.filter(F.col(COUNT) - F.col(LOCAL) < F.lit(depth))
        .join(offsets.withColumnRenamed("_src", BUCKET), on=[*seq.keys, BUCKET], how="inner")
        .withColumn(POS, (F.col("_offset") + F.col(LOCAL)).cast("long"))
        .drop("_offset", BUCKET)
    )
    requests = (
        seq.buckets.filter(F.col("_offset") > 0)
        .select(
            *seq.keys,
            F.col(BUCKET).alias("_target"),
            F.explode(
                F.sequence(
                    F.greatest(F.col("_offset") - F.lit(depth - 1), F.lit(1)).cast("long"),
                    F.col("_offset").cast("long"),
                )
            ).alias(POS),
        )
    )
    halo = (
        tails.join(requests, on=[*seq.keys, POS], how="inner")
        .drop(POS)
        .withColumnRenamed("_target", BUCKET)
        .withColumn(HALO, F.lit(True))
    )
    return main.unionByName(halo)


def history_window(seq: Sequenced) -> Window:
    """Window over a key's bucket (with its halo), in sequence order."""
    return Window.partitionBy(*seq.keys, BUCKET).orderBy(*seq.order)


def in_order(seq: Sequenced, depth: int) -> DataFrame:
    """:func:`with_history`, with each bucket whole and in order within one partition, for :func:`ordered_windows`."""
    return with_history(seq, depth).repartition(*seq.keys, BUCKET).sortWithinPartitions(*seq.keys, BUCKET, *seq.order)


def ordered_windows(batches: Iterator[pd.DataFrame], cols: list[str], length: int,
                    key: str = "site_id") -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """For the batches of a partition from :func:`in_order`: rows, whether ``length`` rows end at each, and their values.

    Values are rows x ``length`` x ``cols``, NaN before the first row of a key. Rows that only serve as history are left out.
    Whatever the size of a bucket, only a batch and the last rows before it are held.
    """
    last = None
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        new, last = len(rows) - len(batch), rows.iloc[-(length - 1):]
        starts = np.ones(len(rows), dtype=bool)
        starts[1:] = (pd.factorize(rows[key])[0][1:] != pd.factorize(rows[key])[0][:-1]) | (np.diff(rows[BUCKET]) != 0)
        place = np.arange(len(rows)) - np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))
        padded = np.concatenate([np.full((length - 1, len(cols)), np.nan), rows[cols].to_numpy("float64")])
        wanted = np.flatnonzero(~rows[HALO].to_numpy(bool))
        wanted = wanted[wanted >= new]
        values = np.lib.stride_tricks.sliding_window_view(padded, length, axis=0)[wanted].transpose(0, 2, 1)
        missing = np.arange(length) < length - 1 - place[wanted, None]
        if missing.any():
            values = np.where(missing[:, :, None], np.nan, values)
        yield rows.iloc[wanted], ~missing[:, 0], values


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET, LOCAL, COUNT, POS, HALO)


def with_streak(df: DataFrame, keys: list[str], order: list[str], flag: Column, name: str = "streak",
                bucket_seconds: int = DAY_SECONDS, keep_position: bool = False) -> DataFrame:
    """Add ``name``: the number of consecutive rows with ``flag`` true ending at each row.

    A row with a false or null flag has streak 0. Gaps in time do not break a streak;
    only an unflagged row does.
    """
    seq = sequence(df.withColumn("_flag", F.coalesce(flag, F.lit(False))), keys, order, bucket_seconds)
    wl = Window.partitionBy(*keys, BUCKET).orderBy(*seq.order).rowsBetween(Window.unboundedPreceding, 0)
    rows = seq.rows.withColumn(
        "_last_unflagged_local", F.max(F.when(~F.col("_flag"), F.col(LOCAL))).over(wl)
    )
    # Row count and last unflagged position of each bucket, carried forward per key.
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy(*keys, BUCKET)
        .agg(F.max(COUNT).alias("_bn"), F.max("_last_unflagged_local").alias("_lu"))
        .withColumn("_offset", F.coalesce(F.sum("_bn").over(ws), F.lit(0)).cast("long"))
        .withColumn("_carry", F.coalesce(F.max(F.col("_offset") + F.col("_lu")).over(ws), F.lit(0)))
        .select(*keys, BUCKET, "_offset", "_carry")
    )
    out = rows.join(carry, on=[*keys, BUCKET], how="inner")
    pos = F.col("_offset") + F.col(LOCAL)
    last_unflagged = F.coalesce(F.col("_offset") + F.col("_last_unflagged_local"), F.col("_carry"))
    out = out.withColumn(name, F.when(F.col("_flag"), pos - last_unflagged).otherwise(F.lit(0)).cast("int"))
    if keep_position:
        out = out.withColumn(POS, pos.cast("long"))
    return out.drop("_flag", "_last_unflagged_local", "_offset", "_carry", BUCKET, LOCAL, COUNT)

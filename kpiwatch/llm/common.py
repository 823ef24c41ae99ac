"""Helpers shared by the text operators: sessions, table access, batches and broadcast checks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.plans.common import prepare
from kpiwatch.sources.tables import shared_dir, table_path

#: Rows in one Arrow batch of texts. A batch is held in memory whole, so it is kept small.
BATCH_ROWS = 250
#: Bytes of text that a task works on at once.
SLICE_BYTES = 4 << 20
#: Estimated bytes up to which a table may be broadcast.
BROADCAST_BYTES = 64 << 20

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_session(spark: SparkSession) -> SparkSession:
    """Set the session up for long texts: small batches for Python, the package and a checkpoint folder."""
    prepare(spark)
    shared_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def text_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of ``base_dir``, with the session set up for batches of long texts."""
    text_session(spark)
    return spark.read.parquet(table_path(base_dir, name))


def text_hash(text: Column) -> Column:
    """Tells texts apart where ids are null or stand for several texts."""
    return F.xxhash64(text.cast("string"))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes in ``column``; one row is never cut."""
    for batch in batches:
        start = size = 0
        for row, value in enumerate(batch.column(column)):
            length = len(value.as_buffer() or b"") if value.is_valid else 0
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a checkpointed table for broadcast if its measured size allows it.

    Beyond ``limit`` the table is returned without the mark, and Spark shuffles both sides.
    """
    row_bytes = sum((F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(32))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df

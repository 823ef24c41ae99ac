"""Helpers for operators on embedding vectors: usable rows, larger batches and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that a task computes with at once.
BLOCK_ROWS = 4096


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the rows whose ``embedding`` has components and all are finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.size("embedding") > 0).where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")))


def blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at least ``rows`` rows; only the last one may be smaller."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.concat_batches(held)
            held, size = [], 0
    if size:
        yield pa.concat_batches(held)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def reduced(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double",
            combine: np.ufunc = np.add, total: Callable[[str], Column] = F.sum) -> np.ndarray:
    """``measure`` of all rows, a flat array whose length doesn't depend on the number of rows.

    Each task combines the measures of its blocks, then Spark combines the tasks' by position.
    ``kind`` is ``long`` or ``double``. Without rows, the result is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = None
        for block in blocks(batches):
            part = measure(block)
            result = part if result is None else combine(result, part)
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(result))), pa.array(result)], names=["at", "value"])

    values = rows.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(total("value").alias("value"))
    return values.orderBy("at").toPandas()["value"].to_numpy()

"""Whitening of embeddings: the leading principal components, each scaled to variance one.

Spark adds up the sums of all vectors and then the products of the centred ones, so the
covariance comes from every row. It is a small matrix, whose leading eigenvectors are found
once and sent to the tasks, where they project the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import text_table
from kpiwatch.llm.eigen import leading_eigenpairs
from kpiwatch.llm.vectors import blocks, finite_vectors, matrix, reduced

#: Components become whole numbers: this many steps to one, then moved up by the offset.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Directions with less than this share of the variance have none but for rounding.
NO_VARIANCE = 1e-12
ROW = "vec_id long, deviation long, whitened array<double>"


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: rows ``n``, ``sums`` of each dimension, a column and variance share for each component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def deviations(self, batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times the distance from the mean in each dimension, exact."""
        return self.n * _whole(batch) - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return deviations / self.n @ self.projection


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    return np.floor(STEPS * matrix(batch.column("v"))).astype(np.int64) + OFFSET


def _usable(vectors: DataFrame, length: int) -> DataFrame:
    return finite_vectors(vectors).where(F.size("v") == length)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``vec_id`` and ``embedding`` whose vector holds only finite numbers.

    If lengths differ, the most common one counts (the longer of two) and other rows take no
    part. Repeated rows count each time. Directions without variance get no component, so one
    row or none gives no components.
    """
    lengths = finite_vectors(vectors).groupBy(F.size("v").alias("length")).count()
    length, n = lengths.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    rows = _usable(vectors, length)
    sums = reduced(rows, lambda batch: _whole(batch).sum(axis=0), "long")
    mean = Whitening(n, sums, np.eye(length), np.zeros(0))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = mean.project(mean.deviations(batch))
        return (centred.T @ centred).ravel()

    covariance = reduced(rows, products).reshape(length, length) / n
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    total = np.trace(covariance)
    kept = values > NO_VARIANCE * total
    return Whitening(n, sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / (total or 1))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every row of the fitted length with only finite numbers.

    ``whitened`` has one number for each component. ``deviation`` is the sum over dimensions of
    the squared exact deviations from the mean, times ``n`` each; null beyond a long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            away = fitted.deviations(batch)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            values = fitted.project(away)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((away**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, values.ravel())],
                names=["vec_id", "deviation", "whitened"])

    return _usable(vectors, len(fitted.sums)).mapInArrow(run, ROW)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity matrix, in its worst entry."""
    size = len(fitted.explained)
    if not size:
        return 0.0

    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = fitted.project(fitted.deviations(batch))
        return np.concatenate([(values.T @ values).ravel(), values.sum(axis=0)])

    moments = reduced(_usable(vectors, len(fitted.sums)), products) / fitted.n
    mean = moments[size * size :]
    return float(np.abs(moments[: size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding's leading whitened components, one row each, with the fit's quality."""
    vectors = text_table(spark, base_dir, "embeddings")
    fitted = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(identity_error(vectors, fitted)).alias("identity_error")))

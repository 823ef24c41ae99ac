"""Clusters of embeddings around centroids, with vectors compressed to a few bits in each dimension.

A table holds each vector twice: as cells, which say in which of 64 ranges each component lies,
and in full. For every cell, lookup tables give the least and the greatest part it can have in
the squared distance to each centroid, less the vector's own square, which is the same for all
centroids. Their sums are intervals that hold the true value. Where one centroid's interval lies
below all others, it is the nearest; only where intervals overlap are distances taken from the
full vector, and only to the centroids in question.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import text_table
from kpiwatch.llm.vectors import blocks, finite_vectors, matrix, reduced
from kpiwatch.sources.tables import written

#: Components are multiplied by this and rounded down.
SCALE = 256
CELL_BITS = 6
#: Whole components must be smaller, so that squared distances fit a long.
COMPONENT_LIMIT = 2**27
CODED = "vec_id long, cells binary, x array<int>"


@dataclass(frozen=True)
class Cells:
    """For each dimension, the least component and how many whole numbers fall into one cell."""

    low: np.ndarray
    width: np.ndarray

    def pack(self, x: np.ndarray) -> np.ndarray:
        """The cell numbers of each row of ``x``, ``CELL_BITS`` bits each, as bytes."""
        cell = ((x - self.low) // self.width).astype(np.uint8)
        bits = cell[:, :, None] >> np.arange(CELL_BITS, dtype=np.uint8)[::-1] & 1
        return np.packbits(bits.reshape(len(x), -1), axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        size = len(self.low)
        bits = np.unpackbits(packed, axis=1, count=size * CELL_BITS).reshape(len(packed), size, CELL_BITS)
        return bits @ (1 << np.arange(CELL_BITS, dtype=np.uint8)[::-1])

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest value of ``-2 * x * c`` by dimension, cell and centroid."""
        start = self.low[:, None] + self.width[:, None] * np.arange(1 << CELL_BITS)
        ends = np.stack([start, start + self.width[:, None] - 1])
        parts = -2 * ends[..., None] * centroids.T[:, None, :]
        return parts.min(axis=0), parts.max(axis=0)


@dataclass(frozen=True)
class Lookup:
    """Finds the nearest of ``centroids``; ``least`` and ``most`` are the tables of :meth:`Cells.bounds`."""

    cells: Cells
    centroids: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def nearest(self, batch: pa.RecordBatch, x: np.ndarray) -> tuple[np.ndarray, int]:
        """The nearest centroid of each row, the smaller number of equally near ones, and how many distances that took."""
        width = -(-len(self.cells.low) * CELL_BITS // 8)
        packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, width)
        cell = self.cells.unpack(packed)
        low = np.tile((self.centroids**2).sum(axis=1), (len(cell), 1))
        high = low.copy()
        for d in range(cell.shape[1]):
            low += self.least[d, cell[:, d]]
            high += self.most[d, cell[:, d]]
        open_ = low <= high.min(axis=1, keepdims=True)
        open_[open_.sum(axis=1) == 1] &= False
        found = np.where(open_.any(axis=1), 0, low.argmin(axis=1))
        row, centroid = np.nonzero(open_)
        distance = np.full(low.shape, np.iinfo(np.int64).max)
        distance[row, centroid] = ((self.centroids[centroid] - 2 * x[row]) * self.centroids[centroid]).sum(axis=1)
        undecided = np.unique(row)
        found[undecided] = distance[undecided].argmin(axis=1)
        return found, len(row)


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    return np.floor(SCALE * matrix(batch.column("v"))).astype(np.int64)


def compress(rows: DataFrame, size: int) -> tuple[DataFrame, Cells]:
    """A written table of ``vec_id``, packed ``cells`` and the whole vector ``x``, and what the cells mean."""
    ends = reduced(rows, lambda batch: np.concatenate([_whole(batch).max(axis=0), (-_whole(batch)).max(axis=0)]), "long", np.maximum, F.max)
    if not len(ends):
        ends = np.zeros(2 * size, np.int64)
    if np.abs(ends).max() >= COMPONENT_LIMIT:
        raise ValueError(f"components must be smaller than {COMPONENT_LIMIT // SCALE}")
    cells = Cells(-ends[size:], (ends[:size] + ends[size:]) // (1 << CELL_BITS) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x = _whole(batch)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * size
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([row.tobytes() for row in cells.pack(x)], pa.binary()),
                 pa.ListArray.from_arrays(offsets, x.astype(np.int32).ravel())], names=["vec_id", "cells", "x"])

    return written(rows.mapInArrow(run, CODED), "vector-cells"), cells


def cluster(vectors: DataFrame, size: int, seeds: Column, n_clusters: int = 40, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``n_clusters`` centroids that move to their vectors' mean ``rounds`` times.

    Takes rows of ``vec_id`` and ``embedding`` with exactly ``size`` finite numbers; others take no
    part, and repeated rows count each time. Components are multiplied by 256 and rounded down.
    The vectors with the smallest ``seeds``, a column over ``vec_id``, are the first centroids;
    with fewer vectors there are fewer. A centroid without vectors stays where it is.
    Returns ``vec_id``, ``cluster`` and the squared ``distance``, and the final centroids.
    """
    coded, cells = compress(finite_vectors(vectors).where(F.size("v") == size), size)
    first = coded.orderBy(seeds.asc_nulls_last(), "vec_id", "x").limit(n_clusters).select("x").toPandas()["x"]
    centroids = np.array([list(x) for x in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return coded.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        lookup = Lookup(cells, centroids, *cells.bounds(centroids))

        def totals(batch: pa.RecordBatch, lookup: Lookup = lookup) -> np.ndarray:
            """Rows and summed components of each cluster."""
            x = matrix(batch.column("x")).astype(np.int64)
            found, _ = lookup.nearest(batch, x)
            return np.concatenate([np.append(np.sum(found == k), x[found == k].sum(axis=0)) for k in range(len(lookup.centroids))])

        sums = reduced(coded, totals, "long").reshape(len(centroids), size + 1)
        filled = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, 1:] // sums[filled, :1]
    lookup = Lookup(cells, centroids, *cells.bounds(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x = matrix(batch.column("x")).astype(np.int64)
            found, _ = lookup.nearest(batch, x)
            distance = ((x - lookup.centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return written(coded.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters"), centroids


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding's cluster and distance, the summed distances and a digest of its centroid."""
    seeds = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows, centroids = cluster(text_table(spark, base_dir, "embeddings"), 64, seeds)
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids.tolist()]).cast("array<string>")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = rows.agg(F.sum("distance")).first()[0]
    # One row for each centroid, so the sums can be sent to all tasks.
    return rows.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"),
        F.get(digests, "cluster").alias("centroid_sha256"))

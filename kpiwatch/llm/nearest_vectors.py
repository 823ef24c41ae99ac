"""Exact top-k search by inner product with a Voronoi join.

Inner products become distances in a space with one more dimension, in which all vectors have
the length of the longest. Pivots split the queries into groups. For each group, the distances
from its pivot to its farthest query and to the nearest vectors bound how far an answer can
be; only vectors within that bound are sent to the group, where scores are computed as exact
integers. Groups are cut into blocks on both sides, so that no task holds a large one whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import text_table

SCALE = 256
QUERY_BLOCK, VECTOR_BLOCK = 1024, 16384
MIN_PIVOTS = 8
#: Relative slack of distances in floating point; bounds are widened by it, so that no answer is lost.
SLACK = 1e-9


def integer_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """``vec_id``, ``is_query`` and ``v``, the floor of 256 times each component; without null, missing or non-finite ones."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("v")))


def _matrix(rows: pa.Array | pd.Series, dim: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), dim))
    for i, v in enumerate(rows.to_numpy(zero_copy_only=False) if isinstance(rows, pa.Array) else rows):
        out[i, : len(v)] = v
    return out


def _distances(points: np.ndarray, pivots: np.ndarray, longest: float, are_queries: bool) -> np.ndarray:
    """Distances to the pivots in the space with one more dimension, where a query's extra component is zero."""
    lifted = np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))
    own = np.zeros(len(points)) if are_queries else np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
    squares = (points**2).sum(axis=1)[:, None] + own[:, None] ** 2 + longest - 2 * (points @ pivots.T + own[:, None] * lifted)
    return np.sqrt(np.maximum(squares, 0))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles where they must fit, else in integers."""
    size = max((np.abs(x).sum(axis=1).max(initial=0) for x in (queries, vectors)), default=0)
    if size * max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0)) < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query row, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` others gets them all. Null vectors and those
    with null or non-finite components take no part; shorter vectors count as filled up with
    zeros. Rows that repeat a ``vec_id`` are one vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, is_query).dropDuplicates(["vec_id"]).checkpoint()
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)
    n, n_queries, dim, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("v")), F.max(square)).first()
    out = "query_id long, rank int, vec_id long, score long"
    if not n_queries:
        return spark.createDataFrame([], out)
    n_pivots = min(n, max(MIN_PIVOTS, math.ceil(n_queries / QUERY_BLOCK)))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    pivots = spark.sparkContext.broadcast(_matrix(drawn["v"], dim))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch.column("v"), dim), pivots.value, longest, are_queries=True)
            nearest_pivot = far.argmin(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest_pivot), pa.array(far.min(axis=1))],
                                             names=["vec_id", "v", "group", "far"])

    queries = (rows.where("is_query").select("vec_id", "v")
               .mapInArrow(assign, "vec_id long, v array<long>, group int, far double").checkpoint())
    groups = queries.groupBy("group").agg(F.max("far").alias("radius"), F.count("*").alias("size")).toPandas()

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k + 1 smallest distances from each pivot to the task's vectors."""
        best = np.full((k + 1, n_pivots), np.inf)
        for batch in batches:
            far = _distances(_matrix(batch.column("v"), dim), pivots.value, longest, are_queries=False)
            best = np.sort(np.concatenate((best, far)), axis=0)[: k + 1]
        yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(n_pivots, dtype=np.int32), k + 1)), pa.array(best.ravel())],
                                         names=["group", "distance"])

    ranked = (rows.select("v").mapInArrow(closest, "group int, distance double").groupBy("group")
              .agg(F.element_at(F.array_sort(F.collect_list("distance")), k + 1).alias("reach")).toPandas())
    bounds = groups.merge(ranked, on="group")
    limit = (2 * bounds["radius"] + bounds["reach"]).to_numpy() * (1 + SLACK) + SLACK * math.sqrt(longest)
    number = bounds["group"].to_numpy()
    blocks = np.ceil(bounds["size"].to_numpy() / QUERY_BLOCK).astype(np.int64)
    vector_blocks = math.ceil(n / VECTOR_BLOCK)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each vector for every query block that may need it."""
        for batch in batches:
            far = _distances(_matrix(batch.column("v"), dim), pivots.value, longest, are_queries=False)
            row, group = np.nonzero(far[:, number] <= limit)
            copies = blocks[group]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row, group = np.repeat(row, copies), np.repeat(number[group], copies).astype(np.int32)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(group), pa.array(part)], names=["vec_id", "v", "group", "part"])

    spread = F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)).alias("slice")
    sent = (rows.select("vec_id", "v").mapInArrow(replicate, "vec_id long, v array<long>, group int, part long")
            .select("*", spread))
    sizes = F.create_map(*[F.lit(int(x)) for pair in zip(number, blocks, strict=True) for x in pair])
    asked = queries.select("vec_id", "v", "group", F.pmod(F.xxhash64("vec_id"), sizes[F.col("group")].cast("long")).alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long"))).alias("slice"))

    def solve(asked: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        """The best k of one block of vectors for one block of queries."""
        sent = sent.sort_values("vec_id", kind="stable")
        ids, own = sent["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        scores = _scores(_matrix(asked["v"], dim), _matrix(sent["v"], dim)) if len(asked) and len(sent) else np.zeros((0, 0))
        found = []
        for query, row in zip(own, scores, strict=False):
            top = np.flatnonzero(row >= np.partition(row, max(len(row) - k - 1, 0))[max(len(row) - k - 1, 0)])
            top = top[ids[top] != query]
            top = top[np.argsort(-row[top], kind="stable")][:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": row[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    keys = ["group", "part", "slice"]
    part = asked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))), 1, k)
    return (part.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.down")).alias("score")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest(text_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)

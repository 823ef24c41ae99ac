"""Token counts of documents in flat token files that have no index.

A file is a plain run of fixed-width token ids with an end-of-document id after each document.
Blocks of the files are searched for that id with numpy, in any order and on any executor. A
prefix scan over the blocks' summaries then tells each block how many documents came before it
and where the last one ended, which completes the documents that cross a block's border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20
#: Blocks whose summaries are scanned in one task; their totals are scanned in turn.
SCAN_BLOCKS = 4096


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def token_counts(spark: SparkSession, folder: str, separator: int, dtype: str = "uint16",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of all ``*.bin`` files in ``folder``: ``file``, ``document`` (from 0), ``first_token``, ``n_tokens``.

    The separator is not counted. Tokens after the last separator are a last document; an empty
    file has none, and two separators in a row enclose an empty document.
    """
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select(F.col("path").alias("file"), (F.col("length") / width).cast("long").alias("tokens")).where("tokens > 0"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, path = open_store(file)
                with store.open_input_file(path) as f:
                    f.seek(start * width)
                    ids = np.frombuffer(f.read(block_tokens * width), dtype)
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) >= tokens and (not len(ends) or ends[-1] != tokens - 1):
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([start]), pa.array([ends], pa.list_(pa.int64()))],
                                                 names=["file", "start", "ends"])

    found = (blocks.repartition(F.col("file"), F.col("start"))
             .mapInArrow(search, "file string, start long, ends array<long>")
             .withColumn("stretch", F.floor(F.col("start") / (block_tokens * SCAN_BLOCKS))).checkpoint())
    documents, last = F.size("ends").cast("long"), F.try_element_at("ends", F.lit(-1))
    ahead = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("file", "stretch").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (found.groupBy("file", "stretch").agg(F.sum(documents).alias("n"), F.max(last).alias("last"))
                 .select("file", "stretch", F.sum("n").over(ahead).alias("n_ahead"), F.max("last").over(ahead).alias("last_ahead")))
    carried = (found.select("file", "stretch", "start", documents.alias("n"), last.alias("last"))
               .select("file", "stretch", "start", F.sum("n").over(within).alias("n_within"), F.max("last").over(within).alias("last_within"))
               .join(stretches, ["file", "stretch"])
               .select("file", "start", (F.coalesce("n_within", F.lit(0)) + F.coalesce("n_ahead", F.lit(0))).alias("before"),
                       (F.coalesce("last_within", "last_ahead", F.lit(-1)) + 1).alias("first")))
    begins = F.concat(F.array("first"), F.transform("ends", lambda e: e + 1))
    return (found.join(carried, ["file", "start"]).where("size(ends) > 0")
            .select("file", "before", F.posexplode(F.arrays_zip(F.slice(begins, 1, F.size("ends")).alias("begin"), F.col("ends").alias("end"))).alias("at", "d"))
            .select("file", (F.col("before") + F.col("at")).alias("document"), F.col("d.begin").alias("first_token"),
                    (F.col("d.end") - F.col("d.begin")).alias("n_tokens")))

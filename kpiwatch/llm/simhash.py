"""Near-duplicate documents: 64-bit SimHash fingerprints linked by multi-index hashing.

A fingerprint summarises a document's word shingles, so that documents with mostly equal
shingles differ in few bits. Fingerprints within the maximum distance are found without
comparing all pairs: the 64 bits are cut into segments, one of which must then be almost
equal, so each fingerprint looks up the small Hamming ball around each of its segments and
only the rows found there are compared in full. Copies share a fingerprint, and the search
runs over distinct fingerprints, so a large group of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import broadcast_if_small, text_hash, text_table
from kpiwatch.llm.components import connected_components

SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
COUNT_ROWS = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text; without words it is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)),
        np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNT_ROWS):
        part = hashes[i : i + COUNT_ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(marks.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(F.col("text")).alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def links(marks: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct values of ``fingerprint`` that differ in at most ``max_distance`` bits.

    With ``segments`` segments, one of them differs in at most ``max_distance // segments`` bits.
    """
    width = BITS // segments
    radius = max_distance // segments
    ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    whole = (1 << width) - 1
    keys = F.array(*[
        F.struct(F.lit(s).alias("segment"),
                 F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit(whole)).alias("key"))
        for s in range(segments)])
    table = marks.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.segment", "k.key")
    probes = table.select(F.col("fingerprint").alias("a"), "segment",
                          F.explode(F.transform(F.array(*map(F.lit, ball)),
                                                lambda flip: F.col("key").bitwiseXOR(flip.cast("long")))).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (probes.join(table.withColumnRenamed("fingerprint", "b"), ["segment", "key"])
            .where((F.col("a") < F.col("b")) & near).select("a", "b"))


def _components(firsts: DataFrame, max_distance: int) -> DataFrame:
    """``firsts`` (one row for each ``fingerprint``) with ``component``, equal for all that links join."""
    groups = connected_components(links(firsts.select("fingerprint"), max_distance))
    return (firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")).checkpoint())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the row's own
    included. Null and empty texts have the fingerprint zero and are linked like others. Rows
    with a null ``doc_id`` take part, but a component's id is null only if all its ids are.
    Other columns are ignored.
    """
    marks = fingerprints(docs, shingle_words).select("doc_id", "fingerprint").checkpoint()
    named = _components(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), max_distance)
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marks.join(named.join(ids, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with only one document of each near-duplicate group: that of the smallest ``doc_id``, null last.

    Documents are told apart by id and text, so ids may be null or stand for several texts.
    Other columns are kept as they are.
    """
    marks = fingerprints(docs, shingle_words).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    named = _components(marks.groupBy("fingerprint").agg(first), max_distance)
    firsts = (named.groupBy("component").agg(F.min("first").alias("first"))
              .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")))
    rows = marks.groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(F.count("*").alias("rows"))
    keys = (rows.join(firsts, F.col("own_id").eqNullSafe(F.col("first_id")) & (F.col("own_hash") == F.col("first_hash")), "left")
            .select("own_id", "own_hash", "rows", F.col("first_hash").isNotNull().alias("first"))
            .where("rows > 1 or not first").checkpoint())
    same = docs["doc_id"].eqNullSafe(keys["own_id"]) & (text_hash(docs["text"]) == keys["own_hash"])
    alone = docs.join(broadcast_if_small(keys), same, "left_anti")
    repeated = docs.join(broadcast_if_small(keys.where("first")), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(repeated)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicates(text_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

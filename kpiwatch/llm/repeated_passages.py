"""Passages that occur more than once in a corpus, found byte for byte with suffix arrays.

A passage here is any string of ``length`` bytes. To bring equal ones together without sending
every suffix through the cluster, each passage is named by its anchor: the run of bytes inside
it whose hash is lowest, which depends on the passage alone. Anchors that occur once rule their
passages out. Around the others lie short contexts that hold every passage with that anchor:

* equal contexts repeat as a whole and need no further look;
* the distinct contexts of an anchor are cut back to what any other one shares, and what still
  differs is sorted by suffix, which puts equal passages side by side;
* anchors with very many distinct contexts compare their passages by hash across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.common import broadcast_if_small, slices, text_table
from kpiwatch.llm.suffix_array import suffix_array
from kpiwatch.sources.tables import written

LENGTH = 200
#: Bytes of text whose positions are hashed at once; the arrays then fit the processor's cache.
SLICE = 1 << 18
#: Distinct contexts of one anchor that are sorted in one task.
SORTED_CONTEXTS = 1024

_STEP = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 32) - 1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse, by position."""
    steps = [np.concatenate((np.ones(1, np.uint64), np.full(n, x, np.uint64))) for x in (_STEP, pow(_STEP, -1, 1 << 64))]
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def anchors(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Anchor hash, context hash, text number, context start and size, and the anchor's place, for each anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, gram = len(data), length // 2
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    windows = length - gram + 1
    if n < length:
        return dict.fromkeys(("anchor", "context", "text", "start", "size", "place"), np.empty(0, np.int64))
    up, down = _powers(1 << max(n, 4 * SLICE).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:n])))

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x = (sums[b] - sums[a]) * down[a]
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))

    at = np.arange(n - gram + 1)
    low = (hashed(at, at + gram) & ~_PLACE) | at.astype(np.uint64)
    width = 1
    while width * 2 <= windows:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < windows:
        low = np.minimum(low[: len(low) - windows + width], low[windows - width :])
    inside = np.repeat(ends, sizes)[: len(low)] >= np.arange(len(low)) + length
    chosen = low[inside]
    chosen = (chosen[np.concatenate(([True], chosen[1:] != chosen[:-1]))] & _PLACE).astype(np.int64) if len(chosen) else at[:0]
    text = np.searchsorted(ends, chosen, side="right")
    first = ends[text] - sizes[text]
    start = np.maximum(first, chosen - (length - gram))
    end = np.minimum(ends[text], chosen + length)
    context = hashed(start, end) ^ ((chosen - start).astype(np.uint64) * np.uint64(_STEP))
    return {"anchor": hashed(chosen, chosen + gram).view(np.int64), "context": context.view(np.int64), "text": text,
            "start": start - first, "size": end - start, "place": chosen - start}


def repeated_starts(contexts: list[bytes], places: list[int], length: int) -> list[set[int]]:
    """For each context, the starts of passages that another context holds at the same distance from the anchor."""
    joined = b"".join(contexts)
    owner: list[tuple[int, int] | None] = []
    for i, c in enumerate(contexts):
        usable = len(c) - length + 1
        owner += [(i, at) if at < usable else None for at in range(len(c))]
    found: list[set[int]] = [set() for _ in contexts]
    run: dict[int, list[tuple[int, int]]] = {}
    last = b""

    def close() -> None:
        for same in run.values():
            if len(same) > 1:
                for i, at in same:
                    found[i].add(at)
        run.clear()

    for s in suffix_array(joined):
        if owner[s] is not None:
            passage = joined[s : s + length]
            if passage != last:
                close()
                last = passage
            i, at = owner[s]
            run.setdefault(at - places[i], []).append((i, at))
    close()
    return found


def _shared(sides: list[bytes], width: int) -> list[int]:
    """How many first bytes each side has in common with the one most like it, up to ``width``."""
    values = [int.from_bytes(x[:width].ljust(width, b"\0")) for x in sides]
    order = sorted(range(len(sides)), key=values.__getitem__)
    best = [0] * len(sides)
    for i, j in zip(order, order[1:], strict=False):
        same = min(width - ((values[i] ^ values[j]).bit_length() + 7) // 8, len(sides[i]), len(sides[j]))
        best[i], best[j] = max(best[i], same), max(best[j], same)
    return best


def repeated_in_contexts(contexts: list[bytes], places: list[int], length: int) -> list[list[dict[str, int]]]:
    """For distinct contexts of one anchor, the byte ranges of passages that another context holds too."""
    gram = length // 2
    left = _shared([c[:p][::-1] for c, p in zip(contexts, places, strict=True)], length - gram)
    right = _shared([c[p + gram :] for c, p in zip(contexts, places, strict=True)], length - gram)
    alike: dict[tuple[bytes, int], list[int]] = {}
    for i, (c, p) in enumerate(zip(contexts, places, strict=True)):
        if left[i] + gram + right[i] >= length:
            alike.setdefault((c[p - left[i] : p + gram + right[i]], left[i]), []).append(i)
    starts = repeated_starts([c for c, _ in alike], [p for _, p in alike], length) if len(alike) > 1 else [set() for _ in alike]
    found: list[list[dict[str, int]]] = [[] for _ in contexts]
    for (text, place), own, some in zip(alike, alike.values(), starts, strict=True):
        for i in own:
            ahead = places[i] - place
            found[i] = _ranges([s + ahead for s in (range(len(text) - length + 1) if len(own) > 1 else some)], length)
    return found


def _ranges(starts: list[int], length: int) -> list[dict[str, int]]:
    """The byte ranges that passages at ``starts`` cover."""
    out: list[dict[str, int]] = []
    for s in sorted(starts):
        if out and s <= out[-1]["to"]:
            out[-1]["to"] = s + length
        else:
            out.append({"from": s, "to": s + length})
    return out


RANGES = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``text_hash`` and ``ranges``: for each text, the byte ranges that repeated passages cover, merged and in order.

    Texts without repeats have no row. Copies of a text share its row.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.octet_length("text") >= length).withColumn("text_hash", F.xxhash64("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            found = anchors([t.encode() for t in batch.column("text").to_pylist()], length)
            columns = [found["anchor"], found["context"], batch.column("text_hash").to_numpy()[found["text"]],
                       *(found[c].astype(np.int32) for c in ("start", "size", "place"))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "context", "text_hash", "start", "size", "place"])

    seen = written(texts.mapInArrow(find, "anchor long, context long, text_hash long, start int, size int, place int"), "anchors")
    often = written(seen.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "frequent-anchors")
    seen = written(seen.join(broadcast_if_small(often), "anchor"), "repeated-anchors")
    one = F.min(F.struct("text_hash", "start", "size", "place")).alias("one")
    contexts = written(seen.groupBy("anchor", "context").agg(F.count("*").alias("n"), one).select("anchor", "context", "n", "one.*"), "distinct-contexts")
    several = contexts.groupBy("anchor").agg(F.count("*").alias("m"), F.min("n").alias("least")).where("m > 1 and least = 1").select("anchor", "m")
    wanted = written(contexts.join(several, "anchor").groupBy("text_hash")
                     .agg(F.collect_list(F.struct("anchor", "context", "m", "start", "size", "place")).alias("wanted")), "wanted-contexts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted"), strict=True):
                data = text.as_py().encode()
                rows = wanted.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], pa.int64()) for c in ("anchor", "context", "m")]
                    + [pa.array([r["place"] for r in rows], pa.int32()),
                       pa.array([data[r["start"] : r["start"] + r["size"]] for r in rows], pa.binary())],
                    names=["anchor", "context", "m", "place", "bytes"])

    # Copies of a text give the same contexts again; one of each is kept.
    near = written(texts.join(wanted, "text_hash").select("text", "wanted")
                   .mapInArrow(cut, "anchor long, context long, m long, place int, bytes binary")
                   .groupBy("anchor", "context").agg(F.min("m").alias("m"), F.min(F.struct("place", "bytes")).alias("c"))
                   .select("anchor", "context", "m", "c.*"), "contexts")

    def sort(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            contexts, out = [], []
            for own in batch.column("own").to_pylist():
                contexts += [c["context"] for c in own]
                out += repeated_in_contexts([c["bytes"] for c in own], [c["place"] for c in own], length)
            owners = np.repeat(batch.column("anchor").to_numpy(), [len(x) for x in batch.column("own")])
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(contexts, pa.int64()), pa.array(out, RANGES)], names=["anchor", "context", "ranges"])

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, place, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "place", "bytes")), strict=True):
                starts = range(len(data) - length + 1)
                digests = [xxhash.xxh3_64_intdigest(data[s : s + length], anchor & 0xFFFFFFFF ^ (place - s + length)) for s in starts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(digests), anchor)), pa.array(np.full(len(digests), context)), pa.array(starts, pa.int32()),
                    pa.array(np.array(digests, np.uint64).view(np.int64))], names=["anchor", "context", "at", "digest"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = pa.array([_ranges(starts, length) for starts in batch.column("at").to_pylist()], RANGES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], ranges], names=["anchor", "context", "ranges"])

    spans = "array<struct<from:int,to:int>>"
    sorted_ranges = (near.where(F.col("m") <= SORTED_CONTEXTS).groupBy("anchor").agg(F.collect_list(F.struct("context", "place", "bytes")).alias("own"))
                     .mapInArrow(sort, f"anchor long, context long, ranges {spans}"))
    passages = written(near.where(F.col("m") > SORTED_CONTEXTS).select("anchor", "context", "place", "bytes").mapInArrow(
        hash_passages, "anchor long, context long, at int, digest long"), "passages")
    shared = passages.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    hashed_ranges = (passages.join(shared, "digest").groupBy("anchor", "context").agg(F.collect_list("at").alias("at"))
                     .mapInArrow(merge, f"anchor long, context long, ranges {spans}"))
    whole = contexts.where((F.col("n") > 1) & (F.col("size") >= length)).select(
        "anchor", "context", F.array(F.struct(F.lit(0).alias("from"), F.col("size").alias("to"))).alias("ranges"))
    ranges = written(whole.unionByName(sorted_ranges).unionByName(hashed_ranges).where("size(ranges) > 0"), "ranges")

    hits = (seen.join(ranges, ["anchor", "context"])
            .select("text_hash", F.explode(F.transform("ranges", lambda r: F.struct((r["from"] + F.col("start")).alias("from"),
                                                                                  (r["to"] + F.col("start")).alias("to")))).alias("r"))
            .distinct())
    return merge_ranges(hits.select("text_hash", "r.*"))


def merge_ranges(hits: DataFrame) -> DataFrame:
    """One row for each ``text_hash`` with its overlapping and touching ranges merged."""
    own = Window.partitionBy("text_hash").orderBy("from", "to")
    reach = F.max("to").over(own.rowsBetween(Window.unboundedPreceding, -1))
    islands = hits.withColumn("new", F.when(F.col("from") <= reach, 0).otherwise(1)).withColumn("island", F.sum("new").over(own))
    return (islands.groupBy("text_hash", "island").agg(F.min("from").alias("from"), F.max("to").alias("to"))
            .groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("ranges")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's bytes with all repeated passages removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary,
    as a cut may split a character). A byte goes if any string of ``length`` bytes over it starts
    anywhere else too, in the same text or another; the input decides, not what is left. Null,
    empty and shorter texts lose nothing. Repeated rows count as copies of each other. Other
    columns are ignored.
    """
    found = written(repeated_ranges(docs, length), "repeated-ranges")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            removed, spans, sizes, kept = [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
                data, parts, at = text.as_py().encode(), [], 0
                for r in ranges or []:
                    parts.append(data[at : r["from"]])
                    at = r["to"]
                kept.append(b"".join([*parts, data[at:]]))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(ranges or []))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(found, F.xxhash64("text") == F.col("text_hash"), "left").select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in 200-byte passages, with a digest of the rest."""
    return remove_repeats(text_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Personal data in texts: fixed formats, and identifiers found through the words before them.

Emails, IP addresses, card numbers and phone numbers are matched by their format. These seeds
show which words come before an identifier. Spark scores the graph of such cues and the
values that follow them in a few iterations: a cue is as good as the values it precedes, a
value as good as its cues. Where a cue is nearly always followed by one kind of personal
data, other identifiers behind it are taken for the same kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import broadcast_if_small, text_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: An identifier of unknown kind: letters, digits and joining marks around a digit.
DIGITS = re.compile(r"[0-9]++[\w.+@/-]*+")
IDENTIFIER_MARK = re.compile(r"[\w.+@/-]")
MIN_IDENTIFIER = 6
#: The last two words or marks before an identifier.
CUE = re.compile(r"(?:\w+|[^\w\s]+)\s*(?:\w+|[^\w\s]+)\s*\Z")
CUE_CHARS = 48

#: Distinct seed values that must follow a cue, and the share of one kind that makes it reliable.
MIN_SEEDS, RELIABLE = 5, 0.8
ITERATIONS = 3

SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = at = 0
    while (at := text.find("@", max(at, end))) >= 0:
        start = at
        while start > end and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at += 1


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of every match of a fixed format, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans)


def _identifiers(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Identifiers that touch no span."""
    end, ahead = 0, 0
    for m in DIGITS.finditer(text):
        start = m.start()
        while start > end and IDENTIFIER_MARK.match(text, start - 1):
            start -= 1
        while ahead < len(spans) and spans[ahead][2] <= start:
            ahead += 1
        free = all(s[0] >= m.end() or s[2] <= start for s in spans[max(0, ahead - 3) : ahead + 1])
        if free and m.end() - start >= MIN_IDENTIFIER:
            yield start, m.end()
        end = m.end()


def _cue(text: str, start: int) -> str | None:
    before = CUE.search(text[max(0, start - CUE_CHARS) : start].lower())
    return " ".join(before[0].split()) if before else None


def _scan(docs: DataFrame) -> DataFrame:
    """Base spans of every row, and the cue and value of each span and each other identifier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, seen = [], []
            for text in batch.column("text").to_pylist():
                found = base_spans(text or "")
                spans.append([{"start": a, "kind_no": k, "end": b, "kind": KINDS[k]} for a, k, b in found])
                others = [(a, -1, b) for a, b in _identifiers(text or "", found)]
                seen.append([{"start": a, "end": b, "kind_no": k, "cue": cue, "value": text[a:b]}
                             for a, k, b in found + others if (cue := _cue(text, a))])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))),
                pa.array(seen, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind_no", pa.int32()), ("cue", pa.string()), ("value", pa.string())]))),
            ], names=["doc_id", "text_hash", "base", "seen"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, text_hash long, base array<{SPAN}>, "
                                "seen array<struct<start:int,end:int,kind_no:int,cue:string,value:string>>")


def reliable_cues(seen: DataFrame) -> DataFrame:
    """``cue`` and the ``kind_no`` it announces, from rows of ``cue``, ``value`` and ``kind_no`` (-1: unknown).

    Values count once for each cue, however many copies of a text repeat them.
    """
    edges = seen.groupBy("cue", "value").agg(F.max("kind_no").alias("kind_no"))
    seeded = edges.groupBy("cue").agg(F.count_if(F.col("kind_no") >= 0).alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    edges = edges.join(seeded.select("cue"), "cue").checkpoint()
    shares = [F.when(F.col("kind_no") == k, 1.0).when(F.col("kind_no") >= 0, 0.0).otherwise(F.col(f"v{k}")).alias(f"v{k}")
              for k in range(len(KINDS))]
    values = edges.select("cue", "value", "kind_no", *[F.lit(0.0).alias(f"v{k}") for k in range(len(KINDS))])
    for _ in range(ITERATIONS):
        cues = values.select("cue", *shares).groupBy("cue").agg(*[F.avg(f"v{k}").alias(f"c{k}") for k in range(len(KINDS))]).checkpoint()
        scored = edges.join(cues, "cue")
        best = scored.where("kind_no < 0").groupBy("value").agg(*[F.max(f"c{k}").alias(f"v{k}") for k in range(len(KINDS))])
        values = edges.join(best, "value", "left").fillna(0.0)
    top = F.greatest(*[F.struct(F.col(f"c{k}").alias("share"), F.lit(k).alias("kind_no")) for k in range(len(KINDS))])
    return cues.select("cue", top.alias("top")).where(F.col("top.share") >= RELIABLE).select("cue", "top.kind_no")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``: ``doc_id``, ``text_hash``, ``base`` and ``spans``.

    Both list ``start``, ``end`` (code points, end excluded) and ``kind`` in order; ``base``
    holds the matches of fixed formats, ``spans`` also what reliable cues add. Null and empty
    texts have none; repeated rows are treated alike. Other columns are ignored.
    """
    scanned = _scan(docs).withColumn("row_no", F.monotonically_increasing_id()).checkpoint()
    seen = scanned.select("row_no", F.explode("seen").alias("s")).select("row_no", "s.*")
    cues = reliable_cues(seen).withColumnRenamed("kind_no", "new_kind")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("new_kind") + 1)
    added = (seen.where("kind_no < 0").join(cues, "cue").groupBy("row_no")
             .agg(F.collect_list(F.struct("start", F.col("new_kind").alias("kind_no"), "end", kind.alias("kind"))).alias("added")))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return scanned.join(added, "row_no", "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``."""
    found = (personal_data(docs).where("size(spans) > 0").dropDuplicates(["text_hash"])
             .select(F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans")).checkpoint())
    merged = F.aggregate(
        found["found_spans"], F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
            F.concat(done["text"], F.substring(docs["text"], done["at"] + 1, s["start"] - done["at"]),
                     F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("text"), s["end"].alias("at"))))
    text = F.concat(merged["text"], F.substring(docs["text"], merged["at"] + 1, F.length(docs["text"])))
    joined = docs.join(broadcast_if_small(found), F.xxhash64(docs["text"].cast("string")) == found["found_hash"], "left")
    return joined.select(*[F.when(found["found_spans"].isNull(), docs["text"]).otherwise(text).alias("text") if c == "text"
                           else docs[c] for c in docs.columns])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed formats, all spans."""
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(text_table(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))

"""Secrets in texts: certain ones by their format, uncertain ones by the parts that belong with them.

A credential has several parts: an identifier such as a key id or a user name, the secret itself
and the endpoint that takes them. Assigned passwords and tokens, AKIA key ids and long
hexadecimal strings are reported wherever they stand. A random-looking word, a user name or an
address alone proves nothing. Spark joins each such weak part with the parts near it in the same
scope, a block of lines without a blank one. It is reported if together they have all three
roles, or an identifier or endpoint beside a secret where one part is certain.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.llm.common import text_table

#: Kinds in the order in which spans with the same start are listed; the last three are weak.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
N_CERTAIN = 3
#: The role of each kind's part in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "secret": "secret", "endpoint": "endpoint"}

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}+")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:access_?key_?id|client_?id|account|user_?name|user|login)["']?\x20{0,8}[:=]\x20{0,8}["']?([\w.@+-]{3,}+)""",
                        re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,14}://[^\s"'<>]++|(?<![A-Za-z0-9])(?:host|server|endpoint)["']?\x20{0,8}[:=]\x20{0,8}["']?[\w.:-]{4,}+""",
                      re.ASCII | re.IGNORECASE)
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
#: Each match of a pattern holds one of these words in some case. Most texts hold none, so their slower search is left out.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
IDENTIFIER_WORDS = ("access", "client", "account", "user", "login")
ENDPOINT_WORDS = ("://", "host", "server", "endpoint")
#: Bits a character from which a word with letters and digits looks random.
MIN_ENTROPY = 3.0
BLANK_LINE = re.compile(r"\n[ \t\r]*+\n")

#: Code points between the beginnings of parts that may belong together.
REACH = 300

SPAN = "struct<start:int,kind_no:int,end:int>"


def _matches(pattern: re.Pattern, text: str, lowered: str, words: tuple[str, ...]) -> Iterator[re.Match]:
    return pattern.finditer(text) if any(word in lowered for word in words) else iter(())


def certain_spans(text: str, lowered: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of every assigned secret, key id and hexadecimal string, in order."""
    spans = [(m.start(), 0, m.end()) for m in _matches(ASSIGN, text, lowered, ASSIGN_WORDS) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _looks_random(word: str) -> bool:
    if not (any(map(str.isdigit, word)) and any(map(str.isalpha, word))):
        return False
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) >= MIN_ENTROPY


def weak_spans(text: str, lowered: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Possible parts of credentials that touch neither a certain span nor each other, in order.

    Random-looking words are not looked for in a text without any identifier or endpoint, where they can't be reported.
    """
    found = [(m.start(1), 3, m.end(1)) for m in _matches(IDENTIFIER, text, lowered, IDENTIFIER_WORDS)]
    found += [(m.start(), 5, m.end()) for m in _matches(ENDPOINT, text, lowered, ENDPOINT_WORDS)]
    if found or any(KINDS[kind] == "access" for _, kind, _ in certain):
        found += [(m.start(), 4, m.end()) for m in WORD.finditer(text) if _looks_random(m[0])]
    free, end, ahead, covered = [], 0, 0, 0
    for start, kind, stop in sorted(found):
        while ahead < len(certain) and certain[ahead][0] < stop:
            covered = max(covered, certain[ahead][2])
            ahead += 1
        if start >= max(end, covered):
            free.append((start, kind, stop))
            end = stop
    return free


def _scan(docs: DataFrame) -> DataFrame:
    """Certain spans of every row, and all parts with their scope where some are weak."""
    span = pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32())])
    part = pa.struct([("scope", pa.int32()), *span])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, parts = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                lowered = text.lower()
                certain = certain_spans(text, lowered)
                weak = weak_spans(text, lowered, certain)
                breaks = [m.start() for m in BLANK_LINE.finditer(text)] if weak else []
                base.append([dict(zip(("start", "kind_no", "end"), s)) for s in certain])
                parts.append([{"scope": bisect(breaks, a), "start": a, "kind_no": k, "end": b} for a, k, b in certain + weak] if weak else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(parts, pa.list_(part))],
                                             names=["doc_id", "base", "parts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, base array<{SPAN}>, parts array<struct<scope:int,start:int,kind_no:int,end:int>>")


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """The weak parts among rows of ``row_no``, ``scope``, ``start``, ``kind_no`` and ``end`` that complete a credential.

    Each part is joined with those of its scope that begin at most ``reach`` code points away.
    """
    near = Window.partitionBy("row_no", "scope").orderBy("start").rangeBetween(-reach, reach)

    def holds(test: Column) -> Column:
        return F.max(test).over(near)

    def role(name: str) -> Column:
        return F.col("kind_no").isin([i for i, kind in enumerate(KINDS) if ROLES[kind] == name])

    found = parts.select("*", holds(role("identifier")).alias("i"), holds(role("secret")).alias("s"), holds(role("endpoint")).alias("e"),
                         holds(F.col("kind_no") < N_CERTAIN).alias("certain"))
    complete = F.col("s") & (F.col("i") & F.col("e") | (F.col("i") | F.col("e")) & F.col("certain"))
    return found.where((F.col("kind_no") >= N_CERTAIN) & complete).select("row_no", "start", "kind_no", "end")


def credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Secrets of every row of ``docs``: ``doc_id``, ``base`` and ``spans``.

    Both list ``start``, ``kind_no`` (a place in ``KINDS``) and ``end`` in order, in code points, end
    excluded. ``base`` holds the certain ones, ``spans`` also the weak parts that complete a
    credential. Null and empty texts have none; repeated rows each get theirs; other columns are ignored.
    """
    scanned = _scan(docs).withColumn("row_no", F.monotonically_increasing_id()).checkpoint()
    parts = scanned.select("row_no", F.explode("parts").alias("p")).select("row_no", "p.*")
    added = linked_parts(parts, reach).groupBy("row_no").agg(F.collect_list(F.struct("start", "kind_no", "end")).alias("added"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return scanned.join(added, "row_no", "left").select("doc_id", "base", spans.alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a digest of them, all spans."""
    counts = [F.size(F.filter("base", lambda s: s["kind_no"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:N_CERTAIN])]
    return credentials(text_table(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))

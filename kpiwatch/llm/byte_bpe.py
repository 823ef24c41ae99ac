"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is cut into short pieces by a split pattern. The distinct pieces of a slice of rows
become one table of (piece, position, token id) rows, starting from single bytes. Each step
of a recursive query joins neighbouring tokens to the merge table and contracts, in every
piece, the leftmost pair of the lowest rank, until no piece has a pair left. A worker remembers
the tokens of the pieces it has met. Decoding joins token ids to the vocabulary and aggregates
their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import slices, text_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Memory of a task's DuckDB connection; its tables hold one slice of rows.
DUCKDB_MEMORY = "350MB"

#: Tokens that a worker remembers for the pieces it has merged, before it starts afresh.
KNOWN_TOKENS = 4_000_000

#: Contracts the leftmost pair of the lowest rank in each piece. The rank of a pair is the id of the token
#: it becomes; ``best`` is rank * 2^32 + place. A piece is a key, so a turn replaces the one before it.
MERGE_SQL = """
WITH RECURSIVE word(piece, ids) USING KEY (piece) AS (
    SELECT piece, list(id ORDER BY pos) FROM pieces GROUP BY piece
    UNION ALL
    (WITH token AS (
        SELECT piece, unnest(ids[:-2]) AS id, unnest(ids[2:]) AS next_id, generate_subscripts(ids[2:], 1) AS place
        FROM word
    ), lowest AS (
        SELECT piece, min((merged::BIGINT << 32) + place) AS best
        FROM token JOIN merges ON left_id = id AND right_id = next_id GROUP BY piece
    )
    SELECT piece, ids[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER] || ids[(best & 4294967295) + 2:]
    FROM word JOIN lowest USING (piece))
)
SELECT piece, ids FROM word ORDER BY piece
"""

#: Bytes from which a piece is merged by ``LONG_MERGE_SQL``, which needs far fewer turns for the same tokens.
LONG_PIECE = 256

#: As ``MERGE_SQL``, but a turn also contracts the other places of the lowest pair, unless a pair that is
#: lower still can come of it (``repeats``); of overlapping places, every second one. The rows are
#: tokens, keyed by their first byte. A token swallowed by its neighbour has no id.
LONG_MERGE_SQL = """
WITH RECURSIVE step(piece, pos, id) USING KEY (piece, pos) AS (
    SELECT piece, pos, id FROM pieces
    UNION ALL
    (WITH pair AS (
        SELECT piece, pos, id, lead(id) OVER (PARTITION BY piece ORDER BY pos) AS next_id,
               row_number() OVER (PARTITION BY piece ORDER BY pos) AS place
        FROM step WHERE id IS NOT NULL
    ), ranked AS (
        SELECT piece, place, merged, repeats
        FROM pair JOIN merges ON left_id = id AND right_id = next_id
    ), lowest AS (
        SELECT piece, place, merged, repeats, row_number() OVER (PARTITION BY piece ORDER BY place) AS nth
        FROM ranked JOIN (SELECT piece, min(merged) AS merged FROM ranked GROUP BY piece) USING (piece, merged)
    ), contracted AS (
        SELECT piece, place, merged FROM lowest WHERE repeats OR nth = 1
        QUALIFY row_number() OVER (PARTITION BY piece, place - nth ORDER BY place) % 2 = 1
    ), changed AS (
        SELECT piece, place, merged FROM contracted UNION ALL SELECT piece, place + 1, NULL FROM contracted
    )
    SELECT piece, pos, CASE WHEN changed.place IS NULL THEN id ELSE merged END
    FROM pair LEFT JOIN changed USING (piece, place)
    WHERE piece IN (SELECT piece FROM contracted))
)
SELECT piece, list(id ORDER BY pos) AS ids FROM step WHERE id IS NOT NULL GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT row_no, string_agg(hex, '' ORDER BY pos) AS hex
FROM tokens JOIN vocabulary USING (id) GROUP BY row_no ORDER BY row_no
"""


def read_vocabulary(path: str) -> bytes:
    """The rank file's content: a base64 token and its rank per line. It is a parameter of bounded size."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder of one vocabulary, with its tables in a DuckDB connection."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": DUCKDB_MEMORY, "temp_directory": ""})
        left, right, merged = np.array(merges, np.int32).T
        lower_next = np.concatenate((left[merged < left], right[merged < right]))
        self._forget()
        tables = {
            "merges": pa.table({"left_id": left, "right_id": right, "merged": merged, "repeats": ~np.isin(merged, lower_next)}),
            "vocabulary": pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]}),
        }
        for name, rows in tables.items():
            self.db.register("loaded", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.db.unregister("loaded")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        pieces = [self.split(t) for t in texts]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = [p for ps in pieces for p in ps]
        unknown = [p for p in dict.fromkeys(flat) if p not in self.known]
        if unknown:
            coded = [p.encode() for p in unknown]
            for query, group in ((MERGE_SQL, [p for p in coded if len(p) < LONG_PIECE]),
                                 (LONG_MERGE_SQL, [p for p in coded if len(p) >= LONG_PIECE])):
                if group:
                    self.known.update((p.decode(), i) for i, p in enumerate(group, len(self.known)))
                    self.known_ids = pa.concat_arrays([self.known_ids, self._merge(group, query)])
        per_piece = self.known_ids.take(pa.array(np.fromiter(map(self.known.__getitem__, flat), np.int32, len(flat))))
        if len(self.known_ids.values) > KNOWN_TOKENS:
            self._forget()
        sizes = np.concatenate(([0], np.cumsum(pc.list_value_length(per_piece).to_numpy())))
        ends = np.concatenate(([0], np.cumsum(counts)))
        return pa.ListArray.from_arrays(pa.array(sizes[ends].astype(np.int32)), per_piece.flatten())

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _merge(self, pieces: list[bytes], query: str) -> pa.ListArray:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        self.db.register("pieces", pa.table({
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "pos": np.arange(lengths.sum()) - np.repeat(starts, lengths),
            "id": self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)],
        }))
        merged = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
        self.db.unregister("pieces")
        return merged.cast(pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = ids.flatten()
        self.db.register("tokens", pa.table({
            "row_no": np.repeat(np.arange(len(ids), dtype=np.int32), lengths), "pos": np.arange(len(flat)), "id": flat}))
        out = self.db.execute(DECODE_SQL).fetchall()
        self.db.unregister("tokens")
        found = dict(out)
        return [bytes.fromhex(found.get(i, "")) for i in range(len(ids))]


@lru_cache(maxsize=1)
def open_vocabulary(vocabulary: bytes) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(vocabulary)


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of ``text``, and ``decoded_sha256`` of the bytes they decode to.

    The digest equals that of the text's UTF-8 bytes, which shows the tokens to be whole. Null and empty
    texts have no tokens; columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = open_vocabulary(shared.value)
        for batch in slices(batches, "text"):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            digests = pa.array([hashlib.sha256(x).hexdigest() for x in bpe.decode(ids)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, digests], names=[*batch.schema.names, "tokens", "decoded_sha256"])

    rows = docs.drop("tokens", "decoded_sha256")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, tokens array<int>, decoded_sha256 string")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text and decode its ids again, keeping digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes) for every row; null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = open_vocabulary(shared.value)
        for batch in slices(batches, "text"):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), ",")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined.to_pylist()]),
                pa.array([hashlib.sha256(x).hexdigest() for x in bpe.decode(ids)]),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document under the vocabulary in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return round_trip(text_table(spark, base_dir, "documents"), path)

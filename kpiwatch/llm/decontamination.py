"""Benchmark decontamination: find word passages of test items inside training documents.

A passage ("window") is a run of consecutive words of an item. Scanning a document for every
window at every word would touch each word many times, so the scan probes only every few
words: any occurrence of a window of k words fully covers one of the aligned blocks of
``(k + 1) // 2`` words. Block hashes of the documents meet the broadcast set of block hashes
of the items; the few rows that match carry the words around the block, in which the windows
are then compared as text. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import ASCII_UPPER, broadcast_if_small, text_hash, text_table

#: What separates words; letters of any script and digits belong to words.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def split_words(text: str) -> Column:
    """The words of a text in their own case; none for null."""
    return F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SEPARATOR + "+"), lambda w: w != "")


def _plain(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def _run(words: str, start: Column, length: int) -> Column:
    return F.array_join(F.slice(F.col(words), start, length), " ")


def _block_hash(words: str, start: Column, length: int) -> Column:
    """Equal for runs that differ in case only, so the documents need no case folding of their own."""
    return F.xxhash64(F.lower(_run(words, start, length)))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Every distinct window with its word count and the ids of the items that hold it.

    An item with fewer words than a window, but not none, is one window.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), split_words("text").alias("w")).where("size(w) > 0")
    last = F.greatest(F.size("w") - window_words + 1, F.lit(1))
    each = words.select("item_id", F.least(F.size("w"), F.lit(window_words)).alias("n"),
                        F.explode(F.transform(F.sequence(F.lit(1), last),
                                              lambda i: _plain(_run("w", i, window_words)))).alias("window"))
    return each.groupBy("window", "n").agg(F.collect_set("item_id").alias("items"))


def _same_document(docs: DataFrame, hits: DataFrame) -> Column:
    """Whether a row of ``docs`` is the document of a row of ``hits``; ids may be null or stand for several texts."""
    return docs["doc_id"].eqNullSafe(hits["hit_id"]) & (text_hash(docs["text"]) == hits["hit_hash"])


def occurrences(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Each place where a window occurs: ``doc_id``, ``text_hash``, ``start`` and ``end`` (words from 1), ``items``."""
    windows = item_windows(items, window_words).checkpoint()
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # at most window_words values
    words = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), split_words("text").alias("w"))
    found = None
    for n in lengths:
        block = (n + 1) // 2
        own = windows.where(F.col("n") == n).select("window", "items")
        blocks = (own.select(F.split("window", " ").alias("w"))
                  .select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(n - block + 1)),
                                                lambda i: _block_hash("w", i, block))).alias("probe"))
                  .distinct().checkpoint())

        def around(i: Column) -> Column:
            first = F.greatest(i - (n - block), F.lit(1))
            return F.struct(_block_hash("w", i, block).alias("probe"), first.alias("first"),
                            F.slice("w", first, i + n - first).alias("near"))

        hits = (words.where(F.size("w") >= n)
                .select("doc_id", "text_hash",
                        F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - block + 1, F.lit(block)), around)).alias("b"))
                .select("doc_id", "text_hash", "b.*").join(broadcast_if_small(blocks), "probe")
                .where(F.size("near") >= n)
                .select("doc_id", "text_hash", "first",
                        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("near") - n + 1),
                                                 lambda i: _plain(_run("near", i, n)))).alias("at", "window"))
                .join(broadcast_if_small(own), "window")
                .select("doc_id", "text_hash", (F.col("first") + F.col("at")).alias("start"),
                        (F.col("first") + F.col("at") + n - 1).alias("end"), "items"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, text_hash long, start int, end int, items array<string>")
    return found


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """For every row of ``docs``: words, words inside any occurrence, and the items that occur.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``n_items``, ``item_ids`` (sorted as strings),
    ``spans`` (merged word ranges, from 1, end included) and ``contaminated``. Null texts and
    texts without words have no hits; each row has the hits of its own text only, also where
    ``doc_id`` is null or repeated. Other columns are ignored.
    """
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"] - 1),
            F.concat(F.slice(done, 1, F.size(done) - 1),
                     F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                      F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))))
    hits = (occurrences(docs, items, window_words).groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
            .agg(merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"] + 1)
    sizes = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.size(split_words("text")).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return (sizes.join(hits, same, "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.col("spans").isNotNull().alias("contaminated")))


def remove_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without the documents in which a window of an item occurs; columns stay as they are."""
    hits = (occurrences(docs, items, window_words)
            .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct().checkpoint())
    return docs.join(broadcast_if_small(hits), _same_document(docs, hits), "left_anti")


def remove_passages(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` with the words inside any occurrence cut out of ``text``, with what stood before each."""
    spans = (contamination(docs, items, window_words).where("contaminated").distinct()
             .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("spans").alias("hit_spans")))
    word = SEPARATOR.replace("[", "[^", 1)
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"{SEPARATOR}*{word}+|{SEPARATOR}+$"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans["hit_spans"], lambda s: (i + 1).between(s["start"], s["end"])))
    text = F.when(spans["hit_spans"].isNull(), docs["text"]).otherwise(F.array_join(kept, "")).alias("text")
    return docs.join(spans, _same_document(docs, spans), "left").select(*[docs[c] if c != "text" else text for c in docs.columns])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words, and which items."""
    found = contamination(text_table(spark, base_dir, "documents"), text_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")

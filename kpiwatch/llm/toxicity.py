"""Toxicity scores from a small convolutional text classifier trained with numpy.

Words are hashed to embeddings, filters of several widths slide over the text, and the
largest response of each filter decides, so a single passage suffices in a text of any length.
A threshold is calibrated for each language, told from the text's own function words, and
scores are shifted so that every language's threshold lies at the same value. The filters learn
from a bounded sample; the thresholds come from all other labelled texts, and both weigh
either label by its share of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.common import broadcast_if_small, slices, text_table
from kpiwatch.llm.word_hashes import LETTERS, Words, hash_words

THRESHOLD = 0.3
#: Labelled rows of either label that training uses at most, drawn by a hash of their id.
SAMPLE_ROWS = 2500
BUCKETS = 1 << 22
DIM, FILTERS, WIDTHS = 6, 6, (1, 2, 3)
#: Training texts in which a word must occur to get an embedding; other words share a neutral one.
MIN_TEXTS = 3
EPOCHS, RATE = 6, 0.05
CONV_ROWS = 1 << 17

#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with as",
    "fr": "le les des et une du est que dans pour qui au",
    "de": "der die und das den von ist mit dem ein nicht auch",
    "es": "el los las y del por con una para se su lo",
}


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - 22)).astype(np.int64)


LANGUAGE_BUCKETS = [_buckets(hash_words([words.encode()], LETTERS)) for words in FUNCTION_WORDS.values()]


def _language(buckets: np.ndarray) -> int:
    """The language with most function words in the text; one past the last if there are none."""
    counts = [int(np.isin(buckets, own).sum()) for own in LANGUAGE_BUCKETS]
    return int(np.argmax(counts)) if max(counts) else len(counts)


def _logit(p: np.ndarray | float) -> np.ndarray | float:
    return np.log(p) - np.log1p(-np.asarray(p))


@dataclass
class TextClassifier:
    """Embeddings of the known buckets (row 0: any other word), filters, output weights and thresholds."""

    known: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float
    shifts: np.ndarray

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, buckets), len(self.known) - 1)
        return np.where(self.known[at] == buckets, at + 1, 0) if len(self.known) else np.zeros(len(buckets), np.int64)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response over the text, and where it is."""
        best, places = [], []
        for filters, bias in zip(self.filters, self.biases, strict=True):
            width = len(filters)
            padded = np.concatenate((rows, np.zeros(max(0, width - len(rows)), np.int64)))
            top, place = np.full(FILTERS, -np.inf), np.zeros(FILTERS, np.int64)
            for i in range(0, len(padded) - width + 1, CONV_ROWS):
                part = padded[i : i + CONV_ROWS + width - 1]
                n = len(part) - width + 1
                out = sum(self.embeddings[part[j : j + n]] @ filters[j] for j in range(width))
                at = out.argmax(axis=0)
                value = out[at, np.arange(FILTERS)]
                place = np.where(value > top, at + i, place)
                top = np.maximum(value, top)
            best.append(top + bias)
            places.append(place)
        return np.concatenate(best), places

    def raw(self, buckets: np.ndarray) -> float:
        return float(np.maximum(self.pooled(self.rows(buckets))[0], 0) @ self.weights + self.offset)

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(buckets) + self.shifts[_language(buckets)], -30, 30))))


def _calibrates(n: int) -> np.ndarray:
    """Which of ``n`` training texts only calibrate the thresholds: every fourth."""
    return np.arange(n) % 4 == 3


def train(texts: list[str | None], labels: np.ndarray, weights: np.ndarray | None = None, seed: int = 11) -> TextClassifier:
    """Fit the classifier on labelled texts; every fourth text only calibrates the thresholds.

    ``weights`` says how many texts each one stands for, if the labels' shares are not the true ones.
    """
    rng = np.random.default_rng(seed)
    docs = [_buckets(hash_words([(t or "").encode()], LETTERS)) for t in texts]
    labels = np.asarray(labels, float)
    weights = np.ones(len(docs)) if weights is None else np.asarray(weights, float)
    holds = _calibrates(len(docs))
    fit = np.flatnonzero(~holds)
    share = weights / weights[fit].mean() if len(fit) else weights
    prior = np.clip((labels * share)[fit].mean() if len(fit) else 0.1, 0.02, 0.98)
    seen = [np.unique(docs[i]) for i in fit]
    found, inverse = np.unique(np.concatenate([*seen, np.empty(0, np.int64)]), return_inverse=True)
    texts_with = np.bincount(inverse, minlength=len(found))
    lengths = [len(s) for s in seen]
    weight_with = np.bincount(inverse, np.repeat(share[fit], lengths), minlength=len(found))
    toxic_with = np.bincount(inverse, np.repeat((labels * share)[fit], lengths), minlength=len(found))
    often = texts_with >= MIN_TEXTS
    toxic_share = (toxic_with + 2 * prior) / (weight_with + 2)
    embeddings = rng.normal(0, 0.05, (often.sum() + 1, DIM))
    embeddings[0] = 0
    embeddings[1:, 0] += (_logit(np.clip(toxic_share, 0.01, 0.99)) - _logit(prior))[often] / 3
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[0, 0] += 1 / len(f)
    model = TextClassifier(found[often], embeddings, filters, [np.full(FILTERS, -0.2) for _ in WIDTHS],
                           np.full(FILTERS * len(WIDTHS), 0.2), float(_logit(prior)), np.zeros(len(FUNCTION_WORDS) + 1))
    rows = [model.rows(d) for d in docs]
    speed = {id(x): np.full(x.shape, 1e-3) for x in [embeddings, *filters, *model.biases, model.weights]}

    def step(x: np.ndarray, at: tuple | slice, gradient: np.ndarray) -> None:
        speed[id(x)][at] += gradient**2
        x[at] -= RATE * gradient / np.sqrt(speed[id(x)][at])

    for _ in range(EPOCHS):
        for i in rng.permutation(fit):
            pooled, places = model.pooled(rows[i])
            active = np.maximum(pooled, 0)
            error = share[i] * (1 / (1 + np.exp(-np.clip(active @ model.weights + model.offset, -30, 30))) - labels[i])
            back = np.where(pooled > 0, error * model.weights, 0)
            step(model.weights, slice(None), error * active + 1e-4 * model.weights)
            model.offset -= 0.01 * error
            for w, (f, bias, place) in enumerate(zip(filters, model.biases, places, strict=True)):
                own = back[w * FILTERS : (w + 1) * FILTERS]
                if not own.any():
                    continue
                step(bias, slice(None), own)
                for j in range(len(f)):
                    at = place + j
                    words = np.where(at < len(rows[i]), rows[i][np.minimum(at, len(rows[i]) - 1)], 0) if len(rows[i]) else at * 0
                    down = f[j].T * own[:, None]
                    step(f, (j,), (embeddings[words] * own[:, None]).T)
                    for k in np.flatnonzero((words > 0) & (own != 0)):
                        step(embeddings, (words[k],), down[k])
    held = np.flatnonzero(holds)
    raw = np.array([model.raw(docs[i]) for i in held])
    calibrate(model, raw, np.array([_language(docs[i]) for i in held]), labels[held], np.ones(len(held)), weights[held])
    return model


def calibrate(model: TextClassifier, raw: np.ndarray, language: np.ndarray, labels: np.ndarray,
              texts: np.ndarray, weights: np.ndarray) -> None:
    """Set each language's threshold from labelled responses, each of which ``texts`` texts have, with their joint weight.

    Languages with fewer than ten toxic texts take the threshold of all texts.
    """
    common = _best_threshold(raw, labels, weights) if len(raw) else 0.0
    for g in range(len(model.shifts)):
        own = language == g
        enough = (labels * texts)[own].sum() >= 10 if len(raw) else False
        model.shifts[g] = _logit(THRESHOLD) - (_best_threshold(raw[own], labels[own], weights[own]) if enough else common)


def _best_threshold(raw: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the best F1, halfway to the next lower value."""
    order = np.argsort(-raw)
    raw, hits = raw[order], np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + max(hits[-1], 1))
    f1[:-1][raw[:-1] == raw[1:]] = -1
    best = int(np.argmax(f1))
    return float((raw[best] + raw[min(best + 1, len(raw) - 1)]) / 2)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_labelled(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextClassifier:
    """Train on the labelled documents outside the held-out quarter.

    At most ``sample_rows`` of either label fit the classifier; all that did not fit it set the thresholds.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    drawn = [usable.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for v in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"], kind="stable")
    rows = rows.iloc[np.random.default_rng(3).permutation(len(rows))]
    toxic = rows["toxic"].to_numpy().astype(int)
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    totals = np.array([totals.get(v, 0) for v in (0, 1)], float)
    model = train(rows["text"].tolist(), toxic, (totals / np.maximum(np.bincount(toxic, minlength=2), 1))[toxic])
    if totals.max() <= sample_rows:
        return model
    fitted = rows["doc_id"][~_calibrates(len(rows))].drop_duplicates().tolist()
    fitted = docs.sparkSession.createDataFrame([(i,) for i in fitted], usable.select("doc_id").schema)
    others = broadcast_if_small(usable.join(F.broadcast(fitted), "doc_id", "left_anti").checkpoint())
    found = _responses(docs.select("doc_id", "text").where(~held_out()).join(others, "doc_id"), model).toPandas()
    labels_found, texts = found["toxic"].to_numpy().astype(int), found["texts"].to_numpy().astype(float)
    each = totals / np.maximum(np.bincount(labels_found, texts, 2), 1)
    calibrate(model, found["raw"].to_numpy(), found["language"].to_numpy(), labels_found, texts, texts * each[labels_found])
    return model


def _responses(labelled: DataFrame, model: TextClassifier) -> DataFrame:
    """How many ``texts`` of each ``language`` and label have each ``raw`` response, in steps of a hundredth from -30 to 30."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            docs = _split(batch.column("text").to_pylist())
            raw = np.round(np.clip([shared.value.raw(d) for d in docs], -30, 30), 2) + 0.0
            yield pa.RecordBatch.from_arrays([pa.array([_language(d) for d in docs], pa.int32()), batch.column("toxic"), pa.array(raw)],
                                             names=["language", "toxic", "raw"])

    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    return (rows.mapInArrow(run, "language int, toxic int, raw double")
            .groupBy("language", "toxic", "raw").agg(F.count("*").alias("texts")))


def _split(texts: list[str | None]) -> list[np.ndarray]:
    """The buckets of each text's words."""
    words = hash_words([(t or "").encode() for t in texts], LETTERS)
    buckets = _buckets(words)
    return [buckets[a:b] for a, b in zip(words.bounds, words.bounds[1:], strict=False)]


def score_texts(model: TextClassifier, texts: list[str | None]) -> np.ndarray:
    """The score of each text."""
    return np.array([model.score(buckets) for buckets in _split(texts)], float)


def toxicity_scores(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; from ``THRESHOLD`` on toxic) of every row, from its whole text only.

    Null and empty texts get the score of a text without known words. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            scores = score_texts(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``THRESHOLD``, with all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield batch.filter(pa.array(score_texts(shared.value, batch.column("text").to_pylist()) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, with the rows that a test may use marked."""
    docs = text_table(spark, base_dir, "documents")
    model = fit_labelled(docs, text_table(spark, base_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

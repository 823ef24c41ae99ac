"""Clean a document corpus for language-model training and turn it into tokens.

Each stage takes the documents that the one before kept. ``run`` applies all of them and
writes what each stage keeps as a Parquet table in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm import byte_bpe, decontamination, personal_data, simhash, toxicity
from kpiwatch.llm.common import text_session, text_table
from kpiwatch.sources.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones finds toxic."""
    labels = text_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_labelled(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: three-word shingles, at most three bits apart."""
    text_session(spark)
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, text_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring their lengths up to date."""
    text_session(spark)
    clean = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as byte-level BPE token ids, which take the texts' place."""
    text_session(spark)
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents that every stage keeps."""
    docs = text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""The corpus pipeline: from raw documents to tokenised training text, in stages.

Each stage takes (spark, docs, folder), works on all documents that its predecessor kept, and
returns a DataFrame that is stored as Parquet before the next stage reads it. All but the last return the
columns of documents. Each stage's docstring says what becomes of rows with nulls; empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm import decontamination, exact_dedup, language, near_duplicates, tokens
from workforge.llm.tables import read, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told stay; null texts and texts without a letter go.

    Where no document is labelled, nothing can be learned and every text with a letter stays.
    """
    network = language.fit(docs)
    if network is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    labelled = language.predict(docs, network)
    return labelled.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest id stays, or one row if none has an id."""
    return exact_dedup.without_duplicates(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    hits = decontamination.benchmark_hits(F.col("text"), read(spark, folder, "benchmark"))
    return docs.where(F.size(hits) == 0)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids (little-endian unsigned 32-bit integers) and the text they decode to, of every document.

    Null and empty texts have no ids and decode to an empty text.
    """
    return tokens.encoded_texts(docs, tokens.tokenizer_json()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("exact dedup", one_of_each_text),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

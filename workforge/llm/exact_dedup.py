"""Exact duplicates by a tree merge of digest runs.

Two texts are equal when they are identical after each run of ASCII white space becomes one
space; a null text counts as empty. Every partition's rows form a run of (digest, smallest id,
count). Runs merge in rounds: in each, `FAN_IN` neighbouring lanes become one, and equal digests
keep their smallest id. A text with very many copies therefore shrinks to one row per lane
before its lanes meet. A digest counts as equal only together with the text's length.

Rows that repeat an id and its text are the same document: they share their result, and all of
them count in `group_size`. Rows without an id never stay while their group has one with an id;
of a text that has no id at all, `without_duplicates` keeps one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read

FAN_IN = 8
ROUNDS = 2


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, digest (SHA-256 of the normalised text in UTF-8) and n_bytes."""
    return (docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text"))
            .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")))


def merged_runs(digests: DataFrame, fan_in: int = FAN_IN, rounds: int = ROUNDS) -> DataFrame:
    """One row per distinct text: digest, n_bytes, keep_id (smallest id) and group_size."""
    runs = digests.select("digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.pmod(F.spark_partition_id(), F.lit(fan_in ** rounds)).alias("lane"))
    for _ in range(rounds):
        runs = (runs.withColumn("lane", F.floor(F.col("lane") / fan_in))
                .groupBy("digest", "n_bytes", "lane")
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return runs.drop("lane")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per input row: doc_id, keep_id, group_size, kept and text_sha256."""
    digests = text_digests(docs, id_column, text_column)
    return (digests.join(merged_runs(digests), ["digest", "n_bytes"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose id is the smallest of their text's, and one row of each text that has no id; columns stay as they are."""
    groups = merged_runs(text_digests(docs))
    kept = groups.select(F.col("keep_id").alias("doc_id")).where("doc_id IS NOT NULL")
    text = normalised(F.col("text"))
    nameless = (docs.where("doc_id IS NULL")
                .select(F.struct(*docs.columns).alias("row"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"))
                .groupBy("digest", "n_bytes").agg(F.min("row").alias("row"))
                .join(groups.where("keep_id IS NULL"), ["digest", "n_bytes"], "left_semi"))
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).union(nameless.select("row.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays for every document, with its number of equal texts."""
    return duplicate_groups(read(spark, folder, "documents"))

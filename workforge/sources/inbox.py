"""Plain CSV files in senders' folders, each file one text: reading, contract and why a folder can't load."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.functions.columns import field_by_name, header_names, null_if_token, unquoted_fields
from workforge.sources import extracts as ex

# A field: perhaps a quoted part, which may hold commas and line breaks, then all up to the next comma or line end.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"


def csv_records(content: Column | str) -> Column:
    """The records of a CSV text, header first, without a byte-order mark, line ends (LF or CRLF) and empty lines."""
    content = F.col(content) if isinstance(content, str) else content
    found = F.regexp_extract_all(F.regexp_replace(content, "^﻿", ""), F.lit(_RECORD), 0)
    return F.filter(F.transform(found, lambda r: F.regexp_replace(r, r"\r\z", "")), lambda r: r != "")


def read_csv_folders(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as one row: file_id, folder, file_name, content. Fails when there is none."""
    texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # Spark's sources leave out files of zero bytes, which must fail their contract; the listing has them.
    names = [(url, *unquote(url).rsplit("/", 1)) for url in texts.inputFiles()]
    if not names:
        raise FileNotFoundError(f"no files below {path}")
    listed = spark.createDataFrame(names, "url string, folder string, file_name string")
    # Both name a file by its URL, but with one slash or three behind the scheme.
    texts = texts.select(F.regexp_replace("_metadata.file_path", ":/+", ":/").alias("url"), "value")
    return listed.withColumn("url", F.regexp_replace("url", ":/+", ":/")).join(texts, "url", "left").select(
        F.xxhash64("url").alias("file_id"), "folder", "file_name", F.coalesce("value", F.lit("")).alias("content"))


def inbox_manifest(files: DataFrame) -> DataFrame:
    """The files a load picks up, with their header line and the records behind it (``_lines``)."""
    split = ex.source_manifest(files).withColumn("_records", csv_records("content"))
    return split.select(
        "file_id", "folder", "file_name", "region", F.get("_records", F.lit(0)).alias("header"),
        F.slice("_records", F.lit(2), F.size("_records")).alias("_lines"),
        F.lit(None).cast("bigint").alias("delivery_id"), F.lit(None).cast("timestamp").alias("delivered_at"))


def inbox_records(manifest: DataFrame) -> DataFrame:
    """One row per record, bound by its file's header; ``_surplus`` tells that it has more fields than that."""
    rows = manifest.select("file_id", "folder", "file_name", "region", "header", F.posexplode("_lines").alias("_at", "line"))
    fields = rows.withColumn("_fields", unquoted_fields("line")).withColumn("_names", header_names("header"))
    return fields.select(
        "file_id", (F.col("_at") + 1).alias("line_no"), "folder", "file_name", "region",
        (F.size("_fields") > F.size("_names")).alias("_surplus"),
        *[null_if_token(field_by_name(F.col("_fields"), F.col("_names"), c)).alias(c) for c in ex.EXTRACT_COLUMNS])


def folder_report(files: DataFrame, manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Per folder the reasons why it can't load, in ascending order; none means that it loads.

    A reason is ``no_files``, or a file's name with what is wrong: its contract status, ``surplus_fields`` or
    ``bad_updated_at``.
    """
    bad_time = F.col("updated_at").isNotNull() & F.col("updated_at").try_cast("timestamp_ntz").isNull()
    faults = records.groupBy("file_id").agg(F.bool_or("_surplus").alias("surplus"), F.bool_or(bad_time).alias("bad_time"))
    judged = ex.file_contract(manifest, records).join(faults, "file_id", "left")
    kinds = F.array_compact(F.array(
        F.when(F.col("status") != ex.STATUS_OK, F.col("status")),
        F.when(F.col("surplus"), F.lit("surplus_fields")), F.when(F.col("bad_time"), F.lit("bad_updated_at"))))
    per_folder = judged.groupBy("folder").agg(F.array_sort(F.flatten(F.collect_list(
        F.transform(kinds, lambda kind: F.concat_ws(": ", "file_name", kind))))).alias("reasons"))
    return files.select("folder").distinct().join(per_folder, "folder", "left").select(
        "folder", F.coalesce("reasons", F.array(F.lit("no_files"))).alias("reasons"))

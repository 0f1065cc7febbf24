"""Streaming jobs over arriving extract files.

Arrivals are file records (the ``extract_files`` columns) landing as Parquet files in
an inbox folder; a file's CSV records are looked up in the records table when the
file arrives. Every job checkpoints its progress, so a stopped job resumes where it
left off and each file is processed once.

* :func:`fold_latest` -- check each arriving file on its own, set failing files aside
  whole (quarantine) and fold the valid records into the latest-per-employee table.
  The table is rewritten as a new version per micro-batch, computed from the previous
  version, so a replayed batch reproduces the same version.
* :func:`contract_report` -- the file contract of every arriving file.
* :func:`arrival_stats` -- per delivery: files, records, late files, last arrival; a
  stateful streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from workforge.operators.dedup import last_write_order, latest_per_key
from workforge.plans.workforce import KEY, RAW_COLUMNS, TIE_BREAKERS
from workforge.sources import extracts as ex
from workforge.sources.tables import VersionedTable, replace_table

ARRIVAL_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("delivery_id", LongType()),
    StructField("folder", StringType()),
    StructField("file_name", StringType()),
    StructField("header", StringType()),
    StructField("delivered_at", TimestampType()),
])

CONTRACT_COLUMNS = ("delivery_id", "file_id", "file_name", "status", "missing", "row_count", "null_ids")


def read_arrivals(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of file records landing in ``inbox``, oldest first; ``files_per_batch`` counts Parquet files."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fold_latest(spark: SparkSession, arrivals: DataFrame, lines: DataFrame, deliveries: DataFrame,
                out_root: str, checkpoint: str) -> DataFrame:
    """Fold arriving files into the latest-per-employee table; returns the table afterwards.

    Deletes cannot be seen in a stream of files: an employee who stops appearing
    keeps their last row. The result does not depend on arrival order or batch
    sizes, because the kept row per employee is chosen by a total order.
    """
    latest = VersionedTable(spark, f"{out_root}/latest_employees")
    clock = deliveries.select("delivery_id", "run_ts")

    def fold(batch: DataFrame, batch_id: int) -> None:
        manifest = ex.source_manifest(batch)
        records = f"{out_root}/records/batch={batch_id}"
        replace_table(ex.scan_extracts(manifest, lines), records, rows_per_file=ex.RECORDS_PER_TASK)  # looked up and split once for the three steps below
        scan = spark.read.parquet(records)
        contract = ex.file_contract(manifest, scan)
        replace_table(contract.select(*CONTRACT_COLUMNS), f"{out_root}/contract/batch={batch_id}")
        report = spark.read.parquet(f"{out_root}/contract/batch={batch_id}")
        bad = report.where(F.col("status") != ex.STATUS_OK).select("file_id")
        good = report.where(F.col("status") == ex.STATUS_OK).select("file_id")
        replace_table(scan.join(bad, "file_id", "left_semi"), f"{out_root}/quarantine/batch={batch_id}")
        fresh = (
            ex.tag_lineage(scan.join(good, "file_id", "left_semi"), clock)
            .withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
        )
        previous = latest.read(before=batch_id + 1)
        pool = fresh if previous is None else previous.unionByName(fresh, allowMissingColumns=True)
        folded = latest_per_key(pool, [KEY], last_write_order("updated_at", TIE_BREAKERS))
        latest.write(folded.select(*RAW_COLUMNS, ex.EXTRA, "_source_folder", "file_id", "line_no"), batch_id + 1)

    _run(arrivals.writeStream.foreachBatch(fold), checkpoint)
    table = latest.read()
    if table is None:
        raise RuntimeError(f"no extract file has arrived in the stream yet (checkpoint {checkpoint})")
    return table.select(*RAW_COLUMNS)


def contract_report(spark: SparkSession, arrivals: DataFrame, lines: DataFrame,
                    out_root: str, checkpoint: str) -> DataFrame:
    """The file contract of every arriving extract file, kept as a running report."""

    def report(batch: DataFrame, batch_id: int) -> None:
        manifest = ex.source_manifest(batch)
        contract = ex.file_contract(manifest, ex.scan_extracts(manifest, lines, columns=[KEY]))
        replace_table(contract.select(*CONTRACT_COLUMNS), f"{out_root}/contract/batch={batch_id}")

    _run(arrivals.writeStream.foreachBatch(report), checkpoint)
    return spark.read.parquet(f"{out_root}/contract").select(*CONTRACT_COLUMNS)


def arrival_stats(spark: SparkSession, arrivals: DataFrame, lines: DataFrame, deliveries: DataFrame,
                  out_root: str, checkpoint: str) -> DataFrame:
    """Per delivery, as files land: files, their records, late files and the last arrival.

    Record counts per file are computed once and stored; the stream joins them and
    keeps running totals in the checkpointed state store.
    """
    counts_path = f"{out_root}/records_per_file"
    replace_table(lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines")), counts_path)
    per_file = spark.read.parquet(counts_path)
    clock = deliveries.select("delivery_id", "run_ts")
    enriched = (
        arrivals.join(per_file, "file_id", "left").join(clock, "delivery_id", "left")
        .withColumn("_late", (F.col("delivered_at") > F.col("run_ts")).cast("bigint"))
    )
    totals = enriched.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_files"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    result_path = f"{out_root}/arrivals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, result_path)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(result_path).select(
        "delivery_id", F.col("files").cast("bigint"), "lines", "late_files", "last_delivered_at")

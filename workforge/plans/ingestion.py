"""Reports on extract discovery, parsing, contracts, landing and the raw employee table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.functions.columns import clean_text
from workforge.operators import dedup
from workforge.plans.common import workforce
from workforge.plans.workforce import KEY, RAW_COLUMNS, TIE_BREAKERS, Workforce
from workforge.sources import extracts as ex
from workforge.sources.seeds import typed_targets
from workforge.sources.tables import load_tables, replace_table

log = logging.getLogger(__name__)

# Relative error of the distinct-count sketches: at 1% the estimates stay within
# 5% of the exact count in well over 99% of groups.
SKETCH_RSD = 0.01


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The extract files each delivery's load picks up, with the region of each file name."""
    files = load_tables(spark, root, ["extract_files"])["extract_files"]
    return ex.source_manifest(files).select("delivery_id", "file_id", "folder", "file_name", "region")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every discovered extract read by its own header, one row per record, all strings."""
    t = load_tables(spark, root, ["extract_files", "extract_lines"])
    scan = ex.scan_extracts(ex.source_manifest(t["extract_files"]), t["extract_lines"])
    return scan.select("file_id", "line_no", *ex.EXTRACT_COLUMNS)


def file_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each discovered extract checked against the file contract, with the reason it fails."""
    t = load_tables(spark, root, ["extract_files", "extract_lines"])
    manifest = ex.source_manifest(t["extract_files"])
    contract = ex.file_contract(manifest, ex.scan_extracts(manifest, t["extract_lines"]))
    return contract.select("delivery_id", "file_id", "file_name", "status", "missing", "row_count", "null_ids")


def parquet_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every valid extract as tagged Parquet and count the rows landed per file."""
    wf = workforce(spark, root, "parquet_landing")
    counts = wf.landed.groupBy("delivery_id", "file_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counts.join(wf.ok_files.select("file_id", "region"), "file_id").select(
        "delivery_id", "file_id", "region", "row_count")


def ingest_employees(spark: SparkSession, root: str) -> DataFrame:
    """The raw employee table of every loaded delivery: the latest record per employee.

    Each load's summary (rows kept, rows collapsed, regions) is logged.
    """
    wf = workforce(spark, root, "ingest_employees")
    for load in _summary(wf).collect():  # one row per delivery
        log.info("delivery %s: %s rows loaded, %s collapsed, regions %s", *load)
    return wf.raw


def raw_extra_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the raw employee table that senders gave beyond the required columns, by column name.

    New columns need no change here: a file's further columns land by name and stay with its records.
    """
    raw = workforce(spark, root, "raw_extra_columns").raw_with_extras
    fixed = F.map_from_arrays(F.array(*map(F.lit, ex.OPTIONAL_COLUMNS)), F.array(*ex.OPTIONAL_COLUMNS))
    none = F.create_map().cast("map<string,string>")
    return (raw.select("delivery_id", KEY, F.explode(F.map_concat(fixed, F.coalesce(ex.EXTRA, none))).alias("column_name", "value"), "_source_file")
            .where(F.col("value").isNotNull()))


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded delivery: rows kept, rows collapsed as duplicates, regions read."""
    return _summary(workforce(spark, root, "ingestion_summary"))


def _summary(wf: Workforce) -> DataFrame:
    loaded = wf.raw.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    scanned = (
        wf.contract.join(wf.loaded.select("delivery_id"), "delivery_id", "left_semi")
        .groupBy("delivery_id").agg(F.sum("row_count").alias("_scanned"),
                                    F.array_sort(F.collect_set("region")).alias("regions"))
    )
    return scanned.join(loaded, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        (F.col("_scanned") - F.coalesce("rows_loaded", F.lit(0))).cast("bigint").alias("rows_deduplicated"),
        "regions",
    )


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Current record per employee over every valid extract ever delivered."""
    return workforce(spark, root, "latest_per_key").latest_everywhere


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract files that landed after their delivery's run started, and the runs they missed."""
    t = load_tables(spark, root, ["extract_files", "deliveries"])
    manifest = ex.source_manifest(t["extract_files"])
    runs = t["deliveries"].select("delivery_id", "run_ts")
    late = manifest.join(runs, "delivery_id").where(F.col("delivered_at") > F.col("run_ts"))
    # The calendar has one entry per scheduled run.
    later = late.withColumn("_calendar", t["deliveries"].agg(F.collect_list("run_ts")).scalar()).withColumn(
        "later_runs", F.size(F.filter("_calendar", lambda at: (at > F.col("run_ts")) & (at <= F.col("delivered_at")))))
    delay = F.floor((F.unix_micros("delivered_at") - F.unix_micros("run_ts")) / F.lit(1_000_000))
    return later.select("delivery_id", "file_id", "folder", "file_name",
                        delay.cast("bigint").alias("delay_seconds"), F.col("later_runs").cast("bigint"))


BACKFILL_COMPARED = ("email", "hire_date", "updated_at", "is_active", "department", "salary", "cost_center", "remarks",
                     "_source_region", "_source_file")


def late_file_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries with late files loaded again: the raw records that the second load adds or replaces.

    The first load had only the files that were there when the run started. A second load needs all files to pass
    their contract; else the first one stays. The raw table is stored by delivery, and the second load replaces
    those of the late deliveries.
    """
    wf = workforce(spark, root, "late_file_backfill")
    files = wf.ok_files.join(wf.loaded.select("delivery_id", "run_ts"), "delivery_id").select(
        "delivery_id", "file_id", (F.col("delivered_at") > F.col("run_ts")).alias("late"))
    late = files.where("late").select("delivery_id").distinct()
    on_time = wf.raw_input.join(files.where("NOT late").select("file_id"), "file_id", "left_semi")
    order = dedup.last_write_order("updated_at", TIE_BREAKERS)
    first = dedup.latest_per_key(on_time, ["delivery_id", KEY], order).select(*RAW_COLUMNS)
    path = f"{wf.workspace}/raw_by_delivery"
    replace_table(first, path, ["delivery_id"])
    again = wf.raw.join(late, "delivery_id", "left_semi")
    before = spark.read.schema(first.schema).parquet(path).select(
        "delivery_id", KEY, F.struct(*BACKFILL_COMPARED).alias("old"))
    both = again.select("delivery_id", KEY, F.struct(*BACKFILL_COMPARED).alias("new")).join(before, ["delivery_id", KEY], "left")
    changes = wf.stored("backfill_changes", both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "delivery_id", KEY, F.when(F.col("old").isNull(), "added").otherwise("replaced").alias("change"),
        F.col("old._source_file").alias("old_file"), F.col("new._source_file").alias("new_file")))
    again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id").parquet(path)
    return changes


def null_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """How each region writes missing values, per delivery and column, before they become NULL."""
    t = load_tables(spark, root, ["extract_files", "extract_lines"])
    prof = ex.token_profile(ex.source_manifest(t["extract_files"]), t["extract_lines"])
    return prof.select("delivery_id", "region", "column_name", "token", F.col("fields").cast("bigint"))


def approx_distinct_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct employees per delivery and region, straight from the extracts."""
    t = load_tables(spark, root, ["extract_files", "extract_lines"])
    scan = ex.scan_extracts(ex.source_manifest(t["extract_files"]), t["extract_lines"], columns=[KEY])
    return scan.groupBy("delivery_id", "region").agg(
        F.approx_count_distinct(KEY, SKETCH_RSD).cast("bigint").alias("approx_employees"))


def cross_region_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Employees sent by more than one region in one delivery, and the region that won."""
    wf = workforce(spark, root, "cross_region_duplicates")
    multi = (
        wf.raw_input.groupBy("delivery_id", KEY)
        .agg(F.array_sort(F.collect_set("_source_region")).alias("regions"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("regions") > 1)
    )
    winner = wf.raw.select("delivery_id", KEY, F.col("_source_region").alias("winner_region"))
    return multi.join(winner, ["delivery_id", KEY], "left").select(
        "delivery_id", KEY, "regions", F.col("rows").cast("bigint"), "winner_region")


TIE_VALUES = ("email", "hire_date", "is_active", "department", "salary", "cost_center", "remarks", "_source_file")


def dedup_ties(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose winning time in a delivery is shared by records with differing values.

    Three aggregations instead of a window: distinct value combinations per time,
    then per time, then the greatest time per employee. Each step combines
    map-side, so an id on a large share of the lines (a placeholder) stays cheap.
    """
    wf = workforce(spark, root, "dedup_ties")
    per_combo = wf.raw_input.groupBy("delivery_id", KEY, "updated_at", *TIE_VALUES).agg(
        F.count(F.lit(1)).alias("_n"))
    per_time = per_combo.groupBy("delivery_id", KEY, "updated_at").agg(
        F.sum("_n").alias("tied_rows"), F.count(F.lit(1)).alias("variants"))
    top = per_time.groupBy("delivery_id", KEY).agg(F.max(F.struct(
        F.col("updated_at").isNull().alias("_null_ts"), "updated_at", "tied_rows", "variants")).alias("_top"))
    return top.where(F.col("_top.variants") > 1).select(
        "delivery_id", KEY, F.col("_top.tied_rows").cast("bigint").alias("tied_rows"),
        F.col("_top.variants").cast("bigint").alias("variants"))


def seed_load(spark: SparkSession, root: str) -> DataFrame:
    """The department targets as a typed table, written and read back."""
    wf = workforce(spark, root, "seed_load")
    path = f"{wf.workspace}/department_targets"
    replace_table(typed_targets(wf.tables["department_targets"]), path)
    return spark.read.parquet(path)


def seed_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    """Target names that collide once trimmed and lower-cased (they would double employees)."""
    targets = load_tables(spark, root, ["department_targets"])["department_targets"]
    return (
        targets.where(F.col("department").isNotNull())
        .groupBy(clean_text(F.col("department")).alias("department"))
        .agg(F.array_sort(F.collect_list("department")).alias("raw_names"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("department", "raw_names", F.col("rows").cast("bigint"))
    )


__all__ = [
    "source_manifest", "csv_scan", "file_contract", "parquet_landing", "ingest_employees", "raw_extra_columns",
    "ingestion_summary", "latest_per_key", "late_file_report", "late_file_backfill", "null_token_profile",
    "approx_distinct_by_delivery", "cross_region_duplicates", "dedup_ties", "seed_load",
    "seed_fanout_check", "RAW_COLUMNS",
]

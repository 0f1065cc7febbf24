"""Employee extract files: discovery, CSV records bound by header, contract, landing.

Extracts arrive as two tables: one row per delivered file (folder, name, header
line, arrival time) and one row per CSV record (file, record number, raw text).
Every file is bound by its own header, so files whose columns come in another
order, or carry extra columns, are read correctly in one scan: each record is
split into fields on the JVM and each field is picked by its header position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)

from workforge.functions.columns import (
    NULL_TOKENS, field_by_name, glob_to_regex, header_names, null_if_token, other_fields,
    region_from_file_name, unquoted_fields, utc_date,
)

# The columns every employee extract must carry, in the order the raw table keeps them.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "employee_id", "email", "hire_date", "updated_at", "is_active", "department", "salary",
)
# Optional columns some senders add; they pass through as strings. Any further ones go into the map EXTRA.
OPTIONAL_COLUMNS: tuple[str, ...] = ("cost_center", "remarks")
EXTRACT_COLUMNS: tuple[str, ...] = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
EXTRA = "extra_columns"
# Consecutive records of one file that are parsed together.
RECORDS_PER_TASK = 20_000
# File names the load picks up (case-sensitive, any run of characters for ``*``).
EXTRACT_PATTERN = "employees_*.csv"

# Contract verdicts, in the order they are tested.
STATUS_MISSING_COLUMNS = "missing_columns"
STATUS_NO_ROWS = "no_rows"
STATUS_NULL_KEY = "null_employee_id"
STATUS_OK = "ok"

LINEAGE_SCHEMA = [
    StructField("_source_region", StringType()),
    StructField("_source_file", StringType()),
    StructField("_source_folder", StringType()),
    StructField("_ingested_at", TimestampType()),
]


def source_manifest(files: DataFrame, pattern: str = EXTRACT_PATTERN) -> DataFrame:
    """The delivered files a load picks up, with the region each file name gives.

    Zero-byte files (NULL header) are listed; their contract check fails later.
    """
    return (
        files.where(F.col("file_name").rlike(glob_to_regex(pattern)))
        .withColumn("region", region_from_file_name("file_name"))
    )


def split_records(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Each record of a discovered file with its raw fields and its file's header names.

    Records of other files are dropped where they are read. The rest is dealt out by file and run of
    ``RECORDS_PER_TASK``, so a large file is parsed and landed by many tasks.
    """
    files = manifest.select("file_id", "delivery_id", "folder", "file_name", "region", "header")
    return (
        lines.join(files.select("file_id"), "file_id", "left_semi")
        .repartition("file_id", F.floor(F.col("line_no") / RECORDS_PER_TASK)).join(files, "file_id")
        .select(
            "file_id", "line_no", "delivery_id", "folder", "file_name", "region",
            unquoted_fields("line").alias("_fields"),
            header_names("header").alias("_names"),
        )
    )


def scan_extracts(manifest: DataFrame, lines: DataFrame,
                  columns: Sequence[str] = EXTRACT_COLUMNS,
                  null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """One row per record of a discovered file, every column a string bound by header name.

    Values stay as written except that missing-value tokens become NULL; a column
    the file's header lacks is NULL. Columns beyond ``EXTRACT_COLUMNS`` come by name in the map ``EXTRA``.
    File context columns (delivery, folder, file name, region) are kept for lineage.
    """
    records = split_records(manifest, lines)
    return records.select(
        "file_id", "line_no", "delivery_id", "folder", "file_name", "region",
        *[null_if_token(field_by_name(F.col("_fields"), F.col("_names"), c), null_tokens).alias(c)
          for c in columns],
        other_fields(F.col("_fields"), F.col("_names"), EXTRACT_COLUMNS).alias(EXTRA),
    )


def token_profile(manifest: DataFrame, lines: DataFrame,
                  columns: Sequence[str] = EXTRACT_COLUMNS,
                  null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """How often each missing-value token occurs as a whole field, per delivery, region and column."""
    records = split_records(manifest, lines)
    cells = records.select(
        "delivery_id", "region",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     field_by_name(F.col("_fields"), F.col("_names"), c).alias("token"))
            for c in columns
        ])).alias("cell"),
    ).select("delivery_id", "region", "cell.column_name", "cell.token")
    return (
        cells.where(F.col("token").isin(list(null_tokens)))
        .groupBy("delivery_id", "region", "column_name", "token")
        .agg(F.count(F.lit(1)).alias("fields"))
    )


def file_contract(manifest: DataFrame, scan: DataFrame,
                  required: Sequence[str] = REQUIRED_COLUMNS, key: str = "employee_id") -> DataFrame:
    """Check every discovered file against the extract contract.

    Tests, in order: required columns present in the header (exact names), at
    least one data record, no NULL key. ``missing`` lists absent required names in
    ascending order; ``null_ids`` is NULL when the header lacks the key column.
    Starting from the manifest keeps header-only and zero-byte files in the report.
    """
    stats = scan.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(key).isNull()).alias("_null_keys"),
    )
    names = header_names("header")
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in required]), names))
    row_count = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    null_ids = F.when(F.array_contains(names, key), F.coalesce(F.col("_null_keys"), F.lit(0))).cast("bigint")
    out = manifest.join(stats, "file_id", "left").select(
        "delivery_id", "file_id", "folder", "file_name", "region", "delivered_at",
        missing.alias("missing"), row_count.alias("row_count"), null_ids.alias("null_ids"),
    )
    status = (
        F.when(F.size("missing") > 0, F.lit(STATUS_MISSING_COLUMNS))
        .when(F.col("row_count") == 0, F.lit(STATUS_NO_ROWS))
        .when(F.col("null_ids") > 0, F.lit(STATUS_NULL_KEY))
        .otherwise(F.lit(STATUS_OK))
    )
    return out.withColumn("status", status)


def delivery_status(deliveries: DataFrame, contract: DataFrame) -> DataFrame:
    """Per delivery: its files, how many passed, and whether its load goes ahead.

    A delivery loads only when it has at least one discovered file and all of them
    pass. Loaded deliveries are numbered ``load_seq`` 1, 2, ... in run order and
    carry the previous and next loaded delivery. The calendar holds one row per
    scheduled run, so ordering it in one window is cheap at any data size.
    """
    per_delivery = contract.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == STATUS_OK).alias("files_ok"),
    )
    cal = deliveries.join(per_delivery, "delivery_id", "left").select(
        "delivery_id", "delivery_date", "run_ts",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("files_ok", F.lit(0)).alias("files_ok"),
    ).withColumn("loaded", (F.col("files") > 0) & (F.col("files") == F.col("files_ok")))
    order = Window.orderBy("run_ts", "delivery_id")
    loaded_order = Window.partitionBy("loaded").orderBy("run_ts", "delivery_id")
    return (
        cal.withColumn("run_seq", F.row_number().over(order))
        .withColumn("load_seq", F.when(F.col("loaded"), F.row_number().over(loaded_order)))
        .withColumn("prev_loaded_id", F.when(F.col("loaded"), F.lag("delivery_id").over(loaded_order)))
        .withColumn("next_loaded_id", F.when(F.col("loaded"), F.lead("delivery_id").over(loaded_order)))
        .withColumn("as_of", utc_date(F.col("run_ts")))
    )


def tag_lineage(scan: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the file's region, base name, folder and the ingestion time (its run's clock)."""
    clock = deliveries.select("delivery_id", F.col("run_ts").alias("_ingested_at"))
    return (
        scan.join(clock, "delivery_id", "left")
        .withColumn("_source_region", F.col("region"))
        .withColumn("_source_file", F.col("file_name"))
        .withColumn("_source_folder", F.col("folder"))
        .drop("region", "file_name", "folder")
    )


LANDED_SCHEMA = StructType(
    [StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in EXTRACT_COLUMNS]
    + [StructField(EXTRA, MapType(StringType(), StringType()))]
    + LINEAGE_SCHEMA
    + [StructField("delivery_id", LongType()), StructField("file_id", LongType())]
)


def land_extracts(tagged: DataFrame, landing_root: str) -> None:
    """Write tagged records as Parquet, one partition folder per delivery and file.

    Dynamic partition overwrite replaces only the folders of the files written, so
    landing a file again replaces its earlier landing and never adds rows. Each task
    writes the records it holds, so a very large file is written by many tasks in parallel.
    """
    cols = [f.name for f in LANDED_SCHEMA.fields]
    (
        tagged.select(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery_id", "file_id")
        .parquet(landing_root)
    )


def read_landed(spark, landing_root: str, files: DataFrame) -> DataFrame:
    """Landed records of exactly the given files; anything else in the landing area is ignored.

    The semi-join on the partition columns lets Spark prune partitions at run time.
    """
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landing_root)
    return landed.join(files.select("delivery_id", "file_id"), ["delivery_id", "file_id"], "left_semi")

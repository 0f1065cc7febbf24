"""Individual pipeline stages as reports: each shows what one step adds to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.functions.columns import surrogate_key as hashed_key
from workforge.functions.columns import utc_date
from workforge.plans.common import workforce
from workforge.plans.workforce import INPUT_TABLES, KEY
from workforge.sources import extracts as ex
from workforge.sources.tables import append_table, load_tables, register_views, replace_table


def lineage_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record's lineage: the region and file it came from and when it was ingested."""
    landed = workforce(spark, root, "lineage_columns").landed
    return landed.select("delivery_id", "file_id", "line_no", "_source_region", "_source_file", "_ingested_at")


def parse_updated_at(spark: SparkSession, root: str) -> DataFrame:
    """The record time as written and as parsed (timestamp without zone; unpadded forms too)."""
    landed = workforce(spark, root, "parse_updated_at").landed
    return landed.select("file_id", "line_no", F.col("updated_at").alias("updated_at_text"),
                         F.col("updated_at").cast("timestamp_ntz").alias("updated_at"))


def union_extracts(spark: SparkSession, root: str) -> DataFrame:
    """All valid files' records in one table, columns aligned by name (absent ones NULL)."""
    landed = workforce(spark, root, "union_extracts").landed
    return landed.select("delivery_id", "file_id", "line_no", *ex.EXTRACT_COLUMNS)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The landed records a run reads back: only the files of deliveries that load."""
    wf = workforce(spark, root, "parquet_scan")
    return wf.raw_input.select("delivery_id", "file_id", "line_no", *ex.EXTRACT_COLUMNS,
                               "_source_region", "_source_file", "_ingested_at")


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """The employee surrogate key next to the raw id and e-mail it hashes."""
    wf = workforce(spark, root, "surrogate_key")
    return wf.raw.select("delivery_id", KEY, "email", hashed_key([KEY, "email"]).alias("employee_sk"))


def salary_vs_target(spark: SparkSession, root: str) -> DataFrame:
    """Each staged employee's salary, the matching target and the resulting band."""
    return workforce(spark, root, "salary_vs_target").enriched.select(
        "delivery_id", KEY, "department", "salary", "target_avg_salary", "salary_vs_target")


def active_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: enriched rows, rows kept by the active-and-salary-floor filter, rows dropped."""
    wf = workforce(spark, root, "active_filter")
    kept = (F.col("is_active") == F.lit(True)) & (F.col("salary") >= F.lit(wf.salary_floor))
    return wf.enriched.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept")).select(
        "delivery_id", "rows", "kept", (F.col("rows") - F.col("kept")).alias("dropped"))


def years_of_service(spark: SparkSession, root: str) -> DataFrame:
    """Tenure of every active employee: year boundaries from hire date to the run's date."""
    fact = workforce(spark, root, "years_of_service").fact
    return fact.select("delivery_id", KEY, "hire_date", utc_date(F.col("loaded_at")).alias("as_of"), "years_of_service")


def high_water_filter(spark: SparkSession, root: str) -> DataFrame:
    """For consecutive loaded deliveries p then d: d's fact rows newer than p's greatest update time."""
    wf = workforce(spark, root, "high_water_filter")
    marks = wf.with_next_run(wf.fact).groupBy("delivery_id").agg(F.max("updated_at").alias("mark"))
    has_prev = wf.loaded.where(F.col("prev_loaded_id").isNotNull()).select("delivery_id")
    cur = wf.fact.join(has_prev, "delivery_id", "left_semi").join(marks, "delivery_id", "left")
    mark = F.coalesce(F.col("mark"), F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
    return cur.where(F.col("updated_at") > mark).select("delivery_id", KEY, "updated_at", mark.alias("mark"))


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw table with each loaded delivery in turn; rows written by every replace."""
    wf = workforce(spark, root, "table_replace")
    path = f"{wf.workspace}/raw_hr/employees"
    ids = [r["delivery_id"] for r in wf.loaded.orderBy("load_seq").select("delivery_id").collect()]
    written = [(d, replace_table(wf.raw.where(F.col("delivery_id") == d), path)) for d in ids]
    final = spark.read.parquet(path).count()
    return spark.createDataFrame([(d, n, final) for d, n in written],
                                 "delivery_id bigint, rows_written bigint, rows_in_table_after_last bigint")


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the audit table to a copy of itself, columns in another order; rows before and after."""
    wf = workforce(spark, root, "table_append")
    runs = wf.tables["check_runs"]
    path = f"{wf.workspace}/quality/check_runs"
    before = append_table(runs, path)
    added = append_table(runs.select(*reversed(runs.columns)), path)
    after = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
    return after.select(F.lit(before).cast("bigint").alias("rows_created"),
                        F.lit(added).cast("bigint").alias("rows_appended"), "rows_after")


# Files per delivery, as SQL over the registered tables.
FILES_PER_DELIVERY_SQL = (
    "SELECT delivery_id, count(*) AS files, count(header) AS files_with_header "
    "FROM extract_files GROUP BY delivery_id"
)


def sql_query(spark: SparkSession, root: str, sql: str = FILES_PER_DELIVERY_SQL) -> DataFrame:
    """Run Spark SQL over the input tables, registered as views under their names."""
    register_views(load_tables(spark, root, INPUT_TABLES))
    return spark.sql(sql)


def model_materialize(spark: SparkSession, root: str) -> DataFrame:
    """Staging as a view, the enriched model inlined, the fact stored: each model's rows."""
    wf = workforce(spark, root, "model_materialize")
    wf.stg.createOrReplaceTempView("stg_employees")
    parts = [
        spark.table("stg_employees").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("stg_employees").alias("model"), F.lit("view").alias("materialized"), "rows"),
        wf.enriched.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("employees_enriched").alias("model"), F.lit("inlined").alias("materialized"), "rows"),
        wf.fact.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("fct_employees_active").alias("model"), F.lit("table").alias("materialized"), "rows"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

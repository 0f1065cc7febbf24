"""Loads of senders' inbox folders: a raw employee table of all folders, and each folder's models built behind their tests.

Each folder is a load of its own, and no folder affects another. All folders go through each step in one plan.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.operators import quality as dq
from workforge.operators.dedup import last_write_order, latest_per_key
from workforge.plans.checks import model_contract_checks, tested_column
from workforge.plans.workforce import (
    FACT_COLUMNS, HISTORY_TRACKED, KEY, SALARY_TYPE, TIE_BREAKERS, active_fact, department_dimension, enrich_employees,
    monthly_headcount, stage_employees, target_lookup,
)
from workforge.session import run_workspace
from workforge.sources.extracts import REQUIRED_COLUMNS
from workforge.sources.inbox import folder_report, inbox_manifest, inbox_records
from workforge.sources.seeds import typed_targets
from workforge.sources.tables import load_tables, replace_table

log = logging.getLogger(__name__)

LOAD_TIME = dt.datetime(2026, 5, 1, 6, tzinfo=dt.timezone.utc)

PASSED, FAILED, ERROR, SKIPPED = "passed", "failed", "error", "skipped"
# Models in build order: stored name, name in the declared tests, parent.
MODELS = (
    ("raw_employees", "raw", None),
    ("stg_employees", "stg", "raw_employees"),
    ("snp_employees", "snp", "stg_employees"),
    ("dim_departments", "dim", "stg_employees"),
    ("fct_employees_active", "fct", "stg_employees"),
    ("fct_employee_headcount_monthly", "headcount", "fct_employees_active"),
)


class Inbox:
    """Stored tables of one load of all inbox folders."""

    def __init__(self, spark: SparkSession, workspace: str, at: dt.datetime = LOAD_TIME):
        self.spark, self.workspace = spark, workspace
        self.clock = F.timestamp_seconds(F.lit(int(at.timestamp())))

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        replace_table(df, f"{self.workspace}/{name}")
        return self.spark.read.parquet(f"{self.workspace}/{name}")

    def load(self, files: DataFrame) -> DataFrame:
        """The latest record per folder and employee; a folder with a faulty file has none, and its reasons are stored."""
        manifest = self.stored("files", inbox_manifest(files))
        records = self.stored("records", inbox_records(manifest))
        report = self.stored("folder_report", folder_report(files, manifest, records))
        log.warning("%d inbox folders could not load; see %s/folder_report",
                    report.where(F.size("reasons") > 0).count(), self.workspace)
        rows = (
            records.join(report.where(F.size("reasons") == 0), "folder", "left_semi")
            .withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
            .withColumnsRenamed({"region": "_source_region", "file_name": "_source_file"})
        )
        order = last_write_order("updated_at", [c for c in TIE_BREAKERS if c != "_source_folder"])
        latest = latest_per_key(rows, ["folder", KEY], order)
        return self.stored("raw_employees", latest.select(
            "folder", *REQUIRED_COLUMNS, "_source_region", "_source_file", self.clock.alias("_ingested_at")))


def inbox_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The raw employee table of every inbox folder that passes its checks."""
    return Inbox(spark, run_workspace(spark, "inbox_ingest")).load(load_tables(spark, root, ["inbox_files"])["inbox_files"])


def convertible() -> Column:
    """Whether staging can type a raw row."""
    def fits(name: str, kind: str) -> Column:
        return F.col(name).isNull() | F.col(name).try_cast(kind).isNotNull()
    flag = F.coalesce(F.lower("is_active").isin("true", "false"), F.lit(True))
    return fits("hire_date", "date") & fits("salary", SALARY_TYPE) & flag


def guarded_build(spark: SparkSession, root: str) -> DataFrame:
    """Each folder's models built in order; a model whose parent did not pass its tests is skipped.

    Every layer is built, stored and tested for the folders whose parent passed, before the next one starts.
    """
    tables = load_tables(spark, root, ["inbox_files", "department_targets"])
    inbox = Inbox(spark, run_workspace(spark, "guarded_build"))
    lookup = target_lookup(typed_targets(tables["department_targets"]))
    folders = tables["inbox_files"].select(F.col("folder").alias("delivery_id")).distinct()
    # The models' functions key a load by delivery_id; here that is the folder.
    built = {"raw": inbox.load(tables["inbox_files"]).withColumnRenamed("folder", "delivery_id")}
    clock = folders.withColumn("run_ts", inbox.clock)
    build: dict[str, Callable[[DataFrame], DataFrame]] = {
        "stg": stage_employees,
        "snp": lambda stg: stg.select("delivery_id", KEY, *HISTORY_TRACKED, "updated_at"),
        "dim": lambda stg: department_dimension(stg, lookup, clock),
        "fct": lambda stg: active_fact(enrich_employees(stg, lookup), clock).select("delivery_id", *FACT_COLUMNS),
        "headcount": monthly_headcount,
    }
    short = {name: key for name, key, _ in MODELS}
    status: dict[str, DataFrame] = {}
    for name, key, parent in MODELS:
        if parent is None:
            ready = folders.withColumn("ready", F.lit(True))
            broken = folders.join(built[key], "delivery_id", "left_anti")
        else:
            passed = status[parent].where(F.col("status") == PASSED).select("delivery_id")
            ready = folders.join(passed.withColumn("ready", F.lit(True)), "delivery_id", "left")
            source = built[short[parent]].join(passed, "delivery_id", "left_semi")
            broken = source.where(~convertible()).select("delivery_id").distinct() if key == "stg" else passed.limit(0)
            # Stored apart, so that no strict cast meets the rows of a folder that can't be built.
            source = inbox.stored(f"{key}_input", source.join(broken, "delivery_id", "left_anti"))
            built[key] = inbox.stored(name, build[key](source))
        with_clock = built | {"fct": built["fct"].withColumn("_clock", inbox.clock)} if "fct" in built else built
        checks = [c for c in model_contract_checks(with_clock, ["delivery_id"]) if c.name.split("__")[0] == key]
        failures = (
            dq.failing_counts(checks, with_clock, ["delivery_id"]).where("failing_rows > 0")
            .groupBy("delivery_id").agg(F.array_sort(F.collect_list(F.concat_ws(":", *tested_column("check_name")))).alias("failed_tests"))
        )
        judged = ready.join(broken.withColumn("broken", F.lit(True)), "delivery_id", "left").join(failures, "delivery_id", "left")
        status[name] = inbox.stored(f"status_{key}", judged.select(
            "delivery_id",
            F.when(F.col("ready").isNull(), SKIPPED).when(F.col("broken"), ERROR)
            .when(F.col("failed_tests").isNotNull(), FAILED).otherwise(PASSED).alias("status"),
            F.coalesce("failed_tests", F.array().cast("array<string>")).alias("failed_tests")))
    out = None
    for name, found in status.items():
        rows = found.select(F.col("delivery_id").alias("folder"), F.lit(name).alias("model"), "status", "failed_tests")
        out = rows if out is None else out.union(rows)
    return out

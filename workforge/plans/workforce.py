"""The workforce pipeline over one set of input tables.

Every model is computed for all deliveries at once, keyed by ``delivery_id``: a
backfill over twelve runs is one plan per table rather than twelve jobs. The
daily per-run job in :mod:`workforge.jobs.daily` composes the same functions
for one delivery at a time and stores each table after every run.

Input tables: ``deliveries`` (the run calendar), ``extract_files`` (one row per
delivered file with its header), ``extract_lines`` (one row per CSV record),
``department_targets`` (the business-owned seed) and ``check_runs`` (the audit
table written by earlier quality runs).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.functions.columns import (
    clean_department, clean_text, salary_band, surrogate_key, utc_date, utc_wall_time, year_boundaries,
)
from workforge.operators.dedup import last_write_order, latest_per_key
from workforge.operators.history import snapshot_replay
from workforge.operators.incremental import replay_runs, states_after_each_run
from workforge.sources import extracts as ex
from workforge.sources.seeds import typed_targets
from workforge.sources.tables import load_tables, replace_table

INPUT_TABLES = ("deliveries", "department_targets", "extract_files", "extract_lines", "check_runs")

KEY = "employee_id"
# Tie-breakers after updated_at when one employee has several records in a load:
# later file name, later folder, then the record's values, NULL lowest.
TIE_BREAKERS = (
    "_source_file", "_source_folder", "email", "hire_date", "is_active", "department",
    "salary", "cost_center", "remarks", "file_id", "line_no",
)
RAW_COLUMNS = (
    "delivery_id", "employee_id", "email", "hire_date", "updated_at", "is_active", "department",
    "salary", "cost_center", "remarks", "_source_region", "_source_file", "_ingested_at",
)
STG_COLUMNS = (
    "delivery_id", "employee_sk", "employee_id", "email", "hire_date", "updated_at", "is_active",
    "department", "salary",
)
FACT_COLUMNS = (
    "employee_sk", "employee_id", "email", "hire_date", "updated_at", "department", "salary",
    "salary_vs_target", "target_avg_salary", "target_headcount", "years_of_service", "loaded_at",
)
HISTORY_TRACKED = ("email", "department", "salary", "is_active")
HISTORY_COLUMNS = (
    "employee_id", "email", "department", "salary", "is_active", "updated_at", "scd_id",
    "valid_from", "valid_to",
)
SALARY_TYPE = "decimal(28,6)"


def strict_boolean(value: Column) -> Column:
    """``true``/``false`` in any letter case as a boolean; anything else fails the query."""
    lowered = F.lower(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("boolean"))
        .when(lowered == "true", F.lit(True))
        .when(lowered == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("not a boolean: "), value)).cast("boolean"))
    )


def stage_employees(raw: DataFrame) -> DataFrame:
    """Type and clean raw rows, one row out per row in, with the employee surrogate key.

    The key hashes the raw, untrimmed id and email. Casts are ANSI-strict: a value
    that does not convert fails the run instead of becoming NULL.
    """
    return raw.select(
        "delivery_id",
        surrogate_key(["employee_id", "email"]).alias("employee_sk"),
        "employee_id",
        clean_text(F.col("email")).alias("email"),
        F.col("hire_date").cast("date").alias("hire_date"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        strict_boolean(F.col("is_active")).alias("is_active"),
        clean_department(F.col("department")).alias("department"),
        F.col("salary").cast(SALARY_TYPE).alias("salary"),
    )


def target_lookup(targets: DataFrame) -> DataFrame:
    """Targets keyed by the trimmed, lower-cased department name (``_dept``)."""
    return targets.select(clean_text(F.col("department")).alias("_dept"), "target_avg_salary", "target_headcount")


def enrich_employees(stg: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach every target row whose trimmed, lower-cased name equals the department.

    ``lookup`` comes from :func:`target_lookup`. No match keeps the row once with
    NULL targets; two matching target rows double it.
    """
    out = stg.join(lookup, stg["department"] == lookup["_dept"], "left").drop("_dept")
    return out.withColumn("salary_vs_target", salary_band(F.col("salary"), F.col("target_avg_salary")))


def active_fact(enriched: DataFrame, clock: DataFrame, salary_floor: float = 0) -> DataFrame:
    """Active employees at or above the salary floor, with tenure and load time.

    ``clock`` maps ``delivery_id`` to ``run_ts``; tenure counts calendar-year
    boundaries from the hire date to the run's UTC date.
    """
    run = clock.select("delivery_id", F.col("run_ts").alias("loaded_at"))
    return (
        enriched.where((F.col("is_active") == F.lit(True)) & (F.col("salary") >= F.lit(salary_floor)))
        .join(run, "delivery_id")
        .withColumn("years_of_service", year_boundaries(F.col("hire_date"), utc_date(F.col("loaded_at"))))
        .select("delivery_id", *FACT_COLUMNS)
    )


def department_dimension(stg: DataFrame, lookup: DataFrame, clock: DataFrame) -> DataFrame:
    """Distinct staged departments (active or not) per delivery, with key and targets."""
    depts = stg.select("delivery_id", "department").distinct()
    seed = lookup.withColumnRenamed("_dept", "department")
    run = clock.select("delivery_id", F.col("run_ts").alias("loaded_at"))
    return depts.join(seed, "department", "left").join(run, "delivery_id").select(
        "delivery_id", surrogate_key(["department"]).alias("department_sk"), "department",
        "target_avg_salary", "target_headcount", "loaded_at")


def monthly_headcount(fact: DataFrame, group: tuple[str, ...] = ("delivery_id",)) -> DataFrame:
    """Exact distinct employees by month of hire and department (not cumulative)."""
    return fact.groupBy(*group, F.trunc("hire_date", "month").alias("hired_month"), "department").agg(
        F.count_distinct(KEY).alias("headcount"))


class Workforce:
    """All models of the workforce pipeline over one set of input tables.

    ``workspace`` is a folder on shared storage; landed extracts and the raw table
    are written there, which also cuts the lineage between parsing and modelling.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], workspace: str,
                 salary_floor: float = 0):
        self.spark = spark
        self.tables = dict(tables)
        self.workspace = workspace.rstrip("/")
        self.salary_floor = salary_floor

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, workspace: str, **kwargs) -> "Workforce":
        return cls(spark, load_tables(spark, root, INPUT_TABLES), workspace, **kwargs)

    def stored(self, name: str, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Write ``df`` as table ``name`` in the workspace and read it back.

        Models that several reports and checks read are stored once per run, so each
        later job scans Parquet instead of re-deriving the model, and the lineage is cut.
        """
        path = f"{self.workspace}/{name}"
        replace_table(df, path, rows_per_file=rows_per_file)
        return self.spark.read.parquet(path)

    # -- inputs ---------------------------------------------------------------
    @property
    def files(self) -> DataFrame:
        return self.tables["extract_files"]

    @property
    def lines(self) -> DataFrame:
        return self.tables["extract_lines"]

    @property
    def deliveries(self) -> DataFrame:
        return self.tables["deliveries"]

    @cached_property
    def targets(self) -> DataFrame:
        return typed_targets(self.tables["department_targets"])

    @cached_property
    def target_lookup(self) -> DataFrame:
        """Targets keyed by the cleaned department name."""
        return target_lookup(self.targets)

    # -- ingestion ------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return ex.source_manifest(self.files)

    @cached_property
    def scan(self) -> DataFrame:
        """Every record of the discovered files, split once and stored; the contract and the landing read it.

        Stored in small files: records take little room on disk but much in memory, where the landing sorts
        them by file. Spark counts a few MB for opening each file, so a task reads only some dozens.
        """
        return self.stored("records", ex.scan_extracts(self.manifest, self.lines), ex.RECORDS_PER_TASK)

    @cached_property
    def contract(self) -> DataFrame:
        """The file contract, stored once per run: one small row per file, so later joins
        against it are planned as broadcasts and the records are not re-parsed for it."""
        path = f"{self.workspace}/file_contract"
        ex.file_contract(self.manifest, self.scan).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def calendar(self) -> DataFrame:
        """Every delivery with its load verdict, run order and neighbours among loaded runs.

        Stored, so that joins see how small it is and broadcast it. Spark's estimate of the unstored plan multiplies
        its inputs' sizes; with many files it would deal all employee rows out by delivery, each delivery to one task.
        """
        return self.stored("calendar", ex.delivery_status(self.deliveries, self.contract))

    @cached_property
    def loaded(self) -> DataFrame:
        return self.calendar.where("loaded")

    @cached_property
    def ok_files(self) -> DataFrame:
        return self.contract.where(F.col("status") == ex.STATUS_OK)

    @cached_property
    def landed(self) -> DataFrame:
        """Landed records of every file that passed its contract (written once per run)."""
        root = f"{self.workspace}/landing"
        valid = self.scan.join(self.ok_files.select("file_id"), "file_id", "left_semi")
        ex.land_extracts(ex.tag_lineage(valid, self.deliveries), root)
        return ex.read_landed(self.spark, root, self.ok_files)

    def _parsed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))

    @cached_property
    def raw_input(self) -> DataFrame:
        """Landed records of the deliveries that load, ``updated_at`` parsed."""
        rows = self.landed.join(self.loaded.select("delivery_id"), "delivery_id", "left_semi")
        return self._parsed(rows)

    @cached_property
    def raw_with_extras(self) -> DataFrame:
        """The raw employee table of each loaded delivery, latest record per employee, with senders' further columns as a map."""
        order = [*last_write_order("updated_at", TIE_BREAKERS), F.map_values(ex.EXTRA).desc_nulls_last()]
        latest = latest_per_key(self.raw_input, ["delivery_id", KEY], order)
        return self.stored("raw_employees", latest.select(*RAW_COLUMNS, ex.EXTRA))

    @cached_property
    def raw(self) -> DataFrame:
        """The fixed columns of the raw employee table."""
        return self.raw_with_extras.select(*RAW_COLUMNS)

    @cached_property
    def latest_everywhere(self) -> DataFrame:
        """Latest record per employee over every valid file of any delivery."""
        rows = self._parsed(self.landed)
        latest = latest_per_key(rows, [KEY], last_write_order("updated_at", TIE_BREAKERS))
        return latest.select(*RAW_COLUMNS)

    # -- models ---------------------------------------------------------------
    @cached_property
    def stg(self) -> DataFrame:
        return stage_employees(self.raw)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_employees(self.stg, self.target_lookup)

    @cached_property
    def fact(self) -> DataFrame:
        """The full-refresh fact of every loaded delivery (stored)."""
        return self.stored("fct_employees_active", active_fact(self.enriched, self.deliveries, self.salary_floor))

    @cached_property
    def dim(self) -> DataFrame:
        return self.stored("dim_departments", department_dimension(self.stg, self.target_lookup, self.deliveries))

    @cached_property
    def headcount(self) -> DataFrame:
        run = self.deliveries.select("delivery_id", F.col("run_ts").alias("loaded_at"))
        return self.stored("fct_employee_headcount_monthly",
                           monthly_headcount(self.fact).join(run, "delivery_id"))

    # -- run pairs ------------------------------------------------------------
    def with_next_run(self, df: DataFrame) -> DataFrame:
        """Rows of run p labelled with the next loaded delivery d (``delivery_id`` becomes d).

        Rows of the last loaded delivery have no next run and drop out.
        """
        nxt = self.loaded.select("delivery_id", "next_loaded_id")
        return (
            df.join(nxt, "delivery_id").where(F.col("next_loaded_id").isNotNull())
            .withColumn("delivery_id", F.col("next_loaded_id")).drop("next_loaded_id")
        )

    def with_load_seq(self, df: DataFrame) -> DataFrame:
        return df.join(self.loaded.select("delivery_id", "load_seq"), "delivery_id")

    @cached_property
    def last_load_seq(self) -> Column:
        """Number of loaded deliveries, as a scalar subquery."""
        return self.loaded.agg(F.coalesce(F.max("load_seq"), F.lit(0))).scalar()

    # -- incremental fact -----------------------------------------------------
    @cached_property
    def fact_replay(self) -> DataFrame:
        """Delta rows applied by each run of the incremental fact (see ``replay_runs``)."""
        snapshots = self.with_load_seq(self.fact)
        return self.stored("fct_employees_active_runs", replay_runs(snapshots, "load_seq", [KEY], "updated_at"))

    @cached_property
    def fact_states(self) -> DataFrame:
        """The incremental fact's state after every run: rows labelled with ``delivery_id``."""
        states = states_after_each_run(self.fact_replay, self.last_load_seq)
        seqs = self.loaded.select(F.col("load_seq").alias("state_seq"), F.col("delivery_id").alias("_state_id"))
        return (
            states.join(seqs, "state_seq")
            .select(F.col("_state_id").alias("delivery_id"), *FACT_COLUMNS)
        )

    def over_states(self, held: DataFrame) -> DataFrame:
        """Totals grouped by the runs that wrote and replaced their rows (``_from_seq``, ``_until_seq``),
        once for each run whose state holds them: small totals are copied, not the fact's rows."""
        runs = self.loaded.select(F.col("load_seq").alias("state_seq"), "delivery_id")
        return states_after_each_run(held, self.last_load_seq).join(runs, "state_seq").drop(
            "state_seq", "_from_seq", "_until_seq")

    @cached_property
    def fact_final(self) -> DataFrame:
        return self.fact_replay.where(F.col("_until_seq").isNull()).select(*FACT_COLUMNS)

    @cached_property
    def state_headcount(self) -> DataFrame:
        """Monthly headcount rebuilt from the stored fact after each run."""
        run = self.deliveries.select("delivery_id", F.col("run_ts").alias("loaded_at"))
        return monthly_headcount(self.fact_states).join(run, "delivery_id")

    # -- history --------------------------------------------------------------
    @cached_property
    def history_versions(self) -> DataFrame:
        """Every version of the type-2 history, with the runs that opened and closed it."""
        sources = self.with_load_seq(self.stg)
        runs = self.loaded.select("load_seq", "delivery_id", utc_wall_time(F.col("run_ts")).alias("_clock"))
        versions = snapshot_replay(sources, runs, "load_seq", KEY, "updated_at", HISTORY_TRACKED,
                                   "_clock", self.last_load_seq)
        seq_to_id = self.loaded.select(F.col("load_seq").alias("closed_seq"),
                                       F.col("delivery_id").alias("closed_delivery_id"))
        return self.stored("snp_employees_versions", versions.join(seq_to_id, "closed_seq", "left"))

    @cached_property
    def history(self) -> DataFrame:
        return self.history_versions.select(*HISTORY_COLUMNS)

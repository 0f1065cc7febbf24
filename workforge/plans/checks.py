"""Quality checks over the workforce tables, the post-build suite, its report and audit.

The per-rule reports (``check_*``) are lazy DataFrames; the suites evaluate their
checks eagerly, one isolated aggregate per table, so a check that cannot run is
recorded as failed (``-1``) while the rest still run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.functions.columns import utc_date
from workforge.operators import quality as dq
from workforge.plans.common import check_rows, union_all, workforce
from workforge.plans.workforce import INPUT_TABLES, KEY, Workforce
from workforge.sources.tables import append_table, load_tables, register_views, replace_table, table_inventory

log = logging.getLogger(__name__)

SALARY_BANDS = ("above_target", "below_target", "no_target")
FLAG_VALUES = ("true", "false")
FRESHNESS_HOURS = 24
SOURCE_WARN_HOURS = 12
SOURCE_ERROR_HOURS = 24
RECENT_RUNS = 20


def _per_delivery(counts: DataFrame, wf: Workforce, if_missing: int = 0) -> DataFrame:
    return dq.complete(counts, wf.loaded, ["delivery_id"], if_missing)


def _global(counts: DataFrame) -> DataFrame:
    return dq.complete(counts, None, [], 0).withColumn("delivery_id", F.lit(None).cast("bigint"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the columns the raw employee table must always fill, per loaded delivery."""
    wf = workforce(spark, root, "check_not_null")
    cols = ["employee_id", "email", "updated_at"]
    counts = dq.measure_columns(wf.raw, {c: dq.nulls(c) for c in cols}, ["delivery_id"], wf.loaded)
    return counts.select(
        F.lit("raw_employees").alias("table_name"), "column_name", "delivery_id", "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated key values (repeated NULLs count as one) in the fact, the dimension and the audit table."""
    wf = workforce(spark, root, "check_unique")
    runs = wf.tables["check_runs"]
    return union_all([
        check_rows(_per_delivery(dq.duplicate_keys(wf.fact, KEY, ["delivery_id"]), wf),
                   "fct_employees_active", KEY),
        check_rows(_per_delivery(dq.duplicate_keys(wf.dim, "department", ["delivery_id"]), wf),
                   "dim_departments", "department"),
        check_rows(_global(dq.duplicate_keys(runs, "run_id")), "check_runs", "run_id"),
    ])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values outside the accepted lists of the salary band and the active flag."""
    wf = workforce(spark, root, "check_accepted_values")
    return union_all([
        check_rows(_per_delivery(dq.values_outside(wf.enriched, "salary_vs_target", SALARY_BANDS, ["delivery_id"]), wf),
                   "employees_enriched", "salary_vs_target"),
        check_rows(_per_delivery(dq.values_outside(wf.fact, "salary_vs_target", SALARY_BANDS, ["delivery_id"]), wf),
                   "fct_employees_active", "salary_vs_target"),
        check_rows(_per_delivery(dq.values_outside(wf.raw, "is_active", FLAG_VALUES, ["delivery_id"]), wf),
                   "raw_employees", "is_active"),
    ])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose department is missing from the dimension (a NULL department fails)."""
    wf = workforce(spark, root, "check_relationships")
    full = _per_delivery(dq.orphans(wf.fact, wf.dim, "department", group=["delivery_id"]), wf)
    last = wf.loaded.where(F.col("next_loaded_id").isNull()).select("delivery_id")
    last_dim = wf.dim.join(last, "delivery_id", "left_semi")
    stored = wf.fact_final.withColumn("delivery_id", last.scalar())
    inc = dq.complete(dq.orphans(stored, last_dim, "department", group=["delivery_id"]), last, ["delivery_id"])
    return union_all([check_rows(full, "fct_employees_active", "department"),
                      check_rows(inc, "incremental_fact", "department")])


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Values below zero in salary, tenure, headcount and target columns; NULL passes."""
    wf = workforce(spark, root, "check_non_negative")
    parts = []
    for table, df, cols in [
        ("stg_employees", wf.stg, ["salary"]),
        ("fct_employees_active", wf.fact, ["salary", "years_of_service"]),
        ("headcount_monthly", wf.headcount, ["headcount"]),
    ]:
        counts = dq.measure_columns(df, {c: dq.below_zero(c) for c in cols}, ["delivery_id"], wf.loaded)
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "delivery_id", "failing_rows"))
    seed = dq.measure_columns(wf.targets, {c: dq.below_zero(c) for c in ["target_avg_salary", "target_headcount"]})
    parts.append(seed.select(F.lit("department_targets").alias("table_name"), "column_name",
                             F.lit(None).cast("bigint").alias("delivery_id"), "failing_rows"))
    return union_all(parts).withColumn("passed", F.col("failing_rows") == 0)


def _with_clock(df: DataFrame, wf: Workforce) -> DataFrame:
    return df.join(wf.deliveries.select("delivery_id", F.col("run_ts").alias("_clock")), "delivery_id")


def check_no_future_dates(spark: SparkSession, root: str) -> DataFrame:
    """Active employees hired after their run's date, per loaded delivery."""
    wf = workforce(spark, root, "check_no_future_dates")
    counts = wf.fact.groupBy("delivery_id").agg(
        dq.after("hire_date", utc_date(F.col("loaded_at"))).alias("failing_rows"))
    out = _per_delivery(counts, wf)
    return out.select("delivery_id", F.col("failing_rows").cast("bigint"), (F.col("failing_rows") == 0).alias("passed"))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Marts that came out empty for a loaded delivery."""
    wf = workforce(spark, root, "check_not_empty")
    parts = []
    for table, df in [("fct_employees_active", wf.fact), ("dim_departments", wf.dim),
                      ("headcount_monthly", wf.headcount)]:
        counts = df.groupBy("delivery_id").agg(dq.is_empty().alias("failing_rows"))
        parts.append(check_rows(_per_delivery(counts, wf, if_missing=1), table, None))
    return union_all(parts)


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored incremental fact's latest load time is within 24 hours of each run's clock."""
    wf = workforce(spark, root, "check_freshness")
    held = wf.fact_replay.groupBy("_from_seq", "_until_seq").agg(F.max("loaded_at").alias("loaded_at"))
    newest = wf.over_states(held).groupBy("delivery_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    runs = wf.loaded.select("delivery_id", "run_ts")
    out = runs.join(newest, "delivery_id", "left")
    limit = F.col("run_ts") - F.make_dt_interval(hours=F.lit(FRESHNESS_HOURS))
    failing = (F.col("last_loaded_at").isNull() | (F.col("last_loaded_at") < limit)).cast("bigint")
    return out.select("delivery_id", "last_loaded_at", failing.alias("failing_rows"),
                      (failing == 0).alias("passed"))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age of the raw table at every run clock: pass, warn after 12 hours, error after 24.

    At each run the raw table is the latest load at or before it, so a failed
    delivery sees the previous load; the calendar is ordered in one small window.
    """
    wf = workforce(spark, root, "source_freshness")
    cal = wf.calendar.withColumn(
        "_source_id", F.last(F.when(F.col("loaded"), F.col("delivery_id")), ignorenulls=True).over(
            Window.orderBy("run_ts", "delivery_id").rowsBetween(Window.unboundedPreceding, 0)))
    newest = wf.raw.groupBy("delivery_id").agg(F.max("_ingested_at").alias("max_ingested_at"))
    out = cal.join(newest.withColumnRenamed("delivery_id", "_source_id"), "_source_id", "left")
    micros = F.unix_micros("run_ts") - F.unix_micros("max_ingested_at")
    hour = 3_600_000_000
    status = (
        F.when(F.col("max_ingested_at").isNull() | (micros > SOURCE_ERROR_HOURS * hour), F.lit("error"))
        .when(micros > SOURCE_WARN_HOURS * hour, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("delivery_id", "max_ingested_at",
                      F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
                      status.alias("status"))


# -- SQL checks ---------------------------------------------------------------------

# Checks over the audit table, written as SQL text.
AUDIT_SQL_CHECKS = (
    ("warnings_missing", "SELECT count(*) FROM check_runs WHERE warnings IS NULL"),
    ("over_passed", "SELECT count(*) FROM check_runs WHERE passed > total_checks"),
    ("retried_runs", "SELECT count(*) FROM (SELECT run_id FROM check_runs GROUP BY run_id HAVING count(*) > 1) t"),
    ("empty_result", "SELECT total_checks FROM check_runs WHERE 1 = 0"),
)
LATE_FILES_SQL = (
    "SELECT count(*) FROM extract_files f JOIN deliveries d ON f.delivery_id = d.delivery_id "
    "WHERE f.delivered_at > d.run_ts"
)
MISSING_TABLE_SQL = "SELECT count(*) FROM hr_missing_table"


def _sql_suite(spark: SparkSession, root: str, checks: list[dq.Check]) -> DataFrame:
    register_views(load_tables(spark, root, INPUT_TABLES))
    return dq.run_suite(spark, checks, {})


def check_custom_sql(spark: SparkSession, root: str) -> DataFrame:
    """Checks written as SQL text; the first cell of each result is its failure count."""
    checks = [dq.Check(name, f"SQL check {name}", sql=sql) for name, sql in AUDIT_SQL_CHECKS]
    res = _sql_suite(spark, root, checks)
    return res.select("check_name", "failing_rows", "passed")


def run_suite(spark: SparkSession, root: str) -> DataFrame:
    """A list of SQL checks run in order without stopping; one that cannot run fails with -1."""
    checks = [dq.Check(name, f"SQL check {name}", sql=sql) for name, sql in AUDIT_SQL_CHECKS]
    checks.append(dq.Check("late_files", "Files that landed after their run started.", dq.WARN, sql=LATE_FILES_SQL))
    checks.append(dq.Check("missing_table", "A table that must exist.", dq.ERROR, sql=MISSING_TABLE_SQL))
    res = _sql_suite(spark, root, checks)
    return res.select(F.lit(None).cast("bigint").alias("delivery_id"), "position", "check_name", "severity",
                      "failing_rows", "passed")


# -- the post-build suite ----------------------------------------------------------

def marts_checks(fact: DataFrame, dim: DataFrame, headcount: DataFrame, group: list[str],
                 freshness_hours: int = FRESHNESS_HOURS) -> list[dq.Check]:
    """The ten post-build checks, in order. ``fact`` carries the run clock as ``_clock``."""
    return [
        dq.Check("fct_active__employee_id_not_null", "Every active-employee row needs an employee id.",
                 table="fct", measure=lambda: dq.nulls(KEY)),
        dq.Check("fct_active__employee_id_unique", "The fact holds one row per employee.",
                 frame=lambda: dq.duplicate_keys(fact, KEY, group)),
        dq.Check("fct_active__salary_non_negative", "Salaries are never negative.",
                 table="fct", measure=lambda: dq.below_zero("salary")),
        dq.Check("fct_active__no_future_hire_dates", "Nobody is hired after the run date.",
                 table="fct", measure=lambda: dq.after("hire_date", utc_date(F.col("_clock")))),
        dq.Check("fct_active__years_of_service_non_negative", "Tenure is never negative.",
                 table="fct", measure=lambda: dq.below_zero("years_of_service")),
        dq.Check("fct_active__department_referential_integrity", "Every fact department is in the dimension.",
                 frame=lambda: dq.orphans(fact, dim, "department", group=group)),
        dq.Check("dim_departments__department_unique", "The dimension holds one row per department.",
                 frame=lambda: dq.duplicate_keys(dim, "department", group)),
        dq.Check("headcount__non_negative", "Monthly headcount is never negative.",
                 table="headcount", measure=lambda: dq.below_zero("headcount")),
        dq.Check("fct_active__not_empty", "The fact should not be empty after a build.", dq.WARN,
                 table="fct", measure=dq.is_empty, if_no_rows=1),
        dq.Check("fct_active__freshness", f"The fact was loaded within {freshness_hours} hours of the run.",
                 dq.WARN, table="fct", measure=lambda: dq.stale("loaded_at", F.max("_clock"), freshness_hours),
                 if_no_rows=1),
    ]


def _suite(spark: SparkSession, wf: Workforce, fact: DataFrame, dim: DataFrame, headcount: DataFrame) -> DataFrame:
    fact = _with_clock(fact, wf)
    checks = marts_checks(fact, dim, headcount, ["delivery_id"])
    return dq.run_suite(spark, checks, {"fct": fact, "headcount": headcount}, ["delivery_id"], wf.loaded)


def _full_refresh_suite(spark: SparkSession, wf: Workforce) -> DataFrame:
    return _suite(spark, wf, wf.fact, wf.dim, wf.headcount)


def _stored_marts_suite(spark: SparkSession, wf: Workforce) -> DataFrame:
    return _suite(spark, wf, wf.fact_states, wf.dim, wf.state_headcount)


SUITE_COLUMNS = ("delivery_id", "position", "check_name", "severity", "failing_rows", "passed")


def marts_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The ten post-build checks over each loaded delivery's full-refresh marts."""
    wf = workforce(spark, root, "marts_quality_suite")
    return _full_refresh_suite(spark, wf).select(*SUITE_COLUMNS)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded delivery's suite results rolled up into totals, a verdict and a summary."""
    wf = workforce(spark, root, "quality_report")
    return dq.quality_report(_full_refresh_suite(spark, wf), ["delivery_id"])


def severity_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per run, whether the suite's results block (raise), only warn, or pass, after they are recorded."""
    wf = workforce(spark, root, "severity_gate")
    return dq.severity_gate(record_and_enforce(wf, _full_refresh_suite(spark, wf)), ["delivery_id"])


def verify_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ten checks over the stored marts after each build (incremental fact, rebuilt dimension,
    headcount from the stored fact), recorded and audited before any run's gate raises."""
    wf = workforce(spark, root, "verify_quality")
    return record_and_enforce(wf, _stored_marts_suite(spark, wf)).select(*SUITE_COLUMNS)


def audit_run_id(delivery_id: Column, clock: Column) -> Column:
    """Name of a quality run: its delivery and clock."""
    return F.format_string("quality__%d__%s", delivery_id, F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss"))


def append_audit(wf: Workforce, results: DataFrame) -> str:
    """Append one summary row per run to a copy of the audit table; returns its path."""
    path = f"{wf.workspace}/check_runs"
    append_table(wf.tables["check_runs"], path)
    report = dq.quality_report(results, ["delivery_id"]).join(wf.loaded.select("delivery_id", "run_ts"), "delivery_id")
    rows = dq.audit_rows(report, audit_run_id(F.col("delivery_id"), F.col("run_ts")), F.col("run_ts"))
    append_table(rows.orderBy("generated_at"), path)
    return path


def record_and_enforce(wf: Workforce, results: DataFrame) -> DataFrame:
    """Store every result and each run's audit row, then raise per run on failed error checks.

    A blocked run is logged here and the next one is judged, as in the daily job. Returns the stored results.
    """
    recorded = wf.stored("quality_results", results)
    append_audit(wf, recorded)
    for gate in dq.severity_gate(recorded, ["delivery_id"]).orderBy("delivery_id").collect():  # one row per run
        try:
            dq.enforce_gate(gate["verdict"], gate["blocking"], gate["warned"], context=f"delivery {gate['delivery_id']}")
        except dq.DataQualityError as exc:
            log.error("quality gate: %s", exc)
    return recorded


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """The audit table after appending one summary row per loaded delivery (existing rows kept)."""
    wf = workforce(spark, root, "audit_trail")
    return spark.read.parquet(append_audit(wf, _full_refresh_suite(spark, wf)))


def mart_rows(wf: Workforce) -> dict[str, DataFrame]:
    """Rows (``failing_rows``) of the three marts after each run, by ``delivery_id``."""
    count, runs = F.count(F.lit(1)).alias("failing_rows"), ["_from_seq", "_until_seq"]
    fact = wf.over_states(wf.fact_replay.groupBy(*runs).agg(count))
    months = wf.fact_replay.select(*runs, F.trunc("hire_date", "month").alias("hired_month"), "department").distinct()
    return {
        "fct_employees_active": fact.groupBy("delivery_id").agg(F.sum("failing_rows").alias("failing_rows")),
        "dim_departments": wf.dim.groupBy("delivery_id").agg(count),
        "fct_employee_headcount_monthly": wf.over_states(months).distinct().groupBy("delivery_id").agg(count),
    }


def publish_gates(spark: SparkSession, root: str) -> DataFrame:
    """Row counts gating each build: the raw table before it, the three marts after it."""
    wf = workforce(spark, root, "publish_gates")
    parts = []
    raw = wf.raw.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("failing_rows"))
    for stage, table, counts in [("before", "raw_employees", raw), *(("after", *mart) for mart in mart_rows(wf).items())]:
        counts = _per_delivery(counts, wf).select(
            "delivery_id", F.lit(stage).alias("stage"), F.lit(table).alias("table_name"),
            F.col("failing_rows").cast("bigint").alias("row_count"))
        parts.append(counts)
    return union_all(parts).withColumn("ok", F.col("row_count") > 0)


def transform_employees(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four stored tables after each daily build."""
    wf = workforce(spark, root, "transform_employees")
    parts = []
    for table, counts in mart_rows(wf).items():
        parts.append(_per_delivery(counts, wf).select(
            "delivery_id", F.lit(table).alias("table_name"), F.col("failing_rows").cast("bigint").alias("row_count")))
    opened = wf.history_versions.groupBy(F.col("opened_seq").alias("load_seq")).agg(F.count(F.lit(1)).alias("_n"))
    per_run = wf.loaded.select("delivery_id", "load_seq").join(opened, "load_seq", "left")
    running = F.sum(F.coalesce("_n", F.lit(0))).over(Window.orderBy("load_seq").rowsBetween(Window.unboundedPreceding, 0))
    parts.append(per_run.select("delivery_id", F.lit("snp_employees").alias("table_name"),
                                running.cast("bigint").alias("row_count")))
    return union_all(parts)


def recent_runs(spark: SparkSession, root: str, n: int = RECENT_RUNS) -> DataFrame:
    """The latest quality runs, newest first (a top-n report)."""
    runs = load_tables(spark, root, ["check_runs"])["check_runs"]
    return runs.orderBy(F.col("generated_at").desc()).limit(n)


INVENTORY_TABLES = ("deliveries", "department_targets", "extract_files", "extract_lines", "check_runs",
                    "hr_missing_table")


def warehouse_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each listed table; tables that do not exist are skipped."""
    register_views(load_tables(spark, root, INPUT_TABLES))
    return table_inventory(spark, INVENTORY_TABLES)


# -- build-time model tests ---------------------------------------------------------

def model_contract_checks(t: dict[str, DataFrame], group: list[str] | None = None) -> list[dq.Check]:
    """The 36 tests declared on the models, run after each build.

    As in the model declarations, ``unique``, ``relationships`` and accepted-value
    tests skip NULLs. ``t`` maps raw, targets, stg, enriched, fct (with ``_clock``),
    dim, headcount and snp to their frames, and may lack those whose tests won't run;
    ``group`` evaluates them per group.
    """
    group = list(group or [])
    checks: list[dq.Check] = []

    def not_null(table: str, column: str) -> None:
        checks.append(dq.Check(f"{table}__{column}__not_null", f"{column} is always filled in {table}.",
                               table=table, measure=lambda c=column: dq.nulls(c)))

    def unique(table: str, column: str) -> None:
        checks.append(dq.Check(f"{table}__{column}__unique", f"{column} identifies a row of {table}.",
                               frame=lambda c=column, df=t.get(table): dq.duplicate_keys(df, c, group, ignore_nulls=True)))

    def non_negative(table: str, column: str) -> None:
        checks.append(dq.Check(f"{table}__{column}__non_negative", f"{column} is never negative in {table}.",
                               table=table, measure=lambda c=column: dq.below_zero(c)))

    def accepted(table: str, column: str, values) -> None:
        checks.append(dq.Check(f"{table}__{column}__accepted_values", f"{column} takes only its listed values.",
                               frame=lambda c=column, df=t.get(table): dq.values_outside(df, c, values, group)))

    for c in ("employee_id", "email", "updated_at"):
        not_null("raw", c)
    not_null("targets", "department")
    checks.append(dq.Check("targets__department__unique", "department identifies a target row.",
                           frame=lambda: dq.duplicate_keys(t["targets"], "department", [], ignore_nulls=True)))
    non_negative("targets", "target_avg_salary")
    non_negative("targets", "target_headcount")
    for c in ("employee_sk", "employee_id", "email", "updated_at", "is_active"):
        not_null("stg", c)
    unique("stg", "employee_sk")
    unique("stg", "employee_id")
    non_negative("stg", "salary")
    not_null("enriched", "employee_sk")
    accepted("enriched", "salary_vs_target", SALARY_BANDS)
    for c in ("employee_sk", "employee_id", "email", "hire_date", "loaded_at"):
        not_null("fct", c)
    unique("fct", "employee_id")
    checks.append(dq.Check("fct__department__relationships", "Every fact department is in the dimension.",
                           frame=lambda: dq.orphans(t["fct"], t["dim"], "department", group=group, ignore_nulls=True)))
    non_negative("fct", "salary")
    non_negative("fct", "years_of_service")
    accepted("fct", "salary_vs_target", SALARY_BANDS)
    checks.append(dq.Check("fct__no_future_hires", "Nobody is hired after the run date.",
                           table="fct", measure=lambda: dq.after("hire_date", utc_date(F.col("_clock")))))
    not_null("dim", "department_sk")
    not_null("dim", "department")
    unique("dim", "department_sk")
    unique("dim", "department")
    not_null("headcount", "hired_month")
    not_null("headcount", "department")
    non_negative("headcount", "headcount")
    not_null("snp", "employee_id")
    return checks


# Stored names of the tables in the declared tests.
TESTED_TABLES = {
    "raw": "raw_employees", "targets": "department_targets", "stg": "stg_employees", "enriched": "int_employees_enriched",
    "fct": "fct_employees_active", "dim": "dim_departments", "headcount": "fct_employee_headcount_monthly", "snp": "snp_employees",
}


def tested_column(check_name: str) -> tuple[Column, Column]:
    """Column and kind of a declared test, from its name."""
    parts = F.split(check_name, "__")
    return F.when(F.size(parts) == 3, F.get(parts, F.lit(1))).otherwise("hire_date").alias("column_name"), F.element_at(parts, -1).alias("test")


def daily_build_tests(spark: SparkSession, root: str) -> DataFrame:
    """The declared tests over the tables stored after each daily run: the incremental fact, its headcount and the history.

    Results are stored by delivery, failed or not; they stop nothing here.
    """
    wf = workforce(spark, root, "daily_build_tests")
    results = _declared_tests(wf, wf.stored("fct_states", wf.fact_states), wf.state_headcount)
    tables = F.create_map(*(F.lit(x) for pair in TESTED_TABLES.items() for x in pair))
    named = results.select("delivery_id", F.element_at(tables, F.split("check_name", "__")[0]).alias("table_name"),
                           *tested_column("check_name"), "failing_rows", "passed")
    path = f"{wf.workspace}/build_tests"
    replace_table(named, path, ["delivery_id"])
    return spark.read.schema(named.schema).parquet(path).select(*named.columns)


def model_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The 36 build-time model tests over each loaded delivery's full-refresh models."""
    wf = workforce(spark, root, "model_contracts")
    return _declared_tests(wf, wf.fact, wf.headcount).select(*SUITE_COLUMNS)


def _declared_tests(wf: Workforce, fact: DataFrame, headcount: DataFrame) -> DataFrame:
    """Results of the declared tests per loaded delivery.

    Tests on the department targets do not depend on the delivery: they run once and
    are reported for every delivery. The history's one test counts the versions without an
    id opened up to each run, so only those are copied to the later runs.
    """
    versions = wf.history_versions.where(F.col(KEY).isNull()).withColumn(
        "load_seq", F.explode(F.sequence(F.col("opened_seq"), wf.last_load_seq)))
    tables = {
        "raw": wf.raw, "targets": wf.targets, "stg": wf.stg, "enriched": wf.enriched,
        "fct": _with_clock(fact, wf), "dim": wf.dim, "headcount": headcount,
        "snp": versions.join(wf.loaded.select("delivery_id", "load_seq"), "load_seq"),
    }
    return dq.run_suite(wf.spark, model_contract_checks(tables, ["delivery_id"]), tables, ["delivery_id"], wf.loaded)

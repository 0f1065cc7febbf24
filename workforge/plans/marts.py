"""Staging, enrichment, the active-employee fact, the department dimension, headcount
and the analyses that compare consecutive loaded deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.plans.common import workforce
from workforge.plans.workforce import FACT_COLUMNS, KEY, Workforce
from workforge.sources.tables import replace_table

SKETCH_RSD = 0.01
# Rows per file when the partitioned fact is written.
MAX_RECORDS_PER_FILE = 1_000_000


def stg_employees(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned raw rows with the employee surrogate key, exposed as a view."""
    stg = workforce(spark, root, "stg_employees").stg
    stg.createOrReplaceTempView("stg_employees")
    return spark.table("stg_employees")


def employees_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Staged employees with their department targets and salary band."""
    return workforce(spark, root, "employees_enriched").enriched


def fct_employees_active(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of the active-employee fact for each loaded delivery (the stored table)."""
    return workforce(spark, root, "fct_employees_active").fact


def dim_departments(spark: SparkSession, root: str) -> DataFrame:
    """Department dimension per loaded delivery."""
    return workforce(spark, root, "dim_departments").dim


def headcount_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Active employees by month of hire and department, for each loaded delivery."""
    return workforce(spark, root, "headcount_monthly").headcount.select(
        "delivery_id", "hired_month", "department", F.col("headcount").cast("bigint"), "loaded_at")


def target_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active employees above, below or without their salary target, per delivery and department."""
    fact = workforce(spark, root, "target_band_counts").fact
    return fact.groupBy("delivery_id", "department", "salary_vs_target").agg(
        F.count_distinct(KEY).cast("bigint").alias("employees"))


def department_target_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each department's active headcount and mean salary against its targets.

    The mean is taken over the exact decimal salaries and rounded to six decimals, so it
    does not depend on the order in which partial sums are combined.
    """
    fact = workforce(spark, root, "department_target_gap").fact
    agg = fact.groupBy("delivery_id", "department", "target_avg_salary", "target_headcount").agg(
        F.count_distinct(KEY).cast("bigint").alias("headcount"),
        F.round(F.avg("salary"), 6).cast("double").alias("avg_salary"))
    return agg.select(
        "delivery_id", "department", "target_avg_salary", "target_headcount", "headcount", "avg_salary",
        (F.col("headcount") - F.col("target_headcount")).cast("bigint").alias("headcount_gap"),
        (F.col("avg_salary") - F.col("target_avg_salary").cast("double")).alias("salary_gap"))


def approx_headcount_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based monthly hires headcount, never above the group's row count."""
    fact = workforce(spark, root, "approx_headcount_monthly").fact
    agg = fact.groupBy("delivery_id", F.trunc("hire_date", "month").alias("hired_month"), "department").agg(
        F.approx_count_distinct(KEY, SKETCH_RSD).alias("_approx"), F.count(F.lit(1)).alias("_rows"))
    return agg.select("delivery_id", "hired_month", "department",
                      F.least("_approx", "_rows").cast("bigint").alias("approx_headcount"))


def write_partitioned_fact(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the fact by delivery and month of hire, rows clustered by department.

    Range partitioning on (delivery, month, department, employee) splits a hot
    month across several tasks instead of sending it to one, and each task writes
    its rows sorted by department. Rewriting replaces the whole table, so a row
    whose hire month changed leaves no copy under its old month.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        fact.repartitionByRange(n, "delivery_id", "hired_month", "department", KEY)
        .sortWithinPartitions("delivery_id", "hired_month", "department")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("delivery_id", "hired_month")
        .parquet(path)
    )


def rewrite_delivery(fact_of_delivery: DataFrame, path: str, delivery_id: int) -> None:
    """Replace every stored row of one delivery (all its months) with ``fact_of_delivery``."""
    (
        fact_of_delivery.drop("delivery_id")
        .repartitionByRange("hired_month", "department", KEY)
        .sortWithinPartitions("hired_month", "department")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("hired_month")
        .parquet(f"{path}/delivery_id={delivery_id}")
    )


def read_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(
        F.col("delivery_id").cast("bigint"), *FACT_COLUMNS, F.col("hired_month").cast("date"))


def partitioned_fact_write(spark: SparkSession, root: str) -> DataFrame:
    """The full-refresh fact stored by delivery and month of hire, read back."""
    wf = workforce(spark, root, "partitioned_fact_write")
    path = f"{wf.workspace}/fct_employees_active_by_month"
    write_partitioned_fact(wf.fact.withColumn("hired_month", F.trunc("hire_date", "month")), path)
    return read_partitioned_fact(spark, path)


# -- consecutive deliveries ----------------------------------------------------

def _pairs(wf: Workforce, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Staged rows of p (relabelled to d) and of d, for consecutive loaded runs p then d."""
    prev = wf.with_next_run(wf.stg).select("delivery_id", KEY, *[F.col(c).alias(f"p_{c}") for c in cols])
    has_prev = wf.loaded.where(F.col("prev_loaded_id").isNotNull()).select("delivery_id")
    cur = wf.stg.join(has_prev, "delivery_id", "left_semi").select(
        "delivery_id", KEY, *[F.col(c).alias(f"d_{c}") for c in cols])
    return prev, cur


COMPARED = ("email", "hire_date", "updated_at", "is_active", "department", "salary")


def delivery_change_classes(spark: SparkSession, root: str) -> DataFrame:
    """Employees new, gone, changed or unchanged between consecutive loaded deliveries."""
    wf = workforce(spark, root, "delivery_change_classes")
    prev, cur = _pairs(wf, ["employee_sk", *COMPARED])
    both = prev.join(cur, ["delivery_id", KEY], "full_outer")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"p_{c}").eqNullSafe(F.col(f"d_{c}"))
    cls = (
        F.when(F.col("p_employee_sk").isNull(), F.lit("new"))
        .when(F.col("d_employee_sk").isNull(), F.lit("gone"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.groupBy("delivery_id", cls.alias("change_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"))


def leavers_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Employees active in the previous loaded delivery and inactive now, by department."""
    wf = workforce(spark, root, "leavers_by_delivery")
    prev, cur = _pairs(wf, ["is_active", "department"])
    left = prev.join(cur, ["delivery_id", KEY]).where(
        (F.col("p_is_active") == F.lit(True)) & (F.col("d_is_active") == F.lit(False)))
    return left.groupBy("delivery_id", F.col("d_department").alias("department")).agg(
        F.count(F.lit(1)).cast("bigint").alias("leavers"))


def surrogate_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose surrogate key changed between consecutive loaded deliveries."""
    wf = workforce(spark, root, "surrogate_key_drift")
    prev, cur = _pairs(wf, ["employee_sk", "email"])
    both = prev.join(cur, ["delivery_id", KEY]).where(~F.col("p_employee_sk").eqNullSafe(F.col("d_employee_sk")))
    return both.select("delivery_id", KEY, F.col("p_employee_sk").alias("old_sk"),
                       F.col("d_employee_sk").alias("new_sk"),
                       F.col("p_email").eqNullSafe(F.col("d_email")).alias("same_clean_email"))


def employee_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded delivery's employee changes as inserts, updates and deletes, for systems that follow the table.

    The first delivery inserts everyone; unchanged employees have no row. The feed is stored by delivery, and
    publishing a delivery again replaces its changes.
    """
    wf = workforce(spark, root, "employee_change_feed")
    prev = wf.with_next_run(wf.stg).select("delivery_id", KEY, F.struct(*COMPARED).alias("p"))
    both = prev.join(wf.stg.select("delivery_id", KEY, F.struct(*COMPARED).alias("d")), ["delivery_id", KEY], "full_outer")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"p.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c)) for c in sorted(COMPARED))))
    op = F.when(F.col("p").isNull(), "insert").when(F.col("d").isNull(), "delete").otherwise("update")
    feed = (
        both.withColumn("op", op)
        .withColumn("changed", F.when(F.col("op") == "update", differing).otherwise(F.array().cast("array<string>")))
        .where((F.col("op") != "update") | (F.size("changed") > 0))
        .select("delivery_id", KEY, "op", "d.*", "changed")
    )
    path = f"{wf.workspace}/employee_changes"
    replace_table(feed, path, ["delivery_id"])
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def headcount_bridge(spark: SparkSession, root: str) -> DataFrame:
    """From one loaded delivery to the next, each department's active headcount by joiners, leavers and moves."""
    wf = workforce(spark, root, "headcount_bridge")
    prev, cur = _pairs(wf, ["is_active", "department"])
    moves = (
        prev.where("p_is_active").join(cur.where("d_is_active"), ["delivery_id", KEY], "full_outer")
        .groupBy("delivery_id", "p_department", "d_department").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("department", F.explode(F.array_distinct(F.array_compact(F.array("p_department", "d_department")))))
    )
    before, now = (F.col(c).eqNullSafe(F.col("department")) for c in ("p_department", "d_department"))
    kinds = {
        "opening": before,
        "joiners": now & F.col("p_department").isNull(),
        "moved_in": now & ~before & F.col("p_department").isNotNull(),
        "leavers": before & F.col("d_department").isNull(),
        "moved_out": before & ~now & F.col("d_department").isNotNull(),
        "closing": now,
    }
    return moves.groupBy("delivery_id", "department").agg(
        *(F.sum(F.when(kind, F.col("n")).otherwise(0)).cast("bigint").alias(name) for name, kind in kinds.items()))

"""Type-2 employee history: replay, hard deletes, point-in-time reads and headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.functions.columns import utc_wall_time
from workforge.operators.history import VALID_FROM, VALID_TO, history_as_of, versions_at
from workforge.plans.common import workforce
from workforge.plans.workforce import HISTORY_COLUMNS, KEY

AS_OF_DEFAULT = "2025-12-01 00:00:00"


def scd2_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The employee history replayed through every loaded delivery, stored with its run provenance."""
    return workforce(spark, root, "scd2_snapshot").history


def scd2_hard_deletes(spark: SparkSession, root: str) -> DataFrame:
    """History versions closed because the employee was missing from a loaded delivery."""
    v = workforce(spark, root, "scd2_hard_deletes").history_versions
    return v.where(F.col("closed_by") == "delete").select(
        KEY, VALID_FROM, VALID_TO, F.col("closed_delivery_id").alias("delivery_id"))


def scd2_as_of(spark: SparkSession, root: str, ts: str = AS_OF_DEFAULT) -> DataFrame:
    """Each employee's record as it stood at ``ts`` (a wall-clock time without zone)."""
    history = workforce(spark, root, "scd2_as_of").history
    return history_as_of(history, KEY, F.lit(ts).cast("timestamp_ntz")).select(*HISTORY_COLUMNS)


def headcount_as_of_runs(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount by department at every delivery's run time, read from the final history.

    The calendar (one entry per scheduled run) tells each version the runs it is valid at. Versions of
    employees whose versions never overlap are counted by department and runs first, and only
    these totals are spread over the runs; where versions overlap, the latest one is chosen run by run.
    """
    wf = workforce(spark, root, "headcount_as_of_runs")
    clock = F.struct(utc_wall_time(F.col("run_ts")).alias("at"), "delivery_id")
    calendar = wf.deliveries.agg(F.array_sort(F.collect_list(clock))).scalar()
    start, end = F.col(VALID_FROM), F.coalesce(VALID_TO, F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
    earlier = Window.partitionBy(KEY).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    versions = (
        wf.history.withColumn("_calendar", calendar)
        .withColumn("_runs", F.filter("_calendar", lambda run: (start <= run["at"]) & (run["at"] < end)))
        .where(F.size("_runs") > 0)
        .withColumn("_overlaps", F.coalesce(F.max(end).over(earlier) > start, F.lit(False)))
        .withColumn("_overlaps", F.max("_overlaps").over(Window.partitionBy(KEY)))
    )
    active = F.col("is_active") == F.lit(True)
    single = (versions.where(~F.col("_overlaps") & active).groupBy("department", "_runs").agg(F.count(KEY).alias("n"))
              .select(F.explode("_runs.delivery_id").alias("delivery_id"), "department", "n"))
    latest = Window.partitionBy("delivery_id", KEY).orderBy(start.desc(), F.col(VALID_TO).desc_nulls_first())
    chosen = (versions.where("_overlaps").withColumn("delivery_id", F.explode("_runs.delivery_id"))
              .withColumn("_rank", F.row_number().over(latest)).where((F.col("_rank") == 1) & active)
              .groupBy("delivery_id", "department").agg(F.count(KEY).alias("n")))
    return single.unionByName(chosen).groupBy("delivery_id", "department").agg(F.sum("n").cast("bigint").alias("active"))


def anniversary_records(spark: SparkSession, root: str) -> DataFrame:
    """Department and salary of active employees on each work anniversary between the first and the last loaded delivery.

    The hire date is the latest one known. Who was hired on 29 February has the anniversary on 28 February in other years.
    """
    wf = workforce(spark, root, "anniversary_records")
    span = wf.loaded.agg(F.struct(F.min("delivery_date").alias("first"), F.max("delivery_date").alias("last"))).scalar()
    hired = wf.with_load_seq(wf.stg).groupBy(KEY).agg(F.max_by("hire_date", "load_seq").alias("hire_date")).where(F.col("hire_date").isNotNull())
    first, last = F.col("span.first"), F.col("span.last")
    years = F.sequence(F.greatest(F.year(first) - F.year("hire_date"), F.lit(1)), F.greatest(F.year(last) - F.year("hire_date"), F.lit(1)))
    points = (hired.withColumn("span", span).withColumn("years", F.explode(years))
              .withColumn("anniversary", F.add_months("hire_date", 12 * F.col("years"))).where(F.col("anniversary").between(first, last))
              .select(KEY, "anniversary", F.col("years").cast("long"), F.col("anniversary").cast("timestamp_ntz").alias("at")))
    found = versions_at(points, wf.history, KEY, "at").where("version.is_active")
    return found.select(KEY, "anniversary", "years", "version.department", "version.salary")


def history_changes_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Versions that each loaded delivery's run opened, closed by an update and closed by a delete.

    A version opened by one run and closed by another counts in both; a run that changed nothing has zeros.
    """
    wf = workforce(spark, root, "history_changes_by_run")
    versions = wf.history_versions
    opened = versions.groupBy(F.col("opened_seq").alias("load_seq")).agg(F.count(F.lit(1)).alias("opened"))
    closed = versions.groupBy(F.col("closed_seq").alias("load_seq")).agg(
        F.count_if(F.col("closed_by") == "update").alias("closed_by_update"),
        F.count_if(F.col("closed_by") == "delete").alias("closed_by_delete"))
    runs = wf.loaded.select("delivery_id", "load_seq").join(opened, "load_seq", "left").join(closed, "load_seq", "left")
    return runs.select("delivery_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("opened", "closed_by_update", "closed_by_delete")))

"""Exact numbers of different people over any stretch of deliveries, from small stored summaries.

Employees are numbered once. A summary is a bitmap of the numbers that worked in a department at a delivery, cut into blocks
of 32,768. Bitmaps of several deliveries are merged by OR, so nobody counts twice and no employee row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.plans.common import workforce
from workforge.plans.workforce import KEY, Workforce


def worked_bitmaps(wf: Workforce, working: DataFrame) -> DataFrame:
    """Per delivery_id, department and block the bitmap of the people in ``working``, stored.

    Numbers are handed out by the tasks that hold the distinct employees, without bringing them together; they are stored, as
    another run could number them otherwise.
    """
    number = wf.stored("employee_numbers", working.select(KEY).distinct().withColumn("number", F.monotonically_increasing_id() + 1))
    bits = working.join(number, KEY).groupBy("delivery_id", "department", F.bitmap_bucket_number("number").alias("block"))
    return wf.stored("worked_bitmaps", bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("people")))


def people_in_periods(bitmaps: DataFrame, periods: DataFrame) -> DataFrame:
    """Different people per period and department, and per period with department NULL.

    periods: from_delivery, to_delivery and delivery_id, one row for each delivery in the period.
    """
    held = periods.join(bitmaps, "delivery_id")
    whole = held.withColumn("department", F.lit(None).cast("string"))
    merged = held.unionByName(whole).groupBy("from_delivery", "to_delivery", "department", "block").agg(F.bitmap_or_agg("people").alias("people"))
    return merged.groupBy("from_delivery", "to_delivery", "department").agg(F.sum(F.bitmap_count("people")).cast("long").alias("people"))


def people_by_period(spark: SparkSession, root: str) -> DataFrame:
    """How many different people worked in each department, and in all, over every stretch of loaded deliveries."""
    wf = workforce(spark, root, "people_by_period")
    bitmaps = worked_bitmaps(wf, wf.stg.where("is_active").select("delivery_id", KEY, "department"))
    # The calendar has one row per scheduled run.
    run = wf.stored("loaded_deliveries", wf.loaded.select("delivery_id", "load_seq"))
    start, end = (run.toDF(f"{side}_delivery", f"{side}_seq") for side in ("from", "to"))
    periods = start.join(end, F.col("from_seq") <= F.col("to_seq")).join(run, F.col("load_seq").between(F.col("from_seq"), F.col("to_seq")))
    return people_in_periods(bitmaps, periods.select("from_delivery", "to_delivery", "delivery_id"))

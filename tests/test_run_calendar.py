"""Tasks stay small, however many files the deliveries have and however many records the files."""

from pyspark.sql import functions as F

from fixtures import DELIVERIES_SCHEMA, STD, TARGETS_SCHEMA, files_and_lines, ts
from workforge.plans.workforce import Workforce
from workforge.sources import extracts as ex


def test_records_are_not_dealt_out_by_delivery(spark, scratch):
    # Made-up files and employees.
    files, lines = files_and_lines(
        spark, [(k, 1, "inbound/2026-01-01/a", f"employees_r{k}.csv", STD, ts(1, 1)) for k in range(40)],
        [(k, 1, f"E{k},a@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100") for k in range(40)])
    tables = {"extract_files": files, "extract_lines": lines, "deliveries": spark.createDataFrame([(1, ts(1).date(), ts(1, 6))], DELIVERIES_SCHEMA),
              "department_targets": spark.createDataFrame([], TARGETS_SCHEMA)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        rows = Workforce(spark, tables, scratch).raw_input
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert rows.count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_records_are_stored_in_small_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(ex, "RECORDS_PER_TASK", 10)
    # One made-up file of many records.
    files, lines = files_and_lines(
        spark, [(1, 1, "inbound/2026-01-01/a", "employees_r.csv", STD, ts(1, 1))],
        [(1, k, f"E{k},a@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100") for k in range(95)])
    records = Workforce(spark, {"extract_files": files, "extract_lines": lines}, scratch).scan
    counts = [r["count"] for r in records.groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 95 and max(counts) <= 10

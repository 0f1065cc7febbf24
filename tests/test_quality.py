"""Checks, the post-build suite, reports, gates and audit rows on hand-built marts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workforge.operators import quality as dq
from workforge.plans.checks import marts_checks

RUN = dt.datetime(2026, 5, 22, 6, 0)
FACT = "employee_id string, hire_date date, department string, salary double, years_of_service bigint, loaded_at timestamp, _clock timestamp"


def marts(spark, fact_rows=None, dims=("engineering", "sales", "hr")):
    if fact_rows is None:
        fact_rows = [("E1", dt.date(2020, 1, 1), "engineering", 90000.0, 6, RUN, RUN),
                     ("E2", dt.date(2021, 1, 1), "sales", 50000.0, 5, RUN, RUN),
                     ("E3", dt.date(2022, 1, 1), "hr", 60000.0, 4, RUN, RUN)]
    fact = spark.createDataFrame(fact_rows, FACT)
    dim = spark.createDataFrame([(d,) for d in dims], "department string")
    head = spark.createDataFrame([(dt.date(2020, 1, 1), "engineering", 1)], "hired_month date, department string, headcount bigint")
    return fact, dim, head


def run(spark, fact, dim, head, fuse=True):
    checks = marts_checks(fact, dim, head, [])
    return {r["check_name"]: r for r in dq.run_suite(spark, checks, {"fct": fact, "headcount": head}, fuse=fuse).collect()}


def test_clean_marts_pass(spark):
    res = run(spark, *marts(spark))
    assert len(res) == 10 and all(r["passed"] for r in res.values())


def test_negative_salary_blocks(spark):
    fact, dim, head = marts(spark)
    fact = fact.withColumn("salary", F.when(F.col("employee_id") == "E1", -1.0).otherwise(F.col("salary")))
    res = run(spark, fact, dim, head)
    assert res["fct_active__salary_non_negative"]["failing_rows"] == 1
    gate = dq.severity_gate(spark.createDataFrame(list(res.values())), []).first()
    assert gate["verdict"] == "raise" and gate["blocking"] == ["fct_active__salary_non_negative"]
    with pytest.raises(dq.DataQualityError):
        dq.enforce_gate(gate["verdict"], gate["blocking"], gate["warned"])


def test_unique_counts_keys_and_nulls(spark):
    rows = [("E1", None, "sales", 1.0, 0, RUN, RUN)] * 3 + [(None, None, "sales", 1.0, 0, RUN, RUN)] * 2
    df = spark.createDataFrame(rows, FACT)
    assert dq.duplicate_keys(df, "employee_id").first()["failing_rows"] == 2
    assert dq.duplicate_keys(df, "employee_id", ignore_nulls=True).first()["failing_rows"] == 1
    assert df.agg(dq.nulls("employee_id")).first()[0] == 2


def test_orphans_and_nulls(spark):
    fact, dim, _ = marts(spark, [("E1", None, None, 1.0, 0, RUN, RUN), ("E2", None, "legal", 1.0, 0, RUN, RUN),
                                 ("E3", None, "sales", 1.0, 0, RUN, RUN)])
    assert dq.orphans(fact, dim, "department").first()["failing_rows"] == 2
    assert dq.orphans(fact, dim, "department", ignore_nulls=True).first()["failing_rows"] == 1


def test_future_hires_and_freshness_boundaries(spark):
    rows = [("E1", dt.date(2026, 5, 22), "sales", 1.0, 0, RUN - dt.timedelta(hours=24), RUN),
            ("E2", dt.date(2026, 5, 23), "sales", 1.0, 0, RUN - dt.timedelta(hours=24), RUN)]
    fact, dim, head = marts(spark, rows)
    res = run(spark, fact, dim, head)
    assert res["fct_active__no_future_hire_dates"]["failing_rows"] == 1
    assert res["fct_active__freshness"]["failing_rows"] == 0
    stale = fact.withColumn("loaded_at", F.col("loaded_at") - F.expr("INTERVAL 1 SECOND"))
    assert run(spark, stale, dim, head)["fct_active__freshness"]["failing_rows"] == 1


def test_empty_fact_warns_without_blocking(spark):
    fact, dim, head = marts(spark, [])
    res = run(spark, fact, dim, head)
    results = spark.createDataFrame(list(res.values()))
    report = dq.quality_report(results).first()
    assert (report["total_checks"], report["passed_count"], report["blocking_failures"], report["warnings"]) == (10, 8, 0, 2)
    assert report["passed"] is False
    assert report["summary"].startswith("Data quality: 8/10 checks passed.\n  - [WARN] fct_active__not_empty: 1 failing row(s)")
    assert dq.severity_gate(results).first()["verdict"] == "warn"


def test_check_that_cannot_run_is_recorded_and_others_run(spark):
    fact, dim, head = marts(spark)
    checks = marts_checks(fact, dim, head, [])
    checks.insert(0, dq.Check("broken", "reads a missing table", sql="SELECT count(*) FROM no_such_table"))
    checks.append(dq.Check("bad_rule", "refers to a missing column", table="fct", measure=lambda: dq.nulls("nope")))
    res = {r["check_name"]: r for r in dq.run_suite(spark, checks, {"fct": fact, "headcount": head}).collect()}
    assert res["broken"]["failing_rows"] == -1 and res["bad_rule"]["failing_rows"] == -1
    assert res["fct_active__employee_id_not_null"]["failing_rows"] == 0 and len(res) == 12


def test_fused_and_separate_agree(spark):
    fact, dim, head = marts(spark, [("E1", dt.date(2030, 1, 1), "x", -5.0, -1, None, RUN),
                                    ("E1", dt.date(2020, 1, 1), "sales", 5.0, 3, RUN, RUN)])
    fused = {k: v["failing_rows"] for k, v in run(spark, fact, dim, head, fuse=True).items()}
    alone = {k: v["failing_rows"] for k, v in run(spark, fact, dim, head, fuse=False).items()}
    assert fused == alone


def test_empty_suite_passes(spark):
    empty = spark.createDataFrame([], "position int, check_name string, severity string, failing_rows bigint, passed boolean, description string")
    report = dq.quality_report(empty).first()
    assert (report["total_checks"], report["passed"], report["summary"]) == (0, True, "Data quality: 0/0 checks passed.")


def test_accepted_values_are_case_sensitive(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("False",), (None,), ("TRUE",)], "v string")
    assert dq.values_outside(df, "v", ["true", "false"]).first()["failing_rows"] == 2


def test_first_cell_count(spark):
    assert dq.first_cell_count(spark, "SELECT 3") == 3
    assert dq.first_cell_count(spark, "SELECT CAST(NULL AS INT)") == 0
    assert dq.first_cell_count(spark, "SELECT 1 WHERE 1 = 0") == 0

"""Dates of a run are UTC dates in every session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workforge.functions.columns import utc_date, utc_wall_time
from workforge.operators import quality as dq
from workforge.plans.workforce import active_fact


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def clock(spark, text):
    return spark.sql(f"SELECT 1L AS delivery_id, TIMESTAMP '{text}+00:00' AS run_ts")


def test_wall_time_and_date(spark, zone):
    # The second moment lies in the hour that Los Angeles repeats in autumn.
    for text in ("2026-01-01 03:30:00.250000", "2025-11-02 09:30:00", "1969-12-31 23:59:59"):
        row = clock(spark, text).select(utc_wall_time(F.col("run_ts")), utc_date(F.col("run_ts"))).first()
        want = dt.datetime.fromisoformat(text)
        assert tuple(row) == (want, want.date())


def test_tenure_and_future_hires_near_midnight(spark, zone):
    staged = spark.sql("""SELECT 1L AS delivery_id, 'k' AS employee_sk, 'E1' AS employee_id, 'a@b.example' AS email, DATE '2026-01-01' AS hire_date,
        TIMESTAMP_NTZ '2025-12-01 00:00:00' AS updated_at, true AS is_active, 'ops' AS department, 10.0 AS salary,
        10L AS target_avg_salary, 1L AS target_headcount, 'above_target' AS salary_vs_target""")
    for text, years, future in (("2025-12-31 23:30:00", -1, 1), ("2026-01-01 00:30:00", 0, 0), ("2027-01-01 00:30:00", 1, 0)):
        fact = active_fact(staged, clock(spark, text))
        assert fact.first()["years_of_service"] == years
        assert fact.agg(dq.after("hire_date", utc_date(F.col("loaded_at")))).first()[0] == future

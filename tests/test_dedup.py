"""Last write wins: NULL times win, ties follow the declared order, partitioning does not matter."""

import datetime as dt

from workforge.operators.dedup import last_write_order, latest_per_key


def rows(spark):
    data = [
        ("E1", dt.datetime(2026, 5, 20), "eu", "a"),
        ("E1", dt.datetime(2026, 5, 21), "us", "b"),
        ("E2", dt.datetime(2026, 5, 21), "eu", "c"),
        ("E2", None, "us", "d"),
        ("E3", dt.datetime(2026, 5, 1), "eu", "e"),
        ("E3", dt.datetime(2026, 5, 1), "us", "f"),
        ("E3", dt.datetime(2026, 5, 1), "us", None),
        ("E3 ", dt.datetime(2026, 4, 1), "us", "g"),
    ]
    return spark.createDataFrame(data, "k string, ts timestamp_ntz, src string, v string")


def test_latest_per_key(spark):
    df = rows(spark)
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], last_write_order("ts", ["src", "v"])).collect()}
    assert got == {"E1": "b", "E2": "d", "E3": "f", "E3 ": "g"}


def test_result_does_not_depend_on_partitioning(spark):
    df = rows(spark)
    order = last_write_order("ts", ["src", "v"])
    a = sorted(map(tuple, latest_per_key(df.repartition(1), ["k"], order).collect()))
    b = sorted(map(tuple, latest_per_key(df.repartition(7, "v"), ["k"], order).collect()))
    assert a == b


def test_plan_limits_rows_before_the_shuffle(spark):
    df = rows(spark)
    plan = latest_per_key(df, ["k"], last_write_order("ts", ["src"]))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan

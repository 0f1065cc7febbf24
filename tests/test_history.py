"""Type-2 history: every transition, idempotence, one open version per key, and the
one-plan replay against applying each run in turn."""

import datetime as dt

from pyspark.sql import functions as F

from workforge.operators.history import history_as_of, snapshot_apply, snapshot_replay, versions_at

SCHEMA = "k string, updated_at timestamp_ntz, salary int"


def day(d):
    return dt.datetime(2026, 1, d) if d is not None else None


RUN1 = [("A", day(5), 100), ("B", day(10), 100), ("C", day(5), 100), ("D", day(5), 100), ("E", day(5), 100)]
RUN2 = [("A", day(15), 120), ("B", day(10), 999), ("C", day(15), 100), ("E", day(8), 130),
        ("F", day(10), 100), ("G", day(20), 100)]
CLOCKS = [day(11), day(21)]


def apply_all(spark, runs, clocks):
    history = None
    for rows, clock in zip(runs, clocks):
        src = spark.createDataFrame(rows, SCHEMA)
        history = snapshot_apply(history, src, "k", "updated_at", ["salary"], F.lit(clock).cast("timestamp_ntz"))
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def versions(df):
    return sorted((r["k"], r["valid_from"], r["valid_to"], r["salary"]) for r in df.collect())


def test_two_runs(spark):
    h = apply_all(spark, [RUN1, RUN2], CLOCKS)
    got = versions(h)
    assert got == sorted([
        ("A", day(5), day(15), 100), ("A", day(15), None, 120),
        ("B", day(10), None, 100),
        ("C", day(5), day(15), 100), ("C", day(15), None, 100),
        ("D", day(5), day(21), 100),
        ("E", day(5), day(8), 100), ("E", day(8), None, 130),
        ("F", day(10), None, 100), ("G", day(20), None, 100),
    ])
    open_per_key = h.where(F.col("valid_to").isNull()).groupBy("k").count().where("count > 1").count()
    assert open_per_key == 0


def test_rerun_changes_nothing(spark):
    once = apply_all(spark, [RUN1, RUN2], CLOCKS)
    twice = apply_all(spark, [RUN1, RUN2, RUN2], CLOCKS + [CLOCKS[1]])
    assert versions(once) == versions(twice)


def test_replay_matches_applying_each_run(spark):
    runs = [RUN1, RUN2, [("A", day(14), 7), ("D", day(25), 8), ("N", None, 1)],
            [("A", day(29), 9), ("N", day(28), 2), ("D", day(25), 8)], []]
    clocks = [day(11), day(21), day(26), day(30), dt.datetime(2026, 2, 5)]
    want = versions(apply_all(spark, runs, clocks))
    labelled = [(seq, *row) for seq, rows in enumerate(runs, start=1) for row in rows]
    sources = spark.createDataFrame(labelled, "seq int, " + SCHEMA)
    cal = spark.createDataFrame(list(enumerate(clocks, start=1)), "seq int, clock timestamp_ntz")
    got = versions(snapshot_replay(sources, cal, "seq", "k", "updated_at", ["salary"], "clock", len(runs)))
    assert got == want


def test_as_of_prefers_latest_then_open(spark):
    rows = [("K", day(1), day(10), 1), ("K", day(5), None, 2), ("L", day(1), day(3), 3), ("M", None, None, 4)]
    h = spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, salary int")
    got = {r["k"]: r["salary"] for r in history_as_of(h, "k", F.lit(day(6)).cast("timestamp_ntz")).collect()}
    assert got == {"K": 2}
    got = {r["k"]: r["salary"] for r in history_as_of(h, "k", F.lit(day(2)).cast("timestamp_ntz")).collect()}
    assert got == {"K": 1, "L": 3}


def test_versions_at_many_times_equal_one_read_at_each(spark):
    """Overlapping versions, versions that start together, gaps and unknown keys."""
    at = lambda day: dt.datetime(2026, 1, day)
    rows = [("A", at(1), at(5), 1), ("A", at(3), at(4), 2), ("A", at(8), None, 3), ("B", at(2), at(6), 4), ("B", at(2), None, 5), ("C", None, None, 6)]
    history = spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, n int")
    points = spark.createDataFrame([(k, at(day)) for k in "ABCD" for day in range(1, 10)], "k string, at timestamp_ntz")
    got = {(r.k, r.at): r.version.n for r in versions_at(points, history, "k", "at").collect() if r.version}
    want = {}
    for day in range(1, 10):
        for r in history_as_of(history, "k", F.lit(at(day)).cast("timestamp_ntz")).collect():
            want[r.k, at(day)] = r.n
    assert got == want and want["A", at(4)] == 1 and want["B", at(3)] == 5

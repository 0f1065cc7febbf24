"""Incremental fact: the two-batch scenario, idempotence, and the one-plan replay against
a run-by-run loop."""

import datetime as dt

from pyspark.sql import functions as F

from workforge.operators.incremental import (
    newer_than_mark, replay_runs, states_after_each_run, sync_schema, upsert,
)

SCHEMA = "k string, updated_at timestamp_ntz, salary int"


def day(d):
    return dt.datetime(2026, 1, d) if d is not None else None


# Active rows of each run's full refresh (C turned inactive and D vanished in batch 2).
BATCH1 = [("A", day(5), 100), ("B", day(10), 100), ("C", day(5), 100), ("D", day(5), 100), ("E", day(5), 100)]
BATCH2 = [("A", day(15), 120), ("B", day(10), 999), ("E", day(8), 130), ("F", day(10), 100), ("G", day(20), 100)]


def as_map(df):
    return {r["k"]: (r["updated_at"], r["salary"]) for r in df.collect()}


def test_two_batches_reproduce_the_drift(spark):
    t1 = spark.createDataFrame(BATCH1, SCHEMA)
    s2 = spark.createDataFrame(BATCH2, SCHEMA)
    state = upsert(t1, newer_than_mark(s2, t1, "updated_at"), ["k"])
    got = as_map(state)
    assert {k: v[1] for k, v in got.items()} == {"A": 120, "B": 100, "C": 100, "D": 100, "E": 100, "G": 100}
    again = upsert(state, newer_than_mark(s2, t1, "updated_at"), ["k"])
    assert as_map(again) == got


def test_empty_target_uses_the_default_mark(spark):
    empty = spark.createDataFrame([], SCHEMA)
    s = spark.createDataFrame([("A", dt.datetime(1901, 1, 1), 1), ("B", None, 2)], SCHEMA)
    assert set(as_map(newer_than_mark(s, empty, "updated_at"))) == {"A"}


def loop_states(spark, runs):
    """Brute force: apply each run to the stored state of the previous one."""
    state, states = None, []
    for rows in runs:
        src = spark.createDataFrame(rows, SCHEMA)
        state = src if state is None else upsert(state, newer_than_mark(src, state, "updated_at"), ["k"])
        state = spark.createDataFrame(state.collect(), SCHEMA)
        states.append(sorted(map(tuple, state.collect())))
    return states


def test_replay_matches_run_by_run(spark):
    runs = [
        BATCH1,
        BATCH2,
        [("A", day(14), 1), ("B", day(21), 2), ("H", None, 3), ("H", day(25), 4)],
        [],
        [("A", day(30), 5), ("Z", day(2), 6)],
    ]
    want = loop_states(spark, runs)
    labelled = [(seq, *row) for seq, rows in enumerate(runs, start=1) for row in rows]
    snaps = spark.createDataFrame(labelled, "seq int, " + SCHEMA)
    states = states_after_each_run(replay_runs(snaps, "seq", ["k"], "updated_at"), len(runs))
    for seq in range(1, len(runs) + 1):
        got = sorted(map(tuple, states.where(F.col("state_seq") == seq).select("k", "updated_at", "salary").collect()))
        assert got == want[seq - 1], seq


def test_sync_schema_adds_and_drops_columns(spark):
    old = spark.createDataFrame([("A", 1, 2)], "k string, salary int, gone int")
    new = spark.createDataFrame([("B", 3, "x")], "k string, salary bigint, added string")
    out = upsert(sync_schema(old, new.schema), new, ["k"])
    assert out.columns == ["k", "salary", "added"]
    assert sorted(map(tuple, out.collect())) == [("A", 1, None), ("B", 3, "x")]

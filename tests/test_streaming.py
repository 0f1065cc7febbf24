"""Streaming jobs: folding arrivals equals the batch result, whatever the batches, and a
restart from the checkpoint processes each file once."""

import datetime as dt

from fixtures import DELIVERIES_SCHEMA, STD, files_and_lines, ts
from workforge.operators.dedup import last_write_order, latest_per_key
from workforge.plans.workforce import KEY, RAW_COLUMNS, TIE_BREAKERS
from workforge.sources import extracts as ex
from workforge.streaming import extracts as st

FILES = [
    (1, 1, "inbound/2026-01-01/a", "employees_eu.csv", STD, ts(1, 1)),
    (2, 1, "inbound/2026-01-01/a", "employees_us.csv", STD, ts(1, 8)),       # late
    (3, 2, "inbound/2026-01-02/a", "employees_eu.csv", STD, ts(2, 1)),
    (4, 2, "inbound/2026-01-02/a", "employees_us.csv", "employee_id,email", ts(2, 2)),  # fails
    (5, 2, "inbound/2026-01-02/a", "notes.csv", STD, ts(2, 3)),               # not an extract
]
LINES = [
    (1, 1, "E1,a@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100"),
    (1, 2, "E2,b@x.com,2020-01-01,,true,Sales,100"),
    (2, 1, "E1,a@x.com,2020-01-01,2026-01-01 11:00:00,true,HR,101"),
    (3, 1, "E1,a@x.com,2020-01-01,2026-01-01 10:30:00,false,Sales,102"),
    (3, 2, "E3,c@x.com,2020-01-01,2026-01-02 10:00:00,true,Sales,103"),
    (4, 1, "E9,z@x.com"),
    (5, 1, "E8,y@x.com,2020-01-01,2026-01-02 10:00:00,true,Sales,1"),
]
CAL = [(1, dt.date(2026, 1, 1), ts(1, 6)), (2, dt.date(2026, 1, 2), ts(2, 6))]


def inbox(spark, root, files):
    files_df = spark.createDataFrame(files, "file_id bigint, delivery_id bigint, folder string, file_name string, header string, delivered_at timestamp")
    for f in files:
        files_df.where(f"file_id = {f[0]}").coalesce(1).write.mode("append").parquet(f"{root}/arrival={f[0]}")


def batch_latest(spark):
    files, lines = files_and_lines(spark, FILES, LINES)
    m = ex.source_manifest(files)
    contract = ex.file_contract(m, ex.scan_extracts(m, lines))
    ok = contract.where("status = 'ok'").select("file_id")
    cal = spark.createDataFrame(CAL, DELIVERIES_SCHEMA)
    rows = ex.tag_lineage(ex.scan_extracts(m, lines).join(ok, "file_id", "left_semi"), cal)
    rows = rows.withColumn("updated_at", rows["updated_at"].cast("timestamp_ntz"))
    return sorted(map(tuple, latest_per_key(rows, [KEY], last_write_order("updated_at", TIE_BREAKERS)).select(*RAW_COLUMNS).collect()))


def test_fold_matches_batch_and_survives_restart(spark, scratch):
    _, lines = files_and_lines(spark, FILES, LINES)
    cal = spark.createDataFrame(CAL, DELIVERIES_SCHEMA)
    inbox(spark, f"{scratch}/inbox", FILES[:2])
    first = st.fold_latest(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 1), lines, cal,
                           f"{scratch}/out", f"{scratch}/ckpt")
    assert first.count() == 2
    inbox(spark, f"{scratch}/inbox", FILES[2:])
    final = st.fold_latest(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 2), lines, cal,
                           f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(map(tuple, final.collect())) == batch_latest(spark)
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").select("file_id").distinct().collect()
    assert [r[0] for r in quarantined] == [4]


def test_fold_does_not_depend_on_batch_size(spark, scratch):
    _, lines = files_and_lines(spark, FILES, LINES)
    cal = spark.createDataFrame(CAL, DELIVERIES_SCHEMA)
    inbox(spark, f"{scratch}/inbox", FILES)
    one = st.fold_latest(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 10), lines, cal,
                         f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(map(tuple, one.collect())) == batch_latest(spark)


def test_contract_report_and_arrivals_after_restart(spark, scratch):
    _, lines = files_and_lines(spark, FILES, LINES)
    cal = spark.createDataFrame(CAL, DELIVERIES_SCHEMA)
    inbox(spark, f"{scratch}/inbox", FILES[:3])
    st.arrival_stats(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 1), lines, cal, f"{scratch}/a", f"{scratch}/ca")
    st.contract_report(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 1), lines, f"{scratch}/c", f"{scratch}/cc")
    inbox(spark, f"{scratch}/inbox", FILES[3:])
    stats = st.arrival_stats(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 1), lines, cal, f"{scratch}/a", f"{scratch}/ca")
    got = {r["delivery_id"]: (r["files"], r["lines"], r["late_files"]) for r in stats.collect()}
    assert got == {1: (2, 3, 1), 2: (3, 4, 0)}
    report = st.contract_report(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 1), lines, f"{scratch}/c", f"{scratch}/cc")
    got = sorted((r["file_id"], r["status"]) for r in report.collect())
    assert got == [(1, "ok"), (2, "ok"), (3, "ok"), (4, "missing_columns")]


def test_fold_looks_records_up_once_per_batch(spark, scratch):
    _, lines = files_and_lines(spark, FILES, LINES)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    cal = spark.createDataFrame(CAL, DELIVERIES_SCHEMA)
    inbox(spark, f"{scratch}/inbox", FILES)
    st.fold_latest(spark, st.read_arrivals(spark, f"{scratch}/inbox/*", 10), lines.mapInPandas(counted, lines.schema), cal,
                   f"{scratch}/out", f"{scratch}/ckpt")
    assert seen.value == len(LINES)

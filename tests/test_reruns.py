"""Late files loaded again, a full refresh between incremental runs, and the rows behind failed tests (made-up employees)."""

import datetime as dt

from fixtures import STD, TARGETS_SCHEMA, deliveries, files_and_lines, ts
from workforge.operators.incremental import replay_runs, states_after_each_run
from workforge.plans import checks, failing_rows, ingestion


def test_late_files_add_and_replace_records(spark, scratch):
    files, lines = files_and_lines(spark, [
        (1, 1, "in/a", "employees_eu.csv", STD, ts(1)), (2, 1, "in/a", "employees_us.csv", STD, ts(3)),  # late
        (3, 2, "in/b", "employees_eu.csv", STD, ts(2)),
        (4, 3, "in/c", "employees_eu.csv", STD, ts(3)), (5, 3, "in/c", "employees_us.csv", None, ts(9)),  # late and empty
    ], [
        (f, n, f"{e},{e}@x.com,2020-01-01,2026-01-0{day} 10:00:00,true,Sales,100")
        for f, n, e, day in [(1, 1, "E1", 1), (1, 2, "E2", 2), (2, 1, "E1", 2), (2, 2, "E2", 1), (2, 3, "E3", 1), (3, 1, "E1", 1), (4, 1, "E1", 1)]
    ])
    calendar = deliveries(spark, [(d, dt.date(2026, 1, d), ts(d, 6)) for d in (1, 2, 3)])
    tables = {"extract_files": files, "extract_lines": lines, "deliveries": calendar,
              "department_targets": spark.createDataFrame([], TARGETS_SCHEMA), "check_runs": spark.createDataFrame([], "run_id string")}
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    got = sorted(tuple(r) for r in ingestion.late_file_backfill(spark, scratch).collect())
    assert got == [(1, "E1", "replaced", "employees_eu.csv", "employees_us.csv"), (1, "E3", "added", None, "employees_us.csv")]


def test_a_full_run_leaves_nothing_older(spark):
    rows = [(1, "A", 1), (2, "B", 2), (3, "B", 2), (3, "C", 0), (4, "C", 0), (4, "D", 3)]
    snapshots = spark.createDataFrame(rows, "seq int, id string, at int").withColumn("at", checks.F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(at)"))

    def states(full_run):
        found = states_after_each_run(replay_runs(snapshots, "seq", ["id"], "at", full_run=full_run), 4).collect()
        return {k: "".join(sorted(r["id"] for r in found if r["state_seq"] == k)) for k in range(1, 5)}

    assert states(None) == {1: "A", 2: "AB", 3: "AB", 4: "ABD"}
    assert states(3) == {1: "A", 2: "AB", 3: "BC", 4: "BCD"}


def test_failing_rows_add_up_to_the_tests_counts(spark, data_dir):
    found = {}
    for r in failing_rows.failing_test_rows(spark, f"{data_dir}/odd").collect():
        key = (r["delivery_id"], r["table_name"], r["column_name"], r["test"])
        found[key] = found.get(key, 0) + r["rows"]
    names = {}
    for r in checks.model_contracts(spark, f"{data_dir}/odd").where("failing_rows > 0 AND check_name NOT LIKE 'snp%'").collect():
        table, *column, test = r["check_name"].split("__")
        names[r["delivery_id"], checks.TESTED_TABLES[table], column[0] if column else "hire_date", test] = r["failing_rows"]
    assert set(found) == set(names)
    exact = {k for k in names if k[3] not in ("unique", "accepted_values")}
    assert {k: found[k] for k in exact} == {k: names[k] for k in exact}

"""Extract discovery, header binding, the file contract and delivery status."""

import datetime as dt

from fixtures import STD, deliveries, files_and_lines, ts
from workforge.sources import extracts as ex


def build(spark):
    files = [
        (1, 1, "inbound/2026-01-01/a", "employees_eu.csv", STD, ts(1)),
        # columns in another order, with an extra column in the middle
        (2, 1, "inbound/2026-01-01/a", "employees_us.csv",
         "salary,remarks,department,is_active,updated_at,hire_date,email,employee_id", ts(1)),
        (3, 2, "inbound/2026-01-02/a", "employees_eu.csv", STD, ts(2)),                  # header only
        (4, 2, "inbound/2026-01-02/a", "employees_us.csv", None, ts(2)),                 # zero bytes
        (5, 3, "inbound/2026-01-03/a", "employees_eu.csv", STD, ts(3)),                  # empty key
        (6, 3, "inbound/2026-01-03/a", "employees_apac.csv", "employee_id,email", ts(3)),  # columns missing
        (7, 3, "inbound/2026-01-03/a", "employees.csv", STD, ts(3)),                     # not an extract
    ]
    lines = [
        (1, 1, "E1,A@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100"),
        (1, 2, 'E2,b@x.com,2020-01-01,2026-1-1 9:00:00,TRUE,"Research, Applied",N/A'),
        (2, 1, '200,"said ""hi""\nthen left",HR,false,2026-01-01 11:00:00,2021-02-03,c@x.com,E3'),
        (5, 1, ",d@x.com,2020-01-01,2026-01-03 10:00:00,true,Sales,1"),
        (5, 2, "E5,e@x.com,2020-01-01,2026-01-03 10:00:00,true,Sales,1"),
        (6, 1, "E6,f@x.com"),
        (7, 1, "E7,g@x.com,2020-01-01,2026-01-03 10:00:00,true,Sales,1"),
    ]
    return files_and_lines(spark, files, lines)


def test_manifest_skips_non_extracts(spark):
    files, _ = build(spark)
    got = sorted(r["file_id"] for r in ex.source_manifest(files).collect())
    assert got == [1, 2, 3, 4, 5, 6]


def test_scan_binds_each_file_by_its_own_header(spark):
    files, lines = build(spark)
    rows = {(r["file_id"], r["line_no"]): r for r in ex.scan_extracts(ex.source_manifest(files), lines).collect()}
    assert rows[(1, 2)]["department"] == "Research, Applied"
    assert rows[(1, 2)]["salary"] is None
    assert rows[(1, 2)]["updated_at"] == "2026-1-1 9:00:00"
    r = rows[(2, 1)]
    assert (r["employee_id"], r["email"], r["salary"], r["department"]) == ("E3", "c@x.com", "200", "HR")
    assert r["remarks"] == 'said "hi"\nthen left'
    assert rows[(1, 1)]["remarks"] is None and rows[(1, 1)]["cost_center"] is None
    assert rows[(5, 1)]["employee_id"] is None


def test_contract_order_of_tests(spark):
    files, lines = build(spark)
    m = ex.source_manifest(files)
    got = {r["file_id"]: (r["status"], list(r["missing"]), r["row_count"], r["null_ids"])
           for r in ex.file_contract(m, ex.scan_extracts(m, lines)).collect()}
    assert got[1] == ("ok", [], 2, 0)
    assert got[2] == ("ok", [], 1, 0)
    assert got[3] == ("no_rows", [], 0, 0)
    assert got[4] == ("missing_columns", sorted(ex.REQUIRED_COLUMNS), 0, None)
    assert got[5] == ("null_employee_id", [], 2, 1)
    assert got[6] == ("missing_columns", ["department", "hire_date", "is_active", "salary", "updated_at"], 1, 0)


def test_one_failing_file_stops_its_delivery(spark):
    files, lines = build(spark)
    m = ex.source_manifest(files)
    contract = ex.file_contract(m, ex.scan_extracts(m, lines))
    cal = deliveries(spark, [(1, dt.date(2026, 1, 1), ts(1, 6)), (2, dt.date(2026, 1, 2), ts(2, 6)),
                             (3, dt.date(2026, 1, 3), ts(3, 6)), (4, dt.date(2026, 1, 4), ts(4, 6))])
    status = {r["delivery_id"]: (r["loaded"], r["load_seq"]) for r in ex.delivery_status(cal, contract).collect()}
    assert status == {1: (True, 1), 2: (False, None), 3: (False, None), 4: (False, None)}


def test_token_profile_counts_whole_fields_before_nulling(spark):
    files, lines = build(spark)
    prof = {(r["delivery_id"], r["column_name"], r["token"]): r["fields"]
            for r in ex.token_profile(ex.source_manifest(files), lines).collect()}
    assert prof[(1, "salary", "N/A")] == 1
    assert prof[(3, "employee_id", "")] == 1
    assert (1, "remarks", "") not in prof


def test_unknown_columns_land_by_name(spark):
    """Columns never seen before, repeated, quoted and unnamed ones."""
    header = f'{STD},badge,"size, cm",badge,,remarks'
    files, lines = files_and_lines(
        spark, [(1, 1, "in", "employees_eu.csv", header, ts(1)), (2, 1, "in", "employees_us.csv", STD, ts(1))],
        [(1, 1, 'E1,a@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100,B7,"1,80",N/A, x ,r'), (2, 1, "E2,b@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100")])
    rows = {r.employee_id: r for r in ex.scan_extracts(ex.source_manifest(files), lines).collect()}
    assert rows["E1"][ex.EXTRA] == {"badge": "B7", "size, cm": "1,80", "Unnamed: 10": " x "}
    assert rows["E1"].remarks == "r" and rows["E2"][ex.EXTRA] is None


def test_records_of_other_files_are_dropped_before_any_shuffle(spark, scratch):
    files, lines = files_and_lines(spark, [(1, 1, "in", "employees_eu.csv", STD, ts(1)), (2, 1, "in", "notes.csv", STD, ts(1))], [(1, 1, "a"), (2, 1, "b")])
    lines.write.parquet(f"{scratch}/lines")
    files.write.parquet(f"{scratch}/files")
    found = ex.scan_extracts(ex.source_manifest(spark.read.parquet(f"{scratch}/files")), spark.read.parquet(f"{scratch}/lines"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index("LeftSemi")  # a plan lists what runs last first

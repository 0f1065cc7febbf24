"""Plain CSV folders: records of a text, folders that can't load, and builds that stop at a failed test.

All employees and addresses are made up for the tests.
"""

import os

from fixtures import STD, TARGETS_SCHEMA
from workforge.plans import inbox
from workforge.sources.inbox import csv_records, read_csv_folders

FILES = "file_id bigint, folder string, file_name string, content string"
ROW = "E1,a@x.com,2020-01-01,2026-01-01 10:00:00,true,Sales,100"


def test_records_of_a_text(spark):
    text = '﻿a,b\r\n\r\n1,"x,\r\n""y"""\r\n\n2,5" pipe\n,\n3,'
    df = spark.createDataFrame([(text,), ("",), (None,)], "content string")
    found = [r[0] for r in df.select(csv_records("content")).collect()]
    assert found == [["a,b", '1,"x,\r\n""y"""', '2,5" pipe', ",", "3,"], [], None]


def test_reads_files_of_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/in/eu west")
    for name, text in (("employees_eu.csv", f"{STD}\r\n{ROW}"), ("employees_us.csv", "")):
        with open(f"{scratch}/in/eu west/{name}", "w", newline="") as f:
            f.write(text)
    rows = {r["file_name"]: r for r in read_csv_folders(spark, f"{scratch}/in").collect()}
    assert rows["employees_eu.csv"]["content"] == f"{STD}\r\n{ROW}"
    assert rows["employees_eu.csv"]["folder"].endswith("/in/eu west")
    assert rows["employees_us.csv"]["content"] == ""


def folders(spark, root):
    later = ROW.replace("2026-01-01", "2026-1-2").replace("Sales", '"R, D"')
    texts = [
        ("good", "employees_eu.csv", f"{STD}\n{ROW}"), ("good", "employees_us.csv", f"﻿{STD}\r\n{later}\r\n"),
        ("good", "notes.csv", "x"),
        ("none", "employees.csv", f"{STD}\n{ROW}"),
        ("empty", "employees_eu.csv", ""), ("empty", "employees_us.csv", f"{STD}\n{ROW}"),
        ("surplus", "employees_eu.csv", f"{STD}\n{ROW},9"),
        ("time", "employees_eu.csv", f"{STD}\n{ROW.replace('2026-01-01 10', 'soon 10')}"),
        ("text", "employees_eu.csv", f"{STD}\n{ROW.replace('100', 'much')}"),
        ("negative", "employees_eu.csv", f"{STD}\n{ROW.replace('100', '-1')}"),
        ("future", "employees_eu.csv", f"{STD}\n{ROW.replace('2020', '2027')}"),
    ]
    spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], FILES).write.parquet(f"{root}/inbox_files.parquet")
    spark.createDataFrame([("Sales", 50, 2)], TARGETS_SCHEMA).write.parquet(f"{root}/department_targets.parquet")


def test_one_faulty_file_stops_its_folder_only(spark, scratch):
    folders(spark, scratch)
    rows = {r["folder"]: r for r in inbox.inbox_ingest(spark, scratch).collect()}
    assert set(rows) == {"good", "text", "negative", "future"}
    assert (rows["good"]["department"], rows["good"]["_source_region"]) == ("R, D", "us")


def test_nothing_is_built_behind_a_failed_test(spark, scratch):
    folders(spark, scratch)
    got = {(r["folder"], r["model"]): (r["status"], r["failed_tests"]) for r in inbox.guarded_build(spark, scratch).collect()}
    assert len(got) == 8 * 6
    assert all(got["good", model] == ("passed", []) for model, _, _ in inbox.MODELS)
    assert got["none", "raw_employees"] == ("error", []) and got["none", "stg_employees"] == ("skipped", [])
    assert got["text", "stg_employees"] == ("error", []) and got["text", "dim_departments"] == ("skipped", [])
    assert got["negative", "stg_employees"] == ("failed", ["salary:non_negative"])
    assert got["negative", "fct_employees_active"] == ("skipped", [])
    assert got["future", "fct_employees_active"] == ("failed", ["hire_date:no_future_hires", "years_of_service:non_negative"])
    assert got["future", "fct_employee_headcount_monthly"] == ("skipped", []) and got["future", "dim_departments"] == ("passed", [])

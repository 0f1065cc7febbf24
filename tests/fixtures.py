"""Small extract tables built for the tests (all names and e-mail addresses are made up)."""

import datetime as dt

FILES_SCHEMA = "file_id bigint, delivery_id bigint, folder string, file_name string, header string, delivered_at timestamp"
LINES_SCHEMA = "file_id bigint, line_no int, line string"
DELIVERIES_SCHEMA = "delivery_id bigint, delivery_date date, run_ts timestamp"
TARGETS_SCHEMA = "department string, target_avg_salary bigint, target_headcount bigint"

STD = "employee_id,email,hire_date,updated_at,is_active,department,salary"


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def files_and_lines(spark, files, lines):
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERIES_SCHEMA)

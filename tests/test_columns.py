"""Column helpers: CSV field splitting, tokens, keys, bands, tenure."""

import datetime as dt

from pyspark.sql import functions as F

from workforge.functions.columns import (
    clean_department, glob_to_regex, null_if_token, region_from_file_name, salary_band,
    surrogate_key, unquoted_fields, year_boundaries,
)


def test_csv_fields_handle_quotes_commas_and_line_breaks(spark):
    lines = [
        ("a,b,c", ["a", "b", "c"]),
        (",b", ["", "b"]),
        ("a,,c", ["a", "", "c"]),
        ("a,", ["a", ""]),
        ('"x,y",z', ["x,y", "z"]),
        ('a,"say ""hi""",d', ["a", 'say "hi"', "d"]),
        ('"two\nlines, here",2', ["two\nlines, here", "2"]),
        ('a,"",b', ["a", "", "b"]),
        ("", [""]),
        ("x" * 20000 + ',"' + "y," * 5000 + '"', ["x" * 20000, "y," * 5000]),
    ]
    df = spark.createDataFrame([(line,) for line, _ in lines], "line string")
    got = [r["f"] for r in df.select(unquoted_fields("line").alias("f")).collect()]
    assert got == [want for _, want in lines]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", "Null", " NA", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert got == [None] * 11 + ["Null", " NA", "0"]


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([("E1001", "Alice.Martin@example.com"), ("E1", None)], "a string, b string")
    got = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert got == ["1bffd6f264ddef304384fbe20f446964", "0c4dab334388ee07fd4c8cb547b07a81"]
    one = spark.createDataFrame([("engineering",)], "d string").select(surrogate_key(["d"])).first()[0]
    assert one == "5d554bc5f3d2cd182cdd0952b1fb87ca"


def test_separator_is_not_escaped(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    keys = {r[0] for r in df.select(surrogate_key(["x", "y"])).collect()}
    assert len(keys) == 1


def test_region_and_pattern(spark):
    names = ["employees_emea.csv", "employees_middle_east.csv", "employees.csv", "employees_apac.csv.bak",
             "Employees_latam.csv", "staff_emea.csv", "employees_.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    rx = glob_to_regex("employees_*.csv")
    got = df.where(F.col("file_name").rlike(rx)).select("file_name", region_from_file_name("file_name").alias("r")).collect()
    assert [(r[0], r[1]) for r in got] == [
        ("employees_emea.csv", "emea"), ("employees_middle_east.csv", "middle_east"), ("employees_.csv", "")]


def test_department_cleaning_and_salary_band(spark):
    rows = [(" Sales ", 100, 100), ("", 50, 0), (None, None, 10), ("HR", 10, None), ("x", -1, 0)]
    df = spark.createDataFrame(rows, "d string, s int, t int")
    got = df.select(clean_department(F.col("d")), salary_band(F.col("s"), F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        ("sales", "above_target"), ("unknown", "above_target"), ("unknown", "below_target"),
        ("hr", "no_target"), ("x", "below_target")]


def test_tenure_counts_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 31), dt.date(2026, 1, 1)), (dt.date(2026, 1, 1), dt.date(2026, 12, 31)),
                                (dt.date(2027, 1, 1), dt.date(2026, 6, 1))], "h date, a date")
    got = [r[0] for r in df.select(year_boundaries(F.col("h"), F.col("a"))).collect()]
    assert got == [1, 0, -1]

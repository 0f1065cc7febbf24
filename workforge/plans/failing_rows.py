"""The records behind failed declared tests, with the file they came from, so that senders can correct them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.functions.columns import utc_date
from workforge.plans.checks import SALARY_BANDS, TESTED_TABLES
from workforge.plans.common import union_all, workforce
from workforge.plans.workforce import KEY

# Per table: the column that names a record, and the columns of each kind of test.
TESTS: dict[str, tuple[str, dict[str, tuple[str, ...]]]] = {
    "raw": (KEY, {"not_null": ("employee_id", "email", "updated_at")}),
    "targets": ("department", {"not_null": ("department",), "unique": ("department",),
                               "non_negative": ("target_avg_salary", "target_headcount")}),
    "stg": (KEY, {"not_null": ("employee_sk", "employee_id", "email", "updated_at", "is_active"),
                  "unique": ("employee_sk", "employee_id"), "non_negative": ("salary",)}),
    "enriched": (KEY, {"not_null": ("employee_sk",), "accepted_values": ("salary_vs_target",)}),
    "fct": (KEY, {"not_null": ("employee_sk", "employee_id", "email", "hire_date", "loaded_at"), "unique": ("employee_id",),
                  "relationships": ("department",), "non_negative": ("salary", "years_of_service"),
                  "accepted_values": ("salary_vs_target",), "no_future_hires": ("hire_date",)}),
    "dim": ("department", {"not_null": ("department_sk", "department"), "unique": ("department_sk", "department")}),
    "headcount": ("department", {"not_null": ("hired_month", "department"), "non_negative": ("headcount",)}),
}
ROW_RULES = {
    "not_null": lambda c: c.isNull(),
    "non_negative": lambda c: c < 0,
    "accepted_values": lambda c: ~c.isin(*SALARY_BANDS),
    "no_future_hires": lambda c: c > utc_date(F.col("loaded_at")),
}


def failing_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failing rows counted by delivery, table, column, test and record, with one failing value as text.

    Rules on single rows share one pass over their table. Values that repeat are counted first, so that only
    they are joined back to their rows.
    """
    parts = []
    for name, (record, tests) in TESTS.items():
        df = tables[name]

        def failure(test: str, column: str, when: Column | None = None) -> Column:
            found = F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"), F.col(column).cast("string").alias("value"))
            return found if when is None else F.when(when, found)

        found = [(df, F.explode(F.array_compact(F.array(*(
            failure(test, c, ROW_RULES[test](F.col(c))) for test, columns in tests.items() if test in ROW_RULES for c in columns)))))]
        for c in tests.get("unique", ()):
            repeated = df.where(F.col(c).isNotNull()).groupBy("delivery_id", c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            found.append((df.join(repeated, ["delivery_id", c], "left_semi"), failure("unique", c)))
        for c in tests.get("relationships", ()):
            found.append((df.where(F.col(c).isNotNull()).join(tables["dim"], ["delivery_id", c], "left_anti"), failure("relationships", c)))
        parts += [rows.select("delivery_id", F.lit(TESTED_TABLES[name]).alias("table_name"), F.col(record).alias("record"), f.alias("_f"))
                  .select("delivery_id", "table_name", "_f.column_name", "_f.test", "record", "_f.value") for rows, f in found]
    return union_all(parts).groupBy("delivery_id", "table_name", "column_name", "test", "record").agg(
        F.count(F.lit(1)).alias("rows"), F.max("value").alias("value"))


def failing_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every record that fails a declared test on the full-refresh models of a loaded delivery."""
    wf = workforce(spark, root, "failing_test_rows")
    runs = wf.loaded.agg(F.collect_list("delivery_id")).scalar()  # one entry per scheduled run
    found = failing_rows({
        "raw": wf.raw, "targets": wf.targets.withColumn("delivery_id", F.explode(runs)), "stg": wf.stg, "enriched": wf.enriched,
        "fct": wf.fact, "dim": wf.dim, "headcount": wf.headcount,
    })
    by_employee = ~F.col("table_name").isin(*(TESTED_TABLES[t] for t, (record, _) in TESTS.items() if record != KEY))
    source = wf.raw.select("delivery_id", F.col(KEY).alias("record"), F.col("_source_region").alias("source_region"),
                           F.col("_source_file").alias("source_file"))
    columns = ["delivery_id", "table_name", "column_name", "test", "record", "rows", "value", "source_region", "source_file"]
    return found.where(by_employee).join(source, ["delivery_id", "record"], "left").select(*columns).unionByName(
        found.where(~by_employee), allowMissingColumns=True).select(*columns)

"""Shared wiring for the report functions: one ``Workforce`` per call, on a fresh workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.plans.workforce import Workforce
from workforge.session import run_workspace


def workforce(spark: SparkSession, root: str, label: str, **kwargs) -> Workforce:
    """The pipeline over the tables in ``root``, storing into a new folder of its own."""
    return Workforce.from_path(spark, root, run_workspace(spark, label), **kwargs)


def check_rows(counts: DataFrame, table_name: str, column_name: str | None) -> DataFrame:
    """Shape per-group failing counts as check-result rows."""
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).cast("string").alias("column_name"),
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("passed"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

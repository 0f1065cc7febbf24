"""Business-owned lookup tables (seeds)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

TARGET_COLUMNS = ("target_avg_salary", "target_headcount")


def strict_integer(value: Column, dtype, name: str) -> Column:
    """``value`` as bigint; a value that is not a whole number fails the load."""
    if isinstance(dtype, IntegralType):
        return value.cast("bigint")
    if isinstance(dtype, NumericType):
        whole = value.isNull() | (value == F.floor(value))
        return F.when(whole, value.cast("bigint")).otherwise(
            F.raise_error(F.format_string("%s is not an integer: %s", F.lit(name), value.cast("string"))).cast("bigint"))
    if isinstance(dtype, StringType):
        return F.trim(value).cast("bigint")  # ANSI cast: '1.5' or 'x' raises
    raise TypeError(f"{name}: cannot read {dtype.simpleString()} as an integer")


def typed_targets(raw: DataFrame) -> DataFrame:
    """The department targets as typed: the name as written, targets as bigint, NULL kept."""
    return raw.select(
        F.col("department").cast("string").alias("department"),
        *[strict_integer(F.col(c), raw.schema[c].dataType, c).alias(c) for c in TARGET_COLUMNS],
    )


def read_seed_csv(spark, path: str) -> DataFrame:
    """Read a headered seed CSV with every column as text, then type it."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return typed_targets(raw)

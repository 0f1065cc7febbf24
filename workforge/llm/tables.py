"""Reading the corpus tables, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforge.session import run_workspace


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read again.

    Later steps read them instead of computing them anew, also after an executor is lost.
    """
    path = run_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

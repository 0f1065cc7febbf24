"""Stored tables on Parquet: replace, append, versioned rewrites and inventory.

Plain Parquet has no row-level writes, so tables that change row by row
(the incremental fact, the history) are rewritten whole into a new version
folder; readers take the newest version that finished (has ``_SUCCESS``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read ``<root>/<name>.parquet`` for each name."""
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in names}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each DataFrame as a temporary view under its name, for SQL checks."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), rows_per_file: int = 0) -> int:
    """Replace the rows and schema of the table at ``path``; returns the rows written.

    The count is observed during the write, so the data is read once. ``rows_per_file`` cuts the
    table into files of at most that many rows (0: any number).
    """
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def append_table(df: DataFrame, path: str) -> int:
    """Append rows to the table at ``path``, creating it if absent; returns rows added.

    Columns bind by name: the new rows are arranged in the stored table's column
    order, columns they lack are written as NULL and extra columns are dropped.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored: StructType = spark.read.parquet(path).schema
        present = set(df.columns)
        df = df.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in stored.fields
        ])
    obs = Observation("rows_appended")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


class VersionedTable:
    """A table rewritten whole on every change, one folder per version.

    ``write(df, version)`` stores ``<root>/version=<version>``; the writer's
    ``_SUCCESS`` marker is the commit point. ``read()`` returns the newest
    committed version, ``read(before=v)`` the newest one older than ``v``. A
    reader therefore sees the old or the new state, never a mix, and re-running
    version ``v`` from version ``v - 1`` reproduces it. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                marker = status.getPath().toString() + "/_SUCCESS"
                if path_exists(self.spark, marker):
                    found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def read(self, before: int | None = None) -> DataFrame | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        if not candidates:
            return None
        return self.spark.read.parquet(self.path(candidates[-1]))

    def write(self, df: DataFrame, version: int) -> int:
        return replace_table(df, self.path(version))


def table_inventory(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Row count of each listed table that exists in the catalog; missing ones are skipped."""
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
        if spark.catalog.tableExists(name)
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

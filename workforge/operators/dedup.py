"""Last write wins: the whole row with the greatest timestamp per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order, most recent first).

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before the
    shuffle, so every input partition forwards at most one row per key: a key that
    holds a large share of the rows does not pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def last_write_order(ts: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Greatest ``ts`` first with NULL counting as greatest, then each tie-breaker
    descending with NULL lowest."""
    return [F.col(ts).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in tie_breakers]

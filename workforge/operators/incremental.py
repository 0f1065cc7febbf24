"""Incremental tables: high-water mark, upsert by key, schema sync and run replay.

A keyed table is advanced run by run: the delta is the source rows strictly newer
than the target's greatest timestamp (the mark), and it replaces the target rows of
its keys. Nothing deletes, so keys that stop qualifying keep their old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_MARK = "1900-01-01 00:00:00"


def mark_value(ts: Column, ts_type: str, default: str = DEFAULT_MARK) -> Column:
    """Aggregate: the greatest ``ts``, or ``default`` when there is none."""
    return F.coalesce(F.max(ts), F.lit(default).cast(ts_type))


def newer_than_mark(source: DataFrame, target: DataFrame, ts: str,
                    default: str = DEFAULT_MARK) -> DataFrame:
    """Source rows strictly after the target's high-water mark; a NULL time never is.

    The mark is an uncorrelated scalar subquery, evaluated once by Spark.
    """
    ts_type = target.schema[ts].dataType.simpleString()
    mark = target.agg(mark_value(F.col(ts), ts_type, default)).scalar()
    return source.where(F.col(ts) > mark)


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key has no delta row, plus every delta row (merge on ``keys``)."""
    keys = list(keys)
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta.select(*target.columns))


def sync_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Arrange ``df`` into ``schema``: new columns NULL, removed ones dropped, types cast."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def upsert_by_group(target: DataFrame, source: DataFrame, keys: Sequence[str], group: str, ts: str,
                    default: str = DEFAULT_MARK) -> DataFrame:
    """Many independent single-run upserts at once, one per value of ``group``.

    For every group: the mark is that group's target maximum of ``ts`` (or ``default``),
    the delta its source rows newer than the mark, and the result the upsert of the
    delta into that group's target.
    """
    ts_type = target.schema[ts].dataType.simpleString()
    marks = target.groupBy(group).agg(mark_value(F.col(ts), ts_type, default).alias("_mark"))
    delta = (
        source.join(marks, group, "left")
        .where(F.col(ts) > F.coalesce(F.col("_mark"), F.lit(default).cast(ts_type)))
        .drop("_mark")
    )
    return upsert(target, delta.select(*target.columns), [group, *keys])


def replay_runs(snapshots: DataFrame, seq: str, keys: Sequence[str], ts: str,
                default: str = DEFAULT_MARK, full_run: int | None = None) -> DataFrame:
    """Replay an incrementally maintained table over runs 1..n in one plan.

    ``snapshots`` holds the model's full output of every run, labelled ``seq``. Run 1
    stores its whole output; each later run upserts its rows newer than the state's
    mark. The state's mark after run k is the running maximum of the runs' own maxima
    (a replaced row is always superseded by a newer one), so every run's delta is
    found without iterating. Returns the applied delta rows with ``_from_seq`` (run
    that wrote them) and ``_until_seq`` (first later run that replaced their key, NULL
    if none): a row is in the state after run k when ``_from_seq <= k < _until_seq``.
    The run ``full_run`` stores its whole output and nothing older stays.
    """
    keys = list(keys)
    ts_type = snapshots.schema[ts].dataType.simpleString()
    per_run = snapshots.groupBy(seq).agg(F.max(ts).alias("_run_max"))
    refilled = F.lit(False) if full_run is None else F.col(seq) >= full_run
    # One row per run: the mark before run k is the greatest run maximum before k, since the table was last filled whole.
    runs = Window.partitionBy("_refilled").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.withColumn("_refilled", refilled).select(
        seq, "_refilled", F.coalesce(F.max("_run_max").over(runs), F.lit(default).cast(ts_type)).alias("_mark")
    )
    marks = marks.withColumn("_first", (F.col(seq) == 1) | (F.col(seq) == F.lit(full_run)) if full_run else F.col(seq) == 1)
    delta = (
        snapshots.join(marks, seq)
        .where(F.col("_first") | (F.col(ts) > F.col("_mark")))
        .drop("_mark", "_first")
    )
    later = Window.partitionBy(*keys, "_refilled").orderBy(seq).rangeBetween(1, Window.unboundedFollowing)
    return (
        delta.withColumn("_from_seq", F.col(seq))
        .withColumn("_until_seq", F.coalesce(F.min(seq).over(later), F.when(~F.col("_refilled"), F.lit(full_run).cast("int"))))
        .drop("_refilled")
    )


def states_after_each_run(replayed: DataFrame, last_seq: int | Column, out: str = "state_seq") -> DataFrame:
    """Expand ``replay_runs`` output to one copy of each row per run whose state holds it."""
    last = last_seq if isinstance(last_seq, Column) else F.lit(last_seq)
    until = F.coalesce(F.col("_until_seq"), last + 1) - 1
    return replayed.withColumn(out, F.explode(F.sequence(F.col("_from_seq"), until)))

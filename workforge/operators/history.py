"""Type-2 history (timestamp strategy) with hard deletes, and point-in-time reads.

A key's open version has ``valid_to`` NULL. A source row strictly newer than the
open version closes it at the new time and opens a new version, even when no
other value changed; an equal, earlier or NULL time changes nothing. An open key
missing from the source closes at the run's clock. A key without an open version
(new or returning) opens one at its own time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
SCD_ID = "scd_id"


def version_id(key: Column, ts: Column) -> Column:
    """MD5 of the key, ``|`` and the time as ``yyyy-MM-dd HH:mm:ss`` (NULL written as empty)."""
    return F.md5(F.concat(key.cast("string"), F.lit("|"),
                          F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(""))))


def snapshot_apply(history: DataFrame | None, source: DataFrame, key: str, ts: str,
                   tracked: Sequence[str], run_clock: Column) -> DataFrame:
    """One run of the snapshot: the next history given the current one and the source.

    ``run_clock`` is the run's time in the history's time type. Closed versions pass
    through untouched; open versions are matched to the source with one full outer
    join on the key, and each match yields one or two versions. Re-applying the same
    source and clock changes nothing.
    """
    cols = [key, *tracked, ts]
    src = source.select(*cols)
    new_version = F.struct(*[F.col(f"s.{c}").alias(c) for c in cols],
                           F.col(f"s.{ts}").alias(VALID_FROM),
                           F.lit(None).cast(src.schema[ts].dataType).alias(VALID_TO))
    if history is None:
        return src.alias("s").select(new_version.alias("v")).select("v.*").withColumn(
            SCD_ID, version_id(F.col(key), F.col(ts))).select(*cols, SCD_ID, VALID_FROM, VALID_TO)
    hist = history.select(*cols, VALID_FROM, VALID_TO)
    closed = hist.where(F.col(VALID_TO).isNotNull())
    opened = hist.where(F.col(VALID_TO).isNull())
    joined = opened.alias("h").join(src.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")

    def old(valid_to: Column) -> Column:
        return F.struct(*[F.col(f"h.{c}").alias(c) for c in cols],
                        F.col(f"h.{VALID_FROM}").alias(VALID_FROM), valid_to.alias(VALID_TO))

    has_old = F.col(f"h.{key}").isNotNull()
    has_new = F.col(f"s.{key}").isNotNull()
    advanced = F.col(f"s.{ts}") > F.col(f"h.{ts}")
    versions = (
        F.when(has_old & ~has_new, F.array(old(run_clock)))
        .when(has_old & has_new & advanced, F.array(old(F.col(f"s.{ts}")), new_version))
        .when(has_old, F.array(old(F.col(f"h.{VALID_TO}"))))
        .otherwise(F.array(new_version))
    )
    moved = joined.select(F.explode(versions).alias("v")).select("v.*")
    return closed.unionByName(moved).withColumn(SCD_ID, version_id(F.col(key), F.col(ts))).select(
        *cols, SCD_ID, VALID_FROM, VALID_TO)


def snapshot_replay(sources: DataFrame, runs: DataFrame, seq: str, key: str, ts: str,
                    tracked: Sequence[str], clock: str, last_seq: int | Column) -> DataFrame:
    """The history after runs 1..n, computed in one plan instead of n rewrites.

    ``sources`` holds every run's source rows labelled ``seq``; ``runs`` maps each
    ``seq`` to its ``clock`` (the time a delete closes at). Per key, consecutive
    runs in which the key is present form an island; within an island a version
    opens at the first row and wherever the time rises above every earlier time of
    the island (unless the island began with a NULL time, which nothing exceeds).
    A version ends at the next opening of its island, or at the clock of the run
    right after its island when that run exists. All windows are partitioned by key.

    Extra columns: ``opened_seq``, ``closed_seq`` (NULL while open) and
    ``closed_by`` (``update``, ``delete`` or NULL).
    """
    last = last_seq if isinstance(last_seq, Column) else F.lit(last_seq)
    rows = sources.select(key, seq, ts, *tracked)
    by_key = Window.partitionBy(key).orderBy(seq)
    rows = rows.withColumn("_island", F.col(seq) - F.row_number().over(by_key))
    by_island = Window.partitionBy(key, "_island").orderBy(seq)
    before = by_island.rowsBetween(Window.unboundedPreceding, -1)
    island_all = Window.partitionBy(key, "_island")
    rows = (
        rows.withColumn("_pos", F.row_number().over(by_island))
        .withColumn("_first_ts", F.first(ts).over(island_all.orderBy(seq).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("_prev_max", F.max(ts).over(before))
        .withColumn("_island_end", F.max(seq).over(island_all))
    )
    opens = (F.col("_pos") == 1) | (
        F.col("_first_ts").isNotNull() & F.col(ts).isNotNull() & (F.col(ts) > F.col("_prev_max")))
    versions = rows.where(opens)
    next_open = Window.partitionBy(key, "_island").orderBy(seq)
    versions = (
        versions.withColumn("_next_ts", F.lead(ts).over(next_open))
        .withColumn("_next_seq", F.lead(seq).over(next_open))
    )
    delete_runs = runs.select(F.col(seq).alias("_delete_seq"), F.col(clock).alias("_delete_clock"))
    versions = versions.withColumn(
        "_delete_seq", F.when(F.col("_next_seq").isNull() & (F.col("_island_end") < last),
                              F.col("_island_end") + 1))
    versions = versions.join(delete_runs, "_delete_seq", "left")
    return versions.select(
        key, *tracked, ts,
        version_id(F.col(key), F.col(ts)).alias(SCD_ID),
        F.col(ts).alias(VALID_FROM),
        F.coalesce(F.col("_next_ts"), F.col("_delete_clock")).alias(VALID_TO),
        F.col(seq).alias("opened_seq"),
        F.coalesce(F.col("_next_seq"), F.col("_delete_seq")).alias("closed_seq"),
        F.when(F.col("_next_seq").isNotNull(), F.lit("update"))
        .when(F.col("_delete_seq").isNotNull(), F.lit("delete")).alias("closed_by"),
    )


def versions_at(points: DataFrame, history: DataFrame, key: str, at: str) -> DataFrame:
    """Each (key, time) pair with the version valid then, by the rule of :func:`history_as_of`, as the struct ``version``; NULL if none is.

    A key's versions come together once, as many as its changes, and every pair looks its version up among them: no pair is
    multiplied by the versions of its key.
    """
    own = F.struct(F.col(VALID_FROM).alias("_from"), F.col(VALID_TO).isNull().alias("_open"), F.col(VALID_TO).alias("_to"), F.struct(*history.columns).alias("row"))
    versions = history.where(F.col(VALID_FROM).isNotNull()).groupBy(key).agg(F.collect_list(own).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["_from"] <= F.col(at)) & (v["_open"] | (F.col(at) < v["_to"])))
    return points.join(versions, key, "left").withColumn("version", F.array_max(valid)["row"]).drop("_versions")


def history_as_of(history: DataFrame, key: str, at: Column) -> DataFrame:
    """Each key's version valid at ``at``: ``valid_from <= at < valid_to`` (open counts as
    unbounded). Overlaps from returning keys resolve to the greatest ``valid_from``,
    open versions first."""
    valid = history.where(
        (F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (at < F.col(VALID_TO))))
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM).desc(), F.col(VALID_TO).desc_nulls_first())
    return valid.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")

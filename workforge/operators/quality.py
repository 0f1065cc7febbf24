"""Data-quality checks, suites, reports, severity gates and audit rows.

A check counts failing rows; it passes on zero. Checks come in two forms:

* a *row rule*: an aggregate ``Column`` over one table (``count_if`` of a bad
  condition, an emptiness or staleness flag). Row rules on the same table are
  fused into one aggregate, so ten checks do not mean ten scans;
* a *frame check*: a function returning a DataFrame of failing counts (duplicate
  keys, orphans, SQL text).

Every check can be evaluated per group (for example per delivery). A check that
cannot be evaluated is recorded as failed with ``failing_rows = -1``; the others
still run. Only the small per-check counts are brought to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"
CANNOT_RUN = -1

RESULT_COLUMNS = "position int, check_name string, severity string, failing_rows bigint, passed boolean"


class DataQualityError(RuntimeError):
    """Raised after recording results, when a check of severity error failed."""


# ---------------------------------------------------------------------------
# Row-rule measures (aggregate Columns)
# ---------------------------------------------------------------------------

def nulls(column: str) -> Column:
    """Rows whose ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def below_zero(column: str) -> Column:
    """Rows whose ``column`` is below zero; zero and NULL pass."""
    return F.count_if(F.col(column) < 0)


def after(column: str, bound: Column) -> Column:
    """Rows whose ``column`` is after ``bound``; equal and NULL pass."""
    return F.count_if(F.col(column) > bound)


def is_empty() -> Column:
    """1 when the table (or group) has no row, else 0."""
    return (F.count(F.lit(1)) == 0).cast("bigint")


def stale(column: str, clock: Column, max_age_hours: int) -> Column:
    """1 when the greatest ``column`` is NULL or strictly older than ``clock`` minus the age."""
    newest = F.max(column)
    limit = clock - F.make_dt_interval(hours=F.lit(max_age_hours))
    return (newest.isNull() | (newest < limit)).cast("bigint")


# ---------------------------------------------------------------------------
# Frame checks
# ---------------------------------------------------------------------------

def duplicate_keys(df: DataFrame, column: str, group: Sequence[str] = (), ignore_nulls: bool = False) -> DataFrame:
    """Number of distinct values occurring in more than one row (not the number of rows).

    All NULLs together form one value unless ``ignore_nulls``. Partial aggregation
    runs before the shuffle, so a hot value costs no more than any other.
    """
    group = list(group)
    src = df.where(F.col(column).isNotNull()) if ignore_nulls else df
    return (
        src.groupBy(*group, column).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(*group).agg(F.count(F.lit(1)).alias("failing_rows"))
    )


def values_outside(df: DataFrame, column: str, accepted: Iterable[str], group: Sequence[str] = ()) -> DataFrame:
    """Number of distinct non-NULL values not in ``accepted`` (exact, case-sensitive)."""
    group = list(group)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(*group).agg(F.count_distinct(column).alias("failing_rows"))
    )


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None,
            group: Sequence[str] = (), ignore_nulls: bool = False) -> DataFrame:
    """Child rows whose ``column`` equals no parent value (within the same group).

    With ``ignore_nulls`` false a NULL child value is an orphan too.
    """
    group = list(group)
    parent_column = parent_column or column
    parents = parent.select(*group, F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    src = child.where(F.col(column).isNotNull()) if ignore_nulls else child
    missing = src.join(parents, [*group, column], "left_anti")
    return missing.groupBy(*group).agg(F.count(F.lit(1)).alias("failing_rows"))


def first_cell_count(spark: SparkSession, sql: str) -> int:
    """Run SQL and read the first column of the first row as a count; NULL or no row is 0."""
    rows = spark.sql(sql).limit(1).collect()
    if not rows or rows[0][0] is None:
        return 0
    return int(rows[0][0])


def first_count(df: DataFrame) -> int:
    """The single ``failing_rows`` of an ungrouped count (0 when it has no row)."""
    row = df.select("failing_rows").first()
    return 0 if row is None or row[0] is None else int(row[0])


def complete(counts: DataFrame, groups: DataFrame | None, group: Sequence[str], if_missing: int = 0) -> DataFrame:
    """Give every expected group a count: groups without a row get ``if_missing``."""
    group = list(group)
    if not group or groups is None:
        if group:
            return counts
        # Global check: an aggregate with no rows still needs one result row.
        return counts.agg(F.coalesce(F.max("failing_rows"), F.lit(if_missing)).alias("failing_rows"))
    return groups.select(*group).join(counts, group, "left").select(
        *group, F.coalesce(F.col("failing_rows"), F.lit(if_missing)).cast("bigint").alias("failing_rows"))


# ---------------------------------------------------------------------------
# Suites
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One named check. Give ``table`` and ``measure`` for a row rule, or ``frame``.

    ``if_no_rows`` is the count of a group the table has no rows for (1 for an
    emptiness or staleness flag, 0 otherwise).
    """

    name: str
    description: str
    severity: str = ERROR
    table: str | None = None
    measure: Callable[[], Column] | None = None
    frame: Callable[[], DataFrame] | None = None
    sql: str | None = None
    if_no_rows: int = 0


def _collect_counts(df: DataFrame, group: Sequence[str]) -> dict[tuple, int]:
    return {tuple(r[g] for g in group): int(r["failing_rows"]) for r in df.collect()}


def run_suite(spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame],
              group: Sequence[str] = (), groups: DataFrame | None = None,
              fuse: bool = True) -> DataFrame:
    """Evaluate every check in order without stopping at a failure; one result each.

    Row rules reading the same table are fused into one aggregate; if the fused
    aggregate cannot run, its checks are retried one by one so that one broken
    rule cannot hide the others. A check that cannot run gets ``-1`` and fails.
    Returns ``group..., position, check_name, severity, failing_rows, passed,
    description``.
    """
    group = list(group)
    group_keys: list[tuple] = [()]
    if group:
        group_keys = [tuple(r[g] for g in group) for r in groups.select(*group).distinct().collect()]
    counts: dict[str, dict[tuple, int] | int] = {}

    def evaluate_rules(table: str, rule_checks: list[Check]) -> None:
        aggs = [c.measure().alias(f"_m{i}") for i, c in enumerate(rule_checks)]
        df = tables[table]
        if all(g in df.columns for g in group):
            rows = df.groupBy(*group).agg(*aggs).collect()
            for i, c in enumerate(rule_checks):
                got = {tuple(r[g] for g in group): int(r[f"_m{i}"]) for r in rows}
                counts[c.name] = {k: got.get(k, c.if_no_rows) for k in group_keys}
        else:
            # A table without the group columns (a lookup) is checked once, for all groups.
            row = df.agg(*aggs).first()
            for i, c in enumerate(rule_checks):
                counts[c.name] = {k: int(row[f"_m{i}"]) for k in group_keys}

    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.measure is not None:
            by_table.setdefault(c.table, []).append(c)
    if fuse and _evaluate_in_one_plan(checks, tables, group, group_keys, counts):
        by_table = {}
    for table, rule_checks in by_table.items():
        if fuse:
            try:
                evaluate_rules(table, rule_checks)
                continue
            except Exception as exc:
                log.warning("fused checks on %s failed, running them one by one: %s", table, exc)
        for c in rule_checks:
            try:
                evaluate_rules(table, [c])
            except Exception as exc:
                log.error("check %s could not run: %s", c.name, exc)
                counts[c.name] = CANNOT_RUN

    for c in checks:
        if c.measure is not None or c.name in counts:
            continue
        try:
            if c.sql is not None:
                value = first_cell_count(spark, c.sql)
                counts[c.name] = {k: value for k in group_keys}
            else:
                frame = c.frame()
                if all(g in frame.columns for g in group):
                    got = _collect_counts(frame, group)
                    counts[c.name] = {k: got.get(k, c.if_no_rows) for k in group_keys}
                else:
                    value = first_count(frame)
                    counts[c.name] = {k: value for k in group_keys}
        except Exception as exc:
            log.error("check %s could not run: %s", c.name, exc)
            counts[c.name] = CANNOT_RUN

    rows = []
    for k in group_keys:
        for pos, c in enumerate(checks, start=1):
            got = counts[c.name]
            n = got if isinstance(got, int) else got[k]
            rows.append((*k, pos, c.name, c.severity, n, n == 0, c.description))
            if n != 0:
                (log.error if c.severity == ERROR else log.warning)("check %s failed: %s row(s)", c.name, n)
    schema = ", ".join(
        [f"{g} {groups.schema[g].dataType.simpleString()}" for g in group]
        + [RESULT_COLUMNS, "description string"])
    return spark.createDataFrame(rows, schema)


def failing_counts(checks: Sequence[Check], tables: Mapping[str, DataFrame], group: Sequence[str] = ()) -> DataFrame | None:
    """All row rules and frame checks as one plan: group..., check_name, failing_rows, _all_groups.

    Rules on one table share one aggregate. A check on a table without the group columns has NULL groups and
    ``_all_groups`` set. Groups without a row in a table are missing. None without such checks.
    """
    group = list(group)
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.measure is not None:
            by_table.setdefault(c.table, []).append(c)
    parts: list[DataFrame] = []
    for table, rule_checks in by_table.items():
        df = tables[table]
        aggs = [c.measure().cast("bigint").alias(f"_m{i}") for i, c in enumerate(rule_checks)]
        cells = F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.col(f"_m{i}").alias("failing_rows"))
            for i, c in enumerate(rule_checks)]))
        agg = df.groupBy(*group).agg(*aggs) if all(g in df.columns for g in group) else df.agg(*aggs)
        parts.append(agg.select(*[g for g in group if g in agg.columns], cells.alias("_c")).select("*", "_c.*").drop("_c"))
    for c in checks:
        if c.frame is not None:
            parts.append(c.frame().withColumn("check_name", F.lit(c.name)))
    union = None
    types = {g: p.schema[g].dataType for p in parts for g in group if g in p.columns}
    for part in parts:
        grouped = all(g in part.columns for g in group)
        keys = [(F.col(g) if grouped else F.lit(None)).cast(types.get(g, "string")).alias(g) for g in group]
        part = part.select(*keys, "check_name", F.col("failing_rows").cast("bigint").alias("failing_rows"),
                           F.lit(not grouped).alias("_all_groups"))
        union = part if union is None else union.unionByName(part)
    return union


def _evaluate_in_one_plan(checks: Sequence[Check], tables: Mapping[str, DataFrame], group: list[str],
                          group_keys: list[tuple], counts: dict) -> bool:
    """Evaluate all row rules and frame checks as one union, collected once.

    Returns False (and records nothing) when any part cannot be planned or run; the
    caller then evaluates the checks one by one to isolate the failure. SQL checks are
    left to the caller.
    """
    try:
        union = failing_counts(checks, tables, group)
        if union is None:
            return False
        rows = union.collect()
    except Exception as exc:
        log.warning("checks could not run as one plan, running them one by one: %s", exc)
        return False
    got: dict[str, dict[tuple, int]] = {}
    everywhere: dict[str, int] = {}
    for r in rows:
        if r["_all_groups"]:
            everywhere[r["check_name"]] = int(r["failing_rows"] or 0)
        else:
            got.setdefault(r["check_name"], {})[tuple(r[g] for g in group)] = int(r["failing_rows"])
    for c in checks:
        if c.measure is None and c.frame is None:
            continue
        if c.name in everywhere:
            counts[c.name] = {k: everywhere[c.name] for k in group_keys}
        else:
            found = got.get(c.name, {})
            counts[c.name] = {k: found.get(k, c.if_no_rows) for k in group_keys}
    return True


# ---------------------------------------------------------------------------
# Reports, gates, audit
# ---------------------------------------------------------------------------

def quality_report(results: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Roll check results up: totals, the verdict and a text summary per group.

    The summary is ``Data quality: P/T checks passed.`` followed by one line per
    failed check in suite order. An empty list passes.
    """
    items = F.array_sort(F.collect_list(F.struct(
        "position", "check_name", "severity", "failing_rows", "passed", "description")))
    agg = results.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("passed").alias("passed_count"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
        F.count_if(~F.col("passed") & (F.col("severity") == ERROR)).alias("blocking_failures"),
        F.count_if(~F.col("passed") & (F.col("severity") == WARN)).alias("warnings"),
        items.alias("_items"),
    )
    head = F.format_string("Data quality: %d/%d checks passed.", F.col("passed_count"), F.col("total_checks"))
    lines = F.transform(F.filter("_items", lambda x: ~x["passed"]),
                        lambda x: F.format_string(
                            "  - [%s] %s: %d failing row(s) — %s",
                            F.upper(x["severity"]), x["check_name"], x["failing_rows"], x["description"]))
    summary = F.array_join(F.concat(F.array(head), lines), "\n")
    return agg.select(
        *group,
        F.col("total_checks").cast("bigint").alias("total_checks"),
        F.col("passed_count").cast("bigint").alias("passed_count"),
        "passed",
        F.col("blocking_failures").cast("bigint").alias("blocking_failures"),
        F.col("warnings").cast("bigint").alias("warnings"),
        summary.alias("summary"),
    )


def severity_gate(results: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per group: ``raise`` when an error check failed, ``warn`` when only warn checks
    failed, else ``ok``; with the failed names of each kind in suite order."""
    items = F.array_sort(F.collect_list(F.struct("position", "check_name", "severity", "passed")))
    agg = results.groupBy(*group).agg(items.alias("_items"))
    failed = F.filter("_items", lambda x: ~x["passed"])
    blocking = F.transform(F.filter(failed, lambda x: x["severity"] == ERROR), lambda x: x["check_name"])
    warned = F.transform(F.filter(failed, lambda x: x["severity"] == WARN), lambda x: x["check_name"])
    return agg.select(
        *group,
        F.when(F.size(blocking) > 0, F.lit("raise")).when(F.size(warned) > 0, F.lit("warn"))
        .otherwise(F.lit("ok")).alias("verdict"),
        blocking.alias("blocking"), warned.alias("warned"),
    )


def enforce_gate(verdict: str, blocking: Sequence[str], warned: Sequence[str], context: str = "") -> None:
    """Log failed warn checks, then raise :class:`DataQualityError` on failed error checks."""
    for name in warned:
        log.warning("%s quality warning: %s", context, name)
    if verdict == "raise":
        raise DataQualityError(f"{context} blocking data-quality failures: {', '.join(blocking)}")


def audit_rows(report: DataFrame, run_id: Column, generated_at: Column) -> DataFrame:
    """The audit-table row of each report: ``passed`` is the number of passed checks."""
    return report.select(
        run_id.cast("string").alias("run_id"),
        generated_at.cast("timestamp").alias("generated_at"),
        "total_checks",
        F.col("passed_count").cast("bigint").alias("passed"),
        "blocking_failures",
        F.col("warnings").cast("bigint").alias("warnings"),
    )


def measure_columns(df: DataFrame, measures: Mapping[str, Column], group: Sequence[str] = (),
                    groups: DataFrame | None = None, if_no_rows: int = 0) -> DataFrame:
    """Several row rules over one table in one aggregate, one result row per rule and group.

    Returns ``group..., column_name, failing_rows``; groups without rows get ``if_no_rows``.
    """
    group = list(group)
    names = list(measures)
    agg = df.groupBy(*group).agg(*[measures[n].alias(f"_m{i}") for i, n in enumerate(names)])
    if group and groups is not None:
        agg = groups.select(*group).distinct().join(agg, group, "left")
    elif not group:
        agg = agg.select(*[F.coalesce(F.col(f"_m{i}"), F.lit(if_no_rows)).alias(f"_m{i}")
                           for i in range(len(names))])
    cells = F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 F.coalesce(F.col(f"_m{i}"), F.lit(if_no_rows)).cast("bigint").alias("failing_rows"))
        for i, n in enumerate(names)
    ])
    return agg.select(*group, F.explode(cells).alias("_c")).select(*group, "_c.column_name", "_c.failing_rows")

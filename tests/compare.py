"""Order-insensitive comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from workforge.plans.workforce import INPUT_TABLES


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(value))
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    extra = list((spark_counter - duck_counter).elements())[:limit]
    missing = list((duck_counter - spark_counter).elements())[:limit]
    return (f"spark rows {sum(spark_counter.values())}, reference rows {sum(duck_counter.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}")


def _coarse(row):
    return tuple(("num", round(v[1], 2)) if isinstance(v, tuple) and v and v[0] == "num" else v for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def tolerant_equal(got: Counter, want: Counter) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    if got == want:
        return True
    a = sorted(got.elements(), key=lambda r: repr(_coarse(r)))
    b = sorted(want.elements(), key=lambda r: repr(_coarse(r)))
    if len(a) != len(b):
        return False
    return all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))

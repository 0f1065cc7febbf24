"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

``base.sql`` holds the shared definitions (manifest, parsed records, contract, the
raw table, staging, ...) as common table expressions; each ``<query>.sql`` file
adds its own final SELECT, optionally preceded by more CTEs.
"""

from __future__ import annotations

import re
from importlib import resources

# Queries whose result is an estimate: their SQL gives the exact value it is compared with.
APPROXIMATE = frozenset({"approx_distinct_by_delivery", "approx_headcount_monthly"})

_CTE_START = re.compile(r"^\s*\w+\s+AS\s*\(", re.IGNORECASE)


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql() -> dict[str, str]:
    """Full statement per query name."""
    base = _strip_comments(_read("base.sql"))
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "base.sql":
            continue
        body = _strip_comments(entry.read_text(encoding="utf-8"))
        joiner = ",\n" if _CTE_START.match(body) else "\n"
        out[name[:-4]] = f"WITH {base}{joiner}{body}"
    return out

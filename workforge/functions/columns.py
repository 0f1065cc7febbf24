"""Column expressions used throughout the pipeline.

Everything here returns a :class:`pyspark.sql.Column`, so the work stays inside
Spark's generated code; nothing evaluates in Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that source systems write for "missing" and that a CSV read turns
# into NULL: the empty field plus the usual spreadsheet/dataframe spellings.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>",
)

# Text written in place of a NULL part when hashing a surrogate key.
NULL_KEY_PART = "_dbt_null_"

# One CSV field, preceded by the comma that starts it. The line is prefixed with a
# comma, so every field, including an empty first one, is matched by its own comma.
# A field is either double-quoted (commas, line breaks and doubled quotes allowed
# inside) or a plain run of non-comma characters. Possessive quantifiers keep the
# JVM regex engine from backtracking or recursing deeply on long free-text fields.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column | str) -> Column:
    """Split one CSV record into its raw fields, quotes still in place.

    ``a,"b,c",`` gives ``['a', '"b,c"', '']``. Runs on the JVM (``regexp_extract_all``).
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove the surrounding double quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def unquoted_fields(line: Column | str) -> Column:
    """``csv_fields`` with every field unquoted: the values exactly as the source wrote them."""
    return F.transform(csv_fields(line), unquote)


def null_if_token(value: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when ``value`` is exactly one of the missing-value tokens (case-sensitive)."""
    return F.when(value.isin(list(tokens)), F.lit(None).cast("string")).otherwise(value)


def header_names(header: Column | str) -> Column:
    """The column names of a header, a CSV record, as an array (empty for NULL)."""
    return F.coalesce(unquoted_fields(header), F.array().cast("array<string>"))


def distinct_names(names: Column) -> Column:
    """Column names told apart: the second ``a`` becomes ``a.1``, and an empty name ``Unnamed: i`` by its place from 0."""
    def told_apart(name: Column, at: Column) -> Column:
        before = F.size(F.filter(F.slice(names, F.lit(1), at), lambda other: other == name))
        return (F.when(name == "", F.concat(F.lit("Unnamed: "), at.cast("string")))
                .when(before > 0, F.concat_ws(".", name, before.cast("string"))).otherwise(name))
    return F.transform(names, told_apart)


def other_fields(fields: Column, names: Column, known: Iterable[str]) -> Column:
    """A record's fields under names that aren't known, as a map in the order of the names; NULL where there is no such name.

    Missing values are left out. Of names that are still equal, the first one counts.
    """
    own = distinct_names(names)
    entries = F.transform(own, lambda name, at: F.struct(name.alias("name"), null_if_token(F.get(fields, at)).alias("value"), at.alias("at")))
    kept = F.filter(entries, lambda e: ~e["name"].isin(list(known)) & e["value"].isNotNull() & (F.array_position(own, e["name"]) == e["at"] + 1))
    found = F.map_from_entries(F.transform(F.array_sort(kept), lambda e: F.struct(e["name"], e["value"])))
    # A name that occurs twice counts too, so compare with the number of distinct known names.
    return F.when(F.size(F.array_intersect(names, F.array(*map(F.lit, known)))) < F.size(names), found)


def field_by_name(fields: Column, names: Column, name: str) -> Column:
    """The field bound to column ``name`` by its position in the file's header; NULL if absent."""
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def glob_to_regex(pattern: str) -> str:
    """Translate a shell file-name glob (``*`` and ``?`` only) into an anchored regex."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def region_from_file_name(file_name: Column | str, default: str = "unknown") -> Column:
    """Region named by an extract file: the stem after the first ``_`` (``employees_middle_east.csv``
    gives ``middle_east``), or ``default`` when the stem has no underscore."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.regexp_replace(file_name, r"\.csv$", "")
    return F.when(stem.contains("_"), F.regexp_extract(stem, r"^[^_]*_(.*)$", 1)).otherwise(F.lit(default))


def surrogate_key(columns: Sequence[Column | str]) -> Column:
    """Lower-case hex MD5 of the parts cast to string and joined by ``-``.

    A NULL part is written as ``_dbt_null_``. The separator is not escaped, so
    ``('a-b', 'c')`` and ``('a', 'b-c')`` share a key, as in the warehouse macro.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def clean_text(value: Column) -> Column:
    """Leading and trailing spaces removed, lower-cased."""
    return F.lower(F.trim(value))


def clean_department(value: Column, default: str = "unknown") -> Column:
    """Trimmed, lower-cased department; an empty or NULL one becomes ``default``."""
    cleaned = clean_text(value)
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(default)).otherwise(cleaned)


def salary_band(salary: Column, target: Column) -> Column:
    """``no_target`` without a target, ``above_target`` at or above it, else ``below_target``.

    A NULL salary with a target is ``below_target``.
    """
    return (
        F.when(target.isNull(), F.lit("no_target"))
        .when(salary >= target, F.lit("above_target"))
        .otherwise(F.lit("below_target"))
    )


def year_boundaries(start: Column, end: Column) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``: 31 December to 1 January is 1."""
    return (F.year(end) - F.year(start)).cast("bigint")


def utc_wall_time(ts: Column) -> Column:
    """A zoned timestamp as its wall-clock time in UTC, whatever the session's zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    """The UTC date of a zoned timestamp, whatever the session's zone."""
    return utc_wall_time(ts).cast("date")

"""Secrets in texts: known forms, and strings of high entropy.

Known forms: assign (a value of 12 or more characters given to a password, secret, token or API
key), access (AKIA keys of 18 or more characters) and hex (runs of 16 or more hexadecimal digits).
Beyond them, every long string of key characters is scanned with a sliding window: the Shannon
entropy of each window is kept up to date by counts, and windows above the limit of their
character class join to one span of kind entropy. Strings that match the allow list, or lie in a
span of a known form, add none. The allow list never removes known forms.

Spans count code points, the end is exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.personal_data import count_kind, span_text
from workforge.llm.tables import read

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
# Bits per character that a window needs, by its class: hexadecimal digits, letters of both cases with digits, or letters
# of one case with digits. The last has no signs, since names and paths of several words are as dense as keys.
HEX_BITS, MIXED_BITS, SINGLE_BITS = 3.0, 3.9, 3.6
# Strings that look random but are public: identifiers, digests named as such, examples, alphabets.
ALLOW = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?i:sha(?:1|256|384|512)|md5)[-_=].*",
    r".*(?i:example|abcdefgh|0123456789).*",
)
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_DIGIT = re.compile(r"[0-9]")


def char_class(c: str) -> str:
    return "digit" if c.isdigit() else "lower" if c.islower() else "upper" if c.isupper() else "sign"


def dense_windows(string: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Spans of the string covered by windows whose entropy reaches the limit of their class."""
    hexadecimal = not set(string.lower()) - set("0123456789abcdef")
    terms = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts, classes = Counter(), Counter()
    repeated, spans = 0.0, []  # the entropy is log2(window) - repeated / window
    for k, new in enumerate(string):
        if k >= window:
            old = string[k - window]
            repeated += terms[counts[old] - 1] - terms[counts[old]]
            counts[old] -= 1
            classes[char_class(old)] -= 1
        repeated += terms[counts[new] + 1] - terms[counts[new]]
        counts[new] += 1
        classes[char_class(new)] += 1
        if k < window - 1 or not classes["digit"] or not classes["lower"] + classes["upper"]:
            continue
        single = not (classes["lower"] and classes["upper"])
        if single and classes["sign"]:
            continue
        if log2(window) - repeated / window >= (HEX_BITS if hexadecimal else SINGLE_BITS if single else MIXED_BITS):
            if spans and spans[-1][1] >= k + 1 - window:
                spans[-1] = (spans[-1][0], k + 1)
            else:
                spans.append((k + 1 - window, k + 1))
    return spans


def find_secrets(text: str | None, allow: re.Pattern) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) by start, then kind."""
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if _DIGIT.search(text):
        known = list(found)
        for m in _CANDIDATE.finditer(text):
            if _DIGIT.search(m[0]) and not allow.fullmatch(m[0]):
                found += [("entropy", m.start() + a, m.start() + b) for a, b in dense_windows(m[0])
                          if not any(s < m.start() + b and m.start() + a < e for _, s, e in known)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """Per row: doc_id and its spans, an array of (kind, start, end). allow: patterns of whole strings to let pass."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        passes = re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)")
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, passes)] for t in texts],
                         dtype=object)

    return docs.select(F.col(id_column).alias("doc_id"), spans(F.col(text_column)).alias("spans"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, all spans."""
    found = secret_spans(read(spark, folder, "documents"))
    return found.select("doc_id", *(count_kind("spans", k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(span_text("spans", KINDS[:3]), 256).alias("base_sha256"), span_text("spans").alias("spans"))

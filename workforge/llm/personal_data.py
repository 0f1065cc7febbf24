"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds: email, ip (parts at most 255), card (13 to 19 digits, Luhn), phone (9 to 15 digits) and
iban (mod 97). Spans count code points, the end is exclusive. A span's score starts from its
kind's value and rises when a word that announces the kind stands just before or after it.
Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read

# Kinds in the order of their spans, with the score of a span without context.
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
CONTEXT_WORDS = {
    "email": re.compile(r"(?ai)\b(e-?mail|mail|contact|write)\b"),
    "ip": re.compile(r"(?ai)\b(ip|address|host|server|client|login)\b"),
    "card": re.compile(r"(?ai)\b(card|visa|mastercard|amex|credit|debit|payment|cvv)\b"),
    "phone": re.compile(r"(?ai)\b(phone|tel|telephone|mobile|call|fax)\b"),
    "iban": re.compile(r"(?ai)\b(iban|bank|account|transfer)\b"),
}
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts twice."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """The checksum of bank accounts: letters count 10 to 35, the first four signs go last."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans found from each @ outwards, so that long runs without one cost nothing."""
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans (kind, start, end, score) by kind, then start."""
    if not text:
        return []
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
        found += [("iban", *m.span()) for m in _IBAN.finditer(text) if mod_97(m[0].replace(" ", ""))]
    return [(kind, start, end, score(text, kind, start, end)) for kind, start, end in found]


def score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}"
    return min(1.0, round(BASE_SCORES[kind] + CONTEXT_GAIN * bool(CONTEXT_WORDS[kind].search(near)), 2))


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id and its spans, an array of (kind, start, end, score)."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)] for t in texts],
                         dtype=object)

    return docs.select(F.col(id_column).alias("doc_id"), spans(F.col(text_column)).alias("spans"))


def span_text(spans: str, kinds: tuple[str, ...] = ()) -> F.Column:
    """kind:start:end of the spans, comma-joined; of the given kinds only, where there are any."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the plain kinds, all spans."""
    plain = ("email", "ip", "card", "phone")
    found = personal_spans(read(spark, folder, "documents"))
    return found.select("doc_id", *(count_kind("spans", k).alias(f"n_{k}") for k in plain),
                        F.sha2(span_text("spans", plain), 256).alias("base_sha256"), span_text("spans").alias("spans"),
                        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))

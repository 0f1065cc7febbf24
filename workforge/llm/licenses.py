"""Licence notices in texts, by conditional compression.

A text's words are cut into overlapping blocks, across line ends, so that any notice lies whole in one of them.
Blocks with a word that licences use are compressed alone and with each licence's wordings as a raw zstandard
dictionary. Licences that save bytes are then compared word by word: a notice is confirmed where enough of a wording
stands close together, with all words that name the licence and its version. Of overlapping notices the one with more
of its wording stays; all others are returned. Null and empty texts have none, and rows that repeat are judged alike.

Places count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read

# Usual wordings of notices, by licence.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License", "Released under the Apache License 2.0"),
    "Apache": ("Licensed under the Apache License", "Released under the Apache License"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    "BSD": ("Licensed under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "ISC": ("Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "All-rights-reserved": ("All rights reserved",),
}
CUES = ("license", "licence", "reserved", "hereby", "redistribution")
# Words that name a licence; those with a digit name its version. A notice must have all that its wording has.
NAMES = {"apache", "mit", "gnu", "bsd", "isc", "mozilla", "cc", "by", "by-sa", "by-nc", "by-nd", "attribution", "attribution-noncommercial", "attribution-noderivatives"}
# The share of a wording that confirms it.
SHARE = 0.8
NOTICES = "array<struct<license:string,start:int,end:int,bytes_saved:int,share:double,missing:string,added:string>>"

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def has_cue(lowered: str) -> bool:
    return any(cue in lowered for cue in CUES)


class Wording:
    """The words of one wording, and what a notice needs to have of them."""

    def __init__(self, license: str, text: str) -> None:
        self.license, self.words = license, [w.lower() for w in _WORD.findall(text)]
        self.names = {w for w in self.words if w in NAMES or any(c.isdigit() for c in w)}
        self.least = next(k for k in range(len(self.words) + 1) if k >= SHARE * len(self.words))
        # A notice begins with one of these, and is at most this long.
        self.first = set(self.words[:len(self.words) - self.least + 1])
        self.span = len(self.words) + max(2, len(self.words) // 4)

    def places(self, words: list[str]) -> list[tuple[int, int, list[int], list[int]]]:
        """Where the words hold this wording: first and last word, and the matching places of both sides."""
        if not self.names <= set(words):
            return []
        found = []
        for start in (k for k, w in enumerate(words) if w in self.first):
            near = words[start:start + self.span]
            same = [b for b in SequenceMatcher(None, near, self.words, autojunk=False).get_matching_blocks() if b.size]
            own = [start + b.a + k for b in same for k in range(b.size)]
            kept = [b.b + k for b in same for k in range(b.size)]
            if len(own) >= self.least and self.names <= {words[k] for k in own} and any(has_cue(words[k]) for k in own):
                found.append((own[0], own[-1], own, kept))
        return found


class Templates:
    """A compressor for each licence, its wordings being the dictionary."""

    def __init__(self, templates: dict[str, tuple[str, ...]]) -> None:
        self.alone = zstandard.ZstdCompressor(level=3)
        self.given = {name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            "\n".join(" ".join(_WORD.findall(w)) for w in wordings).lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, wordings in templates.items()}
        self.wordings = {name: [Wording(name, w) for w in wordings] for name, wordings in templates.items()}
        self.step = max(w.span for wordings in self.wordings.values() for w in wordings)

    def savings(self, words: list[str]) -> dict[str, int]:
        """Bytes that each licence saves in a block, most first; those that save none are left out."""
        data = " ".join(words).encode("utf-8", "replace")
        alone = len(self.alone.compress(data))
        saved = {name: alone - len(c.compress(data)) for name, c in self.given.items()}
        return {name: n for name, n in sorted(saved.items(), key=lambda s: (-s[1], s[0])) if n > 0}


def find_notices(text: str | None, templates: Templates) -> list[dict]:
    """The text's confirmed notices in order."""
    if not text or not has_cue(text.lower()):
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    words, found = [text[a:b].lower() for a, b in spans], {}
    for at in range(0, len(words), templates.step):
        block = words[at:at + 2 * templates.step]
        if not any(has_cue(w) for w in block):
            continue
        for name, saved in templates.savings(block).items():
            for number, wording in enumerate(templates.wordings[name]):
                for first, last, own, kept in wording.places(block):
                    key = (-len(own), last - first, at + first, name, number)
                    if key not in found or saved > found[key]["bytes_saved"]:
                        found[key] = {
                            "license": name, "start": spans[at + first][0], "end": spans[at + last][1], "bytes_saved": saved, "share": len(own) / len(wording.words),
                            "missing": " ".join(w for k, w in enumerate(wording.words) if k not in kept),
                            "added": " ".join(block[k] for k in range(first, last) if k not in own)}
    taken, notices = bytearray(len(words)), []
    for (_, length, first, _, _), notice in sorted(found.items(), key=lambda f: f[0]):
        if not any(taken[first:first + length + 1]):
            taken[first:first + length + 1] = b"\1" * (length + 1)
            notices.append(notice)
    return sorted(notices, key=lambda n: n["start"])


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per notice: doc_id, license, place, bytes saved, share of the wording, missing and added words."""
    @F.arrow_udf(NOTICES)
    def notices(texts: pa.Array) -> pa.Array:
        known = Templates(templates)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bytes_saved", pa.int32()),
                                   ("share", pa.float64()), ("missing", pa.string()), ("added", pa.string())]))
        return pa.array([find_notices(t.as_py(), known) for t in texts], kind)

    return (docs.select(F.col(id_column).alias("doc_id"), F.explode(notices(F.col(text_column))).alias("notice"))
            .select("doc_id", "notice.*"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return license_notices(read(spark, folder, "documents"))

import random

import pytest

from workforge.llm import licenses

KNOWN = licenses.Templates(licenses.TEMPLATES)


@pytest.mark.parametrize("text, want", [
    ("é first\nReleased under the MIT License.\nlast", [("MIT", "Released under the MIT License", "", "")]),
    ("licensed under CC BY-NC 4.0 | All Rights Reserved.", [("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0", "", ""), ("All-rights-reserved", "All Rights Reserved", "", "")]),
    ("Licensed under the Apache License", [("Apache", "Licensed under the Apache License", "", "")]),
    ("Licensed under the Apache License, Version 2.0", [("Apache-2.0", "Licensed under the Apache License, Version 2.0", "", "")]),
    ("Licensed under the ISC License.", [("ISC", "Licensed under the ISC License", "", "")]),
    ("Licensed under CC BY-ND 4.0", [("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0", "", "")]),
    ("Licensed under the Foo License", []),
    ("licensed as a pilot in May. Under the bridge the river froze", []),
    ("This work is licensed under the GNU Public License, version 3.", [("GPL-3.0", "This work is licensed under the GNU Public License, version 3", "general", "")]),
    ("This work is licensed under the GNU General Public License, version 2.", [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2", "", "")]),
    ("The driver's license office opens at nine.", []), ("", []), (None, []), ("x" * 100_000 + "\nall rights reserved", [("All-rights-reserved", "all rights reserved", "", "")]),
])
def test_notices(text, want):
    assert [(n["license"], text[n["start"]:n["end"]], n["missing"], n["added"]) for n in licenses.find_notices(text, KNOWN)] == want


def test_notice_over_several_lines():
    text = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    [notice] = licenses.find_notices(text, KNOWN)
    assert (notice["license"], notice["missing"], notice["added"]) == ("GPL-3.0", "", "")
    assert text[notice["start"]:notice["end"]].startswith("under the terms") and text[:notice["end"]].endswith("of the License")


def test_compression_loses_no_notice(monkeypatch):
    """Random mixtures of wordings, some with a word changed, against a comparison with every licence."""
    pick = random.Random(3)
    wordings = [w for group in licenses.TEMPLATES.values() for w in group]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(pick.randrange(1, 5)):
            words = pick.choice(wordings).split()
            if pick.random() < 0.5:
                words[pick.randrange(len(words))] = "river"
            parts += [" ".join(pick.choices(["stone", "bridge", "under", "the", "license", "of"], k=pick.randrange(60))), " ".join(words)]
        texts.append("\n".join(parts))
    found = [licenses.find_notices(t, KNOWN) for t in texts]
    monkeypatch.setattr(licenses.Templates, "savings", lambda self, words: dict.fromkeys(self.given, 1))
    places = [[(n["license"], n["start"], n["end"]) for n in notices] for notices in found]
    assert places == [[(n["license"], n["start"], n["end"]) for n in licenses.find_notices(t, KNOWN)] for t in texts]
    assert sum(map(len, places)) > 60


def test_rows(table):
    docs = table([(1, "All rights reserved", 5), (1, "All rights reserved", 5), (None, "All rights reserved", 5), (2, None, 5)], "doc_id long, text string, start int")
    assert sorted((r.doc_id or 0, r.license) for r in licenses.license_notices(docs).collect()) == [(0, "All-rights-reserved"), (1, "All-rights-reserved"), (1, "All-rights-reserved")]
    assert licenses.license_notices(docs.limit(0)).collect() == []

import random

import pytest

from workforge.llm import repeated_passages as rp


def brute_force(rows):
    texts = {i: (t or "").split() for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - rp.WINDOW + 1):
            first.setdefault(tuple(texts[i][k:k + rp.WINDOW]), i)
    found = []
    for i, _ in rows:
        words, gone = texts[i], set()
        for k in range(len(words) - rp.WINDOW + 1):
            if first[tuple(words[k:k + rp.WINDOW])] < i:
                gone.update(range(k, k + rp.WINDOW))
        found.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Passages of 45 to 400 words shared at random places, long runs of one word, copies and odd texts."""
    pick = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    shared = [pick.choices(words, k=pick.choice([45, 49, 50, 51, 60, 90, 400])) for _ in range(25)]
    shared += [["a"] * 70, ["a", "b"] * 40, ["a"] * 49 + ["b"] + ["a"] * 49, ["x", "y", "z"] * 30]
    texts = [None, "", " \n", "one two", " ".join(["a"] * 500), " ".join(["a"] * 50), " ".join(["a"] * 49)]
    for _ in range(120):
        parts = [pick.choices(words, k=pick.choice([0, 1, 5, 80])) + pick.choice(shared)[pick.choice([0, 0, 1, 7]):] for _ in range(pick.choice([1, 1, 2, 4]))]
        texts.append(pick.choice([" ", "\n ", "\t"]).join(w for part in parts for w in part))
    texts += pick.choices(texts, k=20)
    ids = pick.sample(range(-50, 2000), len(texts))
    return [*zip(ids, texts, strict=True)]


@pytest.mark.parametrize("batch", [1 << 23, 3000])
def test_equals_comparison_of_all_windows(table, monkeypatch, rows, batch):
    monkeypatch.setattr(rp, "BATCH_BYTES", batch)
    monkeypatch.setattr(rp, "BATCH_PACKED", batch)
    got = rp.without_repeated_passages(table(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_odd_rows(table):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text, 1), (3, text, 1), (3, text, 1), (4, "x " + text, 1)]
    docs = table(rows, "id long, body string, name int")
    got = rp.without_repeated_passages(docs, "id", "body").select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == [(3, 60, 0), (3, 60, 0), (4, 61, 60), (None, 60, 0)]
    assert rp.without_repeated_passages(docs.limit(0), "id", "body").collect() == []

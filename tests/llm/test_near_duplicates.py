import random

import numpy as np
import pytest

from workforge.llm import near_duplicates as nd
from workforge.llm.components import components

SPACES = " \t\n\v\f\r"


def shingles(text):
    for s in SPACES:
        text = (text or "").replace(s, " ")
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split(" ")
    words = [w for w in words if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((i, len(sets[i]), root(i)) for i, _ in rows)


@pytest.fixture(scope="module")
def rows():
    """Families of copies with more and more changed words, around the threshold."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "ONE\ttwo"), (1005, "é É x"), (1006, "word " * 5000)]
    for family in range(12):
        text = pick.choices(words, k=pick.choice([6, 20, 80]))
        for _ in range(pick.choice([2, 5, 20])):
            copy = list(text)
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            rows.append((len(rows) * 7 % 997, " ".join(copy)))
    return rows


@pytest.mark.parametrize("block, entries, batch", [(256, 2_000_000, 2000), (4, 300, 7)])
def test_components_match_all_pairs(table, monkeypatch, rows, block, entries, batch):
    monkeypatch.setattr(nd, "FAMILY_BLOCK", block)
    monkeypatch.setattr(nd, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(nd, "BATCH", batch)
    got = nd.near_duplicate_components(table(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


@pytest.mark.parametrize("batch", [2000, 3])
def test_repeated_rows_count_once(table, monkeypatch, batch):
    """Texts that share a third, two thirds and nine tenths of their words, each in several rows."""
    monkeypatch.setattr(nd, "BATCH", batch)
    rows = [(10 * share + k, " ".join(f"s{share}w{n}" if n < share * 10 else f"s{share}d{k}w{n}" for n in range(100)))
            for share in (4, 7, 9) for k in range(3)]
    rows = rows * 2 + rows[:5]
    got = nd.near_duplicate_components(table(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_odd_rows(table):
    docs = table([(None, "a b", 1), (3, "a b", 1), (3, "a b", 1), (4, "A b", 1)], "doc_id long, text string, digest int")
    assert sorted(map(tuple, nd.near_duplicate_components(docs).collect()), key=str) == [(3, 1, 3), (3, 1, 3), (4, 1, 3), (None, 1, None)]
    assert sorted((r.doc_id or 0) for r in nd.without_near_duplicates(docs).collect()) == [0, 3, 3]
    assert nd.near_duplicate_components(docs.limit(0)).collect() == []


def test_components_of_a_long_path(table):
    path = table([(k, k + 1) for k in range(10, 60)] + [(5, 4), (7, 7)], "a long, b long")
    assert dict(map(tuple, components(path).collect())) == {k: 10 for k in range(10, 61)} | {4: 4, 5: 4}


@pytest.mark.parametrize("ids", [[], [7], [-2**63, 2**63 - 1, 0, 5], [*range(10**12, 10**12 + 2000)]])
def test_ids_come_back_and_take_little_room(ids):
    ids = np.array(ids, dtype=np.int64)
    assert nd.widened_ids(nd.narrow_ids(ids)).tolist() == nd.widened(nd.narrow(ids)).tolist() == ids.tolist()
    assert len(ids) < 2000 or len(nd.narrow_ids(ids)) < 1.1 * len(ids)

import random

import pyarrow as pa
from pyspark.sql import functions as F

from workforge.llm import decontamination as dc


def sentences(pick, words, count):
    return " ".join(" ".join(pick.choices(words, k=pick.randint(5, 12))).capitalize() + "." for _ in range(count))


def test_wand_finds_every_item_above_the_threshold():
    pick = random.Random(2)
    words = [f"w{int(pick.paretovariate(0.5)) % 500}" for _ in range(3000)]
    index = dc.ItemIndex([(k, " ".join(pick.choices(words, k=15))) for k in range(400)])
    for threshold in (0.1, 0.2, 0.4):
        for _ in range(40):
            query, scores = set(pick.sample(sorted(index.postings), 60)), {}
            for w in query:
                for item, share in zip(*index.postings[w][:2], strict=True):
                    scores[item] = scores.get(item, 0) + share
            assert sorted(k for k, s in scores.items() if s >= threshold - 1e-9) == [k for k, _ in index.search(query, threshold)]


def test_planted_items(table, monkeypatch):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(2000)]
    items = [(k, sentences(pick, words, pick.randint(1, 5))) for k in range(30)]
    rows, want = [], set()
    for k in range(60):
        text = sentences(pick, words, pick.choice([1, 10, 100]))
        if k % 3 == 0:
            cut, item = pick.randrange(len(text)), items[k // 3][1]
            text = text[:cut] + (item.upper() if k % 2 else item) + text[cut:]
            want.add((k, k // 3))
        rows.append((k, text))
    half = " ".join(items[25][1].split()[: len(items[25][1].split()) // 3])
    rows += [(100, None), (101, ""), (102, half)]
    docs = table(rows, "doc_id long, text string")
    benchmark = table([*items, (None, None), (77, ""), (78, " ?")], "item_id long, text string")
    for chars in (8_000_000, 2000):
        monkeypatch.setattr(dc, "INDEX_CHARS", chars)
        found = docs.select("doc_id", F.explode(dc.benchmark_hits(F.col("text"), benchmark)).alias("hit")).select("doc_id", "hit.item_id")
        assert set(map(tuple, found.collect())) == want
    assert docs.where(F.size(dc.benchmark_hits(F.col("text"), benchmark.limit(0))) > 0).count() == 0


def test_item_over_two_passages():
    item = " ".join(f"word{k}" for k in range(60))
    index = dc.ItemIndex([(1, item), (2, "other words here")])
    texts = [" ".join(["fill"] * n + [item] + ["fill"] * 40) for n in range(0, 130, 7)]
    assert all([h["item_id"] for h in hits] == [1] for hits in index.hits(pa.array(texts)))

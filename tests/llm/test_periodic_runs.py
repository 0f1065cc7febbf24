import random
import re

from workforge.llm.periodic_runs import periodic_runs


def brute_force(text):
    """Runs by comparing all words at every distance, and the text without their repetitions."""
    words, found = re.findall("[^\\x20\\x09-\\x0D]+", text or ""), {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    runs = sorted((start, length, period) for (start, length), period in found.items())
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_equal_comparison_at_every_distance(table):
    pick = random.Random(6)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 4 + "a", "x " * 3000, "A a " * 9, "é\x85 é\x85 " * 8]
    for _ in range(400):
        words = pick.choices("abc"[:pick.choice([1, 2, 3])], k=pick.choice([5, 20, 60]))
        period = pick.choices("abcd", k=pick.choice([1, 2, 3, 7]))
        words[3:3] = period * pick.choice([0, 3, 4, 9])
        texts.append(pick.choice([" ", "\t\n"]).join(words))
    rows = [*enumerate(texts)] + [(3, texts[7]), (None, "b " * 7)]
    got = periodic_runs(table(rows, "id long, body string"), "id", "body").collect()
    as_row = lambda i, text: (i, *brute_force(text))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted((as_row(*r) for r in rows), key=str)


def test_empty_table(table):
    assert periodic_runs(table([(1, "a", 2)], "doc_id long, text string, runs int").limit(0)).collect() == []

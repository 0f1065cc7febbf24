import hashlib
import re

from workforge.llm import exact_dedup

ROWS = [(5, "a b"), (2, "a \t\nb"), (9, "a b "), (7, None), (3, ""), (4, "a b"), (4, "a b"), (None, "a b"), (None, "alone"),
        (8, "x" * 100_000), (6, "x" * 100_000), (1, "a b")]


def test_groups_match_a_plain_loop(table):
    text = lambda t: re.sub(r"[\x20\x09-\x0d]+", " ", t or "")
    want = []
    for i, t in ROWS:
        group = [j for j, u in ROWS if text(u) == text(t)]
        keep = min((j for j in group if j is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(text(t).encode()).hexdigest()))
    got = exact_dedup.duplicate_groups(table(ROWS, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_kept_documents_keep_their_columns(table):
    docs = table([(*r, 1, "z") for r in ROWS], "doc_id long, text string, digest int, lane string")
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 9]


def test_one_row_stays_of_a_text_without_ids(table):
    docs = table([(None, "a  b", "y"), (None, "a b", "x"), (None, "a b", "x"), (None, "c", "z"), (4, "c", "z"), (None, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, exact_dedup.without_duplicates(docs).collect()), key=str) == [(4, "c", "z"), (None, "a  b", "y"), (None, None, None)]


def test_empty_table(table):
    assert exact_dedup.duplicate_groups(table([], "doc_id long, text string")).collect() == []

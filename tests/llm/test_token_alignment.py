import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from workforge.llm import token_alignment as ta

HOME = Path(os.environ["TOKENIZER_DIR"])
A, B = (HOME / ta.TOKENIZER_A).read_text(encoding="utf-8"), (HOME / ta.TOKENIZER_B).read_bytes()
SIGNS = ["a", "é", " ", "  ", "\n", "\t", "\x85", "\xa0", "　", " ", "'s", "T", "1", "▁", "<0x41>", "<|endoftext|>", "漢字", "😀", ".", ",",
         "the", "ing", " of ", "​", "ǅ", "\x00", "\x7f", "\x1c"]


def groups_of(text, a, b, pieces):
    """Token groups of a whole text, encoded in one go; None if a tokenizer doesn't give it back."""
    if not text:
        return None
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text, num_threads=1)
    parts = [[own[i] for i in some] for own, some in zip((pieces.bytes_a, pieces.bytes_b), ids, strict=True)]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return None
    ends = [[*accumulate(map(len, p))] for p in parts]
    found, start = [], 0
    for end in sorted({*ends[0]} & {*ends[1]}):
        found.append([[i for i, e in zip(some, own, strict=True) if start < e <= end] for some, own in zip(ids, ends, strict=True)])
        start = end
    return found


@pytest.mark.parametrize("pairs_at_once", [ta.PAIRS_AT_ONCE, 600])
def test_equals_alignment_of_whole_texts(table, monkeypatch, pairs_at_once):
    monkeypatch.setattr(ta, "PAIRS_AT_ONCE", pairs_at_once)
    pick, pieces = random.Random(8), ta.AlignedPieces(A, B)
    pieces.load()
    a, b = Tokenizer.from_str(A), sentencepiece.SentencePieceProcessor(model_proto=B)
    a.encode_special_tokens = True
    texts = [None, "", " ", "  ", "a" * 3000, "one two", "one two"] + ["".join(pick.choices(SIGNS, k=pick.choice([1, 5, 30]))) for _ in range(300)]
    want = [groups_of(t, a, b, pieces) for t in texts]
    links = [[(x, y) for some, other in g or [] for x in some for y in other] for g in want]
    docs = Counter(pair for each in links for pair in {*each})
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    rows = {r.doc_id: r for r in ta.aligned_tokens(table([*enumerate(texts)], "id long, body string"), A, B, "id", "body").collect()}
    assert len(rows) == len(texts)
    for k, (groups, each) in enumerate(zip(want, links, strict=True)):
        groups = groups or []
        r = rows[k]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
        assert (r.n_links, r.n_best, r.count_sum) == (len(each), sum(docs[p] == best[p[0]] for p in each), sum(docs[p] for p in each))


def test_shared_ends():
    pick = random.Random(9)
    for _ in range(300):
        a, b = ([*sorted(pick.sample(range(60), pick.choice([1, 5, 40]))), 60] for _ in range(2))
        if pick.random() < 0.5:
            b = sorted({*a} | {pick.randrange(60)})
        i, j = ta.shared_ends(a, b)
        assert [(a[x], b[y]) for x, y in zip(i, j, strict=True)] == [(e, e) for e in sorted({*a} & {*b})]


def test_empty_table(table):
    assert ta.aligned_tokens(table([(1, "a", 2)], "doc_id long, text string, n_a int").limit(0), A, B).collect() == []

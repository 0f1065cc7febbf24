import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from workforge.llm import tokens, wavelet

DEFINITION = tokens.tokenizer_json()
ODD = ["a\x85b", "a\x1cb \x1d", "J̌ ǰ e ́x", "<|endoftext|> x", "a<|startoftext|>b'll don't 12", "İI ΣΑΣ Σ", "x　y\xa0z",
       "it 's", "", None, "Word, word. WORD .,", "a" * 20_000, "b \n" * 5_000]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    signs = "aé ́\x85\x1c'sT1 <|endoftext|>Σ\n.,"
    return ODD + ["".join(pick.choices(signs, k=30)) for _ in range(500)]


def test_ids_and_text_equal_the_library(table, texts):
    library = Tokenizer.from_str(DEFINITION)
    rows = tokens.encoded_texts(table(list(enumerate(texts)), "doc_id long, text string"), DEFINITION).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_table_starts_anew_when_full(monkeypatch, texts):
    monkeypatch.setattr(tokens, "TABLE_WORDS", 20)
    table, library = tokens.WordTable(DEFINITION), Tokenizer.from_str(DEFINITION)
    for text in texts[:200]:
        assert next(table.encode(pa.array([text], pa.string()))).tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("ids", [[], [5], [0, 0, 65535, 1, 0, 7, 7, 1, 65535], np.random.default_rng(1).integers(0, 300, 5000).tolist()])
def test_wavelet_matrix(ids):
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(np.array(ids, dtype=np.uint16)).to_bytes())
    assert matrix.ids().tolist() == ids
    assert [matrix.access(k) for k in range(0, len(ids), 7)] == ids[::7]
    for value in {*ids[:30], 9}:
        places = [k for k, x in enumerate(ids) if x == value]
        assert matrix.count(value) == len(places)
        assert [matrix.select(value, k) for k in range(len(places))] == places
        assert matrix.rank(value, len(ids) // 2) == sum(p < len(ids) // 2 for p in places)
        with pytest.raises(IndexError):
            matrix.select(value, len(places))


@pytest.mark.parametrize("shard_tokens", [3, 1 << 20])
def test_shards_give_the_tokens_back_in_order(table, texts, shard_tokens):
    library = Tokenizer.from_str(DEFINITION)
    docs = table([(2 * k, t) for k, t in reversed([*enumerate(texts)])], "doc_id long, text string")
    got = wavelet.read_documents(wavelet.write_shards(docs, DEFINITION, shard_tokens=shard_tokens)).orderBy("doc_id").collect()
    start = 0
    for k, (text, row) in enumerate(zip(texts, got, strict=True)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (2 * k, start, zlib.crc32(ids.tobytes()))
        start += len(ids)

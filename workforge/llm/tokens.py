"""Encoding and decoding with a word-level BPE tokenizer by a table of distinct words.

The tokenizer (a file of the `tokenizers` library) drops white space and never merges across it,
so a text's ids are those of its words in turn. Spark's tasks split their texts, encode every
distinct word once with the library, and join the ids back by word position; decoding looks every
id up in the table of pieces. Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from workforge.llm.shingles import BYTE_CODES, text_pieces, word_hashes, word_spans
from workforge.llm.tables import read

TOKENIZER = "word_bpe_49k.json"
# A worker's table of words starts anew beyond this many, which bounds its memory. Slots: a power of two.
TABLE_WORDS = 1_000_000
SLOTS = 1 << 22

# Words of letters with at most a comma or full stop behind them.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?")


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file's content, which tasks get with the job; folder: TOKENIZER_DIR unless given."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordTable:
    """Distinct words, known by their 64-bit hashes, with their ids laid end to end.

    As a broadcast value it stays in each worker process from task to task.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.tokenizer = None

    def __reduce__(self):
        return WordTable, (self.definition,)

    def load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        plain = json.loads(self.definition) | {"truncation": None, "padding": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(plain))
        # Words of lower-case letters need neither normalising nor a pattern: many go as one text, parted by spaces.
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        parted = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        plain |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [parted, byte_level]}}
        self.letters = Tokenizer.from_str(json.dumps(plain))
        self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.last_piece = np.array([p.endswith("</w>") for p in self.pieces])
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(SLOTS, dtype=np.uint64)  # hashes by slot; 0 is free
        self.rows = np.zeros(SLOTS, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words and lay their ids behind the others."""
        plain = np.array([_PLAIN.fullmatch(w) is not None for w in words], dtype=bool)
        letters, others = [w for w, p in zip(words, plain, strict=True) if p], [w for w, p in zip(words, plain, strict=True) if not p]
        texts = [" ".join(letters[k:k + 500]).lower().replace(",", " ,").replace(".", " .") for k in range(0, len(letters), 500)]
        encoded = [np.array(e.ids, dtype=np.uint32) for e in self.letters.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([self.ids[:0], *encoded])
        part_ends = np.flatnonzero(self.last_piece[ids]) + 1
        ends = part_ends[np.cumsum([1 + (w[-1] in ",.") for w in letters], dtype=np.int64) - 1]
        encoded = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(e) for e in encoded], dtype=np.int64)])
        self.insert(np.concatenate([hashes[plain], hashes[~plain]]), len(self.starts) - 1)
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, ids, *encoded])

    def insert(self, hashes: np.ndarray, first_row: int) -> None:
        """Give distinct new hashes their rows, each in the first free slot from its own."""
        left, slots = np.arange(len(hashes)), hashes % np.uint64(SLOTS)
        while len(left):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[left[free]]
            own = self.keys[slots] == hashes[left]
            self.rows[slots[own]] = first_row + left[own]
            left, slots = left[~own], (slots[~own] + np.uint64(1)) % np.uint64(SLOTS)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's row, or -1."""
        found, left, slots = np.full(len(hashes), -1), np.arange(len(hashes)), hashes % np.uint64(SLOTS)
        while len(left):
            keys = self.keys[slots]
            hit = keys == hashes[left]
            found[left[hit]] = self.rows[slots[hit]]
            onward = ~hit & (keys != 0)
            left, slots = left[onward], (slots[onward] + np.uint64(1)) % np.uint64(SLOTS)
        return found

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids (uint32)."""
        if self.tokenizer is None:
            self.load()
        for _, data, offsets in text_pieces(column):
            starts, ends = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends, BYTE_CODES) | np.uint64(1)
            if len(self.starts) > TABLE_WORDS:
                self.clear()
            rows = self.find(hashes)
            missing = np.flatnonzero(rows < 0)
            if len(missing):
                new, where = np.unique(hashes[missing], return_index=True)
                text = data.tobytes()
                places = zip(starts[missing[where]].tolist(), ends[missing[where]].tolist(), strict=True)
                self.add(new, [text[a:b].decode() for a, b in places])
                rows[missing] = self.find(hashes[missing])
            first, lengths = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
            bounds = ends[np.searchsorted(starts, offsets)].tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield ids[a:b]


def encoded_texts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
                  decode: bool = True) -> DataFrame:
    """Per row: doc_id, ids (little-endian unsigned 32-bit integers) and, if asked for, the decoded text."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    fields = [source.schema["doc_id"], T.StructField("ids", T.BinaryType())]
    fields += [T.StructField("decoded", T.StringType())] * decode
    shared = docs.sparkSession.sparkContext.broadcast(WordTable(definition))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = batch.slice(k, 500)
                ids = list(table.encode(rows.column("text")))
                columns = {"doc_id": rows.column("doc_id"), "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())}
                if decode:
                    columns["decoded"] = pa.array([" ".join(map(table.pieces.__getitem__, x.tolist())) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(encode, T.StructType(fields))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: number of ids, digests of the ids and of the decoded text."""
    coded = encoded_texts(read(spark, folder, "documents"), tokenizer_json())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

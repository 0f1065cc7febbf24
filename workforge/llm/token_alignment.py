"""Alignment of the tokens that two tokenizers make of the same text.

Tokenizer A (byte-level BPE, `tokenizers` library) encodes a space and the text, tokenizer B (`sentencepiece`) the text, before which it
sets a space itself. Where tokens of both end at the same byte, the text is cut into groups. Every token of A is
linked with every token of B in its group.

The end arrays are compared at the current index shift: as long as tokens go one to one, stretches of doubling
length are skipped at once. Where the ends part, the group is resolved token by token, and the shift moves on.

Neither tokenizer has a token that runs from a visible character over to a space, so a text's tokens are those of its pieces from one such place
to the next. Each worker keeps a table of distinct pieces with their groups and aligns only new ones.

Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no tokens: zeros and no groups.
Rows that repeat an id count as documents of their own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from workforge.llm.tables import read, stored
from workforge.llm.words import pieces

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A worker's table starts anew beyond this many pieces. So many of them are encoded as one text.
TABLE_PIECES, JOINED_PIECES = 300_000, 500
# Pair counts are sent to the workers in parts of at most this many pairs (16 bytes each).
PAIRS_AT_ONCE = 4_000_000
# How a byte-level BPE splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Up to this character all libraries agree on what is a letter.
LAST_LATIN = "\u024F"
# A pair of ids is one integer: A's id, then B's.
B_BITS = 20
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices in both ascending lists of the ends that they share; their last ends are equal."""
    runs, i, j = [], 0, 0
    while i < len(a):
        first, shift, step = i, j - i, 1
        while i < len(a) and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1 and i < len(a):
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        i = min(i, len(a))
        runs.append((first, i - first, shift))
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
    first, length, shift = np.array(runs or [(0, 0, 0)], dtype=np.int64).T
    at = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
    return at, at + np.repeat(shift, length)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Which bytes are spaces behind a visible character (a few characters behind which a cut is safe are left out)."""
    cut = np.zeros(len(data), dtype=bool)
    last = data[:-1]
    cut[1:] = (data[1:] == 0x20) & (last > 0x20) & (last != 0x7F)
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (last[2:] >= 0x80))
    return cut


class AlignedPieces:
    """Distinct pieces of texts with their token groups. As a broadcast value it stays in each worker process from task to task.

    written: keep the groups as text too.
    """

    def __init__(self, definition_a: str, model_b: bytes, written: bool = True) -> None:
        self.definition_a, self.model_b, self.written, self.a = definition_a, model_b, written, None

    def __reduce__(self):
        return AlignedPieces, (self.definition_a, self.model_b, self.written)

    def load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.a, self.b = Tokenizer.from_str(self.definition_a), sentencepiece.SentencePieceProcessor(model_proto=self.model_b)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        own = {**{chr(k): k for k in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))}}
        own |= {chr(0x100 + k): byte for k, byte in enumerate(b for b in range(256) if b not in own.values())}
        self.bytes_a = [bytes(own.get(c, 0) for c in self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        # The same merges in a faster library, where their ranks are the ids.
        n_merges = len(json.loads(self.definition_a)["model"]["merges"])
        merges = {piece: k for k, piece in enumerate(self.bytes_a[:len(own) + n_merges])}
        self.fast_a = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.length_a, self.length_b = (np.array([*map(len, own)]) for own in (self.bytes_a, self.bytes_b))
        self.names = [*map(str, range(max(len(self.bytes_a), len(self.bytes_b))))]
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), dtype=np.int64)  # tokens of A and B, groups, links, and 1 for a piece that isn't given back
        self.starts, self.pairs, self.times = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.part, self.scores = None, np.zeros((0, 2), dtype=np.int64)

    def align(self, some: list[bytes]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups as text, counts, and links (piece, pair, times) of pieces that may be encoded as one text."""
        data = b"".join(some)
        text = data.decode()
        plain = max(text) <= LAST_LATIN
        a = np.array(self.fast_a.encode_ordinary(text) if plain else self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)
        b = np.array(self.b.encode("a" + text, num_threads=1)[1:], dtype=np.int64)  # a lone space would be lost at the start
        ends_a, ends_b, ends = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), np.cumsum([*map(len, some)])
        if any(b"".join(map(own.__getitem__, ids.tolist())) != data for own, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            if len(some) > 1:
                for piece in some:
                    yield from self.align([piece])
            else:
                none = np.zeros(0, dtype=np.int64)
                yield [""], np.array([[0, 0, 0, 0, 1]]), none, none, none
            return
        last_a, last_b = shared_ends(ends_a.tolist(), ends_b.tolist())
        first_a, first_b = np.append(0, last_a + 1)[:-1], np.append(0, last_b + 1)[:-1]
        n_a, n_b = last_a - first_a + 1, last_b - first_b + 1
        bounds = np.append(0, np.searchsorted(ends_a[last_a], ends) + 1)
        groups = [""] * len(some)
        if self.written:
            name, own_a, own_b, edges = self.names, a.tolist(), b.tolist(), bounds.tolist()
            each = [f"{name[own_a[p]]}|{name[own_b[r]]}" if q == p and s == r else
                    ",".join([name[x] for x in own_a[p:q + 1]]) + "|" + ",".join([name[x] for x in own_b[r:s + 1]])
                    for p, q, r, s in zip(first_a.tolist(), last_a.tolist(), first_b.tolist(), last_b.tolist(), strict=True)]
            groups = [";".join(each[p:q]) for p, q in zip(edges[:-1], edges[1:], strict=True)]
        links = n_a * n_b
        sums = [np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (n_a, n_b, np.ones_like(n_a), links)]
        owner = np.repeat(np.arange(len(some)), np.diff(bounds))
        found = []
        for k in np.flatnonzero(links > 1 << 16).tolist():  # in a very large group equal pairs are counted, not listed
            (x, times_x), (y, times_y) = (np.unique(ids[f:l + 1], return_counts=True) for ids, f, l in ((a, first_a[k], last_a[k]), (b, first_b[k], last_b[k])))
            found.append((np.full(len(x) * len(y), owner[k]), (x[:, None] << B_BITS | y).ravel(), np.outer(times_x, times_y).ravel()))
            links[k] = 0
        group = np.repeat(np.arange(len(links)), links)
        at = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pair = a[first_a[group] + at // n_b[group]] << B_BITS | b[first_b[group] + at % n_b[group]]
        found.append((owner[group], pair, np.ones_like(pair)))
        piece, pair, times = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(piece, kind="stable")
        yield groups, np.stack([*sums, np.zeros_like(sums[0])], axis=1), piece[order], pair[order], times[order]

    def add(self, new: list[bytes]) -> None:
        """Align new pieces; those that end in white space are encoded alone, as it would run into the next piece."""
        cut = cut_places(np.frombuffer(b"".join(p[-3:].rjust(3, b"a") + b" " for p in new), dtype=np.uint8))[3::4]
        whole, alone = [p for p, c in zip(new, cut.tolist(), strict=True) if c], [p for p, c in zip(new, cut.tolist(), strict=True) if not c]
        counts, starts, pairs, times = [self.counts], [self.starts], [self.pairs], [self.times]
        for some in [*(whole[k:k + JOINED_PIECES] for k in range(0, len(whole), JOINED_PIECES)), *([p] for p in alone)]:
            for groups, count, piece, pair, time in self.align(some):
                self.groups += groups
                counts.append(count)
                starts.append(starts[-1][-1] + np.searchsorted(piece, np.arange(1, len(groups) + 1)))
                pairs.append(pair)
                times.append(time)
        self.rows.update(zip(whole + alone, range(len(self.counts), len(self.groups)), strict=True))
        self.counts, self.starts, self.pairs, self.times = map(np.concatenate, (counts, starts, pairs, times))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row of every piece of the texts, and where each text's pieces begin."""
        if self.a is None:
            self.load()
        if len(self.rows) > TABLE_PIECES:
            self.clear()
        none, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
        full = pc.fill_null(texts.cast(pa.large_string()), none)
        spaced = pc.if_else(pc.equal(full, none), none, pc.binary_join_element_wise(none, full, space))
        offsets = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2] or b"", dtype=np.uint8)
        cut = cut_places(data)
        cut[offsets[offsets < len(data)]] = True
        places = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.rows]
        if new:
            self.add(new)
        rows = np.fromiter(map(self.rows.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        return rows[coded.indices.to_numpy()], np.searchsorted(places[:-1], offsets)

    def text_pairs(self, texts: pa.Array) -> np.ndarray:
        """Each text's distinct linked pairs, one text after the other."""
        rows, bounds = self.find(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        bad = np.unique(owner[self.counts[rows, 4] > 0])
        seen = np.unique(owner * len(self.counts) + rows)
        owner, rows = np.divmod(seen, len(self.counts))
        size = self.starts[rows + 1] - self.starts[rows]
        pair = self.pairs[np.arange(size.sum()) + np.repeat(self.starts[rows] - np.cumsum(size) + size, size)]
        owner = np.repeat(owner, size)
        order = np.lexsort((pair, owner))
        owner, pair = owner[order], pair[order]
        fresh = np.append(True, (np.diff(owner) != 0) | (np.diff(pair) != 0))[:len(pair)]
        return pair[fresh & ~np.isin(owner, bad)]

    def score(self, part: PairCounts) -> np.ndarray:
        """Per row of the table: its links whose count is their A id's highest, and the sum of its links' counts."""
        if self.part is not part:
            self.part, self.scores = part, self.scores[:0]
        done = len(self.scores)
        if done < len(self.counts):
            pairs, times = self.pairs[self.starts[done]:], self.times[self.starts[done]:]
            count, best = part.find(pairs)
            sums = [np.diff(np.append(0, np.cumsum(x * times))[self.starts[done:] - self.starts[done]]) for x in (best, count)]
            self.scores = np.concatenate([self.scores, np.stack(sums, axis=1)])
        return self.scores


class PairCounts:
    """How many documents hold each pair linked, for all pairs of some A ids."""

    def __init__(self, pairs: np.ndarray, docs: np.ndarray) -> None:
        order = np.argsort(pairs)
        self.pairs, self.docs = pairs[order], docs[order]
        first = np.flatnonzero(np.append(True, np.diff(self.pairs >> B_BITS) != 0)[:len(pairs)])
        most = np.maximum.reduceat(self.docs, first) if len(first) else self.docs
        self.best = self.docs == np.repeat(most, np.diff(np.append(first, len(pairs))))

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and 1 if it is its A id's highest; zeros for pairs of other A ids."""
        if not len(self.pairs):
            return np.zeros_like(pairs), np.zeros_like(pairs)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[at] == pairs
        return np.where(hit, self.docs[at], 0), (hit & self.best[at]).astype(np.int64)


def pair_counts(texts: DataFrame, shared) -> DataFrame:
    """pair and docs: how many texts hold each pair of ids linked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in pieces(batches):
            more, times = np.unique(shared.value.text_pairs(batch.column("text")), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            docs = np.bincount(place, np.concatenate([docs, times]), len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS_AT_ONCE:
                yield pa.RecordBatch.from_pydict({"pair": pairs, "docs": docs})
                pairs, docs = pairs[:0], docs[:0]
        yield pa.RecordBatch.from_pydict({"pair": pairs, "docs": docs})

    return texts.select("text").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def aligned_tokens(docs: DataFrame, definition_a: str, model_b: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    A pair of ids counts as many documents as hold it linked. n_best: links whose count is the highest of their A id.
    count_sum: the sum of all links' counts. groups: `a1,a2|b1;a3|b2,b3`, the ids of each group in order.
    """
    context = docs.sparkSession.sparkContext
    shared, counting = (context.broadcast(AlignedPieces(definition_a, model_b, written)) for written in (True, False))
    frame = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    counts = stored(pair_counts(frame, counting), "pair-counts")
    counting.unpersist()
    parts = max(1, -(-counts.count() // (PAIRS_AT_ONCE // 2)))
    frame = frame.select("*", *[F.lit(0).cast("long").alias(name) for name in MEASURES], F.lit("").alias("groups"))

    def adding(part, first: bool):
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            for batch in pieces(batches):
                rows, bounds = table.find(batch.column("text"))
                per_piece = np.concatenate([table.counts[rows], table.score(part.value)[rows]], axis=1)
                sums = np.diff(np.concatenate([per_piece[:0].sum(axis=0, keepdims=True), np.cumsum(per_piece, axis=0)])[bounds], axis=0)
                sums[sums[:, 4] > 0] = 0
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                columns |= {name: pc.add(columns[name], pa.array(sums[:, k])) for name, k in (("n_best", 5), ("count_sum", 6))}
                if first:
                    columns |= {name: pa.array(sums[:, k]) for k, name in enumerate(MEASURES[:4])}
                    written, edges = rows.tolist(), bounds.tolist()
                    columns["groups"] = pa.array([";".join(map(table.groups.__getitem__, written[p:q])) if n else ""
                                                  for p, q, n in zip(edges[:-1], edges[1:], sums[:, 0].tolist(), strict=True)], pa.string())
                if last:
                    del columns["text"]
                yield pa.RecordBatch.from_pydict(columns)
        last = "text" not in schema.names
        return measure

    for k in range(parts):  # one part unless there are very many pairs; all pairs of an A id are in one part
        own = counts.where(F.pmod(F.hash(F.shiftright("pair", B_BITS)), F.lit(parts)) == k).toArrow()
        part = context.broadcast(PairCounts(own["pair"].to_numpy(), own["docs"].to_numpy()))
        schema = frame.schema if k < parts - 1 else frame.drop("text").schema
        frame = frame.mapInArrow(adding(part, k == 0), schema)
        if k < parts - 1:
            frame = stored(frame, "aligned-tokens")
    return frame


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's aligned tokens in numbers, with a digest of its groups."""
    home = Path(os.environ["TOKENIZER_DIR"])
    found = aligned_tokens(read(spark, folder, "documents"), (home / TOKENIZER_A).read_text(encoding="utf-8"), (home / TOKENIZER_B).read_bytes())
    return found.select("doc_id", *MEASURES, F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))

"""Passages that documents share, found by recompression and removed from all but the first document.

A window is `WINDOW` consecutive words of one text. Every word goes that lies in a window whose words also stand, one after the other, in a
document with a smaller id.

1. Recompression: in each round, runs of one symbol and chosen pairs of neighbours get new names, which follow from the old names alone and so are the
   same in every text and task. A symbol's context is the stretch of words that decided on it: wherever that stretch
   stands, there is the same symbol. So texts that share a window share all symbols with their context in it, named with that context.
   Each window is represented by symbols of the highest round that has one in it. Symbols also cut each text into chunks of windows.
2. Spark brings equal names together. A chunk that a smaller document has too goes as a whole. Only windows with a
   symbol that another document has can be shared, and those whose symbol only ever stands in copies of their chunk are settled with it.
3. The windows left are compared by hashes of their words, and the smallest document keeps each.

Within a batch of documents, what is found more than once is settled there and goes on once, so a passage that very many documents hold
comes to its group once per batch. Null and empty texts have no words. Rows without an id keep all their
words. Rows that repeat an id are one document, and should repeat its text too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.llm.shingles import mix, powers
from workforge.llm.tables import read
from workforge.llm.words import Words, joined, pieces, split_words

WINDOW = 50
# After so many rounds a symbol's context is about as long as a window; earlier rounds stand for windows without one.
ROUNDS, LEAST_ROUND = 7, 3
# Documents are compared among themselves up to about this many bytes of text, or of packed text, before their names are sent.
BATCH_BYTES, BATCH_PACKED = 1 << 23, 1 << 22
_FIRST, _SECOND, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), 0xD6E8FEB86659FD93
# One symbol of this round in so many starts a new chunk.
CHUNK_ROUND, CHUNK_SYMBOLS = 4, 40
# Ranges of window starts with their name; those of chunks have -1 - low. times: how often the batch has the name, told once; SETTLED: needs no partner.
NAMED, SETTLED = "name long, doc_id long, low int, high int, times int", -1


def word_names(words: Words) -> np.ndarray:
    """A 64-bit name for every word, the same in every batch."""
    names = [blake2b(w, digest_size=8).digest() for w in words.distinct.cast(pa.large_binary()).to_pylist()]
    return np.frombuffer(b"".join(names), dtype=np.uint64)[words.codes]


def window_names(names: np.ndarray) -> np.ndarray:
    """A name for every `WINDOW` consecutive words; empty if there are fewer."""
    n = max(0, len(names) - WINDOW + 1)
    total, width = np.zeros(n, dtype=np.uint64), 1
    # Sums over 1, 2, 4, ... words, put together to the window's width.
    part, at = names, 0
    while width <= WINDOW and n:
        power = np.uint64(pow(_BASE, width, 2**64))
        if WINDOW & width:
            total = total * power + part[at:at + n]
            at += width
        part, width = part[:-width] * power + part[width:], 2 * width
    return mix(total)


class Symbols:
    """The symbols of some texts after a round: their names, and the first word and the word behind the last one of their contexts."""

    def __init__(self, names: np.ndarray, owner: np.ndarray) -> None:
        self.names, self.owner = names, owner
        self.first, self.end = np.arange(len(names)), np.arange(1, len(names) + 1)

    def shifted(self, by: int, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The contexts widened, where needed, by that of the next (1) or the previous (-1) symbol."""
        far = np.int64(1) << 40  # beyond a text's ends anything may stand, so no window holds such a context
        near = np.zeros(len(self.names), dtype=bool)
        near[:-1] = self.owner[1:] == self.owner[:-1]
        near = near if by > 0 else np.roll(near, 1)
        first, end = (np.where(near, np.roll(x, -by), edge) for x, edge in ((self.first, -far), (self.end, far)))
        return np.where(needed, np.minimum(self.first, first), self.first), np.where(needed, np.maximum(self.end, end), self.end)

    def joined(self, second: np.ndarray, names: np.ndarray, before: np.ndarray, behind: np.ndarray) -> Symbols:
        """Symbols that are a `second` one go together with the previous one. before, behind: which ones depend on a neighbour."""
        contexts = self.shifted(-1, before), self.shifted(1, behind)
        starts, new = np.flatnonzero(~second), Symbols.__new__(Symbols)
        new.names, new.owner = names[starts], self.owner[starts]
        new.first = np.minimum.reduceat(np.minimum(contexts[0][0], contexts[1][0]), starts)
        new.end = np.maximum.reduceat(np.maximum(contexts[0][1], contexts[1][1]), starts)
        return new

    def with_runs_named(self) -> Symbols:
        second = np.zeros(len(self.names), dtype=bool)
        second[1:] = (self.owner[1:] == self.owner[:-1]) & (self.names[1:] == self.names[:-1])
        starts = np.flatnonzero(~second)
        length = np.diff(np.append(starts, len(second)))
        names, long = self.names.copy(), length > 1
        names[starts[long]] = mix(names[starts[long]] * _FIRST + length[long].astype(np.uint64))
        return self.joined(second, names, np.ones_like(second), np.ones_like(second))

    def with_pairs_named(self, turn: int) -> Symbols:
        """Symbols are left or right ones by their names; a left one and the right one behind it become one."""
        right = mix(self.names + np.uint64(turn)) >> np.uint64(63) == 1
        second = np.zeros(len(right), dtype=bool)
        second[1:] = (self.owner[1:] == self.owner[:-1]) & ~right[:-1] & right[1:]
        pair, names = np.flatnonzero(second) - 1, self.names.copy()
        names[pair] = mix(names[pair] * _FIRST + names[pair + 1] * _SECOND + np.uint64(turn))
        alone = ~second
        alone[pair] = False
        return self.joined(second, names, alone & right, alone & ~right)


def representatives(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names that stand for windows, with the first and the last start of the windows that each stands for; and places that start a chunk."""
    n, found = len(names), []
    none = np.zeros(0, dtype=np.int64)
    if n < WINDOW:
        return names[:0], none, none, none
    levels = [Symbols(names, owner).with_runs_named()]
    for turn in range(ROUNDS):
        levels.append(levels[-1].with_pairs_named(turn))
    before_word = np.append(np.uint64(0), np.cumsum(names * powers(_BASE, n)))
    inverse = powers(pow(_BASE, -1, 2**64), n)
    left_open = np.append(owner[:n - WINDOW + 1] == owner[WINDOW - 1:], np.zeros(WINDOW - 1, dtype=bool))  # starts of windows without a name
    for turn in range(ROUNDS, LEAST_ROUND - 1, -1):
        level = levels[turn]
        fits = np.flatnonzero((level.end - WINDOW <= level.first) & (level.first >= 0) & (level.end <= n))
        low, high = np.maximum(level.end[fits] - WINDOW, 0), level.first[fits]
        before = np.append(0, np.cumsum(left_open))
        useful = before[high + 1] > before[low]
        low, high = low[useful], high[useful]
        fits = fits[useful]
        # Short symbols stand in many texts, their contexts don't.
        own = (before_word[level.end[fits]] - before_word[level.first[fits]]) * inverse[level.first[fits]]
        found.append((of_round(mix(own + level.names[fits]), turn), low, high))
        left_open &= ~covered(low, high + 1, n)
    # Windows within a long run, for one, have no symbol of their own; equal ones in a row go together.
    bare = np.flatnonzero(left_open)
    own = window_names(names)[bare]
    first = np.flatnonzero(np.append(True, (np.diff(bare) != 1) | (np.diff(own) != 0))[:len(bare)])
    found.append((of_round(own[first], 0), bare[first], bare[np.append(first[1:], len(bare)) - 1] if len(bare) else bare))
    level = levels[CHUNK_ROUND]
    cuts = np.unique(level.first[(mix(level.names) % np.uint64(CHUNK_SYMBOLS) == 0) & (level.first >= 0)])
    return *map(np.concatenate, zip(*found, strict=True)), cuts


def of_round(names: np.ndarray, turn: int) -> np.ndarray:
    """The names with their round in the last three bits."""
    return names & ~np.uint64(7) | np.uint64(turn)


def covered(low: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in one of the ranges."""
    change = np.bincount(low, minlength=n + 1)[:n + 1] - np.bincount(end, minlength=n + 1)[:n + 1]
    return np.cumsum(change)[:n] > 0


def named_rows(names: np.ndarray, docs: np.ndarray, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Rows of the columns NAMED; a name of their own spreads settled ones."""
    own = mix(docs.view(np.uint64) * _FIRST + low.astype(np.int64).view(np.uint64))
    names = np.where(times == SETTLED, own & ~np.uint64(7) | names & np.uint64(7), names).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(docs), *(pa.array(x.astype(np.int32)) for x in (low, high, times))],
                                      ["name", "doc_id", "low", "high", "times"])


def told_once(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Per row its `times`: all of its name for the first row of the smallest document, 0 for that document's others, SETTLED for greater documents."""
    order = np.lexsort((docs, names))
    starts = np.flatnonzero(np.append(True, np.diff(names[order]) != 0)[:len(names)])
    size = np.diff(np.append(starts, len(names)))
    times = np.where(docs[order] > np.repeat(docs[order][starts], size), SETTLED, 0)
    times[starts] = size
    out = np.empty_like(times)
    out[order] = times
    return out


def document_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of all documents and the representatives of their windows, by place in their documents."""
    for batch in pieces(batches, BATCH_BYTES):
        words, ids = split_words(batch.column("text")), batch.column("doc_id").to_numpy()
        names, size = word_names(words), np.diff(words.bounds)
        owner = np.repeat(np.arange(len(ids)), size)
        name, low, high, cuts = representatives(names, owner)
        row = owner[high]
        docs, low, high = ids[row], np.maximum(low - words.bounds[row], 0), np.minimum(high - words.bounds[row], size[row] - WINDOW)
        yield named_rows(name, docs, low, high, told_once(name, docs))
        last = words.bounds[1:] - WINDOW  # the last window of each text
        cuts = np.union1d(cuts[cuts <= last[owner[cuts]]], words.bounds[:-1][size >= WINDOW])
        row = owner[cuts]
        ends = np.where(np.append(row[1:] == row[:-1], False)[:len(cuts)], np.append(cuts[1:], 0)[:len(cuts)] - 1, last[row])
        chunk = [blake2b(names[p:q].tobytes(), digest_size=8).digest() for p, q in zip(cuts.tolist(), (ends + WINDOW).tolist(), strict=True)]
        chunk, docs = np.frombuffer(b"".join(chunk), dtype=np.uint64), ids[row]
        yield named_rows(chunk, docs, -1 - (cuts - words.bounds[row]), ends - words.bounds[row], told_once(chunk, docs))


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the compressed text, which takes a third less room in a shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in pieces(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([compress(t or b"") for t in texts], pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id long, packed binary")


def unpacked(column: pa.Array) -> Words:
    expand = zstandard.ZstdDecompressor().decompress
    return split_words(pa.array([expand(p) for p in column.to_pylist()], pa.large_binary()).cast(pa.large_string()))


def ranges_of(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of every range in the column `ranges`, and the fields of the ranges."""
    lists = batch.column("ranges")
    flat = lists.flatten()
    fields = [flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(flat.type.num_fields)]
    return np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), fields


def places(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the ranges, and the range it is of."""
    size = high - low + 1
    own = np.repeat(np.arange(len(low)), size)
    return np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + low[own], own


def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names of all windows that may be shared; settled where a smaller document has the chunk or, in this batch, the window."""
    for batch in pieces(batches, BATCH_PACKED, "packed"):
        words, ids = unpacked(batch.column("packed")), batch.column("doc_id").to_numpy()
        row, (low, high, times, turn) = ranges_of(batch)
        chunk = low < 0
        gone = chunk & (times == SETTLED)
        yield named_rows(np.zeros(gone.sum(), dtype=np.uint64), ids[row[gone]], -1 - low[gone], high[gone], times[gone])
        low, high = np.where(chunk, -1 - low, low) + words.bounds[row], high + words.bounds[row]
        chunk_times, open_ = np.zeros(len(words.codes), dtype=np.int64), np.zeros(len(words.codes), dtype=bool)
        at, own = places(low[chunk], high[chunk])
        chunk_times[at] = times[chunk][own]
        for k in (0, *range(LEAST_ROUND, ROUNDS + 1)):  # the symbols of the highest round decide on a window
            some = ~chunk & (turn == k)
            at, own = places(low[some], high[some])
            open_[at] = True
            open_[at[(k > 0) & (times[some][own] == chunk_times[at])]] = False  # the symbol stands in copies of this chunk alone
        at = np.flatnonzero(open_ & (chunk_times != SETTLED))
        name = window_names(word_names(words))[at]
        row = np.searchsorted(words.bounds, at, "right") - 1
        docs, at = ids[row], at - words.bounds[row]
        times = np.minimum(told_once(name, docs), 0)
        yield named_rows(name, docs, at, at, times)


def with_partners(rows: DataFrame) -> DataFrame:
    """The rows with the smallest document that has their name, and how often it occurs."""
    own = Window.partitionBy("name")
    return rows.withColumns({"least": F.min("doc_id").over(own), "all_times": F.sum("times").over(own)})


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_removed and kept, the words that stay joined by one space."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    settled = F.col("times") == SETTLED
    named = with_partners(docs.where("doc_id IS NOT NULL").mapInArrow(document_names, NAMED)).where(settled | (F.col("all_times") > 1))
    times = F.when(settled | F.expr("low < 0 AND least < doc_id"), SETTLED).otherwise(F.col("all_times").cast("int"))
    marks = named.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", times.alias("times"), F.col("name").bitwiseAND(7).cast("int").alias("round"))).alias("ranges"))
    texts = packed_texts(docs)
    windows = with_partners(texts.join(marks, "doc_id").mapInArrow(shared_windows, NAMED))
    removed = windows.where(settled | F.expr("least < doc_id")).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, BATCH_PACKED, "packed"):
            words = unpacked(batch.column("packed"))
            row, (low, high) = ranges_of(batch)
            gone = covered(low + words.bounds[row], high + words.bounds[row] + WINDOW, len(words.codes))
            n_gone = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(n_gone), joined(words, ~gone)],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    none = F.array().cast("array<struct<low:int,high:int>>")
    return (texts.join(removed, "doc_id", "left").withColumn("ranges", F.coalesce("ranges", none))
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed, and a digest of what is left."""
    found = without_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

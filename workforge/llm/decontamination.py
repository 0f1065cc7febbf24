"""Benchmark items that occur in training texts.

The items form a BM25 inverted index, and every passage of every text is a query against it. A
passage's score for an item is its share of the most that the item can score (its own words), so
one threshold serves all items. Block-max WAND finds every item at or above it and skips the rest
by the upper bounds of its posting blocks. A found item counts when the passage also holds the wording
of its question (all sentences but the last) and of its answer (the last sentence).

Words are runs of letters and digits, A-Z in lower case. Passages overlap by the length of the longest
item, so none is cut. Null and empty texts match nothing, and so do items without words. Items that
repeat an id or a text are all reported. Large benchmarks are searched in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.shingles import text_pieces, word_hashes, word_spans
from workforge.llm.tables import read

# Share of an item's own score that a passage must reach; shares of its question's and answer's wording.
SCORE, QUESTION, ANSWER = 0.6, 0.7, 0.5
K1, B = 1.2, 0.75
POSTING_BLOCK = 64
# Characters of item texts in one index, which every task holds.
INDEX_CHARS = 8_000_000
GRAM = 8
HITS = "array<struct<item_id:long,score:double,question_share:double,answer_share:double>>"

# ASCII signs other than letters and digits stand between words.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SENTENCE = re.compile(r"(?<=[.?!])\s+")


def words_of(texts: list[str]) -> list[np.ndarray]:
    """Each text's word hashes."""
    found = []
    for _, data, offsets in text_pieces(pa.array(texts, pa.string())):
        starts, ends = word_spans(data, offsets, _APART)
        found += np.split(word_hashes(data, starts, ends), np.searchsorted(starts, offsets[1:-1]))
    return found


def plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def share(part: str, passage: str) -> float:
    """The share of a part's character runs that the passage holds."""
    part = plain(part)
    grams = {part[k:k + GRAM] for k in range(max(1, len(part) - GRAM + 1))}
    return sum(g in passage for g in grams) / len(grams)


class ItemIndex:
    """Postings by word: items in ascending order, their share of the item's score, and each block's largest share."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.items = items
        words = [Counter(w.tolist()) for w in words_of([t for _, t in items])]
        lengths = [sum(w.values()) for w in words]
        mean = sum(lengths) / max(1, len(lengths))
        self.longest = max(lengths, default=0)
        holders = Counter(w for item in words for w in item)
        postings = defaultdict(list)
        essential, self.rest = defaultdict(list), np.zeros(len(items))
        for k, item in enumerate(words):
            weights = {w: log(1 + (len(items) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[k] / mean))
                       for w, n in item.items()}
            total = sum(weights.values())
            for w, weight in sorted(weights.items(), key=lambda x: (x[1], x[0])):
                postings[w].append((k, weight / total))
                if self.rest[k] + weight / total <= SCORE / 2:  # the item's most common words
                    self.rest[k] += weight / total
                else:
                    essential[w].append((k, weight / total))
        self.postings = {w: ([k for k, _ in p], [s for _, s in p], [max(s for _, s in p[b:b + POSTING_BLOCK]) for b in range(0, len(p), POSTING_BLOCK)])
                         for w, p in postings.items()}
        self.highest = {w: max(blocks) for w, (_, _, blocks) in self.postings.items()}
        self.essential = np.array(sorted(essential), dtype=np.uint64)
        self.first = np.cumsum([0, *(len(essential[w]) for w in sorted(essential))])
        self.holder, self.share = np.array([p for w in sorted(essential) for p in essential[w]]).reshape(-1, 2).T

    def search(self, words: set[int], threshold: float = SCORE) -> list[tuple[int, float]]:
        """Every item whose score for the words reaches the threshold, by block-max WAND."""
        threshold -= 1e-9
        found, cursors = [], [[self.postings[w][0][0], 0, w] for w in words if w in self.postings]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for n, (item, _, w) in enumerate(cursors):
                bound += self.highest[w]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            bound, following = 0.0, len(self.items)
            for cursor in cursors[:n + 1]:  # the blocks that would hold the pivot
                items, _, blocks = self.postings[cursor[2]]
                block = cursor[1] // POSTING_BLOCK
                while block + 1 < len(blocks) and items[(block + 1) * POSTING_BLOCK] <= pivot:
                    block += 1
                bound += blocks[block]
                if block + 1 < len(blocks):
                    following = min(following, items[(block + 1) * POSTING_BLOCK])
            if n + 1 < len(cursors):
                following = min(following, cursors[n + 1][0])
            if bound < threshold:
                target = max(following, pivot + 1)
            elif cursors[0][0] < pivot:
                target = pivot
            else:
                score = sum(self.postings[w][1][at] for item, at, w in cursors[:n + 1])
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            for cursor in cursors[:n + 1]:
                items, at = self.postings[cursor[2]][0], cursor[1]
                while at < len(items) and items[at] < target:
                    at += 1
                cursor[:2] = [items[at] if at < len(items) else len(self.items), at]
            cursors = [c for c in cursors if c[0] < len(self.items)]
        return found

    def candidates(self, words: np.ndarray, bounds: np.ndarray, stride: int) -> list[tuple[int, int]]:
        """The passages (text, number) that can reach the threshold for an item.

        The upper bound: an item's common words all count, its others as often as the passage has them.
        """
        if not len(self.essential):
            return []
        rows = np.searchsorted(self.essential, words)
        rows[rows == len(self.essential)] = 0
        at = np.flatnonzero(self.essential[rows] == words)
        rows = rows[at]
        texts = np.searchsorted(bounds, at, "right") - 1
        # A passage is two strides long: a word lies in the one that starts at its stride and in the one before.
        strides = np.cumsum([0, *(np.diff(bounds) // stride + 2)])
        passages = strides[texts] + (at - bounds[texts]) // stride + 1
        counts = self.first[rows + 1] - self.first[rows]
        entries = np.repeat(self.first[rows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        keys = np.repeat(passages, counts) * len(self.items) + self.holder[entries].astype(np.int64)
        keys, entry = np.unique(np.concatenate([keys, keys - len(self.items)]), return_inverse=True)
        bounded = np.bincount(entry, weights=np.tile(self.share[entries], 2), minlength=len(keys)) + self.rest[keys % len(self.items)]
        likely = np.unique(keys[bounded >= SCORE - 1e-9] // len(self.items))
        texts = np.searchsorted(strides, likely, "right") - 1
        return [(t, max(0, k - 1)) for t, k in zip(texts.tolist(), (likely - strides[texts]).tolist(), strict=True)]

    def hits(self, column: pa.Array) -> list[list[dict]]:
        """For each text, its items with their best passage's scores."""
        found = [{} for _ in range(len(column))]
        stride = max(32, self.longest + 2)
        for first, data, offsets in text_pieces(column):
            starts, ends = word_spans(data, offsets, _APART)
            words = word_hashes(data, starts, ends)
            bounds = np.searchsorted(starts, offsets)
            for text, k in self.candidates(words, bounds, stride):
                a = bounds[text] + k * stride
                b = min(a + 2 * stride, bounds[text + 1])
                passage = None
                for item, score in self.search(set(words[a:b].tolist())):
                    passage = passage or plain(data[starts[max(a - 1, bounds[text])]:ends[min(b, bounds[text + 1] - 1)]].tobytes().decode())
                    name, wording = self.items[item]
                    *question, answer = _SENTENCE.split(wording.strip())
                    shares = share(" ".join(question) or answer, passage), share(answer, passage)
                    if shares[0] >= QUESTION and shares[1] >= ANSWER and score > found[first + text].get(item, {"score": 0})["score"]:
                        found[first + text][item] = {"item_id": name, "score": score, "question_share": shares[0], "answer_share": shares[1]}
        return [[hits[k] for k in sorted(hits)] for hits in found]


def search_udf(index: Broadcast):
    """A column function that finds the items of one index."""
    @F.arrow_udf(HITS)
    def hits(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_share", "answer_share"))]))
        return pa.array(index.value.hits(column), kind)

    return hits


def benchmark_hits(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Column:
    """The benchmark items that a text column holds, as an array of HITS."""
    items = benchmark.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS))
    found = F.array().cast(HITS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows), key=str)))
        found = F.concat(found, search_udf(index)(text))
    return found


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it holds, with the passage's score and shares of the item's wording."""
    found = benchmark_hits(F.col("text"), read(spark, folder, "benchmark"))
    return read(spark, folder, "documents").select("doc_id", F.explode(found).alias("hit")).select("doc_id", "hit.*")

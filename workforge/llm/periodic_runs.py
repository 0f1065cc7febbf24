"""Runs of periodically repeated words, found in each text with an enhanced suffix array.

A run is a stretch of words in which words `period` apart are equal, that no neighbouring word extends and that
is at least `MIN_WORDS` and `MIN_REPEATS` periods long; its period is the smallest one. An LCP interval of depth p holds the suffixes that begin
with one sequence of p words. If two of them start p words apart and lie in different children of the interval, the
sequence stands there twice and the second copy isn't continued: the last square of a run. Each interval looks from the
suffixes of its smaller child for such partners by their places in the suffix array. Rotating the square
to the left as long as the words agree gives the run. Intervals are bounds in arrays; no tree is built.

Null, empty and short texts have no runs. Rows are judged one by one, so rows that repeat an id repeat its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforge.llm.words import joined, pieces, split_words

MIN_WORDS, MIN_REPEATS = 6, 4
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


class SuffixArray:
    """Suffixes of a sequence of codes in order, with the longest common prefix of neighbours.

    `same[t][i]` is equal for positions i that begin with the same 2**t codes; position n stands for the end.
    """

    def __init__(self, codes: np.ndarray) -> None:
        n = len(codes)
        order = np.argsort(codes)
        first = np.append(True, np.diff(codes[order]) != 0)[:n]  # starts of groups of equal prefixes
        rank = np.full(n + 1, -1)
        rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        self.same, parted = [rank], np.zeros(n, dtype=np.int64)
        slots = np.flatnonzero(~(first & np.append(first[1:], True)))
        while len(slots):
            step = 1 << len(self.same) - 1
            key = rank[order[slots]] * (n + 1) + rank[np.minimum(order[slots] + step, n)] + 1
            by_key = np.argsort(key)
            order[slots], key = order[slots][by_key], key[by_key]
            fresh = np.append(True, np.diff(key) != 0)
            parted[slots[fresh & ~first[slots]]] = len(self.same)
            first[slots] |= fresh
            rank = rank.copy()
            rank[order[slots]] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
            self.same.append(rank)
            slots = slots[~(fresh & np.append(fresh[1:], True))]
        self.order, self.place = order, rank
        self.common = self.common_prefixes(parted)

    def common_prefixes(self, parted: np.ndarray) -> np.ndarray:
        """Words that each suffix shares with the one before it; parted: the round that told the two apart."""
        common = np.where(parted > 0, 1 << np.maximum(parted, 1) - 1, 0)
        for t in range(int(parted.max(initial=0)) - 2, -1, -1):
            at = np.flatnonzero(parted > t + 1)
            one, two = self.order[at - 1] + common[at], self.order[at] + common[at]
            n = len(self.order)
            common[at[self.same[t][np.minimum(one, n)] == self.same[t][np.minimum(two, n)]]] += 1 << t
        return common

    def children(self) -> tuple[np.ndarray, ...]:
        """Where neighbours share something, the children of their LCP interval that meet there: depth, first and last place of the left ones, and of the right one."""
        n, at = len(self.order), np.flatnonzero(self.common)
        depth, left, right = self.common[at], at.copy(), at + 1
        least = [self.common]
        while (1 << len(least)) < n and least[-1].any():
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        for t in range(len(least) - 1, -1, -1):
            low = np.maximum(left - (1 << t), 0)
            left = np.where((left > 1 << t) & (least[t][np.minimum(low, len(least[t]) - 1)] >= depth), low, left)
            right = np.where((right + (1 << t) <= n) & (least[t][np.minimum(right, len(least[t]) - 1)] > depth), right + (1 << t), right)
        return depth, left - 1, at - 1, at, right - 1

    def last_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and periods of the squares that their next word does not continue."""
        depth, left, left_end, right, right_end = self.children()
        smaller_left = left_end - left <= right_end - right
        begin = np.where(smaller_left, left, right)
        size = np.where(smaller_left, left_end - left, right_end - right) + 1
        interval = np.repeat(np.arange(len(depth)), size)
        place = np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size) + begin[interval]
        other, other_end = np.where(smaller_left, right, left)[interval], np.where(smaller_left, right_end, left_end)[interval]
        suffix, period, found = self.order[place], depth[interval], []
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(self.order))
            at = self.place[np.where(inside, partner, 0)]
            hit = inside & (at >= other) & (at <= other_end)
            found.append((np.minimum(suffix, partner)[hit], period[hit]))
        return np.concatenate([s for s, _ in found]), np.concatenate([p for _, p in found])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and periods of the runs, by start and period."""
        start, period = self.last_squares()
        end = start + 2 * period
        for t in range(len(self.same) - 1, -1, -1):
            low = start - (1 << t)
            agree = (low >= 0) & (self.same[t][np.maximum(low, 0)] == self.same[t][np.maximum(low, 0) + period])
            start = np.where(agree, low, start)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        start, end, period = start[long], end[long], period[long]
        # The same stretch also has multiples of its period.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
        start, end, period = start[smallest], end[smallest], period[smallest]
        order = np.lexsort((period, start))
        return start[order], (end - start)[order], period[order]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, runs (by start, then period; words count from 0) and collapsed, the text's words joined by a
    space without those that a run holds behind its first period."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            owner = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            # No two texts share a code, so nothing repeats from one text to the next.
            start, length, period = SuffixArray(owner * len(words.distinct) + words.codes).runs()
            repeated = np.zeros(len(owner) + 1, dtype=np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, start + length, -1)
            run = pa.StructArray.from_arrays([start - words.bounds[owner[start]], length, period], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(np.searchsorted(start, words.bounds).astype(np.int32), run)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, joined(words, np.cumsum(repeated)[:-1] == 0)], ["doc_id", "runs", "collapsed"])

    return source.mapInArrow(find, schema)

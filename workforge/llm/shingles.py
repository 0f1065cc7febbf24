"""Hashed word shingles of whole texts, computed on an Arrow column's own bytes.

Words are `[^\\x20\\x09-\\x0D]+` after lower-casing A-Z. A text's shingles are its distinct runs
of `SHINGLE_WORDS` words; a shorter text is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in pieces of about this many bytes, which bounds the arrays beside them.
CHUNK_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
# One random 64-bit value per byte, the same after lower-casing, and an odd base for the rolling word hash.
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = np.random.default_rng(21).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1) modulo 2**64; the longest table asked for is kept."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        table = np.full(max(count, CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        have = _powers[base] = np.multiply.accumulate(table)
    return have[:count]


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES each: first row, their bytes, their offsets."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts' words start and end; no word runs over the end of its text. apart: the bytes between words."""
    inside = ~apart[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """A 64-bit hash of every word."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order (uint64; empty without words)."""
    for _, data, offsets in text_pieces(column):
        starts, ends = word_spans(data, offsets)
        words, bounds = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for k, place in enumerate(_PLACES):
            runs += words[k:k + n] * place
        runs = mix(runs)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(runs[first:last - SHINGLE_WORDS + 1])
            elif last > first:
                short = words[first:last]
                yield mix((short * _PLACES[:len(short)]).sum(keepdims=True) + np.uint64(len(short)))
            else:
                yield words[:0]

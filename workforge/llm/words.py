"""Words `[^\\x20\\x09-\\x0D]+` of whole texts as integer codes, split by Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are worked on together up to about this many bytes of text, which bounds the arrays beside them.
PIECE_BYTES = 1 << 21


class Words(NamedTuple):
    """The words of some texts: `words[bounds[k]:bounds[k + 1]]` are those of text k, `distinct[codes]` equals `words`."""

    words: pa.Array
    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about `size` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def split_words(texts: pa.Array) -> Words:
    """Null texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, owners = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    real = pc.not_equal(words, "")  # white space at the ends of a text leaves empty strings
    words, owners = words.filter(real), owners[real.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    return Words(words, coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.searchsorted(owners, np.arange(len(lists) + 1)))


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words (a boolean per word), joined by one space."""
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.bounds].astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, words.words.filter(pa.array(kept)))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())

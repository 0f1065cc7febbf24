"""Token shards as wavelet matrices, and the corpus written and read in that form.

A wavelet matrix keeps a sequence of 16-bit ids as 16 bit-planes. Each plane orders the sequence by
the bits above it, so counts of set bits (rank) and their inverse (select) find a token by place,
count an id, and list where it occurs, without unpacking the shard. A shard's file content is its
length, the number of zeros in each plane, and the planes packed to bits, compressed as one zstd frame.

The corpus is written in ascending order of document ids: range partitions, each cut into shards
of whole documents that closes once it has `SHARD_TOKENS` ids. Null and empty texts have the end id only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforge.llm.tables import read, stored
from workforge.llm.tokens import WordTable, tokenizer_json

BITS = 16
END_ID = 1
SHARD_TOKENS = 1 << 20
SHARDS = "range_start long, first long, n_tokens long, docs array<long>, counts array<long>, matrix binary"


class WaveletMatrix:
    """ids below 65,536 with access, rank, select and count."""

    def __init__(self, length: int, zeros: list[int], planes: np.ndarray) -> None:
        self.length, self.zeros, self.planes = length, zeros, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        order, zeros, planes = ids.astype(np.uint16), [], []
        for level in reversed(range(BITS)):
            bits = (order >> np.uint16(level) & np.uint16(1)).astype(bool)
            planes.append(np.packbits(bits))
            low = order[~bits]
            zeros.append(len(low))
            order = np.concatenate([low, order[bits]])
        return cls(len(ids), zeros, np.array(planes))

    def to_bytes(self) -> bytes:
        head = np.array([self.length, *self.zeros], dtype="<i8").tobytes()
        return zstandard.ZstdCompressor(level=1).compress(head + self.planes.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        data = zstandard.ZstdDecompressor().decompress(data)
        length, *zeros = np.frombuffer(data, dtype="<i8", count=BITS + 1).tolist()
        return cls(length, zeros, np.frombuffer(data, dtype=np.uint8, offset=8 * (BITS + 1)).reshape(BITS, -1))

    def bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.length).astype(bool)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        order = np.zeros(self.length, dtype=np.uint16)
        for plane in reversed(range(BITS)):
            bits, above = self.bits(plane), np.empty_like(order)
            above[~bits] = order[:self.zeros[plane]]
            above[bits] = order[self.zeros[plane]:] | np.uint16(1 << (BITS - 1 - plane))
            order = above
        return order

    @cached_property
    def ones_before(self) -> np.ndarray:
        """Set bits before each byte of each plane."""
        return np.cumsum(np.pad(np.bitwise_count(self.planes), ((0, 0), (1, 0))), axis=1, dtype=np.int64)

    def ones(self, plane: int, place: int) -> int:
        """Set bits among the first `place` bits of a plane."""
        byte, rest = divmod(place, 8)
        part = (int(self.planes[plane, byte]) >> (8 - rest)).bit_count() if rest else 0
        return int(self.ones_before[plane, byte]) + part

    def access(self, place: int) -> int:
        value = 0
        for plane in range(BITS):
            bit = self.planes[plane, place // 8] >> (7 - place % 8) & 1
            place = self.zeros[plane] + self.ones(plane, place) if bit else place - self.ones(plane, place)
            value = 2 * value + int(bit)
        return value

    def span(self, value: int, place: int) -> tuple[int, int]:
        """Where the occurrences of an id before `place` lie below the lowest plane."""
        first, last = 0, place
        for plane in range(BITS):
            a, b = self.ones(plane, first), self.ones(plane, last)
            high = value >> (BITS - 1 - plane) & 1
            first, last = (self.zeros[plane] + a, self.zeros[plane] + b) if high else (first - a, last - b)
        return first, last

    def rank(self, value: int, place: int) -> int:
        """Occurrences of an id among the first `place` tokens."""
        first, last = self.span(value, place)
        return last - first

    def count(self, value: int) -> int:
        return self.rank(value, self.length)

    def select(self, value: int, k: int) -> int:
        """The place of an id's k-th occurrence, from 0."""
        first, last = self.span(value, self.length)
        if not 0 <= k < last - first:
            raise IndexError(f"id {value} occurs {last - first} times")
        place = first + k
        for plane in reversed(range(BITS)):
            if value >> (BITS - 1 - plane) & 1:
                place = self.find(plane, place - self.zeros[plane], True)
            else:
                place = self.find(plane, place, False)
        return place

    def find(self, plane: int, k: int, bit: bool) -> int:
        """The place of a plane's k-th set (or unset) bit, from 0."""
        before = self.ones_before[plane]
        if not bit:
            before = 8 * np.arange(len(before)) - before
        byte = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[plane, byte:byte + 1]) == bit
        return 8 * byte + int(np.flatnonzero(bits)[k - int(before[byte])])


def write_shards(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """The texts' ids, each text closed by END_ID, as stored shards in ascending order of integer ids.

    Per shard: range_start (first id of its partition), first (tokens before it in the partition), n_tokens,
    the ids of its documents with their token counts, and the matrix. Rows without an id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTable(definition))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, first, size, start = [], [], 0, 0, None
        for batch in batches:
            keys = iter(batch.column("doc_id").to_pylist())
            for text_ids in shared.value.encode(batch.column("text")):
                names.append(next(keys))
                ids.append(np.append(text_ids, np.uint32(END_ID)).astype(np.uint16))
                size += len(ids[-1])
                start = names[0] if not first else start
                if size >= shard_tokens:
                    yield shard(start, first, names, ids)
                    names, ids, first, size = [], [], first + size, 0
        if ids:
            yield shard(start, first, names, ids)

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(shards, SHARDS), "token-shards")


def shard(start: int | None, first: int, docs: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    """One row of SHARDS."""
    counts = [len(x) for x in ids]
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array([start], pa.int64()), pa.array([first], pa.int64()), pa.array([sum(counts)], pa.int64()), pa.array([docs], longs),
         pa.array([counts], longs), pa.array([WaveletMatrix.build(np.concatenate(ids)).to_bytes()], pa.binary())],
        names=["range_start", "first", "n_tokens", "docs", "counts", "matrix"])


def read_documents(shards: DataFrame) -> DataFrame:
    """Per document, from its shard: doc_id, start (tokens of all documents before it) and ids (32-bit, little-endian)."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["matrix"]).ids().astype("<u4")
                ends = np.cumsum(row["counts"])
                yield pa.RecordBatch.from_pydict({
                    "range_start": pa.array([row["range_start"]] * len(ends), pa.int64()), "doc_id": pa.array(row["docs"], pa.int64()),
                    "place": row["first"] + ends - row["counts"],
                    "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())})

    # One row for each partition that wrote shards.
    before = Window.orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (shards.groupBy("range_start").agg(F.sum("n_tokens").alias("n_tokens"))
              .select(F.col("range_start").alias("range"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")))
    texts = shards.mapInArrow(parts, "range_start long, doc_id long, place long, ids binary")
    return (texts.join(ranges, F.col("range_start").eqNullSafe(F.col("range")))
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids"))


def token_shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as read back from the shards: place, number and checksum."""
    shards = write_shards(read(spark, folder, "documents"), tokenizer_json())
    return read_documents(shards).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                         F.crc32("ids").alias("ids_crc32"))

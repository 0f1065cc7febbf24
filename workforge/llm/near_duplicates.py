"""Near duplicates by an exact Jaccard join of word shingles.

A document's set holds its distinct runs of five words. Two documents link when their sets share at
least 75 hundredths of their union; linked documents form components. All links are found:

1. Equal sets become one class, which its smallest id represents.
2. The incidence matrix of documents by shingles is cut into blocks of shingles. Each block finds the
   shingles that occur in more than one document. Only a document with 75 hundredths of its set among
   them can link at all, and only they count towards an overlap.
3. Shingles are ordered from rare to frequent; those that a sample shows to be very frequent come last. Linked documents
   share one among the first few, so documents connected by those form families, and no link leaves a family.
4. Families are cut into blocks of documents. The product of two blocks' incidence rows gives the
   overlaps; pairs below the bound that follows from their sizes are dropped. Members of a component are not
   compared again: a large family first meets its own first block, then only parts not yet connected.

Texts without words are in no set and link with nothing. Rows without an id have no component.
Rows that repeat an id are one document, and should repeat its text too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.components import components
from workforge.llm.shingles import mix, shingle_sets
from workforge.llm.tables import read, stored

PERCENT = 75
# Entries of one shingle block, documents hashed together, and documents in one block of a family.
BLOCK_ENTRIES, BATCH, FAMILY_BLOCK = 2_000_000, 2000, 256
ENTRIES = "block int, known boolean, docs binary, counts binary, shingles binary, seen binary"
SHARED = "part int, docs binary, counts binary, shingles binary"
# Shingles in the sample that finds very frequent ones, and how many of these are put last. Both only affect the cost.
SAMPLE_ENTRIES, FREQUENT = 2_000_000, 200_000
# Parts over which the rows of one large family are dealt when they meet its size.
SALTS = 32
RARE = "block int, docs binary, counts binary, bars binary, shingles binary"
RANKED = "part int, block int, docs binary, counts binary, bars binary, shingles binary, ranks binary"
# A shingle is known by its block and this many bytes of its hash; a block is small enough for them.
HASH_BYTES = 5


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(k, BATCH) for b in batches for k in range(0, len(b), BATCH))


def narrow(values: np.ndarray) -> bytes:
    """Integers in as few bytes each as their range needs."""
    if not len(values):
        return b""
    values = values.astype(np.int64)
    offsets = (values - values.min()).view(np.uint64)
    width = next(w for w in (1, 2, 4, 8) if not int(offsets.max()) >> 8 * w)
    return bytes([width]) + values.min().tobytes() + offsets.astype(f"<u{width}").tobytes()


def widened(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype=np.int64)
    return np.frombuffer(data, f"<u{data[0]}", offset=9).astype(np.uint64).view(np.int64) + np.frombuffer(data, np.int64, 1, 1)


def narrow_ids(ids: np.ndarray) -> bytes:
    """Ids by their distances. A document comes up in every block, so with many blocks its id would outweigh its shingles."""
    return ids[:1].astype(np.int64).tobytes() + narrow(np.diff(ids))


def widened_ids(data: bytes) -> np.ndarray:
    return np.cumsum(np.append(np.frombuffer(data[:8], dtype=np.int64), widened(data[8:])))


def set_keys(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the set and spread, a number that deals out documents evenly."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            found = [(len(s), blake2b(s.tobytes(), digest_size=16).digest()) for s in shingle_sets(batch.column("text"))]
            sizes, digests = zip(*found, strict=True)
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                                              "spread": spread(ids.fill_null(0).to_numpy(zero_copy_only=False))})

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(keys, "doc_id long, n_shingles long, digest binary, spread long"))


def spread(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(33)).astype(np.int64)


def incidence(docs: DataFrame, blocks: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The incidence matrix in blocks of shingles.

    What a batch of documents has more than once is known to be shared: it goes on at once, and its block only
    gets to see it, so that a very frequent shingle comes to its block once from each batch.
    """
    def row(block: int, ids: np.ndarray, docs: np.ndarray, shingles: np.ndarray, seen: np.ndarray | None = None) -> pa.RecordBatch:
        rows, counts = np.unique(docs, return_counts=True)
        known = seen is None
        return pa.RecordBatch.from_pylist([{
            "block": block, "known": known, "docs": narrow_ids(ids[rows]), "counts": narrow(counts), "shingles": shingles.tobytes() if known else packed(shingles),
            "seen": None if known else packed(seen)}], schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches_of(batches)):
            sets = [*shingle_sets(batch.column("text"))]
            ids, hashes = batch.column("doc_id").to_numpy(zero_copy_only=False), np.concatenate(sets)
            owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            place = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            shingles = place << 8 * HASH_BYTES | (hashes & np.uint64((1 << 8 * HASH_BYTES) - 1)).astype(np.int64)
            order = np.argsort(shingles, kind="stable")
            same = np.diff(shingles[order], prepend=-1, append=-1) == 0
            repeated = np.zeros(len(order), dtype=bool)
            repeated[order] = same[:-1] | same[1:]
            yield row(number % blocks, ids, owners[repeated], shingles[repeated])
            seen, fresh = np.unique(shingles[repeated]), np.flatnonzero(~repeated)
            fresh = fresh[np.argsort(place[fresh], kind="stable")]
            edges = np.arange(blocks + 1)
            bounds, seen_bounds = np.searchsorted(place[fresh], edges), np.searchsorted(seen, edges << 8 * HASH_BYTES)
            for k in range(blocks):
                part = fresh[bounds[k]:bounds[k + 1]]
                yield row(k, ids, owners[part], shingles[part], seen[seen_bounds[k]:seen_bounds[k + 1]])

    schema = pa.schema([("block", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("counts", pa.binary()),
                        ("shingles", pa.binary()), ("seen", pa.binary())])
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .where("doc_id IS NOT NULL").mapInArrow(cut, ENTRIES))


def packed(shingles: np.ndarray) -> bytes:
    """Their hash bytes only, the block being known."""
    return shingles.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked(data: bytes, block: int) -> np.ndarray:
    wide = np.zeros((len(data) // HASH_BYTES, 8), dtype=np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<i8").ravel() | block << 8 * HASH_BYTES


def shared_entries(block: pa.Table, parts: int) -> pa.Table:
    """Of one block, each document's shingles that occur in another document too, dealt out by document."""
    rows = block.to_pylist()
    own = [np.frombuffer(r["shingles"], dtype=np.int64) if r["known"] else unpacked(r["shingles"], r["block"]) for r in rows]
    every = np.sort(np.concatenate([x for r, s in zip(rows, own, strict=True) if not r["known"] for x in (s, unpacked(r["seen"], r["block"]))] or [own[0][:0]]))
    repeated = np.unique(every[1:][np.diff(every) == 0])
    docs, shingles = [own[0][:0]], [own[0][:0]]
    for r, mine in zip(rows, own, strict=True):
        keep = np.full(len(mine), r["known"])
        if len(repeated) and not r["known"]:
            keep = repeated[np.minimum(np.searchsorted(repeated, mine), len(repeated) - 1)] == mine
        docs.append(np.repeat(widened_ids(r["docs"]), widened(r["counts"]))[keep])
        shingles.append(mine[keep])
    docs, shingles = np.concatenate(docs), np.concatenate(shingles)
    part = spread(docs) % parts
    order = np.lexsort((docs, part))
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    found = []
    for k in np.flatnonzero(np.diff(bounds)):
        chosen = order[bounds[k]:bounds[k + 1]]
        ids, counts = np.unique(docs[chosen], return_counts=True)
        found.append({"part": k, "docs": narrow_ids(ids), "counts": narrow(counts), "shingles": shingles[chosen].tobytes()})
    return pa.Table.from_pylist(found, pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("shingles", pa.binary())]))


def by_document(part: pa.Table, classes: pa.Table) -> pa.Table:
    """Of one part, the representatives that have enough shared shingles to link, with these; rows that repeat an id add none."""
    rows = part.to_pylist()
    docs = np.concatenate([np.repeat(widened_ids(r["docs"]), widened(r["counts"])) for r in rows] or [np.zeros(0, dtype=np.int64)])
    shingles = np.concatenate([np.frombuffer(r["shingles"], dtype=np.int64) for r in rows] or [docs])
    classes = classes.sort_by("doc_id")
    known, sizes = classes["doc_id"].to_numpy(), classes["n_shingles"].to_numpy()
    mine = np.isin(docs, known)
    docs, shingles = docs[mine], shingles[mine]
    order = np.lexsort((shingles, docs))
    docs, shingles = docs[order], shingles[order]
    fresh = np.append(True, (np.diff(docs) != 0) | (np.diff(shingles) != 0))[:len(docs)]
    docs, shingles = docs[fresh], shingles[fresh]
    ids, counts = np.unique(docs, return_counts=True)
    size = sizes[np.searchsorted(known, ids)]
    enough = 100 * counts >= PERCENT * size
    bounds = np.append(0, np.cumsum(counts[enough]))
    return pa.table({"doc_id": ids[enough], "n_shingles": size[enough],
                     "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles[np.repeat(enough, counts)]))})


def candidates(docs: DataFrame, classes: DataFrame, entries: int) -> DataFrame:
    """Representatives that may link: doc_id, n_shingles and their shared shingles."""
    blocks = max(1, -(-entries // BLOCK_ENTRIES))
    shared = incidence(docs, blocks).groupBy("block").applyInArrow(lambda block: shared_entries(block, blocks), SHARED)
    classes = classes.where("doc_id IS NOT NULL").select((F.col("spread") % blocks).cast("int").alias("part"), "doc_id", "n_shingles")
    return shared.groupBy("part").cogroup(classes.groupBy("part")).applyInArrow(by_document, "doc_id long, n_shingles long, shingles array<long>")


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles in a sample of about SAMPLE_ENTRIES, at most FREQUENT of them, rare ones first."""
    entries = docs.agg(F.sum(F.size("shingles"))).first()[0] or 0
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + entries // SAMPLE_ENTRIES)) == 0)
    counts = sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 2")
    return np.array([r.shingle for r in counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).collect()][::-1], dtype=np.int64)


def rare_and_frequent(docs: DataFrame, frequent: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Rare shingles in blocks, and the very frequent ones that are still among a document's first few (doc_id, shingle).

    A document's bar is the least number of its rare shingles that a linked document must share.
    """
    by_value = np.argsort(frequent)

    def parted(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        lists = batch.column("shingles")
        shingles, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        place = np.zeros(len(shingles), dtype=np.int64)
        if len(frequent):
            at = by_value[np.minimum(np.searchsorted(frequent, shingles, sorter=by_value), len(frequent) - 1)]
            place = np.where(frequent[at] == shingles, at + 1, 0)
        needed = -(-PERCENT * batch.column("n_shingles").to_numpy() // 100)
        return batch.column("doc_id").to_numpy(), shingles, owner, place, needed - np.bincount(owner[place > 0], minlength=len(batch))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            ids, shingles, owner, place, bars = parted(batch)
            order = np.flatnonzero(place == 0)
            order = order[np.argsort(shingles[order] >> 8 * HASH_BYTES, kind="stable")]
            blocks, starts = np.unique(shingles[order] >> 8 * HASH_BYTES, return_index=True)
            found = []
            for block, mine in zip(blocks.tolist(), np.split(order, starts[1:]), strict=False):
                rows, counts = np.unique(owner[mine], return_counts=True)
                found.append({"block": block, "docs": narrow_ids(ids[rows]), "counts": narrow(counts), "bars": narrow(bars[rows]), "shingles": packed(shingles[mine])})
            yield pa.RecordBatch.from_pylist(found, schema)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            ids, shingles, owner, place, bars = parted(batch)
            order = np.flatnonzero(place)
            order = order[np.lexsort((place[order], owner[order]))]
            counts = np.bincount(owner[order], minlength=len(batch))
            chosen = order[np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) <= -bars[owner[order]]]
            yield pa.RecordBatch.from_pydict({"doc_id": ids[owner[chosen]], "shingle": shingles[chosen]})

    schema = pa.schema([("block", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("bars", pa.binary()), ("shingles", pa.binary())])
    return docs.mapInArrow(rare, RARE), docs.mapInArrow(common, "doc_id long, shingle long")


def ranked(block: pa.Table, parts: int) -> pa.Table:
    """Of one block, the shingles of more than one document with the number of these (255 at most), dealt out by document."""
    rows = block.to_pylist()
    number = rows[0]["block"]
    counts = np.concatenate([widened(r["counts"]) for r in rows])
    docs = np.repeat(np.concatenate([widened_ids(r["docs"]) for r in rows]), counts)
    bars = np.repeat(np.concatenate([widened(r["bars"]) for r in rows]), counts)
    shingles = np.concatenate([unpacked(r["shingles"], number) for r in rows])
    _, which, times = np.unique(shingles, return_inverse=True, return_counts=True)
    ranks, part = np.minimum(times[which], 255).astype(np.uint8), spread(docs) % parts
    order = np.lexsort((docs, part))
    order = order[ranks[order] > 1]
    bounds, found = np.searchsorted(part[order], np.arange(parts + 1)), []
    for k in np.flatnonzero(np.diff(bounds)):
        mine = order[bounds[k]:bounds[k + 1]]
        ids, first, sizes = np.unique(docs[mine], return_index=True, return_counts=True)
        found.append({"part": k, "block": number, "docs": narrow_ids(ids), "counts": narrow(sizes), "bars": narrow(bars[mine][first]),
                      "shingles": packed(shingles[mine]), "ranks": ranks[mine].tobytes()})
    return pa.Table.from_pylist(found, pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("bars", pa.binary()),
        ("shingles", pa.binary()), ("ranks", pa.binary())]))


def rarest(part: pa.Table) -> pa.Table:
    """The first few shingles of one part's documents: as many as leave fewer than the bar."""
    rows = part.to_pylist()
    counts = np.concatenate([widened(r["counts"]) for r in rows])
    docs = np.repeat(np.concatenate([widened_ids(r["docs"]) for r in rows]), counts)
    bars = np.repeat(np.concatenate([widened(r["bars"]) for r in rows]), counts)
    shingles = np.concatenate([unpacked(r["shingles"], r["block"]) for r in rows])
    order = np.lexsort((shingles, np.concatenate([np.frombuffer(r["ranks"], dtype=np.uint8) for r in rows]), docs))
    _, starts, sizes = np.unique(docs[order], return_index=True, return_counts=True)
    chosen = order[np.arange(len(order)) - np.repeat(starts, sizes) <= np.repeat(sizes, sizes) - bars[order]]
    return pa.table({"doc_id": docs[chosen], "shingle": shingles[chosen]})


def families(docs: DataFrame) -> DataFrame:
    """doc_id and family of the candidates that share one of their first shingles with another."""
    rare, common = rare_and_frequent(docs, frequent_shingles(docs))
    parts = 1 + (docs.agg(F.sum(F.size("shingles"))).first()[0] or 0) // BLOCK_ENTRIES
    entry = (rare.groupBy("block").applyInArrow(lambda block: ranked(block, parts), RANKED)
             .groupBy("part").applyInArrow(rarest, "doc_id long, shingle long").union(common))
    entry = stored(entry, "first-shingles")
    leader = entry.groupBy("shingle").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return components(entry.join(leader, "shingle").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()) \
        .select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def links(group: pa.Table) -> pa.Table:
    """Links that connect the documents of one group as far as they link; those of one component are not compared."""
    group = group.sort_by("doc_id")
    ids, sizes = group["doc_id"].to_numpy(), group["n_shingles"].to_numpy()
    lists = group["shingles"].combine_chunks()
    counts = lists.value_lengths().to_numpy()
    shingles, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(counts) - counts
    component, found = group["component"].to_numpy().copy(), []
    row = np.zeros(len(shingles), dtype=np.int32)
    for k in range(len(ids)):
        if (component == component[k]).all():
            continue
        own = columns[starts[k]:starts[k] + counts[k]]
        row[own] = 1
        overlap = np.add.reduceat(row[columns], starts)
        row[own] = 0
        linked = 100 * overlap >= PERCENT * (sizes[k] + sizes - overlap)
        for other in np.unique(component[linked & (component != component[k])]):
            found.append((ids[k], ids[np.flatnonzero(linked & (component == other))[0]]))
            component[component == other] = component[k]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of documents with one row per group; a large group's documents are dealt over SALTS parts."""
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(groups, [*keys, "salt"], "left").drop("salt")


def family_links(candidate: DataFrame, family: DataFrame) -> DataFrame:
    """Links (a, b) that connect all components among the candidates of each family (doc_id, family).

    Blocks are laid out on ids alone; shingles join them once, on their way to be compared.
    """
    sizes = family.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    member = with_groups(family, sizes, ["family"]).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    member = stored(member.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "family-members")
    # Every block meets the family's first block.
    group = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    found = stored(candidate.join(member.withColumn("component", F.col("doc_id")), "doc_id").withColumn("group", F.explode(group))
                   .groupBy("family", "group").applyInArrow(links, "a long, b long"), "links")
    large = member.where("blocks > 1").select("doc_id", "family")
    if large.isEmpty():
        return found
    # What is left: pairs of blocks that are not both within one large component. Small components share blocks.
    component = components(found)
    member = (large.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    size = member.groupBy("family", "component").agg(F.count("*").alias("n"))
    small = size.where(F.col("n") < FAMILY_BLOCK).groupBy("family").agg(F.ceil(F.sum("n") / FAMILY_BLOCK).alias("rest"))
    whole = size.where(F.col("n") >= FAMILY_BLOCK).select("family", "component", F.col("component").alias("whole"), F.ceil(F.col("n") / FAMILY_BLOCK).alias("own"))
    member = with_groups(with_groups(member, whole, ["family", "component"]), small, ["family"])
    member = stored(member.select("doc_id", "family", "component", "whole", F.xxhash64(
        F.coalesce("whole", F.lit(-1)), F.pmod(F.xxhash64("doc_id"), F.coalesce("own", "rest"))).alias("block")), "family-blocks")
    block = member.select("family", "block", "whole").distinct()
    other = block.select("family", F.col("block").alias("other"), F.col("whole").alias("other_whole"))
    pair = block.join(other, "family").where("block <= other AND NOT coalesce(whole = other_whole, false)")
    sides = pair.select("family", "block", "block", "other").toDF("family", "block", "one", "two") \
        .union(pair.where("block < other").select("family", "other", "block", "other"))
    return found.union(candidate.join(member.join(sides, ["family", "block"]), "doc_id")
                       .groupBy("family", "one", "two").applyInArrow(links, "a long, b long"))


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest id that links reach."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    keys = stored(set_keys(docs), "shingle-sets")
    classes = stored(keys.where("n_shingles > 0").groupBy("digest", "n_shingles")
                     .agg(F.min_by("spread", "doc_id").alias("spread"), F.min("doc_id").alias("doc_id")), "shingle-classes")
    candidate = stored(candidates(docs, classes, keys.agg(F.sum("n_shingles")).first()[0] or 0), "candidates")
    found = components(family_links(candidate, families(candidate))).select(F.col("node").alias("doc_id"), F.col("component"))
    classes = (classes.join(found, "doc_id", "left")
               .select("digest", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    return (keys.join(classes, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their component; rows without an id stay."""
    gone = near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return near_duplicate_components(read(spark, folder, "documents"))

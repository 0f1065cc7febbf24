"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, from both ends, and gives every byte the
probability of each language; their mean over the whole text is the document's. It is trained
here, in numpy, by backpropagation through time, on a bounded sample of labelled windows of every language.

Texts that are null or have no letter are `und` with score 0, as is every text where there is
nothing to learn from. Rows with a null or empty language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforge.llm.shingles import text_pieces
from workforge.llm.tables import read

UNDETERMINED = "und"
HIDDEN = 8
WINDOW = 64
# Training takes one window of each of at most this many documents per language, in shuffled batches.
# Up to 1000, Spark cuts each partition down to its first rows per language before the shuffle.
SAMPLE, BATCH, EPOCHS, RATE = 1000, 200, 6, 0.02
# Windows that pass through the network together; their states stay in the processor's cache.
LANES = 4096


def gates(states: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One step of the unit: new states, both gates side by side, the candidate and its recurrent part."""
    h = states.shape[1]
    own = states @ recurrent
    both = inputs[:, :2 * h] + own[:, :2 * h]
    both *= np.float32(0.5)
    np.tanh(both, out=both)
    both *= np.float32(0.5)
    both += np.float32(0.5)
    candidate = both[:, h:] * own[:, 2 * h:]
    candidate += inputs[:, 2 * h:]
    np.tanh(candidate, out=candidate)
    new = states - candidate
    new *= both[:, :h]
    new += candidate
    return new, both, candidate, own[:, 2 * h:]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(np.clip(logits, -40, 40))
    return e / (e @ np.ones((e.shape[-1], 1), dtype=e.dtype))


@dataclass
class ByteNetwork:
    """weights: for each direction the inputs by byte (256, 3H), recurrent (H, 3H) and output (H, K); then the output's bias."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, random: np.random.Generator) -> ByteNetwork:
        shapes = [(256, 3 * hidden), (hidden, 3 * hidden), (hidden, len(languages))] * 2
        weights = [random.normal(0, 0.3, s).astype(np.float32) for s in shapes]
        return cls(languages, [*weights, np.zeros(len(languages), dtype=np.float32)])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(steps, lanes, languages) of byte windows (steps, lanes)."""
        logits = np.tile(self.weights[6], (*windows.shape, 1))
        for way, steps in ((0, range(len(windows))), (3, reversed(range(len(windows))))):
            inputs, recurrent, output = self.weights[way:way + 3]
            states = np.zeros((windows.shape[1], len(recurrent)), dtype=np.float32)
            for t in steps:
                states = gates(states, inputs[windows[t]], recurrent)[0]
                logits[t] += states @ output
        return softmax(logits)

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy, by backpropagation through time. wanted: language of each lane."""
        passes, logits = [], np.tile(self.weights[6], (*windows.shape, 1))
        for way, order in ((0, [*range(len(windows))]), (3, [*reversed(range(len(windows)))])):
            inputs, recurrent, output = self.weights[way:way + 3]
            states, kept = np.zeros((windows.shape[1], len(recurrent)), dtype=np.float32), []
            for t in order:
                new, *rest = gates(states, inputs[windows[t]], recurrent)
                kept.append((t, states, new, *rest))
                logits[t] += new @ output
                states = new
            passes.append(kept)
        errors = softmax(logits)
        errors[:, np.arange(len(wanted)), wanted] -= 1
        errors /= windows.size
        found = []
        for way, kept in zip((0, 3), passes, strict=True):
            _, recurrent, output = self.weights[way:way + 3]
            h = len(recurrent)
            d_recurrent, d_output = np.zeros_like(recurrent), np.zeros_like(output)
            d_inputs, d_state = np.zeros((*windows.shape, 3 * h), dtype=np.float32), 0.0
            for t, before, new, both, candidate, own in reversed(kept):
                update, reset = both[:, :h], both[:, h:]
                d_output += new.T @ errors[t]
                d_new = errors[t] @ output.T + d_state
                d_candidate = d_new * (1 - update) * (1 - candidate**2)
                d_both = np.concatenate([d_new * (before - candidate), d_candidate * own], axis=1) * both * (1 - both)
                d_own = np.concatenate([d_both, d_candidate * reset], axis=1)
                d_inputs[t] = np.concatenate([d_both, d_candidate], axis=1)
                d_recurrent += before.T @ d_own
                d_state = d_new * update + d_own @ recurrent.T
            flat = d_inputs.reshape(-1, 3 * h)
            by_byte = np.stack([np.bincount(windows.ravel(), weights=c, minlength=256) for c in flat.T], axis=1)
            found += [by_byte, d_recurrent, d_output]
        return [*found, errors.sum(axis=(0, 1))]


def train(windows: np.ndarray, labels: list[str], hidden: int = HIDDEN, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """A network fitted to byte windows (rows) by Adam; rare languages weigh as much as frequent ones."""
    random = np.random.default_rng(seed)
    languages, wanted, counts = np.unique(labels, return_inverse=True, return_counts=True)
    network = ByteNetwork.fresh(languages.tolist(), hidden, random)
    chances = (1 / counts)[wanted] / len(counts)
    first, second = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    steps = max(1, epochs * len(wanted) // BATCH)
    for step in range(1, steps + 1):
        chosen = random.choice(len(wanted), BATCH, p=chances)
        for k, d in enumerate(network.gradients(windows[chosen].T, wanted[chosen])):
            first[k] += 0.1 * (d - first[k])
            second[k] += 0.01 * (d**2 - second[k])
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            network.weights[k] -= (RATE * (1 - step / (steps + 1)) * move).astype(np.float32)
    return network


def held_out(id_column: str | Column) -> Column:
    """Rows that never train: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """A network trained on one window of each of at most `sample` documents of every language, chosen by a hash of id and text."""
    order = F.xxhash64("doc_id", "text")
    place = F.pmod(F.shiftright(order, 20), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = (docs.where(~held_out("doc_id") & F.col("text").rlike("\\p{L}") & (F.col("lang") != ""))
            .select(order.alias("place"), "lang", F.substring("text", place, F.lit(WINDOW)).alias("text"))
            .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))).where(F.col("n") <= sample)
            .orderBy("place", "lang").collect())
    if not rows:
        return None
    windows = np.zeros((len(rows), WINDOW), dtype=np.uint8)
    for k, row in enumerate(rows):
        data = row.text.encode()[:WINDOW]
        windows[k, :len(data)] = np.frombuffer(data, dtype=np.uint8)
    return train(windows, [r.lang for r in rows])


def pooled(network: ByteNetwork, column: pa.Array) -> Iterator[np.ndarray]:
    """For runs of whole texts: each text's mean probability of each language over all its bytes."""
    for _, data, offsets in text_pieces(column):
        lengths = np.diff(offsets)
        counts = -(-lengths // WINDOW)
        text = np.repeat(np.arange(len(lengths)), counts)
        starts = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
        padded = np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)])
        sums = np.zeros((len(lengths), len(network.languages)))
        for k in range(0, len(text), LANES):
            places = starts[k:k + LANES] + np.arange(WINDOW)[:, None]
            inside = places < offsets[text[k:k + LANES] + 1]
            found = network.probabilities(np.where(inside, padded[places], 0)) * inside[:, :, None]
            np.add.at(sums, text[k:k + LANES], found.sum(axis=0))
        yield sums / np.maximum(lengths, 1)[:, None]


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The rows with lang_pred and score (its mean probability) added; input columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros((0, len(network.languages))), *pooled(network, batch.column("text"))])
            best = scores.argmax(axis=1)
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in batch.column("text").to_pylist()], dtype=bool)
            added = [pa.array(np.where(known, np.array(network.languages, dtype=object)[best], UNDETERMINED), pa.string()),
                     pa.array(np.where(known, np.clip(scores.max(axis=1), 0, 1), 0.0))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *(f.name for f in fields)])

    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, *fields]))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; the held-out quarter shows the network's accuracy."""
    docs = read(spark, folder, "documents")
    found = predict(docs.select("doc_id", "text"), fit(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

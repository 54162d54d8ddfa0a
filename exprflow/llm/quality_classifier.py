"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector with a few entries of plus or minus
one. Its word vector is the sum of the index vectors of its neighbours over the
whole corpus, so words used alike get like vectors; no matrix is factorised.
A document is the mean and the mean square of its words' vectors, with the
share of words that repeat the one before. A two-layer network learns the
labels from them, and one temperature, fitted on labelled rows that the network
has not seen, makes its outputs probabilities.

Words are runs of letters, digits or signs, case kept, and share ``SLOTS``
vectors by hash, which bounds the model at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.llm.text_arrays import SUMMED_BYTES, TOKEN_KINDS, Words, slices, words

SLOTS, WIDTH, ENTRIES = 1 << 14, 64, 2
BLOCKS = 64
#: Most labelled rows the network is fitted on: those with the smallest hashes of their ids.
LABELLED_ROWS = 20_000
HIDDEN, EPOCHS, STEP, DECAY = 32, 40, 0.004, 1e-4
ROWS_AT_ONCE = 128


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    found = words(texts, lower=False, kinds=TOKEN_KINDS)
    return found, (found.hash % np.uint64(SLOTS)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each slot's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (SLOTS, ENTRIES)), rng.choice([-1.0, 1.0], (SLOTS, ENTRIES))


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' index vectors of each slot, over all texts of a task, in blocks of slots."""
    places, signs = _index_vectors()
    total = np.zeros(SLOTS * WIDTH)
    for batch in (part for whole in batches for part in slices(whole, limit=SUMMED_BYTES)):
        found, slot = _tokens(batch.column("text"))
        inside = np.ones(max(0, len(slot) - 1), dtype=bool)
        ends = found.first[1:-1] - 1
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
        left, right = slot[:-1][inside], slot[1:][inside]
        for one, other in ((left, right), (right, left)):
            for k in range(ENTRIES):
                total += np.bincount(one * WIDTH + places[other, k], signs[other, k], len(total))
    rows = total.astype(np.int32).reshape(BLOCKS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                                     names=["block", "sums"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
            totals[block] = totals.get(block, 0.0) + np.frombuffer(sums.as_buffer(), dtype=np.int32).astype(np.float64)
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                                         names=["block", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vector of each slot, from the contexts of all words of ``texts(text)``."""
    blocks = (texts.select("text").mapInArrow(_add_contexts, "block int, sums binary")
              .repartition("block").mapInArrow(_add_blocks, "block int, sums binary").collect())
    vectors = np.zeros((BLOCKS, SLOTS // BLOCKS * WIDTH))
    for r in blocks:
        vectors[r["block"]] += np.frombuffer(r["sums"])
    vectors = vectors.reshape(SLOTS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and mean square of the word vectors of each text, and the share of words that repeat the one before.

    A text without words has zeros.
    """
    found, slot = _tokens(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    uses = np.bincount(text * SLOTS + slot, minlength=len(texts) * SLOTS).reshape(len(texts), SLOTS).astype(np.float32)
    again = np.bincount(text[1:][(found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
    sums = np.column_stack([uses @ vectors, uses @ (vectors * vectors), again])
    return (sums / np.maximum(np.diff(found.first), 1)[:, None]).astype(np.float32)


def _parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Few texts at a time, since ``pool`` counts the uses of every slot in each."""
    for batch in (part for whole in batches for part in slices(whole, text)):
        yield from (batch.slice(begin, ROWS_AT_ONCE) for begin in range(0, batch.num_rows, ROWS_AT_ONCE))


def _pooled(vectors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in pool(batch.column("text"), vectors)], pa.binary())],
                                             names=["label", "pooled"])
    return run


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, label: np.ndarray) -> Network:
    """Fit on four fifths of the rows by Adam, then the temperature on the rest."""
    rng = np.random.default_rng(3)
    x, label = x.astype(np.float64), label.astype(np.float64)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)])
    apart = rng.random(len(x)) < 0.2
    train = np.flatnonzero(~apart) if (~apart).any() else np.arange(len(x))
    first, second, turn = [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            turn += 1
            inner = (x[rows] - net.centre) / net.scale
            w1, b1, w2, b2 = net.weights
            hidden = np.maximum(inner @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - label[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            for k, slope in enumerate((inner.T @ back + DECAY * w1, back.sum(axis=0), hidden.T @ error + DECAY * w2, error.sum(keepdims=True))):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope * slope
                net.weights[k] = net.weights[k] - STEP * (first[k] / (1 - 0.9 ** turn)) / (np.sqrt(second[k] / (1 - 0.999 ** turn)) + 1e-8)
    if apart.any():
        raw, signs = net.raw(x[apart]), 2 * label[apart] - 1
        choices = np.geomspace(0.25, 16, 97)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -signs * raw / t).mean() for t in choices])])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``, where label 1 is good and 0 bad.

    Word vectors come from all texts; the network from at most ``LABELLED_ROWS``
    labelled ones. Null labels are left out. Without labelled texts every score is 0.5.
    """
    vectors = word_vectors(docs)
    chosen = (labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_pooled(vectors), "label double, pooled binary").collect())
    if not rows:
        return QualityModel(vectors, None)
    rows.sort(key=lambda r: (r["pooled"], r["label"]))
    return QualityModel(vectors, fit_network(np.array([np.frombuffer(r["pooled"], dtype=np.float32) for r in rows]), np.array([r["label"] for r in rows])))


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add the probability, 0 to 1, that a text is good; it replaces a column of that name.

    Null and empty texts are scored as texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, text):
            value = (model.network.probability(pool(batch.column(text), model.vectors)) if model.network
                     else np.full(batch.num_rows, 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value, pa.float64())], names=[*batch.schema.names, into])

    docs = docs.drop(into)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))

"""Language of a text from string kernels.

Two texts are alike as far as they contain the same byte n-grams, of all
lengths from 1 to ``LONGEST`` (a blended spectrum), each counted once however
often it occurs. A few texts of each language serve as landmarks (Nystroem
approximation): a text is described by its kernel values against them, and one
ridge regression per language, that language against the rest, turns these into
scores. N-grams share ``GRAMS`` places by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprflow.llm.text_arrays import LOWER, flat, slices

GRAMS, LONGEST = 1 << 14, 3
LANDMARKS = 96
#: Texts that are learned from, in equal shares for all languages: those with the smallest hashes of their ids.
LEARNED_ROWS = 4_000
RIDGE = 1e-3
ROWS_AT_ONCE = 128


def presence(texts: pa.Array) -> np.ndarray:
    """Which n-grams each text contains, as a matrix of zeros and ones."""
    data, offsets = flat(texts)
    data = LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.zeros((len(texts), GRAMS), dtype=np.float32)
    held, code = out.reshape(-1), np.zeros(len(data), dtype=np.uint32)
    for n in range(1, LONGEST + 1):
        stop = max(0, len(data) - n + 1)
        code = code[:stop] * np.uint32(257) + data[n - 1:] + np.uint32(1)
        place = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAMS.bit_length() + 1)
        within = row[:stop] == row[n - 1:]
        held[(row[:stop] * GRAMS + place)[within]] = 1
    return out


def kernel(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' numbers of n-grams."""
    sizes = np.sqrt(np.outer(one.sum(axis=1), other.sum(axis=1)))
    return one @ other.T / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability-like score of each language for each text."""
        raw = np.exp(4 * (kernel(presence(texts), self.landmarks) @ self.weights[:-1] + self.weights[-1]))
        return raw / raw.sum(axis=1, keepdims=True)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(begin, ROWS_AT_ONCE)
            bits = np.packbits(presence(part.column("text")).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "grams"])


def fit_rows(languages: np.ndarray, grams: np.ndarray) -> LanguageModel:
    """Fit landmarks and regressions on rows of ``presence`` with their languages."""
    names = sorted(set(languages))
    each = max(1, LANDMARKS // len(names))
    landmarks = grams[np.concatenate([np.flatnonzero(languages == x)[:each] for x in names])]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-6 * values.max()
    into = vectors[:, kept] / np.sqrt(values[kept])
    features = np.column_stack([kernel(grams, landmarks).astype(np.float64) @ into, np.ones(len(grams))])
    targets = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    penalty = np.eye(features.shape[1]) * RIDGE * len(grams)
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ targets)
    return LanguageModel(names, landmarks, np.vstack([into @ solved[:-1], solved[-1:]]).astype(np.float32))


def fit(docs: DataFrame) -> LanguageModel | None:
    """Learn from ``docs(doc_id, text, lang)``; rows without language or letters are left out.

    Returns None where no row is left.
    """
    usable = docs.select("doc_id", "text", "lang").where((F.col("lang") != "") & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    each = max(1, LEARNED_ROWS // max(1, sizes.count()))
    # Few rows more than needed pass the first cut, so that ranking them is cheap for any language.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    ranked = (usable.select("doc_id", "lang", draw.alias("draw")).join(F.broadcast(sizes), "lang")
              .where(F.col("draw") * F.col("n") < F.lit(float((2 * each + 20) << 30)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))))
    chosen = ranked.where(F.col("rank") <= each).select("doc_id", "lang").distinct()
    rows = (usable.join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("text", "lang").mapInArrow(_packed, "lang string, grams binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["grams"]))
    order = np.random.default_rng(2).permutation(len(rows))
    grams = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in rows), dtype=np.uint8).reshape(len(rows), -1)[order], axis=1)
    return fit_rows(np.array([r["lang"] for r in rows])[order], grams.astype(np.float32))


def _predict(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                language, value = [None] * part.num_rows, np.zeros(part.num_rows)
                if model:
                    scores = model.scores(part.column("text"))
                    language, value = [model.languages[k] for k in scores.argmax(axis=1)], scores.max(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("row_id"), part.column("lettered"), pa.array(language, pa.string()), pa.array(value, pa.float64())],
                                                 names=["row_id", "lettered", "language", "score"])
    return run


def predict(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when there is no model. Other input columns are not read.
    """
    found = (docs.select(F.col(doc_id).alias("row_id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
             .mapInArrow(_predict(model), "row_id " + dict(docs.dtypes)[doc_id] + ", lettered boolean, language string, score double"))
    known = F.col("lettered") & F.col("language").isNotNull()
    return found.select(F.col("row_id").alias("doc_id"), F.when(known, F.col("language")).otherwise("und").alias("lang_pred"),
                        F.when(known, F.col("score")).otherwise(0.0).alias("score"))

"""Brown class-based bigram model: classes of words, found by exchange, score texts.

P(text) is the product over tokens of P(class | previous class) and
P(word | class). Words are counted over all training texts. What the classes
are found from is bounded: the ``TOP_WORDS`` most frequent words stand for
themselves, every other word for its last two bytes, so unseen words get a
class too. The exchange algorithm moves one such unit at a time to the class
that raises the likelihood of the corpus most.

Counts of frequent words travel with the tasks (at most ``CARRIED`` of them);
the counts of rarer words are joined in by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.llm.text_arrays import SUMMED_BYTES, Words, slices, words
from exprflow.session import ensure_checkpoint_dir

TOP_WORDS, TOP_ENDINGS, CLASSES = 767, 255, 48
CARRIED = 1 << 18
UNITS = 1 + TOP_WORDS + TOP_ENDINGS + 1
END = np.uint64(0)
SMOOTHING = 0.5
HELD_IN_MEMORY = 1 << 21


def _endings(found: Words) -> np.ndarray:
    """Last two bytes of each word as a number; one-byte words have that byte alone."""
    last = found.data[found.end - 1].astype(np.int64)
    return np.where(found.end - found.start > 1, last + 256 * found.data[np.maximum(found.end - 2, 0)].astype(np.int64), last)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word and of text ends, summed over a task's texts as far as memory allows."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        hashes, ending, n = (np.concatenate(x) for x in zip(*held))
        distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        held[:] = [(distinct, ending[first], np.bincount(at, n, len(distinct)).astype(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1]), pa.array(held[0][2])],
                                          names=["word", "ending", "n"])

    for batch in (part for whole in batches for part in slices(whole, limit=SUMMED_BYTES)):
        found = words(batch.column("text"))
        distinct, first, n = np.unique(found.hash, return_index=True, return_counts=True)
        held.append((distinct, _endings(found)[first] if len(first) else np.zeros(0, np.int64), n))
        held.append((np.full(1, END), np.full(1, -1), np.full(1, batch.num_rows)))
        if sum(len(x[0]) for x in held) > HELD_IN_MEMORY:
            rows = summed()
            if len(rows) > HELD_IN_MEMORY // 2:
                yield rows
                held.clear()
    if held:
        yield summed()


@dataclass
class Units:
    """Numbers words by the unit that stands for them: 0 for the end of a text, then words, then endings."""

    top_words: np.ndarray
    by_ending: np.ndarray

    def of(self, found: Words) -> np.ndarray:
        units = self.by_ending[_endings(found)]
        if len(self.top_words):
            at = np.searchsorted(self.top_words, found.hash).clip(max=len(self.top_words) - 1)
            units = np.where(self.top_words[at] == found.hash, at + 1, units)
        return units

    def sequence(self, found: Words) -> np.ndarray:
        """Units of all texts in order, with an end before, between and after texts."""
        return np.insert(self.of(found), found.first, 0)


def _count_pairs(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, dtype=np.int64)
        for batch in (part for whole in batches for part in slices(whole, limit=SUMMED_BYTES)):
            seen = units.sequence(words(batch.column("text")))
            total += np.bincount(seen[:-1] * UNITS + seen[1:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])
    return run


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Class of each unit, from the counts of adjacent units; unit 0 keeps class 0 to itself.

    Each unit in turn moves to the class that raises the class-bigram
    likelihood most. It ends when a sweep moves nothing; gains after
    ``sweeps`` sweeps are negligible and left.
    """
    pairs = pairs.astype(np.float64)
    sizes = pairs.sum(axis=0)
    order = np.argsort(-sizes[1:], kind="stable") + 1
    of = np.zeros(len(pairs), dtype=np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order[sizes[order] > 0]:
            here, own = of[unit], pairs[unit, unit]
            member[unit] = 0
            after, before = pairs[unit] @ member, pairs[:, unit] @ member
            table[here] -= after
            table[:, here] -= before
            table[here, here] -= own
            ends = table.sum(axis=0)
            corner = np.diag(table)
            gain = (_xlogx(table + after) - _xlogx(table)).sum(axis=1) + (_xlogx(table.T + before) - _xlogx(table.T)).sum(axis=1)
            gain += (_xlogx(corner + after + before + own) + _xlogx(corner)
                     - _xlogx(corner + after) - _xlogx(corner + before))
            gain -= 2 * (_xlogx(ends + sizes[unit]) - _xlogx(ends))
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            if gain[best] <= gain[here] + 1e-9 * abs(gain[here]):
                best = here
            moved += best != here
            of[unit] = best
            member[unit, best] = 1
            table[best] += after
            table[:, best] += before
            table[best, best] += own
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What scoring needs beside the counts of rare words, which stay in ``rare``."""

    units: Units
    class_of: np.ndarray
    transition: np.ndarray
    spread: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    rare: DataFrame
    tokens: int
    distinct: int


def fit(texts: DataFrame) -> ClassModel:
    """Learn a model from all rows of ``texts(text)``."""
    ensure_checkpoint_dir(texts.sparkSession)
    counts = (texts.select("text").mapInArrow(_count_words, "word long, ending long, n long")
              .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
              .withColumn("level", F.floor(F.log2("n") * 8)).checkpoint())

    levels = sorted(((r["level"], r["words"]) for r in counts.groupBy("level").agg(F.count("*").alias("words")).collect()), reverse=True)
    room = np.cumsum([n for _, n in levels]) <= CARRIED
    lowest = min([level for (level, _), fits in zip(levels, room) if fits], default=np.iinfo(np.int32).max)
    top = counts.where((F.col("level") >= int(lowest)) | (F.col("ending") == -1)).select("word", "ending", "n").toPandas()
    top = top.assign(word=top["word"].to_numpy().view(np.uint64)).sort_values(["n", "word"], ascending=[False, True])
    endings = (counts.where("ending >= 0").groupBy("ending")
               .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("ending"))

    alone = top[top["ending"] >= 0].head(TOP_WORDS).sort_values("word")
    for name, taken in (("n", alone.groupby("ending")["n"].sum()), ("words", alone.groupby("ending").size())):
        endings[name] = endings[name].sub(taken, fill_value=0)
    endings = endings.sort_values(["n", "words"], ascending=False, kind="stable")
    by_ending = np.full(1 << 16, UNITS - 1, dtype=np.int64)
    by_ending[endings.index[:TOP_ENDINGS]] = 1 + TOP_WORDS + np.arange(min(TOP_ENDINGS, len(endings)))
    units = Units(alone["word"].to_numpy(), by_ending)

    found = (texts.select("text").mapInArrow(_count_pairs(units), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(UNITS * UNITS)
    pairs[found["pair"]] = found["n"]
    pairs = pairs.reshape(UNITS, UNITS)
    class_of = exchange_classes(pairs)

    member = np.eye(CLASSES)[class_of]
    table = member.T @ pairs @ member + SMOOTHING
    size = np.zeros(UNITS)
    ends = int(top.loc[top["ending"] == -1, "n"].sum())
    size[0] = ends + 1
    size[1: 1 + len(alone)] = alone["n"] + 1
    np.add.at(size, by_ending[endings.index], endings["n"] + endings["words"])
    known = top.sort_values("word")
    return ClassModel(
        units, class_of, np.log10(table / table.sum(axis=1, keepdims=True)), np.log10(size @ member + 1),
        known["word"].to_numpy(), known["n"].to_numpy(), counts.where((F.col("level") < int(lowest)) & (F.col("ending") >= 0)).select("word", "n"),
        *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())


def _score(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text what frequent words and classes give, and its other words with their numbers of uses."""
    units, class_of, transition, spread = (model[k] for k in ("units", "class_of", "transition", "spread"))
    frequent, logs = model["frequent"], np.log10(model["frequent_counts"] + 1.0)
    end_log = float(logs[frequent == END].sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = words(batch.column("text"))
            classes = class_of[units.sequence(found)]
            steps = np.concatenate([[0.0], np.cumsum(transition[classes[:-1], classes[1:]] - spread[classes[1:]])])
            bounds = found.first + np.arange(len(found.first))
            if len(frequent):
                at = np.searchsorted(frequent, found.hash).clip(max=len(frequent) - 1)
                known = frequent[at] == found.hash
            else:
                at, known = np.zeros(len(found.hash), np.int64), np.zeros(len(found.hash), bool)
            summed = np.concatenate([[0.0], np.cumsum(np.where(known, logs[at] if len(logs) else 0.0, 0.0))])
            n_known = np.concatenate([[0], np.cumsum(known)])
            text = np.repeat(np.arange(batch.num_rows), np.diff(found.first))[~known]
            rare = found.hash[~known]
            order = np.lexsort((rare, text))
            text, rare = text[order], rare[order]
            new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])])[: len(rare)])
            offsets = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            uses = np.diff(np.append(new, len(rare))).astype(np.int32)
            low, high = found.first[:-1], found.first[1:]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("row_id"), pa.array(high - low + 1), pa.array(n_known[high] - n_known[low] + (end_log > 0)),
                 pa.array(summed[high] - summed[low] + end_log), pa.array(steps[bounds[1:]] - steps[bounds[:-1]]),
                 pa.ListArray.from_arrays(offsets, pa.array(rare[new].view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(uses))],
                names=["row", "row_id", "n_tokens", "n_known", "log_counts", "class_part", "rare", "uses"])
    return run


def score(docs: DataFrame, model: ClassModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under the model, and under smoothed word frequencies alone.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``base_score`` (sum of log10((c + 1) / (N + V + 1)) over tokens)
    and ``score``. Null texts count as empty: one end. Each row is
    scored by itself, also if its id is null or repeats. Other input columns are not read.
    """
    parts = {k: getattr(model, k) for k in ("units", "class_of", "transition", "spread", "frequent", "frequent_counts")}
    scored = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("row_id"), F.col(text).alias("text"))
              .mapInArrow(_score(parts), "row long, row_id long, n_tokens long, n_known long, log_counts double, class_part double, "
                          "rare array<long>, uses array<int>").checkpoint())
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "uses")).alias("x"))
            .select("row", F.col("x.rare").alias("word"), F.col("x.uses").alias("uses"))
            .join(model.rare, "word").groupBy("row")
            .agg(F.sum("uses").alias("seen"), F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("logs")))
    log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare", "uses").join(rare, "row", "left").select(
        F.col("row_id").alias("doc_id"), "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (log_counts + F.col("class_part")).alias("score"))

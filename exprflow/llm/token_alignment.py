"""How the tokens of two tokenizers correspond, and how often each pair of tokens ends at the same place.

Both tokenizers cut the same bytes: a space and the text. Where a token of each
ends at the same byte, a group ends and its two last tokens are linked. One of
them always ends with the other's bytes, so the distinct pairs are bounded by
the two vocabularies, however large the corpus is.

The distinct pairs get a minimal perfect hash, numbers from 0 without gaps. Each
task's counts become one dense vector under these numbers, and the vectors are
added up along a tree. A second pass aligns the texts again and looks the counts
up; the keys are stored at their numbers, so a pair that was never counted is
told from those that were.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.llm.byte_pairs import BytePairs, runs
from exprflow.llm.text_arrays import SUMMED_BYTES, flat, mix, slices
from exprflow.session import ensure_checkpoint_dir

#: Count vectors that one task adds up.
FAN_IN = 16
ALIGNED = T.StructType([*(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                        T.StructField("groups", T.StringType())])
SPACE = 32


class Pieces(BytePairs):
    """A sentencepiece model with byte fallback, and the pieces encoded so far.

    No token of such a model goes on past a space that follows another
    character, so texts are cut there and each distinct piece is encoded once.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        tokens = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.whole = any("▁" in name.lstrip("▁") for name in names)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.special: dict[str, int] = {}
        self.forget()

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        # The model puts a space before each text by itself.
        found = self.model.encode([data[a + 1:b].tobytes().decode() for a, b in zip(start, end)], num_threads=1)
        sizes = np.array([len(ids) for ids in found], dtype=np.int64)
        self.remember(hashes, np.array([i for ids in found for i in ids], dtype=np.int32), sizes)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(data) + 1, dtype=bool)
        if not self.whole:
            space = data == SPACE
            begins[1:-1] = space[1:] & ~space[:-1]
            begins[offsets[1:] - 1] = False  # A last space stays with the word before it.
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])


def plain_pairs(definition: str) -> BytePairs:
    """The tokenizer of a ``tokenizer.json``, to which the names of special tokens are ordinary text."""
    return BytePairs(json.dumps(json.loads(definition) | {"added_tokens": []}))


class Aligned(NamedTuple):
    """Both tokenizations of several texts; ``link_a`` and ``link_b`` are places of linked tokens in ``a`` and ``b``."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    n_links: np.ndarray


def _faithful(tokenizer: BytePairs, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens spell exactly its bytes."""
    sizes = tokenizer.token_sizes[ids]
    ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
    same = np.diff(ends) == np.diff(offsets)
    told = np.repeat(same, counts)
    spelled = tokenizer.token_bytes[runs(tokenizer.token_starts[ids[told]], sizes[told])]
    wrong = np.append(0, np.cumsum(spelled != data[np.repeat(same, np.diff(offsets))]))
    lengths = np.where(same, np.diff(offsets), 0)
    after = np.cumsum(lengths)
    return same & (wrong[after] == wrong[after - lengths])


def align(texts: pa.Array, one: BytePairs, other: BytePairs) -> Aligned:
    """Tokens of a space and each text; texts that are null, empty or not spelled exactly by both have none."""
    spaced = pa.array([f" {text}" if text else None for text in texts.to_pylist()], pa.string())
    data, offsets = flat(spaced)
    (a, n_a), (b, n_b) = one.encode(spaced), other.encode(spaced)
    good = _faithful(one, a, n_a, data, offsets) & _faithful(other, b, n_b, data, offsets)
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    n_a, n_b, lengths = np.where(good, n_a, 0), np.where(good, n_b, 0), np.where(good, np.diff(offsets), 0)
    end_a, end_b = np.cumsum(one.token_sizes[a]), np.cumsum(other.token_sizes[b])
    ends = np.zeros((2, lengths.sum() + 1), dtype=bool)
    ends[0, end_a], ends[1, end_b] = True, True
    both = ends.all(axis=0)
    return Aligned(a, b, n_a, n_b, np.flatnonzero(both[end_a]), np.flatnonzero(both[end_b]),
                   np.diff(np.append(0, np.cumsum(both))[np.append(0, np.cumsum(lengths)) + 1]))


def pairs_of(found: Aligned) -> np.ndarray:
    return (found.a[found.link_a].astype(np.int64) << 32) | found.b[found.link_b]


class PairNumbers:
    """A minimal perfect hash: each of ``keys``, which are distinct, gets its own number below their count.

    Keys that share a place with no other take it; the rest go on to a further
    level of places. A key's number is how many places are taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            at = self._place(left, len(self.levels), 2 * len(left))
            uses = np.bincount(at, minlength=2 * len(left))
            self.levels.append(uses == 1)
            left = left[uses[at] > 1]
        taken = np.cumsum([0, *(level.sum() for level in self.levels)])
        self.numbers = [np.where(level, before + np.cumsum(level) - 1, -1).astype(np.int32) for level, before in zip(self.levels, taken)]
        del self.levels
        self.keys = np.zeros(0, dtype=np.int64)
        self.keys = keys[np.argsort(self._number(keys))]

    @staticmethod
    def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(places)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        number = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, numbers in enumerate(self.numbers):
            number[open_] = numbers[self._place(keys[open_], level, len(numbers))]
            open_ = open_[number[open_] < 0]
        return number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of known keys, and -1 for all others."""
        number = self._number(keys)
        if len(self.keys):
            number[self.keys[number] != keys] = -1
        return number


def _count(definition: str, model: bytes, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = plain_pairs(definition), Pieces(model)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            both, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            total = np.zeros(len(both), np.int64)
            np.add.at(total, at, np.concatenate([counts, n]))
            return both, total

        for batch in (part for whole in batches for part in slices(whole, text, SUMMED_BYTES)):
            waiting.append(pairs_of(align(batch.column(text), one, other)))
            if sum(map(len, waiting)) > 1 << 22:
                (keys, counts), waiting = merged(), []
        keys, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])
    return run


def _dense(numbers: PairNumbers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(numbers.keys), np.int64)
        for batch in batches:
            np.add.at(total, numbers.find(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], names=["counts"])
    return run


def _added(vectors: pa.Table) -> pa.Table:
    total = sum(row.values.to_numpy() for row in vectors.column("counts"))
    return pa.table({"branch": vectors.column("branch").slice(0, 1), "counts": pa.array([total], pa.list_(pa.int64()))})


class PairCounts(NamedTuple):
    """Distinct linked pairs, their numbers and how often each occurs; ``most`` is the highest count of each token of the second tokenizer."""

    numbers: PairNumbers
    counts: np.ndarray
    most: np.ndarray


def count_pairs(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> PairCounts:
    """Count every linked pair of tokens over all texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    parts = docs.select(text).mapInArrow(_count(definition, model, text), "pair long, n long").checkpoint()
    numbers = PairNumbers(parts.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64))
    branches = parts.rdd.getNumPartitions()
    vectors = parts.mapInArrow(_dense(numbers), "counts array<long>").select(F.spark_partition_id().cast("long").alias("branch"), "counts")
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = (vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN)).groupBy("branch")
                   .applyInArrow(_added, "branch long, counts array<long>"))
    counts = np.sum([np.array(r["counts"], np.int64) for r in vectors.collect()] or [np.zeros(0, np.int64)], axis=0)
    most = np.zeros(1 + int((numbers.keys & 0xFFFFFFFF).max(initial=0)), np.int64)
    np.maximum.at(most, numbers.keys & 0xFFFFFFFF, counts)
    return PairCounts(numbers, counts, most)


def _spelled(found: Aligned) -> list[str]:
    """The groups of each text: decimal ids, first tokenizer's | second's, groups parted by ``;``."""
    n, links = len(found.a) + len(found.b), len(found.link_a)
    # Tokens in order of their groups, those of the first tokenizer first.
    group_a = np.searchsorted(found.link_a, np.arange(len(found.a)))
    group_b = np.searchsorted(found.link_b, np.arange(len(found.b)))
    at_a = np.arange(len(found.a)) + np.append(0, found.link_b + 1)[group_a]
    at_b = np.arange(len(found.b)) + (found.link_a + 1)[group_b] if links else group_b
    ids, sign = np.zeros(n, np.int64), np.full(n, ord(","), np.uint8)
    ids[at_a], ids[at_b] = found.a, found.b
    sign[at_a[found.link_a]], sign[at_b[found.link_b]] = ord("|"), ord(";")
    digits = np.searchsorted(10 ** np.arange(1, 10), ids, side="right") + 1
    ends = np.cumsum(digits + 1)
    out = np.zeros(ends[-1] if n else 0, np.uint8)
    out[ends - 1] = sign
    for k in range(int(digits.max(initial=0))):
        has = digits > k
        out[ends[has] - 2 - k] = ids[has] // 10 ** k % 10 + ord("0")
    stops = np.append(0, ends)[np.append(0, np.cumsum(found.n_a + found.n_b))]
    whole = out.tobytes().decode()
    return [whole[a:max(a, b - 1)] for a, b in zip(stops[:-1], stops[1:])]


def aligned(docs: DataFrame, definition: str, model: bytes, pairs: PairCounts, text: str = "text") -> DataFrame:
    """Add each text's alignment: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``groups`` spells the token ids, as in ``a1,a2|b1;a3|b2,b3``. ``count_sum`` adds up the
    counts of the text's links in ``pairs``; ``n_best`` of them are the most frequent
    of their second token. Columns of these names are replaced. Texts that are
    null, empty, or not spelled exactly by both tokenizers have zeros and an
    empty ``groups``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = plain_pairs(definition), Pieces(model)
        for batch in (part for whole in batches for part in slices(whole, text, SUMMED_BYTES)):
            found = align(batch.column(text), one, other)
            linked = pairs_of(found)
            number = pairs.numbers.find(linked)
            count = np.where(number < 0, 0, pairs.counts[number]) if len(pairs.counts) else np.zeros(len(linked), np.int64)
            second = linked & 0xFFFFFFFF
            best = (count > 0) & (count == pairs.most[np.minimum(second, len(pairs.most) - 1)])
            stops = np.append(0, np.cumsum(found.n_links))
            per_text = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[stops])
            columns = [found.n_a, found.n_b, found.n_links, found.n_links, per_text(best), per_text(count)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in columns), pa.array(_spelled(found), pa.string())],
                                             names=[*batch.schema.names, *ALIGNED.names])

    docs = docs.drop(*ALIGNED.names)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *ALIGNED.fields]))

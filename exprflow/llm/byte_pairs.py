"""Byte-level BPE: texts to token ids and back, with the vocabulary of a ``tokenizer.json`` file.

Texts are cut into pieces at places that no token can cross, found from the
bytes on both sides. Each distinct piece is encoded once while it is
remembered by its hash, and whole texts are put together by array lookups.

New pieces are encoded together. Their symbols lie in one flat array, and in
every round each word's lowest-ranked pair of neighbours is found by binary
search over the sorted keys of all known pairs, and merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from exprflow.llm.text_arrays import SUMMED_BYTES, flat, hash_spans, slices

#: The split pattern of byte-level BPE vocabularies of this kind.
TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1 << 19
NO_RANK = np.iinfo(np.int64).max

SPACE, LETTER, DIGIT, SIGN, APOSTROPHE, BEYOND_ASCII, BREAK = range(7)
KIND = np.full(256, SIGN, dtype=np.uint8)
KIND[128:], KIND[9:14], KIND[32], KIND[39], KIND[48:58] = BEYOND_ASCII, BREAK, SPACE, APOSTROPHE, DIGIT
KIND[65:91] = KIND[97:123] = LETTER
#: Whether a token always ends between bytes of two kinds.
ENDS = np.zeros((7, 7), dtype=bool)
for _one, _others in {LETTER: (DIGIT, SIGN, APOSTROPHE, SPACE, BREAK), DIGIT: (LETTER, SIGN, APOSTROPHE, SPACE, BREAK),
                      SIGN: (LETTER, DIGIT, SPACE, BREAK), APOSTROPHE: (DIGIT, SPACE, BREAK),
                      BREAK: (LETTER, DIGIT, SIGN, APOSTROPHE)}.items():
    ENDS[_one, _others] = True
#: Bytes that only a visible character begins with; the four left out also begin white space beyond ASCII.
VISIBLE = ~np.isin(KIND, (SPACE, BREAK))
VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of each run, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class BytePairs:
    """Vocabulary and merge ranks of one tokenizer, and the pieces encoded so far."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        byte_of, vocabulary = byte_characters(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        spelled = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items()}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.byte_ids = np.array([vocabulary[c] for c in sorted(byte_of, key=byte_of.get)])

        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]).reshape(-1, 3)
        keys = (pairs[:, 0] << 32) | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        # All uses of a pair in a word may merge at once unless the new symbol has a lower-ranked pair of its own.
        soonest = np.full(len(tokens), NO_RANK)
        for side in (0, 1):
            np.minimum.at(soonest, pairs[:, side], np.arange(len(pairs)))
        self.at_once = soonest[self.merged] > self.ranks
        self.pattern = regex.compile(TOKEN_PATTERN)
        self.parts = re.compile(b"|".join(re.escape(t.encode()) for t in self.special)) if self.special else None
        self.forget()

    def forget(self) -> None:
        """Start anew with the special tokens alone."""
        names = [t.encode() for t in self.special]
        sizes = np.array([len(t) for t in names], dtype=np.int64)
        ends = np.cumsum(sizes)
        hashes = hash_spans(np.frombuffer(b"".join(names), dtype=np.uint8), ends - sizes, ends)
        self.hashes, self.numbers = np.sort(hashes), np.argsort(hashes)
        self.ids = np.array(list(self.special.values()), dtype=np.int32)
        self.starts, self.sizes = np.arange(len(names)), np.ones(len(names), np.int64)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that lie end to end in ``data``, and how many each word has."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        symbol = self.byte_ids[data]
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def look_up(here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Place among the known pairs, and rank, of the pairs that begin at these symbols."""
            here_next = np.minimum(here + 1, len(symbol) - 1)
            key = (symbol[here] << 32) | symbol[here_next]
            at = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            pair = (self.keys[at] == key) & (word[here] == word[here_next]) & (here_next > here)
            return at, np.where(pair, self.ranks[at], NO_RANK)

        at, rank = look_up(np.arange(len(symbol))) if len(symbol) else (symbol, symbol)
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ended = lowest == NO_RANK
            done.append((word[ended], symbol[ended]))
            chosen = np.flatnonzero((rank == lowest) & ~ended)
            # Of pairs that overlap, as in a run of one letter, every other one from the left; or only the leftmost of the word.
            new = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
            place = np.arange(len(chosen)) - np.maximum.accumulate(np.where(new, np.arange(len(chosen)), 0))
            leftmost = np.append(True, word[chosen[1:]] != word[chosen[:-1]])[: len(chosen)]
            chosen = chosen[np.where(self.at_once[at[chosen]], place % 2 == 0, leftmost)]
            symbol[chosen] = self.merged[at[chosen]]
            left = ~ended
            left[chosen + 1] = False
            changed = (np.cumsum(left) - 1)[chosen]
            word, symbol, at, rank = word[left], symbol[left], at[left], rank[left]
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            at[changed], rank[changed] = look_up(changed)
        word, symbol = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in (zip(*done) if done else ((), ())))
        return symbol[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(sizes))

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new pieces, given by their places in ``data``, and remember them."""
        odd = np.append(0, np.cumsum(~np.isin(KIND[data], (LETTER, DIGIT, SIGN))))
        one_word = (odd[end] - odd[start] == (KIND[data[start]] == SPACE)) & (end - start > 1) | (odd[end] == odd[start])
        start, end, hashes, plain = (np.concatenate([x[one_word], x[~one_word]]) for x in (start, end, hashes, one_word))
        n = int(plain.sum())
        words = [self.pattern.findall(data[a:b].tobytes().decode()) for a, b in zip(start[n:], end[n:])]
        rest, offsets = flat(pa.array([w for ws in words for w in ws], pa.large_string()))
        sizes = (end - start)[:n]
        ids, counts = self.merge(np.concatenate([data[runs(start[:n], sizes)], rest]), np.concatenate([sizes, np.diff(offsets)]))
        piece = np.concatenate([np.arange(n), n + np.repeat(np.arange(len(words)), [len(ws) for ws in words])]).astype(np.int64)
        self.remember(hashes, ids, np.bincount(piece, counts, len(start)).astype(np.int64))

    def remember(self, hashes: np.ndarray, ids: np.ndarray, total: np.ndarray) -> None:
        """Keep the ids of new pieces, which lie end to end, ``total`` for each piece."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.numbers = np.insert(self.numbers, at, len(self.sizes) + order)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(total) - total)
        self.sizes = np.append(self.sizes, total)
        self.ids = np.append(self.ids, ids)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: at text starts, around special tokens, and wherever a token surely ends."""
        kind, visible = KIND[data], np.append(VISIBLE[data], False)
        visible[offsets] = False
        special = [m.span() for m in self.parts.finditer(data.tobytes())] if self.parts else []
        if special:
            visible[[a for a, _ in special]] = False
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = ENDS[kind[:-1], kind[1:]] | (np.isin(kind[1:], (SPACE, BREAK)) & visible[2:])
        for a, b in special:
            begins[a + 1: b] = False
            begins[[a, b]] = True
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has; null counts as empty."""
        data, offsets = flat(texts)
        if not len(data):
            return self.ids[:0], np.zeros(len(texts), np.int64)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        start = self.cut(data, offsets)
        end = np.append(start[1:], len(data))
        hashes, first, use = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        known = np.isin(hashes, self.hashes, assume_unique=True)
        if not known.all():
            new = first[~known]
            self.learn(data, start[new], end[new], hashes[~known])
        used = self.numbers[np.searchsorted(self.hashes, hashes)][use]
        sizes = self.sizes[used]
        before = np.append(0, np.cumsum(sizes))
        return self.ids[runs(self.starts[used], sizes)], np.diff(before[np.searchsorted(start, offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of runs of ids; bytes that are not UTF-8 become U+FFFD."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[runs(self.token_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts, dtype=np.int64))]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def encode(docs: DataFrame, definition: str, text: str = "text", into: str = "ids", check: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array; it replaces a column of that name.

    ``definition`` is the content of the tokenizer's JSON file. The strings of its
    special tokens in a text become those tokens. Null and empty texts have no ids.
    With ``check``, a column of that name tells whether the ids decode to the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition)
        for batch in (part for whole in batches for part in slices(whole, text, SUMMED_BYTES)):
            ids, counts = pairs.encode(batch.column(text))
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(ids))]
            if check:
                columns.append(pa.array([(t or "") == d for t, d in zip(batch.column(text).to_pylist(), pairs.decode(ids, counts))], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *(f.name for f in added)])

    added = [T.StructField(into, T.ArrayType(T.IntegerType())), *([T.StructField(check, T.BooleanType())] if check else [])]
    docs = docs.drop(*(f.name for f in added))
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def decode(encoded: DataFrame, definition: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids spell; it replaces a column of that name. Null counts as no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition)
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                column = batch.column(ids)
                texts = pairs.decode(column.flatten().to_numpy(zero_copy_only=False), np.array([len(x) if x.is_valid else 0 for x in column]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, into])

    encoded = encoded.drop(into)
    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(into, T.StringType())]))

"""Texts of an Arrow batch as one flat byte array, cut and hashed by numpy without a Python object per word.

Words are runs of bytes other than the space and the control characters tab to
carriage return. A word's hash is a polynomial over its bytes modulo 2**64,
taken from running sums, and then mixed; equal words always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; more where each slice adds to large sums.
SLICE_BYTES, SUMMED_BYTES = 1 << 18, 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Kinds of bytes: words are runs of one kind other than 0. In the finer cut, letters (any byte beyond ASCII
#: included), digits and signs are kinds of their own.
WORD_KINDS = (~IS_SPACE).astype(np.uint8)
TOKEN_KINDS = np.where(IS_SPACE, 0, 3).astype(np.uint8)
TOKEN_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
TOKEN_KINDS[48:58] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


class Words(NamedTuple):
    """Words of several texts in reading order; text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of at most ``limit`` bytes of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(sizes, dtype=np.int64), 0
    while begin < len(sizes):
        before = total[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or where[0] == where[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(where), dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[where[0]: where[-1]], where - where[0]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, up to ``size``."""
    if len(_powers[0]) <= size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    up, down = _power_tables(max(len(data), SLICE_BYTES))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def words(texts: pa.Array, lower: bool = True, kinds: np.ndarray = WORD_KINDS) -> Words:
    """Cut texts into runs of one kind of bytes, with A-Z lower-cased first unless ``lower`` is false."""
    data, offsets = flat(texts)
    if lower:
        data = LOWER[data]
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = kinds[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inner = kind[1:-1]
    start = np.flatnonzero((inner > 0) & ((inner != kind[:-2]) | edge[:-1]))
    end = np.flatnonzero((inner > 0) & ((inner != kind[2:]) | edge[1:])) + 1
    return Words(data, start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its only member, and
    a text without words an empty set.
    """
    found = words(texts)
    step, n = np.uint64(0xD6E8FEB86659FD93), len(found.hash)
    runs = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = runs * step + found.hash[k: k + len(runs)]
    runs = mix(runs)
    for begin, stop in zip(found.first[:-1], found.first[1:]):
        if stop - begin >= width:
            yield np.unique(runs[begin: stop - width + 1])
        elif stop > begin:
            whole = np.full(1, stop - begin, dtype=np.uint64)
            for h in found.hash[begin: stop]:
                whole = whole * step + h
            yield mix(whole)
        else:
            yield runs[:0]

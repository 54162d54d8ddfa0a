"""Short codes of vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components are scaled to whole numbers, so all sums and distances are exact.
Every Arrow batch of vectors gets one metric tree for each part, an anchors
hierarchy, which is built once and read in every pass. It starts in the middle:
about as many anchors as the root of the number of points, each taking the
points nearest to it, become balls. Balls are merged in pairs up to one root,
and large ones are split the same way further down. Each ball keeps the sum and
the number of its points.

To assign points, the root starts with all entries as candidates. A ball hands
those that could still be nearest to one of its points down to its children. A
ball with one candidate left is owned whole, and its cached sum and number
count at once; only points of balls that stay divided at the bottom are compared
one by one.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.session import ensure_checkpoint_dir

#: Balls of at most so many points are not split.
LEAF = 256
#: Whole-number components are cut to this size, so that sums of squares fit in 64 bits.
LARGEST = 1 << 27


class Tree(NamedTuple):
    """Balls, the root last, over points in tree order; ball i holds the points ``start[i]`` to ``stop[i]``."""

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    children: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


class _Ball(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    total: np.ndarray
    children: tuple


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """Deal points to ``count`` anchors: each new one is the point farthest from its anchor, and takes what is nearer to it."""
    owner, gap = np.zeros(len(points), np.int64), ((points - points[0]) ** 2).sum(axis=1)
    for k in range(1, count):
        farthest = int(gap.argmax())
        if not gap[farthest]:
            break
        new = ((points - points[farthest]) ** 2).sum(axis=1)
        nearer = new < gap
        owner[nearer], gap[nearer] = k, new[nearer]
    return owner


def _grow(points: np.ndarray, rows: np.ndarray) -> _Ball:
    own = points[rows]
    total = own.sum(axis=0)
    centre = total / len(rows)
    radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
    if len(rows) <= LEAF or (own == own[0]).all():
        return _Ball(rows, centre, radius, total, ())
    owner = _anchors(own, int(np.ceil(np.sqrt(len(rows)))))
    order = np.argsort(owner, kind="stable")
    balls = [_grow(points, rows[part]) for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)]

    # Merge the two balls that fit into the smallest one, until one is left.
    centres, radii, left = np.array([b.centre for b in balls]), np.array([b.radius for b in balls]), np.ones(len(balls), bool)
    width = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(width.argmin()), len(balls))
        one, other = balls[i], balls[j]
        merged, total = np.concatenate([one.rows, other.rows]), one.total + other.total
        centre = total / len(merged)
        radius = float(max(np.sqrt(((b.centre - centre) ** 2).sum()) + b.radius for b in (one, other)))
        balls[i], centres[i], radii[i], left[j] = _Ball(merged, centre, radius, total, (one, other)), centre, radius, False
        width[i] = np.where(left, np.sqrt(((centres - centre) ** 2).sum(axis=1)) + radii + radius, np.inf)
        width[i, i], width[j], width[:, j] = np.inf, np.inf, np.inf
        width[:, i] = width[i]
    return balls[i]


def metric_tree(points: np.ndarray) -> Tree:
    """The anchors hierarchy of whole-number points."""
    root = _grow(points, np.arange(len(points)))
    order: list[np.ndarray] = []
    balls: list[tuple] = []
    placed = 0

    def lay_out(ball: _Ball) -> int:
        nonlocal placed
        start = placed
        if ball.children:
            children = tuple(lay_out(child) for child in ball.children)
        else:
            order.append(ball.rows)
            placed, children = placed + len(ball.rows), (-1, -1)
        balls.append((start, placed, children, ball.centre, ball.radius, ball.total))
        return len(balls) - 1

    lay_out(root)
    start, stop, children, centre, radius, total = (np.array(x) for x in zip(*balls))
    rows = np.concatenate(order)
    return Tree(rows.astype(np.int32), points[rows].astype(np.int32), start, stop, children, centre, radius, total)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point: balls owned whole and their entries, then places of single points and theirs.

    Ties go to the first entry.
    """
    apart = np.sqrt(((entries[:, None] - entries).astype(np.float64) ** 2).sum(axis=2))
    first = np.array([not (apart[:k, k] == 0).any() for k in range(len(entries))])
    whole, whole_owner, single, single_owner = [], [], [], []
    balls, candidates = np.array([len(tree.start) - 1]), first[None]
    while len(balls):
        gap = np.where(candidates, ((tree.centre[balls][:, None] - entries) ** 2).sum(axis=2), np.inf)
        best = gap.argmin(axis=1)
        least = gap[np.arange(len(balls)), best][:, None]
        # An entry is out if the plane between it and the best one lies outside the ball; the small terms cover rounding.
        candidates = candidates & (gap - least <= 2 * tree.radius[balls][:, None] * apart[best] * (1 + 1e-9) + 1e-9 * (least + 1))
        owned, leaf = candidates.sum(axis=1) == 1, tree.children[balls, 0] < 0
        whole.append(balls[owned])
        whole_owner.append(best[owned])
        for ball, allowed in zip(balls[leaf & ~owned], candidates[leaf & ~owned]):
            at, allowed = np.arange(tree.start[ball], tree.stop[ball]), np.flatnonzero(allowed)
            distance = ((tree.points[at].astype(np.int64)[:, None] - entries[allowed]) ** 2).sum(axis=2)
            single.append(at)
            single_owner.append(allowed[distance.argmin(axis=1)])
        down = ~owned & ~leaf
        balls, candidates = tree.children[balls[down]].ravel(), np.repeat(candidates[down], 2, axis=0)
    joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return joined(whole), joined(whole_owner), joined(single), joined(single_owner)


def _pack(trees: Sequence[Tree]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **{f"{part}_{name}": value for part, tree in enumerate(trees) for name, value in tree._asdict().items()})
    return file.getvalue()


def _unpack(packed: bytes, parts: int) -> list[Tree]:
    with np.load(io.BytesIO(packed)) as arrays:
        return [Tree(*(arrays[f"{part}_{name}"] for name in Tree._fields)) for part in range(parts)]


def _whole_numbers(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).clip(-LARGEST, LARGEST).astype(np.int64)


def _plant(vector: str, parts: int, scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each batch: its other columns as lists, and the trees of its vectors' parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1)
            numbers = _whole_numbers(values, scale)
            others = [c for c in batch.schema.names if c != vector]
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in others),
                 pa.array([_pack([metric_tree(numbers[:, part]) for part in range(parts)])], pa.binary())], names=[*others, "trees"])
    return run


def _sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for packed in (value for batch in batches for value in batch.column("trees")):
            for part, tree in enumerate(_unpack(packed.as_py(), parts)):
                ball, ball_owner, point, point_owner = owners(tree, codebooks[part])
                np.add.at(count[part], ball_owner, (tree.stop - tree.start)[ball])
                np.add.at(total[part], ball_owner, tree.total[ball])
                np.add.at(count[part], point_owner, 1)
                np.add.at(total[part], point_owner, tree.points[point].astype(np.int64))
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                         names=["part", "entry", "n", "total"])
    return run


def _codes(codebooks: np.ndarray, others: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(codebooks)
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            trees = _unpack(row.column("trees")[0].as_py(), parts)
            codes, error = np.zeros((len(trees[0].order), parts), np.int32), np.zeros(len(trees[0].order), np.int64)
            for part, tree in enumerate(trees):
                ball, ball_owner, point, point_owner = owners(tree, codebooks[part])
                owner = np.zeros(len(tree.order), np.int64)
                for start, stop, entry in zip(tree.start[ball], tree.stop[ball], ball_owner):
                    owner[start:stop] = entry
                owner[point] = point_owner
                codes[tree.order, part] = owner
                error[tree.order] += ((tree.points.astype(np.int64) - codebooks[part][owner]) ** 2).sum(axis=1)
            offsets = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
            yield pa.RecordBatch.from_arrays([*(row.column(c).flatten() for c in others), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(error)],
                                             names=[*others, "code", "error"])
    return run


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def encode(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64,
           rounds: int = 2, scale: float = 256.0) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks: ``parts`` x entries x components.

    Components become ``floor(scale * x)``, cut to ``LARGEST``. The codebook of each part
    starts as that part of the ``entries`` smallest ids' vectors (null last, then by
    vector) and is moved to the means of its points, rounded down, ``rounds`` times.

    The rows have all columns of ``vectors`` but the vector, ``code`` (an entry's number for
    each part) and ``error`` (squared distances to the entries, summed). Vectors
    that are null or hold null or non-finite components are left out. Those whose
    length isn't the first vector's, or can't be cut into equal parts, have a null
    ``code`` and ``error``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = vectors.drop(*({"code", "error", "trees"} - {vec_id, vector})).where(usable(vector))
    fits = (F.size(vector) > 0) & (F.size(vector) % parts == 0)
    in_order = kept.where(fits).orderBy(F.col(vec_id).asc_nulls_last(), vector).select(vector)
    first = in_order.first()
    size = len(first[0]) if first else 0
    start = [r[0] for r in in_order.where(F.size(vector) == size).limit(entries).collect()]
    codebooks = _whole_numbers(np.array(start, np.float64).reshape(len(start), parts, size // parts), scale).transpose(1, 0, 2)

    others = [f for f in kept.schema.fields if f.name != vector]
    lists = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in others]
    trees = (kept.where(F.size(vector) == size).mapInArrow(_plant(vector, parts, scale), T.StructType([*lists, T.StructField("trees", T.BinaryType())]))
             .checkpoint()) if size else None
    for _ in range(rounds if size else 0):
        sums = (trees.select("trees").mapInArrow(_sums(codebooks), "part long, entry long, n long, total array<long>").groupBy("part", "entry")
                .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[k]) for k in range(size // parts))).alias("total")).collect())
        codebooks = codebooks.copy()
        for row in sums:
            codebooks[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]

    result = T.StructType([*others, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    names = [f.name for f in others]
    without = kept.where(F.size(vector) != size).select(*names, F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
    return (trees.mapInArrow(_codes(codebooks, names), result).unionByName(without) if size else without), codebooks

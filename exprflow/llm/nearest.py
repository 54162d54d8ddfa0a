"""Approximate nearest neighbours by cosine: multiprobe hashing with 2-stable projections.

Unit vectors are projected on a few random directions and cut into slots; the
slots of one table's directions form a bucket. For a query, the chance that a
vector of similarity ``AIMED_AT`` fell into each bucket around it follows from the
normal distribution. Buckets are visited in the order of that chance until
``COVERED`` of it is reached, so recall depends on the data's size little.

Vectors and visiting queries meet in blocks of a bucket, at most ``BLOCK`` of each,
so a bucket with a third of all vectors is many groups. Each block returns its
best few for each query, ranked by exact cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprflow.session import ensure_checkpoint_dir

TABLES, DIRECTIONS, SLOT = 4, 5, 2.4
REACH = 3
AIMED_AT, COVERED = 0.42, 0.55
BLOCK = 20_000


@cache
def _directions(width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(width)
    return rng.normal(size=(TABLES, width, DIRECTIONS)), rng.random((TABLES, DIRECTIONS)) * SLOT


def _normal(x: np.ndarray) -> np.ndarray:
    """Distribution function of the standard normal, to about seven digits."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-x * x / 2) * t * (0.31938153 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))) / np.sqrt(2 * np.pi)
    return np.where(x > 0, 1 - tail, tail)


def bucket_numbers(slots: np.ndarray, table: int) -> np.ndarray:
    """One number for a table and slots from ``-REACH`` to ``REACH``; slots further out count as the last."""
    number = np.full(slots.shape[:-1], table, dtype=np.int64)
    for k in range(DIRECTIONS):
        number = number * (2 * REACH + 1) + np.clip(slots[..., k], -REACH, REACH) + REACH
    return number


def own_buckets(unit: np.ndarray) -> list[np.ndarray]:
    """Bucket of each vector, for each table."""
    directions, shift = _directions(unit.shape[1])
    return [bucket_numbers(np.floor((unit @ directions[t] + shift[t]) / SLOT).astype(np.int64), t) for t in range(TABLES)]


def probed_buckets(unit: np.ndarray) -> list[list[np.ndarray]]:
    """Buckets to visit for each vector, for each table, in the order of their chance to hold a near one."""
    directions, shift = _directions(unit.shape[1])
    edges = np.arange(-REACH, REACH + 2) * SLOT
    edges[0], edges[-1] = -np.inf, np.inf
    slots = np.stack(np.meshgrid(*[np.arange(-REACH, REACH + 1)] * DIRECTIONS, indexing="ij"), axis=-1).reshape(-1, DIRECTIONS)
    found = []
    for t in range(TABLES):
        numbers = bucket_numbers(slots, t)
        centre = AIMED_AT * (unit @ directions[t]) + shift[t]
        below = _normal((edges - centre[:, :, None]) / np.sqrt(1 - AIMED_AT ** 2))
        visits = []
        for each in np.diff(below, axis=2):
            chance = each[0]
            for more in each[1:]:
                chance = np.outer(chance, more).ravel()
            order = np.argsort(-chance, kind="stable")
            visits.append(numbers[order[: int(np.searchsorted(np.cumsum(chance[order]), COVERED)) + 1]])
        found.append(visits)
    return found


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(probing: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeat each row for its buckets; vectors of different lengths never share one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            widths = whole.column("width").to_numpy()
            for width in np.unique(widths):
                batch = whole.filter(pa.array(widths == width))
                unit = _unit(batch.column("vector"))
                for found in probed_buckets(unit) if probing else own_buckets(unit):
                    sizes = [len(v) for v in found] if probing else np.ones(len(found), np.int64)
                    rows = batch.take(pa.array(np.repeat(np.arange(len(found)), sizes)))
                    yield rows.append_column("bucket", pa.array(np.concatenate(found) if probing else found))
    return run


def cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each of others; equal vectors get equal values wherever they stand."""
    length = lambda x: np.sqrt((x * x).sum(axis=-1))
    return (others * query).sum(axis=1) / (length(others) * length(query))


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            plain = [t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(t.num_rows, -1) for t in (queries, vectors)]
            plain = [x / np.abs(x).max(axis=1, keepdims=True) if np.abs(x).max() > 1e100 or np.abs(x).max(axis=1).min() < 1e-100 else x for x in plain]
            unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in plain]
            ids = vectors.column("vec_id").to_numpy()
            for query, vector, close in zip(queries.column("vec_id").to_numpy(), plain[0], unit[0] @ unit[1].T):
                close[ids == query] = -np.inf
                least = np.partition(close, -k)[-k] if len(close) > k else -2.0
                near = np.flatnonzero(close >= max(least - 1e-9, -2.0))
                exact = cosines(vector, plain[1][near])
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), query), ids[near][best], exact[best]))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*found))})
    return run


def _meet(asked: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """Best vectors for each query out of the buckets that both are in, block by block."""
    key = ["width", "bucket"]
    blocks = lambda rows, name: rows.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    parts = blocks(held, "parts").join(blocks(asked, "asked_parts"), key)
    part = lambda of: F.pmod(F.xxhash64("vec_id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    held = held.join(parts, key).withColumn("part", part("parts")).withColumn("asked_part", every("asked_parts")).drop("parts", "asked_parts")
    asked = asked.join(parts, key).withColumn("asked_part", part("asked_parts")).withColumn("part", every("parts")).drop("parts", "asked_parts")
    block = [*key, "part", "asked_part"]
    return (asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInArrow(_best_of_block(k), "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest found in ``vectors(vec_id, embedding)`` for each row of ``queries`` of the same form.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. A query's own id is no candidate. Rows
    whose id or vector is null, and vectors that are empty, zero or hold a null or
    non-finite component take no part. Other input columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def sound(rows: DataFrame) -> DataFrame:
        fine = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where("vec_id is not null").where(fine).withColumn("width", F.size("vector"))

    fields = f"vec_id long, vector {dict(vectors.dtypes)['embedding']}, width int, bucket long"
    held, asked = sound(vectors), sound(queries)
    found = _meet(asked.mapInArrow(_hashed(True), fields), held.mapInArrow(_hashed(False), fields), k).checkpoint()

    # A query that met too few vectors, as in a small table, is compared with all.
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        all_of = lambda rows: rows.withColumn("bucket", F.lit(-1).cast("long"))
        found = found.join(enough, "query_id", "left_semi").unionByName(_meet(all_of(short), all_of(held), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

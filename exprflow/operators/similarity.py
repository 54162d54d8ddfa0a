"""Similarities and distances between samples and between features.

Two plans cover all of them:

* **Sample pairs** (few columns, many rows): each feature's values are packed
  into one array in sample order; every task folds its rows into ``S x S``
  partial sums with matrix products (``mapInPandas``) and one ``groupBy(a, b)``
  adds the partials. Shuffle size is ``tasks x S^2``, independent of features.
* **Feature pairs** (all pairs of up to ~60k probe sets): features are hashed
  into ``B`` blocks, each packed row is sent to the ``B`` block pairs it takes
  part in, and every block pair is one ``applyInPandas`` group that scores all
  its pairs with masked matrix products. A group holds two blocks, so its size
  is fixed by the block size, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ------------------------------------------------------------------ packing

def sample_index(long_df: DataFrame, sample: str) -> DataFrame:
    """``(sample, idx)``: 0-based position of each sample in id order (one row per sample)."""
    from pyspark.sql import Window
    ids = long_df.select(sample).distinct()
    return ids.withColumn("idx", (F.row_number().over(Window.orderBy(sample)) - 1).cast("int"))


def pack_rows(long_df: DataFrame, feature: str, sample: str, value: str,
              index: DataFrame, n_samples: int) -> DataFrame:
    """``(feature, vec)``: one array of length ``n_samples`` per feature, null where absent.

    Entries are sorted by sample index; a complete feature's vector is the
    sorted values as they are (``n log n``). Only features with gaps fall back
    to a lookup per position.
    """
    pairs = long_df.join(index, sample).select(
        feature, F.col("idx"), F.col(value).cast("double").alias("_v"))
    packed = pairs.groupBy(feature).agg(F.array_sort(F.collect_list(F.struct("idx", "_v")))
                                        .alias("_e"))
    dense = F.transform(F.col("_e"), lambda x: x["_v"])
    gappy = F.transform(F.sequence(F.lit(0), F.lit(n_samples - 1)),
                        lambda i: F.element_at(F.map_from_entries(F.col("_e")), i))
    return packed.select(feature, F.when(F.size("_e") == n_samples, dense).otherwise(gappy)
                         .alias("vec"))


def _stack(col) -> np.ndarray:
    if len(col) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(np.asarray(v, dtype=object), dtype=float) for v in col])


# ------------------------------------------------------------- sample pairs

_PAIR_FIELDS = ["n", "sx", "sy", "sxx", "syy", "sxy", "sabs"]


def _sample_partials(n_samples: int, with_abs: bool):
    def fold(batches):
        S = n_samples
        acc = {k: np.zeros((S, S)) for k in _PAIR_FIELDS}
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            X = _stack(pdf["vec"])
            M = ~np.isnan(X)
            Mf = M.astype(float)
            X0 = np.where(M, X, 0.0)
            acc["n"] += Mf.T @ Mf
            acc["sx"] += X0.T @ Mf
            acc["sy"] += Mf.T @ X0
            acc["sxx"] += (X0 * X0).T @ Mf
            acc["syy"] += Mf.T @ (X0 * X0)
            acc["sxy"] += X0.T @ X0
            if with_abs:
                for a in range(S):
                    both = Mf[:, a:a + 1] * Mf
                    acc["sabs"][a] += (np.abs(X0[:, a:a + 1] - X0) * both).sum(axis=0)
        if not seen:
            return
        a_idx, b_idx = np.triu_indices(S, k=1)
        out = {"a": a_idx.astype("int32"), "b": b_idx.astype("int32")}
        for k in _PAIR_FIELDS:
            out[k] = acc[k][a_idx, b_idx]
        yield pd.DataFrame(out)
    return fold


def sample_pair_sums(long_df: DataFrame, feature: str, sample: str, value: str,
                     with_abs: bool = True) -> DataFrame:
    """Pairwise-complete sums for every sample pair ``a < b`` (by id).

    Columns: ``a, b`` (sample ids), ``n, sx, sy, sxx, syy, sxy, sabs`` where
    ``sx = sum x_a``, ``sy = sum x_b``, ``sabs = sum |x_a - x_b|`` over the
    features present in both samples.
    """
    index = sample_index(long_df, sample).cache()
    n_samples = index.count()
    packed = pack_rows(long_df, feature, sample, value, index, max(n_samples, 1))
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]
                          + [T.StructField(k, T.DoubleType()) for k in _PAIR_FIELDS])
    partials = packed.mapInPandas(_sample_partials(n_samples, with_abs), schema)
    sums = partials.groupBy("a", "b").agg(*[F.sum(k).alias(k) for k in _PAIR_FIELDS])
    ia = index.select(F.col("idx").alias("a"), F.col(sample).alias("_sa"))
    ib = index.select(F.col("idx").alias("b"), F.col(sample).alias("_sb"))
    return (sums.join(ia, "a").join(ib, "b")
            .select(F.col("_sa").alias("a"), F.col("_sb").alias("b"), *_PAIR_FIELDS))


def pearson_from_sums(tol: float = 1e-10):
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    vx = F.col("sxx") - sx * sx / n
    vy = F.col("syy") - sy * sy / n
    cov = F.col("sxy") - sx * sy / n
    ok = (n >= 2) & (vx > tol * F.col("sxx")) & (vy > tol * F.col("syy")) & (vx > 0) & (vy > 0)
    r = cov / F.sqrt(vx * vy)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def euclid_from_sums():
    d2 = F.col("sxx") + F.col("syy") - 2 * F.col("sxy")
    return F.sqrt(F.greatest(d2, F.lit(0.0)))


# ------------------------------------------------------------ feature pairs

def _pair_frame(ids_x, ids_y, values, keep, same_block):
    p, q = len(ids_x), len(ids_y)
    ix = np.repeat(np.arange(p), q)
    iy = np.tile(np.arange(q), p)
    ax = np.asarray(ids_x, dtype=object)[ix]
    by = np.asarray(ids_y, dtype=object)[iy]
    mask = keep.reshape(-1)
    if same_block:
        mask = mask & (ax < by)
    else:
        mask = mask & (ax != by)
    ax, by = ax[mask], by[mask]
    lo = np.where(ax < by, ax, by)
    hi = np.where(ax < by, by, ax)
    cols = {"a": lo, "b": hi}
    for name, arr in values.items():
        cols[name] = arr.reshape(-1)[mask]
    return pd.DataFrame(cols)


def correlation_kernel(min_n: int = 3, min_score: float | None = None, tol: float = 1e-10):
    """|Pearson| over pairwise-complete samples for all pairs of two blocks."""
    def score(X, Y):
        Mx, My = ~np.isnan(X), ~np.isnan(Y)
        Mxf, Myf = Mx.astype(float), My.astype(float)
        with np.errstate(invalid="ignore", divide="ignore"):
            X0 = np.where(Mx, X - np.nanmean(np.where(Mx, X, np.nan), axis=1, keepdims=True), 0.0)
            Y0 = np.where(My, Y - np.nanmean(np.where(My, Y, np.nan), axis=1, keepdims=True), 0.0)
        X0 = np.nan_to_num(X0)
        Y0 = np.nan_to_num(Y0)
        n = Mxf @ Myf.T
        sx = X0 @ Myf.T
        sy = Mxf @ Y0.T
        sxx = (X0 * X0) @ Myf.T
        syy = Mxf @ (Y0 * Y0).T
        sxy = X0 @ Y0.T
        with np.errstate(invalid="ignore", divide="ignore"):
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            r = (sxy - sx * sy / n) / np.sqrt(vx * vy)
        ok = (n >= min_n) & (vx > tol * sxx) & (vy > tol * syy) & (vx > 0) & (vy > 0)
        r = np.where(ok, np.clip(np.abs(r), 0.0, 1.0), np.nan)
        keep = np.ones_like(r, dtype=bool) if min_score is None else (ok & (r >= min_score))
        return {"score": r, "n": n.astype("int64")}, keep
    return score, [("score", T.DoubleType()), ("n", T.LongType())]


def euclid_kernel():
    """Euclidean distance over complete vectors for all pairs of two blocks."""
    def score(X, Y):
        X0, Y0 = np.nan_to_num(X), np.nan_to_num(Y)
        d2 = (X0 * X0).sum(1)[:, None] + (Y0 * Y0).sum(1)[None, :] - 2 * X0 @ Y0.T
        d = np.sqrt(np.maximum(d2, 0.0))
        return {"d": d}, np.ones_like(d, dtype=bool)
    return score, [("d", T.DoubleType())]


def top_difference_kernel(k: int):
    """Root mean square of the ``k`` largest differences for all pairs of two blocks; gaps take no part."""
    def score(X, Y):
        d = np.full((len(X), len(Y)), np.nan)
        for i, x in enumerate(X):
            squares = (Y - x) ** 2
            squares = np.where(np.isnan(squares), -1.0, squares)
            if squares.shape[1] > k:
                squares = np.partition(squares, squares.shape[1] - k, axis=1)[:, -k:]
            top = -np.sort(-squares, axis=1)
            n = (top >= 0).sum(axis=1)
            some = n > 0
            d[i, some] = np.sqrt(np.cumsum(np.maximum(top, 0.0), axis=1)[some, -1] / n[some])
        return {"d": d}, np.ones_like(d, dtype=bool)
    return score, [("d", T.DoubleType())]


def _shrink_entropy(counts: np.ndarray, k: int) -> np.ndarray:
    """Shrinkage entropy (Hausser and Strimmer) in nats along axis 0."""
    n = counts.sum(axis=0)
    with np.errstate(invalid="ignore", divide="ignore"):
        u = counts / n
        target = 1.0 / k
        s2 = (u * u).sum(axis=0)
        den = (n - 1.0) * ((target - u) ** 2).sum(axis=0)
        lam = np.where(den == 0, 1.0, (1.0 - s2) / den)
        lam = np.clip(lam, 0.0, 1.0)
        p = lam * target + (1.0 - lam) * u
        h = -np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0)), 0.0).sum(axis=0)
    return np.where(n > 0, h, np.nan)


#: Joint counts, over all pairs of bins, that mutual information holds at a time.
JOINT_COUNTS = 2_000_000


def mutual_information_kernel(nbins: int, at_once: int = JOINT_COUNTS):
    """Shrinkage mutual information between discretised rows of two blocks.

    A few of the first block's rows are scored at a time, fewer the more bins there
    are, so that ``at_once`` joint counts bound the memory.
    """
    def part(X, uy):
        p, q = X.shape[0], uy[0].shape[0]
        ux = [(X == b).astype(float) for b in range(1, nbins + 1)]
        joint = np.empty((nbins, nbins, p, q))
        for i in range(nbins):
            for j in range(nbins):
                joint[i, j] = ux[i] @ uy[j].T
        hx = _shrink_entropy(joint.sum(axis=1), nbins)
        hy = _shrink_entropy(joint.sum(axis=0), nbins)
        hxy = _shrink_entropy(joint.reshape(nbins * nbins, p, q), nbins * nbins)
        return hx + hy - hxy

    def score(X, Y):
        uy = [(Y == b).astype(float) for b in range(1, nbins + 1)]
        step = max(1, at_once // (nbins * nbins * max(len(Y), 1)))
        mi = np.concatenate([part(X[i:i + step], uy) for i in range(0, max(len(X), 1), step)])
        return {"mi": mi}, np.ones_like(mi, dtype=bool)
    return score, [("mi", T.DoubleType())]


def block_pairs(packed: DataFrame, feature: str, kernel: tuple[Callable, list],
                block_size: int = 512, n_blocks: int | None = None) -> DataFrame:
    """Score every unordered pair of distinct features with ``kernel``.

    Output ``(a, b, <kernel columns>)`` with ``a < b``; each pair appears once.
    """
    score, out_fields = kernel
    if n_blocks is None:
        n = packed.count()
        n_blocks = max(1, math.ceil(n / block_size))
    B = int(n_blocks)
    blk = F.pmod(F.xxhash64(F.col(feature)), F.lit(B)).cast("int")
    others = F.sequence(F.lit(0), F.lit(B - 1))
    routed = (packed.withColumn("_blk", blk)
              .withColumn("_other", F.explode(others))
              .withColumn("bi", F.least("_blk", "_other"))
              .withColumn("bj", F.greatest("_blk", "_other"))
              .select("bi", "bj", "_blk", F.col(feature).alias("_id"), "vec"))
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]
                          + [T.StructField(n, t) for n, t in out_fields])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        left = pdf[pdf["_blk"] == bi]
        right = left if bi == bj else pdf[pdf["_blk"] == bj]
        if left.empty or right.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        X, Y = _stack(left["vec"]), _stack(right["vec"])
        values, keep = score(X, Y)
        frame = _pair_frame(left["_id"].to_numpy(), right["_id"].to_numpy(), values, keep,
                            bi == bj)
        return frame

    return routed.groupBy("bi", "bj").applyInPandas(run, schema)


def point_density(points: DataFrame, width_x: float, width_y: float, block_size: int = 2048) -> DataFrame:
    """Normal kernel density at each of ``points(x, y, n)``, distinct places that hold ``n`` points each; adds ``density``.

    Points are dealt to blocks, and each pair of blocks is one group that adds up
    what the second block's points give to the first one's. Every point counts,
    near or far.
    """
    dealt = points.withColumn("own", F.pmod(F.xxhash64("x", "y"), F.lit(max(1, math.ceil(points.count() / block_size)))).cast("int")).checkpoint()
    total, blocks = dealt.agg(F.sum("n"), F.max("own")).first()
    if not total:
        return points.withColumn("density", F.lit(None).cast("double"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks))).alias("other")
    given = dealt.select("x", "y", "n", F.col("own").alias("giver"), every).select("x", "y", "n", F.col("other").alias("own"), F.col("giver").alias("other"))
    asked = dealt.select("x", "y", F.lit(0).cast(dealt.schema["n"].dataType).alias("n"), "own", every)

    def add(both: pd.DataFrame) -> pd.DataFrame:
        asking, giving = both[both["n"] == 0], both[both["n"] > 0]
        sums = np.zeros(len(asking))
        for begin in range(0, len(giving), 256):
            part = giving.iloc[begin: begin + 256]
            apart = (((asking["x"].to_numpy()[:, None] - part["x"].to_numpy()) / width_x) ** 2
                     + ((asking["y"].to_numpy()[:, None] - part["y"].to_numpy()) / width_y) ** 2)
            sums += np.exp(-apart / 2) @ part["n"].to_numpy(dtype=float)
        return pd.DataFrame({"x": asking["x"], "y": asking["y"], "sums": sums})

    parts = asked.unionByName(given).groupBy("own", "other").applyInPandas(add, "x double, y double, sums double")
    return parts.groupBy("x", "y").agg((F.sum("sums") / (2 * math.pi * width_x * width_y * total)).alias("density"))

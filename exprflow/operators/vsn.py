"""Variance-stabilising normalisation (Huber et al. 2002).

Every array ``i`` gets an affine map inside an arcsine: ``h(y) = asinh(a_i +
b_i y)``, chosen so that the transformed values of a probe set share one mean
and one variance across arrays. The parameters maximise the profile
likelihood

    -N/2 log(sum r^2) + sum (log b_i - 1/2 log(1 + (a_i + b_i y)^2))

with ``r`` the residual from the probe set's mean of ``h``. Only ``2 x
arrays`` numbers are optimised (quasi-Newton on the driver). Probe sets are
packed once into one array per probe set, so each evaluation of the
likelihood and its gradient is one pass over them that returns per-array
partial sums: no shuffle of the cells. Robustness comes from trimming:
after a fit, probe sets whose residual sum of squares lies above a quantile
are left out of the next fit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.operators.similarity import pack_rows


_SUMS = ["rss", "n", "jac", "ga_r", "ga_j", "gb_r", "gb_j"]


def _partial_sums(a: np.ndarray, b: np.ndarray):
    """Per-batch partial sums of the likelihood terms, one array of length ``n`` each."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            Y = np.vstack([np.asarray(v, dtype=float) for v in pdf["vec"]])
            ok = ~np.isnan(Y)
            Yz = np.where(ok, Y, 0.0)
            z = a[None, :] + b[None, :] * Yz
            h = np.arcsinh(z)
            cnt = ok.sum(axis=1, keepdims=True)
            mu = np.where(ok, h, 0.0).sum(axis=1, keepdims=True) / np.maximum(cnt, 1)
            r = np.where(ok, h - mu, 0.0)
            q = np.sqrt(1.0 + z * z)
            sums = {
                "rss": (r * r).sum(axis=0), "n": ok.sum(axis=0).astype(float),
                "jac": np.where(ok, np.log(b)[None, :] - np.log(q), 0.0).sum(axis=0),
                "ga_r": (r / q).sum(axis=0), "ga_j": np.where(ok, z / (q * q), 0.0).sum(axis=0),
                "gb_r": (r * Yz / q).sum(axis=0),
                "gb_j": np.where(ok, 1.0 / b[None, :] - z * Yz / (q * q), 0.0).sum(axis=0)}
            yield pd.DataFrame({k: [v.tolist()] for k, v in sums.items()})
    return run


def _evaluate(packed: DataFrame, params: np.ndarray, n_arrays: int):
    """Profile log-likelihood and gradient for ``params = [a_0.., log b_0..]``.

    One pass over the packed probe sets with no shuffle: each Arrow batch
    returns one row of per-array partial sums (``7 x arrays`` numbers), and
    the driver adds those few rows.
    """
    a = params[:n_arrays]
    b = np.exp(params[n_arrays:])
    schema = T.StructType([T.StructField(k, T.ArrayType(T.DoubleType())) for k in _SUMS])
    parts = packed.mapInPandas(_partial_sums(a, b), schema).collect()   # one row per batch
    tot = {k: np.zeros(n_arrays) for k in _SUMS}
    for row in parts:
        for k in _SUMS:
            tot[k] += np.asarray(row[k], dtype=float)
    S = tot["rss"].sum()
    N = tot["n"].sum()
    ll = -N / 2 * math.log(max(S, 1e-300)) + tot["jac"].sum()
    ga = -N / S * tot["ga_r"] - tot["ga_j"]
    gb = (-N / S * tot["gb_r"] + tot["gb_j"]) * b
    return ll, np.r_[ga, gb]


def _maximise(f, x0: np.ndarray, iters: int = 80, memory: int = 8, tol: float = 1e-8):
    """L-BFGS ascent with a backtracking line search (``f`` returns value and gradient).

    Returns the point, its value and whether the ascent ended within ``iters`` steps.
    """
    x = x0.copy()
    val, grad = f(x)
    s_hist, y_hist = [], []
    for _ in range(iters):
        q = grad.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            rho = 1.0 / y.dot(s)
            al = rho * s.dot(q)
            alphas.append((rho, al, s, y))
            q = q - al * y
        if y_hist:
            q = q * (s_hist[-1].dot(y_hist[-1]) / y_hist[-1].dot(y_hist[-1]))
        else:
            q = q / max(np.abs(q).max(), 1.0)
        for rho, al, s, y in reversed(alphas):
            be = rho * y.dot(q)
            q = q + s * (al - be)
        step = 1.0
        while True:
            cand = x + step * q
            cval, cgrad = f(cand)
            if np.isfinite(cval) and cval >= val + 1e-4 * step * grad.dot(q):
                break
            step /= 2
            if step < 1e-8:
                return x, val, True
        s, y = cand - x, grad - cgrad
        if s.dot(y) < 0:
            # ascent: curvature pairs are gradient decreases
            s_hist.append(s)
            y_hist.append(-y)
            s_hist, y_hist = s_hist[-memory:], y_hist[-memory:]
        moved = abs(cval - val) / max(abs(val), 1.0)
        x, val, grad = cand, cval, cgrad
        if moved < tol:
            return x, val, True
    return x, val, False


def fit_vsn(values: DataFrame, trim: float = 0.9, rounds: int = 2, sample: str = "sample_id"):
    """Fit the per-array offsets and factors; returns ``(sample, offset, factor, converged)``.

    ``values``: ``(sample, probeset_id, value)`` on the linear scale. Probe sets
    are packed once into one array per probe set (arrays in a fixed order).
    """
    spark = values.sparkSession
    v = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    arrays = sorted(r[0] for r in v.select(sample).distinct().collect())  # one per array
    n = len(arrays)
    idx = spark.createDataFrame(list(enumerate(arrays)), f"idx int, {sample} string")
    packed = pack_rows(v, "probeset_id", sample, "value", idx.select(sample, "idx"), n)
    packed = packed.checkpoint()
    scale = (v.join(F.broadcast(idx), sample).groupBy("idx")
             .agg(F.percentile(F.abs("value"), 0.5).alias("m")).collect())
    m = {r["idx"]: r["m"] or 1.0 for r in scale}
    params = np.r_[np.zeros(n), [-math.log(max(m.get(i, 1.0), 1e-9)) for i in range(n)]]
    use = packed
    for _ in range(rounds):
        params, _, converged = _maximise(lambda p: _evaluate(use, p, n), params)
        a, b = params[:n], np.exp(params[n:])

        def rss(batches, a=a, b=b):
            for pdf in batches:
                Y = np.vstack([np.asarray(x, dtype=float) for x in pdf["vec"]])
                h = np.arcsinh(a[None, :] + b[None, :] * Y)
                yield pd.DataFrame({"probeset_id": pdf["probeset_id"],
                                    "rss": np.nansum((h - np.nanmean(h, axis=1, keepdims=True)) ** 2,
                                                     axis=1)})

        per = packed.mapInPandas(rss, "probeset_id string, rss double")
        cut = per.agg(F.percentile("rss", trim)).first()[0]
        keep = per.filter(F.col("rss") <= cut).select("probeset_id")
        use = packed.join(keep, "probeset_id", "left_semi").checkpoint()
    return spark.createDataFrame(
        [(arrays[i], float(params[i]), float(math.exp(params[n + i])), converged) for i in range(n)],
        f"{sample} string, offset double, factor double, converged boolean")


def apply_vsn(values: DataFrame, params: DataFrame, sample: str = "sample_id") -> DataFrame:
    """Transformed values ``asinh(a + b y) / ln 2`` (a generalised log2 scale)."""
    return (values.join(F.broadcast(params), sample)
            .select(sample, "probeset_id",
                    (F.asinh(F.col("offset") + F.col("factor") * F.col("value")) / math.log(2))
                    .alias("value")))

"""Probe-set summarisation by one-factor analysis with a Laplace prior.

Within a probe set, the centred log2 probe values of array ``k`` follow
``x_k = lambda z_k + e_k`` with one hidden expression ``z_k``, loadings
``lambda`` (one per probe) and independent probe noise ``e ~ N(0, Psi)``
(Hochreiter, Clevert and Obermayer 2006). The hidden expression has a Laplace
prior: most arrays stay near the common level and a few differ much. Its
posterior has no closed form, so each array gets a scale ``xi_k`` of its own, for
which the normal density of precision ``sqrt(2) / xi_k`` touches the prior from
below (Girolami 2001). The loadings have a normal prior around 0, so probe sets
whose probes don't move together end with loadings near 0.

* The summarised value of an array is the probe set's mean level plus the
  mean loading times ``E[z_k]``, on the log2 scale of the input.
* ``var_z`` of an array is the posterior variance of ``z_k`` as a share of what it
  is without any data: near 1 the probes tell nothing, and it can exceed 1
  where the scale of a far-off array is wide. A probe set is informative when its mean over the arrays is below ``threshold``.

Probe sets are dealt to the tasks whole, and a task fits many at a time: those with
equally many probes and arrays share each step of the fit. How many it holds is
bounded by their number of values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_NOISE = 1e-4
MIN_SPREAD = 1e-9     # probe values closer than this are equal
UNINFORMED = 0.5      # posterior variance of the hidden expression without data
AT_ONCE = 200_000     # probe values that a task fits together


def fit_factors(X: np.ndarray, weight: float = 0.5, tol: float = 1e-6, steps: int = 20_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variational EM for probe sets of one shape; ``X`` is probe sets x probes x arrays (log2).

    ``weight`` times the number of probes is the precision of the loadings' prior.
    Returns the summary and ``var_z`` of each probe set and array, and for each probe set whether
    loadings and scales moved by less than ``tol`` within ``steps`` steps. A probe set
    that has settled takes no further steps, so its result does not depend on the others.
    """
    _, p, n = X.shape
    level = X.mean(axis=2, keepdims=True)
    middle = level.mean(axis=(1, 2))
    sd = (X - level).std(axis=(1, 2))
    summary, var_z, settled = np.repeat(middle[:, None], n, axis=1), np.ones((len(X), n)), sd < MIN_SPREAD

    at = np.flatnonzero(~settled)                 # the probe sets still being fitted
    Xs = (X[at] - level[at]) / sd[at, None, None]
    power = np.maximum((Xs ** 2).mean(axis=2), MIN_NOISE)
    loadings = np.sqrt(0.75 * power)
    noise = np.maximum(power - loadings ** 2, MIN_NOISE)
    scale = np.ones((len(at), n))

    def posterior() -> tuple[np.ndarray, np.ndarray]:
        variance = 1.0 / ((loadings ** 2 / noise).sum(axis=1, keepdims=True) + np.sqrt(2.0) / scale)
        return ((loadings / noise)[:, None, :] @ Xs)[:, 0] * variance, variance

    for step in range(1, steps + 1):
        if not len(at):
            break
        z, variance = posterior()
        zz = z ** 2 + variance
        rescaled = np.sqrt(zz)
        shared = (Xs @ z[:, :, None])[:, :, 0] / n
        new = shared / (zz.mean(axis=1, keepdims=True) + weight * p * noise)
        noise = np.maximum(power - new * shared, MIN_NOISE)
        still = np.maximum(np.abs(new - loadings).max(axis=1), np.abs(rescaled - scale).max(axis=1)) < tol
        loadings, scale = new, rescaled
        done = still if step < steps else np.ones(len(at), dtype=bool)
        if done.any():
            z, variance = posterior()
            ended = at[done]
            summary[ended] = middle[ended, None] + (loadings.mean(axis=1) * sd[at])[done, None] * z[done]
            var_z[ended], settled[ended] = variance[done] / UNINFORMED, still[done]
            at, Xs, power, loadings, noise, scale = (a[~done] for a in (at, Xs, power, loadings, noise, scale))
    return summary, var_z, settled


def fit_factor(X: np.ndarray, weight: float = 0.5, tol: float = 1e-6, steps: int = 20_000) -> tuple[np.ndarray, np.ndarray, bool]:
    """:func:`fit_factors` for one probe set; ``X`` is probes x arrays."""
    summary, var_z, settled = fit_factors(X[None], weight, tol, steps)
    return summary[0], var_z[0], bool(settled[0])


def _fit_sets(cells: pd.DataFrame, weight: float) -> Iterator[pd.DataFrame]:
    """Results of the whole probe sets in ``cells``, a frame for each number of probes and arrays."""
    keys = ["probeset_id", "probe_id", "sample_id"]
    means = cells.dropna(subset=["probe_id", "sample_id", "value"]).groupby(keys, dropna=False)["value"].mean().reset_index()
    sets = means.groupby("probeset_id", dropna=False)
    arrays = sets["sample_id"].transform("nunique")
    means = means[(arrays >= 2) & (means.groupby(keys[:2], dropna=False)["value"].transform("size") == arrays)]
    shape = means.groupby("probeset_id", dropna=False)["value"].transform("size")
    for (n, size), part in means.groupby([arrays[means.index], shape]):
        probes = size // n
        values = part["value"].to_numpy(dtype=float).reshape(-1, probes, n)
        summary, var_z, settled = fit_factors(values, weight)
        first = np.arange(len(part)) % size < n   # each probe set's arrays, once
        yield pd.DataFrame({"sample_id": part["sample_id"][first].astype(str), "probeset_id": part["probeset_id"][first], "value": summary.ravel(),
                            "var_z": var_z.ravel(), "n_probes": probes, "converged": np.repeat(settled, n)})


def summarize(cells: DataFrame, weight: float = 0.5, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """``cells``: ``(sample_id, probeset_id, probe_id, value)`` on the log2 scale.

    Returns ``(summaries, calls)``: ``(sample_id, probeset_id, value, var_z)`` and
    ``(probeset_id, n_probes, var_z, informative, converged)``. Probes without a
    value on every array take no part.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size < AT_ONCE:
                continue
            rows = pd.concat(held, ignore_index=True)
            codes = pd.factorize(rows["probeset_id"])[0]
            open_set = codes == codes[-1]         # its other cells may still come
            held, size = [rows[open_set]], int(open_set.sum())
            if not open_set.all():
                yield from _fit_sets(rows[~open_set], weight)
        if size:
            yield from _fit_sets(pd.concat(held, ignore_index=True), weight)

    dealt = cells.select("sample_id", "probeset_id", "probe_id", "value").repartition("probeset_id").sortWithinPartitions("probeset_id")
    out = dealt.mapInPandas(
        fit, "sample_id string, probeset_id string, value double, var_z double, n_probes bigint, converged boolean")
    out = out.checkpoint()
    summaries = out.select("sample_id", "probeset_id", "value", "var_z")
    calls = (out.groupBy("probeset_id")
             .agg(F.first("n_probes").alias("n_probes"), F.avg("var_z").alias("var_z"),
                  F.first("converged").alias("converged"))
             .select("probeset_id", "n_probes", "var_z", (F.col("var_z") < threshold).alias("informative"), "converged"))
    return summaries, calls

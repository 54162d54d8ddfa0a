"""Vectorised distribution tails and special functions in NumPy.

Spark SQL has no ``erf``, incomplete beta or digamma, so these run inside
Arrow-batched pandas UDFs (:mod:`exprflow.functions.columns`). Upper tails are
computed directly, never as ``1 - cdf``, so p-values far below 1e-9 keep their
precision.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

_EPS = 1e-15
_TINY = 1e-300

_lgamma = np.frompyfunc(math.lgamma, 1, 1)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def lgamma(x):
    return np.asarray(_lgamma(np.asarray(x, dtype=float)), dtype=float)


def norm_sf(z):
    """Upper tail of the standard normal."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = ~np.isnan(z)
    out[ok] = np.asarray(_erfc(z[ok] / math.sqrt(2.0)), dtype=float) / 2.0
    return out


def _betacf(a, b, x, iters=300):
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        # each element stops at its own convergence, so a value never depends on its batch
        active &= ~(np.abs(delta - 1.0) < 1e-14)
        if not active.any():
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta ``I_x(a, b)``, elementwise."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    out = np.full(x.shape, np.nan)
    ok = ~(np.isnan(a) | np.isnan(b) | np.isnan(x)) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if not mid.any():
        return out
    a_, b_, x_ = a[mid], b[mid], x[mid]
    lbt = lgamma(a_ + b_) - lgamma(a_) - lgamma(b_) + a_ * np.log(x_) + b_ * np.log1p(-x_)
    bt = np.exp(lbt)
    direct = x_ < (a_ + 1.0) / (a_ + b_ + 2.0)
    res = np.empty_like(x_)
    if direct.any():
        res[direct] = bt[direct] * _betacf(a_[direct], b_[direct], x_[direct]) / a_[direct]
    if (~direct).any():
        flip = ~direct
        res[flip] = 1.0 - bt[flip] * _betacf(b_[flip], a_[flip], 1.0 - x_[flip]) / b_[flip]
    out[mid] = res
    return out


def t_sf2(t, df):
    """Two-sided p-value of Student's t with ``df`` degrees of freedom (``df`` may be inf)."""
    t = np.asarray(t, float)
    df = np.broadcast_to(np.asarray(df, float), t.shape)
    out = np.full(t.shape, np.nan)
    inf = np.isinf(df) & ~np.isnan(t)
    if inf.any():
        out[inf] = 2.0 * norm_sf(np.abs(t[inf]))
    fin = ~np.isinf(df) & ~np.isnan(t) & ~np.isnan(df) & (df > 0)
    if fin.any():
        tt, dd = t[fin], df[fin]
        out[fin] = betainc(dd / 2.0, 0.5, dd / (dd + tt * tt))
    return np.minimum(out, 1.0)


def f_sf(f, df1, df2):
    """Upper tail of the F distribution."""
    f, df1, df2 = np.broadcast_arrays(np.asarray(f, float), np.asarray(df1, float),
                                      np.asarray(df2, float))
    out = np.full(f.shape, np.nan)
    ok = ~(np.isnan(f) | np.isnan(df1) | np.isnan(df2)) & (df1 > 0) & (df2 > 0)
    neg = ok & (f <= 0)
    out[neg] = 1.0
    pos = ok & (f > 0)
    inf2 = pos & np.isinf(df2)
    if inf2.any():
        out[inf2] = chi2_sf(f[inf2] * df1[inf2], df1[inf2])
    fin = pos & ~np.isinf(df2)
    if fin.any():
        d1, d2, ff = df1[fin], df2[fin], f[fin]
        out[fin] = betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * ff))
    return out


def _gammainc_q(a, x, iters=500):
    """Regularised upper incomplete gamma ``Q(a, x)``."""
    out = np.empty_like(x)
    series = x < a + 1.0
    if series.any():
        aa, xx = a[series], x[series]
        ap = aa.copy()
        s = 1.0 / aa
        dl = s.copy()
        active = np.ones(xx.shape, dtype=bool)
        for _ in range(iters):
            ap += 1.0
            dl *= xx / ap
            s = np.where(active, s + dl, s)
            active &= ~(np.abs(dl) < np.abs(s) * 1e-15)
            if not active.any():
                break
        out[series] = 1.0 - s * np.exp(-xx + aa * np.log(xx) - lgamma(aa))
    cf = ~series
    if cf.any():
        aa, xx = a[cf], x[cf]
        b = xx + 1.0 - aa
        c = np.full_like(xx, 1.0 / _TINY)
        d = 1.0 / b
        h = d.copy()
        active = np.ones(xx.shape, dtype=bool)
        for i in range(1, iters + 1):
            an = -i * (i - aa)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < _TINY, _TINY, d)
            c = b + an / c
            c = np.where(np.abs(c) < _TINY, _TINY, c)
            d = 1.0 / d
            delta = d * c
            h = np.where(active, h * delta, h)
            active &= ~(np.abs(delta - 1.0) < 1e-15)
            if not active.any():
                break
        out[cf] = np.exp(-xx + aa * np.log(xx) - lgamma(aa)) * h
    return out


def chi2_sf(x, df):
    """Upper tail of chi-square with ``df`` degrees of freedom."""
    x, df = np.broadcast_arrays(np.asarray(x, float), np.asarray(df, float))
    out = np.full(x.shape, np.nan)
    ok = ~(np.isnan(x) | np.isnan(df)) & (df > 0)
    out[ok & (x <= 0)] = 1.0
    pos = ok & (x > 0)
    if pos.any():
        out[pos] = np.clip(_gammainc_q(df[pos] / 2.0, x[pos] / 2.0), 0.0, 1.0)
    return out


def digamma(x):
    """Digamma by upward recurrence and the asymptotic series."""
    x = np.array(x, dtype=float)
    res = np.zeros_like(x)
    small = x < 6.0
    while small.any():
        res[small] -= 1.0 / x[small]
        x[small] += 1.0
        small = x < 6.0
    inv = 1.0 / x
    inv2 = inv * inv
    res += (np.log(x) - 0.5 * inv
            - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (
                1.0 / 240 - inv2 * (1.0 / 132))))))
    return res


def trigamma(x):
    """Trigamma by upward recurrence and the asymptotic series."""
    x = np.array(x, dtype=float)
    res = np.zeros_like(x)
    small = x < 6.0
    while small.any():
        res[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
        small = x < 6.0
    inv = 1.0 / x
    inv2 = inv * inv
    res += inv + inv2 / 2.0 + inv * inv2 * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (
        1.0 / 42 - inv2 * (1.0 / 30))))
    return res


def trigamma_inverse(y, iters=50):
    """Solve ``trigamma(x) = y`` for ``y > 0`` by Newton's method."""
    y = np.asarray(y, float)
    x = np.where(y > 1e7, 1.0 / np.sqrt(y), np.where(y < 1e-6, 1.0 / y, 0.5 + 1.0 / y))
    for _ in range(iters):
        tri = trigamma(x)
        # Newton step: the derivative of trigamma is tetragamma
        dif = tri * (1.0 - tri / y) / _tetragamma(x)
        x = x + dif
        if np.all(-dif / x < 1e-8):
            break
    return x


def _tetragamma(x):
    x = np.array(x, dtype=float)
    res = np.zeros_like(x)
    small = x < 6.0
    while small.any():
        res[small] -= 2.0 / x[small] ** 3
        x[small] += 1.0
        small = x < 6.0
    inv = 1.0 / x
    inv2 = inv * inv
    res += -inv2 - inv2 * inv - inv2 * inv2 / 2.0 + inv2 ** 3 / 6.0 - inv2 ** 4 / 6.0
    return res


@lru_cache(maxsize=4096)
def rank_sum_null(n1: int, n2: int) -> np.ndarray:
    """Cumulative null distribution of ``W = R1 - n1(n1+1)/2`` without ties.

    ``cdf[w] = P(W <= w)``. The probability table follows the recursion on
    which group holds the largest observation:
    ``P[i,j](w) = i/(i+j) * P[i-1,j](w-j) + j/(i+j) * P[i,j-1](w)``.
    """
    prev_row = [np.ones(1) for _ in range(n2 + 1)]          # i = 0
    for i in range(1, n1 + 1):
        row = [np.ones(1)]                                    # j = 0
        for j in range(1, n2 + 1):
            size = i * j + 1
            arr = np.zeros(size)
            a = prev_row[j]
            arr[j:j + a.size] += (i / (i + j)) * a
            b = row[j - 1]
            arr[:b.size] += (j / (i + j)) * b
            row.append(arr)
        prev_row = row
    return np.cumsum(prev_row[n2])


def rank_sum_exact_p(w: float, n1: int, n2: int) -> float:
    """Two-sided exact p of the rank-sum statistic (no ties)."""
    cdf = rank_sum_null(n1, n2)
    wi = int(round(w))
    # The null distribution is symmetric; the lower tail keeps its digits where one minus the upper would not.
    return min(1.0, 2.0 * cdf[min(wi, n1 * n2 - wi)])


def rank_sum_p(w, n1, n2, ties, exact_limit=50, correct=True):
    """Two-sided rank-sum p-values, elementwise.

    Exact when both groups are below ``exact_limit`` and there are no ties;
    otherwise the normal approximation with tie-corrected variance and a 0.5
    continuity correction towards zero.
    """
    w = np.asarray(w, float)
    n1 = np.asarray(n1, float)
    n2 = np.asarray(n2, float)
    ties = np.asarray(ties, float)
    out = np.full(w.shape, np.nan)
    ok = ~np.isnan(w) & (n1 > 0) & (n2 > 0)
    exact = ok & (n1 < exact_limit) & (n2 < exact_limit) & (ties == 0)
    for i in np.flatnonzero(exact):
        out[i] = rank_sum_exact_p(w[i], int(n1[i]), int(n2[i]))
    approx = ok & ~exact
    if approx.any():
        a1, a2, aw, at = n1[approx], n2[approx], w[approx], ties[approx]
        n = a1 + a2
        z = aw - a1 * a2 / 2.0
        sigma = np.sqrt(a1 * a2 / 12.0 * ((n + 1.0) - at / (n * (n - 1.0))))
        corr = np.sign(z) * 0.5 if correct else 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            zz = (z - corr) / sigma
        p = 2.0 * norm_sf(np.abs(zz))
        p = np.where(sigma > 0, np.minimum(1.0, p), np.nan)
        out[approx] = p
    return out

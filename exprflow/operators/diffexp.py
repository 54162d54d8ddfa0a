"""Differential expression: rank-sum and t tests, linear models and empirical Bayes.

Inputs are long ``(feature, sample, value)`` frames plus a small sample table
carrying the group. Per-gene statistics are conditional aggregates in one
``groupBy(feature)``; only the distribution tails run in Arrow-batched UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprflow.functions import stats
from exprflow.functions.columns import (digamma_col, midrank, rank_sum_p, t_two_sided_p,
                                        trigamma_col)
from exprflow.operators.multitest import bh_adjust


def rank_sum_test(values: DataFrame, groups: DataFrame, first: str, second: str,
                  feature: str = "feature_id", sample: str = "sample_barcode",
                  value: str = "value", group: str = "group") -> DataFrame:
    """Two-sided Wilcoxon rank-sum test of ``first`` against ``second`` per feature.

    Mid-ranks come from windows partitioned by feature (one gene's samples per
    task). ``W = R1 - n1(n1+1)/2``; the p-value is exact below 50 per group
    without ties, else normal with tie-corrected variance and continuity
    correction. A constant feature gets null ``w`` and ``p_value``.
    """
    g = groups.select(sample, group).filter(F.col(group).isin(first, second))
    x = (values.join(g, sample)
         .filter(F.col(value).isNotNull() & ~F.isnan(value))
         .select(feature, group, F.col(value).cast("double").alias("_v")))
    ranked = x.withColumn("_r", midrank(F.col("_v"), [feature]))
    ties = (x.groupBy(feature, "_v").agg(F.count(F.lit(1)).alias("_t"))
            .groupBy(feature).agg(F.sum(F.pow(F.col("_t"), 3) - F.col("_t")).alias("ties"),
                                  F.count(F.lit(1)).alias("_distinct")))
    is1 = F.col(group) == first
    per = ranked.groupBy(feature).agg(
        F.sum(F.when(is1, F.col("_r"))).alias("_r1"),
        F.count_if(is1).alias("n1"), F.count_if(~is1).alias("n2"))
    res = per.join(ties, feature)
    n1 = F.col("n1")
    w = F.when((F.col("_distinct") > 1) & (n1 > 0) & (F.col("n2") > 0),
               F.col("_r1") - n1 * (n1 + 1) / 2)
    res = res.withColumn("w", w)
    return res.select(feature, "w",
                      rank_sum_p(F.col("w"), n1.cast("double"), F.col("n2").cast("double"),
                                 F.col("ties")).alias("p_value"), "n1", "n2")


def group_stats(values: DataFrame, groups: DataFrame, levels: Sequence[str],
                feature: str, sample: str, value: str, group: str) -> DataFrame:
    """Long per (feature, level): n, mean, sample variance over non-null values."""
    g = groups.select(sample, group).filter(F.col(group).isin(list(levels)))
    v = F.col(value)
    return (values.drop(group).join(g, sample)
            .filter(v.isNotNull() & ~F.isnan(v))
            .groupBy(feature, group)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var")))


def pooled_t_tests(values: DataFrame, groups: DataFrame, reference: str, others: Sequence[str],
                   feature: str = "probeset_id", sample: str = "sample_id",
                   value: str = "value", group: str = "population") -> DataFrame:
    """Pooled-variance t-test of ``reference`` against each other level.

    ``diff = mean(reference) - mean(other)``; contrasts are named by the other
    level. Null t and p when a group has under 2 values or the pooled variance is 0.
    """
    st = group_stats(values, groups, [reference, *others], feature, sample, value, group)
    ref = st.filter(F.col(group) == reference).select(
        feature, F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("var").alias("v1"))
    oth = st.filter(F.col(group) != reference).select(
        feature, F.col(group).alias("contrast"), F.col("n").alias("n2"),
        F.col("mean").alias("m2"), F.col("var").alias("v2"))
    grid = (values.select(feature).distinct()
            .withColumn("contrast", F.explode(F.array(*[F.lit(o) for o in others]))))
    j = grid.join(ref, feature, "left").join(oth, [feature, "contrast"], "left")
    n1, n2 = F.col("n1"), F.col("n2")
    df = n1 + n2 - 2
    s2 = ((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2")) / df
    ok = (n1 >= 2) & (n2 >= 2) & (s2 > 0)
    diff = F.col("m1") - F.col("m2")
    t = F.when(ok, diff / F.sqrt(s2 * (1.0 / n1 + 1.0 / n2)))
    out = j.select("contrast", feature, diff.alias("diff"), t.alias("t"),
                   F.when((n1 >= 1) & (n2 >= 1), df).cast("int").alias("df"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df").cast("double")))


def cell_means_fit(values: DataFrame, groups: DataFrame, levels: Sequence[str],
                   feature: str = "probeset_id", sample: str = "sample_id",
                   value: str = "value", group: str = "population") -> DataFrame:
    """Least squares on a cell-means design: one coefficient (the mean) per level.

    ``df = n - levels with data``, ``sigma2 = RSS / df`` (null when df = 0),
    ``amean`` = mean of all values. One row per (feature, level).
    """
    st = group_stats(values, groups, levels, feature, sample, value, group)
    per = st.groupBy(feature).agg(
        F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_k"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("_rss"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("amean"))
    df = (F.col("_n") - F.col("_k")).cast("int")
    per = per.select(feature, df.alias("df"),
                     F.when(df > 0, F.col("_rss") / df).alias("sigma2"), "amean")
    grid = per.withColumn(group, F.explode(F.array(*[F.lit(lv) for lv in levels])))
    return (grid.join(st.select(feature, group, F.col("mean").alias("coef"), F.col("n")),
                      [feature, group], "left")
            .select(feature, group, "coef", "sigma2", "df", "amean", F.coalesce("n", F.lit(0))
                    .alias("n")))


def contrasts_fit(fit: DataFrame, reference: str, others: Sequence[str],
                  feature: str = "probeset_id", group: str = "population") -> DataFrame:
    """Each other level minus ``reference``: estimate and unscaled standard error."""
    ref = fit.filter(F.col(group) == reference).select(
        feature, F.col("coef").alias("_c0"), F.col("n").alias("_n0"), "sigma2", "df", "amean")
    oth = fit.filter(F.col(group).isin(list(others))).select(
        feature, F.col(group).alias("contrast"), F.col("coef").alias("_c1"), F.col("n").alias("_n1"))
    j = oth.join(ref, feature)
    ok = (F.col("_n0") > 0) & (F.col("_n1") > 0)
    return j.select("contrast", feature,
                    F.when(ok, F.col("_c1") - F.col("_c0")).alias("estimate"),
                    F.when(ok, F.sqrt(1.0 / F.col("_n0") + 1.0 / F.col("_n1"))).alias(
                        "stdev_unscaled"),
                    "sigma2", "df", "amean")


def squeeze_prior(fit: DataFrame, feature: str = "probeset_id") -> tuple[float, float]:
    """Empirical-Bayes prior ``(d0, s0^2)`` from per-feature variances (Smyth 2004).

    Only three global moments leave the executors: mean and variance of
    ``e = log s^2 - digamma(d/2) + log(d/2)`` and mean ``trigamma(d/2)``.
    Features with ``df = 0`` are left out; tiny variances are floored at
    ``1e-5`` times the median, as in the published method.
    """
    per = fit.select(feature, "sigma2", "df").distinct().filter(
        (F.col("df") > 0) & F.col("sigma2").isNotNull())
    med = per.agg(F.median("sigma2")).first()[0]
    if med is None:
        return float("inf"), float("nan")
    med = med if med > 0 else 1.0
    s2 = F.greatest(F.col("sigma2"), F.lit(1e-5 * med))
    half = F.col("df").cast("double") / 2
    e = F.log(s2) - digamma_col(half) + F.log(half)
    mom = per.select(e.alias("e"), trigamma_col(half).alias("tg")).agg(
        F.avg("e").alias("me"), F.var_samp("e").alias("ve"), F.avg("tg").alias("mt"),
        F.count(F.lit(1)).alias("n")).first()
    if mom["n"] is None or mom["n"] < 2:
        return float("inf"), float(math.exp(mom["me"])) if mom["me"] is not None else float("nan")
    rhs = mom["ve"] - mom["mt"]
    if rhs > 0:
        d0 = float(2 * stats.trigamma_inverse(np.array([rhs]))[0])
        s0 = float(math.exp(mom["me"] + stats.digamma(np.array([d0 / 2]))[0] - math.log(d0 / 2)))
    else:
        d0 = float("inf")
        s0 = float(math.exp(mom["me"]))
    return d0, s0


def _spline(x: Column, knots: list[float]) -> list[Column]:
    """Natural cubic spline basis: cubic between the knots, straight beyond them."""
    def bend(k: float) -> Column:
        cubes = [F.pow(F.greatest(x - F.lit(c), F.lit(0.0)), F.lit(3.0)) for c in (k, knots[-1])]
        return (cubes[0] - cubes[1]) / F.lit(knots[-1] - k)
    return [F.lit(1.0), x, *[bend(k) - bend(knots[-2]) for k in knots[:-2]]][:max(len(knots), 1)]


def trended_prior(fit: DataFrame, covariate: str, pieces: int = 4) -> tuple[float, Column]:
    """Empirical-Bayes prior of variances that follows ``covariate``: ``(d0, s0^2)``, the latter a column.

    ``fit`` holds one row per feature with ``sigma2``, ``df`` and the covariate. The
    log variances are regressed on a natural spline with knots at equal shares
    of the features; what they scatter beyond their sampling variance gives ``d0``,
    which is infinite if there is nothing beyond. Sums over the features are all
    that leaves the executors.
    """
    usable = fit.filter((F.col("df") > 0) & F.col("sigma2").isNotNull() & ~F.isnan("sigma2")
                        & F.col(covariate).isNotNull() & ~F.isnan(covariate))
    shape = usable.agg(F.median("sigma2").alias("mid"), F.percentile(covariate, [i / pieces for i in range(pieces + 1)]).alias("knots"),
                       F.count(F.lit(1)).alias("n")).first()
    if not shape["n"]:
        return float("inf"), F.lit(float("nan"))
    low, high = shape["knots"][0], shape["knots"][-1]
    width = (high - low) or 1.0
    knots = sorted({(k - low) / width for k in shape["knots"]}) if shape["n"] > 2 * pieces else [0.0]
    basis = _spline((F.col(covariate) - F.lit(low)) / F.lit(width), knots)
    half = F.col("df").cast("double") / 2
    e = F.log(F.greatest("sigma2", F.lit(1e-5 * (shape["mid"] or 1.0)))) - digamma_col(half) + F.log(half)
    size = len(basis)
    sums = usable.agg(*[F.sum(a * b) for a in basis for b in basis], *[F.sum(a * e) for a in basis]).first()
    normal, right = np.array(sums[:size * size]).reshape(size, size), np.array(sums[size * size:])
    weights = np.linalg.lstsq(normal, right, rcond=None)[0]
    level = sum((F.lit(float(w)) * b for w, b in zip(weights[1:], basis[1:])), F.lit(float(weights[0])))
    rest = usable.agg(F.sum((e - level) * (e - level)).alias("squares"), F.avg(trigamma_col(half)).alias("sampling")).first()
    beyond = rest["squares"] / max(shape["n"] - size, 1) - rest["sampling"]
    if beyond <= 0:
        return float("inf"), F.exp(level)
    d0 = float(2 * stats.trigamma_inverse(np.array([beyond]))[0])
    return d0, F.exp(level + F.lit(float(stats.digamma(np.array([d0 / 2]))[0] - math.log(d0 / 2))))


def moderated_t(contrasts: DataFrame, d0: float, s0sq: float, proportion: float = 0.01,
                feature: str = "probeset_id") -> DataFrame:
    """Moderated t, p and log-odds per contrast given the prior ``(d0, s0^2)``.

    The log-odds use a prior variance of the true effects estimated from the
    ``proportion / 2`` largest |t| per contrast, clipped to ``[0.1^2, 4^2]``.
    """
    d = F.col("df").cast("double")
    s2 = F.col("sigma2")
    if math.isinf(d0):
        post = F.coalesce(F.when(d > 0, F.lit(s0sq)), F.lit(s0sq))
        df_total = F.lit(float("inf"))
    else:
        post = F.when(d > 0, (F.lit(d0 * s0sq) + d * s2) / (F.lit(d0) + d)).otherwise(F.lit(s0sq))
        df_total = F.lit(d0) + F.coalesce(d, F.lit(0.0))
    t = F.col("estimate") / (F.col("stdev_unscaled") * F.sqrt(post))
    out = contrasts.select("contrast", feature, "estimate", "stdev_unscaled", "amean",
                           t.alias("t"), df_total.alias("df_total"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df_total")))
    # prior variance of effects from the top |t| of each contrast
    sizes = {r[0]: r[1] for r in out.filter(F.col("t").isNotNull()).groupBy("contrast")
             .count().collect()}
    wanted = {c: max(1, math.ceil(g * proportion / 2)) for c, g in sizes.items()}
    kmax = max(wanted.values()) if wanted else 1
    w = Window.partitionBy("contrast").orderBy(F.abs("t").desc(), F.col(feature))
    limit = F.create_map(*[x for c, k in wanted.items() for x in (F.lit(c), F.lit(k))]) \
        if wanted else F.create_map(F.lit(""), F.lit(1))
    top = (out.filter(F.col("t").isNotNull())
           .withColumn("_rk", F.row_number().over(w))
           .filter(F.col("_rk") <= kmax)
           .filter(F.col("_rk") <= F.element_at(limit, F.col("contrast"))))
    v0 = top.groupBy("contrast").agg(
        F.avg(F.least(F.lit(16.0), F.greatest(F.lit(0.01), F.pow("stdev_unscaled", 2)
                                              * (F.pow("t", 2) - 1)))).alias("_v0"))
    out = out.join(F.broadcast(v0), "contrast", "left")
    r = (F.pow("stdev_unscaled", 2) + F.col("_v0")) / F.pow("stdev_unscaled", 2)
    t2 = F.pow("t", 2)
    if math.isinf(d0):
        kernel = t2 * (1 - 1 / r) / 2
    else:
        dft = F.col("df_total")
        kernel = (1 + dft) / 2 * F.log((t2 + dft) / (t2 / r + dft))
    lods = F.lit(math.log(proportion / (1 - proportion))) - F.log(r) / 2 + kernel
    return out.withColumn("lods", lods).drop("_v0")


def decide_tests(mod: DataFrame, alpha: float = 0.05, feature: str = "probeset_id") -> DataFrame:
    """Per feature and contrast: -1, 0 or 1 by the sign of t where BH p_adj < alpha."""
    adj = bh_adjust(mod, "p_value", ["contrast"])
    call = F.when(F.col("p_adj") < alpha, F.signum("t")).otherwise(F.lit(0.0)).cast("int")
    return adj.withColumn("call", F.coalesce(call, F.lit(0)))


def call_counts(calls: DataFrame) -> DataFrame:
    counts = calls.groupBy("contrast", "call").agg(F.count(F.lit(1)).alias("n"))
    grid = (calls.select("contrast").distinct()
            .withColumn("call", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))))
    return (grid.join(counts, ["contrast", "call"], "left")
            .select("contrast", F.col("call").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def top_per_contrast(df: DataFrame, k: int, feature: str = "probeset_id") -> DataFrame:
    """The ``k`` rows of smallest p per contrast, ranked 1..k (ties by feature, nulls last).

    Filtering ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per contrast.
    """
    w = Window.partitionBy("contrast").orderBy(F.col("p_value").asc_nulls_last(), F.col(feature))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def ma_values(values: DataFrame, arrays: DataFrame, reference: str, others: Sequence[str],
              feature: str = "probeset_id", sample: str = "sample_id", value: str = "value",
              group: str = "population") -> DataFrame:
    """Pair the i-th arrays (by id) of ``reference`` and each other level; M, A per feature."""
    pos = Window.partitionBy(group).orderBy(sample)  # one partition per level: arrays, not cells
    ranked = (arrays.select(sample, group).filter(F.col(group).isin(reference, *others))
              .withColumn("_i", F.row_number().over(pos)))
    ref = ranked.filter(F.col(group) == reference).select(F.col(sample).alias("_sa"), "_i")
    oth = ranked.filter(F.col(group) != reference).select(
        F.col(group).alias("contrast"), F.col(sample).alias("_sb"), "_i")
    pairs = oth.join(ref, "_i")
    va = values.select(F.col(sample).alias("_sa"), feature, F.col(value).alias("_a"))
    vb = values.select(F.col(sample).alias("_sb"), feature, F.col(value).alias("_b"))
    joined = (pairs.join(va, "_sa").join(vb, ["_sb", feature])
              .filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()))
    per = joined.groupBy("contrast", feature).agg(
        F.avg(F.col("_a") - F.col("_b")).alias("m"),
        F.avg((F.col("_a") + F.col("_b")) / 2).alias("a"))
    grid = (values.select(feature).distinct()
            .withColumn("contrast", F.explode(F.array(*[F.lit(o) for o in others]))))
    return (grid.join(per, ["contrast", feature], "left")
            .select("contrast", feature, "m", "a", (F.abs("m") > 2).alias("flag")))


def log2_ratio_of_means(values: DataFrame, groups: DataFrame, reference: str, second: str,
                        feature: str = "feature_id", sample: str = "sample_barcode",
                        value: str = "value", group: str = "group") -> DataFrame:
    """``log2(mean(second) / mean(reference))``; null when a mean is 0 or missing."""
    g = groups.select(sample, group)
    v = F.col(value)
    j = values.join(g, sample).filter(v.isNotNull())
    per = j.groupBy(feature).agg(F.avg(F.when(F.col(group) == second, v)).alias("_m2"),
                                 F.avg(F.when(F.col(group) == reference, v)).alias("_m1"))
    ok = (F.col("_m1") > 0) & (F.col("_m2") > 0)
    return (values.select(feature).distinct().join(per, feature, "left")
            .select(feature, F.when(ok, F.log2(F.col("_m2") / F.col("_m1"))).alias("log2_fc")))

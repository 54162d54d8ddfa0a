"""Significance analysis of microarrays (Tusher, Tibshirani and Chu 2001).

Two-class unpaired SAM per contrast (a level against the reference level):

* ``d = r / (s + s0)`` with ``r`` the difference of class means and ``s`` the
  standard error of that difference (each class with its own variance); the fudge factor ``s0`` is the percentile of ``s``
  (0, 5, ..., 100 %) whose ``d`` has the most even spread across 100
  quantile bins of ``s`` (smallest coefficient of variation of the per-bin
  median absolute deviations).
* The null comes from ``B`` seeded label permutations. Every feature's
  observed and permuted statistics are computed in one Arrow batch kernel over
  packed rows (matrix products with the label matrix), so the work is one pass
  over the features whatever ``B`` is.
* The expected order statistics ``d_bar(i)`` average the ``i``-th smallest
  permuted ``d`` over permutations; ranks are windows per (contrast,
  permutation), each holding one row per feature of the chip.
* For a threshold ``delta`` the upper cut is the smallest positive ``d(i)``
  with ``d(i) - d_bar(i) >= delta`` and the lower cut the largest negative
  ``d(i)`` with ``d_bar(i) - d(i) >= delta``; called features lie beyond the
  cuts, false calls are the mean number of permuted values beyond them, and
  ``FDR = pi0 * false / called`` with ``pi0`` from the permuted quartiles.

Features with a missing value in a contrast's arrays are left out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.operators.ordering import running_over
from exprflow.operators.similarity import pack_rows

ALPHAS = [i / 20 for i in range(21)]   # candidate percentiles of s for the fudge factor
S_BINS = 100                           # quantile bins of s for the fudge factor


def _label_matrix(n_ref: int, n_other: int, permutations: int, seed: int) -> np.ndarray:
    """``(B + 1) x n`` class-1 indicators: row 0 observed (others are class 1), then permutations."""
    n = n_ref + n_other
    observed = np.r_[np.zeros(n_ref), np.ones(n_other)]
    rng = np.random.default_rng(seed)
    perms = [rng.permutation(observed) for _ in range(permutations)]
    return np.vstack([observed] + perms) if perms else observed[None, :]


def _kernel(designs):
    """Observed and permuted (r, s) for every packed row and contrast."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack([np.asarray(v, dtype=float) for v in pdf["vec"]])
            out = []
            for name, cols, labels in designs:
                Xc = X[:, cols]
                complete = ~np.isnan(Xc).any(axis=1)
                if not complete.any():
                    continue
                Xc = Xc[complete]
                W1 = labels.T                       # n x (B+1)
                W2 = 1.0 - W1
                n1, n2 = W1.sum(axis=0), W2.sum(axis=0)
                s1, s2 = Xc @ W1, Xc @ W2
                q1, q2 = (Xc * Xc) @ W1, (Xc * Xc) @ W2
                m1, m2 = s1 / n1, s2 / n2
                v1 = np.maximum(q1 - n1 * m1 * m1, 0.0) / (n1 - 1)
                v2 = np.maximum(q2 - n2 * m2 * m2, 0.0) / (n2 - 1)
                se = np.sqrt(v1 / n1 + v2 / n2)
                r = m1 - m2
                ids = pdf["probeset_id"].to_numpy()[complete]
                out.append(pd.DataFrame({
                    "contrast": name, "probeset_id": ids,
                    "r": r[:, 0], "s": se[:, 0],
                    "r_perm": list(r[:, 1:]), "s_perm": list(se[:, 1:])}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def sam_scores(values: DataFrame, groups: DataFrame, reference: str, others: Sequence[str],
               permutations: int = 100, seed: int = 42, sample: str = "sample_id",
               group: str = "population") -> DataFrame:
    """Per (contrast, feature): r, s, and the permuted r and s as arrays of length B.

    ``values``: ``(sample_id, probeset_id, value)`` on the log scale;
    ``groups``: ``(sample_id, population)``.
    """
    g = groups.select(sample, group).filter(F.col(group).isin([reference, *others]))
    v = values.join(g.select(sample), sample, "left_semi")
    index = (g.select(sample, group).distinct()
             .withColumn("idx", (F.row_number().over(Window.orderBy(sample)) - 1).cast("int")))
    layout = index.collect()   # one row per array (bounded by the arrays of the study)
    n = len(layout)
    designs = []
    for k, other in enumerate(others):
        ref_cols = [r["idx"] for r in layout if r[group] == reference]
        oth_cols = [r["idx"] for r in layout if r[group] == other]
        if len(ref_cols) < 2 or len(oth_cols) < 2:
            continue
        labels = _label_matrix(len(ref_cols), len(oth_cols), permutations, seed + k)
        designs.append((other, np.array(ref_cols + oth_cols), labels))
    packed = pack_rows(v, "probeset_id", sample, "value", index.select(sample, "idx"), max(n, 1))
    schema = T.StructType([
        T.StructField("contrast", T.StringType()), T.StructField("probeset_id", T.StringType()),
        T.StructField("r", T.DoubleType()), T.StructField("s", T.DoubleType()),
        T.StructField("r_perm", T.ArrayType(T.DoubleType())),
        T.StructField("s_perm", T.ArrayType(T.DoubleType()))])
    return packed.mapInPandas(_kernel(designs), schema)


def fudge_factor(scores: DataFrame) -> DataFrame:
    """``(contrast, s0)``: the percentile of s minimising the CV of per-bin MADs of d."""
    probs_bins = [i / S_BINS for i in range(1, S_BINS)]
    q = scores.groupBy("contrast").agg(
        F.percentile("s", probs_bins).alias("_edges"),
        F.percentile("s", ALPHAS).alias("_alphas"))
    x = (scores.join(F.broadcast(q), "contrast")
         .withColumn("_bin", F.size(F.filter("_edges", lambda e: e < F.col("s"))))
         .select("contrast", "r", "s", "_bin",
                 F.posexplode("_alphas").alias("_a", "_s_alpha"))
         .withColumn("_d", F.try_divide(F.col("r"), F.col("s") + F.col("_s_alpha"))))
    keys = ["contrast", "_a", "_s_alpha", "_bin"]
    med = x.groupBy(*keys).agg(F.median("_d").alias("_med"))
    mad = (x.join(med, keys).groupBy(*keys)
           .agg(F.median(F.abs(F.col("_d") - F.col("_med"))).alias("_mad")))
    cv = (mad.groupBy("contrast", "_a", "_s_alpha")
          .agg(F.try_divide(F.stddev_samp("_mad"), F.avg("_mad")).alias("_cv")))
    return cv.groupBy("contrast").agg(
        F.min_by("_s_alpha", F.struct(F.coalesce("_cv", F.lit(float("inf"))), "_a")).alias("s0"))


def sam_statistics(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Observed ``d`` with its expected order statistic, and the permuted ``d`` values.

    Returns ``(observed, permuted)``: observed has ``contrast, probeset_id, r,
    s, s0, d, d_expected, rank``; permuted has ``contrast, b, d``.
    """
    s0 = fudge_factor(scores)
    x = scores.join(F.broadcast(s0), "contrast")
    observed = x.select("contrast", "probeset_id", "r", "s", "s0",
                        F.try_divide(F.col("r"), F.col("s") + F.col("s0")).alias("d"))
    permuted = x.select("contrast", "s0", F.posexplode(F.arrays_zip("r_perm", "s_perm"))
                        .alias("b", "_rs")).select(
        "contrast", "b", F.try_divide(F.col("_rs.r_perm"), F.col("_rs.s_perm") + F.col("s0"))
        .alias("d"))
    w_perm = Window.partitionBy("contrast", "b").orderBy("d")
    expected = (permuted.withColumn("rank", F.row_number().over(w_perm))
                .groupBy("contrast", "rank").agg(F.avg("d").alias("d_expected")))
    w_obs = Window.partitionBy("contrast").orderBy("d", "probeset_id")
    observed = (observed.withColumn("rank", F.row_number().over(w_obs))
                .join(expected, ["contrast", "rank"], "left"))
    return observed, permuted


def pi0(observed: DataFrame, permuted: DataFrame) -> DataFrame:
    """``(contrast, pi0)``: share of observed d inside the permuted quartiles, over one half."""
    quart = permuted.groupBy("contrast").agg(F.percentile("d", [0.25, 0.75]).alias("_q"))
    return (observed.join(F.broadcast(quart), "contrast").groupBy("contrast")
            .agg(F.least(F.lit(1.0), F.try_divide(
                F.count_if(F.col("d").between(F.col("_q")[0], F.col("_q")[1])),
                0.5 * F.count(F.lit(1)))).alias("pi0")))


def delta_grid(observed: DataFrame, deltas: int = 10, lo: float = 0.1) -> DataFrame:
    """``(contrast, delta)``: ``deltas`` values from ``lo`` to the largest ``|d - d_expected|``."""
    top = observed.groupBy("contrast").agg(
        F.max(F.abs(F.col("d") - F.col("d_expected"))).alias("_top"))
    steps = F.sequence(F.lit(0), F.lit(deltas - 1))
    return top.select("contrast", F.explode(F.transform(
        steps, lambda k: F.lit(lo) + (F.greatest(F.col("_top"), F.lit(lo)) - F.lit(lo)) * k
        / F.lit(max(deltas - 1, 1)))).alias("delta"))


def delta_table(observed: DataFrame, permuted: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (contrast, delta): cut points, called, false calls (mean over permutations), FDR."""
    diff = F.col("d") - F.col("d_expected")
    cand = observed.join(F.broadcast(grid), "contrast")
    cuts = cand.groupBy("contrast", "delta").agg(
        F.min(F.when((F.col("d") > 0) & (diff >= F.col("delta")), F.col("d"))).alias("cut_up"),
        F.max(F.when((F.col("d") < 0) & (-diff >= F.col("delta")), F.col("d"))).alias("cut_low"))

    def beyond(d):
        return ((F.col("cut_up").isNotNull() & (d >= F.col("cut_up")))
                | (F.col("cut_low").isNotNull() & (d <= F.col("cut_low"))))

    called = (observed.join(F.broadcast(cuts), "contrast").groupBy("contrast", "delta")
              .agg(F.count_if(beyond(F.col("d"))).alias("called")))
    n_perm = permuted.groupBy("contrast").agg(F.countDistinct("b").alias("_B"))
    false = (permuted.join(F.broadcast(cuts), "contrast").groupBy("contrast", "delta")
             .agg(F.count_if(beyond(F.col("d"))).alias("_false_total"))
             .join(F.broadcast(n_perm), "contrast")
             .select("contrast", "delta", (F.col("_false_total") / F.col("_B")).alias("false")))
    p0 = pi0(observed, permuted)
    fdr = F.when(F.col("called") > 0, F.col("pi0") * F.col("false") / F.col("called"))
    return (cuts.join(called, ["contrast", "delta"]).join(false, ["contrast", "delta"])
            .join(F.broadcast(p0), "contrast")
            .select("contrast", "delta", "cut_low", "cut_up", "called", "false", "pi0",
                    F.least(F.lit(1.0), fdr).alias("fdr")))


def permutation_p_and_q(observed: DataFrame, permuted: DataFrame) -> DataFrame:
    """Per observed feature: permutation p of |d| over all permuted values, and its q-value.

    Observed and permuted |d| go into one global descending order (range
    partitioned); the running number of permuted values gives p, the running
    number of observed values the called count, and a suffix minimum makes q
    monotone.
    """
    p0 = pi0(observed, permuted)
    sizes = permuted.groupBy("contrast").agg(F.count(F.lit(1)).alias("_np"),
                                             F.countDistinct("b").alias("_B"))
    obs = observed.select("contrast", "probeset_id", F.abs("d").alias("_ad"),
                          F.lit(0.0).alias("_perm"), F.lit(1.0).alias("_obs"))
    per = permuted.select("contrast", F.lit(None).cast("string").alias("probeset_id"),
                          F.abs("d").alias("_ad"), F.lit(1.0).alias("_perm"),
                          F.lit(0.0).alias("_obs"))
    both = obs.unionByName(per)
    run = running_over(both, ["contrast"], [F.col("_ad").desc(), F.col("_perm").desc(),
                                            F.col("probeset_id").asc_nulls_first()],
                       sum_cols=["_perm", "_obs"])
    ranked = (run.filter(F.col("_obs") == 1.0).join(F.broadcast(sizes), "contrast")
              .join(F.broadcast(p0), "contrast")
              .select("contrast", "probeset_id", "_ad",
                      (F.col("run__perm") / F.col("_np")).alias("p_value"),
                      F.least(F.lit(1.0), F.col("pi0") * (F.col("run__perm") / F.col("_B"))
                              / F.col("run__obs")).alias("_qraw")))
    q = running_over(ranked, ["contrast"], [F.col("_ad").asc(), F.col("probeset_id").desc()],
                     min_cols=["_qraw"])
    return q.select("contrast", "probeset_id", "p_value", F.col("run__qraw").alias("q_value"))


def significant_genes(observed: DataFrame, permuted: DataFrame, delta: DataFrame,
                      log_base: float = 2.0) -> DataFrame:
    """Features beyond the cuts of the given ``(contrast, delta)`` rows, with d, sd, p, q, fold change."""
    cuts = delta_table(observed, permuted, delta)
    pq = permutation_p_and_q(observed, permuted)
    beyond = ((F.col("cut_up").isNotNull() & (F.col("d") >= F.col("cut_up")))
              | (F.col("cut_low").isNotNull() & (F.col("d") <= F.col("cut_low"))))
    return (observed.join(F.broadcast(cuts.select("contrast", "delta", "cut_low", "cut_up")),
                          "contrast")
            .filter(beyond).join(pq, ["contrast", "probeset_id"])
            .select("contrast", "delta", "probeset_id", "d", (F.col("s") + F.col("s0")).alias("sd"),
                    "p_value", "q_value",
                    F.pow(F.lit(log_base), F.col("r")).alias("fold_change")))


def find_delta(observed: DataFrame, permuted: DataFrame, fdr: float = 0.04, genes: int = 500,
               steps: int = 200) -> DataFrame:
    """The delta reaching a target FDR (smallest delta with FDR at most the target) and the
    delta whose called count is closest to a target number of genes (ties: smaller FDR)."""
    table = delta_table(observed, permuted, delta_grid(observed, steps, lo=0.0)).cache()
    by_fdr = (table.filter(F.col("fdr") <= fdr).groupBy("contrast")
              .agg(F.min_by(F.struct("delta", "called", "fdr"), F.col("delta")).alias("_b"))
              .select("contrast", F.lit("fdr").alias("target"), F.lit(float(fdr)).alias("goal"),
                      "_b.*"))
    by_genes = (table.groupBy("contrast")
                .agg(F.min_by(F.struct("delta", "called", "fdr"),
                              F.struct(F.abs(F.col("called") - genes), F.col("fdr"))).alias("_b"))
                .select("contrast", F.lit("genes").alias("target"),
                        F.lit(float(genes)).alias("goal"), "_b.*"))
    return by_fdr.unionByName(by_genes)

"""Normalisation: library sizes, TMM, CPM, median-of-ratios, log scale and quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprflow.functions.columns import midrank
from exprflow.operators.ordering import running_over


# ---------------------------------------------------------------- quantiles

def exact_quantiles(values: DataFrame, col: str, probs: Sequence[float]) -> list[tuple[float, float]]:
    """Type-7 quantiles of a column over all rows, nulls skipped.

    Values are first counted per distinct value (so heavy ties shrink to one
    row), a running count over the value order finds the covering value of
    each needed order statistic, and only those few rows reach the driver.
    Returns ``[(p, q)]``; ``q`` is None when there are no values.
    """
    v = F.col(col)
    counts = (values.select(v.cast("double").alias("_v")).filter(F.col("_v").isNotNull()
                                                                  & ~F.isnan("_v"))
              .groupBy("_v").agg(F.count(F.lit(1)).cast("double").alias("_c")))
    n = counts.agg(F.sum("_c")).first()[0]
    if not n:
        return [(p, None) for p in probs]
    n = int(n)
    wanted = {}
    for p in probs:
        h = (n - 1) * p + 1
        lo = int(math.floor(h))
        hi = min(n, lo + 1)
        wanted[p] = (h, lo, hi)
    positions = sorted({k for _, lo, hi in wanted.values() for k in (lo, hi)})
    run = running_over(counts, [], [F.col("_v").asc()], sum_cols=["_c"])
    start = F.col("run__c") - F.col("_c") + 1
    cond = F.lit(False)
    for k in positions:
        cond = cond | ((start <= k) & (F.col("run__c") >= k))
    rows = run.filter(cond).select("_v", start.alias("s"), F.col("run__c").alias("e")).collect()

    def at(k):
        for r in rows:
            if r["s"] <= k <= r["e"]:
                return r["_v"]
        raise RuntimeError(f"order statistic {k} not found")

    out = []
    for p in probs:
        h, lo, hi = wanted[p]
        x_lo, x_hi = at(lo), at(hi)
        out.append((p, x_lo + (h - lo) * (x_hi - x_lo)))
    return out


def quantile_table(spark, pairs) -> DataFrame:
    return spark.createDataFrame([(float(p), None if q is None else float(q)) for p, q in pairs],
                                 "p double, q double")


def approx_quantiles(values: DataFrame, col: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about ``1/accuracy`` of n) in one pass."""
    arr = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    row = values.filter(F.col(col).isNotNull()).agg(arr.alias("q"))
    return row.select(F.posexplode("q").alias("i", "q")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("q"))


def auto_log2(values: DataFrame, value: str = "value") -> tuple[DataFrame, bool]:
    """Log2 the values when their quantiles say they are on a linear scale.

    ``logged = q99 > 100 or (max - min > 50 and q25 > 0)``; when logged,
    values at or below 0 become null. Returns the frame (with ``logged``) and the flag.
    """
    qs = dict(exact_quantiles(values, value, [0.0, 0.25, 0.99, 1.0]))
    q0, q25, q99, q100 = qs[0.0], qs[0.25], qs[0.99], qs[1.0]
    logged = bool(q99 is not None and (q99 > 100 or (q100 - q0 > 50 and q25 > 0)))
    v = F.col(value)
    out = values.withColumn(value, F.when(v > 0, F.log2(v)) if logged else v)
    return out.withColumn("logged", F.lit(logged)), logged


# ------------------------------------------------------------ count scaling

def library_sizes(counts: DataFrame, sample: str = "sample_barcode",
                  value: str = "read_count") -> DataFrame:
    return counts.groupBy(sample).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
                                      .alias("lib_size"))


def filter_by_expression(counts: DataFrame, groups: DataFrame, min_count: float = 10,
                         min_total: float = 15, large_n: int = 10, min_prop: float = 0.7,
                         sample: str = "sample_barcode", feature: str = "feature_id",
                         value: str = "read_count", group: str = "cohort") -> DataFrame:
    """Design-aware low-count filter, then library sizes recomputed on kept genes.

    ``cut = min_count / median(N) * 1e6``; a gene is kept when at least ``n``
    samples reach the cut in counts per million and its total reaches
    ``min_total``, ``n`` being the smallest group size (shrunk towards
    ``large_n`` for big groups). Nulls count as 0.
    """
    cnt = counts.withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    libs = library_sizes(cnt, sample, value)
    med = libs.agg(F.median("lib_size")).first()[0]
    sizes = [r[0] for r in groups.groupBy(group).count().select("count").collect()]
    n_min = float(min(sizes)) if sizes else 0.0
    if n_min > large_n:
        n_min = large_n + (n_min - large_n) * min_prop
    cut = min_count / med * 1e6 if med else float("inf")
    cpm = F.coalesce(F.try_divide(1e6 * F.col(value), F.col("lib_size")), F.lit(0.0))
    keep = (cnt.join(libs, sample)
            .groupBy(feature)
            .agg(F.count_if(cpm >= cut - 1e-14).alias("_k"), F.sum(value).alias("_t"))
            .filter((F.col("_k") >= n_min - 1e-14) & (F.col("_t") >= min_total - 1e-14))
            .select(feature))
    kept = cnt.join(keep, feature, "left_semi")
    new_libs = library_sizes(kept, sample, value)
    return kept.join(new_libs, sample).select(sample, feature, value, "lib_size")


def tmm_factors(kept: DataFrame, log_ratio_trim: float = 0.3, sum_trim: float = 0.05,
                sample: str = "sample_barcode", feature: str = "feature_id",
                value: str = "read_count") -> DataFrame:
    """Trimmed mean of M-values normalisation factors (Robinson and Oshlack 2010).

    ``kept`` has ``(sample, feature, value, lib_size)``. The reference sample's
    column is joined to every sample by gene (bounded by the genome); ranks
    are windows partitioned by sample, so each task sees one sample's genes.
    A sample without reads has no proportions: it is never the reference, and
    its factor is 1 before rescaling.
    """
    x = kept.withColumn("_prop", F.try_divide(F.col(value), F.col("lib_size")))
    f75 = x.groupBy(sample).agg(F.percentile("_prop", 0.75).alias("_uq"))
    mean_uq = F.avg("_uq").over(Window.partitionBy())
    ref = (f75.withColumn("_dist", F.abs(F.col("_uq") - mean_uq)).filter(F.col("_dist").isNotNull())
           .agg(F.min_by(sample, F.struct("_dist", sample)).alias("_ref")))
    ref_id = ref.first()["_ref"]
    ref_cells = (x.filter(F.col(sample) == ref_id)
                 .select(feature, F.col(value).alias("_r"), F.col("lib_size").alias("_rlib")))
    pair = (x.join(ref_cells, feature)
            .filter((F.col(value) > 0) & (F.col("_r") > 0))
            .withColumn("_lo", F.log2(F.col(value) / F.col("lib_size")))
            .withColumn("_lr", F.log2(F.col("_r") / F.col("_rlib")))
            .withColumn("M", F.col("_lo") - F.col("_lr"))
            .withColumn("A", (F.col("_lo") + F.col("_lr")) / 2)
            .withColumn("V", (F.col("lib_size") - F.col(value)) / F.col("lib_size") / F.col(value)
                        + (F.col("_rlib") - F.col("_r")) / F.col("_rlib") / F.col("_r")))
    n = F.count(F.lit(1)).over(Window.partitionBy(sample))
    ranked = (pair.withColumn("_n", n)
              # ranks of values rounded to 1e-10: ratios equal in exact arithmetic
              # stay tied whatever the floating-point order of operations
              .withColumn("_rm", midrank(F.round(F.col("M"), 10), [sample]))
              .withColumn("_ra", midrank(F.round(F.col("A"), 10), [sample]))
              .withColumn("_loL", F.floor(F.col("_n") * log_ratio_trim) + 1)
              .withColumn("_loS", F.floor(F.col("_n") * sum_trim) + 1))
    keep = ((F.col("_rm") >= F.col("_loL")) & (F.col("_rm") <= F.col("_n") + 1 - F.col("_loL"))
            & (F.col("_ra") >= F.col("_loS")) & (F.col("_ra") <= F.col("_n") + 1 - F.col("_loS")))
    per = ranked.groupBy(sample).agg(
        F.max(F.abs("M")).alias("_maxm"),
        F.sum(F.when(keep, F.col("M") / F.col("V"))).alias("_num"),
        F.sum(F.when(keep, 1 / F.col("V"))).alias("_den"))
    f = (F.when(F.col("_maxm") < 1e-6, F.lit(0.0))
         .otherwise(F.coalesce(F.col("_num") / F.col("_den"), F.lit(0.0))))
    raw = (kept.select(sample).distinct().join(per, sample, "left")
           .select(sample, F.pow(F.lit(2.0), F.coalesce(f, F.lit(0.0))).alias("_f")))
    geo = F.exp(F.avg(F.log("_f")).over(Window.partitionBy()))
    return raw.select(sample, (F.col("_f") / geo).alias("norm_factor"))


def cpm(kept: DataFrame, factors: DataFrame, sample: str = "sample_barcode",
        feature: str = "feature_id", value: str = "read_count") -> DataFrame:
    """Counts per million of effective library size ``lib_size * norm_factor``; null in a sample without reads."""
    return (kept.join(factors, sample)
            .select(sample, feature,
                    F.try_divide(1e6 * F.col(value), F.col("lib_size") * F.col("norm_factor")).alias("cpm")))


def median_ratio_size_factors(counts: DataFrame, sample: str = "sample_barcode",
                              feature: str = "feature_id", value: str = "read_count") -> DataFrame:
    """Median-of-ratios size factors (Anders and Huber 2010) over genes with no zero."""
    logs = counts.withColumn("_lg", F.log(F.col(value).cast("double")))
    genes = (logs.groupBy(feature)
             .agg(F.min(value).alias("_min"), F.avg("_lg").alias("_g"))
             .filter(F.col("_min") > 0).select(feature, "_g"))
    return (logs.join(genes, feature)
            .groupBy(sample).agg(F.exp(F.median(F.col("_lg") - F.col("_g"))).alias("size_factor")))


def quantile_normalize(cells: DataFrame, sample: str = "sample_id", keys=("x", "y"),
                       value: str = "intensity") -> DataFrame:
    """Quantile normalisation: each rank takes the across-array mean at that rank.

    Ranks within each array come from :func:`running_over` (range-partitioned,
    so one array is not one task); the per-rank means are one aggregate.
    """
    keys = list(keys)
    ranked = running_over(cells.withColumn("_one", F.lit(1.0)), [sample],
                          [F.col(value).asc(), *[F.col(k).asc() for k in keys]],
                          sum_cols=["_one"]).withColumn("_rank", F.col("run__one").cast("bigint"))
    means = ranked.groupBy("_rank").agg(F.avg(value).alias("value"))
    return ranked.join(means, "_rank").select(sample, *keys, "value")

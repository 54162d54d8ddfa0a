"""Microarray jobs: ingest, quality control, log scale, tests and linear models."""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.operators import diffexp as D
from exprflow.operators.clustering import classical_scaling, complete_linkage, top_k_pair_distance
from exprflow.operators.matrix import expression_filter_conjunction as conjunction
from exprflow.operators.matrix import group_means as means_by_group
from exprflow.operators.matrix import positive_everywhere
from exprflow.operators.multitest import bh_adjust as bh
from exprflow.operators.multitest import bonferroni_adjust as bonferroni
from exprflow.operators.normalize import (approx_quantiles, auto_log2 as log_if_linear,
                                          exact_quantiles, quantile_normalize as qnorm,
                                          quantile_table)
from exprflow.operators.ordering import global_rank, running_over
from exprflow.operators.similarity import (block_pairs, euclid_from_sums, euclid_kernel,
                                           pack_rows, pearson_from_sums, point_density, sample_index,
                                           sample_pair_sums)
from exprflow.plans.common import array_groups, populations, series, table
from exprflow.session import ensure_checkpoint_dir, shared_dir
from exprflow.sources.annotation import first_match_lookup as lookup_first
from exprflow.sources.arrays import array_metadata
from exprflow.sources.arrays import array_relabel as relabel
from exprflow.sources.arrays import probe_intensity_ingest as ingest_probes
from exprflow.sources.arrays import unmatched_intensity_files
from exprflow.functions.columns import log2_positive

# Strength classes of |r|: upper bounds and their symbols (the last class has no bound).
CORRELATION_BANDS = [(0.3, " "), (0.6, "."), (0.8, ","), (0.9, "+"), (0.95, "*")]
TOP_CLASS = "B"


# ------------------------------------------------------------------ ingest

def series_matrix_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return series(spark, folder)


def array_relabel(spark: SparkSession, folder: str) -> DataFrame:
    return relabel(table(spark, folder, "probe_intensities"), table(spark, folder, "array_samples"))


def probe_intensity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Probe cells named by accession with layout ids; unmatched files written as a report."""
    cells = table(spark, folder, "probe_intensities")
    arrays = table(spark, folder, "array_samples")
    out = shared_dir(spark, "probe-ingest")
    unmatched_intensity_files(cells, arrays).write.mode("overwrite").parquet(f"{out}/unmatched")
    return ingest_probes(cells, table(spark, folder, "probe_map"), arrays)


def first_match_lookup(spark: SparkSession, folder: str) -> DataFrame:
    keys = table(spark, folder, "series_values").select("probeset_id")
    return lookup_first(keys, table(spark, folder, "probe_annotation"), "probeset_id", "ordinal",
                        ["gene_id", "biotype", "symbol"])


def probeset_gene_reduce(spark: SparkSession, folder: str,
                         reduce: Callable[[Column], Column] = F.array_max) -> DataFrame:
    """Per gene symbol and array: its probe sets' values reduced to one by a caller's function.

    The function takes a column with the sorted array of the values; a Python
    function on lists serves if wrapped with ``F.udf``. Null if any value is.
    """
    symbols = first_match_lookup(spark, folder).select("probeset_id", F.trim("symbol").alias("symbol")).where("symbol != ''")
    packed = (series(spark, folder).join(symbols, "probeset_id").groupBy("symbol", "sample_id")
              .agg(F.sort_array(F.collect_list("value")).alias("_values"), F.count("*").alias("n")))
    # Python functions are called on every row, so rows with a missing value get a stand-in, whose result is dropped.
    whole = F.size("_values") == F.col("n")
    reduced = packed.select("symbol", "sample_id", "n", whole.alias("_whole"), reduce(F.when(whole, F.col("_values")).otherwise(F.array(F.lit(0.0)))).alias("_value"))
    return reduced.select("symbol", "sample_id", F.when(F.col("_whole"), F.col("_value")).cast("double").alias("value"), "n")


# ------------------------------------------------------- filters and scales

def group_means(spark: SparkSession, folder: str) -> DataFrame:
    s = series(spark, folder)
    return means_by_group(s, "population").select(
        "probeset_id", F.col("population").alias("group"), "mean", "n")


def positive_everywhere_flag(spark: SparkSession, folder: str) -> DataFrame:
    return positive_everywhere(series(spark, folder))


def expression_filter_conjunction(spark: SparkSession, folder: str) -> DataFrame:
    return conjunction(series(spark, folder))


def matrix_quantiles(spark: SparkSession, folder: str,
                     probs=(0.0, 0.25, 0.5, 0.75, 0.99, 1.0)) -> DataFrame:
    return quantile_table(spark, exact_quantiles(series(spark, folder), "value", list(probs)))


def approx_matrix_quantiles(spark: SparkSession, folder: str,
                            probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    return approx_quantiles(table(spark, folder, "probe_intensities"), "intensity", list(probs))


def log_values(spark: SparkSession, folder: str) -> DataFrame:
    """Series values put on the log2 scale when their quantiles say they are linear."""
    return log_if_linear(series(spark, folder))[0]


def auto_log2(spark: SparkSession, folder: str) -> DataFrame:
    return log_values(spark, folder).select("sample_id", "probeset_id", "value", "logged")


def _log2_positive(spark: SparkSession, folder: str) -> DataFrame:
    s = series(spark, folder)
    return s.select("sample_id", "probeset_id", log2_positive(F.col("value")).alias("value"),
                    "population").filter(F.col("value").isNotNull())


def value_histogram(spark: SparkSession, folder: str, lo: float = 0.0, width: float = 0.5,
                    bins: int = 40) -> DataFrame:
    """Right-closed equal-width bins of log2 values; a value equal to ``lo`` goes to bin 1."""
    v = _log2_positive(spark, folder)
    b = F.when(F.col("value") == lo, F.lit(1)).otherwise(
        F.ceil((F.col("value") - lo) / width)).cast("int")
    counts = v.select(b.alias("bin")).filter(F.col("bin").between(1, bins)).groupBy("bin").count()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                    (F.lit(lo) + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("n")))


def _mean_sd(spark: SparkSession, folder: str) -> DataFrame:
    v = _log2_positive(spark, folder)
    return (v.groupBy("probeset_id")
            .agg(F.count("value").alias("_n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("sd"))
            .filter(F.col("_n") >= 2).drop("_n"))


def density_grid(spark: SparkSession, folder: str, cells: int = 64) -> DataFrame:
    """Counts of the (mean, sd) cloud of probe sets on a ``cells x cells`` grid."""
    ms = _mean_sd(spark, folder).cache()
    bounds = {name: ms.agg(fn(col)).scalar() for name, fn, col in (
        ("_mn", F.min, "mean"), ("_mx", F.max, "mean"), ("_sn", F.min, "sd"), ("_sx", F.max, "sd"))}

    def idx(v, lo, hi):
        lo_c, hi_c = bounds[lo], bounds[hi]
        return F.when(hi_c == lo_c, F.lit(0)).otherwise(
            F.least(F.lit(cells - 1), F.floor(cells * (F.col(v) - lo_c) / (hi_c - lo_c)))).cast("int")

    j = ms
    return (j.select(idx("mean", "_mn", "_mx").alias("ix"), idx("sd", "_sn", "_sx").alias("iy"))
            .groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("n")))


def mean_sd_density(spark: SparkSession, folder: str, widths: int = 25) -> DataFrame:
    """How crowded each probe set's surroundings are in the cloud of log mean and log SD of linear values.

    The kernel's widths are the ranges between the 5 % and 95 % quantiles over ``widths``;
    without any range the density is null.
    """
    ensure_checkpoint_dir(spark)
    stats = series(spark, folder).groupBy("probeset_id").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    cloud = stats.where("mean > 0 and sd > 0").select("probeset_id", F.ln("mean").alias("x"), F.ln("sd").alias("y")).checkpoint()
    range_of = lambda c: (F.percentile(c, F.lit(0.95)) - F.percentile(c, F.lit(0.05))) / widths
    width_x, width_y = cloud.agg(range_of("x"), range_of("y")).first()
    if not (width_x and width_y):
        return cloud.withColumn("density", F.lit(None).cast("double"))
    density = point_density(cloud.groupBy("x", "y").agg(F.count("*").alias("n")), width_x, width_y)
    return cloud.join(density, ["x", "y"]).select("probeset_id", "x", "y", "density")


def row_zscore(spark: SparkSession, folder: str) -> DataFrame:
    s = series(spark, folder).filter(F.col("value").isNotNull())
    st = s.groupBy("probeset_id").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_sd"))
    return (s.join(st, "probeset_id")
            .select("probeset_id", "sample_id",
                    F.when(F.col("_sd") > 0, (F.col("value") - F.col("_m")) / F.col("_sd"))
                    .alias("z")))


def sample_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey box statistics of each array's log2 values.

    Order statistics come from a range-partitioned running count per array,
    so an array's values are never sorted in one task; the hinge positions
    depend only on each array's count.
    """
    v = _log2_positive(spark, folder).select("sample_id", "value")
    ranked = running_over(v.withColumn("_one", F.lit(1.0)), ["sample_id"],
                          [F.col("value").asc(), F.col("sample_id")], sum_cols=["_one"]) \
        .withColumn("_r", F.col("run__one").cast("bigint")).cache()
    n = ranked.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
    n4 = F.floor((F.col("n") + 3) / 2) / 2
    pos = n.select("sample_id", "n", F.floor(n4).alias("_l1"), F.ceil(n4).alias("_l2"),
                   F.floor((F.col("n") + 1) / 2).alias("_m1"), F.ceil((F.col("n") + 1) / 2).alias("_m2"),
                   F.floor(F.col("n") + 1 - n4).alias("_u1"), F.ceil(F.col("n") + 1 - n4).alias("_u2"))
    j = ranked.join(F.broadcast(pos), "sample_id")

    def at(c):
        return F.max(F.when(F.col("_r") == F.col(c), F.col("value")))

    hinges = j.groupBy("sample_id", "n").agg(
        ((at("_l1") + at("_l2")) / 2).alias("lower"), ((at("_m1") + at("_m2")) / 2).alias("median"),
        ((at("_u1") + at("_u2")) / 2).alias("upper"))
    iqr = F.col("upper") - F.col("lower")
    fences = hinges.select("sample_id", "n", "lower", "median", "upper",
                           (F.col("lower") - 1.5 * iqr).alias("_lo"),
                           (F.col("upper") + 1.5 * iqr).alias("_hi"))
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    w = (ranked.join(F.broadcast(fences), "sample_id")
         .groupBy("sample_id").agg(F.min(F.when(inside, F.col("value"))).alias("whisker_lo"),
                                   F.max(F.when(inside, F.col("value"))).alias("whisker_hi"),
                                   F.count_if(~inside).alias("n_out")))
    out = fences.join(w, "sample_id")
    half = 1.58 * (F.col("upper") - F.col("lower")) / F.sqrt("n")
    return out.select("sample_id", F.col("n").cast("bigint"), "lower", "median", "upper",
                      "whisker_lo", "whisker_hi", (F.col("median") - half).alias("notch_lo"),
                      (F.col("median") + half).alias("notch_hi"), F.col("n_out").cast("bigint"))


def mean_sd_trend(spark: SparkSession, folder: str, share: int = 20) -> DataFrame:
    """Rank of each probe set's mean against its sd, with a running median of sd.

    The running median covers ranks within ``n_sets / share`` of each rank.
    Ranks are cut into blocks of that half-width; each block also receives
    its neighbours' rows, so every block computes its own medians (pandas
    rolling median) without any task seeing more than three blocks.
    """
    ms = _mean_sd(spark, folder)
    ranked = global_rank(ms, [F.col("mean").asc(), F.col("probeset_id").asc()]).cache()
    n_sets = ranked.count()
    h = int(math.floor(n_sets / share))
    b = max(h, 1)
    first = F.ceil((F.col("rank") - h - b) / b)
    last = F.floor((F.col("rank") + h - 1) / b)
    routed = ranked.select("probeset_id", "rank", "sd",
                           F.explode(F.sequence(F.greatest(first, F.lit(0)).cast("long"),
                                                last.cast("long"))).alias("_blk"))
    schema = T.StructType([T.StructField("probeset_id", T.StringType()),
                           T.StructField("rank", T.LongType()), T.StructField("sd", T.DoubleType()),
                           T.StructField("trend", T.DoubleType())])

    def block(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["_blk"].iloc[0])
        pdf = pdf.sort_values("rank")
        med = pdf["sd"].rolling(window=2 * h + 1, center=True, min_periods=1).median()
        own = (pdf["rank"] > k * b) & (pdf["rank"] <= (k + 1) * b)
        out = pdf.loc[own, ["probeset_id", "rank", "sd"]].copy()
        out["trend"] = med[own].to_numpy()
        return out

    return routed.groupBy("_blk").applyInPandas(block, schema)


# ------------------------------------------------------------ sample pairs

def _complete_log2(spark: SparkSession, folder: str) -> DataFrame:
    """log2 values of probe sets positive and non-null on every array of the platform."""
    s = series(spark, folder)
    n_arrays = s.select("sample_id").distinct().count()
    ok = (s.groupBy("probeset_id").agg(F.count_if(F.col("value") > 0).alias("_k"))
          .filter(F.col("_k") == n_arrays).select("probeset_id"))
    return (s.join(ok, "probeset_id", "left_semi")
            .select("sample_id", "probeset_id", F.log2("value").alias("value")))


def _sample_sums(spark: SparkSession, folder: str) -> DataFrame:
    return sample_pair_sums(_complete_log2(spark, folder), "probeset_id", "sample_id", "value")


def sample_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return _sample_sums(spark, folder).select("a", "b", pearson_from_sums().alias("r"))


def sample_mean_abs_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _sample_sums(spark, folder).select("a", "b", (F.col("sabs") / F.col("n")).alias("d"))


def band_correlation(spark: SparkSession, folder: str) -> DataFrame:
    r = F.abs(F.col("r"))
    band = F.when(F.col("r").isNull(), F.lit(None))
    for bound, symbol in CORRELATION_BANDS:
        band = band.when(r < bound, F.lit(symbol))
    band = band.otherwise(F.lit(TOP_CLASS))
    return sample_correlation(spark, folder).select("a", "b", band.alias("band"))


def euclidean_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distances between samples and between all pairs of probe sets."""
    values = _complete_log2(spark, folder).cache()
    samples = sample_pair_sums(values, "probeset_id", "sample_id", "value", with_abs=False).select(
        F.lit("sample").alias("what"), "a", "b", euclid_from_sums().alias("d"))
    index = sample_index(values, "sample_id").cache()
    packed = pack_rows(values, "probeset_id", "sample_id", "value", index, max(index.count(), 1))
    probes = block_pairs(packed, "probeset_id", euclid_kernel()).select(
        F.lit("probeset").alias("what"), "a", "b", "d")
    return samples.unionByName(probes)


def complete_linkage_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return complete_linkage(sample_mean_abs_distance(spark, folder))


def mds_sample_scaling(spark: SparkSession, folder: str, top: int = 500) -> DataFrame:
    """Classical scaling from the RMS of each sample pair's ``top`` largest log differences."""
    v = log_values(spark, folder)
    n_arrays = v.select("sample_id").distinct().count()
    complete = (v.groupBy("probeset_id").agg(F.count("value").alias("_k"))
                .filter(F.col("_k") == n_arrays).select("probeset_id"))
    vals = v.join(complete, "probeset_id", "left_semi")
    return classical_scaling(top_k_pair_distance(vals, "probeset_id", "sample_id", "value", top))


# ------------------------------------------------------ tests and models

def _tests_input(spark: SparkSession, folder: str):
    values = log_values(spark, folder).filter(F.col("value").isNotNull()).cache()
    groups = array_groups(spark, folder).cache()
    ref, others = populations(groups)
    return values, groups, ref, others


def row_t_tests(spark: SparkSession, folder: str) -> DataFrame:
    values, groups, ref, others = _tests_input(spark, folder)
    return D.pooled_t_tests(values, groups, ref, others).select(
        "contrast", "probeset_id", "diff", "t", "df", "p_value")


def bh_adjust(spark: SparkSession, folder: str) -> DataFrame:
    t = row_t_tests(spark, folder).select("contrast", "probeset_id", "p_value")
    return bh(t, "p_value", ["contrast"]).select("contrast", "probeset_id", "p_value", "p_adj")


def bonferroni_adjust(spark: SparkSession, folder: str) -> DataFrame:
    t = row_t_tests(spark, folder).select("contrast", "probeset_id", "p_value")
    return bonferroni(t, "p_value", ["contrast"]).select("contrast", "probeset_id", "p_value",
                                                         "p_adj")


TIME_LEVELS = ["day1", "day3", "day7"]


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Time-course treatment coding with interaction, and cell means for array populations."""
    sd = table(spark, folder, "sample_design")
    cond = F.lower(F.trim("condition"))
    tc = sd.filter(cond.isNotNull() & F.col("time_label").isin(TIME_LEVELS)).select(
        F.col("sample_barcode").alias("sample_id"), cond.alias("_c"), F.col("time_label").alias("_t"))
    present = {r[0] for r in tc.select("_t").distinct().collect()}
    times = [t for t in TIME_LEVELS[1:] if t in present]
    cols = [("intercept", F.lit(1.0))]
    cols += [(f"time_{t}", (F.col("_t") == t).cast("double")) for t in times]
    cols += [("condition_d", (F.col("_c") == "d").cast("double"))]
    cols += [(f"time_{t}:condition_d", ((F.col("_t") == t) & (F.col("_c") == "d")).cast("double"))
             for t in times]
    time_rows = tc.select("sample_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), expr.alias("value")) for name, expr in cols]))
        .alias("_x")).select(F.lit("time").alias("design"), "sample_id",
                             F.col("_x.column").alias("column"), F.col("_x.value").alias("value"))
    arrays = array_metadata(table(spark, folder, "array_samples"))
    in_series = series(spark, folder).select("sample_id").distinct()
    cells_s = (arrays.join(in_series, "sample_id", "left_semi")
               .filter(F.col("population").isNotNull()).select("sample_id", "population"))
    levels = sorted(r[0] for r in cells_s.select("population").distinct().collect())
    cell_rows = cells_s.select("sample_id", F.explode(F.array(*[
        F.struct(F.lit(lv).alias("column"), (F.col("population") == lv).cast("double").alias("value"))
        for lv in levels])).alias("_x")).select(
        F.lit("cells").alias("design"), "sample_id", F.col("_x.column").alias("column"),
        F.col("_x.value").alias("value"))
    return time_rows.unionByName(cell_rows)


def _fit(spark: SparkSession, folder: str):
    values, groups, ref, others = _tests_input(spark, folder)
    fit = D.cell_means_fit(values, groups, [ref, *others]).cache()
    return fit, ref, others


def gene_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    fit, _, _ = _fit(spark, folder)
    return fit.select("probeset_id", "population", "coef", "sigma2", "df", "amean")


def _contrasts(spark: SparkSession, folder: str) -> DataFrame:
    fit, ref, others = _fit(spark, folder)
    return D.contrasts_fit(fit, ref, others).cache()


def contrast_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _contrasts(spark, folder).select("contrast", "probeset_id", "estimate", "stdev_unscaled")


def _moderated(spark: SparkSession, folder: str) -> DataFrame:
    c = _contrasts(spark, folder)
    d0, s0 = D.squeeze_prior(c)
    return D.moderated_t(c, d0, s0).cache()


def moderated_t(spark: SparkSession, folder: str) -> DataFrame:
    return _moderated(spark, folder).select("contrast", "probeset_id", "t", "p_value", "df_total",
                                            "lods")


def decide_tests(spark: SparkSession, folder: str) -> DataFrame:
    return D.call_counts(D.decide_tests(_moderated(spark, folder)))


def volcano_table(spark: SparkSession, folder: str) -> DataFrame:
    adj = bh(_moderated(spark, folder), "p_value", ["contrast"])
    return adj.select("contrast", "probeset_id", "amean", F.col("estimate").alias("effect"),
                      F.when(F.col("p_value") > 0, -F.log10("p_value"))
                      .when(F.col("p_value") == 0, float("inf")).alias("neg_log10_p"),
                      F.coalesce(F.col("p_adj") < 0.05, F.lit(False)).alias("flag"))


def top_table(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    adj = bh(_moderated(spark, folder), "p_value", ["contrast"])
    top = D.top_per_contrast(adj, k)
    symbols = first_match_lookup(spark, folder).select("probeset_id", "symbol")
    return top.join(symbols, "probeset_id", "left").select(
        "contrast", "rank", "probeset_id", "symbol", "estimate", "t", "p_value", "p_adj")


def ma_values(spark: SparkSession, folder: str) -> DataFrame:
    values = log_values(spark, folder)
    groups = array_groups(spark, folder)
    ref, others = populations(groups)
    return D.ma_values(values, groups, ref, others)


# ------------------------------------------------------------ probe level

def quantile_normalize(spark: SparkSession, folder: str, platform: str = "PL-HX133") -> DataFrame:
    """Quantile-normalise the probe cells of one platform's arrays (cells null anywhere dropped)."""
    cells = probe_intensity_ingest(spark, folder).filter(F.col("probeset_id").isNotNull())
    meta = array_metadata(table(spark, folder, "array_samples")).filter(
        F.col("platform_id") == platform).select("sample_id")
    cells = cells.join(F.broadcast(meta), "sample_id", "left_semi")
    n_arrays = cells.select("sample_id").distinct().count()
    ok = (cells.groupBy("x", "y").agg(F.count("intensity").alias("_k"))
          .filter(F.col("_k") == n_arrays).select("x", "y"))
    keep = cells.join(ok, ["x", "y"], "left_semi")
    return qnorm(keep)


# ---------------------------------------------------------------- plain-SQL statements
# Plain SQL statements of what some of the jobs above return, over the landed
# tables registered as views under their names. Tests run them in an embedded
# SQL engine and compare with the Spark results.

SERIES_SQL = """
SELECT v.sample_id, v.probeset_id, v.value, nullif(trim(a.population), '') AS population,
       regexp_extract(a.file_url, '[^/]*$') AS file_name
FROM series_values v JOIN array_samples a ON a.sample_id = v.sample_id
WHERE a.platform_id = 'PL-HX133'
"""

ARRAY_RELABEL_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM probe_intensities)
SELECT f.file_name, a.sample_id, nullif(trim(a.population), '') AS population, a.platform_id,
       a.sample_id IS NOT NULL AS matched
FROM f LEFT JOIN array_samples a ON ends_with(a.file_url, '/' || f.file_name)
"""

FIRST_MATCH_SQL = """
WITH k AS (SELECT DISTINCT probeset_id FROM series_values),
f AS (SELECT probeset_id, gene_id, biotype, symbol FROM (
        SELECT *, row_number() OVER (PARTITION BY probeset_id ORDER BY ordinal) AS rn
        FROM probe_annotation) WHERE rn = 1)
SELECT k.probeset_id, f.gene_id, f.biotype, f.symbol FROM k LEFT JOIN f USING (probeset_id)
"""

GROUP_MEANS_SQL = f"""
WITH s AS ({SERIES_SQL})
SELECT probeset_id, population AS "group", avg(value) AS mean, count(value) AS n
FROM s WHERE population IS NOT NULL AND value IS NOT NULL
GROUP BY probeset_id, population
"""

POSITIVE_EVERYWHERE_SQL = f"""
WITH s AS ({SERIES_SQL})
SELECT probeset_id,
       count(value) > 0 AND count(*) FILTER (WHERE value <= 0) = 0 AS positive,
       count(*) FILTER (WHERE value <= 0) AS n_nonpositive
FROM s GROUP BY probeset_id
"""

EXPRESSION_FILTER_SQL = f"""
WITH s AS ({SERIES_SQL}),
st AS (SELECT probeset_id,
              avg(CASE WHEN value > 100 THEN 1.0 ELSE 0.0 END) AS p_over,
              CASE WHEN avg(value) <> 0 THEN stddev_samp(value) / abs(avg(value)) END AS cv,
              count(*) FILTER (WHERE value > 200) AS k_over
       FROM s WHERE value IS NOT NULL GROUP BY probeset_id)
SELECT * FROM st WHERE p_over >= 0.20 AND cv BETWEEN 0.7 AND 10 AND k_over >= 5
"""

AUTO_LOG2_SQL = f"""
WITH s AS ({SERIES_SQL}),
q AS (SELECT quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.99) AS q99,
             max(value) AS mx, min(value) AS mn FROM s WHERE value IS NOT NULL),
flag AS (SELECT coalesce(q99 > 100 OR (mx - mn > 50 AND q25 > 0), false) AS logged FROM q)
SELECT sample_id, probeset_id,
       CASE WHEN logged THEN CASE WHEN value > 0 THEN log2(value) END ELSE value END AS value,
       logged
FROM s, flag
"""


# ------------------------------------------------------------------- SAM

def _sam(spark: SparkSession, folder: str, permutations: int = 100, seed: int = 42):
    from exprflow.operators import sam as SAM
    from exprflow.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    values, groups, ref, others = _tests_input(spark, folder)
    scores = SAM.sam_scores(values, groups, ref, others, permutations, seed).checkpoint()
    observed, permuted = SAM.sam_statistics(scores)
    return SAM, observed.checkpoint(), permuted.checkpoint()


def sam_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """SAM d per probe set and contrast, with s, s0 and the expected order statistic."""
    _, observed, _ = _sam(spark, folder)
    return observed.select("contrast", "probeset_id", "r", "s", "s0", "d", "d_expected", "rank")


def sam_delta_table(spark: SparkSession, folder: str, deltas: int = 10) -> DataFrame:
    """Cut points, called genes, false calls and FDR for a grid of deltas per contrast."""
    SAM, observed, permuted = _sam(spark, folder)
    return SAM.delta_table(observed, permuted, SAM.delta_grid(observed, deltas))


def sam_significant_genes(spark: SparkSession, folder: str, delta: float | None = None) -> DataFrame:
    """Significant probe sets at one delta per contrast (default: the delta reaching FDR 0.04)."""
    SAM, observed, permuted = _sam(spark, folder)
    if delta is None:
        chosen = (SAM.find_delta(observed, permuted).filter(F.col("target") == "fdr")
                  .select("contrast", "delta"))
    else:
        chosen = observed.select("contrast").distinct().withColumn("delta", F.lit(float(delta)))
    return SAM.significant_genes(observed, permuted, chosen)


def sam_find_delta(spark: SparkSession, folder: str, fdr: float = 0.04, genes: int = 500) -> DataFrame:
    """Delta per contrast for a target FDR and for a target number of called genes."""
    SAM, observed, permuted = _sam(spark, folder)
    return SAM.find_delta(observed, permuted, fdr, genes)


# ------------------------------------------------------ variance stabilisation

def variance_stabilize(spark: SparkSession, folder: str) -> DataFrame:
    """Series values on the variance-stabilised (generalised log2) scale, per array and probe set."""
    from exprflow.operators.vsn import apply_vsn, fit_vsn
    from exprflow.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    s = series(spark, folder).select("sample_id", "probeset_id", "value")
    params = fit_vsn(s)
    return apply_vsn(s, params).join(F.broadcast(params), "sample_id")


# ------------------------------------------------------------- factor summaries

def _factor_fit(spark: SparkSession, folder: str):
    from exprflow.operators.farms import summarize
    from exprflow.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    normalised = quantile_normalize(spark, folder)
    layout = table(spark, folder, "probe_map").select("x", "y", "probe_id", "probeset_id") \
        .dropDuplicates(["x", "y"]).filter(F.col("probeset_id").isNotNull())
    cells = (normalised.join(layout, ["x", "y"])
             .select("sample_id", "probeset_id", "probe_id",
                     log2_positive(F.col("value")).alias("value"))
             .filter(F.col("value").isNotNull()))
    return summarize(cells)


def probeset_factor_summarize(spark: SparkSession, folder: str) -> DataFrame:
    """One log2 value per array and probe set from the factor model of its probes."""
    return _factor_fit(spark, folder)[0]


def informative_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Informative / non-informative call per probe set, with the counts of each call."""
    _, calls = _factor_fit(spark, folder)
    counts = calls.agg(F.count_if("informative").alias("n_informative"),
                       F.count_if(~F.col("informative")).alias("n_non_informative"))
    return calls.join(F.broadcast(counts), how="cross")


def informative_values(spark: SparkSession, folder: str) -> DataFrame:
    """The summarised values of the informative probe sets only."""
    summaries, calls = _factor_fit(spark, folder)
    return summaries.join(calls.filter("informative").select("probeset_id"), "probeset_id",
                          "left_semi")


# ----------------------------------------------------------------- whole jobs

def array_qc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Array quality control: sample correlation, distance clustering, variance-stabilised
    values and the mean-SD trend, each written to the shared folder; returns one row per
    table with its row count and location."""
    out = shared_dir(spark, "array-qc")
    tables = {
        "sample_correlation": sample_correlation(spark, folder),
        "complete_linkage_clustering": complete_linkage_clustering(spark, folder),
        "variance_stabilized": variance_stabilize(spark, folder),
        "mean_sd_trend": mean_sd_trend(spark, folder),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table string, n_rows bigint, path string")


def array_probe_job(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Probe intensities to per-contrast result tables.

    Probes are summarised to probe sets by the factor model; probe sets pass
    the expression filters on the linear scale; each population is compared
    with naive cells by a pooled t-test, SAM and the moderated linear model;
    symbols come from the first matching annotation line. The table is written
    to the shared folder and returned.
    """
    from exprflow.operators import sam as SAM
    from exprflow.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    summaries, calls = _factor_fit(spark, folder)
    informative = summaries.join(calls.filter("informative").select("probeset_id"),
                                 "probeset_id", "left_semi")
    linear = informative.select("sample_id", "probeset_id", F.pow(2.0, "value").alias("value"))
    passing = conjunction(linear).select("probeset_id")
    values = informative.join(passing, "probeset_id", "left_semi").checkpoint()
    groups = array_groups(spark, folder)
    ref, others = populations(groups)
    t = D.pooled_t_tests(values, groups, ref, others).select(
        "contrast", "probeset_id", F.col("diff").alias("t_diff"), F.col("p_value").alias("t_p"))
    fit = D.cell_means_fit(values, groups, [ref, *others])
    c = D.contrasts_fit(fit, ref, others).checkpoint()
    d0, s0 = D.squeeze_prior(c)
    mod = bh(D.moderated_t(c, d0, s0), "p_value", ["contrast"]).select(
        "contrast", "probeset_id", "amean", "estimate", F.col("t").alias("moderated_t"),
        "p_value", "p_adj")
    scores = SAM.sam_scores(values, groups, ref, others).checkpoint()
    observed, _ = SAM.sam_statistics(scores)
    sam_d = observed.select("contrast", "probeset_id", F.col("d").alias("sam_d"))
    ma = D.ma_values(values, groups, ref, others)
    ma_mean = ma.groupBy("contrast", "probeset_id").agg(F.avg("m").alias("mean_m")) \
        if "m" in ma.columns else None
    symbols = first_match_lookup(spark, folder).select("probeset_id", "symbol")
    res = (mod.join(t, ["contrast", "probeset_id"], "left")
           .join(sam_d, ["contrast", "probeset_id"], "left")
           .join(symbols, "probeset_id", "left"))
    if ma_mean is not None:
        res = res.join(ma_mean, ["contrast", "probeset_id"], "left")
    res = res.withColumn("significant", F.coalesce(F.col("p_adj") < alpha, F.lit(False)))
    out = shared_dir(spark, "array-probe-results")
    res.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

MATRIX_QUANTILES_SQL = f"""
WITH s AS (SELECT value FROM ({SERIES_SQL}) WHERE value IS NOT NULL)
SELECT 0.0 AS p, quantile_cont(value, 0.0) AS q FROM s
UNION ALL SELECT 0.25, quantile_cont(value, 0.25) FROM s
UNION ALL SELECT 0.5, quantile_cont(value, 0.5) FROM s
UNION ALL SELECT 0.75, quantile_cont(value, 0.75) FROM s
UNION ALL SELECT 0.99, quantile_cont(value, 0.99) FROM s
UNION ALL SELECT 1.0, quantile_cont(value, 1.0) FROM s
"""

VALUE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT log2(value) AS x FROM ({SERIES_SQL}) WHERE value > 0),
b AS (SELECT CASE WHEN x = 0 THEN 1 ELSE CAST(ceil(x / 0.5) AS INTEGER) END AS bin FROM v),
g AS (SELECT CAST(unnest(range(1, 41)) AS INTEGER) AS bin)
SELECT g.bin, (g.bin - 1) * 0.5 AS lower, g.bin * 0.5 AS upper, count(b.bin) AS n
FROM g LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin
"""

ROW_ZSCORE_SQL = f"""
WITH s AS (SELECT * FROM ({SERIES_SQL}) WHERE value IS NOT NULL),
st AS (SELECT probeset_id, avg(value) AS m, stddev_samp(value) AS sd FROM s GROUP BY probeset_id)
SELECT s.probeset_id, s.sample_id, CASE WHEN st.sd > 0 THEN (s.value - st.m) / st.sd END AS z
FROM s JOIN st ON st.probeset_id = s.probeset_id
"""

_COMPLETE_LOG2_SQL = f"""
WITH s AS ({SERIES_SQL}),
n AS (SELECT count(DISTINCT sample_id) AS k FROM s),
ok AS (SELECT probeset_id FROM s GROUP BY probeset_id
       HAVING count(*) FILTER (WHERE value > 0) = (SELECT k FROM n))
SELECT sample_id, probeset_id, log2(value) AS value FROM s
WHERE probeset_id IN (SELECT probeset_id FROM ok)
"""

SAMPLE_CORRELATION_SQL = f"""
WITH v AS ({_COMPLETE_LOG2_SQL}),
p AS (SELECT x.sample_id AS a, y.sample_id AS b, corr(x.value, y.value) AS r,
             var_pop(x.value) AS vx, var_pop(y.value) AS vy,
             avg(abs(x.value - y.value)) AS d
      FROM v x JOIN v y ON x.probeset_id = y.probeset_id AND x.sample_id < y.sample_id
      GROUP BY 1, 2)
SELECT a, b, CASE WHEN vx > 1e-12 AND vy > 1e-12 THEN r END AS r FROM p
"""

SAMPLE_MEAN_ABS_DISTANCE_SQL = f"""
WITH v AS ({_COMPLETE_LOG2_SQL})
SELECT x.sample_id AS a, y.sample_id AS b, avg(abs(x.value - y.value)) AS d
FROM v x JOIN v y ON x.probeset_id = y.probeset_id AND x.sample_id < y.sample_id
GROUP BY 1, 2
"""

BAND_CORRELATION_SQL = f"""
SELECT a, b, CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.3 THEN ' ' WHEN abs(r) < 0.6 THEN '.'
                  WHEN abs(r) < 0.8 THEN ',' WHEN abs(r) < 0.9 THEN '+'
                  WHEN abs(r) < 0.95 THEN '*' ELSE 'B' END AS band
FROM ({SAMPLE_CORRELATION_SQL})
"""

PROBESET_GENE_MAX_SQL = f"""
WITH s AS ({SERIES_SQL}), f AS ({FIRST_MATCH_SQL})
SELECT trim(f.symbol) AS symbol, s.sample_id,
       CASE WHEN count(*) = count(s.value) THEN max(s.value) END AS value, count(*) AS n
FROM s JOIN f ON f.probeset_id = s.probeset_id WHERE trim(f.symbol) <> ''
GROUP BY trim(f.symbol), s.sample_id
"""

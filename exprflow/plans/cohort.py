"""Tumour cohort comparison: cohorts, normalisation, rank-sum tests and the network job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.operators import graph as G
from exprflow.operators.diffexp import log2_ratio_of_means as ratio_of_means
from exprflow.operators.diffexp import rank_sum_test
from exprflow.operators.matrix import complete_features, count_gene_filters, protein_coding_genes
from exprflow.operators.multitest import bh_adjust
from exprflow.operators.normalize import cpm as cpm_values
from exprflow.operators.normalize import filter_by_expression as expression_filter
from exprflow.operators.normalize import tmm_factors as tmm
from exprflow.operators.similarity import (block_pairs, correlation_kernel, pack_rows,
                                           pearson_from_sums, sample_index, sample_pair_sums)
from exprflow.session import ensure_checkpoint_dir
from exprflow.plans.common import COHORT_IN, COHORT_OUT, table, tumour_cohorts, tumour_matrix


def cohort_split(spark: SparkSession, folder: str) -> DataFrame:
    """Primary tumour samples labelled tnbc (barcode contains a listed patient id) or other."""
    return tumour_cohorts(spark, folder)


def cohort_union(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of both cohorts, each labelled with its cohort."""
    m = tumour_matrix(spark, folder)
    groups = tumour_cohorts(spark, folder, m)
    return m.join(groups, "sample_barcode").select(
        "sample_barcode", "feature_id", F.col("cohort").alias("group"), "read_count")


def filtered_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Counts of the expressed genes, and the cohort of each sample."""
    ensure_checkpoint_dir(spark)
    m = tumour_matrix(spark, folder).checkpoint()
    groups = tumour_cohorts(spark, folder, m)
    cells = m.join(groups, "sample_barcode", "left_semi")
    return expression_filter(cells, groups), groups


def filter_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    return filtered_counts(spark, folder)[0]


def tmm_factors(spark: SparkSession, folder: str) -> DataFrame:
    return tmm(filtered_counts(spark, folder)[0])


def cpm(spark: SparkSession, folder: str) -> DataFrame:
    kept = filtered_counts(spark, folder)[0].cache()
    return cpm_values(kept, tmm(kept))


def cpm_and_groups(counts: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Counts per million of ``filtered_counts``, and the cohort of each sample."""
    kept, groups = counts
    kept = kept.cache()
    return cpm_values(kept, tmm(kept)), groups


def log2_ratio_of_means(spark: SparkSession, folder: str) -> DataFrame:
    values, groups = cpm_and_groups(filtered_counts(spark, folder))
    return ratio_of_means(values, groups, COHORT_OUT, COHORT_IN, value="cpm", group="cohort")


def rank_sum_tests(spark: SparkSession, folder: str) -> DataFrame:
    values, groups = cpm_and_groups(filtered_counts(spark, folder))
    return rank_sum_test(values, groups, COHORT_IN, COHORT_OUT, value="cpm",
                         group="cohort").select("feature_id", "w", "p_value")


def minimum_slice(spark: SparkSession, folder: str, cap: float = 1e5, min_total: float = 10,
                  min_variance: float = 5) -> DataFrame:
    """Which genes differ between the tnbc cohort and the other primary tumours.

    Genes without nulls pass the cap, total and variance filters; values are
    counts per million of the kept genes; the rank-sum test, log2 ratio of
    means and BH adjustment give one ranked row per gene.
    """
    ensure_checkpoint_dir(spark)
    m = tumour_matrix(spark, folder).checkpoint()
    groups = tumour_cohorts(spark, folder, m)
    complete = complete_features(m)
    genes = count_gene_filters(complete, cap, min_total, min_variance).select("feature_id")
    kept = complete.join(genes, "feature_id", "left_semi")
    libs = kept.groupBy("sample_barcode").agg(F.sum("read_count").alias("_lib"))
    values = kept.join(libs, "sample_barcode").select(
        "sample_barcode", "feature_id", (1e6 * F.col("read_count") / F.col("_lib")).alias("value"))
    values = values.cache()
    tests = rank_sum_test(values, groups.withColumnRenamed("cohort", "group"), COHORT_IN, COHORT_OUT)
    fc = ratio_of_means(values, groups.withColumnRenamed("cohort", "group"), COHORT_OUT, COHORT_IN)
    res = bh_adjust(tests.join(fc, "feature_id", "left").withColumn("_c", F.lit(1)), "p_value",
                    ["_c"])
    return (res.select("feature_id", "log2_fc", "p_value", "p_adj")
            .orderBy(F.col("p_adj").asc_nulls_last(), "feature_id"))


def correlated_sample_flag(spark: SparkSession, folder: str, cutoff: float = 0.80,
                           mode: str = "flag") -> DataFrame:
    """Flag highly correlated samples by the set-based rule.

    For each sample pair with ``|r| > cutoff`` the member with the larger mean
    absolute correlation is flagged (the smaller barcode on a tie). ``mode``:
    ``flag`` returns the flag table, ``keep`` the flagged samples' cells,
    ``drop`` the other samples' cells.
    """
    m = tumour_matrix(spark, folder)
    complete = complete_features(m)
    genes = count_gene_filters(complete).select("feature_id")
    cells = complete.join(genes, "feature_id", "left_semi").cache()
    sums = sample_pair_sums(cells, "feature_id", "sample_barcode", "read_count", with_abs=False)
    pairs = sums.select("a", "b", F.abs(pearson_from_sums()).alias("r")).cache()
    sym = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))
    mean_abs = sym.groupBy("a").agg(F.avg("r").alias("mean_abs")).withColumnRenamed(
        "a", "sample_barcode")
    ma = mean_abs.select(F.col("sample_barcode").alias("_s"), "mean_abs")
    hot = (pairs.filter(F.col("r") > cutoff)
           .join(ma.withColumnRenamed("_s", "a").withColumnRenamed("mean_abs", "_ma"), "a")
           .join(ma.withColumnRenamed("_s", "b").withColumnRenamed("mean_abs", "_mb"), "b"))
    pick_a = (F.col("_ma") > F.col("_mb")) | ((F.col("_ma") == F.col("_mb")) & (F.col("a") < F.col("b")))
    flagged = hot.select(F.when(pick_a, F.col("a")).otherwise(F.col("b")).alias("sample_barcode")) \
        .distinct().withColumn("_f", F.lit(True))
    table = (cells.select("sample_barcode").distinct().join(mean_abs, "sample_barcode", "left")
             .join(flagged, "sample_barcode", "left")
             .select("sample_barcode", "mean_abs",
                     F.coalesce("_f", F.lit(False)).alias("flagged")))
    if mode == "flag":
        return table
    chosen = table.filter(F.col("flagged") if mode == "keep" else ~F.col("flagged"))
    return m.join(chosen.select("sample_barcode"), "sample_barcode", "left_semi").select(
        "sample_barcode", "feature_id", "read_count")


def cohort_network_job(spark: SparkSession, folder: str, alpha: float = 0.05,
                       tau: float | None = None) -> DataFrame:
    """Whole tumour job: ranked genes, co-expression of the significant ones, network metrics.

    Protein-coding genes without nulls that pass the count and expression filters
    are normalised (counts per million over TMM library sizes) and compared between
    the cohorts. Those with BH-adjusted rank-sum p below ``alpha`` are correlated
    over the primary tumour samples (log2 of value + 1); the threshold comes from the sweep unless ``tau`` is given. Returns one row
    per metric; where the sweep finds no threshold, those of the graph are null.
    """
    ensure_checkpoint_dir(spark)
    m = tumour_matrix(spark, folder).checkpoint()
    groups = tumour_cohorts(spark, folder, m)
    coding = complete_features(m.join(protein_coding_genes(table(spark, folder, "gene_annotation")),
                                      "feature_id", "left_semi"))
    genes = count_gene_filters(coding).select("feature_id")
    kept = expression_filter(coding.join(genes, "feature_id", "left_semi"), groups).checkpoint()
    normal = cpm_values(kept, tmm(kept)).checkpoint()
    tests = rank_sum_test(normal, groups, COHORT_IN, COHORT_OUT, value="cpm", group="cohort")
    ranked = (bh_adjust(tests.withColumn("_all", F.lit(1)), "p_value", ["_all"])
              .filter(F.col("p_adj") < alpha).select("feature_id").checkpoint())
    values = normal.join(ranked, "feature_id", "left_semi").select(
        "sample_barcode", "feature_id", F.log2(F.col("cpm") + 1).alias("value"))
    index = sample_index(values, "sample_barcode").cache()
    n_samples = index.count()
    packed = pack_rows(values, "feature_id", "sample_barcode", "value", index, max(n_samples, 1))
    pairs = block_pairs(packed, "feature_id", correlation_kernel()).checkpoint()
    rows = [("genes", float(ranked.count())), ("samples", float(n_samples))]
    if tau is None:
        chosen = G.choose_threshold(G.threshold_sweep(pairs)).first()
        tau = chosen["tau"] if chosen else None
    if tau is None:
        rows += [(name, None) for name in ("tau", "vertices", "edges", "components", "transitivity")]
        return spark.createDataFrame(rows, "metric string, value double")
    edges = G.threshold_edges(pairs, tau).cache()
    comps = G.connected_components(edges) if edges.limit(1).count() else None
    trans = G.global_transitivity(edges).first()
    rows += [("tau", float(tau)), ("vertices", float(G.degrees(edges).count())),
             ("edges", float(edges.count())),
             ("components", float(comps.select("component").distinct().count()) if comps else 0.0),
             ("transitivity", trans["transitivity"])]
    return spark.createDataFrame(rows, "metric string, value double")


# ------------------------------------------------------- count models

def _cohort_model_inputs(counts: tuple[DataFrame, DataFrame]):
    """Kept counts of both cohorts packed per gene, with offsets and the two-group design.

    Samples without reads say nothing about any gene and are left out.
    """
    import numpy as np
    from exprflow.operators.countmodels import packed_counts, sample_order
    kept, groups = counts
    kept = kept.checkpoint()
    factors = tmm(kept)
    libs = kept.filter("lib_size > 0").select("sample_barcode", "lib_size").distinct()
    order = sample_order(libs)
    rows = (order.join(groups, "sample_barcode").join(libs, "sample_barcode")
            .join(factors, "sample_barcode").orderBy("idx").collect())   # one row per sample
    n = len(rows)
    lib = np.array([float(r["lib_size"]) for r in rows])
    eff = lib * np.array([float(r["norm_factor"]) for r in rows])
    X = np.column_stack([np.ones(n), [1.0 if r["cohort"] == COHORT_IN else 0.0 for r in rows]])
    packed = packed_counts(kept, order, n).checkpoint()
    return {"packed": packed, "offsets": np.log(eff), "X": X, "lib": lib, "n": n}


def _cohort_dispersions(counts: tuple[DataFrame, DataFrame]):
    from exprflow.operators import countmodels as CM
    state = _cohort_model_inputs(counts)
    curves = CM.profile_curves(state["packed"], state["offsets"], state["X"],
                               state["lib"]).checkpoint()
    disp = CM.weighted_dispersions(curves, *state["X"].shape).checkpoint()
    state["disp"] = disp
    return state


def cohort_nb_dispersions(spark: SparkSession, folder: str) -> DataFrame:
    """Common, trended and per-gene dispersions of the tnbc-versus-other comparison."""
    disp = _cohort_dispersions(filtered_counts(spark, folder))["disp"]
    return disp.select(F.col("feature").alias("feature_id"), "ave_log_cpm", "common", "trended",
                       "tagwise")


def ql_f_test(spark: SparkSession, folder: str,
              counts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Quasi-likelihood F-test of the cohort coefficient per gene.

    The GLM is fitted with the trended dispersion; the residual deviance over
    its degrees of freedom is each gene's quasi-likelihood dispersion, squeezed
    towards a prior that follows the gene's abundance, by empirical Bayes; F is the deviance drop over the
    squeezed dispersion, referred to F(1, prior df + residual df). Adjusted p by BH.
    ``counts`` are the folder's ``filtered_counts``, if they are there already.
    """
    from exprflow.functions.columns import f_upper_p
    from exprflow.operators.countmodels import glm_tests
    from exprflow.operators.diffexp import trended_prior
    state = _cohort_dispersions(counts or filtered_counts(spark, folder))
    n, p = state["X"].shape
    disp = state["disp"].select("feature", F.col("trended").alias("dispersion"))
    fits = glm_tests(state["packed"], disp, state["offsets"], state["X"], 1, [0]).checkpoint()
    df_res = n - p
    fits = fits.join(state["disp"].select("feature", "ave_log_cpm"), "feature").select(
        "*", (F.col("deviance") / df_res).alias("sigma2"), F.lit(df_res).alias("df"))
    d0, s0sq = trended_prior(fits, "ave_log_cpm")
    d0_val = d0 if math.isfinite(d0) else 1e6
    post = (F.lit(d0_val) * s0sq + F.lit(float(df_res)) * F.col("sigma2")) / F.lit(d0_val + df_res)
    res = fits.select(F.col("feature").alias("feature_id"), F.col("lfc").alias("log2_fc"), "deviance", post.alias("s2_post"),
                      (F.col("lrt_stat") / F.greatest(post, F.lit(1e-12))).alias("f"), s0sq.alias("prior_s2"))
    res = res.withColumn("p_value", f_upper_p(F.col("f"), F.lit(1.0),
                                              F.lit(float(d0_val + df_res))))
    res = res.withColumn("prior_df", F.lit(float(d0)))
    return bh_adjust(res.withColumn("_all", F.lit(1)), "p_value", ["_all"]).drop("_all")


# ---------------------------------------------------------------- plain-SQL statements
# What the normalisation jobs above return, over the landed tables registered
# as views under their names; tests run them in an embedded SQL engine.

def _cohort_sqls():
    from exprflow.plans.counts import COHORT_SPLIT_SQL, COUNT_MATRIX_SQL
    expression = f"""
WITH m AS ({COUNT_MATRIX_SQL}), c AS ({COHORT_SPLIT_SQL}),
x AS (SELECT m.sample_barcode, m.feature_id, coalesce(m.read_count, 0) AS k
      FROM m JOIN c ON c.sample_barcode = m.sample_barcode),
lib AS (SELECT sample_barcode, sum(k) AS big_n FROM x GROUP BY sample_barcode),
par AS (SELECT 10.0 / median(big_n) * 1e6 AS cut FROM lib),
sizes AS (SELECT min(cnt) AS n0 FROM (SELECT cohort, count(*) AS cnt FROM c GROUP BY cohort)),
nn AS (SELECT CASE WHEN n0 > 10 THEN 10 + (n0 - 10) * 0.7 ELSE n0 END AS nmin FROM sizes),
keep AS (SELECT x.feature_id FROM x JOIN lib ON lib.sample_barcode = x.sample_barcode
         GROUP BY x.feature_id
         HAVING count(*) FILTER (WHERE 1e6 * x.k / nullif(lib.big_n, 0) >= (SELECT cut FROM par) - 1e-9)
                  >= (SELECT nmin FROM nn) - 1e-9
            AND sum(x.k) >= 15),
kept AS (SELECT * FROM x WHERE feature_id IN (SELECT feature_id FROM keep))
SELECT sample_barcode, feature_id, k AS read_count,
       sum(k) OVER (PARTITION BY sample_barcode) AS lib_size
FROM kept
"""
    tmm = f"""
WITH f AS ({expression}),
x AS (SELECT *, read_count * 1.0 / nullif(lib_size, 0) AS prop FROM f),
uq AS (SELECT sample_barcode, quantile_cont(prop, 0.75) AS q FROM x GROUP BY sample_barcode),
ref AS (SELECT sample_barcode AS rs FROM uq
        ORDER BY abs(q - (SELECT avg(q) FROM uq)), sample_barcode LIMIT 1),
r AS (SELECT feature_id, read_count AS rk, lib_size AS rn FROM x
      WHERE sample_barcode = (SELECT rs FROM ref)),
p AS (SELECT x.sample_barcode,
             log2((x.read_count * 1.0 / x.lib_size) / (r.rk * 1.0 / r.rn)) AS m,
             (log2(x.read_count * 1.0 / x.lib_size) + log2(r.rk * 1.0 / r.rn)) / 2 AS a,
             (x.lib_size - x.read_count) * 1.0 / (x.lib_size * x.read_count)
               + (r.rn - r.rk) * 1.0 / (r.rn * r.rk) AS v
      FROM x JOIN r ON r.feature_id = x.feature_id WHERE x.read_count > 0 AND r.rk > 0),
rk AS (SELECT *, count(*) OVER (PARTITION BY sample_barcode) AS cnt,
              rank() OVER (PARTITION BY sample_barcode ORDER BY round(m, 10))
                + (count(*) OVER (PARTITION BY sample_barcode, round(m, 10)) - 1) / 2.0 AS rm,
              rank() OVER (PARTITION BY sample_barcode ORDER BY round(a, 10))
                + (count(*) OVER (PARTITION BY sample_barcode, round(a, 10)) - 1) / 2.0 AS ra
       FROM p),
kp AS (SELECT *, rm >= floor(cnt * 0.3) + 1 AND rm <= cnt + 1 - (floor(cnt * 0.3) + 1)
                 AND ra >= floor(cnt * 0.05) + 1 AND ra <= cnt + 1 - (floor(cnt * 0.05) + 1) AS kept
       FROM rk),
fac AS (SELECT sample_barcode,
               sum(m / v) FILTER (WHERE kept) / sum(1 / v) FILTER (WHERE kept) AS lf
        FROM kp GROUP BY sample_barcode),
s AS (SELECT DISTINCT sample_barcode FROM f),
raw AS (SELECT s.sample_barcode, pow(2, coalesce(fac.lf, 0)) AS nf
        FROM s LEFT JOIN fac ON fac.sample_barcode = s.sample_barcode)
SELECT sample_barcode, nf / exp(avg(ln(nf)) OVER ()) AS norm_factor FROM raw
"""
    cpm = f"""
WITH f AS ({expression}), t AS ({tmm})
SELECT f.sample_barcode, f.feature_id, 1e6 * f.read_count / (nullif(f.lib_size, 0) * t.norm_factor) AS cpm
FROM f JOIN t ON t.sample_barcode = f.sample_barcode
"""
    return expression, tmm, cpm


FILTER_BY_EXPRESSION_SQL, TMM_FACTORS_SQL, CPM_SQL = _cohort_sqls()


def _cohort_split_sql() -> str:
    from exprflow.plans.counts import COHORT_SPLIT_SQL
    return COHORT_SPLIT_SQL

LOG2_RATIO_OF_MEANS_SQL = f"""
WITH c AS ({CPM_SQL}), g AS ({_cohort_split_sql()}),
mm AS (SELECT c.feature_id,
              avg(c.cpm) FILTER (WHERE g.cohort = 'tnbc') AS m_in,
              avg(c.cpm) FILTER (WHERE g.cohort = 'other') AS m_out
       FROM c JOIN g ON g.sample_barcode = c.sample_barcode
       WHERE c.cpm IS NOT NULL GROUP BY c.feature_id)
SELECT feature_id, CASE WHEN m_in > 0 AND m_out > 0 THEN log2(m_in / m_out) END AS log2_fc FROM mm
"""

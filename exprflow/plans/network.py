"""Co-expression network jobs over the array probe sets."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.operators import graph as G
from exprflow.operators.similarity import (block_pairs, correlation_kernel,
                                           mutual_information_kernel, pack_rows, sample_index)
from exprflow.plans.arrays import AUTO_LOG2_SQL, SERIES_SQL, first_match_lookup, log_values
from exprflow.plans.common import series
from exprflow.plans.results import export_path
from exprflow.session import ensure_checkpoint_dir, shared_dir
from exprflow.sources.wide_text import write_wide_text
from exprflow.tables import sent_if_small

DEFAULT_TAU = 0.8


def _packed(values: DataFrame, value: str = "value") -> DataFrame:
    index = sample_index(values, "sample_id").cache()
    n = index.count()
    return pack_rows(values, "probeset_id", "sample_id", value, index, max(n, 1))


def _log_packed(spark: SparkSession, folder: str) -> DataFrame:
    v = log_values(spark, folder).select("sample_id", "probeset_id", "value")
    return _packed(v)


def gene_abs_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """|Pearson| for every pair of probe sets over the arrays where both are present."""
    return block_pairs(_log_packed(spark, folder), "probeset_id", correlation_kernel())


def correlation_edges(spark: SparkSession, folder: str, tau: float = DEFAULT_TAU) -> DataFrame:
    """Edges ``(src, dst, score)`` with |Pearson| >= tau; the cut runs inside the pair kernel."""
    pairs = block_pairs(_log_packed(spark, folder), "probeset_id",
                        correlation_kernel(min_score=tau))
    return G.threshold_edges(pairs, tau)


def threshold_graph(spark: SparkSession, folder: str, tau: float = DEFAULT_TAU) -> DataFrame:
    return correlation_edges(spark, folder, tau)


def _edges(spark, folder, tau=DEFAULT_TAU):
    return correlation_edges(spark, folder, tau).cache()


def node_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.degrees(_edges(spark, folder))


def local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return G.local_clustering(_edges(spark, folder)).select("vertex", "triangles", "clustering")


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    e = _edges(spark, folder)
    n_v = G.degrees(e).agg(F.count(F.lit(1)).alias("n_vertices"))
    n_e = e.agg(F.count(F.lit(1)).alias("n_edges"))
    return n_v.select(F.col("n_vertices").cast("bigint"), n_e.scalar().cast("bigint").alias("n_edges"))


def global_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    return G.global_transitivity(_edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.connected_components(_edges(spark, folder))


def graph_diameter(spark: SparkSession, folder: str) -> DataFrame:
    return G.diameter(_edges(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return G.degree_distribution(_edges(spark, folder))


def degree_centralization(spark: SparkSession, folder: str) -> DataFrame:
    return G.degree_centralization(_edges(spark, folder))


def eigenvector_centrality(spark: SparkSession, folder: str) -> DataFrame:
    return G.principal_scores(_edges(spark, folder), square=False)


def hub_score(spark: SparkSession, folder: str) -> DataFrame:
    return G.principal_scores(_edges(spark, folder), square=True)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    pairs = gene_abs_correlation(spark, folder).select("a", "b", "score")
    return G.threshold_sweep(pairs)


def choose_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return G.choose_threshold(threshold_sweep(spark, folder))


def edge_list_export(spark: SparkSession, folder: str, tau: float = DEFAULT_TAU) -> DataFrame:
    """Write the graph as ``src dst`` text lines (no header, no quoting); return the edges."""
    edges = _edges(spark, folder, tau).select("src", "dst")
    out = shared_dir(spark, "edge-list")
    edges.select(F.concat_ws(" ", "src", "dst").alias("line")).write.mode("overwrite").text(out)
    back = spark.read.text(out)
    parts = F.split(F.col("value"), " ")
    return back.select(parts.getItem(0).alias("src"), parts.getItem(1).alias("dst"))


def gene_pair_profiles(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both profiles of each named probe-set pair side by side, with the pair's |Pearson|.

    ``values``: ``(sample_id, probeset_id, value)``; ``pairs``: ``(a, b)``.
    One row per pair and array where either value is present. The score is
    computed over arrays where both are present: null below 3 such arrays or
    when either side is constant there. Pairs naming an unknown probe set
    give no rows. Each pair meets its two profiles as whole vectors and is
    scored in place, so no row per pair and array is shuffled. The profiles of a
    chip are sent to all tasks; those of more probe sets are joined by shuffles.
    """
    v = values.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "sample_id", "probeset_id", "value").dropDuplicates(["sample_id", "probeset_id"])
    profiles = v.groupBy("probeset_id").agg(F.map_from_entries(F.collect_list(F.struct("sample_id", "value"))).alias("of"))
    ensure_checkpoint_dir(values.sparkSession)
    profiles = sent_if_small(profiles.checkpoint())
    total = lambda of: F.aggregate("both", F.lit(0.0), lambda acc, c: acc + of(c))
    side = (pairs.select("a", "b").distinct()
            .join(profiles.select(F.col("probeset_id").alias("a"), F.col("of").alias("_a")), "a")
            .join(profiles.select(F.col("probeset_id").alias("b"), F.col("of").alias("_b")), "b")
            .withColumn("cells", F.transform(F.array_union(F.map_keys("_a"), F.map_keys("_b")), lambda s: F.struct(
                s.alias("sample_id"), F.try_element_at("_a", s).alias("value_a"), F.try_element_at("_b", s).alias("value_b"))))
            .select("a", "b", "cells", F.filter("cells", lambda c: c["value_a"].isNotNull() & c["value_b"].isNotNull()).alias("both"))
            .withColumn("_n", F.size("both"))
            .withColumn("_ma", F.try_divide(total(lambda c: c["value_a"]), F.col("_n")))
            .withColumn("_mb", F.try_divide(total(lambda c: c["value_b"]), F.col("_n")))
            .withColumn("_va", total(lambda c: (c["value_a"] - F.col("_ma")) * (c["value_a"] - F.col("_ma"))))
            .withColumn("_vb", total(lambda c: (c["value_b"] - F.col("_mb")) * (c["value_b"] - F.col("_mb"))))
            .withColumn("_ab", total(lambda c: (c["value_a"] - F.col("_ma")) * (c["value_b"] - F.col("_mb")))))
    ok = (F.col("_n") >= 3) & (F.col("_va") > 1e-12 * F.col("_n")) & (F.col("_vb") > 1e-12 * F.col("_n"))
    score = F.when(ok, F.least(F.abs(F.col("_ab")) / F.sqrt("_va") / F.sqrt("_vb"), F.lit(1.0)))
    return side.select("a", "b", score.alias("score"), F.inline("cells")).select("a", "b", "sample_id", "value_a", "value_b", "score")


def gene_pair_lookup(spark: SparkSession, folder: str, pairs: DataFrame | None = None,
                     tau: float = DEFAULT_TAU) -> DataFrame:
    """Profiles of named pairs; by default every edge of the co-expression graph."""
    if pairs is None:
        pairs = _edges(spark, folder, tau).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return gene_pair_profiles(series(spark, folder), pairs)


def similarity_matrix_export(spark: SparkSession, folder: str,
                             scores: Callable[[SparkSession, str], DataFrame] | None = None,
                             path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The full square matrix of probe-set similarities, also written to ``path`` as wide text.

    ``scores`` makes the pairs ``(a, b, score)``; by default their absolute
    correlation. A probe set is fully similar to itself, unless it has fewer
    than three values or only equal ones: then null.
    """
    pairs = (scores or gene_abs_correlation)(spark, folder)
    pairs = pairs.toDF("a", "b", "score", *pairs.columns[3:]).select("a", "b", "score").checkpoint()
    value = F.when(~F.isnan("value"), F.col("value"))
    own = (log_values(spark, folder).groupBy("probeset_id")
           .agg(F.when((F.count(value) >= 3) & (F.min(value) < F.max(value)), 1.0).alias("score")))
    cells = (pairs.toDF("row_id", "col_id", "score").unionByName(pairs.toDF("col_id", "row_id", "score"))
             .unionByName(own.select(F.col("probeset_id").alias("row_id"), F.col("probeset_id").alias("col_id"), "score"))
             .select("row_id", "col_id", F.when(~F.isnan("score"), F.col("score")).alias("score")))
    write_wide_text(cells, export_path(spark, path, "similarity-matrix"), "row_id", "col_id", "score", mode=mode)
    return cells


def network_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated nodes of the co-expression network at the threshold that the data choose.

    Writes the nodes as tab-separated text and the edges as ``a b`` lines. No
    rows where no threshold stands out.
    """
    pairs = gene_abs_correlation(spark, folder).select("a", "b", "score").checkpoint()
    tau = G.choose_threshold(G.threshold_sweep(pairs)).first()["tau"]
    edges = (G.threshold_edges(pairs, tau) if tau else
             pairs.where("false").select(F.col("a").alias("src"), F.col("b").alias("dst"), "score")).checkpoint()
    symbols = first_match_lookup(spark, folder).select(F.col("probeset_id").alias("vertex"), "symbol")
    nodes = (G.local_clustering(edges).join(G.connected_components(edges), "vertex").join(symbols, "vertex", "left")
             .select(F.col("vertex").alias("probeset_id"), "symbol", "degree", "clustering", "component",
                     F.col("size").alias("component_size"), F.lit(tau).cast("double").alias("tau")).checkpoint())
    out = shared_dir(spark, "network-report")
    edges.select(F.concat_ws(" ", "src", "dst")).write.text(f"{out}/edges")
    nodes.write.option("sep", "\t").option("header", True).csv(f"{out}/nodes")
    return nodes


# ------------------------------------------------------- mutual information

def equal_width_bins(values: DataFrame, n_arrays: int) -> DataFrame:
    """Global equal-width bins, ``ceil(1 + ln n_arrays)`` of them, over non-null values."""
    nbins = int(math.ceil(1 + math.log(n_arrays))) if n_arrays > 0 else 1
    v = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    lo = v.agg(F.min("value")).scalar()
    hi = v.agg(F.max("value")).scalar()
    width = (hi - lo) / F.lit(float(nbins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(nbins), F.floor((F.col("value") - lo) / width) + 1)).cast("int")
    return v.select("sample_id", "probeset_id", b.alias("bin")), nbins


def global_equal_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    v = log_values(spark, folder)
    n = series(spark, folder).select("sample_id").distinct().count()
    return equal_width_bins(v, n)[0]


def pairwise_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    v = log_values(spark, folder)
    n = series(spark, folder).select("sample_id").distinct().count()
    bins, nbins = equal_width_bins(v, n)
    packed = _packed(bins.select("sample_id", "probeset_id", F.col("bin").cast("double")
                                 .alias("value")))
    return block_pairs(packed, "probeset_id", mutual_information_kernel(nbins))


def _ic(mi: DataFrame) -> DataFrame:
    ic = F.when(F.col("mi") > 0, F.sqrt(-F.expm1(-2 * F.col("mi")))).otherwise(F.lit(0.0))
    return mi.select("a", "b", ic.alias("ic"))


def information_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return _ic(pairwise_mutual_information(spark, folder))


def mi_network(spark: SparkSession, folder: str, tau: float = DEFAULT_TAU) -> DataFrame:
    edges = G.threshold_edges(information_coefficient(spark, folder), tau, score="ic").cache()
    return G.local_clustering(edges).select("vertex", "degree", "clustering")


# ---------------------------------------------------------------- plain-SQL statements
# Plain SQL statements of what some of the jobs above return, over the landed
# tables registered as views under their names. Tests run them in an embedded
# SQL engine and compare with the Spark results.

GENE_ABS_CORRELATION_SQL = f"""
WITH s AS ({AUTO_LOG2_SQL}),
ids AS (SELECT DISTINCT probeset_id FROM s),
st AS (SELECT x.probeset_id AS a, y.probeset_id AS b, count(*) AS n,
              abs(corr(x.value, y.value)) AS r,
              var_pop(x.value) AS vx, var_pop(y.value) AS vy
       FROM s x JOIN s y ON x.sample_id = y.sample_id AND x.probeset_id < y.probeset_id
       WHERE x.value IS NOT NULL AND y.value IS NOT NULL
       GROUP BY 1, 2)
SELECT i.probeset_id AS a, j.probeset_id AS b,
       CASE WHEN st.n >= 3 AND st.vx > 1e-12 AND st.vy > 1e-12 THEN least(st.r, 1.0) END AS score,
       coalesce(st.n, 0) AS n
FROM ids i JOIN ids j ON i.probeset_id < j.probeset_id
LEFT JOIN st ON st.a = i.probeset_id AND st.b = j.probeset_id
"""

THRESHOLD_GRAPH_SQL = f"""
SELECT a AS src, b AS dst, score FROM ({GENE_ABS_CORRELATION_SQL}) WHERE score >= 0.8
"""

NODE_DEGREE_SQL = f"""
WITH e AS ({THRESHOLD_GRAPH_SQL})
SELECT vertex, count(*) AS degree
FROM (SELECT src AS vertex FROM e UNION ALL SELECT dst FROM e) GROUP BY vertex
"""

GRAPH_SIZE_SQL = f"""
WITH e AS ({THRESHOLD_GRAPH_SQL})
SELECT (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS n_vertices,
       (SELECT count(*) FROM e) AS n_edges
"""

LOCAL_CLUSTERING_SQL = f"""
WITH e AS ({THRESHOLD_GRAPH_SQL}),
adj AS (SELECT src AS u, dst AS v FROM e UNION ALL SELECT dst, src FROM e),
deg AS (SELECT u AS vertex, count(*) AS degree FROM adj GROUP BY u),
tri AS (SELECT a.u AS vertex, count(*) / 2 AS t
        FROM adj a JOIN adj b ON a.u = b.u AND a.v <> b.v
        JOIN adj c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT deg.vertex, coalesce(tri.t, 0) AS triangles,
       CASE WHEN deg.degree >= 2 THEN 2.0 * coalesce(tri.t, 0) / (deg.degree * (deg.degree - 1)) END
         AS clustering
FROM deg LEFT JOIN tri USING (vertex)
"""

GENE_PAIR_LOOKUP_SQL = f"""
WITH s AS (SELECT * FROM ({SERIES_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT DISTINCT src AS a, dst AS b FROM ({THRESHOLD_GRAPH_SQL})),
va AS (SELECT p.a, p.b, s.sample_id, s.value AS value_a FROM p JOIN s ON s.probeset_id = p.a),
vb AS (SELECT p.a, p.b, s.sample_id, s.value AS value_b FROM p JOIN s ON s.probeset_id = p.b),
side AS (SELECT coalesce(va.a, vb.a) AS a, coalesce(va.b, vb.b) AS b,
                coalesce(va.sample_id, vb.sample_id) AS sample_id, value_a, value_b
         FROM va FULL OUTER JOIN vb ON va.a = vb.a AND va.b = vb.b AND va.sample_id = vb.sample_id),
st AS (SELECT a, b, count(*) AS n, abs(corr(value_a, value_b)) AS r, var_pop(value_a) AS xa,
              var_pop(value_b) AS xb
       FROM side WHERE value_a IS NOT NULL AND value_b IS NOT NULL GROUP BY a, b)
SELECT side.a, side.b, side.sample_id, value_a, value_b,
       CASE WHEN st.n >= 3 AND st.xa > 1e-12 AND st.xb > 1e-12 THEN least(st.r, 1.0) END AS score
FROM side LEFT JOIN st ON st.a = side.a AND st.b = side.b
"""

EDGE_LIST_SQL = f"""
SELECT src, dst FROM ({THRESHOLD_GRAPH_SQL})
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH d AS ({NODE_DEGREE_SQL}),
mx AS (SELECT max(degree) AS m, count(*) AS nv FROM d),
k AS (SELECT CAST(unnest(range(0, m + 1)) AS INTEGER) AS k FROM mx),
c AS (SELECT k.k, (SELECT count(*) FROM d WHERE d.degree = k.k) AS n,
             (SELECT count(*) FROM d WHERE d.degree >= k.k) AS ge FROM k)
SELECT c.k, c.n, c.n / mx.nv AS share, c.ge / mx.nv AS p_ge, 1 - c.ge / mx.nv AS p_lt
FROM c, mx
"""

GLOBAL_TRANSITIVITY_SQL = f"""
WITH e AS ({THRESHOLD_GRAPH_SQL}),
d AS (SELECT vertex, count(*) AS k FROM (SELECT src AS vertex FROM e UNION ALL SELECT dst FROM e)
      GROUP BY vertex),
t AS (SELECT count(*) AS triangles FROM e e1 JOIN e e2 ON e2.src = e1.dst
      JOIN e e3 ON e3.src = e1.src AND e3.dst = e2.dst),
w AS (SELECT coalesce(sum(k * (k - 1) / 2), 0) AS triples FROM d)
SELECT t.triangles, CAST(w.triples AS BIGINT) AS triples,
       CASE WHEN w.triples > 0 THEN 3.0 * t.triangles / w.triples END AS transitivity
FROM t, w
"""

DEGREE_CENTRALIZATION_SQL = f"""
WITH d AS ({NODE_DEGREE_SQL}),
s AS (SELECT count(*) AS n, max(degree) AS m, sum(degree) AS t FROM d)
SELECT CAST(coalesce(n * m - t, 0) AS BIGINT) AS centralization,
       CASE WHEN n >= 2 THEN (n * m - t) / (n * (n - 1.0)) END AS normalized
FROM s
"""

SIMILARITY_MATRIX_SQL = f"""
WITH p AS ({GENE_ABS_CORRELATION_SQL})
SELECT a AS row_id, b AS col_id, score FROM p
UNION ALL SELECT b, a, score FROM p
UNION ALL SELECT probeset_id, probeset_id,
                 CASE WHEN count(value) >= 3 AND min(value) < max(value) THEN 1.0 END
          FROM ({AUTO_LOG2_SQL}) GROUP BY probeset_id
"""

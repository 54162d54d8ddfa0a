"""Row (feature) filters and aggregates over long expression matrices.

Every per-feature statistic is one ``groupBy(feature).agg(...)``: Spark runs
the partial aggregate before the shuffle, so each task sends one row per
feature it saw, however many samples there are. Filters are then applied as
``left_semi`` joins back to the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprflow.functions.columns import safe_div


def complete_features(matrix: DataFrame, feature: str = "feature_id",
                      value: str = "read_count") -> DataFrame:
    """Drop features with a null value in any sample (a zero is not missing).

    The list of those features is no longer than the genome, so it is sent to the
    cells and these stay where they are.
    """
    incomplete = matrix.filter(F.col(value).isNull()).select(feature).distinct()
    return matrix.join(F.broadcast(incomplete), feature, "left_anti")


def count_gene_stats(matrix: DataFrame, feature: str = "feature_id",
                     value: str = "read_count") -> DataFrame:
    """Per feature: total, maximum and sample variance of the counts."""
    return matrix.groupBy(feature).agg(
        F.sum(value).cast("bigint").alias("total"),
        F.max(value).cast("bigint").alias("max_count"),
        F.var_samp(F.col(value).cast("double")).alias("variance"))


def count_gene_filters(matrix: DataFrame, cap: float = 1e5, min_total: float = 10,
                       min_variance: float = 5, feature: str = "feature_id",
                       value: str = "read_count") -> DataFrame:
    """Genes with maximum strictly below ``cap``, total at least ``min_total`` and
    sample variance strictly above ``min_variance``, all computed in one aggregate."""
    stats = count_gene_stats(matrix, feature, value)
    return stats.filter((F.col("max_count") < cap) & (F.col("total") >= min_total)
                        & (F.col("variance") > min_variance))


def feature_summary_stats(matrix: DataFrame, feature: str = "feature_id",
                          value: str = "read_count") -> DataFrame:
    """Per feature over non-null values: n, total, mean, max, variance, sd and cv."""
    v = F.col(value)
    stats = matrix.groupBy(feature).agg(
        F.count(v).alias("n"), F.sum(v).cast("bigint").alias("total"),
        F.avg(v.cast("double")).alias("mean"), F.max(v).cast("bigint").alias("max_count"),
        F.var_samp(v.cast("double")).alias("variance"),
        F.stddev_samp(v.cast("double")).alias("sd"))
    return stats.withColumn("cv", safe_div(F.col("sd"), F.col("mean")))


def positive_everywhere(values: DataFrame, feature: str = "probeset_id",
                        value: str = "value") -> DataFrame:
    """Flag features whose every non-null value is strictly positive."""
    v = F.col(value)
    return values.groupBy(feature).agg(
        ((F.count(v) > 0) & (F.count_if(v <= 0) == 0)).alias("positive"),
        F.count_if(v <= 0).alias("n_nonpositive"))


def expression_filter_stats(values: DataFrame, share_level: float = 100.0,
                            count_level: float = 200.0, feature: str = "probeset_id",
                            value: str = "value") -> DataFrame:
    """Share above a level, coefficient of variation and count above a level."""
    v = F.col(value)
    stats = values.groupBy(feature).agg(
        F.try_divide(F.count_if(v > share_level), F.count(v)).alias("p_over"),
        F.stddev_samp(v).alias("_sd"), F.avg(v).alias("_mean"),
        F.count_if(v > count_level).alias("k_over"))
    return stats.select(feature, "p_over", safe_div(F.col("_sd"), F.abs(F.col("_mean"))).alias("cv"),
                        "k_over")


def expression_filter_conjunction(values: DataFrame, share: float = 0.20,
                                  share_level: float = 100.0, cv_range=(0.7, 10.0),
                                  min_count: int = 5, count_level: float = 200.0,
                                  feature: str = "probeset_id", value: str = "value") -> DataFrame:
    """Features passing all three filters: share above a level, cv in range, k above a level."""
    stats = expression_filter_stats(values, share_level, count_level, feature, value)
    return stats.filter((F.col("p_over") >= share) & F.col("cv").between(*cv_range)
                        & (F.col("k_over") >= min_count))


def group_means(values: DataFrame, group: str, feature: str = "probeset_id",
                value: str = "value") -> DataFrame:
    """Per (feature, group): mean and count of non-null values; empty groups absent."""
    v = F.col(value)
    return (values.filter(F.col(group).isNotNull() & v.isNotNull())
            .groupBy(feature, group).agg(F.avg(v).alias("mean"), F.count(v).alias("n")))


def collapse_by_max(cells: DataFrame, key: str, sample: str, value: str) -> DataFrame:
    """Per (key, sample): maximum value, or null when any member is null."""
    v = F.col(value)
    return cells.groupBy(key, sample).agg(
        F.when(F.count(v) == F.count(F.lit(1)), F.max(v)).alias(value))


def dataset_shape(matrix: DataFrame, by: str = "project_id") -> DataFrame:
    v = F.col("read_count")
    return matrix.groupBy(by).agg(
        F.countDistinct("sample_barcode").alias("n_samples"),
        F.countDistinct("feature_id").alias("n_features"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v == 0).alias("n_zero"))


def keep_samples(matrix: DataFrame, samples: DataFrame, key: str = "sample_barcode") -> DataFrame:
    return matrix.join(samples.select(key).distinct(), key, "left_semi")


def protein_coding_genes(annotation: DataFrame) -> DataFrame:
    sym = F.trim(F.col("symbol"))
    return (annotation.filter((F.col("biotype") == "protein_coding") & sym.isNotNull()
                              & (sym != ""))
            .select("feature_id").distinct())


def frequency(df: DataFrame, col: Column, what: str) -> DataFrame:
    return (df.select(col.alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(what).alias("what"), "level", "n"))


def key_alignment(left: DataFrame, right: DataFrame, check: str, key: str = "key") -> DataFrame:
    """Count keys found in both sets, only the first or only the second (zero rows kept)."""
    lk = left.select(F.col(key)).distinct().withColumn("_l", F.lit(True))
    rk = right.select(F.col(key)).distinct().withColumn("_r", F.lit(True))
    status = (F.when(F.col("_l") & F.col("_r"), "both")
              .when(F.col("_l"), "left_only").otherwise("right_only"))
    counts = (lk.join(rk, key, "full_outer").select(status.alias("status"))
              .groupBy("status").agg(F.count(F.lit(1)).alias("n")))
    statuses = counts.sparkSession.createDataFrame(
        [("both",), ("left_only",), ("right_only",)], "status string")
    return (statuses.join(counts, "status", "left")
            .select(F.lit(check).alias("check"), "status",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def filter_rows(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return df.filter(cond)

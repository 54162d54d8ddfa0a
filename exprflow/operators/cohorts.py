"""Cohorts of samples: list membership, labelled unions and seeded draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def substring_match(samples: DataFrame, ids: DataFrame, sample_col: str = "sample_barcode",
                    id_col: str = "patient_id") -> DataFrame:
    """Samples whose ``sample_col`` contains some id as a substring (case matters).

    Instead of a nested-loop join on ``instr``, every substring of the barcode
    whose length equals the length of some id is generated (the set of id
    lengths is a tiny scalar subquery) and equi-joined to the ids, so the join
    is a hash join that scales with both sides. Returns ``(sample_col, id_col)``.
    """
    lengths = ids.select(F.array_distinct(F.collect_list(F.length(id_col)))).scalar()
    s = F.col(sample_col)
    subs = (samples.select(sample_col).distinct()
            .select(sample_col, F.explode(lengths).alias("_len"))
            .filter(F.col("_len") <= F.length(s))
            .select(sample_col, "_len",
                    F.explode(F.sequence(F.lit(1), F.length(s) - F.col("_len") + 1)).alias("_pos"))
            .select(sample_col, F.substring(s, F.col("_pos"), F.col("_len")).alias(id_col)))
    return subs.join(ids.select(id_col).distinct(), id_col).select(sample_col, id_col).distinct()


def split_cohort(samples: DataFrame, ids: DataFrame, in_label: str = "tnbc",
                 out_label: str = "other", sample_col: str = "sample_barcode") -> DataFrame:
    """Label each sample ``in_label`` when its barcode contains a listed id, else ``out_label``."""
    hits = substring_match(samples, ids, sample_col).select(sample_col).distinct() \
        .withColumn("_hit", F.lit(True))
    return (samples.select(sample_col).distinct().join(hits, sample_col, "left")
            .select(sample_col, F.when(F.col("_hit"), F.lit(in_label))
                    .otherwise(F.lit(out_label)).alias("cohort")))


def seeded_draw(samples: DataFrame, n: int, seed: int, sample_col: str = "sample_barcode") -> DataFrame:
    """Exactly ``min(n, |samples|)`` distinct samples, chosen by a seeded hash.

    The order key depends only on the seed and the id, so the draw does not
    depend on partitioning or row order; the top-``n`` runs per partition
    before one small merge.
    """
    distinct = samples.select(sample_col).distinct()
    key = F.xxhash64(F.lit(int(seed)), F.col(sample_col))
    return distinct.orderBy(key, F.col(sample_col)).limit(int(n))

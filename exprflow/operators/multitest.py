"""Multiple-testing correction over all p-values of a contrast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.operators.ordering import running_over
from exprflow.session import ensure_checkpoint_dir


def bh_adjust(df: DataFrame, p_col: str = "p_value", group_cols: Sequence[str] = ("contrast",),
              out_col: str = "p_adj") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values per group.

    ``p_adj(i) = min(1, min_{j >= i} m p_j / j)`` with ``m`` the non-null
    p-values of the group. Equal p-values are first counted together, so a
    third of the rows sharing one p (say 1.0) becomes one row; the rank of a
    tie group is its last position, which gives every tie the same value.
    The running count and the suffix minimum use :func:`running_over`, so no
    group is ever sorted inside one task.
    """
    group_cols = list(group_cols)
    p = F.col(p_col)
    # The adjusted values are joined back on the p-value itself, so it must be
    # computed once: p-values from Python tails may differ in the last bit
    # between recomputations. The checkpoint also spares the upstream plan a
    # second run.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    valid = df.filter(p.isNotNull() & ~F.isnan(p))
    ties = valid.groupBy(*group_cols, p_col).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    m = ties.groupBy(*group_cols).agg(F.sum("_n").alias("_m"))
    ranked = running_over(ties, group_cols, [p.asc()], sum_cols=["_n"])
    ranked = ranked.join(F.broadcast(m), group_cols) if group_cols else _attach_scalar(ranked, m)
    raw = ranked.withColumn("_raw", F.least(F.lit(1.0), F.col("_m") * p / F.col("run__n")))
    adj = running_over(raw.select(*group_cols, p_col, "_raw"), group_cols, [p.desc()],
                       min_cols=["_raw"])
    adj = adj.select(*group_cols, p_col, F.col("run__raw").alias(out_col))
    return df.join(adj, [*group_cols, p_col], "left")


def bonferroni_adjust(df: DataFrame, p_col: str = "p_value",
                      group_cols: Sequence[str] = ("contrast",),
                      out_col: str = "p_adj") -> DataFrame:
    """``min(1, m p)`` with ``m`` the non-null p-values of the group; null stays null."""
    group_cols = list(group_cols)
    p = F.col(p_col)
    m = (df.filter(p.isNotNull() & ~F.isnan(p)).groupBy(*group_cols)
         .agg(F.count(F.lit(1)).alias("_m")))
    joined = df.join(F.broadcast(m), group_cols, "left") if group_cols else _attach_scalar(df, m)
    return joined.withColumn(out_col, F.when(p.isNotNull() & ~F.isnan(p),
                                             F.least(F.lit(1.0), p * F.col("_m")))).drop("_m")


def _attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the single column of a one-row aggregate as a scalar subquery."""
    (name,) = one_row.columns
    return df.withColumn(name, one_row.scalar())

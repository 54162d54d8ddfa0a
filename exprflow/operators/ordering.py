"""Running sums and minima over a global sort order, without a one-task window.

``Window.partitionBy(group).orderBy(x)`` sends a whole group to one task. A
group here can be every gene of a contrast (or a third of all rows), so the
rows are instead range-partitioned on ``(group, order)``: Spark samples the
keys and cuts even one huge group into many ordered slices. Each slice is
scanned once in order (``mapInPandas``), the per-slice totals -- one row per
slice and group -- are combined by a tiny window, and the offsets are joined
back. One shuffle for the sort, one small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.session import ensure_checkpoint_dir


def _key(rows: pd.DataFrame, at: int, group_cols: Sequence[str]) -> tuple:
    """The group of one row; missing values are equal."""
    values = [rows[c].iloc[at] for c in group_cols]
    return tuple(None if pd.isna(v) else v for v in values)


def _local_scan(group_cols, sum_cols, min_cols):
    def scan(batches):
        pid = TaskContext.get().partitionId()
        last_key = None
        carry_sum = {c: 0.0 for c in sum_cols}
        carry_min = {c: np.inf for c in min_cols}
        for pdf in batches:
            if pdf.empty:
                continue
            starts = np.zeros(len(pdf), dtype=bool)
            starts[0] = True
            for c in group_cols:
                codes = pd.factorize(pdf[c])[0]          # missing values are one group
                starts[1:] |= codes[1:] != codes[:-1]
            run = pd.Series(starts, index=pdf.index).cumsum()
            first_continues = last_key is not None and _key(pdf, 0, group_cols) == last_key
            for c in sum_cols:
                v = pdf[c].astype("float64").fillna(0.0)
                cs = v.groupby(run).cumsum()
                if first_continues:
                    cs[run == 1] += carry_sum[c]
                pdf["_run_" + c] = cs
                carry_sum[c] = float(cs.iloc[-1])
            for c in min_cols:
                v = pdf[c].astype("float64").fillna(np.inf)
                cm = v.groupby(run).cummin()
                if first_continues:
                    cm[run == 1] = np.minimum(cm[run == 1], carry_min[c])
                pdf["_run_" + c] = cm
                carry_min[c] = float(cm.iloc[-1])
            last_key = _key(pdf, -1, group_cols)
            pdf["_slice"] = pid
            yield pdf
    return scan


def running_over(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 sum_cols: Sequence[str] = (), min_cols: Sequence[str] = (),
                 slices: int | None = None) -> DataFrame:
    """Add ``run_<c>``: the running sum (or minimum) of ``c`` over ``order`` within each group.

    The order must be total (break ties with an id) for the result to be
    deterministic. Null values count as 0 in sums and are ignored in minima.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c) for c in group_cols] + list(order)
    ordered = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    fields = list(ordered.schema.fields)
    fields += [T.StructField("_run_" + c, T.DoubleType()) for c in list(sum_cols) + list(min_cols)]
    fields += [T.StructField("_slice", T.IntegerType())]
    # Written once: a second evaluation could sample other slice boundaries, and the totals would not fit the rows.
    ensure_checkpoint_dir(spark)
    scanned = ordered.mapInPandas(_local_scan(list(group_cols), list(sum_cols), list(min_cols)),
                                  T.StructType(fields)).checkpoint()
    aggs = ([F.sum(F.nanvl(F.col(c).cast("double"), F.lit(0.0))).alias("_tot_" + c) for c in sum_cols]
            + [F.min("_run_" + c).alias("_tot_" + c) for c in min_cols])
    totals = scanned.groupBy("_slice", *group_cols).agg(*aggs)
    w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offs = totals.select(
        "_slice", *group_cols,
        *[F.coalesce(F.sum("_tot_" + c).over(w), F.lit(0.0)).alias("_off_" + c)
          for c in sum_cols],
        *[F.min("_tot_" + c).over(w).alias("_off_" + c) for c in min_cols])
    joined = scanned.join(F.broadcast(offs), ["_slice", *group_cols], "left")
    out_cols = [F.col(f.name) for f in df.schema.fields]
    out_cols += [(F.col("_run_" + c) + F.col("_off_" + c)).alias("run_" + c) for c in sum_cols]
    out_cols += [F.least(F.col("_run_" + c),
                         F.coalesce(F.col("_off_" + c), F.lit(float("inf")))).alias("run_" + c)
                 for c in min_cols]
    return joined.select(*out_cols)


def global_rank(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order`` within ``group_cols`` (a row_number)."""
    ranked = running_over(df.withColumn("_one", F.lit(1.0)), group_cols, order, sum_cols=["_one"])
    return ranked.withColumn(name, F.col("run__one").cast("bigint")).drop("_one", "run__one")

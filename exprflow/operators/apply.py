"""A caller's own function over the values of each feature."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.functions.stats import rank_sum_p

FeatureFunction = Callable[[np.ndarray, np.ndarray], float | None]


def apply_per_feature(cells: DataFrame, function: FeatureFunction, feature: str = "feature_id",
                      sample: str = "sample_barcode", value: str = "value", group: str = "group") -> DataFrame:
    """``(feature, result)``: ``function(values, groups)`` of each feature, both in sample order.

    A missing value is passed as not-a-number. None and not-a-number give null;
    an error in the function stops the job. A task holds a few features at a
    time, with one value per sample each.
    """
    packed = (cells.groupBy(feature).agg(F.sort_array(F.collect_list(F.struct(
        F.col(sample).alias("s"), F.col(value).cast("double").alias("v"), F.col(group).alias("g")))).alias("_cells"))
        .select(feature, F.transform("_cells", lambda c: c["v"]).alias("_values"), F.transform("_cells", lambda c: c["g"]).alias("_groups")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [function(np.asarray(v, dtype=float), np.asarray(g, dtype=object)) for v, g in zip(batch["_values"], batch["_groups"])]
            yield pd.DataFrame({feature: batch[feature], "result": pd.Series(results, dtype=float)})

    found = packed.mapInPandas(run, f"`{feature}` {dict(cells.dtypes)[feature]}, result double")
    return found.select(feature, F.when(~F.isnan("result"), F.col("result")).alias("result"))


def rank_sum_between(first: str, second: str) -> FeatureFunction:
    """Two-sided rank-sum p-value of one group's values against another's; none if all are equal."""
    def p_value(values: np.ndarray, groups: np.ndarray) -> float | None:
        kept = ~np.isnan(values) & np.isin(groups, [first, second])
        distinct, place, times = np.unique(values[kept], return_inverse=True, return_counts=True)
        ours = groups[kept] == first
        n = int(ours.sum())
        if len(distinct) < 2 or n in (0, len(ours)):
            return None
        middle = np.cumsum(times) - (times - 1) / 2
        w = middle[place][ours].sum() - n * (n + 1) / 2
        return float(rank_sum_p([w], [n], [len(ours) - n], [(times.astype(float) ** 3 - times).sum()])[0])
    return p_value

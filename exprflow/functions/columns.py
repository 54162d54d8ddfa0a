"""Column functions: Arrow-batched tails plus small built-in expression helpers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from exprflow.functions import stats


def _arr(s: pd.Series) -> np.ndarray:
    return s.astype("float64").to_numpy(na_value=np.nan)


def _out(a: np.ndarray) -> pd.Series:
    s = pd.Series(a, dtype="float64")
    return s.where(~np.isnan(a), None)


@pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value; infinite ``df`` gives the normal tail."""
    return _out(stats.t_sf2(_arr(t), _arr(df)))


@pandas_udf(DoubleType())
def f_upper_p(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    return _out(stats.f_sf(_arr(f), _arr(df1), _arr(df2)))


@pandas_udf(DoubleType())
def chi2_upper_p(x: pd.Series, df: pd.Series) -> pd.Series:
    return _out(stats.chi2_sf(_arr(x), _arr(df)))


@pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return _out(np.minimum(1.0, 2.0 * stats.norm_sf(np.abs(_arr(z)))))


@pandas_udf(DoubleType())
def rank_sum_p(w: pd.Series, n1: pd.Series, n2: pd.Series, ties: pd.Series) -> pd.Series:
    """Two-sided rank-sum p (exact below 50 per group without ties, else normal)."""
    return _out(stats.rank_sum_p(_arr(w), _arr(n1), _arr(n2), _arr(ties)))


@pandas_udf(DoubleType())
def digamma_col(x: pd.Series) -> pd.Series:
    return _out(stats.digamma(_arr(x)))


@pandas_udf(DoubleType())
def trigamma_col(x: pd.Series) -> pd.Series:
    return _out(stats.trigamma(_arr(x)))


def safe_div(a: Column, b: Column) -> Column:
    """``a / b`` that is null when ``b`` is 0 or null (R would give Inf/NaN)."""
    return F.when(b != 0, a / b)


def log2_positive(col: Column) -> Column:
    """log2 for positive values, null otherwise."""
    return F.when(col > 0, F.log2(col))


def midrank(value: Column, partition_cols) -> Column:
    """Mid-rank of ``value`` within each partition: rank plus half the extra ties."""
    from pyspark.sql import Window
    w_order = Window.partitionBy(*partition_cols).orderBy(value)
    w_tie = Window.partitionBy(*partition_cols, value)
    return F.rank().over(w_order) + (F.count(F.lit(1)).over(w_tie) - 1) / 2.0

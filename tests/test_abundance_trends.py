"""Dispersions and variance priors that follow abundance, on genes simulated for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from exprflow.operators.diffexp import trended_prior


def test_variance_prior_follows_abundance(spark):
    rng = np.random.default_rng(3)
    n, d0, df = 6000, 8.0, 10
    x = rng.uniform(0, 10, n)
    centre = np.exp(1 - 0.3 * x)
    sigma2 = centre * d0 / rng.chisquare(d0, n) * rng.chisquare(df, n) / df
    rows = [(float(a), float(s), df) for a, s in zip(x, sigma2)] + [(None, 1.0, df), (5.0, None, df), (5.0, 1.0, 0)]
    fit = spark.createDataFrame(rows, "abundance double, sigma2 double, df int")
    found, prior = trended_prior(fit, "abundance")
    assert 6.5 < found < 10
    got = fit.filter(F.col("abundance").isNotNull()).select("abundance", prior.alias("s0")).toPandas()
    assert np.abs(np.log(got["s0"]) - (1 - 0.3 * got["abundance"])).max() < 0.2


@pytest.mark.parametrize("rows", [[], [(1.0, 0.5, 4)], [(2.0, 0.5, 4)] * 30])
def test_variance_prior_of_few_or_equal_features(spark, rows):
    fit = spark.createDataFrame(rows, "abundance double, sigma2 double, df int")
    d0, prior = trended_prior(fit, "abundance")
    assert math.isinf(d0) and all(np.isfinite(r.s0) for r in fit.select(prior.alias("s0")).collect())

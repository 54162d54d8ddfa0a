"""Smoothed density of the mean-SD cloud against the whole sum in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from exprflow.operators.similarity import point_density
from exprflow.plans import arrays


def plain_density(x, y, width_x, width_y):
    apart = ((x[:, None] - x) / width_x) ** 2 + ((y[:, None] - y) / width_y) ** 2
    return np.exp(-apart / 2).sum(axis=1) / (2 * np.pi * width_x * width_y * len(x))


def test_cloud_of_probe_sets(spark, small):
    got = arrays.mean_sd_density(spark, small).toPandas()
    values = arrays.series_matrix_ingest(spark, small).toPandas().groupby("probeset_id")["value"]
    want = values.agg(["mean", "std"])
    want = np.log(want[(want["mean"] > 0) & (want["std"] > 0)])
    widths = [(want[c].quantile(0.95) - want[c].quantile(0.05)) / 25 for c in ("mean", "std")]
    want["density"] = plain_density(want["mean"].to_numpy(), want["std"].to_numpy(), *widths)
    assert set(got.probeset_id) == set(want.index) and len(got) > 30
    np.testing.assert_allclose(got.set_index("probeset_id").density.reindex(want.index), want.density, rtol=1e-6)


def test_repeated_points_in_many_blocks(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=90).repeat(2), rng.normal(size=90).repeat(2)
    places = spark.createDataFrame([(float(a), float(b), 2) for a, b in zip(x[::2], y[::2])], "x double, y double, n long")
    got = {(r["x"], r["y"]): r["density"] for r in point_density(places, 0.3, 0.5, block_size=20).collect()}
    assert [got[place] for place in zip(x, y)] == pytest.approx(plain_density(x, y, 0.3, 0.5))

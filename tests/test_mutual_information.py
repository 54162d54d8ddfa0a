"""Memory of the mutual information of feature pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np

from exprflow.operators.similarity import mutual_information_kernel

def test_mutual_information_memory_is_bounded():
    bins = np.random.default_rng(5).integers(1, 9, (300, 40)).astype(float)
    score = mutual_information_kernel(8, at_once=200_000)[0]
    tracemalloc.start()
    found = score(bins, bins)[0]["mi"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    joint = np.histogram2d(bins[3], bins[250], bins=8, range=[[0.5, 8.5]] * 2)[0]
    assert np.isclose(found[3, 250], found[250, 3]) and joint.sum() == 40
    assert np.array_equal(found, mutual_information_kernel(8, at_once=10 ** 9)[0](bins, bins)[0]["mi"])

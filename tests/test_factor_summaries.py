"""Factor summaries of probe sets, on simulated probe values made up for the tests."""

from __future__ import annotations

import numpy as np

from exprflow.operators.farms import fit_factor, fit_factors, summarize


def _probes(rng, expression, probes=11, noise=0.3):
    return 8 + rng.normal(0, 0.5, (probes, 1)) + expression + rng.normal(0, noise, (probes, len(expression)))


def test_planted_probe_sets_are_called(spark):
    rng = np.random.default_rng(4)
    arrays = [f"s{k:02d}" for k in range(24)]
    raised = np.r_[np.zeros(12), np.full(12, 2.0)]
    rows = []
    for i in range(40):
        X = _probes(rng, raised if i < 10 else np.zeros(24))
        rows += [(a, f"set{i:02d}", f"p{j}", float(X[j, k])) for j in range(11) for k, a in enumerate(arrays)]
    rows += [(a, "flat", f"p{j}", 7.0) for j in range(11) for a in arrays]
    rows += [("s00", "lonely", "p0", 5.0)]
    summaries, calls = summarize(spark.createDataFrame(rows, "sample_id string, probeset_id string, probe_id string, value double"))
    calls = {r.probeset_id: r for r in calls.collect()}
    assert {name for name, r in calls.items() if r.informative} == {f"set{i:02d}" for i in range(10)}
    assert all(r.converged for r in calls.values()) and calls["flat"].var_z == 1.0
    values = {(r.sample_id, r.probeset_id): r.value for r in summaries.collect()}
    change = np.mean([values[a, "set00"] for a in arrays[12:]]) - np.mean([values[a, "set00"] for a in arrays[:12]])
    assert 1.5 < change < 2.2
    assert values["s03", "flat"] == 7.0


def test_every_array_has_its_own_posterior_variance():
    # one array far from the others: its scale is wider, so the prior holds it back least
    X = _probes(np.random.default_rng(2), np.r_[np.zeros(11), 3.0])
    summary, var_z, settled = fit_factor(X)
    assert settled and var_z.argmax() == 11 and var_z.max() > 1.05 * var_z.min()
    assert summary.argmax() == 11


def test_fit_is_a_fixed_point_whatever_the_order_of_probes_and_arrays():
    rng = np.random.default_rng(6)
    X = _probes(rng, rng.laplace(0, 1, 16))
    probes, arrays = rng.permutation(11), rng.permutation(16)
    summary, var_z, _ = fit_factor(X)
    again, var_again, _ = fit_factor(X[probes][:, arrays])
    assert np.allclose(summary[arrays], again) and np.allclose(var_z[arrays], var_again)


def test_probe_sets_fitted_together_keep_their_own_results():
    rng = np.random.default_rng(9)
    X = np.stack([_probes(rng, rng.laplace(0, size, 16)) for size in (0.0, 0.2, 1.0, 3.0)] + [np.full((11, 16), 7.0)])
    together = fit_factors(X)
    for k, one in enumerate(X):
        for found, alone in zip(together, fit_factor(one)):
            assert np.allclose(found[k], alone)


def test_probe_sets_are_whole_however_their_rows_arrive(spark, monkeypatch):
    # gaps and repeats: a probe without a value on every array takes no part, repeated values are averaged
    rng = np.random.default_rng(3)
    cubes = {f"set{i:02d}": _probes(rng, rng.normal(0, 1, 8), probes=3 + i % 3) for i in range(12)}
    rows = [(f"s{k}", name, f"p{j}", float(v)) for name, X in cubes.items() for (j, k), v in np.ndenumerate(X)]
    rows += [("s0", name, "gappy", 5.0) for name in cubes] + [("s0", name, "p0", float(X[0, 0]) + 1) for name, X in cubes.items()]
    cells = spark.createDataFrame(rows, "sample_id string, probeset_id string, probe_id string, value double")
    monkeypatch.setattr("exprflow.operators.farms.AT_ONCE", 40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        summaries, calls = summarize(cells)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    values = {(r.sample_id, r.probeset_id): r.value for r in summaries.collect()}
    assert len(values) == 12 * 8 and {r.probeset_id: r.n_probes for r in calls.collect()} == {name: len(X) for name, X in cubes.items()}
    for name, X in cubes.items():
        X[0, 0] += 0.5
        assert np.allclose([values[f"s{k}", name] for k in range(8)], fit_factor(X)[0])

"""Statistical operators against brute-force versions on small frames built here.

All inputs below are made up for the tests: short p-value lists with ties and
nulls, a toy graph of two components, and simulated counts and intensities.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprflow.functions import stats
from exprflow.operators import graph as G
from exprflow.operators.multitest import bh_adjust, bonferroni_adjust


def test_tails_agree_across_batches():
    rng = np.random.default_rng(1)
    f = rng.gamma(2.0, 1.0, 200)
    alone = np.array([stats.f_sf(np.array([v]), np.array([1.0]), np.array([12.0]))[0] for v in f])
    together = stats.f_sf(f, np.ones_like(f), np.full_like(f, 12.0))
    assert np.allclose(alone, together, rtol=1e-12, atol=0)
    x = rng.gamma(3.0, 2.0, 100)
    alone = np.array([stats.chi2_sf(np.array([v]), np.array([5.0]))[0] for v in x])
    assert np.allclose(alone, stats.chi2_sf(x, np.full_like(x, 5.0)), rtol=1e-12, atol=0)


def test_tail_values():
    # two-sided t p for t = 2, df = 10, and chi-square and normal reference points
    assert math.isclose(stats.t_sf2(np.array([2.0]), np.array([10.0]))[0], 0.07338803, rel_tol=1e-6)
    assert math.isclose(stats.chi2_sf(np.array([3.841458820694124]), np.array([1.0]))[0], 0.05,
                        rel_tol=1e-9)
    assert math.isclose(stats.norm_sf(np.array([1.959963984540054]))[0], 0.025, rel_tol=1e-9)


def _bh_numpy(p):
    p = np.asarray(p, float)
    ok = ~np.isnan(p)
    m = ok.sum()
    out = np.full(p.shape, np.nan)
    idx = np.flatnonzero(ok)
    order = idx[np.argsort(p[idx], kind="stable")]
    ranked = p[order] * m / np.arange(1, m + 1)
    out[order] = np.minimum(1.0, np.minimum.accumulate(ranked[::-1])[::-1])
    return out


def test_bh_and_bonferroni_against_brute_force(spark):
    rows = [("c1", f"g{i}", p) for i, p in enumerate(
        [0.01, 0.04, 0.04, 0.03, None, 0.5, 0.9, 0.04, 0.001, 1.0, 1.0])]
    rows += [("c2", f"g{i}", p) for i, p in enumerate([0.2, 0.2, 0.01, None, 0.07])]
    df = spark.createDataFrame(rows, "contrast string, feature string, p_value double")
    got = {(r.contrast, r.feature): r.p_adj for r in bh_adjust(df).collect()}
    bon = {(r.contrast, r.feature): r.p_adj for r in bonferroni_adjust(df).collect()}
    for c in ("c1", "c2"):
        sub = [(f, p) for cc, f, p in rows if cc == c]
        p = np.array([np.nan if v is None else v for _, v in sub])
        want = _bh_numpy(p)
        m = (~np.isnan(p)).sum()
        for (f, _), w, pv in zip(sub, want, p):
            g = got[(c, f)]
            assert (g is None and np.isnan(w)) or math.isclose(g, w, rel_tol=1e-12)
            b = bon[(c, f)]
            assert (b is None and np.isnan(pv)) or math.isclose(b, min(1.0, pv * m), rel_tol=1e-12)


def _toy_edges(spark):
    # a 5-clique with a tail, and a separate triangle
    e = [(a, b) for i, a in enumerate("abcde") for b in "abcde"[i + 1:]]
    e += [("e", "f"), ("f", "g"), ("x", "y"), ("y", "z"), ("x", "z")]
    return spark.createDataFrame([(min(a, b), max(a, b)) for a, b in e], "src string, dst string")


def _adjacency(edges):
    verts = sorted({v for e in edges for v in e})
    ix = {v: i for i, v in enumerate(verts)}
    A = np.zeros((len(verts), len(verts)))
    for a, b in edges:
        A[ix[a], ix[b]] = A[ix[b], ix[a]] = 1
    return verts, A


@pytest.mark.parametrize("square", [False, True])
def test_principal_scores_against_numpy(spark, square):
    edges = _toy_edges(spark)
    verts, A = _adjacency([(r.src, r.dst) for r in edges.collect()])
    M = A @ A if square else A
    w, V = np.linalg.eigh(M)
    v = np.abs(V[:, np.argmax(w)])
    v = v / v.max()
    got = {r.vertex: r.score for r in G.principal_scores(edges, square=square).collect()}
    for name, want in zip(verts, v):
        assert abs(got[name] - want) < 1e-6, (name, got[name], want)


@pytest.mark.parametrize("dense_share", [0.0, 1.1])
def test_local_clustering_on_toy_graph(spark, dense_share):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("e", "f")],
                                  "src string, dst string")
    got = {r.vertex: r.clustering for r in G.local_clustering(edges, dense_share).collect()}
    assert got["a"] == 1.0 and got["b"] == 1.0 and math.isclose(got["c"], 1 / 3)
    assert got["d"] is None and got["e"] is None and got["f"] is None


def test_sam_statistic_matches_formula(spark):
    from exprflow.operators import sam as SAM
    rng = np.random.default_rng(3)
    arrays = [f"s{i:02d}" for i in range(8)]
    pops = ["ref"] * 5 + ["oth"] * 3
    feats = [f"p{i:03d}" for i in range(60)]
    X = rng.normal(8, 1, (60, 8))
    X[:5, 5:] += 3
    vals = [(a, f, float(X[i, j])) for i, f in enumerate(feats) for j, a in enumerate(arrays)]
    values = spark.createDataFrame(vals, "sample_id string, probeset_id string, value double")
    groups = spark.createDataFrame(list(zip(arrays, pops)), "sample_id string, population string")
    scores = SAM.sam_scores(values, groups, "ref", ["oth"], permutations=20, seed=1)
    obs, _ = SAM.sam_statistics(scores)
    got = {r.probeset_id: (r.r, r.s, r.d, r.s0) for r in obs.collect()}
    for i, f in enumerate(feats):
        a, b = X[i, 5:], X[i, :5]
        r = a.mean() - b.mean()
        s = math.sqrt(a.var(ddof=1) / 3 + b.var(ddof=1) / 5)
        gr, gs, gd, s0 = got[f]
        assert math.isclose(gr, r, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(gs, s, rel_tol=1e-9)
        assert math.isclose(gd, r / (s + s0), rel_tol=1e-9, abs_tol=1e-12)
    planted = np.mean([got[f][2] for f in feats[:5]])
    rest = np.mean([got[f][2] for f in feats[5:]])
    assert planted > rest + 1.0


def test_pack_rows_dense_and_with_gaps(spark):
    from exprflow.operators.similarity import pack_rows
    # made-up cells: f1 complete, f2 missing sample s1
    cells = spark.createDataFrame(
        [("f1", "s0", 1.0), ("f1", "s1", 2.0), ("f1", "s2", 3.0), ("f2", "s2", 6.0),
         ("f2", "s0", 4.0)], "feature string, sample string, value double")
    index = spark.createDataFrame([("s0", 0), ("s1", 1), ("s2", 2)], "sample string, idx int")
    got = {r.feature: r.vec for r in pack_rows(cells, "feature", "sample", "value", index, 3).collect()}
    assert got["f1"] == [1.0, 2.0, 3.0]
    assert got["f2"] == [4.0, None, 6.0]


def _brute_graph(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp, dist_max = {}, 0
    for s in adj:
        seen = {s: 0}
        frontier = [s]
        while frontier:
            nxt = []
            for u in frontier:
                for w in adj[u]:
                    if w not in seen:
                        seen[w] = seen[u] + 1
                        nxt.append(w)
            frontier = nxt
        comp[s] = (min(seen), len(seen))
        dist_max = max(dist_max, max(seen.values()))
    tri = sum(1 for a in adj for b in adj[a] for c in adj[b] if a < b < c and c in adj[a])
    deg = {v: len(n) for v, n in adj.items()}
    return comp, dist_max, tri, deg


@pytest.mark.parametrize("dense_share", [0.0, 1.1])
def test_graph_metrics_against_brute_force(spark, dense_share):
    rng = np.random.default_rng(11)
    names = [f"v{i:02d}" for i in range(30)]
    # made-up sparse random graph with several components
    edges = sorted({(min(a, b), max(a, b)) for a, b in
                    (tuple(rng.choice(names, 2, replace=False)) for _ in range(40))})
    df = spark.createDataFrame(edges, "src string, dst string")
    comp, diam, tri, deg = _brute_graph(edges)
    got = {r.vertex: (r.component, r.size) for r in G.connected_components(df).collect()}
    assert got == comp
    assert G.diameter(df, dense_share=dense_share).first()[0] == diam
    t = G.global_transitivity(df, dense_share).first()
    per = {r.vertex: r.triangles for r in G.triangle_counts(df, dense_share).collect()}
    assert sum(per.values()) == 3 * tri
    triples = sum(k * (k - 1) // 2 for k in deg.values())
    assert t["triangles"] == tri and t["triples"] == triples
    assert math.isclose(t["transitivity"], 3 * tri / triples)
    c = G.degree_centralization(df).first()
    n, kmax = len(deg), max(deg.values())
    assert c["centralization"] == sum(kmax - k for k in deg.values())
    assert math.isclose(c["normalized"], c["centralization"] / (n * (n - 1)))
    dist = {r.k: r for r in G.degree_distribution(df).collect()}
    assert sorted(dist) == list(range(kmax + 1))
    for k in range(kmax + 1):
        nk = sum(1 for v in deg.values() if v == k)
        assert dist[k].n == nk
        assert math.isclose(dist[k].p_ge, sum(1 for v in deg.values() if v >= k) / n)


@pytest.mark.parametrize("side", [None, 7])   # one block, and four by four of them
def test_threshold_sweep_against_rebuilding_each_graph(spark, side):
    rng = np.random.default_rng(5)
    names = [f"g{i:02d}" for i in range(25)]
    # made-up pair scores, with some repeated values and a few nulls
    pairs = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            v = float(np.round(rng.uniform(0, 1), 2)) if rng.uniform() > 0.05 else None
            pairs.append((a, b, v))
    df = spark.createDataFrame(pairs, "a string, b string, score double")
    got = {r.tau_index: r for r in G.threshold_sweep(df, side=side).collect()}
    assert sorted(got) == list(range(1, 100))
    for i in range(1, 100):
        edges = [(a, b) for a, b, v in pairs if v is not None and v >= i / 100]
        if edges:
            _, _, _, deg = _brute_graph(edges)
            adj = {}
            for a, b in edges:
                adj.setdefault(a, set()).add(b)
                adj.setdefault(b, set()).add(a)
            k = np.array([deg[v] for v in deg], dtype=float)
            n = len(k)
            k1, k2 = k.mean(), (k * k).mean()
            expected = (k2 - k1) ** 2 / (n * k1 ** 3)
            clus = [2 * sum(1 for x in adj[v] for y in adj[v] if x < y and y in adj[x])
                    / (deg[v] * (deg[v] - 1)) for v in adj if deg[v] > 1]
            observed = float(np.mean(clus)) if clus else 0.0
        else:
            n, expected, observed = 0, 0.0, 0.0
        r = got[i]
        assert r.n_vertices == n and r.n_edges == len(edges), i
        assert math.isclose(r.expected, expected, rel_tol=1e-9, abs_tol=1e-12), i
        assert math.isclose(r.observed, observed, rel_tol=1e-9, abs_tol=1e-12), i


def test_vsn_gradient_matches_finite_differences(spark):
    from exprflow.operators import vsn
    rng = np.random.default_rng(9)
    n = 4
    # made-up linear-scale intensities with array-specific offsets and scales
    true = rng.lognormal(5, 1, 50)
    rows = []
    for j in range(50):
        vec = [float(true[j] * (1 + 0.3 * i) + 20 * i + rng.normal(0, 5)) for i in range(n)]
        if j == 7:
            vec[2] = None
        rows.append((f"p{j:02d}", vec))
    packed = spark.createDataFrame(rows, "probeset_id string, vec array<double>")
    params = np.r_[rng.normal(0, 0.2, n), np.log(rng.uniform(0.005, 0.02, n))]
    ll, grad = vsn._evaluate(packed, params, n)
    for k in range(2 * n):
        h = 1e-6
        up, _ = vsn._evaluate(packed, params + h * np.eye(2 * n)[k], n)
        down, _ = vsn._evaluate(packed, params - h * np.eye(2 * n)[k], n)
        assert math.isclose(grad[k], (up - down) / (2 * h), rel_tol=1e-4, abs_tol=1e-3), k

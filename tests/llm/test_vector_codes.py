"""Codes of vectors against assigning every part to every codebook entry."""

from __future__ import annotations

import numpy as np
import pytest

from exprflow.llm import vector_codes


def brute_force(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    points = np.floor(256 * vectors).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.array([((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)])
    for _ in range(rounds):
        owner = nearest()
        for p in range(parts):
            for e in set(owner[p]):
                books[p, e] = points[owner[p] == e, p].sum(0) // (owner[p] == e).sum()
    codes = nearest().T
    return codes, sum(((points[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts)), books


def test_codes_equal_brute_force_with_copies_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 6)).round(1).astype(np.float32)
    vectors[500:1100] = vectors[3]  # Made-up hot vector.
    vectors[7] = vectors[5]  # Two equal entries in the first codebooks.
    rows = [(i, v.tolist(), i % 3, "own") for i, v in enumerate(vectors)]
    odd = [(9001, None, 1, None), (9002, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, None), (9003, [float("nan")] * 6, 1, None), (9004, [float("inf")] * 6, None, None)]
    table = spark.createDataFrame(rows + odd + [(9005, [1.0] * 3, 1, None)], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    coded, books = vector_codes.encode(table, parts=3, entries=9, rounds=2)
    codes, errors, want = brute_force(vectors.astype(np.float64), 3, 9, 2)
    assert (books == want).all() and coded.columns == ["vec_id", "label", "code", "error"]
    got = {r["vec_id"]: r for r in coded.collect()}
    assert set(got) == {*range(1500), 9005} and got[9005]["code"] is None and got[9005]["error"] is None
    for i in range(1500):
        assert (got[i]["code"], got[i]["error"], got[i]["label"]) == (codes[i].tolist(), errors[i], i % 3)


@pytest.mark.parametrize("n", [1, 300, 3000])
def test_balls_hold_their_points(n):
    points = np.random.default_rng(n).integers(-40, 40, (n, 4))
    tree = vector_codes.metric_tree(points)
    assert sorted(tree.order) == list(range(n)) and (points[tree.order] == tree.points).all()
    for start, stop, centre, radius, total in zip(tree.start, tree.stop, tree.centre, tree.radius, tree.total):
        own = tree.points[start:stop]
        assert (own.sum(0) == total).all() and (np.sqrt(((own - centre) ** 2).sum(1)) <= radius + 1e-6).all()


def test_no_vectors(spark):
    coded, books = vector_codes.encode(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.size == 0

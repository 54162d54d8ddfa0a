"""Co-expression graphs: construction, degrees, triangles, components and centrality.

A graph is an edge DataFrame ``(src, dst)`` with ``src < dst``, undirected,
unweighted and without self-loops; vertices are the end points of edges.
Iterative algorithms run as rounds of joins and aggregates and checkpoint
into the shared checkpoint folder to keep lineage short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprflow.operators.ordering import global_rank, running_over
from exprflow.session import ensure_checkpoint_dir
from exprflow.tables import sent_if_small

GRID = 100  # thresholds i/GRID for i = 1..GRID-1
SENT_VERTICES = 200_000   # beyond that many, a vector over the vertices is joined by shuffles


def threshold_edges(pairs: DataFrame, tau: float, score: str = "score") -> DataFrame:
    """Edges ``(src, dst, score)`` where the score reaches ``tau``; null and NaN never do.

    ``pairs`` holds each pair once, in either order.
    """
    if not tau > 0:
        raise ValueError("tau must be above 0")
    s = F.col(score)
    return (pairs.filter(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(float(tau)))
                         & (F.col("a") != F.col("b")))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"), s.alias("score")))


def both_directions(edges: DataFrame) -> DataFrame:
    e = edges.select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def degrees(edges: DataFrame) -> DataFrame:
    """``(vertex, degree)`` for every end point."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


DENSE_SHARE = 0.01   # edge share of all vertex pairs above which triangles use dense tiles


def triangle_counts(edges: DataFrame, dense_share: float = DENSE_SHARE) -> DataFrame:
    """``(vertex, degree, triangles)``: triangles through each vertex.

    Two exact plans, chosen by the graph's density (two small aggregates):
    a sparse graph uses the degree-ordered wedge join below; a dense graph
    (co-expression graphs at low thresholds are nearly complete, where wedges
    number ``n^3``) multiplies blocks of the adjacency matrix
    (:func:`sweep_triangles` with one level).
    """
    deg = degrees(edges)
    shape = deg.agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("d2")).first()
    n, m = shape["n"] or 0, (shape["d2"] or 0) / 2
    if n >= 3 and m / (n * (n - 1) / 2) >= dense_share:
        return _tiled_triangles(edges, deg)
    return _wedge_triangles(edges, deg)


def _tiled_triangles(edges: DataFrame, deg: DataFrame) -> DataFrame:
    index = (global_rank(deg.select("vertex"), [F.col("vertex").asc()], name="vidx")
             .withColumn("vidx", F.col("vidx") - 1)).cache()
    n = index.count()
    levels = (edges.join(index.select(F.col("vertex").alias("src"), F.col("vidx").alias("ia")), "src")
              .join(index.select(F.col("vertex").alias("dst"), F.col("vidx").alias("ib")), "dst")
              .select("ia", "ib", F.lit(1).alias("lvl")))
    tri = sweep_triangles(levels, n, grid=2)
    return (index.join(tri, "vidx", "left").join(deg, "vertex")
            .select("vertex", "degree",
                    F.coalesce(F.round(F.element_at("tri", 1)), F.lit(0.0)).cast("bigint")
                    .alias("triangles")))


def _wedge_triangles(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Triangles through each vertex by a degree-ordered wedge join.

    Edges are oriented from the lower to the higher ``(degree, id)`` end, so
    every forward list holds at most ``sqrt(2m)`` vertices even around hubs.
    For an oriented edge ``u -> v`` the common forward neighbours close each
    triangle exactly once; ``u`` and ``v`` are credited with their number and
    each closing vertex with one. Output rows = vertices + triangles.
    """
    e = (edges.select("src", "dst")
         .join(deg.select(F.col("vertex").alias("src"), F.col("degree").alias("_ds")), "src")
         .join(deg.select(F.col("vertex").alias("dst"), F.col("degree").alias("_dd")), "dst"))
    forward = F.struct("_ds", "src") < F.struct("_dd", "dst")
    oriented = e.select(F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("u"),
                        F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("v"))
    out = oriented.groupBy("u").agg(F.collect_list("v").alias("nbrs"))
    nu = out.select(F.col("u"), F.col("nbrs").alias("nu"))
    nv = out.select(F.col("u").alias("v"), F.col("nbrs").alias("nv"))
    closing = (oriented.join(nu, "u").join(nv, "v", "left")
               .select("u", "v", F.array_intersect("nu", F.coalesce("nv", F.array().cast("array<string>")))
                       .alias("w")))
    credits = closing.select(
        F.explode(F.concat(
            F.array_repeat(F.col("u"), F.size("w")),
            F.array_repeat(F.col("v"), F.size("w")),
            F.col("w"))).alias("vertex"))
    tri = credits.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
    return (deg.join(tri, "vertex", "left")
            .select("vertex", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint")
                    .alias("triangles")))


def local_clustering(edges: DataFrame, dense_share: float = DENSE_SHARE) -> DataFrame:
    """``(vertex, degree, triangles, clustering)`` with clustering null below degree 2."""
    t = triangle_counts(edges, dense_share)
    k = F.col("degree")
    return t.withColumn("clustering", F.when(k >= 2, 2.0 * F.col("triangles") / (k * (k - 1))))


def global_transitivity(edges: DataFrame, dense_share: float = DENSE_SHARE) -> DataFrame:
    t = triangle_counts(edges, dense_share)
    k = F.col("degree")
    agg = t.agg((F.sum("triangles") / 3).cast("bigint").alias("triangles"),
                F.sum(k * (k - 1) / 2).cast("bigint").alias("triples"))
    return agg.select(F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                      F.coalesce("triples", F.lit(0)).cast("bigint").alias("triples"),
                      F.when(F.col("triples") > 0, 3.0 * F.col("triangles") / F.col("triples"))
                      .alias("transitivity"))


def _ends(links: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """The links with the ``value`` of both end points, ``_src`` and ``_dst``.

    Values of a chip's or genome's vertices are sent to the links, which stay where
    they are; those of more vertices are joined by shuffles.
    """
    sent = sent_if_small(values)
    return (links.join(sent.select(F.col("vertex").alias("src"), F.col(value).alias("_src")), "src")
            .join(sent.select(F.col("vertex").alias("dst"), F.col(value).alias("_dst")), "dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component, size)``; the component is its smallest vertex id.

    Min-label propagation with pointer jumping: every round each vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label. Rounds stop when no label changes. A round passes over the edges once
    and shuffles no more than the vertices that each task has seen.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").cache()
    both = F.explode(F.array("src", "dst")).alias("vertex")
    labels = links.select(both, F.least("src", "dst").alias("label")).groupBy("vertex").agg(F.min("label").alias("label")).checkpoint()
    while True:
        lowest = (_ends(links, labels, "label").select(both, F.least("_src", "_dst").alias("label"))
                  .groupBy("vertex").agg(F.min("label").alias("label"))).checkpoint()
        jumped = (lowest.join(lowest.select(F.col("vertex").alias("label"), F.col("label").alias("_next")), "label")
                  .select("vertex", F.col("_next").alias("label"))).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "vertex").where("label != _old")
        labels, done = jumped, changed.isEmpty()
        if done:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    links.unpersist()
    return labels.join(sizes, "label").select("vertex", F.col("label").alias("component"),
                                              F.col("size").cast("bigint"))


def _dense_diameter(edges: DataFrame, deg: DataFrame, tile: int = 512) -> int:
    """Diameter from reachability squared on adjacency tiles.

    ``R_1 = I or A``; ``R_{s+1} = R_s or R_s A`` by tiled boolean products
    (int8 tiles as bytes, BLAS per tile pair, OR per output tile). The first
    ``s`` with ``R_{s+1} = R_s`` is the longest finite shortest path. Each
    step moves the ``n^2`` matrix once; there are diameter + 1 steps.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    index = (global_rank(deg.select("vertex"), [F.col("vertex").asc()], name="vidx")
             .withColumn("vidx", F.col("vidx") - 1)).cache()
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    pairs = (both.join(index.select(F.col("vertex").alias("src"), F.col("vidx").alias("ia")), "src")
             .join(index.select(F.col("vertex").alias("dst"), F.col("vidx").alias("ib")), "dst")
             .select("ia", "ib"))
    loops = index.select(F.col("vidx").alias("ia"), F.col("vidx").alias("ib"))

    def tiles_of(cells: DataFrame) -> DataFrame:
        t = cells.select((F.col("ia") / tile).cast("int").alias("I"),
                         (F.col("ib") / tile).cast("int").alias("J"),
                         (F.col("ia") % tile).cast("int").alias("r"),
                         (F.col("ib") % tile).cast("int").alias("c"), F.lit(1).alias("lvl"))
        return t.groupBy("I", "J").applyInPandas(_tile_bytes(tile), "I int, J int, cells binary")

    adj = tiles_of(pairs).checkpoint()
    reach = tiles_of(pairs.unionByName(loops)).checkpoint()

    def matrix(b):
        return np.frombuffer(b, dtype=np.int8).reshape(tile, tile)

    def multiply(batches):
        for pdf in batches:
            out = [((matrix(r.r_ik).astype(np.float32) @ matrix(r.a_kj).astype(np.float32)) > 0)
                   .astype(np.int8).tobytes() for r in pdf.itertuples(index=False)]
            yield pd.DataFrame({"I": pdf["I"], "J": pdf["J"], "cells": out})

    def union(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = np.zeros((tile, tile), dtype=np.int8)
        for b in pdf["cells"]:
            acc |= matrix(b)
        return pd.DataFrame({"I": [int(pdf["I"].iloc[0])], "J": [int(pdf["J"].iloc[0])],
                             "cells": [acc.tobytes()], "ones": [int(acc.sum(dtype=np.int64))]})

    schema = "I int, J int, cells binary, ones bigint"
    step = 1
    ones = reach.groupBy("I", "J").applyInPandas(union, schema).agg(F.sum("ones")).first()[0]
    while True:
        prod = (reach.select("I", F.col("J").alias("K"), F.col("cells").alias("r_ik"))
                .join(adj.select(F.col("I").alias("K"), "J", F.col("cells").alias("a_kj")), "K")
                .select("I", "J", "r_ik", "a_kj")
                .mapInPandas(multiply, "I int, J int, cells binary"))
        nxt = (reach.unionByName(prod).groupBy("I", "J").applyInPandas(union, schema)
               .checkpoint())
        total = nxt.agg(F.sum("ones")).first()[0]
        if total == ones:
            return step
        ones, step = total, step + 1
        reach = nxt.select("I", "J", "cells")


def diameter(edges: DataFrame, sources_per_batch: int = 4096,
             row_budget: int = 200_000_000, dense_share: float = DENSE_SHARE) -> DataFrame:
    """Longest finite shortest path, by breadth-first search from every vertex.

    Sources are processed in batches (hash buckets), each batch expanding its
    frontiers with a join and a ``left_anti`` against the visited set, so the
    state is bounded by ``batch x component size``. One expansion emits at
    most ``batch x directed edges`` rows, so the batch is also capped to keep
    that below ``row_budget``: dense graphs take more, smaller batches instead
    of one step that outgrows the shuffle space. Graphs denser than
    ``dense_share`` use :func:`_dense_diameter` instead.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    deg = degrees(edges)
    shape = deg.agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("d2")).first()
    if not shape["n"]:
        return spark.createDataFrame([(None,)], "diameter bigint")
    if shape["n"] >= 3 and shape["d2"] / 2 / (shape["n"] * (shape["n"] - 1) / 2) >= dense_share:
        return spark.createDataFrame([(int(_dense_diameter(edges, deg)),)], "diameter bigint")
    adj = both_directions(edges).cache()
    vertices = adj.select(F.col("src").alias("vertex")).distinct()
    n = vertices.count()
    directed = adj.count()
    per_batch = max(1, min(sources_per_batch, row_budget // max(1, directed)))
    batches = max(1, math.ceil(n / per_batch))
    best = 0
    for b in range(batches):
        sources = vertices.filter(F.pmod(F.xxhash64("vertex"), F.lit(batches)) == b)
        visited = sources.select(F.col("vertex").alias("s"), F.col("vertex").alias("v")).checkpoint()
        frontier = visited
        depth = 0
        while True:
            nxt = (frontier.join(adj.withColumnRenamed("src", "v"), "v")
                   .select("s", F.col("dst").alias("v")).distinct()
                   .join(visited, ["s", "v"], "left_anti")).checkpoint()
            if nxt.limit(1).count() == 0:
                break
            depth += 1
            visited = visited.unionByName(nxt).checkpoint()
            frontier = nxt
        best = max(best, depth)
    adj.unpersist()
    return spark.createDataFrame([(int(best),)], "diameter bigint")


def degree_distribution(edges: DataFrame) -> DataFrame:
    """For k = 0..max degree: count, share, share with degree >= k, and its complement."""
    deg = degrees(edges)
    counts = deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n"))
    stats = deg.agg(F.count(F.lit(1)).alias("_nv"), F.max("degree").alias("_kmax"))
    grid = stats.where("_nv > 0").select("_nv", F.explode(F.sequence(F.lit(0), F.coalesce("_kmax", F.lit(-1))))
                        .alias("k"))
    table = (grid.join(counts, grid["k"] == counts["degree"], "left")
             .select(F.col("k").cast("int").alias("k"),
                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "_nv"))
    run = running_over(table.withColumn("_nd", F.col("n").cast("double")), [],
                       [F.col("k").desc()], sum_cols=["_nd"])
    share = F.col("n") / F.col("_nv")
    p_ge = F.col("run__nd") / F.col("_nv")
    return run.select("k", "n", share.alias("share"), p_ge.alias("p_ge"),
                      (1 - p_ge).alias("p_lt"))


def degree_centralization(edges: DataFrame) -> DataFrame:
    deg = degrees(edges)
    agg = deg.agg(F.count(F.lit(1)).alias("_n"), F.max("degree").alias("_kmax"),
                  F.sum("degree").alias("_sum"))
    c = F.coalesce(F.col("_n") * F.col("_kmax") - F.col("_sum"), F.lit(0)).cast("bigint")
    return agg.select(c.alias("centralization"),
                      F.when(F.col("_n") >= 2, c / (F.col("_n") * (F.col("_n") - 1)))
                      .alias("normalized"))


def principal_scores(edges: DataFrame, square: bool = False, tol: float = 1e-9,
                     check_every: int = 4) -> DataFrame:
    """Principal eigenvector of ``A`` (eigenvector centrality) or ``A^2`` (hub score).

    Power iteration over the whole graph at once. One step is one join of the
    adjacency list with the current vector and one aggregate by source, so the
    plan grows linearly; a vector of up to ``SENT_VERTICES`` is sent to the edges, which stay where they are; the vector is rescaled by its global maximum (one
    scalar action) and checkpointed every ``check_every`` steps, when the
    largest change decides whether to stop. ``A + I`` is iterated for
    eigenvector centrality (same eigenvectors, no oscillation on bipartite
    parts); ``A^2`` is positive semi-definite and is iterated as is.

    Components whose eigenvalue is below the largest decay towards 0 relative
    to the winner; at the end each component's eigenvalue is estimated from
    one more step and only the component(s) with the largest keep their
    scores, rescaled to a maximum of 1, the others score 0. A component whose
    scores have all decayed to 0 has no estimate and is none of them.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    comp = connected_components(edges).select("vertex", "component").checkpoint()
    adj = both_directions(edges)
    if not square:
        loops = comp.select(F.col("vertex").alias("src"), F.col("vertex").alias("dst"))
        adj = adj.unionByName(loops)
    adj = adj.checkpoint()
    sent = F.broadcast if comp.count() <= SENT_VERTICES else (lambda x: x)

    def apply(x: DataFrame) -> DataFrame:
        return (adj.join(sent(x.withColumnRenamed("vertex", "dst")), "dst")
                .groupBy("src").agg(F.sum("x").alias("x"))
                .withColumnRenamed("src", "vertex"))

    def step(x: DataFrame) -> DataFrame:
        return apply(apply(x)) if square else apply(x)

    x = comp.select("vertex", F.lit(1.0).alias("x")).checkpoint()
    while True:
        y = x
        for _ in range(check_every):
            y = step(y)
        top = y.agg(F.max("x")).first()[0] or 1.0
        y = y.select("vertex", (F.col("x") / F.lit(top)).alias("x")).checkpoint()
        delta = (y.join(x.withColumnRenamed("x", "_old"), "vertex")
                 .agg(F.max(F.abs(F.col("x") - F.col("_old")))).first()[0])
        x = y
        if delta is None or delta < tol:
            break
    nxt = step(x).withColumnRenamed("x", "_ax")
    shift = 0.0 if square else 1.0
    lam = (x.join(nxt, "vertex").join(comp, "vertex")
           .groupBy("component")
           .agg((F.try_divide(F.sum("_ax"), F.sum("x")) - F.lit(shift)).alias("lam"))).checkpoint()
    best = lam.agg(F.max("lam")).first()[0] or 0.0
    winners = (lam.filter(F.col("lam") >= F.lit(best) - 1e-9 * max(1.0, abs(best)))
               .select("component", F.lit(True).alias("_win")))
    kept = (x.join(comp, "vertex").join(winners, "component", "left")
            .select("vertex", F.when(F.col("_win"), F.col("x")).otherwise(F.lit(0.0)).alias("x")))
    mx = kept.agg(F.max("x")).first()[0] or 1.0
    return kept.select("vertex", (F.col("x") / F.lit(mx)).alias("score"))


# ------------------------------------------------------------- threshold sweep

def score_level(score: Column, grid: int = GRID) -> Column:
    """Largest ``i`` in ``0..grid-1`` with ``i / grid <= score`` (exact in doubles)."""
    l0 = F.floor(score * grid)
    lvl = (F.when((l0 + 1) / F.lit(float(grid)) <= score, l0 + 1)
           .when(l0 / F.lit(float(grid)) > score, l0 - 1).otherwise(l0))
    return F.least(F.greatest(lvl, F.lit(0)), F.lit(grid - 1)).cast("int")


def _tile_bytes(tile: int):
    """One tile's ``(r, c, lvl)`` entries as the bytes of a ``tile x tile`` int8 matrix."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros((tile, tile), dtype=np.int8)
        m[pdf["r"].to_numpy(), pdf["c"].to_numpy()] = pdf["lvl"].to_numpy().astype(np.int8)
        return pd.DataFrame({"I": [int(pdf["I"].iloc[0])], "J": [int(pdf["J"].iloc[0])],
                             "cells": [m.tobytes()]})
    return build


def _block_side(n_vertices: int) -> int:
    """Side of the matrix blocks: an eighth of the matrix, from 64 to 2,048 vertices."""
    return min(2048, max(64, math.ceil(n_vertices / 8)))


def _strips(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Each block of the upper triangle, sent to the output blocks ``(I, J)`` that multiply with it.

    ``K`` is the block's place along the strip and ``part`` its role: the output
    block itself, the left factor ``(I, K)``, or the right factor ``(K, J)``,
    which is stored as ``(J, K)`` beyond the diagonal.
    """
    every = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    row, col = F.col("I"), F.col("J")

    def target(i: Column, j: Column, k: Column, part: str) -> Column:
        return F.struct(i.cast("int").alias("I"), j.cast("int").alias("J"), k.cast("int").alias("K"), F.lit(part).alias("part"))

    targets = F.concat(
        F.array(target(row, col, F.lit(-1), "output")),
        F.transform(F.filter(every, lambda j: (j > row) & (j != col)), lambda j: target(row, j, col, "left")),
        F.transform(F.filter(every, lambda i: i < row), lambda i: target(i, col, row, "right")),
        F.transform(F.filter(every, lambda i: (i < row) & (row < col)), lambda i: target(i, row, col, "turned")))
    return blocks.select(F.explode(targets).alias("t"), "cells").select("t.*", "cells")


def _credit_triangles(left: np.ndarray, right: np.ndarray, output: np.ndarray, of_rows: float, of_cols: float,
                      rows: np.ndarray, cols: np.ndarray) -> None:
    """Add the triangles that ``left @ right`` closes over ``output``, per level, to ``rows`` and ``cols``."""
    top = int(min(left.max(), right.max(), output.max()))
    for level in range(1, top + 1):
        closed = output >= level
        paths = (left >= level).astype(np.float32) @ (right >= level).astype(np.float32)
        paths *= closed
        if of_rows:
            rows[:, level - 1] += of_rows * paths.sum(axis=1)
        if of_cols:
            cols[:, level - 1] += of_cols * paths.sum(axis=0)


def sweep_triangles(levels: DataFrame, n_vertices: int, side: int | None = None, grid: int = GRID) -> DataFrame:
    """Triangles through every vertex at every threshold: ``(vidx, tri)``, ``tri`` with ``grid - 1`` counts.

    ``levels`` holds ``(ia, ib, lvl)`` once for each pair, in either order, with
    ``lvl >= 1`` and vertices numbered from 0. The level matrix is symmetric, so
    only blocks on and above its diagonal are built, as bytes of int8 matrices.
    Each output block ``(I, J)`` is one group: it stays in place while the blocks
    of strip ``I`` and strip ``J`` stream past in the order of ``K``, and one product
    for each ``K >= I`` counts the paths over ``K`` that the output block closes.
    Triangles over three different blocks need two products, one of which credits
    two corners. A task holds the output block, a pair of factors and one batch
    of the strips; blocks sent grow with ``n^3 / side``, arithmetic with ``n^3``.
    """
    side = side or _block_side(n_vertices)
    n_blocks = max(1, math.ceil(n_vertices / side))
    a, b = F.least("ia", "ib"), F.greatest("ia", "ib")
    cells = levels.select((a / side).cast("int").alias("I"), (b / side).cast("int").alias("J"),
                          (a % side).cast("int").alias("r"), (b % side).cast("int").alias("c"), "lvl")
    blocks = cells.groupBy("I", "J").applyInPandas(_tile_bytes(side), "I int, J int, cells binary")

    def multiply(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        i, j = int(key[0]), int(key[1])
        output, waiting = None, {}
        rows, cols = np.zeros((side, grid - 1)), np.zeros((side, grid - 1))
        for batch in batches:
            for k, part, cells in zip(batch["K"], batch["part"], batch["cells"]):
                block = np.frombuffer(cells, dtype=np.int8).reshape(side, side)
                if part == "output":
                    output = np.maximum(block, block.T) if i == j else block
                    if i == j:
                        _credit_triangles(output, output, output, 0.5, 0, rows, cols)
                    continue
                if k in (i, j):
                    block = np.maximum(block, block.T)
                waiting.setdefault(k, {})["left" if part == "left" else "right"] = block.T if part == "turned" else block
            if output is None:
                continue
            for k in list(waiting):
                factors = waiting[k]
                if k == i:      # two corners in strip I
                    _credit_triangles(factors["left"], output, output, 1, 0.5, rows, cols)
                elif k == j:    # two corners in strip J
                    _credit_triangles(output, factors["right"], output, 0.5, 1, rows, cols)
                elif len(factors) == 2:
                    _credit_triangles(factors["left"], factors["right"], output, 1 if k < j else 0, 1, rows, cols)
                else:
                    continue
                del waiting[k]
        for strip, counts in ((i, rows), (j, cols)):
            found = np.flatnonzero(counts.any(axis=1))
            yield pd.DataFrame({"vidx": strip * side + found, "tri": pd.Series(list(counts[found]), dtype=object)})

    partial = (_strips(blocks, n_blocks).repartition(n_blocks * (n_blocks + 1) // 2, "I", "J")
               .sortWithinPartitions("I", "J", "K").groupBy("I", "J").applyInPandas(multiply, "vidx bigint, tri array<double>"))
    return partial.groupBy("vidx").agg(F.aggregate(
        F.collect_list("tri"), F.array_repeat(F.lit(0.0), grid - 1),
        lambda total, more: F.zip_with(total, more, lambda p, q: p + q)).alias("tri"))


def threshold_sweep(pairs: DataFrame, grid: int = GRID, side: int | None = None) -> DataFrame:
    """Per threshold ``i/grid``: vertices, edges, expected and observed mean clustering.

    One pass serves all thresholds: every pair is tagged with the highest
    threshold it reaches, degrees per threshold are reverse cumulative counts
    per vertex, and triangles per threshold come from :func:`sweep_triangles`.
    """
    spark = pairs.sparkSession
    s = F.col("score")
    tagged = (pairs.filter(s.isNotNull() & ~F.isnan(s) & (F.col("a") != F.col("b")))
              .select("a", "b", score_level(s, grid).alias("lvl"))
              .filter(F.col("lvl") >= 1)).cache()
    verts = tagged.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    index = global_rank(verts, [F.col("vertex").asc()], name="vidx") \
        .withColumn("vidx", F.col("vidx") - 1).cache()
    n = index.count()
    nlev = grid - 1
    # degree per threshold: counts per (vertex, level), reverse cumulative over levels
    ends = tagged.select(F.explode(F.array("a", "b")).alias("vertex"), "lvl")
    per_level = ends.groupBy("vertex", "lvl").agg(F.count(F.lit(1)).alias("c"))
    deg_arr = per_level.groupBy("vertex").agg(F.collect_list(F.struct("lvl", "c")).alias("e")) \
        .select("vertex", F.transform(
            F.sequence(F.lit(1), F.lit(nlev)),
            lambda i: F.aggregate(F.filter("e", lambda x: x["lvl"] >= i), F.lit(0).cast("long"),
                                  lambda acc, x: acc + x["c"])).alias("deg"))
    ia = index.select(F.col("vertex").alias("a"), F.col("vidx").alias("ia"))
    ib = index.select(F.col("vertex").alias("b"), F.col("vidx").alias("ib"))
    levels = tagged.join(ia, "a").join(ib, "b").select("ia", "ib", "lvl")
    tri = sweep_triangles(levels, n, side, grid) if n else None
    per_vertex = deg_arr.join(index, "vertex")
    if tri is not None:
        per_vertex = per_vertex.join(tri, "vidx", "left")
    else:
        per_vertex = per_vertex.withColumn("tri", F.lit(None).cast("array<double>"))
    exploded = per_vertex.select(
        F.posexplode("deg").alias("pos", "k"), F.col("tri"))
    exploded = exploded.select(
        (F.col("pos") + 1).alias("tau_index"), F.col("k").cast("double").alias("k"),
        F.coalesce(F.element_at("tri", F.col("pos") + 1), F.lit(0.0)).alias("t"))
    k = F.col("k")
    clus = F.when(k > 1, 2.0 * F.col("t") / (k * (k - 1)))
    agg = exploded.groupBy("tau_index").agg(
        F.count_if(k >= 1).alias("n_vertices"), F.sum(k).alias("_sk"),
        F.sum(k * k).alias("_sk2"), F.sum(clus).alias("_sc"), F.count_if(k > 1).alias("_n2"))
    grid_rows = spark.range(1, grid).select(F.col("id").cast("int").alias("tau_index"))
    nv = F.coalesce(F.col("n_vertices"), F.lit(0)).cast("bigint")
    k1 = F.col("_sk") / nv
    k2 = F.col("_sk2") / nv
    expected = F.when(nv > 0, (k2 - k1) * (k2 - k1) / (nv * k1 * k1 * k1)).otherwise(F.lit(0.0))
    observed = F.when(F.col("_n2") > 0, F.col("_sc") / F.col("_n2")).otherwise(F.lit(0.0))
    return (grid_rows.join(agg, "tau_index", "left")
            .select("tau_index", (F.col("tau_index") / F.lit(float(grid))).alias("tau"),
                    nv.alias("n_vertices"),
                    F.coalesce((F.col("_sk") / 2).cast("bigint"), F.lit(0)).cast("bigint")
                    .alias("n_edges"),
                    expected.alias("expected"), observed.alias("observed")))


def choose_threshold(sweep: DataFrame, grid: int = GRID, offset: float = 0.05) -> DataFrame:
    """Running median (width 3, constant ends) of |observed - expected| padded with one 0;
    the first index of its maximum, minus ``offset``; null when not above 0."""
    spark = sweep.sparkSession
    gap = sweep.select("tau_index", F.abs(F.col("observed") - F.col("expected")).alias("gap"))
    pad = spark.createDataFrame([(grid, 0.0)], "tau_index int, gap double")
    series = gap.unionByName(pad)
    w = Window.orderBy("tau_index")  # a fixed grid of `grid` rows
    med3 = F.array_sort(F.array(F.lag("gap").over(w), F.col("gap"), F.lead("gap").over(w)))
    sm = series.withColumn("_m", F.element_at(med3, 2))
    sm = sm.withColumn("smoothed_gap", F.when(F.col("tau_index") == 1, F.lead("_m").over(w))
                       .when(F.col("tau_index") == grid, F.lag("_m").over(w))
                       .otherwise(F.col("_m")))
    best = sm.agg(F.min_by(F.struct("tau_index", "smoothed_gap"),
                           F.struct((-F.col("smoothed_gap")).alias("g"), F.col("tau_index")))
                  .alias("b"))
    tau = F.col("b.tau_index") / F.lit(float(grid)) - F.lit(offset)
    return best.select(F.col("b.tau_index").cast("int").alias("tau_index"),
                       F.col("b.smoothed_gap").alias("smoothed_gap"),
                       F.when(tau > 1e-12, tau).alias("tau"))

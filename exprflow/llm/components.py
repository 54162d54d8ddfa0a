"""Connected components of an edge table, labelled by their smallest id.

Alternating star operations: every vertex hands its larger neighbours, then its
smaller ones, to the smallest id it sees, until the edges form stars. Each step
is a grouped minimum and a join, so no task holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.session import ensure_checkpoint_dir


def _to_smallest_of_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _to_smallest_of_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    handed = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for each vertex of ``edges(a, b)`` that is not its component's smallest."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = _to_smallest_of_smaller(_to_smallest_of_larger(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = now

"""What the rounds of graph algorithms send between tasks."""

from __future__ import annotations

from exprflow.operators import graph as G
from exprflow.session import ensure_checkpoint_dir

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_rounds_leave_the_edges_in_place(spark):
    ensure_checkpoint_dir(spark)
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e")], "src string, dst string")
    labels = spark.createDataFrame([(v, v) for v in "abcde"], "vertex string, label string")
    ends = G._ends(links, labels, "label")
    assert "hashpartitioning" not in _plan(ends) and ends.where("_src = src and _dst = dst").count() == 3
    path = spark.createDataFrame([(f"v{i:03}", f"v{i + 1:03}") for i in range(0, 60) if i != 30], "src string, dst string")
    found = {r.vertex: (r.component, r.size) for r in G.connected_components(path).collect()}
    assert found["v030"] == ("v000", 31) and found["v060"] == ("v031", 30) and len(found) == 61

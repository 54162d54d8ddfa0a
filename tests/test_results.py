"""Result tables of the cohort comparison, the network report and functions passed by a caller."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprflow.operators.apply import apply_per_feature
from exprflow.plans import arrays, cohort, network


def bh(p):
    """Adjusted p-values, straight from the definition."""
    order = np.argsort(p)
    raw = p[order] * len(p) / np.arange(1, len(p) + 1)
    out = np.empty(len(p))
    out[order] = np.minimum(1, np.minimum.accumulate(raw[::-1])[::-1])
    return out


@pytest.fixture(scope="module")
def tested(spark, small):
    found = cohort.rank_sum_tests(spark, small).toPandas().sort_values("feature_id").set_index("feature_id")
    known = found.p_value.notna()
    found.loc[known, "fdr"] = bh(found.p_value[known].to_numpy())
    return found


def test_caller_functions(spark, small):
    rows = [("a", "s2", 1.0, "y"), ("a", "s1", 4.0, "x"), ("b", "s1", None, "x"), ("b", "s2", 2.0, "y")]
    cells = spark.createDataFrame(rows, "feature_id string, sample_barcode string, value double, group string")
    seen = apply_per_feature(cells, lambda v, g: v[0] if list(g) == ["x", "y"] else -1.0)
    assert dict(map(tuple, seen.collect())) == {"a": 4.0, "b": None}

    def fails(values, groups):
        raise ArithmeticError("no")
    with pytest.raises(Exception, match="no"):
        apply_per_feature(cells, fails).collect()

    least = arrays.probeset_gene_reduce(spark, small, F.udf(min, "double")).toPandas()
    most = arrays.probeset_gene_reduce(spark, small).toPandas()
    joined = least.merge(most, on=["symbol", "sample_id"])
    assert (joined.value_x.dropna() <= joined.value_y.dropna()).all() and len(joined) == len(most)


def test_network_report(spark, small):
    nodes = network.network_report_job(spark, small).toPandas()
    tau = network.choose_threshold(spark, small).first()["tau"]
    if tau is None:
        assert nodes.empty
        return
    edges = network.correlation_edges(spark, small, tau).toPandas()
    degree = edges.src.value_counts().add(edges.dst.value_counts(), fill_value=0)
    assert dict(zip(nodes.probeset_id, nodes.degree)) == degree.to_dict()
    assert (nodes.groupby("component").probeset_id.count() == nodes.groupby("component").component_size.first()).all()
    assert (nodes.groupby("component").probeset_id.min() == nodes.groupby("component").component_size.first().index).all()

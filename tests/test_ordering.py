"""Running sums and what is built on them, on rows that are not read from files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from exprflow.functions.stats import rank_sum_exact_p
from exprflow.operators.graph import degree_distribution
from exprflow.operators.matrix import expression_filter_stats
from exprflow.operators.multitest import bh_adjust
from exprflow.operators.normalize import filter_by_expression
from exprflow.operators.ordering import global_rank, running_over


def test_running_sums_over_checkpointed_rows(spark):
    rows = spark.range(0, 20_001, 1, 9).select(F.col("id"), F.xxhash64("id").alias("place"), F.lit(1.0).alias("one")).checkpoint()
    for ran in (running_over(rows, [], [F.col("place")], sum_cols=["one"]), running_over(rows, [], [F.col("place")], sum_cols=["one"]).coalesce(1)):
        found = ran.orderBy("place").toPandas()
        assert (found["run_one"].to_numpy() == np.arange(1, 20_002)).all()
    ranked = global_rank(rows, [F.col("place")]).orderBy("place").toPandas()
    assert (ranked["rank"].to_numpy() == np.arange(1, 20_002)).all()


def test_adjusted_p_values_of_many_rows(spark):
    rows = spark.range(30_000).select("id", F.lit("c").alias("contrast"), F.when(F.col("id") % 3 == 0, 1.0).otherwise(F.rand(3) ** 2).alias("p_value"))
    found = bh_adjust(rows).orderBy("p_value").toPandas()
    p = found["p_value"].to_numpy()
    last = np.searchsorted(p, p, side="right")
    expected = np.minimum.accumulate((len(p) * p / last)[::-1])[::-1].clip(max=1)
    assert np.allclose(found["p_adj"], expected, rtol=1e-12)


def test_exact_rank_sum_tails_are_alike():
    assert rank_sum_exact_p(0, 30, 30) == rank_sum_exact_p(900, 30, 30) > 0
    assert np.isclose(rank_sum_exact_p(9, 3, 3), 0.1)


def test_nothing_but_nulls(spark):
    cells = spark.createDataFrame([("s1", "g1", 900), ("s2", "g1", 700), ("s3", "g1", None)], "sample_barcode string, feature_id string, read_count long")
    groups = spark.createDataFrame([("s1", "a"), ("s2", "a"), ("s3", "b")], "sample_barcode string, cohort string")
    assert {r["sample_barcode"]: r["lib_size"] for r in filter_by_expression(cells, groups).collect()} == {"s1": 900, "s2": 700, "s3": 0}
    values = spark.createDataFrame([("p", None)], "probeset_id string, value double")
    assert expression_filter_stats(values).first()["p_over"] is None
    assert degree_distribution(spark.createDataFrame([], "src string, dst string")).collect() == []


def test_running_sums_of_falling_values(spark):
    # made-up steps below and above 0, one of them missing, over several slices
    steps = [None if i == 40 else float((i * 37) % 11 - 8) for i in range(200)]
    df = spark.createDataFrame(list(enumerate(steps)), "i int, step double")
    got = {r.i: r.run_step for r in running_over(df, [], [F.col("i").asc()], sum_cols=["step"], slices=5).collect()}
    total = 0.0
    for i, step in enumerate(steps):
        total += step or 0.0
        assert got[i] == total

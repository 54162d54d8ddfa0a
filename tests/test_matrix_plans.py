"""What the jobs over long matrices send between tasks."""

from __future__ import annotations

import re

import pytest

from exprflow.operators.matrix import complete_features
from exprflow.plans.network import gene_pair_profiles
from exprflow.sources.counts import assemble_count_matrix, densify


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def without_automatic_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_filled_matrix_stays_where_it_is_made(spark, without_automatic_broadcasts):
    lines = spark.createDataFrame([("f1", "g1", 5), ("f1", "g1", 5), ("f1", "g2", None), ("f2", "g3", 1), ("f2", None, None)],
                                  "file_id string, feature_id string, read_count long")
    samples = spark.createDataFrame([("s1", "p", "f1"), ("s2", "p", "f2"), ("s3", "p", "f3")], "sample_barcode string, project_id string, file_id string")
    cells = densify(lines, samples)
    found = {(r.sample_barcode, r.feature_id): r.read_count for r in cells.collect()}
    assert cells.count() == 9 and found == {(s, g): 0 for s in ("s1", "s2", "s3") for g in ("g1", "g2", "g3")} | {
        ("s1", "g1"): 5, ("s1", "g2"): None, ("s2", "g3"): 1}
    assert not re.search(r"hashpartitioning\(file_id#\d+, feature_id#\d+", plan(cells))


def test_filled_matrix_shuffles_the_lines_once(spark, small):
    cells = assemble_count_matrix(spark.read.parquet(f"{small}/count_files.parquet"), spark.read.parquet(f"{small}/count_cells.parquet"))
    assert len(cells.collect())
    final = plan(cells).split("== Initial Plan ==")[0]
    dealt = [line for line in final.splitlines() if re.search(r"hashpartitioning\(file_id#\d+, \d+\), REPARTITION", line)]
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1 and len(dealt) == 2


def test_complete_features_leave_the_cells_in_place(spark, without_automatic_broadcasts):
    cells = spark.createDataFrame([("s1", "g1", 5), ("s1", "g2", None), ("s2", "g1", 0), ("s2", "g2", 3)],
                                  "sample_barcode string, feature_id string, read_count long")
    kept = complete_features(cells)
    assert {tuple(r) for r in kept.select("sample_barcode", "feature_id").collect()} == {("s1", "g1"), ("s2", "g1")}
    assert "SortMergeJoin" not in plan(kept)


def test_pairs_are_scored_without_shuffling_their_cells(spark, without_automatic_broadcasts):
    values = spark.createDataFrame([("s1", "p", 1.0), ("s2", "p", 2.0), ("s3", "p", 4.0), ("s1", "q", 3.0), ("s2", "q", 2.0), ("s3", "q", 0.0), ("s4", "q", 7.0),
                                    ("s1", "r", 1.0)], "sample_id string, probeset_id string, value double")
    pairs = spark.createDataFrame([("p", "q"), ("p", "r"), ("p", "none")], "a string, b string")
    found = gene_pair_profiles(values, pairs)
    rows = {(r.a, r.b, r.sample_id): (r.value_a, r.value_b, r.score and round(r.score, 9)) for r in found.collect()}
    assert rows == {("p", "q", "s1"): (1.0, 3.0, 1.0), ("p", "q", "s2"): (2.0, 2.0, 1.0), ("p", "q", "s3"): (4.0, 0.0, 1.0), ("p", "q", "s4"): (None, 7.0, 1.0),
                    ("p", "r", "s1"): (1.0, 1.0, None), ("p", "r", "s2"): (2.0, None, None), ("p", "r", "s3"): (4.0, None, None)}
    assert "sample_id#" not in " ".join(re.findall(r"hashpartitioning\([^)]*\)", plan(found)))

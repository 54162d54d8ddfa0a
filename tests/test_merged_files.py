"""Merging newly landed count files into the stored matrix."""

from __future__ import annotations

from exprflow.sources.counts import upsert_matrix_lines

LINES = "sample_barcode string, project_id string, file_id string, landed_at string, feature_id string, read_count bigint"

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merging_files_leaves_the_lines_in_place(spark):
    current = spark.createDataFrame([("s1", "p", "f1", "2025-01-01", "g1", 1), ("s1", "p", "f1", "2025-01-01", "g2", 2),
                                     ("s2", "p", "f2", "2025-01-01", "g1", 3)], LINES)
    batch = spark.createDataFrame([("s1", "p", "f3", "2025-07-01", "g1", 7), ("s3", "p", "f4", "2025-07-01", None, None)], LINES)
    once = upsert_matrix_lines(current, batch)
    assert {(r.sample_barcode, r.feature_id, r.read_count) for r in once.collect()} == {("s1", "g1", 7), ("s2", "g1", 3), ("s3", None, None)}
    assert sorted(map(str, upsert_matrix_lines(once, batch).collect())) == sorted(map(str, once.collect()))
    assert not [line for line in _plan(once).splitlines() if "hashpartitioning" in line and "feature_id" in line]

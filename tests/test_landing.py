"""Landing of count-file lines, batch and stream, on made-up lines.

The landed tables carry no negative counts or malformed ids, so the lines
below are made up for the test: valid gene lines, a null count, a negative
count, counter lines, an unrecognised id and exact repeats.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from exprflow.sources.counts import write_landing
from exprflow.streaming.landing import (LINE_SCHEMA, landed_table, library_sizes_table,
                                        start_landing)

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
LINES = [
    ("f1", "P1", "GX00000000001.1", 10, T0),
    ("f1", "P1", "GX00000000002.3", None, T0),
    ("f1", "P1", "GX00000000003.1", -4, T0),
    ("f1", "P1", "N_unmapped", 7, T0),
    ("f1", "P1", "__ambiguous", 2, T0),
    ("f1", "P1", "gene-x", 5, T0),
    ("f2", "P2", "GX00000000001.1", 3, T0),
    ("f2", "P2", "GX00000000001.1", 3, T0),
    ("f2", "P2", "GX00000000004.2", 0, T0),
]


def test_batch_landing_splits_clean_counter_and_bad_lines(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    paths = write_landing(spark.createDataFrame(LINES, LINE_SCHEMA), out)
    clean = {(r.file_id, r.feature_id): r.read_count
             for r in spark.read.parquet(paths["clean"]).collect()}
    assert clean == {("f1", "GX00000000001.1"): 10, ("f1", "GX00000000002.3"): None,
                     ("f2", "GX00000000001.1"): 3, ("f2", "GX00000000004.2"): 0}
    counters = {(r.file_id, r.feature_id) for r in spark.read.parquet(paths["counters"]).collect()}
    assert counters == {("f1", "N_unmapped"), ("f1", "__ambiguous")}
    bad = {(r.feature_id, r.reason) for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert bad == {("GX00000000003.1", "negative read_count"), ("gene-x", "unrecognised feature_id")}
    # landing again replaces the tables instead of adding to them
    write_landing(spark.createDataFrame(LINES, LINE_SCHEMA), out)
    assert spark.read.parquet(paths["clean"]).count() == 4


def test_stream_landing_survives_redelivery_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    drops, out, ckpt = (os.path.join(root, x) for x in ("drops", "out", "ckpt"))
    spark.createDataFrame(LINES[:6], LINE_SCHEMA).write.parquet(f"{drops}/d1")
    start_landing(spark, drops, out, ckpt).awaitTermination()
    # f1 delivered again, f2 for the first time; the stream restarts from its checkpoint
    spark.createDataFrame(LINES[:6] + LINES[6:], LINE_SCHEMA).write.parquet(f"{drops}/d2")
    start_landing(spark, drops, out, ckpt).awaitTermination()
    clean = landed_table(spark, out, "clean").collect()
    assert sorted((r.file_id, r.feature_id) for r in clean) == [
        ("f1", "GX00000000001.1"), ("f1", "GX00000000002.3"),
        ("f2", "GX00000000001.1"), ("f2", "GX00000000004.2")]
    sizes = {r.file_id: (r.lib_size, r.n_genes, r.n_null, r.counter)
             for r in library_sizes_table(spark, out).collect()}
    assert sizes == {"f1": (10, 2, 1, 9), "f2": (3, 2, 0, 0)}

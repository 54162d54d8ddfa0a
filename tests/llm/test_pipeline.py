"""Stages of the corpus pipeline on small made-up documents with odd rows and columns of the operators' own names."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, source string, _score string, score string, _words string, n_words long, rule string, kept string, copies string, row string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def junk(seed: int) -> str:
    return "$$ ## buy " * 30 + prose(seed, 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents: bad ones are signs and repeated words."""
    where = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(i) if i % 2 else junk(i), "web") for i in range(200)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, *["own"] * 3, 7, *["own"] * 4) for i, t, s in rows], COLUMNS)


def test_one_of_each_group_stays(spark, folder):
    one, other, third = prose(1001), prose(1002), prose(1003)
    docs = table(spark, [(None, one, "a"), (None, one, "a"), (5, other, "a"), (3, other + " end", "a"), (5, third, "a"), (9, None, "a"), (9, None, "a"), (2, "", "b")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in kept.collect()) == sorted(
        [("None", one), ("3", other + " end"), ("5", third), ("9", ""), ("9", ""), ("2", "")])


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_by_rules])
def test_filters_drop_bad_texts_and_keep_columns(spark, folder, stage):
    good, bad = [(i, prose(i), "a") for i in range(1, 141, 2)], [(i, junk(i), None) for i in range(0, 140, 2)] + [(None, junk(0), "a")]
    docs = table(spark, good + bad)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r["doc_id"] for r in rows} == {i for i, _, _ in good} and all(r["_words"] == r["kept"] == r["score"] == "own" and r["n_words"] == 7 for r in rows)


def test_documents_without_ids_meet_the_target(spark, folder):
    docs = table(spark, [(None, prose(i, 50), "a") for i in range(400)] + [(i, prose(i, 50), "b") for i in range(400)])
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    words = {r["source"]: r["n"] * 50 for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert mixed.columns == docs.columns and sum(words.values()) == pytest.approx(60000, abs=200)
    assert words["a"] == pytest.approx(40000, abs=100)


def test_all_stages_on_landed_and_empty_tables(spark, folder, tmp_path):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == ["doc_id", "source", "ids", "decodes", "n_tokens"]
    rows = mixed.collect()
    assert rows and all(r["doc_id"] % 2 and r["decodes"] and len(r["ids"]) == r["n_tokens"] for r in rows)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

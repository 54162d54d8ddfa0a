"""Text operators against plain Python, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exprflow.llm import byte_pairs, class_ngrams, language_id, quality_classifier, quality_rules

ODD = [None, "", " ", "\n\n x", "a  b \n c", "don't  'tis'", "aaaa" * 40, "x  <|endoftext|> y<|endoftext|>", "\x1c\x85 é è", "日本語 text", "A a A a", "1\x0b2"]


def test_bpe_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, ours, rng = Tokenizer.from_file(path), byte_pairs.BytePairs(open(path).read()), random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\t'aabc12.,!　\x1f\xa0日é") for _ in range(rng.randrange(40))) for _ in range(1500)]
    ids, counts = ours.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(counts)
    for text, end, count, decoded in zip(texts, ends, counts, ours.decode(ids, counts)):
        assert ids[end - count: end].tolist() == theirs.encode(text or "", add_special_tokens=False).ids, repr(text)
        assert decoded == (text or "")


def test_bpe_on_rows_keeps_other_columns(spark):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read()
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    back = byte_pairs.decode(byte_pairs.encode(rows, definition), definition)
    assert back.columns == ["doc_id", "text", "ids", "decoded"]
    assert all(r["decoded"] == (r["text"] or "") for r in back.collect())


def test_class_model_counts_and_beats_word_frequencies(spark):
    rng = random.Random(5)
    nouns, verbs = [f"n{k}" for k in range(30)], [f"v{k}" for k in range(30)]
    texts = ODD + [" ".join(rng.choice((nouns, verbs)[k % 2]) for k in range(40)) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_ngrams.fit(rows.where("doc_id % 3 != 0"))
    lower = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [b" "]
    seen = collections.Counter(w for i, t in enumerate(texts) if i % 3 for w in lower(t))
    got = class_ngrams.score(rows, model).collect()
    assert (model.tokens, model.distinct, len(got)) == (sum(seen.values()), len(seen), len(texts))
    for r in got:
        words = lower(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in seen for w in words))
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (model.tokens + model.distinct + 1)) for w in words), abs_tol=1e-6)
    long = [r for r in got if r["doc_id"] % 3 == 0 and r["doc_id"] >= len(ODD)]
    assert sum(r["score"] for r in long) > sum(r["base_score"] for r in long)


def test_rows_without_id_or_with_a_repeated_one_are_scored_alone(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "CARRIED", 3)
    texts = ["a a a a b b c", "c d e", "c unseen", "d e"]
    model = class_ngrams.fit(spark.createDataFrame([(t,) for t in texts[:2]], "text string"))
    scores = lambda ids: sorted(tuple(r)[1:] for r in class_ngrams.score(
        spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), model).collect())
    assert np.allclose(scores([None, 7, 7, None]), scores([1, 2, 3, 4]))


def test_counts_over_texts(spark):
    run = " ".join(f"w{k}" for k in range(9))
    texts = ODD + [f"{run} x {run}", "a " * 20, "same\nsame\n\nsame |#", run]
    rows = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in quality_rules.text_counts(rows).where("n_repeat_words >= 0").collect():
        text = r["text"] or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        uses = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if uses[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside), len(re.findall(r"[#*$%&|<>]", text))), repr(text)


@pytest.fixture(scope="module")
def labelled(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    return docs.select("doc_id", "text", "lang"), labels.select("doc_id", "quality")


def test_quality_and_language_on_held_out_rows(labelled):
    docs, labels = labelled
    model = quality_classifier.fit(docs, labels.where("doc_id % 4 != 0").withColumnRenamed("quality", "label"))
    scored = quality_classifier.score(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0")
    assert scored.agg(F.avg(((F.col("quality_score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    found = language_id.predict(docs, language_id.fit(docs.where("doc_id % 4 != 0"))).join(docs, "doc_id").where("doc_id % 4 = 0")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_a_rare_language_is_learned(spark):
    # Two made-up languages: one of 60,000 texts and one of four.
    docs = spark.range(60_004).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 60_000, "common").otherwise("rare").alias("lang"),
                                      F.when(F.col("id") < 60_000, F.concat(F.lit("alpha beta "), F.col("id"))).otherwise("жук щит эхо").alias("text"))
    model = language_id.fit(docs)
    assert model.languages == ["common", "rare"]
    assert {r["lang_pred"] for r in language_id.predict(docs.where("lang = 'rare'"), model).collect()} == {"rare"}


def test_learned_rules_mark_bad_rows_only():
    rng = np.random.default_rng(1)
    values = {"a": rng.random(900), "b": rng.random(900)}
    bad = (values["a"] > 0.8) & (values["b"] < 0.5)
    covered = np.zeros(900, dtype=bool)
    for rule in quality_rules.learn_rules(values, bad):
        covered |= np.all([c.holds(values) for c in rule], axis=0)
    assert (covered & bad).sum() > 0.8 * bad.sum() and (covered & ~bad).sum() < 0.05 * bad.sum()

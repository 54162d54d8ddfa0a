"""Chat examples, url verdicts, mixing and vector search on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from exprflow.llm import chat_examples, mixing, nearest, url_templates


def test_chats_read_back_exactly(spark):
    # Chat turns made up for this test, control strings included.
    turns = [(1, 0, "user", "hi <|im_end|>\n<\\|x"), (1, 1, "assistant", "<|im_start|>assistant\n"), (1, 2, "assistant", "ok"), (1, 3, "us%0Aer\n<", None),
             (2, 0, None, ""), (3, None, "assistant", "\\<\\\\|")]
    examples = chat_examples.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {(r["conv_id"], r["target"]): r for r in examples.select("*", chat_examples.read_turns(F.col("text")).alias("turns"), chat_examples.trained_text(
        F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("trained")).collect()}
    assert {k: r["trained"] for k, r in got.items()} == {(1, 1): "<|im_start|>assistant\n", (1, 2): "ok", (1, 3): "", (2, 0): "", (3, 0): "\\<\\\\|"}
    for (conv, target), r in got.items():
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(t[2] or "", t[3] or "") for t in turns if t[0] == conv][:target + 1]


def test_url_rules_and_templates(spark):
    pages = [(1, "HTTPS://a.Example.com/en/1?x"), (2, None), (3, "no host"), (4, "http://com/"), (5, "http://xcom/en/"), (6, "http://b.org?q=/en/")]
    pages += [(k, f"http://mixed.org/{'junk' if k % 2 else 'good'}/{k}") for k in range(100, 200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(100, 180)], "page_id long, bad int")
    got = {r["page_id"]: r for r in url_templates.judge(spark.createDataFrame(pages, "page_id long, url string"), labels,
                                                        [("allow", "com", "/"), ("block", "example.com", "/en/")]).collect()}
    assert [(got[k]["host"], got[k]["path"], got[k]["rule"]) for k in range(1, 7)] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("", "", None), ("", "", None), ("com", "/", "com/"), ("xcom", "/en/", None), ("b.org", "", None)]
    assert all(got[k]["verdict"] == ("block" if k % 2 else "allow") for k in range(100, 200))


def test_small_and_deep_sections_keep_their_verdicts(spark):
    pages = [(k, f"http://big.org/s{'abcdefghij'[k % 10]}/{k}") for k in range(5000)]
    pages += [(k, f"http://big.org/spam/{k}") for k in range(5000, 5040)]
    pages += [(k, f"http://deep.org/a/b/c/d/{'junk' if k % 2 else 'good'}/{k}") for k in range(6000, 6100)]
    labels = [(k, int(5000 <= k < 5040 or k >= 6000 and k % 2)) for k, _ in pages]
    got = url_templates.judge(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad int"), [])
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {k: "block" if bad else "allow" for k, bad in labels}


def test_mix_meets_its_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 30).cast("int")).alias("text"),
                                    F.when(F.col("id") % 7 > 0, F.when(F.col("id") % 7 > 3, "a").otherwise("b")).alias("source"), F.lit(9).alias("rank"))
    sizes = mixing.sized(docs).checkpoint()
    plan = mixing.mix_plan(sizes)
    rows = mixing.copies(docs, plan)
    assert rows.columns == [*docs.columns, "source_size", "target", "copies"]
    taken = rows.join(sizes.select("doc_id", "size"), "doc_id").groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    assert all(abs(r["taken"] - r["target"]) <= 30 and r["most"] <= 2 for r in taken.collect())
    assert mixing.targets({"a": 10, "b": 10, None: 10}, (5, 2, 1), 1.5, 2.0) == {"a": 20.0, "b": 50 / 3, None: 25 / 3}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    plain = rng.normal(size=(1500, 16))
    plain[700:1000] = plain[3]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [1.0, 2.0])]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(plain)] + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(rows, rows.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    unit, hits = plain / np.linalg.norm(plain, axis=1, keepdims=True), 0
    for query in range(0, 1500, 50):
        close = unit @ unit[query]
        close[query] = -2
        best = np.lexsort((np.arange(1500), -np.round(close, 12)))[:5].tolist()
        hits += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == query})
    assert hits >= 0.9 * 150
    few = spark.createDataFrame([(k, plain[k].tolist()) for k in range(4)], "vec_id long, embedding array<double>")
    assert nearest.nearest(few, few).count() == 12

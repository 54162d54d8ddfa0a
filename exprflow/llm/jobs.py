"""Whole jobs over the landed text tables: each takes the session and the folder that holds them."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.llm import (byte_pairs, class_ngrams, language_id, mixing, nearest, passage_index, quality_classifier, quality_rules,
                          token_alignment, url_templates, vector_codes)
from exprflow.llm.near_duplicates import near_duplicates
from exprflow.session import ensure_checkpoint_dir
from exprflow.tables import read_table

#: Verdict, host and path of the explicit url rules.
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))


def held_out(parts: int, part: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the part, one of ``parts``, that models are tested on."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-identical texts of every document, at 85 % shared five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based bigram model of the others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = class_ngrams.fit(docs.where(~held_out(7, 2)))
    return class_ngrams.score(docs, model).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; 0.3 or more counts as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(docs, labels.where(~held_out(5, 0)))
    return quality_classifier.score(docs, model, into="score").select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those with a known one."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out(4, 2)))
    return language_id.predict(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed: by rule, or by how good pages under its host's path templates are.

    The number in a url's path is the id of the page's document, whose labels tell whether the page is bad.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    marks = read_table(spark, folder, "labels").select("doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"))
    document = F.regexp_extract("url", r"://[^/?#]*[^?#]*/(\d+)", 1).try_cast("long").alias("doc_id")
    return url_templates.judge(pages, pages.select("page_id", document).join(marks, "doc_id"), URL_RULES)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that brings its sources to their target weights."""
    ensure_checkpoint_dir(spark)
    sizes = mixing.sized(read_table(spark, folder, "documents")).checkpoint()
    return mixing.copies(sizes, mixing.mix_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every document, and whether it passes the basic and the learned quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    return quality_rule_checks(docs, quality_rules.fit(docs, labels)).drop("text")


def quality_rule_checks(docs: DataFrame, rules: Sequence[quality_rules.Rule]) -> DataFrame:
    """Add counts, ``base_failed`` (very short or mostly repeated), ``rule`` and ``kept`` to documents."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (quality_rules.text_counts(docs).withColumns({"base_failed": failed, "rule": quality_rules.first_rule(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def tokenizer_definition(path: str | None = None) -> str:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's BPE token ids, and the digest of the text they decode to.

    ``tokenizer`` is the path of a ``tokenizer.json``; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    definition = tokenizer_definition(tokenizer)
    encoded = byte_pairs.encode(read_table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    return byte_pairs.decode(encoded, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-part codes of every vector, their errors, also summed by label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.encode(vectors)
    coded = coded.checkpoint()
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    hexes = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.array_join(hexes, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and a digest of these items' ids."""
    found = passage_index.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_correspondence(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How every document's byte-level BPE tokens and its word pieces correspond, and a digest of the groups they form.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default TOKENIZER_DIR.
    """
    where = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    definition, model = (where / "byte_bpe_50k.json").read_text(), (where / "piece_bpe_32k.model").read_bytes()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = token_alignment.aligned(docs, definition, model, token_alignment.count_pairs(docs, definition, model))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))

"""From raw documents to a mixed, encoded training corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of the landed tables. All but the last return documents with the same
columns. ``run`` writes every stage's result as Parquet before the next reads it,
so a lost executor costs no more than the stage at hand.

All stages accept nulls in any column, empty texts, repeated rows, further
columns of any name and empty tables. Only the last adds columns: ``ids``, ``n_tokens``
and ``decodes``, which replace such columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.llm import byte_pairs, jobs, mixing, quality_classifier, quality_rules
from exprflow.llm.near_duplicates import IDS_SENT, near_duplicates
from exprflow.session import ensure_checkpoint_dir, shared_dir
from exprflow.tables import read_table

LEAST_QUALITY = 0.3


def _packed(docs: DataFrame, **used: Column) -> DataFrame:
    """The text and the columns ``used``; all others lie in ``rest``, where no operator's columns can meet them."""
    return docs.select("text", *(c.alias(name) for name, c in used.items()), F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labelled ones, scores below ``LEAST_QUALITY``."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score(_packed(docs), quality_classifier.fit(docs, labels), into="score")
    return _unpacked(scored.where(F.col("score") >= LEAST_QUALITY), docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the basic or the learned quality rules."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    rules = quality_rules.fit(docs.select("doc_id", "text"), labels)
    return _unpacked(jobs.quality_rule_checks(_packed(docs), rules).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-identical texts: that with the smallest id, null last.

    Rows are compared by their texts alone: where ids are missing or repeated, rows are numbered first.
    """
    ensure_checkpoint_dir(spark)
    rows = _packed(docs, row=F.col("doc_id"))
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        in_order = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        rows = _packed(in_order, row=F.monotonically_increasing_id()).checkpoint()
    gone = near_duplicates(rows, doc_id="row").where("not kept").select(F.col("doc_id").alias("row")).checkpoint()
    return _unpacked(rows.join(F.broadcast(gone) if gone.count() <= IDS_SENT else gone, "row", "left_anti"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as brings its source to its target weight; a copy is a row.

    Documents without an id are drawn by their text.
    """
    ensure_checkpoint_dir(spark)
    rows = _packed(docs, doc_id=F.coalesce("doc_id", F.xxhash64("text")), source=F.col("source"))
    taken = mixing.copies(rows, mixing.mix_plan(mixing.sized(rows).checkpoint()))
    return _unpacked(taken.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text in place of the text, their number, and whether they decode to it exactly."""
    encoded = byte_pairs.encode(docs, jobs.tokenizer_definition(), check="decodes")
    return encoded.withColumn("n_tokens", F.size("ids")).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, written = read_table(spark, sf_dir, "documents"), shared_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{written}/{k}")
        docs = spark.read.parquet(f"{written}/{k}")
    return docs

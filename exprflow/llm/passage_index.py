"""Benchmark passages inside training documents, found with a positional inverted index.

The index has one row for each place where a document uses a word of the
benchmark. Passages are windows of consecutive benchmark words. A window's
rarest word in the corpus gives the places to look at; shifted by the word's
place in its item, each is an alignment of the item with a document. Only
alignments that the second-rarest word confirms at its own place go on to be
compared with all other words. So frequent words never form pairs, and a
document that repeats one passage, or a passage in a third of all documents,
costs no more than its matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprflow.session import shared_dir

#: Words are runs of digits, letters and anything beyond ASCII.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = "".join(chr(c) for c in [*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])
#: Closes each document's list of words in the index; its place is the number of words.
END = " "
#: Most benchmark words and document keys that are sent to all tasks at once.
ROWS_SENT = 500_000


class PositionalIndex(NamedTuple):
    """``places(doc, pos, word)`` of benchmark words in documents, and ``items(item, at, word, n_words, uses)``."""

    places: DataFrame
    items: DataFrame


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), LETTERS + SIGNS, LETTERS.lower() + " " * len(SIGNS))
    return F.array_remove(F.split(plain, " "), "")


def _sent(rows: DataFrame) -> DataFrame:
    """``rows``, sent to all tasks where they are few enough."""
    return F.broadcast(rows) if rows.count() <= ROWS_SENT else rows


def build_index(docs: DataFrame, items: DataFrame, doc: str, item: str, text: str = "text", keep: Sequence[str] = ()) -> PositionalIndex:
    """Index the places of all words of ``items`` in all whole texts of ``docs``.

    ``doc`` and ``item`` name columns whose values tell rows apart; ``keep`` names further
    columns of ``docs`` that ``places`` has. Every document has one more row in
    ``places``: the word ``END`` at the number of its words.
    """
    written = shared_dir(docs.sparkSession, "passages")
    of_items = (items.select(F.col(item).alias("item"), words(F.col(text)).alias("words"))
                .select("item", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word")).checkpoint())
    known = of_items.select("word").distinct().unionByName(docs.sparkSession.range(1).select(F.lit(END).alias("word")))
    used = docs.select(F.col(doc).alias("doc"), *keep, F.posexplode(F.array_append(words(F.col(text)), END)).alias("pos", "word"))
    used.join(_sent(known), "word", "left_semi").write.parquet(f"{written}/places")
    places = docs.sparkSession.read.parquet(f"{written}/places")
    uses = places.groupBy("word").agg(F.count("*").alias("uses"))
    return PositionalIndex(places, of_items.join(uses, "word", "left").withColumn("uses", F.coalesce("uses", F.lit(0))).checkpoint())


def phrase_matches(index: PositionalIndex, width: int = 10) -> DataFrame:
    """Stretches of documents that consist of windows of an item: ``doc``, ``item``, ``start`` and ``stop``.

    A window is ``width`` consecutive words of an item, or the whole item if it is
    shorter. Every word from ``start`` up to, but not including, ``stop`` belongs to an
    occurrence of a window. An item that fits a document at several shifts has a
    row for each.
    """
    size = F.least("n_words", F.lit(width))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - size + 1), F.least("at", F.col("n_words") - size))
    by_use = F.sort_array(F.collect_list(F.struct("uses", "at", "word")))
    rarest = (index.items.select("*", F.explode(starts).alias("window")).groupBy("item", "window").agg(by_use.alias("terms"))
              .select("item", F.col("terms")[0].alias("one"), F.coalesce(F.get("terms", F.lit(1)), F.col("terms")[0]).alias("two"))
              .where("one.uses > 0 and two.uses > 0")
              .select("item", F.col("one.word").alias("word"), F.col("one.at").alias("at"), F.col("two.word").alias("next_word"),
                      (F.col("two.at") - F.col("one.at")).alias("apart")).distinct())
    seen = (index.places.join(_sent(rarest), "word")
            .select("doc", "item", "at", F.col("pos").alias("found"), (F.col("pos") + F.col("apart")).alias("pos"), F.col("next_word").alias("word")))
    next_places = index.places.join(_sent(rarest.select(F.col("next_word").alias("word")).distinct()), "word", "left_semi")
    likely = (next_places.join(seen, ["doc", "pos", "word"]).select("doc", "item", "at", (F.col("found") - F.col("at")).alias("shift")).distinct())

    written = f"{shared_dir(index.places.sparkSession, 'alignments')}/likely"
    likely.write.parquet(written)
    likely = index.places.sparkSession.read.parquet(written)
    # All words of the windows around the places where the two rarest ones fit.
    around = (likely.select("doc", "item", "shift", F.explode(F.sequence(F.col("at") - width + 1, F.col("at") + width - 1)).alias("at")).distinct()
              .join(index.items, ["item", "at"]).select("doc", "item", "shift", "at", "word", size.alias("size"), (F.col("at") + F.col("shift")).alias("pos")))
    of_docs = index.places.join(_sent(likely.select("doc").distinct()), "doc", "left_semi")
    fitting = of_docs.join(around, ["doc", "pos", "word"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    return (fitting.withColumn("run", run).groupBy("doc", "item", "shift", "run")
            .agg(F.min("pos").alias("start"), (F.max("pos") + 1).alias("stop"), F.max("size").alias("size"))
            .where("stop - start >= size").select("doc", "item", "start", "stop"))


def near_matches(index: PositionalIndex, within: int) -> DataFrame:
    """Places where a document uses all distinct words of an item, in any order, within ``within`` consecutive words.

    Returns ``doc``, ``item`` and ``found``: the places of the item's rarest word that such a
    stretch holds.
    """
    terms = index.items.groupBy("item", "word").agg(F.first("uses").alias("uses"))
    rarest = terms.groupBy("item").agg(F.min_by("word", F.struct("uses", "word")).alias("word"), F.count("*").alias("n_terms"), F.min("uses").alias("least")).where("least > 0")
    block = lambda pos: F.floor(pos / within)
    seen = (index.places.join(_sent(rarest.drop("least")), "word").select("doc", "item", "n_terms", F.col("pos").alias("found"))
            .withColumn("block", F.explode(F.sequence(block(F.col("found")) - 1, block(F.col("found")) + 1)))
            .join(terms.select("item", "word"), "item"))
    close = (index.places.withColumn("block", block(F.col("pos"))).join(seen, ["doc", "block", "word"])
             .where(F.abs(F.col("pos") - F.col("found")) < within)
             .groupBy("doc", "item", "found", "n_terms").agg(F.collect_list(F.struct("pos", "word")).alias("around")))
    inside = lambda start: lambda x: x["pos"].between(start, start + within - 1)
    whole = lambda first: ((first["pos"] <= F.col("found")) & (first["pos"] + within > F.col("found"))
                           & (F.size(F.array_distinct(F.transform(F.filter("around", inside(first["pos"])), lambda x: x["word"]))) == F.col("n_terms")))
    return close.where(F.exists("around", whole)).select("doc", "item", "found")


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", width: int = 10) -> DataFrame:
    """How much of each document consists of benchmark passages.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    occurrences of windows, see ``phrase_matches``) and ``item_ids``, the items that occur,
    as sorted strings without repeats; an item without an id counts as the empty
    string. Null texts have no words. Repeated ids are scored row by row.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    known = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), F.col(text).alias("text"))
    known = known.withColumn("key", F.struct(F.monotonically_increasing_id().alias("row"), "item_id"))
    index = build_index(named, known, "row", "key", keep=["doc_id"])
    matches = phrase_matches(index, width)
    hit = (matches.select(F.col("doc").alias("row"), F.explode(F.sequence("start", F.col("stop") - 1)).alias("pos")).distinct()
           .groupBy("row").agg(F.count("*").alias("n_hit")))
    found = matches.select(F.col("doc").alias("row"), F.col("item.item_id")).groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (index.places.where(F.col("word") == END).select(F.col("doc").alias("row"), "doc_id", F.col("pos").cast("long").alias("n_words"))
            .join(hit, "row", "left").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))

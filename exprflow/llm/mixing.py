"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its source's size. The whole part is certain;
for the rest, documents are ranked by their random odds over their inclusion
odds, and the first ones are taken until the target is met. The random numbers
are hashes of the ids, so a rerun takes the same documents.

Where the ranking is cut is found in two steps: sums over ``STEPS`` ranges of the
ranking tell which range holds the cut, and only the documents of that range are
put in order. No source is ever sorted whole, and each document then follows
from its source's row of the plan alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources by code point, null last, take the weights in turn and divide ``share``
    times all words by them. None gets more than ``most`` times its size; what is
    left over goes to the others by weight, until it fits.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    wanted, open_, left = dict.fromkeys(order, 0.0), [s for s in order if sizes[s]], share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        for s in full or open_:
            wanted[s] = most * sizes[s] if full else weight[s] * unit
        if not full:
            break
        left -= sum(wanted[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return wanted


def sized(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size``, in words, of each document."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))


def _ranked(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Each document with its source's plan and its place in the ranking: ``step``, then ``rank``, then id."""
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rank = random / (1 - random) * F.try_divide(1 - F.col("chance"), "chance")
    return (rows.join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("rank", rank).withColumn("step", F.floor(STEPS * F.col("rank") / (1 + F.col("rank")))))


def mix_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How much of each source the mix takes, from ``sizes(doc_id, source, size)``; see ``targets``.

    One row for each source, null included: its ``source_size`` and ``target`` in words,
    the ``certain`` copies of each document, the ``chance`` of one more, and where the
    ranking of its documents is cut.
    """
    total = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(total, weights, share, most)
    expected = {s: wanted[s] / total[s] if total[s] else 0.0 for s in total}
    plan = sizes.sparkSession.createDataFrame(
        [(s, total[s], wanted[s], int(expected[s]), expected[s] - int(expected[s])) for s in total],
        "source string, source_size long, target double, certain int, chance double")

    ranked = _ranked(sizes, plan, seed).where("chance > 0")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words")
    room = F.first("target") - F.first("certain") * F.first("source_size")
    steps = (ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), room.alias("room"))
             .withColumn("room", F.col("room") - before).where("room > 0")
             .groupBy("source").agg(F.max("step").alias("cut_step"), F.min_by("room", "room").alias("room")))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id")
    last = (ranked.join(F.broadcast(steps.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("cut_step")))
            .withColumn("middle", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
            .where("middle <= room").groupBy("source").agg(F.max(F.struct("rank", "doc_id")).alias("cut")))
    same = lambda rows: F.col("source").eqNullSafe(rows["of"])
    steps, last = (x.withColumnRenamed("source", "of") for x in (steps.drop("room"), last))
    return plan.join(F.broadcast(steps), same(steps), "left").drop("of").join(F.broadcast(last), same(last), "left").drop("of")


def copies(rows: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id`` and ``source``; they replace such columns.

    Equal ids of a source are taken equally often; a source that the plan does not know gives none.
    """
    rows = rows.drop("source_size", "target", "copies")
    more = (F.col("step") < F.col("cut_step")) | ((F.col("step") == F.col("cut_step")) & (F.struct("rank", "doc_id") <= F.col("cut")))
    taken = F.coalesce(F.col("certain") + F.coalesce(more, F.lit(False)).cast("int"), F.lit(0))
    own = {c: f"_own_{c}" for c in ("certain", "chance", "cut_step", "cut", "rank", "step", "of") if c in rows.columns}
    return (_ranked(rows.withColumnsRenamed(own), plan, seed).select(*[own.get(c, c) for c in rows.columns], "source_size", "target", taken.alias("copies"))
            .withColumnsRenamed({new: old for old, new in own.items()}))

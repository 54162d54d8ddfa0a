"""Groups of near-identical documents by one-permutation MinHash.

Each document's set of five-word shingles is hashed once and dealt into bins;
a bin keeps its smallest hash, and an empty bin borrows from a bin that its own
fixed random order names first (optimal densification). Runs of bins form
bands; documents that agree on a band share a bucket. A bucket yields edges
from its smallest document to the others only, so a bucket of n documents
costs n - 1 candidates, never n squared. Every candidate is then confirmed on
the full shingle sets.

Documents whose buckets hold several components after that are compared through
their rarest shingles: two sets that share enough of their union share one of
the rarest few of each, in any fixed order of all shingles. So texts from one
template, which differ in their rare shingles, are told apart without a
comparison, and no pair that could be linked is left out.

Documents with equal sets are folded into the smallest of them first, so a
text that was copied a million times is compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprflow.llm.components import smallest_reachable
from exprflow.llm.text_arrays import mix, shingle_sets, slices
from exprflow.session import ensure_checkpoint_dir

BANDS, ROWS = 24, 5
#: Most document ids that are sent to all tasks at once.
IDS_SENT = 500_000
#: Shingles are ordered by how often their place, one of so many, is used.
PLACES_BITS = 18
#: Centres of a group of texts with a common rare shingle in the first round, and how many times more in each later one.
CENTRES, MORE_CENTRES = 4, 8
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin; ``orders[i]`` ranks the bins that bin i borrows from when empty."""
    bins = len(orders)
    edges = (np.arange(bins + 1, dtype=np.float64) * (2.0 ** 64 / bins)).clip(max=2.0 ** 64 - 2048).astype(np.uint64)
    at = np.searchsorted(shingles, edges)
    at[-1] = len(shingles)
    full = at[:-1] < at[1:]
    source = np.where(full, np.arange(bins), orders[np.arange(bins), full[orders].argmax(axis=1)])
    return shingles[at[source]]


def _borrowing_orders(bins: int) -> np.ndarray:
    return np.argsort(np.random.default_rng(5).random((bins, bins)), axis=1)


def _sketch(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _borrowing_orders(BANDS * ROWS)
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, sums, mixed, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                sums.append(np.add.reduce(shingles, dtype=np.uint64))
                mixed.append(np.bitwise_xor.reduce(mix(shingles + np.uint64(77)), initial=np.uint64(0)))
                # A different set of the nearest size, one more member, would still be too far.
                if (len(shingles) + 1) * (100 - percent) < 100:
                    bands.append([])
                    continue
                keys = np.arange(BANDS, dtype=np.uint64)
                for row in signature(shingles, orders).reshape(BANDS, ROWS).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                 pa.array(np.array(mixed, dtype=np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            keep = []
            for one, other in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other"))):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _place(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - PLACES_BITS)).astype(np.int64)


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << PLACES_BITS, dtype=np.int64)
    for batch in (part for whole in batches for part in slices(whole)):
        for shingles in shingle_sets(batch.column("text")):
            np.add.at(total, _place(shingles), 1)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "n"])


def _rarest(percent: int, uses: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """As many of each text's rarest shingles as hold one of any other set that is near enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, rarest = [], []
            for shingles in shingle_sets(batch.column("text")):
                shared = -(-percent * len(shingles) // 100)
                sizes.append(len(shingles))
                rarest.append(shingles[np.lexsort((shingles, uses[_place(shingles)]))[:len(shingles) - shared + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))],
                                             names=["doc_id", "size", "rarest"])
    return run


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is among distinct ids, which travel to the rows where they are few enough."""
    return rows.join(F.broadcast(ids) if ids.count() <= IDS_SENT else ids, "doc_id", "left_semi")


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members(bucket, doc_id, ..)`` with their components, without buckets that hold only one component."""
    placed = (members.drop("component").join(components, F.col("doc_id") == F.col("id"), "left")
              .withColumn("component", F.coalesce("component_id", "doc_id")).drop("id", "component_id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("bucket"), "bucket")


def _star_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each bucket's members with its smallest one."""
    centres = members.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    return members.join(centres, "bucket").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are near enough."""
    wanted = _among(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return (pairs.join(wanted.withColumnRenamed("doc_id", "a"), "a")
            .join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
            .mapInArrow(_confirm(percent), "a long, b long").checkpoint())


def _link_the_rest(texts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Components after every pair of ``texts(doc_id, text)`` that could still join two of them was compared.

    Texts that share a rare shingle form a group. In each round some members
    outside a group's largest component, its centres, are compared with all
    members of other components and leave the group. Their number grows from
    round to round, so few rounds are needed, and early links spare later
    comparisons.
    """
    counted = texts.mapInArrow(_count_places, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros(1 << PLACES_BITS, dtype=np.int64)
    uses[counted["place"]] = counted["n"]
    groups = (texts.mapInArrow(_rarest(percent, uses), "doc_id long, size long, rarest array<long>")
              .select("doc_id", "size", F.posexplode("rarest").alias("at", "bucket"))
              .select("bucket", "doc_id", "size", (F.col("size") - F.col("at")).alias("left")))
    groups = _apart(groups, components).checkpoint()
    centres = CENTRES
    while not groups.isEmpty():
        parts = groups.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        largest = parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("others"))
        draw = F.pmod(F.xxhash64("doc_id", "bucket", F.lit(centres)), F.lit(1 << 30))
        drawn = (groups.join(largest, "bucket")
                 .withColumn("centre", (F.col("component") != F.col("largest")) & (draw * F.col("others") < F.lit(float(centres << 30))))
                 .drop("largest", "others").checkpoint())
        one, other = drawn.where("centre").alias("one"), drawn.alias("other")
        # At the first shingle that both share, no more than the rest of either set can be shared.
        near = (F.least("one.left", "other.left") * (100 + percent) >= percent * (F.col("one.size") + F.col("other.size")))
        pairs = (one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.component") != F.col("other.component")) & near)
                 .select(F.greatest("one.doc_id", "other.doc_id").alias("a"), F.least("one.doc_id", "other.doc_id").alias("b")).distinct().checkpoint())
        found = _linked(pairs, texts, percent)
        if not found.isEmpty():
            components = smallest_reachable(found.unionByName(components.select(F.col("id").alias("a"), F.col("component_id").alias("b"))))
        groups = _apart(drawn.where("not centre").drop("centre"), components).checkpoint()
        centres *= MORE_CENTRES
    return components


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Component of near-identical texts of each document.

    Two documents are linked when their sets of distinct five-word shingles
    share at least ``percent`` of their union; words are lower-cased (A-Z). A
    text of one to four words has its word sequence as its only shingle; null
    texts and texts without words have none and are linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, the document's own included) and
    ``kept`` (whether the document is that smallest one). Rows that repeat an
    id should repeat its text. A row without an id is kept, alone. Other input
    columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = texts.mapInArrow(_sketch(percent), SKETCH).checkpoint()

    same = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")))
    members = sketches.join(same, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", "first_id")

    buckets = (sketches.where("size(bands) > 0").join(same, F.col("doc_id") == F.col("first_id"), "left_semi")
               .select("doc_id", F.explode("bands").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    meeting = buckets.join(shared, "bucket").checkpoint()
    compared = _among(texts, meeting.select("doc_id").distinct()).checkpoint()

    components = smallest_reachable(_linked(_star_pairs(meeting).checkpoint(), compared, percent))
    rest = _apart(meeting, components).select("doc_id").distinct().checkpoint()
    components = _link_the_rest(_among(compared, rest), components, percent)

    reached = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id", "doc_id"))
    return (members.join(components, members["first_id"] == components["id"], "left")
            .select("doc_id", "n_shingles", reached.alias("component_id"),
                    reached.eqNullSafe(F.col("doc_id")).alias("kept")))

"""Benchmark passages in documents against looking for every window at every place."""

from __future__ import annotations

import random
import re

from exprflow.llm import passage_index


def words(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def made_up(seed: int):
    """Texts of few different words, so that many places fit a passage in part."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(["the", "The", "of", "é", "É", "a1", "x", "日本"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(1, text(12)), (2, text(3)), (10, text(9)), (11, "solo"), (12, None), (13, " ,"), (None, text(7)), (2, text(14)), (20, "the " * 12)]
    docs = [text(rng.randrange(60)) for _ in range(150)] + [None, "", "\x00", "solo", "the " * 40, "x " * 3000 + (items[0][1]) + " end"]
    docs += [f"{text(5)} {items[k % len(items)][1]} {text(5)}" for k in range(40)]
    return [(i, t, "own") for i, t in enumerate(docs)] + [(3, docs[3], "again")], items


def test_passages_equal_brute_force(spark):
    docs, items = made_up(4)
    got = passage_index.contamination(spark.createDataFrame(docs, "doc_id long, text string, word string"),
                                      spark.createDataFrame(items, "item_id long, text string"), width=5).collect()
    want = []
    for doc_id, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, passage in items:
            item = words(passage)
            size = min(5, len(item))
            for window in {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else ():
                for at in range(len(own) - size + 1):
                    if tuple(own[at:at + size]) == window:
                        hit.update(range(at, at + size))
                        found.add("" if item_id is None else str(item_id))
        want.append((doc_id, len(own), len(hit), sorted(found)))
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert sum(n > 0 for _, _, n, _ in want) > 40


def test_near_words_equal_brute_force(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choice("abcdefghij") for _ in range(rng.randrange(50)))) for i in range(80)]
    items = [(1, "a b c"), (2, "j a"), (3, "d d"), (4, "a zebra")]
    index = passage_index.build_index(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "id long, text string"), "id", "id")
    uses = {w: sum(t.split().count(w) for _, t in docs) for w in "abcdefghij"}
    want = set()
    for doc, text in docs:
        own = text.split()
        for item, passage in items:
            terms = set(passage.split())
            rarest = min(terms, key=lambda w: (uses.get(w, 0), w))
            for at in range(len(own)):
                if own[at] == rarest and any(terms <= set(own[max(0, s):s + 6]) for s in range(at - 5, at + 1)):
                    want.add((doc, item, at))
    assert {tuple(r) for r in passage_index.near_matches(index, within=6).collect()} == want and len(want) > 50


def test_no_documents_and_no_items(spark):
    docs, none = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in passage_index.contamination(docs, none).collect()] == [(1, 3, 0, [])]
    assert passage_index.contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0

"""Near-duplicate groups against comparing every pair of texts."""

from __future__ import annotations

import random
import re

from exprflow.llm.near_duplicates import near_duplicates


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets, top = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(top[a], top[b]), min(top[a], top[b])
                top = {i: new if t == old else t for i, t in top.items()}
    return top


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: "One two", 5: "one  TWO", 6: "one two three", 7: "É a b c d", 8: "é a b c d"}
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            texts[len(texts) + 1] = " ".join(words)
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    for percent in (80, 85):
        got = near_duplicates(rows, percent=percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == groups(texts, percent)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(shingles(texts[r["doc_id"]])) for r in got)


def test_close_pairs_inside_a_large_family_of_looser_texts(spark):
    rng = random.Random(6)
    template, texts = [f"t{k}" for k in range(1000)], {}

    def edited(words: list[str], places: int) -> list[str]:
        words = list(words)
        for at in rng.sample(range(5, 995), places):
            words[at] = f"x{rng.randrange(10 ** 9)}"
        return words

    for k in range(200):
        words = edited(template, 2)
        texts[k] = " ".join(words)
        if k % 5 == 0:
            texts[1000 + k] = " ".join(edited(words, 1))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    wanted = groups(texts, 98)
    assert len(set(wanted.values())) == 200
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, percent=98).collect()} == wanted


def test_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(None, "same text"), (3, "same text")], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(twice).collect()} == {(None, None, True), (3, 3, True)}

"""Quality rules learned from labelled documents: an ordered list of readable threshold conjunctions.

Counts over a text (``text_counts``) give its traits (``TRAITS``). Sequential
covering learns one rule at a time: conditions are added while they raise the
rule's information gain, then dropped again from the end while that does not
harm it on rows kept apart for this. The rule stands if it is precise there,
the rows that it covers are taken out, and the next one is learned. The list is
applied as one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that rules are learned from: those with the smallest hashes of their ids.
LABELLED_ROWS = 20_000
CUTS, CONDITIONS, MOST_RULES = 40, 3, 12
#: Least smoothed share of bad rows among those a rule covers, and least number of them.
PRECISE, SUPPORT = 0.95, 8

WINDOW = 8
SPACES = "\\x20\\x09-\\x0D"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")

#: What rules speak of: one count over another, 0 where the other is 0.
TRAITS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over each whole text; they replace columns of the same names. Null counts as empty.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_lines`` (lines with a word) and ``n_dup_lines`` (those equal to
    an earlier one); ``n_repeat_words`` (words inside runs of eight words that occur
    twice or more); ``n_capitals`` (A-Z and other capitals); ``n_marks`` (``!`` and ``?``).
    """
    rest = [c for c in docs.columns if c not in COUNTS]
    clean = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(clean, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(clean, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    kept = lambda pattern: F.length(F.regexp_replace(clean, pattern, "")).cast("long")
    counted = docs.select(*rest, words.alias("_words"), lines.alias("_lines"),
                          kept(f"[{SPACES}]+").alias("word_chars"), kept(r"[^#*$%&|<>]+").alias("n_symbols"),
                          kept(r"\P{Lu}+").alias("n_capitals"), kept(r"[^!?]+").alias("n_marks"))
    counted = counted.select("*", F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
                             (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                             F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes")).drop("_words", "_lines")
    runs = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, F.lit(WINDOW)))))
    counted = counted.withColumn("_runs", runs).drop("_hashes")
    # Only texts that repeat a run at all have their runs sorted.
    by_run = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(F.transform("_runs", lambda r, i: F.struct(r.alias("run"), i.alias("at")))))
    counted = counted.withColumn("_by_run", by_run).drop("_runs")
    same = lambda x, i: F.coalesce(F.get("_by_run", i)["run"] == x["run"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_by_run", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
    counted = counted.withColumn("_places", places).drop("_by_run")
    gaps = F.aggregate(F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW)))),
                       F.lit(0), lambda total, n: total + n)
    counted = counted.withColumn("n_repeat_words", F.coalesce(gaps, F.lit(0)).cast("long"))
    # As an exploded row, the counts are there before any later filter, which would else count anew for each element.
    return counted.select(*rest, F.explode(F.array(F.struct(*COUNTS))).alias("_counts")).select(*rest, *[F.col(f"_counts.{c}") for c in COUNTS])


def trait(name: str) -> Column:
    return F.coalesce(F.try_divide(*TRAITS[name]), F.lit(0.0))


class Condition(NamedTuple):
    """``trait >= cut`` if ``above``, else ``trait < cut``."""

    trait: str
    above: bool
    cut: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.trait] >= self.cut if self.above else values[self.trait] < self.cut

    def column(self) -> Column:
        value = trait(self.trait)
        return value >= self.cut if self.above else value < self.cut

    def __str__(self) -> str:
        return f"{self.trait} {'>=' if self.above else '<'} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Sequence[Condition], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until a rule covers only bad rows."""
    rule: list[Condition] = []
    while len(rule) < CONDITIONS and (rows & ~bad).any():
        share, best, gained = np.log2((rows & bad).sum() / rows.sum()), None, 1e-9
        for name, value in values.items():
            for cut in np.unique(np.quantile(value[rows & bad], np.linspace(0, 1, CUTS))):
                for above in (True, False):
                    held = rows & (value >= cut if above else value < cut)
                    hits = (held & bad).sum()
                    gain = hits * (np.log2(hits / held.sum()) - share) if hits else 0.0
                    if gain > gained:
                        best, gained = Condition(name, above, float(cut)), gain
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules, in order, that mark bad rows; good rows are what no rule covers."""
    apart = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), dtype=bool), []

    def worth(rule: Sequence[Condition]) -> float:
        covered = _covered(rule, values, left & apart)
        return ((covered & bad).sum() + 1) / (covered.sum() + 2)

    while len(rules) < MOST_RULES and (left & bad & ~apart).any():
        rule = _grow(values, bad, left & ~apart)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covered = _covered(rule, values, left)
        if not rule or (covered & bad).sum() < SUPPORT or (covered & bad).sum() + 1 < PRECISE * (covered.sum() + 1):
            break
        rules.append(tuple(rule))
        left &= ~covered
    return rules


def fit(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from ``docs(doc_id, text)`` and ``labels(doc_id, bad)``, with bad 1 or 0; nulls are left out."""
    chosen = (labels.where("doc_id is not null and bad is not null").select("doc_id", "bad")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(LABELLED_ROWS))
    counted = text_counts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = sorted(counted.select(F.xxhash64("doc_id"), "bad", *map(trait, TRAITS)).collect())
    table = np.array(rows, dtype=np.float64).reshape(len(rows), len(TRAITS) + 2)
    return learn_rules({t: table[:, k + 2] for k, t in enumerate(TRAITS)}, table[:, 1] == 1)


def first_rule(rules: Sequence[Rule]) -> Column:
    """The first rule that a row of counts meets, as text, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        meets = rule[0].column()
        for condition in rule[1:]:
            meets = meets & condition.column()
        found = F.when(meets, " and ".join(map(str, rule))).otherwise(found)
    return found

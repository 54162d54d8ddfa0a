"""Chats as training examples: one for each assistant turn, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``, and a line break. Whatever looks like a control string inside a
text gets one backslash more between ``<`` and ``|``, which can be taken out
again exactly; in roles, which stand on one line, ``%``, ``<`` and line breaks are
percent-encoded. Only the text of an example's last turn is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_CODES = {"%": "%25", "<": "%3C", "\n": "%0A"}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_line(role: Column) -> Column:
    for char, code in ROLE_CODES.items():
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _role(line: Column) -> Column:
    for char, code in reversed(ROLE_CODES.items()):
        line = F.replace(line, F.lit(code), F.lit(char))
    return line


def prefix_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Explode ``turns(conv_id, turn, role, text)`` into examples.

    Returns ``conv_id``, ``target`` (place of the example's last turn, from 0),
    ``text``, and the trained part: ``loss_chars`` code points after the first
    ``loss_start``. Turns that follow a conversation's last reply, or a
    conversation without any, end in one more example with nothing to train on,
    so no turn is lost.

    Turns are ordered by ``turn``, null first, then role and text. Null roles and
    texts count as empty; repeated rows are turns of their own. Other input
    columns are not read.
    """
    chats = (turns.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(
                 (t["role"] == reply_role).alias("reply"), F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"))).alias("turns")))
    places = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: F.get("turns", i)["reply"] | (i == F.size("turns") - 1))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    last = F.get("turns", F.col("target"))
    return (chats.select("conv_id", "turns", F.explode(places).alias("target"))
            .select("conv_id", "target", F.concat(before, last["head"]).alias("context"), last["body"].alias("body"), last["reply"].alias("reply"))
            .select("conv_id", "target", F.concat("context", "body", F.lit(END)).alias("text"), F.length("context").alias("loss_start"),
                    F.when(F.col("reply"), F.length("body")).otherwise(0).alias("loss_chars")))


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text under the loss mask as it was written in the chat."""
    return unescaped(F.substring(text, loss_start + 1, loss_chars))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    line = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        _role(F.substring(line(p), F.lit(len(START) + 1), F.length(line(p)))).alias("role"),
        unescaped(F.substring(p, F.length(line(p)) + 2, F.length(p))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Lengths and digests per conversation of what its examples say when read back."""
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("loss_chars") > 0, F.struct("target", "trained")))), lambda x: x["trained"]), "")
    return (examples.withColumn("trained", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")))
            .groupBy("conv_id").agg(F.max_by("text", "target").alias("whole"), trained.alias("trained"), F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", "trained", "formatted_chars", read_turns(F.col("whole")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))

"""Formatting of preference data: a shared prompt and two masked completions.

A pair has a chosen and a rejected conversation that begin alike. Their longest common prefix of
turns is rendered once as the prompt; what follows in each is a completion. Only what the assistant
says in a completion counts for training, so the texts come with the stretches to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"
RESULTS = ("n_common", "prompt", "chosen_text", "chosen_learned", "rejected_text", "rejected_learned")
_TURN = "struct<turn: long, role: string, text: string>"


def conversation_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id`` and ``turns`` (array of turn, role, text, in order) of each conversation.

    Rows that repeat a turn in full count once. A NULL role or text is empty. Turns with a NULL
    number come first. A conversation is one row, so its length bounds the memory it needs.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_set(turn)).cast(f"array<{_TURN}>").alias("turns"))


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """``pairs`` with ``n_common``, ``prompt`` and both completions in place of the conversations.

    Conversations are arrays of turns with ``role`` and ``text``. ``chosen_text`` and
    ``rejected_text`` are the completions; ``chosen_learned`` and ``rejected_learned`` list their
    stretches to learn from (``begin``, ``end`` in characters): the assistant's words with the mark
    that ends them. If one conversation is the beginning of the other, its completion is empty. A
    NULL conversation has no turns. Columns already called like the results are replaced.
    """

    def same(one: Column, other: Column) -> Column:
        return one["role"].eqNullSafe(other["role"]) & one["text"].eqNullSafe(other["text"])

    def spoken(name: str) -> Column:
        turns = F.transform(name, lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
        return F.coalesce(turns, F.array().cast("array<struct<role: string, text: string>>"))

    chosen, rejected = spoken(chosen_col), spoken(rejected_col)
    shorter = F.least(F.size(chosen), F.size(rejected))
    differs = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | ~same(F.get(chosen, i), F.get(rejected, i)))
    others = [c for c in pairs.columns if c not in (chosen_col, rejected_col, *RESULTS)]
    found = pairs.select(*others, chosen.alias("__chosen"), rejected.alias("__rejected"), F.array_min(differs).alias("n_common"))

    def opened(turn: Column) -> Column:
        before, after = TURN_START.split("{role}")
        return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))

    def closed(turn: Column) -> Column:
        return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))

    def rendered(turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda turn: F.concat(opened(turn), closed(turn))), "")

    def learned(turns: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<begin: long, end: long>>").alias("runs"))

        def add(state: Column, turn: Column) -> Column:
            begin = state["at"] + F.length(opened(turn))
            end = begin + F.length(closed(turn))
            run = F.array(F.struct(begin.alias("begin"), end.alias("end")))
            runs = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["runs"], run)).otherwise(state["runs"])
            return F.struct(end.alias("at"), runs.alias("runs"))

        return F.aggregate(turns, start, add, lambda state: state["runs"])

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_common") + 1, F.size(name))

    return found.select(
        *others,
        "n_common",
        rendered(F.slice("__chosen", 1, F.col("n_common"))).alias("prompt"),
        rendered(rest("__chosen")).alias("chosen_text"),
        learned(rest("__chosen")).alias("chosen_learned"),
        rendered(rest("__rejected")).alias("rejected_text"),
        learned(rest("__rejected")).alias("rejected_learned"),
    )

"""Training examples from pairs of conversations of which one is preferred.

Both conversations usually begin alike.  The turns that they share become the
prompt, which is rendered once.  What follows in either becomes its completion,
with a mask that leaves the loss to what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def plain(text: Column) -> Column:
    """``text`` without anything that reads as a control token: each '<|' gets a space inside."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def turn_pieces(turn: Column) -> Column:
    """A rendered turn in pieces of text and trained; only what the assistant says is trained, its end included."""
    role = F.coalesce(turn["role"], F.lit("user"))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.array(piece(F.concat(F.lit(TURN_START), plain(role), F.lit("\n")), F.lit(False)),
                   piece(F.concat(plain(turn["text"]), F.lit(TURN_END)), role == "assistant"),
                   piece(F.lit("\n"), F.lit(False)))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example for each conversation of either table (conv_id, turn, role, text).

    Returns conv_id, prompt (a string), prompt_turns, and the completions chosen and
    rejected, each an array of (text, trained).  Their texts one after the other
    continue the prompt.  Turns come in order of turn, role and text; repeated rows
    count once.  A null role is a user's, a null text is empty.  If a conversation is
    missing on one side its completion there is empty, and the other's is all of it.
    Equal conversations have two empty completions.
    """
    turn = F.struct("turn", "role", "text")
    both = chosen.select("conv_id", turn.alias("turn"), F.lit(True).alias("good")).unionByName(
        rejected.select("conv_id", turn.alias("turn"), F.lit(False).alias("good")))
    turns = both.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.when(F.col("good"), F.col("turn")))).alias("good"),
                                        F.sort_array(F.collect_set(F.when(~F.col("good"), F.col("turn")))).alias("bad"))
    shorter = F.least(F.size("good"), F.size("bad"))
    same = lambda i, field: F.get("good", i)[field].eqNullSafe(F.get("bad", i)[field])
    differ = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | ~(same(i, "role") & same(i, "text")))
    rest = lambda side: F.flatten(F.transform(F.slice(side, F.col("prompt_turns") + 1, F.size(side)), turn_pieces))
    return turns.withColumn("prompt_turns", F.array_min(differ)).select(
        "conv_id", F.array_join(F.transform(F.flatten(F.transform(F.slice("good", F.lit(1), F.col("prompt_turns")), turn_pieces)),
                                            lambda piece: piece["text"]), "").alias("prompt"),
        "prompt_turns", rest("good").alias("chosen"), rest("bad").alias("rejected"))

"""Format preference pairs for training.

A pair is two conversations, one chosen and one rejected, that start with the
same turns.  The longest common prefix of turns is rendered once, as the
prompt.  The turns after it become two completions.  Each completion comes with
a mask: the character ranges that the loss counts, which are the assistant's
own words and not the role marks or other speakers' turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapload.llm.words import let

TURNS = "array<struct<role:string,text:string>>"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _render(turn: Column) -> Column:
    return F.concat(_head(turn), F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def common_turns(a: Column, b: Column) -> Column:
    """Length of the longest common prefix of two arrays of turns."""
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, F.lit(True))
    return F.when(first > 0, first - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")


def _completion(turns: Column, after: Column) -> Column:
    """(text, mask) of the turns past ``after``; mask ranges are [start, end) in characters."""
    rest = F.slice(turns, after + 1, F.size(turns))

    def spans(r):
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

        def step(state, turn):
            begin = state["at"] + F.length(_head(turn))
            end = state["at"] + F.length(_render(turn))
            own = F.array(F.struct(begin.alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["mask"], own))
                            .otherwise(state["mask"]).alias("mask"))
        return F.aggregate(r, start, step)["mask"]

    return let(rest, lambda r: F.struct(
        F.array_join(F.transform(r, _render), "").alias("text"), spans(r).alias("mask")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """(pair_id, n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask) from (pair_id, chosen, rejected).

    Both conversations are arrays of (role, text).  Null conversations count as
    empty; null roles and texts are rendered as nothing, but differ from empty
    ones.  Equal conversations give two empty completions.  Repeated rows are
    formatted alike; other columns are ignored.
    """
    turns = pairs.select("pair_id", *[F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(c)
                                      for c in ("chosen", "rejected")])
    return (
        turns.withColumn("n_prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
        .select("pair_id", "n_prompt_turns",
                F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), _render), "").alias("prompt"),
                _completion(F.col("chosen"), F.col("n_prompt_turns")).alias("c"),
                _completion(F.col("rejected"), F.col("n_prompt_turns")).alias("r"))
        .select("pair_id", "n_prompt_turns", "prompt", F.col("c.text").alias("chosen"), F.col("c.mask").alias("chosen_mask"),
                F.col("r.text").alias("rejected"), F.col("r.mask").alias("rejected_mask"))
    )

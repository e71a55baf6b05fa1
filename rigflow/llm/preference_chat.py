"""Training examples for preference tuning, from pairs of conversations.

The turns that both conversations begin with are the prompt and are written
once.  What follows in each is its completion, with the places of the assistant's
words, the only ones that a loss should count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn; the end mark belongs to what the assistant has to learn.
BEGIN, AFTER_ROLE, END = "<|", "|>\n", "<|end|>\n"
LEARNT_ROLE = "assistant"


def conversations_as_turns(rows: DataFrame) -> DataFrame:
    """One row per conv_id with ``turns``: its (turn, role, text) rows in order, without repeated rows.

    Rows without a turn number come first; several rows of one number are
    ordered by role and text.
    """
    return rows.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.coalesce(turn["role"], F.lit("")), F.lit(AFTER_ROLE))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _learnt_spans(turns: Column) -> Column:
    """(start, length) in characters of the assistant's turns within the rendered ``turns``."""
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        span = F.struct(start.alias("start"), F.length(_body(turn)).alias("length"))
        return F.struct(
            (start + F.length(_body(turn))).alias("at"),
            F.when(turn["role"] == LEARNT_ROLE, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, nothing, add, lambda done: done["spans"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Turn ``pairs`` with ``chosen`` and ``rejected`` (arrays of role and text) into training examples.

    The new columns are ``prompt_turns`` (turns in common), ``prompt``,
    ``chosen_text`` and ``rejected_text`` (the rendered rest of each), and
    ``chosen_spans`` and ``rejected_spans`` (start and length, in characters, of
    the assistant's turns there).  If one conversation begins the other, its
    completion is empty; equal ones have two empty completions.  Null
    conversations count as empty, null roles and texts as empty strings.  All
    other columns stay; input columns with these names are replaced.
    """
    made = ["prompt_turns", "prompt", "chosen_text", "rejected_text", "chosen_spans", "rejected_spans"]
    pairs = pairs.drop(*made).withColumns({
        c: F.coalesce(c, F.expr("cast(array() as array<struct<role:string,text:string>>)")) for c in ("chosen", "rejected")})
    differs = F.array_position(F.transform(
        F.arrays_zip("chosen", "rejected"), lambda z: ~z["chosen"].eqNullSafe(z["rejected"])), True)
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0)))
            for c in ("chosen", "rejected")}
    return pairs.withColumns({
        "prompt": _rendered(F.slice("chosen", 1, F.col("prompt_turns"))),
        **{f"{c}_text": _rendered(turns) for c, turns in rest.items()},
        **{f"{c}_spans": _learnt_spans(turns) for c, turns in rest.items()},
    }).drop("chosen", "rejected")


__all__ = ["conversations_as_turns", "preference_examples"]

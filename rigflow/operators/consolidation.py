"""Merging run folders in which a channel may have been saved more than once.

A logger that is stopped and started again saves a channel anew, from its first
sample on.  The longest save is then the whole recording, and all others are
beginnings of it.  Saves that disagree are a conflict that the files alone
cannot settle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.functions.tokens import with_tokens
from rigflow.operators.recordings import recording_files

KEY = ["experiment_id", "channel"]


def _digest(tokens) -> F.Column:
    return F.sha2(F.array_join(tokens, ","), 256)


def distinct_saves(files: DataFrame) -> DataFrame:
    """Each recording file once: experiment_id, channel, path, body, its number of tokens and their digest."""
    saves = recording_files(files).groupBy(*KEY, "path").agg(F.first("body").alias("body"))
    return with_tokens(saves).select(
        *KEY, "path", "body", F.size("tokens").alias("n_tokens"), _digest("tokens").alias("digest"))


def judge_saves(saves: DataFrame) -> DataFrame:
    """Per experiment and channel: ``kept`` (path of the longest save), ``resaved`` and ``conflict``.

    A channel is resaved if several files hold it, and conflicts if the tokens
    of one of them are not the first tokens of the longest.  Only lengths and
    digests are grouped.  Digests of beginnings are computed from the longest
    save, and only where saves differ.
    """
    contents = saves.groupBy(*KEY, "n_tokens", "digest").agg(F.min("path").alias("path"), F.count("*").alias("n"))
    channels = contents.groupBy(*KEY).agg(
        F.max_by("path", F.struct("n_tokens", "path")).alias("kept"),
        (F.sum("n") > 1).alias("resaved"),
        F.collect_list(F.struct("n_tokens", "digest")).alias("contents"))
    differing = channels.where(F.size("contents") > 1).select(F.col("kept").alias("path"), "contents")
    beginnings = F.forall("contents", lambda c: _digest(F.slice("tokens", F.lit(1), c["n_tokens"])) == c["digest"])
    judged = with_tokens(saves.join(differing, "path")).select(F.col("path").alias("kept"), (~beginnings).alias("conflict"))
    return channels.join(judged, "kept", "left").select(
        *KEY, "kept", "resaved", F.coalesce("conflict", F.lit(False)).alias("conflict"))


__all__ = ["distinct_saves", "judge_saves"]

"""From a file listing to per-experiment channel values.

A file listing has one row per listed file (path, body, size_bytes,
arrived_at) and may list the same file more than once.  The helpers here:

* keep recording files of the wanted channels, with the key parsed from the path;
* compute per-file values in the scan stage (means, spectral peaks, validity),
  so that what is shuffled is a handful of scalars per file, not the body;
* group the per-file values by experiment (or by experiment and channel) with
  conditional aggregates.  ``min(path)`` and ``max(path)`` tell whether a key
  has a file and whether two different files claim it; ``first(value)`` keeps
  one copy of the value.  Map-side partial aggregation collapses repeated rows
  of the same file before the shuffle, however many copies there are.

Copies of a file have identical bodies, so computing a value per copy and then
keeping one gives the same result as deduplicating first, without moving bodies
across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.functions.paths import (
    channel_dir_filter,
    channel_of,
    experiment_id_of,
    is_recording,
)
from rigflow.functions.tokens import is_valid_signal, parse_tokens, with_tokens
from rigflow.schemas import CHANNELS


def recording_files(files: DataFrame, channels=CHANNELS) -> DataFrame:
    """Recording rows of the wanted channels: experiment_id, channel, path, body, arrived_at.

    Repeated rows are kept; later grouping removes them.
    """
    path = F.col("path")
    wanted = files.where(channel_dir_filter(path, channels) & is_recording(path))
    return wanted.select(
        experiment_id_of(path).alias("experiment_id"),
        channel_of(path).alias("channel"),
        "path",
        "body",
        "arrived_at",
    ).where(F.col("experiment_id").isNotNull() & F.col("channel").isin(*channels))


def with_signal(recs: DataFrame) -> DataFrame:
    """Add tokens (array<string>), samples (array<double>) and valid (boolean)."""
    return (
        with_tokens(recs)
        .withColumn("samples", parse_tokens(F.col("tokens")))
        .withColumn("valid", is_valid_signal(F.col("samples")))
    )


def _lo(ch: str) -> str:
    return f"{ch}__lo"


def _hi(ch: str) -> str:
    return f"{ch}__hi"


def _val(ch: str, name: str) -> str:
    return f"{ch}__{name}"


def pivot_channels(per_file: DataFrame, channels, values: dict) -> DataFrame:
    """One row per experiment with, per channel, its file paths and values.

    ``values`` maps a name to a column expression over ``per_file``.  The result
    has ``<channel>__lo``/``__hi`` (smallest and largest path of the channel's
    files) and ``<channel>__<name>`` (the value of one of them) per channel.
    Read them with :func:`has_file`, :func:`is_unique` and :func:`channel_value`.
    """
    aggs = []
    for ch in channels:
        mine = F.col("channel") == ch
        aggs.append(F.min(F.when(mine, F.col("path"))).alias(_lo(ch)))
        aggs.append(F.max(F.when(mine, F.col("path"))).alias(_hi(ch)))
        for name, expr in values.items():
            aggs.append(F.first(F.when(mine, expr), ignorenulls=True).alias(_val(ch, name)))
    return per_file.groupBy("experiment_id").agg(*aggs)


def has_file(ch: str) -> Column:
    """The experiment has at least one file for channel ``ch``."""
    return F.col(_lo(ch)).isNotNull()


def is_unique(ch: str) -> Column:
    """Exactly one distinct file gives channel ``ch`` (false when there is none)."""
    return F.coalesce(F.col(_lo(ch)) == F.col(_hi(ch)), F.lit(False))


def channel_value(ch: str, name: str) -> Column:
    """The channel's value, NULL when two different files claim the channel."""
    return F.when(is_unique(ch), F.col(_val(ch, name)))


def group_keys(per_file: DataFrame, values: dict, keys=("experiment_id", "channel")) -> DataFrame:
    """One row per (experiment_id, channel): lo/hi path, distinct-file flag and values."""
    aggs = [F.min("path").alias("path_lo"), F.max("path").alias("path_hi")]
    for name, expr in values.items():
        aggs.append(F.first(expr, ignorenulls=True).alias(name))
    grouped = per_file.groupBy(*keys).agg(*aggs)
    return grouped.withColumn("unique", F.col("path_lo") == F.col("path_hi"))


def label_experiments(labels: DataFrame) -> DataFrame:
    """Distinct non-NULL experiment ids named by a label table (any label value)."""
    return labels.where(F.col("experiment_id").isNotNull()).select("experiment_id").distinct()


def labelled_only(recs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep recording rows of experiments the label table names (semi join).

    The semi join runs before any body is parsed, so unlabelled files cost only
    their scan.  Spark broadcasts the id set when its measured size allows.
    """
    return recs.join(label_experiments(labels), "experiment_id", "left_semi")

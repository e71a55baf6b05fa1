"""Keeping a signals table current as new sensor files arrive.

The table holds one row per (experiment_id, channel): the most recently
arrived file for that key (ties by the larger path), with its parsed samples.
Applying a batch is an upsert: a batch's own winner per key competes with the
stored row, and the later (arrived_at, path) wins.  Because the winner is a
maximum, any batching of the same files yields the same table, and applying a
batch twice changes nothing.

The table is stored in ranges of experiments.  New files mostly belong to new
experiments, so a batch touches few ranges, and only these are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.functions.tokens import parse_tokens, with_tokens
from rigflow.operators.recordings import recording_files

KEY = ("experiment_id", "channel")
TABLE_COLUMNS = ("experiment_id", "channel", "path", "arrived_at", "samples")
TABLE_DDL = "experiment_id bigint, channel string, path string, arrived_at timestamp, samples array<double>"
#: Experiments whose signals are stored together.
RANGE_EXPERIMENTS = 10_000


def _latest(df: DataFrame, payload) -> DataFrame:
    """Per key, the row with the largest (arrived_at, path); partial aggregation map-side."""
    best = F.max_by(
        F.struct("path", "arrived_at", *payload), F.struct("arrived_at", "path")
    ).alias("best")
    out = df.groupBy(*KEY).agg(best)
    return out.select(*KEY, "best.path", "best.arrived_at", *[f"best.{c}" for c in payload])


def range_of(experiment_id: str) -> Column:
    """Number of the range that stores an experiment."""
    return F.expr(f"{experiment_id} div {RANGE_EXPERIMENTS}")


def batch_winners(files: DataFrame) -> DataFrame:
    """The latest file per key within one batch of listed files, parsed into samples.

    Only the winners' bodies are parsed.
    """
    recs = recording_files(files).select(*KEY, "path", "arrived_at", "body")
    winners = _latest(recs, ["body"])
    parsed = with_tokens(winners).withColumn("samples", parse_tokens(F.col("tokens")))
    return parsed.select(*TABLE_COLUMNS)


def upsert(current: DataFrame | None, winners: DataFrame) -> DataFrame:
    """The table after applying a batch's winners to ``current``."""
    if current is None:
        return winners.select(*TABLE_COLUMNS)
    both = current.select(*TABLE_COLUMNS).unionByName(winners.select(*TABLE_COLUMNS))
    return _latest(both, ["samples"]).select(*TABLE_COLUMNS)

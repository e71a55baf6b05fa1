"""Reading signals from files that are too large for one task.

A signal file is a single line of comma-separated numbers, so line readers
hand it whole to one task.  Here every comma ends a record.  Spark can then cut
a file anywhere, and each split counts its records; the sum of the splits
before it gives the position of its first one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.functions.tokens import WHITESPACE, token_value

#: A table with one row per split is sent to all tasks up to so many rows, and joined by key beyond.
SENT_SPLITS = 1_000_000


def scan_long_signals(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per number of the files at ``paths``: path, sample_idx (from 0) and value.

    White space around numbers and a comma at the end of a file are ignored; a
    token that is not a number gives a NULL value.  A file without any token has
    no rows.
    """
    records = spark.read.text(paths, lineSep=",").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        "value", F.btrim("value", F.lit(WHITESPACE)).alias("token"))
    # a task reads a split from start to end, so its numbers are consecutive
    splits = records.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    file = Window.partitionBy("path")
    before = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "split", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(file).alias("total"))
    if splits.count() <= SENT_SPLITS:
        splits = F.broadcast(splits)
    place = F.col("start") + F.col("id") - F.col("first")
    # white space after the last comma is no number, and neither is a single comma
    number = (place < F.col("total") - 1) | (F.col("token") != "") | ((F.col("value") == "") & (F.col("total") > 1))
    return records.join(splits, ["path", "split"]).where(number).select(
        "path", place.alias("sample_idx"), token_value(F.col("token")).alias("value"))


__all__ = ["scan_long_signals"]

"""CSV feature folders and their layouts.

Three feature jobs exchange their results as CSV folders:

* pressure means: header ``index,p1,p2``;
* FFT magnitudes: no header, fields ``key, c1, key, c2`` (the key repeats);
* phase differences: no header, fields ``key, phase_difference``;
* DCT magnitudes: no header, fields ``key, c1, c2``.

Writers refuse to replace an existing folder unless a save mode is given.
Readers declare the schema, so nothing is inferred, and read headerless
folders by field position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _writer(df: DataFrame, mode):
    w = df.write
    return w.mode(mode) if mode else w.mode("errorifexists")


def write_pressure_folder(df: DataFrame, path: str, mode=None) -> None:
    """(experiment_id, p1, p2) as CSV with header index,p1,p2."""
    out = df.select(F.col("experiment_id").alias("index"), "p1", "p2")
    _writer(out, mode).option("header", True).csv(path)


def write_magnitude_folder(df: DataFrame, path: str, mode=None) -> None:
    """(experiment_id, c1, c2) as headerless CSV with fields key, c1, key, c2."""
    out = df.select(
        F.col("experiment_id").alias("key_c1"),
        "c1",
        F.col("experiment_id").alias("key_c2"),
        "c2",
    )
    _writer(out, mode).option("header", False).csv(path)


def write_dct_folder(df: DataFrame, path: str, mode=None) -> None:
    """(experiment_id, c1, c2) as headerless CSV with fields key, c1, c2."""
    out = df.select("experiment_id", "c1", "c2")
    _writer(out, mode).option("header", False).csv(path)


def write_phase_folder(df: DataFrame, path: str, mode=None) -> None:
    """(experiment_id, phase_difference) as headerless CSV."""
    out = df.select("experiment_id", "phase_difference")
    _writer(out, mode).option("header", False).csv(path)


def read_pressure_folder(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema("index bigint, p1 double, p2 double").option("header", True).csv(path)
    return df.select(F.col("index").alias("experiment_id"), "p1", "p2")


def read_positional(spark: SparkSession, path: str, ddl: str, keep) -> DataFrame:
    """Read a headerless CSV folder with schema ``ddl`` and keep the named fields."""
    return spark.read.schema(ddl).option("header", False).csv(path).select(*keep)


def read_magnitude_folder(spark: SparkSession, path: str) -> DataFrame:
    """Fields key, c1, key, c2; the repeated key is skipped."""
    return read_positional(
        spark,
        path,
        "experiment_id bigint, c1 double, key_again bigint, c2 double",
        ["experiment_id", "c1", "c2"],
    )


def read_dct_folder(spark: SparkSession, path: str) -> DataFrame:
    return read_positional(
        spark, path, "experiment_id bigint, c1 double, c2 double", ["experiment_id", "c1", "c2"]
    )


def read_phase_folder(spark: SparkSession, path: str) -> DataFrame:
    return read_positional(
        spark,
        path,
        "experiment_id bigint, phase_difference double",
        ["experiment_id", "phase_difference"],
    )

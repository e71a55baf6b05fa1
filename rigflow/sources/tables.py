"""Readers for the rig's Parquet tables, and for the raw folders that can stand in for them.

Each reader selects only the columns the jobs use, so Parquet column pruning
applies, and declares nothing beyond what the table stores.  Where a folder has
no table, sensor files are read from its sensor directories, flow labels from
its label CSV, and predictions from the folder that a training run has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators.label_files import LABEL_FILE, label_records, typed_labels
from rigflow.schemas import CHANNELS, FLOW_LABEL_COLUMNS, SAMPLE_LOG_COLUMNS, SIGNAL_FILES_COLUMNS
from rigflow.session import exists, join_path, table_path
from rigflow.sources.sensor_dirs import scan_sensor_dirs


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def signal_files(spark: SparkSession, tables_dir: str, channels=CHANNELS) -> DataFrame:
    """Listed sensor files: path, body, size_bytes, arrived_at (copies included).

    Of raw folders, those of other than the wanted ``channels`` are not listed; a table holds all.
    """
    if not exists(spark, table_path(tables_dir, "signal_files")):
        found = [c for c in CHANNELS if exists(spark, join_path(tables_dir, c))]
        return scan_sensor_dirs(spark, tables_dir, [c for c in found if c in channels] or found)
    return read_table(spark, tables_dir, "signal_files", SIGNAL_FILES_COLUMNS)


def sample_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger rows: experiment_id, channel, sample_idx, value, logged_at."""
    return read_table(spark, tables_dir, "sample_log", SAMPLE_LOG_COLUMNS)


def endurance_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger rows of endurance runs, in the shape of ``sample_log``."""
    return read_table(spark, tables_dir, "endurance_log", SAMPLE_LOG_COLUMNS)


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of earlier campaigns: sensor files and label CSVs, in the shape of ``signal_files``."""
    return read_table(spark, tables_dir, "archive_files", SIGNAL_FILES_COLUMNS)


def flow_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow label rows: experiment_id, label, weight, measured_at, operator_note.

    The labels of a CSV count as measured when the file was last written.
    """
    if not exists(spark, table_path(tables_dir, "flow_labels")):
        files = spark.read.text(join_path(tables_dir, LABEL_FILE), wholetext=True).select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("measured_at"))
        return typed_labels(label_records(files)).join(files.select("path", "measured_at"), "path").select(*FLOW_LABEL_COLUMNS)
    return read_table(spark, tables_dir, "flow_labels", FLOW_LABEL_COLUMNS)


def predictions(spark: SparkSession, tables_dir: str, models=None) -> DataFrame:
    """Saved scored test rows; only the requested models when ``models`` is given.

    The model filter is a plain ``isin`` predicate, so Parquet receives it as a
    pushed filter and skips row groups of other models.
    """
    written = join_path(tables_dir, "predictions")
    df = spark.read.parquet(written) if exists(spark, written) else read_table(spark, tables_dir, "predictions")
    if models is not None:
        df = df.where(df["model"].isin(list(models)))
    return df

"""Jobs over the logger feed, and the tables that join both recording paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import long_dft
from rigflow.operators import sample_log as slog
from rigflow.operators import unified as uni
from rigflow.session import join_path, run_dir
from rigflow.sources import tables


def sample_log_signals(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write the compacted logger signals (one ordered array per recording) and return them."""
    path = join_path(out or run_dir(spark, "sample_log_signals"), "signals")
    slog.sample_log_signals(tables.sample_log(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def log_channel_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every logged channel per experiment from the long-form samples."""
    return slog.log_channel_means(tables.sample_log(spark, tables_dir))


def log_covariance_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariance phase of labelled logger-recorded experiments."""
    return slog.log_covariance_phases(
        tables.sample_log(spark, tables_dir), tables.flow_labels(spark, tables_dir)
    )


def sample_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of the logger feed per recording."""
    return slog.sample_log_validation(tables.sample_log(spark, tables_dir))


def unified_signals(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write one signals table for both recording paths and return it."""
    path = join_path(out or run_dir(spark, "unified_signals"), "signals")
    uni.unified_signals(
        tables.signal_files(spark, tables_dir), tables.sample_log(spark, tables_dir)
    ).write.parquet(path)
    return spark.read.parquet(path)


def experiment_features(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write the five features of every experiment of both recording paths and return them.

    The logged signals are stored as ``blocks`` first.
    """
    base = out or run_dir(spark, "experiment_features")
    slog.signal_blocks(tables.sample_log(spark, tables_dir)).write.parquet(join_path(base, "blocks"))
    blocks = spark.read.parquet(join_path(base, "blocks"))
    uni.experiment_features(tables.signal_files(spark, tables_dir), blocks).write.parquet(join_path(base, "features"))
    return spark.read.parquet(join_path(base, "features"))


def _whole_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the logger feed and of the endurance runs."""
    return tables.sample_log(spark, tables_dir).unionByName(tables.endurance_log(spark, tables_dir))


def log_signal_blocks(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write all logged signals, endurance runs included, as blocks of at most 4,096 samples."""
    path = join_path(out or run_dir(spark, "log_signal_blocks"), "blocks")
    slog.signal_blocks(_whole_log(spark, tables_dir)).drop("last_idx").write.parquet(path)
    return spark.read.parquet(path)


def log_phase_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase difference of the C channels per window of 1,000 positions of every logged recording."""
    return slog.log_phase_timeline(_whole_log(spark, tables_dir))


def log_dft_peaks(spark: SparkSession, tables_dir: str, out=None, limit: int = long_dft.LIMIT) -> DataFrame:
    """Peak DFT magnitude of every logged signal; a task holds about ``limit`` samples at most."""
    return long_dft.dft_peaks(log_signal_blocks(spark, tables_dir, out), limit)

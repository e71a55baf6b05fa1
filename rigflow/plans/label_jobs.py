"""Jobs over the flow label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import labels as lab
from rigflow.session import join_path, run_dir
from rigflow.sources import tables


def load_flow_labels(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write the typed label table and a quarantine of rejected rows; return the table."""
    base = out or run_dir(spark, "flow_labels")
    raw = tables.flow_labels(spark, tables_dir)
    lab.load_flow_labels(raw).write.parquet(join_path(base, "labels"))
    lab.rejected_flow_labels(raw).write.parquet(join_path(base, "quarantine"))
    return spark.read.parquet(join_path(base, "labels"))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiments whose label rows disagree."""
    return lab.conflicting_labels(tables.flow_labels(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hold-out assignment of every labelled experiment."""
    return lab.train_test_split(tables.flow_labels(spark, tables_dir))


def label_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the measured flow."""
    return lab.label_quantiles(tables.flow_labels(spark, tables_dir))

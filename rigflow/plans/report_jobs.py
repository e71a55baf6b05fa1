"""Jobs over saved model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import reports as rep
from rigflow.sources import tables


def model_report(spark: SparkSession, tables_dir: str, models=None) -> DataFrame:
    """Test metrics per stored model run; only ``models`` are read when given."""
    return rep.model_report(tables.predictions(spark, tables_dir, models))


def prediction_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked label and prediction series behind the comparison chart."""
    preds = tables.predictions(spark, tables_dir, ("gaussian_glm",) + rep.CURVE_SERIES[1:])
    return rep.prediction_curves(preds)


def predictions_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's prediction per experiment on one row."""
    return rep.predictions_wide(tables.predictions(spark, tables_dir))


def worst_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k worst-predicted test experiments of each model."""
    return rep.worst_predictions(tables.predictions(spark, tables_dir), k)

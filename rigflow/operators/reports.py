"""Reports over saved model predictions.

Predictions are scored test rows: model, experiment_id, features, label,
prediction, variance, link_prediction, scored_at.  A rewritten run may repeat
rows exactly; models may miss experiments that others have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.operators.models import error_metrics
from rigflow.operators.ranking import global_row_number
from rigflow.schemas import MODEL_NAMES

CURVE_SERIES = ("gaussian_glm", "tree_depth3", "tree_depth4", "tree_depth5")


def model_report(preds: DataFrame) -> DataFrame:
    """(model, n, mae, rmse, mse, r2) over each model's distinct rows."""
    return error_metrics(preds.distinct())


def _best_by_model(preds: DataFrame, models) -> list:
    return [
        F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in models
    ]


def predictions_wide(preds: DataFrame, models=MODEL_NAMES) -> DataFrame:
    """One row per experiment: its largest label and each model's largest prediction.

    Rows are aligned on the experiment key, not on row position.  Maxima ignore
    exact repeats by nature, so no separate de-duplication pass is needed.
    """
    return preds.groupBy("experiment_id").agg(
        F.max("label").alias("label"), *_best_by_model(preds, models)
    )


def prediction_curves(preds: DataFrame, base_model: str = "gaussian_glm", series=CURVE_SERIES) -> DataFrame:
    """Long table (x, series, value) behind the comparison chart.

    Experiments scored by ``base_model`` are numbered from 0 by ascending label
    (ties by experiment id); each gets a 'label' row and one row per model in
    ``series`` holding its largest prediction, NULL if the model has none.
    """
    wide = preds.groupBy("experiment_id").agg(
        F.max(F.when(F.col("model") == base_model, F.col("label"))).alias("label"),
        F.count(F.when(F.col("model") == base_model, 1)).alias("n_base"),
        *_best_by_model(preds, series),
    )
    base = wide.where(F.col("n_base") > 0).drop("n_base")
    ranked = global_row_number(base, ["label", "experiment_id"], "x")
    stack = ranked.select(
        "x",
        F.inline(
            F.array(
                F.struct(F.lit("label").alias("series"), F.col("label").alias("value")),
                *[F.struct(F.lit(m).alias("series"), F.col(m).alias("value")) for m in series],
            )
        ),
    )
    return stack


def worst_predictions(preds: DataFrame, k: int = 10) -> DataFrame:
    """Per model, the k distinct (experiment, label, prediction) with the largest absolute error.

    Ordered by error descending, then experiment id and prediction ascending.
    The row_number filter becomes a partial per-task top-k before the shuffle,
    so a model with most of the rows does not flood one task.
    """
    triples = preds.select("model", "experiment_id", "label", "prediction").distinct()
    scored = triples.withColumn("abs_error", F.abs(F.col("label") - F.col("prediction")))
    scored = scored.where(F.col("abs_error").isNotNull() & ~F.isnan("abs_error"))
    w = Window.partitionBy("model").orderBy(
        F.desc("abs_error"), F.asc("experiment_id"), F.asc("prediction"), F.asc("label")
    )
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "model",
        F.col("rank").cast("int"),
        "experiment_id",
        "label",
        "prediction",
        "abs_error",
    )

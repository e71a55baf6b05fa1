"""Flow estimates where the usual regression falls short, and how well models did or would have done.

* Experiments with a lost or unusable channel get a model on the features they
  still have.  One pass over the training rows serves all such models.
* A backtest replays a campaign week by week.  Each week's rows are reduced to a
  small factor once, and a week's model comes from the factors before it.
* New models are compared with the stored predictions of older ones.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.functions.tokens import is_finite
from rigflow.operators import least_squares
from rigflow.operators.features import with_all_features
from rigflow.schemas import FEATURES, MODEL_NAMES

#: Mask of an experiment that has all features.
COMPLETE = (1 << len(FEATURES)) - 1
FIT_DDL = "intercept double, coefficients array<double>"


def _all() -> Column:
    return F.array(*FEATURES)


def _linear(values: Column) -> Column:
    """The value of the function in the columns intercept and coefficients."""
    return F.col("intercept") + F.aggregate(
        F.zip_with("coefficients", values, lambda b, x: b * x), F.lit(0.0), lambda total, part: total + part)


def _fit_values(fit: least_squares.Fit | None) -> tuple:
    return (None, None) if fit is None else (float(fit.intercept), fit.coefficients.tolist())


def incomplete_estimates(features: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """(experiment_id, features, prediction, test_rmse) of experiments that lack some, but not all, features.

    ``features`` has one row per experiment; ``train`` and ``test`` are labelled
    rows with all features.  Predictions are NULL if a model is not unique.
    """
    mask = sum(F.when(F.col(f).isNotNull(), 1 << k).otherwise(0) for k, f in enumerate(FEATURES))
    partial = features.withColumn("mask", mask).where(F.col("mask").between(1, COMPLETE - 1))
    found = least_squares.factor(train, _all())
    # at most one model for each way to lack features
    masks = sorted(row["mask"] for row in partial.select("mask").distinct().collect())
    columns = {m: [k for k in range(len(FEATURES)) if m >> k & 1] for m in masks}
    fits = {m: least_squares.solve(found, columns[m]) for m in masks}
    errors = [F.col("label") - fit.predict(F.array(*(FEATURES[k] for k in columns[m]))) for m, fit in fits.items() if fit]
    means = iter(test.agg(*(F.avg(e * e) for e in errors)).first() if errors else ())
    rows = []
    for m, fit in fits.items():
        mean = next(means) if fit else None
        rows.append((m, [FEATURES[k] for k in columns[m]], *_fit_values(fit), None if mean is None else math.sqrt(mean)))
    models = features.sparkSession.createDataFrame(rows, f"mask int, features array<string>, {FIT_DDL}, test_rmse double")
    return partial.join(F.broadcast(models), "mask").select(
        "experiment_id", "features", _linear(F.filter(_all(), lambda x: x.isNotNull())).alias("prediction"), "test_rmse")


def _monday(time: Column) -> Column:
    """Day number of the Monday on or before a time, in UTC; day 0 was a Thursday."""
    day = F.floor(F.unix_seconds(time) / 86400)
    return (day - F.pmod(day + 3, F.lit(7))).cast("int")


def weekly_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows with the ``week`` in which they became known and the ``first_week`` of their experiment.

    A row is known once it is measured and all files of its experiment have arrived.
    """
    usable = labels.where(is_finite(F.col("label")))
    first = usable.groupBy("experiment_id").agg(F.min("measured_at").alias("first_measured"))
    known = with_all_features(features).join(first, "experiment_id").select(
        "experiment_id", *FEATURES, "arrived_at", _monday(F.greatest("first_measured", "arrived_at")).alias("first_week"))
    return usable.select("experiment_id", "label", "measured_at").join(known, "experiment_id").select(
        "experiment_id", "label", *FEATURES, _monday(F.greatest("measured_at", "arrived_at")).alias("week"), "first_week")


def weekly_backtest(rows: DataFrame) -> DataFrame:
    """(week, n_train, n_test, mae, rmse, baseline_rmse): each week's new experiments, predicted from the weeks before.

    ``rows`` come from :func:`weekly_rows`.  The model is least squares on all
    features, the baseline the mean label.  Later weeks have no influence.
    """
    spark = rows.sparkSession
    result = "week date, n_train bigint, n_test bigint, mae double, rmse double, baseline_rmse double"
    # a row of the first week gives the origin, so that later ones cannot touch even the rounding
    origin = rows.agg(F.min_by(F.concat(_all(), F.array("label")), F.struct("week", "experiment_id", "label"))).first()[0]
    if origin is None:
        return spark.createDataFrame([], result)
    by_week = least_squares.factors(rows, _all(), np.array(origin), by=F.col("week"))
    models, before = [], None
    for week, found in sorted(by_week.items()):
        fit = least_squares.solve(before)
        models.append((week, before.n if before else 0, before.mean_label() if before else None, *_fit_values(fit)))
        before = before.merged(found) if before else found
    models = F.broadcast(spark.createDataFrame(models, f"week int, n_train bigint, mean double, {FIT_DDL}"))
    error, plain = F.col("label") - _linear(_all()), F.col("label") - F.col("mean")
    scores = rows.where("week = first_week").join(models, "week").groupBy("week").agg(
        F.count("*").alias("n_test"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"))
    return models.join(scores, "week", "left").select(
        F.date_from_unix_date("week").alias("week"), "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "mae", "rmse", "baseline_rmse")


def rescored(stored: DataFrame, features: DataFrame, models: dict) -> DataFrame:
    """Stored predictions beside those of the new model of the same name.

    Returns (model, experiment_id, features, label, stored_prediction,
    prediction) for each distinct stored row whose experiment has all features.
    """
    prediction = F.lit(None).cast("double")
    for name, model in models.items():
        if model is not None:
            prediction = F.when(F.col("model") == name, model.predict(F.col("features"))).otherwise(prediction)
    cases = stored.where(F.col("model").isin(*models)).distinct()
    complete = with_all_features(features).select("experiment_id", _all().alias("features"))
    return cases.select("model", "experiment_id", "label", F.col("prediction").alias("stored_prediction")).join(
        complete, "experiment_id").select(
        "model", "experiment_id", "features", "label", "stored_prediction", prediction.alias("prediction"))


def compare_errors(scored: DataFrame, names=MODEL_NAMES) -> DataFrame:
    """(model, n, old_mae, old_rmse, new_mae, new_rmse, better) for every one of ``names``, from ``rescored`` rows."""
    old, new = F.col("label") - F.col("stored_prediction"), F.col("label") - F.col("prediction")
    errors = scored.groupBy("model").agg(
        F.count("*").alias("n"), F.avg(F.abs(old)).alias("old_mae"), F.sqrt(F.avg(old * old)).alias("old_rmse"),
        F.avg(F.abs(new)).alias("new_mae"), F.sqrt(F.avg(new * new)).alias("new_rmse"))
    models = scored.sparkSession.createDataFrame([(name,) for name in names], "model string")
    return models.join(errors, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "old_mae", "old_rmse", "new_mae", "new_rmse",
        (F.col("new_rmse") < F.col("old_rmse")).alias("better"))


__all__ = ["compare_errors", "incomplete_estimates", "rescored", "weekly_backtest", "weekly_rows"]

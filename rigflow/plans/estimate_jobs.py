"""Jobs that estimate mass flow beyond the held-out test rows, and that judge models over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.tokens import is_finite
from rigflow.operators import estimates, flow_meter, least_squares
from rigflow.operators import features as feat
from rigflow.operators import models as mdl
from rigflow.operators import reports as rep
from rigflow.schemas import FEATURES
from rigflow.session import join_path, run_dir
from rigflow.sources import tables

FLOW_MODEL = "least_squares"


def _stored(df: DataFrame, base: str, name: str) -> DataFrame:
    df.write.parquet(join_path(base, name))
    return df.sparkSession.read.parquet(join_path(base, name))


def _features(spark: SparkSession, tables_dir: str, base: str, require_all: bool = True) -> DataFrame:
    found = feat.file_features(tables.signal_files(spark, tables_dir), require_all)
    return _stored(found.select("experiment_id", *FEATURES, "arrived_at"), base, "features")


def save_flow_model(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fit mass flow on the features of all labelled experiments by least squares, and save the model to ``path``."""
    rows = mdl.training_table(tables.signal_files(spark, tables_dir), tables.flow_labels(spark, tables_dir))
    usable = _stored(rows.where(is_finite(F.col("label"))), run_dir(spark, "save_flow_model"), "rows")
    mdl.save_models(spark, {FLOW_MODEL: least_squares.fit(usable, F.array(*FEATURES))}, path)


def load_flow_model(spark: SparkSession, path: str) -> least_squares.Fit | None:
    """The model that ``save_flow_model`` has written; None if its fit was not unique."""
    return mdl.load_models(spark, path)[FLOW_MODEL]


def incomplete_flow_estimates(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Flow of experiments that lost a channel, from models on the features they still have.

    Each model comes with its error on the test rows, which tells how much the
    missing features cost.
    """
    base = out or run_dir(spark, "incomplete_flow_estimates")
    features = _features(spark, tables_dir, base, require_all=False)
    labelled = mdl.join_labels(features, tables.flow_labels(spark, tables_dir)).where(is_finite(F.col("label")))
    labelled = _stored(mdl.with_split(labelled), base, "labelled")
    return estimates.incomplete_estimates(features, labelled.where("is_train"), labelled.where("not is_train"))


def weekly_backtest(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Error of the linear model on each week's new experiments, trained on what was known before that week."""
    base = out or run_dir(spark, "weekly_backtest")
    features = _features(spark, tables_dir, base)
    return estimates.weekly_backtest(
        _stored(estimates.weekly_rows(features, tables.flow_labels(spark, tables_dir)), base, "known_rows"))


def retrain_comparison(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Fit all models on experiments without stored predictions, and compare them with these predictions.

    Writes under ``out``: the fitted ``models``, the newly scored rows as
    ``predictions``, their ``report``, and the long table ``curves`` behind the
    comparison chart.  Returns the report.
    """
    base = out or run_dir(spark, "retrain_comparison")
    features = _features(spark, tables_dir, base)
    stored = tables.predictions(spark, tables_dir)
    rows = mdl.join_labels(features, tables.flow_labels(spark, tables_dir)).where(is_finite(F.col("label")))
    train = rows.join(stored.select("experiment_id").distinct(), "experiment_id", "left_anti")
    fitted = mdl.fit_all(_stored(train, base, "train"))
    mdl.save_models(spark, fitted, join_path(base, "models"))
    scored = _stored(estimates.rescored(stored, features, fitted), base, "predictions")
    rep.prediction_curves(scored).write.parquet(join_path(base, "curves"))
    return _stored(estimates.compare_errors(scored), base, "report")


def flow_timeline(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Mass flow along every logged recording, endurance runs included, and the mass passed before each window.

    The line from phase difference to flow is fitted on the labelled file recordings.
    """
    base = out or run_dir(spark, "flow_timeline")
    phases = _stored(feat.phase_differences(tables.signal_files(spark, tables_dir)), base, "phases")
    line = flow_meter.flow_line(phases, tables.flow_labels(spark, tables_dir))
    log = tables.sample_log(spark, tables_dir).unionByName(tables.endurance_log(spark, tables_dir))
    return flow_meter.with_mass(_stored(flow_meter.window_flows(log, line), base, "flows"))

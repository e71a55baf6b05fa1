"""Model jobs: the training table, the six-model flow regression and single fits.

The training table is written once per job and read back, so the spectra are
computed once however many models are fitted.  The scaled table (with its
split flag) is staged the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators import features as feat
from rigflow.operators import least_squares
from rigflow.operators import models as mdl
from rigflow.operators import tuning
from rigflow.schemas import FEATURES
from rigflow.session import join_path, run_dir
from rigflow.sources import tables

TREE_DEPTHS = (3, 4, 5)

# Scored test rows as written, partitioned by model.
PREDICTIONS_DDL = (
    "experiment_id bigint, features array<double>, label double, prediction double, "
    "variance double, link_prediction double, model string"
)


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _training(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    table = mdl.training_table(
        tables.signal_files(spark, tables_dir), tables.flow_labels(spark, tables_dir)
    )
    return _stage(table, join_path(base, "training_table"))


def _scaled(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Training rows with ``features`` (scaled on all rows) and ``is_train``."""
    scaled = mdl.with_split(mdl.scale(_training(spark, tables_dir, base)))
    return _stage(scaled, join_path(base, "scaled"))


def training_table(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Label rows joined with the five features of complete file-recorded experiments."""
    return _training(spark, tables_dir, out or run_dir(spark, "training_table"))


def scaled_features(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """The training features divided by their sample standard deviation."""
    base = out or run_dir(spark, "scaled_features")
    return mdl.scaled_features(_training(spark, tables_dir, base))


def _trees(train: DataFrame) -> dict:
    """Trees of all depths, cut back from one fit of the deepest."""
    deepest = mdl.fit_tree(train, max(TREE_DEPTHS))
    return {d: deepest and deepest.cut_back(d) for d in TREE_DEPTHS}


def save_fits(data: DataFrame, base: str) -> DataFrame:
    """Fit six regressors on the train rows of ``data``; save and return the scored test rows.

    Writes ``predictions``, partitioned by model, and their metrics ``report``
    under ``base``.  ``gaussian_glm`` predicts NULL if its fit is not unique.
    """
    train = data.where("is_train").persist()
    test = data.where("not is_train")
    fitted = {f"tree_depth{d}": tree for d, tree in _trees(train).items()}
    fitted["gaussian_glm"] = mdl.fit_gaussian_glm(train)
    fitted["ridge"] = mdl.fit_ridge(train)
    fitted["lasso"] = mdl.fit_lasso(train)
    train.unpersist()
    scored = mdl.score(test, fitted)
    pred_path = join_path(base, "predictions")
    scored.write.partitionBy("model").parquet(pred_path)
    # The schema is declared so that an empty test split still reads back.
    predictions = data.sparkSession.read.schema(PREDICTIONS_DDL).parquet(pred_path)
    mdl.error_metrics(predictions).write.parquet(join_path(base, "report"))
    return predictions


def flow_regression(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Fit six regressors on the train split, save scored test rows, report test metrics.

    Writes ``predictions`` partitioned by model and ``report``; returns the report.
    """
    base = out or run_dir(spark, "flow_regression")
    save_fits(_scaled(spark, tables_dir, base), base)
    return spark.read.parquet(join_path(base, "report"))


def gaussian_glm_fit(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """OLS coefficients in scaled units (term, estimate); all NULL when the minimiser is not unique.

    The scored test rows, with the linear predictor, are written to ``predictions``.
    """
    base = out or run_dir(spark, "gaussian_glm_fit")
    data = _scaled(spark, tables_dir, base)
    model = mdl.fit_gaussian_glm(data.where("is_train"))
    mdl.score(data.where("not is_train"), {"gaussian_glm": model}).write.parquet(join_path(base, "predictions"))
    return mdl.coefficient_rows(spark, model)


def ridge_fit(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Ridge coefficients, penalty 0.01, at most 10 iterations."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "ridge_fit"))
    return mdl.coefficient_rows(spark, mdl.fit_ridge(data.where("is_train")))


def lasso_fit(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Lasso coefficients, penalty 0.01, at most 10 iterations."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "lasso_fit"))
    return mdl.coefficient_rows(spark, mdl.fit_lasso(data.where("is_train")))


def lasso_converged(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Lasso coefficients iterated to convergence (exact coordinate descent on the moments)."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "lasso_converged"))
    return mdl.coefficient_rows(spark, mdl.lasso_exact(data.where("is_train")))


def decision_tree_fit(spark: SparkSession, tables_dir: str, out=None, max_depth: int = 5) -> DataFrame:
    """Depth-5 tree scored on the test rows with the leaf's training-label variance."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "decision_tree_fit"))
    model = mdl.fit_tree(data.where("is_train"), max_depth)
    scored = mdl.score(data.where("not is_train"), {"tree": model})
    return scored.select("experiment_id", "label", "prediction", "variance")


def tree_depth_sweep(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Test metrics of trees of depth 3, 4 and 5 on one split."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "tree_depth_sweep"))
    scored = mdl.score(data.where("not is_train"), _trees(data.where("is_train"))).withColumnRenamed("model", "max_depth")
    m = mdl.error_metrics(scored, by=("max_depth",))
    return m.select(
        "max_depth", F.col("n").alias("n_test"), "mae", "rmse", "mse", "r2"
    )


def tree_feature_importances(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Impurity-reduction share of each feature in the depth 3, 4 and 5 trees."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "tree_feature_importances"))
    return mdl.tree_importances(spark, _trees(data.where("is_train")))


def weighted_least_squares(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Weighted least-squares coefficients using each label row's weight."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "weighted_least_squares"))
    return mdl.coefficient_rows(spark, mdl.fit_weighted_least_squares(data.where("is_train")))


def coefficient_inference(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Significance table of the unpenalised linear model."""
    data = _scaled(spark, tables_dir, out or run_dir(spark, "coefficient_inference"))
    return mdl.coefficient_inference(spark, data.where("is_train"))


def predict_unlabelled_flow(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Least-squares estimate of flow for complete experiments that have no label."""
    base = out or run_dir(spark, "predict_unlabelled_flow")
    files = tables.signal_files(spark, tables_dir)
    labels = tables.flow_labels(spark, tables_dir)
    complete = feat.file_features(files, require_all=True).select("experiment_id", *FEATURES)
    for f in FEATURES:
        complete = complete.where(F.col(f).isNotNull())
    complete = _stage(complete, join_path(base, "features"))
    rows = labels.where(F.col("experiment_id").isNotNull() & F.col("label").isNotNull())
    train = rows.select("experiment_id", "label").join(complete, "experiment_id")
    targets = complete.join(rows.select("experiment_id"), "experiment_id", "left_anti")
    features = F.array(*FEATURES)
    model = least_squares.fit(train, features)
    prediction = model.predict(features) if model else F.lit(None).cast("double")
    return targets.select("experiment_id", prediction.alias("prediction"))


def tune_penalties(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Compare ridge and lasso penalties by four-fold cross-validation and on the test split.

    Returns (model, penalty, cv_rmse, test_rmse, best).  The best ridge and the
    best lasso, fitted on all train rows, are written to ``models``.
    """
    base = out or run_dir(spark, "tune_penalties")
    rows, fits = tuning.compare_penalties(_scaled(spark, tables_dir, base))
    spark.createDataFrame(fits, "model string, penalty double, term string, estimate double").write.parquet(
        join_path(base, "models"))
    return spark.createDataFrame(rows, "model string, penalty double, cv_rmse double, test_rmse double, best boolean")

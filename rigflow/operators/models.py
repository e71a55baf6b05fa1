"""Training table, feature scaling and the regression models of mass flow.

The models see the five features p1, p2, c1, c2, phase_difference, each divided
by its sample standard deviation over all training-table rows (no centring),
and a seeded hold-out split on the experiment key.  Penalised fits use MLlib,
least squares merged triangular factors, and trees counts per bin; only these
small summaries ever reach the Spark driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.tokens import is_finite
from rigflow.operators import least_squares, trees
from rigflow.operators.features import file_features
from rigflow.operators.labels import is_train
from rigflow.schemas import FEATURES, TERMS

SCALED = tuple(f"s_{f}" for f in FEATURES)


def training_table(files: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per label row with a non-NULL label whose experiment has all five features.

    Repeated label rows repeat.  Columns: experiment_id, label, weight and the
    five features.
    """
    return join_labels(file_features(files, require_all=True), labels)


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The training table from finished features (experiment_id and the five features)."""
    feats = features.select("experiment_id", *FEATURES)
    rows = labels.where(F.col("experiment_id").isNotNull() & F.col("label").isNotNull()).select(
        "experiment_id", "label", "weight"
    )
    complete = feats.where(
        F.col("p1").isNotNull()
        & F.col("p2").isNotNull()
        & F.col("c1").isNotNull()
        & F.col("c2").isNotNull()
        & F.col("phase_difference").isNotNull()
    )
    return rows.join(complete, "experiment_id").select(
        "experiment_id", "label", "weight", *FEATURES
    )


def assemble(df: DataFrame, inputs=FEATURES, out: str = "raw_features") -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol=out).transform(df)


def scale(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``features``: the assembled features divided by their sample standard deviation.

    The scaler is fitted on ``fit_on`` (all rows of ``df`` by default).  A
    feature with zero deviation scales to 0.
    """
    assembled = assemble(df)
    scaler = StandardScaler(
        inputCol="raw_features", outputCol="features", withMean=False, withStd=True
    )
    model = scaler.fit(assemble(fit_on) if fit_on is not None else assembled)
    return model.transform(assembled).drop("raw_features")


def scaled_features(table: DataFrame) -> DataFrame:
    """Training rows with the scaled features as columns s_p1 … s_phase_difference."""
    scaled = scale(table)
    arr = vector_to_array(F.col("features"))
    return scaled.select(
        "experiment_id", "label", *[arr[i].alias(SCALED[i]) for i in range(len(FEATURES))]
    )


def with_split(df: DataFrame) -> DataFrame:
    """Add ``is_train`` from the seeded hash of the experiment key."""
    return df.withColumn("is_train", is_train(F.col("experiment_id")))


# ---------------------------------------------------------------- fits


def centred_moments(df: DataFrame, features_col: str = "features", label_col: str = "label"):
    """Means, population covariances and label variance of the rows, in two passes.

    Both passes are single aggregations on the executors; the second centres
    on the means of the first, which keeps the sums well conditioned.
    Returns (n, x_mean, y_mean, Cxx, cxy, var_y) as NumPy values.
    """
    arr = vector_to_array(F.col(features_col))
    p = len(FEATURES)
    first = df.agg(
        F.count("*").alias("n"),
        F.avg(label_col).alias("ym"),
        *[F.avg(arr[j]).alias(f"x{j}") for j in range(p)],
    ).collect()[0]
    n = int(first["n"])
    if n == 0:
        return 0, None, None, None, None, None
    xm = np.array([first[f"x{j}"] for j in range(p)], dtype=float)
    ym = float(first["ym"])
    dx = [arr[j] - F.lit(float(xm[j])) for j in range(p)]
    dy = F.col(label_col) - F.lit(ym)
    sums = [F.avg(dx[i] * dx[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.avg(dx[j] * dy).alias(f"cy{j}") for j in range(p)] + [F.avg(dy * dy).alias("vy")]
    second = df.agg(*sums).collect()[0]
    cxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cxx[i, j] = cxx[j, i] = second[f"c{i}_{j}"]
    cxy = np.array([second[f"cy{j}"] for j in range(p)], dtype=float)
    return n, xm, ym, cxx, cxy, float(second["vy"])


def lasso_exact(df: DataFrame, reg: float = 0.01) -> least_squares.Fit | None:
    """Lasso iterated to convergence by coordinate descent on the moment matrix.

    Minimises (1/2n) sum (y - b0 - x.b)^2 + reg * sy * sum_j s_j |b_j|, with s_j
    and sy the population standard deviations of feature j and of the label.
    Only the p-by-p moments reach the Spark driver.  None without rows.
    """
    n, xm, ym, cxx, cxy, vy = centred_moments(df)
    if n == 0:
        return None
    b = lasso_from_moments(cxx, cxy, reg * np.sqrt(max(vy, 0.0)))
    return least_squares.Fit(float(ym - xm @ b), b)


def lasso_from_moments(cxx: np.ndarray, cxy: np.ndarray, reg: float, tol: float = 1e-12, max_sweeps: int = 1_000_000):
    """Coefficients that minimise (1/2) b'Cb - c'b + reg * sum_j s_j |b_j|, C and c being population covariances."""
    s = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    b = np.zeros(len(cxy))
    for _ in range(max_sweeps):
        moved = 0.0
        for j in np.flatnonzero(s):
            rho = cxy[j] - cxx[j] @ b + cxx[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - reg * s[j], 0.0) / cxx[j, j]
            moved = max(moved, abs(new - b[j]))
            b[j] = new
        if moved <= tol:
            return b
    raise ArithmeticError(f"the lasso still moved by {moved} after {max_sweeps} sweeps")


def coefficient_rows(spark: SparkSession, fitted: least_squares.Fit | None) -> DataFrame:
    """(term, estimate) rows for the intercept and the five features; NULLs without a fit."""
    values = [None] * len(TERMS) if fitted is None else [float(fitted.intercept), *map(float, fitted.coefficients)]
    return spark.createDataFrame(list(zip(TERMS, values)), "term string, estimate double")


def feature_array(features_col: str = "features") -> Column:
    """The feature vector as an array."""
    return vector_to_array(F.col(features_col))


def _linear(model) -> least_squares.Fit:
    return least_squares.Fit(model.intercept, model.coefficients.toArray())


def fit_ridge(train: DataFrame, reg: float = 0.01, max_iter: int = 10) -> least_squares.Fit:
    return _linear(LinearRegression(regParam=reg, elasticNetParam=0.0, maxIter=max_iter).fit(train))


def fit_lasso(train: DataFrame, reg: float = 0.01, max_iter: int = 10, tol: float = 1e-6) -> least_squares.Fit:
    return _linear(LinearRegression(regParam=reg, elasticNetParam=1.0, maxIter=max_iter, tol=tol).fit(train))


def fit_gaussian_glm(train: DataFrame) -> least_squares.Fit | None:
    """Gaussian family, identity link: ordinary least squares; None when the minimiser is not unique."""
    return least_squares.fit(train, feature_array())


def fit_weighted_least_squares(train: DataFrame, weight_col: str = "weight") -> least_squares.Fit | None:
    """Weighted least squares; rows without a finite positive weight are left out."""
    usable = train.where(is_finite(F.col(weight_col)) & (F.col(weight_col) > 0))
    return least_squares.fit(usable, feature_array(), weight=weight_col)


def fit_tree(train: DataFrame, max_depth: int) -> trees.Tree | None:
    """Regression tree with at most 32 bins per feature; None without rows."""
    return trees.fit(train, feature_array(), max_depth)


def fit_all(rows: DataFrame) -> dict:
    """The seven models of reports by name, fitted on unscaled training-table ``rows``; all None without rows."""
    train = assemble(rows, out="features").persist()
    deepest = fit_tree(train, 5)
    fitted = {f"tree_depth{d}": deepest and deepest.cut_back(d) for d in (3, 4, 5)}
    fitted["gaussian_glm"] = fit_gaussian_glm(train)
    fitted["weighted_ls"] = fit_weighted_least_squares(train)
    fitted["ridge"], fitted["lasso"] = (fit_ridge(train), fit_lasso(train)) if deepest else (None, None)
    train.unpersist()
    return fitted


def coefficient_inference(spark: SparkSession, train: DataFrame) -> DataFrame:
    """Estimate, standard error, t value and two-sided p-value per term of the OLS fit."""
    fitted = fit_gaussian_glm(train)
    rows = least_squares.inference(spark, fitted) if fitted and fitted.degrees else [(None,) * 4] * len(TERMS)
    return spark.createDataFrame(
        [(term, *row) for term, row in zip(TERMS, rows)],
        "term string, estimate double, std_error double, t_value double, p_value double")


def save_models(spark: SparkSession, models: dict, path: str) -> None:
    """Write fitted models by name as a small table; missing fits (None) are kept as such."""

    def definition(model) -> str | None:
        if model is None:
            return None
        if isinstance(model, trees.Tree):
            return json.dumps({"nodes": [[k, *node] for k, node in model.nodes.items()]})
        return json.dumps(model._asdict(), default=np.ndarray.tolist)

    rows = [(name, definition(model)) for name, model in models.items()]
    spark.createDataFrame(rows, "model string, definition string").coalesce(1).write.parquet(path)


def load_models(spark: SparkSession, path: str) -> dict:
    """The models that ``save_models`` has written, with the same predictions."""

    def restored(values: dict | None):
        if values is None:
            return None
        if "nodes" in values:
            return trees.Tree({k: trees.Node(*node) for k, *node in values["nodes"]})
        errors = values["std_errors"]
        return least_squares.Fit(values["intercept"], np.array(values["coefficients"]), values["degrees"],
                                 None if errors is None else np.array(errors))

    return {row["model"]: restored(json.loads(row["definition"] or "null")) for row in spark.read.parquet(path).collect()}


# ---------------------------------------------------------------- scoring


def score(test: DataFrame, models: dict) -> DataFrame:
    """Test rows scored by every model: model, experiment_id, features, label, prediction, variance, link_prediction.

    ``models`` maps names to fits.  All of them are applied to a row in one
    pass.  A missing fit (None) predicts NULL.  Trees add the variance of the
    leaf's train labels, unpenalised fits their linear predictor.
    """
    features = F.col("features")

    def scored(name: str, model) -> Column:
        none = F.lit(None).cast("double")
        prediction = none if model is None else model.predict(features)
        return F.struct(
            F.lit(name).alias("model"), prediction.alias("prediction"),
            (model.variance(features) if isinstance(model, trees.Tree) else none).alias("variance"),
            (prediction if isinstance(model, least_squares.Fit) and model.degrees is not None else none).alias("link_prediction"))

    rows = test.select("experiment_id", feature_array().alias("features"), "label")
    return rows.select("*", F.explode(F.array(*(scored(*item) for item in models.items()))).alias("scored")).select(
        "scored.model", "experiment_id", "features", "label", "scored.prediction", "scored.variance", "scored.link_prediction")


def error_metrics(preds: DataFrame, by=("model",)) -> DataFrame:
    """n, mae, rmse, mse and r2 per group, in one aggregation pass.

    r2 = 1 - mse / population variance of the label; NULL when that variance is 0.
    """
    e = F.col("label") - F.col("prediction")
    agg = preds.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop("label").alias("var_label"),
    )
    return agg.select(
        *by,
        "n",
        "mae",
        F.sqrt("mse").alias("rmse"),
        "mse",
        F.when(F.col("var_label") != 0, 1 - F.col("mse") / F.col("var_label")).alias("r2"),
    )


def tree_importances(spark: SparkSession, models: dict) -> DataFrame:
    """(max_depth, feature, importance) for fitted trees keyed by depth, zeros included."""
    rows = [(depth, name, float(share)) for depth, model in sorted(models.items())
            for name, share in zip(FEATURES, model.importances() if model else [0.0] * len(FEATURES))]
    return spark.createDataFrame(rows, "max_depth int, feature string, importance double")

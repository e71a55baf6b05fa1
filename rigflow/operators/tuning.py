"""Choosing the penalty of ridge and lasso by cross-validation.

Squared errors of a linear model follow from the means and covariances of the
rows it is applied to.  One aggregation collects those of every fold; all fits
and scores then work on matrices of the size of the feature vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.operators.labels import split_fraction
from rigflow.operators.models import lasso_from_moments
from rigflow.schemas import FEATURES, TERMS

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
FOLDS = 4


def _moments_by_fold(data: DataFrame) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """A centre, and for each fold the sums of products of (1, features, label) around it; test rows are fold -1."""
    features = vector_to_array(F.col("features"))
    values = [*(features[j] for j in range(len(FEATURES))), F.col("label")]
    centre = np.array([x or 0.0 for x in data.agg(*(F.avg(v).alias(f"m{k}") for k, v in enumerate(values))).first()])
    fold = F.when(F.col("is_train"), F.floor(split_fraction(F.col("experiment_id")) * (FOLDS + 1))).otherwise(-1)
    terms = [F.lit(1.0), *(v - F.lit(float(c)) for v, c in zip(values, centre))]
    upper = np.triu_indices(len(terms))
    sums = {}
    for row in data.groupBy(fold.cast("int").alias("fold")).agg(
            *(F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in zip(*upper))).collect():
        total = np.zeros((len(terms), len(terms)))
        total[upper] = row[1:]
        sums[row["fold"]] = total + np.triu(total, 1).T
    return centre, sums


def _fit(total: np.ndarray, model: str, penalty: float) -> np.ndarray | None:
    """Residual weights (-intercept, -coefficients, 1) of the fit around the centre; None without rows."""
    n = total[0, 0]
    if n == 0:
        return None
    mean = total[0, 1:] / n
    covariance = total[1:, 1:] / n - np.outer(mean, mean)
    # what is left of a constant column is rounding
    deviation = np.sqrt(np.clip(np.diag(covariance), 0, None))
    deviation[deviation <= 1e-7 * np.sqrt(np.diag(total)[1:] / n)] = 0
    used = np.flatnonzero(deviation[:-1]) if deviation[-1] else np.zeros(0, int)
    cxx, cxy = covariance[np.ix_(used, used)], covariance[used, -1]
    b = np.zeros(len(mean) - 1)
    if model == "ridge" and len(used):
        b[used] = np.linalg.solve(cxx + np.diag(penalty / deviation[-1] * deviation[used] ** 2), cxy)
    elif len(used):
        b[used] = lasso_from_moments(cxx, cxy, penalty)
    return np.concatenate([[b @ mean[:-1] - mean[-1]], -b, [1.0]])


def compare_penalties(data: DataFrame) -> tuple[list[tuple], list[tuple]]:
    """Rows (model, penalty, cv_rmse, test_rmse, best) and the best fits as (model, penalty, term, estimate).

    Ridge minimises sum(r^2)/(2n) + p/(2*sy) * sum((s_j*b_j)^2), lasso
    sum(r^2)/(2n) + p * sum(s_j*|b_j|); r are residuals, s_j and sy population
    standard deviations of the features and the label.
    """
    centre, sums = _moments_by_fold(data)
    none = np.zeros((len(TERMS) + 1, len(TERMS) + 1))
    test = sums.pop(-1, none)
    train = sum(sums.values(), none)

    def rmse(parts: list[tuple]) -> float | None:
        """Of several (fit, moments of the rows it scores)."""
        n = sum(total[0, 0] for _, total in parts)
        if n == 0 or any(fit is None for fit, _ in parts):
            return None
        return float(np.sqrt(max(sum(fit @ total @ fit for fit, total in parts), 0.0) / n))

    rows, fits = [], []
    for model in ("ridge", "lasso"):
        scores = [(p, rmse([(_fit(train - own, model, p), own) for own in sums.values()]), _fit(train, model, p))
                  for p in PENALTIES]
        best = min(((cv, p) for p, cv, _ in scores if cv is not None), default=(None, None))[1]
        for p, cv, fit in scores:
            rows.append((model, p, cv, rmse([(fit, test)]), p == best))
            if p == best:
                b = -fit[1:-1]
                estimates = [centre[-1] - fit[0] - b @ centre[:-1], *b]
                fits += [(model, p, term, float(x)) for term, x in zip(TERMS, estimates)]
    return rows, fits

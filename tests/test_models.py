"""Model jobs against exact solutions computed with NumPy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rigflow.plans import model_jobs

TERMS = ["intercept", "p1", "p2", "c1", "c2", "phase_difference"]


@pytest.fixture(scope="module")
def scaled(spark, data_dir):
    """(X, y, w, is_train, experiment_id) of the scaled training rows at sf0.1."""
    base = spark.sparkContext.getCheckpointDir() + "/models-fixture"
    data = model_jobs._scaled(spark, f"{data_dir}/sf0.1", base)
    rows = data.select("experiment_id", "label", "weight", "features", "is_train").collect()
    X = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.array([np.nan if r["weight"] is None else r["weight"] for r in rows])
    t = np.array([r["is_train"] for r in rows])
    return X, y, w, t, base


def estimates(df):
    got = {r["term"]: r["estimate"] for r in df.collect()}
    return np.array([got[t] for t in TERMS])


def ols(X, y, w=None):
    A = np.column_stack([np.ones(len(X)), X])
    W = np.ones(len(X)) if w is None else w
    coef = np.linalg.solve(A.T @ (A * W[:, None]), A.T @ (W * y))
    return coef


def test_gaussian_glm_is_ordinary_least_squares(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    got = estimates(model_jobs.gaussian_glm_fit(spark, f"{data_dir}/sf0.1"))
    np.testing.assert_allclose(got, ols(X[t], y[t]), rtol=1e-6, atol=1e-8)


def test_weighted_least_squares(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    keep = t & np.isfinite(w) & (w > 0)
    got = estimates(model_jobs.weighted_least_squares(spark, f"{data_dir}/sf0.1"))
    np.testing.assert_allclose(got, ols(X[keep], y[keep], w[keep]), rtol=1e-6, atol=1e-8)


def lasso_cd(X, y, lam, sweeps=100000, tol=1e-13):
    """Coordinate descent for (1/2n)|y - b0 - Xb|^2 + lam * sy * sum_j s_j |b_j|."""
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    s = X.std(0)
    sy = y.std()
    b = np.zeros(p)
    col_sq = (Xc ** 2).sum(0) / n
    for _ in range(sweeps):
        moved = 0.0
        for j in range(p):
            r = yc - Xc @ b + Xc[:, j] * b[j]
            rho = (Xc[:, j] @ r) / n
            thr = lam * sy * s[j]
            new = np.sign(rho) * max(abs(rho) - thr, 0.0) / col_sq[j]
            moved = max(moved, abs(new - b[j]))
            b[j] = new
        if moved < tol:
            break
    return np.concatenate([[ym - xm @ b], b])


def test_lasso_converged_matches_coordinate_descent(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    expected = lasso_cd(X[t], y[t], 0.01)
    got = estimates(model_jobs.lasso_converged(spark, f"{data_dir}/sf0.1"))
    for g, e in zip(got, expected):
        if e == 0.0:
            assert abs(g) <= 1e-8
        else:
            assert math.isclose(g, e, rel_tol=1e-4, abs_tol=1e-8), (got, expected)


def test_ridge_and_lasso_beat_the_mean(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    A = np.column_stack([np.ones(len(X)), X])
    base = np.mean((y[~t] - y[t].mean()) ** 2)
    for job in (model_jobs.ridge_fit, model_jobs.lasso_fit):
        b = estimates(job(spark, f"{data_dir}/sf0.1"))
        assert np.all(np.isfinite(b))
        assert np.mean((y[~t] - A[~t] @ b) ** 2) < base


def test_coefficient_inference_standard_errors(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    A = np.column_stack([np.ones(t.sum()), X[t]])
    b = np.linalg.solve(A.T @ A, A.T @ y[t])
    resid = y[t] - A @ b
    n, p = A.shape
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(A.T @ A)))
    rows = {r["term"]: r for r in model_jobs.coefficient_inference(spark, f"{data_dir}/sf0.1").collect()}
    for i, term in enumerate(TERMS):
        assert math.isclose(rows[term]["estimate"], b[i], rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(rows[term]["std_error"], se[i], rel_tol=1e-6)
        assert math.isclose(rows[term]["t_value"], b[i] / se[i], rel_tol=1e-6)
        assert 0.0 <= rows[term]["p_value"] <= 1.0


def test_tree_laws(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    d = f"{data_dir}/sf0.1"
    preds = model_jobs.decision_tree_fit(spark, d).collect()
    assert len(preds) == int((~t).sum())
    values = {r["prediction"] for r in preds}
    assert len(values) <= 32
    lo, hi = y[t].min(), y[t].max()
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in preds)
    sweep = {r["max_depth"]: r for r in model_jobs.tree_depth_sweep(spark, d).collect()}
    assert set(sweep) == {3, 4, 5}
    for r in sweep.values():
        assert math.isclose(r["rmse"], math.sqrt(r["mse"]), rel_tol=1e-12)
    imp = model_jobs.tree_feature_importances(spark, d).collect()
    assert len(imp) == 15
    for depth in (3, 4, 5):
        total = sum(r["importance"] for r in imp if r["max_depth"] == depth)
        assert math.isclose(total, 1.0, rel_tol=1e-9) or total == 0.0


def test_flow_regression_report(spark, data_dir, scaled):
    X, y, w, t, _ = scaled
    report = {r["model"]: r for r in model_jobs.flow_regression(spark, f"{data_dir}/sf0.1").collect()}
    assert set(report) == {"tree_depth3", "tree_depth4", "tree_depth5", "gaussian_glm", "ridge", "lasso"}
    for r in report.values():
        assert r["n"] == int((~t).sum())
        assert math.isclose(r["rmse"] ** 2, r["mse"], rel_tol=1e-9)
    # The unpenalised fit's test error follows from the exact solution.
    A = np.column_stack([np.ones(len(X)), X])
    b = ols(X[t], y[t])
    mse = np.mean((y[~t] - A[~t] @ b) ** 2)
    assert math.isclose(report["gaussian_glm"]["mse"], mse, rel_tol=1e-6)
    assert math.isclose(report["gaussian_glm"]["r2"], 1 - mse / np.var(y[~t]), rel_tol=1e-6)


def test_predict_unlabelled_flow_is_least_squares(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    train = model_jobs.training_table(spark, d).collect()
    feats = ["p1", "p2", "c1", "c2", "phase_difference"]
    X = np.array([[r[f] for f in feats] for r in train])
    y = np.array([r["label"] for r in train])
    b = ols(X, y)
    out = model_jobs.predict_unlabelled_flow(spark, d).collect()
    assert out, "expected unlabelled experiments at sf0.1"
    from rigflow.operators import features as feat
    from rigflow.sources import tables
    fx = {r["experiment_id"]: r for r in feat.file_features(tables.signal_files(spark, d)).collect()}
    for r in out:
        f = fx[r["experiment_id"]]
        expected = b[0] + sum(b[i + 1] * f[name] for i, name in enumerate(feats))
        assert math.isclose(r["prediction"], expected, rel_tol=1e-6, abs_tol=1e-6)

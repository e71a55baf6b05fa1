"""Least squares and regression trees on made-up rows, against NumPy and a plain search for the best cuts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.operators import least_squares, models, trees


def _rows(spark, x, y, weights=None):
    weights = np.ones(len(y)) if weights is None else weights
    return spark.createDataFrame(
        [(k, row.tolist(), float(v), float(w)) for k, (row, v, w) in enumerate(zip(x, y, weights))],
        "experiment_id long, x array<double>, label double, weight double").repartition(7).cache()


def _expected(x, y, w):
    """Estimates and standard errors, from centred columns in extended precision."""
    x, y = x.astype(np.longdouble), y.astype(np.longdouble)
    means = (w[:, None] * x).sum(0) / w.sum()
    a = np.column_stack([np.ones(len(x)), x - means]) * np.sqrt(w)[:, None]
    q = np.linalg.inv((a.T @ a).astype(float))
    b = q @ (a.T @ (y * np.sqrt(w))).astype(float)
    noise = ((y * np.sqrt(w) - a @ b) ** 2).sum() / (len(y) - a.shape[1])
    turn = np.eye(a.shape[1])
    turn[0, 1:] = -means
    return turn @ b, np.sqrt(np.diag(turn @ q @ turn.T) * float(noise))


@pytest.mark.parametrize("spread", [1.0, 1e-3, 1e-6])
def test_least_squares_with_a_feature_of_tiny_spread(spark, spread):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 5)) * [1, spread, 5, 2, 1] + [0, 1e5, 3, 1, 2]
    y = x[:, 0] * 3 + (x[:, 1] - 1e5) / spread + x[:, 4] + rng.normal(size=len(x))
    w = rng.integers(1, 4, len(x)).astype(float)
    fitted = least_squares.fit(_rows(spark, x, y, w), F.col("x"), weight="weight")
    estimates, errors = _expected(x, y, w)
    np.testing.assert_allclose([fitted.intercept, *fitted.coefficients], estimates, rtol=1e-6)
    np.testing.assert_allclose(fitted.std_errors, errors, rtol=1e-6)


def test_fits_that_are_not_unique(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 5))
    y = x.sum(1)
    for column in (np.full(300, 3.7), 2 * x[:, 0] + 1, x[:, 1] - x[:, 2]):
        dependent = np.column_stack([x[:, :4], column])
        assert least_squares.fit(_rows(spark, dependent, y), F.col("x")) is None
    assert least_squares.fit(_rows(spark, x[:5], y[:5]), F.col("x")) is None
    assert least_squares.fit(_rows(spark, x[:0], y[:0]), F.col("x")) is None
    exact = least_squares.fit(_rows(spark, x[:6], y[:6]), F.col("x"))
    np.testing.assert_allclose(exact.coefficients, np.ones(5), rtol=1e-9)
    assert exact.degrees == 0 and exact.std_errors is None


def test_p_values_of_a_known_distribution(spark):
    # Student's t with one degree of freedom: P(|T| > 1) = 1/2; with two: P(|T| > sqrt 2) = 1 - 1/sqrt 2
    for degrees, t, p in ((1, 1.0, 0.5), (2, 2**0.5, 1 - 0.5**0.5)):
        fitted = least_squares.Fit(t, np.full(5, -t), degrees, np.ones(6))
        assert [row[3] for row in least_squares.inference(spark, fitted)] == pytest.approx([p] * 6, rel=1e-12)


def _plain_tree(x, y, cuts, depth, k=1):
    """Every node's number, cut and label moments, by trying all thresholds on the rows."""
    out = {k: (None, None, len(y), y.mean(), y.var())}
    errors = {}
    for j, values in enumerate(cuts):
        for t in values:
            left = x[:, j] <= t
            if depth and 0 < left.sum() < len(y):
                errors[j, t] = len(y) * y.var() - left.sum() * y[left].var() - (~left).sum() * y[~left].var()
    if errors and max(errors.values()) > 1e-9:
        j, t = max(errors, key=errors.get)
        left = x[:, j] <= t
        out[k] = (j, t, *out[k][2:])
        out |= _plain_tree(x[left], y[left], cuts, depth - 1, 2 * k) | _plain_tree(x[~left], y[~left], cuts, depth - 1, 2 * k + 1)
    return out


@pytest.fixture(scope="module")
def curved():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12_000, 5)) * [1, 1e-9, 1e12, 1, 1]
    x[:, 3] = rng.integers(-2, 3, len(x))  # few values, ties
    x[:, 4] = 0.0
    return x, np.sin(3 * x[:, 0]) + x[:, 3] * (x[:, 2] > 0) + rng.normal(size=len(x)) / 10


def test_tree_equals_a_plain_search_however_rows_are_stored(spark, curved, monkeypatch):
    x, y = curved
    ranks = [int(np.ceil(len(x) * k / 32)) - 1 for k in range(1, 32)]
    cuts = [np.unique(np.sort(column)[ranks]) for column in x.T]
    cuts = [c[c < column.max()] for c, column in zip(cuts, x.T)]
    rows = _rows(spark, x, y)
    assert all(np.array_equal(a, b) for a, b in zip(trees.quantiles(rows.select("x")), cuts))
    expected = _plain_tree(x, y, cuts, 4)
    order = np.argsort(y)
    monkeypatch.setattr(trees, "FETCHED_VALUES", 300)  # more refinements
    for stored in (rows, _rows(spark, x[order], y[order]).coalesce(1)):
        tree = trees.fit(stored, F.col("x"), 4)
        assert {k: (n.feature, n.threshold, n.n) for k, n in tree.nodes.items()} == {k: n[:3] for k, n in expected.items()}
        for k, node in tree.nodes.items():
            assert (node.mean, node.variance) == pytest.approx(expected[k][3:], rel=1e-9, abs=1e-12)


def test_a_tree_cut_back_is_the_shallower_fit(spark, curved):
    x, y = curved
    rows = _rows(spark, x[:2000], y[:2000])
    deep = trees.fit(rows, F.col("x"), 5)
    for depth in (0, 1, 3):
        short = trees.fit(rows, F.col("x"), depth)
        assert short.nodes.keys() == deep.cut_back(depth).nodes.keys()
        a, b = (rows.select("experiment_id", t.predict(F.col("x")).alias("p")).orderBy("experiment_id").toPandas()["p"]
                for t in (short, deep.cut_back(depth)))
        np.testing.assert_allclose(a, b, rtol=1e-12)
    assert deep.importances().sum() == pytest.approx(1) and deep.importances()[4] == 0


def test_all_models_score_a_row_in_one_pass(spark, curved):
    x, y = curved
    rows = _rows(spark, x[:500], y[:500])
    vectors = models.assemble(rows.select("experiment_id", "label", *(F.col("x")[j].alias(f"f{j}") for j in range(5))),
                              [f"f{j}" for j in range(5)], "features")
    tree = trees.fit(rows, F.col("x"), 2)
    line = least_squares.Fit(1.0, np.array([2.0, 0, 0, 1.0, 0]), 9, np.ones(6))
    scored = models.score(vectors, {"tree": tree, "line": line, "penalised": line._replace(degrees=None), "none": None})
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("InMemoryRelation") == 1
    got = {(r.model, r.experiment_id): r for r in scored.collect()}
    assert len(got) == 2000
    leaves = np.array([r.leaf for r in rows.orderBy("experiment_id").select(tree.leaf(F.col("x")).alias("leaf")).collect()])
    for k in range(500):
        own = y[:500][leaves == leaves[k]]
        assert (got["tree", k].prediction, got["tree", k].variance) == pytest.approx((own.mean(), own.var()), rel=1e-9)
        assert got["line", k].prediction == got["line", k].link_prediction == pytest.approx(1 + 2 * x[k, 0] + x[k, 3])
        assert got["penalised", k].link_prediction is None and got["none", k].prediction is None

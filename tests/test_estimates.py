"""Flow estimates and backtests against plain NumPy on the same rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.operators import estimates, flow_meter, least_squares, models
from rigflow.operators.features import file_features
from rigflow.operators.labels import is_train
from rigflow.plans import estimate_jobs, file_jobs
from rigflow.schemas import FEATURES, FLOW_LABELS_DDL, MODEL_NAMES
from rigflow.sources import tables

FEATURES_DDL = "experiment_id bigint, " + ", ".join(f"{f} double" for f in FEATURES) + ", arrived_at timestamp"


def line(x, y):
    """Least squares with intercept; None if it is not unique."""
    a = np.column_stack([np.ones(len(x)), x]) if len(x) else np.zeros((0, 2))
    if len(a) < a.shape[1] or np.linalg.matrix_rank(a) < a.shape[1]:
        return None
    return np.linalg.lstsq(a, y, rcond=None)[0]


def value(fit, x):
    return fit[0] + np.asarray(x) @ fit[1:]


def near(got, want, rel=1e-6):
    return got is None if want is None else got == pytest.approx(want, rel=rel, abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def rig(spark, data_dir, request):
    """The folder, each experiment's features, and its usable label rows."""
    folder = f"{data_dir}/{request.param}"
    features = {r.experiment_id: r for r in file_features(tables.signal_files(spark, folder), require_all=False).collect()}
    labels = [r for r in tables.flow_labels(spark, folder).collect()
              if r.experiment_id is not None and r.label is not None and math.isfinite(r.label)]
    return folder, features, labels


def whole(row):
    return row is not None and all(row[f] is not None for f in FEATURES)


def vector(row, names=FEATURES):
    return [row[f] for f in names]


def test_incomplete_experiments_use_what_they_have(spark, rig):
    folder, features, labels = rig
    rows = [(features[r.experiment_id], r.label) for r in labels if whole(features.get(r.experiment_id))]
    ids = spark.createDataFrame([(f.experiment_id,) for f, _ in rows], "k bigint").distinct()
    train = {r.k: r.t for r in ids.select("k", is_train(F.col("k")).alias("t")).collect()}
    got = {r.experiment_id: r for r in estimate_jobs.incomplete_flow_estimates(spark, folder).collect()}
    assert set(got) == {k for k, f in features.items() if 0 < sum(f[c] is not None for c in FEATURES) < 5} and got
    for k, r in got.items():
        names = [c for c in FEATURES if features[k][c] is not None]
        assert r.features == names
        sides = {side: [(vector(f, names), y) for f, y in rows if train[f.experiment_id] == side] for side in (True, False)}
        fit = line(np.array([x for x, _ in sides[True]]), np.array([y for _, y in sides[True]]))
        errors = [] if fit is None else [value(fit, x) - y for x, y in sides[False]]
        assert near(r.prediction, None if fit is None else value(fit, vector(features[k], names)))
        assert near(r.test_rmse, np.sqrt(np.mean(np.square(errors))) if errors else None)


def test_weekly_backtest_replays_the_campaign(spark, rig):
    folder, features, labels = rig
    weeks = {}
    for r in labels:
        f = features.get(r.experiment_id)
        if whole(f):
            day = max(r.measured_at, f.arrived_at).date()
            weeks.setdefault(day - timedelta(days=day.weekday()), []).append((r.experiment_id, vector(f), r.label))
    got = {r.week: r for r in estimate_jobs.weekly_backtest(spark, folder).collect()}
    assert set(got) == set(weeks)
    before = []
    for week in sorted(weeks):
        known = {k for k, _, _ in before}
        test = [(x, y) for k, x, y in weeks[week] if k not in known]
        r = got[week]
        assert (r.n_train, r.n_test) == (len(before), len(test))
        y = np.array([y for *_, y in before])
        fit = line(np.array([x for _, x, _ in before]), y) if test else None
        errors = None if fit is None else np.array([value(fit, x) - y for x, y in test])
        assert near(r.mae, None if fit is None else np.abs(errors).mean(), 1e-5)
        assert near(r.rmse, None if fit is None else np.sqrt((errors**2).mean()), 1e-5)
        plain = np.sqrt(np.mean([(label - y.mean()) ** 2 for _, label in test])) if before and test else None
        assert near(r.baseline_rmse, plain)
        before += weeks[week]


def test_later_labels_never_change_a_week(spark):
    # made-up campaign: two experiments a day for 40 days
    rng = np.random.default_rng(3)
    start = datetime(2026, 1, 5, 12)
    x = rng.normal(size=(80, 5))
    features = spark.createDataFrame(
        [(k, *map(float, row), start + timedelta(days=k // 2)) for k, row in enumerate(x)], FEATURES_DDL)

    def backtest(last):
        labels = [(k, float(x[k].sum() + rng_noise[k]) if k < 70 else last, None, start, None) for k in range(80)]
        rows = estimates.weekly_rows(features, spark.createDataFrame(labels, FLOW_LABELS_DDL))
        return sorted(map(tuple, estimates.weekly_backtest(rows).collect()))

    rng_noise = rng.normal(size=80)
    calm, wild = backtest(0.0), backtest(-1e200)
    assert calm[:-1] == wild[:-1] and len(calm) == 6 and calm[-1] != wild[-1]


def test_retrained_models_are_compared_on_stored_cases(spark, rig, scratch):
    folder, features, labels = rig
    got = {r.model: r for r in estimate_jobs.retrain_comparison(spark, folder, f"{scratch}/run").collect()}
    stored = tables.predictions(spark, folder).distinct().collect()
    scored = {r.experiment_id for r in stored}
    train = [(vector(features[r.experiment_id]), r.label) for r in labels
             if r.experiment_id not in scored and whole(features.get(r.experiment_id))]
    fit = line(np.array([x for x, _ in train]), np.array([y for _, y in train]))
    assert set(got) == set(MODEL_NAMES)
    for name, r in got.items():
        cases = [c for c in stored if c.model == name and whole(features.get(c.experiment_id))]
        assert r.n == len(cases)
        assert near(r.old_mae, np.mean([abs(c.label - c.prediction) for c in cases]) if cases else None)
        assert r.better == (r.new_rmse < r.old_rmse)
        if name == "gaussian_glm":
            errors = np.array([c.label - value(fit, vector(features[c.experiment_id])) for c in cases])
            assert near(r.new_rmse, np.sqrt((errors**2).mean()))
    # the saved models give the predictions that were written
    written = spark.read.parquet(f"{scratch}/run/predictions")
    loaded = models.load_models(spark, f"{scratch}/run/models")
    again = estimates.rescored(tables.predictions(spark, folder), spark.read.parquet(f"{scratch}/run/features"), loaded)
    assert sorted(map(str, again.collect())) == sorted(map(str, written.collect()))
    assert spark.read.parquet(f"{scratch}/run/curves").columns == ["x", "series", "value"]


def test_flow_timeline_of_logged_recordings(spark, rig):
    folder, _, labels = rig
    phases = {r.experiment_id: r.phase_difference for r in file_jobs.phase_differences(spark, folder).collect()}
    rows = [(phases[r.experiment_id], r.label) for r in labels if phases.get(r.experiment_id) is not None]
    fit = line(np.array([[x] for x, _ in rows]), np.array([y for _, y in rows]))
    values, starts = {}, {}
    for log in (tables.sample_log(spark, folder), tables.endurance_log(spark, folder)):
        for r in log.where("channel in ('Sensor3', 'Sensor4')").toLocalIterator():
            window = (r.experiment_id, r.sample_idx // 1000)
            values.setdefault(window, {}).setdefault(r.sample_idx, {}).setdefault(r.channel, set()).add(r.value)
            starts[window] = min(starts.get(window, r.logged_at), r.logged_at)
    want, passed = {}, {}
    for window in sorted(values):
        pairs = [[*(next(iter(v)) for _, v in sorted(found.items()))] for _, found in sorted(values[window].items())
                 if len(found) == 2 and all(len(v) == 1 for v in found.values())]
        pairs = np.array([p for p in pairs if None not in p and np.isfinite(p).all()])
        if len(pairs):
            r = np.corrcoef(pairs.T)[0, 1] if len(pairs) > 1 and np.ptp(pairs, axis=0).all() else None
            want[window] = len(pairs), None if r is None else fit[0] + fit[1] * math.acos(max(-1, min(1, r)))
    got = {(r.experiment_id, r.window_idx): r for r in estimate_jobs.flow_timeline(spark, folder).collect()}
    assert set(got) == set(want)
    for (experiment, index), (n, flow) in sorted(want.items()):
        r, start = got[experiment, index], starts[experiment, index]
        if experiment in passed:
            mass, last_flow, last_start = passed[experiment]
            mass = None if mass is None or last_flow is None else mass + last_flow * (start - last_start).total_seconds() / 3600
        else:
            mass = 0.0
        passed[experiment] = mass, flow, start
        assert r.n == n and r.started_at == start and near(r.flow, flow) and near(r.mass_g, mass)


def test_running_mass_over_many_stretches(spark):
    # made-up flows: one window an hour, some windows without a row
    start = datetime(2026, 3, 1)
    rows = [(e, k, 1, start + timedelta(hours=k), None if (e, k) == (2, 18) else float(k + e))
            for e in (1, 2) for k in range(40) if k % 7 != 3]
    flows = spark.createDataFrame(rows, "experiment_id bigint, window_idx bigint, n bigint, started_at timestamp, flow double")
    small = sorted(map(tuple, flow_meter.with_mass(flows, 4).collect()))
    assert small == sorted(map(tuple, flow_meter.with_mass(flows).collect())) and len(small) == len(rows)
    assert [r[5] is None for r in small if r[0] == 2] == [r[1] > 18 for r in small if r[0] == 2]
    assert [r[5] for r in small if r[0] == 1][:5] == [0.0, 1.0, 3.0, 3.0 + 2 * 3.0, 9.0 + 5.0]


def test_no_rows(spark):
    none = spark.createDataFrame([], FEATURES_DDL)
    labels = spark.createDataFrame([], FLOW_LABELS_DDL)
    assert estimates.weekly_backtest(estimates.weekly_rows(none, labels)).collect() == []
    labelled = models.join_labels(none, labels)
    assert estimates.incomplete_estimates(none, labelled, labelled).collect() == []
    assert set(models.fit_all(labelled).values()) == {None}
    assert least_squares.solve(None) is None

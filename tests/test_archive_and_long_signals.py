"""Label CSVs, archived campaigns, penalties and logged signals that are too long for one task."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.operators import label_files, long_dft
from rigflow.operators import sample_log as slog
from rigflow.operators.labels import split_fraction
from rigflow.plans import archive_jobs, file_jobs, log_jobs, model_jobs
from rigflow.schemas import SAMPLE_LOG_DDL
from rigflow.sources import tables


def test_label_files_with_quotes_marks_and_any_column_order(spark):
    # made-up label files
    files = [
        ("/a/FlowLabel.csv", '\ufeffNote, LABEL ,index,Weight\r\n"a, ""b""\r\nc",1.5, 7 ,2\r\n\r\n,n/a,8,1\r\nx,2,9,\r\n'),
        ("/a/FlowLabel.csv", '\ufeffNote, LABEL ,index,Weight\r\n"a, ""b""\r\nc",1.5, 7 ,2\r\n\r\n,n/a,8,1\r\nx,2,9,\r\n'),
        ("/b/FlowLabel.csv", 'Index,Label\n1.5,3\n4,1e1\n4,1e1\n5,0x1p3\n6,inf\n7'),
        ("/c/FlowLabel.csv", ""), ("/c/row1.csv", "1,2"),
    ]
    got = label_files.typed_labels(label_files.label_records(spark.createDataFrame(files, "path string, body string"))).collect()
    assert sorted((tuple(r)[1:] for r in got), key=str) == sorted([
        (7, 1.5, 2.0, 'a, "b"\r\nc', None), (8, None, 1.0, None, "bad_label"), (9, 2.0, None, "x", None),
        (None, 3.0, None, None, "no_experiment"), (4, 10.0, None, None, None), (4, 10.0, None, None, None),
        (5, None, None, None, "bad_label"), (6, math.inf, None, None, "bad_label"), (7, None, None, None, "bad_label")], key=str)


def test_dft_peak_of_long_signals_of_any_length(spark):
    rng = np.random.default_rng(5)
    signals = {n: rng.normal(3, 1, n) for n in (1, 63, 64, 65, 257, 1024, 4999)}  # 257 and 4999 are primes
    rows = [(n, "Sensor3", 3 * k, float(v), None) for n, x in signals.items() for k, v in enumerate(x)]
    rows += [(2, "Sensor4", k, math.nan if k == 150 else 1.0, None) for k in range(200)]
    blocks = slog.signal_blocks(spark.createDataFrame(rows, SAMPLE_LOG_DDL), 500)
    got = {r.experiment_id: r for r in long_dft.dft_peaks(blocks, 64).collect()}
    assert got.pop(2).peak is None and set(got) == set(signals)
    for n, x in signals.items():
        assert got[n].n_samples == n and math.isclose(got[n].peak, np.abs(np.fft.fft(x)).max(), rel_tol=1e-11)


def test_signal_blocks_and_phase_timeline(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    log = tables.sample_log(spark, d)
    joined = {}
    for r in sorted(slog.signal_blocks(log, 100).collect(), key=lambda r: r.block):
        assert len(r.samples) <= 100 and r.first_idx // 100 == r.block
        joined.setdefault((r.experiment_id, r.channel), []).extend(r.samples)
    whole = {(r.experiment_id, r.channel): r.samples for r in log_jobs.sample_log_signals(spark, d).collect()}
    assert str(sorted(joined.items())) == str(sorted(whole.items()))

    values = {(r.experiment_id, r.channel, r.sample_idx): r.value for r in slog.positions(log).collect()}
    windows = {}
    for (e, channel, k), x in values.items():
        if channel == "Sensor3" and (e, "Sensor4", k) in values:
            windows.setdefault((e, k // 1000), []).append((x, values[e, "Sensor4", k]))
    got = {(r.experiment_id, r.window_idx): r for r in slog.log_phase_timeline(log).collect()}
    assert set(got) == set(windows)
    for key, pairs in windows.items():
        assert got[key].n == len(pairs)
        good = len(pairs) > 1 and all(v is not None and math.isfinite(v) for p in pairs for v in p) and np.ptp(pairs, axis=0).all()
        want = math.acos(np.clip(np.corrcoef(np.array(pairs).T)[0, 1], -1, 1)) if good else None
        assert got[key].phase_difference == (want if want is None else pytest.approx(want, abs=1e-7))


def test_tasks_group_a_bounded_number_of_logged_rows(spark, monkeypatch):
    monkeypatch.setattr(slog, "TASK_ROWS", 5000, raising=False)
    log = spark.range(200_000).selectExpr(
        "id % 10 experiment_id", "concat('Sensor', id % 2 + 3) channel", "id div 10 sample_idx", "cast(id as double) value",
        "timestamp'2024-01-01' logged_at")  # a made-up log
    blocks = slog.signal_blocks(log, 100).groupBy(F.spark_partition_id()).agg(F.sum(F.size("samples")).alias("n")).collect()
    assert sum(r.n for r in blocks) == 200_000 and max(r.n for r in blocks) < 3 * 5000


def test_a_long_log_is_dealt_without_sorting_it_first(spark, monkeypatch):
    monkeypatch.setattr(slog, "TASK_ROWS", 500)
    log = spark.range(200_000).withColumnRenamed("id", "sample_idx")
    assert slog.deal(log, "sample_idx").rdd.getNumPartitions() == 200  # Spark sorts rows for more partitions than these
    monkeypatch.setattr(slog, "MOST_TASK_ROWS", 800)
    assert slog.deal(log, "sample_idx").rdd.getNumPartitions() == 250


def test_covariance_groups_the_log_by_position(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = slog.log_covariance_phases(
            tables.sample_log(spark, d), tables.flow_labels(spark, d))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # the exchange next to the scan of the log is printed before that scan and after all others of its branch
    log_scan = plan.index("sample_log.parquet")
    nearest = [line for line in exchanges if plan.index(line) < log_scan][-1]
    assert "sample_idx" in nearest


def test_ridge_penalties_equal_direct_fits(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.1"
    got = model_jobs.tune_penalties(spark, d, f"{scratch}/run").collect()
    rows = spark.read.parquet(f"{scratch}/run/scaled").withColumn("u", split_fraction(F.col("experiment_id"))).collect()
    x, y, u = np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows]), np.array([r.u for r in rows])

    def errors(train, test, p):
        xm, ym = x[train].mean(0), y[train].mean()
        a, b = x[train] - xm, y[train] - ym
        w = np.linalg.solve(a.T @ a / len(a) + np.diag(p / b.std() * a.var(0)), a.T @ b / len(a))
        return y[test] - ym - (x[test] - xm) @ w

    for r in got:
        if r.model == "ridge":
            folds = [errors((u < 0.8) & (np.floor(5 * u) != k), np.floor(5 * u) == k, r.penalty) for k in range(4)]
            assert math.isclose(r.cv_rmse, np.sqrt(np.mean(np.concatenate(folds) ** 2)), rel_tol=1e-7)
            assert math.isclose(r.test_rmse, np.sqrt(np.mean(errors(u < 0.8, u >= 0.8, r.penalty) ** 2)), rel_tol=1e-7)
    for model in ("ridge", "lasso"):
        best, = (r for r in got if r.model == model and r.best)
        assert best.cv_rmse == min(r.cv_rmse for r in got if r.model == model)
    fits = spark.read.parquet(f"{scratch}/run/models").where("model = 'lasso'").collect()
    fit = {r.term: r.estimate for r in fits}
    test = y[u >= 0.8] - fit.pop("intercept") - x[u >= 0.8] @ [fit[c] for c in ("p1", "p2", "c1", "c2", "phase_difference")]
    assert math.isclose(next(r.test_rmse for r in got if r.model == "lasso" and r.best), np.sqrt(np.mean(test**2)), rel_tol=1e-7)


def test_archive_run_from_raw_files_to_curves(spark, data_dir, scratch):
    out = f"{scratch}/run"
    got = sorted(archive_jobs.archive_training_run(spark, f"{data_dir}/sf0.1", out).collect())
    assert [r.x for r in got] == list(range(len(got))) and len(got) > 10
    assert [(r.label, r.experiment_id) for r in got] == sorted((r.label, r.experiment_id) for r in got)
    rows = spark.read.parquet(f"{out}/scaled").collect()
    train = [r for r in rows if r.is_train]
    x = np.array([[1, *r.features] for r in train])
    b = np.linalg.lstsq(x, np.array([r.label for r in train]), rcond=None)[0]
    features = {r.experiment_id: r.features for r in rows}
    low, high = min(r.label for r in train), max(r.label for r in train)
    for r in got:
        assert math.isclose(r.gaussian_glm, b @ [1, *features[r.experiment_id]], rel_tol=1e-6)
        assert all(low <= r[f"tree_depth{k}"] <= high for k in (3, 4, 5))
    assert spark.read.parquet(f"{out}/report").count() == 6
    assert spark.read.parquet(f"{out}/curves").count() == 5 * len(got)


def test_quarantine_summary_counts_every_unusable_file(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    got = archive_jobs.quarantine_summary(spark, d).where("feed = 'signal_files'").groupBy("reason").sum("n").collect()
    statuses = file_jobs.signal_validation(spark, d).where("status <> 'ok'").groupBy("status").count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, statuses))

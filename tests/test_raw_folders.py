"""Jobs on raw folders, very long files and recordings, and repeated runs.  All recordings are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.functions.tokens import parse_body
from rigflow.operators import sample_log, unified
from rigflow.plans import file_jobs, model_jobs, report_jobs
from rigflow.sources.long_files import scan_long_signals


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)


@pytest.fixture(scope="module")
def rig(tmp_path_factory):
    """Sensor directories of 60 experiments and their label file, whose flow follows from both pressures."""
    root = str(tmp_path_factory.mktemp("rig"))
    rng = np.random.default_rng(5)
    labels = ["Index,Label,Weight,Note"]
    for k in range(1, 61):
        for channel in range(1, 5):
            signal = rng.normal(channel * k % 7 + rng.random(), 1, 12)
            _write(f"{root}/Sensor{channel}/row{k}.csv", ",".join(map(str, signal)) + ("," if k % 2 else "\n"))
        labels.append(f'{k},{k % 7 + rng.random()},1,"made up, for the test"')
    _write(f"{root}/FlowLabel.csv", "\n".join([*labels, "61,n/a,,", ""]))
    return root


def test_from_sensor_directories_to_a_model_report(spark, rig, scratch):
    features = file_jobs.feature_folders_roundtrip(spark, rig)
    assert features.count() == 60 and features.where("p1 is null or phase_difference is null").count() == 0
    trained = {r.model: r for r in model_jobs.flow_regression(spark, rig, f"{scratch}/run").collect()}
    report = {r.model: r for r in report_jobs.model_report(spark, f"{scratch}/run").collect()}
    assert len(report) == 6
    for name, row in report.items():
        assert row.n == trained[name].n and row.rmse == pytest.approx(trained[name].rmse)
    assert report_jobs.worst_predictions(spark, f"{scratch}/run", 2).count() == 12


def test_a_repeated_run_adds_its_phases_once(spark, rig, scratch):
    table = f"{scratch}/phases"

    def stored():
        return sorted((r.experiment_id, r.run) for r in spark.read.parquet(table).collect())

    file_jobs.covariance_phases(spark, rig, table, f"{scratch}/out", "monday")
    first = stored()
    assert first == [(k, "monday") for k in range(1, 61)]
    # a run that was stopped has left some of its files
    left = [os.path.join(d, f) for d, _, files in os.walk(table) for f in files if f.startswith("part-")]
    part = spark.read.parquet(*left).where("experiment_id < 20")
    part.withColumn("run", F.lit("tuesday")).write.mode("append").partitionBy("run").parquet(table)
    for _ in range(2):
        file_jobs.covariance_phases(spark, rig, table, f"{scratch}/out", "tuesday")
        assert stored() == sorted([*first, *((k, "tuesday") for k in range(1, 61))])
    file_jobs.covariance_phases(spark, rig, table, f"{scratch}/out")
    assert len(stored()) == 180


BODIES = ["1,2,3", " 1.5 , x,,nan\n", "1,2,", "1,2,\r\n", "1,2,,", "1,2,,\n", "", " \n", ",", ",,", "7", "7,\n", "1,\n2"]


def test_files_are_cut_anywhere_and_keep_their_positions(spark, scratch):
    rng = np.random.default_rng(6)
    bodies = [*BODIES, ",".join(f"{v:.{k % 9}f}" for k, v in enumerate(rng.normal(0, 1000, 20_000)))]
    for k, body in enumerate(bodies):
        _write(f"{scratch}/Sensor1/row{k}.csv", body)
    expected = spark.createDataFrame(list(enumerate(bodies)), "file int, body string").select(
        "file", F.posexplode(parse_body(F.col("body"))).alias("sample_idx", "value"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # a dozen splits
        numbers = scan_long_signals(spark, f"{scratch}/Sensor1")
        assert numbers.rdd.getNumPartitions() > 10
        got = numbers.select(F.regexp_extract("path", r"row(\d+)\.csv$", 1).cast("int").alias("file"), "sample_idx", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, expected.collect())))


def test_long_recordings_are_paired_by_rank_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(unified, "BLOCK", 50)
    rng = np.random.default_rng(7)
    rows, signals = [], {}
    for experiment, size in ((1, 1.0), (2, 1e-90), (3, 1e150), (4, 1.0), (5, 0.0)):
        for channel in range(1, 5):
            kept = np.flatnonzero(rng.random(900) > 0.1)[: 700 + (experiment == 4) * channel]  # positions lost at random
            values = rng.normal(size=len(kept)) * size
            if channel == 4 and len(kept) == len(signals[experiment, 3]):
                values = values + signals[experiment, 3]
            signals[experiment, channel] = values
            rows += [(experiment, f"Sensor{channel}", int(k), float(v)) for k, v in zip(kept, values)]
    log = spark.createDataFrame(rows, "experiment_id long, channel string, sample_idx long, value double")
    sample_log.signal_blocks(log, 50).write.parquet(f"{scratch}/blocks")
    features = unified.log_features(spark.read.parquet(f"{scratch}/blocks"), limit=256)
    got = {r.experiment_id: r for r in features.collect()}
    assert len(got) == 5
    for experiment in (1, 2, 3):
        x, y = (signals[experiment, k] / np.abs(signals[experiment, k]).max() for k in (3, 4))
        assert got[experiment].phase_difference == pytest.approx(np.arccos(np.corrcoef(x, y)[0, 1]), rel=1e-9)
        assert got[experiment].p1 == pytest.approx(signals[experiment, 1].mean(), rel=1e-9)
        assert got[experiment].c1 == pytest.approx(np.abs(np.fft.fft(signals[experiment, 3])).max(), rel=1e-6)
    assert got[4].phase_difference is None and got[5].phase_difference is None and got[5].p2 == 0.0


def test_streamed_phases_do_not_depend_on_units():
    from rigflow.streaming import experiments

    phase = next(c.cell_contents for c in experiments._state_function(False).__closure__
                 if getattr(c.cell_contents, "__name__", "") == "phase")
    x, y = np.array([1.0, 2, 3, 5]), np.array([2.0, 1, 4, 4])
    for size in (1e-90, 1.0, 1e160):
        assert phase(size * x, size * y) == pytest.approx(np.arccos(np.corrcoef(x, y)[0, 1]))

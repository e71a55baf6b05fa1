"""Merged run folders against a plain Python version, on small made-up archives and on the tables."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from rigflow.plans import archive_jobs
from rigflow.sources import tables


def _tokens(body: str) -> list[str]:
    text = body.rstrip().removesuffix(",")
    return [t.strip() for t in text.split(",")] if text else []


def _numbers(tokens: list[str] | None) -> np.ndarray | None:
    if not tokens or not all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t) for t in tokens):
        return None
    return np.array(tokens, float)


def _expected(files: dict[str, str]) -> dict:
    saves = defaultdict(dict)
    for path, body in files.items():
        if found := re.search(r"/Sensor([1-4])/row([0-9]+)\.csv$", path):
            saves[int(found[2])].setdefault(int(found[1]), []).append(_tokens(body))
    out = {}
    for experiment_id, channels in saves.items():
        if len(channels) < 4:
            continue
        signals, conflicts = {}, 0
        for channel, found in channels.items():
            longest = max(found, key=len)
            agree = all(longest[: len(t)] == t for t in found)
            conflicts += not agree
            signals[channel] = _numbers(longest if agree else None)
        means = [None if signals[c] is None else signals[c].mean() for c in (1, 2)]
        peaks = [None if signals[c] is None else np.abs(np.fft.fft(signals[c])).max() for c in (3, 4)]
        x, y = signals[3], signals[4]
        phase = None
        if x is not None and y is not None and len(x) == len(y) > 1 and np.ptp(x) and np.ptp(y):
            phase = np.arccos(np.clip(np.corrcoef(x, y)[0, 1], -1, 1))
        out[experiment_id] = (sum(len(f) > 1 for f in channels.values()), conflicts, *means, *peaks, phase)
    return out


def _compare(rows: list, expected: dict) -> None:
    assert sorted(r["experiment_id"] for r in rows) == sorted(expected)
    for row in rows:
        want = expected[row["experiment_id"]]
        assert tuple(row)[1:3] == want[:2]
        for got, value in zip(tuple(row)[3:], want[2:]):
            assert (got is None) == (value is None), row
            assert value is None or got == pytest.approx(value, rel=1e-9, abs=1e-6), row


def test_saves_of_one_channel(spark, tmp_path):
    # made-up recordings: resaved from the start, equal copies, conflicts, blank saves and odd tokens
    files = {f"/run{run}/Sensor{c}/row{name}.csv": body for run, c, name, body in [
        (1, 1, "1", "1,2,3,"), (2, 1, "0001", "1, 2,3,4\r\n"), (1, 2, "1", "5"), (1, 3, "1", "1,2,4"), (1, 4, "1", "3,1,1"),
        (1, 1, "2", "1,2"), (2, 1, "2", "1,3,4"), (1, 2, "2", "7,8"), (1, 3, "2", ""), (2, 3, "2", "1,5"), (1, 4, "2", "1d,2"),
        (1, 1, "3", "1,2"), (2, 1, "3", "1,3"), (1, 2, "3", "2"), (2, 2, "3", "2"), (3, 2, "3", "2"),
        (1, 3, "3", "1,1.0"), (2, 3, "3", "1,1"), (1, 4, "3", ""),
        (1, 1, "4", "12,2"), (2, 1, "4", "1"), (1, 2, "4", "9"), (1, 3, "4", "1,2"), (1, 4, "4", "2,1"),
        (1, 1, "5", "1"), (1, 2, "5", "1"), (1, 3, "5", "1,2"),
    ]}
    # a made-up label file with a quoted note
    labels = {"/run1/FlowLabel.csv": 'Label,Index,Note\n2.5,1,"slow, then ""fast"""\n0.1,2,\nx,3,\n'}
    rows = [(path, body) for path, body in (files | labels).items()]
    listed = spark.createDataFrame(rows + rows[:5], "path string, body string").selectExpr(
        "path", "body", "cast(length(body) as bigint) size_bytes", "timestamp'2024-01-01' arrived_at")
    listed.write.parquet(str(tmp_path / "archive_files.parquet"))
    out = str(tmp_path / "out")
    _compare(archive_jobs.consolidate_archive(spark, str(tmp_path), out).collect(), _expected(files))

    campaign = f"{out}/campaign"
    merged = {(int(r.path.split("/row")[1][:-4]), r.path.split("/")[-2]): r.body for r in tables.signal_files(spark, campaign).collect()}
    assert len(merged) == 19 and merged[1, "Sensor1"] == "1, 2,3,4\r\n"
    assert merged[2, "Sensor1"].strip() == ""
    assert {tuple(r)[:2] + (r.operator_note,) for r in tables.flow_labels(spark, campaign).collect()} == {
        (1, 2.5, 'slow, then "fast"'), (2, 0.1, None)}
    assert {r.path for r in spark.read.parquet(f"{out}/quarantine").collect()} == {
        f"/run{run}/Sensor{c}/row{name}.csv" for run, c, name in [
            (1, 1, 2), (2, 1, 2), (1, 1, 3), (2, 1, 3), (1, 3, 3), (2, 3, 3), (1, 1, 4), (2, 1, 4)]}


def test_archive_without_files(spark, data_dir, tmp_path):
    tables.archive_files(spark, f"{data_dir}/sf0.001").limit(0).write.parquet(str(tmp_path / "archive_files.parquet"))
    assert archive_jobs.consolidate_archive(spark, str(tmp_path)).count() == 0


def test_whole_archive(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = {r.path: r.body for r in tables.archive_files(spark, folder).select("path", "body").distinct().collect()}
    _compare(archive_jobs.consolidate_archive(spark, folder).collect(), _expected(files))

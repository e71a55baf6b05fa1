"""Parsing, statistics and spectra on small hand-built signals, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.functions.paths import channel_of, experiment_id_of
from rigflow.functions.spectral import dct_peak, fft_peak, fft_spectrum, with_dct
from rigflow.functions.stats import (
    aligned_covariance,
    array_mean,
    correlation,
    phase_from_correlation,
)
from rigflow.functions.tokens import body_tokens, is_valid_signal, parse_body
from rigflow.operators.signals import fft_spectra


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_recording_paths(spark):
    paths = [
        "/data/flowrig/Sensor3/row6912.csv",
        "/data/flowrig/Sensor1/row0000006912.csv",
        "/data/flowrig/narrow_band/Sensor2/row5.csv",
        "/data/flowrig/Sensor4/notes-1123.txt",
        "/data/flowrig/Sensor4/.row12.csv.crc",
        "/data/flowrig/Sensor4/row12.csv.tmp",
        "/data/flowrig/Sensor4/row12.csv.bak",
        "/data/flowrig/sensor4/row12.csv",
        "/data/flowrig/Sensor5/row12.csv",
    ]
    df = one_col(spark, paths, "path string").select(
        "path", experiment_id_of(F.col("path")).alias("id"), channel_of(F.col("path")).alias("ch")
    )
    got = {r["path"]: (r["id"], r["ch"]) for r in df.collect()}
    assert got[paths[0]] == (6912, "Sensor3")
    assert got[paths[1]] == (6912, "Sensor1")
    assert got[paths[2]] == (5, "Sensor2")
    for p in paths[3:]:
        assert got[p] == (None, None)


BODIES = {
    "1,2,3\n": [1.0, 2.0, 3.0],
    "1, 2e0,3,": [1.0, 2.0, 3.0],
    "1,2,3,\r\n": [1.0, 2.0, 3.0],
    "": [],
    ",": [],
    "1,x,3": [1.0, None, 3.0],
    "1,,3": [1.0, None, 3.0],
    "1.2.3,-,n/a,ERR": [None, None, None, None],
    "nan,INF,-inf": ["nan", math.inf, -math.inf],
    "1d,0x1p3": [None, None],
    "-1.5e-3, +.5 ,5.": [-0.0015, 0.5, 5.0],
}


def test_body_parsing(spark):
    df = one_col(spark, list(BODIES), "body string").select(
        "body", parse_body(F.col("body")).alias("s"), body_tokens(F.col("body")).alias("t")
    )
    for r in df.collect():
        want = BODIES[r["body"]]
        got = ["nan" if (v is not None and math.isnan(v)) else v for v in r["s"]]
        assert got == want, r["body"]
        assert len(r["t"]) == len(want)


def test_validity_and_mean(spark):
    rows = [[1.0, 2.0, 3.0, 4.0], [], None, [1.0, None], [1.0, float("nan")], [7.0], [1.0, float("inf")]]
    df = one_col(spark, rows, "s array<double>").select(
        "s",
        is_valid_signal(F.col("s")).alias("ok"),
        array_mean(F.when(is_valid_signal(F.col("s")), F.col("s"))).alias("m"),
    )
    got = [(r["ok"], r["m"]) for r in df.collect()]
    assert got == [(True, 2.5), (False, None), (False, None), (False, None), (False, None), (True, 7.0), (False, None)]


TWO = [
    ([1, 2, 3, 4], [2, 4, 6, 8], 1.0, 3.333333333, None),
    ([1, 2, 3, 4], [4, 3, 2, 1], -1.0, -1.666666667, None),
    ([1, 2, 3, 4], [1, 3, 2, 4], 0.8, 1.333333333, None),
    ([0, 1, 0, -1], [1, 0, -1, 0], 0.0, 0.0, math.pi / 2),
    ([2, 2, 2, 2], [1, 2, 3, 4], None, 0.0, math.pi / 2),
    ([1, 2, 3, 4], [1, 3, 2], None, 0.5, math.acos(0.5)),
    ([5], [6], None, None, None),
]


def test_correlation_covariance_and_phase(spark):
    df = spark.createDataFrame(
        [([float(v) for v in x], [float(v) for v in y]) for x, y, *_ in TWO], "x array<double>, y array<double>"
    )
    r = correlation(F.col("x"), F.col("y"))
    out = df.select(
        r.alias("r"),
        phase_from_correlation(r).alias("phase"),
        aligned_covariance(F.col("x"), F.col("y")).alias("cov"),
    ).collect()
    for row, (_, _, want_r, want_cov, _) in zip(out, TWO):
        if want_r is None:
            assert row["r"] is None and row["phase"] is None
        else:
            assert math.isclose(row["r"], want_r, abs_tol=1e-12)
            assert math.isclose(row["phase"], math.acos(want_r), abs_tol=1e-6)
        if want_cov is None:
            assert row["cov"] is None
        else:
            assert math.isclose(row["cov"], want_cov, abs_tol=1e-8)


def brute_dft(x):
    n = len(x)
    k = np.arange(n)
    return np.abs(np.exp(-2j * np.pi * np.outer(k, k) / n) @ np.asarray(x))


def brute_dct(x):
    n = len(x)
    k = np.arange(n)[:, None]
    m = np.arange(n)[None, :]
    s = np.where(k == 0, np.sqrt(1.0 / n), np.sqrt(2.0 / n))
    return (s * np.cos(np.pi * (m + 0.5) * k / n)) @ np.asarray(x)


SIGNALS = [
    [1.0, 2.0, 3.0, 4.0],
    [-1.0, -2.0, -3.0, -4.0],
    [0.0, 1.0, 0.0, -1.0],
    [2.0, 2.0, 2.0, 2.0],
    [1.0, -2.0, 4.0],
    [7.0],
] + [np.random.default_rng(i).normal(size=n).tolist() for i, n in enumerate([2, 5, 16, 127, 1000])]


def test_spectra_match_brute_force_sums(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SIGNALS)], "i int, s array<double>")
    df = with_dct(df, "s", "dct", F.lit(True))
    out = df.select(
        "i",
        fft_spectrum(F.col("s")).alias("fft"),
        fft_peak(F.col("s")).alias("peak"),
        "dct",
        dct_peak(F.col("dct")).alias("dpeak"),
    ).collect()
    for r in out:
        x = SIGNALS[r["i"]]
        f = brute_dft(x)
        d = brute_dct(x)
        np.testing.assert_allclose(r["fft"], f, atol=1e-9 * max(f.max(), 1.0))
        assert math.isclose(r["peak"], f.max(), rel_tol=1e-9, abs_tol=1e-9)
        np.testing.assert_allclose(r["dct"], d, atol=1e-9 * max(np.abs(d).max(), 1.0))
        assert math.isclose(r["dpeak"], d.max(), rel_tol=1e-9, abs_tol=1e-9)
        # Parseval for both transforms; symmetry and shift invariance of the DFT.
        n = len(x)
        assert math.isclose(sum(v * v for v in r["fft"]), n * sum(v * v for v in x), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(sum(v * v for v in r["dct"]), sum(v * v for v in x), rel_tol=1e-9, abs_tol=1e-9)
        for k in range(1, n):
            assert math.isclose(r["fft"][k], r["fft"][n - k], rel_tol=1e-9, abs_tol=1e-9)


def test_known_peaks(spark):
    want = {0: 10.0, 1: 10.0, 2: 2.0, 3: 8.0, 4: 5.196152, 5: 7.0}
    want_dct = {0: 5.0, 1: 2.230442, 2: 0.923880, 3: 4.0, 4: 3.674235, 5: 7.0}
    df = spark.createDataFrame([(i, SIGNALS[i]) for i in want], "i int, s array<double>")
    df = with_dct(df, "s", "dct", F.lit(True)).select("i", fft_peak(F.col("s")).alias("p"), dct_peak(F.col("dct")).alias("d"))
    for r in df.collect():
        assert math.isclose(r["p"], want[r["i"]], abs_tol=1e-6)
        assert math.isclose(r["d"], want_dct[r["i"]], abs_tol=1e-6)


def test_invalid_signals_give_null_peaks(spark):
    df = spark.createDataFrame([(None,), ([],)], "s array<double>")
    df = with_dct(df, "s", "dct", is_valid_signal(F.col("s")))
    out = df.select(fft_peak(F.col("s")).alias("p"), dct_peak(F.col("dct")).alias("d")).collect()
    assert all(r["p"] is None and r["d"] is None for r in out)


@pytest.mark.parametrize("shift", [1, 7])
def test_phase_laws(spark, shift):
    rng = np.random.default_rng(shift)
    x = rng.normal(size=50)
    y = 0.3 * x + rng.normal(size=50)
    df = spark.createDataFrame(
        [(x.tolist(), y.tolist()), (y.tolist(), x.tolist()), ((3.0 * x + 100.0).tolist(), (0.5 * y - 7.0).tolist())],
        "x array<double>, y array<double>",
    )
    phases = [r[0] for r in df.select(phase_from_correlation(correlation(F.col("x"), F.col("y")))).collect()]
    assert math.isclose(phases[0], phases[1], abs_tol=1e-12)
    assert math.isclose(phases[0], phases[2], abs_tol=1e-9)
    assert 0.0 <= phases[0] <= math.pi


def test_spectra_take_signals_one_by_one(spark):
    signals = {k: np.random.default_rng(k).normal(size=k) for k in range(1, 40)}
    df = spark.createDataFrame([(k, x.tolist()) for k, x in signals.items()], "id bigint, samples array<double>")
    files = df.selectExpr("concat('/Sensor3/row', id, '.csv') path", "array_join(samples, ',') body", "timestamp'2024-01-01' arrived_at")
    spectra = fft_spectra(files)
    got = {r.experiment_id: r.magnitudes for r in spectra.collect()}
    assert set(got) == set(signals)
    for k, x in signals.items():
        np.testing.assert_allclose(got[k], np.abs(np.fft.fft(x)), atol=1e-9)
    # a column function would get thousands of signals in one batch
    assert "ArrowEvalPython" not in spectra._jdf.queryExecution().executedPlan().toString()

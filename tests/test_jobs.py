"""Jobs without reference SQL, checked against brute force, exact round trips and laws."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.functions.stats import correlation
from rigflow.schemas import SAMPLE_LOG_DDL
from rigflow.streaming import sample_log
from rigflow.operators import merge
from rigflow.operators.ranking import global_row_number
from rigflow.plans import file_jobs, label_jobs, log_jobs
from rigflow.plans.reference_sql import reference_sql


def signals(data_dir, folder="sf0.01"):
    """Valid (experiment_id, channel) -> samples, from the reference parsing SQL."""
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW signal_files AS SELECT * FROM read_parquet('{data_dir}/{folder}/signal_files.parquet')"
    )
    rel = con.sql(reference_sql("ingest_signal_files"))
    out = {}
    for eid, ch, _, samples, valid in rel.fetchall():
        if valid:
            out[(eid, ch)] = np.array(samples, dtype=float)
    return out


def dct_brute(x):
    n = len(x)
    k = np.arange(n)[:, None]
    m = np.arange(n)[None, :]
    s = np.where(k == 0, np.sqrt(1.0 / n), np.sqrt(2.0 / n))
    return (s * np.cos(np.pi * (m + 0.5) * k / n)) @ x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spectra_jobs(spark, data_dir, folder):
    sig = signals(data_dir, folder)
    d = f"{data_dir}/{folder}"
    fft = {(r[0], r[1]): r[2] for r in file_jobs.fft_spectrum(spark, d).collect()}
    assert set(fft) == set(sig)
    for key, x in sig.items():
        want = np.abs(np.fft.fft(x))
        np.testing.assert_allclose(fft[key], want, atol=1e-9 * want.max())
    dct = {(r[0], r[1]): r[2] for r in file_jobs.dct_spectrum(spark, d).collect()}
    assert set(dct) == set(sig)
    for key, x in list(sig.items())[:12]:
        want = dct_brute(x)
        np.testing.assert_allclose(dct[key], want, atol=1e-9 * np.abs(want).max())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_magnitude_jobs(spark, data_dir, folder):
    sig = signals(data_dir, folder)
    d = f"{data_dir}/{folder}"
    comp = {r["experiment_id"]: r for r in file_jobs.magnitude_comparison(spark, d).collect()}
    fftm = {r["experiment_id"]: r for r in file_jobs.fft_magnitudes(spark, d).collect()}
    dctm = {r["experiment_id"]: r for r in file_jobs.dct_magnitudes(spark, d).collect()}
    assert set(comp) == set(fftm) == set(dctm)
    for eid, r in comp.items():
        for ch, f_col, d_col in (("Sensor3", "fft_c1", "dct_c1"), ("Sensor4", "fft_c2", "dct_c2")):
            x = sig.get((eid, ch))
            if x is None:
                assert r[f_col] is None and r[d_col] is None
                continue
            f = np.abs(np.fft.fft(x)).max()
            assert math.isclose(r[f_col], f, rel_tol=1e-9)
            assert math.isclose(r[d_col], dct_brute(x).max(), rel_tol=1e-9, abs_tol=1e-9)
        assert fftm[eid]["c1"] == r["fft_c1"] or math.isclose(fftm[eid]["c1"], r["fft_c1"], rel_tol=1e-12)
        assert dctm[eid]["c2"] == r["dct_c2"] or math.isclose(dctm[eid]["c2"], r["dct_c2"], rel_tol=1e-12)


def test_feature_folders_roundtrip_reads_back_what_was_computed(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    back = {r["experiment_id"]: r for r in file_jobs.feature_folders_roundtrip(spark, d).collect()}
    pm = {r["experiment_id"]: r for r in file_jobs.pressure_means(spark, d).collect()}
    ph = {r["experiment_id"]: r for r in file_jobs.phase_differences(spark, d).collect()}
    fm = {r["experiment_id"]: r for r in file_jobs.fft_magnitudes(spark, d).collect()}
    assert set(back) == set(pm) & set(ph) & set(fm)
    for eid, r in back.items():
        assert r["p1"] == pm[eid]["p1"] and r["p2"] == pm[eid]["p2"]
        assert r["phase_difference"] == ph[eid]["phase_difference"]
        assert r["c1"] == fm[eid]["c1"] and r["c2"] == fm[eid]["c2"]


def test_feature_folder_refuses_to_overwrite(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    out = f"{scratch}/pressure"
    file_jobs.pressure_means(spark, d, out=out)
    with pytest.raises(Exception):
        file_jobs.pressure_means(spark, d, out=out)
    file_jobs.pressure_means(spark, d, out=out, mode="overwrite")


def test_global_row_number_with_heavy_ties(spark):
    rng = np.random.default_rng(3)
    # Made-up labels: a third of the rows share one value.
    labels = np.where(rng.random(3000) < 0.34, 5.0, np.round(rng.normal(5, 2, 3000), 1))
    df = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(labels)], "experiment_id long, label double")
    got = global_row_number(df.repartition(7), ["label", "experiment_id"], "x").collect()
    expected = sorted(((v, i) for i, v in enumerate(labels)))
    by_x = sorted(got, key=lambda r: r["x"])
    assert [r["x"] for r in by_x] == list(range(len(labels)))
    assert [(r["label"], r["experiment_id"]) for r in by_x] == [(float(v), i) for v, i in expected]


def test_label_quantiles_rank_bound(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    labels = [r[0] for r in spark.read.parquet(f"{d}/flow_labels.parquet").select("label").collect()]
    finite = sorted(v for v in labels if v is not None and math.isfinite(v))
    n = len(finite)
    rows = sorted(label_jobs.label_quantiles(spark, d).collect())
    assert [round(r["quantile"], 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(finite) if v == r["label"]]
        assert any(abs(k - r["quantile"] * n) <= 0.01 * n + 1 for k in ranks)
    assert [r["label"] for r in rows] == sorted(r["label"] for r in rows)


def test_upsert_is_order_free_and_idempotent(spark):
    # Made-up listings: copies, a tie on arrival time, a late replacement, a stray file.
    rows = [
        ("/d/Sensor1/row1.csv", "1,2", "2026-02-02 00:00:00"),
        ("/d/Sensor1/row1.csv", "1,2", "2026-02-02 00:00:00"),
        ("/d/Sensor1/row01.csv", "3,4", "2026-02-02 00:00:00"),
        ("/d/Sensor2/row1.csv", "5", "2026-02-03 00:00:00"),
        ("/d/Sensor2/row1.csv", "6,x", "2026-02-09 00:00:00"),
        ("/d/Sensor2/notes-1.txt", "n", "2026-02-10 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "path string, body string, arrived_at string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at")
    )
    one = merge.upsert(None, merge.batch_winners(df))
    current = None
    for i in range(len(rows)):
        batch = df.where(F.col("arrived_at") == F.lit(rows[i][2]).cast("timestamp"))
        current = merge.upsert(current, merge.batch_winners(batch))
    again = merge.upsert(current, merge.batch_winners(df))

    def key(r):
        return (r["experiment_id"], r["channel"])

    for table in (current, again):
        assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    got = {key(r): r for r in one.collect()}
    assert got[(1, "Sensor1")]["path"] == "/d/Sensor1/row1.csv"
    assert got[(1, "Sensor2")]["samples"] == [6.0, None]


def test_merge_job_applies_files_that_arrive_in_a_finished_period(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.01"
    table, early = f"{scratch}/signals", f"{scratch}/early"
    cols = ["experiment_id", "channel", "path", "arrived_at"]
    full = sorted(map(tuple, file_jobs.merge_signal_files(spark, d).select(*cols).collect()))
    files = spark.read.parquet(f"{d}/signal_files.parquet")
    files.where(F.crc32(F.col("path").cast("binary")) % 3 > 0).write.parquet(f"{early}/signal_files.parquet")
    partial = file_jobs.merge_signal_files(spark, early, table=table, batch_days=28)
    assert 0 < partial.count() < len(full)
    for days in (7, 14):
        again = file_jobs.merge_signal_files(spark, d, table=table, batch_days=days)
        assert sorted(map(tuple, again.select(*cols).collect())) == full


def test_merge_job_writes_only_the_ranges_that_a_batch_touches(spark, scratch):
    # made-up files of experiments in three ranges; the second delivery replaces one channel and brings a note
    def deliver(folder, rows):
        spark.createDataFrame(rows, "path string, body string, arrived_at string").selectExpr(
            "path", "body", "cast(length(body) as bigint) size_bytes", "cast(arrived_at as timestamp) arrived_at"
        ).write.parquet(f"{scratch}/{folder}/signal_files.parquet")

    first = [(f"/a/Sensor1/row{k}.csv", f"{k},1", "2026-01-05") for k in (7, 12_345, 99_000)]
    later = [("/b/Sensor1/row12345.csv", "5", "2026-03-01"), ("/b/Sensor1/notes.txt", "x", "2026-03-01")]
    deliver("one", first)
    deliver("two", first + later)
    table = f"{scratch}/signals"
    assert file_jobs.merge_signal_files(spark, f"{scratch}/one", table=table).count() == 3
    got = file_jobs.merge_signal_files(spark, f"{scratch}/two", table=table)
    assert sorted((r.experiment_id, r.samples) for r in got.collect()) == [(7, [7.0, 1.0]), (12_345, [5.0]), (99_000, [99_000.0, 1.0])]
    written = [sorted(p.name for p in v.glob("table/range=*")) for v in sorted(Path(table).glob("v=*"))]
    assert written == [["range=0", "range=1", "range=9"], ["range=1"]]


def test_logger_streams_keep_late_rows_and_drop_late_repeats(spark, scratch):
    # made-up feed: the third file brings a row that is days late and repeats of both earlier files
    one, late, two = (1, "Sensor1", 0, 1.0, "2026-02-09 00:00:00"), (1, "Sensor1", 1, 4.0, "2026-02-02 00:00:00"), (
        1, "Sensor1", 2, None, "2026-02-09 01:00:00")
    for k, rows in enumerate([[one], [two, two], [one, late, two]]):
        spark.createDataFrame(rows, "experiment_id long, channel string, sample_idx long, value double, logged_at string").withColumn(
            "logged_at", F.col("logged_at").cast("timestamp")).write.parquet(f"{scratch}/feed/{k}")
        feed = spark.readStream.schema(SAMPLE_LOG_DDL).parquet(f"{scratch}/feed/*/*.parquet")
        sample_log.start_sample_log_ingest(feed, f"{scratch}/rows", f"{scratch}/c1").awaitTermination()
        sample_log.start_channel_means(feed, f"{scratch}/means", f"{scratch}/c2").awaitTermination()
    stored = sample_log.stored_samples(spark, f"{scratch}/rows").select("sample_idx", "value")
    assert sorted(map(tuple, stored.collect())) == [(0, 1.0), (1, 4.0), (2, None)]
    mean = sample_log.current_channel_means(spark, f"{scratch}/means").first()
    assert (mean.n_rows, mean.n_bad, mean["mean"]) == (3, 1, 2.5)


def test_correlation_does_not_depend_on_units(spark):
    for size in (1e-90, 1.0, 1e160):
        x, y = ([size * v for v in values] for values in ((1.0, 2.0, 3.0, 5.0), (2.0, 1.0, 4.0, 4.0)))
        got = spark.createDataFrame([(x, y)], "x array<double>, y array<double>").select(correlation(F.col("x"), F.col("y"))).first()[0]
        assert abs(got - np.corrcoef([1, 2, 3, 5], [2, 1, 4, 4])[0, 1]) < 1e-12


def test_unified_signals_and_experiment_features(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    uni = log_jobs.unified_signals(spark, d)
    ingest = file_jobs.ingest_signal_files(spark, d)
    logged = log_jobs.sample_log_signals(spark, d)
    assert uni.where("source = 'file'").count() == ingest.count()
    assert uni.where("source = 'log'").count() == logged.count()
    feats = log_jobs.experiment_features(spark, d)
    assert feats.select("experiment_id", "source").distinct().count() == feats.count()
    files_part = {r["experiment_id"] for r in feats.where("source = 'file'").collect()}
    phases = {r["experiment_id"] for r in file_jobs.phase_differences(spark, d).collect()}
    assert files_part <= phases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logger_features_match_numpy(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sample_log AS SELECT * FROM read_parquet('{d}/sample_log.parquet')")
    arrays = {}
    for eid, ch, _, _, _, samples, valid in con.sql(reference_sql("sample_log_signals")).fetchall():
        arrays[(eid, ch)] = np.array(samples, dtype=float) if valid else None
    got = {r["experiment_id"]: r for r in log_jobs.experiment_features(spark, d).where("source = 'log'").collect()}
    complete = {e for e, _ in arrays if all((e, f"Sensor{k}") in arrays for k in range(1, 5))}
    assert set(got) == complete
    for eid in complete:
        p1, p2, x, y = (arrays[(eid, f"Sensor{k}")] for k in range(1, 5))
        r = got[eid]
        for value, sig in ((r["p1"], p1), (r["p2"], p2)):
            assert (value is None) if sig is None else math.isclose(value, sig.mean(), rel_tol=1e-9)
        for value, sig in ((r["c1"], x), (r["c2"], y)):
            assert (value is None) if sig is None else math.isclose(value, np.abs(np.fft.fft(sig)).max(), rel_tol=1e-9)
        usable = (
            x is not None and y is not None and len(x) == len(y) and len(x) >= 2
            and x.min() != x.max() and y.min() != y.max()
        )
        if not usable:
            assert r["phase_difference"] is None
        else:
            c = np.corrcoef(x, y)[0, 1]
            assert math.isclose(r["phase_difference"], math.acos(max(-1.0, min(1.0, c))), abs_tol=1e-7)

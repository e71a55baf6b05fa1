"""Jobs over the recorded sensor files.

Each job takes a session and the folder that holds the rig's tables, writes
what the job is for (feature folders, the signals table, a quarantine) and
returns its result as a DataFrame read back from what it wrote, so the caller
never recomputes the spectra.  Output locations default to a fresh folder
under the session's shared checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.functions.paths import experiment_id_of
from rigflow.operators import features as feat
from rigflow.operators import merge
from rigflow.operators import signals as sig
from rigflow.schemas import C_CHANNELS, PRESSURE_CHANNELS
from rigflow.session import exists, join_path, list_names, run_dir, write_text
from rigflow.sources import feature_folders as ff
from rigflow.sources import tables

PHASE_TABLE_DDL = "experiment_id bigint, phase_delta double, run string"


def _out(spark: SparkSession, out, job: str) -> str:
    return out or run_dir(spark, job)


def pressure_means(spark: SparkSession, tables_dir: str, out=None, mode=None) -> DataFrame:
    """Mean of Sensor1 and Sensor2 per experiment, written as a CSV folder (index,p1,p2)."""
    path = _out(spark, out, "pressure_means")
    ff.write_pressure_folder(feat.pressure_means(tables.signal_files(spark, tables_dir, PRESSURE_CHANNELS)), path, mode)
    return ff.read_pressure_folder(spark, path)


def fft_magnitudes(spark: SparkSession, tables_dir: str, out=None, mode=None) -> DataFrame:
    """Peak DFT magnitude of Sensor3 and Sensor4, written headerless as key,c1,key,c2."""
    path = _out(spark, out, "fft_magnitudes")
    ff.write_magnitude_folder(feat.fft_magnitudes(tables.signal_files(spark, tables_dir, C_CHANNELS)), path, mode)
    return ff.read_magnitude_folder(spark, path)


def phase_differences(spark: SparkSession, tables_dir: str, out=None, mode=None) -> DataFrame:
    """Arccosine of the C-channel correlation, written headerless as key,phase_difference."""
    path = _out(spark, out, "phase_differences")
    ff.write_phase_folder(feat.phase_differences(tables.signal_files(spark, tables_dir, C_CHANNELS)), path, mode)
    return ff.read_phase_folder(spark, path)


def dct_magnitudes(spark: SparkSession, tables_dir: str, out=None, mode=None) -> DataFrame:
    """Largest signed DCT-II coefficient of Sensor3 and Sensor4, written headerless as key,c1,c2."""
    path = _out(spark, out, "dct_magnitudes")
    ff.write_dct_folder(feat.dct_magnitudes(tables.signal_files(spark, tables_dir, C_CHANNELS)), path, mode)
    return ff.read_dct_folder(spark, path)


def feature_folders_roundtrip(spark: SparkSession, tables_dir: str, out=None) -> DataFrame:
    """Write the pressure, magnitude and phase folders, read them back and join them.

    The five features are computed in one pass and staged as Parquet; the three
    folders are written from that stage, read back by field position and
    joined on the key.
    """
    base = _out(spark, out, "feature_folders")
    features = feat.file_features(tables.signal_files(spark, tables_dir), require_all=False)
    stage = join_path(base, "features.parquet")
    features.write.parquet(stage)
    staged = spark.read.parquet(stage)
    pressure = staged.where(F.col("has_Sensor1") & F.col("has_Sensor2"))
    c_pair = staged.where(F.col("has_Sensor3") & F.col("has_Sensor4"))
    ff.write_pressure_folder(pressure, join_path(base, "pressure"))
    ff.write_magnitude_folder(c_pair, join_path(base, "magnitude"))
    ff.write_phase_folder(c_pair, join_path(base, "phase"))
    p = ff.read_pressure_folder(spark, join_path(base, "pressure"))
    m = ff.read_magnitude_folder(spark, join_path(base, "magnitude"))
    ph = ff.read_phase_folder(spark, join_path(base, "phase"))
    return p.join(m, "experiment_id").join(ph, "experiment_id").select(
        "experiment_id", "p1", "p2", "c1", "c2", "phase_difference"
    )


def signal_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-0 Pearson correlation of Sensor3 and Sensor4 per experiment."""
    return feat.signal_correlation(tables.signal_files(spark, tables_dir))


def magnitude_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FFT peak and DCT peak of both C channels side by side."""
    return feat.magnitude_comparison(tables.signal_files(spark, tables_dir))


def fft_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full DFT magnitude spectrum of every valid signal."""
    return sig.fft_spectra(tables.signal_files(spark, tables_dir))


def dct_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full orthonormal DCT-II of every valid signal."""
    return sig.dct_spectra(tables.signal_files(spark, tables_dir))


def ingest_signal_files(spark: SparkSession, tables_dir: str, out=None, strict: bool = False) -> DataFrame:
    """Parse every recording into the typed signals table and quarantine unusable files.

    Writes ``signals`` (experiment_id, channel, n_samples, samples, valid) and
    ``quarantine`` (path, experiment_id, channel, reason) under ``out``.
    """
    base = _out(spark, out, "ingest_signal_files")
    files = tables.signal_files(spark, tables_dir)
    sig.signals_table(files, strict=strict).write.parquet(join_path(base, "signals"))
    sig.quarantine(files).write.parquet(join_path(base, "quarantine"))
    return spark.read.parquet(join_path(base, "signals"))


def signal_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct listed path."""
    return sig.signal_validation(tables.signal_files(spark, tables_dir))


def signal_samples_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recording exploded into one row per sample."""
    return sig.signal_samples_long(tables.signal_files(spark, tables_dir))


def aligned_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor3 and Sensor4 samples paired by position."""
    return sig.aligned_samples(tables.signal_files(spark, tables_dir))


def labelled_signal_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File counts and lengths of the signals of labelled experiments."""
    return sig.labelled_signal_lengths(
        tables.signal_files(spark, tables_dir), tables.flow_labels(spark, tables_dir)
    )


def incomplete_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded experiments that cannot enter training."""
    return sig.incomplete_experiments(
        tables.signal_files(spark, tables_dir), tables.flow_labels(spark, tables_dir)
    )


def first_labelled_experiments(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The lowest labelled experiments with both C channels, for a trial run."""
    return sig.first_labelled_experiments(
        tables.signal_files(spark, tables_dir), tables.flow_labels(spark, tables_dir), n
    )


def covariance_phases(spark: SparkSession, tables_dir: str, table=None, out=None, run=None) -> DataFrame:
    """Covariance phase of labelled experiments, appended to a typed feature table.

    The full result (experiment_id, n, covariance, phase_delta) is staged under
    a new folder of ``out``; its (experiment_id, phase_delta) rows are appended
    to ``table`` (by default ``<out>/phase_table``), marked with the name of the
    ``run``.  A run that was stopped and is repeated under its name adds only
    what is missing, so the table holds each of its rows once.
    """
    base = _out(spark, out, "covariance_phases")
    result = sig.covariance_phases(
        tables.signal_files(spark, tables_dir), tables.flow_labels(spark, tables_dir)
    )
    name = uuid.uuid4().hex[:12]
    stage = join_path(base, f"result-{name}")
    result.write.parquet(stage)
    staged = spark.read.parquet(stage)
    target = table or join_path(base, "phase_table")
    rows = staged.select(F.col("experiment_id").cast("bigint"), F.col("phase_delta").cast("double"))
    if run and exists(spark, target):
        done = spark.read.schema(PHASE_TABLE_DDL).parquet(target).where(F.col("run") == run)
        rows = rows.join(done.select("experiment_id"), "experiment_id", "left_anti")
    rows.withColumn("run", F.lit(run or name)).write.mode("append").partitionBy("run").parquet(target)
    return staged


def merge_signal_files(spark: SparkSession, tables_dir: str, table=None, batch_days: int = 14) -> DataFrame:
    """Upsert the listed files into a stored signals table, batch by batch in arrival order.

    The table remembers every (path, arrived_at) it has applied, and a run
    applies all others, whenever they arrived and however earlier runs were
    batched.  New files are taken in batches of ``batch_days`` days of arrival.
    Each batch writes a new version of the ranges of experiments that it
    touches, followed by a commit marker; a stopped job loses nothing and a
    repeated run changes nothing.  Returns the current table.
    """
    root = table or run_dir(spark, "merge_signal_files")
    files = tables.signal_files(spark, tables_dir)
    commits = join_path(root, "_commits")
    done = sorted(int(n) for n in list_names(spark, commits))

    def version(n: int) -> str:
        return join_path(root, f"v={n:012d}")

    def written(n: int) -> dict[str, str]:
        """Folders of the ranges that version ``n`` has written."""
        folder = join_path(version(n), "table")
        return {name: join_path(folder, name) for name in list_names(spark, folder) if name.startswith("range=")}

    def stored(folders) -> DataFrame:
        reader = spark.read.schema(merge.TABLE_DDL)
        return reader.parquet(*folders) if folders else spark.createDataFrame([], merge.TABLE_DDL)

    current = {name: folder for n in done for name, folder in written(n).items()}
    new = files.select("path", "arrived_at").distinct()
    if done:
        applied = spark.read.parquet(*(join_path(version(n), "applied") for n in done))
        new = new.join(applied, ["path", "arrived_at"], "left_anti")
    period = F.floor(F.unix_seconds("arrived_at") / F.lit(batch_days * 86400)).cast("bigint")
    # Fixed before the first batch is applied: one row per new file, without its body.
    listing = join_path(run_dir(spark, "merge_listing"), "new")
    new.withColumns({"period": period, "experiment_id": experiment_id_of(F.col("path"))}).write.parquet(listing)
    new = spark.read.parquet(listing)
    spans = new.groupBy("period").agg(F.min("arrived_at").alias("a"), F.max("arrived_at").alias("b")).orderBy("period")
    for n, span in enumerate(spans.collect(), done[-1] + 1 if done else 0):
        batch = new.where(F.col("period") == span["period"]).drop("period")
        listed = files.where(F.col("arrived_at").between(span["a"], span["b"]))
        winners = merge.batch_winners(listed.join(batch, ["path", "arrived_at"], "left_semi"))
        ranges = batch.select(merge.range_of("experiment_id").alias("range")).distinct().collect()
        before = [current[name] for name in (f"range={r['range']}" for r in ranges) if name in current]
        merge.upsert(stored(before), winners).withColumn("range", merge.range_of("experiment_id")).hint(
            "rebalance", "range").write.mode("overwrite").partitionBy("range").parquet(join_path(version(n), "table"))
        batch.drop("experiment_id").write.mode("overwrite").parquet(join_path(version(n), "applied"))
        write_text(spark, join_path(commits, f"{n:012d}"), version(n))
        current |= written(n)
    return stored(list(current.values()))

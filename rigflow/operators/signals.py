"""Typed signal tables built from the file listing, and checks on them.

The signals table has one row per (experiment_id, channel) with the parsed
samples; bad tokens stay as NULL elements in their position.  When two
different files claim the same key the key is ambiguous: its samples are NULL
and it is not valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.functions import spectral
from rigflow.functions.paths import channel_of, experiment_id_of, is_recording
from rigflow.functions.stats import acos_in_domain, aligned_covariance
from rigflow.functions.tokens import count_bad, is_valid_signal, parse_tokens, with_tokens
from rigflow.operators.recordings import (
    channel_value,
    group_keys,
    has_file,
    is_unique,
    labelled_only,
    label_experiments,
    pivot_channels,
    recording_files,
    with_signal,
)
from rigflow.schemas import C_CHANNELS, CHANNELS

S3, S4 = C_CHANNELS


def signals_table(files: DataFrame, strict: bool = False) -> DataFrame:
    """(experiment_id, channel, n_samples, samples, valid) per recorded key.

    With ``strict`` the job fails on the first token that is not a number.
    """
    per_file = with_signal(recording_files(files))
    if strict:
        n_null = F.size(F.filter(F.col("samples"), lambda v: v.isNull()))
        per_file = per_file.withColumn(
            "samples",
            F.when(
                n_null > 0,
                F.raise_error(F.concat(F.lit("bad token in "), F.col("path"))),
            ).otherwise(F.col("samples")),
        )
    grouped = group_keys(per_file, {"samples": F.col("samples")})
    samples = F.when(F.col("unique"), F.col("samples"))
    return grouped.select(
        "experiment_id",
        "channel",
        F.when(samples.isNotNull(), F.size(samples)).cast("int").alias("n_samples"),
        samples.alias("samples"),
    ).withColumn("valid", is_valid_signal(F.col("samples")))


def quarantine(files: DataFrame) -> DataFrame:
    """Files that do not yield a usable signal, one row per distinct path, with a reason.

    Reasons: not_recording, empty, ambiguous, bad_value.
    """
    report = signal_validation(files)
    return report.where(F.col("status") != "ok").select(
        "path", "experiment_id", "channel", F.col("status").alias("reason")
    )


def signal_validation(files: DataFrame) -> DataFrame:
    """One status per distinct listed path: not_recording, empty, ambiguous, bad_value or ok."""
    return file_statuses(files).drop("arrived_at")


def file_statuses(files: DataFrame) -> DataFrame:
    """The rows of :func:`signal_validation` with the time at which each file arrived."""
    path = F.col("path")
    listed = with_tokens(files.select("path", "body", "arrived_at"))
    per_file = listed.select(
        "path",
        "arrived_at",
        experiment_id_of(path).alias("experiment_id"),
        channel_of(path).alias("channel"),
        F.when(is_recording(path), F.size("tokens")).cast("int").alias("n_tokens"),
        F.when(is_recording(path), count_bad(parse_tokens(F.col("tokens"))))
        .cast("int")
        .alias("n_bad"),
    )
    # Copies of a path are identical; the partial aggregate drops them map-side.
    distinct_paths = per_file.groupBy("path").agg(
        F.first("experiment_id").alias("experiment_id"),
        F.first("channel").alias("channel"),
        F.first("n_tokens").alias("n_tokens"),
        F.first("n_bad").alias("n_bad"),
        F.first("arrived_at").alias("arrived_at"),
    )
    recorded = distinct_paths.where(F.col("experiment_id").isNotNull())
    claims = recorded.groupBy("experiment_id", "channel").agg(
        F.count("*").alias("n_paths")
    )
    joined = distinct_paths.join(claims, ["experiment_id", "channel"], "left")
    status = (
        F.when(F.col("experiment_id").isNull(), F.lit("not_recording"))
        .when(F.col("n_tokens") == 0, F.lit("empty"))
        .when(F.col("n_paths") > 1, F.lit("ambiguous"))
        .when(F.col("n_bad") > 0, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "path", "experiment_id", "channel", "n_tokens", "n_bad", status.alias("status"), "arrived_at"
    )


def signal_samples_long(files: DataFrame) -> DataFrame:
    """One row per token of every unambiguous recording: experiment_id, channel, sample_idx, value."""
    per_file = with_signal(recording_files(files))
    grouped = group_keys(per_file, {"samples": F.col("samples")}).where(F.col("unique"))
    exploded = grouped.select(
        "experiment_id", "channel", F.posexplode("samples").alias("sample_idx", "value")
    )
    return exploded.select(
        "experiment_id", "channel", F.col("sample_idx").cast("bigint"), "value"
    )


def aligned_samples(files: DataFrame) -> DataFrame:
    """Sensor3 (x) and Sensor4 (y) side by side by position, up to the shorter length."""
    per_file = with_signal(recording_files(files, C_CHANNELS))
    wide = pivot_channels(per_file, C_CHANNELS, {"samples": F.col("samples")})
    both = wide.where(is_unique(S3) & is_unique(S4)).select(
        "experiment_id",
        channel_value(S3, "samples").alias("x"),
        channel_value(S4, "samples").alias("y"),
    )
    n = F.least(F.size("x"), F.size("y"))
    zipped = F.arrays_zip(F.slice("x", 1, n).alias("x"), F.slice("y", 1, n).alias("y"))
    pairs = both.select("experiment_id", F.posexplode(zipped).alias("sample_idx", "p"))
    return pairs.select(
        "experiment_id",
        F.col("sample_idx").cast("bigint"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
    )


def labelled_signal_lengths(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled (experiment_id, channel): number of distinct files and token count."""
    recs = labelled_only(recording_files(files), labels)
    per_file = with_tokens(recs).select(
        "experiment_id", "channel", "path", F.size("tokens").cast("int").alias("n_tokens")
    )
    grouped = per_file.groupBy("experiment_id", "channel").agg(
        F.count_distinct("path").cast("int").alias("n_files"),
        F.first("n_tokens").alias("n_tokens"),
    )
    return grouped.select(
        "experiment_id",
        "channel",
        "n_files",
        F.when(F.col("n_files") == 1, F.col("n_tokens")).alias("n_samples"),
    )


def incomplete_experiments(files: DataFrame, labels: DataFrame) -> DataFrame:
    """File-recorded experiments that cannot enter training, with what they lack."""
    per_file = with_signal(recording_files(files)).select(
        "experiment_id", "channel", "path", "valid"
    )
    wide = pivot_channels(per_file, CHANNELS, {"valid": F.col("valid")})
    n_channels = sum(F.when(has_file(ch), 1).otherwise(0) for ch in CHANNELS)
    n_valid = sum(
        F.when(F.coalesce(channel_value(ch, "valid"), F.lit(False)), 1).otherwise(0)
        for ch in CHANNELS
    )
    labelled = (
        labels.where(F.col("experiment_id").isNotNull() & F.col("label").isNotNull())
        .select("experiment_id")
        .distinct()
        .withColumn("has_label", F.lit(True))
    )
    out = wide.select(
        "experiment_id",
        n_channels.cast("int").alias("n_channels"),
        n_valid.cast("int").alias("n_valid"),
    ).join(labelled, "experiment_id", "left")
    out = out.withColumn("has_label", F.coalesce(F.col("has_label"), F.lit(False)))
    return out.where((F.col("n_valid") < 4) | ~F.col("has_label"))


def first_labelled_experiments(files: DataFrame, labels: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` lowest labelled experiment ids that have files in both C channels.

    ``orderBy().limit()`` plans as a per-partition top-n, so no single task
    sorts all candidates.
    """
    recs = recording_files(files, C_CHANNELS).select("experiment_id", "channel", "path")
    wide = pivot_channels(recs, C_CHANNELS, {})
    both = wide.where(has_file(S3) & has_file(S4)).select("experiment_id")
    candidates = both.join(label_experiments(labels), "experiment_id", "left_semi")
    return candidates.orderBy("experiment_id").limit(n)


def covariance_phases(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Covariance of position-aligned Sensor3/Sensor4 samples and its arccosine.

    Only experiments named in the label table are read.  n is the number of
    aligned pairs; the covariance is NULL when n < 2 or either signal is
    invalid, the phase when the covariance lies outside [-1, 1].
    """
    recs = labelled_only(recording_files(files, C_CHANNELS), labels)
    per_file = with_signal(recs)
    wide = pivot_channels(
        per_file, C_CHANNELS, {"samples": F.col("samples"), "valid": F.col("valid")}
    )
    both = wide.where(has_file(S3) & has_file(S4)).select(
        "experiment_id",
        channel_value(S3, "samples").alias("x"),
        channel_value(S4, "samples").alias("y"),
        F.coalesce(channel_value(S3, "valid"), F.lit(False)).alias("x_valid"),
        F.coalesce(channel_value(S4, "valid"), F.lit(False)).alias("y_valid"),
    )
    with_cov = both.select(
        "experiment_id",
        F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.least(F.size("x"), F.size("y")))
        .cast("bigint").alias("n"),
        F.when(
            F.col("x_valid") & F.col("y_valid"), aligned_covariance(F.col("x"), F.col("y"))
        ).alias("covariance"),
    )
    return with_cov.withColumn("phase_delta", acos_in_domain(F.col("covariance")))


def fft_spectra(files: DataFrame) -> DataFrame:
    """(experiment_id, channel, magnitudes): DFT magnitudes of every valid signal."""
    return spectral.fft_spectra(signals_table(files).where(F.col("valid")), "experiment_id", "channel")


def dct_spectra(files: DataFrame) -> DataFrame:
    """(experiment_id, channel, coefficients): orthonormal DCT-II of every valid signal."""
    sig = signals_table(files).where(F.col("valid"))
    out = spectral.with_dct(sig, "samples", "coefficients", F.col("valid"))
    return out.select("experiment_id", "channel", "coefficients")

"""Per-experiment features of file-recorded experiments.

* p1, p2: mean of the pressure channels Sensor1 and Sensor2;
* c1, c2: peak unscaled DFT magnitude of Sensor3 and Sensor4 (the DCT peak is
  an alternative magnitude);
* phase_difference: arccosine of the lag-0 Pearson correlation of Sensor3 and
  Sensor4, in radians.

A signal is invalid when it is empty, holds a token that is not a finite
number, or when two different files claim its experiment and channel; invalid
signals give NULL features.  Scalar features are computed per file before the
shuffle; only the correlation needs both C signals side by side, so only valid
C-channel arrays travel to the grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.functions.spectral import dct_peak, fft_peak, with_dct
from rigflow.functions.stats import array_mean, correlation, phase_from_correlation
from rigflow.operators.recordings import (
    channel_value,
    has_file,
    pivot_channels,
    recording_files,
    with_signal,
)
from rigflow.schemas import C_CHANNELS, CHANNELS, FEATURES, PRESSURE_CHANNELS

S1, S2, S3, S4 = CHANNELS


def _valid_samples():
    return F.when(F.col("valid"), F.col("samples"))


def pressure_means(files: DataFrame) -> DataFrame:
    """(experiment_id, p1, p2) for experiments with files in both pressure channels."""
    per_file = with_signal(recording_files(files, PRESSURE_CHANNELS))
    per_file = per_file.select(
        "experiment_id", "channel", "path", array_mean(_valid_samples()).alias("mean")
    )
    wide = pivot_channels(per_file, PRESSURE_CHANNELS, {"mean": F.col("mean")})
    return wide.where(has_file(S1) & has_file(S2)).select(
        "experiment_id",
        channel_value(S1, "mean").alias("p1"),
        channel_value(S2, "mean").alias("p2"),
    )


def fft_magnitudes(files: DataFrame) -> DataFrame:
    """(experiment_id, c1, c2): peak DFT magnitude of Sensor3 and Sensor4."""
    per_file = with_signal(recording_files(files, C_CHANNELS))
    per_file = per_file.select(
        "experiment_id", "channel", "path", fft_peak(_valid_samples()).alias("fft")
    )
    wide = pivot_channels(per_file, C_CHANNELS, {"fft": F.col("fft")})
    return wide.where(has_file(S3) & has_file(S4)).select(
        "experiment_id",
        channel_value(S3, "fft").alias("c1"),
        channel_value(S4, "fft").alias("c2"),
    )


def dct_magnitudes(files: DataFrame) -> DataFrame:
    """(experiment_id, c1, c2): largest signed DCT-II coefficient of Sensor3 and Sensor4."""
    per_file = with_signal(recording_files(files, C_CHANNELS))
    per_file = with_dct(per_file, "samples", "coefficients", F.col("valid"))
    per_file = per_file.select(
        "experiment_id", "channel", "path", dct_peak(F.col("coefficients")).alias("dct")
    )
    wide = pivot_channels(per_file, C_CHANNELS, {"dct": F.col("dct")})
    return wide.where(has_file(S3) & has_file(S4)).select(
        "experiment_id",
        channel_value(S3, "dct").alias("c1"),
        channel_value(S4, "dct").alias("c2"),
    )


def magnitude_comparison(files: DataFrame) -> DataFrame:
    """FFT peak next to DCT peak for both C channels, to compare the two features."""
    per_file = with_signal(recording_files(files, C_CHANNELS))
    per_file = with_dct(per_file, "samples", "coefficients", F.col("valid"))
    per_file = per_file.select(
        "experiment_id",
        "channel",
        "path",
        fft_peak(_valid_samples()).alias("fft"),
        dct_peak(F.col("coefficients")).alias("dct"),
    )
    wide = pivot_channels(per_file, C_CHANNELS, {"fft": F.col("fft"), "dct": F.col("dct")})
    return wide.where(has_file(S3) & has_file(S4)).select(
        "experiment_id",
        channel_value(S3, "fft").alias("fft_c1"),
        channel_value(S3, "dct").alias("dct_c1"),
        channel_value(S4, "fft").alias("fft_c2"),
        channel_value(S4, "dct").alias("dct_c2"),
    )


def c_channel_pairs(files: DataFrame) -> DataFrame:
    """(experiment_id, x, y): the valid Sensor3 and Sensor4 signals side by side.

    One row per experiment with files in both channels; x or y is NULL when that
    signal is invalid.  Partial aggregation keeps one array per channel and
    experiment on the map side, so repeated file rows are not shuffled.
    """
    per_file = with_signal(recording_files(files, C_CHANNELS)).select(
        "experiment_id", "channel", "path", _valid_samples().alias("sig")
    )
    wide = pivot_channels(per_file, C_CHANNELS, {"sig": F.col("sig")})
    return wide.where(has_file(S3) & has_file(S4)).select(
        "experiment_id",
        channel_value(S3, "sig").alias("x"),
        channel_value(S4, "sig").alias("y"),
    )


def signal_correlation(files: DataFrame) -> DataFrame:
    """(experiment_id, correlation) of Sensor3 and Sensor4 at lag 0."""
    pairs = c_channel_pairs(files)
    return pairs.select("experiment_id", correlation(F.col("x"), F.col("y")).alias("correlation"))


def phase_differences(files: DataFrame) -> DataFrame:
    """(experiment_id, phase_difference): arccosine of the C-channel correlation."""
    pairs = c_channel_pairs(files)
    r = correlation(F.col("x"), F.col("y"))
    return pairs.select("experiment_id", phase_from_correlation(r).alias("phase_difference"))


def file_features(files: DataFrame, require_all: bool = True) -> DataFrame:
    """All five features per experiment in one pass over the files.

    Returns experiment_id, p1, p2, c1, c2, phase_difference, ``arrived_at`` (of
    the experiment's last file) and, per channel, ``has_<channel>``.  With ``require_all`` only experiments with files in all
    four channels are kept.
    """
    per_file = with_signal(recording_files(files, CHANNELS))
    is_pressure = F.col("channel").isin(*PRESSURE_CHANNELS)
    is_c = F.col("channel").isin(*C_CHANNELS)
    per_file = per_file.select(
        "experiment_id",
        "channel",
        "path",
        F.when(is_pressure, array_mean(_valid_samples())).alias("mean"),
        fft_peak(F.when(is_c, _valid_samples())).alias("fft"),
        F.when(is_c, _valid_samples()).alias("sig"),
        "arrived_at",
    )
    values = {"mean": F.col("mean"), "fft": F.col("fft"), "sig": F.col("sig"), "arrived": F.col("arrived_at")}
    wide = pivot_channels(per_file, CHANNELS, values)
    if require_all:
        wide = wide.where(has_file(S1) & has_file(S2) & has_file(S3) & has_file(S4))
    x = channel_value(S3, "sig")
    y = channel_value(S4, "sig")
    return wide.select(
        "experiment_id",
        channel_value(S1, "mean").alias("p1"),
        channel_value(S2, "mean").alias("p2"),
        channel_value(S3, "fft").alias("c1"),
        channel_value(S4, "fft").alias("c2"),
        phase_from_correlation(correlation(x, y)).alias("phase_difference"),
        F.greatest(*[channel_value(ch, "arrived") for ch in CHANNELS]).alias("arrived_at"),
        *[has_file(ch).alias(f"has_{ch}") for ch in CHANNELS],
    )


def with_all_features(features: DataFrame) -> DataFrame:
    """The rows whose five features are all known."""
    return features.where(" and ".join(f"{f} is not null" for f in FEATURES))

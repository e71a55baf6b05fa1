"""Both recording paths in one shape: sensor files and logger samples.

Signals from files and from the logger become one table keyed by
(experiment_id, channel, source), and the five model features are computed
the same way for both sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.stats import phase_from_correlation
from rigflow.functions.tokens import is_valid_signal
from rigflow.operators import long_dft
from rigflow.operators.features import file_features
from rigflow.operators.sample_log import BLOCK, KEY, sample_log_signals
from rigflow.operators.signals import signals_table
from rigflow.schemas import CHANNELS, FEATURES

S1, S2, S3, S4 = CHANNELS


def unified_signals(files: DataFrame, log: DataFrame) -> DataFrame:
    """(experiment_id, channel, source, n_samples, samples, valid) for both sources."""
    from_files = signals_table(files).select(
        "experiment_id", "channel", F.lit("file").alias("source"),
        "n_samples", "samples", "valid",
    )
    from_log = sample_log_signals(log).select(
        "experiment_id", "channel", F.lit("log").alias("source"),
        F.col("n_samples").cast("int").alias("n_samples"), "samples", "valid",
    )
    return from_files.unionByName(from_log)


def _recordings(blocks: DataFrame) -> DataFrame:
    """Per block of a signal: where it starts, and the length, validity, sum, extremes of the whole signal.

    Only these few numbers of a block are brought together per recording.
    """
    sizes = blocks.select(
        *KEY, "block", F.size("samples").cast("bigint").alias("size"), is_valid_signal(F.col("samples")).alias("good"),
        F.aggregate("samples", F.lit(0.0), lambda total, v: total + v).alias("part"),
        F.array_min("samples").alias("low"), F.array_max("samples").alias("high"))
    whole = Window.partitionBy(*KEY)
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        *KEY, "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), F.sum("size").over(whole).alias("n"),
        F.min("good").over(whole).alias("valid"), F.sum("part").over(whole).alias("total"),
        F.min("low").over(whole).alias("low"), F.max("high").over(whole).alias("high"))


def rank_correlations(blocks: DataFrame, recordings: DataFrame) -> DataFrame:
    """(experiment_id, r): Pearson correlation of Sensor3 and Sensor4, paired by their samples' ranks.

    Samples count from the first one that was logged, whatever positions are
    missing.  The blocks of both signals are cut anew at equal ranks, so that a
    task pairs ``BLOCK`` samples, however long the recording is.  Experiments
    with an invalid signal have no row or a NULL.
    """
    usable = recordings.where("valid and channel in ('Sensor3', 'Sensor4')").select(
        *KEY, "block", "start", F.greatest(F.abs("low"), F.abs("high")).alias("largest"))
    # dividing by a power of two is exact and keeps squares of very large and small signals in range
    scale = F.when(F.col("largest") > 0, F.pow(F.lit(2.0), F.floor(F.log2("largest")))).otherwise(1.0)
    placed = blocks.select(*KEY, "block", "samples").join(usable.withColumn("scale", scale), [*KEY, "block"])
    end = F.col("start") + F.size("samples")
    cut = placed.select(
        "*", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))).alias("part"),
    ).withColumn("first", F.greatest("start", F.col("part") * BLOCK)).select(
        "experiment_id", "channel", "part", "first", "scale",
        F.slice("samples", (F.col("first") - F.col("start") + 1).cast("int"),
                (F.least(end, (F.col("part") + 1) * BLOCK) - F.col("first")).cast("int")).alias("samples"))

    def side(channel: str) -> Column:
        pieces = F.array_sort(F.collect_list(F.when(F.col("channel") == channel, F.struct("first", "samples", "scale"))))
        return F.flatten(F.transform(pieces, lambda p: F.transform(p["samples"], lambda v: v / p["scale"])))

    pairs = cut.groupBy("experiment_id", "part").agg(side(S3).alias("x"), side(S4).alias("y")).select(
        "experiment_id", F.inline(F.arrays_zip("x", "y")))
    r = F.try_divide(F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y")))
    return pairs.groupBy("experiment_id").agg(F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))


def log_features(blocks: DataFrame, limit: int = long_dft.LIMIT) -> DataFrame:
    """The five features of logger-recorded experiments that have all four channels.

    ``blocks`` are the signals in pieces (see ``sample_log.signal_blocks``), as
    a stored table.  No task holds more than about ``limit`` samples.
    """
    recordings = _recordings(blocks)
    peaks = long_dft.dft_peaks(blocks.where(F.col("channel").isin(S3, S4)), limit)
    signals = recordings.drop("block", "start").distinct().join(peaks.select(*KEY, "peak"), list(KEY), "left")

    def of(channel: str, value: Column) -> Column:
        return F.max(F.when(F.col("channel") == channel, value))

    mean = F.when(F.col("valid"), F.col("total") / F.col("n"))
    varies = F.col("valid") & (F.col("low") < F.col("high"))
    wide = signals.groupBy("experiment_id").agg(
        F.count("*").alias("channels"), of(S1, mean).alias("p1"), of(S2, mean).alias("p2"),
        of(S3, F.col("peak")).alias("c1"), of(S4, F.col("peak")).alias("c2"),
        (of(S3, F.when(varies, F.col("n"))) == of(S4, F.when(varies, F.col("n")))).alias("paired"))
    return wide.where(F.col("channels") == len(CHANNELS)).join(rank_correlations(blocks, recordings), "experiment_id", "left").select(
        "experiment_id", "p1", "p2", "c1", "c2", phase_from_correlation(F.when(F.col("paired"), F.col("r"))).alias("phase_difference"))


def experiment_features(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """(experiment_id, source, p1, p2, c1, c2, phase_difference) of sensor files and of logged signals in blocks."""
    from_files = file_features(files, require_all=True).select(
        "experiment_id", F.lit("file").alias("source"), *FEATURES
    )
    from_log = log_features(blocks).select("experiment_id", F.lit("log").alias("source"), *FEATURES)
    return from_files.unionByName(from_log)

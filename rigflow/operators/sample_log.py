"""The logger feed: one row per sample, (experiment_id, channel, sample_idx, value, logged_at).

Resent rows repeat exactly, positions can be missing, values can be NULL or
NaN, and rows can arrive late.  One experiment may hold a large share of all
rows, so nothing here groups a whole recording into one task except where the
output itself is one array per recording:

* per-position work groups by (experiment, channel, sample_idx), which spreads
  a long recording over all tasks, with map-side partial aggregation;
* ordered work (array assembly, "later position" minima) runs per block of
  ``BLOCK`` consecutive positions, and only the per-block summaries — a
  thousandth of the rows — are combined per recording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.stats import acos_in_domain, correlation, phase_from_correlation
from rigflow.functions.tokens import is_finite, is_valid_signal
from rigflow.operators.recordings import label_experiments
from rigflow.schemas import C_CHANNELS

KEY = ("experiment_id", "channel")
BLOCK = 4096
WINDOW = 1000
#: Logged rows that a task groups, about, and the most of them in a long log.
TASK_ROWS = 500_000
MOST_TASK_ROWS = 2_000_000

S3, S4 = C_CHANNELS


def _block(idx: Column, size: int = BLOCK) -> Column:
    return F.floor(idx / F.lit(size)).cast("bigint")


def deal(log: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``log`` dealt to tasks by ``keys``, about ``TASK_ROWS`` to each.

    Exchanged log rows compress so well that partitions sized by their bytes
    would hold many millions of them, all of which a grouping keeps in memory.
    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, the rows go
    straight to files; for more, the tasks that read the log first collect and
    sort theirs in memory.  So a long log gets larger partitions before it gets
    more than that, up to ``MOST_TASK_ROWS`` rows each.
    """
    context = log.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    rows = log.count()
    tasks = min(-(-rows // TASK_ROWS), max(unsorted, -(-rows // MOST_TASK_ROWS)))
    return log.repartition(max(context.defaultParallelism, tasks), *keys)


def positions(log: DataFrame, *within: str) -> DataFrame:
    """One row per (experiment_id, channel, sample_idx) with the position's value.

    ``within`` names columns that depend on these three and are kept.

    A position whose rows hold more than one distinct value (NULL counting as a
    value) is a conflict and gets a NULL value; otherwise its value, NULL or
    NaN included.  Repeats do not change minimum, maximum or NULL presence, so
    no separate de-duplication pass is needed.
    """
    agg = log.groupBy(*KEY, *within, "sample_idx").agg(
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.count("value").alias("n_values"),
        F.count("*").alias("n_rows"),
    )
    conflict = (F.col("vmin") != F.col("vmax")) | (
        (F.col("n_values") > 0) & (F.col("n_values") < F.col("n_rows"))
    )
    return agg.select(
        *KEY,
        *within,
        "sample_idx",
        F.when(~conflict, F.col("vmin")).alias("value"),
        conflict.alias("conflict"),
    )


def signal_blocks(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """(experiment_id, channel, block, first_idx, last_idx, samples): the signals in bounded pieces.

    A piece covers ``block`` consecutive positions, so none has more elements.
    The rows of a piece are exchanged once, however long its recording is.
    """
    rows = deal(log.withColumn("block", _block(F.col("sample_idx"), block)), *KEY, "block")
    items = F.array_sort(F.collect_list(F.struct("sample_idx", "value")))
    return positions(rows, "block").groupBy(*KEY, "block").agg(
        F.min("sample_idx").alias("first_idx"),
        F.max("sample_idx").alias("last_idx"),
        F.transform(items, lambda it: it["value"]).alias("samples"),
    )


def sample_log_signals(log: DataFrame) -> DataFrame:
    """One ordered signal array per (experiment_id, channel) of the logger feed.

    Only finished blocks of plain values are put together per recording.
    """
    blocks = F.array_sort(F.collect_list(F.struct("block", "samples")))
    arrays = signal_blocks(log).groupBy(*KEY).agg(
        F.min("first_idx").alias("first_idx"),
        F.max("last_idx").alias("last_idx"),
        F.flatten(F.transform(blocks, lambda b: b["samples"])).alias("samples"),
    )
    return arrays.select(
        *KEY, F.size("samples").cast("bigint").alias("n_samples"), "first_idx", "last_idx", "samples",
        is_valid_signal(F.col("samples")).alias("valid"),
    )


def log_channel_means(log: DataFrame) -> DataFrame:
    """Mean over distinct positions per (experiment_id, channel); NULL if any is bad or conflicting."""
    pos = positions(log)
    bad = F.col("conflict") | ~is_finite(F.col("value"))
    agg = pos.groupBy(*KEY).agg(
        F.count("*").alias("n_samples"),
        F.sum(F.when(~bad, F.col("value"))).alias("total"),
        F.max(F.when(bad, 1).otherwise(0)).alias("any_bad"),
    )
    return agg.select(
        *KEY,
        "n_samples",
        F.when(F.col("any_bad") == 0, F.col("total") / F.col("n_samples")).alias("mean"),
    )


def c_channel_positions(log: DataFrame, *within: str) -> DataFrame:
    """One row per (experiment_id, sample_idx) with the values x of Sensor3 and y of Sensor4.

    ``has_x`` and ``has_y`` tell whether the channel has the position; its value
    is resolved as in :func:`positions`.  ``logged_at`` is the earliest of the
    position's rows.  One grouping serves both channels.
    """
    aggs, columns = [F.min("logged_at").alias("logged_at")], ["logged_at"]
    for ch, name in ((S3, "x"), (S4, "y")):
        value = F.when(F.col("channel") == ch, F.col("value"))
        aggs += [
            F.min(value).alias(f"{name}_min"),
            F.max(value).alias(f"{name}_max"),
            F.count(value).alias(f"{name}_values"),
            F.count(F.when(F.col("channel") == ch, 1)).alias(f"{name}_rows"),
        ]
        one_value = (F.col(f"{name}_min") == F.col(f"{name}_max")) & (F.col(f"{name}_values") == F.col(f"{name}_rows"))
        columns += [(F.col(f"{name}_rows") > 0).alias(f"has_{name}"), F.when(one_value, F.col(f"{name}_min")).alias(name)]
    rows = log.where(F.col("channel").isin(*C_CHANNELS))
    return rows.groupBy("experiment_id", *within, "sample_idx").agg(*aggs).select(
        "experiment_id", *within, "sample_idx", *columns)


def log_covariance_phases(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Covariance of Sensor3 and Sensor4 paired by sample_idx, for labelled experiments.

    Rows are grouped by (experiment, position), so a long recording is spread
    over all tasks; ``covar_samp`` merges partial sums per experiment.  The
    labels are looked up last, on one row per experiment: a join before would
    deal the log by experiment alone.
    """
    paired = F.col("has_x") & F.col("has_y")
    good = paired & is_finite(F.col("x")) & is_finite(F.col("y"))
    stats = c_channel_positions(log).groupBy("experiment_id").agg(
        (F.max("has_x") & F.max("has_y")).alias("has_both"),
        F.count(F.when(paired, 1)).alias("n"),
        F.count(F.when(good, 1)).alias("n_good"),
        F.covar_samp(F.when(good, F.col("x")), F.when(good, F.col("y"))).alias("cov"),
    )
    named = stats.where("has_both").join(label_experiments(labels), "experiment_id", "left_semi")
    return named.select(
        "experiment_id",
        "n",
        F.when((F.col("n") >= 2) & (F.col("n_good") == F.col("n")), F.col("cov")).alias("covariance"),
    ).withColumn("phase_delta", acos_in_domain(F.col("covariance")))


def log_phase_timeline(log: DataFrame, window: int = WINDOW) -> DataFrame:
    """(experiment_id, window_idx, n, phase_difference) per ``window`` positions of a recording.

    The phase is the arccosine of the correlation of the window's pairs; NULL
    if a paired value is missing, not finite or ambiguous, or a side is constant.
    """
    rows = deal(log.withColumn("window_idx", _block(F.col("sample_idx"), window)), "experiment_id", "window_idx")
    pairs = c_channel_positions(rows, "window_idx").where("has_x and has_y")
    windows = pairs.groupBy("experiment_id", "window_idx").agg(
        F.count("*").alias("n"),
        F.min(is_finite(F.col("x")) & is_finite(F.col("y"))).alias("good"),
        F.collect_list(F.struct("x", "y")).alias("pairs"),
    )
    x, y = (F.when(F.col("good"), F.col(f"pairs.{name}")) for name in ("x", "y"))
    return windows.select(
        "experiment_id", "window_idx", "n", phase_from_correlation(correlation(x, y)).alias("phase_difference"))


def sample_log_validation(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Quality counts per (experiment_id, channel) of the logger feed.

    A distinct row is late when a row of the same recording at a larger
    sample_idx was logged earlier.  The minimum logged_at over all later
    positions is found per block of positions and combined with the minimum
    of the later blocks, so no recording is ordered in a single task.
    """
    raw_counts = log.groupBy(*KEY).agg(F.count("*").alias("n_rows"))
    rows = log.distinct()
    pos = rows.groupBy(*KEY, "sample_idx").agg(
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.count("value").alias("n_values"),
        F.count("*").alias("n_rows_at"),
        F.min("logged_at").alias("first_logged"),
    )
    pos = pos.withColumn(
        "conflict",
        (F.col("vmin") != F.col("vmax"))
        | ((F.col("n_values") > 0) & (F.col("n_values") < F.col("n_rows_at"))),
    ).withColumn("blk", _block(F.col("sample_idx"), block))

    # Earliest logging time over strictly later positions.
    in_block = Window.partitionBy(*KEY, "blk").orderBy(F.desc("sample_idx")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    pos = pos.withColumn("later_in_block", F.min("first_logged").over(in_block))
    blocks = pos.groupBy(*KEY, "blk").agg(F.min("first_logged").alias("block_first"))
    later_blocks = Window.partitionBy(*KEY).orderBy(F.desc("blk")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("later_blocks", F.min("block_first").over(later_blocks))
    pos = pos.join(blocks.select(*KEY, "blk", "later_blocks"), [*KEY, "blk"])
    pos = pos.withColumn("later_min", F.least("later_in_block", "later_blocks"))

    flagged = rows.join(pos.select(*KEY, "sample_idx", "later_min"), [*KEY, "sample_idx"])
    row_stats = flagged.groupBy(*KEY).agg(
        F.count("*").alias("n_distinct"),
        F.sum(F.when(~is_finite(F.col("value")), 1).otherwise(0)).alias("n_bad"),
        F.sum(F.when(F.col("logged_at") > F.col("later_min"), 1).otherwise(0)).alias("n_late"),
    )
    pos_stats = pos.groupBy(*KEY).agg(
        F.count("*").alias("n_positions"),
        F.max("sample_idx").alias("max_idx"),
        F.sum(F.when(F.col("conflict"), 1).otherwise(0)).alias("n_conflicts"),
    )
    out = raw_counts.join(row_stats, list(KEY)).join(pos_stats, list(KEY))
    return out.select(
        *KEY,
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "n_positions",
        (F.col("max_idx") + 1 - F.col("n_positions")).alias("n_missing"),
        F.col("n_conflicts").cast("bigint"),
        F.col("n_bad").cast("bigint"),
        F.col("n_late").cast("bigint"),
    )

"""The rig as a flow meter: mass flow along logged recordings, and the mass passed so far.

Flow is a straight line of the phase difference between the C channels.  A
recording is cut into windows of positions, and its windows into stretches, so
that even the running total of a very long one is never summed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.stats import correlation, phase_from_correlation
from rigflow.functions.tokens import is_finite
from rigflow.operators import least_squares
from rigflow.operators.sample_log import WINDOW, c_channel_positions, deal
from rigflow.schemas import C_CHANNELS

#: Windows whose running total one task sums.
STRETCH = 4096


def flow_line(phases: DataFrame, labels: DataFrame) -> least_squares.Fit | None:
    """Least-squares line of the finite labels over the phase difference; None if it is not unique."""
    rows = labels.where(is_finite(F.col("label"))).select("experiment_id", "label").join(
        phases.where("phase_difference is not null"), "experiment_id")
    return least_squares.fit(rows, F.array("phase_difference"), width=1)


def window_flows(log: DataFrame, line: least_squares.Fit | None, window: int = WINDOW) -> DataFrame:
    """(experiment_id, window_idx, n, started_at, flow) for each window with a usable pair of C samples.

    Positions with a missing, ambiguous or non-finite value are left out.
    """
    index = F.floor(F.col("sample_idx") / window).cast("bigint")
    rows = deal(log.where(F.col("channel").isin(*C_CHANNELS)).withColumn("window_idx", index), "experiment_id", "window_idx")
    usable = is_finite(F.col("x")) & is_finite(F.col("y"))
    windows = c_channel_positions(rows, "window_idx").groupBy("experiment_id", "window_idx").agg(
        F.collect_list(F.when(usable, F.struct("x", "y"))).alias("pairs"), F.min("logged_at").alias("started_at"))
    phase = phase_from_correlation(correlation(F.col("pairs.x"), F.col("pairs.y")))
    flow = line.predict(F.array(phase)) if line else F.lit(None).cast("double")
    return windows.where(F.size("pairs") > 0).select(
        "experiment_id", "window_idx", F.size("pairs").cast("bigint").alias("n"), "started_at", flow.alias("flow"))


def with_mass(flows: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Add ``mass_g``: what has passed before each window, at each earlier window's flow until the next one started.

    0 in a recording's first window; NULL after a window without a flow.
    ``flows`` is read twice and should be stored.
    """
    rows = flows.withColumn("stretch", F.floor(F.col("window_idx") / stretch))
    recording = Window.partitionBy("experiment_id").orderBy("stretch")
    # one row per stretch: where the next one starts
    following = rows.groupBy("experiment_id", "stretch").agg(F.min_by("started_at", "window_idx").alias("start")).select(
        "experiment_id", "stretch", F.lead("start").over(recording).alias("next_start"))
    inside = Window.partitionBy("experiment_id", "stretch").orderBy("window_idx")
    until = F.coalesce(F.lead("started_at").over(inside), F.col("next_start"))
    hours = (F.unix_micros(until) - F.unix_micros("started_at")) / 3.6e9
    parts = rows.join(following, ["experiment_id", "stretch"]).withColumn("part", F.col("flow") * hours)

    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    before = recording.rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("experiment_id", "stretch").agg(
        F.sum("part").alias("mass"), F.count_if(F.col("flow").isNull()).alias("unknown")).select(
        "experiment_id", "stretch", F.sum("mass").over(before).alias("mass_before"), F.sum("unknown").over(before).alias("unknown_before"))
    zero = F.lit(0)
    unknown = F.coalesce(F.count_if(F.col("flow").isNull()).over(earlier), zero) + F.coalesce("unknown_before", zero)
    mass = F.coalesce(F.sum("part").over(earlier), F.lit(0.0)) + F.coalesce("mass_before", F.lit(0.0))
    return parts.join(totals, ["experiment_id", "stretch"]).select(*flows.columns, F.when(unknown == 0, mass).alias("mass_g"))


__all__ = ["flow_line", "window_flows", "with_mass"]

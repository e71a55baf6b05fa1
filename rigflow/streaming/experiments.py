"""Continuous feature extraction from landing sensor files, optionally joined with labels.

Files are read as they land, in arrival order.  Per-file values (pressure
mean, DFT peak, the valid C-channel samples) are computed in the stream's
stateless part; a stateful step keyed by experiment then keeps each
experiment's channels until all four have arrived and emits the experiment
exactly once.  When a channel gets several distinct files the earliest
arrival wins, then the smallest path.  A saved model can turn the features
into an estimate of mass flow at once.

The same stateful step can also take label rows: labels that arrive before
their experiment is complete wait in the state; once the features exist, each
label row (repeats included) produces one training row, whichever side came
first.  Progress and state live in the query's checkpoint, so a restarted
query continues without loss or repeats.

The state function is a closure over NumPy only, so Python workers do not need
this package.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rigflow.functions.spectral import fft_peak
from rigflow.functions.stats import array_mean
from rigflow.operators.least_squares import Fit
from rigflow.operators.recordings import recording_files, with_signal
from rigflow.schemas import C_CHANNELS, CHANNELS, FEATURES, PRESSURE_CHANNELS

EVENT_DDL = (
    "experiment_id bigint, kind string, channel_no int, path string, at_us bigint, "
    "mean double, fft double, sig array<double>, label double, weight double"
)
STATE_DDL = (
    "at array<bigint>, path array<string>, mean array<double>, fft array<double>, "
    "x array<double>, y array<double>, done boolean, features array<double>, "
    "pending_label array<double>, pending_weight array<double>"
)
COMPLETE_DDL = (
    "experiment_id bigint, p1 double, p2 double, c1 double, c2 double, phase_difference double, complete_us bigint"
)
TRAINING_DDL = (
    "experiment_id bigint, label double, weight double, p1 double, p2 double, c1 double, "
    "c2 double, phase_difference double"
)


def file_events(files: DataFrame) -> DataFrame:
    """Per-file values of landing recording files, in the event shape of the state step."""
    recs = with_signal(recording_files(files))
    valid = F.when(F.col("valid"), F.col("samples"))
    is_p = F.col("channel").isin(*PRESSURE_CHANNELS)
    is_c = F.col("channel").isin(*C_CHANNELS)
    channel_no = F.element_at(
        F.create_map(*[x for i, ch in enumerate(CHANNELS) for x in (F.lit(ch), F.lit(i))]),
        F.col("channel"),
    )
    return recs.select(
        "experiment_id",
        F.lit("file").alias("kind"),
        channel_no.cast("int").alias("channel_no"),
        "path",
        F.unix_micros("arrived_at").alias("at_us"),
        F.when(is_p, array_mean(valid)).alias("mean"),
        fft_peak(F.when(is_c, valid)).alias("fft"),
        F.when(is_c, valid).alias("sig"),
        F.lit(None).cast("double").alias("label"),
        F.lit(None).cast("double").alias("weight"),
    )


def label_events(labels: DataFrame) -> DataFrame:
    """Label rows with an experiment and a label, in the event shape of the state step."""
    rows = labels.where(F.col("experiment_id").isNotNull() & F.col("label").isNotNull())
    return rows.select(
        "experiment_id",
        F.lit("label").alias("kind"),
        F.lit(None).cast("int").alias("channel_no"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("bigint").alias("at_us"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("fft"),
        F.lit(None).cast("array<double>").alias("sig"),
        F.col("label").cast("double"),
        F.col("weight").cast("double"),
    )


def _state_function(emit_training_rows: bool):
    """Build the per-experiment state function (self-contained: NumPy and pandas only)."""

    def phase(x, y):
        if x is None or y is None:
            return None
        x = np.asarray(x, dtype=np.float64)
        y = np.asarray(y, dtype=np.float64)
        if len(x) != len(y) or len(x) < 2 or x.min() == x.max() or y.min() == y.max():
            return None
        # powers of two keep the squares of very large and small signals in range
        x, y = (v / 2.0 ** np.floor(np.log2(np.abs(v).max())) for v in (x, y))
        dx = x - x.sum() / len(x)
        dy = y - y.sum() / len(y)
        r = float((dx * dy).sum() / np.sqrt((dx * dx).sum() * (dy * dy).sum()))
        return float(np.arccos(min(1.0, max(-1.0, r))))

    # State is handed back to the JVM, so it must hold plain Python values.
    def as_floats(values):
        if values is None:
            return None
        return [float(v) for v in values]

    def none_if_nan(v):
        if v is None:
            return None
        v = float(v)
        return None if np.isnan(v) else v

    def fn(key, batches, state):
        experiment_id = int(key[0])
        if state.exists:
            at, path, mean, fft, x, y, done, features, pend_l, pend_w = state.get
            at, path, mean, fft = list(at), list(path), list(mean), list(fft)
            pend_l, pend_w = list(pend_l or []), list(pend_w or [])
            features = list(features) if features is not None else None
        else:
            at, path = [None] * 4, [None] * 4
            mean, fft = [None] * 4, [None] * 4
            x = y = None
            done, features, pend_l, pend_w = False, None, [], []
        new_labels = []
        for pdf in batches:
            files = pdf[pdf["kind"] == "file"].sort_values(["at_us", "path"])
            if not done:
                for row in files.itertuples(index=False):
                    c = int(row.channel_no)
                    cand = (int(row.at_us), row.path)
                    if at[c] is None or cand < (at[c], path[c]):
                        at[c], path[c] = cand[0], str(cand[1])
                        mean[c] = none_if_nan(row.mean)
                        fft[c] = none_if_nan(row.fft)
                        if c == 2:
                            x = as_floats(row.sig)
                        if c == 3:
                            y = as_floats(row.sig)
            labels = pdf[pdf["kind"] == "label"]
            new_labels += [
                (float(lab), none_if_nan(w))
                for lab, w in zip(labels["label"].tolist(), labels["weight"].tolist())
            ]
        out = []
        if not done and all(a is not None for a in at):
            features = [mean[0], mean[1], fft[2], fft[3], phase(x, y)]
            done = True
            x = y = None
            if not emit_training_rows:
                out.append([experiment_id] + features + [max(at)])
        if emit_training_rows:
            if done:
                if all(f is not None for f in features):
                    for lab, w in list(zip(pend_l, pend_w)) + new_labels:
                        out.append([experiment_id, lab, none_if_nan(w)] + features)
                pend_l, pend_w = [], []
            else:
                pend_l += [lab for lab, _ in new_labels]
                pend_w += [none_if_nan(w) for _, w in new_labels]
        state.update((at, path, mean, fft, x, y, done, features, pend_l, pend_w))
        if out:
            if emit_training_rows:
                cols = ["experiment_id", "label", "weight", "p1", "p2", "c1", "c2", "phase_difference"]
            else:
                cols = ["experiment_id", "p1", "p2", "c1", "c2", "phase_difference", "complete_us"]
            yield pd.DataFrame(out, columns=cols)

    return fn


def _complete_experiments(files: DataFrame) -> DataFrame:
    """Streaming features and the time in microseconds at which the experiment's last winning file arrived."""
    events = file_events(files)
    return events.groupBy("experiment_id").applyInPandasWithState(
        _state_function(False), COMPLETE_DDL, STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )


def stream_file_features(files: DataFrame) -> DataFrame:
    """Streaming (experiment_id, p1, p2, c1, c2, phase_difference), one row per complete experiment."""
    return _complete_experiments(files).drop("complete_us")


def stream_flow_estimates(files: DataFrame, model: Fit | None) -> DataFrame:
    """Streaming (experiment_id, complete_at, prediction), one row per complete experiment.

    ``prediction`` is NULL if a feature is unknown or there is no ``model``.
    """
    features = F.array(*FEATURES)
    prediction = model.predict(features) if model else F.lit(None).cast("double")
    return _complete_experiments(files).select(
        "experiment_id", F.timestamp_micros("complete_us").alias("complete_at"), prediction.alias("prediction"))


def stream_training_rows(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Streaming training rows: each label row joined with its experiment's five features."""
    events = file_events(files).unionByName(label_events(labels))
    return events.groupBy("experiment_id").applyInPandasWithState(
        _state_function(True), TRAINING_DDL, STATE_DDL, "append", GroupStateTimeout.NoTimeout
    )


def start_to_parquet(stream: DataFrame, output_path: str, checkpoint_path: str, trigger=None):
    """Append a stream to a Parquet folder; the file sink and checkpoint make it exactly-once."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


__all__ = [
    "file_events",
    "label_events",
    "stream_file_features",
    "stream_flow_estimates",
    "stream_training_rows",
    "start_to_parquet",
]

"""Peak DFT magnitude of signals of any length, without a whole signal in one task.

Short signals are transformed as they are.  For a long one of N samples the
transform is written as a convolution with a chirp (Bluestein), which works for
every N, primes included:

    |X[k]| = | sum_n a[n] * b[k - n] |,   a[n] = x[n] * exp(-i*pi*n^2/N),   b[m] = exp(i*pi*m^2/N)

The convolution needs transforms of a length M = rows * columns, a power of two.
Such a transform splits into transforms of all columns and then of all rows, so
groups of columns, groups of rows and again groups of columns are handled by
separate tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.spectral import fft_peak
from rigflow.functions.tokens import is_valid_signal

KEY = ("experiment_id", "channel")
#: Samples that a task transforms at once, about.
LIMIT = 1 << 16


def dft_peaks(blocks: DataFrame, limit: int = LIMIT) -> DataFrame:
    """(experiment_id, channel, n_samples, peak) of signals in ``blocks`` (experiment_id, channel, block, samples).

    The peak is NULL if a sample is NULL, NaN or infinite.
    """
    sizes = blocks.select(*KEY, "block", F.size("samples").cast("bigint").alias("size"),
                          is_valid_signal(F.col("samples")).alias("valid"))
    signals = sizes.groupBy(*KEY).agg(F.sum("size").alias("n_samples"), F.min("valid").alias("valid"))
    valid = signals.where("valid").drop("valid")

    whole = F.array_sort(F.collect_list(F.struct("block", "samples")))
    short = blocks.join(valid.where(F.col("n_samples") <= limit), list(KEY)).groupBy(*KEY).agg(
        F.flatten(F.transform(whole, lambda b: b["samples"])).alias("samples"),
    ).select(*KEY, fft_peak(F.col("samples")).alias("peak"))

    before = Window.partitionBy(*KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(valid.where(F.col("n_samples") > limit), list(KEY)).select(
        *KEY, "block", "n_samples", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    long = _long_peaks(blocks.select(*KEY, "block", "samples").join(starts, [*KEY, "block"]), limit)
    return signals.join(short.unionByName(long), list(KEY), "left").select(*KEY, "n_samples", "peak")


def _long_peaks(blocks: DataFrame, limit: int) -> DataFrame:
    """(experiment_id, channel, peak) of valid signals whose blocks begin at sample ``start``."""

    def shape(n: int) -> tuple[int, int, int, int]:
        """Rows and columns of the transform, and how many of each make a group."""
        bits = int(2 * n - 2).bit_length()
        rows, columns = 1 << (bits + 1) // 2, 1 << bits // 2
        # powers of two, so that groups divide rows and columns evenly
        height, width = (1 << max(1, limit // k).bit_length() - 1 for k in (columns, rows))
        return rows, columns, min(rows, height), min(columns, width)

    def chirp(m: np.ndarray, n: int) -> np.ndarray:
        return np.exp(1j * np.pi * (m * m % (2 * n)) / n)

    def turn(rows: int, columns: int, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return np.exp(-2j * np.pi * np.outer(row, column) / (rows * columns))

    def frame(key: tuple, n: int, parts: list) -> pd.DataFrame:
        out = pd.DataFrame(parts, columns=["part", "source", "a", "b"])
        return out.assign(experiment_id=key[0], channel=key[1], n_samples=n)

    def cut(batches):
        """Deal each block's samples to the groups of columns they lie in."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                n, start = int(row.n_samples), int(row.start)
                _, columns, _, width = shape(n)
                values = np.asarray(row.samples, np.float64)
                edges = np.arange(start // width * width + width, start + len(values), width) - start
                first = np.concatenate([[0], edges]).astype(int)
                yield frame((row.experiment_id, row.channel), n, [
                    ((start + a) % columns // width, start + a, part.tobytes(), None)
                    for a, part in zip(first.tolist(), np.split(values, first[1:]))])

    def columns_forward(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        n, part = int(pieces["n_samples"].iloc[0]), int(key[2])
        rows, columns, height, width = shape(n)
        own = part * width + np.arange(width)
        a = np.zeros((rows, width), complex)
        for start, packed in zip(pieces["source"], pieces["a"]):
            at = start + np.arange(len(packed) // 8)
            a[at // columns, at % columns - own[0]] = np.frombuffer(packed) * chirp(at, n).conj()
        place = np.arange(rows)[:, None] * columns + own
        distance = np.minimum(place, rows * columns - place)
        b = np.where(distance < n, chirp(distance, n), 0)
        turned = turn(rows, columns, np.arange(rows), own)
        a, b = (np.fft.fft(x, axis=0) * turned for x in (a, b))
        return frame(key, n, [(k // height, part, a[k : k + height].tobytes(), b[k : k + height].tobytes())
                              for k in range(0, rows, height)])

    def rows_both_ways(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        n, part = int(pieces["n_samples"].iloc[0]), int(key[2])
        rows, columns, height, width = shape(n)
        pieces = pieces.sort_values("source")
        a, b = (np.fft.fft(np.hstack([np.frombuffer(x, complex).reshape(height, width) for x in pieces[c]]), axis=1)
                for c in ("a", "b"))
        own = part * height + np.arange(height)
        product = np.fft.ifft(a * b, axis=1) * turn(rows, columns, own, np.arange(columns)).conj()
        return frame(key, n, [(k // width, part, np.ascontiguousarray(product[:, k : k + width]).tobytes(), None)
                              for k in range(0, columns, width)])

    def columns_back(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        n, part = int(pieces["n_samples"].iloc[0]), int(key[2])
        rows, columns, height, width = shape(n)
        stacked = np.vstack([np.frombuffer(x, complex).reshape(height, width) for x in pieces.sort_values("source")["a"]])
        place = np.arange(rows)[:, None] * columns + part * width + np.arange(width)
        peak = np.abs(np.fft.ifft(stacked, axis=0))[place < n].max(initial=0.0)
        return pd.DataFrame({"experiment_id": [key[0]], "channel": [key[1]], "peak": [peak]})

    piece = "part long, source long, a binary, b binary, experiment_id long, channel string, n_samples long"
    group = [*KEY, "part"]
    return (
        blocks.mapInPandas(cut, piece)
        .groupBy(*group).applyInPandas(columns_forward, piece)
        .groupBy(*group).applyInPandas(rows_both_ways, piece)
        .groupBy(*group).applyInPandas(columns_back, "experiment_id long, channel string, peak double")
        .groupBy(*KEY).agg(F.max("peak").alias("peak"))
    )

"""Spectra of signals: unscaled DFT magnitudes and the orthonormal DCT-II.

For a signal x of length N and k in 0 … N-1:

    fft[k] = | sum_n x[n] * exp(-2*pi*i*k*n/N) |        (no window, no scaling)
    dct[k] = s(k) * sum_n x[n] * cos(pi*(n + 1/2)*k/N),  s(0) = sqrt(1/N), else sqrt(2/N)

Spark has no Fourier transform, so the DFT runs in an Arrow-batched pandas UDF
over NumPy.  The UDFs are closures that only use NumPy and pandas, so Python workers do
not need this package installed.  The DCT is MLlib's ``DCT`` transformer and stays
in the JVM.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


@functools.lru_cache(maxsize=None)
def _fft_peak_udf():
    def fft_peak(samples: pd.Series) -> pd.Series:
        out = []
        for a in samples:
            if a is None or len(a) == 0:
                out.append(None)
            else:
                # A real signal's spectrum is symmetric, so the half spectrum holds the peak.
                out.append(float(np.abs(np.fft.rfft(np.asarray(a, dtype=np.float64))).max()))
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(fft_peak, "double")


@functools.lru_cache(maxsize=None)
def _fft_spectrum_udf():
    def fft_spectrum(samples: pd.Series) -> pd.Series:
        out = []
        for a in samples:
            if a is None:
                out.append(None)
            else:
                out.append(np.abs(np.fft.fft(np.asarray(a, dtype=np.float64))))
        return pd.Series(out, dtype="object")

    return F.pandas_udf(fft_spectrum, "array<double>")


def fft_peak(samples: Column) -> Column:
    """Largest DFT bin magnitude, zero-frequency bin included.

    Only pass valid signals; NULL or empty arrays give NULL.
    """
    return _fft_peak_udf()(samples)


def fft_spectrum(samples: Column) -> Column:
    """All N DFT bin magnitudes of a valid signal."""
    return _fft_spectrum_udf()(samples)


def fft_spectra(signals: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` and ``magnitudes`` (all N DFT bins) of valid signals in ``samples``.

    The keys tell the signals apart.  Each signal goes to Python by itself: a batch of
    thousands of signals and as many spectra would fill the memory of the workers.
    """

    def spectrum(table: pa.Table) -> pa.Table:
        bins = [np.abs(np.fft.fft(s.values.to_numpy(zero_copy_only=False))) for s in table["samples"]]
        return table.select(list(keys)).append_column("magnitudes", pa.array(bins, pa.list_(pa.float64())))

    schema = StructType([*(signals.schema[k] for k in keys), StructField("magnitudes", ArrayType(DoubleType()))])
    return signals.select(*keys, "samples").groupBy(*keys).applyInArrow(spectrum, schema)


def with_dct(df: DataFrame, samples_col: str, out_col: str, valid: Column) -> DataFrame:
    """Add the orthonormal DCT-II coefficients of ``samples_col`` as ``out_col``.

    MLlib's transformer cannot take NULL, empty or NULL-holding vectors, so rows
    that are not ``valid`` get a one-element placeholder and a NULL result.
    """
    vec_in = f"__{out_col}_vec"
    vec_out = f"__{out_col}_dct"
    prepared = df.withColumn(
        vec_in,
        array_to_vector(F.when(valid, F.col(samples_col)).otherwise(F.array(F.lit(0.0)))),
    )
    transformed = DCT(inverse=False, inputCol=vec_in, outputCol=vec_out).transform(prepared)
    return transformed.withColumn(
        out_col, F.when(valid, vector_to_array(F.col(vec_out)))
    ).drop(vec_in, vec_out)


def dct_peak(coefficients: Column) -> Column:
    """Largest signed DCT coefficient (not the largest absolute one)."""
    return F.array_max(coefficients)

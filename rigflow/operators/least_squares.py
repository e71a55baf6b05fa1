"""Least squares from triangular factors that tasks compute apart and merge.

Each task reduces its rows (1, features, label) to the small triangle R of
their QR factorisation.  Stacked triangles have the factorisation of all their
rows, so they merge in any order.  Sums of products, which lose half of all
digits, are never formed.  Features are measured from their smallest value, so
a constant one is a column of zeros exactly, and one that varies by a millionth
of its size keeps its digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.schemas import FEATURES

#: Tasks that merge the triangles of all others before the last merge.
MERGERS = 8
#: Features are dependent if a unit step in some direction moves no row by more than this share of their spread.
DEPENDENT = 1e-11


class Fit(NamedTuple):
    """A linear function of the features; the last two are None for fits without inference."""

    intercept: float
    coefficients: np.ndarray
    degrees: int | None = None
    std_errors: np.ndarray | None = None

    def predict(self, features: Column) -> Column:
        """The function's value for an array of features."""
        return sum((features[j] * F.lit(float(b)) for j, b in enumerate(self.coefficients)), F.lit(float(self.intercept)))


def _merged(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([triangle, rows]), mode="r")


class Factor(NamedTuple):
    """What is left of any number of rows: their triangle, their number, and the values they are measured from."""

    triangle: np.ndarray
    n: int
    origin: np.ndarray  # of each feature, then of the label

    def merged(self, other: Factor) -> Factor:
        """The factor of the rows of both, which must have one origin."""
        return Factor(_merged(self.triangle, other.triangle), self.n + other.n, self.origin)

    def mean_label(self) -> float:
        return float(self.triangle[0, -1] / self.triangle[0, 0] + self.origin[-1])


def factors(rows: DataFrame, features: Column, origin: np.ndarray, label: str = "label", weight: str | None = None,
            by: Column | None = None) -> dict[int, Factor]:
    """The factor of the rows of each group ``by``, a number with few values; all rows are group 0 without it.

    ``origin`` holds a value near those of each feature and of the label.
    """
    width = len(origin) + 1
    kind = "key bigint, triangle binary, n bigint"
    root = F.sqrt(F.col(weight)) if weight else F.lit(1.0)
    values = [*(features[j] for j in range(width - 2)), F.col(label)]
    row = F.array(root, *(root * (value - F.lit(float(start))) for value, start in zip(values, origin)))

    def table(found: dict[int, tuple[np.ndarray, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array([r.tobytes() for r, _ in found.values()], pa.binary()),
             pa.array([n for _, n in found.values()], pa.int64())], ["key", "triangle", "n"])

    def add(found: dict[int, tuple[np.ndarray, int]], key: int, more: np.ndarray, count: int) -> None:
        triangle, n = found.get(key, (np.zeros((0, width)), 0))
        found[key] = _merged(triangle, more), n + count

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, int]] = {}
        for batch in batches:
            keys = batch.column("key").to_numpy()
            numbers = batch.column("row").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            for key in np.unique(keys).tolist():
                own = numbers[keys == key]
                add(found, key, own, len(own))
        yield table(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, int]] = {}
        for batch in batches:
            for key, packed, n in zip(*(column.to_pylist() for column in batch.columns)):
                add(found, key, np.frombuffer(packed).reshape(-1, width), n)
        yield table(found)

    key = (F.lit(0) if by is None else by).cast("bigint").alias("key")
    parts = rows.select(key, row.alias("row")).mapInArrow(reduce, kind).repartition(MERGERS).mapInArrow(merge, kind)
    out: dict[int, Factor] = {}
    for part in parts.collect():
        known = out.get(part["key"], Factor(np.zeros((width, width)), 0, np.asarray(origin, float)))
        out[part["key"]] = known.merged(Factor(np.frombuffer(part["triangle"]).reshape(-1, width), part["n"], known.origin))
    return out


def factor(rows: DataFrame, features: Column, label: str = "label", weight: str | None = None,
           width: int = len(FEATURES)) -> Factor | None:
    """The factor of all ``rows``, measured from their smallest values; None without rows.

    ``features`` is an array of ``width`` features.  Weights must be positive.
    """
    least = rows.agg(*(F.min(features[j]).alias(f"x{j}") for j in range(width)), F.min(label).alias("y")).first()
    return None if least["y"] is None else factors(rows, features, np.array(least, float), label, weight)[0]


def solve(found: Factor | None, columns: list[int] | None = None) -> Fit | None:
    """The linear function of the features (or only those at ``columns``) with the least squared error, or None if it is not unique."""
    if found is None:
        return None
    r, n, origin, y0 = found.triangle, found.n, found.origin[:-1], found.origin[-1]
    if columns is not None:
        r, origin = np.linalg.qr(r[:, [0, *(j + 1 for j in columns), -1]], mode="r"), origin[columns]
    p = len(origin)
    x, xy = r[1 : p + 1, 1 : p + 1], r[1 : p + 1, p + 1]
    spread = np.sqrt((x**2).sum(0))
    if n <= p or not np.isfinite(r).all() or (spread <= DEPENDENT * np.sqrt((r[: p + 1, 1 : p + 1] ** 2).sum(0))).any():
        return None
    if np.linalg.svd(x / spread, compute_uv=False).min() <= DEPENDENT:
        return None
    inverse = np.linalg.inv(x / spread) / spread[:, None]
    coefficients = inverse @ xy
    means = r[0, 1 : p + 1] / r[0, 0]
    intercept = r[0, p + 1] / r[0, 0] + y0 - coefficients @ (means + origin)
    degrees = n - p - 1
    if not degrees:
        return Fit(float(intercept), coefficients, 0)
    # rows of this matrix have the length of each term's standard error per unit of noise
    terms = np.vstack([np.append(-(means + origin) @ inverse, 1 / r[0, 0]), np.column_stack([inverse, np.zeros(p)])])
    noise = abs(r[p + 1, p + 1]) / np.sqrt(degrees)
    return Fit(float(intercept), coefficients, degrees, noise * np.sqrt((terms**2).sum(1)))


def fit(rows: DataFrame, features: Column, label: str = "label", weight: str | None = None,
        width: int = len(FEATURES)) -> Fit | None:
    """The linear function with the least (weighted) squared error, or None if it is not unique."""
    return solve(factor(rows, features, label, weight, width))


def inference(spark: SparkSession, fitted: Fit) -> list[tuple[float, float, float, float]]:
    """Estimate, standard error, t value and two-sided p-value of the intercept and each coefficient."""
    student = spark.sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(fitted.degrees))
    out = []
    for estimate, error in zip([fitted.intercept, *fitted.coefficients], fitted.std_errors):
        with np.errstate(divide="ignore", invalid="ignore"):
            t = float(np.float64(estimate) / error)
        out.append((float(estimate), float(error), t, 2 * student.cumulativeProbability(-abs(t))))
    return out


__all__ = ["Factor", "Fit", "factor", "factors", "fit", "inference", "solve"]

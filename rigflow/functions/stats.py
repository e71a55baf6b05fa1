"""Statistics of whole signals held as arrays, as JVM-side column expressions.

Centred sums use two passes over the array.  The means of the first pass are
bound as the lambda variable of ``aggregate``'s finish function, so the second
pass reads them once instead of re-deriving them per element (inlining a mean
column into a lambda would make the expression quadratic in the length).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mean(samples: Column) -> Column:
    """Arithmetic mean of an array of doubles; NULL for an empty array."""
    total = F.aggregate(samples, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(samples) > 0, total / F.size(samples))


def _centred_sums(x: Column, y: Column, finish) -> Column:
    """Feed sum((x-mx)(y-my)), sum((x-mx)^2), sum((y-my)^2) and n to ``finish``.

    ``x`` and ``y`` must have the same length.
    """
    pairs = F.arrays_zip(x.alias("x"), y.alias("y"))
    first = F.struct(
        F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")
    )

    def add(acc, p):
        return F.struct(
            (acc["n"] + 1).alias("n"),
            (acc["sx"] + p["x"]).alias("sx"),
            (acc["sy"] + p["y"]).alias("sy"),
        )

    def second_pass(m):
        mx = m["sx"] / m["n"]
        my = m["sy"] / m["n"]
        zero = F.struct(
            F.lit(0.0).alias("sxy"), F.lit(0.0).alias("sxx"), F.lit(0.0).alias("syy")
        )

        def add2(acc, p):
            dx = p["x"] - mx
            dy = p["y"] - my
            return F.struct(
                (acc["sxy"] + dx * dy).alias("sxy"),
                (acc["sxx"] + dx * dx).alias("sxx"),
                (acc["syy"] + dy * dy).alias("syy"),
            )

        return F.aggregate(
            pairs, zero, add2, lambda s: finish(s["sxy"], s["sxx"], s["syy"], m["n"])
        )

    return F.aggregate(pairs, first, add, second_pass)


def is_constant(samples: Column) -> Column:
    return F.array_min(samples) == F.array_max(samples)


def _scaled(x: Column) -> Column:
    """The signal divided by the power of two next to its largest magnitude, which is exact."""
    largest = F.greatest(F.abs(F.array_min(x)), F.abs(F.array_max(x)))
    scale = F.pow(F.lit(2.0), F.floor(F.log2(largest)))
    # the scale is the element of an array of its own, so that it is computed once and not per sample
    return F.transform(F.array(scale), lambda s: F.transform(x, lambda v: v / s))[0]


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation at lag 0 of two valid signals, within [-1, 1].

    NULL when the lengths differ, the length is below 2 or either signal is
    constant.  The caller nulls invalid signals first.
    """
    defined = (
        (F.size(x) == F.size(y)) & (F.size(x) >= 2) & ~is_constant(x) & ~is_constant(y)
    )
    # Rounding can push |r| a hair above 1; clamp inside the finish function,
    # where r is never NULL, so the sums are evaluated once.
    r = _centred_sums(
        _scaled(x),
        _scaled(y),
        lambda sxy, sxx, syy, n: F.least(
            F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)
        ),
    )
    return F.when(defined, r)


def phase_from_correlation(r: Column) -> Column:
    """Angle in radians in [0, pi] whose cosine is the (clamped) correlation."""
    return F.acos(r)


def aligned_covariance(x: Column, y: Column) -> Column:
    """Sample covariance (divisor n - 1) of x and y paired by position.

    The longer signal's tail is dropped; NULL when fewer than two pairs remain.
    """
    n = F.least(F.size(x), F.size(y))
    xs = F.slice(x, 1, n)
    ys = F.slice(y, 1, n)
    cov = _centred_sums(xs, ys, lambda sxy, sxx, syy, m: sxy / (m - 1))
    return F.when(n >= 2, cov)


def acos_in_domain(c: Column) -> Column:
    """Arccosine where the argument lies in [-1, 1], else NULL."""
    return F.when(F.abs(c) <= 1.0, F.acos(c))


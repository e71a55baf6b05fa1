"""Order-insensitive comparison of two result tables with a numeric tolerance."""

from __future__ import annotations

import math

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(actual, expected, tol=1e-9):
    """Compare two lists of tuples regardless of order."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, tol), f"row {i} differs:\n  got      {x}\n  expected {y}"

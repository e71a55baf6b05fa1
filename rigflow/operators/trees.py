"""Regression trees that do not depend on how the rows are stored.

Candidate thresholds are exact quantiles of all rows, found by counting the
rows below ever finer boundaries.  The tree then grows level by level: one
aggregation gives each open node the label sums of every feature's bins, and
the best cut follows from these.  A node keeps its mean and variance, so a tree
can be cut back to any smaller depth without another fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.schemas import FEATURES

BINS = 32
#: Bits by which each count of rows refines the boundaries.
DIGIT_BITS = 11
#: Boundaries are final when so few distinct values are left between them.
FETCHED_VALUES = 20_000


class Node(NamedTuple):
    """Label mean and variance of a node's rows and, unless it is a leaf, its cut: at most ``threshold`` goes to 2k, else 2k + 1."""

    n: int
    mean: float
    variance: float
    feature: int | None = None
    threshold: float | None = None
    gain: float = 0.0


class Tree(NamedTuple):
    """Nodes by number; the root is 1 and node k has the children 2k and 2k + 1."""

    nodes: dict[int, Node]

    def cut_back(self, depth: int) -> Tree:
        """The tree that a fit of this smaller depth gives."""
        last = 1 << depth
        return Tree({k: n._replace(feature=None, threshold=None, gain=0.0) if k >= last else n
                     for k, n in self.nodes.items() if k < 2 * last})

    def _lookup(self, features: Column, value: Callable[[int], object], k: int = 1) -> Column:
        node = self.nodes[k]
        if node.feature is None:
            return F.lit(value(k))
        return F.when(features[node.feature] <= F.lit(node.threshold), self._lookup(features, value, 2 * k)).otherwise(
            self._lookup(features, value, 2 * k + 1))

    def leaf(self, features: Column) -> Column:
        """Number of the leaf that an array of features belongs to."""
        return self._lookup(features, lambda k: k)

    def predict(self, features: Column) -> Column:
        """Mean label of the leaf."""
        return self._lookup(features, lambda k: self.nodes[k].mean)

    def variance(self, features: Column) -> Column:
        """Population variance of the leaf's labels."""
        return self._lookup(features, lambda k: self.nodes[k].variance)

    def importances(self) -> np.ndarray:
        """Share of the whole reduction of squared error that each feature earns; zeros for a single leaf."""
        earned = np.zeros(len(FEATURES))
        for node in self.nodes.values():
            if node.feature is not None:
                earned[node.feature] += node.gain
        return earned / (earned.sum() or 1.0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The arrays ``x`` of a batch, a row each."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(FEATURES))


def _order_keys(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the numbers; both zeros count as one."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(1 << 63))


def _numbers(keys: np.ndarray) -> np.ndarray:
    return np.where(keys >> np.uint64(63), keys & np.uint64((1 << 63) - 1), ~keys).view(np.float64)


def _counts(rows: DataFrame, known: int, shown: int, wanted: list[set[int]]) -> list[dict[int, int]]:
    """For each feature the number of rows by the first ``shown`` bits of their keys, where ``wanted`` has the ``known`` first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            for j, prefixes in enumerate(wanted):
                keys = _order_keys(x[:, j])
                if known:
                    keys = keys[np.isin(keys >> np.uint64(64 - known), np.array(sorted(prefixes), np.uint64))]
                found, n = np.unique(keys >> np.uint64(64 - shown), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), j), pa.int32()), pa.array(found.view(np.int64)), pa.array(n)], ["feature", "key", "n"])

    out: list[dict[int, int]] = [{} for _ in wanted]
    for j, key, n in rows.mapInArrow(count, "feature int, key bigint, n bigint").groupBy("feature", "key").agg(F.sum("n")).collect():
        out[j][key % (1 << 64)] = n
    return out


def quantiles(rows: DataFrame, bins: int = BINS) -> list[np.ndarray]:
    """For each feature of ``rows`` (an array ``x``) the values that cut its rows into ``bins`` nearly equal parts.

    The k-th is the smallest value that at least k / bins of the rows do not
    exceed.  Repeated values and the largest one are left out.
    """
    n, *largest = rows.agg(F.count("*"), *(F.max(F.col("x")[j]) for j in range(len(FEATURES)))).first()
    if not n:
        return [np.zeros(0) for _ in FEATURES]
    ranks = sorted({-(-n * k // bins) for k in range(1, bins)})
    # for each feature and rank: the known bits of the wanted value's key, and how many rows have smaller ones
    places = [[(0, 0)] * len(ranks) for _ in FEATURES]
    known, left = 0, n * len(FEATURES)
    while known < 64:
        shown = 64 if left <= FETCHED_VALUES else min(known + DIGIT_BITS, 64)
        counts = _counts(rows, known, shown, [{prefix for prefix, _ in own} for own in places])
        for own, found in zip(places, counts):
            inside: dict[int, list[int]] = {}
            for key in sorted(found):
                inside.setdefault(key >> (shown - known), []).append(key)
            for k, (prefix, below) in enumerate(own):
                keys = iter(inside[prefix])
                key = next(keys)
                while below + found[key] < ranks[k]:
                    below += found[key]
                    key = next(keys)
                own[k] = (key, below)
        left = sum(found[key] for own, found in zip(places, counts) for key in {key for key, _ in own})
        known = shown
    values = [_numbers(np.array(sorted({key for key, _ in own}), np.uint64)) for own in places]
    return [v[v < most] for v, most in zip(values, largest)]


def _label_sums(rows: DataFrame, nodes: dict[int, Node], level: int, thresholds: list[np.ndarray], offset: float) -> np.ndarray:
    """Number of rows and sums of y - offset and its square by node of ``level``, feature and bin."""
    shape = (2 << level, len(FEATURES), BINS)
    feature, threshold = np.full(1 << level, -1), np.zeros(1 << level)
    for k, node in nodes.items():
        if k < 1 << level and node.feature is not None:
            feature[k], threshold[k] = node.feature, node.threshold

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, np.prod(shape)))
        for batch in batches:
            x, y = _matrix(batch), batch.column("y").to_numpy(zero_copy_only=False) - offset
            node = np.ones(len(x), np.int64)
            for _ in range(level):
                cut = feature[node]
                node = np.where(cut < 0, 0, 2 * node + (x[np.arange(len(x)), cut] > threshold[node]))
            for j, cuts in enumerate(thresholds):
                cell = np.ravel_multi_index((node, np.full(len(x), j), np.searchsorted(cuts, x[:, j])), shape)
                for total, weights in zip(sums, (None, y, y * y)):
                    total += np.bincount(cell, weights, sums.shape[1])
        filled = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(total[filled]) for total in sums)], ["cell", "n", "s", "q"])

    out = np.zeros((int(np.prod(shape)), 3))
    for cell, *values in rows.mapInArrow(add, "cell bigint, n double, s double, q double").groupBy("cell").agg(
            F.sum("n"), F.sum("s"), F.sum("q")).collect():
        out[cell] = values
    return out.reshape(*shape, 3)


def fit(rows: DataFrame, features: Column, depth: int, label: str = "label") -> Tree | None:
    """Grow a tree of at most ``depth`` levels on ``rows``; None without rows.

    Each node is cut where that reduces the squared error most, the first
    feature and lowest threshold among equals.  At most 31 thresholds of a
    feature are tried.
    """
    rows = rows.select(features.alias("x"), F.col(label).cast("double").alias("y"))
    total = rows.agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("variance")).first()
    if not total["n"]:
        return None
    thresholds = quantiles(rows)
    offset = total["mean"]
    nodes = {1: Node(total["n"], offset, max(total["variance"], 0.0))}
    for level in range(depth):
        sums = _label_sums(rows, nodes, level, thresholds, offset)
        for k in range(1 << level, 2 << level):
            if k not in nodes:
                continue
            lower = sums[k].cumsum(1)
            n, s, _ = np.moveaxis(lower, 2, 0)
            rest_n, rest_s = n[:, -1:] - n, s[:, -1:] - s
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((n > 0) & (rest_n > 0), s**2 / n + rest_s**2 / rest_n - s[:, -1:] ** 2 / n[:, -1:], 0.0)
            # equal gains may differ in their last bits, which depend on the order of the rows
            best = int(np.argmax(gain.ravel() >= gain.max() * (1 - 1e-9)))
            j, b = divmod(best, BINS)
            if gain[j, b] <= 1e-12 * nodes[k].n * nodes[1].variance:
                continue
            nodes[k] = nodes[k]._replace(feature=j, threshold=float(thresholds[j][b]), gain=float(gain[j, b]))
            for child, (m, t, q) in ((2 * k, lower[j, b]), (2 * k + 1, lower[j, -1] - lower[j, b])):
                nodes[child] = Node(int(m), float(offset + t / m), float(max(q / m - (t / m) ** 2, 0.0)))
    return Tree(nodes)


__all__ = ["Node", "Tree", "fit", "quantiles"]

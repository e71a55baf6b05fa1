"""Spelling variants: words that differ by one character, found in k-d trees over letter counts.

A word is a point whose coordinates say how often each letter occurs.  One edit
moves it little: a replaced character takes one letter and adds another, an
inserted one only adds.  So a search for near words asks a tree for all points
in a small box, and only those are compared letter by letter.

Counts are written as rows of ones (three letters e are 0111), which makes the
distance of two points, or of a point and a box, a count of bits.  A small tree,
built from a sample, deals the words of all lengths to cells; each cell builds
its own trees.  A word asks only the cells that its box reaches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.storage import saved
from rigflow.llm.words import small_batches

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_CHARACTERS, LEAST_COUNT = 5, 3
#: A near word is a word's form if it occurs so many times as often.
FORM_RATIO = 2
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
#: Coordinates, and the highest count that each of them tells apart.
LETTERS, HIGHEST = 32, 4
#: Words of a cell, about; words from which the cells are cut; words of a tree's leaf.
CELL, SAMPLE, LEAF = 200_000, 20_000, 48

#: Letters that a near word may have more and fewer: of equal length, and one character longer.
SAME_LENGTH, LONGER = (1, 1), (1, 0)


def count_words(documents: DataFrame, rewrite: Callable[[object, str], str] | None = None) -> DataFrame:
    """Count the words of all texts of ``documents`` (doc_id, text): word, n.

    Words are runs of Latin letters with A-Z in lower case.  ``rewrite`` gets
    the doc_id and each distinct word of a document and returns what to count
    instead, such as a stem.  Null texts have no words.
    """
    find = re.compile(WORD).findall

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                words = find((text or b"").lower().decode())
                if rewrite is None:
                    counts.update(words)
                else:
                    for word, n in Counter(words).items():
                        counts[rewrite(doc_id, word)] += n
            if len(counts) > HELD_WORDS:
                yield batch_of(counts)
                counts = Counter()
        yield batch_of(counts)

    return documents.select("doc_id", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _points(codes: np.ndarray) -> np.ndarray:
    """Letter counts of each word as rows of ones, in two 64-bit numbers."""
    counts = np.zeros((len(codes), LETTERS), np.int64)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts[rows, column % LETTERS] += 1
    ones = (np.uint64(1) << np.minimum(counts, HIGHEST).astype(np.uint64)) - np.uint64(1)
    shifts = np.arange(LETTERS, dtype=np.uint64) % np.uint64(16) * np.uint64(HIGHEST)
    return np.bitwise_or.reduce((ones << shifts).reshape(-1, 2, 16), 2)


def _beyond(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters ``a`` has that ``b`` lacks."""
    return np.bitwise_count(a & ~b).sum(-1)


def _halving_bit(points: np.ndarray) -> np.ndarray | None:
    """The coordinate and count that cut ``points`` most evenly, as a mask; None if all are equal."""
    ones = np.unpackbits(points.view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    best = int(np.argmin(np.abs(2 * ones - len(points))))
    if not 0 < ones[best] < len(points):
        return None
    mask = np.zeros(2, np.uint64)
    mask[best // 64] = np.uint64(1 << (best % 64))
    return mask


def _search(points: np.ndarray, asking: np.ndarray, reach: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asking, point) whose letter counts are within ``reach``, leaf by leaf of a k-d tree."""
    more, fewer = reach
    open_nodes = [(np.arange(len(points)), np.arange(len(asking)))]
    while open_nodes:
        inside, asked = open_nodes.pop()
        own = points[inside]
        low, high = np.bitwise_and.reduce(own, 0), np.bitwise_or.reduce(own, 0)
        asked = asked[(_beyond(low, asking[asked]) <= more) & (_beyond(asking[asked], high) <= fewer)]
        if len(asked) == 0:
            continue
        mask = _halving_bit(own) if len(own) > LEAF else None
        if mask is not None:
            upper = (own & mask).any(1)
            open_nodes += [(inside[upper], asked), (inside[~upper], asked)]
            continue
        for some in np.array_split(asked, 1 + len(asked) * len(own) // 1_000_000):
            q, p = asking[some][:, None], own[None]
            a, b = np.nonzero((_beyond(p, q) <= more) & (_beyond(q, p) <= fewer))
            yield some[a], inside[b]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one character replaced or, if longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= a.shape[1]


def _near_words(group: pa.Table) -> pa.Table:
    """For the words of one cell and length and those that ask it: number of near words, and the most frequent one."""
    words, asks = group["word"].to_pylist(), group["asks"].to_numpy()
    counts = group["n"].to_numpy()
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=lambda k: (-counts[k], words[k]))] = np.arange(len(words))
    by_place = np.argsort(place)
    own = np.flatnonzero(asks == 0)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    codes = _codes([words[k] for k in own]) if len(own) else None
    for kind, reach in ((1, SAME_LENGTH), (2, LONGER)):
        others = np.flatnonzero(asks == kind)
        if len(others) and len(own):
            asking = _codes([words[k] for k in others])
            for a, b in _search(_points(codes), _points(asking), reach):
                near = _one_edit(asking[a], codes[b])
                a, b = others[a[near]], own[b[near]]
                found += [(a, b), (b, a)] if kind == 2 else [(a, b)]
    word, near = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((place[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = near[first]
    return pa.table({
        "word": pa.array([words[k] for k in word[first]], pa.string()),
        "n_near": pa.array(np.diff(first, append=len(word)), pa.int64()),
        "near_n": pa.array(counts[best], pa.int64()), "near": pa.array([words[k] for k in best], pa.string())})


class _Cells:
    """A k-d tree whose leaves are cells."""

    def __init__(self, sample: np.ndarray, depth: int, first: int = 0):
        self.cell, self.mask = first, _halving_bit(sample) if depth and len(sample) > 1 else None
        self.end = first + 1
        if self.mask is not None:
            upper = (sample & self.mask).any(1)
            self.lower = _Cells(sample[~upper], depth - 1, first)
            self.upper = _Cells(sample[upper], depth - 1, self.lower.end)
            self.end = self.upper.end

    def reached(self, points: np.ndarray, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with those ``rows`` of ``points`` that reach it with so many letters more and fewer."""
        if len(rows) == 0:
            return
        if self.mask is None:
            yield self.cell, rows
            return
        has = (points[rows] & self.mask).any(1)
        up, down = has | (more > 0), ~has | (fewer > 0)
        yield from self.upper.reached(points, rows[up], (more - ~has)[up], fewer[up])
        yield from self.lower.reached(points, rows[down], more[down], (fewer - has)[down])


def _dealt(words: DataFrame) -> DataFrame:
    """Each word in its cell (``asks`` = 0), and in those where its near words of equal (1) or greater length (2) can be."""
    total = words.count()
    sample = words.orderBy(F.xxhash64("word")).limit(SAMPLE).select("word").toPandas()["word"].tolist()
    points = [_points(_codes([w])) for w in sample]
    cells = _Cells(np.concatenate(points) if points else np.zeros((0, 2), np.uint64), (total // CELL).bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column("word").to_pylist()])
            for length in np.unique(lengths).tolist():
                some = batch.take(pa.array(np.flatnonzero(lengths == length)))
                points = _points(_codes(some.column("word").to_pylist()))
                rows = np.arange(len(points))
                for asks, (more, fewer) in enumerate(((0, 0), SAME_LENGTH, LONGER)):
                    for cell, reached in cells.reached(points, rows, np.full(len(rows), more), np.full(len(rows), fewer)):
                        part = some.take(pa.array(reached))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(part), k), pa.int32()) for k in (length + (asks == 2), cell, asks)]
                            + [part.column("word"), part.column("n")], ["length", "cell", "asks", "word", "n"])

    return words.mapInArrow(deal, "length int, cell int, asks int, word string, n bigint")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last: word, root.  Each pass doubles the steps taken."""
    roots = saved(forms.selectExpr("word", "form root", "true moved"), "roots")
    while not roots.where("moved").isEmpty():
        ahead = roots.selectExpr("word root", "root ahead")
        roots = saved(roots.drop("moved").join(ahead, "root", "left").selectExpr(
            "word", "coalesce(ahead, root) root", "ahead is not null moved"), "roots")
    return roots.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Lead each word of ``words`` (word, n) to the more frequent word that it is a variant of.

    Words of at least 5 characters and 3 occurrences take part.  Two are near
    if one inserted, deleted or replaced character makes one the other.  A
    word's ``form`` is its most frequent near word (the first in code-point
    order among equals) if that is at least twice as frequent, else null.
    ``root`` is what its forms lead to in the end, or the word itself.
    ``n_near`` counts near words, ``form_n`` the form's occurrences.  Null words
    are left out; a repeated word counts with all its rows.
    """
    words = saved(words.where(F.length("word") >= LEAST_CHARACTERS).groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= LEAST_COUNT), "words")
    near = _dealt(words).groupBy("length", "cell").applyInArrow(_near_words, "word string, n_near bigint, near_n bigint, near string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = saved(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    roots = _last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


__all__ = ["count_words", "group_variants"]

"""Benchmark passages in training documents, found through an FM-index.

Each task indexes its documents piece by piece (a shard of a few megabytes of
text) and searches every benchmark window in the index, last word first.  The
index works on words: the benchmark's words are numbered, all others end a run.
Runs shorter than the shortest window cannot hold one and are left out.

An index consists of the suffixes' order, the word before each suffix in that
order (in a wavelet matrix, which counts a word up to any row), and the text
position of every 16th word.  The other positions follow by stepping back to
the next known one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.words import ALPHANUMERIC, split_words, text_chunks, with_text_columns

WINDOW_WORDS = 10
#: Benchmark text that is searched, and sent to the executors, at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32_000_000
SAMPLED = 16


class Windows(NamedTuple):
    """Distinct windows of a benchmark; words are numbers from 1, in the order of ``vocabulary``."""

    vocabulary: np.ndarray  # sorted word hashes
    words: np.ndarray  # one row per window, right-aligned, 0 before the first word
    sizes: np.ndarray
    items: list[list[str]]  # ids of the items that hold the window


def benchmark_windows(item_ids: list, texts: list) -> Windows:
    """All runs of 10 words of each item; an item of fewer words is one window, one without words none."""
    found: dict[bytes, set[str]] = {}
    hashes = []
    row = 0
    for _, data, offsets in text_chunks(pa.array(texts, pa.string())):
        words = split_words(data, offsets, ALPHANUMERIC)
        hashes.append(words.hash)
        for a, b in zip(words.first[:-1], words.first[1:]):
            for k in range(a, max(a, b - WINDOW_WORDS) + 1 if b > a else a):
                found.setdefault(words.hash[k : min(b, k + WINDOW_WORDS)].tobytes(), set()).add(str(item_ids[row]))
            row += 1
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    table = np.zeros((len(found), WINDOW_WORDS), np.int64)
    sizes = np.array([len(w) // 8 for w in found], np.int64)
    for k, window in enumerate(found):
        table[k, WINDOW_WORDS - sizes[k] :] = np.searchsorted(vocabulary, np.frombuffer(window, np.uint64)) + 1
    return Windows(vocabulary, table, sizes, [sorted(v) for v in found.values()])


class FMIndex:
    """Finds word sequences in ``text``, an array of numbers in which every 0 ends a run (the last one too)."""

    def __init__(self, text: np.ndarray):
        order = self._suffix_order(text)
        self.before = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        column = self.before
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (column >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(text) - counts[-1]))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        begins = np.concatenate([[0], np.flatnonzero(text == 0)[:-1] + 1])
        run_start = np.repeat(begins, np.diff(np.append(begins, len(text))))
        self.known = np.where((order - run_start[order]) % SAMPLED == 0, order, -1)

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Start positions of the suffixes in sorted order; each 0 is smaller than the next one."""
        ends = np.cumsum(text == 0)
        rank = np.where(text == 0, ends - 1, text + ends[-1])
        step = 1
        while True:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            pair = rank * (len(text) + int(rank.max()) + 1) + after
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], pair[1:] != pair[:-1]]))
            if rank[order[-1]] == len(text) - 1 or step * 2 >= len(text):
                return order
            step *= 2

    def _count(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` stands before the suffixes above ``row``."""
        low, high = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Window number and text position of every occurrence."""
        found = np.arange(len(windows.sizes))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.before))
        for k in range(WINDOW_WORDS - 1, -1, -1):
            word = windows.words[found, k]
            known = word < len(self.smaller) - 1
            at = np.where(known, word, 0)
            start = self.smaller[at]
            low, high = (np.where(word == 0, x, start + self._count(at, x)) for x in (low, high))
            alive = known & (low < high)
            found, low, high = found[alive], low[alive], high[alive]
        which = np.repeat(found, high - low)
        row = np.arange(len(which)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
        position, steps = self.known[row], 0
        while len(open_rows := np.flatnonzero(position < 0)):
            steps += 1
            word = self.before[row[open_rows]]
            row[open_rows] = self.smaller[word] + self._count(word, row[open_rows])
            known = self.known[row[open_rows]]
            position[open_rows] = np.where(known >= 0, known + steps, -1)
        return which, position


def find_windows(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Window number and first word of every occurrence in texts whose words begin at ``first``."""
    none = np.zeros(0, np.int64)
    if len(hashes) == 0 or len(windows.sizes) == 0:
        return none, none
    at = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    number = np.where(windows.vocabulary[at] == hashes, at + 1, 0)
    begins = number > 0
    begins[1:] &= number[:-1] == 0
    borders = first[first < len(number)]
    begins[borders] = number[borders] > 0
    ends = np.append(number[1:] == 0, True)
    ends[first[first > 0] - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends & (number > 0)) + 1
    long = end - start >= windows.sizes.min()
    start, size = start[long], (end - start)[long]
    if len(start) == 0:
        return none, none
    place = np.concatenate([[0], np.cumsum(size + 1)])
    word = np.arange(place[-1]) + np.repeat(start - place[:-1], size + 1)
    text = number[np.minimum(word, len(number) - 1)]
    text[place[1:] - 1] = 0
    which, position = FMIndex(text).search(windows)
    return which, word[position]


def _search(windows: Windows) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    def search(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        totals, spans, items = [], [], []
        for _, data, offsets in text_chunks(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC)
            which, start = find_windows(words.hash, words.first, windows)
            totals += np.diff(words.first).tolist()
            order = np.argsort(start, kind="stable")
            which, start = which[order], start[order]
            parts = np.searchsorted(start, words.first)
            for k, (a, b) in enumerate(zip(parts[:-1], parts[1:])):
                spans.append([[int(s - words.first[k]), int(s - words.first[k] + windows.sizes[w])]
                              for s, w in zip(start[a:b], which[a:b])])
                items.append(sorted({i for w in set(which[a:b].tolist()) for i in windows.items[w]}))
        old = [c.to_pylist() for c in (batch.column("hit_words"), batch.column("item_ids"))]
        merged = [_merged((x or []) + y) for x, y in zip(old[0], spans)]
        return {
            "n_words": pa.array(totals, pa.int64()),
            "hit_words": pa.array(merged, pa.list_(pa.list_(pa.int32()))),
            "item_ids": pa.array([sorted({*(x or []), *y}) for x, y in zip(old[1], items)], pa.list_(pa.string())),
        }

    return search


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans without overlaps; touching ones become one."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark where ``documents`` repeat windows of 10 words of ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  Adds ``n_words``, ``hit_words`` (spans of word numbers, end
    excluded, merged), ``n_hit`` (words in them) and ``item_ids`` (the items
    with windows in the document, as sorted strings).  Input columns of these
    names are replaced, all others stay.  Null texts have no words; items
    without words match nothing; repeated items count once; an item without an
    id is named "None".
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    out = documents.drop("n_words", "n_hit").withColumns({
        "hit_words": F.expr("cast(null as array<array<int>>)"), "item_ids": F.expr("cast(null as array<string>)")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = benchmark_windows([r.item_id for r in rows], [r.text for r in rows])
        out = with_text_columns(out, _search(windows), n_words="bigint", hit_words="array<array<int>>",
                                item_ids="array<string>")
    return out.withColumn("n_hit", F.expr("aggregate(hit_words, 0L, (n, s) -> n + s[1] - s[0])"))


def remove_passages(documents: DataFrame) -> DataFrame:
    """Cut the spans ``hit_words`` out of ``text``, from each one's first word to its last."""

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column("text").to_pylist()
        for row, spans in enumerate(batch.column("hit_words").to_pylist()):
            if spans:
                _, data, offsets = next(text_chunks(pa.array([texts[row]])))
                words, raw = split_words(data, offsets, ALPHANUMERIC), data.tobytes()
                edges = [0, *(int(x) for a, b in spans for x in (words.start[a], words.end[b - 1])), len(raw)]
                texts[row] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        return {"text": pa.array(texts, pa.string())}

    return with_text_columns(documents, cut, text="string").select(documents.columns)


__all__ = ["FMIndex", "benchmark_windows", "find_benchmark_passages", "find_windows", "remove_passages"]

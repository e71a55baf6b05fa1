"""Words of a whole Arrow batch at once, as NumPy arrays of positions and hashes.

Texts stay in their UTF-8 buffer.  A word is a maximal run of bytes of a given
class, so every class that treats all non-ASCII characters alike can be used.
Word hashes equal each other exactly when the words do, up to collisions of
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once inside a task; bounds the temporary arrays.
CHUNK_BYTES = 250_000

#: Rows that a map over texts handles at once, and their bytes unless one row has more.
MAP_ROWS, MAP_BYTES = 1000, 4_000_000

_RNG = np.random.default_rng(20240229)
_ODD = _RNG.integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_VALUES = _RNG.integers(1, (1 << 64) - 1, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in excluded:
        table[first : last + 1] = False
    return table


#: Runs without ASCII white space.
NON_SPACE = _byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Runs of letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


class Words(NamedTuple):
    """Words of several texts in reading order; positions are bytes in the shared buffer."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the table for usual chunks is kept."""
    size = max(n, CHUNK_BYTES)
    if size > CHUNK_BYTES or base not in known:
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size > CHUNK_BYTES:
            return table[:n]
        known[base] = table
    return known[base][:n]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of at most ``limit`` bytes, or one longer text.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: bool = True) -> Words:
    """All words of the texts that lie in ``data`` at ``offsets``; with ``fold`` A-Z count as a-z."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, last = np.flatnonzero(begins), np.flatnonzero(ends)
    if len(start) == 0:
        return Words(start, last, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    sums = np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * _powers(_ODD, len(data)), dtype=np.uint64)
    before = np.where(start > 0, sums[start - 1], np.uint64(0))
    hashes = mix((sums[last] - before) * _powers(_ODD_INVERSE, len(data))[start])
    return Words(start, last + 1, hashes, np.searchsorted(start, offsets))


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words and where each text's windows begin.

    A text of fewer words has one window, its whole sequence; one without words has none.
    """
    counts = np.diff(words.first)
    padded = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    factors = np.random.default_rng(n).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = len(words.hash)
    full = np.zeros(total, np.uint64)
    for k in range(n):
        full += padded[k : k + total] * factors[k]
    keep = np.ones(total, bool)
    tails = np.concatenate([words.first[1:] - k for k in range(1, n)]) if n > 1 else np.zeros(0, np.int64)
    starts = np.tile(words.first[:-1], n - 1)
    keep[tails[tails >= starts]] = False
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        a, b = words.first[i], words.first[i + 1]
        full[a] = (words.hash[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    first = np.concatenate([[0], np.cumsum(np.where(counts >= n, counts - n + 1, np.minimum(counts, 1)))])
    return mix(full[keep]), first


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's windows of ``n`` words; none for texts without words."""
    for _, data, offsets in text_chunks(texts):
        hashes, first = window_hashes(split_words(data, offsets, NON_SPACE), n)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hashes[a:b])


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set of shingles."""
    return int(mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded length and size, which bounds what a task holds at once."""
    for batch in batches:
        sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_string(column.type):
                sizes += pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        ends, row = np.cumsum(sizes), 0
        while row < len(batch):
            full = int(np.searchsorted(ends, ends[row] - sizes[row] + MAP_BYTES, "right"))
            last = min(max(full, row + 1), row + MAP_ROWS)
            yield batch.slice(row, last - row)
            row = last


def with_text_columns(
    documents: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], **types: str
) -> DataFrame:
    """Add (or replace) the columns that ``compute`` makes of each Arrow batch of ``documents``.

    ``types`` names the new columns with their SQL types.  All other columns
    pass through; an input column of a new column's name is overwritten.
    """
    kept = [c for c in documents.columns if c not in types]
    schema = documents.select(*kept).schema
    for name, kind in types.items():
        schema = schema.add(name, StructType.fromDDL(f"c {kind}")[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(made[c] for c in types)], [*kept, *types])

    return documents.mapInArrow(run, schema)


__all__ = ["ALPHANUMERIC", "CHUNK_BYTES", "NON_SPACE", "Words", "mix", "set_hash", "shingle_sets", "small_batches",
           "split_words", "text_chunks", "window_hashes", "with_text_columns"]

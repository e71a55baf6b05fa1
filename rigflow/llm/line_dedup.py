"""Removal of lines that many documents share, such as menus and licence notes.

Two Bloom filters find the suspects: one has a bit for every line seen once,
the other for every line seen twice.  Only lines whose bits are all in the
second filter can repeat; only those cross the network, for exact counts.
Each input task sends its filters as sorted bit numbers, which are merged by
range of bits, so no task holds more than a slice and the finished filter has
a fixed upper size.  Beyond that size more lines are suspected than repeat,
which costs time but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.storage import held, released, saved, small_side
from rigflow.llm.words import small_batches, with_text_columns

MIN_CODE_POINTS = 40
MIN_DOCUMENTS = 5
#: Bits of a filter: so many for each document, rounded up to a power of two, within these limits.
BITS_PER_DOCUMENT, LEAST_BITS, MOST_BITS = 128, 1 << 16, 1 << 29
SLICE_BITS = 1 << 22

_SPACE = b" \t\n\x0b\x0c\r"


def _key(line: bytes) -> bytes | None:
    """128-bit hash of the stripped line with A-Z in lower case; None for short lines."""
    line = line.strip(_SPACE)
    if len(line) < MIN_CODE_POINTS or (not line.isascii() and len(line.decode()) < MIN_CODE_POINTS):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _document_keys(texts: pa.Array) -> Iterator[set[bytes]]:
    for text in texts.cast(pa.large_binary()).to_pylist():
        keys = {_key(line) for line in (text or b"").split(b"\n") if len(line) >= MIN_CODE_POINTS}
        keys.discard(None)
        yield keys


def _filter_bits(keys: bytes, bits: int) -> np.ndarray:
    """The two filter bits of each 128-bit key, as an array of shape (keys, 2)."""
    return (np.frombuffer(keys, np.uint64).reshape(-1, 2) % np.uint64(bits)).astype(np.int64)


def _repeated_lines_filter(documents: DataFrame, bits: int) -> np.ndarray:
    """The filter of lines seen twice, packed to bytes."""
    slice_bits = min(SLICE_BITS, bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = b"".join(k for keys in _document_keys(batch.column("text")) for k in keys)
            seen, times = np.unique(_filter_bits(keys, bits), return_counts=True)
            parts = np.searchsorted(seen, np.arange(0, bits + 1, slice_bits))
            for part in np.flatnonzero(np.diff(parts)):
                a, b = parts[part], parts[part + 1]
                once = (seen[a:b] - part * slice_bits).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([once.tobytes()]),
                     pa.array([once[times[a:b] > 1].tobytes()])], ["part", "once", "twice"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(slice_bits, bool), np.zeros(slice_bits, bool)
        for batch in batches:
            for seen, repeated in zip(batch.column("once").to_pylist(), batch.column("twice").to_pylist()):
                seen = np.frombuffer(seen, np.uint32)
                twice[seen[once[seen]]] = True
                twice[np.frombuffer(repeated, np.uint32)] = True
                once[seen] = True
        yield pa.RecordBatch.from_arrays([key[0].cast(pa.int32()) if isinstance(key[0], pa.Array) else
                                          pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([np.packbits(twice).tobytes()])], ["part", "bits"])

    slices = (
        documents.select("text").mapInArrow(fill, "part int, once binary, twice binary")
        .groupBy("part").applyInArrow(merge, "part int, bits binary")
    )
    out = np.zeros(bits // 8, np.uint8)
    for row in slices.toLocalIterator():
        out[row.part * slice_bits // 8 :][: slice_bits // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Drop lines of at least 40 characters that at least 5 documents hold, except in the last one.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  The document with the largest doc_id keeps its copies.  ``text``
    becomes the other lines in their order; ``n_lines`` counts the lines before
    and ``n_dropped`` the dropped ones.  All other columns stay; input columns with
    these two names are replaced.  A null text
    is one empty line and becomes an empty text.  Documents without a doc_id
    count as holders of a line but keep all of theirs; rows that repeat a
    doc_id count once each.
    """
    rows = documents.count()
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (rows * BITS_PER_DOCUMENT).bit_length()))
    repeated = documents.sparkSession.sparkContext.broadcast(_repeated_lines_filter(documents, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owners, found = [], []
            for row, keys in enumerate(_document_keys(batch.column("text"))):
                owners += [row] * len(keys)
                found += keys
            at = _filter_bits(b"".join(found), bits)
            hit = np.flatnonzero(((repeated.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.array(owners, np.int64)[hit])),
                 pa.array([found[k] for k in hit], pa.binary())], ["doc_id", "line_key"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    lines = saved(documents.select("doc_id", "text").mapInArrow(suspects, f"doc_id {id_type}, line_key binary"), "lines")
    shared = saved(lines.groupBy("line_key").agg(F.count("*").alias("holders"), F.max("doc_id").alias("last")).where(
        F.col("holders") >= MIN_DOCUMENTS), "shared-lines")
    drops = lines.join(small_side(shared), "line_key").where("doc_id <> last").groupBy("doc_id").agg(
        F.collect_set("line_key").alias("dropped_keys"))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, totals, dropped = [], [], []
        for text, keys in zip(batch.column("text").cast(pa.large_binary()).to_pylist(),
                              batch.column("dropped_keys").to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = lines
            if keys:
                gone = set(keys)
                kept = [x for x in lines if len(x) < MIN_CODE_POINTS or _key(x) not in gone]
            texts.append(b"\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(totals, pa.int64()),
                "n_dropped": pa.array(dropped, pa.int64())}

    used, added = ["doc_id", "text"], ["n_lines", "n_dropped"]
    columns = [c for c in documents.columns if c not in added]
    joined = held(documents.select(*columns), used).join(drops, "doc_id", "left")
    return with_text_columns(joined, cut, text="string", n_lines="bigint", n_dropped="bigint").select(
        *released(columns, used), *added)


__all__ = ["drop_repeated_lines"]

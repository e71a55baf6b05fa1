"""Token-id files: Simple-8b coded ids of a corpus, in the order of its documents.

A file is a Parquet table of blocks.  A block holds the ids of consecutive
documents: ``doc_ids``, ``sizes`` (ids of each), ``first`` (ids that the same
part holds before the block) and ``words``, the ids in Simple-8b coding.  Parts
are numbered in the order of the documents, so any block can be read and placed
without its neighbours.

Each 64-bit word has a selector in its upper 4 bits and 60 bits for ids:
selector s packs COUNTS[s] ids of 60 // COUNTS[s] bits each.  Selector 15 is an
escape for one id of up to 64 bits, which is the whole next word.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import category, is_normalized

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids in a word, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
#: Ids of a block, but for a longer last document.
BLOCK_IDS = 500_000
#: Suffix of a word's last token.
WORD_END = "</w>"
#: Distinct words whose ids a worker keeps.
CACHE_WORDS = 1_000_000

_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")


def pack(ids: np.ndarray) -> np.ndarray:
    """Code unsigned 64-bit ids as Simple-8b words, each as full as its ids allow."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if n == 0:
        return np.zeros(0, np.uint64)
    selectors = np.full(n, ESCAPE, np.uint8)
    for selector in reversed(range(len(COUNTS))):
        count = int(COUNTS[selector])
        if count > n:
            break
        # fits[k]: the ids from k on fit into a word of this kind; the run that is known doubles each time
        fits, run = ids < np.uint64(1 << (60 // count)), 1
        while run < count:
            more = min(run, count - run)
            fits = fits[:-more] & fits[more:]
            run += more
        if not fits.any():
            break
        selectors[: len(fits)][fits] = selector
    taken = np.append(COUNTS, [1, 1])[selectors].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += taken[at]
    starts = np.array(starts)
    chosen = selectors[starts]
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(chosen == selector)
        if len(own):
            word, first = np.full(len(own), selector << 60, np.uint64), starts[own]
            for k in range(count):
                word |= ids[first + k] << np.uint64(k * (60 // count))
            words[place[own]] = word
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = ids[starts[escaped]]
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` has coded."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # the word after an escape is an id, whatever its upper bits look like
    marked = selectors == ESCAPE
    if marked.any():
        run = np.arange(len(words)) - np.maximum.accumulate(np.where(~marked, np.arange(len(words)), -1))
        escapes = marked & (run % 2 == 1)
        raw = np.concatenate([[False], escapes[:-1]])
    else:
        escapes = raw = np.zeros(len(words), bool)
    sizes = np.where(escapes, 1, np.where(raw, 0, np.append(COUNTS, [1, 1])[selectors]))
    first = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        own = np.flatnonzero((selectors == selector) & ~raw)
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count if len(own) else 0):
            ids[first[own] + k] = (words[own] >> np.uint64(k * (60 // count))) & mask
    at = np.flatnonzero(escapes)
    ids[first[at]] = words[at + 1]
    return ids


class WordEncoder(dict):
    """Token ids of words, as little-endian 32-bit integers; each distinct word is encoded once.

    Right for tokenizers that ignore white space and case, never join letters
    with other characters, and mark the last token of a word with a suffix.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _add(self, words: set[str]) -> None:
        """Encode new words by way of their runs of letters and of other characters.

        Words stay whole if they hold a capital whose small form has a mark of
        its own, or a character that Python doesn't know.
        """
        whole = {c for c in set().union(*words) if c == "\u0130" or category(c) == "Cn"}
        runs = {w: _RUNS.findall(w) for w in words if not w.isalpha() and "'" not in w and (
            w.isascii() or is_normalized("NFC", w) and whole.isdisjoint(w))}
        self._encode(words.difference(runs).union(chain.from_iterable(runs.values())).difference(self))
        self.update((w, b"".join(map(self.__getitem__, parts))) for w, parts in runs.items())

    def _encode(self, words: set[str]) -> None:
        """Encode all-letter words in one go, and cut their ids after each last token; others one by one."""
        plain = [w for w in words if w.isalpha() and "\u0130" not in w]
        ids = np.array(array("I", self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain):  # a letter for Python that the tokenizer splits off
            plain, ends = [], ends[:0]
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        self.update((w, packed[a:b]) for w, a, b in zip(plain, [0, *ends], ends))
        rest = list(words.difference(plain))
        for word, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self[word] = np.array(coded.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without special tokens."""
        if len(self) > CACHE_WORDS:
            self.clear()
        split = [text.encode().lower().decode().replace("\n", " ").split(" ") for text in texts]
        self._add(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(2)
def _worker_encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Write the token ids of all ``documents`` (doc_id, text) to ``path``, in ascending order of doc_id.

    Each document ends with ``end_id``; null and empty texts consist of it
    alone.  Documents without a doc_id come first; rows that repeat a doc_id
    keep no set order among themselves.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        encoder = _worker_encoder(name)

        def block(doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
            sizes = [len(c) // 4 for c in coded]
            words = pack(np.frombuffer(b"".join(coded), "<u4")).tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([doc_ids], pa.list_(id_type)),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([words], pa.binary())],
                ["part", "first", "doc_ids", "sizes", "words"])

        doc_ids, coded, held = [], [], 0
        for batch in batches:
            id_type = batch.column(0).type
            for row in range(0, len(batch), 500):
                few = batch.slice(row, 500)
                for doc_id, ids in zip(few.column(0).to_pylist(),
                                       encoder.encode([t or "" for t in few.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield block(doc_ids, coded)
                        before, doc_ids, coded, held = before + held, [], [], 0
        if doc_ids:
            yield block(doc_ids, coded)

    kind = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(blocks, f"part int, first bigint, doc_ids array<{kind}>, sizes array<bigint>, words binary")
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: doc_id, ``start`` (ids of all documents before it) and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    # one row per part: as many as the writing job had tasks
    parts = files.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (n, x) -> n + x)")).alias("ids"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("offset"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, sizes = (batch.column(c)[row].values for c in ("doc_ids", "sizes"))
                sizes = sizes.to_numpy()
                ids = unpack(np.frombuffer(batch.column("words")[row].as_py(), np.uint64)).astype("<u4")
                ends = np.cumsum(sizes)
                start = batch.column("offset")[row].as_py() + batch.column("first")[row].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(start, pa.int64()),
                     pa.array([ids[b - n : b].tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "start", "token_ids"])

    return files.join(F.broadcast(offsets), "part").mapInArrow(
        documents, f"doc_id {kind}, start bigint, token_ids binary")


__all__ = ["WordEncoder", "pack", "read_token_files", "unpack", "write_token_files"]

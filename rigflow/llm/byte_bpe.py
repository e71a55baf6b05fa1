"""Byte-level BPE: texts to token ids and back, with a tiktoken rank file.

Texts are cut into pieces before merging, as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

does, but without matching it.  A small automaton reads character classes and
says where a piece begins.  Its steps are functions from state to state, and
these can be composed in any grouping, so all texts of a batch are scanned side
by side: first the function of each block of characters, then the state in
which each block starts, then all states.  Each distinct piece is merged once
and kept.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from rigflow.llm.words import text_chunks, with_text_columns

#: Merged pieces that a worker keeps.
CACHE_PIECES = 200_000
#: Pieces of up to so many bytes are merged without a heap.
SHORT_PIECE = 200

# Character classes.  The first four depend on the character alone; the others also on what follows it.
LETTER, NUMBER, SYMBOL, SPACE = range(4)
SHORT_SUFFIX = 4  # apostrophe before s, t, m or d
LONG_SUFFIX = 5  # apostrophe before re, ve or ll
JOINING = 6  # blank before a character that is not white space
LAST_SPACE = 7  # other white space before such a character
CLASSES = 8
# States: what the next character may continue.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, AFTER_BLANK, IN_SPACE, ONE_MORE, TWO_MORE = range(8)
STATES = 8


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind`` and whether a piece begins with it."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return CLOSED, False
    if kind in (SHORT_SUFFIX, LONG_SUFFIX) and state not in (IN_SYMBOLS, AFTER_BLANK):
        return (ONE_MORE if kind == SHORT_SUFFIX else TWO_MORE), True
    if kind == JOINING:
        return AFTER_BLANK, True
    if kind == LAST_SPACE:
        return CLOSED, True
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_SYMBOLS)
    return run, state not in (run, AFTER_BLANK)


# A text's first character counts as a class of its own, which starts from CLOSED whatever came before.
_STEPS = [[_step(s if k < CLASSES else CLOSED, k % CLASSES) for k in range(2 * CLASSES)] for s in range(STATES)]
_NEXT = np.array([[to for to, _ in row] for row in _STEPS], np.uint8)
_BEGINS = np.array([[begins for _, begins in row] for row in _STEPS])


@lru_cache(1)
def _composition() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of steps can make: their values, and which one follows from each with a class."""
    known = {tuple(range(STATES)): 0}
    functions, follow = [tuple(range(STATES))], []
    for f in functions:
        row = []
        for kind in range(2 * CLASSES):
            g = tuple(int(_NEXT[s, kind]) for s in f)
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
            row.append(known[g])
        follow.append(row)
    return np.array(functions, np.uint8), np.array(follow, np.uint16)


@lru_cache(1)
def _character_classes() -> np.ndarray:
    """Classes of all code points as the tiktoken library knows them, whose tables may be newer than Python's."""
    from tiktoken import Encoding

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, SYMBOL, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        # what the pattern does not match is left out
        matching = Encoding("classes", pat_str=pattern, mergeable_ranks={bytes([k]): k for k in range(256)}, special_tokens={})
        found = bytes(matching.encode_ordinary(everything)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` at which the pieces of its texts begin."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(codes)
    if n == 0:
        return lead
    first = np.searchsorted(lead, offsets[:-1][np.diff(offsets) > 0])
    kinds = _character_classes()[codes]
    last = np.zeros(n, bool)
    last[first[1:] - 1] = last[-1] = True
    after = np.append(kinds[1:], SPACE)
    spaced = (kinds == SPACE) & (after != SPACE) & ~last
    kinds[spaced] = np.where(codes[spaced] == 0x20, JOINING, LAST_SPACE)
    quotes = np.flatnonzero((codes == 0x27) & ~last)
    one = codes[quotes + 1]
    two = np.where(last[quotes + 1], 0, codes[np.minimum(quotes + 2, n - 1)])
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    long = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[quotes[long]] = LONG_SUFFIX
    kinds[first] += CLASSES

    width = max(1, int(n**0.5))
    height = -(-n // width)
    blocks = np.zeros(height * width, np.uint8)
    blocks[:n] = kinds
    blocks = np.ascontiguousarray(blocks.reshape(height, width).T)
    functions, follow = _composition()
    whole = np.zeros(height, np.uint16)
    for column in blocks:
        whole = follow[whole, column]
    states = np.zeros(height, np.uint8)
    for row in range(1, height):
        states[row] = functions[whole[row - 1], states[row - 1]]
    begins = np.empty((width, height), bool)
    for k, column in enumerate(blocks):
        begins[k] = _BEGINS[states, column]
        states = _NEXT[states, column]
    return lead[begins.T.reshape(-1)[:n]]


class Merger(dict):
    """Maps pieces to their token ids, as little-endian 32-bit integers; each piece is merged once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)])
        self.base = max(ranks.values()) + 1
        pairs = {
            ranks[token[:k]] * self.base + ranks[token[k:]]: rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()])

    def add(self, pieces: list[bytes]) -> None:
        """Merge those of ``pieces`` that are not known yet."""
        new = set(pieces).difference(self)
        if len(self) + len(new) > CACHE_PIECES:
            self.clear()
            new = set(pieces)
        long = [p for p in new if len(p) > SHORT_PIECE]
        self.update((p, np.array(self._merge_long(p), "<u4").tobytes()) for p in long)
        new = list(new.difference(long))
        if new:
            ids, first = self._merge_together(new)
            packed, first = ids.astype("<u4").tobytes(), (4 * first).tolist()
            self.update((p, packed[a:b]) for p, a, b in zip(new, first, first[1:]))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; ``base`` where the pair is no token."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.base)

    def _merge_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Join the neighbours of lowest rank, leftmost first, in all pieces at once until no pair has a rank.

        Returns all ids and where those of each piece begin.
        """
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done_ids, done_owners = [], []
        ranks = np.full(len(ids), self.base)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(ranks, first)
            sizes = np.diff(first, append=len(ids))
            ended = np.repeat(least == self.base, sizes)
            done_ids.append(ids[ended])
            done_owners.append(owner[ended])
            hits = np.flatnonzero((ranks == np.repeat(least, sizes)) & ~ended)
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            ids[hits] = ranks[hits]
            ended[hits + 1] = True
            place = np.cumsum(~ended) - 1
            ids, owner, ranks, hits = ids[~ended], owner[~ended], ranks[~ended], place[hits]
            for k in (hits, hits[hits > 0] - 1):
                paired = k + 1 < len(ids)
                paired[paired] = owner[k[paired]] == owner[k[paired] + 1]
                ranks[k[~paired]] = self.base
                k = k[paired]
                ranks[k] = self._rank(ids[k], ids[k + 1])
        owner = np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_ids)[order], np.searchsorted(owner[order], np.arange(len(pieces) + 1))

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for one piece with a heap, whose time does not grow with the square of the piece."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(a: int) -> None:
            b = end[a]
            if b < n and (rank := ranks.get(piece[a : end[b]])) is not None:
                heapq.heappush(heap, (rank, a, b, end[b]))

        for a in range(n - 1):
            offer(a)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if end[a] != b or end[b] != c:
                continue
            end[a], end[b] = c, -1
            if c < n:
                before[c] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
        ids, a = [], 0
        while a < n:
            ids.append(ranks[piece[a : end[a]]])
            a = end[a]
        return ids


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a tiktoken rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def _shipped_ranks(name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(name), "rb") as file:
        return read_ranks(file.read())


@lru_cache(2)
def _worker_merger(name: str) -> Merger:
    return Merger(_shipped_ranks(name))


@lru_cache(2)
def _worker_tokens(name: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and where each token begins."""
    ranks = _shipped_ranks(name)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode_texts(texts: pa.Array, merger: Merger) -> list[bytes]:
    """Token ids of each text, as little-endian 32-bit integers."""
    out = []
    for _, data, offsets in text_chunks(texts):
        starts = piece_starts(data, offsets)
        first = np.searchsorted(starts, offsets)
        raw, starts = data.tobytes(), starts.tolist()
        pieces = [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]
        merger.add(pieces)
        out += [b"".join(map(merger.__getitem__, pieces[a:b])) for a, b in zip(first[:-1], first[1:])]
    return out


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids``: the ids of the whole ``text`` as little-endian unsigned 32-bit integers.

    ``rank_file`` is sent to the executors.  Null and empty texts have no ids.
    All other columns stay.
    """
    name = _shipped(documents, rank_file)
    return with_text_columns(
        documents,
        lambda batch: {"token_ids": pa.array(encode_texts(batch.column("text"), _worker_merger(name)), pa.binary())},
        token_ids="binary")


def decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for (null ids: none)."""
    name = _shipped(documents, rank_file)

    def decoded(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        data, begins = _worker_tokens(name)
        out = []
        for packed in batch.column("token_ids").to_pylist():
            ids = np.frombuffer(packed or b"", "<u4").astype(np.int64)
            sizes = begins[ids + 1] - begins[ids]
            ends = np.cumsum(sizes)
            shift = np.repeat(begins[ids] - (ends - sizes), sizes)
            out.append(data[np.arange(len(shift)) + shift].tobytes())
        return {"decoded": pa.array(out, pa.binary())}

    return with_text_columns(documents, decoded, decoded="binary")


def _shipped(documents: DataFrame, path: str) -> str:
    documents.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


__all__ = ["Merger", "decode", "encode", "encode_texts", "piece_starts", "read_ranks"]

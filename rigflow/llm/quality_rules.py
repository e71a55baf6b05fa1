"""Quality rules for documents, applied as a short-circuit cascade.

Rules differ in cost and in how much they reject.  A bounded sample shows both;
the rule with the most rejections per second then runs first, and each later
rule only reads the texts that all earlier ones kept.  The order saves time and
never changes which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rigflow.llm.words import NON_SPACE, mix, split_words, text_chunks, window_hashes, with_text_columns

#: Documents on which costs and rejections are estimated.
SAMPLE_ROWS = 1000
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

_NOT_NEWLINE = np.arange(256) != 0x0A
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked elements of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of characters other than ASCII white space."""
    return np.diff(split_words(data, offsets, NON_SPACE).first)


def count_word_chars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code points that belong to words."""
    return _per_text(NON_SPACE[data] & ((data & 0xC0) != 0x80), offsets)


def count_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters that markup and tables use and prose does not."""
    return _per_text(_IS_SYMBOL[data], offsets)


def count_repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = split_words(data, offsets, _NOT_NEWLINE, fold=False)
    inside = np.concatenate([[0], np.cumsum(NON_SPACE[data])])
    worded = inside[lines.end] > inside[lines.start]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.first))[worded]
    _, first = np.unique(mix(lines.hash[worded] ^ mix(text.astype(np.uint64))), return_index=True)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    return counts - np.bincount(text[first], minlength=len(offsets) - 1)


def count_repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words that lie in a window of five words found at least twice in their text."""
    words = split_words(data, offsets, NON_SPACE, fold=False)
    hashes, first = window_hashes(words, REPEAT_WORDS)
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(hashes)) + np.repeat(words.first[:-1] - first[:-1], sizes)
    full = np.repeat(np.diff(words.first) >= REPEAT_WORDS, sizes)
    _, which, times = np.unique(
        mix(hashes[full] ^ mix(text[full].astype(np.uint64))), return_inverse=True, return_counts=True)
    start = start[full][times[which] > 1]
    change = np.zeros(len(words.hash) + REPEAT_WORDS + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + REPEAT_WORDS, -1)
    return _per_text(np.cumsum(change)[: len(words.hash)] > 0, words.first)


class Rule(NamedTuple):
    """A named test; ``rejects`` takes the bytes and offsets of several texts and marks the bad ones."""

    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _share(count: Callable, of: Callable, percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    return lambda data, offsets: 100 * count(data, offsets) > percent * of(data, offsets)


def _word_length(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, chars = count_words(data, offsets), count_word_chars(data, offsets)
    return (chars < 2 * words) | (chars > 15 * words)


def _lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _per_text(data == 0x0A, offsets) + 1


#: Every document must have ten words and be free of long repeats.
BASE_RULES = (
    Rule("few_words", lambda data, offsets: count_words(data, offsets) < 10),
    Rule("repeated_words", _share(count_repeated_words, count_words, 20)),
)
#: Signs of tables, markup and boilerplate.
PROSE_RULES = (
    Rule("symbols", _share(count_symbols, count_words, 10)),
    Rule("repeated_lines", _share(count_repeated_lines, _lines, 50)),
    Rule("word_length", _word_length),
)


def _rejected(rule: Rule, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, bool), *(rule.rejects(data, offsets) for _, data, offsets in text_chunks(texts))])


def cascade_order(documents: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by rejections per second on a sample, best first."""
    rows = max(documents.count(), 1)
    sample = documents.select("text").sample(min(1.0, 2 * SAMPLE_ROWS / rows), seed=1).limit(SAMPLE_ROWS).toArrow()["text"]

    def value(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = _rejected(rule, sample).sum()
        return rejected / (time.perf_counter() - began)

    return sorted(rules, key=value, reverse=True)


def judge(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + PROSE_RULES) -> DataFrame:
    """Add ``kept``: false for documents whose whole ``text`` any of ``rules`` rejects.

    Null and empty texts have no words.  All other columns stay; an input
    column named ``kept`` is replaced.
    """
    ordered = cascade_order(documents, rules)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column("text")
        kept = np.arange(len(texts))
        for rule in ordered:
            kept = kept[~_rejected(rule, texts.take(pa.array(kept)))]
        verdict = np.zeros(len(texts), bool)
        verdict[kept] = True
        return {"kept": pa.array(verdict)}

    return with_text_columns(documents, run, kept="boolean")


MEASURES = {
    "n_words": count_words, "word_chars": count_word_chars, "n_symbols": count_symbols,
    "n_dup_lines": count_repeated_lines, "n_repeat_words": count_repeated_words,
}


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts behind the rules, one column for each of ``MEASURES``, for every document."""

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        parts = [[f(data, offsets) for f in MEASURES.values()] for _, data, offsets in text_chunks(batch.column("text"))]
        columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * len(MEASURES)
        return {name: pa.array(np.concatenate(c), pa.int64()) for name, c in zip(MEASURES, columns)}

    return with_text_columns(documents, run, **dict.fromkeys(MEASURES, "bigint"))


__all__ = ["BASE_RULES", "PROSE_RULES", "Rule", "cascade_order", "judge", "measure"]

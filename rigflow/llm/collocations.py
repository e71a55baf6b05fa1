"""Phrases whose words stand together far more often than their parts would suggest.

Counts of single words, pairs and triples are streams, sorted once by a
phrase's first words and once by its last ones.  In the first order every
phrase follows its own beginnings, in the second its own endings.  So one walk
along each stream, all orders of phrases in step, gives a phrase the counts of
its left and right parts and tells it of its extensions.  Nothing is looked up
in a table.

Words travel as 63-bit hashes of language and word; their text joins them on
the way.  A task sorts and counts its own phrases before it sends them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigflow.llm.storage import saved
from rigflow.llm.words import mix, small_batches, split_words, text_chunks

#: Between words, and between pieces that no phrase crosses.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANG = "und"
LEAST_COUNT = 10
#: A phrase is dropped if a longer one makes up so many per cent of its occurrences.
COVERED_PERCENT = 50
PER_LANG = 2000
#: Words whose phrases a task sorts at once, and phrases that are merged at once, about.
RUN_WORDS, PART_PHRASES = 1_000_000, 1_000_000
#: Shares of a language's phrases that are ranked apart before the final ranking.
SHARES = 64

_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IN_WORD = ~np.isin(np.arange(256), list(BLANKS + BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: their bytes, each word's id, start, end and text, and whether the next word continues its piece."""
    langs = batch.column("lang").fill_null(UNKNOWN_LANG).to_pylist()
    seeds = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(langs)}
    seeds = np.array([seeds[lang] for lang in langs], np.uint64)
    for row, data, offsets in text_chunks(batch.column("text")):
        words = split_words(data, offsets, _IN_WORD)
        owner = row + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        ids = np.maximum(mix(words.hash + seeds[owner]) >> np.uint64(1), np.uint64(1)).astype(np.int64)
        breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[data])])[words.start]
        goes_on = np.zeros(len(ids), bool)
        goes_on[:-1] = (breaks[1:] == breaks[:-1]) & (owner[1:] == owner[:-1])
        yield data, ids, words.start, words.end, owner, goes_on


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        for data, ids, start, end, owner, _ in _words(batch):
            ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
            raw = _LOWER[data].tobytes()
            texts = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch.column("lang").take(pa.array(owner[first])).fill_null(UNKNOWN_LANG),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)], ["id", "lang", "word", "n"])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort phrases (a column each) by their first words and add up the counts of equal ones."""
    order = np.lexsort(keys[::-1])
    keys, counts = keys[:, order], counts[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
    first = np.flatnonzero(new)
    return keys[:, first], np.add.reduceat(counts, first) if len(first) else counts


def _phrase_counts(documents: DataFrame, parts: int, least: int) -> DataFrame:
    """Pairs and triples of words that occur at least ``least`` times: w1, w2, w3 (0 in pairs), n."""

    def send(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        triples, counts = _summed(np.concatenate(held, 1), np.ones(sum(x.shape[1] for x in held), np.int64))
        pairs, pair_counts = _summed(triples[:2], counts)
        whole = triples[2] > 0
        keys = np.concatenate([triples[:, whole], np.vstack([pairs, np.zeros_like(pairs[:1])])], 1)
        counts = np.concatenate([counts[whole], pair_counts])
        part = (mix(mix(mix(keys[0].astype(np.uint64)) + keys[1].astype(np.uint64)) + keys[2].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        keys, counts = keys[:, order], counts[order]
        filled = np.flatnonzero(np.diff(ends))
        cut = lambda x: pa.array([x[ends[k] : ends[k + 1]].tobytes() for k in filled], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), *(cut(k) for k in keys), cut(counts.astype(np.uint32))], ["part", "w1", "w2", "w3", "n"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches):
            for _, ids, _, _, _, goes_on in _words(batch):
                second = np.where(goes_on, np.append(ids[1:], 0), 0)
                third = np.where(goes_on, np.append(second[1:], 0), 0)
                held.append(np.stack([ids, second, third])[:, goes_on])
                size += held[-1].shape[1]
                if size >= RUN_WORDS:
                    yield from send(held)
                    held, size = [], 0
        if size:
            yield from send(held)

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [(np.stack([np.frombuffer(w, np.int64) for w in row[:3]]), np.frombuffer(row[3], np.uint32))
                for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("w1", "w2", "w3", "n")))]
        keys, counts = _summed(np.concatenate([k for k, _ in runs], 1), np.concatenate([n for _, n in runs]).astype(np.int64))
        often = counts >= least
        yield pa.RecordBatch.from_arrays([*(pa.array(k[often]) for k in keys), pa.array(counts[often])], ["w1", "w2", "w3", "n"])

    return documents.mapInArrow(sort, "part bigint, w1 binary, w2 binary, w3 binary, n binary").groupBy("part").applyInArrow(
        merge, "w1 bigint, w2 bigint, w3 bigint, n bigint")


def _walked(streams: DataFrame, keys: tuple[str, str, str], names: dict[str, str], pair_names: dict[str, str], extension: str) -> DataFrame:
    """Walk along the streams in the order of ``keys``, in which a word precedes its pairs and a pair its triples.

    Each phrase gets columns of the word (``names``) and of the pair
    (``pair_names``) it starts with, and as ``extension`` the count of the most
    frequent triple that starts with its own or its pair.
    """
    a, b, c = keys
    word = Window.partitionBy(a).orderBy(b, c).rowsBetween(Window.unboundedPreceding, 0)
    pair = Window.partitionBy(a, b).orderBy(c).rowsBetween(Window.unboundedPreceding, 0)
    return streams.repartitionByRange(a).withColumns(
        {to: F.first(of).over(word) for of, to in names.items()} | {to: F.first(of).over(pair) for of, to in pair_names.items()}
        | {extension: F.max(F.when(F.col("w3") > 0, F.col("n"))).over(Window.partitionBy(a, b))})


def find_collocations(documents: DataFrame, least: int = LEAST_COUNT, per_lang: int = PER_LANG) -> DataFrame:
    """The best ``per_lang`` phrases of two or three words of each language of ``documents`` (lang, text).

    A phrase that occurs ``a`` times and is cut in two parts with ``l`` and ``r``
    occurrences scores 1,000,000 * a * a / (l * r), rounded down; its weakest cut
    counts, the first one among equals.  Phrases occur within pieces, which end
    at . , ; : ! ? and line ends; A-Z count as a-z.  Phrases of fewer than
    ``least`` occurrences and those that are mostly part of one longer phrase
    are left out.  Returns lang (null becomes "und"), rank (from 1), phrase, a,
    l, r, n (words of the language) and score.  Null and empty texts have no words.
    """
    documents = documents.select("lang", "text")
    words = saved(documents.mapInArrow(_word_counts, "id bigint, lang string, word string, n bigint").groupBy("id").agg(
        F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    parts = 1 + (words.agg(F.sum("n")).first()[0] or 0) // PART_PHRASES
    none = F.lit(0).cast("bigint")
    streams = saved(_phrase_counts(documents, parts, least).select(
        "*", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("word")).union(
            words.where(F.col("n") >= least).select(F.col("id"), none, none, "n", "lang", "word")), "streams")

    begun = _walked(streams, ("w1", "w2", "w3"), {"lang": "lang", "word": "first_word", "n": "first_n"}, {"n": "first_pair_n"}, "longer_right")
    turned = saved(begun.withColumns({
        "z1": F.when(F.col("w3") > 0, F.col("w3")).when(F.col("w2") > 0, F.col("w2")).otherwise(F.col("w1")),
        "z2": F.when(F.col("w3") > 0, F.col("w2")).when(F.col("w2") > 0, F.col("w1")).otherwise(none),
        "z3": F.when(F.col("w3") > 0, F.col("w1")).otherwise(none)}), "turned")
    ended = _walked(turned, ("z1", "z2", "z3"), {"first_word": "last_word", "n": "last_n"},
                    {"first_word": "middle_word", "n": "last_pair_n"}, "longer_left")

    def cut(left: str, right: str, k: int) -> F.Column:
        exact = F.expr(f"cast(1000000 as decimal(7, 0)) * cast(n as decimal(15, 0)) * cast(n as decimal(15, 0)) "
                       f"div (cast({left} as decimal(19, 0)) * cast({right} as decimal(18, 0)))")
        return F.struct(exact.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    triple = F.col("w3") > 0
    longer = F.greatest(F.coalesce("longer_right", none), F.coalesce("longer_left", none))
    phrases = ended.where(F.col("w2") > 0).where(triple | (100 * longer < COVERED_PERCENT * F.col("n"))).select(
        "lang", F.when(triple, F.concat_ws(" ", "first_word", "middle_word", "last_word")).otherwise(
            F.concat_ws(" ", "first_word", "last_word")).alias("phrase"), F.col("n").alias("a"),
        F.when(triple, F.least(cut("first_n", "last_pair_n", 1), cut("first_pair_n", "last_n", 2))).otherwise(
            cut("first_n", "last_n", 1)).alias("cut"))
    # the best of each share first, so that no task sorts all phrases of a frequent language
    ranked = phrases.withColumn("share", F.pmod(F.crc32(F.col("phrase").cast("binary")), F.lit(SHARES)))
    for among in (["lang", "share"], ["lang"]):
        best = Window.partitionBy(*among).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_lang)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


__all__ = ["find_collocations"]

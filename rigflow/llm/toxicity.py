"""Toxicity scores from subword embeddings.

A text is read in segments of 32 words.  Each segment is the bag of its words'
character n-grams (3 to 6 bytes, with a mark at both ends of a word); their
embeddings are averaged and feed a linear softmax over clean and toxic.  The
text's score is that of its worst segment, so one insult counts as much in a
long text as in a short one.  Misspelt words keep most of their n-grams and so
most of their score.

Embeddings and softmax are trained together on a bounded sample of labelled
documents.  For each document the segment that scores worst at the time is
trained towards the document's label.  As both layers are linear, the trained
model folds into one number per n-gram, which is all that scoring needs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.words import ALPHANUMERIC, split_words, text_chunks, with_text_columns

#: Labelled documents of each kind that the model may learn from.
TRAIN_TOXIC, TRAIN_CLEAN = 900, 1500
SEGMENT_WORDS = 32
NGRAM_BYTES = range(3, 7)
BUCKET_BITS = 18
DIMENSIONS = 8
#: N-grams in fewer documents of the sample get no weight.
LEAST_TEXTS = 10
EPOCHS = 40
STEP, FLOOR = 0.5, 0.3
#: Bytes of training text whose n-grams are formed at once.
TRAIN_CHUNK = 400_000
SEED = 7

_FOLD = np.where(ALPHANUMERIC, np.arange(256), 0x20).astype(np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_VALUES = np.random.default_rng(SEED).integers(1, 1 << 32, 256, dtype=np.uint32)


class Segments(NamedTuple):
    """Where segments lie in the bytes of several texts, and which are each text's."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with a blank between neighbours, so that no n-gram reaches into another text."""
    return np.insert(data, offsets[1:-1], 0x20), offsets + np.minimum(np.arange(len(offsets)), len(offsets) - 2)


def _segments(data: np.ndarray, offsets: np.ndarray) -> Segments:
    words = split_words(data, offsets, ALPHANUMERIC)
    counts = np.diff(words.first)
    parts = -(-counts // SEGMENT_WORDS)
    first = np.concatenate([[0], np.cumsum(parts)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], parts)
    begin = np.repeat(words.first[:-1], parts) + place * SEGMENT_WORDS
    last = np.minimum(begin + SEGMENT_WORDS, np.repeat(words.first[1:], parts)) - 1
    return Segments(words.start[begin], words.end[last], first) if len(begin) else Segments(begin, begin, first)


def _ngrams(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length: the bucket of the n-gram that starts one byte before each byte, and whether it lies in a word."""
    folded = np.full(len(data) + max(NGRAM_BYTES) + 1, 0x20, np.uint8)
    folded[1 : len(data) + 1] = _FOLD[data]
    values, blank = _VALUES[folded], folded == 0x20
    n, out = len(data), []
    hashes, inside = np.zeros(n, np.uint32), np.ones(n, bool)
    for k in range(max(NGRAM_BYTES)):
        hashes = (hashes + values[k : k + n]) * np.uint32(0x9E3779B1)
        if k > 1:
            inside = inside & ~blank[k - 1 : k - 1 + n]
        if k + 1 in NGRAM_BYTES:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            out.append((mixed >> np.uint32(32 - BUCKET_BITS), inside))
    return out


class Model(NamedTuple):
    """Log-odds of toxic over clean: a constant and one weight per n-gram bucket."""

    weights: np.ndarray
    bias: float


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; texts without words get that of an empty bag."""
    scores = [np.zeros(0)]
    for _, data, offsets in text_chunks(texts):
        data, offsets = _apart(data, offsets)
        segments = _segments(data, offsets)
        total, count = np.zeros(len(data)), np.zeros(len(data), np.int64)
        for bucket, inside in _ngrams(data):
            total += model.weights[bucket] * inside
            count += inside
        total, count = (np.concatenate([[0], np.cumsum(x)]) for x in (total, count))
        odds = (total[segments.end] - total[segments.start]) / np.maximum(count[segments.end] - count[segments.start], 1)
        worst = np.zeros(len(offsets) - 1)
        filled = np.flatnonzero(np.diff(segments.first))
        if len(filled):
            worst[filled] = np.maximum.reduceat(odds, segments.first[filled])
        scores.append(1 / (1 + np.exp(-(worst + model.bias))))
    return np.concatenate(scores)


def train(texts: pa.Array, toxic: np.ndarray, toxic_share: float) -> Model:
    """Fit embeddings and softmax by gradient descent (Adam) over the whole sample.

    ``toxic_share`` is the share of toxic documents among all labelled ones;
    the sample's documents are weighted to match it.
    """
    buckets, per_text = [], []
    for _, data, offsets in text_chunks(texts, TRAIN_CHUNK):
        segments = _segments(data, offsets)
        grams = _ngrams(data)
        inside = np.stack([i for _, i in grams], 1)
        ends = np.concatenate([[0], np.cumsum(inside.sum(1))])
        flat = np.stack([b for b, _ in grams], 1)[inside].astype(np.int32)
        buckets += [flat[ends[a] : ends[b]] for a, b in zip(segments.start, segments.end)]
        per_text.append(np.diff(segments.first))
    counts = np.concatenate(per_text) if per_text else np.zeros(0, np.int64)
    sizes = np.array([len(b) for b in buckets], np.int64)
    toxic = np.asarray(toxic, float)
    filled = counts > 0
    prior = np.log(max(toxic_share, 1e-3) / max(1 - toxic_share, 1e-3))
    if not filled.any() or toxic[filled].min() == toxic[filled].max():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), float(prior))
    counts, toxic = counts[filled], toxic[filled]
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    everything = np.concatenate(buckets)
    del buckets
    held = np.zeros(1 << BUCKET_BITS, np.int32)
    for text in np.split(everything, np.cumsum(sizes)[first[1:] - 1]):
        held[np.unique(text)] += 1
    common = held >= LEAST_TEXTS
    number = np.cumsum(common, dtype=np.int32) - np.int32(1)
    total, known = int(common.sum()), common[everything]
    everything = number[everything[known]]
    ends = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(sizes)])]
    rng = np.random.default_rng(SEED)
    embedding = rng.normal(0, 0.1, (DIMENSIONS, total)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0, prior], np.float32)
    weight = np.where(toxic == 1, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    parameters = (embedding, softmax, bias)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    for epoch in range(1, EPOCHS + 1):
        if epoch % 4 == 1:
            odds = np.append(((softmax[:, 1] - softmax[:, 0]) @ embedding)[everything], np.float32(0))
            odds = np.add.reduceat(odds, ends[:-1]) * (ends[1:] > ends[:-1]) / np.maximum(sizes, 1)
            worst = np.lexsort((-odds, np.repeat(np.arange(len(counts)), counts)))[first]
            size = np.maximum(sizes[worst], 1).astype(np.float32)
            used = np.concatenate([everything[ends[k] : ends[k + 1]] for k in worst])
            owner = np.repeat(np.arange(len(worst)), ends[worst + 1] - ends[worst])
        bags = np.stack([np.bincount(owner, e[used], len(worst)) for e in embedding], 1) / size[:, None]
        logits = bags @ softmax + bias
        likely = np.exp(logits - logits.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        error = (likely - np.stack([1 - toxic, toxic], 1)) * (weight / weight.sum())[:, None]
        back = error @ softmax.T / size[:, None]
        slopes = (np.stack([np.bincount(used, b[owner], total) for b in back.T]), bags.T @ error, error.sum(0))
        for values, slope, (mean, square) in zip(parameters, slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            # a floor under the scale keeps rare n-grams, whose slopes are small, from being learnt by heart
            scale = np.sqrt(square / (1 - 0.99**epoch))
            values -= STEP * (mean / (1 - 0.9**epoch)) / (scale + FLOOR * scale.max() + 1e-12)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[common] = (softmax[:, 1] - softmax[:, 0]) @ embedding
    return Model(weights, float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most 900 toxic and 1,500 clean documents are used, chosen by the hash
    of their ids.  Without labels of both kinds every text gets the same score.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    total = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    sample = [
        labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for kind, most in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN))
    ]
    rows = documents.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id").toArrow()
    return train(rows["text"], rows["toxic"].to_numpy(), total.get(1, 0) / max(sum(total.values()), 1))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score``: the probability that the whole ``text`` is toxic.  Null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        documents, lambda batch: {"score": pa.array(score_texts(batch.column("text"), shared.value))}, score="double")


__all__ = ["Model", "fit", "score", "score_texts", "train"]

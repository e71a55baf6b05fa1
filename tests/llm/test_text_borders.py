"""What neighbouring texts, rare characters and clashing column names must not change.  All texts are made up."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from rigflow.llm import byte_bpe, token_files, toxicity, words
from rigflow.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE, tokenizer_path

CODES = [*range(0xD800), *range(0xE000, 0x110000)]


def _any_characters(seed, n, usual):
    rng = random.Random(seed)
    return ["".join(chr(rng.choice(CODES)) if rng.random() < 0.4 else rng.choice(usual) for _ in range(rng.randint(1, 12))) for _ in range(n)]


def test_a_score_does_not_depend_on_neighbours():
    model = toxicity.Model(np.random.default_rng(1).normal(size=1 << toxicity.BUCKET_BITS), 0.1)
    texts = ["you are a blockhead", "x", "", None, "another text", "é end", "a b " * 100]
    together = toxicity.score_texts(pa.array(texts), model)
    assert together.tolist() == [toxicity.score_texts(pa.array([t], pa.string()), model)[0] for t in texts]


def test_scores_equal_a_plain_average_of_ngrams():
    weights = np.random.default_rng(2).normal(size=1 << toxicity.BUCKET_BITS)
    text = "You, blockhead! été"

    def bucket(gram):
        value = 0
        for k, byte in enumerate(gram):
            value = (value + int(toxicity._VALUES[byte])) * 0x9E3779B1 % 2**32
        return (value ^ value >> 15) * 0x85EBCA6B % 2**32 >> 32 - toxicity.BUCKET_BITS

    grams = [word[k : k + n] for word in (b" you ", b" blockhead ", " été ".encode()) for n in range(3, 7) for k in range(len(word) - n + 1)]
    odds = np.mean([weights[bucket(gram)] for gram in grams]) + 0.5
    assert np.isclose(toxicity.score_texts(pa.array([text]), toxicity.Model(weights, 0.5))[0], 1 / (1 + np.exp(-odds)))


def test_byte_bpe_of_any_characters_equals_the_library():
    import tiktoken

    with open(tokenizer_path(BYTE_BPE_FILE), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [chr(0xA7CB) + "'s", *_any_characters(3, 10_000, "ab's  .\n0")]
    for text, ids in zip(texts, byte_bpe.encode_texts(pa.array(texts), byte_bpe.Merger(ranks))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), ascii(text)


def test_token_ids_of_any_characters_equal_the_library():
    encoder = token_files.WordEncoder(tokenizer_path(WORD_BPE_FILE))
    texts = ["AKTİVİTESİ, İ.", *_any_characters(4, 10_000, "abC's  .\n0İéÉ,ß")]
    library = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, encoder.encode(texts), library):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, ascii(text)


def test_batches_are_bounded_by_rows_and_bytes():
    texts = ["x" * n for n in (5, 3_999_990, 10, words.MAP_BYTES + 1, 1, 0)] + [None] * 2500
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(range(len(texts)))], ["text", "k"])
    parts = list(words.small_batches(iter([batch, batch.slice(0, 0)])))
    assert [len(p) for p in parts][:4] == [2, 1, 1, 1000]
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    spark.createDataFrame([("b1", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    names = ["kept", "n_lines", "n_dropped", "dropped_keys", "n_words", "n_hit", "hit_words", "item_ids", "document", "others", "row"]
    text = "Some plain words make up this text, and there are enough of them to pass every rule of quality."
    leak = text + " One two three four five six seven eight nine ten."
    docs = spark.createDataFrame([(k, t, len(t), *names) for k, t in enumerate((text, leak))],
                                 ["doc_id", "text", "n_chars", *names])
    for stage in (corpus_pipeline.quality, corpus_pipeline.lines, corpus_pipeline.benchmarks):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        rows = {r.doc_id: r for r in out.collect()}
        assert all(r[n] == n for r in rows.values() for n in names) and len(rows) == 2
        assert all(r.n_chars == len(r.text) for r in rows.values())
    assert rows[0].text == text and "seven" not in rows[1].text

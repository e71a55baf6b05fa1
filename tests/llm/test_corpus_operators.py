"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rigflow.llm import (
    byte_bpe, components, decontamination, line_dedup, near_duplicates, quality_rules, sharding, token_files, toxicity,
    url_filters,
)
from rigflow.llm.preference_chat import conversations_as_turns, preference_examples
from rigflow.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE, tokenizer_path

SYLLABLES = "ba ke li mo nu ra si to ve zé".split()


def _word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def _texts(seed=1, n=60):
    """Odd texts, random ones, exact copies and near copies."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "One", "a b c d e", "x " * 4000, "é" * 50]
    for _ in range(n):
        words = [_word(rng) for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(words))
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "changed"
            texts += [" ".join(words).upper() if words[0].isascii() and all(w.isascii() for w in words) else " ".join(words)] * 2
    return texts


def _documents(spark, texts):
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def _fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_connected_components_follow_long_chains(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (101, 100)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _fold(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root):
            break
    got = near_duplicates.near_duplicates(_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (k, len(sets[k]), root[k], root[k] == k) for k in range(len(texts))]


def test_near_copies_are_found_with_null_and_repeated_ids(spark):
    words = [f"w{k}" for k in range(60)]
    near = [" ".join([*words[:-1], last]) for last in ("x", "y", "z")]
    other = [" ".join([*words[::-1], last]) for last in ("x", "y")]
    rows = [(None, near[0]), (None, near[1]), (None, near[2]), (7, other[0]), (7, other[1]), (7, "alone"), (None, "alone too")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == {
        (None, 56, None, True): 1, (None, 56, None, False): 2, (7, 57, 7, True): 1, (7, 57, 7, False): 1,
        (7, 1, 7, True): 1, (None, 1, None, True): 1}


def test_duplicates_are_dropped_by_row_whatever_their_ids(spark):
    rows = [(None, "no id", 0), (None, None, 1), (None, "", 2), (1, "copy", 3), (2, "copy", 4), (2, "own text", 5),
            (3, "same id", 6), (3, "but another text", 7), (3, "and a third", 8), (4, "twice", 9), (4, "twice", 9),
            (None, "with and without id", 10), (5, "with and without id", 11)]
    left = corpus_pipeline.duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, row int"), "")
    assert left.columns == ["doc_id", "text", "row"]
    assert sorted(r.row for r in left.collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 11]


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    import tiktoken

    path = tokenizer_path(BYTE_BPE_FILE)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    reference = tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = _texts() + ["".join(rng.choices("aZé's'tre'll'd  \n\t1٣½.,!　\x1c\x85ñ漢", k=rng.randint(1, 40))) for _ in range(500)]
    rows = byte_bpe.decode(byte_bpe.encode(_documents(spark, texts), path), path).collect()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded.decode() == (texts[row.doc_id] or "")
        assert row.kept == "clash"


def test_simple8b_round_trip_with_escapes():
    rng = np.random.default_rng(1)
    for n in range(0, 300, 7):
        wide = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for ids in (wide >> rng.integers(0, 64, n, dtype=np.uint64), wide | np.uint64(0xF << 60), np.zeros(n, np.uint64)):
            assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_path(WORD_BPE_FILE)
    texts = _texts() + ["don't x's", "a.. b. C, d", "é ́a ½²", "<|endoftext|> |||", "ΑΣ İx"]
    token_files.write_token_files(_documents(spark, texts), path, 2, str(tmp_path / "ids"))
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[k].start, np.frombuffer(got[k].token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_quality_measures_equal_brute_force(spark):
    texts = _texts() + ["a b\na b\n a b\n\n\n", "# | x *", "p q r s t p q r s t u"]
    for row in quality_rules.measure(_documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert [row[c] for c in quality_rules.MEASURES] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_quality_verdict_does_not_depend_on_the_order_of_rules(spark):
    documents = _documents(spark, _texts() + ["word | " * 20, " ".join(map(_word, [random.Random(5)] * 40))])
    rules = quality_rules.BASE_RULES + quality_rules.PROSE_RULES
    forward, backward = ({r.doc_id: r.kept for r in quality_rules.judge(documents, x).collect()} for x in (rules, rules[::-1]))
    assert forward == backward and set(forward.values()) == {True, False}


def test_benchmark_passages_equal_brute_force_and_are_removed(spark):
    rng = random.Random(2)
    items = [" ".join(_word(rng) for _ in range(n)) for n in (3, 10, 25, 40)] + [None, "...", "ba ba ba ba ba ba ba ba ba ba ba ba"]
    texts = _texts() + [f"{_word(rng)} {i.upper()}, {j}" for i in items[:4] for j in items[:4]] + ["ba " * 60]
    benchmark = spark.createDataFrame([(f"i{k}", x) for k, x in enumerate(items)], "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for k, item in enumerate(items):
        words = re.findall(pattern, _fold(item))
        for a in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[a : a + 10]), set()).add(f"i{k}")
    # É is upper-cased by the test and not folded by the operator, nor here
    found = decontamination.find_benchmark_passages(_documents(spark, texts), benchmark)
    for row in found.collect():
        words = re.findall(pattern, _fold(texts[row.doc_id]))
        hit, held = set(), set()
        for window, owners in windows.items():
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a : a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    held |= owners
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(held))
    cleaned = decontamination.remove_passages(found).select("doc_id", "text")
    assert decontamination.find_benchmark_passages(cleaned, benchmark).where("n_hit > 0").count() == 0


def test_shared_lines_stay_in_the_last_document_only(spark):
    shared, short = "This made-up line is shared by many documents.", "short line"
    texts = [f"  {shared.upper()}\t\nown {k}\n{short}" for k in range(6)] + [f"{shared}\n{shared}", None, "", "x" * 50 + "\n"] + ["y" * 40] * 4
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(_documents(spark, texts)).collect()}
    for k in range(6):
        assert got[k] == (f"own {k}\n{short}", 3, 1)
    assert got[6] == (texts[6], 2, 0) and got[7] == ("", 1, 0) and got[8] == ("", 1, 0)
    assert all(got[k][0] == texts[k] for k in range(9, len(texts)))


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(4)
    texts = [" ".join(_word(rng) for _ in range(rng.randint(1, 30))) for _ in range(3000)] + ["hot copy of one text"] * 1500 + [None, ""]
    rows = sharding.shard_by_bytes(_documents(spark, texts), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_equal_rows_are_cut_apart(spark):
    rows = [(1, "one row, many times")] * 2000 + [(None, "no id")] * 1500 + [(k, f"text {k}") for k in range(1000)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_urls_follow_the_longest_rule_and_else_the_link_graph(spark):
    good, bad = '<a href="http://linked.org/x">', "<a href='http://bad.net/y'>"
    pages = [
        (0, "http://WWW.Good.com/a?b", good), (1, "http://bad.net/x#y", ""), (2, "http://fan.org/z", bad), (3, None, None),
        (4, "no scheme", bad), (5, "http://good.com", ""), (6, "https://sub.good.com/no/1", ""), (7, "http://linked.org/", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(
        frame, [("allow", "com/"), ("block", "good.com/no/"), ("block", "bad.net/")]).collect()}
    assert got[0] == ("www.good.com", "/a", "com/", "allow") and got[1] == ("bad.net", "/x", "bad.net/", "block")
    assert got[2] == ("fan.org", "/z", None, "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5] == ("good.com", "", None, "allow")
    assert got[6][2:] == ("good.com/no/", "block") and got[7][3] == "allow"


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    pages = [(0, "http://bad.net/x", ""), (1, "http://fan.org/", '<a href="//BAD.net/y?u=http://good.com">'),
             (2, "http://other.org/", '<a href="/bad.net//y">')]
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad.net/")]).collect()}
    assert got == {0: "block", 1: "block", 2: "allow"}


def test_preference_pairs_share_their_prompt_once(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", "no"),
            (2, 2, "user", None), (3, None, None, None)]
    turns = {r.conv_id: r.turns for r in conversations_as_turns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    schema = "id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(0, turns[1], turns[2]), (1, turns[1], turns[1]), (2, None, turns[3]), (3, turns[1][:1], turns[2])], schema)
    got = {r.id: r for r in preference_examples(pairs).collect()}
    assert got[0].prompt == "<|user|>\nhi<|end|>\n" and got[0].prompt_turns == 1
    (start, length), = got[0].chosen_spans
    assert got[0].chosen_text[start : start + length] == "yes<|end|>\n" and len(got[0].rejected_spans) == 1
    assert got[1].prompt_turns == 2 and got[1].chosen_text == got[1].rejected_text == ""
    assert got[2].prompt == "" and got[2].chosen_text == "" and got[2].rejected_text == "<||>\n<|end|>\n"
    assert got[3].chosen_text == "" and got[3].prompt_turns == 1


def test_toxicity_finds_misspelt_insults_in_unseen_texts():
    rng = random.Random(6)

    def text(insult):
        words = [_word(rng) for _ in range(rng.randint(20, 200))]
        if insult:
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    insults = ["blockhead", "nincompoop", "dunderhead"]
    toxic = np.array([k % 4 == 0 for k in range(2000)])
    model = toxicity.train(pa.array([text(rng.choice(insults) if t else "") for t in toxic]), toxic, toxic.mean())
    unseen = [text(x) for x in ["", "blokhead", "nincompoopp", "dunderheads"] * 50]
    scores = toxicity.score_texts(pa.array(unseen), model)
    assert ((scores >= 0.3) == np.array([False, True, True, True] * 50)).mean() > 0.9
    assert ((0 <= toxicity.score_texts(pa.array([None, "", "  "]), model)) & (scores.max() <= 1)).all()


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, quality_rules.judge, line_dedup.drop_repeated_lines, lambda d: sharding.shard_by_bytes(d, 8),
    lambda d: decontamination.find_benchmark_passages(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: byte_bpe.encode(d, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)),
])
def test_empty_tables_and_rows_without_id(spark, operator):
    assert operator(_documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert operator(rows).count() == 4

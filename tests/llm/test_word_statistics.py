"""Similar documents, spelling variants and phrases against brute force.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

from rigflow.llm import collocations, similar_documents, spelling_variants


def _fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _linked(texts, percent):
    """Number of shingles and smallest linked id of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _fold(text))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    root = list(range(len(texts)))
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return [(k, len(s), r) for k, (s, r) in enumerate(zip(sets, root))]


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", " \n\t", "one", "One", "one two three", "a b c d", "a b c d e", "x " * 3000, " ".join(map(str, range(30_000)))]
    base = [f"w{k}" for k in range(60)]
    for _ in range(150):  # variants of one text, some alike enough and some not
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words[rng.randint(0, 8) :]))
    for _ in range(60):
        words = [rng.choice("ab cd ef gh ij kl".split()) for _ in range(rng.randint(1, 30))]
        texts += [" ".join(words), " ".join(words).upper(), " ".join([*words, "end"])]
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, grp string")
    got = similar_documents.similar_documents(rows).collect()
    assert sorted(map(tuple, got)) == _linked(texts, 85)


def test_links_that_the_centres_miss_are_found_through_the_matrix(spark, monkeypatch):
    rng = random.Random(12)
    base = [f"w{k}" for k in range(80)]
    texts = []
    for _ in range(40):
        words = list(base)
        words[rng.randrange(80)] = f"x{rng.randrange(99)}"
        texts.append(" ".join(words))
    monkeypatch.setattr(similar_documents, "BLOCK", 7)  # many blocks to a group
    monkeypatch.setattr(similar_documents, "_FACTORS", similar_documents._FACTORS[:2])  # one key: centres miss a lot
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, similar_documents.similar_documents(rows).collect())) == _linked(texts, 85)


def test_similar_documents_without_rows_or_ids(spark):
    schema = "doc_id long, text string"
    assert similar_documents.similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e"), (None, "A b c d e"), (4, "f g h i"), (4, "f g h i"), (None, None)]
    got = similar_documents.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert Counter(map(tuple, got)) == {(None, 2, None): 2, (4, 1, 4): 2, (None, 0, None): 1}


def _variants(counts):
    """Form, root and near words of each word, by comparing all pairs."""
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    close = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(close[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(close[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "CELL", 40)
    monkeypatch.setattr(spelling_variants, "LEAF", 4)
    rng = random.Random(3)
    counts = {"": 9, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaaaaaa": 24, "b" * 5000: 3, "b" * 5001: 7, "日本語日本語": 5, "日本語日本": 9, "rare": 99}
    while len(counts) < 500:
        counts["".join(rng.choices("abé", k=rng.randint(4, 8)))] = rng.choice([1, 3, 4, 7, 20, 50, 400])
    rows = [*counts.items(), (None, 5)]
    rows += [("twice", 2), ("twice", 1)]
    counts["twice"] = 3
    got = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert set(map(tuple, got)) == _variants(counts) and len(got) == len(_variants(counts))
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_as_rewritten(spark):
    rows = [(1, "Été été ÉTÉ d'un x"), (2, "un UN"), (3, None), (4, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(map(tuple, spelling_variants.count_words(documents).collect())) == {"Été": 1, "été": 1, "ÉtÉ": 1, "d": 1, "un": 3, "x": 1}
    got = spelling_variants.count_words(documents, lambda doc_id, word: f"{word[0]}{doc_id}").collect()
    assert dict(map(tuple, got)) == {"É1": 2, "é1": 1, "d1": 1, "u1": 1, "x1": 1, "u2": 2}


def _phrases(rows, least, per_lang):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    for lang, found in counts.items():
        phrases = [p for p, a in found.items() if len(p) > 1 and a >= least]
        covered = {q for p in phrases if len(p) == 3 for q in (p[:2], p[1:]) if 100 * found[p] >= 50 * found[q]}
        scored = []
        for p in set(phrases) - covered:
            score, k = min((10**6 * found[p] ** 2 // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:per_lang], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RUN_WORDS", 500)
    monkeypatch.setattr(collocations, "PART_PHRASES", 700)
    rng = random.Random(13)
    vocabulary = "the of New york city sóme wörd, stop. line\n tab\t a|b 漢字 it's".split(" ")
    rows = [(None, None), ("en", ""), ("en", " . , "), (None, "new york " * 40), ("en", "new york city " * 2000)]
    for k in range(300):
        rows.append((rng.choice(["en", "fr", None]), " ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(0, 60)))))
    documents = spark.createDataFrame(rows, "lang string, text string")
    for per_lang in (2000, 7):
        assert sorted(map(tuple, collocations.find_collocations(documents, per_lang=per_lang).collect())) == _phrases(rows, 10, per_lang)
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []

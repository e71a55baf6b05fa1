"""Columns of the caller survive every operator, whatever their names; repeated lines equal a plain Python version.

All texts and pages are made up for the tests.
"""

import random
from collections import defaultdict

from rigflow.llm import line_dedup, sharding, url_filters

#: Names that the operators use, or once used, for columns of their own.
CLASHING = ["others", "offset", "part", "sort_key", "dropped_keys", "rules", "fit", "domain", "row", "n", "rank", "line_key"]


def _with_clashes(spark, rows, types):
    named = [(*row, *(f"{name} of {row[0]}" for name in CLASHING)) for row in rows]
    return spark.createDataFrame(named, ", ".join([types, *(f"{name} string" for name in CLASHING)]))


def _assert_kept(got, frame, key, added):
    assert got.columns[-len(added):] == added and set(got.columns) == {*frame.columns, *added}
    for row in got.collect():
        assert [row[name] for name in CLASHING] == [f"{name} of {row[key]}" for name in CLASHING]


def test_columns_of_any_name_stay(spark):
    documents = _with_clashes(
        spark, [(k, "A made-up line that is shared by many documents.\n" + str(k)) for k in range(7)], "doc_id long, text string")
    _assert_kept(line_dedup.drop_repeated_lines(documents), documents, "doc_id", ["n_lines", "n_dropped"])
    _assert_kept(sharding.shard_by_bytes(documents, 2), documents, "doc_id", ["size", "shard", "slot"])
    pages = _with_clashes(
        spark, [(k, f"http://host{k % 3}.net/es/{k}", None) for k in range(7)], "page_id long, url string, html string")
    judged = url_filters.judge_urls(pages, [("block", "host1.net/es/")])
    _assert_kept(judged, pages, "page_id", ["host", "path", "rule", "verdict", "trust", "distrust"])
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} >= {1, 4}


def test_repeated_lines_equal_a_plain_version(spark):
    rng = random.Random(9)
    lines = [f"{'Line ' * rng.randint(5, 9)}{k}" for k in range(40)] + ["", "  ", "é" * 39, "é" * 40, "short"]
    texts = {k: "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(lines)) + rng.choice(["", "\r"])
                          for _ in range(rng.randint(0, 9))) for k in range(90)}
    texts |= {90: None, 91: "\n\n", 92: "\n".join(lines * 300)}

    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 40 else None

    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    del holders[None]
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in line_dedup.drop_repeated_lines(frame).collect():
        before = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in before if key(x) is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(before), len(before) - len(kept))

"""Ranked search against scoring every document in Python; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from segkit.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(SMALL))


def _expected(docs, items, k):
    bags = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    length, held = sum(b.total() for _, b in bags), Counter(t for _, b in bags for t in b)
    out = []
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * len(bags) // length
            scores.append((-sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in _terms(text) if bag[t]), i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return Counter(out)


def test_equals_scoring_everything(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 4)
    monkeypatch.setattr(ranking, "SAMPLE", 60)
    r = random.Random(3)
    words = [f"{a}{b}" for a in "Ab é 7 语 x".split() for b in range(60)]
    text = lambda topic, n: r.choice([" ", "-", "\n"]).join(words[min(int(r.expovariate(0.04)) + topic, len(words) - 1)] for _ in range(n))
    docs = [(i, text(r.choice([0, 90, 180]), r.randint(0, 80))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, docs[5][1]), (1003, docs[5][1]), (1004, text(0, 9000)), (-4, "!? .")]
    items = [(i, text(r.choice([0, 90, 180]), 12)) for i in range(25)] + [(90, None), (91, ""), (92, "unknownword"), (93, docs[5][1])]
    items += items[:2] + [(94, "语1 " * 40), (None, "x1 x2")]
    frame = spark.createDataFrame(docs + [(None, "x1 " * 9)], "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms", "3 as score")
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "4 as item")
    got = ranking.best_documents(frame.repartition(3), asked, str(tmp_path / "a"), k=6)
    assert Counter(map(tuple, got.collect())) == _expected(docs, items, 6)
    monkeypatch.setattr(ranking, "ITEM_BYTES", 500)
    assert Counter(map(tuple, ranking.best_documents(frame, asked, str(tmp_path / "b"), k=6).collect())) == _expected(docs, items, 6)


def test_empty_tables(spark, tmp_path):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.best_documents(docs.limit(0), items, str(tmp_path / "a")).count() == 0
    assert ranking.best_documents(docs, items.limit(0), str(tmp_path / "b")).count() == 0


def test_no_block_summary_is_below_a_document(monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 3)
    r = np.random.default_rng(1)
    rows = [np.sort(r.choice(30, r.integers(1, 12), replace=False)) for _ in range(80)]
    docs = ranking.Vectors(np.arange(80), np.cumsum([0] + [len(t) for t in rows]), np.concatenate(rows), r.integers(1, 99, sum(map(len, rows))))
    index = ranking.build_index(docs, 31)
    for d, terms in enumerate(rows):
        c = index.cluster[d]
        summary = dict(zip(index.term[index.first[c]:index.first[c + 1]], index.most[index.first[c]:index.first[c + 1]]))
        assert all(summary[t] >= s for t, s in zip(terms, docs.score[docs.first[d]:docs.first[d + 1]]))
    assert [set(index.docs[a:b]) for a, b in zip(index.of_term, index.of_term[1:])] == [{d for d in range(80) if t in rows[d]} for t in range(31)]

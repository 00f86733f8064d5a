"""Source divergence against a plain count in Python; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from segkit.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least, top):
    docs = [(lang or "", source or "", TERM.findall((text or "").translate(SMALL))) for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for l, _, terms in docs if l == lang for t in set(terms))
        kept = {t for t, n in held.items() if n >= least}
        counts = {s: Counter() for l, s, _ in docs if l == lang}
        for l, s, terms in docs:
            if l == lang:
                counts[s].update(t for t in terms if t in kept)
        share = lambda c, t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        far = lambda p, q: (p - q) ** 2 // q
        whole = sum(counts.values(), Counter())
        for s, c in counts.items():
            pairs = [(sum(far(share(c, t), share(d, t)) for t in kept), o) for o, d in counts.items() if o != s]
            terms = [(far(share(c, t), share(whole, t)), t) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return Counter(out)


@pytest.mark.parametrize("levels", [(6, 12), (1, 2, 4), ()])
def test_equals_a_plain_count(spark, tmp_path, levels):
    r = random.Random(5)
    parts = ["Ab", "ab", "é", "ßü", "c", "long" * 9, "Zz", "語", "x\u0085"]
    text = lambda: "".join("".join(r.choices(parts, k=r.randint(1, 3))) + r.choice([" ", "\n", "1", "-", "\0"]) for _ in range(r.randint(0, 60)))
    rows = [(text(), r.choice(["en", "fr", None]), r.choice(["a", "b", "", None, "ç"])) for _ in range(90)]
    rows += [(None, "en", "only null"), ("rare words here", "de", "s"), ("", "de", "t"), ("x " * 5000, "fr", "a")] + rows[:5]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as n", "3 as docs")
    got = divergence.compare_sources(docs.repartition(5), str(tmp_path / "terms"), top=7, levels=levels)
    assert Counter(map(tuple, got.collect())) == _expected(rows, 3, 7)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.compare_sources(docs, str(tmp_path / "terms")).count() == 0


def test_shares_of_very_large_counts_stay_exact(spark):
    n, total = 7 * 10 ** 14 + 3, 8 * 10 ** 15 + 7
    want = 1 + 10 ** 9 * (n + 1) // total
    row = spark.range(1).selectExpr(f"{n}L as n", f"{total}L as total")
    assert divergence._share(n, total) == want
    assert row.select(divergence._share_column(row["n"], row["total"])).first()[0] == want

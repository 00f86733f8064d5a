"""Tokenisation and word counts on hand-made texts with odd separators."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from segkit.operators import text as X

# Texts made up for the test: separators of every kind, edge spaces, empty and null texts.
TEXTS = [
    (1, "en", "Salt oil Salt water"),
    (2, "en", "a  b"),
    (3, None, ""),
    (4, "fr", "A a,\ta "),
    (5, "fr", " x\r\ny\nz\r"),
    (6, None, None),
    (7, "en", "last\n\n"),
    (8, "en", "\n"),
]


def _lines(text):
    if text is None:
        return []
    for brk in ("\r\n", "\n", "\r"):
        if text.endswith(brk):
            text = text[: -len(brk)]
            break
    out, cur, i = [], "", 0
    while i < len(text):
        if text.startswith("\r\n", i):
            out.append(cur); cur = ""; i += 2
        elif text[i] in "\r\n":
            out.append(cur); cur = ""; i += 1
        else:
            cur += text[i]; i += 1
    out.append(cur)
    return out


def _brute_tokens(texts):
    return [(tid, lang, li, pos, tok) for tid, lang, t in texts for li, line in enumerate(_lines(t))
            for pos, tok in enumerate(line.split(" "))]


def _df(spark):
    return spark.createDataFrame(TEXTS, "text_id bigint, lang string, text string")


def test_three_word_example(spark):
    df = spark.createDataFrame([(1, "Salt oil Salt water")], "text_id bigint, text string")
    assert {r["word"]: r["count"] for r in X.word_counts(df).collect()} == {"Salt": 2, "oil": 1, "water": 1}


def test_empty_tokens_are_counted(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, ""), (3, "A a,\ta ")], "text_id bigint, text string")
    got = {r["word"]: r["count"] for r in X.word_counts(df).collect()}
    assert got == {"": 3, "a": 1, "b": 1, "A": 1, "a,\ta": 1}


def test_tokenize_matches_brute_force(spark):
    got = sorted(tuple(r) for r in X.tokenize(_df(spark)).collect())
    want = sorted((tid, li, pos, tok) for tid, _, li, pos, tok in _brute_tokens(TEXTS))
    assert got == want


def test_word_counts_by_lang_match_brute_force(spark):
    got = {(r["lang"], r["word"]): r["count"] for r in X.word_counts(_df(spark), by=("lang",)).collect()}
    want = Counter((lang, tok) for _, lang, _, _, tok in _brute_tokens(TEXTS))
    assert got == dict(want)


def test_token_totals_law(spark):
    row = X.token_totals(_df(spark)).first()
    toks = _brute_tokens(TEXTS)
    lines = sum(len(_lines(t)) for _, _, t in TEXTS if t is not None)
    assert tuple(row) == (7, lines, len(toks), len({t[-1] for t in toks}))
    spaces = sum(line.count(" ") for _, _, t in TEXTS for line in _lines(t))
    assert row["tokens"] == row["lines"] + spaces


def test_top_words_rank_ties_by_word(spark):
    counts = spark.createDataFrame([("en", "b", 2), ("en", "a", 2), ("en", "c", 5), ("en", "d", 1),
                                    (None, "z", 1)], "lang string, word string, count bigint")
    got = [tuple(r) for r in X.top_words(counts, "lang", 3).orderBy(F.col("lang").asc_nulls_first(), "rank")
           .collect()]
    assert got == [(None, 1, "z", 1), ("en", 1, "c", 5), ("en", 2, "a", 2), ("en", 3, "b", 2)]


def test_top_words_plan_limits_before_shuffle(spark):
    counts = spark.createDataFrame([("en", "b", 2)], "lang string, word string, count bigint")
    plan = X.top_words(counts, "lang", 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_tsv_lines_are_written_as_is(spark, tmp_path):
    from segkit.sources.text import read_lines, write_lines
    counts = spark.createDataFrame([("", 3), ("a\"b\tc", 1)], "word string, count bigint")
    out = str(tmp_path / "tsv")
    write_lines(X.tsv_lines(counts), out)
    write_lines(X.tsv_lines(counts), out)
    assert sorted(r["value"] for r in read_lines(spark, out).collect()) == ["\t3", "a\"b\tc\t1"]

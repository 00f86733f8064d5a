"""Benchmark leaks against every window of every document; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from segkit.llm import contamination, language, lines


def _runs(words):
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def _likeness(a, b):
    common = (Counter(a) & Counter(b)).total()
    return common / (len(a) + len(b) - common)


def test_most_similar_window_is_found_among_all(spark):
    r = random.Random(9)
    text = lambda n: [f"w{int(r.expovariate(0.02))}" for _ in range(n)]
    items = [text(r.choice([5, 9, 40, 70])) for _ in range(12)]
    docs = []
    for i in range(150):
        copy = list(items[i % 12])
        for _ in range(r.randint(0, 2)):  # words changed, left out and put in
            at = r.randrange(len(copy))
            copy[at:at + r.randint(0, 1)] = text(r.randint(0, 1))
        if i % 3 == 0:
            copy[0], copy[-1] = "first", "last"
        docs.append(text(r.choice([0, 3, 60])) + copy + text(r.choice([0, 2, 60])))
    changed = list(items[3] + text(70))[:70]
    items.append(changed)
    docs.append(text(50) + ["x"] + changed[1:35] + ["put", "in", "here"] + changed[35:-1] + ["y"] + text(50))
    want = {}
    for d, words in enumerate(docs):
        for i, item in enumerate(items):
            a, b = _runs(words), _runs(item)
            best = max((_likeness(a[s:s + len(b)], b) for s in range(len(a))), default=0)
            if best >= 0.8:
                want[d, i] = best
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{key} long, text string")
    got = contamination.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(x["doc_id"], x["item_id"]): x["similarity"] for x in got} == pytest.approx(want)
    assert (len(docs) - 1, len(items) - 1) in want and len(want) > 60
    twice = frame(docs, "doc_id").unionAll(frame(docs, "doc_id"))
    assert contamination.find_leaks(twice, frame(items, "item_id")).count() == len(want)
    assert contamination.find_leaks(twice, frame(items, "item_id").limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_items_are_found_anywhere_in_long_texts(spark, monkeypatch, broadcast):
    monkeypatch.setattr(contamination, "BROADCAST_SHINGLES", contamination.BROADCAST_SHINGLES if broadcast else 0)
    item = [f"item{i}" for i in range(60)]
    places = [0, 1, 452, 480, 511, 512, 513, 1000, 1024, 1400]
    docs = [[f"w{j}" for j in range(p)] + item + [f"v{j}" for j in range(1500 - p)] for p in places]
    rows = [(p, " ".join(words)) for p, words in zip(places, docs)] + [(7, None), (8, ""), (None, " ".join(item)), (0, " ".join(item[:-3]))]
    rows += [(9, " ".join(item + ["x"] * 700 + item)), (9, " ".join(item + ["x"] * 700 + item))]
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string"))
    got = sorted(((x["doc_id"], x["first_word"], x["n_shingles"], round(x["similarity"], 3)) for x in found.collect()), key=str)
    assert got == sorted([*[(p, p, 56, 1.0) for p in places], (None, 0, 56, 1.0), (0, 0, 56, round(53 / 56, 3)), (9, 0, 56, 1.0)], key=str)


def test_only_texts_that_share_words_with_an_item_are_moved(spark):
    item = " ".join(f"item{i}" for i in range(20))
    rows = [(i, f"{i} " + " ".join(f"w{j}" for j in range(50))) for i in range(200)] + [(200, f"before {item} after")]
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [x["doc_id"] for x in found.collect()] == [200]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64(text" not in plan and "text#" not in plan  # what is left to do starts from the parts that share words
    assert "getbit" in plan and not [x for x in plan.splitlines() if "Filter" in x and "getbit" in x]  # fingerprints are made once


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(20))
    rows = [(1, f"before it {item} behind it", "en", "a"), (2, "a clean text of seven words here", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "7 as size", "7 as target", "7 as taken", "7 as text_hash", "7 as _mark", "7 as leak", "7 as `_drop`")
    spark.createDataFrame([(5, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [x["doc_id"] for x in kept.collect()] == [2]
    assert {x["taken"] for x in corpus_pipeline.weighted_mixture(spark, docs, str(tmp_path)).select("taken").collect()} != {7}
    whole = lines.remove_repeated_lines(docs, str(tmp_path / "lines"))
    assert whole.columns == [*docs.columns, "lines_removed"] and {(x["_mark"], x["_drop"]) for x in whole.collect()} == {(7, 7)}


def test_signs_that_are_no_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "½ ² ① 12"), (2, "the cat"), (3, "the cat")], "doc_id long, text string")
    found = language.identify(docs, {"en": b"the cat sat on the mat", "fr": "le chat est là".encode()}).collect()
    assert [x["lang_pred"] for x in sorted(found, key=lambda x: x["doc_id"])] == ["und", "en", "en"]

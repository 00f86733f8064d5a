"""Product jobs against brute force in Python.  All rows are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from segkit.operators import clean as C
from segkit.operators import products as P
from segkit.operators.cluster import train_kmeans
from segkit.operators.energy import fit_robust
from segkit.operators.itemsets import frequent_word_sets
from segkit.operators.mixtures import fit_mixture, with_shares
from segkit.operators.trends import add_to_summaries, quartile_trend
from segkit.streaming import jobs as S

DAY = datetime.datetime(2026, 1, 31, tzinfo=datetime.timezone.utc)


def test_duplicates_equal_comparing_all_pairs(spark):
    r = random.Random(1)
    vocabulary = [f"w{i}" for i in range(14)] + ["Été", "3kg", "É"]
    name = lambda: r.choice([" ", ", ", "-"]).join(r.choices(vocabulary, k=r.choice([0, 1, 3, 4, 5, 6, 9, 10])))
    rows = [(f"{i:03}", name(), r.choice([None, "w1", "Éclat"])) for i in range(250)] + [("x", None, "w1"), ("y", "!?", "w1 w2"), ("00", "", None)]
    rows += [(f"z{i}", "W3 w4", None) for i in range(30)]
    rows += [(f"v{i}", " ".join(f"long{j}" for j in range(12) if j != i), None) for i in range(11, 14)] + [("0250", rows[3][1] + " w3", rows[3][2])]
    words = {c: set(re.findall(r"[^\W_]+", f"{n} {b or ''}".lower())) for c, n, b in rows if n and re.search(r"[^\W_]", n)}
    want = {}
    for a, b in itertools.permutations(words, 2):
        likeness = len(words[a] & words[b]) / len(words[a] | words[b])
        if likeness >= 0.8:
            want[a] = min(want.get(a, (0, "")), (-likeness, b))
    got = {x["code"]: (-x["similarity"], x["duplicate_code"]) for x in
           P.duplicate_products(spark.createDataFrame(rows, "code string, product_name string, brands string")).collect()}
    assert got == want and len({s for s, _ in want.values()}) > 2


def test_words_of_all_products_are_moved_once_to_name_equal_ones(spark):
    rows = [("b", "Lait", "x"), ("a", "lait X", None), (None, "LAIT x", ""), ("c", "thé", None), (None, "Thé", None), ("d", None, "x"), ("e", "", "x")]
    found = P.duplicate_products(spark.createDataFrame(rows, "code string, product_name string, brands string"))
    assert {tuple(x) for x in found.collect()} == {("a", "b", 1.0), ("b", "a", 1.0), (None, "a", 1.0)}
    assert "hashpartitioning(words" not in found._jdf.queryExecution().executedPlan().toString()


def test_sets_of_common_words_are_hardly_compared(spark):
    r = random.Random(2)
    sets = {str(i): frozenset(r.sample(range(60), r.choice([4, 5, 6, 8, 9, 10, 30, 40]))) for i in range(1500)}
    for i in range(60):  # one word more, or another one
        sets[f"n{i}"] = sets[str(i)] ^ {60 + i} ^ ({min(sets[str(i)])} if len(sets[str(i)]) > 8 else set())
    rows = [(k, sorted(map(str, v))) for k, v in sets.items()]
    got = {tuple(x) for x in P.sets_to_compare(spark.createDataFrame(rows, "first string, words array<string>"), 0.8).collect()}
    alike = {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(alike) >= 60 and alike <= got
    assert len(got) < len(sets) ** 2 / 100


def test_sets_at_the_limit_of_similarity_meet_through_few_keys(spark):
    r = random.Random(3)
    pairs = []
    for n in [*range(4, 45), 100, 290] * 4:
        base = frozenset(r.sample(range(100000), n))
        most = max(k for k in range(n) if (n - k // 2) >= 0.8 * (n + k - k // 2))  # k words differ, half of them left out
        if most:
            left_out = r.choice([most // 2, r.randint(0, most // 2)])
            added = max(k for k in range(n) if n - left_out >= 0.8 * (n + k))
            pairs.append((base, base - set(r.sample(sorted(base), left_out)) | set(r.sample(range(100000, 200000), added))))
    sets = [s for p in pairs for s in p if p[0] != p[1]]
    frame = spark.createDataFrame([(f"{i:04}", sorted(map(str, s))) for i, s in enumerate(sets)], "first string, words array<string>")
    got = {tuple(x) for x in P.sets_to_compare(frame, 0.8).collect()}
    assert len(sets) > 300 and {(f"{i:04}", f"{i + 1:04}") for i in range(0, len(sets), 2)} <= got
    keys = P._part_keys(frame, 0.8).groupBy("size").agg(F.avg(F.size("less")).alias("less")).collect()
    less = {x["size"]: x["less"] for x in keys}
    assert less[4] == 0 and less[5] == 5 and less[10] < 8


def test_revisions_are_set_against_their_own_time(spark):
    r = random.Random(2)
    cell = lambda: r.choice(["1", "2.5", "99", "x", None]) if r.random() < 0.3 else str(r.randint(0, 9))
    row = lambda: (r.choice("abc"), DAY + datetime.timedelta(days=r.randint(-90, 90)), cell(), cell(), cell())
    old, new = [row() for _ in range(120)], [row() for _ in range(200)]
    new += old[:20] + new[:5]
    schema = "code string, last_modified_datetime timestamp, fat_100g string, carbohydrates_100g string, proteins_100g string"
    clean = lambda x: None if any(v in ("x", None) for v in x[2:]) else tuple(map(float, x[2:]))
    want = Counter()
    for n in new:
        if clean(n) and not any(o[:2] == n[:2] for o in old):
            before = [(o[1], [-v for v in clean(o)]) for o in old if clean(o) and o[0] == n[0] and o[1] < n[1]]
            time, values = max(before) if before else (None, [None] * 3)
            want[(*n[:2], *clean(n), time, *[v if v is None else -v for v in values])] += 1
    utc = lambda v: v.replace(tzinfo=datetime.timezone.utc) if isinstance(v, datetime.datetime) and v.tzinfo is None else v
    out = P.revisions_as_of(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema))
    text = out.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if c.endswith("datetime") else c for c in out.columns])
    day = lambda v: utc(v).strftime("%Y-%m-%d") if isinstance(v, datetime.datetime) else v
    assert Counter(map(tuple, text.collect())) == Counter({tuple(map(day, k)): n for k, n in want.items()})


def test_current_products_survive_restarts_snapshots_and_late_rows(spark, tmp_path):
    r = random.Random(3)
    schema = "code string, last_modified_datetime timestamp, fat_100g string, carbohydrates_100g string, proteins_100g string"
    arrivals, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    rows = []

    def run():
        stream = S.read_file_stream(spark, f"{arrivals}/*", spark.createDataFrame([], schema).schema, files_per_batch=1)
        S.start_table(S.current_product_stream(stream), ["code"], out, checkpoint, once=True, snapshot_every=2).awaitTermination()

    for turn in range(7):
        rows += [(str(r.randint(0, 12)), DAY + datetime.timedelta(hours=r.randint(0, 50)), str(r.randint(0, 4)), "1", r.choice(["2", "bad"]))
                 for _ in range(15)]
        spark.createDataFrame(rows[-15:], schema).coalesce(1).write.parquet(f"{arrivals}/{turn}")
        if turn in (0, 2, 3, 6):
            run()
    (tmp_path / "checkpoint" / "commits" / "6").unlink()  # as if the last batch had stopped before it was committed
    (tmp_path / "checkpoint" / "commits" / ".6.crc").unlink(missing_ok=True)
    run()
    want = {}
    for code, time, fat, *_, protein in rows:
        if protein == "2":
            want[code] = max(want.get(code, (DAY, -99)), (time, -int(fat)))
    got = S.current_table(spark, out, ["code"]).select("code", F.unix_timestamp("last_modified_datetime").alias("t"), "fat_100g")
    assert {x["code"]: (x["t"], x["fat_100g"]) for x in got.collect()} == {c: (int(t.timestamp()), -f) for c, (t, f) in want.items()}


def test_quartiles_from_merged_summaries(spark, tmp_path):
    r = np.random.default_rng(4)
    path, held = str(tmp_path / "summaries"), defaultdict(list)
    for turn in range(3):  # the later turns bring late rows of earlier months
        month, value = r.integers(1, 5, 20000), np.round(r.gamma(2, 9, 20000), 1).astype(np.float32)
        rows = spark.createDataFrame([(datetime.date(2026, int(m), 5), float(v)) for m, v in zip(month, value)], "day date, fat float")
        add_to_summaries(rows, ["fat"], "day", path)
        for m, v in zip(month, value):
            held[int(m)].append(v)
    found = quartile_trend(spark, path).collect()
    assert sorted(x["month"].month for x in found) == [1, 2, 3, 4]
    for x in found:
        for end, values in (("", held[x["month"].month]), ("_to_date", sum((held[m] for m in range(1, x["month"].month + 1)), []))):
            ordered = np.sort(values)
            assert x[f"rows{end}"] == len(ordered)
            for p in (25, 50, 75):
                low, high = np.searchsorted(ordered, np.float32(x[f"q{p}{end}"])) + 1, np.searchsorted(ordered, np.float32(x[f"q{p}{end}"]), "right")
                rank, off = p / 100 * len(ordered), max(1, len(ordered) / 100)
                assert low <= high and low <= rank + off and high >= rank - off


def _robust_loss(x, y, factors, limit):
    off = np.abs(y - x @ factors)
    return np.where(off <= limit, off ** 2 / 2, limit * off - limit ** 2 / 2).sum()


def test_energy_factors_have_the_smallest_loss(spark):
    r = np.random.default_rng(5)
    x = r.uniform(0, 60, (600, 3)).round(1)
    y = x @ [37, 17, 17] + r.normal(0, 40, 600)
    y[:150] = r.uniform(0, 4000, 150)
    frame = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, e double")
    fit = fit_robust(frame, ["a", "b", "c"], "e", 100.0)
    assert fit.rows == 600
    best = _robust_loss(x, y, np.array(fit.factors), 100)
    for size in (1e-1, 1e-3):
        assert all(best <= _robust_loss(x, y, fit.factors + size * r.normal(size=3), 100) for _ in range(200))
    plain = fit_robust(frame, ["a", "b", "c"], "e", 1e9).factors
    assert np.allclose(plain, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-6)
    assert fit_robust(frame.limit(0), ["a", "b", "c"], "e", 100.0).rows == 0
    flat = fit_robust(frame.withColumn("a", F.lit(0.0)), ["a", "b", "c"], "e", 100.0).factors
    assert np.isfinite(flat).all()


def test_word_sets_equal_counting_all_sets(spark):
    r = random.Random(6)
    texts = [", ".join(r.sample(["Sel", "eau", "sucre", "É1", "blé", "x"], r.randint(0, 5))) + r.choice(["", " sel."]) for _ in range(40)]
    texts += ["", "", None, texts[0]]
    baskets = [set(re.findall(r"[^\W_]+", t.lower())) for t in texts if t is not None]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    for share, least in ((0.1, 10), (0.3, 2)):
        want = {" ".join(s): (len(s), n, n / len(baskets)) for s, n in counts.items() if len(s) > 1 and n >= least and n >= share * len(baskets) - 1e-9}
        got = frequent_word_sets(spark.createDataFrame([(t,) for t in texts], "text string"), share=share, least=least).collect()
        assert {g["words"]: (g["size"], g["texts"], g["share"]) for g in got} == want and len(got) == len(want)
        for g in got:
            alone = np.prod([counts[(w,)] / len(baskets) for w in g["words"].split(" ")])
            assert g["lift"] == pytest.approx(g["share"] / alone)
    assert frequent_word_sets(spark.createDataFrame([("a b",)], "text string")).count() == 0


def test_texts_are_read_once_to_find_word_sets(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [("salt water",), ("Water, salt",), ("salt",), (None,), ("",)]
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    texts = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "text string")
    found = frequent_word_sets(texts, share=0.5, least=2).collect()
    assert [tuple(x) for x in found] == [("salt water", 2, 2, 0.5, pytest.approx(0.5 / (0.75 * 0.5)))]
    assert read.value == len(rows)
    assert frequent_word_sets(texts, least=10).count() == 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def _log_density(x, weights, means, covariances):
    parts = []
    for w, m, c in zip(weights, means, covariances):
        off = x - m
        parts.append(np.log(w) - 0.5 * (np.einsum("ij,jk,ik->i", off, np.linalg.inv(c), off) + np.linalg.slogdet(2 * np.pi * c)[1]))
    return np.array(parts)


def _defined_by(x, shares):
    weights = shares.mean(axis=0)
    means = (shares.T @ x) / shares.sum(axis=0)[:, None]
    covariances = [np.cov(x.T, aweights=s, bias=True) + 0.001 * np.eye(x.shape[1]) for s in shares.T]
    return weights, means, covariances


def test_overlapping_clusters_settle_and_fit_better_than_separate_ones(spark):
    r = np.random.default_rng(7)
    parts = [r.multivariate_normal(m, c, n) for m, c, n in (([0, 0, 0], np.eye(3), 400), ([4, 4, 0], np.diag([3, 0.2, 1]), 300), ([0, 5, 5], np.eye(3) * 0.3, 200))]
    x = np.concatenate([*parts, parts[0][:50]])
    z = spark.createDataFrame([tuple(map(float, v)) for v in x], "a double, b double, c double")
    start = train_kmeans(z.select(F.array("a", "b", "c").alias("v")), "v", k=3)
    fitted = with_shares(z, ["a", "b", "c"], fit_mixture(z, ["a", "b", "c"], start)).collect()
    x, shares = np.array([f[:3] for f in fitted]), np.array([f["shares"] for f in fitted])
    assert np.allclose(shares.sum(axis=1), 1)
    logs = _log_density(x, *_defined_by(x, shares))
    total = np.logaddexp.reduce(logs)
    assert np.abs(np.exp(logs - total).T - shares).max() < 0.01
    hard = np.eye(3)[((x[:, None] - np.array(start.centers)) ** 2).sum(axis=2).argmin(axis=1)]
    assert total.mean() >= np.logaddexp.reduce(_log_density(x, *_defined_by(x, hard))).mean()
    own = shares[:400].argmax(axis=1)
    assert np.bincount(own).max() > 380


def test_values_come_from_the_latest_revision_that_states_them(spark):
    at = lambda n: DAY + datetime.timedelta(days=n)
    rows = [("a", at(1), "1", "2", "3"), ("a", at(2), None, "5", "bad"), ("a", at(3), "200", None, None), ("b", at(1), "1", "2", None)]
    frame = spark.createDataFrame(rows, "code string, last_modified_datetime timestamp, fat_100g string, carbohydrates_100g string, proteins_100g string")
    assert [tuple(x) for x in P.newest_stated_values(frame).collect()] == [("a", 1.0, 5.0, 3.0, 2)]
    assert set(C.NUTRIENTS) < set(P.newest_stated_values(frame).columns)


def test_nearest_points_equal_comparing_all(spark):
    r = np.random.default_rng(8)
    points, queries = np.round(r.normal(size=(150, 3)), 2), np.round(np.concatenate([r.normal(size=(200, 3)), r.normal(20, 30, (20, 3))]), 2)
    frame = lambda rows: spark.createDataFrame([(str(i), *map(float, v)) for i, v in enumerate(rows)], "id string, a double, b double, c double")
    got = {int(x["id"]): x for x in P.nearest_points(frame(np.concatenate([queries, queries[:9]])), frame(points), ["a", "b", "c"]).collect()}
    assert len(got) == 229
    for i, x in got.items():
        far = np.linalg.norm(points - queries[i % 220], axis=1)
        assert x["distance"] == pytest.approx(far.min()) and far[int(x["nearest"])] == pytest.approx(far.min())
    none = P.nearest_points(frame(queries), frame(points).limit(0), ["a", "b", "c"]).collect()
    assert len(none) == 220 and {(x["nearest"], x["distance"]) for x in none} == {(None, None)}


def test_close_points_are_searched_in_finer_cells(spark):
    r = np.random.default_rng(9)
    points, queries = np.concatenate([r.random((2000, 3)) / 5, r.normal(0, 4, (20, 3))]), np.concatenate([r.random((100, 3)) / 5, r.normal(0, 4, (20, 3))])
    frame = lambda rows: spark.createDataFrame([(str(i), *map(float, v)) for i, v in enumerate(rows)], "id string, a double, b double, c double")
    assert P._first_spacing(frame(points), ["a", "b", "c"], 0.1) < 0.05 < P._first_spacing(frame(points[2000:]), ["a", "b", "c"], 0.1)
    for x in P.nearest_points(frame(queries), frame(points), ["a", "b", "c"]).collect():
        far = np.linalg.norm(points - queries[int(x["id"])], axis=1)
        assert x["distance"] == pytest.approx(far.min()) and int(x["nearest"]) == far.argmin()

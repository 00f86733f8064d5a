"""Profiles against brute-force computations on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segkit.operators.profile import (histogram, histogram_bins, kernel_density, lower_quantile_rank,
                                      order_statistics, summary, to_long)
from segkit.operators.sample import bernoulli_sample, keyed_sample


def _long(spark, values):
    return spark.createDataFrame([("x", float(v)) for v in values], "column string, value double")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_order_statistics_equal_sorting(spark, values):
    ranks = sorted({1, len(values), (len(values) + 1) // 2})
    got = order_statistics(_long(spark, values), {"x": ranks}, buckets=4)
    s = sorted(values)
    assert {k: got[("x", k)] for k in ranks} == {k: s[k - 1] for k in ranks}


def test_order_statistics_with_close_and_repeated_values(spark):
    values = [1.0, math.nextafter(1.0, 2.0), 1.0, 3.0, 3.0, -0.0, 1e-300] * 3
    s = sorted(values)
    ranks = list(range(1, len(values) + 1))
    got = order_statistics(_long(spark, values), {"x": ranks}, buckets=2)
    assert [got[("x", k)] for k in ranks] == s


def test_exact_summary_matches_fixture(spark):
    rows = [(0.0, 0.0, 0.0), (0.1, 10.0, 1.0), (2.0, 80.0, 8.0), (3.0, 75.0, 10.0), (100.0, 0.0, 0.0),
            (100.0, 0.0, 1.0), (2.0, 80.0, 8.0)]
    df = spark.createDataFrame(rows, "a float, b float, c float")
    got = {r["column"]: r for r in summary(df, ["a", "b", "c"]).collect()}
    assert got["a"]["count"] == 7 and got["a"]["mean"] == pytest.approx(29.585714, abs=1e-6)
    assert got["a"]["stddev"] == pytest.approx(48.114115, abs=1e-6)
    assert (got["b"]["q25"], got["b"]["q50"], got["b"]["q75"]) == (0.0, 10.0, 80.0)
    assert (got["c"]["min"], got["c"]["q25"], got["c"]["q50"], got["c"]["q75"], got["c"]["max"]) == (0, 0, 1, 8, 10)


def test_summary_of_empty_input(spark):
    df = spark.createDataFrame([], "a float")
    row = summary(df, ["a"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None


def test_approx_quartiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.gamma(2.0, 10.0, size=20000), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "a double")
    row = summary(df, ["a"], exact=False).first()
    s = np.sort(vals)
    for p, q in zip((0.25, 0.5, 0.75), (row["q25"], row["q50"], row["q75"])):
        lo = np.searchsorted(s, q, side="left") + 1
        hi = np.searchsorted(s, q, side="right")
        target = p * len(s)
        assert lo - len(s) / 10000 - 1 <= target <= hi + len(s) / 10000 + 1


def test_quantile_rank_rule():
    assert [lower_quantile_rank(p, 7) for p in (0.25, 0.5, 0.75)] == [2, 4, 6]
    assert [lower_quantile_rank(p, 8) for p in (0.25, 0.5, 0.75)] == [2, 4, 6]


def _numpy_histogram(values):
    v = np.asarray(values, dtype=float)
    n, lo, hi = len(v), v.min(), v.max()
    q25, q75 = np.percentile(v, [25, 75])
    nbins, first, width = histogram_bins(n, lo, hi, q75 - q25)
    if hi == lo:
        return [n]
    counts, _ = np.histogram(v, bins=np.linspace(lo, hi, nbins + 1))
    return counts.tolist()


@pytest.mark.parametrize("values", [
    [0.0, 0.0, 0.0, 0.0, 0.0, 10.0, 20.0, 30.0, 40.0, 80.0, 80.0, 80.0, 75.0, 1e-3],
    [5.0],
    [2.0, 2.0, 2.0],
    list(np.round(np.random.default_rng(1).exponential(3.0, 500), 2)) + [-3.0, 250.0],
])
def test_histogram_matches_numpy(spark, values):
    rows = histogram(_long(spark, values), spark).orderBy("bin").collect()
    assert [r["count"] for r in rows] == _numpy_histogram(values)
    assert sum(r["count"] for r in rows) == len(values)
    if len(set(values)) == 1:
        assert (rows[0]["lo"], rows[0]["hi"]) == (values[0] - 0.5, values[0] + 0.5)
    else:
        assert rows[0]["lo"] == min(values) and rows[-1]["hi"] == max(values)


def test_fixture_histogram_bins(spark):
    values = [0, 10, 80, 75, 0, 0, 80]
    rows = histogram(_long(spark, values), spark).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [4, 0, 0, 3]
    assert [r["lo"] for r in rows] == [0, 20, 40, 60]


def test_density_matches_brute_force(spark):
    values = [0.0, 10.0, 80.0, 75.0, 0.0, 0.0, 80.0]
    rows = {r["point"]: r for r in kernel_density(_long(spark, values), spark).collect()}
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** (-0.2)
    assert h == pytest.approx(27.594105, abs=1e-6)
    for point, x in ((0, 0.0), (99, 80 * 99 / 199), (199, 80.0)):
        want = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert rows[point]["x"] == pytest.approx(x) and rows[point]["density"] == pytest.approx(want, rel=1e-12)
    assert rows[0]["density"] == pytest.approx(0.008243, abs=1e-6)


def test_density_skips_constant_columns(spark):
    assert kernel_density(_long(spark, [3.0, 3.0]), spark).count() == 0


def test_keyed_sample_is_a_stable_subset(spark):
    df = spark.createDataFrame([(str(i), i) for i in range(2000)] * 2, "code string, n int")
    a = keyed_sample(df, "code", 0.1, 42).collect()
    b = keyed_sample(df.repartition(7), "code", 0.1, 42).collect()
    assert sorted(a) == sorted(b) and 0 < len(a) < len(df.collect())
    codes = [r["code"] for r in a]
    assert all(codes.count(c) == 2 for c in set(codes))


def test_keyed_sample_uses_md5_of_seed_and_key(spark):
    import hashlib
    df = spark.createDataFrame([(str(i),) for i in range(300)], "code string")
    got = {r["code"] for r in keyed_sample(df, "code", 0.3, 7).collect()}
    want = {str(i) for i in range(300)
            if int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) < math.floor(0.3 * 2 ** 32)}
    assert got == want


def test_bernoulli_sample_is_a_repeatable_subset(spark):
    df = spark.createDataFrame([(i,) for i in range(5000)], "n int").repartition(4)
    a = sorted(r["n"] for r in bernoulli_sample(df, 0.1, 42).collect())
    assert a == sorted(r["n"] for r in bernoulli_sample(df, 0.1, 42).collect())
    assert abs(len(a) - 500) <= 4 * math.sqrt(5000 * 0.1 * 0.9) and len(set(a)) == len(a)


def test_to_long_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0)], "a double, b double")
    assert sorted(tuple(r) for r in to_long(df, ["a", "b"]).collect()) == [("a", 1.0), ("b", 2.0)]

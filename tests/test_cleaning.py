"""Cleaning rules on small hand-made export rows, odd cells included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from segkit.operators import clean as C
from segkit.plans.cleaning import standardize_clean

# Export rows made up for the test: (code, fat, carbohydrates, proteins) cells, odd spellings included.
RAW = [
    ("p01", "0", "0", "0"),
    ("p02", "0.1", "10", "1"),
    ("p03", "2", "80", "8"),
    ("p04", "3", "75", "10"),
    ("p05", "100", "0", "0"),
    ("p06", "100.000001", "0", "1e0"),
    ("p07", "2", "80", "8"),
    ("p08", None, None, None),
    ("p09", "5", None, "3"),
    ("p10", "abc", "1", "1"),
    ("p11", "1,5", "1", "1"),
    ("p12", "NaN", "1", "1"),
    ("p13", "-0.5", "1", "1"),
    ("p14", "1", "100.5", "1"),
    ("p15", "1", "1", "Infinity"),
    ("p16", " 12.3 ", "   ", "1"),
    ("p17", "-Infinity", "2", "2"),
    ("p18", "٣", "2", "2"),
    ("p19", "1.0E2", "+5", "5."),
]
SCHEMA = "code string, fat_100g string, carbohydrates_100g string, proteins_100g string"


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW, SCHEMA)


def test_clean_rows_keeps_valid_rows_and_repeats(raw):
    rows = {r["code"]: r for r in C.clean_rows(raw).collect()}
    assert sorted(rows) == ["p01", "p02", "p03", "p04", "p05", "p06", "p07", "p19"]
    assert rows["p06"]["fat_100g"] == 100.0 and rows["p06"]["proteins_100g"] == 1.0
    assert rows["p02"]["fat_100g"] == pytest.approx(0.10000000149011612, abs=0)
    assert (rows["p19"]["fat_100g"], rows["p19"]["carbohydrates_100g"], rows["p19"]["proteins_100g"]) == (100, 5, 5)


def test_clean_is_idempotent_on_its_own_text(raw):
    once = C.clean_rows(raw)
    as_text = once.select("code", *[F.col(c).cast("string").alias(c) for c in C.NUTRIENTS])
    twice = C.clean_rows(as_text)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_parse_keeps_every_row_and_marks_bad_text_null(raw):
    rows = {r["code"]: r for r in C.parse_columns(raw).collect()}
    assert len(rows) == len(RAW)
    assert rows["p10"]["fat_100g"] is None and rows["p11"]["fat_100g"] is None
    assert math.isnan(rows["p12"]["fat_100g"])
    assert rows["p15"]["proteins_100g"] == math.inf and rows["p17"]["fat_100g"] == -math.inf
    assert rows["p16"]["fat_100g"] == pytest.approx(12.3, rel=1e-6) and rows["p16"]["carbohydrates_100g"] is None
    assert rows["p18"]["fat_100g"] is None


def test_mask_nulls_out_of_range_and_is_idempotent(raw):
    masked = C.mask_out_of_range(C.parse_columns(raw))
    rows = {r["code"]: r for r in masked.collect()}
    assert rows["p13"]["fat_100g"] is None and rows["p14"]["carbohydrates_100g"] is None
    assert rows["p12"]["fat_100g"] is None and rows["p15"]["proteins_100g"] is None
    again = {r["code"]: r for r in C.mask_out_of_range(masked).collect()}
    assert again == rows


def test_quarantine_and_clean_partition_the_input(raw):
    reasons = {r["code"]: r["reason"] for r in C.quarantine_rows(raw).collect()}
    assert reasons == {"p08": "all_missing", "p09": "missing", "p10": "unparseable", "p11": "unparseable",
                       "p12": "nan", "p13": "out_of_range", "p14": "out_of_range", "p15": "out_of_range",
                       "p16": "missing", "p17": "out_of_range", "p18": "unparseable"}
    assert len(reasons) + C.clean_rows(raw).count() == len(RAW)


def test_stage_counts(raw):
    row = C.stage_counts(raw).first()
    assert tuple(row) == (19, 18, 12, 8)


def test_completeness_classes_sum_to_rows(spark, raw):
    wide = raw.withColumns({c: F.col("fat_100g") for c in ("energy_100g", "sugars_100g", "salt_100g")})
    for r in C.completeness(wide).collect():
        assert r["empty"] + r["unparseable"] + r["nan"] + r["out_of_range"] + r["valid"] == len(RAW)


def test_values_long_keeps_infinities_and_drops_nan(raw):
    vals = C.values_long(raw).where(F.col("column") == "fat_100g").collect()
    got = sorted(r["value"] for r in vals)
    assert -math.inf in got and 100.000001 in got and all(not math.isnan(v) for v in got)


def test_standardize_matches_fixture(raw):
    z = {r["code"]: r for r in standardize_clean(C.clean_rows(raw.where(F.col("code") <= "p07"))).collect()}
    assert z["p01"]["z_fat"] == pytest.approx(-0.614907, abs=1e-6)
    assert z["p04"]["z_protein"] == pytest.approx(1.352963, abs=1e-6)
    assert z["p06"]["z_carbs"] == pytest.approx(-0.859473, abs=1e-6)


def test_standardize_rejects_empty_input(spark):
    empty = spark.createDataFrame([], "code string, fat_100g float, carbohydrates_100g float, proteins_100g float")
    with pytest.raises(ValueError, match="empty"):
        standardize_clean(empty)


def test_single_row_scales_to_zero(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0, 3.0)],
                                "code string, fat_100g float, carbohydrates_100g float, proteins_100g float")
    row = standardize_clean(one).first()
    assert (row["z_fat"], row["z_carbs"], row["z_protein"]) == (0.0, 0.0, 0.0)


def test_clean_scan_reads_only_needed_columns(spark, sf001):
    from segkit.plans.cleaning import clean_products
    plan = clean_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<code:string,fat_100g:string,carbohydrates_100g:string,proteins_100g:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

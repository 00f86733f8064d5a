"""Vector text round trips and decoding errors."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segkit.functions.vectors import decode_vector, encode_vector


def test_encode_known_values(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([0.10000000149011612, 10.0, 1.0],), ([1e-4, 2.0, -3.5],)],
                               "v array<double>")
    texts = [r[0] for r in df.select(encode_vector(F.col("v"))).collect()]
    assert texts[0] == "0.0,0.0,0.0"
    assert texts[1] == "0.10000000149011612,10.0,1.0"
    assert [float(x) for x in texts[2].split(",")] == [1e-4, 2.0, -3.5]


def test_decode_known_values(spark):
    df = spark.createDataFrame([("1.0,2.5,-3.0",), ("1.0E-4,2",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(decode_vector(F.col("s"))).collect()]
    assert got == [[1.0, 2.5, -3.0], [0.0001, 2.0], None, None]


@pytest.mark.parametrize("bad", ["1,,3", "1,abc,3", "1, 2"])
def test_decode_bad_piece_is_an_error(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception, match="not a number list"):
        df.select(decode_vector(F.col("s"))).collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=4),
                min_size=1, max_size=5))
def test_decode_inverts_encode(spark, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "v array<double>")
    back = [r[0] for r in df.select(decode_vector(encode_vector(F.col("v")))).collect()]
    assert back == vectors

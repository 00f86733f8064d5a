"""Delimited export, text and model files written and read back."""

from __future__ import annotations

import pytest

from segkit.sources.export import infer_types, read_delimited, write_delimited

# Export rows made up for the test, with quotes, padding, blanks and nulls.
ROWS = [
    ("0012345678905", "alice", "1335729262", "\"quoted start", " 12.3 ", ""),
    ("4000000014805", "bulk-import-agent", "-5", "plain", "abc", None),
    ("4000000014805", "bulk-import-agent", "-5", "plain", "abc", None),
    ("00000014", "bob", "7", "tab-free 'single'", "1e0", "NaN"),
]
SCHEMA = "code string, creator string, created_t string, name string, fat string, salt string"


def test_tsv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "export")
    write_delimited(df, path)
    back = read_delimited(spark, path)
    assert back.columns == df.columns
    want = sorted(tuple(None if v == "" else v for v in r) for r in ROWS)
    assert sorted(tuple(r) for r in back.collect()) == want


def test_gzip_export_reads_the_same(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plain, packed = str(tmp_path / "plain"), str(tmp_path / "packed")
    write_delimited(df, plain)
    write_delimited(df, packed, compression="gzip")
    gz = read_delimited(spark, packed, rebalance=True)
    assert sorted(map(tuple, gz.collect())) == sorted(map(tuple, read_delimited(spark, plain).collect()))


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_rows_of_empty_fields_are_kept(spark, tmp_path, compression):
    rows = [("a", None, "b"), (None, None, None), (" ", None, "\u00a0"), (None, None, None), (None, "c", None)]
    df = spark.createDataFrame(rows, "x string, `y.z` string, w string").coalesce(1)
    write_delimited(df, str(tmp_path / "export"), compression=compression)
    back = read_delimited(spark, str(tmp_path / "export"))
    assert back.columns == df.columns and sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_short_long_and_blank_lines(spark, tmp_path):
    (tmp_path / "export.tsv").write_text("a\tb\n1\n\n2\t3\t4\n\t\n", encoding="utf-8")
    rows = [tuple(r) for r in read_delimited(spark, str(tmp_path / "export.tsv")).collect()]
    assert rows == [("1", None), ("2", "3"), (None, None)]
    rows = [tuple(r) for r in read_delimited(spark, str(tmp_path / "export.tsv"), header=False).collect()]
    assert rows == [("a", "b"), ("1", None), ("2", "3"), (None, None)]


def test_infer_types(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "export")
    write_delimited(df, path)
    got = {r["name"]: r["type"] for r in infer_types(read_delimited(spark, path)).collect()}
    assert got == {"code": "bigint", "creator": "string", "created_t": "int", "name": "string",
                   "fat": "string", "salt": "double"}


def test_infer_types_all_empty_and_timestamps(spark):
    df = spark.createDataFrame([(None, "2026-01-02 03:04:05", "1e5"), (None, "2026-12-31 23:59:59", "-Infinity")],
                               "a string, b string, c string")
    got = [tuple(r) for r in infer_types(df).orderBy("position").collect()]
    assert got == [(0, "a", "string"), (1, "b", "timestamp"), (2, "c", "double")]


def test_read_delimited_default_quoting_can_be_chosen(spark, tmp_path):
    path = tmp_path / "q.tsv"
    path.write_text("a\tb\n\"x\ty\tz\n1\t2\n", encoding="utf-8")
    unquoted = read_delimited(spark, str(path)).collect()
    assert [tuple(r) for r in unquoted] == [("\"x", "y"), ("1", "2")]


def test_text_lines_split_on_every_break(spark, tmp_path):
    from segkit.sources.text import read_lines
    path = tmp_path / "lines.txt"
    path.write_bytes("one\r\ntwo\rthree\n\nfour\n".encode("utf-8"))
    assert [r["value"] for r in read_lines(spark, str(path)).collect()] == ["one", "two", "three", "", "four"]

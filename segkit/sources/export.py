"""Delimited product exports.

The export is headed, tab-separated text, possibly gzip-compressed (Spark
picks the codec from the file extension).  Every column is read as text:
typing happens in the cleaning step, where unparseable cells become nulls
instead of failing the read.  A gzip file cannot be split, so a compressed
export is read by one task per file; callers that do heavy work downstream
repartition right after projecting the columns they need.

Type inference is an aggregate of its own: for every column one pass decides
which of int, bigint, double, timestamp and string all non-empty fields
parse as, with partial aggregation per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate types, narrowest first; a column gets the first every non-empty field fits.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")

_INTEGER = r"^[+-]?[0-9]+\z"
_DOUBLE = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", header: bool = True,
                   quote: str | None = "", rebalance: bool = False) -> DataFrame:
    """Read delimited text with every column as a string.

    ``quote=""`` switches quoting off, so quote characters are ordinary text
    and a field opening a quote never swallows the rest of its line; pass
    ``None`` for Spark's default double-quote handling.  Empty fields read as
    null.  White space around fields is kept.  ``rebalance`` spreads the rows over
    tasks of Spark's advisory size, which matters for gzip input that arrives as
    one task per file; a caller that needs few columns selects them first and then
    uses ``df.hint("rebalance")`` itself.
    """
    if quote == "":
        df = _read_unquoted(spark, path, sep, header)
    else:
        reader = (spark.read.option("sep", sep).option("header", header).option("inferSchema", False)
                  .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        df = (reader if quote is None else reader.option("quote", quote)).csv(path)
    return df.hint("rebalance") if rebalance else df


def _read_unquoted(spark: SparkSession, path: str, sep: str, header: bool) -> DataFrame:
    """Split every line at the separator.

    Spark's own reader skips lines of white space, and so loses rows whose fields
    are all empty.  Here only lines without any character are skipped, unless the
    table has a single column.  Every file starts with the header; lines equal to it are left out.
    """
    lines = spark.read.text(path)
    first = lines.where("value != ''").first()
    names = first["value"].split(sep) if first else []
    if not header:
        names = [f"_c{i}" for i in range(len(names))]
    elif first:
        lines = lines.where(F.col("value") != F.lit(first["value"]))
    if len(names) > 1:
        lines = lines.where("value != ''")
    fields = F.split("value", r"\Q" + sep + r"\E", -1)
    return lines.select(*[F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                    compression: str | None = None) -> None:
    """Write headed delimited text with no quoting or escaping and nulls as empty fields."""
    writer = (df.write.mode("overwrite").option("sep", sep).option("header", True)
              .option("quote", "").option("escapeQuotes", False).option("nullValue", "")
              .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", timestamp_format))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def _fits(c: Column, kind: str) -> Column:
    if kind == "int":
        return c.rlike(_INTEGER) & c.try_cast("int").isNotNull()
    if kind == "bigint":
        return c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return c.rlike(_DOUBLE)
    if kind == "timestamp":
        return c.rlike(_TIMESTAMP) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.lit(True)


def infer_types(df: DataFrame) -> DataFrame:
    """``(position, name, type)`` of every column of a text table, from its non-empty fields."""
    spark = df.sparkSession
    aggs = []
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        present = c.isNotNull() & (c != F.lit(""))
        aggs.append(F.count_if(present).alias(f"{i}_n"))
        for kind in INFERRED_TYPES[:-1]:
            aggs.append(F.bool_and(~present | _fits(c, kind)).alias(f"{i}_{kind}"))
    row = df.agg(*aggs).first()
    out = []
    for i, name in enumerate(df.columns):
        chosen = "string"
        if row[f"{i}_n"]:
            chosen = next((k for k in INFERRED_TYPES[:-1] if row[f"{i}_{k}"]), "string")
        out.append((i, name, chosen))
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField("name", T.StringType(), False),
                           T.StructField("type", T.StringType(), False)])
    return spark.createDataFrame(out, schema)

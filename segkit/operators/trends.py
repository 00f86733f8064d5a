"""Quartiles over time from stored sketches.

A month's values are kept as one quantile sketch per column, a few kilobytes
however many rows it stands for.  Sketches merge, so quartiles over any set of
months are found without the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIZE = 800  # values a sketch keeps on its highest level; ranks are then right to about 0.4 % of the rows


def add_to_summaries(rows: DataFrame, columns: Sequence[str], time: str, path: str) -> None:
    """Summarise rows by month and column and append the summaries under ``path``.

    Late rows are added the same way: their month then has one more small part, and no old row is read again.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("float").alias("value")) for c in columns]))
    (rows.select(F.trunc(F.col(time), "month").alias("month"), cells).where(F.col("value").isNotNull())
     .groupBy("month", "column").agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_float("value", SIZE).alias("sketch"))
     .coalesce(1).write.mode("append").parquet(path))


def quartile_trend(spark: SparkSession, path: str) -> DataFrame:
    """Quartiles of each month, and of all months up to it, from the summaries under ``path`` alone."""
    parts = spark.read.parquet(path)
    merged = [F.sum("rows").alias("rows"), F.kll_merge_agg_float("sketch", SIZE).alias("sketch")]
    months = parts.groupBy("month", "column").agg(*merged)
    to_date = (months.select("column", F.col("month").alias("until")).join(months, "column").where(F.col("month") <= F.col("until"))
               .groupBy("column", F.col("until").alias("month")).agg(*merged))
    quartiles = lambda table, end: table.select(
        "month", "column", F.col("rows").alias(f"rows{end}"),
        *[F.kll_sketch_get_quantile_float("sketch", F.lit(p / 100).cast("double")).cast("double").alias(f"q{p}{end}") for p in (25, 50, 75)])
    return quartiles(months, "").join(quartiles(to_date, "_to_date"), ["month", "column"])

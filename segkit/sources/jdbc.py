"""Relational tables over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller.  Reads are split into parallel ranges of a numeric key, so no single
connection carries the whole table; writes replace the table in full.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table_parallel(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str],
                        num_partitions: int = 64) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of ``key``.

    The key's bounds come from one small ``min``/``max`` query, so the ranges
    cover the table whatever its ids are.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=dict(properties)).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                           numPartitions=num_partitions, properties=dict(properties))


def replace_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                  column_types: str | None = None, batch_size: int = 10000) -> None:
    """Replace ``table`` with the rows of ``df`` (drop and recreate, never append).

    ``column_types`` sets the created column types, for example
    ``"code VARCHAR(64), features_str VARCHAR(512)"``, so text columns get
    character types that allow comparisons.
    """
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties))

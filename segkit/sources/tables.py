"""Access to the Parquet tables a job reads.

Jobs take the folder that holds the tables as an argument; each table is one
Parquet file or folder named ``<table>.parquet`` inside it.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))

"""Plain text files: one row per line in, one line per row out.

Reading splits lines at LF, CRLF or a lone CR, like any Hadoop text input, and
files are split across tasks.  Writing uses Spark's text writer, which adds
no header, quoting or escaping, so a line is written exactly as held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(value)``, one per line of the text files at ``path`` (gzip decompressed by extension)."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as UTF-8 text lines into ``path``, replacing earlier output."""
    lines.write.mode("overwrite").text(path)

"""Turns a table of documents into a training mixture, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  What it
keeps is written as Parquet and read again by the next one.  All stages but the
last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segkit.llm import contamination, language, lines, mixture, neardup
from segkit.session import scratch_path
from segkit.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; the labelled ones teach the languages."""
    found = language.identify(docs, language.fit_dictionaries(docs.select("text", "lang")))
    return found.where(~F.col("lang_rejected")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    left = lines.remove_repeated_lines(docs, scratch_path(spark, "lines"))
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    return left.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return neardup.keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(
        F.col("doc_id").alias("leak"), F.col("text_hash").alias("leak_text")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leak"]) & (F.xxhash64(docs["text"]) == leaks["leak_text"])
    return docs.join(leaks, same, "left_anti")


def weighted_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the order of the mixture, with the number of words that it takes of each.

    Columns of the documents that are named like those of the mixture are replaced.
    """
    docs = docs.drop("size", "target", "taken", "finish")
    return mixture.mix(docs, carry=True).where("taken > 0").select("document.*", "size", "target", "taken", "finish")


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_repeated_lines),
    ("near-copy deduplication", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", weighted_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the mixture."""
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{i + 1}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

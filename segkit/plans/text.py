"""Word-count jobs over the ingredient label texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segkit.operators import text as X
from segkit.session import scratch_path
from segkit.sources.tables import read_table
from segkit.sources.text import read_lines, write_lines


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingredient_texts")


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every text with its line and position."""
    return X.tokenize(_texts(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct space-separated token across all texts."""
    return X.word_counts(_texts(spark, tables_dir))


def word_count_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token per language tag (null tags form one group)."""
    return X.word_counts(_texts(spark, tables_dir), by=("lang",))


def top_words_by_lang(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens of each language tag."""
    return X.top_words(word_count_by_lang(spark, tables_dir), "lang", n)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts, lines, tokens and distinct tokens over all texts, in one row."""
    return X.token_totals(_texts(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct tokens per language tag."""
    return X.approx_distinct_words(_texts(spark, tables_dir), "lang")


def count_words_to_tsv(lines: DataFrame, out_dir: str) -> None:
    """Count the tokens of a ``value`` line column and write ``word<TAB>count`` UTF-8 files, replacing ``out_dir``."""
    write_lines(X.tsv_lines(X.word_counts(lines, "value")), out_dir)


def count_word_files(spark: SparkSession, texts_dir: str, out_dir: str) -> DataFrame:
    """Count the tokens of all text files in a folder, write them to ``out_dir`` and return the counts."""
    lines = read_lines(spark, texts_dir)
    count_words_to_tsv(lines, out_dir)
    return X.word_counts(lines, "value")


def write_word_counts_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word counts of all texts as TSV lines and return the lines read back."""
    target = out_dir or scratch_path(spark, "word-counts")
    write_lines(X.tsv_lines(word_count(spark, tables_dir)), target)
    return read_lines(spark, target).withColumnRenamed("value", "line")

"""Word counting over free text.

Tokenisation is deliberately literal: a text splits into lines at CRLF, LF or
a lone CR (a break at the very end closes the last line and adds none), and a
line splits at every single space.  Tabs, punctuation, case and Unicode stay
inside tokens, and adjacent or edge spaces give empty tokens, which count like
any other.

Because tokens never contain a line break, splitting a whole text at line
breaks *and* spaces in one ``split`` gives exactly the tokens of all its
lines, so counting needs a single ``explode``.  Counting is a ``groupBy`` with
partial aggregation: a token that makes up a third of all text still leaves
each task as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# A line break: CRLF first so it counts once, then a lone LF or CR.
LINE_BREAK = r"\r\n|\n|\r"
# Separator of tokens in a whole text: any line break or one space.
TOKEN_BREAK = r"\r\n|\n|\r| "


def without_final_break(text: Column) -> Column:
    """The text with one line break at its very end removed."""
    return F.regexp_replace(text, r"(?:\r\n|\n|\r)\z", "")


def lines_of(text: Column) -> Column:
    """Array of the lines of a text; an empty text is one empty line."""
    return F.split(without_final_break(text), LINE_BREAK, -1)


def tokens_of(text: Column) -> Column:
    """Array of all tokens of a text, across its lines, in order."""
    return F.split(without_final_break(text), TOKEN_BREAK, -1)


def tokens(df: DataFrame, text_col: str = "text", keep=()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``word``; null texts give none."""
    return (df.where(F.col(text_col).isNotNull())
            .select(*keep, F.explode(tokens_of(F.col(text_col))).alias("word")))


def tokenize(df: DataFrame, id_col: str = "text_id", text_col: str = "text") -> DataFrame:
    """One row per token with its line number and position within the line."""
    lines = (df.where(F.col(text_col).isNotNull())
             .select(id_col, F.posexplode(lines_of(F.col(text_col))).alias("line", "value")))
    return lines.select(id_col, F.col("line").cast("int").alias("line"),
                        F.posexplode(F.split(F.col("value"), " ", -1)).alias("position", "token")
                        ).select(id_col, "line", F.col("position").cast("int").alias("position"), "token")


def word_counts(df: DataFrame, text_col: str = "text", by=()) -> DataFrame:
    """Occurrences of every distinct token (per ``by`` group): ``(*by, word, count)``."""
    return (tokens(df, text_col, keep=by).groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def token_totals(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: non-null texts, lines, token occurrences and distinct tokens.

    Texts, lines and tokens come from array sizes per text, with no explode;
    distinct tokens from the exploded token stream.  The two one-row
    aggregates are merged through a union and a final ``max``, so the plan is
    a single job with no join.
    """
    t = F.col(text_col)
    texts = df.where(t.isNotNull())
    none = F.lit(None).cast("bigint")
    sizes = texts.agg(F.count(F.lit(1)).alias("texts"),
                      F.coalesce(F.sum(F.size(lines_of(t))), F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce(F.sum(F.size(tokens_of(t))), F.lit(0)).cast("bigint").alias("tokens"),
                      none.alias("distinct_tokens"))
    distinct = tokens(df, text_col).agg(none.alias("texts"), none.alias("lines"), none.alias("tokens"),
                                        F.countDistinct("word").alias("distinct_tokens"))
    merged = sizes.unionByName(distinct)
    return merged.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("texts", "lines", "tokens", "distinct_tokens")])


def top_words(counts: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` most frequent words per group, ties by word (byte order): ``(group, rank, word, count)``.

    A ``row_number`` filter lets Spark insert a per-task group limit before the
    shuffle, so at most ``n`` rows per group leave each task.
    """
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.select(group, "word", "count", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= F.lit(n))
            .select(group, F.col("rank").cast("int").alias("rank"), "word", "count"))


def approx_distinct_words(df: DataFrame, group: str, text_col: str = "text", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct tokens per group."""
    return (tokens(df, text_col, keep=(group,)).groupBy(group)
            .agg(F.approx_count_distinct("word", rsd).alias("approx_words")))


def tsv_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>count`` text lines, no quoting or escaping."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line"))

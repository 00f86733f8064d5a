"""Words that often occur together, in sets of any size, by frequent-pattern trees."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segkit.operators.products import WORD


def frequent_word_sets(texts: DataFrame, text_col: str = "text", share: float = 0.1, least: int = 10) -> DataFrame:
    """Sets of two or more words that at least ``share`` of the texts, and ``least`` texts, hold together.

    Returns words (joined by spaces), size, texts, share, and lift: how much more
    often the words meet than if they were spread independently.  Null texts
    don't count.  The texts are read and split once; their words are kept, on disk
    if need be, until all trees are built.  Trees are built in parallel, one part for each frequent word.
    At most 1 / ``share`` times the words of an average text are frequent, and only these reach the driver.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(f"({WORD})"), 1))
    baskets = texts.where(F.col(text_col).isNotNull()).select(words.alias("items")).persist()
    schema = "words string, size int, texts bigint, share double, lift double"
    try:
        total = baskets.count()
        needed = max(least, math.ceil(share * total - 1e-9))
        if total < needed:
            return texts.sparkSession.createDataFrame([], schema)
        # Half a text less, as the share is turned back into a number of texts and rounded up.
        found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total).fit(baskets).freqItemsets.where(F.col("freq") >= needed)
        found = found.checkpoint()
    finally:
        baskets.unpersist()
    alone = {r["items"][0]: r["freq"] / total for r in found.where(F.size("items") == 1).collect()}
    shares = F.create_map(*[F.lit(x) for pair in alone.items() for x in pair]) if alone else F.create_map().cast("map<string,double>")
    together = F.aggregate("items", F.lit(1.0), lambda product, word: product * shares[word])
    return found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " ").alias("words"), F.size("items").alias("size"), F.col("freq").alias("texts"),
        (F.col("freq") / total).alias("share"), (F.col("freq") / total / together).alias("lift"))

"""Mixing of sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual
finish time is the words its source has queued up to its end, divided by the
source's target: all sources are served at a rate in proportion to their
targets.  Sorted by that time over all sources, the queue is cut where the
total budget is used up; the document in service at the cut gives the words
served until then.

Running sums never put a whole source into one task: rows are first cut into
ranges of the sort key, the ranges are summed, and only then is each range
summed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but space and the control characters 0x09 to 0x0D; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner.isNull() | (inner == ""), 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``, the words wanted of each source, to a table with _source, source_size and _weight.

    The budget, ``share`` of all words, is dealt out by weight; a source gives at
    most ``most`` times its size, and what is above that goes to the others by
    weight.  Sources are taken in the order in which they reach that limit as the
    words per weight rise; running sums then give the level that uses up the budget.
    """
    all_ = Window.partitionBy()
    reached = Window.orderBy("_full_at", "_source").rowsBetween(Window.unboundedPreceding, -1)
    return (sources
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(all_) * F.lit(float(share))
                                   - F.coalesce(F.sum("_limit").over(reached), F.lit(0.0)))
                        / (F.sum("_weight").over(all_) - F.coalesce(F.sum("_weight").over(reached), F.lit(0))))
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"),
                                               F.struct("_full_at", "_source", "_level"))).over(all_)["_level"])
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
            .drop("_limit", "_full_at", "_level", "_weight"))


def mix(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = (3, 1, 2),
        carry: bool = False) -> DataFrame:
    """How many words of each document the mixture takes, in the order of the mixture.

    ``docs`` needs doc_id, source and text; other columns are not read, unless
    ``carry`` asks for the whole row in a column ``document``.  Sources, sorted by
    code point with null last, get the ``weights`` in turn.  Returns one row per input row: doc_id, source, size (words), source_size, target (words
    wanted of the source), taken (words taken, repeats counted) and finish (the
    virtual time at which the document's first turn ends).  The targets add up to
    the budget, so the budget is used up at virtual time 1.  A source is queued up
    to ``most`` times over, so no document gives more than that many times its
    size.  Null and empty texts have size 0 and give nothing.  The order depends on
    ids and texts alone, so reruns agree; equal rows are interchangeable.
    """
    carried = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")] if carry else []
    ranked = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))  # null sorts last
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), ranked.alias("_source"),
                       word_count(F.col("text").cast("string")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("_ticket"), *carried)
    rows = rows.withColumn("_range", F.shiftrightunsigned("_ticket", 64 - RANGE_BITS).cast("int"))

    ranges = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    turn = F.row_number().over(Window.orderBy("_source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = source_targets(ranges.groupBy("_source").agg(F.sum("_words").alias("source_size"))
                             .withColumn("_weight", weight), share, most)
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
              .join(targets, "_source"))

    inside = (Window.partitionBy("_source", "_range").orderBy(F.shiftleft("_ticket", RANGE_BITS), "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    queued = rows.join(starts, ["_source", "_range"]).withColumn(
        "_start", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    served = [F.least("size", F.greatest(F.lit(0), F.floor("target") - F.col("_start") - turn * F.col("source_size")))
              for turn in range(most)]
    return (queued.select("doc_id", "source", "size", "source_size", "target", sum(served).cast("long").alias("taken"),
                          F.try_divide(F.col("_start") + F.col("size"), F.col("target")).alias("finish"),
                          *(["document"] if carry else []))
            .orderBy("finish", "doc_id"))

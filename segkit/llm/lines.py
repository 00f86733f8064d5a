"""Removal of lines that repeat an earlier line, exactly or but for one word.

Lines within one word edit of each other are found through their deletion
neighbourhoods: a line with one word left out equals the other line, or the
other line with a word left out at the same place.  Each such variant is a
hashed key; all lines under one key are within one edit of each other, so every
line needs to be compared with the earliest of them only, never with all.
Lines of few words, where one word makes a large part, are removed as exact copies only.

Two lines one edit apart agree on their first or on their last half.  So only
lines that share a half with a different line emit variants; none is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segkit.llm import marks

MIN_WORDS = 5
#: Words whose hashes are chained together.
BLOCK = 256


def _words(line: Column) -> Column:
    """Words of a line.  Splitting at a single plain space spares a regular expression, which takes far longer."""
    for blank in "\t\x0b\x0c\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _halves(words: Column) -> Column:
    """Keys of the halves by which a line meets one of its own length, one word longer or one word shorter.

    Those are the halves of the line's length and of one word less; one half is in both.
    """
    head = lambda n: F.xxhash64(F.lit("head"), F.slice(words, 1, n))
    tail = lambda n: F.xxhash64(F.lit("tail"), F.slice(words, -n, n))
    half, rest = F.floor(F.size(words) / 2).cast("int"), F.ceil(F.size(words) / 2).cast("int")
    return F.array(head(half), tail(rest), F.when(half == rest, head(half - 1)).otherwise(tail(half)))


def _variants(words: Column) -> Column:
    """Keys of a line with each word left out in turn, and with a gap before, between and behind its words."""
    def chain(items: Column) -> Column:
        """Hashes of the first 0, 1, 2, ... items, made block by block: one growing list would be copied for every item."""
        def block(done: Column, i: Column) -> Column:
            last = F.element_at(F.element_at(done, -1), -1)
            hashes = F.aggregate(F.slice(items, i, BLOCK), F.array(last), lambda made, w: F.concat(
                made, F.array(F.xxhash64(F.element_at(made, -1), w))))
            return F.concat(done, F.array(F.slice(hashes, 2, BLOCK)))

        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)),
                                     F.array(F.array(F.lit(0).cast("long"))), block))

    lists = F.array(F.struct(words.alias("words"), F.reverse(words).alias("back")))
    parts = F.transform(lists, lambda w: F.struct(
        chain(w["words"]).alias("head"), chain(w["back"]).alias("tail"), F.size(w["words"]).alias("n")))

    def keys(p: Column) -> Column:
        left_out = F.transform(F.sequence(F.lit(0), p["n"] - 1), lambda i: F.struct(
            F.xxhash64(p["head"][i], p["tail"][p["n"] - i - 1]).alias("key"), i.alias("at")))
        gap = F.transform(F.sequence(F.lit(0), p["n"]), lambda i: F.struct(
            F.xxhash64(p["head"][i], p["tail"][p["n"] - i]).alias("key"), i.alias("at")))
        return F.concat(left_out, gap)

    return F.flatten(F.transform(parts, keys))


def _one_edit_apart(a: Column, b: Column, at: Column) -> Column:
    """Whether two different word lists agree but for one word at position ``at`` (changed, added or left out)."""
    longest = F.greatest(F.size(a), F.size(b))
    rest = lambda w: F.slice(w, at + 2 - (longest - F.size(w)), longest)
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (F.slice(a, 1, at) == F.slice(b, 1, at)) & (rest(a) == rest(b))


def remove_repeated_lines(docs: DataFrame, scratch: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; adds ``lines_removed``.

    Lines end at a line feed.  A line is a repeat if an earlier line has the same
    words, or the same words but for one changed, added or left out.  Earlier
    means a smaller doc_id, then a smaller place in the text; rows without a doc_id
    come last.  Lines of fewer than ``min_words`` words go only if an earlier line has
    the same words, so one edit means a similarity of at least 1 - 1 / min_words.
    Blank lines always stay.  Null and empty texts stay as they are.  Rows that repeat another row entirely count as the same document.
    Other columns pass through; a column named lines_removed is replaced.  Keys
    of the lines are written to the new folder ``scratch``, which all executors share.
    """
    spark = docs.sparkSession
    docs = docs.drop("lines_removed")
    own = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), "text")
    # As output of a generator the words are split once, not again for the filter.
    lines = (own.select("_doc", "_text", F.posexplode(F.split("text", "\n")).alias("_line", "_value"))
             .select("_doc", "_text", "_line", F.inline(F.array(F.struct(_words(F.col("_value")).alias("_words")))))
             .where(F.size("_words") > 0))
    lines.select("_doc", "_text", "_line", F.xxhash64("_words").alias("_same"),
                 F.when(F.size("_words") >= min_words, _halves(F.col("_words"))).alias("_halves")).write.parquet(scratch)
    kept = spark.read.parquet(scratch)

    place = F.struct(F.col("_doc").isNull().alias("last"), "_doc", "_text", "_line")
    first = kept.groupBy("_same").agg(F.min(place).alias("_first"))
    halves = kept.select("_same", F.explode("_halves").alias("_half"))
    shared = (halves.groupBy("_half").agg(F.min("_same").alias("a"), F.max("_same").alias("b")).where("a != b").select("_half"))
    near = halves.join(shared, "_half", "left_semi").select("_same").distinct().join(first, "_same").checkpoint()

    spot = ["_doc", "_text", "_line"]
    wanted = near.select("_same", "_first", *[F.col(f"_first.{c}").alias(c + "_") for c in spot])
    values = own.select("_doc", "_text", F.posexplode(F.split("text", "\n")).alias("_line", "_value"))
    found = (marks.pick(values, near.select("_first._doc", "_first._text", "_first._line"))
             .join(wanted, F.col("_doc").eqNullSafe(F.col("_doc_")) & (F.col("_text") == F.col("_text_")) & (F.col("_line") == F.col("_line_")))
             .select("_same", "_first", "_value").dropDuplicates(["_same"]).checkpoint().withColumn("_words", _words(F.col("_value"))))
    keyed = found.select("_same", F.explode(_variants(F.col("_words"))).alias("v")).select("_same", "v.*")
    met = keyed.groupBy("key").agg(F.min("_same").alias("a"), F.max("_same").alias("b")).where("a != b").select("key")
    members = keyed.join(met, "key").join(found.select("_same", "_first"), "_same").checkpoint()
    leads = members.groupBy("key").agg(F.min(F.struct("_first", "_same")).alias("lead"))
    links = (members.join(leads, "key").where("_first > lead._first")
             .select("_same", "at", F.col("lead._same").alias("_lead")).distinct())
    texts = found.select(F.col("_same").alias("_lead"), F.col("_words").alias("_lead_words"))
    edited = (links.join(found.select("_same", "_words"), "_same").join(texts, "_lead")
              .where(_one_edit_apart(F.col("_words"), F.col("_lead_words"), F.col("at"))).select("_same").distinct()
              .withColumn("_edited", F.lit(True)))

    drop = (kept.join(first.join(edited, "_same", "left"), "_same").where(F.col("_edited").isNotNull() | (place > F.col("_first")))
            .groupBy(F.col("_doc").alias("_d"), F.col("_text").alias("_t")).agg(F.collect_set("_line").alias("_drop")))
    whole = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"))
    text = F.col("_row")["text"]
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_drop", i)), "\n")
    return (whole.join(drop, F.col("_doc").eqNullSafe(F.col("_d")) & (F.col("_text") == F.col("_t")), "left")
            .select(*[(F.when(F.col("_drop").isNull(), text).otherwise(left) if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns],
                    F.coalesce(F.size("_drop"), F.lit(0)).alias("lines_removed")))

"""Search for benchmark items inside training documents.

A document is cut into windows as long as the items.  One starts at every run of
five words that the document shares with an item, unless too few such runs
follow for the similarity that is asked for.  No other window is more similar: moved on
to its first shared run, it loses nothing.  Windows and items get SimHash
fingerprints of their weighted shingles.  Fingerprints are cut into one block
more than the number of bits that may differ, so two within that radius agree on
some block at least: a join on blocks finds them all.  The exact weighted
similarity of the shingles then decides.

Few documents share a run with an item.  Long ones are cut into overlapping parts,
and only parts with a shared run are moved between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Bits of 64 that may differ.  At a similarity of 0.8 a bit differs with probability 0.15: 9.7 bits, give or take 2.9.
RADIUS = 20
#: Shingles of all items that are sent to every task; with more, both sides are shuffled.
BROADCAST_SHINGLES = 1 << 21
#: Windows that start in one part of a document, at least.
PART = 512


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words (letters and digits, in lower case)."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))
        .otherwise(F.array().cast("array<bigint>"))))


def _weighted(shingles: Column) -> Column:
    """Shingles numbered by occurrence, as a set: its intersections then count repeats."""
    return F.flatten(F.transform(F.array(F.array_sort(shingles)), lambda s: F.transform(
        s, lambda x, i: F.xxhash64(x, i.cast("long") - F.array_position(s, x)))))


def _fingerprint(shingles: Column) -> Column:
    """64-bit SimHash: each bit is the majority among the shingles."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, b).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda v, b: v.bitwiseOR(bit(b)))


def _blocks(fingerprint: Column, radius: int) -> Column:
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << b - a) - 1).cast("long")).alias("value")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _sharing_parts(texts: DataFrame, marks: DataFrame, starts: int, longest: int) -> DataFrame:
    """Parts of ``texts`` (doc_id, mark, text) that hold a shingle of ``marks``: doc_id, mark, ``part`` (its first place) and ``runs``.

    ``starts`` windows of up to ``longest`` shingles start in each part and lie in it as a whole.
    ``marks`` has to be broadcast: every shingle meets it with its part beside it.
    """
    places = F.sequence(F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(starts))
    parts = (texts.select("doc_id", "mark", _shingles(F.col("text")).alias("all"))
             .select("doc_id", "mark", F.inline(F.transform(places, lambda at: F.struct(
                 at.alias("part"), F.slice("all", at + 1, starts + longest - 1).alias("runs"))))))
    return parts.select("*", F.explode("runs").alias("shingle")).join(marks, "shingle", "left_semi").drop("shingle").distinct()


def find_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    not read.  Returns doc_id, item_id, first_word (where the window starts, from
    0), n_shingles, similarity and text_hash (of the document's text), one row for each document and item at the most
    similar window of ``min_similarity`` or more.  Case and punctuation do not
    count.  Texts of fewer than five words, empty and null ones match nothing.
    Rows that share an id but not the text are searched and reported apart.
    """
    tests = (items.select("item_id", _shingles(F.col("text").cast("string")).alias("item")).where(F.size("item") > 0)
             .dropDuplicates().withColumn("length", F.size("item")).checkpoint())
    marks = tests.select("length", F.explode("item").alias("shingle")).distinct()
    n_marks, longest = marks.agg(F.count(F.lit(1)), F.coalesce(F.max("length"), F.lit(1))).first()

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("mark"))
    if n_marks <= BROADCAST_SHINGLES:
        marks, in_part, runs = F.broadcast(marks), max(PART, 4 * longest), F.col("runs")
        parts = _sharing_parts(texts, marks, in_part, longest).checkpoint()
    else:  # each text is one part
        in_part, runs = (1 << 31) - 1, _shingles(F.col("text"))
        parts = texts.withColumn("part", F.lit(0))
    starts = (parts.select("doc_id", "mark", "part", F.posexplode(runs).alias("place", "shingle"))
              .join(marks, "shingle").groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"), F.col("part").alias("_part"))
              .agg(F.array_sort(F.collect_set(F.struct("length", F.col("place").alias("first_word")))).alias("shared")))

    def enough(start: Column, i: Column) -> Column:
        """Whether the window at a shared run is the part's own and holds as many shared runs as the similarity takes at least."""
        needed = F.ceil(start["length"] * min_similarity - 1e-9).cast("int")
        last = F.get("shared", i + F.greatest(needed, F.lit(1)) - 1)
        return (start["first_word"] < in_part) & F.coalesce((last["length"] == start["length"]) & (last["first_word"] < start["first_word"] + start["length"]), F.lit(False))

    starts = starts.select("_doc", "_mark", "_part", F.filter("shared", enough).alias("starts")).where(F.size("starts") > 0)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")) & (F.col("part") == F.col("_part"))
    windows = (parts.join(starts, same)
               .select("doc_id", "mark", "part", runs.alias("all"), "starts")
               .select("doc_id", "mark", "part", "all", F.explode("starts").alias("s"))
               .select("doc_id", "mark", (F.col("part") + F.col("s.first_word")).alias("first_word"), "s.length",
                       F.slice("all", F.col("s.first_word") + 1, F.col("s.length")).alias("window")))
    # As output of a generator fingerprints are made once, not again to see that none is null.
    blocks = windows.select("doc_id", "mark", "first_word", "length", F.inline(F.array(F.struct(
        _weighted(F.col("window")).alias("window"), _fingerprint(F.col("window")).alias("print"))))).withColumn(
            "b", F.explode(_blocks(F.col("print"), radius)))
    against = (tests.select("item_id", "length", F.inline(F.array(F.struct(
        _weighted(F.col("item")).alias("item"), _fingerprint(F.col("item")).alias("item_print")))))
               .withColumn("b", F.explode(_blocks(F.col("item_print"), radius))))
    common = F.size(F.array_intersect("window", "item"))
    return (blocks.join(against, ["length", "b"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .withColumn("similarity", common / (F.size("window") + F.size("item") - common))
            .where(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "mark", "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"), "length")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), F.col("best.length").alias("n_shingles"),
                    "best.similarity", F.col("mark").alias("text_hash")))

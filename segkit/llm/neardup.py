"""Groups of near-copies by Order MinHash.

Each text is sketched many times: the two smallest hashes of its word shingles,
numbered by occurrence, are joined in the order in which they stand in the text.
Two texts agree on such a sketch when they share shingles in the same order, as
edited copies do.  Texts that agree on one are aligned word by word within a
band; those that are similar enough are linked, and linked texts form a group.

Where unrelated texts share a long passage, many of them agree on a sketch of it.
Not all pairs of such a bucket need to be aligned: similar texts have most words
in common, so some of their rarest words too.  Pairs that don't are no copies.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segkit.llm import marks
from segkit.llm.words import Words, mix, text_chunks, windows

SHINGLE = 5
SKETCHES = 16
#: Similar texts must have so many of their rarest words in common.
SHARED = 3
#: How common a word is, is looked up in 2**24 shared counters (16 MB).  It only sets the order in which
#: words are looked at: where many words share a counter, more pairs are compared, but none is lost.
COUNTER_BITS = 24
BLOCK = 1 << 18


def _numbered(shingles: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Make repeats of a shingle within one text differ: the n-th one always gets the same hash."""
    order = np.lexsort((shingles, row))
    s, r = shingles[order], row[order]
    new = np.flatnonzero(np.append(True, (s[1:] != s[:-1]) | (r[1:] != r[:-1])))
    count = np.arange(len(s)) - np.repeat(new, np.diff(np.append(new, len(s))))
    out = np.empty_like(shingles)
    out[order] = s + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def _short_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts of fewer than five words (not none) and a hash of all their words."""
    n = np.diff(words.first)
    rows = np.flatnonzero((n > 0) & (n < SHINGLE))
    total = n[rows].astype(np.uint64)
    for j in range(SHINGLE - 1):
        has = n[rows] > j
        total[has] = mix(total[has] * np.uint64(31) + words.hashes[words.first[rows[has]] + j])
    return rows, total


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_hash, text) to (sketch, text_hash), ``SKETCHES`` rows per text."""
    for batch in batches:
        marks = batch.column(0).to_numpy()
        for words in text_chunks(batch.column(1)):
            mine = marks[words.rows]
            rows, value = _short_texts(words)
            out_sketch, out_mark = [value], [mine[rows]]
            shingles, at = windows(words, SHINGLE)
            if len(at):
                row = np.searchsorted(words.first, at, "right") - 1
                shingles = _numbered(shingles, row)
                head = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                size = np.diff(np.append(head, len(row)))
                for i in range(SKETCHES):
                    h = mix(shingles ^ np.uint64((i + 1) * 0xA0761D6478BD642F % (1 << 64)))
                    least = np.minimum.reduceat(h, head)
                    is_least = h == np.repeat(least, size)
                    rest = np.where(is_least, np.uint64(2 ** 64 - 1), h)
                    second = np.minimum.reduceat(rest, head)
                    where = np.arange(len(h))
                    first_at = np.minimum.reduceat(np.where(is_least, where, len(h)), head)
                    second_at = np.minimum.reduceat(np.where(rest == np.repeat(second, size), where, len(h)), head)
                    a, b = np.where(first_at <= second_at, (least, second), (second, least))
                    out_sketch.append(mix(a * np.uint64(3) + mix(b + np.uint64(i))))
                    out_mark.append(mine[row[head]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_sketch).view(np.int64)),
                                              pa.array(np.concatenate(out_mark))], ["sketch", "text_hash"])


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of (text_hash, text), numbered by occurrence, with the row of each and the hashes of the rows' texts."""
    for batch in batches:
        marks = batch.column(0).to_numpy()
        for words in text_chunks(batch.column(1)):
            if len(words.hashes):
                row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                yield _numbered(words.hashes, row), row, marks[words.rows]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_hash, text) to blocks of counters: how many of this task's words fall on each, 255 at most."""
    counts = np.zeros(1 << COUNTER_BITS, np.uint8)
    for words, _, _ in _text_words(batches):
        at, n = np.unique(words >> np.uint64(64 - COUNTER_BITS), return_counts=True)
        counts[at] = np.minimum(counts[at] + n, 255)
    for i, block in enumerate(counts.reshape(-1, BLOCK)):
        if block.any():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([zlib.compress(block.tobytes(), 1)])], ["block", "counts"])


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of all tasks; a level is the logarithm of a count, so 0 stands for a single text."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total.setdefault(i, np.zeros(BLOCK, np.uint32))
            total[i] += np.frombuffer(zlib.decompress(counts), np.uint8)
    for i, counts in total.items():
        level = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([level.tobytes()])], ["block", "levels"])


def _most_edits(n, min_similarity: float):
    """How many word edits may lie between two similar texts of which the longer one has ``n`` words."""
    return np.floor((1 - min_similarity) * n + 1e-9).astype(np.int64)


def _rarest_words(levels, min_similarity: float):
    """(text_hash, text) to (text_hash, need, words).

    If two texts are similar, all but some words of the longer one, at most as
    many as there may be edits, are in both.  So with the words of each in one
    order, the first ``SHARED`` common ones are among the first edits + ``SHARED``
    words of either text.  The order starts with the rarest; those that
    stand in a single text are left out.  ``need`` is less than ``SHARED`` for texts too short for it.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(levels.value, np.uint8)
        for words, row, marks in _text_words(batches):
            level = table[words >> np.uint64(64 - COUNTER_BITS)]
            order = np.lexsort((words, level, row))
            n = np.bincount(row, minlength=len(marks))
            edits = _most_edits(n, min_similarity)
            rank = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            chosen = order[(rank < np.repeat(edits + SHARED, n)) & (level[order] > 0)]
            ends = np.cumsum(np.bincount(row[chosen], minlength=len(marks)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words[chosen].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(np.minimum(n - edits, SHARED)), lists],
                                             ["text_hash", "need", "words"])
    return rarest


def word_distance(a: list[str], b: list[str], most: int) -> int:
    """Edit distance of two word lists, or ``most + 1`` if it is larger.

    Only the band of ``most`` diagonals on either side is computed, one bit per
    cell: each step handles a whole column of the band with integer operations.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    if not b:
        return len(a)
    most_in_band = min(most, len(a))
    width = 2 * most_in_band + 2
    ones = (1 << width) - 1
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i + width  # shifted, so that a window may start before the first word
    up, down = ones << width - most_in_band - 1 & ones, 0
    top, side = 1 << width - 1, 1 << width - 2
    distance = most_in_band
    for i, word in enumerate(b):
        same = places.get(word, 0) >> most_in_band + 1 + i & ones
        diagonal = ((same & up) + up ^ up | same | down) & ones
        right_up = down | ~(diagonal | up) & ones
        right_down = diagonal & up
        if i < len(a) - most_in_band:
            distance += not diagonal & top
        else:
            distance += bool(right_up & side) - bool(right_down & side)
            side >>= 1
        up = right_down | ~(diagonal >> 1 | right_up) & ones
        down = diagonal >> 1 & right_up
    return min(distance, most + 1)


def _components(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b): the smallest node that links lead to.

    Labels move along links and then jump to their own label, so the number of
    rounds grows with the logarithm of the longest chain.
    """
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("group")).checkpoint()
    while True:
        near = (both.join(state, both.b == state.node).groupBy("a").agg(F.min("group").alias("near"))
                .join(state, F.col("a") == F.col("node")).select("node", "group", F.least("group", "near").alias("next")))
        jump = state.select(F.col("node").alias("next"), F.col("group").alias("far"))
        moved = near.join(jump, "next").select("node", F.col("group").alias("before"), F.least("next", "far").alias("group")).checkpoint()
        state = moved.select("node", "group")
        if moved.where("before != group").isEmpty():
            return state


def _buckets(sketches: DataFrame) -> DataFrame:
    """Sketches that several texts agree on, with the texts of smallest and largest hash and the number of texts."""
    return (sketches.groupBy("sketch").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"),
                                           F.count("*").alias("n")).where("low != high"))


def _with_ends(sketches: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of every text and the ends of its buckets."""
    return (sketches.join(buckets, "sketch").select(F.col("text_hash").alias("a"), F.explode(F.array("low", "high")).alias("b"))
            .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def _holding(named: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (text_hash, text) of ``named`` that are among ``wanted`` (text_hash, doc_id), and perhaps a few others.

    They are picked where they are read, so that no other text is shuffled.
    """
    return marks.pick(named, wanted.select("text_hash", "doc_id")).select("text_hash", "text")


def _further_pairs(named: DataFrame, first: DataFrame, sketches: DataFrame, buckets: DataFrame, groups: DataFrame,
                   min_similarity: float) -> DataFrame:
    """All pairs (a, b) of texts that may be similar and share a bucket, but are in different ``groups`` (text_hash, group).

    Buckets of up to three texts are left out: with their ends, all of their pairs were compared.
    """
    large = (sketches.join(buckets.where("n > 3").select("sketch"), "sketch").join(groups, "text_hash", "left")
             .select("sketch", "text_hash", F.coalesce("group", "text_hash").alias("group")))
    mixed = large.groupBy("sketch").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("sketch")
    members = (large.join(mixed, "sketch", "left_semi").groupBy("text_hash", "group").agg(F.collect_set("sketch").alias("sketches"))
               .checkpoint())
    texts = members.join(first, "text_hash").select("text_hash", F.col("first_id").alias("doc_id"))
    chosen = _holding(named, texts)
    blocks = (chosen.mapInArrow(_count_words, "block int, counts binary").repartition("block")
              .mapInArrow(_levels, "block int, levels binary"))
    levels = bytearray(1 << COUNTER_BITS)
    for r in blocks.toLocalIterator():
        levels[r["block"] * BLOCK:(r["block"] + 1) * BLOCK] = r["levels"]
    known = named.sparkSession.sparkContext.broadcast(bytes(levels))
    rarest = (chosen.mapInArrow(_rarest_words(known, min_similarity), "text_hash long, need long, words array<long>")
              .dropDuplicates(["text_hash"]))

    # Texts meet by their words alone: similar ones share many buckets, and would meet again in each of them.
    words = members.join(rarest, "text_hash").select("group", "text_hash", "need", F.explode("words").alias("word"))
    several = words.groupBy("word").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("word")
    met = words.join(several, "word", "left_semi").checkpoint()
    # Groups meet before their texts do: a large group is not joined with itself.
    present = met.select("word", "group").distinct()
    across = present.withColumnRenamed("group", "g").join(present.withColumnRenamed("group", "h"), "word").where("g < h")
    side = lambda group, text, need: met.select("word", F.col("group").alias(group), F.col("text_hash").alias(text), F.col("need").alias(need))
    close = (across.join(side("g", "a", "need_a"), ["word", "g"]).join(side("h", "b", "need_b"), ["word", "h"])
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .agg(F.count("*").alias("n"), F.min(F.least("need_a", "need_b")).alias("need")).where("n >= need"))
    buckets_of = lambda text: members.select(F.col("text_hash").alias(text), F.col("sketches").alias(f"of_{text}"))
    return close.join(buckets_of("a"), "a").join(buckets_of("b"), "b").where(F.arrays_overlap("of_a", "of_b")).select("a", "b")


def near_copies(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The group of near-copies that each row of ``docs`` belongs to.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one row
    per input row: doc_id, group_id (the smallest doc_id of the group), and the hashes
    text_hash and group_text of the row's text and of that document's.  Equal texts share a group.  Different texts are linked if they agree on one sketch
    with the group's ends (the texts of smallest and largest hash) and their edit
    distance in words is at most 1 - ``min_similarity`` of the longer one; links
    chain.  Where that leaves texts of one sketch in several groups, all pairs
    across these groups are compared, but for those with too few words in common.  A text under five words is compared as a whole.  Null texts, texts
    without words and rows without a doc_id form no groups: group_id is doc_id.
    """
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            x, y = a.split(), b.split()
            most = int(_most_edits(max(len(x), len(y)), min_similarity))
            longer, other = (x, y) if len(x) >= len(y) else (y, x)
            # Counting words is far quicker than aligning them, and rules out most pairs.
            out.append(len(longer) - len(other) <= most and (Counter(longer) - Counter(other)).total() <= most
                       and word_distance(x, y, most) <= most)
        return pd.Series(out, dtype=bool)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = rows.withColumn("whole", F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    named = rows.where("whole")
    first = named.groupBy("text_hash").agg(F.min("doc_id").alias("first_id")).checkpoint()

    sketches = named.select("text_hash", "text").mapInArrow(_sketch, "sketch long, text_hash long").distinct().checkpoint()
    buckets = _buckets(sketches)

    def linked(pairs: DataFrame, spread: bool = False) -> DataFrame:
        """The similar ones of ``pairs``; ``spread`` deals them out evenly, as a few short texts can be in very many."""
        wanted = pairs.select("a").union(pairs.select("b")).distinct().join(first, F.col("a") == F.col("text_hash"))
        texts = _holding(named, wanted.select("text_hash", F.col("first_id").alias("doc_id"))).dropDuplicates(["text_hash"])
        both = (pairs.join(texts.select(F.col("text_hash").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("text_hash").alias("b"), F.col("text").alias("right")), "b"))
        if spread:
            both = both.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return (both.where(similar("left", "right")).select("a", "b"))

    pairs = _with_ends(sketches, buckets).distinct().checkpoint()
    links = linked(pairs).checkpoint()
    groups = _components(links).select(F.col("node").alias("text_hash"), "group")
    further = _further_pairs(named, first, sketches, buckets, groups, min_similarity).join(pairs, ["a", "b"], "left_anti").checkpoint()
    if not further.isEmpty():
        groups = _components(links.union(linked(further, spread=True))).select(F.col("node").alias("text_hash"), "group")
    grouped = first.join(groups, "text_hash", "left").withColumn("group", F.coalesce("group", "text_hash"))
    smallest = grouped.groupBy("group").agg(F.min(F.struct("first_id", "text_hash")).alias("least"))
    ids = grouped.join(smallest, "group").select("text_hash", "least", F.lit(True).alias("whole"))
    return (rows.select("doc_id", "text_hash", "whole").join(ids, ["text_hash", "whole"], "left")
            .select("doc_id", F.coalesce("least.first_id", "doc_id").alias("group_id"), "text_hash",
                    F.coalesce("least.text_hash", "text_hash").alias("group_text")))


def keep_one_of_each(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one of smallest doc_id.

    All columns pass through.  Rows that repeat another one's doc_id and text go too,
    unless they are in no group at all (see ``near_copies``).
    """
    groups = near_copies(docs, min_similarity).checkpoint()
    key = ["doc_id", "text_hash"]
    others = groups.where("doc_id != group_id or text_hash != group_text").select(*key).distinct()
    repeated = groups.where("doc_id is not null").groupBy(*key).count().where("count > 1").select(*key)
    marked = docs.withColumn("_hash", F.xxhash64(F.col("text").cast("string")))
    kept = marked.join(others.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_other")),
                       (F.col("doc_id") == F.col("_id")) & (F.col("_hash") == F.col("_other")), "left_anti")
    twice = repeated.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_other"))
    is_twice = (F.col("doc_id") == F.col("_id")) & (F.col("_hash") == F.col("_other"))
    once = kept.join(twice, is_twice, "left_anti")
    return once.union(kept.join(twice, is_twice, "left_semi").dropDuplicates(["doc_id", "_hash"])).drop("_hash")

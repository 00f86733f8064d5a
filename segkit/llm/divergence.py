"""How the sources of each language differ in their words.

The words that at least a few documents of a language use are found by iceberg
prefix refinement.  The first pass counts the documents of every short prefix;
each further pass extends only the prefixes that enough documents hold, and the
last one counts whole words.  A prefix occurs in at least as many documents as
any word that starts with it, so no word is lost.  The long tail of rare words
leaves the tasks as few short prefixes instead of one row a word.

Which prefixes live on is kept in a bitmap of a fixed size, however large the
corpus.  Prefixes that share a bit with a living one pass as well; the next
count, which is exact, drops them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segkit.llm.terms import term_table, terms_of, text_slices

BITS = 27  # the bitmap has 2**27 bits, or 16 MB
_BUCKET = 15  # Spark builds bitmaps in buckets of 2**15 bits


def _alive(terms: pa.Array, length: int, bitmap: bytes) -> np.ndarray:
    """Whether the bitmap holds the first ``length`` bytes of each term."""
    prefixes = pc.binary_slice(terms.cast(pa.large_binary()), 0, length).dictionary_encode()
    at = np.fromiter((xxhash.xxh64_intdigest(p, 42) & ((1 << BITS) - 1) for p in prefixes.dictionary.to_pylist()),
                     np.int64, len(prefixes.dictionary))
    bits = np.frombuffer(bitmap, np.uint8)
    return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)[prefixes.indices.to_numpy()]


def _counter(length: int | None, shorter: int, bitmap):
    """Count documents and occurrences of prefixes (whole terms without a ``length``) in each group."""
    table = term_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            terms, rows = terms_of(part.column(1), table)
            if not len(terms):
                continue
            names = terms.dictionary.cast(pa.large_binary())
            wanted = np.ones(len(names), bool) if bitmap is None else _alive(names, shorter, bitmap.value)
            code = np.arange(len(names))
            if length is not None:
                prefixes = pc.binary_slice(names, 0, length).dictionary_encode()
                names, code = prefixes.dictionary, prefixes.indices.to_numpy()
            code = np.where(wanted, code, -1)[terms.indices.to_numpy()]
            held = code >= 0
            in_text, times = np.unique(rows[held] * np.int64(len(names)) + code[held], return_counts=True)
            groups = part.column(0).dictionary_encode()
            group = groups.indices.to_numpy().astype(np.int64)[in_text // len(names)]
            found, which = np.unique(group * len(names) + in_text % len(names), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [groups.dictionary.take(pa.array(found // len(names))), names.take(pa.array(found % len(names))).cast(pa.binary()),
                 pa.array(np.bincount(which, minlength=len(found)).astype(np.int64)),
                 pa.array(np.bincount(which, weights=times, minlength=len(found)).astype(np.int64))],
                ["group", "term", "docs", "n"])
    return count


def _count(texts: DataFrame, group: Column, length: int | None, shorter: int, bitmap) -> DataFrame:
    return texts.select(group.alias("group"), "text").mapInArrow(
        _counter(length, shorter, bitmap), "group long, term binary, docs long, n long")


def _bitmap(prefixes: DataFrame):
    """A bit for each prefix, merged by Spark bucket by bucket; 16 MB at most reach the driver."""
    at = F.xxhash64("term").bitwiseAND(F.lit((1 << BITS) - 1))
    parts = (prefixes.select(F.shiftright(at, _BUCKET).cast("int").alias("bucket"),
                             at.bitwiseAND(F.lit((1 << _BUCKET) - 1)).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = bytearray(1 << (BITS - 3))
    for r in parts.toLocalIterator():
        start = r["bucket"] << (_BUCKET - 3)
        out[start:start + len(r["bits"])] = r["bits"]
    return prefixes.sparkSession.sparkContext.broadcast(bytes(out))


def frequent_terms(docs: DataFrame, least: int = 3, levels: Sequence[int] = (6, 12)) -> DataFrame:
    """The terms that at least ``least`` documents of a language hold, with their occurrences in each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; a null counts as ''.  Gives one
    row per language and term: lang, term (bytes), n (all occurrences) and
    by_source, an array with the occurrences n of each source that has the term.
    ``levels`` are the prefix lengths in bytes, each counted by a pass over the
    texts before whole terms are.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    bitmap, shorter = None, 0
    for length in levels:
        found = _count(texts, F.xxhash64("lang"), length, shorter, bitmap).groupBy("group", "term").agg(F.sum("docs").alias("docs"))
        bitmap, shorter = _bitmap(found.where(F.col("docs") >= least)), length
    groups = texts.select("lang", "source").distinct().withColumn("group", F.xxhash64("lang", "source"))
    # Tasks have counted before; one shuffle by term serves both groupings below.
    counts = _count(texts, F.xxhash64("lang", "source"), None, shorter, bitmap).repartition("term")
    return (counts.groupBy("group", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")).join(groups, "group")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                         F.collect_list(F.struct("source", "n")).alias("by_source"))
            .where(F.col("docs") >= least).drop("docs"))


def _share(n, total):
    """1 + floor(10**9 * (n + 1) / total) by long division, exact for totals up to 9 * 10**15."""
    left, out = n + 1, 0
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // total
        left = left % total
    return out + 1


def _share_column(n: Column, total: Column) -> Column:
    return F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def _pair_sums(totals: dict[str, tuple[list[str], np.ndarray]], rows: int = 2048):
    """Add up, over terms, how far each source's share lies from each other source's."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                sources, total = totals[lang]
                mine = batch.column(1).filter(pa.array(langs.indices.to_numpy() == i))
                out = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                for start in range(0, len(mine), rows):
                    part = mine.slice(start, rows)
                    cells = part.flatten()
                    n = np.zeros((len(part), len(sources)), np.int64)
                    at = pc.index_in(cells.field(0), value_set=pa.array(sources, cells.field(0).type)).to_numpy()
                    n[pc.list_parent_indices(part).to_numpy(), at] = cells.field(1).to_numpy()
                    p = _share(n, total)
                    for other in range(len(sources)):
                        q = p[:, other:other + 1]
                        out[:, other] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, out in sums.items():
            names = pa.array(totals[lang][0], pa.string())
            a, b = np.divmod(np.arange(out.size), len(names))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * out.size, pa.string()), names.take(pa.array(a)),
                                              names.take(pa.array(b)), pa.array(out.ravel())], ["lang", "source", "item", "value"])
    return add


def compare_sources(docs: DataFrame, path: str, least: int = 3, top: int = 200, levels: Sequence[int] = (6, 12)) -> DataFrame:
    """How far each source's words are from every other source of its language, and which words set it apart.

    Shares are counted in billionths, with one added to each count so that none is
    0; the distance of share p from q is floor((p - q)**2 / q).  Part ``pair``
    holds, for every other source of the language, the distances from it added up
    over all frequent terms.  Part ``term`` holds the ``top`` terms that the source
    uses more than its language does, with their distance from the language's
    share.  Returns lang, source, part, item, value and rank, the largest value
    first and equal ones by item.

    Nulls in text, lang and source count as ''.  A source without terms is
    compared all the same; without any frequent term all distances are 0.  Every
    row counts as a document, repeated ones too.  One number per source reaches
    the driver; the result itself has a row for each pair of them.
    """
    spark = docs.sparkSession
    frequent_terms(docs, least, levels).write.parquet(path)
    terms = spark.read.parquet(path)
    used = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    names = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = (names.join(sums, ["lang", "source"], "left").join(of_lang, "lang", "left").orderBy("lang", "source")).collect()
    groups = spark.createDataFrame(
        [(r["lang"], r["source"], (r["total"] or 0) + (r["terms"] or 0), (r["lang_total"] or 0) + (r["terms"] or 0)) for r in known],
        "lang string, source string, total long, lang_total long")
    totals: dict[str, tuple[list[str], np.ndarray]] = {}
    for lang in {r["lang"] for r in known}:
        mine = [r for r in known if r["lang"] == lang]
        totals[lang] = [r["source"] for r in mine], np.array([(r["total"] or 0) + (r["terms"] or 0) for r in mine], np.int64)

    distances = (terms.select("lang", "by_source").mapInArrow(_pair_sums(totals), "lang string, source string, item string, value long")
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where(F.col("source") != F.col("item")).join(distances, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").cast("string").alias("item"), _share_column(F.col("n"), F.col("total")).alias("p"),
        _share_column(F.col("lang_n"), F.col("lang_total")).alias("q"))
    marked = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item",
                                          F.expr("(p - q) * (p - q) div q").alias("value"))

    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", best).unionByName(marked.withColumn("rank", best).where(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))

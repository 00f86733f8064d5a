"""Ranked lexical search by posting lists cut into blocks of similar documents.

Each task puts similar documents into clusters, which cut every term's posting
list into blocks.  A cluster's summary holds, for every term, the largest score
that one of its documents gets for it.  The summary's score for an item is
therefore at least that of any document in the block, and a block is skipped
only if that bound is below the score that a document needs to be among the
item's best.  Lists are skipped whole if their terms alone can't reach it.

Only terms of the items are indexed, as no other term adds to a score.  All
documents take part, and the result equals that of scoring them all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from segkit.llm.terms import term_table, terms_of, text_slices

BLOCK = 32  # documents of a cluster
SAMPLE = 2048  # documents searched first, to know which scores are too low from the start
ITEM_BYTES = 1 << 22  # items are searched in groups of about this much text, the most that is sent to the tasks


class Items(NamedTuple):
    """Items with their terms as (term number, occurrences), and the score that each needs so far."""

    ids: list
    terms: list[tuple[np.ndarray, np.ndarray]]
    needed: np.ndarray


class Vectors(NamedTuple):
    """Documents as sparse vectors: ``first[i]:first[i + 1]`` are the terms of document i and their scores."""

    ids: np.ndarray
    first: np.ndarray
    term: np.ndarray
    score: np.ndarray


def _term_counter(vocabulary: pa.Array):
    table = term_table(digits=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            terms, rows = terms_of(part.column(1), table)
            code = pc.fill_null(pc.index_in(terms.dictionary, value_set=vocabulary), -1).to_numpy()[terms.indices.to_numpy()]
            known = code >= 0
            found, times = np.unique(rows[known] * np.int64(len(vocabulary)) + code[known], return_counts=True)
            first = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.bincount(rows, minlength=part.num_rows).astype(np.int64)),
                 pa.ListArray.from_arrays(first, pa.array((found % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(first, pa.array(times.astype(np.int64)))], ["doc_id", "n", "terms", "times"])
    return count


def _vectors(batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> Vectors:
    terms, times = batch.column(2), batch.column(3).flatten().to_numpy()
    size = pc.list_value_length(terms).to_numpy()
    damping = 75 + 25 * batch.column(1).to_numpy() * documents // length
    term = terms.flatten().to_numpy()
    score = weights[term] * (10 ** 9 * times // (1000 * times + 12 * np.repeat(damping, size)))
    return Vectors(batch.column(0).to_numpy(), np.concatenate([[0], np.cumsum(size)]), term, score)


def _entries(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries of the given rows, one row after the other, and where each row starts among them."""
    size = first[rows + 1] - first[rows]
    start = np.concatenate([[0], np.cumsum(size)])
    return np.arange(start[-1]) + np.repeat(first[rows] - start[:-1], size), start


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[start[1:]] - total[start[:-1]]


def _clusters(docs: Vectors) -> np.ndarray:
    """The cluster of each document: runs of ``BLOCK`` documents, ordered by the most similar of some evenly spaced ones."""
    n, width = len(docs.ids), 64
    row = np.repeat(np.arange(n), np.diff(docs.first))
    sign = 1.0 - 2.0 * ((docs.term >> 6) & 1)
    flat = np.bincount(row * width + docs.term % width, weights=docs.score * sign, minlength=n * width).reshape(n, width)
    flat /= np.linalg.norm(flat, axis=1, keepdims=True) + 1e-9
    centre = flat[::max(1, math.isqrt(n))]
    cluster = np.empty(n, np.int64)
    cluster[np.argsort((flat @ centre.T).argmax(axis=1), kind="stable")] = np.arange(n) // BLOCK
    return cluster


class Index(NamedTuple):
    """Posting lists, and the clusters of similar documents that cut each of them into blocks.

    ``docs[of_term[t]:of_term[t + 1]]`` are the documents of term t.  The summary of
    cluster c is ``term`` and ``most`` from ``first[c]`` to ``first[c + 1]``; it is
    shared by the blocks that the cluster makes of different lists.
    """

    of_term: np.ndarray
    docs: np.ndarray
    cluster: np.ndarray
    first: np.ndarray
    term: np.ndarray
    most: np.ndarray


def build_index(docs: Vectors, terms: int) -> Index:
    """Posting lists of term numbers below ``terms``, clusters and their summaries."""
    row = np.repeat(np.arange(len(docs.ids)), np.diff(docs.first))
    by_term = np.argsort(docs.term, kind="stable")
    cluster = _clusters(docs)
    key = cluster[row] * terms + docs.term
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return Index(np.searchsorted(docs.term[by_term], np.arange(terms + 1)), row[by_term], cluster,
                 np.searchsorted(key[new], np.arange(cluster.max() + 2) * terms), key[new] % terms,
                 np.maximum.reduceat(docs.score[order], new))


def _essential(terms: np.ndarray, most: np.ndarray, needed: int) -> np.ndarray:
    """The terms of which a document must hold at least one to reach the needed score."""
    order = np.argsort(most, kind="stable")
    return terms[order[np.cumsum(most[order]) >= needed]]


def _searcher(items: Items, weights: np.ndarray, documents: int, length: int, k: int):
    """Each task's ``k`` best documents of every item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = items.needed.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        item = np.zeros(len(weights), np.int64)  # occurrences of each term in the item at hand
        for batch in batches:
            docs = _vectors(batch, weights, documents, length)
            if not len(docs.term):
                continue
            index = build_index(docs, len(weights))
            most = np.zeros(len(weights), np.int64)
            np.maximum.at(most, index.term, index.most)
            for i, (terms, times) in enumerate(items.terms):
                item[terms] = times
                possible = _sums(item[index.term] * index.most, index.first) >= needed[i]  # of each cluster
                at, _ = _entries(index.of_term, _essential(terms, times * most[terms], needed[i]))
                listed = np.zeros(len(docs.ids), bool)
                listed[index.docs[at]] = True
                rows = np.flatnonzero(listed & possible[index.cluster])
                at, start = _entries(docs.first, rows)
                score = _sums(item[docs.term[at]] * docs.score[at], start)
                item[terms] = 0
                good = score >= needed[i]
                ids, scores = np.append(best[i][0], docs.ids[rows[good]]), np.append(best[i][1], score[good])
                top = np.lexsort((ids, -scores))[:k]
                best[i] = ids[top], scores[top]
                if len(top) == k:
                    needed[i] = max(needed[i], scores[top[-1]])
        sizes = [len(b[0]) for b in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes).astype(np.int32)),
             pa.array(np.concatenate([*[b[0] for b in best], np.zeros(0, np.int64)])),
             pa.array(np.concatenate([*[b[1] for b in best], np.zeros(0, np.int64)]))], ["item", "doc_id", "score"])
    return search


def _search(docs: DataFrame, rows: list[Row], k: int, path: str) -> DataFrame:
    """The best documents of one group of items."""
    spark = docs.sparkSession
    terms, owner = terms_of(pa.array([r["text"] for r in rows], pa.string()), term_table(digits=True))
    counts = [Counter() for _ in rows]
    for i, t in zip(owner.tolist(), terms.indices.to_pylist()):
        counts[i][t] += 1

    docs.mapInArrow(_term_counter(terms.dictionary), "doc_id long, n long, terms array<int>, times array<long>").write.parquet(path)
    vectors = spark.read.parquet(path).where("n > 0")
    size = vectors.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("length")).first()
    held = np.zeros(len(terms.dictionary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)

    bags = [(np.array(list(c), np.int64), np.array(list(c.values()), np.int64)) for c in counts]
    items = Items([r["item_id"] for r in rows], bags, np.ones(len(rows), np.int64))
    schema, known = "item int, doc_id long, score long", (weights, size["documents"], size["length"], k)
    for r in (vectors.limit(SAMPLE).mapInArrow(_searcher(items, *known), schema)
              .groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") >= k).collect()):
        items.needed[r["item"]] = r["least"]

    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame(list(enumerate(items.ids)), "item int, item_id long")
    return (vectors.mapInArrow(_searcher(items, *known), schema).withColumn("rank", best).where(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, path: str, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are not read.  Terms that few documents hold weigh more, further
    occurrences of a term in a document add less and less, and long documents
    need more of them.  All scores are whole numbers, so they don't depend on the
    order of adding.  Equal scores are ranked by doc_id.

    Only scores above 0 count.  Null and empty texts match nothing.  Documents
    without a doc_id are left out altogether.  Equal rows of ``items`` are searched once; rows
    that share only the item_id are ranked apart.  The documents' vectors are
    written under ``path``.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if rows:
            out = out.unionAll(_search(texts, rows, k, f"{path}/{group}"))
    return out

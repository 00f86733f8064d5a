"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (signs and Hadamard transforms, three times) turns a unit
vector; the signed axis nearest to it is its bucket.  Several tables use
different rotations.  A query looks into the buckets of its nearest axes in every
table, and what it finds there is ranked by exact inner products.

The measure is the inner product, and vectors may differ in length.  Rows are
sorted into bands of similar length, each with buckets of its own, and a query
looks into every band.  Long vectors can be among the best at wider angles, so
the fewer rows a band has, the more of its buckets a query visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from segkit.llm.words import mix

TABLES = 16
PROBES = 10
#: Ratio of the lengths at which one band ends and the next begins.
BAND = 1.1
#: Rows, and queries, of one bucket that one group of a task's work holds; larger buckets are dealt to several.
BUCKET_ROWS = 1 << 15
_MATCHES = "query_id long, ids array<long>, scores array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform, scaled to keep lengths."""
    rng, n = np.random.default_rng([7, table]), x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], n)
        step = 1
        while step < n:
            x = x.reshape(len(x), -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(-1, n)
            step *= 2
        x = x / np.sqrt(n)
    return x


def _axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The nearest signed axes of each row, nearest first."""
    turned = _rotate(x, table)
    signed = np.concatenate([turned, -turned], 1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes] if probes > 1 else signed.argmax(1)[:, None]


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, and the band of lengths that each was in."""
    largest = np.abs(x).max(1, keepdims=True)
    x = x / largest
    norm = np.sqrt((x ** 2).sum(1, keepdims=True))
    return x / norm, np.rint((np.log(largest) + np.log(norm))[:, 0] / np.log(BAND)).astype(np.int64) + 4096


class _Buckets(NamedTuple):
    """Buckets that hold rows, in order, the shares of their rows and of their queries, and the rows in each band of each width."""

    ids: np.ndarray
    shares: np.ndarray
    asks: np.ndarray
    bands: dict[int, dict[int, int]]


def _hasher(tables: int, probes: int = 0, known: _Buckets | None = None):
    """(id, vector) to (bucket, share, id, vector): rows of the index without probes, queries with some."""
    def buckets(padded: np.ndarray, band: np.ndarray, width: int, table: int) -> np.ndarray:
        base = (width * tables + table) << 32
        if not probes:
            return base + (band[:, None] << 19) + _axes(padded, table, 1)
        axes, sizes = _axes(padded, table, 2 * padded.shape[1]), known.bands.get(width, {})
        most = max(sizes.values(), default=0)
        reach = {b: int(np.ceil(probes * np.sqrt(most / n))) for b, n in sizes.items()}
        return np.concatenate([np.zeros((len(axes), 0), np.int64)] + [base + (b << 19) + axes[:, :r] for b, r in reach.items()], 1)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, widths = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                x, band = _unit(_matrix(batch.column(1).take(pa.array(at))))
                padded = np.zeros((len(x), 1 << int(width).bit_length()))
                padded[:, :width] = x
                for table in range(tables):
                    bucket = buckets(padded, band, int(width), table)
                    row, bucket = np.repeat(at, bucket.shape[1]), bucket.ravel()
                    share = np.zeros(len(row), np.int64)
                    if known:
                        place = np.minimum(np.searchsorted(known.ids, bucket), len(known.ids) - 1)
                        held = known.ids[place] == bucket
                        row, bucket, shares, asks = row[held], bucket[held], known.shares[place[held]], known.asks[place[held]]
                        mine, others = (asks, shares) if probes else (shares, asks)
                        own = (mix(ids[row].astype(np.uint64)) % mine.astype(np.uint64)).astype(np.int64)
                        # each share of the rows meets each share of the queries
                        row, bucket, own, asks = (np.repeat(v, others) for v in (row, bucket, own, asks))
                        other = np.arange(len(row)) - np.repeat(np.cumsum(others) - others, others)
                        share = other * asks + own if probes else own * asks + other
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(share.astype(np.int32)), pa.array(ids[row]),
                         batch.column(1).take(pa.array(row))], ["bucket", "share", "id", "vector"])
    return hash_rows


def _best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's k best among the given rows, without itself; ties go to the smaller id."""
    rough = queries @ x.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    floor = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
    out_ids, out_scores = [], []
    for q, row, least in zip(queries, rough, floor):
        close = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf \
            else np.flatnonzero(row > -np.inf)
        exact = (x[close] * q).sum(1)  # the same rounding wherever a vector is compared
        order = np.lexsort((ids[close], -exact))[:k]
        out_ids.append(ids[close][order])
        out_scores.append(exact[order])
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(out_ids, pa.list_(pa.int64())),
                                       pa.array(out_scores, pa.list_(pa.float64()))], ["query_id", "ids", "scores"])


def _matcher(k: int):
    """Rows sorted by bucket and share, queries first: hold the queries, let the others pass by."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, queries = None, []
        for batch in batches:
            bucket, share, is_row, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            edge = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(share) != 0) | (is_row[1:] != is_row[:-1])) + 1
            for a, b in zip(np.append(0, edge), np.append(edge, len(ids))):
                if (bucket[a], share[a]) != at:
                    at, queries = (bucket[a], share[a]), []
                if is_row[a] and not queries:
                    continue
                x = _matrix(batch.column(4).slice(a, b - a))
                if not is_row[a]:
                    queries.append((x, ids[a:b]))
                    continue
                for q, query_ids in queries:
                    for i in range(0, len(q), 1024):
                        yield _best(q[i:i + 1024], query_ids[i:i + 1024], x, ids[a:b], k)
    return match


def _ranked(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Match (bucket, share, id, vector) rows with queries of the same shape; the k best of each query."""
    both = rows.withColumn("is_row", F.lit(True)).unionByName(queries.withColumn("is_row", F.lit(False)))
    found = (both.select("bucket", "share", "is_row", "id", "vector").repartition("bucket", "share")
             .sortWithinPartitions("bucket", "share", "is_row").mapInArrow(_matcher(k), _MATCHES)
             .select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("m"))
             .groupBy("query_id", F.col("m.ids").alias("vec_id")).agg(F.max("m.scores").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` rows with the largest inner product found for every query.

    ``vectors`` needs vec_id and embedding (an array of numbers); rows for which
    ``is_query`` holds are also queries.  Returns query_id, rank (from 1), vec_id
    and score, nearest first, ties to the smaller vec_id.  A query never finds its
    own id.  Rows without an id and vectors that are not ``usable`` take no part;
    vectors of different widths do not meet.  Rows that repeat an id count once.
    Queries whose buckets hold fewer than ``k`` others are searched again against
    all rows, in shares, so that they miss none.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    index, queries = rows.select("id", "vector"), rows.where("asks").select("id", "vector").dropDuplicates(["id"])
    shape = "bucket long, share int, id long, vector array<double>"
    counts = sorted(index.mapInArrow(_hasher(tables), shape).groupBy("bucket").count().collect())
    bands: dict[int, dict[int, int]] = {}
    for bucket, count in counts:
        if (bucket >> 32) % tables == 0:  # every table holds all rows
            sizes = bands.setdefault((bucket >> 32) // tables, {})
            sizes[bucket >> 19 & 8191] = sizes.get(bucket >> 19 & 8191, 0) + count
    n = sum(sum(sizes.values()) for sizes in bands.values())
    ids, sizes = np.array(counts, np.int64).reshape(-1, 2).T
    known = _Buckets(ids, np.ones_like(ids), np.ones_like(ids), bands)
    asked = queries.mapInArrow(_hasher(tables, probes, known), shape).groupBy("bucket").count()
    asks = {r["bucket"]: -(-r["count"] // BUCKET_ROWS) for r in asked.where(F.col("count") > BUCKET_ROWS).collect()}
    known = _Buckets(ids, -(-sizes // BUCKET_ROWS), np.array([asks.get(b, 1) for b in ids.tolist()], np.int64), bands)
    found = _ranked(index.mapInArrow(_hasher(tables, 0, known), shape),
                    queries.mapInArrow(_hasher(tables, probes, known), shape), k).checkpoint()

    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti").checkpoint()
    if not short.isEmpty():
        shares, asks = 1 + n // BUCKET_ROWS, 1 + short.count() // BUCKET_ROWS
        part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
        each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("other")
        width = F.size("vector").cast("long").alias("bucket")
        every = short.select(width, each(shares), "id", "vector").withColumn("share", F.col("other") * asks + part(asks))
        dealt = index.select(width, each(asks), "id", "vector").withColumn("share", part(shares) * asks + F.col("other"))
        again = _ranked(*(side.withColumn("share", F.col("share").cast("int")).drop("other") for side in (dealt, every)), k)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")

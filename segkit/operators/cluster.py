"""K-Means clustering on ``array<double>`` feature columns.

Centroid models are small (k x d numbers), so they live on the driver and
reach the executors as literals inside generated code: assigning a row to its
nearest centroid is one ``least`` over ``(distance, id)`` structs, with no join
and no broadcast of data that grows with the table.

Training starts from MLlib's distributed K-Means (``k-means||``
initialisation, Lloyd iterations) and then continues plain assign-and-average
rounds until the centroids stop moving, so every returned centroid is the
mean of the rows nearest to it.  Each round is a single aggregate with partial
aggregation per task; only k rows reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segkit.functions.vectors import nearest

log = logging.getLogger(__name__)


@dataclass
class CentroidModel:
    """Cluster ids and centroids, optionally with the scaler fitted beside them."""

    ids: list[int]
    centers: list[list[float]]
    model_id: int | None = None
    scaler: object | None = None
    inertia: float | None = None
    rows: list[int] = field(default_factory=list)

    @property
    def dim(self) -> int:
        return len(self.centers[0]) if self.centers else 0

    def nearest(self, vec: Column) -> Column:
        """Struct ``(distance, cluster)`` of the nearest centroid of this model."""
        return nearest(vec, self.centers, self.ids)

    def checked(self, vec: Column) -> Column:
        """The vector itself, or an error when its length differs from the centroids'."""
        return F.when(F.size(vec) == F.lit(self.dim), vec).otherwise(
            F.raise_error(F.lit(f"vector length differs from the model's {self.dim} features")))

    def to_frame(self, spark: SparkSession, with_rows: bool = False) -> DataFrame:
        """Centroids as rows ``(cluster, centroid[, rows])``."""
        fields = [T.StructField("cluster", T.IntegerType(), False),
                  T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False)]
        data = [(int(i), [float(x) for x in c]) for i, c in zip(self.ids, self.centers)]
        if with_rows:
            fields.append(T.StructField("rows", T.LongType(), False))
            data = [d + (int(r),) for d, r in zip(data, self.rows)]
        return spark.createDataFrame(data, T.StructType(fields))


def load_centroids(centroids: DataFrame, model_id: int) -> CentroidModel:
    """One saved model's centroids (k rows reach the driver); unknown ids are an error."""
    rows = (centroids.where(F.col("model_id") == F.lit(model_id))
            .select("cluster", "centroid").distinct().collect())
    if not rows:
        raise ValueError(f"unknown model id {model_id}: no saved centroids")
    rows = sorted(rows, key=lambda r: r["cluster"])
    ids = [int(r["cluster"]) for r in rows]
    if len(set(ids)) != len(ids):
        raise ValueError(f"model {model_id} holds two different centroids under one cluster id")
    centers = [[float(x) for x in r["centroid"]] for r in rows]
    if len({len(c) for c in centers}) != 1:
        raise ValueError(f"model {model_id} has centroids of different lengths")
    return CentroidModel(ids, centers, model_id)


def assign(df: DataFrame, vec_col: str, model: CentroidModel, keep: Sequence[str] = (),
           prediction: str = "prediction", distance: str | None = "distance") -> DataFrame:
    """Add the nearest centroid id (and its squared distance) to every row."""
    best = model.nearest(model.checked(F.col(vec_col))).alias("_best")
    out = df.select(*keep, best)
    cols = [*keep, F.col("_best.cluster").alias(prediction)]
    if distance:
        cols.append(F.col("_best.distance").alias(distance))
    return out.select(*cols)


def cluster_summary(df: DataFrame, vec_col: str, model: CentroidModel, weight: str | None = None) -> DataFrame:
    """Per cluster of the model: rows, summed squared distance, farthest member and member means.

    A row stands for as many rows as its ``weight`` column says, if one is named.
    One aggregate with partial aggregation; clusters without rows are absent
    here and filled in by the callers that report them.
    """
    best = model.nearest(model.checked(F.col(vec_col)))
    w = F.col(weight) if weight else F.lit(1)
    assigned = df.select(best.alias("b"), F.col(vec_col).alias("v"), w.cast("long").alias("w"))
    aggs = [F.sum("w").alias("rows"), F.sum(F.col("b.distance") * F.col("w")).alias("inertia"),
            F.max("b.distance").alias("max_sq")]
    aggs += [(F.sum(F.col("v").getItem(i) * F.col("w")) / F.sum("w")).alias(f"m{i}") for i in range(model.dim)]
    return assigned.groupBy(F.col("b.cluster").alias("cluster")).agg(*aggs)


def _collect_summary(df: DataFrame, vec_col: str, model: CentroidModel, weight: str | None = None) -> dict[int, dict]:
    out = {}
    for r in cluster_summary(df, vec_col, model, weight).collect():
        out[int(r["cluster"])] = {
            "rows": int(r["rows"]), "inertia": float(r["inertia"]), "max_sq": float(r["max_sq"]),
            "mean": [float(r[f"m{i}"]) for i in range(model.dim)],
        }
    return out


def lloyd_rounds(df: DataFrame, vec_col: str, start: CentroidModel, rounds: int) -> CentroidModel:
    """Exactly ``rounds`` assign-and-average rounds from ``start``; an empty cluster stays put.

    The vectors are persisted (memory, spilling to disk) while the rounds
    rescan them.  The returned model carries the rows assigned in the last round.
    """
    model = CentroidModel(list(start.ids), [list(c) for c in start.centers], start.model_id)
    counts = {i: 0 for i in model.ids}
    vectors = df.select(vec_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rounds):
            summary = _collect_summary(vectors, vec_col, model)
            counts = {i: summary.get(i, {"rows": 0})["rows"] for i in model.ids}
            model = CentroidModel(model.ids, [summary[i]["mean"] if i in summary else c
                                              for i, c in zip(model.ids, model.centers)], model.model_id)
    finally:
        vectors.unpersist()
    model.rows = [counts[i] for i in model.ids]
    return model


def _shift(a: Sequence[Sequence[float]], b: Sequence[Sequence[float]]) -> float:
    return max(sum((x - y) ** 2 for x, y in zip(p, q)) ** 0.5 for p, q in zip(a, b))


def _checked_training_input(df: DataFrame, vec_col: str) -> int:
    bad = F.col(vec_col).isNull() | F.exists(vec_col, lambda x: x.isNull() | F.isnan(x))
    row = df.agg(F.sum("rows").alias("n"), F.sum(F.when(bad, F.col("rows"))).alias("bad")).first()
    if not row["n"]:
        raise ValueError("cannot train K-Means on an empty table")
    if row["bad"]:
        raise ValueError(f"cannot train K-Means: {row['bad']} rows have a null or NaN feature vector")
    return int(row["n"])


def train_kmeans(df: DataFrame, vec_col: str, k: int = 3, seed: int = 42, max_iter: int = 20,
                 tol: float = 1e-4, settled: float = 1e-4) -> CentroidModel:
    """Euclidean K-Means on an array column; returns settled centroids with their row counts.

    Rounds go on until every centroid lies within ``settled`` of the mean of its rows.

    Every round rescans the vectors, and food values repeat a lot.  So each distinct
    vector is kept once, with its number of rows as its weight, and persisted
    (memory, spilling to disk) for the duration of training.  Null or NaN vectors and an
    empty input are errors with a clear message.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    whole = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())
    # MLlib reads the persisted table itself; given a projection of it, it would keep a second copy
    vectors = (df.groupBy(F.col(vec_col).alias("v")).agg(F.count(F.lit(1)).alias("rows"))
               .select("v", "rows", F.when(whole, array_to_vector("v")).alias("features")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _checked_training_input(vectors, "v")
        fitted = (KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", weightCol="rows",
                         distanceMeasure="euclidean")
                  .fit(vectors))
        centers = [[float(x) for x in c] for c in fitted.clusterCenters()]
        model = CentroidModel(list(range(len(centers))), centers)
        summary: dict[int, dict] = {}
        while True:
            summary = _collect_summary(vectors, "v", model, "rows")
            moved = [summary[i]["mean"] if i in summary else c for i, c in zip(model.ids, model.centers)]
            if _shift(moved, model.centers) <= settled:
                break
            model = CentroidModel(model.ids, moved)
        kept = [i for i in model.ids if summary.get(i, {"rows": 0})["rows"] > 0]
        result = CentroidModel(list(range(len(kept))), [model.centers[model.ids.index(i)] for i in kept])
        result.rows = [summary[i]["rows"] for i in kept]
        result.inertia = float(sum(summary[i]["inertia"] for i in kept))
        log.info("K-Means k=%d: %d clusters, inertia %.2f, rows per cluster %s",
                 k, len(kept), result.inertia, result.rows)
        return result
    finally:
        vectors.unpersist()

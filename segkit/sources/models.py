"""Saving and loading cluster models.

A model is saved as one small Parquet folder holding its centroids and, when
it has one, the scaler fitted beside it, so raw rows can be scored later
without refitting.  Rows per cluster and inertia of the training are kept too.  The folder is written in a single Spark write: an
existing path is an error unless ``overwrite`` is asked for, in which case the
old model is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segkit.operators.cluster import CentroidModel
from segkit.operators.features import Scaler

MODEL_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("model_id", T.LongType(), True),
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("centroid", T.ArrayType(T.DoubleType(), False), True),
    T.StructField("feature", T.StringType(), True),
    T.StructField("position", T.IntegerType(), True),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("std", T.DoubleType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("inertia", T.DoubleType(), True),
])


def model_frame(spark: SparkSession, model: CentroidModel) -> DataFrame:
    sizes = model.rows or [None] * len(model.ids)
    rows = [("centroid", model.model_id, int(i), [float(x) for x in c], None, None, None, None, n, model.inertia)
            for i, c, n in zip(model.ids, model.centers, sizes)]
    scaler = model.scaler
    if scaler is not None:
        rows += [("scaler", model.model_id, None, None, f, p, float(m), float(s), None, None)
                 for p, (f, m, s) in enumerate(zip(scaler.features, scaler.means, scaler.stds))]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(spark: SparkSession, model: CentroidModel | None, path: str, overwrite: bool = False) -> None:
    """Write the model to ``path``; raises when there is no model or the path exists without ``overwrite``."""
    if model is None or not model.centers:
        raise ValueError("there is no trained model to save")
    writer = model_frame(spark, model).coalesce(1).write.mode("overwrite" if overwrite else "errorifexists")
    writer.parquet(path)


def load_model(spark: SparkSession, path: str) -> CentroidModel:
    """Read a model written by :func:`save_model`."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    cents = sorted((r for r in rows if r["kind"] == "centroid"), key=lambda r: r["cluster"])
    if not cents:
        raise ValueError(f"no model found at {path}")
    model = CentroidModel([int(r["cluster"]) for r in cents], [list(r["centroid"]) for r in cents],
                          cents[0]["model_id"], inertia=cents[0]["inertia"],
                          rows=[] if cents[0]["rows"] is None else [r["rows"] for r in cents])
    scal = sorted((r for r in rows if r["kind"] == "scaler"), key=lambda r: r["position"])
    if scal:
        model.scaler = Scaler(tuple(r["feature"] for r in scal), tuple(r["mean"] for r in scal),
                              tuple(r["std"] for r in scal))
    return model


def load_mllib_model(spark: SparkSession, path: str) -> CentroidModel:
    """Read a K-Means model that MLlib has saved; it has no scaler.  A folder with another kind of model is an error."""
    from pyspark.ml.clustering import KMeansModel
    from pyspark.ml.util import DefaultParamsReader

    kind = DefaultParamsReader.loadMetadata(path, spark)["class"]
    if not kind.endswith(".KMeansModel"):
        raise ValueError(f"{path} holds a {kind}, not a K-Means model")
    centers = [[float(x) for x in c] for c in KMeansModel.load(path).clusterCenters()]
    return CentroidModel(list(range(len(centers))), centers)


def model_centroids_frame(spark: SparkSession, model: CentroidModel) -> DataFrame:
    """Rows ``(model_id, cluster, centroid)`` of a model."""
    return model.to_frame(spark).select(F.lit(model.model_id).cast("bigint").alias("model_id"),
                                        "cluster", "centroid")

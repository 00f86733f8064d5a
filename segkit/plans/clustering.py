"""Clustering jobs: scoring with saved models, refinement, training and projection.

Saved models are a few centroid rows; they are read once, checked, and turned
into literals of the scoring expression.  Per-cluster reports come from one
aggregate over the scored rows; clusters that receive no rows are added from
the model itself, so every report lists every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segkit.operators import clean as C
from segkit.operators.cluster import (CentroidModel, assign, cluster_summary, load_centroids, lloyd_rounds,
                                      train_kmeans)
from segkit.operators.features import Scaler, fit_scaler, load_saved_scaler, standardize
from segkit.operators.pca import fit_pca
from segkit.operators.sample import keyed_sample
from segkit.plans.cleaning import Z_NAMES, clean_products
from segkit.plans.mart import DEFAULT_MODEL_ID, mart_rows, mart_vectors
from segkit.session import scratch_path
from segkit.sources.models import load_model, model_centroids_frame, save_model
from segkit.sources.tables import read_table


def saved_model(spark: SparkSession, tables_dir: str, model_id: int, with_scaler: bool = False) -> CentroidModel:
    """A saved model's centroids (and scaler) by id."""
    model = load_centroids(read_table(spark, tables_dir, "saved_centroids"), model_id)
    if with_scaler:
        model.scaler = load_saved_scaler(read_table(spark, tables_dir, "saved_scalers"), model_id)
        if model.dim != len(model.scaler.features):
            raise ValueError(f"model {model_id} centroids have {model.dim} elements "
                             f"but its scaler has {len(model.scaler.features)} features")
    return model


def _per_cluster(spark: SparkSession, model: CentroidModel, summary: DataFrame, schema: T.StructType,
                 row_of) -> DataFrame:
    """One row per cluster of the model built from the collected k-row summary."""
    found = {int(r["cluster"]): r for r in summary.collect()}
    return spark.createDataFrame([row_of(i, found.get(i)) for i in model.ids], schema)


def kmeans_predict(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each mart row's nearest saved centroid and its squared distance."""
    model = saved_model(spark, tables_dir, model_id)
    return assign(mart_vectors(mart_rows(spark, tables_dir)), "v", model, keep=("mart_id",))


def kmeans_inertia(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Rows scored and summed squared distance to the nearest centroid, in one row."""
    model = saved_model(spark, tables_dir, model_id)
    scored = assign(mart_vectors(mart_rows(spark, tables_dir)), "v", model)
    return scored.agg(F.lit(model_id).cast("bigint").alias("model_id"),
                      F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum("distance"), F.lit(0.0)).alias("inertia"))


def inertia_by_cluster(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per cluster: rows, summed squared distance and largest Euclidean distance."""
    model = saved_model(spark, tables_dir, model_id)
    summary = cluster_summary(mart_vectors(mart_rows(spark, tables_dir)), "v", model)
    schema = T.StructType([T.StructField("cluster", T.IntegerType(), False),
                           T.StructField("rows", T.LongType(), False),
                           T.StructField("inertia", T.DoubleType(), False),
                           T.StructField("max_distance", T.DoubleType(), True)])
    return _per_cluster(spark, model, summary, schema, lambda i, r: (
        i, 0, 0.0, None) if r is None else (i, int(r["rows"]), float(r["inertia"]), float(r["max_sq"]) ** 0.5))


def cluster_sizes(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Mart rows per cluster of a saved model, empty clusters included."""
    model = saved_model(spark, tables_dir, model_id)
    summary = cluster_summary(mart_vectors(mart_rows(spark, tables_dir)), "v", model)
    schema = T.StructType([T.StructField("prediction", T.IntegerType(), False),
                           T.StructField("count", T.LongType(), False)])
    return _per_cluster(spark, model, summary, schema,
                        lambda i, r: (i, 0 if r is None else int(r["rows"])))


def kmeans_lloyd_refine(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID,
                        rounds: int = 10) -> DataFrame:
    """A saved model's centroids after a fixed number of assign-and-average rounds on the mart."""
    model = saved_model(spark, tables_dir, model_id)
    vectors = mart_vectors(mart_rows(spark, tables_dir))
    refined = lloyd_rounds(vectors, "v", model, rounds)
    return refined.to_frame(spark, with_rows=True)


def cluster_centroids_unscaled(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """A saved model's centroids mapped back to grams per 100 g with its saved scaler."""
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    scaler = model.scaler
    names = list(scaler.features)
    schema = T.StructType([T.StructField("cluster", T.IntegerType(), False)]
                          + [T.StructField(n, T.DoubleType(), False) for n in names])
    rows = [(i, *[scaler.unscale(p, z) for p, z in enumerate(c)]) for i, c in zip(model.ids, model.centers)]
    return spark.createDataFrame(rows, schema).select("cluster", *C.NUTRIENTS)


def _nutrient_scaler(model: CentroidModel) -> Scaler:
    """The model's scaler, or an error if it is not one of the nutrient columns."""
    if sorted(model.scaler.features) != sorted(C.NUTRIENTS):
        raise ValueError(f"saved scaler features {list(model.scaler.features)} do not match {list(C.NUTRIENTS)}")
    return model.scaler


def scaled_vector(model: CentroidModel) -> Column:
    """The nutrient columns of a clean row, scaled and ordered as the model's scaler says."""
    return F.array(*_nutrient_scaler(model).z_columns())


def score_clean_rows(clean: DataFrame, model: CentroidModel) -> DataFrame:
    """Clean rows scaled with the model's scaler and assigned to its nearest centroid.

    Each nutrient is scaled with the scaler entry of the same feature name;
    the vector compared with the centroids follows the scaler's positions.
    """
    scaler = _nutrient_scaler(model)
    position = {f: i for i, f in enumerate(scaler.features)}
    z_name = dict(zip(C.NUTRIENTS, Z_NAMES))
    scored = clean.select("code", *[scaler.z(position[c], F.col(c)).alias(z_name[c]) for c in C.NUTRIENTS],
                          *C.NUTRIENTS)
    best = model.nearest(F.array(*[F.col(z_name[f]) for f in scaler.features])).alias("_best")
    return scored.select("*", best).select("code", *Z_NAMES, *C.NUTRIENTS,
                                           F.col("_best.cluster").alias("cluster"),
                                           F.col("_best.distance").alias("distance"))


def score_products_with_saved_model(spark: SparkSession, tables_dir: str,
                                    model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every clean product row scaled with a saved scaler and assigned to the saved centroids."""
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    if model.dim != len(C.NUTRIENTS):
        raise ValueError(f"model {model_id} has {model.dim}-element centroids, expected {len(C.NUTRIENTS)}")
    scored = score_clean_rows(clean_products(spark, tables_dir), model)
    return scored.select("code", *Z_NAMES, "cluster", "distance")


def nutrient_means_by_cluster(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per cluster of a saved model: rows received and their mean raw nutrient values."""
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    scored = score_clean_rows(clean_products(spark, tables_dir), model)
    summary = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"),
                                            *[F.avg(F.col(c).cast("double")).alias(c) for c in C.NUTRIENTS])
    schema = T.StructType([T.StructField("cluster", T.IntegerType(), False),
                           T.StructField("rows", T.LongType(), False)]
                          + [T.StructField(c, T.DoubleType(), True) for c in C.NUTRIENTS])
    return _per_cluster(spark, model, summary, schema, lambda i, r: (
        (i, 0, None, None, None) if r is None else (i, int(r["rows"]), *[float(r[c]) for c in C.NUTRIENTS])))


def pca_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two leading principal components of the mart's scaled vectors."""
    vectors = mart_vectors(mart_rows(spark, tables_dir))
    return fit_pca(vectors, "v", dim=len(C.NUTRIENTS)).to_frame(spark)


def pca_project(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each mart row's scores on the two leading components, with its saved-model cluster."""
    model = saved_model(spark, tables_dir, model_id)
    vectors = mart_vectors(mart_rows(spark, tables_dir))
    pcs = fit_pca(vectors, "v", dim=model.dim)
    best = model.nearest(model.checked(F.col("v")))
    return vectors.select("mart_id", *pcs.scores("v"), best.cluster.alias("prediction"))


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Three-cluster K-Means on the standardised vectors of all clean rows: centroids and row counts."""
    z = standardized_for_training(spark, tables_dir)
    model = train_kmeans(z, "v", k=k, seed=seed)
    return model.to_frame(spark, with_rows=True)


def standardized_for_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_for_training(clean_products(spark, tables_dir))[0]


def scaled_for_training(clean: DataFrame) -> tuple[DataFrame, Scaler]:
    """Clean rows with their z-scores and vector, and the scaler fitted on them."""
    scaler = fit_scaler(clean, C.NUTRIENTS)
    z = standardize(clean, C.NUTRIENTS, scaler, Z_NAMES, keep=("code",))
    return z.select("code", *Z_NAMES, F.array(*Z_NAMES).alias("v")), scaler


def train_on_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42,
                    k: int = 3, model_path: str | None = None) -> DataFrame:
    """Scale all clean rows, train on a keyed sample of products and label the sampled rows.

    The model is saved with its scaler and inertia (under the session's checkpoint
    folder unless a path is given), so it can score raw rows; any save failure raises.
    """
    z, scaler = scaled_for_training(clean_products(spark, tables_dir))
    sampled = keyed_sample(z, "code", fraction, seed)
    model = train_kmeans(sampled, "v", k=k, seed=seed)
    model.scaler = scaler
    save_model(spark, model, model_path or scratch_path(spark, "train_on_sample-model"), overwrite=True)
    return assign(sampled, "v", model, keep=("code", *Z_NAMES), distance=None)


def save_and_reload_model(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID,
                          path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save a saved model's centroids to a path, load them back and list the loaded centroids."""
    model = saved_model(spark, tables_dir, model_id)
    target = path or scratch_path(spark, f"model-{model_id}")
    save_model(spark, model, target, overwrite=overwrite)
    return model_centroids_frame(spark, load_model(spark, target))


def kmeans_fit_by_k(spark: SparkSession, tables_dir: str, first: int = 2, last: int = 8, seed: int = 42) -> DataFrame:
    """Inertia and centroids of K-Means for each number of clusters, to choose one."""
    z = standardized_for_training(spark, tables_dir).select("v").persist()
    try:
        models = [(k, train_kmeans(z, "v", k=k, seed=seed)) for k in range(first, last + 1)]
    finally:
        z.unpersist()
    return spark.createDataFrame([(k, m.inertia, m.centers) for k, m in models],
                                 "k int, inertia double, centroids array<array<double>>")


def cluster_drift(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Rows per cluster of a saved model at training time and among the rows that arrived since.

    A row of the next export is new when the training export has no row with its
    code and modification time.
    """
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    old, following = (read_table(spark, tables_dir, t) for t in ("product_rows", "next_product_rows"))
    new = following.join(old.select("code", "last_modified_datetime"), ["code", "last_modified_datetime"], "left_anti")
    sizes = [{r["cluster"]: r["count"] for r in score_clean_rows(C.clean_rows(t), model).groupBy("cluster").count().collect()}
             for t in (old, new)]
    share = lambda part, i: part.get(i, 0) / sum(part.values()) if part else None
    return spark.createDataFrame(
        [(i, sizes[0].get(i, 0), share(sizes[0], i), sizes[1].get(i, 0), share(sizes[1], i)) for i in model.ids],
        "cluster int, training_rows bigint, training_share double, new_rows bigint, new_share double")

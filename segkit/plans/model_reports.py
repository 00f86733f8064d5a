"""Reports on saved models: what their clusters mean, how well they separate products, what the next export changes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from segkit.operators import clean as C
from segkit.operators.features import recover_scaler
from segkit.plans.cleaning import Z_NAMES, clean_products
from segkit.plans.clustering import saved_model, scaled_for_training, scaled_vector, score_clean_rows
from segkit.plans.mart import DEFAULT_MODEL_ID, THREE_NUMBERS_PATTERN
from segkit.plans.marts import train_mart
from segkit.session import scratch_path
from segkit.sources.models import load_mllib_model, load_model, save_model
from segkit.sources.tables import read_table

log = logging.getLogger(__name__)


def nutriscore_by_cluster(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Clean rows of each nutrition grade in each cluster of a saved model, and their share of the cluster.

    Grades are compared in lower case; rows without a grade form a group of their own.
    """
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    clean = C.clean_rows(read_table(spark, tables_dir, "product_rows"), keys=("nutriscore_grade",))
    counts = (clean.select(model.nearest(scaled_vector(model)).cluster.alias("cluster"),
                           F.lower("nutriscore_grade").alias("grade"))
              .groupBy("cluster", "grade").agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("cluster")))


def product_cluster_changes(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each product's cluster in the export that a model was trained on and in the next one.

    A product counts with its latest clean row; among rows of the same time, with
    the one of smallest nutrient values.  The cluster is null where an export has
    no clean row of the product.
    """
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)

    def placed(table: str, is_next: bool) -> DataFrame:
        clean = C.clean_rows(read_table(spark, tables_dir, table), keys=("code", "last_modified_datetime"))
        return clean.select("*", model.nearest(scaled_vector(model)).cluster.alias("cluster"), F.lit(is_next).alias("is_next"))

    recency = F.struct("last_modified_datetime", *[-F.col(c) for c in C.NUTRIENTS])
    both = placed("product_rows", False).unionAll(placed("next_product_rows", True))
    return both.groupBy("code").agg(F.max_by("cluster", F.when(~F.col("is_next"), recency)).alias("old_cluster"),
                                    F.max_by("cluster", F.when(F.col("is_next"), recency)).alias("new_cluster"))


def _silhouette(v: Column, cluster: Column, parts: Sequence[Row]) -> Column:
    """Silhouette of a row, from the size, mean and variance of each cluster.

    The mean squared distance from a point to a cluster's rows is its squared
    distance to their mean plus their variance, so no pair of rows is compared.
    """
    none = F.lit(None).cast("double")
    away = [sum(((v[i] - m) * (v[i] - m) for i, m in enumerate(p["mean"])), F.lit(p["variance"])) for p in parts]
    own = F.coalesce(none, none, *[F.when(cluster == p["cluster"], d * (p["rows"] / (p["rows"] - 1)))
                             for p, d in zip(parts, away) if p["rows"] > 1])
    other = F.least(none, none, *[F.when(cluster != p["cluster"], d) for p, d in zip(parts, away)])
    return F.coalesce((other - own) / F.nullif(F.greatest(own, other), F.lit(0.0)), F.lit(0.0))


def compare_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of all clean rows under each saved model, to choose the model that separates them best.

    It takes two scans for all models together: one for the clusters' sizes, means
    and variances, one for the silhouettes.
    """
    ids = [r["model_id"] for r in read_table(spark, tables_dir, "saved_centroids").select("model_id").distinct().collect()]
    models = {i: saved_model(spark, tables_dir, i, with_scaler=True) for i in sorted(ids)}
    clean = clean_products(spark, tables_dir)
    vectors = C.evaluated_once(clean, [], {f"v{i}": scaled_vector(m) for i, m in models.items()})
    placed = C.evaluated_once(vectors, vectors.columns, {f"c{i}": m.nearest(F.col(f"v{i}")).cluster for i, m in models.items()})

    each = placed.select(F.inline(F.array(*[F.struct(F.lit(i).alias("model_id"), F.col(f"c{i}").alias("cluster"),
                                                     F.col(f"v{i}").alias("v")) for i in models])))
    axes = [F.col("v")[i] for i in range(len(C.NUTRIENTS))]
    parts: dict[int, list[Row]] = {i: [] for i in models}
    for r in each.groupBy("model_id", "cluster").agg(
            F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(x) for x in axes]).alias("mean"),
            sum((F.var_pop(x) for x in axes), F.lit(0.0)).alias("variance")).collect():
        parts[r["model_id"]].append(r)

    means = placed.agg(*[F.avg(_silhouette(F.col(f"v{i}"), F.col(f"c{i}"), p)) for i, p in parts.items()]).first()
    return spark.createDataFrame(
        [(i, sum(r["rows"] for r in p), len(p), mean if len(p) > 1 else None) for (i, p), mean in zip(parts.items(), means)],
        "model_id bigint, rows bigint, used_clusters int, silhouette double")


def score_with_mllib_model(spark: SparkSession, tables_dir: str, model_path: str, save_to: str | None = None) -> DataFrame:
    """Assign every clean product row to a cluster of a K-Means model that MLlib saved without its scaler.

    The scaler is recovered from the mart that the model was trained on, which
    holds both the values and their z-scores.  The model is saved with it to
    ``save_to``, ready to score other rows.
    """
    mart = read_table(spark, tables_dir, "mart_rows")
    text = F.col("scaled_features_str")
    whole = F.when(text.rlike(THREE_NUMBERS_PATTERN), F.split(text, ",").cast("array<double>"))
    finite = F.when(F.forall(whole, lambda v: F.abs(v) < float("inf")), whole)
    model = load_mllib_model(spark, model_path)
    model.scaler = recover_scaler(mart, C.NUTRIENTS, finite)
    save_model(spark, model, save_to or scratch_path(spark, "recovered-model"), overwrite=True)
    return score_clean_rows(clean_products(spark, tables_dir), model).select("code", *Z_NAMES, "cluster", "distance")


def train_then_score_next_export(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                 k: int = 3, seed: int = 42) -> DataFrame:
    """Train on one export, save the model with its scaler, load both and assign the next export's clean rows.

    The next export is scaled as the training rows were, never by its own mean and
    deviation.  The training's inertia is saved with the model and logged.
    """
    path = model_path or scratch_path(spark, "export-model")
    vectors, scaler = scaled_for_training(clean_products(spark, tables_dir))
    train_mart(spark, vectors, path, k=k, seed=seed, scaler=scaler)
    model = load_model(spark, path)
    log.info("inertia of the training: %.2f", model.inertia)
    scored = score_clean_rows(C.clean_rows(read_table(spark, tables_dir, "next_product_rows")), model)
    centers = F.create_map(*[x for i, c in zip(model.ids, model.centers) for x in (F.lit(i), F.array(*map(F.lit, c)))])
    return scored.select("code", *Z_NAMES, F.col("cluster").alias("prediction"), centers[F.col("cluster")].alias("centroid"))

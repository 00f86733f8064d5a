"""Reports on saved models, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from segkit.operators.features import recover_scaler
from segkit.plans import cleaning, model_reports
from segkit.plans.mart import mart_vectors
from segkit.sources.models import load_mllib_model, load_model

NUTRIENTS = ["fat_100g", "carbohydrates_100g", "proteins_100g"]


def _squared(a, b):
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silhouettes_match_all_pairs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    x = np.array([[r[c] for c in NUTRIENTS] for r in cleaning.clean_products(spark, tables).collect()], float)
    scalers, centroids = {}, {}
    for r in spark.read.parquet(f"{tables}/saved_scalers.parquet").collect():
        scalers.setdefault(r["model_id"], {})[r["position"]] = r
    for r in spark.read.parquet(f"{tables}/saved_centroids.parquet").collect():
        centroids.setdefault(r["model_id"], {})[r["cluster"]] = r["centroid"]
    got = {r["model_id"]: r for r in model_reports.compare_saved_models(spark, tables).collect()}
    assert got.keys() == centroids.keys()
    for model, clusters in centroids.items():
        s = [scalers[model][i] for i in range(3)]
        z = np.stack([(x[:, NUTRIENTS.index(r["feature"])] - r["mean"]) / r["std"] if r["std"] else np.zeros(len(x))
                      for r in s], axis=1)
        ids = np.array(sorted(clusters))
        label = ids[_squared(z, np.array([clusters[i] for i in ids])).argmin(axis=1)]
        used, pairs = np.unique(label), _squared(z, z)
        total = np.stack([pairs[:, label == c].sum(axis=1) for c in used], axis=1)
        size = np.array([(label == c).sum() for c in used])
        values = []
        for row, c in enumerate(np.searchsorted(used, label)):
            if size[c] == 1 or len(used) == 1:
                values.append(0.0)
                continue
            a, b = total[row, c] / (size[c] - 1), np.delete(total[row] / size, c).min()
            values.append((b - a) / max(a, b) if max(a, b) else 0.0)
        r = got[model]
        assert (r["rows"], r["used_clusters"]) == (len(x), len(used))
        assert r["silhouette"] is None if len(used) < 2 else r["silhouette"] == pytest.approx(np.mean(values), abs=1e-9)


def test_next_export_is_scored_with_the_saved_model(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    rows = model_reports.train_then_score_next_export(spark, tables, str(tmp_path / "model")).collect()
    train = np.array([[r[c] for c in NUTRIENTS] for r in cleaning.clean_products(spark, tables).collect()], float)
    mean, std = train.mean(axis=0), train.std(axis=0, ddof=1)
    model = load_model(spark, str(tmp_path / "model"))
    centers = np.array(model.centers)
    assert np.allclose(model.scaler.means, mean) and np.allclose(model.scaler.stds, std)
    distance = _squared((train - mean) / std, centers)
    assert model.inertia == pytest.approx(distance.min(axis=1).sum())
    for i, c in enumerate(centers):
        assert np.linalg.norm(((train - mean) / std)[distance.argmin(axis=1) == i].mean(axis=0) - c) < 1e-3
    z = np.array([[r["z_fat"], r["z_carbs"], r["z_protein"]] for r in rows])
    assert [r["prediction"] for r in rows] == list(_squared(z, centers).argmin(axis=1))
    assert all(r["centroid"] == model.centers[r["prediction"]] for r in rows)


def test_models_are_compared_without_clean_rows(spark, sf001, tmp_path):
    for name in ("saved_centroids", "saved_scalers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf001}/product_rows.parquet").limit(0).write.parquet(f"{tmp_path}/product_rows.parquet")
    rows = model_reports.compare_saved_models(spark, str(tmp_path)).collect()
    assert rows and {tuple(r)[1:] for r in rows} == {(0, 0, None)}


def test_mllib_model_is_scored_with_the_recovered_scaler(spark, sf001, tmp_path):
    mart = spark.read.parquet(f"{sf001}/mart_rows.parquet")
    vectors = mart_vectors(mart).select(array_to_vector("v").alias("features"))
    trained = KMeans(k=3, seed=1).fit(vectors)
    trained.save(str(tmp_path / "mllib"))
    scored = model_reports.score_with_mllib_model(spark, sf001, str(tmp_path / "mllib"), str(tmp_path / "own")).collect()
    model = load_model(spark, str(tmp_path / "own"))
    assert model.centers == [list(c) for c in trained.clusterCenters()] and len(scored) > 1000
    rows = recover_scaler(mart.limit(0).unionAll(mart), NUTRIENTS, F.split(F.nullif("scaled_features_str", F.lit("")), ",").cast("array<double>"))
    assert rows.means == pytest.approx(model.scaler.means) and rows.stds == pytest.approx(model.scaler.stds)
    x = spark.createDataFrame([(float(i), 5.0, 2.0 - i) for i in range(9)], "a double, b double, c double")
    z = F.array((F.col("a") - 3) / 2, F.lit(0.0), F.col("c") / 4)
    got = recover_scaler(x, ["a", "b", "c"], z)
    assert got.means[::2] == pytest.approx((3, 0)) and got.stds == pytest.approx((2, 0, 4))
    VectorAssembler(inputCols=["a"], outputCol="v").save(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="not a K-Means model"):
        load_mllib_model(spark, str(tmp_path / "other"))

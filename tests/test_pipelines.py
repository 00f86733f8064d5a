"""End-to-end pipelines against NumPy: marts, trained models, text exports and word count files."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pytest

from segkit.plans import cleaning, clustering, marts, text
from segkit.sources.export import write_delimited
from segkit.sources.models import load_model

NUTRIENTS = ["fat_100g", "carbohydrates_100g", "proteins_100g"]


def _decoded(rows, column):
    return np.array([[float(x) for x in r[column].split(",")] for r in rows])


def _check_mart(rows, clean):
    assert Counter(r["code"] for r in rows) == Counter(r["code"] for r in clean)
    raw = np.array([[r[c] for c in NUTRIENTS] for r in rows], float)
    assert np.array_equal(_decoded(rows, "features_str"), raw)
    assert np.allclose(_decoded(rows, "scaled_features_str"), (raw - raw.mean(0)) / raw.std(0, ddof=1), atol=1e-9)


def _nearest(vectors, centers):
    return ((vectors[:, None] - np.array(centers)[None]) ** 2).sum(2)


def _check_model(model, vectors):
    distance = _nearest(vectors, model.centers)
    label = distance.argmin(1)
    assert model.rows == [int((label == i).sum()) for i in range(len(model.centers))]
    for i, center in enumerate(model.centers):
        assert np.linalg.norm(vectors[label == i].mean(0) - center) < 1e-3
    assert np.isclose(model.inertia, distance.min(1).sum(), rtol=1e-6)
    return label


def test_mart_folder_is_replaced(spark, sf001, tmp_path):
    path = str(tmp_path / "mart")
    clean = cleaning.clean_products(spark, sf001).collect()
    for _ in range(2):
        _check_mart(marts.write_mart_files(spark, sf001, path).collect(), clean)


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_mart_from_text_export(spark, sf001, tmp_path, compression):
    export, mart, left_out = (str(tmp_path / n) for n in ("export", "mart", "left_out"))
    raw = spark.read.parquet(os.path.join(sf001, "product_rows.parquet"))
    write_delimited(raw.select("code", "product_name", *NUTRIENTS), export, compression=compression)
    clean = cleaning.clean_products(spark, sf001).collect()
    for _ in range(2):
        _check_mart(marts.mart_from_text_export(spark, export, mart, left_out).collect(), clean)
    assert spark.read.parquet(left_out).count() == raw.count() - len(clean)


def test_refreshed_model_scores_raw_rows(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    rows = marts.refresh_and_train(spark, sf001, str(tmp_path / "mart"), path).collect()
    vectors = np.array([[r["z_fat"], r["z_carbs"], r["z_protein"]] for r in rows])
    model = load_model(spark, path)
    assert [r["prediction"] for r in rows] == _check_model(model, vectors).tolist()
    scored = clustering.score_clean_rows(cleaning.clean_products(spark, sf001), model).select("code", "cluster").collect()
    assert Counter((r["code"], r["cluster"]) for r in scored) == Counter((r["code"], r["prediction"]) for r in rows)


def test_model_of_a_sample(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    rows = clustering.train_on_sample(spark, sf001, fraction=0.3, model_path=path).collect()
    vectors = np.array([[r["z_fat"], r["z_carbs"], r["z_protein"]] for r in rows])
    model = load_model(spark, path)
    assert [r["prediction"] for r in rows] == _check_model(model, vectors).tolist()
    clean = np.array([[r[c] for c in NUTRIENTS] for r in cleaning.clean_products(spark, sf001).collect()], float)
    assert np.allclose(model.scaler.means, clean.mean(0)) and np.allclose(model.scaler.stds, clean.std(0, ddof=1))


def test_training_from_a_stored_mart(spark, sf001, tmp_path, capsys):
    path = str(tmp_path / "model")
    rows = {r["mart_id"]: r for r in marts.train_from_mart(spark, sf001, path).collect()}
    mart = [r for r in spark.read.parquet(os.path.join(sf001, "mart_rows.parquet")).collect() if r["scaled_features_str"]]
    vectors = _decoded(mart, "scaled_features_str")
    label = _check_model(load_model(spark, path), vectors)
    assert [rows[r["mart_id"]]["prediction"] for r in mart] == label.tolist() and len(rows) == len(mart)
    axes = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)[2][:2]
    for i, name in enumerate(("pc1", "pc2")):
        score = np.array([rows[r["mart_id"]][name] for r in mart])
        assert np.isclose(abs(np.corrcoef(score, vectors @ axes[i])[0, 1]), 1)
    settings = tmp_path / "settings.json"
    settings.write_text(json.dumps({"tables_dir": sf001}))
    assert marts.main([str(settings), path]) == 0
    assert f"inertia: {load_model(spark, path).inertia:.2f}" in capsys.readouterr().out


def test_clusters_by_k_and_drift(spark, sf001):
    found = clustering.kmeans_fit_by_k(spark, sf001, 2, 3).collect()
    z = np.array([r["v"] for r in clustering.standardized_for_training(spark, sf001).collect()])
    for r in found:
        assert len(r["centroids"]) == r["k"] and np.isclose(r["inertia"], _nearest(z, r["centroids"]).min(1).sum())
    drift = clustering.cluster_drift(spark, sf001).collect()
    sizes = Counter(r["cluster"] for r in clustering.score_products_with_saved_model(spark, sf001).collect())
    assert {r["cluster"]: r["training_rows"] for r in drift if r["training_rows"]} == dict(sizes)
    old, new = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).select("code", "last_modified_datetime", *NUTRIENTS)
                for t in ("product_rows", "next_product_rows"))
    known = {(r[0], r[1]) for r in old.collect()}
    arrived = [tuple(r) for r in new.collect() if (r[0], r[1]) not in known]
    clean = cleaning.C.clean_rows(spark.createDataFrame(arrived, new.schema)).count()
    assert sum(r["new_rows"] for r in drift) == clean and np.isclose(sum(r["new_share"] for r in drift), 1)


def test_word_counts_of_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes("to be  or\tnot\r\nto be\n".encode())
    (tmp_path / "in" / "b.txt").write_bytes("été be\n\n".encode())
    want = {"to": 2, "be": 3, "": 2, "or\tnot": 1, "été": 1}
    for _ in range(2):
        counts = text.count_word_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert {r["word"]: r["count"] for r in counts.collect()} == want
    lines = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*")).splitlines()
    assert sorted(lines) == sorted(f"{w}\t{n}" for w, n in want.items())


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approximate_distinct_counts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables}/product_rows.parquet").select("creator", "code").distinct().groupBy("creator").count()
    exact = {r["creator"]: r["count"] for r in rows.collect()}
    for r in cleaning.approx_distinct_codes(spark, tables).collect():
        assert abs(r["approx_codes"] - exact[r["creator"]]) <= 0.15 * exact[r["creator"]]

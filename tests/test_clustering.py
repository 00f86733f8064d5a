"""Clustering: nearest-centroid scoring, Lloyd rounds, training and saved models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segkit.operators.cluster import CentroidModel, assign, lloyd_rounds, train_kmeans
from segkit.operators.pca import fit_pca
from segkit.sources.models import load_model, save_model

# Z-scores of the seven clean fixture products, in (fat, carbohydrates, proteins) order.
Z = {
    "p01": [-0.614907, -0.859473, -0.901975], "p02": [-0.612829, -0.613909, -0.676481],
    "p03": [-0.573339, 1.105036, 0.901975], "p04": [-0.552555, 0.982255, 1.352963],
    "p05": [1.463485, -0.859473, -0.901975], "p06": [1.463485, -0.859473, -0.676481],
    "p07": [-0.573339, 1.105036, 0.901975],
}


@pytest.fixture()
def vectors(spark):
    return spark.createDataFrame([(k, v) for k, v in Z.items()], "code string, v array<double>")


def test_fixed_centroids_give_fixture_groups(vectors):
    model = CentroidModel([0, 1, 2], [[-1, -1, -1], [0, 1, 1], [1, -1, -1]])
    rows = {r["code"]: r for r in assign(vectors, "v", model, keep=("code",)).collect()}
    assert {k: r["prediction"] for k, r in rows.items()} == {
        "p01": 0, "p02": 0, "p03": 1, "p04": 1, "p05": 2, "p06": 2, "p07": 1}
    assert sum(r["distance"] for r in rows.values()) == pytest.approx(2.293625, abs=1e-5)


def test_ties_go_to_the_lowest_id(spark):
    df = spark.createDataFrame([([0.0, 0.0],)], "v array<double>")
    model = CentroidModel([0, 1, 2], [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]])
    assert assign(df, "v", model).first()["prediction"] == 0


def test_wrong_vector_length_is_an_error(spark):
    df = spark.createDataFrame([([0.0, 0.0],)], "v array<double>")
    with pytest.raises(Exception, match="vector length"):
        assign(df, "v", CentroidModel([0], [[0.0, 0.0, 0.0]])).collect()


def _brute_lloyd(points, centers, rounds):
    pts = np.array(points)
    c = np.array(centers, dtype=float)
    for _ in range(rounds):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(len(c)):
            if (lab == j).any():
                c[j] = pts[lab == j].mean(axis=0)
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, np.bincount(lab, minlength=len(c))


def test_lloyd_rounds_match_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(m, 0.5, size=(40, 2)) for m in ((0, 0), (4, 4), (0, 5))]).tolist()
    df = spark.createDataFrame([(p,) for p in pts], "v array<double>")
    start = [[1.0, 1.0], [3.0, 3.0], [10.0, 10.0]]
    got = lloyd_rounds(df, "v", CentroidModel([0, 1, 2], start), 5)
    want, counts = _brute_lloyd(pts, start, 5)
    np.testing.assert_allclose(np.array(got.centers), want, atol=1e-9)
    assert got.rows == counts.tolist() and sum(got.rows) == len(pts)


def test_training_recovers_separated_groups(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(m, 0.1, size=(30, 3)) for m in ((0, 0, 0), (5, 5, 5), (-5, 5, 0))]
    rows = [(g, p.tolist()) for g, pts in enumerate(groups) for p in pts]
    df = spark.createDataFrame(rows, "g int, v array<double>")
    model = train_kmeans(df, "v", k=3, seed=42)
    labelled = assign(df, "v", model, keep=("g",)).collect()
    mapping = {}
    for r in labelled:
        mapping.setdefault(r["g"], set()).add(r["prediction"])
    assert all(len(s) == 1 for s in mapping.values()) and len({next(iter(s)) for s in mapping.values()}) == 3
    pts = np.array([r[1] for r in rows])
    labels = np.array([r["prediction"] for r in labelled])
    for i, c in zip(model.ids, model.centers):
        assert np.linalg.norm(pts[labels == i].mean(axis=0) - np.array(c)) < 1e-3
    assert sum(model.rows) == len(rows) and model.inertia > 0


def test_training_with_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([0.0, 0.0],), ([1.0, 1.0],)], "v array<double>")
    model = train_kmeans(df, "v", k=3, seed=42)
    assert len(model.centers) == 2 and sorted(model.rows) == [1, 2]


def test_training_rejects_empty_and_null_input(spark):
    with pytest.raises(ValueError, match="empty"):
        train_kmeans(spark.createDataFrame([], "v array<double>"), "v")
    with pytest.raises(ValueError, match="null or NaN"):
        train_kmeans(spark.createDataFrame([([1.0],), (None,)], "v array<double>"), "v")


def test_save_and_load_round_trip(spark, tmp_path):
    model = CentroidModel([0, 1], [[1.0, 2.0], [3.0, 4.0]], model_id=9)
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    with pytest.raises(Exception):
        save_model(spark, model, path)
    other = CentroidModel([0], [[5.0, 5.0]], model_id=10)
    save_model(spark, other, path, overwrite=True)
    loaded = load_model(spark, path)
    assert loaded.centers == [[5.0, 5.0]] and loaded.model_id == 10
    with pytest.raises(ValueError, match="no trained model"):
        save_model(spark, None, str(tmp_path / "none"))


def test_pca_matches_numpy_on_uncentred_data(spark):
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(60, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]]) + 10.0
    df = spark.createDataFrame([(p.tolist(),) for p in pts], "v array<double>")
    pcs = fit_pca(df, "v", dim=3)
    centred = pts - pts.mean(axis=0)
    values, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    order = np.argsort(values)[::-1][:2]
    for got, idx in zip(pcs.components, order):
        w = vecs[:, idx] * np.sign(vecs[np.argmax(np.abs(vecs[:, idx])), idx])
        np.testing.assert_allclose(got, w, atol=1e-9)
    scores = np.array([[r["pc1"], r["pc2"]] for r in df.select(*pcs.scores("v")).collect()])
    np.testing.assert_allclose(scores.mean(axis=0), [0, 0], atol=1e-9)
    np.testing.assert_allclose(pcs.explained, values[order] / values.sum(), atol=1e-12)


def test_pca_fixture_loadings(vectors):
    pcs = fit_pca(vectors, "v", dim=3)
    np.testing.assert_allclose(pcs.components[0], [-0.481954, 0.624573, 0.614515], atol=1e-5)
    np.testing.assert_allclose(pcs.components[1], [0.874661, 0.301438, 0.379610], atol=1e-5)
    np.testing.assert_allclose(pcs.explained, [0.800817, 0.192544], atol=1e-5)


def test_scoring_plan_has_no_python_or_join(spark, sf001):
    from segkit.plans.clustering import kmeans_predict
    plan = kmeans_predict(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan

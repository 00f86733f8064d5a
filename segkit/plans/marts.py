"""End-to-end pipelines: build the feature mart, then train from it.

The documented order is: rebuild the mart from the raw export (replacing the
old mart in full), then train the three-cluster model from the completely
written mart and save it.  The mart keeps vectors as comma-joined text so it
fits a relational store; Parquet folders and JDBC tables are both supported
sinks.
"""

from __future__ import annotations

import json
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segkit.functions.vectors import assemble, encode_vector
from segkit.operators import clean as C
from segkit.operators.cluster import CentroidModel, train_kmeans
from segkit.operators.features import Scaler, fit_scaler
from segkit.operators.pca import fit_pca
from segkit.plans.cleaning import Z_NAMES
from segkit.plans.mart import mart_vectors
from segkit.session import scratch_path
from segkit.sources.export import read_delimited
from segkit.sources.models import save_model
from segkit.sources.tables import read_table

log = logging.getLogger(__name__)

def build_feature_mart(raw: DataFrame) -> DataFrame:
    """The mart of :func:`mart_and_scaler` alone."""
    return mart_and_scaler(raw)[0]


def mart_and_scaler(raw: DataFrame) -> tuple[DataFrame, Scaler]:
    """Clean rows with their feature vector and z-scores as comma-joined text.

    The scaler is fitted on the clean rows (one aggregate); an empty clean
    table is an error rather than an empty mart.
    """
    clean = C.clean_rows(raw)
    scaler = fit_scaler(clean, C.NUTRIENTS)
    mart = clean.select(
        "code", *C.NUTRIENTS,
        encode_vector(assemble(C.NUTRIENTS)).alias("features_str"),
        encode_vector(F.array(*scaler.z_columns(C.NUTRIENTS))).alias("scaled_features_str"))
    return mart, scaler


def feature_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature mart built from the raw export rows."""
    return build_feature_mart(read_table(spark, tables_dir, "product_rows"))


def write_mart_folder(mart: DataFrame, path: str) -> None:
    """Write the mart as a Parquet folder, replacing earlier output in full.

    Spark's commit protocol publishes the files at job commit, so a rerun
    after a stop leaves exactly one complete copy.
    """
    mart.write.mode("overwrite").parquet(path)


def write_mart_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build the feature mart, write it as a Parquet folder and return the folder's rows."""
    target = path or scratch_path(spark, "mart")
    write_mart_folder(feature_mart(spark, tables_dir), target)
    return spark.read.parquet(target)


def mart_from_text_export(spark: SparkSession, export_path: str, mart_path: str,
                          quarantine_path: str | None = None) -> DataFrame:
    """Build the mart from a plain or gzipped tab-separated export, replacing the mart at ``mart_path``.

    With ``quarantine_path``, the rows that cleaning drops are written there with
    the reason, and their number by reason is logged as a warning.
    """
    needed = ["code", *C.NUTRIENTS]
    raw = read_delimited(spark, export_path)
    if quarantine_path:
        C.quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_path)
        counts = spark.read.parquet(quarantine_path).groupBy("reason").count().collect()
        log.warning("rows left out of the mart: %s", {r["reason"]: r["count"] for r in counts})
    write_mart_folder(build_feature_mart(raw.select(*needed).hint("rebalance")), mart_path)
    return spark.read.parquet(mart_path)


def train_mart(spark: SparkSession, vectors: DataFrame, model_path: str, k: int = 3, seed: int = 42,
               scaler: Scaler | None = None) -> CentroidModel:
    """Train K-Means on the vectors ``v`` of a mart and save the model, with the scaler if it is known.

    A stored mart does not hold the scaler it was made with; a model trained from
    it can label the mart's rows but not raw ones.
    """
    model = train_kmeans(vectors, "v", k=k, seed=seed)
    model.scaler = scaler
    save_model(spark, model, model_path, overwrite=True)
    return model


def train_from_mart(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on every mart row's scaled vector; each row's cluster and 2-D projection."""
    vectors = mart_vectors(read_table(spark, tables_dir, "mart_rows")).persist()
    try:
        model = train_mart(spark, vectors, model_path or scratch_path(spark, "mart-model"))
        pcs = fit_pca(vectors, "v", dim=model.dim)
    finally:
        vectors.unpersist()
    return vectors.select("mart_id", model.nearest(F.col("v")).cluster.alias("prediction"), *pcs.scores("v"))


def refresh_and_train(spark: SparkSession, tables_dir: str, mart_path: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Rebuild the mart from the export, then train and save the model from the written mart."""
    target = mart_path or scratch_path(spark, "refresh-mart")
    mart, scaler = mart_and_scaler(read_table(spark, tables_dir, "product_rows"))
    write_mart_folder(mart, target)
    vectors = mart_vectors(spark.read.parquet(target), keep=("code",))
    model = train_mart(spark, vectors, model_path or scratch_path(spark, "refresh-model"), scaler=scaler)
    return vectors.select("code", *[F.col("v").getItem(i).alias(n) for i, n in enumerate(Z_NAMES)],
                          model.nearest(F.col("v")).cluster.alias("prediction"))


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m segkit.plans.marts SETTINGS_JSON MODEL_PATH``.

    The settings file names ``tables_dir`` (folder with ``mart_rows.parquet``),
    and optionally ``k`` and ``seed``.  Prints inertia to two decimals and
    rows per cluster.
    """
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 2:
        print("usage: python -m segkit.plans.marts SETTINGS_JSON MODEL_PATH", file=sys.stderr)
        return 2
    with open(argv[0], encoding="utf-8") as fh:
        settings = json.load(fh)
    spark = SparkSession.builder.appName("segkit-train").getOrCreate()
    mart = read_table(spark, settings["tables_dir"], "mart_rows")
    model = train_mart(spark, mart_vectors(mart), argv[1], k=int(settings.get("k", 3)), seed=int(settings.get("seed", 42)))
    left_out = mart.where(F.coalesce("scaled_features_str", F.lit("")) == "").count()
    print(f"inertia: {model.inertia:.2f}")
    for i, r in zip(model.ids, model.rows):
        print(f"cluster {i}: {r} rows")
    print(f"rows without a vector: {left_out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

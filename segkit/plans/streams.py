"""Streaming jobs run over the export and label-text tables as arriving files.

Each job reads its table as a file stream, runs to the end of the available
input (``availableNow``) with its checkpoint and output under the session's
checkpoint folder, and returns the job's current result read back from its
output.  In production the same ``start_*`` functions run continuously on an
arrival folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segkit.plans.clustering import saved_model
from segkit.plans.mart import DEFAULT_MODEL_ID
from segkit.session import scratch_path
from segkit.sources.tables import table_path
from segkit.streaming import jobs as S


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a file stream.

    A file stream source needs a folder or a glob pattern; writing the last
    character of the table path as a one-character class (``.parque[t]``)
    makes it a pattern that matches exactly that table, file or folder.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return S.read_file_stream(spark, path[:-1] + "[" + path[-1] + "]", schema)


def stream_clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows appended batch by batch as export rows arrive (dropped rows quarantined)."""
    run = scratch_path(spark, "stream-clean")
    q = S.start_clean(_stream(spark, tables_dir, "product_rows"), f"{run}/clean", f"{run}/quarantine",
                      f"{run}/checkpoint", once=True)
    q.awaitTermination()
    return S.appended(spark, f"{run}/clean", "code string, fat_100g float, carbohydrates_100g float, "
                                             "proteins_100g float")


def stream_score_products(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Arriving clean rows with their cluster under a saved model, appended per batch."""
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    run = scratch_path(spark, "stream-score")
    q = S.start_score(_stream(spark, tables_dir, "product_rows"), model, f"{run}/scored", f"{run}/checkpoint",
                      once=True)
    q.awaitTermination()
    return S.appended(spark, f"{run}/scored", "code string, z_fat double, z_carbs double, z_protein double, "
                                              "cluster int, distance double")


def stream_cluster_sizes(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Running count of arriving clean rows per cluster of a saved model, empty clusters included."""
    model = saved_model(spark, tables_dir, model_id, with_scaler=True)
    run = scratch_path(spark, "stream-cluster-sizes")
    counts = S.cluster_count_stream(_stream(spark, tables_dir, "product_rows"), model)
    S.start_counts(counts, f"{run}/counts", f"{run}/checkpoint", once=True).awaitTermination()
    current = S.latest_counts(spark, f"{run}/counts", ["cluster"], ["rows"])
    every = spark.createDataFrame([(i,) for i in model.ids],
                                  T.StructType([T.StructField("cluster", T.IntegerType(), False)]))
    return (every.join(current, "cluster", "left")
            .select("cluster", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def stream_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw and per-stage counts of arriving export rows."""
    run = scratch_path(spark, "stream-stage-counts")
    counts = S.stage_count_stream(_stream(spark, tables_dir, "product_rows"))
    S.start_counts(counts, f"{run}/counts", f"{run}/checkpoint", once=True).awaitTermination()
    return S.latest_counts(spark, f"{run}/counts", [], ["raw_rows", "any_present_rows", "complete_rows",
                                                         "clean_rows"])


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over arriving label texts."""
    run = scratch_path(spark, "stream-word-count")
    counts = S.word_count_stream(_stream(spark, tables_dir, "ingredient_texts"))
    S.start_table(counts, ["word"], f"{run}/counts", f"{run}/checkpoint", once=True).awaitTermination()
    return S.current_table(spark, f"{run}/counts", ["word"])


def current_products_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest clean values of every product, kept up to date as export rows arrive."""
    run = scratch_path(spark, "stream-products")
    latest = S.current_product_stream(_stream(spark, tables_dir, "product_rows"))
    S.start_table(latest, ["code"], f"{run}/products", f"{run}/checkpoint", once=True).awaitTermination()
    return S.current_table(spark, f"{run}/products", ["code"])

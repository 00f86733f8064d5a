"""Jobs on products rather than rows: duplicates, revisions, counts, outliers and overlapping clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segkit.functions.vectors import assemble, encode_vector
from segkit.operators import clean as C
from segkit.operators import products as P
from segkit.operators.cluster import train_kmeans
from segkit.operators.energy import fit_robust
from segkit.operators.features import fit_scaler, standardize
from segkit.operators.itemsets import frequent_word_sets
from segkit.operators.mixtures import fit_mixture, with_shares
from segkit.operators.trends import add_to_summaries, quartile_trend
from segkit.plans.cleaning import Z_NAMES, clean_products
from segkit.plans.clustering import scaled_for_training
from segkit.plans.marts import write_mart_folder
from segkit.session import scratch_path
from segkit.sources.tables import read_table

log = logging.getLogger(__name__)

ENERGY_RANGE = C.PROFILE_RANGES["energy_100g"]
TOLERATED_ENERGY = 100.0  # kJ that a product's stated energy may lie off


def duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products entered under several codes: each with the other one whose name and brand are most alike."""
    names = P.current_rows(read_table(spark, tables_dir, "product_rows"), ["product_name", "brands"])
    return P.duplicate_products(names)


def product_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly arrived clean revisions beside the values that the earlier export gives for that product at that time."""
    return P.revisions_as_of(read_table(spark, tables_dir, "next_product_rows"), read_table(spark, tables_dir, "product_rows"))


def grade_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by country, nutrition grade and brand, with subtotals."""
    return P.count_by_grade(P.current_rows(read_table(spark, tables_dir, "product_rows"), ["countries", "nutriscore_grade", "brands"]))


def nutrient_trend_by_month(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Each nutrient's quartiles by month and to date, from small summaries written to ``path``."""
    clean = C.clean_rows(read_table(spark, tables_dir, "next_product_rows"), keys=("last_modified_datetime",))
    target = path or scratch_path(spark, "month-summaries")
    at = F.to_utc_timestamp("last_modified_datetime", F.current_timezone())
    add_to_summaries(clean.withColumn("last_modified_datetime", at), C.NUTRIENTS, "last_modified_datetime", target)
    return quartile_trend(spark, target)


def energy_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose stated energy lies more than 100 kJ off what their nutrients give, as learned from all rows."""
    raw = read_table(spark, tables_dir, "product_rows")
    columns = (*C.NUTRIENTS, "energy_100g")
    rows = C.clean_rows(raw, columns, {**C.NUTRIENT_RANGES, "energy_100g": ENERGY_RANGE})
    expected = fit_robust(rows, C.NUTRIENTS, "energy_100g", TOLERATED_ENERGY).expected()
    off = rows.select("code", "energy_100g", expected.alias("expected_energy"), (F.col("energy_100g").cast("double") - expected).alias("deviation"))
    return off.where(F.abs("deviation") > TOLERATED_ENERGY)


def ingredient_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient words that at least a tenth of all labels hold together."""
    return frequent_word_sets(read_table(spark, tables_dir, "ingredient_texts"))


def soft_clusters(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Every clean row's share in each of three overlapping clusters of its standardised nutrients."""
    z = scaled_for_training(clean_products(spark, tables_dir))[0]
    mixture = fit_mixture(z, Z_NAMES, train_kmeans(z, "v", k=k, seed=seed))
    return with_shares(z.select("code", *Z_NAMES), Z_NAMES, mixture).select("code", *Z_NAMES, "shares")


def healthier_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product graded c, d or e, the one graded a or b that is closest in standardised nutrients."""
    clean = C.clean_rows(read_table(spark, tables_dir, "product_rows"), keys=("code", P.TIME, "nutriscore_grade"))
    graded = clean.withColumn("grade", F.lower("nutriscore_grade")).withColumn("ungraded", F.col("grade").isNull())
    current = P.current_rows(graded, [*C.NUTRIENTS, "ungraded", "grade"])
    if current.isEmpty():
        return current.selectExpr("code", "grade", "code as alternative_code", "0D as distance")
    scaler = fit_scaler(current, C.NUTRIENTS)
    z = standardize(current, C.NUTRIENTS, scaler, Z_NAMES, keep=("code", "grade")).withColumn("id", F.col("code")).checkpoint()
    poor = z.where(F.col("grade").isin("c", "d", "e"))
    found = P.nearest_points(poor.select("id", *Z_NAMES), z.where(F.col("grade").isin("a", "b")).select("id", *Z_NAMES), Z_NAMES)
    return poor.join(found, "id").select("code", "grade", F.col("nearest").alias("alternative_code"), "distance")


def mart_by_product(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The feature mart with one row per product, each nutrient from the latest revision that states it.

    The mart at ``path`` is replaced in full.  How many products needed more than one revision is logged.
    """
    products = P.newest_stated_values(read_table(spark, tables_dir, "next_product_rows")).persist()
    try:
        scaler = fit_scaler(products, C.NUTRIENTS)
        log.info("%d products were completed from more than one revision", products.where("revisions > 1").count())
        target = path or scratch_path(spark, "product-mart")
        write_mart_folder(products.select(
            "code", *C.NUTRIENTS, encode_vector(assemble(C.NUTRIENTS)).alias("features_str"),
            encode_vector(F.array(*scaler.z_columns(C.NUTRIENTS))).alias("scaled_features_str")), target)
    finally:
        products.unpersist()
    return spark.read.parquet(target)

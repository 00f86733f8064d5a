"""Cleaning and standardisation jobs over the raw product export.

Each job takes the session and the folder holding the tables, and returns a
lazy DataFrame.  Only jobs that need fitted statistics (means and standard
deviations) run a small aggregate first; its few numbers become literals of
the returned plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segkit.functions.vectors import assemble
from segkit.operators import clean as C
from segkit.operators.features import fit_scaler, standardize
from segkit.sources.tables import read_table

Z_NAMES = ("z_fat", "z_carbs", "z_protein")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid fat, carbohydrate and protein values of every raw row that passes cleaning."""
    return C.clean_rows(read_table(spark, tables_dir, "product_rows"))


def parse_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its three nutrient cells typed as single-precision numbers."""
    return C.parse_columns(read_table(spark, tables_dir, "product_rows"))


def mask_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, with nutrient values outside [0, 100] set to null."""
    return C.mask_out_of_range(parse_nutrients(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and the rows surviving each cleaning stage, in one row."""
    return C.stage_counts(read_table(spark, tables_dir, "product_rows"))


def nutrient_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nutrient column: empty, unparseable, NaN, out-of-range and valid cell counts."""
    return C.completeness(read_table(spark, tables_dir, "product_rows"))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row that cleaning drops, with the first reason it fails."""
    return C.quarantine_rows(read_table(spark, tables_dir, "product_rows"))


def nutrient_values_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present raw nutrient number as ``(column, value)``, uncleaned."""
    return C.values_long(read_table(spark, tables_dir, "product_rows"))


def standardize_clean(clean: DataFrame, keep=("code",)) -> DataFrame:
    """Z-scores of the clean nutrient columns against their own mean and deviation."""
    scaler = fit_scaler(clean, C.NUTRIENTS)
    return standardize(clean, C.NUTRIENTS, scaler, Z_NAMES, keep=keep)


def standardized_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised nutrient values of every valid product row, raw export to z-scores."""
    return standardize_clean(clean_products(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row's three nutrient values packed into a double vector."""
    clean = clean_products(spark, tables_dir)
    return clean.select("code", assemble(C.NUTRIENTS).alias("features"))


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each clean nutrient feature."""
    scaler = fit_scaler(clean_products(spark, tables_dir), C.NUTRIENTS)
    return scaler.to_frame(spark)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean rows ordered by code, then the three values.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-n merged on
    the driver, so no task ever sorts the whole table.
    """
    clean = clean_products(spark, tables_dir)
    return clean.orderBy("code", *C.NUTRIENTS).limit(n)


def rows_per_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row count per contributor.

    The hot contributor holds a large share of rows; partial aggregation per
    task collapses it to one row per task before the shuffle.
    """
    raw = read_table(spark, tables_dir, "product_rows")
    return raw.groupBy("creator").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_codes(spark: SparkSession, tables_dir: str, precision: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct product codes per contributor.

    The sketch counts small groups exactly.  It skips empty strings, so every code gets a prefix.
    """
    raw = read_table(spark, tables_dir, "product_rows")
    return raw.groupBy("creator").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "code"), F.lit(precision))).alias("approx_codes"))

"""Jobs over the feature mart: vector text, scaling and row validation.

The mart keeps each vector as comma-joined number text.  These jobs decode,
encode and check that text with built-in expressions, so they run as a single
scan stage each; scaling adds one small aggregate for the statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segkit.functions.numbers import DECIMAL_PATTERN
from segkit.functions.vectors import assemble, decode_vector, encode_vector
from segkit.operators.clean import NUTRIENTS
from segkit.operators.features import fit_scaler, load_saved_scaler
from segkit.sources.tables import read_table

DEFAULT_MODEL_ID = 7001

# Three comma-separated decimal or exponent numbers, no spaces.
THREE_NUMBERS_PATTERN = rf"^{DECIMAL_PATTERN},{DECIMAL_PATTERN},{DECIMAL_PATTERN}\z"


def mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mart_rows")


def mart_vectors(mart: DataFrame, text_col: str = "scaled_features_str", keep=("mart_id",)) -> DataFrame:
    """Decoded vectors of the mart; rows without vector text are left out."""
    return mart.where(F.col(text_col) != "").select(*keep, decode_vector(F.col(text_col), text_col).alias("v"))


def export_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's nutrient values as comma-joined vector text."""
    mart = mart_rows(spark, tables_dir)
    return mart.select("mart_id", encode_vector(assemble(NUTRIENTS)).alias("features_text"))


def import_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's scaled vector text decoded into double arrays (null text gives null)."""
    mart = mart_rows(spark, tables_dir)
    return mart.select("mart_id", decode_vector(F.col("scaled_features_str"), "scaled_features_str")
                       .alias("scaled_features"))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's stored nutrient values standardised with their own mean and deviation."""
    mart = mart_rows(spark, tables_dir)
    scaler = fit_scaler(mart, NUTRIENTS)
    return mart.select("mart_id", F.array(*scaler.z_columns(NUTRIENTS)).alias("scaled_features"))


def apply_saved_scaler(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """The mart's nutrient values scaled by a model's saved scaler, without refitting."""
    scaler = load_saved_scaler(read_table(spark, tables_dir, "saved_scalers"), model_id)
    mart = mart_rows(spark, tables_dir)
    return mart.select("mart_id", F.array(*scaler.z_columns()).alias("scaled_features"))


def _three_numbers_equal(text: Column, columns) -> Column:
    pieces = F.split(text, ",", -1)
    same = F.lit(True)
    for i, c in enumerate(columns):
        same = same & (pieces.getItem(i).cast("double") == F.col(c).cast("double"))
    return same


def mart_check(columns=NUTRIENTS, lower: float = 0.0, upper: float = 100.0) -> Column:
    """First check a mart row fails, or null when the row is usable."""
    scaled = F.col("scaled_features_str")
    feats = F.col("features_str")
    out = F.lit(False)
    for c in columns:
        v = F.col(c)
        out = out | F.isnan(v) | (v < F.lit(lower)) | (v > F.lit(upper))
    return (F.when(scaled.isNull() | (scaled == F.lit("")), F.lit("no_scaled"))
            .when(~scaled.rlike(THREE_NUMBERS_PATTERN), F.lit("bad_scaled"))
            .when(feats.isNull() | (feats == F.lit("")), F.lit("no_features"))
            .when(~feats.rlike(THREE_NUMBERS_PATTERN) | ~_three_numbers_equal(feats, columns),
                  F.lit("bad_features"))
            .when(out, F.lit("out_of_range")))


def validate_mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows that training or export could not use, with the first failing check."""
    mart = mart_rows(spark, tables_dir)
    return mart.select("mart_id", mart_check().alias("reason")).where(F.col("reason").isNotNull())

"""Profiling jobs: summaries, histograms, densities and samples of the export.

These replace the exploration notebook's driver-side plots with their numbers,
computed where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segkit.operators import clean as C
from segkit.operators.profile import counted, histogram, kernel_density, summary
from segkit.operators.sample import bernoulli_sample, keyed_sample
from segkit.plans.cleaning import clean_products
from segkit.sources.tables import read_table


def summary_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each clean nutrient column."""
    return summary(clean_products(spark, tables_dir), C.NUTRIENTS, exact=True)


def summary_stats_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """As the exact summary, with quartiles approximated to rank error count / accuracy."""
    return summary(clean_products(spark, tables_dir), C.NUTRIENTS, exact=False, accuracy=accuracy)


def sample_summary_stats(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The exact summary over a keyed ten percent sample of products."""
    sampled = keyed_sample(clean_products(spark, tables_dir), "code", fraction, seed)
    return summary(sampled, C.NUTRIENTS, exact=True)


def nutrient_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic equal-width histogram of each nutrient column's raw finite values."""
    long = C.values_long(read_table(spark, tables_dir, "product_rows"))
    values = counted(_finite(long)).persist()
    try:
        return histogram(values, spark).checkpoint()
    finally:
        values.unpersist()


def nutrient_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density curve of each nutrient column's raw finite values."""
    long = C.values_long(read_table(spark, tables_dir, "product_rows"))
    values = counted(_finite(long)).persist()
    try:
        return kernel_density(values, spark, points).checkpoint()
    finally:
        values.unpersist()


def _finite(long: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F
    return long.where(F.abs(F.col("value")) != F.lit(float("inf")))


def sample_products_keyed(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Raw rows whose product code hashes into the sample; the same on any engine."""
    return keyed_sample(read_table(spark, tables_dir, "product_rows"), "code", fraction, seed)


def sample_products_bernoulli(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Raw rows each kept independently with probability ``fraction``."""
    return bernoulli_sample(read_table(spark, tables_dir, "product_rows"), fraction, seed)

"""Feature assembly and standard scaling.

A scaler is the per-feature mean and sample standard deviation (divisor
n - 1).  Fitting is one global aggregate whose partial results are merged
across tasks; only a handful of numbers reach the driver.  Applying a scaler
is column arithmetic against literals, so scoring needs no join and no
broadcast at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Scaler:
    """Mean and sample standard deviation per feature, in vector order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int = 0

    def z(self, i: int, x: Column) -> Column:
        """(x - mean) / std of feature ``i``; zero where std is zero."""
        std = self.stds[i]
        if std == 0.0 or std != std:
            return F.lit(0.0)
        return (x.cast("double") - F.lit(self.means[i])) / F.lit(std)

    def z_columns(self, columns: Sequence[str] | None = None) -> list[Column]:
        """Z-score of each named column (defaults to the scaler's own feature names)."""
        names = self.features if columns is None else tuple(columns)
        return [self.z(i, F.col(c)) for i, c in enumerate(names)]

    def z_vector(self, vec: Column) -> Column:
        """Scaled copy of an array column."""
        return F.array(*[self.z(i, vec.getItem(i)) for i in range(len(self.features))])

    def unscale(self, i: int, z: float) -> float:
        """Map a scaled value of feature ``i`` back to its original unit."""
        return self.means[i] if self.stds[i] == 0.0 else z * self.stds[i] + self.means[i]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The scaler as rows ``(feature, position, mean, std)``."""
        schema = T.StructType([
            T.StructField("feature", T.StringType(), False),
            T.StructField("position", T.IntegerType(), False),
            T.StructField("mean", T.DoubleType(), False),
            T.StructField("std", T.DoubleType(), False),
        ])
        rows = [(f, i, float(m), float(s)) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]
        return spark.createDataFrame(rows, schema)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit mean and sample standard deviation of each column (widened to double).

    A single row gives a standard deviation of zero.  An empty input is an
    error: there is nothing to standardise against.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit a scaler on an empty table: no clean rows to standardise")
    means = tuple(float(row[f"m{i}"]) for i in range(len(columns)))
    stds = tuple(0.0 if row[f"s{i}"] is None or row[f"s{i}"] != row[f"s{i}"] else float(row[f"s{i}"])
                 for i in range(len(columns)))
    return Scaler(tuple(columns), means, stds, n)


def recover_scaler(df: DataFrame, columns: Sequence[str], scaled: Column) -> Scaler:
    """The scaler that made the array ``scaled`` from the columns: for each, the line that fits best.

    Rows where ``scaled`` is null are left out.  A column of equal values is scaled to 0.
    """
    x, z = [F.col(c).cast("double") for c in columns], [F.col("_z")[i] for i in range(len(columns))]
    rows = df.withColumn("_z", scaled).where(F.col("_z").isNotNull())
    stats = rows.agg(F.count(F.lit(1)), *[f for a, b in zip(x, z) for f in (F.avg(a), F.avg(b), F.var_pop(a), F.covar_pop(a, b))]).first()
    if not stats[0]:
        raise ValueError("cannot recover a scaler: no row has scaled values")
    means, stds = [], []
    for i in range(len(columns)):
        mean_x, mean_z, variance, covariance = stats[4 * i + 1:4 * i + 5]
        std = variance / covariance if variance and covariance else 0.0
        means.append(mean_x - mean_z * std)
        stds.append(std)
    return Scaler(tuple(columns), tuple(means), tuple(stds), int(stats[0]))


def scaler_from_rows(rows: Sequence, model_id: int) -> Scaler:
    """Build a scaler from saved ``(feature, position, mean, std)`` rows of one model."""
    by_position = {}
    for r in rows:
        by_position[int(r["position"])] = r
    if not by_position:
        raise ValueError(f"no saved scaler for model {model_id}")
    positions = sorted(by_position)
    if positions != list(range(len(positions))):
        raise ValueError(f"saved scaler of model {model_id} has positions {positions}, expected 0..n-1")
    ordered = [by_position[p] for p in positions]
    return Scaler(tuple(r["feature"] for r in ordered), tuple(float(r["mean"]) for r in ordered),
                  tuple(float(r["std"]) for r in ordered))


def load_saved_scaler(scalers: DataFrame, model_id: int) -> Scaler:
    """Read one model's scaler out of a saved-scalers table (a few rows reach the driver)."""
    rows = (scalers.where(F.col("model_id") == F.lit(model_id))
            .select("feature", "position", "mean", "std").distinct().collect())
    return scaler_from_rows(rows, model_id)


def standardize(df: DataFrame, columns: Sequence[str], scaler: Scaler, out_names: Sequence[str],
                keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns and add the z-score of each column under ``out_names``."""
    zs = [z.alias(o) for z, o in zip(scaler.z_columns(columns), out_names)]
    return df.select(*keep, *zs)

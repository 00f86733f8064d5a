"""Principal components of an ``array<double>`` column.

The sample covariance matrix is computed in one distributed aggregate
(``covar_samp`` for every pair of elements, merged across tasks); only the
d x d matrix and the mean vector reach the driver, where a d x d eigen
decomposition gives the components.  Scores are then plain column arithmetic
on literals: every row is projected in generated code.

Components follow the usual convention of centred PCA: they are the unit
eigenvectors with the largest eigenvalues, each signed so that its element of
largest magnitude is positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segkit.functions.vectors import dot


@dataclass(frozen=True)
class PrincipalComponents:
    mean: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    explained: tuple[float, ...]
    rows: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("component", T.IntegerType(), False),
            T.StructField("loading", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("explained", T.DoubleType(), False),
        ])
        data = [(i + 1, list(c), float(e)) for i, (c, e) in enumerate(zip(self.components, self.explained))]
        return spark.createDataFrame(data, schema)

    def scores(self, vec_col: str, names=("pc1", "pc2")) -> list:
        """Columns of the centred scores of ``vec_col`` on each component."""
        return [dot(F.col(vec_col), c, self.mean).alias(n) for c, n in zip(self.components, names)]


def fit_pca(df: DataFrame, vec_col: str, dim: int, k: int = 2) -> PrincipalComponents:
    """Leading ``k`` components of the sample covariance of ``vec_col`` (vectors of length ``dim``)."""
    v = F.col(vec_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(v.getItem(i)).alias(f"m{i}") for i in range(dim)]
    aggs += [F.covar_samp(v.getItem(i), v.getItem(j)).alias(f"c{i}_{j}")
             for i in range(dim) for j in range(i, dim)]
    row = df.where(v.isNotNull()).agg(*aggs).first()
    n = int(row["n"])
    if n < 2:
        raise ValueError(f"principal components need at least two vectors, got {n}")
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"])
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    total = float(values.sum())
    comps = []
    for idx in order:
        w = vectors[:, idx]
        if w[np.argmax(np.abs(w))] < 0:
            w = -w
        comps.append(tuple(float(x) for x in w))
    explained = tuple(float(values[idx]) / total if total > 0 else 0.0 for idx in order)
    mean = tuple(float(row[f"m{i}"]) for i in range(dim))
    return PrincipalComponents(mean, tuple(comps), explained, n)

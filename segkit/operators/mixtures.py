"""Overlapping clusters: a mixture of normal distributions, fitted by expectation maximisation.

Every round computes each row's share in every component and, from the shares,
the components' weights, means and covariances.  That is one aggregate over
the distinct vectors; some ten numbers a component reach the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segkit.operators.cluster import CentroidModel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Weight, mean and covariance of each component, and the mean log density of the rows it was last held against."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_density: float = float("nan")

    def log_parts(self, x: Sequence[Column]) -> list[Column]:
        """Log of weight times density, per component."""
        out = []
        for w, mean, cov in zip(self.weights, self.means, self.covariances):
            if w <= 0:
                out.append(F.lit(float("-inf")))
                continue
            whiten = np.linalg.inv(np.linalg.cholesky(cov))
            off = [a - F.lit(float(m)) for a, m in zip(x, mean)]
            squares = [sum((off[j] * F.lit(float(whiten[i, j])) for j in range(i + 1)), F.lit(0.0)) for i in range(len(off))]
            scale = math.log(w) + float(np.log(np.diag(whiten)).sum()) - len(off) / 2 * math.log(2 * math.pi)
            out.append(F.lit(scale) - sum((s * s for s in squares), F.lit(0.0)) / 2)
        return out


def with_shares(df: DataFrame, columns: Sequence[str], mixture: Mixture) -> DataFrame:
    """Add ``shares``, the probability of each component given the row, and ``log_density``."""
    parts = df.withColumn("_parts", F.array(*mixture.log_parts([F.col(c) for c in columns])))
    top = parts.withColumn("_top", F.array_max("_parts"))
    each = [F.exp(F.col("_parts")[i] - F.col("_top")) for i in range(len(mixture.weights))]
    total = top.withColumn("_each", F.array(*each)).withColumn("_sum", sum((F.col("_each")[i] for i in range(len(each))), F.lit(0.0)))
    return total.select(*df.columns, F.array(*[F.col("_each")[i] / F.col("_sum") for i in range(len(each))]).alias("shares"),
                        (F.col("_top") + F.log("_sum")).alias("log_density"))


def _from_shares(rows: DataFrame, columns: Sequence[str], k: int, ridge: float, *more: Column) -> tuple[Mixture, list]:
    """The mixture that the rows' ``shares`` define, with ``ridge`` added to each variance, and further aggregates."""
    d, n = len(columns), F.col("n").cast("double")
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    aggs = []
    for c in range(k):
        r = F.col("shares")[c] * n
        aggs += [F.sum(r), *[F.sum(r * F.col(x)) for x in columns], *[F.sum(r * F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]]
    got = rows.agg(*[a.alias(f"a{i}") for i, a in enumerate([*aggs, *more])]).first()
    sums = np.array(got[:len(aggs)], float).reshape(k, -1)
    total = sums[:, 0].sum()
    means, covariances = np.zeros((k, d)), np.tile(np.eye(d), (k, 1, 1))
    for c, s in enumerate(sums):
        if s[0] > 0:
            means[c] = s[1:d + 1] / s[0]
            for (i, j), v in zip(pairs, s[d + 1:]):
                covariances[c, i, j] = covariances[c, j, i] = v / s[0] - means[c, i] * means[c, j]
            covariances[c] += ridge * np.eye(d)
    return Mixture(sums[:, 0] / total, means, covariances), list(got[len(aggs):])


def fit_mixture(df: DataFrame, columns: Sequence[str], start: CentroidModel, ridge: float = 0.001, settled: float = 0.005,
                most_rounds: int = 500) -> Mixture:
    """Fit one component per cluster of ``start`` to the rows' ``columns``.

    Rounds go on until no row's share changes by more than ``settled``.
    """
    k = len(start.ids)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    first = start.nearest(F.array(*columns)).cluster
    rows = counted.withColumn("shares", F.array(*[(first == i).cast("double") for i in start.ids])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mixture, _ = _from_shares(rows, columns, k, ridge)
        before = None
        for turn in range(most_rounds):
            table = with_shares(rows.drop("shares"), columns, mixture)
            if before is not None:
                table = with_shares(table.withColumnsRenamed({"shares": "now", "log_density": "fit"}), columns, before).withColumnsRenamed(
                    {"shares": "old", "log_density": "old_fit", "now": "shares", "fit": "log_density"})
            moved = F.max(F.greatest(*[F.abs(F.col("shares")[i] - F.col("old")[i]) for i in range(k)], F.lit(0.0))) if before else F.lit(1.0)
            following, (density, change) = _from_shares(table, columns, k, ridge, F.sum(F.col("log_density") * F.col("n")) / F.sum("n"), moved)
            mixture = Mixture(mixture.weights, mixture.means, mixture.covariances, density)
            if change <= settled:
                break
            before, mixture = mixture, following
        log.info("mixture after %d rounds, mean log density %.4f: weights %s, means %s, covariances %s", turn + 1, mixture.log_density,
                 mixture.weights.tolist(), mixture.means.tolist(), mixture.covariances.tolist())
        return mixture
    finally:
        rows.unpersist()

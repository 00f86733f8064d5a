"""Energy expected from nutrients, by least squares that gross errors hardly move.

The loss of a row grows with the square of its deviation up to a limit, and in
proportion beyond it.  Between two sets of rows beyond the limit the total loss
is a quadratic, whose smallest point follows from a few sums.  Each step takes
one aggregate over the distinct rows; only those sums reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearFit:
    """Factors of ``inputs`` that predict ``target``, and the number of rows they were learned from."""

    inputs: tuple[str, ...]
    target: str
    factors: tuple[float, ...]
    rows: int

    def expected(self) -> Column:
        return _dot(self.inputs, self.factors)


def _dot(inputs: Sequence[str], factors: Sequence[float]) -> Column:
    return sum((F.col(c).cast("double") * F.lit(float(f)) for c, f in zip(inputs, factors)), F.lit(0.0))


def _sums(rows: DataFrame, inputs: Sequence[str], target: str, factors: np.ndarray, limit: float):
    """Total loss at the factors, its gradient, and its second derivative (counting rows within the limit)."""
    x = [F.col(c).cast("double") for c in inputs]
    n = F.col("n").cast("double")
    table = rows.withColumn("_off", F.col(target).cast("double") - _dot(inputs, factors))
    size = F.abs("_off")
    inside = F.when(size <= limit, n).otherwise(0.0)
    capped = F.greatest(F.least("_off", F.lit(limit)), F.lit(-limit)) * n
    loss = F.when(size <= limit, size * size / 2).otherwise(limit * size - limit * limit / 2) * n
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    row = table.agg(F.sum(loss).alias("loss"), *[F.sum(capped * a).alias(f"g{i}") for i, a in enumerate(x)],
                    *[F.sum(inside * x[i] * x[j]).alias(f"h{i}_{j}") for i, j in pairs]).first()
    curve = np.zeros((len(x), len(x)))
    for i, j in pairs:
        curve[i, j] = curve[j, i] = row[f"h{i}_{j}"]
    return row["loss"], np.array([row[f"g{i}"] for i in range(len(x))]), curve


def fit_robust(df: DataFrame, inputs: Sequence[str], target: str, limit: float, most_steps: int = 100) -> LinearFit:
    """The factors of smallest total loss for ``target``, without a constant.

    If several fit equally well, as when a column is always 0, one of them is
    given.  An empty table gives factors of 0.
    """
    rows = df.groupBy(*inputs, target).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        used = rows.agg(F.sum("n")).first()[0] or 0
        factors = np.zeros(len(inputs))
        if used:
            _, gradient, curve = _sums(rows, inputs, target, factors, float("inf"))
            factors = np.linalg.lstsq(curve, gradient, rcond=1e-12)[0]  # plain least squares to begin with
            loss, gradient, curve = _sums(rows, inputs, target, factors, limit)
            for _ in range(most_steps):
                # A trace of the largest entry keeps the step finite when no row lies within the limit.
                step = np.linalg.lstsq(curve + 1e-9 * max(curve.max(), 1.0) * np.eye(len(inputs)), gradient, rcond=1e-14)[0]
                found = _sums(rows, inputs, target, factors + step, limit)
                while found[0] > loss and np.abs(step).max() > 1e-9:
                    step = step / 2
                    found = _sums(rows, inputs, target, factors + step, limit)
                if found[0] > loss:
                    break
                factors, (loss, gradient, curve) = factors + step, found
                if np.abs(step).max() < 1e-7:
                    break
        fit = LinearFit(tuple(inputs), target, tuple(float(f) for f in factors), int(used))
        log.info("%s from %d rows: %s", target, fit.rows, dict(zip(inputs, fit.factors)))
        return fit
    finally:
        rows.unpersist()

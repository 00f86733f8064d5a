"""Row sampling.

Two forms: Spark's Bernoulli ``sample`` (independent per row, repeatable for a
seed and partitioning), and a keyed sample that keeps a row when a hash of
``seed:key`` falls below a threshold.  The keyed form gives the same rows on
any engine and partitioning, and keeps or drops all rows of a key together.
Both are map-only: no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_hash(key: Column, seed: int) -> Column:
    """First 32 bits of the MD5 of the UTF-8 text ``seed:key``, as an unsigned number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_threshold(fraction: float) -> int:
    """Hash values below this number are kept: floor(fraction * 2^32)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"sample fraction must lie in [0, 1], got {fraction}")
    return int(math.floor(fraction * 2 ** 32))


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hashes below the threshold; repeatable on any engine."""
    return df.where(keyed_hash(F.col(key), seed) < F.lit(keyed_threshold(fraction)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Spark's seeded sampler)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)

"""Feature vectors as ``array<double>`` columns and their text form.

A relational store cannot hold vector columns, so the feature mart keeps each
vector as comma-joined number text (``0.10000000149011612,10.0,1.0``).  These
expressions encode and decode that form with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from segkit.functions.numbers import DECIMAL_PATTERN

# Piece of vector text that decodes: a decimal or exponent number, or the JVM's NaN/Infinity spelling.
VECTOR_PIECE = rf"(?:{DECIMAL_PATTERN}|[+-]?(?:NaN|Infinity))"

# Whole vector text: one or more pieces joined by single commas.
VECTOR_TEXT_PATTERN = rf"^{VECTOR_PIECE}(?:,{VECTOR_PIECE})*\z"


def assemble(columns: Sequence[str]) -> Column:
    """Pack the columns, widened to double, into one array in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def encode_vector(vec: Column) -> Column:
    """Comma-joined text of a double array, no spaces or brackets.

    Each element is printed with the JVM's shortest round-trip spelling, so the
    text decodes to exactly the same doubles.
    """
    return F.array_join(vec.cast("array<string>"), ",")


def decode_vector(text: Column, context: str = "vector text") -> Column:
    """Array of doubles from comma-joined text; null or empty text gives null.

    A piece that is not a number, an empty piece included, stops the job with
    an error naming ``context``; bad data is never turned into a silent null.
    """
    values = F.split(text, ",", -1).cast("array<double>")
    return (F.when(text.isNull() | (text == F.lit("")), F.lit(None).cast("array<double>"))
            .when(~text.rlike(VECTOR_TEXT_PATTERN),
                  F.raise_error(F.concat(F.lit(f"{context}: not a number list: "), text)))
            .otherwise(values))


def squared_distance(vec: Column, point: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed point."""
    total = None
    for i, c in enumerate(point):
        d = vec.getItem(i) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest(vec: Column, centroids: Sequence[Sequence[float]], ids: Sequence[int] | None = None) -> Column:
    """Struct ``(distance, cluster)`` of the nearest fixed centroid.

    ``least`` over ``(squared distance, id)`` structs picks the smallest
    distance and, on ties, the lowest id, all in generated code with no join.
    """
    ids = list(range(len(centroids))) if ids is None else list(ids)
    candidates = [
        F.struct(squared_distance(vec, c).alias("distance"), F.lit(int(i)).alias("cluster"))
        for i, c in zip(ids, centroids)
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)


def dot(vec: Column, weights: Sequence[float], center: Sequence[float] | None = None) -> Column:
    """Dot product of ``vec - center`` with fixed weights."""
    total = None
    for i, w in enumerate(weights):
        x = vec.getItem(i)
        if center is not None:
            x = x - F.lit(float(center[i]))
        term = x * F.lit(float(w))
        total = term if total is None else total + term
    return total

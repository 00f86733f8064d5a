"""Column expressions that read numbers out of free text.

Exported product tables keep every cell as text, so a nutrient value can be
``" 12.3 "``, ``"1,5"``, ``"n/a"``, ``"1.0E2"`` or ``"-Infinity"``.  These
helpers decide, with plain JVM-side expressions, which cells are numbers and
what their values are.  Everything stays inside whole-stage code generation;
no Python runs per row.

A cell is a number when, after trimming surrounding white space, it is an
optional sign followed by digits with an optional decimal point and optional
exponent, or by ``NaN`` / ``Infinity`` in any letter case.  Anything else
(blank, words, units, decimal commas, non-ASCII digits) is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around a cell before it is classified.
WHITESPACE = " \t\n\r\f\u000b"

# Decimal or exponent number, optionally signed; ASCII digits only.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A whole cell that counts as a number (after trimming).
NUMBER_PATTERN = r"(?i)^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|infinity)\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The cell with surrounding ASCII white space removed."""
    return F.trim(_as_column(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or holds only white space."""
    col = _as_column(c)
    return col.isNull() | (trimmed(col) == F.lit(""))


def is_number_text(c: Column | str) -> Column:
    """True when the cell is number text; false for null."""
    return F.coalesce(trimmed(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str, dtype: str = "float") -> Column:
    """The value of a number cell as ``float`` (single precision) or ``double``.

    Number text is converted directly to the target precision, so single
    precision is one correctly rounded step (``100.000001`` becomes 100).
    Spark's cast reads every digit form and every NaN / Infinity spelling of
    the rule except a signed NaN, which is the one case the cast leaves null.
    Cells that are not numbers give null; the expression never fails.
    """
    t = trimmed(c)
    value = F.coalesce(t.try_cast(dtype), F.lit(float("nan")).cast(dtype))
    return F.when(F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False)), value)


def in_range(c: Column | str, lower: float, upper: float) -> Column:
    """True when the value is a non-NaN number inside ``[lower, upper]``."""
    col = _as_column(c)
    return col.isNotNull() & ~F.isnan(col) & (col >= F.lit(lower)) & (col <= F.lit(upper))

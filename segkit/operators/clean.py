"""Cleaning of raw product rows.

The cleaning rule of the feature mart: keep a row when every selected column
holds number text whose single-precision value is not NaN and lies inside the
column's inclusive range.  Each step below is one projection or one filter, so
Catalyst collapses a whole cleaning chain into a single scan stage with column
pruning at the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segkit.functions.numbers import in_range, is_blank, is_number_text, parse_number

# The three nutrient columns used for clustering, in feature-vector order.
NUTRIENTS: tuple[str, ...] = ("fat_100g", "carbohydrates_100g", "proteins_100g")

# Valid range, grams per 100 g, of each clustering nutrient (both bounds inclusive).
NUTRIENT_RANGES: dict[str, tuple[float, float]] = {c: (0.0, 100.0) for c in NUTRIENTS}

# All nutrient text columns of the export, with the range each is profiled against.
PROFILE_RANGES: dict[str, tuple[float, float]] = {
    "energy_100g": (0.0, 4000.0),
    "fat_100g": (0.0, 100.0),
    "carbohydrates_100g": (0.0, 100.0),
    "sugars_100g": (0.0, 100.0),
    "proteins_100g": (0.0, 100.0),
    "salt_100g": (0.0, 100.0),
}



def parse_columns(df: DataFrame, columns: Sequence[str] = NUTRIENTS, keys: Sequence[str] = ("code",),
                  dtype: str = "float") -> DataFrame:
    """Keep ``keys`` and type ``columns`` as numbers; non-number text becomes null.

    No range check happens here: negatives, NaN and infinities stay.
    """
    return df.select(*keys, *[parse_number(c, dtype).alias(c) for c in columns])


def evaluated_once(df: DataFrame, keep: Sequence[str], derived: Mapping[str, Column]) -> DataFrame:
    """``keep`` columns plus ``derived`` ones, computed exactly once per row.

    Catalyst inlines a projected expression into every later filter or
    aggregate that reads it, so a parse used by a range check would run once
    per comparison.  Producing the derived values with ``inline`` of a
    one-element array makes them generator output, which later operators read
    as plain columns; the whole chain stays in one generated-code stage.
    """
    cells = F.struct(*[expr.alias(name) for name, expr in derived.items()])
    return df.select(*keep, F.inline(F.array(cells)))


def mask_out_of_range(df: DataFrame, ranges: Mapping[str, tuple[float, float]] = NUTRIENT_RANGES) -> DataFrame:
    """Null every value outside its inclusive range (NaN and infinities included).

    Columns without a range pass through unchanged; every row is kept.
    """
    replaced = {c: F.when(in_range(c, lo, hi), F.col(c)) for c, (lo, hi) in ranges.items()}
    return df.withColumns(replaced)


def clean_condition(columns: Sequence[str], ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Predicate on typed columns: present, not NaN and inside the range where one is given."""
    cond = F.lit(True)
    for c in columns:
        if c in ranges:
            lo, hi = ranges[c]
            cond = cond & in_range(c, lo, hi)
        else:
            cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def clean_rows(raw: DataFrame, columns: Sequence[str] = NUTRIENTS,
               ranges: Mapping[str, tuple[float, float]] | None = None,
               keys: Sequence[str] = ("code",)) -> DataFrame:
    """Typed, range-checked rows: one projection of parsed values and one filter.

    Repeated input rows stay repeated.  The filter runs on the parsed values,
    after rounding to single precision, so ``100.000001`` is kept as 100.
    """
    ranges = NUTRIENT_RANGES if ranges is None else ranges
    typed = evaluated_once(raw, keys, {c: parse_number(c) for c in columns})
    return typed.where(clean_condition(columns, ranges))


def _cell_flags(columns: Sequence[str]) -> dict[str, Column]:
    """Per column: blank flag, number flag and single-precision value, for :func:`evaluated_once`."""
    out = {}
    for c in columns:
        out[f"_blank_{c}"] = is_blank(c)
        out[f"_number_{c}"] = is_number_text(c)
        out[f"_value_{c}"] = parse_number(c)
    return out


def quarantine_reason(columns: Sequence[str] = NUTRIENTS,
                      ranges: Mapping[str, tuple[float, float]] | None = None) -> Column:
    """First reason a row of :func:`_cell_flags` columns fails cleaning, or null when it is clean.

    Order: all cells empty, some empty, a non-empty cell is not a number,
    a NaN, a value outside its range.
    """
    ranges = NUTRIENT_RANGES if ranges is None else ranges
    all_blank = F.lit(True)
    any_blank = F.lit(False)
    any_unparseable = F.lit(False)
    any_nan = F.lit(False)
    any_out = F.lit(False)
    for c in columns:
        b, v = F.col(f"_blank_{c}"), F.col(f"_value_{c}")
        all_blank = all_blank & b
        any_blank = any_blank | b
        any_unparseable = any_unparseable | ~F.col(f"_number_{c}")
        any_nan = any_nan | F.isnan(v)
        if c in ranges:
            lo, hi = ranges[c]
            any_out = any_out | (v < F.lit(lo)) | (v > F.lit(hi))
    return (F.when(all_blank, F.lit("all_missing"))
            .when(any_blank, F.lit("missing"))
            .when(any_unparseable, F.lit("unparseable"))
            .when(any_nan, F.lit("nan"))
            .when(any_out, F.lit("out_of_range")))


def quarantine_rows(raw: DataFrame, columns: Sequence[str] = NUTRIENTS,
                    ranges: Mapping[str, tuple[float, float]] | None = None,
                    keys: Sequence[str] = ("code",)) -> DataFrame:
    """Every raw row cleaning drops, with its cells as read and the first failing reason."""
    flagged = evaluated_once(raw, [*keys, *columns], _cell_flags(columns))
    return (flagged.select(*keys, *columns, quarantine_reason(columns, ranges).alias("reason"))
            .where(F.col("reason").isNotNull()))


def stage_counts(raw: DataFrame, columns: Sequence[str] = NUTRIENTS,
                 ranges: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """One row: raw rows and the rows surviving each cleaning stage.

    A single global aggregate with partial aggregation per task; only one
    row per task crosses the shuffle.
    """
    return stage_flags(raw, columns, ranges).agg(*stage_count_columns())


def stage_flags(raw: DataFrame, columns: Sequence[str] = NUTRIENTS,
                ranges: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per raw row, whether it has any cell, is complete and is clean (each cell parsed once)."""
    ranges = NUTRIENT_RANGES if ranges is None else ranges
    any_present = F.lit(False)
    for c in columns:
        any_present = any_present | F.col(c).isNotNull()
    typed = evaluated_once(raw, [], {"_any": any_present, **{c: parse_number(c) for c in columns}})
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return typed.select(F.col("_any").alias("any_present"), complete.alias("complete"),
                        (complete & clean_condition(columns, ranges)).alias("clean"))


def stage_count_columns() -> list[Column]:
    """Aggregate expressions over :func:`stage_flags` rows, reusable in streaming."""
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("any_present").alias("any_present_rows"),
        F.count_if("complete").alias("complete_rows"),
        F.count_if("clean").alias("clean_rows"),
    ]


def completeness(raw: DataFrame, ranges: Mapping[str, tuple[float, float]] = PROFILE_RANGES) -> DataFrame:
    """Per column, how many cells are empty, unparseable, NaN, out of range or valid.

    Each cell is parsed once; one global aggregate of 5 x columns counters
    (one row leaves each task) is reshaped into one row per column with ``stack``.
    """
    flags = evaluated_once(raw, [], _cell_flags(list(ranges)))
    aggs = []
    for c, (lo, hi) in ranges.items():
        v, blank, number = F.col(f"_value_{c}"), F.col(f"_blank_{c}"), F.col(f"_number_{c}")
        nan = number & F.isnan(v)
        inside = (v >= F.lit(lo)) & (v <= F.lit(hi))
        aggs += [
            F.count_if(blank).alias(f"{c}__empty"),
            F.count_if(~blank & ~number).alias(f"{c}__unparseable"),
            F.count_if(nan).alias(f"{c}__nan"),
            F.count_if(number & ~F.isnan(v) & ~inside).alias(f"{c}__out"),
            F.count_if(number & ~F.isnan(v) & inside).alias(f"{c}__valid"),
        ]
    wide = flags.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__empty`, `{c}__unparseable`, `{c}__nan`, `{c}__out`, `{c}__valid`" for c in ranges)
    return wide.selectExpr(
        f"stack({len(ranges)}, {parts}) AS (column, empty, unparseable, nan, out_of_range, valid)")


def values_long(raw: DataFrame, columns: Sequence[str] = NUTRIENTS) -> DataFrame:
    """Every number cell of each column as ``(column, value double)``; NaN and non-numbers skipped.

    This is the uncleaned view used for profiling: negatives, values above the
    range and infinities stay, and each column keeps its own rows.
    """
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), parse_number(c, "double").alias("value")) for c in columns
    ])).alias("cell")).select("cell.column", "cell.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))

"""Column profiles: summaries, exact order statistics, histograms and densities.

All profiles work on a long table ``(column, value)`` so one pass serves every
column.  Nothing here collects values: the driver only ever receives per-column
statistics or a bounded number of bucket counts.

Exact order statistics use iterative bucket refinement.  For each wanted rank
the value range known to contain it is cut into ``buckets`` equal-width
buckets; one distributed aggregate counts the values per bucket (partial
aggregation per task, at most ``buckets`` rows per target leave each task),
and the bucket holding the rank becomes the next range.  Each pass narrows the
range by about ``buckets`` times and stops once the range holds one distinct
value, so a few passes give the exact value at any scale, with no sort and no
group that grows with the data.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("stddev", T.DoubleType(), True),
    T.StructField("min", T.DoubleType(), True),
    T.StructField("q25", T.DoubleType(), True),
    T.StructField("q50", T.DoubleType(), True),
    T.StructField("q75", T.DoubleType(), True),
    T.StructField("max", T.DoubleType(), True),
])

QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value double)`` rows for every non-null value of the columns."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                for c in columns])).alias("cell")
    return df.select(cells).select("cell.column", "cell.value").where(F.col("value").isNotNull())


def counted(long: DataFrame) -> DataFrame:
    """Each distinct value once, with its number of rows in ``weight``.

    Jobs that need several passes persist this table, so the raw rows are read and parsed once.
    """
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("weight"))


def _weight(long: DataFrame) -> Column:
    return F.col("weight") if "weight" in long.columns else F.lit(1)


def column_stats(long: DataFrame, deviation: bool = True) -> dict[str, dict]:
    """Count, mean, min and max per column (one row per column reaches the driver).

    The sample deviation takes a second pass; ``deviation=False`` leaves it out.
    """
    w = _weight(long)
    rows = long.groupBy("column").agg(
        F.sum(w).alias("n"), (F.sum(F.col("value") * w) / F.sum(w)).alias("mean"),
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    stats = {r["column"]: {"n": int(r["n"]), "mean": r["mean"], "lo": r["lo"], "hi": r["hi"]} for r in rows}
    if not deviation:
        return stats
    off = F.col("value") - _by_column({c: s["mean"] for c, s in stats.items()})
    squares = {r["column"]: r["s"] for r in long.groupBy("column").agg(F.sum(off * off * w).alias("s")).collect()} \
        if stats else {}
    for c, s in stats.items():
        s["sd"] = math.sqrt(squares[c] / (s["n"] - 1)) if s["n"] > 1 else None
    return stats


def order_statistics(long: DataFrame, wanted: Mapping[str, Sequence[int]], stats: Mapping[str, dict] | None = None,
                     buckets: int = 4096) -> dict[tuple[str, int], float]:
    """Exact k-th smallest value (1-based ranks) of each column's finite values.

    ``wanted`` maps a column to the ranks needed; ranks must lie in 1..n.
    Returns ``{(column, rank): value}``.
    """
    stats = column_stats(long) if stats is None else stats
    state = {}
    for c, ranks in wanted.items():
        n = stats[c]["n"] if c in stats else 0
        for k in ranks:
            if not 1 <= k <= n:
                raise ValueError(f"rank {k} outside 1..{n} for column {c}")
            state[(c, k)] = [float(stats[c]["lo"]), float(stats[c]["hi"]), 0]
    for (c, _), (lo, hi, _) in state.items():
        if not math.isfinite(hi - lo):
            raise ValueError(f"column {c} spans {lo} to {hi}, too wide a range for double precision")
    done = {t: s[0] for t, s in state.items() if s[0] == s[1]}
    while len(done) < len(state):
        open_targets = [t for t in state if t not in done]
        cells = []
        for idx, (c, k) in enumerate(open_targets):
            lo, hi, _ = state[(c, k)]
            x = F.col("value")
            cond = (F.col("column") == F.lit(c)) & (x >= F.lit(lo)) & (x <= F.lit(hi))
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(buckets))),
                        F.lit(buckets - 1)).cast("int")
            cells.append(F.when(cond, F.struct(F.lit(idx).alias("t"), b.alias("b"), x.alias("x"), _weight(long).alias("w"))))
        counted = (long.select(F.explode(F.array(*cells)).alias("cell")).where(F.col("cell").isNotNull())
                   .groupBy("cell.t", "cell.b")
                   .agg(F.sum("cell.w").alias("n"), F.min("cell.x").alias("lo"), F.max("cell.x").alias("hi"))
                   .collect())
        by_target: dict[int, list] = {}
        for r in counted:
            by_target.setdefault(int(r["t"]), []).append(r)
        for idx, target in enumerate(open_targets):
            lo, hi, below = state[target]
            k = target[1]
            seen = below
            for r in sorted(by_target.get(idx, []), key=lambda r: r["b"]):
                if seen + r["n"] >= k:
                    state[target] = [float(r["lo"]), float(r["hi"]), seen]
                    break
                seen += r["n"]
            else:
                raise RuntimeError(f"rank {k} of column {target[0]} not found; input changed between passes")
            if state[target][0] == state[target][1]:
                done[target] = state[target][0]
    return done


def lower_quantile_rank(p: float, n: int) -> int:
    """Rank of the smallest value with at least ``p * n`` values at or below it."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def summary(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per column: count, mean, sample deviation, min, quartiles and max of its values.

    ``exact`` quartiles are values present in the data (smallest value with at
    least p x count values at or below it); otherwise ``percentile_approx`` at
    the given accuracy, whose rank error is at most count / accuracy.
    """
    spark = df.sparkSession
    if exact:
        values = counted(to_long(df, columns)).persist()
        try:
            stats = column_stats(values)
            wanted = {c: sorted({lower_quantile_rank(p, s["n"]) for p in QUARTILES}) for c, s in stats.items()}
            found = order_statistics(values, wanted, stats) if wanted else {}
        finally:
            values.unpersist()
        rows = [(c, s["n"], s["mean"], s["sd"], s["lo"], *[found[(c, lower_quantile_rank(p, s["n"]))] for p in QUARTILES],
                 s["hi"]) for c, s in stats.items()]
        given = {r[0]: r for r in rows}
        return spark.createDataFrame([given.get(c, (c, 0, *[None] * 7)) for c in columns], SUMMARY_SCHEMA)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(columns):
        n = int(row[f"n{i}"])
        if n == 0:
            out.append((c, 0, None, None, None, None, None, None, None))
            continue
        qs = [float(q) for q in row[f"q{i}"]]
        sd = row[f"s{i}"]
        out.append((c, n, float(row[f"m{i}"]), None if sd is None or n < 2 else float(sd),
                    float(row[f"lo{i}"]), *qs, float(row[f"hi{i}"])))
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


def interpolated_quantiles(long: DataFrame, stats: Mapping[str, dict], ps: Sequence[float]) -> dict[str, list]:
    """Linearly interpolated quantiles (position (n - 1) p) of each column, from exact order statistics."""
    wanted = {}
    for c, s in stats.items():
        ranks = set()
        for p in ps:
            h = (s["n"] - 1) * p
            j = math.floor(h)
            ranks.add(j + 1)
            if j + 2 <= s["n"]:
                ranks.add(j + 2)
        wanted[c] = sorted(ranks)
    vals = order_statistics(long, wanted, stats) if wanted else {}
    out = {}
    for c, s in stats.items():
        qs = []
        for p in ps:
            h = (s["n"] - 1) * p
            j = math.floor(h)
            a = vals[(c, j + 1)]
            b = vals[(c, j + 2)] if j + 2 <= s["n"] else a
            qs.append(a + (h - j) * (b - a))
        out[c] = qs
    return out


def histogram_bins(n: int, lo: float, hi: float, iqr: float) -> tuple[int, float, float]:
    """Automatic equal-width bins: (count, first edge, width).

    Width is the smaller of the Sturges width and the Freedman-Diaconis width,
    the latter floored at range / (2 sqrt n); a constant column gets one bin of
    width 1 centred on its value.
    """
    r = hi - lo
    if r == 0:
        return 1, lo - 0.5, 1.0
    sturges = r / (math.log2(n) + 1.0)
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    width = min(sturges, max(fd, r / (2.0 * math.sqrt(n))))
    nbins = max(1, math.ceil(r / width))
    return nbins, lo, r / nbins


def _by_column(values: Mapping[str, object], default=None) -> Column:
    expr = None
    for c, v in values.items():
        expr = F.when(F.col("column") == F.lit(c), F.lit(v)) if expr is None else \
            expr.when(F.col("column") == F.lit(c), F.lit(v))
    return F.lit(default) if expr is None else expr


def histogram(long: DataFrame, spark: SparkSession) -> DataFrame:
    """Equal-width bin counts per column, empty bins included: ``(column, bin, lo, hi, count)``.

    Bins are half-open except the last, which is closed.  Counting is one
    aggregate over ``(column, bin)``; the bin list is a distributed range, so
    neither side is bounded by driver memory.
    """
    stats = {c: s for c, s in column_stats(long, deviation=False).items() if s["n"] > 0}
    if not stats:
        return spark.createDataFrame([], "column string, bin int, lo double, hi double, count bigint")
    quarts = interpolated_quantiles(long, stats, (0.25, 0.75))
    layout = {}
    for c, s in stats.items():
        q25, q75 = quarts[c]
        layout[c] = histogram_bins(s["n"], float(s["lo"]), float(s["hi"]), q75 - q25)
    nb = _by_column({c: v[0] for c, v in layout.items()})
    first = _by_column({c: v[1] for c, v in layout.items()})
    width = _by_column({c: v[2] for c, v in layout.items()})
    constant = {c for c, s in stats.items() if s["lo"] == s["hi"]}
    last_edge = _by_column({c: (v[1] + v[2] if c in constant else float(stats[c]["hi"]))
                            for c, v in layout.items()})
    span = _by_column({c: (1.0 if c in constant else float(stats[c]["hi"]) - float(stats[c]["lo"]))
                       for c in layout})
    x = F.col("value")
    guess = F.least(F.greatest(F.floor((x - first) / span * nb), F.lit(0)), nb - 1)
    lo_of = lambda b: first + b * width
    down = F.when((x < lo_of(guess)) & (guess > 0), guess - 1).otherwise(guess)
    up = F.when((down < nb - 1) & (x >= lo_of(down + 1)), down + 1).otherwise(down)
    counts = (long.select("column", up.cast("int").alias("bin"), _weight(long).alias("_w"))
              .groupBy("column", "bin").agg(F.sum("_w").alias("count")))
    offsets, total = {}, 0
    for c, v in layout.items():
        offsets[c] = total
        total += v[0]
    ids = spark.range(total)
    col_of = None
    for c in sorted(offsets, key=offsets.get, reverse=True):
        col_of = F.when(F.col("id") >= F.lit(offsets[c]), F.lit(c)) if col_of is None else \
            col_of.when(F.col("id") >= F.lit(offsets[c]), F.lit(c))
    bins = ids.select(col_of.alias("column"), F.col("id")).select(
        "column", (F.col("id") - _by_column(offsets)).cast("int").alias("bin"))
    bins = bins.select("column", "bin", lo_of(F.col("bin")).alias("lo"),
                       F.when(F.col("bin") == nb - 1, last_edge).otherwise(lo_of(F.col("bin") + 1)).alias("hi"))
    return (bins.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kernel_density(long: DataFrame, spark: SparkSession, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max of each column.

    Bandwidth is Scott's rule, ``s n^(-1/5)``.  Equal values are grouped first
    (a shuffle of distinct values only), unless ``long`` has them counted already
    (see :func:`counted`).  Then each distinct value is paired
    with every grid point by ``explode`` and adds its weighted kernel there;
    the arithmetic stays in generated code, and per-task partial sums over
    ``(column, point)`` are all that cross the final shuffle.  Columns with
    fewer than two values or zero deviation get no curve.
    """
    stats = {c: s for c, s in column_stats(long).items() if s["n"] >= 2 and s["sd"] and s["sd"] > 0}
    if not stats:
        return spark.createDataFrame([], "column string, point int, x double, density double")
    bw = {c: float(s["sd"]) * s["n"] ** (-0.2) for c, s in stats.items()}
    lo = {c: float(s["lo"]) for c, s in stats.items()}
    hi = {c: float(s["hi"]) for c, s in stats.items()}
    step = {c: (hi[c] - lo[c]) / (points - 1) for c in stats}
    norm = {c: 1.0 / (stats[c]["n"] * bw[c] * math.sqrt(2.0 * math.pi)) for c in stats}
    grouped = ((long if "weight" in long.columns else counted(long)).where(F.col("column").isin(list(stats)))
               .withColumnRenamed("weight", "w"))
    h, first, st, last = _by_column(bw), _by_column(lo), _by_column(step), _by_column(hi)

    def grid_x(j: Column) -> Column:
        return F.when(j == F.lit(points - 1), last).otherwise(first + j * st)

    grid = grouped.select("column", "value", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    kernel = F.col("w") * F.exp(F.lit(-0.5) * F.pow((grid_x(F.col("point")) - F.col("value")) / h, 2))
    sums = grid.groupBy("column", "point").agg(F.sum(kernel).alias("s"))
    return sums.select("column", F.col("point").cast("int").alias("point"),
                       grid_x(F.col("point")).alias("x"), (F.col("s") * _by_column(norm)).alias("density"))

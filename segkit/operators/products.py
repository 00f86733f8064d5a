"""Products across their revisions: current values, values at a given time, and products that are the same.

An export holds a row for every revision of a product, under its code.  Rows
are reduced to one per product with aggregates that combine partial results in
each task, so a code with very many revisions burdens no task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segkit.functions.numbers import in_range, parse_number, trimmed
from segkit.operators import clean as C

TIME = "last_modified_datetime"

# A longest run of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def latest_first(*values: str) -> Column:
    """A struct that is smallest for the latest revision; among ties, for the smallest values, nulls first."""
    return F.struct((-F.unix_micros(TIME)).alias("age"), *values)


def current_rows(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per code with the ``values`` of its latest revision."""
    latest = rows.groupBy("code").agg(F.min(latest_first(*values)).alias("latest"))
    return latest.select("code", *[F.col("latest")[v].alias(v) for v in values])


def latest_clean_values(clean: DataFrame) -> DataFrame:
    """One row per code: time and nutrients of its latest clean revision; works on streams as well."""
    latest = clean.groupBy("code").agg(F.min(latest_first(TIME, *C.NUTRIENTS)).alias("latest"))
    return latest.select("code", *[F.col("latest")[v].alias(v) for v in (TIME, *C.NUTRIENTS)])


def newest_stated_values(rows: DataFrame, ranges=C.NUTRIENT_RANGES) -> DataFrame:
    """One row per code that has every nutrient: each value from the latest revision with a valid one.

    ``revisions`` is the number of different times that the values come from.
    """
    typed = C.evaluated_once(rows, ["code", TIME], {c: parse_number(c) for c in ranges})
    best = typed.groupBy("code").agg(*[F.min(F.when(in_range(c, lo, hi), latest_first(c))).alias(c) for c, (lo, hi) in ranges.items()])
    complete = best.dropna(subset=list(ranges))
    return complete.select("code", *[F.col(c)[c].alias(c) for c in ranges],
                           F.size(F.array_distinct(F.array(*[F.col(c)["age"] for c in ranges]))).alias("revisions"))


def revisions_as_of(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each newly arrived clean revision beside the values that the older export gives for its time.

    Both tables hold raw export rows.  A revision is newly arrived if the older
    export has no row, clean or not, of its code and time.  It is set against the
    latest clean older row before it; later ones don't matter.

    Both exports are put on one time line per product and month, with the last
    values of earlier months carried over, so no product's whole history is sorted in one task.
    """
    at, month = F.unix_micros(TIME).alias("at"), F.date_trunc("month", TIME).alias("month")
    clean = C.clean_condition(C.NUTRIENTS, C.NUTRIENT_RANGES)
    parse = {c: parse_number(c) for c in C.NUTRIENTS}
    old_values = F.struct(F.col(TIME).alias("time"), *C.NUTRIENTS)
    known = (C.evaluated_once(old, ["code", TIME], parse).groupBy("code", TIME)
             .agg(F.min(F.when(clean, old_values)).alias("old")).select("code", TIME, at, month, "old"))
    arrived = C.clean_rows(new, keys=("code", TIME)).select("code", TIME, at, month, F.struct(*C.NUTRIENTS).alias("new"))
    line = known.unionByName(arrived, allowMissingColumns=True)

    in_month = Window.partitionBy("code", "month").orderBy("at")
    earlier = Window.partitionBy("code").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (line.groupBy("code", "month").agg(F.max("old").alias("last"))
               .select("code", "month", F.max("last").over(earlier).alias("carried")))
    placed = line.select("code", TIME, "month", "new",
                         F.last("old", ignorenulls=True).over(in_month.rangeBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.count_if(F.col("new").isNull()).over(in_month.rangeBetween(0, 0)).alias("same_time"))
    fresh = placed.where(F.col("new").isNotNull() & (F.col("same_time") == 0))
    return (fresh.join(carried, ["code", "month"])
            .select("code", TIME, "new.*", F.coalesce("before", "carried").alias("old"))
            .select("code", TIME, *C.NUTRIENTS, F.col("old.time").alias("old_modified_datetime"),
                    *[F.col(f"old.{c}").alias(f"old_{c.removesuffix('_100g')}") for c in C.NUTRIENTS]))


def product_words(products: DataFrame) -> DataFrame:
    """``code`` and the sorted distinct ``words`` of name and brands, joined by spaces.

    Products whose name has no word are left out.
    """
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), 1)
    named = products.where(F.col("product_name").rlike(WORD))
    both = F.concat_ws(" ", "product_name", "brands")
    return named.select("code", F.array_join(F.array_sort(F.array_distinct(words(both))), " ").alias("words"))


def _part_keys(sets: DataFrame, least: float) -> DataFrame:
    """``sets`` (first, words) with the keys by which similar ones meet: of ``whole`` parts, and of parts with a word left out.

    If the smaller of two similar sets has m words, they differ in at most
    m * (1 / least - 1).  Dealt by hash into ``n`` parts, half as many and one more, they
    differ in at most one word of some part.  If that is none of the first parts, one
    of the others is equal: only as many parts as would use up the difference need keys
    with a word left out.  ``marks`` holds 64 bits, each turned over by some of the words.
    """
    differing = lambda m: F.floor(m * F.lit(1 / least - 1) + F.lit(1e-9))

    def parts(m: Column) -> Column:
        needed = F.floor(differing(m) / 2) + 1
        step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(needed)) - 1, F.lit(0)))  # so that sizes share few numbers of parts
        return (F.ceil(needed / step) * step).cast("int")

    size, zero = F.size("words"), F.lit(0).cast("long")
    smallest = F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int")
    # Of the sizes with one number of parts, the largest may differ most.
    smaller = F.filter(F.sequence(smallest, size), lambda m: (m == size) | (parts(m) != parts(m + 1)))
    # If no similar set is smaller, none lacks a word of this one.
    cut = lambda m: F.when(smallest < size, differing(m) + 1 - parts(m)).otherwise(0)
    part = lambda word: F.pmod(word, F.col("n")).cast("int")
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(word, F.lit(64)).cast("int"))
    hashed = sets.select("first", size.alias("size"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                         F.inline(F.transform(smaller, lambda m: F.struct(parts(m).alias("n"), cut(m).alias("cut")))))
    # As output of a generator the parts are made once, not again for every word.
    dealt = hashed.select("*", F.inline(F.array(F.struct(F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.aggregate(
        F.filter("hashes", lambda w: part(w) == i), zero, lambda all_, w: all_.bitwiseXOR(w))).alias("parts")))))
    return dealt.select(
        "first", "size", "n", F.aggregate("hashes", zero, lambda all_, w: all_.bitwiseXOR(bit(w))).alias("marks"),
        F.transform("parts", lambda p, i: F.xxhash64("n", i, p)).alias("whole"),
        F.transform(F.filter("hashes", lambda w: part(w) < F.col("cut")), lambda w: F.xxhash64("n", part(w), F.col("parts")[part(w)].bitwiseXOR(w))).alias("less"))


def sets_to_compare(sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of ``sets`` (first, words) that may share ``least`` of the words found in either; none that do is missing.

    No two sets are equal.  They meet if a part of one equals that part of the other, or would with a word
    left out.  Words that many sets hold don't bring them together on their own.
    """
    keys = _part_keys(sets, least).checkpoint()
    side = lambda name, key: keys.select(F.col("first").alias(name), F.col("size").alias(f"size_{name}"),
                                         F.col("marks").alias(f"marks_{name}"), F.explode(key).alias("key"))
    # A single part is the set itself, which no other one equals.
    others = F.when(F.col("n") > 1, F.concat("whole", "less")).otherwise(F.col("less"))
    most = (F.col("size_a") + F.col("size_b")) * F.lit((1 - least) / (1 + least)) + F.lit(1e-9)
    near = (F.abs(F.col("size_a") - F.col("size_b")) <= most) & (F.bit_count(F.col("marks_a").bitwiseXOR(F.col("marks_b"))) <= most)
    return (side("a", F.col("whole")).join(side("b", others), "key").where((F.col("a") != F.col("b")) & near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """For each word set that is ``wanted``, the most similar other one: ``first``, ``other`` and ``similarity``.

    ``sets`` has first, words (joined by spaces) and wanted.  Small sets that can't
    be as similar without being equal take no part.
    """
    split = lambda text: F.split(text, " ")
    size = F.size(split("words"))
    able = sets.where((size + 1) * F.lit(least) <= size + F.lit(1e-9)).select("first", "words", "wanted")
    side = lambda name: able.select(F.col("first").alias(name), F.col("words").alias(f"words_{name}"), F.col("wanted").alias(f"wanted_{name}"))
    # As output of a generator the shared words are counted once, not at each use of the number.
    pairs = (sets_to_compare(able.select("first", split("words").alias("words")), least).join(side("a"), "a").join(side("b"), "b")
             .where("wanted_a or wanted_b")
             .select("a", "b", "wanted_a", "wanted_b", split("words_a").alias("left"), split("words_b").alias("right"))
             .select("a", "b", "wanted_a", "wanted_b", (F.size("left") + F.size("right")).alias("both"),
                     F.explode(F.array(F.size(F.array_intersect("left", "right")))).alias("shared"))
             .withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared")))
             .where(F.col("similarity") >= least))
    way = lambda first, other: F.struct(F.col(first).alias("first"), F.col(other).alias("other"), F.col(f"wanted_{first}").alias("wanted"))
    each = pairs.select("similarity", F.inline(F.array(way("a", "b"), way("b", "a")))).where("wanted")
    best = F.min(F.struct((-F.col("similarity")).alias("minus"), "other")).alias("best")
    return each.groupBy("first").agg(best).select("first", "best.other", (-F.col("best.minus")).alias("similarity"))


def duplicate_products(products: DataFrame, least: float = 0.8) -> DataFrame:
    """Each product's most similar other one, if at least ``least`` of the words found in either are shared.

    ``products`` has one row per code with product_name and brands.  Products of
    equal words form one set, named by its smallest code, and only different
    sets are compared, so many products of one name don't multiply.  Among
    equally similar products the smallest code is named.
    """
    named = product_words(products).checkpoint()
    sets = named.groupBy("words").agg(F.min("code").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    # Kept, as both uses would move the words of all products again.
    equal = named.join(sets.where("n > 1"), "words").select("code", "first").checkpoint()
    second = equal.where(F.col("code") != F.col("first")).groupBy("first").agg(F.min("code").alias("second"))
    twins = equal.join(second, "first").select(
        "code", F.when(F.col("code") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("duplicate_code"),
        F.lit(1.0).alias("similarity"))
    alike = _similar_sets(sets.select("first", "words", (F.col("n") == 1).alias("wanted")), least).select(
        F.col("first").alias("code"), F.col("other").alias("duplicate_code"), "similarity")
    return twins.unionByName(alike)


def count_by_grade(products: DataFrame) -> DataFrame:
    """Products by country, grade and brand with subtotals: level 3 has all three, level 0 is the total.

    ``products`` has one row per code.  A product sold in several countries counts
    in each, but once in the total: only the row of its first country counts there.
    """
    entries = F.transform(F.split("countries", ","), lambda c: F.regexp_replace(F.lower(trimmed(c)), "^[a-z]{2}:", ""))
    named = F.array_distinct(F.filter(entries, lambda c: c != ""))
    rows = products.select(F.posexplode_outer(named).alias("place", "country"), F.lower("nutriscore_grade").alias("grade"),
                           F.col("brands").alias("brand"))
    counted = rows.rollup("country", "grade", "brand").agg(
        F.grouping_id().alias("missing"), F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("once"))
    level = 3 - F.bit_count("missing")
    return counted.select(level.cast("int").alias("level"), "country", "grade", "brand",
                          F.when(level == 0, F.col("once")).otherwise(F.col("n")).alias("products"))


def _cell(columns: Sequence[Column], width: float) -> Column:
    """A key of the cell that a point lies in."""
    return F.xxhash64(*[F.floor(c / width) for c in columns])


def _first_spacing(points: DataFrame, columns: Sequence[str], spacing: float) -> float:
    """``spacing``, or so many times a third of it that cells hold few points."""
    tried = [spacing / 3 ** i for i in range(8)]
    row = points.agg(F.count(F.lit(1)), *[F.approx_count_distinct(_cell([F.col(c) for c in columns], 2 * s)) for s in tried]).first()
    return next((s for s, cells in zip(tried, row[1:]) if row[0] <= 4 * cells), tried[-1])


def nearest_points(queries: DataFrame, points: DataFrame, columns: Sequence[str], spacing: float = 0.1) -> DataFrame:
    """The nearest of ``points`` to each query: id, nearest (its id) and distance, null without any point.

    Both tables have a unique ``id`` and the ``columns``.  Space is cut into cells twice as
    wide as ``spacing``, and each query compared with the points of the cells that
    lie no farther off than that.  A point found within ``spacing`` is the nearest; the other queries
    go on with three times the spacing.  Where points lie close the first
    spacing is smaller, so that most queries find a point while cells hold few.
    """
    bounds = queries.select(*columns).unionAll(points.select(*columns)).agg(
        *[(F.max(c) - F.min(c)).alias(c) for c in columns]).first()
    widest = max([w for w in bounds if w is not None], default=0.0)
    # Equal points are one, named by the smallest id; equal queries are asked once.
    points = points.groupBy(*columns).agg(F.min("id").alias("nearest")).checkpoint()
    left = queries.select(*columns).distinct()
    spacing = _first_spacing(points, columns, spacing)
    squares = sum(((F.col(c) - F.col(f"{c}_p")) * (F.col(c) - F.col(f"{c}_p")) for c in columns), F.lit(0.0))

    def compared(asked: DataFrame, width: float) -> DataFrame:
        """``asked`` beside each point of the cells around it."""
        here = points.select("nearest", *[F.col(c).alias(f"{c}_p") for c in columns], _cell([F.col(c) for c in columns], width).alias("cell"))
        for c in columns:
            ends = [F.floor((F.col(c) + side * width / 2) / width) for side in (-1, 1)]
            asked = asked.select("*", F.explode(F.sequence(*ends)).alias(f"_{c}"))
        asked = asked.withColumn("cell", F.xxhash64(*[f"_{c}" for c in columns])).drop(*[f"_{c}" for c in columns])
        return asked.join(here, "cell").withColumn("to_point", F.sqrt(squares))

    answers = []
    while True:
        last = spacing > widest
        # The distance alone is a number, of which tasks keep the smallest without sorting; the point is named afterwards.
        closest = compared(left, 2 * spacing).groupBy(*columns).agg(F.min("to_point").alias("distance"))
        closest = closest.where(F.lit(last) | (F.col("distance") <= spacing)).checkpoint()
        found = (compared(closest, 2 * spacing).where("to_point = distance").groupBy(*columns, "distance")
                 .agg(F.min("nearest").alias("nearest")).checkpoint())
        answers.append(found)
        left = left.join(found, list(columns), "left_anti").checkpoint()
        if last or left.isEmpty():
            break
        spacing *= 3
    known = answers[0]
    for a in answers[1:]:
        known = known.unionAll(a)
    return queries.join(known, list(columns), "left").select("id", "nearest", "distance")

"""Secret scan that links the parts of a credential.

Strong matches (assigned passwords and keys, access identifiers, long hex
strings) count by themselves.  Weak ones (an account name, a random-looking
string, a short password, an address) are common in harmless text.  They are
reported only where complementary parts stand close together: an interval join
over scopes of the text finds those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = r"(?i:(password|passwd|secret|token|api_?key))" + _VALUE
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Weak parts: what they are, and the pattern that finds them.
ACCOUNT = r"\b(?i:access_?key_?id|client_?id|key_?id|user_?name|user|login|account)" + _VALUE
RANDOM = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ADDRESS = r"\b(?:https?|ftp|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+"

KINDS = ("assign", "access", "hex", "account", "random", "short", "address")
#: Matches whose positions are added up together.
BLOCK = 256
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: Column | int, value_group: int = 0) -> Column:
    """Spans of all matches, leftmost first, in code points.

    The text between matches and the matches alternate, so their lengths add up
    to positions.  They are added up within blocks, then over the blocks, as a list that
    grows match by match would be copied for each of them.  ``kind`` may depend on the
    length of the value group.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), value_group).alias("value"))
    none = F.array().cast(_SPANS)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        what = kind(F.length(x["value"])) if callable(kind) else F.lit(kind)
        span = F.array(F.struct(start.alias("start"), what.cast("int").alias("kind"), end.alias("end")))
        kept = F.when(x["hit"].isNull() | what.isNull(), none).otherwise(span)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    def place(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    def spans(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda i: F.aggregate(
            F.slice(items, i, BLOCK), F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
        return F.aggregate(blocks, start, place, lambda s: F.flatten(s["blocks"]))

    # as the only element of an array the matches are found once, not again for each block
    return F.when(text.rlike(pattern), F.flatten(F.transform(F.array(found), spans))).otherwise(none)


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Credentials in every text of ``docs``.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one row
    per input row: doc_id and ``spans``, an array of (start, kind, end) in code
    points, end exclusive, sorted by start, with kinds numbered as in ``KINDS``.
    Matches of the first three kinds are always reported.  Of the weak kinds, a
    name of an account needs a secret within ``scope`` characters, a random string
    or a short password needs an account or access identifier, and an address
    needs both.  Weak parts inside a strong match are left out.  A null or empty
    text has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = _matches(text, ASSIGN, lambda n: F.when(n >= 8, 0).when(n >= 4, 5), 2)
    weak = F.concat(_matches(text, ACCOUNT, 3), F.filter(
        _matches(text, RANDOM, 4), lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"]).rlike(
            "(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])")), _matches(text, ADDRESS, 6))
    rows = docs.select("doc_id", F.xxhash64(text).alias("mark"), F.array_sort(F.concat(
        assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2), weak)).alias("found")).checkpoint()

    parts = (rows.where("size(found) > 0").distinct().select("doc_id", "mark", F.inline("found"))
             .withColumn("role", F.when(F.col("kind").isin(1, 3), "account").when(F.col("kind") == 6, "address")
                         .otherwise("secret")))
    bins = F.sequence(F.floor(F.col("start") / scope) - 1, F.floor((F.col("end") - 1) / scope) + 1)
    near = parts.where("role != 'address'").select(
        F.col("doc_id").alias("near_doc"), F.col("mark").alias("near_mark"), F.col("start").alias("near_start"),
        F.col("end").alias("near_end"), F.col("role").alias("near_role"), (F.col("kind") <= 2).alias("near_strong"), F.explode(bins).alias("near_bin"))
    own_bins = F.sequence(F.floor(F.col("start") / scope), F.floor((F.col("end") - 1) / scope))
    open_ = parts.where("kind > 2").withColumn("bin", F.explode(own_bins))
    close = ((F.col("mark") == F.col("near_mark")) & F.col("doc_id").eqNullSafe(F.col("near_doc"))
             & (F.col("bin") == F.col("near_bin")) & (F.col("near_start") < F.col("end") + scope)
             & (F.col("near_end") > F.col("start") - scope))
    has = lambda role: F.bool_or(F.col("near_role") == role)
    inside = F.col("near_strong") & (F.col("near_start") < F.col("end")) & (F.col("near_end") > F.col("start"))
    linked = (open_.join(near, close).groupBy("doc_id", "mark", "start", "kind", "end", "role")
              .agg(has("account").alias("account"), has("secret").alias("secret"), F.bool_or(inside).alias("inside"))
              .where("not inside and case role when 'account' then secret when 'secret' then account else account and secret end")
              .groupBy(F.col("doc_id").alias("near_doc"), F.col("mark").alias("near_mark"))
              .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked")))
    strong = F.filter("found", lambda s: s["kind"] <= 2)
    return (rows.join(linked, (F.col("mark") == F.col("near_mark")) & F.col("doc_id").eqNullSafe(F.col("near_doc")), "left")
            .select("doc_id", F.array_sort(F.concat(strong, F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

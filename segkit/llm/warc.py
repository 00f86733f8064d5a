"""WARC archives: writing pages as records, and reading archives back by byte ranges.

Reading splits the files wherever the version line stands, so one large archive
is read by many tasks.  That line may also stand inside a payload.  So every
piece is only a candidate: it names the offset at which the next record must
start.  The candidates that a chain from the start of their file reaches are
kept; the others are payload of the record before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
PAGE = "urn:x-page:"
#: Keys of revisits, and of records in pieces, that are sent to every task; with more, the texts are shuffled to them.
BROADCAST_KEYS = 1 << 18
_BASE32HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: eight groups of 20 bits, four digits each."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), _BASE32HEX, _BASE32)


def _sent_if_few(keys: DataFrame) -> DataFrame:
    """``keys``, computed once and marked for broadcast if they are few enough."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def write_pages(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as uncompressed archives under ``path``.

    Of the records whose payloads are equal and hold at least ``min_bytes`` bytes,
    the one with the largest page_id is a response with the payload; the others
    are revisits that name it and hold the HTTP header alone.  A null html is an
    empty payload, a null url an empty address.  Rows without a page_id are
    always responses.  Rows that repeat the largest page_id are responses too.
    An existing folder at ``path`` is an error.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"),
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    sums = rows.select("page_id", sha1_base32(F.col("html").cast("binary")).alias("digest"),
                       F.octet_length("html").alias("size"))
    last = (sums.where(F.col("size") >= min_bytes).groupBy("digest", "size")
            .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first < refers_to").drop("first"))
    revisits = (sums.join(last, ["digest", "size"]).where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    rows = (rows.withColumn("digest", sha1_base32(F.col("html").cast("binary")))
            .join(_sent_if_few(revisits), ["page_id", "digest"], "left"))
    line = "\r\n"
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: <{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{line}WARC-Date: {date}{line}WARC-Target-URI: "), "url",
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(
            F.lit(f"{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{line}WARC-Refers-To: <{PAGE}"), F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK), block)
    rows.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "none").text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields, payload size and payload digest of texts that each follow a version line."""
    header = F.substring_index("value", BREAK, 1)
    rows = (pieces.withColumn("header", header).withColumn("header_bytes", F.octet_length("header") + len(BREAK))
            .withColumn("block_bytes", F.expr("try_cast(" + r"regexp_extract(header, '(?i)(?:^|\r\n)Content-Length:[ \t]*([0-9]+)', 1) as long)"))
            .withColumn("_block", F.expr("substring(cast(value as binary), header_bytes + 1, "
                                         "cast(least(block_bytes, 2147483647) as int))")))
    is_http = F.lower(_field("Content-Type")).startswith("application/http")
    http = F.substring_index(F.col("_block").cast("string"), BREAK, 1)
    return (rows.withColumn("_http", F.when(is_http, http))
            .withColumn("payload", F.when(is_http, F.expr("substring(_block, octet_length(_http) + 5)"))
                        .otherwise(F.col("_block")))
            .withColumns({
                "record_type": _field("WARC-Type"), "record_id": _field("WARC-Record-ID"),
                "target_uri": _field("WARC-Target-URI"), "refers_to": _field("WARC-Refers-To"),
                "stated_digest": F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", ""),
                "stated_bytes": F.expr(r"try_cast(regexp_extract(_http, '(?i)\r\nContent-Length:[ \t]*([0-9]+)', 1) as long)"),
                "stored_bytes": F.octet_length("payload").cast("long"), "stored_digest": sha1_base32(F.col("payload"))})
            .drop("_block", "_http", "header"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("lineSep", VERSION).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                    F.octet_length("value").cast("long").alias("bytes"), F.xxhash64("value").alias("mark")))


def _reached(candidates: DataFrame) -> DataFrame:
    """Keep the candidates (file, at, next) that a chain of records from offset 0 of their file reaches.

    Each round follows links twice as long as the round before, so a file with n
    records takes about log2(n) rounds.
    """
    state = candidates.select("file", "at", "next", (F.col("at") == 0).alias("reached")).checkpoint()
    while True:
        ahead = state.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        called = state.where("reached").select("file", F.col("next").alias("at"), F.lit(True).alias("called")).distinct()
        state = (state.join(ahead, ["file", "next"], "left").join(called, ["file", "at"], "left")
                 .select("file", "at", F.col("after").alias("next"),
                         (F.col("reached") | F.coalesce("called", F.lit(False))).alias("reached")).checkpoint())
        if state.where("reached and next is not null").isEmpty():
            return state.where("reached").select("file", "at")


def _real_records(candidates: DataFrame) -> DataFrame:
    """Keep the candidates (file, at, next) that are records: those that a chain from offset 0 of their file reaches.

    Candidates that each name the following one form a run; a chain that enters a
    run goes on to its end.  So only the places where runs are entered are followed,
    which are few: an archive without version lines in its payloads is one run.
    """
    follows = F.lag("next").over(Window.partitionBy("file").orderBy("at")) == F.col("at")
    ordered = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    linked = (candidates.select("file", "at", "next", F.when(follows, 0).otherwise(1).alias("starts"))
              .select("file", "at", "next", F.sum("starts").over(ordered).alias("run")).checkpoint())
    ends = linked.groupBy("file", "run").agg(F.max_by("next", "at").alias("next")).checkpoint()
    entered = linked.join(ends.select("file", F.col("next").alias("at")).distinct(), ["file", "at"], "left_semi")
    entries = (linked.where("at = 0").union(entered).select("file", "run", "at").distinct()
               .join(ends, ["file", "run"]).checkpoint())
    first = entries.join(_reached(entries), ["file", "at"]).groupBy("file", "run").agg(F.min("at").alias("entry"))
    return linked.join(first, ["file", "run"]).where("at >= entry").select("file", "at")


def read_records(spark: SparkSession, path: str, scratch: str, payloads: bool = False) -> DataFrame:
    """All records of the uncompressed archives under ``path``.

    Returns record_id, record_type, target_uri, refers_to, stated_digest and
    stated_bytes (what the headers say of the payload), stored_bytes and
    stored_digest (what the archive holds) and, if asked for, payload.  Candidates'
    offsets are written to the new folder ``scratch``, which all executors share.
    Version lines inside payloads do not start records.  A file that ends early
    gives its last record with fewer stored than stated bytes.
    """
    step = len(VERSION)
    parsed = _parsed(_pieces(spark, path).withColumn("order", F.monotonically_increasing_id()))
    parsed.drop("value", "payload").write.parquet(scratch)
    kept = spark.read.parquet(scratch)
    in_file = Window.partitionBy("file").orderBy("part", "order")
    # what stands before the first version line of a file is no record
    found = (kept.withColumn("at", F.sum(F.col("bytes") + step).over(in_file) - F.col("bytes") - 2 * step)
             .where("at >= 0").withColumn("next", F.col("at") + step + F.col("header_bytes") + F.col("block_bytes")
                                          + len(BREAK)))
    real = _real_records(found).withColumn("real", F.lit(True))
    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    owned = found.join(real, ["file", "at"], "left").withColumn("owner", owner)
    fields = ["record_id", "record_type", "target_uri", "refers_to", "stated_digest", "stated_bytes", "stored_bytes",
              "stored_digest"]
    cut = F.col("bytes") < F.col("header_bytes") + F.col("block_bytes")
    whole = F.lit(False) if payloads else ~F.coalesce(F.max(F.when(F.col("real"), cut)).over(
        Window.partitionBy("file", "owner")), F.lit(True))
    owned = owned.withColumn("whole", whole)
    parts = owned.where("not whole and owner is not null").select("file", "part", "bytes", "mark", "at", "owner").checkpoint()
    key = ["file", "part", "bytes", "mark"]
    texts = _pieces(spark, path).join(_sent_if_few(parts.select(*key).distinct()), key, "left_semi").dropDuplicates(key)
    joined = (parts.join(texts, key).groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("_all"))
              .select(F.array_join("_all.value", VERSION).alias("value")))
    rest = _parsed(joined)
    if payloads:
        return rest.select(*fields, "payload")
    return owned.where("whole and real").select(*fields).unionByName(rest.select(*fields))

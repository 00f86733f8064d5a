"""Structured Streaming versions of the cleaning, scoring and counting jobs.

Arriving export files are read as a file stream.  Each job keeps its progress
in a checkpoint folder, so a restarted query resumes where it stopped.

* Appending jobs (clean, score) write every micro-batch into its own
  ``batch_id=<n>`` folder with overwrite.  A batch replayed after a failure
  replaces its own folder, so no row is lost or written twice.
* Jobs that keep a table with a row per key (counts by word, current products)
  write only the rows that a batch changed.  From time to time all rows are
  gathered into a snapshot, and the changes before it are written over.
* Other counting jobs keep running counts in Spark's checkpointed state store
  (``groupBy`` in complete mode, no watermark: nothing is dropped for lateness).
  Each batch writes all current counts into one of two folders in turn, so the
  counts before it stay readable until it is done, and no older ones pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segkit.operators import clean as C
from segkit.operators import text as X
from segkit.operators.cluster import CentroidModel
from segkit.operators.products import TIME, latest_clean_values

BATCH = "batch_id"


def read_file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or glob) as a stream.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def _batch_writer(targets: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]]):
    """foreachBatch function writing each derived frame into ``<target>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist() if len(targets) > 1 else batch
        try:
            for path, derive in targets:
                derive(cached).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
        finally:
            if cached is not batch:
                cached.unpersist()

    return write


def _start(stream: DataFrame, writer, checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    w = stream.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def start_clean(stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str,
                once: bool = False) -> StreamingQuery:
    """Append cleaned rows to ``clean_dir`` and dropped rows, with their reason, to ``quarantine_dir``."""
    writer = _batch_writer([(clean_dir, C.clean_rows), (quarantine_dir, C.quarantine_rows)])
    return _start(stream, writer, checkpoint, "append", once)


def scored_rows(raw: DataFrame, model: CentroidModel) -> DataFrame:
    """Clean rows scaled with the model's scaler and assigned to its nearest centroid."""
    from segkit.plans.clustering import score_clean_rows
    from segkit.plans.cleaning import Z_NAMES
    return score_clean_rows(C.clean_rows(raw), model).select("code", *Z_NAMES, "cluster", "distance")


def start_score(stream: DataFrame, model: CentroidModel, out_dir: str, checkpoint: str,
                once: bool = False) -> StreamingQuery:
    """Append each arriving clean row with its cluster under a saved model."""
    writer = _batch_writer([(out_dir, lambda b: scored_rows(b, model))])
    return _start(stream, writer, checkpoint, "append", once)


def start_counts(counts: DataFrame, out_dir: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Run a streaming aggregation and keep its current counts under ``out_dir``.

    A batch replayed after a failure writes the same folder again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/turn={batch_id % 2}")

    return _start(counts, write, checkpoint, "complete", once)


def start_table(rows: DataFrame, keys: Sequence[str], out_dir: str, checkpoint: str, once: bool = False,
                snapshot_every: int = 50) -> StreamingQuery:
    """Run a streaming aggregation and keep a table of its current row per key under ``out_dir``.

    A batch writes the rows that it changed.  Every ``snapshot_every`` batches the
    table is first written as a snapshot, into one of two folders in turn, and the
    next changes take the place of the oldest ones.  A batch replayed after a failure writes the
    same folders again.  Rows carry the number of their batch, and the latest row of a key counts,
    so a table read while a folder is replaced holds no older row than its snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        turn, place = divmod(batch_id, snapshot_every)
        if place == 0 and turn:
            snapshot = f"snapshot-{turn % 2}"  # all that the folder holds is in the other snapshot as well
            rows = batch.sparkSession.read.parquet(out_dir).where((F.col("part") != snapshot) & (F.col(BATCH) < batch_id))
            _latest(rows, keys).write.mode("overwrite").parquet(f"{out_dir}/part={snapshot}")
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/part=changes-{turn % 2}-{place}")

    return _start(rows, write, checkpoint, "update", once)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "part")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return latest.select(*keys, "_row.*")


def current_table(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key, as written by :func:`start_table`."""
    return _latest(spark.read.parquet(out_dir), keys).drop(BATCH)


def cluster_count_stream(stream: DataFrame, model: CentroidModel) -> DataFrame:
    return scored_rows(stream, model).groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))


def stage_count_stream(stream: DataFrame) -> DataFrame:
    return C.stage_flags(stream).agg(*C.stage_count_columns())


def current_product_stream(stream: DataFrame) -> DataFrame:
    """Time and nutrients of every product's latest clean row so far; a row is never too late to count."""
    return latest_clean_values(C.clean_rows(stream, keys=("code", TIME)))


def word_count_stream(stream: DataFrame) -> DataFrame:
    return X.word_counts(stream)


def appended(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """All rows appended so far (the batch folder column dropped)."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    return reader.parquet(out_dir).drop(BATCH)


def latest_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current counts: the rows of the latest batch that was written in full."""
    counts = spark.read.parquet(out_dir)
    latest = counts.agg(F.max(BATCH)).first()[0]
    return counts.where(F.col(BATCH) == F.lit(latest)).select(*keys, *values)

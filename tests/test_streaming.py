"""Streaming jobs: batches append once each and restarts resume from the checkpoint."""

from __future__ import annotations

from collections import Counter

from segkit.operators import clean as C
from segkit.operators.cluster import CentroidModel
from segkit.operators.features import Scaler
from segkit.streaming import jobs as S

SCHEMA = "code string, fat_100g string, carbohydrates_100g string, proteins_100g string"
FIRST = [("a", "1", "2", "3"), ("b", "x", "2", "3"), ("a", "1", "2", "3")]
SECOND = [("c", "50", "50", "0"), ("d", None, None, None), ("e", "0", "0", "200")]


def _arrive(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_clean_stream_survives_restart(spark, tmp_path):
    arrivals = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(spark, arrivals, FIRST, "f1")

    def run():
        stream = S.read_file_stream(spark, f"{arrivals}/*", spark.createDataFrame([], SCHEMA).schema)
        S.start_clean(stream, f"{out}/clean", f"{out}/quarantine", ck, once=True).awaitTermination()

    run()
    _arrive(spark, arrivals, SECOND, "f2")
    run()
    run()
    clean = Counter(tuple(r) for r in S.appended(spark, f"{out}/clean").collect())
    batch = Counter(tuple(r) for r in C.clean_rows(spark.createDataFrame(FIRST + SECOND, SCHEMA)).collect())
    assert clean == batch
    reasons = sorted(r["reason"] for r in S.appended(spark, f"{out}/quarantine").collect())
    assert reasons == ["all_missing", "out_of_range", "unparseable"]


def test_running_counts_do_not_double_count(spark, tmp_path):
    arrivals = str(tmp_path / "in")
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    _arrive(spark, arrivals, FIRST, "f1")
    model = CentroidModel([0, 1, 2], [[0.0, 0.0, 0.0], [5.0, 5.0, 0.0], [9.0, 9.0, 9.0]])
    model.scaler = Scaler(C.NUTRIENTS, (0.0, 0.0, 0.0), (10.0, 10.0, 0.0))

    def run():
        stream = S.read_file_stream(spark, f"{arrivals}/*", spark.createDataFrame([], SCHEMA).schema)
        S.start_counts(S.cluster_count_stream(stream, model), f"{out}/clusters", f"{ck}/clusters",
                       once=True).awaitTermination()
        stream = S.read_file_stream(spark, f"{arrivals}/*", spark.createDataFrame([], SCHEMA).schema)
        S.start_counts(S.stage_count_stream(stream), f"{out}/stages", f"{ck}/stages", once=True).awaitTermination()

    run()
    _arrive(spark, arrivals, SECOND, "f2")
    run()
    run()
    clusters = {r["cluster"]: r["rows"] for r in S.latest_counts(spark, f"{out}/clusters", ["cluster"], ["rows"])
                .collect()}
    assert clusters == {0: 2, 1: 1}
    stages = S.latest_counts(spark, f"{out}/stages", [], ["raw_rows", "any_present_rows", "complete_rows",
                                                           "clean_rows"]).first()
    assert tuple(stages) == (6, 5, 4, 3)


def test_counts_stay_compact_and_survive_a_replay(spark, tmp_path):
    arrivals, out, ck = (str(tmp_path / n) for n in ("in", "counts", "ck"))
    schema = spark.createDataFrame([], "text string").schema

    def run():
        stream = S.read_file_stream(spark, f"{arrivals}/*", schema, files_per_batch=1)
        S.start_counts(S.word_count_stream(stream), out, ck, once=True).awaitTermination()

    for i in range(6):
        spark.createDataFrame([(f"same words w{i}",)], schema).coalesce(1).write.parquet(f"{arrivals}/f{i}")
        run()
    want = {"same": 6, "words": 6} | {f"w{i}": 1 for i in range(6)}
    counts = lambda: {r["word"]: r["count"] for r in S.latest_counts(spark, out, ["word"], ["count"]).collect()}
    assert counts() == want and spark.read.parquet(out).count() <= 2 * len(want)
    (tmp_path / "ck" / "commits" / "5").unlink()  # as if the last batch had stopped before it was committed
    (tmp_path / "ck" / "commits" / ".5.crc").unlink(missing_ok=True)
    run()
    assert counts() == want

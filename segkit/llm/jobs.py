"""Text-corpus jobs over the tables of one folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segkit.llm import (contamination, credentials, divergence, language, lines, mixture, nearest, neardup, packing,
                        pseudolikelihood, ranking, substrings, warc)
from segkit.session import scratch_path
from segkit.sources.tables import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that took no part in learning, so that the
    share of right answers among them is a fair measure.
    """
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    dictionaries = language.fit_dictionaries(docs.where(~F.col("held_out")).select("text", "lang"))
    return language.identify(docs.select("doc_id", "held_out", "text"), dictionaries).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removal of passages that earlier documents hold."""
    cut = substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents"), size=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mixture of 1.5 times the corpus takes of every document."""
    return mixture.mix(read_table(spark, tables_dir, "documents"), share=1.5, most=2, weights=(3, 1, 2)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds or refers to."""
    path = scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_records(spark, path, scratch_path(spark, "archive-offsets"))
    number = r"urn:x-page:(-?[0-9]+)"
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.expr(f"try_cast(regexp_extract(record_id, '{number}', 1) as long)").alias("page_id"),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("stored_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("stored_digest")).alias("payload_digest"), "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, '{number}', 1) as long)").alias("refers_to"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of the strong ones."""
    found = credentials.find_credentials(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("spans", lambda s: s["kind"] <= 2)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(credentials.spans_text(strong), 256).alias("base_sha256"),
                        credentials.spans_text(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document, or the same one, holds already."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, scratch_path(spark, "lines"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the place and the similarity of each."""
    return contamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_hash")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies of every document, named by its smallest doc_id."""
    return neardup.near_copies(read_table(spark, tables_dir, "documents")).select("doc_id", "group_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words fit their neighbours, by a network trained on all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudolikelihood.score(docs, pseudolikelihood.fit(docs))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source lie from those of the others in its language, and what sets it apart."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"), scratch_path(spark, "frequent-terms"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranking.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                                  scratch_path(spark, "term-vectors"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), scratch_path(spark, "pieces"))

"""Every job with a SQL statement of its result agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from segkit.operators.clean import NUTRIENTS
from segkit.plans import cleaning, clustering, duckdb_sql as Q, mart, model_reports, products, profiling, streams, text
from tests.support import assert_same_rows, duck

CASES = {
    "clean_products": (cleaning.clean_products, Q.CLEAN_PRODUCTS_SQL),
    "parse_nutrients": (cleaning.parse_nutrients, Q.PARSE_NUTRIENTS_SQL),
    "mask_out_of_range": (cleaning.mask_out_of_range, Q.MASK_OUT_OF_RANGE_SQL),
    "stage_counts": (cleaning.stage_counts, Q.STAGE_COUNTS_SQL),
    "nutrient_completeness": (cleaning.nutrient_completeness, Q.NUTRIENT_COMPLETENESS_SQL),
    "quarantine_bad_rows": (cleaning.quarantine_bad_rows, Q.QUARANTINE_BAD_ROWS_SQL),
    "nutrient_values_long": (cleaning.nutrient_values_long, Q.NUTRIENT_VALUES_LONG_SQL),
    "standardized_nutrients": (cleaning.standardized_nutrients, Q.STANDARDIZED_NUTRIENTS_SQL),
    "assemble_features": (cleaning.assemble_features, Q.ASSEMBLE_FEATURES_SQL),
    "scaler_fit": (cleaning.scaler_fit, Q.SCALER_FIT_SQL),
    "preview_rows": (cleaning.preview_rows, Q.PREVIEW_ROWS_SQL),
    "rows_per_creator": (cleaning.rows_per_creator, Q.ROWS_PER_CREATOR_SQL),
    "import_vectors": (mart.import_vectors, Q.IMPORT_VECTORS_SQL),
    "scale_features": (mart.scale_features, Q.SCALE_FEATURES_SQL),
    "apply_saved_scaler": (mart.apply_saved_scaler, Q.APPLY_SAVED_SCALER_SQL),
    "validate_mart_rows": (mart.validate_mart_rows, Q.VALIDATE_MART_ROWS_SQL),
    "kmeans_predict": (clustering.kmeans_predict, Q.KMEANS_PREDICT_SQL),
    "kmeans_inertia": (clustering.kmeans_inertia, Q.KMEANS_INERTIA_SQL),
    "inertia_by_cluster": (clustering.inertia_by_cluster, Q.INERTIA_BY_CLUSTER_SQL),
    "cluster_sizes": (clustering.cluster_sizes, Q.CLUSTER_SIZES_SQL),
    "cluster_centroids_unscaled": (clustering.cluster_centroids_unscaled, Q.CLUSTER_CENTROIDS_UNSCALED_SQL),
    "score_products_with_saved_model": (clustering.score_products_with_saved_model,
                                        Q.SCORE_PRODUCTS_WITH_SAVED_MODEL_SQL),
    "nutrient_means_by_cluster": (clustering.nutrient_means_by_cluster, Q.NUTRIENT_MEANS_BY_CLUSTER_SQL),
    "nutriscore_by_cluster": (model_reports.nutriscore_by_cluster, Q.NUTRISCORE_BY_CLUSTER_SQL),
    "product_cluster_changes": (model_reports.product_cluster_changes, Q.PRODUCT_CLUSTER_CHANGES_SQL),
    "summary_stats_exact": (profiling.summary_stats_exact, Q.SUMMARY_STATS_EXACT_SQL),
    "sample_summary_stats": (profiling.sample_summary_stats, Q.SAMPLE_SUMMARY_STATS_SQL),
    "sample_products_keyed": (profiling.sample_products_keyed, Q.SAMPLE_PRODUCTS_KEYED_SQL),
    "word_count": (text.word_count, Q.WORD_COUNT_SQL),
    "word_count_by_lang": (text.word_count_by_lang, Q.WORD_COUNT_BY_LANG_SQL),
    "top_words_by_lang": (text.top_words_by_lang, Q.TOP_WORDS_BY_LANG_SQL),
    "token_totals": (text.token_totals, Q.TOKEN_TOTALS_SQL),
    "tokenize_texts": (text.tokenize_texts, Q.TOKENIZE_TEXTS_SQL),
    "write_word_counts_tsv": (text.write_word_counts_tsv, Q.WRITE_WORD_COUNTS_TSV_SQL),
    "product_as_of": (products.product_as_of, Q.PRODUCT_AS_OF_SQL),
    "grade_rollup": (products.grade_rollup, Q.GRADE_ROLLUP_SQL),
    "mart_by_product": (lambda spark, tables: products.mart_by_product(spark, tables).select("code", *NUTRIENTS), Q.NEWEST_STATED_VALUES_SQL),
    "current_products_stream": (streams.current_products_stream, Q.CURRENT_PRODUCTS_SQL),
    "stream_clean_products": (streams.stream_clean_products, Q.CLEAN_PRODUCTS_SQL),
    "stream_score_products": (streams.stream_score_products, Q.SCORE_PRODUCTS_WITH_SAVED_MODEL_SQL),
    "stream_stage_counts": (streams.stream_stage_counts, Q.STAGE_COUNTS_SQL),
    "stream_word_count": (streams.stream_word_count, Q.WORD_COUNT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    want = duck(tables).sql(sql).fetchall()
    assert_same_rows(job(spark, tables), want)

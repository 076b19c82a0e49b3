"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import pytest

from siftwell.queries import (
    catalog,
    catalog_sql,
    crawl,
    crawl_sql,
    evaluation,
    evaluation_sql,
    modelling,
    modelling_sql,
    profiling,
    profiling_sql,
    support,
    support_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    crawl.failed_pages: crawl_sql.FAILED_PAGES,
    catalog.csv_snapshot: catalog_sql.SNAPSHOT_ROWS,
    catalog.parse_fields: catalog_sql.PARSED_FIELDS,
    catalog.clean_catalog: catalog_sql.CLEAN_RECORDS,
    catalog.cleaning_report: catalog_sql.CLEANING_REPORT,
    catalog.convert_currency: catalog_sql.REPRICED_BOOKS,
    catalog.build_dimension: catalog_sql.CATEGORY_DIMENSION,
    catalog.lookup_category_ids: catalog_sql.KEYED_RECORDS,
    catalog.catalog_load: catalog_sql.LOADED_BOOKS,
    catalog.check_constraints: catalog_sql.CONSTRAINT_VIOLATIONS,
    catalog.clustered_books: catalog_sql.ALL_BOOKS,
    catalog.category_counts: catalog_sql.CATEGORY_COUNTS,
    catalog.compare_scrape_runs: catalog_sql.RUN_DIFFERENCES,
    catalog.books_in_stock: catalog_sql.BOOKS_IN_STOCK,
    catalog.most_expensive_books: catalog_sql.MOST_EXPENSIVE_BOOKS,
    catalog.distinct_categories: catalog_sql.DISTINCT_CATEGORIES,
    catalog.well_rated_midprice_books: catalog_sql.WELL_RATED_MIDPRICE_BOOKS,
    catalog.top_books_per_category: catalog_sql.TOP_BOOKS,
    catalog.rank_books_in_category: catalog_sql.RANKED_BOOKS,
    catalog.sort_books: catalog_sql.SORTED_BOOKS,
    catalog.catalog_reports: catalog_sql.STANDARD_REPORTS,
    catalog.ranking_cross_check: catalog_sql.RANKING_AGREEMENT,
    profiling.head_rows: profiling_sql.FIRST_ROWS,
    profiling.table_info: profiling_sql.TABLE_INFO,
    profiling.describe_table: profiling_sql.SUMMARY_STATISTICS,
    profiling.missing_report: profiling_sql.MISSING_REPORT,
    profiling.missing_policy: profiling_sql.POLICY_DECISIONS,
    profiling.clean_passengers: profiling_sql.CLEAN_PASSENGERS,
    profiling.impute_median: profiling_sql.MEDIAN_IMPUTED,
    profiling.iqr_outliers: profiling_sql.OUTLIER_COUNTS,
    profiling.central_tendency: profiling_sql.FARE_CENTRAL_TENDENCY,
    profiling.survival_rates: profiling_sql.SURVIVAL_RATES,
    profiling.correlation_matrix: profiling_sql.CORRELATIONS,
    profiling.top_correlations: profiling_sql.TOP_CORRELATIONS,
    profiling.histogram: profiling_sql.HISTOGRAM,
    profiling.standardized_histogram: profiling_sql.STANDARDIZED_HISTOGRAM,
    profiling.box_stats: profiling_sql.BOX_PLOT_STATS,
    profiling.pair_density: profiling_sql.PAIR_COUNTS,
    profiling.kde_by_group: profiling_sql.DENSITIES,
    profiling.standardization_report: profiling_sql.STANDARDIZATION_CHECK,
    profiling.passenger_eda: profiling_sql.FINDINGS,
    modelling.class_balance: modelling_sql.CLASS_BALANCE,
    modelling.stratified_folds: modelling_sql.FOLDS,
    modelling.fit_preprocessor: modelling_sql.PREPROCESSOR_PARAMS,
    modelling.encode_features: modelling_sql.ENCODED_PASSENGERS,
    modelling.class_weights: modelling_sql.CLASS_WEIGHTS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.best_model: evaluation_sql.BEST_MODEL,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.residual_profile: evaluation_sql.RESIDUAL_PROFILE,
    support.cosine_topk: support_sql.NEAREST_DOCUMENTS,
    support.rejected_requests: support_sql.REJECTED_REQUESTS,
    support.classify_intent: support_sql.KEYWORD_INTENTS,
    support.classify_with_model: support_sql.MODEL_INTENTS,
    support.intent_agreement: support_sql.INTENT_AGREEMENT,
    support.answer_questions: support_sql.TEMPLATE_ANSWERS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


QUERIES_WITH_LOOKUPS = [
    catalog.lookup_category_ids,
    catalog.rank_books_in_category,
    catalog.compare_scrape_runs,
    profiling.box_stats,
    modelling.class_weights,
    evaluation.residual_profile,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_LOOKUPS, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_with_broadcasts_disabled(
    spark, rough_dir, no_broadcasts, query
):
    assert_matches_sql(query(spark, rough_dir), REFERENCE_SQL[query], rough_dir)

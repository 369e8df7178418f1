"""Tests that each query with a DuckDB reference statement returns exactly the same columns and rows."""

import pytest

from latecast.queries import (
    evaluation,
    evaluation_sql,
    leakage,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, settings

REFERENCE_SQL = {
    tables.dominant_payment: tables_sql.DOMINANT_PAYMENT,
    tables.zip_centroids: tables_sql.ZIP_CENTROIDS,
    tables.last_review_per_order: tables_sql.LAST_REVIEW_PER_ORDER,
    tables.product_size_features: tables_sql.PRODUCT_SIZE_FEATURES,
    tables.seller_customer_distance: tables_sql.SELLER_CUSTOMER_DISTANCE,
    tables.master_base: tables_sql.MASTER_BASE,
    tables.consolidated_base: tables_sql.CONSOLIDATED_BASE,
    tables.consolidated_preview: tables_sql.CONSOLIDATED_PREVIEW,
    tables.deadline_features: tables_sql.DEADLINE_FEATURES,
    tables.processed_features: tables_sql.PROCESSED_FEATURES,
    tables.seller_history_point_in_time: tables_sql.SELLER_HISTORY_POINT_IN_TIME,
    profiles.row_count_audit: profiles_sql.ROW_COUNT_AUDIT,
    profiles.unmatched_key_audit: profiles_sql.UNMATCHED_KEY_AUDIT,
    profiles.label_flag_summary: profiles_sql.LABEL_FLAG_SUMMARY,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    profiles.schema_null_profile: profiles_sql.SCHEMA_NULL_PROFILE,
    profiles.describe_numeric: profiles_sql.DESCRIBE_NUMERIC,
    profiles.describe_cleaned_features: profiles_sql.DESCRIBE_CLEANED_FEATURES,
    profiles.describe_text_and_time: profiles_sql.DESCRIBE_TEXT_AND_TIME,
    profiles.state_agreement: profiles_sql.STATE_AGREEMENT,
    profiles.outlier_audit: profiles_sql.OUTLIER_AUDIT,
    profiles.size_stats_by_label: profiles_sql.SIZE_STATS_BY_LABEL,
    profiles.delivery_durations: profiles_sql.DELIVERY_DURATIONS,
    profiles.box_stats_by_label: profiles_sql.BOX_STATS_BY_LABEL,
    profiles.distance_histogram: profiles_sql.DISTANCE_HISTOGRAM,
    profiles.distance_density: profiles_sql.DISTANCE_DENSITY,
    profiles.seller_rate_histogram: profiles_sql.SELLER_RATE_HISTOGRAM,
    profiles.comment_profile: profiles_sql.COMMENT_PROFILE,
    reports.late_by_customer_state: reports_sql.LATE_BY_CUSTOMER_STATE,
    reports.late_by_seller_state: reports_sql.LATE_BY_SELLER_STATE,
    reports.late_by_distance: reports_sql.LATE_BY_DISTANCE,
    reports.late_by_product_size: reports_sql.LATE_BY_PRODUCT_SIZE,
    reports.late_by_category: reports_sql.LATE_BY_CATEGORY,
    reports.late_by_payment: reports_sql.LATE_BY_PAYMENT,
    reports.worst_sellers: reports_sql.WORST_SELLERS,
    reports.late_by_review_score: reports_sql.LATE_BY_REVIEW_SCORE,
    reports.chronic_late_sellers: reports_sql.CHRONIC_LATE_SELLERS,
    reports.late_by_month: reports_sql.LATE_BY_MONTH,
    reports.late_by_price_decile: reports_sql.LATE_BY_PRICE_DECILE,
    reports.late_by_route_rollup: reports_sql.LATE_BY_ROUTE_ROLLUP,
    reports.exploration_report: reports_sql.EXPLORATION_REPORT,
    preparation.ordinal_encode: preparation_sql.ORDINAL_ENCODE,
    preparation.dummy_columns: preparation_sql.DUMMY_COLUMNS,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.approx_roc_auc: evaluation_sql.APPROX_ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLD,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAM,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.risk_by_state_and_month: evaluation_sql.RISK_BY_STATE_AND_MONTH,
    leakage.seller_history_leak_audit: evaluation_sql.SELLER_HISTORY_LEAK_AUDIT,
    streams.stream_late_by_state: streams_sql.STATE_RATES,
    streams.stream_daily_deliveries: streams_sql.DAILY_DELIVERIES,
    streams.stream_last_review_upsert: streams_sql.LAST_REVIEWS_WITH_COUNTS,
    streams.stream_seller_history: streams_sql.SELLER_RECORDS,
    streams.stream_late_by_review_score: reports_sql.LATE_BY_REVIEW_SCORE,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_realistic_tables(spark, medium, query):
    assert_matches_sql(query(spark, medium), medium, REFERENCE_SQL[query])


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_table_conf(spark, awkward, query):
    with settings(spark, LARGE_TABLE_CONF):
        assert_matches_sql(query(spark, awkward), awkward, REFERENCE_SQL[query])


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty, query):
    assert_matches_sql(query(spark, empty), empty, REFERENCE_SQL[query])

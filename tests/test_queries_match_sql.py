import pytest

from paylens.queries import (
    deliveries,
    distributions,
    evaluation,
    features,
    models,
    profiles,
    reports,
    storage,
    streams,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    reports.top_physicians: reports.TOP_PHYSICIANS_SQL,
    reports.top_physicians_per_year: reports.TOP_PHYSICIANS_PER_YEAR_SQL,
    reports.top_encoded_payees: reports.TOP_ENCODED_PAYEES_SQL,
    reports.totals_by_physician: reports.TOTALS_BY_PHYSICIAN_SQL,
    reports.physician_totals_joined: reports.JOINED_TOTALS_SQL,
    reports.physician_totals_per_source: reports.TOTALS_PER_SOURCE_SQL,
    reports.research_exceeds_general: reports.RESEARCH_EXCEEDS_GENERAL_SQL,
    reports.larger_research_per_payment: reports.LARGER_RESEARCH_SQL,
    reports.payments_with_ownership: reports.PAYMENTS_WITH_OWNERSHIP_SQL,
    reports.join_fanout_audit: reports.JOIN_FANOUT_SQL,
    reports.disputed_payments: reports.DISPUTED_PAYMENTS_SQL,
    reports.research_by_investigator: reports.RESEARCH_BY_INVESTIGATOR_SQL,
    reports.conflicts_of_interest: reports.CONFLICTS_OF_INTEREST_SQL,
    deliveries.validate_payment_files: deliveries.FILE_VALIDATION_SQL,
    deliveries.faulty_payment_lines: deliveries.FAULTY_LINES_SQL,
    deliveries.label_shift_audit: deliveries.LABEL_SHIFTS_SQL,
    storage.convert_to_parquet: storage.CONTROL_TOTALS_SQL,
    storage.describe_tables: storage.TABLE_COLUMNS_SQL,
    features.features_full: features.FEATURES_FULL_SQL,
    features.features_capped: features.FEATURES_CAPPED_SQL,
    features.features_fnv: features.FEATURES_FNV_SQL,
    features.label_crosscheck: features.LABEL_CROSSCHECK_SQL,
    features.features_indexed: features.FEATURES_INDEXED_SQL,
    features.profile_feature_table: features.FEATURE_PROFILE_SQL,
    features.drop_incomplete: features.COMPLETE_FEATURES_SQL,
    features.assemble_features: features.ASSEMBLED_FEATURES_SQL,
    features.slice_payment_fields: features.PAYMENT_SLICES_SQL,
    features.encode_hash32: features.HASH32_CODE_BOOK_SQL,
    features.encode_fnv64: features.FNV64_CODE_BOOK_SQL,
    features.hash_collision_audit: features.HASH_COLLISIONS_SQL,
    features.index_categories: features.CATEGORY_INDEXES_SQL,
    features.dispute_rate_by_category: features.DISPUTE_RATES_SQL,
    profiles.class_balance: profiles.CLASS_BALANCE_SQL,
    profiles.dispute_status_counts: profiles.STATUS_COUNTS_SQL,
    profiles.null_profile: profiles.NULL_PROFILE_SQL,
    profiles.feature_correlations: profiles.FEATURE_CORRELATIONS_SQL,
    distributions.histogram_fixed: distributions.FIXED_HISTOGRAM_SQL,
    distributions.histogram_auto: distributions.AUTOMATIC_HISTOGRAM_SQL,
    distributions.box_stats: distributions.BOX_STATS_SQL,
    distributions.density_2d: distributions.DENSITY_SQL,
    models.score_with_coefficients: models.IMPORTED_MODEL_SCORES_SQL,
    models.request_drift: models.REQUEST_DRIFT_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.area_under_roc: evaluation.AREA_UNDER_ROC_SQL,
    evaluation.pr_curve: evaluation.PR_CURVE_SQL,
    evaluation.area_under_pr: evaluation.AREA_UNDER_PR_SQL,
    evaluation.prediction_rmse: evaluation.PREDICTION_ERRORS_SQL,
    streams.stream_load_files: streams.LOADED_FILES_SQL,
    streams.stream_features: features.FEATURES_FULL_SQL,
    streams.stream_top_physicians: reports.TOP_PHYSICIANS_SQL,
    streams.stream_monthly_disputes: streams.MONTHLY_DISPUTES_SQL,
    streams.stream_latest_records: streams.LATEST_RECORDS_SQL,
    streams.stream_score_requests: streams.SCORED_REQUESTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, any_data_dir, query):
    assert_matches_sql(query(spark, any_data_dir), SQL_BY_QUERY[query], any_data_dir)

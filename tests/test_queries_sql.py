"""Check each deterministic built-in query against its DuckDB reference SQL, on both regular and dirty data."""

import pytest

from tabrisk.queries import (
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    metrics,
    metrics_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
)
from tests.support import assert_same_table, computed_ahead, data_dir, run_sql

REFERENCE_SQL = {
    profiling.profile_training_data: profiling_sql.ALL_REPORT_METRICS,
    inputs.read_application_csv: inputs_sql.VALIDATED_RECORDS,
    inputs.infer_csv_types: inputs_sql.INFERRED_TYPES,
    inputs.dedup_applications: inputs_sql.DISTINCT_APPLICATIONS,
    inputs.duplicate_row_report: inputs_sql.DUPLICATES_PER_TABLE,
    inputs.history_link_audit: inputs_sql.HISTORY_FOREIGN_KEY_AUDIT,
    features.applicant_features: features_sql.ENRICHED_APPLICANTS_OVERVIEW,
    features.bureau_balance_history: features_sql.CREDIT_HISTORIES,
    features.bureau_features: features_sql.BUREAU_FEATURES,
    features.previous_application_measures: features_sql.PREVIOUS_APPLICATION_MEASURES,
    features.top_goods_category: features_sql.TOP_GOODS_CATEGORIES,
    features.previous_application_features: features_sql.PREVIOUS_APPLICATION_FEATURES,
    features.card_statement_measures: features_sql.CARD_STATEMENT_MEASURES,
    features.card_features: features_sql.CARD_FEATURES,
    features.payment_measures: features_sql.PAYMENT_MEASURES,
    features.installment_features: features_sql.INSTALLMENT_FEATURES,
    features.pos_cash_features: features_sql.POS_CASH_FEATURES,
    features.loan_payment_rollup: features_sql.PAYMENTS_PER_LOAN,
    cleaning.clean_features: cleaning_sql.CLEANED_FEATURES,
    cleaning.clean_keep_missing: cleaning_sql.UNIMPUTED_FEATURES,
    cleaning.clean_with_frozen_statistics: cleaning_sql.NEW_BATCH_CLEANED_WITH_TRAINING_STATS,
    cleaning.clean_forms: cleaning_sql.CLEANED_FORMS,
    cleaning.map_values: cleaning_sql.MAPPED_CODES,
    cleaning.impute_by_rule: cleaning_sql.IMPUTED_BY_RULE,
    cleaning.merge_rare_categories: cleaning_sql.RARE_CATEGORIES_MERGED,
    cleaning.parse_money: cleaning_sql.PARSED_AMOUNTS,
    cleaning.coerce_types: cleaning_sql.CAST_CREDITS,
    cleaning.clip_quantiles: cleaning_sql.CLIPPED_CREDITS,
    cleaning.trim_quantiles: cleaning_sql.TRIMMED_APPLICANTS,
    encoding.feature_matrix: encoding_sql.MATRIX_CELLS,
    encoding.standard_scale: encoding_sql.SCALED,
    encoding.one_hot_encode: encoding_sql.ONE_HOT_ENCODED,
    encoding.frequency_encode: encoding_sql.FREQUENCY_ENCODED,
    encoding.target_encode: encoding_sql.TARGET_ENCODED,
    encoding.ordinal_encode: encoding_sql.ORDINAL_ENCODED,
    encoding.quantile_bin: encoding_sql.QUANTILE_BINNED,
    encoding.encode_table: encoding_sql.ENCODED_TABLE,
    sampling.minority_neighbors: sampling_sql.NEAREST_DEFAULTERS,
    sampling.enn_clean: sampling_sql.ENN_FLAGS,
    metrics.classification_metrics: metrics_sql.SCORE_METRICS,
    metrics.confusion_matrix: metrics_sql.CONFUSION_COUNTS,
    metrics.roc_curve: metrics_sql.ROC_POINTS,
    metrics.pr_curve: metrics_sql.PRECISION_RECALL_POINTS,
    metrics.score_leaderboard: metrics_sql.RANKED_SCORES,
    profiling.preview_features: profiling_sql.MATRIX_PREVIEW,
    profiling.describe_features: profiling_sql.FEATURE_STATISTICS,
    profiling.missing_profile: profiling_sql.MISSING_RATES,
    profiling.missing_correlation: profiling_sql.MISSING_CORRELATIONS,
    profiling.feature_correlations: profiling_sql.ALL_CORRELATIONS,
    profiling.strong_correlations: profiling_sql.STRONG_CORRELATIONS,
    profiling.label_correlation: profiling_sql.LABEL_CORRELATIONS,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.feature_histograms: profiling_sql.HISTOGRAM_BINS,
    profiling.batch_profile_comparison: profiling_sql.FEATURE_DRIFT,
}


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with computed_ahead(
        REFERENCE_SQL, lambda query: query(spark, folder).toArrow()
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, folder, query):
    assert_same_table(result_of(query), run_sql(REFERENCE_SQL[query], folder))

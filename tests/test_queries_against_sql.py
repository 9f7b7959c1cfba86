"""Compare every query that has a SQL equivalent with DuckDB, on typical and edge-case data."""

import pytest

from shelfcast.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    imputation,
    imputation_sql,
    ingestion,
    ingestion_sql,
    linear,
    linear_sql,
    panel,
    panel_sql,
    predictions,
    predictions_sql,
    selection,
    selection_sql,
    updates,
    updates_sql,
    validation,
    validation_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.ingest_sales_csv: ingestion_sql.ACCEPTED_SALES_LINES,
    ingestion.ingest_requests_csv: ingestion_sql.DISTINCT_CSV_REQUESTS,
    ingestion.prune_columns: ingestion_sql.PRUNED_SALES,
    ingestion.column_audit: ingestion_sql.COLUMN_AUDIT,
    ingestion.measure_correlations: ingestion_sql.MEASURE_CORRELATIONS,
    panel.collapse_duplicates: panel_sql.MONTHLY_PANEL,
    panel.period_spine: panel_sql.PERIOD_SPINE,
    panel.densify_periods: panel_sql.PANEL_PADDED_BY_PERIOD,
    panel.densify_items: panel_sql.PANEL_PADDED_BY_CODE,
    panel.new_items: panel_sql.NEW_ITEMS,
    panel.encode_items: panel_sql.ENCODED_ITEMS,
    features.build_features: features_sql.FEATURE_PANEL,
    features.context_snapshot: features_sql.LATEST_FEATURE_ROWS,
    features.relative_to_median: features_sql.RELATIVE_VALUES,
    features.lead_targets: features_sql.LABELLED_PANEL,
    features.rolling_median: features_sql.ROLLING_MEDIANS,
    features.seasonal_features: features_sql.SEASONAL_TERMS,
    features.lookback_block_targets: features_sql.BLOCK_LABELS,
    features.mask_cold_start: features_sql.MASKED_PANEL,
    features.padded_calendar_features: features_sql.PADDED_CALENDAR_FEATURES,
    features.inventory_features: features_sql.INVENTORY_FEATURES,
    imputation.item_medians: imputation_sql.ITEM_MEDIANS,
    imputation.period_medians: imputation_sql.PERIOD_MEDIANS,
    imputation.impute_fit: imputation_sql.FILLED_FEATURE_PANEL,
    imputation.impute_apply: imputation_sql.FILLED_FEED_PANEL,
    imputation.extend_context: imputation_sql.EXTENDED_CONTEXT,
    imputation.scoring_context: imputation_sql.SCORING_ROWS,
    selection.standardize: selection_sql.STANDARDIZED_FEATURES,
    validation.group_kfold: validation_sql.PERIOD_FOLDS,
    validation.walk_forward_splits: validation_sql.BACKTEST_WINDOWS,
    validation.distinct_item_counts: validation_sql.WINDOW_ITEM_COUNTS,
    predictions.forecast_calendar: predictions_sql.FORECAST_CALENDAR,
    predictions.unpivot_horizons: predictions_sql.LABELLED_STEPS,
    predictions.unpivot_forecasts: predictions_sql.LATEST_FORECAST_STEPS,
    predictions.align_predictions: predictions_sql.ALIGNED_FINAL_STEP,
    predictions.blend_predictions: predictions_sql.BLENDS,
    predictions.block_mean: predictions_sql.BLOCK_MEANS,
    predictions.forecast_export: predictions_sql.LATEST_REQUESTED_BLENDS,
    evaluation.holdout_error: evaluation_sql.HOLDOUT_ERRORS,
    evaluation.mae_by_horizon: evaluation_sql.ERRORS_BY_STEP,
    evaluation.mae_by_fold: evaluation_sql.META_ERRORS_BY_FOLD,
    evaluation.mae_pooled: evaluation_sql.POOLED_ERRORS,
    evaluation.mae_blended: evaluation_sql.MEMBER_AND_BLEND_ERRORS,
    evaluation.custom_criterion: evaluation_sql.ERRORS_BY_CRITERION,
    linear.oof_predict_single: linear_sql.OUT_OF_FOLD_SLOPES,
    updates.merge_sales_feed: updates_sql.MERGED_PANEL,
    updates.refresh_features: updates_sql.REFRESHED_FEATURE_PANEL,
    updates.stream_csv_ingest: updates_sql.CSV_FILE_RECORDS,
    updates.stream_panel_upsert: updates_sql.FEED_PANEL,
    updates.stream_context_refresh: updates_sql.LATEST_ITEM_STATES,
    updates.stream_new_items: updates_sql.NEWLY_REPORTED_ITEMS,
    updates.stream_forecast_error: updates_sql.ERRORS_BY_REPORTED_MONTH,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

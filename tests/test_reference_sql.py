"""Every report with reference SQL matches DuckDB on the smallest tables and
on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from shopcast.plans import dashboard, features, ingest, preparation, profiling, reporting
from tests.oracle import assert_matches_sql

CASES = [
    (features.units_with_lags, features.UNITS_WITH_LAGS_SQL),
    (features.build_features, features.BUILD_FEATURES_SQL),
    (features.monthly_sales, features.MONTHLY_SALES_SQL),
    (features.monthly_price, features.MONTHLY_PRICE_SQL),
    (features.monthly_category, features.MONTHLY_CATEGORY_SQL),
    (features.monthly_panel_table, features.MONTHLY_PANEL_SQL),
    (features.series_stats, features.SERIES_STATS_SQL),
    (features.sales_lags, features.SALES_LAGS_SQL),
    (features.price_deviation, features.PRICE_DEVIATION_SQL),
    (features.category_mean, features.CATEGORY_MEAN_SQL),
    (features.category_trend, features.CATEGORY_TREND_SQL),
    (features.category_rank, features.CATEGORY_RANK_SQL),
    (features.category_features_by_row_count, features.CATEGORY_FEATURES_BY_ROW_COUNT_SQL),
    (features.row_ids, features.ROW_IDS_SQL),
    (features.modal_labels, features.MODAL_LABELS_SQL),
    (ingest.raw_ingest, ingest.RAW_INGEST_SQL),
    (ingest.clean_daily_sales, ingest.CLEAN_SALES_SQL),
    (ingest.translate_names, ingest.TRANSLATE_NAMES_SQL),
    (ingest.translate_item_names, ingest.TRANSLATE_ITEM_NAMES_SQL),
    (ingest.enrich_daily_sales, ingest.ENRICH_SALES_SQL),
    (ingest.filter_price_outliers, ingest.PRICE_OUTLIER_FILTER_SQL),
    (ingest.validate_sales, ingest.VALIDATE_TABLE_SQL),
    (ingest.parse_sale_dates, ingest.PARSE_DATES_SQL),
    (ingest.month_labels, ingest.MONTH_LABEL_SQL),
    (ingest.month_index, ingest.MONTH_INDEX_SQL),
    (ingest.calendar_features, ingest.CALENDAR_FEATURES_SQL),
    (ingest.month_lookup, ingest.MONTH_LOOKUP_SQL),
    (ingest.clip_prices, ingest.CLIP_VALUES_SQL),
    (ingest.zero_returns, ingest.ZERO_RETURNS_SQL),
    (ingest.merge_duplicate_shops, ingest.MERGE_DUPLICATE_SHOPS_SQL),
    (profiling.exact_price_quantiles, profiling.EXACT_PRICE_QUANTILES_SQL),
    (profiling.eda_profile, profiling.EDA_PROFILE_SQL),
    (profiling.completeness, profiling.COMPLETENESS_SQL),
    (profiling.table_info, profiling.TABLE_INFO_SQL),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    (profiling.box_stats, profiling.BOX_STATS_SQL),
    (profiling.price_histogram, profiling.PRICE_HISTOGRAM_SQL),
    (profiling.price_density, profiling.PRICE_DENSITY_SQL),
    (profiling.outliers_iqr, profiling.OUTLIERS_IQR_SQL),
    (profiling.outliers_zscore, profiling.OUTLIERS_ZSCORE_SQL),
    (profiling.outliers_percentile, profiling.OUTLIERS_PERCENTILE_SQL),
    (profiling.outlier_summary, profiling.OUTLIER_SUMMARY_SQL),
    (profiling.top_sellers, profiling.TOP_SELLERS_SQL),
    (dashboard.preview, dashboard.PREVIEW_SQL),
    (dashboard.distinct_keys, dashboard.DISTINCT_KEYS_SQL),
    (dashboard.filter_split, dashboard.FILTER_SPLIT_SQL),
    (dashboard.series_drilldown, dashboard.SERIES_DRILLDOWN_SQL),
    (dashboard.regression_metrics, dashboard.REGRESSION_METRICS_SQL),
    (dashboard.dashboard_metrics, dashboard.DASHBOARD_METRICS_SQL),
    (dashboard.attach_month, dashboard.ATTACH_MONTH_SQL),
    (dashboard.monthly_actual_vs_predicted, dashboard.MONTHLY_ACTUAL_VS_PREDICTED_SQL),
    (dashboard.export_results_csv, dashboard.EXPORT_RESULTS_CSV_SQL),
    (preparation.chronological_split, preparation.CHRONOLOGICAL_SPLIT_SQL),
    (preparation.impute_missing, preparation.IMPUTE_MISSING_SQL),
    (preparation.replace_infinite, preparation.REPLACE_INFINITE_SQL),
    (preparation.correlation_matrix, preparation.CORRELATION_MATRIX_SQL),
    (preparation.prune_correlated, preparation.PRUNE_CORRELATED_SQL),
    (preparation.model_columns, preparation.MODEL_COLUMNS_SQL),
    (preparation.cv_folds, preparation.CV_FOLDS_SQL),
    (reporting.union_splits, reporting.UNION_SPLITS_SQL),
    (reporting.label_predictions, reporting.LABEL_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}"
                                                  for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables absent")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)

"""Jobs that have a DuckDB statement of their result, with the key that identifies a row.

Used by the test suite to compare each job with its reference query on real tables.
"""

from weekcast.plans import cleaning as c

ORACLE_CASES = {
    "duplicate_key_report": (c.duplicate_key_report, c.DUPLICATE_KEY_REPORT_SQL, ["district_id", "week_start_date"]),
    "coerce_numeric_values": (
        lambda s, d: c.coerce_numeric_values(s, d, report=False), c.COERCE_NUMERIC_VALUES_SQL,
        ["district_id", "week_start_date"],
    ),
    "eligible_series": (c.eligible_series, c.ELIGIBLE_SERIES_SQL, ["district_id"]),
    "forward_fill": (c.forward_fill, c.FORWARD_FILL_SQL, ["district_id", "week_start_date"]),
    "fill_both_ways": (c.fill_both_ways, c.FILL_BOTH_WAYS_SQL, ["district_id", "week_start_date"]),
    "impute_training_median": (c.impute_training_median, c.IMPUTE_TRAINING_MEDIAN_SQL, ["district_id", "week_start_date"]),
    "replace_non_finite": (c.replace_non_finite, c.REPLACE_NON_FINITE_SQL, ["district_id", "week_start_date", "received_at"]),
    "fill_warmup_forecasts": (c.fill_warmup_forecasts, c.FILL_WARMUP_FORECASTS_SQL, ["slot_id"]),
    "series_counts": (c.series_counts, c.SERIES_COUNTS_SQL, ["district_id"]),
    "distinct_series": (c.distinct_series, c.DISTINCT_SERIES_SQL, ["district_id"]),
}
from weekcast.plans import profiling as p

K = ["district_id", "week_start_date"]
ORACLE_CASES.update({
    "null_profile": (p.null_profile, p.NULL_PROFILE_SQL, ["city", "column_name"]),
    "target_moments": (p.target_moments, p.TARGET_MOMENTS_SQL, ["district_id"]),
    "target_histogram": (p.target_histogram, p.TARGET_HISTOGRAM_SQL, ["city", "bin"]),
    "target_kernel_density": (p.target_kernel_density, p.TARGET_KERNEL_DENSITY_SQL, None),
    "correlation_matrix": (p.correlation_matrix, p.CORRELATION_MATRIX_SQL, ["city", "col_a", "col_b"]),
    "target_correlation": (p.target_correlation, p.TARGET_CORRELATION_SQL, ["city", "column_name"]),
    "top_k_features": (p.top_k_features, p.TOP_K_FEATURES_SQL, ["city", "rank"]),
    "select_by_correlation": (p.select_by_correlation, p.SELECT_BY_CORRELATION_SQL, ["city", "column_name"]),
    "forecast_errors": (p.forecast_errors, p.FORECAST_ERRORS_SQL, ["district_id"]),
    "macro_average_mae": (p.macro_average_mae, p.MACRO_AVERAGE_MAE_SQL, None),
    "fold_summary": (p.fold_summary, p.FOLD_SUMMARY_SQL, ["city"]),
})

from weekcast.plans import features as f

ORACLE_CASES.update({
    "lag_features": (f.lag_features, f.LAG_FEATURES_SQL, [*K, "lag"]),
    "lag_differences": (f.lag_differences, f.LAG_DIFFERENCES_SQL, K),
    "pct_change": (f.pct_change, f.PCT_CHANGE_SQL, K),
    "next_week_target": (f.next_week_target, f.NEXT_WEEK_TARGET_SQL, K),
    "rolling_mean_std": (f.rolling_mean_std, f.ROLLING_MEAN_STD_SQL, [*K, "window"]),
    "rolling_min_max": (f.rolling_min_max, f.ROLLING_MIN_MAX_SQL, K),
    "rolling_skew_kurtosis": (f.rolling_skew_kurtosis, f.ROLLING_SKEW_KURTOSIS_SQL, K),
    "ewma_smoothing": (f.ewma_smoothing, f.EWMA_SMOOTHING_SQL, K),
    "best_candidate": (f.best_candidate, f.BEST_CANDIDATE_SQL, ["city"]),
    "years_from_start": (f.years_from_start, f.YEARS_FROM_START_SQL, K),
    "last_weeks_per_series": (f.last_weeks_per_series, f.LAST_WEEKS_PER_SERIES_SQL, K),
    "calendar_parts": (f.calendar_parts, f.CALENDAR_PARTS_SQL, K),
    "year_week_to_date": (f.year_week_to_date, f.YEAR_WEEK_TO_DATE_SQL, ["slot_id"]),
    "fractional_year": (f.fractional_year, f.FRACTIONAL_YEAR_SQL, ["slot_id"]),
    "cyclical_encoding": (f.cyclical_encoding, f.CYCLICAL_ENCODING_SQL, K),
    "season_bucket": (f.season_bucket, f.SEASON_BUCKET_SQL, K),
    "log_target": (f.log_target, f.LOG_TARGET_SQL, K),
    "row_mean_std": (f.row_mean_std, f.ROW_MEAN_STD_SQL, K),
    "cross_products": (f.cross_products, f.CROSS_PRODUCTS_SQL, [*K, "name"]),
    "scaled_interactions": (f.scaled_interactions, f.SCALED_INTERACTIONS_SQL, K),
    "offset_ratio": (f.offset_ratio, f.OFFSET_RATIO_SQL, K),
})

from weekcast.plans import scaling as sc
from weekcast.plans import splitting as sp

ORACLE_CASES.update({
    "split_by_count": (sp.split_by_count, sp.SPLIT_BY_COUNT_SQL, K),
    "split_by_fraction": (sp.split_by_fraction, sp.SPLIT_BY_FRACTION_SQL, K),
    "split_by_time": (sp.split_by_time, sp.SPLIT_BY_TIME_SQL, ["city", "split"]),
    "expanding_folds": (sp.expanding_folds, sp.EXPANDING_FOLDS_SQL, [*K, "fold"]),
    "kfold_assign": (sp.kfold_assign, sp.KFOLD_ASSIGN_SQL, K),
    "label_encode": (sc.label_encode, sc.LABEL_ENCODE_SQL, ["district_id"]),
    "one_hot_climate_zone": (sc.one_hot_climate_zone, sc.ONE_HOT_CLIMATE_ZONE_SQL, ["district_id"]),
    "standard_scale": (sc.standard_scale, sc.STANDARD_SCALE_SQL, K),
    "minmax_scale": (sc.minmax_scale, sc.MINMAX_SCALE_SQL, K),
    "robust_scale": (sc.robust_scale, sc.ROBUST_SCALE_SQL, K),
})

from weekcast.plans import signals as sg

ORACLE_CASES.update({
    "past_windows": (sg.past_windows, sg.PAST_WINDOWS_SQL, K),
    "padded_windows": (sg.padded_windows, sg.PADDED_WINDOWS_SQL, K),
    "wavelet_features": (sg.wavelet_features, sg.WAVELET_FEATURES_SQL, K),
    "resample_windows": (sg.resample_windows, sg.RESAMPLE_WINDOWS_SQL, K),
    "fourier_features": (sg.fourier_features, sg.FOURIER_FEATURES_SQL, K),
})

from weekcast.plans import diagnostics as dg

ORACLE_CASES.update({
    "autocorrelation": (dg.autocorrelation, dg.AUTOCORRELATION_SQL, ["district_id", "lag"]),
    "partial_autocorrelation": (dg.partial_autocorrelation, dg.PARTIAL_AUTOCORRELATION_SQL, ["district_id", "lag"]),
    "arima_forecast": (dg.arima_forecast, dg.ARIMA_FORECAST_SQL, ["district_id", "step"]),
    "recursive_forecast": (dg.recursive_forecast, dg.RECURSIVE_FORECAST_SQL, ["district_id", "step"]),
})

from weekcast.plans import pipelines as pl

ORACLE_CASES.update({
    "prepare_panel": (pl.prepare_panel, pl.PREPARE_PANEL_SQL, K),
    "build_feature_table": (pl.build_feature_table, pl.BUILD_FEATURE_TABLE_SQL, [*K, "feature"]),
    "build_sequence_dataset": (pl.build_sequence_dataset, pl.BUILD_SEQUENCE_DATASET_SQL, K),
    "batch_score": (pl.batch_score, pl.BATCH_SCORE_SQL, K),
})

from weekcast.plans import regression as rg

ORACLE_CASES.update({
    "fit_per_series": (rg.fit_per_series, rg.FIT_PER_SERIES_SQL, K),
    "backtest": (rg.backtest, rg.BACKTEST_SQL, ["district_id", "fold"]),
})

from weekcast.plans import full_features as ff

ORACLE_CASES.update({
    "build_full_feature_table": (ff.build_full_feature_table, ff.BUILD_FULL_FEATURE_TABLE_SQL, K),
})

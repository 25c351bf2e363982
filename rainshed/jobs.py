"""Registry of the jobs that can be run by name, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rainshed.plans.analysis import correlation, exploration, profiles, stationarity
from rainshed.plans.datasets import sequences, splits, tables
from rainshed.plans.evaluation import diagnostics, linear, logged, verification
from rainshed.plans.gaps import repair, reports
from rainshed.plans.ingest import archive, feed, hourly
from rainshed.plans.serving import end_to_end, live, saved_seasonal, scoring
from rainshed.plans.training import (
    configured,
    encoder_decoder,
    forest,
    hurdle,
    pretraining,
    quantiles,
    recurrent,
    resumable,
    seasonal,
)
from rainshed.streaming import accuracy, feed_cache, latest_window, means, wide

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "ingest": (
        archive.archive_manifest,
        archive.archive_csv_ingest,
        archive.archive_to_hourly_files,
        hourly.timestamp_means,
        hourly.readings_to_hourly,
        hourly.station_regular_grid,
        hourly.import_hourly_folder,
        hourly.merge_hourly_folder,
        hourly.hourly_incremental_upsert,
        feed.api_readings_flatten,
        feed.api_page_chains,
        feed.live_hourly_frame,
        feed.live_history_merge,
    ),
    "gaps": (
        reports.missingness_report,
        reports.missing_points,
        reports.missing_patterns,
        reports.mcar_test,
        reports.dropped_window,
        reports.outage_spans,
        reports.station_quality_audit,
        repair.clean_hourly_table,
        repair.forward_fill,
        repair.rolling_mean_fill,
        repair.impute_per_split,
        repair.imputation_backtest,
    ),
    "analysis": (
        correlation.autocorrelation,
        correlation.partial_autocorrelation,
        correlation.seasonal_correlogram,
        correlation.cross_correlation,
        correlation.correlation_matrix,
        correlation.pair_histograms,
        correlation.pairplot_sample,
        stationarity.seasonal_difference,
        stationarity.adf_test,
        stationarity.kpss_test,
        stationarity.stationarity_report,
        stationarity.differencing_order,
        profiles.rain_climatology,
        profiles.reading_quantiles_approx,
        profiles.station_coverage_approx,
        exploration.explore_any_variables,
    ),
    "datasets": (
        tables.supervised_table,
        tables.readings_to_training_table,
        tables.calendar_dummies_seen,
        tables.hour_index_normalised,
        tables.multi_horizon_lag_table,
        tables.pooled_series_features,
        splits.split_by_fraction,
        splits.split_at_instant,
        sequences.sequence_samples,
        sequences.shuffled_training_batches,
        sequences.encoder_decoder_samples,
        sequences.scaled_encoder_samples,
    ),
    "training": (
        configured.train_from_config,
        configured.train_forecasters,
        forest.train_random_forest,
        forest.forest_tuning,
        hurdle.train_hurdle_ensemble,
        resumable.train_resume_from_checkpoint,
        seasonal.train_seasonal_arima,
        seasonal.train_any_order_seasonal,
        seasonal.seasonal_order_search,
        seasonal.seasonal_exogenous_forecast,
        encoder_decoder.train_encoder_decoder,
        encoder_decoder.train_multi_hour_forecaster,
        encoder_decoder.train_exogenous_transformer,
        recurrent.train_time_aware_recurrent,
        recurrent.train_single_head_recurrent,
        pretraining.sequence_pretraining,
        quantiles.multi_step_quantile_forecast,
    ),
    "serving": (
        live.live_serving_window,
        live.live_rain_forecast,
        live.live_rain_history,
        live.forecast_chart_rows,
        scoring.recurrent_hurdle_scores,
        scoring.recurrent_single_head_scores,
        saved_seasonal.seasonal_forecast_from_saved,
        scoring.saved_forest_scoring,
        saved_seasonal.serve_seasonal_runs,
        end_to_end.archive_to_served_forecast,
    ),
    "evaluation": (
        logged.gated_forecast_errors,
        logged.forecast_errors,
        logged.regression_metrics,
        logged.occurrence_metrics,
        logged.sliced_error_metrics,
        logged.model_comparison,
        linear.rolling_origin_backtest,
        linear.stacked_forecast,
        verification.rain_event_verification,
        verification.gate_threshold_curve,
        diagnostics.forest_feature_importance,
        diagnostics.seasonal_residual_diagnostics,
    ),
    "streaming": (
        means.stream_hourly_means,
        means.stream_late_readings,
        means.stream_closed_hours,
        feed_cache.stream_api_cache,
        latest_window.stream_latest_window,
        wide.stream_gap_filled_hours,
        wide.stream_rain_forecast,
        accuracy.stream_forecast_accuracy,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}

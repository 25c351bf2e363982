"""Jobs that build flat feature tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR, whole_hours_between
from rainshed.functions.values import all_not_null
from rainshed.operators.features import (
    CALENDAR_COLUMNS,
    FeatureSpec,
    active_calendar_columns,
    summarise_calendar_coverage,
    build_labelled_rows,
    with_calendar_features,
    with_elapsed_time,
    with_lags_and_leads,
)
from rainshed.operators.impute import clean_series, dense_trailing_means
from rainshed.operators.missingness import missing_counts
from rainshed.operators.resample import add_missing_hours, mean_by_timestamp, wide_hours
from rainshed.operators.series import (
    PER_NETWORK,
    Series,
    lead_value,
    last_non_null_before,
    series_min,
    row_index_functions,
)
from rainshed.operators.splits import split_at_time, train_scaling_functions
from rainshed.plans.inputs import PER_SPLIT, Holdout, read_complete_rows
from rainshed.session import run_concurrently
from rainshed.sources.storage import JobFolder, stage
from rainshed.sources.tables import read_table
from rainshed.weather import LOOKBACK, INCOMPLETE_YEAR, RAINFALL, SPLIT_AT, VARIABLES

# The pooled series has a reading nearly every second, so use one-hour blocks to limit task size.
POOLED_SERIES = Series(keys=(), block=HOUR)


def supervised_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    variables: tuple[str, ...] = VARIABLES,
    target: str | None = None,
    horizon: int = 1,
    deltas: bool = True,
    occurrence: bool = True,
    seen_calendar_only: bool = False,
    split_at: datetime = SPLIT_AT,
    shared_boundary: bool = True,
    test_share: float | None = None,
) -> DataFrame:
    """Build the supervised learning table: values, elapsed time, deltas, one-hot calendar columns and target.

    Features are computed before splitting. With `shared_boundary`, the row at `split_at` is in both
    splits; `test_share` holds out each network's latest rows instead. `seen_calendar_only` omits
    calendar columns that are not set in any row. Writes `table`, partitioned by split.
    """
    features = FeatureSpec(variables, target, horizon, deltas)
    complete_df = read_complete_rows(spark, data_dir, variables)
    splits_df = Holdout(split_at, test_share).sides(
        build_labelled_rows(complete_df, PER_NETWORK, features),
        data_dir,
        shared_boundary,
    )
    label_cols = ["target", "occurrence"] if occurrence else ["target"]
    calendar_cols = (
        active_calendar_columns(complete_df) if seen_calendar_only else CALENDAR_COLUMNS
    )
    table_df = with_calendar_features(splits_df).select(
        *PER_SPLIT.keys,
        "ts",
        *variables,
        "elapsed_time",
        *label_cols,
        *features.delta_columns,
        *calendar_cols,
    )
    return JobFolder.open(spark, output_dir, "supervised_table").store(
        "table", table_df, ["split"]
    )


def readings_to_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    drop_year: int | None = INCOMPLETE_YEAR,
) -> DataFrame:
    """Run the end-to-end pipeline from station readings to train and test tables: aggregate, clean, label, split.

    Writes `hourly`, `missingness` (computed before imputation) and `table`, partitioned by
    split. Rerunning with the same output folder reuses completed stages.
    """
    folder = JobFolder.open(spark, output_dir, "readings_to_training_table")
    folder.pin_settings(data_dir=data_dir, split_at=split_at, drop_year=drop_year)
    readings = read_table(spark, data_dir, "station_readings")
    hourly_df = folder.store_once(
        "hourly", add_missing_hours(wide_hours(readings, PER_NETWORK), PER_NETWORK)
    )

    features = FeatureSpec()
    labelled_df = build_labelled_rows(
        clean_series(hourly_df, PER_NETWORK, VARIABLES, drop_year),
        PER_NETWORK,
        features,
    )
    table_df = split_at_time(labelled_df, split_at).select(
        *PER_SPLIT.keys,
        "ts",
        *VARIABLES,
        "elapsed_time",
        *features.delta_columns,
        F.month("ts").alias("month_no"),
        F.hour("ts").alias("hour_no"),
        "target",
        "occurrence",
    )
    # Validate during the write, so a table containing nulls is never committed.
    validated_target = F.when(
        all_not_null(table_df.columns), F.col("target")
    ).otherwise(F.raise_error("the training table holds a null"))
    stored_df, _ = run_concurrently(
        spark,
        lambda: folder.store_once(
            "table", table_df.withColumn("target", validated_target), ["split"]
        ),
        lambda: folder.store_once(
            "missingness", missing_counts(hourly_df, PER_NETWORK, VARIABLES)
        ),
    )
    return stored_df


def calendar_dummies_seen(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """List the one-hot month and hour columns that occur in each network's data, with counts per split.

    A model trained on only these columns would not match the serving schema, where a column's
    position is `serving_no` rather than `column_no`.
    """
    return summarise_calendar_coverage(
        read_complete_rows(spark, data_dir), PER_NETWORK, split_at
    )


def hour_index_normalised(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = RAINFALL,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Add an hour index to complete rows, and normalise the target per network using only the train split."""
    splits_df = split_at_time(
        read_complete_rows(spark, data_dir), split_at, shared_boundary=False
    )
    return with_elapsed_time(
        splits_df,
        PER_NETWORK,
        origin=series_min("ts"),
        **train_scaling_functions(target, split_at),
    ).select(
        "network_id",
        "ts",
        whole_hours_between("origin", "ts").alias("time_idx"),
        "elapsed_time",
        "split",
        target,
        "target_center",
        "target_scale",
        F.try_divide(F.col(target) - F.col("target_center"), "target_scale").alias(
            f"{target}_scaled"
        ),
    )


def multi_horizon_lag_table(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = RAINFALL,
    n_lags: int = LOOKBACK,
    horizons: tuple[int, ...] = (1, 3, 6, 24),
) -> DataFrame:
    """Build lag features and multi-horizon targets for tabular models, showing where they span time gaps."""
    return with_lags_and_leads(
        read_complete_rows(spark, data_dir), PER_NETWORK, target, n_lags, horizons
    )


def pooled_series_features(
    spark: SparkSession,
    data_dir: str,
    *,
    variable: str = RAINFALL,
    window_hours: float = 24,
) -> DataFrame:
    """Pool all stations' readings into one irregular time series, impute nulls, and derive lag and lead features."""
    readings = read_table(spark, data_dir, "station_readings").filter(
        F.col("reading_type") == variable
    )
    pooled_df = stage(
        mean_by_timestamp(readings, POOLED_SERIES).selectExpr(
            "ts", "reading_value AS observed"
        ),
        "pooled-series",
    )
    trailing_means = dense_trailing_means(
        pooled_df, POOLED_SERIES, "observed", timedelta(hours=window_hours)
    )
    windowed_df = with_elapsed_time(
        pooled_df,
        POOLED_SERIES,
        **row_index_functions(),
        before=last_non_null_before("observed"),
        after=lead_value("observed"),
    )
    return windowed_df.join(trailing_means, "ts", "left").selectExpr(
        "ts",
        "position + 1 AS seq_no",
        "observed",
        "coalesce(observed, before) AS carried",
        "coalesce(observed, trailing_mean) AS rolling_filled",
        "elapsed_time",
        "carried - before AS delta",
        "if(seq_no < length, coalesce(after, carried), NULL) AS target",
    )

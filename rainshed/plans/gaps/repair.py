"""Jobs that impute missing values using only past data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.operators.impute import (
    FillStrategy,
    clean_series,
    count_dropped_rows,
    fill_gaps,
    with_trailing_window,
)
from rainshed.operators.metrics import mae, rmse
from rainshed.operators.resample import mean_by_timestamp
from rainshed.operators.series import (
    PER_NETWORK,
    PER_SENSOR,
    PER_VARIABLE,
    last_non_null,
    apply_series_windows,
)
from rainshed.operators.splits import split_at_time
from rainshed.plans.inputs import (
    PER_SPLIT,
    read_wide_rows,
    series_values,
    read_variable_series,
)
from rainshed.session import run_concurrently
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.weather import INCOMPLETE_YEAR, RAINFALL, SPLIT_AT, VARIABLES

# RMSE differences within this tolerance are treated as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def clean_hourly_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    variables: tuple[str, ...] = VARIABLES,
    drop_year: int | None = INCOMPLETE_YEAR,
) -> DataFrame:
    """Clean the wide hourly table: remove `drop_year`, forward-fill nulls, and drop leading rows that cannot be filled.

    Earlier values are forward-filled across the removed year. Writes `cleaned`, and `dropped` with each
    network's first and last dropped timestamp.
    """
    folder = JobFolder.open(spark, output_dir, "clean_hourly_table")
    wide_df = folder.stage(read_wide_rows(spark, data_dir, variables), "merged-rows")
    cleaned_df, _ = run_concurrently(
        spark,
        lambda: folder.store(
            "cleaned", clean_series(wide_df, PER_NETWORK, variables, drop_year)
        ),
        lambda: folder.store(
            "dropped", count_dropped_rows(wide_df, PER_NETWORK, variables, drop_year)
        ),
    )
    return cleaned_df


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in every raw sensor series; `value_ts` is when the filled value was observed."""
    means_df = mean_by_timestamp(
        read_table(spark, data_dir, "station_readings"), PER_SENSOR
    )
    observed_df = means_df.select(
        *PER_SENSOR.keys, "ts", F.col("reading_value").alias("observed")
    )
    observed_ts = "if(observed IS NOT NULL, ts, NULL)"
    return apply_series_windows(
        observed_df,
        PER_SENSOR,
        filled=last_non_null("observed"),
        value_ts=last_non_null(observed_ts),
    )


def rolling_mean_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "rolling_mean",
    window_hours: float = 24,
) -> DataFrame:
    """Impute missing hourly values with the mean of the values less than `window_hours` old.

    Imputed values are never used to impute others. The 'ffill' method uses the last observed value instead.
    """
    strategy = FillStrategy(method, timedelta(hours=window_hours))
    observed_df = series_values(spark, data_dir).withColumnRenamed("value", "observed")
    return fill_gaps(observed_df, PER_VARIABLE, "observed", strategy)


def impute_per_split(
    spark: SparkSession,
    data_dir: str,
    *,
    variable: str = RAINFALL,
    split_at: datetime = SPLIT_AT,
    method: str = "ffill",
    window_hours: float = 24,
) -> DataFrame:
    """Split each network's series by time and impute each split separately, to prevent data leakage.

    Rows that remain null, such as leading nulls in the test split, are dropped.
    """
    strategy = FillStrategy(method, timedelta(hours=window_hours))
    splits_df = split_at_time(read_variable_series(spark, data_dir, variable), split_at)
    filled_df = fill_gaps(splits_df, PER_SPLIT, "value", strategy).filter(
        F.isnotnull("filled")
    )
    return filled_df.select(
        *PER_SPLIT.keys,
        "ts",
        F.col("filled").alias(variable),
        F.isnull("value").alias("was_filled"),
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, *, window_hours: float = 24
) -> DataFrame:
    """Compare forward-fill and rolling-mean imputation by their leave-one-out error on observed values.

    Each value with at least one earlier value in its trailing window is imputed as if it alone were missing.
    """
    window = FillStrategy("rolling_mean", timedelta(hours=window_hours)).window
    observed_df = series_values(spark, data_dir).filter(F.isnotnull("value"))
    estimates_df = with_trailing_window(
        observed_df, PER_VARIABLE, "value", window
    ).filter(F.isnotnull("trailing_mean"))
    metrics_df = estimates_df.groupBy(*PER_VARIABLE.keys).agg(
        F.count("*").alias("n_trials"),
        mae("trailing_last", "value").alias("ffill_mae"),
        rmse("trailing_last", "value").alias("ffill_rmse"),
        mae("trailing_mean", "value").alias("rolling_mae"),
        rmse("trailing_mean", "value").alias("rolling_rmse"),
    )
    is_rolling_mean_better = (
        F.col("ffill_rmse") - F.col("rolling_rmse") > _TIE_TOLERANCE
    )
    return metrics_df.withColumn(
        "better", F.when(is_rolling_mean_better, "rolling_mean").otherwise("ffill")
    )

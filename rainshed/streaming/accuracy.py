"""Daily forecast error metrics computed from the forecast and observation streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.values import is_finite, aliased_exprs
from rainshed.session import run_concurrently
from rainshed.sources.dated import (
    PARTITION_COLUMNS,
    date_partitioned_table,
    day_partition_filter,
    affected_rows_filter,
    with_partition_columns,
)
from rainshed.sources.forecast_log import FORECAST_KEY, get_latest_outputs, prediction
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import stream_table
from rainshed.sources.versioned import KeyedTable, merge_by_precedence
from rainshed.streaming.runner import consume_stream
from rainshed.weather import HOURLY_MEAN_COL, RAINFALL


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each model's daily error by joining forecasts with observed rainfall.

    Either side may arrive first or be revised at any time, and a stream-stream join cannot retract
    its output. Both sides are therefore stored, in `forecasts` and `observations`, and each micro-batch
    recomputes `error_sums` for the affected networks and days only. `daily_errors` aggregates those days' sums.
    """
    folder = JobFolder.open(spark, output_dir, "stream_forecast_accuracy")
    hour_key_schema = "network_id bigint, ts timestamp_ntz"
    forecast_key_schema = "network_id bigint, ts timestamp_ntz, model_name string"
    forecast_schema = (
        f"{forecast_key_schema}, output_id bigint, amount double, logit double"
    )
    forecasts = date_partitioned_table(
        folder,
        "forecasts",
        forecast_schema,
        FORECAST_KEY,
        merge_by_precedence("output_id"),
    )
    observations = date_partitioned_table(
        folder,
        "observations",
        f"{hour_key_schema}, total double, n bigint",
        ["network_id", "ts"],
        F.sum,
    )
    sums_schema = f"{forecast_key_schema}, n bigint, signed double, absolute double, squared double"
    error_sums = date_partitioned_table(folder, "error_sums", sums_schema, FORECAST_KEY)
    daily_errors = KeyedTable(
        spark,
        folder.path("daily_errors"),
        "model_name string, forecast_date date, n_pairs bigint, bias double, mae double, rmse double",
        keys=["model_name", "forecast_date"],
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        is_forecast = F.isnotnull("output_id")
        day_start = F.col("day").cast("timestamp_ntz")
        observed_sums = batch_df.filter(~is_forecast).groupBy("network_id", "ts")
        observed_sums = observed_sums.agg(
            *aliased_exprs(total=f"sum({HOURLY_MEAN_COL})", n="count(*)")
        )
        run_concurrently(
            spark,
            lambda: forecasts.write(
                with_partition_columns(
                    get_latest_outputs(batch_df.filter(is_forecast))
                ),
                version,
            ),
            lambda: observations.write(with_partition_columns(observed_sums), version),
        )
        changes_df = forecasts.changes(version).unionByName(
            observations.changes(version), allowMissingColumns=True
        )
        row_filter = (
            affected_rows_filter(changes_df, day=F.col("day")) if version else None
        )
        # A day that lost its last forecast-observation pair is written with a zero count, which retracts its old row.
        network_day_sums = (
            forecasts.read(version, row_filter)
            .join(
                observations.read(version, row_filter).drop(*PARTITION_COLUMNS),
                ["network_id", "ts"],
                "left",
            )
            .withColumn("e", prediction() - F.col("total") / F.col("n"))
            .groupBy("network_id", "model_name", day_start.alias("ts"))
            .agg(
                *aliased_exprs(
                    n="count(e)",
                    signed="sum(e)",
                    absolute="sum(abs(e))",
                    squared="sum(e * e)",
                )
            )
        )
        error_sums.write(with_partition_columns(network_day_sums), version)

        is_affected_day = day_partition_filter(error_sums.changes(version))
        metric_cols = {"bias": "signed", "mae": "absolute", "mse": "squared"}
        daily_metrics = (
            error_sums.read(version, lambda df: df.filter(is_affected_day))
            .groupBy("model_name", F.col("day").alias("forecast_date"))
            .agg(
                *aliased_exprs(
                    n_pairs="sum(n)",
                    **{
                        metric: f"try_divide(sum({column}), sum(n))"
                        for metric, column in metric_cols.items()
                    },
                )
            )
        )
        daily_errors.write(daily_metrics.withColumn("rmse", F.sqrt("mse")), version)

    rainfall_stream = stream_table(
        spark, data_dir, "hourly_series", files_per_batch
    ).filter((F.col("reading_type") == RAINFALL) & is_finite(HOURLY_MEAN_COL))
    forecast_stream = stream_table(spark, data_dir, "model_outputs", files_per_batch)
    consume_stream(
        forecast_stream.unionByName(rainfall_stream, allowMissingColumns=True),
        folder,
        process_batch,
        every_seconds,
    )
    return daily_errors.read().filter(F.col("n_pairs") > 0)

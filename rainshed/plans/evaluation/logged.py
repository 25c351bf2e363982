"""Jobs that evaluate logged forecasts. Forecasts are joined to observations by timestamp, never by row position."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainshed.functions.clock import timestamp_ntz_lit
from rainshed.functions.gates import hard_gate, sigmoid, soft_gate
from rainshed.functions.values import all_not_null
from rainshed.operators.metrics import (
    accuracy,
    error_summary,
    mae,
    occurrence_summary,
    rmse,
)
from rainshed.operators.series import PER_NETWORK, apply_series_windows, row_index
from rainshed.operators.splits import split_at_time
from rainshed.plans.inputs import observed_rainfall
from rainshed.sources.forecast_log import get_latest_outputs, prediction
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.weather import SPLIT_AT

PER_MODEL = PER_NETWORK.by("model_name")


def gated_forecast_errors(
    spark: SparkSession, data_dir: str, *, model_name: str = "hurdle"
) -> DataFrame:
    """Apply hard and soft gating to a two-part model's raw outputs, and compare both with the observed rainfall.

    Forecasts without an observation are kept, with null errors.
    """
    outputs = read_outputs_with_actuals(spark, data_dir).filter(
        F.col("model_name") == model_name
    )
    gates = {
        "hard": hard_gate("amount", "logit > 0"),
        "soft": soft_gate("amount", "probability"),
    }
    return (
        outputs.filter(all_not_null(["amount", "logit"]))
        .withColumn("probability", sigmoid("logit"))
        .withColumns(gates)
        .selectExpr(
            "network_id",
            "ts",
            "actual",
            "probability",
            *(f"{gate} AS {gate}_prediction" for gate in gates),
            *(f"abs({gate} - actual) AS {gate}_error" for gate in gates),
        )
    )


def forecast_errors(
    spark: SparkSession, data_dir: str, *, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return every model's forecasts with the observed values and absolute errors, for plotting.

    Rows are indexed from 0 in time order per network and model. `start` (inclusive) and `stop`
    (exclusive) select a range of positions.
    """
    indexed_df = apply_series_windows(
        _read_forecast_actual_pairs(spark, data_dir), PER_MODEL, position=row_index()
    ).filter(F.col("position") >= start)
    filtered_df = (
        indexed_df if stop is None else indexed_df.filter(F.col("position") < stop)
    )
    abs_error = F.abs(F.col("prediction") - F.col("actual"))
    return filtered_df.select(
        *PER_MODEL.keys,
        "position",
        "ts",
        "actual",
        "prediction",
        abs_error.alias("abs_error"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared of the logged forecasts per network and model."""
    return error_summary(read_outputs_with_actuals(spark, data_dir), PER_MODEL.keys)


def occurrence_metrics(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Compute log-loss, accuracy and confusion matrix counts of the rain occurrence classifiers, per split."""
    valid_df = read_outputs_with_actuals(spark, data_dir).filter(
        all_not_null(["logit", "actual"])
    )
    return occurrence_summary(
        split_at_time(valid_df, split_at), [*PER_MODEL.keys, "split"]
    )


def sliced_error_metrics(
    spark: SparkSession, data_dir: str, *, slice_rows: int = 168
) -> DataFrame:
    """Compute error metrics over consecutive slices of each model's forecasts, to find periods of high error."""
    if slice_rows < 1:
        raise ValueError(f"a slice must hold at least one row, not {slice_rows}")
    slice_no = F.expr(f"int(position div {slice_rows})")
    return (
        apply_series_windows(
            _read_forecast_actual_pairs(spark, data_dir),
            PER_MODEL,
            position=row_index(),
        )
        .groupBy(*PER_MODEL.keys, slice_no.alias("slice_no"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_pairs"),
            mae("prediction", "actual").alias("mae"),
            rmse("prediction", "actual").alias("rmse"),
            F.max(F.abs(F.col("prediction") - F.col("actual"))).alias("max_error"),
        )
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Rank the models by holdout RMSE across all networks. Writes `comparison`."""
    metrics_df = (
        _read_forecast_actual_pairs(spark, data_dir)
        .filter(F.col("ts") >= timestamp_ntz_lit(split_at))
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("network_id").alias("n_networks"),
            mae("prediction", "actual").alias("mae"),
            rmse("prediction", "actual").alias("rmse"),
            accuracy("logit > 0", "actual").alias("accuracy"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per model.
    ranked_df = metrics_df.withColumn(
        "rmse_rank", F.row_number().over(Window.orderBy("rmse", "model_name"))
    )
    return JobFolder.open(spark, output_dir, "model_comparison").store(
        "comparison", ranked_df
    )


def read_outputs_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest logged outputs with their `prediction`, left-joined to the observed `actual` rainfall."""
    outputs = get_latest_outputs(read_table(spark, data_dir, "model_outputs"))
    joined_df = outputs.join(
        observed_rainfall(spark, data_dir), ["network_id", "ts"], "left"
    )
    return joined_df.withColumn("prediction", prediction())


def _read_forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_outputs_with_actuals(spark, data_dir).filter(
        all_not_null(["amount", "actual"])
    )

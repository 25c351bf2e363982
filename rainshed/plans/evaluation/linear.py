"""Jobs that fit and evaluate simple linear models as forecast baselines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import timestamp_ntz_lit, week_start
from rainshed.functions.gates import clip_negative
from rainshed.functions.values import all_not_null
from rainshed.models.linear import (
    fit_expanding_ridge,
    fit_min_norm_least_squares,
    linear_prediction_sql,
)
from rainshed.operators.metrics import error_summary, mae, rmse
from rainshed.operators.series import PER_NETWORK, lead_value, apply_series_windows
from rainshed.plans.evaluation.logged import read_outputs_with_actuals
from rainshed.plans.inputs import read_complete_rows
from rainshed.sources.storage import JobFolder, write_json
from rainshed.weather import RAINFALL, SPLIT_AT, VARIABLES

BLENDED_MODELS = ("hurdle", "forest", "transformer", "seasonal")


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    min_train_rows: int = 168,
    penalty: float = 1.0,
) -> DataFrame:
    """Backtest a ridge forecast of the next row's rainfall week by week, against a persistence baseline.

    Each week is forecast by a model fitted on all of that network's earlier weeks. Rows are assigned
    to the week of their target, which prevents leakage from the week being forecast.
    """
    week_keys = ["network_id", "week_start"]
    lead_df = apply_series_windows(
        read_complete_rows(spark, data_dir),
        PER_NETWORK,
        target=lead_value(RAINFALL),
        due=lead_value("ts"),
    )
    labelled_df = lead_df.filter(F.isnotnull("due")).withColumn(
        "week_start", week_start("due")
    )
    weekly_models = fit_expanding_ridge(
        labelled_df, PER_NETWORK.keys, "week_start", VARIABLES, "target", penalty
    )
    forecast = clip_negative(linear_prediction_sql("coefficients", VARIABLES))
    return (
        labelled_df.join(
            weekly_models.filter(F.col("n_train") >= min_train_rows), week_keys
        )
        .withColumn("forecast", forecast)
        .groupBy(*week_keys, "n_train")
        .agg(
            F.count("*").alias("n_test"),
            mae("forecast", "target").alias("mae"),
            rmse("forecast", "target").alias("rmse"),
            rmse(RAINFALL, "target").alias("persistence_rmse"),
        )
    )


def stacked_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: tuple[str, ...] = BLENDED_MODELS,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Fit a single linear blend of the logged forecasts before `split_at`, and apply it to the holdout.

    Only hours with a forecast from every model are used. Writes `blend.json`, and holdout `metrics`
    for the blend and each model.
    """
    folder = JobFolder.open(spark, output_dir, "stacked_forecast")
    pivoted_df = (
        read_outputs_with_actuals(spark, data_dir)
        .groupBy("network_id", "ts")
        .agg(
            F.max("actual").alias("actual"),
            *(
                F.max(F.when(F.col("model_name") == name, F.col("prediction"))).alias(
                    name
                )
                for name in models
            ),
        )
    )
    complete_df = folder.stage(pivoted_df.filter(all_not_null(models)), "blend-cases")
    in_holdout = F.col("ts") >= timestamp_ntz_lit(split_at)
    weights = fit_min_norm_least_squares(
        complete_df.filter(~in_holdout & F.isnotnull("actual")), models, "actual"
    )
    write_json(
        spark,
        folder.path("blend.json"),
        weights and dict(zip(["intercept", *models], weights, strict=True)),
    )

    holdout_df = (
        complete_df.withColumn("weights", F.lit(weights).cast("array<double>"))
        .filter(in_holdout & F.isnotnull("weights"))
        .withColumn("blend", clip_negative(linear_prediction_sql("weights", models)))
    )
    unpivoted_df = holdout_df.unpivot(
        "actual", ["blend", *models], "model_name", "prediction"
    )
    folder.store("metrics", error_summary(unpivoted_df, ["model_name"]))
    return holdout_df.select(
        "network_id", "ts", "actual", F.col("blend").alias("prediction")
    )

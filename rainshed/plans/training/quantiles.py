"""Multi-horizon quantile forecasting job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR, timestamp_ntz_lit
from rainshed.functions.values import sum_columns
from rainshed.models.persistence import save_and_reload
from rainshed.models.quantiles import (
    fit_quantile_tree,
    leaf_quantiles,
    predict_quantiles,
)
from rainshed.operators.features import with_elapsed_time
from rainshed.operators.metrics import pinball_loss
from rainshed.operators.series import PER_NETWORK, lag_value
from rainshed.plans.inputs import read_complete_rows
from rainshed.sources.storage import JobFolder
from rainshed.weather import RAINFALL, SPLIT_AT, VARIABLES

QUANTILE_LEVELS = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
_DELTA_COLUMNS = {f"{name}_delta": name for name in VARIABLES}
_FEATURE_COLUMNS = (*VARIABLES, *_DELTA_COLUMNS, "elapsed_time", "horizon", "due_hour")


def multi_step_quantile_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizons: tuple[int, ...] = (1, 3, 6),
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Forecast the 10%, 50% and 90% rainfall quantiles for each of `horizons`, measured in hours rather than rows.

    Trains only on samples whose target was known at `split_at`; if there are none, predicts zero rainfall.
    Writes `model`, `leaves`, `forecasts`, and `metrics` with pinball loss and coverage per horizon.
    """
    folder = JobFolder.open(spark, output_dir, "multi_step_quantile_forecast")
    folder.write_settings(horizons=horizons, split_at=split_at, levels=QUANTILE_LEVELS)
    samples = folder.stage(
        _build_horizon_samples(read_complete_rows(spark, data_dir), horizons),
        "quantile-cases",
    )
    train_df = samples.filter(F.col("due") <= timestamp_ntz_lit(split_at))
    holdout_df = samples.filter(F.col("ts") > timestamp_ntz_lit(split_at))
    if train_df.isEmpty():
        scored = holdout_df.withColumn("quantiles", F.lit([0.0] * len(QUANTILE_LEVELS)))
    else:
        tree = save_and_reload(
            fit_quantile_tree(train_df, _FEATURE_COLUMNS),
            folder.path("model"),
            _FEATURE_COLUMNS,
            target=RAINFALL,
        )
        leaves = folder.store(
            "leaves", leaf_quantiles(tree, train_df, list(QUANTILE_LEVELS.values()))
        )
        scored = predict_quantiles(tree, leaves, holdout_df)

    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(QUANTILE_LEVELS)
    )
    forecasts = folder.store(
        "forecasts",
        scored.select("network_id", "ts", "horizon", "actual", *quantile_cols),
    )
    metrics = forecasts.groupBy("horizon").agg(
        F.count("*").alias("n_cases"),
        sum_columns(
            pinball_loss(name, "actual", level)
            for name, level in QUANTILE_LEVELS.items()
        ).alias("pinball_loss"),
        *(
            F.avg((F.col("actual") <= F.col(name)).cast("double")).alias(
                f"{name}_coverage"
            )
            for name in QUANTILE_LEVELS
        ),
    )
    folder.store("metrics", metrics)
    return forecasts


def _build_horizon_samples(
    complete_rows: DataFrame, horizons: tuple[int, ...]
) -> DataFrame:
    """Build one sample per row and horizon, with the rainfall at time `due` as `actual`. Drops samples with no row at `due`."""
    lagged_rows = with_elapsed_time(
        complete_rows,
        PER_NETWORK,
        **{delta_col: lag_value(name) for delta_col, name in _DELTA_COLUMNS.items()},
    )
    forecast_origins = (
        lagged_rows.withColumns(
            {
                delta_col: F.zeroifnull(F.col(name) - F.col(delta_col))
                for delta_col, name in _DELTA_COLUMNS.items()
            }
        )
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn("due", F.col("ts") + F.lit(HOUR) * F.col("horizon"))
        .withColumn("due_hour", F.hour("due"))
    )
    actuals = complete_rows.select(
        "network_id", F.col("ts").alias("due"), F.col(RAINFALL).alias("actual")
    )
    return forecast_origins.join(actuals.hint("merge"), ["network_id", "due"])

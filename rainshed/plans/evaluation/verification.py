"""Jobs that verify logged forecasts per rain event and per gate threshold."""

import math
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import timestamp_ntz_sql, whole_hours_between
from rainshed.functions.values import all_not_null, with_sql_columns, aliased_exprs
from rainshed.operators.series import (
    PER_NETWORK,
    series_max,
    apply_block_windows,
    apply_series_windows,
    row_index,
    remaining_sum,
    running_sum,
    series_sum,
)
from rainshed.operators.skew import lookup_join, get_shuffle_partitions
from rainshed.operators.splits import TEST, TRAIN, filter_split
from rainshed.plans.evaluation.logged import read_outputs_with_actuals
from rainshed.plans.inputs import values_on_the_hour
from rainshed.sources.forecast_log import get_latest_outputs, prediction
from rainshed.sources.storage import JobFolder, stage
from rainshed.sources.tables import read_table
from rainshed.weather import RAINFALL, SPLIT_AT

_PER_EVENT = PER_NETWORK.by("event")
_CURVE_KEYS = ["model_name", "split"]
# Values within this tolerance are treated as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def rain_event_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model missed, underpredicted or overpredicted each rain event, and its peak timing error.

    An event is a maximal run of consecutive hours with observed rain. A model gets a row if it forecast any of them;
    its error and peak cover only those hours. Tied peaks resolve to the earliest, and a dry forecast has a null delay.
    """
    wet_hours = values_on_the_hour(spark, data_dir, RAINFALL).filter("value > 0")
    # Gaps and islands: the timestamp minus the row index is constant within a run of consecutive hours.
    islands_df = with_sql_columns(
        apply_series_windows(wet_hours, PER_NETWORK, position=row_index()),
        event="ts - INTERVAL 1 HOUR * position",
    )
    event_hours = stage(
        apply_series_windows(islands_df, _PER_EVENT, peak=series_max("value")),
        "event-hours",
    )
    events = event_hours.groupBy(*_PER_EVENT.keys).agg(
        *aliased_exprs(
            start_ts="min(ts)",
            n_hours="count(*)",
            observed_total="sum(value)",
            observed_peak="max(value)",
            observed_at=f"min(if(value >= peak - {_TIE_TOLERANCE}, ts, NULL))",
        )
    )
    outputs = get_latest_outputs(read_table(spark, data_dir, "model_outputs")).filter(
        F.isnotnull("amount")
    )
    matched_df = event_hours.join(
        outputs.withColumn("prediction", prediction()), ["network_id", "ts"]
    )
    per_model = _PER_EVENT.by("model_name")
    forecasts = (
        apply_series_windows(matched_df, per_model, peak=series_max("prediction"))
        .groupBy(*per_model.keys)
        .agg(
            *aliased_exprs(
                n_predicted="count(*)",
                total_error="sum(prediction - value)",
                predicted_peak="max(prediction)",
                predicted_at=f"min(if(peak > 0 AND prediction >= peak - {_TIE_TOLERANCE}, ts, NULL))",
            )
        )
    )
    observed_cols = "n_hours", "observed_total", "observed_peak"
    predicted_cols = "n_predicted", "total_error", "predicted_peak"
    peak_delay = whole_hours_between("observed_at", "predicted_at").alias(
        "peak_delay_hours"
    )
    joined_df = events.join(forecasts, list(_PER_EVENT.keys))
    return joined_df.select(
        "network_id",
        "start_ts",
        "model_name",
        *observed_cols,
        *predicted_cols,
        peak_delay,
    )


def gate_threshold_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Compute each rain classifier's ROC curve and gated RMSE, and select its gate threshold on the train split.

    Every logged logit is a candidate threshold, and a forecast passes the gate if logit >= threshold. `is_chosen` marks
    the highest threshold with the lowest train RMSE and, in the test split, the lowest threshold at or above it. Writes
    `curve`, and `gates` with the chosen threshold and AUC per model and split.
    """
    folder = JobFolder.open(spark, output_dir, "gate_threshold_curve")
    outputs = with_sql_columns(
        read_outputs_with_actuals(spark, data_dir).filter(
            all_not_null(["amount", "logit", "actual"])
        ),
        split=f"if(ts < {timestamp_ntz_sql(split_at)}, '{TRAIN}', '{TEST}')",
        threshold="logit + 0D",
    )
    agg_exprs = aliased_exprs(
        wet="count_if(actual > 0)",
        dry="count_if(actual <= 0)",
        if_passed="sum(pow(greatest(amount, 0) - actual, 2))",
        if_stopped="sum(actual * actual)",
    )
    threshold_stats = folder.stage(
        outputs.groupBy(*_CURVE_KEYS, "threshold").agg(*agg_exprs), "thresholds"
    )
    curve_df = folder.stage(_accumulate_threshold_counts(threshold_stats), "curve")
    gates_df = folder.store("gates", _select_best_thresholds(curve_df))
    joined_df = lookup_join(
        curve_df.drop("area"), gates_df.drop("auc"), _CURVE_KEYS, spread_by="threshold"
    )
    return folder.store(
        "curve",
        with_sql_columns(joined_df, is_chosen="threshold <=> chosen_threshold").drop(
            "chosen_threshold"
        ),
    )


def _accumulate_threshold_counts(threshold_stats: DataFrame) -> DataFrame:
    """Compute curve metrics from cumulative sums in descending threshold order, balancing blocks by quantile."""
    n_blocks = 4 * get_shuffle_partitions(threshold_stats)
    negated_df = with_sql_columns(threshold_stats, depth="0D - threshold")
    bucket_edges = negated_df.approxQuantile(
        "depth", [i / n_blocks for i in range(1, n_blocks)], 1 / n_blocks
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, math.inf, *bucket_edges}),
        inputCol="depth",
        outputCol="stretch",
    )
    window_functions = {
        "true_pos": running_sum("wet"),
        "false_pos": running_sum("dry"),
        "n_wet": series_sum("wet"),
        "n_dry": series_sum("dry"),
        "passed": running_sum("if_passed"),
        "stopped": remaining_sum("if_stopped"),
    }
    return apply_block_windows(
        bucketizer.transform(negated_df),
        _CURVE_KEYS,
        F.col("stretch").cast("int"),
        ["depth"],
        window_functions,
    ).selectExpr(
        *_CURVE_KEYS,
        "threshold",
        "true_pos",
        "false_pos",
        "try_divide(true_pos, n_wet) AS true_pos_rate",
        "try_divide(false_pos, n_dry) AS false_pos_rate",
        "sqrt((passed + stopped) / (n_wet + n_dry)) AS rmse",
        "try_divide(dry, n_dry) * try_divide(true_pos - wet / 2, n_wet) AS area",
    )


def _select_best_thresholds(curve_df: DataFrame) -> DataFrame:
    def join_to_split(split_name: str, per_model_df: DataFrame) -> DataFrame:
        return lookup_join(
            filter_split(curve_df, split_name),
            per_model_df,
            ["model_name"],
            spread_by="threshold",
        )

    min_rmse_df = (
        filter_split(curve_df, TRAIN)
        .groupBy("model_name")
        .agg(*aliased_exprs(least_rmse="min(rmse)"))
    )
    train_candidates = join_to_split(TRAIN, min_rmse_df).filter(
        f"rmse <= least_rmse + {_TIE_TOLERANCE}"
    )
    train_thresholds = train_candidates.groupBy(*_CURVE_KEYS).agg(
        *aliased_exprs(chosen_threshold="max(threshold)")
    )
    test_candidates = join_to_split(TEST, train_thresholds.drop("split")).filter(
        "threshold >= chosen_threshold"
    )
    chosen_thresholds = train_thresholds.union(
        test_candidates.groupBy(*_CURVE_KEYS).agg(F.min("threshold"))
    )
    return (
        curve_df.groupBy(*_CURVE_KEYS)
        .agg(*aliased_exprs(auc="sum(area)"))
        .join(chosen_thresholds, _CURVE_KEYS, "left")
    )

"""Build the latest input window of each series for forecast serving."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR, whole_hours_between
from rainshed.functions.values import all_not_null, with_sql_columns, aliased_exprs
from rainshed.operators.features import FeatureSpec, array_sql, with_calendar_features
from rainshed.operators.samples import ENDS_WINDOW_COL
from rainshed.operators.segments import (
    SEGMENT_COL,
    segment_with_time_overlap,
    drop_overlap_rows,
    value_at_offset_sql,
)
from rainshed.operators.series import Series
from rainshed.operators.skew import top_n_per_key


def with_deltas_and_validity(
    wide_df: DataFrame, series: Series, features: FeatureSpec, settled_only: bool
) -> DataFrame:
    """Add hour-over-hour deltas and a `valid` flag that is true if both hours have every variable.

    With `settled_only`, the next hour must also have a target value. This excludes the latest
    hour, whose mean can still change as readings arrive.
    """
    delta_exprs = {
        f"{name}_delta": f"{name} - {value_at_offset_sql(name, series, -HOUR)}"
        for name in features.variables
    }
    is_settled = (
        f"{value_at_offset_sql(features.target, series, HOUR)} IS NOT NULL"
        if settled_only
        else "true"
    )
    deltas_df = drop_overlap_rows(
        with_sql_columns(
            segment_with_time_overlap(wide_df, series, before=HOUR, after=HOUR),
            **delta_exprs,
            valid=is_settled,
        )
    )
    return deltas_df.withColumn("valid", F.col("valid") & all_not_null(delta_exprs))


def get_latest_window_rows(
    hourly_df: DataFrame, series: Series, lookback: int
) -> DataFrame:
    """Return the latest `lookback` valid hours per series, in the format of `mark_sliding_windows`.

    Series with fewer valid hours are dropped.
    """
    latest_df = top_n_per_key(
        hourly_df.filter("valid"), series.keys, lookback, F.desc("ts")
    )
    series_window = Window.partitionBy(*series.keys)
    counted_df = latest_df.withColumns(
        {
            "_size": F.count("*").over(series_window),
            "start_ts": F.min("ts").over(series_window),
        }
    )
    window_cols = {
        SEGMENT_COL: F.lit(0),
        ENDS_WINDOW_COL: F.col("row_no") == 1,
        "elapsed_time": F.lit(1.0),
    }
    return (
        counted_df.filter(F.col("_size") == lookback)
        .withColumns(window_cols)
        .drop("_size", "row_no", "valid")
    )


def build_serving_windows(
    hourly_df: DataFrame, series: Series, features: FeatureSpec, lookback: int
) -> DataFrame:
    """Return the hours spanned (`n_hours`), valid hours (`n_valid`) and latest window (`x`, if any) per series."""
    counts_df = hourly_df.groupBy(*series.keys).agg(
        (whole_hours_between("min(ts)", "max(ts)") + 1).alias("n_hours"),
        F.count_if("valid").alias("n_valid"),
    )
    sorted_steps_sql = f"sort_array(collect_list(struct(ts, {array_sql(features.step_inputs)} AS inputs)))"
    windows_df = (
        with_calendar_features(get_latest_window_rows(hourly_df, series, lookback))
        .groupBy(*series.keys)
        .agg(
            *aliased_exprs(
                window_start="min(ts)",
                window_end="max(ts)",
                x=f"{sorted_steps_sql}.inputs",
            )
        )
    )
    return counts_df.join(windows_df, list(series.keys), "left")


def build_history_records(
    recent_df: DataFrame, series: Series, value: str
) -> DataFrame:
    """Collect each series' non-null hourly values into `<value>_history`. The input should span only a few days."""
    record = F.struct(F.col("ts").cast("string").alias("ts_text"), value)
    return (
        recent_df.filter(F.isnotnull(value))
        .groupBy(*series.keys)
        .agg(F.sort_array(F.collect_list(record)).alias(f"{value}_history"))
    )

"""Resample raw readings to regular time series and pivot variables into a wide table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.clock import (
    MICROS_PER_HOUR,
    hour_start,
    micros_between,
    period_start,
)
from rainshed.functions.values import (
    all_not_null,
    with_sql_columns,
    finite_or_null,
    is_finite,
    aliased_exprs,
    require_columns,
    stable_mean,
)
from rainshed.operators.series import BLOCK_COL, Series
from rainshed.operators.skew import (
    enable_shuffle_reuse,
    repartition_large_input,
    repartition_evenly,
)
from rainshed.weather import HOURLY_MEAN_COL, VARIABLES


def is_valid_reading(value: str = "reading_value") -> Column:
    """Return a non-null boolean column that is true if a reading has a timestamp and a finite value."""
    return all_not_null(["ts", value]) & is_finite(value)


def mean_by_timestamp(
    readings: DataFrame, series: Series, value: str = "reading_value"
) -> DataFrame:
    """Return the mean and count (`n_values`) of the finite values for each series and timestamp."""
    require_columns(readings, [*series.keys, "ts", value])
    return (
        readings.filter("ts IS NOT NULL")
        .withColumn(value, finite_or_null(value))
        .groupBy(*series.keys, "ts")
        .agg(*aliased_exprs(**{value: f"avg({value})"}, n_values=f"count({value})"))
    )


def mean_by_hour(
    readings: DataFrame, series: Series, value: str = "reading_value"
) -> DataFrame:
    """Return the mean of the per-timestamp means for each series and hour that has readings.

    Averaging in two steps weights every timestamp equally, regardless of how many stations reported.
    """
    return aggregate_to_hourly(
        mean_by_timestamp(readings, series, value), series, value
    )


def aggregate_to_hourly(
    timestamp_means_df: DataFrame, series: Series, value: str = "reading_value"
) -> DataFrame:
    """Average rows that are already unique per series and timestamp by hour (the second step of `mean_by_hour`)."""
    grouped_by_hour = timestamp_means_df.groupBy(*series.keys, hour_start().alias("ts"))
    return grouped_by_hour.agg(
        F.avg(value).alias(HOURLY_MEAN_COL), F.count(value).alias("n_timestamps")
    )


def pivot_variables(
    long_df: DataFrame,
    series: Series,
    value: str = HOURLY_MEAN_COL,
    variables: Sequence[str] = VARIABLES,
) -> DataFrame:
    """Pivot to one row per series and timestamp, with a column for each `reading_type` in `variables`.

    This is a full outer join of the variables on timestamp, implemented as a single aggregation, so
    duplicate timestamps are averaged instead of multiplying rows.
    """
    require_columns(long_df, [*series.keys, "reading_type", "ts", value])
    sparse_df = repartition_large_input(
        long_df.filter(F.col("reading_type").isin(*variables)), *series.keys, "ts"
    ).withColumns(
        {
            name: finite_or_null(f"if(reading_type = '{name}', {value}, NULL)")
            for name in variables
        }
    )
    return sparse_df.groupBy(*series.keys, "ts").agg(
        *(stable_mean(name).alias(name) for name in variables)
    )


def wide_hours(
    readings: DataFrame, series: Series, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Aggregate raw readings into a wide table of hourly means, omitting hours with no valid values."""
    valid_df = readings.filter(
        is_valid_reading() & F.col("reading_type").isin(*variables)
    )
    timestamp_means_df = mean_by_timestamp(valid_df, series.by("reading_type"))
    return pivot_variables(
        timestamp_means_df.withColumn("ts", hour_start()),
        series,
        "reading_value",
        variables,
    )


def build_time_grid(
    ranges_df: DataFrame, series: Series, step_micros: int | str = MICROS_PER_HOUR
) -> DataFrame:
    """Explode each range from `first_ts` to `last_ts` into one row per grid timestamp `ts`.

    Ranges are first split into chunks and repartitioned, so a long range is expanded by many tasks.
    """
    chunk_size = series.segment_rows
    last_index = f"_micros div {step_micros}"
    durations_df = ranges_df.withColumn(
        "_micros", micros_between("first_ts", "last_ts")
    )
    chunks_df = repartition_evenly(
        with_sql_columns(
            durations_df, _start=f"explode(sequence(0, {last_index}, {chunk_size}))"
        ),
        *series.keys,
        "_start",
    )
    points_df = with_sql_columns(
        chunks_df,
        _point=f"explode(sequence(_start, least(_start + {chunk_size - 1}, {last_index})))",
    )
    grid_df = with_sql_columns(
        points_df, ts=f"first_ts + INTERVAL 1 MICROSECOND * (_point * {step_micros})"
    )
    return grid_df.drop("first_ts", "last_ts", "_micros", "_start", "_point")


def add_missing_hours(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Add a row of nulls for every missing hour between the first and last timestamps of each series."""
    join_keys = [*series.keys, "ts"]
    shared_df = enable_shuffle_reuse(hourly_df, join_keys)
    ranges_df = shared_df.groupBy(*series.keys).agg(
        *aliased_exprs(first_ts="min(ts)", last_ts="max(ts)")
    )
    return build_time_grid(ranges_df, series).join(
        shared_df.hint("merge"), join_keys, "left"
    )


def to_regular_grid(df: DataFrame, series: Series) -> DataFrame:
    """Reindex each series to a regular grid starting at its first timestamp, dropping off-grid rows.

    A series of three or more evenly spaced rows keeps its own step (`inferred`); others default to one hour.
    """
    shared_df = enable_shuffle_reuse(df, [*series.keys, "ts"])
    # All gaps are equal if the minimum gap times the number of gaps equals the total duration.
    is_evenly_spaced = F.col("least_gap") * (F.col("n") - 1) == micros_between(
        "first_ts", "last_ts"
    )
    ranges_df = _compute_spacing(shared_df, series).withColumn(
        "inferred", (F.col("n") >= 3) & is_evenly_spaced
    )
    ranges_df = with_sql_columns(
        ranges_df, step=f"if(inferred, least_gap, {MICROS_PER_HOUR})"
    ).drop("n", "least_gap")
    grid_df = with_sql_columns(
        build_time_grid(ranges_df, series, "step"), step_seconds="step / 1000000"
    ).drop("step")
    return grid_df.join(shared_df.hint("merge"), [*series.keys, "ts"], "left")


def _compute_spacing(df: DataFrame, series: Series) -> DataFrame:
    """Compute `first_ts`, `last_ts`, the row count `n` and the minimum gap `least_gap` (microseconds) per series.

    The same aggregation runs twice: first per block, then per series.
    """
    stats_df = df.selectExpr(
        *series.keys,
        "ts AS first_ts",
        "ts AS last_ts",
        "1 AS n",
        "bigint(NULL) AS least_gap",
    )
    stats_df = stats_df.withColumn(BLOCK_COL, period_start("first_ts", series.block))
    agg_exprs = aliased_exprs(
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n="sum(n)",
        least_gap="min(least(least_gap, gap))",
    )
    for group_keys in ([*series.keys, BLOCK_COL], series.keys):
        lagged_df = stats_df.withColumn(
            "before",
            F.lag("last_ts").over(Window.partitionBy(*group_keys).orderBy("first_ts")),
        )
        stats_df = (
            lagged_df.withColumn("gap", micros_between("before", "first_ts"))
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )
    return stats_df

"""Data quality checks on raw readings: outages, sensor reliability, value distributions and station coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR, hour_start, month_start, whole_hours_between
from rainshed.functions.values import finite_or_null, is_finite, aliased_exprs
from rainshed.operators.resample import is_valid_reading
from rainshed.operators.series import Series, apply_series_windows, lag_value

# Salt buckets: stations reporting at the same timestamp are spread over up to this many tasks.
_STATION_SALTS = 32
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_SKETCH_BITS = 14


def find_outages(readings: DataFrame, series: Series, fill_hours: int) -> DataFrame:
    """Find each run of consecutive hours without a valid reading, excluding leading and trailing gaps.

    `n_unfillable` counts the hours that a trailing mean over `fill_hours` cannot impute.
    """
    covered_hours = (
        readings.filter(is_valid_reading())
        .select(*series.keys, hour_start().alias("ts"))
        .distinct()
    )
    n_hours = whole_hours_between("covered_before", "ts") - 1
    return (
        apply_series_windows(covered_hours, series, covered_before=lag_value("ts"))
        .filter(n_hours > 0)
        .select(
            *series.keys,
            (F.col("covered_before") + HOUR).alias("start_ts"),
            (F.col("ts") - HOUR).alias("end_ts"),
            n_hours.alias("n_hours"),
            F.greatest(n_hours - (fill_hours - 1), F.lit(0)).alias("n_unfillable"),
        )
    )


def audit_sensors(
    readings: DataFrame, series: Series, station_col: str = "station_id"
) -> DataFrame:
    """Report invalid, duplicate and conflicting readings, and deviation from the peer mean, per series and station."""
    sensor_keys = [*series.keys, station_col]
    timestamp_keys = [*series.keys, "ts"]
    salt = F.pmod(F.hash(station_col), F.lit(_STATION_SALTS))
    # Replicate each timestamp's mean once per salt bucket that its stations use.
    peer_means = (
        readings.filter(is_valid_reading())
        .groupBy(*timestamp_keys)
        .agg(
            *aliased_exprs(
                peer_mean="avg(reading_value)",
                shared=f"min({station_col}) < max({station_col})",
            ),
            F.bit_or(F.call_function("shiftleft", F.lit(1), salt)).alias("salts"),
        )
        .filter("shared")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_STATION_SALTS - 1))))
        .filter("getbit(salts, salt) = 1")
        .select(*timestamp_keys, "salt", "peer_mean")
    )
    # With a null timestamp only the presence of a value matters, so such rows collapse to at most two per sensor.
    deduplicated = (
        readings.withColumn(
            "value", finite_or_null("if(ts IS NULL, NULL, reading_value)")
        )
        .withColumn("no_value", finite_or_null("reading_value").isNull())
        .groupBy(*sensor_keys, "ts", "value", "no_value")
        .agg(*aliased_exprs(copies="count(*)", usable="count(value)"))
    )
    timestamp_aggs = aliased_exprs(
        n_rows="sum(copies)",
        n_no_value="sum(if(no_value, copies, 0))",
        n_usable="sum(usable)",
        n_distinct="count(value)",
        deviations="sum(usable * abs(value - peer_mean))",
    )
    sensor_aggs = aliased_exprs(
        n_rows="sum(n_rows)",
        n_no_time="sum(if(ts IS NULL, n_rows, 0))",
        n_no_value="sum(n_no_value)",
        n_repeated="sum(greatest(n_usable - 1, 0))",
        n_conflicting="count_if(n_distinct > 1)",
        first_ts="min(ts) FILTER (WHERE n_usable > 0)",
        last_ts="max(ts) FILTER (WHERE n_usable > 0)",
        mean_abs_deviation="sum(deviations) / sum(n_usable) FILTER (WHERE deviations IS NOT NULL)",
    )
    joined = deduplicated.withColumn("salt", salt).join(
        peer_means.hint("merge"), [*timestamp_keys, "salt"], "left"
    )
    return (
        joined.groupBy(*timestamp_keys, "salt", station_col)
        .agg(*timestamp_aggs)
        .groupBy(*sensor_keys)
        .agg(*sensor_aggs)
    )


def value_quantiles(
    readings: DataFrame, series: Series, levels: Mapping[str, float]
) -> DataFrame:
    """Return the exact count, minimum and maximum, and the named approximate quantiles, of each series' finite values."""
    value_col = "reading_value"
    summary = (
        readings.filter(is_finite(value_col))
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("n_values"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            F.percentile_approx(
                value_col, list(levels.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {name: F.col("quantiles")[index] for index, name in enumerate(levels)}
    return summary.withColumns(quantiles).drop("quantiles")


def station_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and approximate distinct stations and station-hours per variable and `period`.

    `period` is a month or 'all'. HyperLogLog sketches are built once per month, then merged for 'all'.
    """
    monthly_sketches = (
        readings.filter(is_valid_reading())
        .withColumn("station_hour", F.xxhash64("station_id", hour_start()))
        .groupBy("reading_type", month_start("ts").alias("month"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg("station_id", _SKETCH_BITS).alias("stations"),
            F.hll_sketch_agg("station_hour", _SKETCH_BITS).alias("station_hours"),
        )
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("reading_type", "period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            _estimate_distinct_count("stations").alias("approx_stations"),
            _estimate_distinct_count("station_hours").alias("approx_station_hours"),
        )
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Aggregate HLL sketches into a distinct count. The self-union makes the estimate independent of row order."""
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))

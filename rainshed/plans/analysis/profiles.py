"""Jobs that profile the weather data and the underlying station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.operators.quality import station_coverage, value_quantiles
from rainshed.operators.series import PER_VARIABLE
from rainshed.plans.inputs import observed_rainfall
from rainshed.sources.tables import read_table

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def rain_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall by month and hour of day per climate zone, to show seasonal and diurnal patterns.

    `grain` is 'month_hour', 'month', 'hour' or 'all'. A rolled-up month or hour column is set to -1.
    """
    rainfall = F.col("actual")
    # Pre-aggregate to at most 288 (month, hour) rows per network to avoid skew in the join.
    month_hour_stats = (
        observed_rainfall(spark, data_dir)
        .groupBy(
            "network_id", F.month("ts").alias("month_no"), F.hour("ts").alias("hour_no")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(rainfall).alias("total"),
            F.max(rainfall).alias("peak"),
            F.count_if(rainfall > 0).alias("n_wet"),
            F.sum(F.when(rainfall > 0, rainfall)).alias("wet_total"),
        )
    )
    zones_df = read_table(spark, data_dir, "networks").select(
        "network_id", "climate_zone"
    )
    zone = "climate_zone"
    month = "month_no"
    hour = "hour_no"
    return (
        month_hour_stats.join(zones_df, "network_id", "left")
        .fillna({zone: "unknown"})
        .groupingSets(
            [[zone, month, hour], [zone, month], [zone, hour], [zone]],
            zone,
            month,
            hour,
        )
        .agg(
            F.get(
                F.lit(["month_hour", "month", "hour", "all"]),
                F.grouping_id().cast("int"),
            ).alias("grain"),
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("mean_rainfall"),
            F.max("peak").alias("max_rainfall"),
            (F.sum("n_wet") / F.sum("n")).alias("wet_share"),
            F.try_divide(F.sum("wet_total"), F.sum("n_wet")).alias("wet_mean"),
        )
        .fillna({month: -1, hour: -1})
    )


def reading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw readings per network and variable, to help detect outliers."""
    return value_quantiles(
        read_table(spark, data_dir, "station_readings"), PER_VARIABLE, _QUANTILES
    )


def station_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and station-hours for each variable, per month and overall."""
    return station_coverage(read_table(spark, data_dir, "station_readings"))

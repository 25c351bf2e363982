"""An index of the days on which each variable was observed, used to bound how far a new value is forward-filled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR, month_start
from rainshed.functions.values import aliased_exprs
from rainshed.operators.series import PER_VARIABLE
from rainshed.sources.storage import JobFolder
from rainshed.sources.versioned import KeyedTable

_SERIES_KEYS = list(PER_VARIABLE.keys)
_SCHEMA = "network_id bigint, reading_type string, month date, days array<date>, newest_ts timestamp_ntz"


class ObservedDaysStore:
    """Stores one row per network, variable and month. Window functions process at most one row per day and variable."""

    def __init__(self, folder: JobFolder) -> None:
        path = folder.path("observed_days")
        self.months = KeyedTable(
            folder.spark,
            path,
            _SCHEMA,
            keys=[*_SERIES_KEYS, "month"],
            merge=_merge_column,
        )

    def record(self, hourly_df: DataFrame, version: int) -> DataFrame:
        """Record new or updated hours, and return the intervals (`first_ts`, `last_ts`) whose filled values may change.

        An interval runs from a changed hour to the end of the next day on which its variable was observed, or to
        the network's latest hour. It starts earlier if needed to close the gap after the network's previous latest hour.
        """
        dated_df = hourly_df.withColumns(
            {"day": F.col("ts").cast("date"), "month": month_start("ts")}
        )
        monthly_df = dated_df.groupBy(*self.months.keys).agg(
            *aliased_exprs(days="collect_set(day)", newest_ts="max(ts)")
        )
        self.months.write(monthly_df, version)

        affected_networks = self.months.changes(version).select("network_id")
        previous_df, current_df = (
            self.months.read(
                as_of_version,
                lambda df: df.join(affected_networks, "network_id", "semi"),
            )
            for as_of_version in (version - 1, version)
        )
        observed_days = current_df.select(*_SERIES_KEYS, F.explode("days").alias("day"))
        next_days = observed_days.withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy(*_SERIES_KEYS).orderBy("day")),
        )
        affected_intervals = (
            dated_df.groupBy(*_SERIES_KEYS, "day")
            .agg(F.min("ts").alias("ts"))
            .join(next_days, [*_SERIES_KEYS, "day"])
            .join(
                current_df.groupBy("network_id").agg(F.max("newest_ts").alias("end")),
                "network_id",
            )
            .join(
                previous_df.groupBy("network_id").agg(
                    F.max("newest_ts").alias("former_end")
                ),
                "network_id",
                "left",
            )
            .select(
                "network_id",
                F.least("ts", F.col("former_end") + HOUR).alias("first_ts"),
                F.least(
                    F.col("next_day").cast("timestamp_ntz") + 23 * HOUR, "end"
                ).alias("last_ts"),
            )
        )
        return _merge_adjacent_intervals(affected_intervals)


def _merge_column(column: str) -> Column:
    return (
        F.array_distinct(F.flatten(F.collect_list(column)))
        if column == "days"
        else F.max(column)
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each network's overlapping or adjacent intervals, so that at least one hour separates any two."""
    window_spec = Window.partitionBy("network_id").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("is_apart", F.col("first_ts") > max_previous_end + HOUR)
        .withColumn("stretch_no", F.count_if("is_apart").over(window_spec))
        .groupBy("network_id", "stretch_no")
        .agg(*aliased_exprs(first_ts="min(first_ts)", last_ts="max(last_ts)"))
        .drop("stretch_no")
    )

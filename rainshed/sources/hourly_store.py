"""Incrementally maintained tables of hourly means that accept out-of-order and arbitrarily late readings.

A mean of means cannot be updated from the mean alone, so `moments` stores the sum and count for each
timestamp. New readings update these, and only the affected hours are recomputed in `hours`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.clock import hour_start
from rainshed.functions.values import aliased_exprs
from rainshed.operators.resample import is_valid_reading
from rainshed.operators.skew import lookup_join, repartition_large_input, tasks_for
from rainshed.sources.dated import (
    date_partitioned_table,
    day_partition_filter,
    affected_rows_filter,
    with_partition_columns,
)
from rainshed.sources.storage import JobFolder, stage
from rainshed.sources.versioned import KeyedTable
from rainshed.weather import HOURLY_MEAN_COL

SERIES_KEYS = {"network_id": "bigint", "reading_type": "string"}

_SUM_AGGREGATES = {"total": "sum(reading_value)", "n_readings": "count(*)"}
# Rows repartitioned by these keys can be grouped by timestamp or hour without another shuffle.
_SERIES_DAY_KEYS = (*SERIES_KEYS, "day")


class HourlyStore:
    """Maintains hourly means from streaming micro-batches, each containing only new readings."""

    def __init__(
        self, folder: JobFolder, keys: Mapping[str, str] = SERIES_KEYS
    ) -> None:
        self.keys = list(keys)
        base_schema = _build_schema(keys)
        self.moments = date_partitioned_table(
            folder, "moments", f"{base_schema}, total double", [*keys, "ts"], F.sum
        )
        self.hours = date_partitioned_table(
            folder,
            "hours",
            f"{base_schema}, {HOURLY_MEAN_COL} double, n_timestamps bigint",
            [*keys, "ts"],
        )

    def apply(self, readings_df: DataFrame, version: int) -> None:
        """Merge a batch of readings, skipping versions already applied. Versions must be consecutive."""
        if self.hours.has(version):
            return
        _upsert_sums(
            self.moments,
            repartition_large_input(
                readings_df.filter(is_valid_reading()), *self.moments.keys
            ),
            version,
        )
        self.hours.write(
            _aggregate_to_hours(
                _read_affected_hours(self.moments, self.keys, version), self.keys
            ),
            version,
        )


class TimestampSumStore:
    """Ingests micro-batches like `HourlyStore`, but computes hourly means on demand."""

    def __init__(self, folder: JobFolder) -> None:
        schema = f"{_build_schema(SERIES_KEYS)}, total double"
        self.moments = date_partitioned_table(
            folder, "moments", schema, [*SERIES_KEYS, "ts"], F.sum
        )

    def add(self, readings_df: DataFrame, version: int) -> None:
        """Add valid readings. Stateful streams cannot rebalance, so range partitioning by time limits files per month."""
        _upsert_sums(
            self.moments,
            readings_df.repartitionByRange(tasks_for(readings_df), "ts", *SERIES_KEYS),
            version,
        )

    def means(self, hours_df: DataFrame, version: int) -> DataFrame:
        """Return each series' mean as of `version` for the hours starting at the given `ts` values.

        The date range bounds the number of hours, so `hours_df` is safe to broadcast.
        """
        partition_filter = day_partition_filter(hours_df)
        target_hours_df = F.broadcast(hours_df.select(F.col("ts").alias("hour")))
        recent_changes_df = self.moments.changes(
            *range(max(version - 1, 0), version + 1)
        )

        def filter_to_hours(df: DataFrame) -> DataFrame:
            matched_df = (
                df.filter(partition_filter)
                .withColumn("hour", hour_start())
                .join(target_hours_df, "hour", "semi")
            )
            return repartition_large_input(
                matched_df, *_SERIES_DAY_KEYS, like=recent_changes_df
            )

        return _aggregate_to_hours(
            self.moments.read(version, filter_to_hours), list(SERIES_KEYS)
        )


class DeliveryHourlyStore:
    """Maintains hourly means from deliveries, which may be replayed with additional readings.

    `arrivals` records the row count and checksum applied for each arrival hour. A delivery applies only the
    arrival hours that differ from this record, and their sums replace the previous ones to avoid double counting.
    """

    def __init__(self, folder: JobFolder) -> None:
        base_schema = _build_schema(SERIES_KEYS)
        key_cols = [*SERIES_KEYS, "ts"]
        lineage_schema = "arrival timestamp_ntz, delivery int"
        self.moments = date_partitioned_table(
            folder,
            "moments",
            f"{base_schema}, total double, {lineage_schema}",
            [*key_cols, "arrival"],
        )
        result_schema = (
            f"{HOURLY_MEAN_COL} double, first_delivery int, last_delivery int"
        )
        self.hours = date_partitioned_table(
            folder, "hours", f"{base_schema}, {result_schema}", key_cols
        )
        arrivals_schema = f"{lineage_schema}, n_readings bigint, checksum bigint"
        self.arrivals = KeyedTable(
            folder.spark, folder.path("arrivals"), arrivals_schema, keys=["arrival"]
        )

    def apply(self, readings_df: DataFrame, delivery: int) -> None:
        """Merge readings that cover complete arrival hours. The final write to `arrivals` commits the delivery."""
        version = self.arrivals.next_version()
        lineage_columns = {
            "arrival": hour_start("received_at"),
            "delivery": F.lit(delivery),
        }
        valid_df = readings_df.filter(is_valid_reading()).withColumns(lineage_columns)
        checksum = F.sum(F.hash(*SERIES_KEYS, "ts", "reading_value")).alias("checksum")
        incoming_arrivals_df = valid_df.groupBy("arrival", "delivery").agg(
            F.count("*").alias("n_readings"), checksum
        )
        changed_arrivals_df = incoming_arrivals_df.join(
            self.arrivals.read(), ["arrival", "n_readings", "checksum"], "anti"
        )
        staged_arrivals_df = stage(changed_arrivals_df, "fresh-arrivals")
        if staged_arrivals_df.isEmpty():
            return
        pending_df = repartition_large_input(
            lookup_join(
                valid_df, staged_arrivals_df.select("arrival"), ["arrival"], "semi"
            ),
            *self.moments.keys,
        )
        self.moments.write(
            with_partition_columns(
                pending_df.groupBy(*self.moments.keys, "delivery").agg(
                    *aliased_exprs(**_SUM_AGGREGATES)
                )
            ),
            version,
        )
        delivery_range_exprs = {
            "first_delivery": "min(delivery)",
            "last_delivery": "max(delivery)",
        }
        moments_df = (
            _read_affected_hours(self.moments, list(SERIES_KEYS), version)
            .groupBy(*_SERIES_DAY_KEYS, "ts")
            .agg(
                *aliased_exprs(
                    total="sum(total)",
                    n_readings="sum(n_readings)",
                    **delivery_range_exprs,
                )
            )
        )
        delivery_aggs = aliased_exprs(
            first_delivery="min(first_delivery)", last_delivery="max(last_delivery)"
        )
        self.hours.write(
            _aggregate_to_hours(moments_df, list(SERIES_KEYS), *delivery_aggs), version
        )
        self.arrivals.write(staged_arrivals_df, version)


def _build_schema(keys: Mapping[str, str]) -> str:
    return (
        ", ".join(f"{name} {data_type}" for name, data_type in keys.items())
        + ", ts timestamp_ntz, n_readings bigint"
    )


def _upsert_sums(moments_table: KeyedTable, valid_df: DataFrame, version: int) -> None:
    moments_table.write(
        with_partition_columns(
            valid_df.groupBy(*moments_table.keys).agg(*aliased_exprs(**_SUM_AGGREGATES))
        ),
        version,
    )


def _read_affected_hours(
    moments_table: KeyedTable, keys: Sequence[str], version: int
) -> DataFrame:
    changes_df = moments_table.changes(version)
    if not moments_table.has(version - 1):
        return repartition_large_input(changes_df, *_SERIES_DAY_KEYS)
    extra_keys = {name: F.col(name) for name in keys if name != "network_id"}
    filter_affected = affected_rows_filter(changes_df, **extra_keys, hour=hour_start())
    return moments_table.read(
        version,
        lambda df: repartition_large_input(
            filter_affected(df), *_SERIES_DAY_KEYS, like=changes_df
        ),
    )


def _aggregate_to_hours(
    moments_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    hourly_aggs = aliased_exprs(
        **{HOURLY_MEAN_COL: "avg(total / n_readings)"},
        n_timestamps="count(*)",
        n_readings="sum(n_readings)",
    )
    return with_partition_columns(
        moments_df.groupBy(*keys, "day", hour_start().alias("ts")).agg(
            *hourly_aggs, *extra_aggs
        )
    )

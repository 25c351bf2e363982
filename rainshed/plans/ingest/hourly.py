"""Jobs that resample station readings and hourly files to regular time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import timestamp_ntz_lit
from rainshed.operators.resample import (
    add_missing_hours,
    mean_by_hour,
    mean_by_timestamp,
    pivot_variables,
    to_regular_grid,
)
from rainshed.operators.series import PER_NETWORK, PER_SENSOR, PER_VARIABLE
from rainshed.sources.hourly_csv import read_hourly_csv
from rainshed.sources.hourly_store import DeliveryHourlyStore
from rainshed.sources.storage import JobFolder, write_json
from rainshed.sources.tables import read_table, table_relative_path
from rainshed.weather import HOURLY_MEAN_COL, VARIABLES

DELIVERY_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 1, 5))


def timestamp_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average readings across stations per network, variable and timestamp."""
    means = mean_by_timestamp(
        read_table(spark, data_dir, "station_readings"), PER_VARIABLE
    )
    return means.withColumnRenamed("reading_value", "reading_value_mean")


def readings_to_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate station readings to a continuous hourly series per network and variable.

    Each hourly value is the mean of its per-timestamp means, or null if the hour has no readings. Writes
    the `hourly_series` table, partitioned by variable, for downstream analysis and training jobs.
    """
    means = mean_by_hour(read_table(spark, data_dir, "station_readings"), PER_VARIABLE)
    hourly = add_missing_hours(means, PER_VARIABLE).fillna({"n_timestamps": 0})
    folder = JobFolder.open(spark, output_dir, "readings_to_hourly")
    return folder.store(table_relative_path("hourly_series"), hourly, ["reading_type"])


def station_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's series to a regular grid at its inferred frequency, falling back to hourly."""
    means = mean_by_timestamp(
        read_table(spark, data_dir, "station_readings"), PER_SENSOR
    )
    grid = to_regular_grid(means, PER_SENSOR)
    return grid.select(
        *PER_SENSOR.keys, "ts", "step_seconds", "inferred", "reading_value"
    )


def import_hourly_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    network_id: int | None = None,
    time_column: str = "timestamp",
    value_column: str = HOURLY_MEAN_COL,
) -> DataFrame:
    """Load hourly CSV files, one set per variable, into the `hourly_series` table that downstream jobs read.

    Columns are matched by header name; pass `network_id` if the files lack that column. Invalid lines are
    quarantined in `hourly_lines`.
    """
    folder = JobFolder.open(spark, output_dir, "import_hourly_folder")
    hourly = read_hourly_csv(folder, data_dir, network_id, time_column, value_column)
    return folder.store(table_relative_path("hourly_series"), hourly)


def merge_hourly_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    network_id: int | None = None,
    time_column: str = "timestamp",
    value_column: str = HOURLY_MEAN_COL,
    variables: tuple[str, ...] = VARIABLES,
) -> DataFrame:
    """Pivot a directory of hourly CSV files, one set per variable, into a wide table that keeps every timestamp.

    Columns are matched by header name; pass `network_id` if the files lack that column. Writes `wide` and
    quarantines invalid lines in `hourly_lines`.
    """
    folder = JobFolder.open(spark, output_dir, "merge_hourly_folder")
    hourly = read_hourly_csv(folder, data_dir, network_id, time_column, value_column)
    return folder.store(
        "wide", pivot_variables(hourly, PER_NETWORK, variables=variables)
    )


def hourly_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: tuple[datetime, ...] = DELIVERY_CUTOFFS,
    last_delivery: int | None = None,
) -> DataFrame:
    """Incrementally upsert deliveries into a stored hourly table, so late-arriving rows correct earlier hours.

    `cutoffs` must be on the hour and split the readings by `received_at` into deliveries 1, 2, ... Each run
    applies only the new rows of each delivery up to `last_delivery`, so readings received since the previous
    run are picked up without double counting. Later runs may append cutoffs. `arrivals` tracks what was applied.
    """
    if list(cutoffs) != sorted(cutoffs) or any(
        cutoff.minute or cutoff.second or cutoff.microsecond for cutoff in cutoffs
    ):
        raise ValueError("the cutoffs must be full hours in time order")
    folder = JobFolder.open(spark, output_dir, "hourly_incremental_upsert")
    previous_cutoffs = (folder.read_settings() or {}).get("cutoffs", [])
    if previous_cutoffs != [str(cutoff) for cutoff in cutoffs[: len(previous_cutoffs)]]:
        raise ValueError(
            f"{folder.root} holds work done with other settings: the cutoffs must begin with {previous_cutoffs}"
        )
    folder.write_settings(cutoffs=cutoffs)
    store = DeliveryHourlyStore(folder)
    readings = read_table(spark, data_dir, "station_readings")
    received_at = F.col("received_at")
    intervals = list(zip([None, *cutoffs], [*cutoffs, None], strict=True))[
        :last_delivery
    ]
    for delivery_number, (start, end) in enumerate(intervals, start=1):
        delivery = (
            readings.filter(received_at >= timestamp_ntz_lit(start))
            if start
            else readings
        )
        store.apply(
            delivery.filter(received_at < timestamp_ntz_lit(end)) if end else delivery,
            delivery_number,
        )
        delivery_metadata = {"received_from": start, "received_before": end}
        write_json(
            spark, folder.path(f"deliveries/{delivery_number}.json"), delivery_metadata
        )
    output_cols = HOURLY_MEAN_COL, "n_readings", "first_delivery", "last_delivery"
    return store.hours.read().select(*PER_VARIABLE.keys, "ts", *output_cols)

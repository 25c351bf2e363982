"""Streaming jobs that maintain tables derived from the wide hourly table: gap-filled hours and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import HOUR
from rainshed.functions.gates import soft_gate
from rainshed.models.neural.forecaster import FEATURES, RecurrentForecaster
from rainshed.operators.impute import fill_forward
from rainshed.operators.resample import pivot_variables, build_time_grid
from rainshed.operators.series import PER_NETWORK
from rainshed.operators.serving import get_latest_window_rows, with_deltas_and_validity
from rainshed.operators.skew import top_n_per_key
from rainshed.sources.checkpoints import read_checkpoint
from rainshed.sources.dated import (
    PARTITION_COLUMNS,
    date_partitioned_table,
    affected_rows_filter,
    with_partition_columns,
)
from rainshed.sources.hourly_store import HourlyStore
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import stream_table
from rainshed.sources.versioned import KeyedTable
from rainshed.streaming.observed_days import ObservedDaysStore
from rainshed.streaming.runner import consume_stream
from rainshed.weather import LOOKBACK, VARIABLES


def stream_gap_filled_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a gapless, forward-filled wide hourly table, recomputing filled values when late readings arrive.

    A reading affects filled values only up to its variable's next observation, so each batch rebuilds only those
    intervals. The stored row before each interval seeds the forward fill, so no other days are read.
    """
    folder = JobFolder.open(spark, output_dir, "stream_gap_filled_hours")
    store = HourlyStore(folder)
    variables_schema = ", ".join(f"{name} double" for name in VARIABLES)
    schema = f"network_id bigint, ts timestamp_ntz, {variables_schema}, n_filled int"
    filled_hours = date_partitioned_table(
        folder, "filled_hours", schema, ["network_id", "ts"]
    )
    observed_days = ObservedDaysStore(folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        store.apply(batch_df.filter(F.col("reading_type").isin(*VARIABLES)), version)
        intervals = folder.store(
            "stretches", observed_days.record(store.hours.changes(version), version)
        )
        affected_days = intervals.selectExpr(
            "network_id", "explode(sequence(date(first_ts), date(last_ts))) AS ts"
        )
        hourly_df = store.hours.read(
            version,
            (
                affected_rows_filter(affected_days, day=F.col("ts").cast("date"))
                if version
                else None
            ),
        )
        grid_df = build_time_grid(intervals, PER_NETWORK).join(
            pivot_variables(hourly_df, PER_NETWORK), filled_hours.keys, "left"
        )

        seed_keys = intervals.select(
            "network_id", (F.col("first_ts") - HOUR).alias("ts")
        )
        seed_rows = filled_hours.read(
            version - 1, affected_rows_filter(seed_keys, ts=F.col("ts"))
        ).select(*grid_df.columns)
        seeded_df = grid_df.unionByName(
            seed_rows.withColumn("is_seed", F.lit(True)), allowMissingColumns=True
        )
        filled_hours.write(
            with_partition_columns(
                fill_forward(seeded_df, PER_NETWORK, VARIABLES).filter(
                    F.isnull("is_seed")
                )
            ),
            version,
        )

    consume_stream(
        stream_table(spark, data_dir, "station_readings", files_per_batch),
        folder,
        process_batch,
        every_seconds,
    )
    return filled_hours.read().drop(*PARTITION_COLUMNS)


def stream_rain_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkpoint: str | None = None,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh each network's next-hour rainfall forecast as its station readings stream in.

    A valid hour never becomes invalid, so the lookback window only needs each network's latest valid hours as state.
    Each batch reads only the affected hours and their neighbours. A network without a full window is 'insufficient'.
    """
    forecaster = RecurrentForecaster.load(read_checkpoint(spark, data_dir, checkpoint))
    folder = JobFolder.open(spark, output_dir, "stream_rain_forecast")
    store = HourlyStore(folder)
    step_schema = ", ".join(
        ["ts timestamp_ntz", *(f"{name} double" for name in FEATURES.measurements)]
    )
    schema = f"network_id bigint, hours array<struct<{step_schema}>>"
    windows = KeyedTable(spark, folder.path("windows"), schema, keys=["network_id"])
    forecasts = KeyedTable(
        spark,
        folder.path("forecasts"),
        "network_id bigint, status string, forecast_ts timestamp_ntz, probability double, predicted_rainfall_mm double",
        keys=["network_id"],
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        store.apply(batch_df.filter(F.col("reading_type").isin(*VARIABLES)), version)
        affected_networks = folder.store(
            "touched_networks", batch_df.select("network_id").distinct()
        )
        previous_windows = windows.read(
            version - 1, lambda df: df.join(affected_networks, "network_id", "semi")
        )
        windows.write(
            _merge_latest_hours(
                previous_windows, _revalidate_affected_hours(store, version)
            ),
            version,
        )

        hourly_df = windows.changes(version).selectExpr(
            "network_id", "inline(hours)", "true AS valid"
        )
        window_rows = get_latest_window_rows(hourly_df, PER_NETWORK, LOOKBACK)
        scored_df = forecaster.score_two_parts(
            window_rows, PER_NETWORK, ["network_id", "ts"]
        )
        output_cols = {
            "status": F.when(F.isnull("ts"), "insufficient").otherwise("success"),
            "forecast_ts": F.col("ts") + HOUR,
            "predicted_rainfall_mm": soft_gate("amount", "probability"),
        }
        forecasts.write(
            scored_df.join(affected_networks, "network_id", "right").withColumns(
                output_cols
            ),
            version,
        )

    consume_stream(
        stream_table(spark, data_dir, "station_readings", files_per_batch),
        folder,
        process_batch,
        every_seconds,
    )
    return forecasts.read()


def _revalidate_affected_hours(store: HourlyStore, version: int) -> DataFrame:
    """Return the valid hours among those changed by a batch and their neighbours, with current values and deltas."""
    ts = F.col("ts")
    affected_keys = store.hours.changes(version).select(
        "network_id", F.explode(F.array(ts - HOUR, ts, ts + HOUR)).alias("ts")
    )
    hourly_df = store.hours.read(
        version, affected_rows_filter(affected_keys, ts=ts) if version else None
    )
    return with_deltas_and_validity(
        pivot_variables(hourly_df, PER_NETWORK),
        PER_NETWORK,
        FEATURES,
        settled_only=False,
    ).filter("valid")


def _merge_latest_hours(windows_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert updated hours into each network's stored `hours` by timestamp, keeping the latest `LOOKBACK` entries."""
    stored_df = windows_df.select(
        "network_id", F.explode("hours").alias("hour"), F.lit(False).alias("is_fresh")
    )
    combined_df = stored_df.union(
        updates_df.select(
            "network_id", F.struct("ts", *FEATURES.measurements), F.lit(True)
        )
    )
    deduplicated_df = combined_df.groupBy(
        "network_id", F.col("hour.ts").alias("ts")
    ).agg(F.max_by("hour", "is_fresh").alias("hour"))
    latest_df = top_n_per_key(deduplicated_df, PER_NETWORK.keys, LOOKBACK, F.desc("ts"))
    return latest_df.groupBy("network_id").agg(F.collect_list("hour").alias("hours"))

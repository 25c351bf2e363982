"""Hourly means from the stream of station readings, with three policies for late data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import (
    HOUR,
    MICROS_PER_HOUR,
    timestamp_ntz_lit,
    from_micros,
    hour_start,
    to_micros,
)
from rainshed.operators.resample import is_valid_reading
from rainshed.operators.skew import repartition_large_input
from rainshed.session import cached, run_concurrently, create_small_df
from rainshed.sources.hourly_store import SERIES_KEYS, HourlyStore, TimestampSumStore
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import stream_table, table_schema
from rainshed.sources.versioned import VersionedTable
from rainshed.streaming.runner import consume_stream
from rainshed.weather import HOURLY_MEAN_COL

# No time zone is further ahead of UTC than this.
_MAX_UTC_OFFSET = timedelta(hours=14)


def stream_hourly_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each network's hourly means, updating an hour whenever a late reading arrives."""
    folder = JobFolder.open(spark, output_dir, "stream_hourly_means")
    store = HourlyStore(folder)
    consume_stream(
        stream_table(spark, data_dir, "station_readings", files_per_batch),
        folder,
        store.apply,
        every_seconds,
    )
    return store.hours.read().select(
        *SERIES_KEYS, "ts", HOURLY_MEAN_COL, "n_timestamps", "n_readings"
    )


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace_hours: float = 2,
    as_of: datetime | None = None,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish each hour's mean `grace_hours` after the hour ends, and store and count late readings separately.

    Lateness is based on each row's `received_at`, so replays are deterministic. Late rows go to
    `late_readings`, and rows without a timestamp or value to `quarantine`. Returns the hours published
    by the local time `as_of`, or all hours if it is None.
    """
    folder = JobFolder.open(spark, output_dir, "stream_late_readings")
    folder.pin_settings(grace_hours=grace_hours)
    store = HourlyStore(folder, SERIES_KEYS | {"late": "boolean"})
    late_readings, quarantine = (
        VersionedTable(spark, folder.path(name), table_schema("station_readings"))
        for name in ("late_readings", "quarantine")
    )
    publish_delay = HOUR + timedelta(hours=grace_hours)
    is_late = F.col("late")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        readings = batch_df.filter(is_valid_reading()).withColumn(
            "late", F.col("received_at") > hour_start() + publish_delay
        )
        run_concurrently(
            spark,
            lambda: store.apply(readings, version),
            lambda: late_readings.write(readings.filter(is_late), version),
            lambda: quarantine.write(batch_df.filter(~is_valid_reading()), version),
        )

    consume_stream(
        stream_table(spark, data_dir, "station_readings", files_per_batch),
        folder,
        process_batch,
        every_seconds,
    )
    hourly_df = store.hours.read()
    published_df = (
        hourly_df
        if as_of is None
        else hourly_df.filter(F.col("ts") + publish_delay <= timestamp_ntz_lit(as_of))
    )
    return (
        repartition_large_input(published_df, *SERIES_KEYS, "ts")
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            F.max(F.when(~is_late, F.col(HOURLY_MEAN_COL))).alias("published_mean"),
            F.sum(F.when(~is_late, F.col("n_readings")).otherwise(0)).alias(
                "n_on_time"
            ),
            F.sum(F.when(is_late, F.col("n_readings")).otherwise(0)).alias("n_late"),
        )
    )


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    watermark_hours: int = 30,
    max_ahead_hours: float = 3,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each hour's mean once, when the maximum event time is `watermark_hours` past the end of that hour.

    This suits consumers that cannot handle updates, and state is evicted as hours close. All networks share the
    watermark, so its delay must exceed the offset between their local times, which can reach 26 hours. To keep a
    faulty clock from advancing the watermark, a reading dated more than `max_ahead_hours` after it was received,
    or after the current time, goes to `quarantine`, as does one without a timestamp or value. Readings for an
    already closed hour go to `late_readings`. Writes `closed_hours`.

    The streaming state is one count per open hourly window. The partial sums are stored in the `moments` table,
    because a backfill opens every hour of every series at once, which would not fit in executor memory.
    """
    folder = JobFolder.open(spark, output_dir, "stream_closed_hours")
    folder.pin_settings(watermark_hours=watermark_hours)
    schema = f"network_id bigint, reading_type string, ts timestamp_ntz, {HOURLY_MEAN_COL} double, n_readings bigint"
    closed_hours = VersionedTable(spark, folder.path("closed_hours"), schema)
    late_readings = VersionedTable(
        spark, folder.path("late_readings"), table_schema("station_readings")
    )
    quarantine = VersionedTable(
        spark, folder.path("quarantine"), f"{late_readings.schema}, reason string"
    )
    max_event_times = VersionedTable(
        spark, folder.path("newest_times"), "micros bigint"
    )
    sum_store = TimestampSumStore(folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            valid_df = batch_df.filter("n_readings IS NULL AND reason IS NULL")
            recent_max_times = max_event_times.changes(
                *range(max(version - 2, 0), version)
            )
            max_micros_by_version = dict(
                recent_max_times.select("version", "micros").collect()
            )
            (max_micros,) = valid_df.agg(
                F.greatest(
                    F.max(to_micros("ts")),
                    F.lit(max_micros_by_version.get(version - 1)),
                )
            ).first()
            # Spark drops only rows in hours closed by the previous batch, whose watermark reflects data up to version - 2.
            is_hour_closed = (
                F.lit(max_micros_by_version.get(version - 2)) - to_micros("hour")
                >= (watermark_hours + 1) * MICROS_PER_HOUR
            )
            flagged_df = valid_df.withColumn("hour", hour_start()).withColumn(
                "late", is_hour_closed.eqNullSafe(True)
            )

            def close_hours() -> None:
                sum_store.add(flagged_df.filter("NOT late"), version)
                closed_hours.write(
                    sum_store.means(
                        batch_df.filter("n_readings IS NOT NULL").select("ts"), version
                    ),
                    version,
                )

            run_concurrently(
                spark,
                close_hours,
                lambda: quarantine.write(
                    batch_df.filter("reason IS NOT NULL"), version
                ),
                lambda: late_readings.write(flagged_df.filter("late"), version),
                lambda: max_event_times.write(
                    create_small_df(spark, [(max_micros,)], max_event_times.schema),
                    version,
                ),
            )

    max_local_time = from_micros(F.unix_micros(F.current_timestamp())) + _MAX_UTC_OFFSET
    quarantine_reason = (
        F.when(~is_valid_reading(), "unusable").when(
            F.col("ts")
            > F.least("received_at", max_local_time) + timedelta(hours=max_ahead_hours),
            "from_the_future",
        )
        # Spark's watermark starts at the Unix epoch, so these rows would be dropped silently.
        .when(to_micros("ts") < 0, "before_1970")
    )
    readings = stream_table(
        spark, data_dir, "station_readings", files_per_batch
    ).withColumn("reason", quarantine_reason)
    hourly_counts = (
        readings.filter(F.isnull("reason"))
        .withColumn("event_time", F.timestamp_micros(to_micros("ts")))
        .withWatermark("event_time", f"{watermark_hours} hours")
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("n_readings"))
        .withColumn("ts", from_micros(F.unix_micros("window.start")))
    )
    # Union the raw readings with the closed windows, so that each batch can aggregate them or route them to side tables.
    consume_stream(
        hourly_counts.drop("window").unionByName(readings, allowMissingColumns=True),
        folder,
        process_batch,
        every_seconds,
    )
    return closed_hours.changes(*closed_hours.versions()).drop("version")

"""A cache of station readings, populated from the stream of live feed pages."""

from pyspark.sql import DataFrame, SparkSession

from rainshed.functions.values import all_not_null
from rainshed.operators.skew import repartition_large_input, repartition_to_cores
from rainshed.session import cached, run_concurrently
from rainshed.sources import feed
from rainshed.sources.dated import (
    PARTITION_COLUMNS,
    date_partitioned_table,
    with_partition_columns,
)
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import stream_table
from rainshed.sources.versioned import KeyedTable, merge_by_precedence
from rainshed.streaming.runner import consume_stream

# Approximate factor by which pages compress better than rows of readings.
_PAGE_SIZE_FACTOR = 4


def stream_api_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Cache every station reading from the feed, so that a forecast need not fetch two full days.

    Keeps the most recently fetched value per station and timestamp, regardless of page arrival order.
    A null never overwrites a value. Writes `cache`, and `unusable_pages` with the rejection reason.
    """
    folder = JobFolder.open(spark, output_dir, "stream_api_cache")
    cache = date_partitioned_table(
        folder,
        "cache",
        "network_id bigint, reading_type string, station_code string, ts timestamp_ntz, "
        "reading_value double, page_id bigint, fetched_at timestamp_ntz",
        keys=["network_id", "reading_type", "station_code", "ts"],
        merge=merge_by_precedence("fetched_at", "page_id", "reading_value"),
    )
    rejected_pages = KeyedTable(
        spark,
        folder.path("unusable_pages"),
        "page_id bigint, fetch_id bigint, network_id bigint, endpoint string, reason string",
        keys=["page_id"],
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        repartitioned_df = repartition_large_input(
            repartition_to_cores(batch_df), "page_id", weight=_PAGE_SIZE_FACTOR
        )
        with cached(feed.parse_pages(repartitioned_df)) as pages:
            readings = feed.station_readings(pages).filter(
                all_not_null(["station_code", "reading_value"])
            )
            run_concurrently(
                spark,
                lambda: cache.write(
                    cache.combine(with_partition_columns(readings)), version
                ),
                lambda: rejected_pages.write(
                    feed.get_rejected_pages(pages).distinct(), version
                ),
            )

    consume_stream(
        stream_table(spark, data_dir, "api_pages", files_per_batch),
        folder,
        process_batch,
        every_seconds,
    )
    return cache.read().drop(*PARTITION_COLUMNS)

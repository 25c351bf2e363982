"""Batch jobs that ingest the logged API pages of the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.operators.chains import follow_page_tokens
from rainshed.operators.resample import (
    add_missing_hours,
    is_valid_reading,
    mean_by_hour,
    wide_hours,
)
from rainshed.operators.series import PER_NETWORK, PER_VARIABLE
from rainshed.operators.skew import lookup_join, repartition_to_cores
from rainshed.plans.inputs import series_values
from rainshed.session import run_concurrently
from rainshed.sources import feed
from rainshed.sources.dated import (
    PARTITION_COLUMNS,
    PARTITION_SCHEMA,
    affected_rows_filter,
    with_partition_columns,
)
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.sources.versioned import KeyedTable
from rainshed.weather import HOURLY_MEAN_COL


def api_readings_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the feed's nested JSON pages into a typed table of station readings.

    Writes `readings`, `unusable_pages` (with the rejection reason) and `skipped_entries`, which counts
    the entries without a valid timestamp per network and variable.
    """
    folder = JobFolder.open(spark, output_dir, "api_readings_flatten")
    pages = _deduplicate_and_stage_pages(
        folder, _repartition_and_parse(read_table(spark, data_dir, "api_pages"))
    )
    null_ts_entries = feed.explode_valid_entries(pages).filter("ts IS NULL")
    skipped_counts = null_ts_entries.groupBy(*PER_VARIABLE.keys).agg(
        F.count("*").alias("n_entries")
    )
    readings, *_ = run_concurrently(
        spark,
        lambda: folder.store(
            "readings", feed.station_readings(pages).drop("fetched_at")
        ),
        lambda: folder.store("unusable_pages", feed.get_rejected_pages(pages)),
        lambda: folder.store("skipped_entries", skipped_counts),
    )
    return readings


def api_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each fetch's pagination tokens to check whether a day was fetched completely.

    A chain is 'complete' if it ends at a page without a token, 'failed' on an error or invalid body,
    'broken' if a page is missing from the log, and 'loop' if the tokens form a cycle.
    """
    return follow_page_tokens(
        _repartition_and_parse(read_table(spark, data_dir, "api_pages"))
    )


def live_hourly_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each network's continuous wide hourly table for yesterday and today from the feed.

    Writes `hourly`, and `failed_fetches` for the excluded fetches.
    """
    folder = JobFolder.open(spark, output_dir, "live_hourly_frame")
    hourly_means = compute_live_hourly_means(
        read_table(spark, data_dir, "api_pages"), folder
    )
    return folder.store("hourly", add_missing_hours(hourly_means, PER_NETWORK))


def live_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's hourly means into the stored history so they need not be fetched again.

    The first run initialises the `history` table from `hourly_series`. `origin` records whether a row was
    'kept' from that initial load, or 'updated' or 'inserted' by the feed. Also writes `unusable_pages`.
    """
    folder = JobFolder.open(spark, output_dir, "live_history_merge")
    merge_keys = [*PER_VARIABLE.keys, "ts"]
    schema = f"network_id bigint, reading_type string, ts timestamp_ntz, {HOURLY_MEAN_COL} double, origin string"
    # Partitioning by month would create many small files. Sorting lets Parquet statistics skip old days instead.
    history = KeyedTable(
        spark,
        folder.path("history"),
        f"{schema}, {PARTITION_SCHEMA}",
        keys=merge_keys,
        sort_by=PARTITION_COLUMNS,
    )

    def initialise_history() -> None:
        if not history.versions():
            values = series_values(spark, data_dir).withColumnRenamed(
                "value", HOURLY_MEAN_COL
            )
            history.write(
                with_partition_columns(values.withColumn("origin", F.lit("kept"))), 0
            )

    def write_live_hourly_means() -> DataFrame:
        pages = _deduplicate_and_stage_pages(
            folder,
            feed.with_entry_means(
                _repartition_and_parse(read_table(spark, data_dir, "api_pages"))
            ),
        )
        folder.store("unusable_pages", feed.get_rejected_pages(pages))
        hourly_means = mean_by_hour(
            feed.explode_valid_entries(pages).filter(is_valid_reading()), PER_VARIABLE
        )
        return folder.store("live_hours", with_partition_columns(hourly_means))

    live_means, _ = run_concurrently(spark, write_live_hourly_means, initialise_history)
    existing_rows = history.read(
        only=affected_rows_filter(
            live_means, reading_type=F.col("reading_type"), ts=F.col("ts")
        )
    )
    origin = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
    upserts = live_means.join(
        existing_rows.select(*merge_keys, "origin"), merge_keys, "left"
    ).withColumn("origin", origin)
    history.write(upserts, history.next_version())
    return history.read().drop(*PARTITION_COLUMNS)


def compute_live_hourly_means(
    pages: DataFrame, folder: JobFolder, endpoint: str | None = None
) -> DataFrame:
    """Compute wide hourly means for each network's latest request date and the day before.

    "Today" comes from the log rather than the system clock, so runs are reproducible. A fetch with a failed
    page is excluded entirely, because a partial day would bias its means. Only the required dates are read,
    and if `endpoint` is given only its fetches are parsed. Writes `live_hours` and `failed_fetches`.
    """
    parsed_pages = _deduplicate_and_stage_pages(
        folder,
        feed.with_entry_means(feed.parse_pages(filter_latest_pages(pages, endpoint))),
    )
    failed_pages = parsed_pages.filter(F.isnotnull("failure"))
    failures_by_fetch = failed_pages.groupBy(
        "fetch_id", "network_id", "endpoint", "request_date", "failure"
    )
    valid_pages = lookup_join(
        parsed_pages,
        failed_pages.select("fetch_id").distinct(),
        ["fetch_id"],
        "anti",
        spread_by="page_id",
    )
    hourly_means, _ = run_concurrently(
        folder.spark,
        lambda: folder.store(
            "live_hours",
            wide_hours(feed.explode_valid_entries(valid_pages), PER_NETWORK),
        ),
        lambda: folder.store(
            "failed_fetches", failures_by_fetch.agg(F.count("*").alias("n_pages"))
        ),
    )
    return hourly_means


def filter_latest_pages(pages: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Filter pages to each network's latest request date and the day before, pushing the date filter down to the scan."""
    latest_date = F.max("request_date")
    network_dates = pages.groupBy("network_id").agg(
        F.explode(F.array(latest_date, latest_date - 1)).alias("request_date")
    )
    # A stale network has its own two dates, so there may be more than two in total, but few enough to collect.
    dates = [
        date for (date,) in network_dates.select("request_date").distinct().collect()
    ]
    recent_pages = pages.filter(F.col("request_date").isin(dates))
    if endpoint:
        fetch_ids = (
            recent_pages.filter(F.col("endpoint") == endpoint)
            .select("fetch_id")
            .distinct()
        )
        recent_pages = lookup_join(
            recent_pages, fetch_ids, ["fetch_id"], "semi", spread_by="page_id"
        )
    return lookup_join(
        repartition_to_cores(recent_pages),
        network_dates,
        ["network_id", "request_date"],
        "semi",
        spread_by="page_id",
    )


def _repartition_and_parse(pages: DataFrame) -> DataFrame:
    return feed.parse_pages(repartition_to_cores(pages))


def _deduplicate_and_stage_pages(
    folder: JobFolder, parsed_pages: DataFrame
) -> DataFrame:
    """Deduplicate pages by `page_id` and stage them, so outputs share one parse and read only the columns they need."""
    return folder.stage(parsed_pages.dropDuplicates(["page_id"]), "parsed-pages")

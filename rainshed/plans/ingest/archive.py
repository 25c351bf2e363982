"""Batch jobs that ingest the archive of yearly CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.operators.resample import add_missing_hours, aggregate_to_hourly
from rainshed.operators.series import PER_VARIABLE
from rainshed.session import run_concurrently
from rainshed.sources.archive import FILE_COLUMNS, read_archive
from rainshed.sources.archive_store import ArchiveStore
from rainshed.sources.hourly_csv import write_hourly_csv
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table, table_relative_path


def archive_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each catalogue collection to its yearly datasets and report which files have landed.

    A year is 'landed' if `<reading_type>_<year>.csv` is in the archive and not empty, otherwise
    'missing'. A collection that does not list exactly one dataset per year of its coverage cannot
    be mapped and produces a single 'mismatch' row. Writes `manifest`.
    """

    def extract_year(field: str) -> Column:
        return F.regexp_extract(
            f"collection_metadata.{field}", "^[0-9]{4}", 0
        ).try_cast("int")

    datasets = F.col("collection_metadata.child_datasets")
    start_year = extract_year("coverage_start")
    has_one_dataset_per_year = (
        F.array_size(datasets) == extract_year("coverage_end") - start_year + 1
    )
    expected_files = (
        read_table(spark, data_dir, "dataset_collections")
        .select(
            "*",
            F.posexplode_outer(F.when(has_one_dataset_per_year, datasets)).alias(
                "offset", "dataset_id"
            ),
        )
        .withColumn("data_year", start_year + F.col("offset"))
        .withColumn(
            "file_name", F.format_string("%s_%d.csv", "reading_type", "data_year")
        )
    )
    join_keys = ["network_id", "reading_type", "file_name"]
    landed_files = (
        read_table(spark, data_dir, "archive_files")
        .filter(F.col("csv_text") != "")
        .select(*join_keys, F.lit("landed").alias("status"))
        .distinct()
    )
    status = F.when(F.isnull("data_year"), "mismatch").otherwise(
        F.coalesce("status", F.lit("missing"))
    )
    manifest = expected_files.join(landed_files, join_keys, "left").select(
        "collection_id",
        "data_year",
        "network_id",
        "reading_type",
        "dataset_id",
        status.alias("status"),
    )
    return JobFolder.open(spark, output_dir, "archive_manifest").store(
        "manifest", manifest
    )


def archive_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all yearly CSV files into one typed readings table and quarantine invalid lines.

    Writes `files` and `lines`. The latter is split into readings (partitioned by variable and year) and
    rejected lines (with file and reason). Reloading a file overwrites only that file's rows.
    Returns all stored readings.
    """
    store = ArchiveStore(JobFolder.open(spark, output_dir, "archive_csv_ingest"))
    store.load(*read_archive(spark, data_dir))
    return store.readings()


def archive_to_hourly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample yearly CSV files to a continuous hourly series per network and variable.

    Writes `hourly_csv` (one directory per variable), the same rows as the `hourly_series` table, and
    `unusable_lines` (counts per file and reason). Each output overwrites that of the previous run.
    """
    folder = JobFolder.open(spark, output_dir, "archive_to_hourly_files")
    _, parsed_lines = read_archive(spark, data_dir)
    # A single aggregation computes both the mean per series and timestamp and the reject count per file and reason.
    is_valid = F.isnull("reason")
    rejected_file_cols = (
        F.when(~is_valid, F.col(name)).alias(name) for name in ("file_id", "file_name")
    )
    grouped = parsed_lines.groupBy(
        *PER_VARIABLE.keys,
        F.when(is_valid, F.col("ts")).alias("ts"),
        *rejected_file_cols,
        "reason",
    )
    aggregates = grouped.agg(
        F.avg("reading_value").alias("reading_value"), F.count("*").alias("n_lines")
    )
    aggregates = folder.stage(aggregates, "tallies")

    hourly_means = aggregate_to_hourly(aggregates.filter(is_valid), PER_VARIABLE).drop(
        "n_timestamps"
    )
    hourly, _ = run_concurrently(
        spark,
        lambda: folder.store(
            table_relative_path("hourly_series"),
            add_missing_hours(hourly_means, PER_VARIABLE),
        ),
        lambda: folder.store(
            "unusable_lines",
            aggregates.filter(~is_valid).select(*FILE_COLUMNS, "reason", "n_lines"),
        ),
    )
    write_hourly_csv(hourly, folder.path("hourly_csv"))
    return hourly

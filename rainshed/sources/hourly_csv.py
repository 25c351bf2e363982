"""Read and write hourly CSV files partitioned by variable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.values import with_sql_columns
from rainshed.operators.skew import repartition_large_input
from rainshed.sources.csv_lines import read_csv_lines, with_parsed_fields
from rainshed.sources.storage import JobFolder
from rainshed.weather import HOURLY_MEAN_COL

_VARIABLE_PARTITION_PREFIX = "/reading_type="


def write_hourly_csv(hourly_df: DataFrame, folder: str) -> None:
    """Write CSV files partitioned by variable, overwriting any previous output."""
    # Repartition first, because each task sorts all its rows by output partition before writing.
    repartitioned_df = repartition_large_input(hourly_df, "network_id", "ts")
    output_df = repartitioned_df.select(
        "reading_type",
        "network_id",
        F.col("ts").cast("string").alias("timestamp"),
        HOURLY_MEAN_COL,
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("reading_type").csv(folder, header=True)


def read_hourly_csv(
    output: JobFolder,
    folder: str,
    network_id: int | None = None,
    time_column: str = "timestamp",
    value_column: str = HOURLY_MEAN_COL,
) -> DataFrame:
    """Read an hourly CSV file, or all such files under a folder, into the `hourly_series` schema.

    Columns are resolved by header name per file, and extra columns are ignored. Pass `network_id` if the files
    belong to one network and have no column for it. Timestamp offsets are dropped, and non-numeric values become
    null. Writes `hourly_lines`, whose `kind=rejected` partition holds invalid lines with their file and reason.
    """
    column_mapping = {"ts": time_column, HOURLY_MEAN_COL: value_column}
    if network_id is None:
        column_mapping["network_id"] = "network_id"
    _, lines_df = read_csv_lines(
        output.spark, folder, column_mapping, reading_type=_variable_from_path()
    )
    flagged_df = with_sql_columns(
        lines_df,
        has_columns=" AND ".join(f"layout.{key} >= 0" for key in column_mapping),
    )
    typed_df = with_sql_columns(
        with_parsed_fields(flagged_df, column_mapping),
        network_id=f"try_cast({'network_id' if network_id is None else network_id} AS BIGINT)",
        ts="try_cast(ts AS TIMESTAMP_NTZ)",
        **{HOURLY_MEAN_COL: f"try_cast({HOURLY_MEAN_COL} AS DOUBLE)"},
    )
    reason_sql = """CASE WHEN has_columns IS NOT TRUE THEN 'absent_column' WHEN reason IS NOT NULL THEN reason
                     WHEN ts IS NULL THEN 'bad_timestamp' WHEN network_id IS NULL THEN 'bad_network' END"""
    validated_df = with_sql_columns(typed_df, reason=reason_sql).drop(
        "has_columns", "file_id"
    )
    classified_df = with_sql_columns(
        validated_df,
        line="nvl2(reason, line, NULL)",
        kind="nvl2(reason, 'rejected', 'accepted')",
    )
    stored_df = output.store("hourly_lines", classified_df, ["kind"])
    return stored_df.filter("kind = 'accepted'").select(
        "network_id", "reading_type", "ts", HOURLY_MEAN_COL
    )


def _variable_from_path() -> Column:
    """Extract the variable from a file's `reading_type=<variable>` folder, falling back to the file stem."""
    path = F.col("file_path")
    partition_value = F.substring_index(
        F.substring_index(path, _VARIABLE_PARTITION_PREFIX, -1), "/", 1
    )
    stem = F.substring_index("file_name", ".csv", 1)
    # Paths are URI-encoded, and Spark has already escaped partition values once, so decode those twice.
    return F.when(
        path.contains(_VARIABLE_PARTITION_PREFIX),
        _unescape_path_name(_unescape_path_name(partition_value)),
    ).otherwise(_unescape_path_name(stem))


def _unescape_path_name(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

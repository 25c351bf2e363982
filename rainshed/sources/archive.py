"""Reader for yearly CSV files of station readings, whose schema varies from file to file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import parse_timestamp_ntz
from rainshed.functions.values import with_sql_columns, parse_decimal
from rainshed.operators.skew import has_file_per_core, repartition_evenly
from rainshed.sources.csv_lines import (
    parse_header_layout,
    read_csv_lines,
    with_parsed_fields,
)
from rainshed.sources.storage import exists
from rainshed.sources.tables import read_table, table_path

FILE_COLUMNS = ("file_id", "network_id", "reading_type", "file_name")

_REQUIRED_FIELDS = {name: name for name in ("timestamp", "station_id", "reading_value")}
# Matches a chunk of up to 128K characters, extended to the end of the line.
_LINE_CHUNK_PATTERN = r"(?s).{1,131072}+[^\n]*+\n?"
_FOLDER_LAYOUT_PATTERN = r"/(?:network_id=)?(\d+)/(?:reading_type=)?([^/]+)/[^/]+$"


def read_archive(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read an archive and return its CSV file metadata and parsed lines (see `parse_lines`).

    `input_dir` contains either the `archive_files` table or the raw files, laid out as
    `<network_id>/<reading_type>/*.csv`.
    """
    if exists(spark, table_path(input_dir, "archive_files")):
        files, lines = _read_from_table(read_table(spark, input_dir, "archive_files"))
    else:
        files, lines = _read_from_folders(spark, input_dir)
    if files.isEmpty():
        raise FileNotFoundError(f"there is no CSV file in {input_dir}")
    return files, parse_lines(lines)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `station_code`, `ts` and `reading_value` from each line, and set a rejection `reason` on invalid lines."""
    typed_lines = with_parsed_fields(lines, _REQUIRED_FIELDS).withColumns(
        {
            "ts": parse_timestamp_ntz("timestamp", separators="T "),
            "reading_value": parse_decimal("reading_value"),
        }
    )
    reason_expr = "coalesce(reason, if(ts IS NULL, 'bad_timestamp', NULL))"
    return with_sql_columns(
        typed_lines, station_code="nullif(station_id, '')", reason=reason_expr
    ).drop("timestamp", "station_id")


def _read_from_table(archive_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each file's `csv_text` into lines. With too few input splits, repartition line chunks to use all cores."""
    files = archive_files.filter(F.col("file_name").endswith(".csv"))
    chunks = files.select(
        *FILE_COLUMNS,
        parse_header_layout(
            r"substring_index(csv_text, '\n', 1)", _REQUIRED_FIELDS
        ).alias("layout"),
        F.regexp_extract_all("csv_text", F.lit(_LINE_CHUNK_PATTERN), 0).alias("runs"),
    ).select(
        *FILE_COLUMNS, "layout", F.posexplode_outer("runs").alias("run_no", "text")
    )
    lines = (
        (
            chunks
            if has_file_per_core(files)
            else repartition_evenly(chunks, "file_id", "run_no")
        )
        .select("*", F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "line"))
        .filter("(run_no > 0 OR line_no > 0) AND line != ''")
    )
    return files.select(*FILE_COLUMNS), lines.select(*FILE_COLUMNS, "layout", "line")


def _read_from_folders(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    files, lines = read_csv_lines(
        spark,
        input_dir,
        _REQUIRED_FIELDS,
        network_id=F.regexp_extract("file_path", _FOLDER_LAYOUT_PATTERN, 1).try_cast(
            "bigint"
        ),
        reading_type=F.regexp_extract("file_path", _FOLDER_LAYOUT_PATTERN, 2),
    )
    if misplaced_file := files.filter(F.isnull("network_id")).first():
        raise ValueError(
            f"{misplaced_file.file_name} does not lie in a folder <network_id>/<reading_type>"
        )
    return files.select(*FILE_COLUMNS), lines

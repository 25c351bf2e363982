"""Input table schemas and readers. Each table is a `<name>.parquet` file or folder within a data folder."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainshed.functions.values import require_columns

SCHEMAS = {
    "networks": {
        "network_id": "bigint",
        "network_name": "string",
        "climate_zone": "string",
        "utc_offset_minutes": "int",
    },
    "station_readings": {
        "network_id": "bigint",
        "station_id": "bigint",
        "reading_type": "string",
        "ts": "timestamp_ntz",
        "reading_value": "double",
        "received_at": "timestamp_ntz",
    },
    "hourly_series": {
        "network_id": "bigint",
        "reading_type": "string",
        "ts": "timestamp_ntz",
        "reading_value_hourly_mean": "double",
    },
    "archive_files": {
        "file_id": "bigint",
        "network_id": "bigint",
        "reading_type": "string",
        "file_name": "string",
        "csv_text": "string",
    },
    "dataset_collections": {
        "collection_id": "bigint",
        "network_id": "bigint",
        "reading_type": "string",
        "collection_metadata": (
            "struct<coverage_start: string, coverage_end: string, child_datasets: array<string>>"
        ),
    },
    "api_pages": {
        "page_id": "bigint",
        "fetch_id": "bigint",
        "network_id": "bigint",
        "endpoint": "string",
        "request_date": "date",
        "request_token": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body_text": "string",
    },
    "model_outputs": {
        "output_id": "bigint",
        "network_id": "bigint",
        "model_name": "string",
        "ts": "timestamp_ntz",
        "amount": "double",
        "logit": "double",
    },
    "seasonal_models": {
        "model_id": "bigint",
        "network_id": "bigint",
        "saved_at": "timestamp_ntz",
        "ar": "double",
        "ma": "double",
        "seasonal_ar": "double",
        "sigma2": "double",
    },
    "checkpoint_tensors": {
        "head_name": "string",
        "epoch_no": "int",
        "tensor_name": "string",
        "dims": "array<int>",
        "weights": "array<float>",
    },
}


def table_relative_path(name: str) -> str:
    """Return a table's path within a data folder. Writing it there lets other jobs use a job's output folder as input."""
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{table_relative_path(name)}"


def table_schema(name: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def conform_to_schema(
    df: DataFrame, name: str, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast a table's declared columns, plus any optional ones present. Raise if a declared column is missing."""
    require_columns(df, SCHEMAS[name], f"table {name}")
    cast_exprs = (
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in SCHEMAS[name].items()
    )
    return df.selectExpr(
        *cast_exprs, *(column for column in optional_columns if column in df.columns)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    reader = spark.readStream.schema(table_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a folder, whereas a glob can also match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))

"""Storage for job output. All paths go through the Hadoop FileSystem API, so any shared file system works."""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_staged_paths: ContextVar[list[str]] = ContextVar("staged_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rainshed-"))
    return context.getCheckpointDir()


def new_temp_folder(spark: SparkSession, label: str) -> str:
    return f"{get_shared_folder(spark)}/rainshed/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet, overwriting any existing data at the path."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    logger.info("wrote %s", path)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table and read it back to avoid recomputation."""
    write_table(df, path, partition_by)
    return _read_back(df, path, partition_by)


def _read_back(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    # Partition paths do not distinguish empty strings from nulls; partition values here are never null.
    return (
        stored_df.fillna("", list(partition_by)).select(*df.columns)
        if partition_by
        else stored_df
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Truncate a DataFrame's lineage by materializing it in the shared folder, which survives executor loss."""
    return store(df, new_staging_folder(df.sparkSession, label))


def new_staging_folder(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared folder, registered for cleanup by any enclosing `temporary_staging` block."""
    path = new_temp_folder(spark, label)
    _staged_paths.get([]).append(path)
    return path


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables staged within this block.

    DataFrames that read those tables are invalid afterwards, so the block must write out its results.
    """
    created_paths: list[str] = []
    token = _staged_paths.set(created_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this folder completed successfully."""
    return exists(spark, f"{path}/_SUCCESS")


def list_partition_values(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """List the values of all `<path>/<prefix>=<value>` partition folders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in file_system.listStatus(hadoop_path)
    )
    return [value for name, _, value in name_parts if name == prefix]


def list_partition_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """List the integer values of all `<path>/<prefix>=<n>` partition folders in ascending order."""
    return sorted(
        int(value)
        for value in list_partition_values(spark, path, prefix)
        if value.isdigit()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as a run's settings. Timestamps are serialized as strings."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


@dataclass(frozen=True)
class JobFolder:
    """A job's output folder. Results are written to named subpaths; other contents are left untouched."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "JobFolder":
        """Open `output_dir`, defaulting to a new folder under the shared folder."""
        return cls(
            spark,
            (
                str(output_dir).rstrip("/")
                if output_dir
                else new_temp_folder(spark, job_name)
            ),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return store(df, self.path(name), partition_by)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Truncate a DataFrame's lineage by materializing it under `staged`. Reruns overwrite the table."""
        return self.store(f"staged/{label}", df)

    def store_once(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like `store`, but reuse the table if a previous run committed it."""
        if not is_committed(self.spark, self.path(name)):
            return self.store(name, df, partition_by)
        logger.info("reusing %s", self.path(name))
        return _read_back(df, self.path(name), partition_by)

    def write_settings(self, **settings: Any) -> None:
        write_json(self.spark, self.path("settings.json"), settings)

    def read_settings(self) -> dict[str, Any] | None:
        """Return the saved settings, or None if the file is missing or was truncated by a crash."""
        path = self.path("settings.json")
        try:
            return (
                json.loads(read_bytes(self.spark, path))
                if exists(self.spark, path)
                else None
            )
        except json.JSONDecodeError:
            logger.warning("passing over the unfinished settings %s", path)
            return None

    def pin_settings(self, **settings: Any) -> None:
        """Save a resumable job's settings, or raise ValueError if they conflict with those already saved."""
        saved_settings = self.read_settings()
        if saved_settings is None:
            self.write_settings(**settings)
        elif (
            saved_settings | json.loads(json.dumps(settings, default=str))
            != saved_settings
        ):
            raise ValueError(
                f"{self.root} holds work done with other settings: {saved_settings}"
            )

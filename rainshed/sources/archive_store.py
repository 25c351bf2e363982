"""Storage for archive readings, where reloading a file replaces its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.operators.skew import lookup_join
from rainshed.sources.storage import JobFolder
from rainshed.sources.versioned import KeyedTable, VersionedTable


class ArchiveStore:
    """Stores each load as a new version of `lines` and tracks each file's current load in `files`.

    Readings and rejected lines are two partitions of `lines`, so one pass over the archive writes both.
    """

    def __init__(self, folder: JobFolder) -> None:
        self._lines = VersionedTable(
            folder.spark,
            folder.path("lines"),
            "file_id bigint, network_id bigint, station_code string, ts timestamp_ntz, reading_value double, "
            "file_name string, reason string, line string, kind string, reading_type string, year int",
            partition_by=["kind", "reading_type", "year"],
        )
        self.files = KeyedTable(
            folder.spark,
            folder.path("files"),
            "file_id bigint, file_name string, load_no int",
            keys=["file_id"],
        )

    def load(self, files_df: DataFrame, parsed_lines_df: DataFrame) -> None:
        """Store the lines of the given files. The final write to `files` commits the load."""
        load_no = self.files.next_version()
        is_rejected = F.isnotnull("reason")
        derived_columns = {
            "kind": F.when(is_rejected, "rejected").otherwise("readings"),
            "year": F.when(~is_rejected, F.year("ts")),
            "line": F.when(is_rejected, F.col("line")),
        }
        # Rebalance so that small partitions get one file instead of one per task, and large ones are split.
        rebalanced_df = parsed_lines_df.withColumns(derived_columns).hint(
            "rebalance", *self._lines.partition_by
        )
        self._lines.write(rebalanced_df, load_no)
        self.files.write(files_df.withColumn("load_no", F.lit(load_no)), load_no)

    def readings(self) -> DataFrame:
        readings_df = self._current("readings", spread_by="ts")
        return readings_df.select(
            "file_id",
            "network_id",
            "reading_type",
            "station_code",
            "ts",
            "reading_value",
        )

    def rejected_lines(self) -> DataFrame:
        return self._current("rejected", spread_by="line").select(
            "file_id", "file_name", "reason", "line"
        )

    def _current(self, kind: str, spread_by: str) -> DataFrame:
        load_versions = self.files.versions()
        # Partition paths do not distinguish empty strings from nulls.
        lines_df = (
            self._lines.changes(*load_versions)
            .filter(F.col("kind") == kind)
            .fillna({"reading_type": ""})
        )
        if len(load_versions) == 1:
            return lines_df
        current_loads_df = self.files.read().select(
            "file_id", F.col("load_no").alias("version")
        )
        return lookup_join(
            lines_df, current_loads_df, ["file_id", "version"], "semi", spread_by
        )

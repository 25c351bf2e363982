"""Parquet tables that support incremental changes without rewriting existing data.

Each change is written to a `version=<n>` folder and becomes visible only once Spark commits it. A failed job
therefore leaves the table unchanged, and retrying a version never duplicates its rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainshed.operators.skew import repartition_large_input
from rainshed.sources.storage import (
    list_partition_values,
    is_committed,
    list_partition_numbers,
    write_table,
)

_FILES_PER_PARTITION = 8


@dataclass(frozen=True)
class VersionedTable:
    """A versioned change log. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def has(self, version: int) -> bool:
        return is_committed(self.spark, self._folder("version", version))

    def versions(self) -> list[int]:
        return self._committed("version")

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(self, df: DataFrame, version: int) -> None:
        write_table(
            df.select(*self.columns),
            self._folder("version", version),
            self.partition_by,
        )

    def changes(self, *versions: int) -> DataFrame:
        """Return the rows written in the given versions, with a `version` column."""
        return self._read("version", versions)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}={version}"

    def _committed(
        self, kind: str, after: int = -1, up_to: int | None = None
    ) -> list[int]:
        return [
            version
            for version in list_partition_numbers(self.spark, self.path, kind)
            if after < version and (up_to is None or version <= up_to)
            if is_committed(self.spark, self._folder(kind, version))
        ]

    def _read(self, kind: str, versions: Sequence[int]) -> DataFrame:
        return self._read_folders(
            kind, [self._folder(kind, version) for version in versions]
        )

    def _read_folders(self, kind: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {kind} bigint")
        df = (reader.option("basePath", self.path) if folders else reader).parquet(
            *folders
        )
        return df.select(*self.columns, F.col(kind).alias("version"))


def newest(column: str) -> Column:
    """Return the column's value from the latest version of each key (last write wins)."""
    return F.max_by(column, "version")


def merge_by_precedence(*precedence_cols: str) -> Callable[[str], Column]:
    """Return a merge function that keeps the row ranked highest by the given columns, regardless of write order."""
    return lambda column: F.max_by(column, F.struct(*precedence_cols))


@dataclass(frozen=True, kw_only=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where writing a version upserts its rows.

    `merge` returns the aggregate used to combine a column's versions at read time.
    Keys must be non-null and must determine the partition column, if any, and `sort_by`. After `compact_after`
    versions, the changed partitions are compacted into a snapshot, and readers skip those versions.
    """

    keys: Sequence[str]
    merge: Callable[[str], Column] = newest
    sort_by: Sequence[str] = ()
    compact_after: int = 256

    def write(self, df: DataFrame, version: int) -> None:
        """Upsert rows, which must have unique keys."""
        _, versions = self._live(version - 1)
        if len(versions) >= self.compact_after:
            snapshot_df = self._in_few_files(
                self.read(version - 1, self._changed_in(versions))
            )
            write_table(
                snapshot_df, self._folder("snapshot", version - 1), self.partition_by
            )
        super().write(self._in_few_files(df), version)

    def read(
        self,
        up_to: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of version `up_to`. `only` filters keys before their versions are merged."""
        snapshots, versions = self._live(up_to)
        base_df = (
            self._read_snapshots(snapshots)
            if snapshots
            else self._read("version", versions[:1])
        )
        later_versions = versions if snapshots else versions[1:]
        if not later_versions:
            return (only(base_df) if only else base_df).select(*self.columns)
        changes_df = self._read("version", later_versions)
        if self.merge is newest and not only:
            # The base holds most of the table. An anti join avoids shuffling it as long as the changes are small.
            unchanged_df = base_df.join(changes_df, list(self.keys), "anti")
            return unchanged_df.select(*self.columns).unionByName(
                self.combine(repartition_large_input(changes_df, *self.keys))
            )
        all_versions_df = base_df.unionByName(changes_df)
        return self.combine(
            only(all_versions_df)
            if only
            else repartition_large_input(all_versions_df, *self.keys)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the rows for each key into a single row."""
        group_cols = list(
            dict.fromkeys([*self.keys, *self.partition_by, *self.sort_by])
        )
        merge_aggs = (
            self.merge(name).alias(name)
            for name in self.columns
            if name not in group_cols
        )
        return df.groupBy(*group_cols).agg(*merge_aggs).select(*self.columns)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce few files and large ones are spread across many tasks."""
        if self.partition_by:
            bucketed_df = df.withColumn(
                "_file",
                F.pmod(F.hash(*self.sort_by or self.keys), F.lit(_FILES_PER_PARTITION)),
            )
            df = bucketed_df.hint("rebalance", *self.partition_by, "_file").drop(
                "_file"
            )
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )

    def _live(self, up_to: int | None) -> tuple[list[int], list[int]]:
        """Return the committed snapshots and the versions written after the latest snapshot."""
        snapshots = self._committed("snapshot", up_to=up_to)
        return snapshots, self._committed("version", max(snapshots, default=-1), up_to)

    def _partitions(self, kind: str, versions: Sequence[int]) -> dict[str, str]:
        """Map each partition value to its folder in the last of the given versions or snapshots that contains it."""
        (column,), folders = self.partition_by, [
            self._folder(kind, version) for version in versions
        ]
        partitions = (
            (value, folder)
            for folder in folders
            for value in list_partition_values(self.spark, folder, column)
        )
        return {value: f"{folder}/{column}={value}" for value, folder in partitions}

    def _changed_in(
        self, versions: Sequence[int]
    ) -> Callable[[DataFrame], DataFrame] | None:
        if not self.partition_by:
            return None
        is_changed_partition = (
            F.col(*self.partition_by)
            .cast("string")
            .isin(list(self._partitions("version", versions)))
        )
        return lambda df: df.filter(is_changed_partition)

    def _read_snapshots(self, snapshots: Sequence[int]) -> DataFrame:
        if not self.partition_by:
            return self._read("snapshot", snapshots[-1:])
        return self._read_folders(
            "snapshot", list(self._partitions("snapshot", snapshots).values())
        )

"""Shared readers for the input tables, and the train/test split configuration."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.clock import to_local_time, filter_on_the_hour
from rainshed.functions.values import (
    all_not_null,
    finite_or_null,
    is_finite,
    require_valid_identifiers,
    stable_mean,
)
from rainshed.operators.features import FeatureSpec, build_labelled_rows
from rainshed.operators.resample import pivot_variables
from rainshed.operators.series import (
    PER_NETWORK,
    PER_VARIABLE,
    row_index_functions,
    apply_series_windows,
)
from rainshed.operators.skew import lookup_join, repartition_large_input
from rainshed.operators.splits import split_at_time, split_by_test_share
from rainshed.sources.tables import read_table
from rainshed.weather import HOURLY_MEAN_COL, RAINFALL, SPLIT_AT, VARIABLES

PER_SPLIT = PER_NETWORK.by("split")


@dataclass(frozen=True)
class Holdout:
    """Train/test split that holds out each network's latest `test_share` of rows or, if unset, those after `split_at`.

    A timezone-aware `split_at` is converted to each network's local time.
    """

    split_at: datetime = SPLIT_AT
    test_share: float | None = None

    def __post_init__(self) -> None:
        if self.test_share is not None and not 0 <= self.test_share <= 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, not {self.test_share}"
            )
        if self.test_share is not None and self.split_at != SPLIT_AT:
            raise ValueError("give either split_at or test_share, not both")

    def sides(
        self, df: DataFrame, data_dir: str, shared_boundary: bool = True
    ) -> DataFrame:
        """Add the train/test `split` column. Expects one row per network and timestamp."""
        if self.test_share is not None:
            indexed_df = (
                df
                if "position" in df.columns
                else apply_series_windows(df, PER_NETWORK, **row_index_functions())
            )
            return split_by_test_share(indexed_df, self.test_share)
        if self.split_at.tzinfo is None:
            return split_at_time(df, self.split_at, shared_boundary)
        localised_df = with_local_split_time(df, data_dir, self.split_at)
        return split_at_time(localised_df, F.col("local_split"), shared_boundary).drop(
            "local_split"
        )


def with_local_split_time(
    df: DataFrame, data_dir: str, split_at: datetime
) -> DataFrame:
    """Add `local_split`, which is `split_at` in each network's local time. Networks without a known offset use UTC."""
    offsets = read_table(df.sparkSession, data_dir, "networks").select(
        "network_id", "utc_offset_minutes"
    )
    joined_df = lookup_join(df, offsets, ["network_id"], "left")
    return joined_df.withColumn(
        "local_split", to_local_time(split_at, "utc_offset_minutes")
    ).drop("utc_offset_minutes")


def require_variables_present(hourly: DataFrame, variables: Sequence[str]) -> None:
    """Raise a ValueError listing any variables that have no rows. Each check stops at the first matching row."""
    if missing := [
        name
        for name in variables
        if hourly.filter(F.col("reading_type") == name).isEmpty()
    ]:
        raise ValueError(
            f"unknown variables {missing}: the hourly series hold none of that name"
        )


def read_hourly_rows(
    spark: SparkSession, data_dir: str, variables: Sequence[str]
) -> DataFrame:
    """Read the hourly rows for the given variables. The five standard `VARIABLES` may be missing; others must exist."""
    hourly = read_table(spark, data_dir, "hourly_series")
    require_variables_present(
        hourly, [name for name in variables if name not in VARIABLES]
    )
    return hourly.filter(F.col("reading_type").isin(*variables))


def series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one `value` per network, variable and timestamp: the mean of the finite values, or null if there are none."""
    return _average_per_timestamp(read_table(spark, data_dir, "hourly_series"))


def values_on_the_hour(
    spark: SparkSession, data_dir: str, variable: str | None = None
) -> DataFrame:
    """Read the non-null series values (see `series_values`) exactly on the hour, for one variable or all."""
    if variable is None:
        hourly = read_table(spark, data_dir, "hourly_series")
    else:
        hourly = read_hourly_rows(spark, data_dir, [variable])
    return _average_per_timestamp(
        filter_on_the_hour(hourly.filter(is_finite(HOURLY_MEAN_COL)))
    )


def read_variable_series(
    spark: SparkSession, data_dir: str, variable: str = RAINFALL
) -> DataFrame:
    """Read one variable's series values (see `series_values`) per network and timestamp."""
    return _average_per_timestamp(read_hourly_rows(spark, data_dir, [variable])).drop(
        "reading_type"
    )


def observed_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-null rainfall per network and timestamp as `actual`."""
    return (
        read_variable_series(spark, data_dir)
        .filter(F.isnotnull("value"))
        .withColumnRenamed("value", "actual")
    )


def read_wide_rows(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Read the hourly series pivoted to one row per network and timestamp, with one column per variable."""
    require_valid_identifiers(variables)
    return pivot_variables(
        read_hourly_rows(spark, data_dir, variables), PER_NETWORK, variables=variables
    )


def read_complete_rows(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Read the wide rows (see `read_wide_rows`) in which every variable is non-null."""
    return read_wide_rows(spark, data_dir, variables).filter(all_not_null(variables))


def read_labelled_splits(
    spark: SparkSession, data_dir: str, features: FeatureSpec, holdout: Holdout
) -> DataFrame:
    """Read the complete rows and add features, target and `split`. A row at the split time appears in both splits."""
    labelled = build_labelled_rows(
        read_complete_rows(spark, data_dir, features.variables), PER_NETWORK, features
    )
    return holdout.sides(labelled, data_dir)


def _average_per_timestamp(hourly: DataFrame) -> DataFrame:
    values = repartition_large_input(hourly, *PER_VARIABLE.keys, "ts").withColumn(
        "value", finite_or_null(HOURLY_MEAN_COL)
    )
    return values.groupBy(*PER_VARIABLE.keys, "ts").agg(
        stable_mean("value").alias("value")
    )

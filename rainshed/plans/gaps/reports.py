"""Jobs that report on missing values and sensor data quality."""

from pyspark.sql import DataFrame, SparkSession

from rainshed.operators.impute import count_dropped_rows
from rainshed.operators.missingness import (
    littles_test,
    missing_cells,
    missing_counts,
    pattern_means,
)
from rainshed.operators.quality import audit_sensors, find_outages
from rainshed.operators.series import PER_NETWORK, PER_SENSOR, PER_VARIABLE
from rainshed.plans.inputs import read_wide_rows
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table
from rainshed.weather import INCOMPLETE_YEAR, VARIABLES


def missingness_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    variables: tuple[str, ...] = VARIABLES
) -> DataFrame:
    """Report missing values per network and variable, ranked from most to least missing. Writes `report`."""
    report_df = missing_counts(
        read_wide_rows(spark, data_dir, variables), PER_NETWORK, variables
    )
    return JobFolder.open(spark, output_dir, "missingness_report").store(
        "report", report_df
    )


def missing_points(
    spark: SparkSession, data_dir: str, *, variables: tuple[str, ...] = VARIABLES
) -> DataFrame:
    """List every missing data point of each variable, with a baseline value for plotting it."""
    return missing_cells(
        read_wide_rows(spark, data_dir, variables), PER_NETWORK, variables
    )


def missing_patterns(
    spark: SparkSession, data_dir: str, *, variables: tuple[str, ...] = VARIABLES
) -> DataFrame:
    """List each network's missingness patterns, with the means of the observed variables for each pattern."""
    return pattern_means(
        read_wide_rows(spark, data_dir, variables), PER_NETWORK, variables
    )


def mcar_test(
    spark: SparkSession, data_dir: str, *, variables: tuple[str, ...] = VARIABLES
) -> DataFrame:
    """Run Little's test per network to check whether values are missing completely at random (MCAR).

    If they are not, dropping incomplete rows biases a model. A network is 'skipped' if it has too
    few non-constant columns or missingness patterns, or a singular covariance matrix.
    """
    return littles_test(
        read_wide_rows(spark, data_dir, variables), PER_NETWORK, variables
    )


def dropped_window(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: tuple[str, ...] = VARIABLES,
    drop_year: int | None = INCOMPLETE_YEAR
) -> DataFrame:
    """Report per network how many rows cleaning drops, and the leading period that cannot be forward-filled."""
    return count_dropped_rows(
        read_wide_rows(spark, data_dir, variables), PER_NETWORK, variables, drop_year
    )


def outage_spans(
    spark: SparkSession, data_dir: str, *, fill_hours: int = 24
) -> DataFrame:
    """Find every run of consecutive hours in which a network has no measurements for a variable."""
    return find_outages(
        read_table(spark, data_dir, "station_readings"), PER_VARIABLE, fill_hours
    )


def station_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sensor for missing, duplicate and conflicting readings, and for deviation from its network."""
    audit_df = audit_sensors(
        read_table(spark, data_dir, "station_readings"), PER_VARIABLE
    )
    return audit_df.select(*PER_SENSOR.keys, *audit_df.drop(*PER_SENSOR.keys).columns)

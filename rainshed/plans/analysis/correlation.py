"""Jobs that analyze autocorrelation and the correlation between variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.values import all_not_null
from rainshed.operators.correlation import (
    correlogram,
    cross_correlogram,
    joint_histograms,
    pairwise_correlation,
)
from rainshed.operators.differencing import Differencing, difference
from rainshed.operators.samples import sample_per_series
from rainshed.operators.series import (
    PER_NETWORK,
    PER_VARIABLE,
    lead_value,
    apply_series_windows,
)
from rainshed.plans.inputs import read_wide_rows, values_on_the_hour
from rainshed.weather import RAINFALL, SEED, VARIABLES, choose_target

# A differenced series whose range is within this tolerance is constant apart from floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def autocorrelation(
    spark: SparkSession,
    data_dir: str,
    *,
    variable: str | None = None,
    max_lag: int = 40,
) -> DataFrame:
    """Compute each hourly series' autocorrelation and 95% confidence band. Lags count rows, ignoring time gaps."""
    correlogram_df = correlogram(
        values_on_the_hour(spark, data_dir, variable), PER_VARIABLE, "value", max_lag
    )
    return correlogram_df.select(*PER_VARIABLE.keys, "lag_no", "n", "acf", "band")


def partial_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    *,
    variable: str | None = None,
    max_lag: int = 40,
) -> DataFrame:
    """Compute each hourly series' partial autocorrelation, for lags up to half its length, to select AR orders."""
    correlogram_df = correlogram(
        values_on_the_hour(spark, data_dir, variable), PER_VARIABLE, "value", max_lag
    )
    return correlogram_df.filter(2 * F.col("lag_no") <= F.col("n")).select(
        *PER_VARIABLE.keys, "lag_no", "n", "pacf"
    )


def seasonal_correlogram(
    spark: SparkSession,
    data_dir: str,
    *,
    variable: str = RAINFALL,
    period: int = 24,
    cycles: int = 3,
) -> DataFrame:
    """Compute the ACF and PACF after ordinary and seasonal differencing, to select seasonal orders."""
    values_df = values_on_the_hour(spark, data_dir, variable)
    differenced_df = difference(
        values_df, PER_NETWORK, "value", Differencing(period=period)
    )
    lag = F.col("lag_no")
    return (
        correlogram(differenced_df, PER_NETWORK, "differenced", period * cycles)
        .filter(
            (F.col("span") > _ZERO_VARIANCE_TOLERANCE)
            & (lag > 0)
            & (2 * lag <= F.col("n"))
        )
        .select(
            "network_id",
            lag,
            "n",
            "acf",
            "pacf",
            (lag % period == 0).alias("is_seasonal"),
        )
    )


def cross_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: tuple[str, ...] = VARIABLES,
    target: str | None = None,
    max_lag: int = 24,
) -> DataFrame:
    """Cross-correlate each variable with the next row's target (rainfall by default). Nulls are filled with 0."""
    filled_df = _with_next_target(spark, data_dir, variables, target).fillna(
        0.0, [*variables, "target"]
    )
    return cross_correlogram(
        filled_df, PER_NETWORK, variables, ["target"], max_lag
    ).drop("target")


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: tuple[str, ...] = VARIABLES,
    target: str | None = None,
) -> DataFrame:
    """Compute each network's correlation matrix of the variables and the next row's target (rainfall by default)."""
    labelled_df = _with_next_target(spark, data_dir, variables, target)
    return pairwise_correlation(labelled_df, PER_NETWORK, [*variables, "target"])


def pair_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: tuple[str, ...] = VARIABLES,
    target: str | None = None,
    bins: int = 10,
) -> DataFrame:
    """Compute a 2D histogram for each pair of variables, as a scalable alternative to a scatter matrix."""
    columns = [*variables, "target"]
    complete_df = _with_next_target(spark, data_dir, variables, target).filter(
        all_not_null(columns)
    )
    return joint_histograms(complete_df, PER_NETWORK, columns, bins)


def pairplot_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: tuple[str, ...] = VARIABLES,
    target: str | None = None,
    size: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible sample of each network's complete rows, small enough for a scatter matrix."""
    eligible_df = _with_next_target(spark, data_dir, variables, target).filter(
        all_not_null([*variables, "target"])
    )
    counts_df = eligible_df.groupBy("network_id").agg(F.count("*").alias("n_eligible"))
    return sample_per_series(eligible_df, PER_NETWORK, size, seed).join(
        counts_df, "network_id"
    )


def _with_next_target(
    spark: SparkSession, data_dir: str, variables: tuple[str, ...], target: str | None
) -> DataFrame:
    next_target = lead_value(choose_target(variables, target))
    return apply_series_windows(
        read_wide_rows(spark, data_dir, variables), PER_NETWORK, target=next_target
    )
